"""Test that packing assigns every token exactly once and uses a near-minimal sequence count."""

import random
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortrisk.errors import InputError
from cohortrisk.llm import packing, queries
from cohortrisk.llm.linear_grouping import BinRun, best_fit, group_lengths, plan_bins
from tests.llm.builders import edge_case_documents, pack_ids
from tests.support import assert_same_rows, max_partition_size


def n_bins(runs: list[BinRun]) -> int:
    return sum(run.n_bins for run in runs)


def expected_pieces(
    doc_id: int | None, token_ids: list[int], capacity: int
) -> list[tuple]:
    ends = range(len(token_ids), 0, -capacity)[::-1]
    bounds = enumerate(zip([0, *ends], ends))
    return [
        (doc_id, i, start, end - start, pack_ids(token_ids[start:end]))
        for i, (start, end) in bounds
    ]


def sequence_loads(assigned_pieces: list) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    loads = defaultdict(int)
    for piece in sorted(assigned_pieces, key=lambda row: row.offset):
        assert piece.offset == loads[piece.sequence_id]
        loads[piece.sequence_id] += piece.length
    assert sorted(loads) == list(range(len(loads)))
    return list(loads.values())


@settings(deadline=None, derandomize=True, database=None)
@given(
    counts=st.dictionaries(
        st.integers(1, 60), st.integers(1, 30) | st.integers(1, 10**10)
    ),
    n_groups=st.integers(1, 40),
)
def test_plan_assigns_each_item_once_within_bin_capacity(counts, n_groups):
    assigned_counts = Counter()
    for run in plan_bins(counts, 60, n_groups, 1 / 4):
        assert run.n_bins > 0 and 0 < run.load <= 60
        for length, per_bin in run.contents:
            assigned_counts[length] += run.n_bins * per_bin
    assert assigned_counts == counts


def test_groups_have_equal_cardinality_and_round_up():
    groups = group_lengths({50: 1, 40: 4, 30: 2, 20: 2}, 3)
    assert {size: list(members) for size, members in groups.items()} == {
        50: [[50, 1], [40, 2]],
        40: [[40, 2], [30, 1]],
        30: [[30, 1], [20, 2]],
    }


def test_best_fit_on_runs_matches_per_item_best_fit():
    lengths = random.Random(4).choices(range(1, 70), k=600)
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max((load for load in loads if load + length <= 100), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    runs = best_fit([], Counter(lengths), 100)
    assert sorted(run.load for run in runs for _ in range(run.n_bins)) == sorted(loads)


def test_plan_is_optimal_on_best_fit_worst_case():
    counts = {51: 6000, 27: 6000, 26: 6000, 23: 12_000}
    assert n_bins(best_fit([], counts, 100)) == 11_000
    assert n_bins(plan_bins(counts, 100, 5, 1 / 8)) == 9000
    # When groups mix lengths, rounding up adds at most as many bins as one group has items.
    assert n_bins(plan_bins(counts, 100, 64, 1 / 8)) <= 9000 + 30_000 / 64


def test_plan_for_billions_of_pieces_is_compact_and_near_optimal():
    counts = {length: (1200 - length) * 10**5 for length in range(1, 1025)}
    plan = plan_bins(counts, 1024, 256, 1 / 4)
    assert len(plan) < 3000
    assert n_bins(plan) < 1.002 * sum(length * n for length, n in counts.items()) / 1024


def test_splits_assigns_and_assembles_edge_case_documents(odd_docs, ids_of):
    assigned_df = packing.assign_pieces(packing.split_into_pieces(odd_docs, 128), 128)
    rows = assigned_df.collect()
    pieces_per_doc = (
        expected_pieces(doc_id, [*ids_of(text), 2], 128)
        for doc_id, text in edge_case_documents()
    )
    assert_same_rows(
        [row[:5] for row in rows],
        [piece for doc_pieces in pieces_per_doc for piece in doc_pieces],
    )
    assert max(sequence_loads(rows)) <= 128

    expected_sequences = defaultdict(bytes)
    for row in sorted(rows, key=lambda row: row.offset):
        expected_sequences[row.sequence_id] += row.ids
    assert_same_rows(
        packing.assemble_sequences(assigned_df).drop("pieces"),
        expected_sequences.items(),
    )


def test_skewed_piece_lengths_are_spread_across_partitions(spark, as_if_large):
    pieces_df = spark.range(9000).selectExpr(
        "1L doc_id", "0 piece", "greatest(id % 20, 12) length"
    )
    assigned_df = packing.assign_pieces(
        pieces_df.withColumn("offset", pieces_df.length), 32
    )
    assert max_partition_size(assigned_df) < 2000
    assert max(sequence_loads(assigned_df.collect())) <= 32
    with pytest.raises(InputError, match="from 1 to 16"):
        packing.assign_pieces(pieces_df, 16)


def test_empty_input_returns_no_sequences(no_docs):
    assert queries.sequence_layout(no_docs).count() == 0
    assert packing.pack_documents(no_docs).count() == 0


def test_query_uses_at_most_one_more_sequence_than_best_fit(
    spark, small_data, small_texts, ids_of
):
    rows = queries.pack_sequences(spark, small_data).collect()
    pieces_per_doc = (
        expected_pieces(doc_id, [*ids_of(text), 2], 1024)
        for doc_id, text in small_texts.items()
    )
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for doc_pieces in pieces_per_doc
        for piece in doc_pieces
    ]
    assert_same_rows([row[:5] for row in rows], expected)
    loads = sequence_loads(rows)
    assert max(loads) <= 1024
    assert (
        len(loads)
        <= n_bins(best_fit([], Counter(row.length for row in rows), 1024)) + 1
    )
