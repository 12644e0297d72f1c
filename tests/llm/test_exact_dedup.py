"""Test exact deduplication against worked examples and reference SQL."""

import hashlib

import pytest

from cohortrisk.llm import queries
from cohortrisk.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    merge_runs,
)
from tests.llm.builders import CLASHING_NAMES, make_documents_df, with_clashing_columns
from tests.support import assert_same_rows, max_partition_size, physical_plan

LONG_TEXT = "word " * 400_000
# Each input row is paired with its expected (canonical doc ID, group size, kept flag).
WORKED_EXAMPLES = [
    ((1, "a b"), (3, 4, False)),
    ((2, "ab"), (3, 4, False)),
    ((3, "\ta\nb\x0b"), (3, 4, True)),
    ((4, "a   b"), (3, 4, False)),
    ((5, "A b"), (5, 1, True)),
    ((6, "a\xa0b"), (6, 1, True)),
    ((7, None), (9, 3, False)),
    ((8, ""), (9, 3, False)),
    ((9, " "), (9, 3, True)),
    ((None, "😀"), (10, 3, False)),
    ((10, "😀"), (10, 3, True)),
    ((10, "😀"), (10, 3, False)),
    ((1, "shares an id"), (1, 1, True)),
    ((None, "has no id"), (None, 1, True)),
    ((11, LONG_TEXT + "x"), (11, 1, True)),
    ((12, LONG_TEXT + "y"), (12, 1, True)),
]


@pytest.fixture(scope="module")
def worked(spark):
    return with_clashing_columns(
        make_documents_df(spark, [row for row, _ in WORKED_EXAMPLES])
    )


@pytest.mark.parametrize("fan_in", [2, 3])
def test_keeps_longest_text_and_breaks_ties_by_smallest_id(worked, as_if_large, fan_in):
    expected = [
        (
            doc_id,
            *outcome,
            hashlib.sha256(b"".join((text or "").encode().split())).hexdigest(),
        )
        for (doc_id, text), outcome in WORKED_EXAMPLES
    ]
    assert_same_rows(find_exact_duplicates(worked, fan_in=fan_in), expected)


def test_dedup_keeps_one_row_per_group_with_all_columns(worked):
    deduplicated_df = drop_exact_duplicates(worked)
    assert deduplicated_df.columns == worked.columns
    assert_same_rows(
        deduplicated_df,
        [(*row, *CLASHING_NAMES) for row, outcome in WORKED_EXAMPLES if outcome[2]],
    )


def test_empty_input_returns_no_duplicates(no_docs):
    assert find_exact_duplicates(no_docs).count() == 0


def test_merge_runs_shuffles_once_per_round_and_balances_partitions(spark):
    runs_df = spark.range(8000).selectExpr(
        "id % 8 AS run",
        "unhex(sha2(string(id DIV 8), 256)) AS digest",
        "1 AS n_bytes",
        "IF(id = 0, 1, 0) AS check",
        "id AS winner",
        "1L AS group_size",
    )
    merged_df = merge_runs(runs_df, n_runs=8, fan_in=2)
    assert physical_plan(merged_df).count("Exchange") == 3
    assert max_partition_size(merged_df) < 200
    # The first row shares its digest with seven others but has a different check value.
    assert_same_rows(
        merged_df.groupBy("group_size").count(), [(8, 999), (7, 1), (1, 1)]
    )


def test_query_matches_reference_sql(spark, medium_data, on_documents):
    expected = on_documents(queries.EXACT_DUPLICATES_SQL)
    assert_same_rows(queries.exact_duplicates(spark, medium_data), expected)
