"""Prefix trie tests against a worked example and a brute-force reference, using synthetic chat turns."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cohortrisk.llm import queries
from cohortrisk.llm.conversations import Conversations
from cohortrisk.llm.prefix_trie import PrefixTrie
from cohortrisk.operators import bloom
from cohortrisk.session import create_small_table
from tests.llm.builders import (
    make_conversations_df,
    group_ordered_turns,
    edge_case_conversations,
    with_clashing_columns,
)
from tests.support import (
    assert_same_rows,
    max_partition_size,
    simulate_executor_loss,
    shuffled_bytes,
)

OUTPUT_COLUMNS = (
    "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens ends_sha256"
)


def digest(*ids: int) -> str:
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def brute_force(turns_by_conv: dict[int, list[tuple]]) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(turns_by_conv.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    n_children = Counter(path[:-1] for path in ids_by_prefix if path)
    n_leaves, saved_tokens = Counter(), Counter()
    for path, ids in ids_by_prefix.items():
        n_words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        for prefix_len in range(len(path) + 1):
            n_leaves[path[:prefix_len]] += not n_children[path]
            saved_tokens[path[:prefix_len]] += (len(ids) - 1) * n_words
    return [
        (
            *(ids[0], len(path), ids_by_prefix[path[:-1]][0] if path else None),
            *(len(ids), n_children[path], n_leaves[path], saved_tokens[path]),
            digest(
                *(
                    conv_id
                    for conv_id in ids
                    if len(turns_by_conv[conv_id]) == len(path)
                )
            ),
        )
        for path, ids in ids_by_prefix.items()
    ]


def test_shared_prefixes_matches_worked_example(spark):
    hello = ("user", "How are you")
    fine = ("assistant", "Very well")
    poorly = ("assistant", "Ill")
    turns_by_conv = {
        10: [hello, fine],
        9: [hello, fine],
        3: [hello],
        5: [hello, poorly],
        4: [fine],
    }
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in turns_by_conv.items()
        for i, turn in enumerate(turns)
    ]
    conv_ids_df = create_small_table(spark, [(2,), (2,), (3,), (None,)], "conv_id long")
    expected = [
        (2, 0, None, 6, 2, 3, 11, digest(2)),
        (3, 1, 2, 4, 2, 2, 11, digest(3)),
        (4, 1, 2, 1, 0, 1, 0, digest(4)),
        (5, 2, 3, 1, 0, 1, 0, digest(5)),
        (9, 2, 3, 2, 0, 1, 2, digest(9, 10)),
    ]
    assert_same_rows(
        queries.shared_prefixes(make_conversations_df(spark, rows), conv_ids_df),
        expected,
    )


def test_chunking_duplicate_and_long_conversations_preserves_trie(spark, as_if_large):
    rng = random.Random(23)
    turn_pool = [
        ("user", "a b"),
        ("assistant", "a b"),
        ("user", "c"),
        ("usera", " b"),
        ("user", ""),
    ]
    long_conv = rng.choices(turn_pool, k=150)
    turns_by_conv = {
        conv_id: rng.choices(turn_pool, k=rng.randint(1, 6))
        for conv_id in range(-200, 400)
    }
    turns_by_conv |= {conv_id: turn_pool[:3] for conv_id in range(-200, 400, 3)}
    turns_by_conv |= {
        500: long_conv,
        501: long_conv,
        -501: long_conv[:90],
        502: [*long_conv[:70], *turn_pool],
    }
    rows = [
        (conv_id, 2 * i, *turn)
        for conv_id, turns in turns_by_conv.items()
        for i, turn in enumerate(turns)
    ]
    trie = PrefixTrie.build(
        make_conversations_df(spark, rows), ids_per_chunk=16, long_from=20
    )
    simulate_executor_loss(spark)
    assert trie.ends.agg(F.max(F.size("conv_ids"))).first()[0] <= 16
    assert_same_rows(
        trie.with_end_digests().select(OUTPUT_COLUMNS.split()),
        brute_force(turns_by_conv),
    )


def test_long_conversation_is_numbered_across_partitions(spark, as_if_large):
    turns = spark.range(0, 60_000, 1, 8).selectExpr(
        "id % 2 AS conv_id", "id % 2 * id AS turn", "'user' AS role", "'again' AS text"
    )
    numbered_df = Conversations.of(turns).turns
    assert max_partition_size(numbered_df) < 25_000
    depth_stats = numbered_df.groupBy("conv_id").agg(
        F.count_distinct("depth"), F.max("depth")
    )
    assert_same_rows(depth_stats, [(0, 30_000, 30_000), (1, 30_000, 30_000)])


def test_text_is_shuffled_only_for_tied_turns(spark, as_if_large):
    n_turns, n_bytes = 2000, 6400
    hashes_expr = f"transform(sequence(1, {n_bytes // 64}), at -> sha2(id % 1000 || ':' || at, 256))"
    turns = spark.range(0, n_turns, 1, 4).selectExpr(
        "id DIV 4 AS conv_id",
        "IF(id < 20, 0, id % 4) AS turn",
        "'user' AS role",
        f"concat_ws(' ', {hashes_expr}) AS text",
    )
    actual = []
    shuffle_size = shuffled_bytes(
        spark, lambda: actual.extend(queries.shared_prefixes(turns).collect())
    )
    assert shuffle_size < n_turns * n_bytes / 10
    assert_same_rows(
        actual, brute_force(group_ordered_turns(list(map(tuple, turns.collect()))))
    )


@pytest.mark.parametrize("filter_bytes", ["1MB", "0"])
def test_edge_cases_match_brute_force(spark, configure, filter_bytes):
    configure(bloom.MAX_BYTES_SETTING, filter_bytes)
    actual = queries.shared_prefixes(
        with_clashing_columns(make_conversations_df(spark, edge_case_conversations()))
    )
    assert_same_rows(
        actual, brute_force(group_ordered_turns(edge_case_conversations()))
    )


def test_empty_input_yields_at_most_a_root_node(spark):
    empty_df = make_conversations_df(spark, [])
    assert queries.shared_prefixes(empty_df).count() == 0
    actual = queries.shared_prefixes(empty_df, spark.range(1, 3).toDF("conv_id"))
    assert_same_rows(actual, [(1, 0, None, 2, 0, 1, 0, digest(1, 2))])
