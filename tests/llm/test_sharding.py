"""Sharding tests: weighted key distribution and minimal key movement on rebalancing."""

import math
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cohortrisk.llm import queries
from cohortrisk.llm.sharding import Shard, ShardTree, assign_shards, write_shards
from cohortrisk.sources.outputs import read_table
from tests.support import assert_same_rows, max_partition_size, collect_rows

N_KEYS = 60_000
TREE = ShardTree.regular(24)


def count_shard_moves(spark, before: ShardTree, after: ShardTree) -> Counter:
    """Count keys per (old shard, new shard) pair for the two trees."""
    shard_cols = (
        tree.shard_of(F.col("id")).alias(name)
        for name, tree in zip("ab", (before, after))
    )
    counts = spark.range(N_KEYS).select(*shard_cols).groupBy("a", "b").count()
    return Counter({(old, new): n for old, new, n in collect_rows(counts)})


def reference_shard(shards: list[Shard], key: int) -> int:
    """Return a key's shard by hierarchical rendezvous hashing, using the same hashes as Spark."""
    seed = xxh64_intdigest(key.to_bytes(8, "little", signed=True), 42)

    def rendezvous_score(path: tuple) -> float:
        uniform = (
            (xxh64_intdigest("/".join(map(str, path)).encode(), seed) >> 12) + 0.5
        ) / 2**52
        return -math.log(uniform) / sum(
            shard.weight for shard in shards if shard[: len(path)] == path
        )

    for depth in (1, 2, 3):
        best_path = min({shard[:depth] for shard in shards}, key=rendezvous_score)
        shards = [shard for shard in shards if shard[:depth] == best_path]
    return shards[0].number


def test_shard_assignment_matches_reference(spark):
    tree = TREE.with_shard(Shard(1, 2, 21, weight=3)).grown(0.5)
    actual = dict(
        spark.range(-500, 1500).select("id", tree.shard_of(F.col("id"))).collect()
    )
    assert actual == {
        key: reference_shard(tree.shards, key) for key in range(-500, 1500)
    }


def test_key_distribution_is_proportional_to_shard_weights(spark):
    shards = (
        Shard(0, 0, 7, 1),
        Shard(0, 0, 3, 2),
        Shard(0, 5, 1, 3),
        Shard(4, 0, 0, 4),
    )
    counts = count_shard_moves(spark, ShardTree(shards), ShardTree(shards[::-1]))
    expected = {
        (shard.number, shard.number): N_KEYS * shard.weight / 10 for shard in shards
    }
    assert counts == pytest.approx(expected, rel=0.05)


@pytest.mark.parametrize("n_shards", [1, 7, 24])
def test_adding_shard_moves_only_its_share_of_keys(spark, n_shards):
    tree = ShardTree.regular(n_shards)
    moved = {
        pair: n
        for pair, n in count_shard_moves(spark, tree, tree.grown()).items()
        if pair[0] != pair[1]
    }
    assert {new for _, new in moved} == {n_shards}
    assert sum(moved.values()) == pytest.approx(N_KEYS / (n_shards + 1), rel=0.1)


def test_keys_move_only_into_subtrees_that_gain_weight(spark):
    paths = {shard.number: shard[:3] for shard in TREE.shards}
    for old, new in count_shard_moves(
        spark, TREE, TREE.with_shard(Shard(1, 2, 21, weight=3))
    ):
        diverging_depths = [
            depth for depth in (1, 2, 3) if paths[old][:depth] != paths[new][:depth]
        ]
        assert (
            not diverging_depths
            or paths[new][: diverging_depths[0]] == (1, 2, 21)[: diverging_depths[0]]
        )


def test_invalid_trees_are_rejected():
    for shards in [(), (Shard(0, 0, 0, 0),), (Shard(0, 0, 1), Shard(1, 0, 1))]:
        with pytest.raises(ValueError):
            ShardTree(shards)


def test_write_partitions_by_shard_and_preserves_edge_case_rows(
    spark, odd_docs, no_docs, tmp_path
):
    write_shards(
        odd_docs.withColumn("shard", F.lit("old")), str(tmp_path), ShardTree.regular(3)
    )
    assert {path.name for path in tmp_path.glob("*/shard=*")} == {
        "shard=0",
        "shard=1",
        "shard=2",
    }
    assert_same_rows(
        read_table(spark, str(tmp_path)).drop("shard", "slot"), odd_docs.drop("shard")
    )
    for slots in (True, False):
        write_shards(no_docs, str(tmp_path), TREE, slots=slots)
        assert read_table(spark, str(tmp_path)).count() == 0


def test_hot_key_slots_are_assigned_across_partitions(spark, as_if_large):
    sharded_df = assign_shards(
        spark.range(9000).selectExpr("IF(id % 3 = 0, NULL, id) AS doc_id"), TREE
    )
    assert max_partition_size(sharded_df) < 2000
    slots_by_shard = defaultdict(list)
    for _, shard, slot in sharded_df.collect():
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_query_returns_metadata_and_shard_for_every_document(
    spark, small_data, small_texts
):
    actual = queries.shard_documents(spark, small_data).collect()
    encoded = {doc_id: text.encode() for doc_id, text in small_texts.items()}
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "key")
        for doc_id, text in encoded.items()
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    assert all(
        0 <= row.shard < 24 and row.grown_shard in (row.shard, 24) for row in actual
    )
