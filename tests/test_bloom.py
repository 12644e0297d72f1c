"""Bloom filter tests: no false negatives, few false positives, and filtering before the shuffle."""

import pytest
from pyspark.sql import functions as F

from cohortrisk.operators.bloom import MAX_BYTES_SETTING, BloomFilter
from cohortrisk.operators.key_filter import KeyFilter
from cohortrisk.session import create_small_table
from tests.support import assert_same_rows, physical_plan, shuffled_bytes

N_KEYS = 20_000


@pytest.mark.parametrize(
    ("bits_per_key", "false_share"), [(100, 0.01), (9, 0.025), (4, 0.18), (2, 0.42)]
)
def test_no_false_negatives_and_bounded_false_positive_rate(
    spark, configure, bits_per_key, false_share
):
    configure(MAX_BYTES_SETTING, str(N_KEYS * bits_per_key // 8))
    df = spark.range(6 * N_KEYS).selectExpr(
        "string(id DIV 7) AS a", "id % 7 AS b", "id"
    )
    bloom = BloomFilter.of(df.where("id % 6 = 0"), ["a", "b"], N_KEYS)
    hits, misses = bloom.split(df)
    hit_counts = dict(hits.groupBy(F.expr("id % 6 = 0")).count().collect())
    assert hit_counts[True] == N_KEYS and hit_counts[False] < false_share * 5 * N_KEYS
    assert misses.count() == 5 * N_KEYS - hit_counts[False]
    assert (bloom.blocks.count() - 1) * 512 < N_KEYS * min(bits_per_key, 12)
    assert hits.columns == df.columns and "hashpartitioning" not in physical_plan(hits)


def test_null_key_matches_and_empty_filter_matches_nothing(spark):
    df = create_small_table(spark, [(None,), ("",), ("a",), ("a",)], "key string")
    assert_same_rows(BloomFilter.of(df, ["key"], 4).split(df)[0], df)
    assert_same_rows(BloomFilter.of(df.where("false"), ["key"], 0).split(df)[1], df)


def test_key_filter_is_exact_when_keys_exceed_bloom_capacity(
    spark, as_if_large, configure
):
    configure(MAX_BYTES_SETTING, "64")
    keys = spark.range(0, 3000, 3)
    assert BloomFilter.of(keys, ["id"], 1000) is None
    assert_same_rows(KeyFilter(keys, ["id"]).select(spark.range(3000)), keys)


def test_key_filter_above_broadcast_limit_prunes_rows_before_shuffle(spark):
    key_filter = KeyFilter(spark.range(0, 40_000_000, 20), ["id"])
    details = spark.range(200_000).withColumn("detail", F.expr("sha2(string(id), 256)"))

    def measure_shuffle_bytes(df) -> int:
        writer = df.repartition("id").write.format("noop").mode("append")
        return shuffled_bytes(spark, writer.save)

    assert "_bloom" in physical_plan(key_filter.thin(details))
    assert (
        measure_shuffle_bytes(key_filter.thin(details))
        < measure_shuffle_bytes(details) / 15
    )
    assert key_filter.select(details).count() == 10_000
