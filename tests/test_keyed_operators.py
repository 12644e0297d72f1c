"""Tests for keyed aggregation and join operators, using brute-force results and skewed data."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cohortrisk.operators import cooccurrence
from cohortrisk.operators.cooccurrence import find_frequent_pairs, find_top_partners
from cohortrisk.operators.keyed import first_per_key, top_per_key, union_all
from cohortrisk.operators.lookup import Lookup
from cohortrisk.operators.ordering import sort_into_slices, with_position
from cohortrisk.operators.rollup import (
    distinct_values,
    collect_rows_per_key,
    deduplicate_hot_keys,
)
from cohortrisk.operators.skew import (
    find_hot_keys,
    join_details,
    max_hot_keys,
    repartition_small_scan,
)
from cohortrisk.session import create_small_table
from cohortrisk.sources.csv import read_csv, write_csv
from tests.support import (
    assert_same_rows,
    max_partition_size,
    physical_plan,
    collect_rows,
)


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows, a third of which share key 0. All other keys are unique."""
    return spark.range(0, 30_000, 1, 8).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")


def test_union_matches_columns_by_name(spark):
    wide_df = create_small_table(spark, [(1, "a")], "x int, y string")
    narrow_df = create_small_table(spark, [("b",)], "y string")
    assert_same_rows(union_all([wide_df, narrow_df]), [(1, "a"), (None, "b")])


@pytest.mark.parametrize(("kind", "value"), [("double", 1.5), ("string", "later")])
def test_first_per_key_preserves_null_values_and_groups_null_keys(spark, kind, value):
    rows = [(1, 9, value), (1, 3, None), (None, 5, value), (None, 7, None)]
    df = create_small_table(
        spark, rows, f"key int, row_id long, value {kind}"
    ).repartition(3)
    assert_same_rows(
        first_per_key(df, ["key"], "row_id"), [(1, 3, None), (None, 5, value)]
    )


def test_top_per_key_applies_limit_before_shuffle(skewed):
    top_df = top_per_key(skewed, ["key"], [F.desc("id")], 2, "rank")
    assert "Partial" in physical_plan(top_df).split("Exchange")[1]
    assert_same_rows(top_df.where("key = 0"), [(29_997, 0, 1), (29_994, 0, 2)])


def test_small_lookup_uses_broadcast_join(skewed):
    lookup = Lookup.of(skewed.groupBy("key").count(), ["key"], "count")
    assert lookup.total == 30_000
    assert "Exchange hashpartitioning" not in physical_plan(lookup.attach(skewed))


def test_large_lookup_preserves_rows_and_avoids_skew(skewed, as_if_large):
    joined_df = Lookup.of(skewed.groupBy("key").count(), ["key"], "count").attach(
        skewed
    )
    assert "Exchange hashpartitioning" in physical_plan(joined_df)
    assert Counter(row["count"] for row in joined_df.collect()) == {
        10_000: 10_000,
        1: 20_000,
    }
    assert max_partition_size(joined_df) < 3_000


def test_large_lookup_supports_left_join_and_single_scan_join(skewed, as_if_large):
    counts = skewed.where("key % 2 = 0").groupBy("key").count()
    lookup = Lookup.of(counts, ["key"], "count")
    assert_same_rows(lookup.attach(skewed, "left"), skewed.join(counts, "key", "left"))
    joined_df = lookup.attach_once(skewed, "id")
    assert (
        physical_plan(joined_df).count("Range (0, 30000") == 1
        and max_partition_size(joined_df) < 4_500
    )
    assert_same_rows(joined_df.select("key", "id", "count"), skewed.join(counts, "key"))


def test_lookup_self_join_works_without_aqe(spark, configure, tmp_path):
    configure("spark.sql.adaptive.enabled", "false")
    write_csv(
        spark.range(300).selectExpr("id % 7 AS key", "id / 300 AS x"), str(tmp_path)
    )
    df = read_csv(spark, str(tmp_path)).where("key IS NOT NULL AND x IS NOT NULL")
    lookup = Lookup.of(df.groupBy(*df.columns).count(), df.columns, "count")
    assert lookup.attach(df).count() == 300


def test_exclude_returns_unmatched_rows(skewed, as_if_large):
    lookup = Lookup.of(
        skewed.where("key % 2 = 0").groupBy("key").count(), ["key"], "count"
    )
    assert_same_rows(
        lookup.exclude(skewed).select("id"), skewed.where("key % 2 = 1").select("id")
    )


def test_with_share_computes_overall_and_per_group_shares(spark):
    df = create_small_table(
        spark, [("a", 1, 1), ("a", 2, 3), ("b", 1, 4)], "g string, k int, n long"
    )
    lookup = (
        Lookup.of(df, ["g", "k"], "n").with_share("overall").with_share("within", ["g"])
    )
    expected = [
        ("a", 1, 1, 0.125, 0.25),
        ("a", 2, 3, 0.375, 0.75),
        ("b", 1, 4, 0.5, 1.0),
    ]
    assert_same_rows(lookup.table, expected)


def test_find_hot_keys_detects_skew_and_caps_key_count(spark, skewed):
    assert collect_rows(
        find_hot_keys(skewed, ["key"], min_rows=2000).select("key")
    ) == [(0,)]
    assert find_hot_keys(skewed, ["id"], min_rows=2000) is None
    duplicated_df = skewed.unionByName(skewed)
    assert find_hot_keys(duplicated_df, ["id"], min_rows=1).count() == max_hot_keys(
        spark
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("min_rows", [2, 100])
def test_join_details_splits_hot_key_across_partitions(
    spark, skewed, as_if_large, how, min_rows
):
    parents = spark.range(-50, 50).toDF("key")
    details = skewed.toDF("row_id", "key")
    hot_keys = find_hot_keys(details, ["key"], min_rows)
    joined_df = join_details(parents, details, ["key"], hot_keys, how)
    assert_same_rows(joined_df, parents.join(details, "key", how))
    assert max_partition_size(joined_df) < 2_500


def test_repartitions_scan_only_with_fewer_partitions_than_cores(spark):
    n_cores = spark.sparkContext.defaultParallelism
    assert (
        repartition_small_scan(spark.range(0, 100, 1, 1), "id").rdd.getNumPartitions()
        == n_cores
    )
    assert "Exchange" not in physical_plan(
        repartition_small_scan(spark.range(0, 100, 1, n_cores), "id")
    )


@pytest.mark.parametrize("min_rows", [1, 50, 10_000])
def test_distinct_values_are_independent_of_hot_key_threshold(
    spark, as_if_large, min_rows
):
    rng = random.Random(3)
    choices = ["x", "y", "z", "", None]
    rows = [
        (
            0 if i % 3 == 0 else rng.randrange(300),
            i,
            rng.choice(choices),
            rng.choice(choices),
        )
        for i in range(1500)
    ]
    rows += [(-1, 2000 + i, None, None) for i in range(60)]
    expected = defaultdict(lambda: ([], []))
    for key, _, *fields in rows:
        for seen, value in zip(expected[key], fields, strict=True):
            if value is not None and value not in seen:
                seen.append(value)

    df = create_small_table(
        spark, rows, "key int, row_id long, a string, b string"
    ).repartition(5)
    deduplicated_df = deduplicate_hot_keys(df, ["key"], min_rows)
    array_cols = (F.array_compact(distinct_values("rows", field)) for field in "ab")
    aggregated_df = collect_rows_per_key(deduplicated_df, ["key"], "rows").select(
        "key", *array_cols
    )
    assert_same_rows(aggregated_df, [(key, *expected[key]) for key in expected])
    assert deduplicated_df.where("key = 0").count() <= max(min_rows, 2 * len(choices))


def test_with_position_matches_window_functions(spark, as_if_large):
    df = spark.range(5000).selectExpr(
        "id", "nullif(least(id % 7, 3), 0) AS g", "hash(id) AS h"
    )
    expected = df.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY g ORDER BY h, id) - 1",
        "count(*) OVER (PARTITION BY g)",
    )
    assert_same_rows(with_position(df, ["h", "id"], ["g"]), expected)


def test_sort_into_slices_splits_hot_group(skewed, as_if_large):
    sizes = collect_rows(
        sort_into_slices(skewed, ["key"], ["id"]).groupBy("_slice").count()
    )
    assert max(size for _, size in sizes) < 6_000


@pytest.mark.parametrize("pairs_per_task", [1, 20, 10**9])
def test_pair_counts_are_exact_for_any_large_basket_threshold(spark, pairs_per_task):
    rng = random.Random(5)
    items = [f"i{n}" for n in range(700)]
    partners = [f"p{n}" for n in range(40)]
    baskets = [
        (
            i,
            rng.sample(items[:60], rng.randrange(8)),
            rng.sample(partners, rng.randrange(8)),
        )
        for i in range(150)
    ]
    baskets += [
        (1000 + i, rng.sample(items, 600), rng.sample(partners, 25)) for i in range(3)
    ]
    pair_counts = defaultdict(Counter)
    for _, item_ids, partner_ids in baskets:
        for item in item_ids:
            pair_counts[item].update(partner_ids)
    ranked = [
        (item, partner, counts[partner], rank)
        for item, counts in pair_counts.items()
        for rank, partner in enumerate(
            sorted(sorted(counts), key=counts.get, reverse=True), 1
        )
    ]
    df = create_small_table(
        spark, baskets, "basket int, items array<string>, partners array<string>"
    )
    sides = [
        df.selectExpr("basket", f"explode({x}s) AS {x}") for x in ("item", "partner")
    ]
    top_df = find_top_partners(*sides, 3, pairs_per_task)
    assert_same_rows(top_df, [pair for pair in ranked if pair[3] <= 3])
    wide_counts = Counter(
        (i, p)
        for _, item_ids, partner_ids in baskets[-3:]
        for i in item_ids
        for p in partner_ids
    )
    for min_support in (2, 3):
        frequent_df = find_frequent_pairs(
            *sides, min_support, pairs_per_task, n_wide=F.col("basket") >= 1000
        )
        expected = [
            (*pair[:3], wide_counts[pair[:2]])
            for pair in ranked
            if pair[2] >= min_support
        ]
        assert_same_rows(frequent_df, expected)


def test_large_basket_avoids_full_pair_expansion(spark):
    df = spark.range(100_000).selectExpr("0 AS basket", "id")
    top_df = find_top_partners(
        df.toDF("basket", "item"), df.toDF("basket", "partner"), 2
    )
    assert_same_rows(
        top_df.groupBy("partner", "rank").count(), [(0, 1, 100_000), (1, 2, 100_000)]
    )


def test_identical_large_baskets_generate_few_pairs(spark, monkeypatch):
    pair_counts = []

    def expand_and_count(*sides, expand=cooccurrence.pairs_in_blocks):
        pair_counts.append((pairs := expand(*sides)).count())
        return pairs

    monkeypatch.setattr(cooccurrence, "pairs_in_blocks", expand_and_count)
    df = spark.range(8000).selectExpr("id % 2 AS basket", "id DIV 2")
    sides = df.toDF("basket", "item"), df.toDF("basket", "partner")
    top_df = find_top_partners(*sides, 5).groupBy("partner", "n_baskets").count()
    assert_same_rows(top_df, [(partner, 2, 4000) for partner in range(5)])
    assert find_frequent_pairs(*sides, 3).count() == 0
    assert pair_counts == [4000, 0]
