"""Data skew mitigation for inputs where a few keys or files hold a large share of the rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrisk.functions.randomness import SEED
from cohortrisk.session import get_shuffle_partitions, create_small_table

HOT_KEY_ROWS = 10_000
ROWS_PER_TASK = 250_000
_HOT_KEYS_PER_PARTITION = 16
_PROBES_PER_HOT_KEY = 32


def max_hot_keys(spark: SparkSession) -> int:
    """Return the maximum number of hot keys. Any further key fills under 1/16 of a partition."""
    return _HOT_KEYS_PER_PARTITION * get_shuffle_partitions(spark)


def hint_shuffle_join(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join to prevent a broadcast when both sides grow with the data.

    Spark would otherwise choose a strategy based on compressed file sizes. A sort-merge join can
    spill to disk, and preserves the partitioning for later operations on the same key.
    """
    return rows.hint("merge")


def repartition_small_scan(scan_df: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition a scan to one partition per core if it has fewer; otherwise return it as is."""
    n_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df.repartition(n_cores, *keys)
        if scan_df.rdd.getNumPartitions() < n_cores
        else scan_df
    )


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], min_rows: int = HOT_KEY_ROWS
) -> DataFrame | None:
    """Return keys with more than about ``min_rows`` rows, hinted for broadcast, or ``None``.

    ``_n_slices`` is the number of salt buckets of that size a key needs. Counts are estimated
    from a sample, and only the ``max_hot_keys`` largest keys are returned. The estimate affects
    only how a key's rows are processed, never the result.
    """
    spark = rows.sparkSession
    sample_rate = min(1.0, _PROBES_PER_HOT_KEY / min_rows)
    n_slices = F.expr(f"ceil(count(*) / {sample_rate * min_rows}D) AS _n_slices")
    hot_keys_df = (
        rows.select(*keys)
        .sample(sample_rate, SEED)
        .groupBy(*keys)
        .agg(n_slices)
        .where("_n_slices > 1")
    )
    top_keys = hot_keys_df.orderBy(F.desc("_n_slices")).take(max_hot_keys(spark))
    return (
        F.broadcast(create_small_table(spark, top_keys, hot_keys_df.schema.toDDL()))
        if top_keys
        else None
    )


def choose_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return a task count that uses every core, with at most about ``ROWS_PER_TASK`` rows each."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(n_rows / ROWS_PER_TASK))


def merge_groups(
    rows: DataFrame, keys: Sequence[str], merged: dict[str, Column], n_tasks: int
) -> DataFrame:
    """Aggregate the ``merged`` columns by all others, in ``n_tasks`` partitions hashed on ``keys``.

    A plain aggregation first builds a hash table of every group in a file split, which takes
    gigabytes when most groups have a single row. Here only hot keys are pre-aggregated before the
    shuffle. They are aggregated again after it, so the aggregates must accept their own output.
    """

    def aggregate(df: DataFrame) -> DataFrame:
        grouped = df.groupBy(*(name for name in rows.columns if name not in merged))
        return grouped.agg(*(agg_expr.alias(name) for name, agg_expr in merged.items()))

    hashed_df = rows.withColumn("_key", F.xxhash64(*keys))
    hot_keys_df = find_hot_keys(hashed_df, ["_key"])
    reduced_df = rows
    if hot_keys_df is not None:
        non_hot_df = hashed_df.join(hot_keys_df, "_key", "left_anti").drop("_key")
        reduced_df = non_hot_df.unionByName(
            aggregate(hashed_df.join(hot_keys_df, "_key", "left_semi"))
        )
    return aggregate(reduced_df.repartition(n_tasks, *keys))


def join_details(
    parents: DataFrame,
    details: DataFrame,
    keys: Sequence[str],
    hot: DataFrame | None,
    how: str = "inner",
    row_id: str = "row_id",
) -> DataFrame:
    """Inner or left join parents to their detail rows, salting hot keys.

    ``row_id`` names the column that identifies a detail row, and ``hot`` is the result of
    ``find_hot_keys`` on ``details``. A hot key's details are hashed into salt buckets, and its
    parent is replicated to each bucket so they can be joined in separate tasks.
    """
    keys = list(keys)
    if hot is None:
        return parents.join(hint_shuffle_join(details), keys, how)
    all_salts = F.expr("explode(sequence(0, coalesce(_n_slices, 1) - 1))")
    row_salt = F.expr(f"pmod(xxhash64({row_id}), coalesce(_n_slices, 1))")
    replicated_df = parents.join(hot, keys, "left").withColumn("_slice", all_salts)
    salted_df = (
        details.join(hot, keys, "left").withColumn("_slice", row_salt).drop("_n_slices")
    )
    joined_df = replicated_df.join(hint_shuffle_join(salted_df), [*keys, "_slice"], how)
    # Hot keys always have details, so drop unmatched replicas that would look like childless parents.
    return joined_df.where(f"_n_slices IS NULL OR {row_id} IS NOT NULL").drop(
        "_n_slices", "_slice"
    )
