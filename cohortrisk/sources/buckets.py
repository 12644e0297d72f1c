"""Parquet storage hash-partitioned by key, so that small lookups read only a few files.

With a fixed bucket count, each bucket would grow with the table. Instead, every write uses enough
buckets to meet the ``ROWS_PER_BUCKET_SETTING`` target: one at depth 0, four at depth 1, sixteen at
depth 2 and so on. A bucket ID is a 1 bit followed by a prefix of the key's hash, so a key maps to
exactly one bucket at each depth, and writes of any size can be queried together.
"""

import math
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrisk.operators.key_filter import KeyFilter
from cohortrisk.operators.skew import find_hot_keys
from cohortrisk.session import create_small_table
from cohortrisk.sources import filesystem, outputs
from cohortrisk.workspace import checkpoint_with_total

ROWS_PER_BUCKET_SETTING = "spark.cohortrisk.rowsPerBucket"

_DEFAULT_ROWS_PER_BUCKET = 250_000
_MAX_DEPTH = 31


class BucketPart(NamedTuple):
    """The data written to one bucket by one output version."""

    bucket: int
    version: int

    @property
    def depth(self) -> int:
        return self.bucket.bit_length() // 2


def _get_rows_per_bucket(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_BUCKET_SETTING, str(_DEFAULT_ROWS_PER_BUCKET)))


def choose_bucket_depth(spark: SparkSession, n_rows: int, depth: int = 0) -> int:
    """Return the depth that splits a bucket of ``n_rows`` at ``depth`` down to the target size."""
    n_buckets = n_rows / _get_rows_per_bucket(spark)
    while n_buckets > 1 and depth < _MAX_DEPTH:
        n_buckets, depth = n_buckets / 4, depth + 1
    return depth


def bucket_id(keys: Sequence[str]) -> Column:
    """Compute each row's bucket ID at the depth given by its ``_depth`` column."""
    prefixed_hash = F.shiftrightunsigned(F.xxhash64(*keys), 2) + 4**_MAX_DEPTH
    n_unused_bits = 2 * (_MAX_DEPTH - F.col("_depth"))
    return F.call_function("shiftright", prefixed_hash, n_unused_bits).alias("_bucket")


def is_evenly_distributed(rows: DataFrame, n_rows: int, keys: Sequence[str]) -> bool:
    """Return True if no hot key would skew its bucket. Reads only the key columns."""
    rows_per_bucket = _get_rows_per_bucket(rows.sparkSession)
    return (
        n_rows <= rows_per_bucket
        or find_hot_keys(rows, keys, math.ceil(rows_per_bucket / 2)) is None
    )


def publish_bucketed_version(
    rows: DataFrame,
    n_rows: int,
    folder: str,
    keys: Sequence[str],
    earlier: Iterable[BucketPart] = (),
    even: bool = False,
    **facts,
) -> outputs.Version:
    """Publish about ``n_rows`` rows, each bucketed at its ``_depth``, retaining ``earlier`` parts.

    Rows are range-partitioned to spread a hot key's bucket across tasks. Sampling the ranges
    recomputes the input, so data known to be unskewed (``even``) is partitioned by bucket ID.
    """
    spark = rows.sparkSession
    version_number = outputs.next_version_number(spark, folder)
    n_partitions = max(1, math.ceil(n_rows / _get_rows_per_bucket(spark)))
    bucketed_df = rows.select("*", bucket_id(keys))
    if even:
        partitioned_df = bucketed_df.repartitionById(
            n_partitions, F.pmod("_bucket", F.lit(n_partitions)).cast("int")
        )
    else:
        partitioned_df = bucketed_df.repartitionByRange(
            n_partitions, "_bucket", F.xxhash64(*rows.columns)
        )

    def write_version(path: str) -> dict:
        partitioned_df.write.parquet(path, partitionBy="_bucket")
        names = (
            name.partition("_bucket=")[2]
            for name in filesystem.list_folder(spark, path)
        )
        return {
            "parts": [
                *earlier,
                *(BucketPart(int(name), version_number) for name in names if name),
            ]
        }

    return outputs.publish(
        spark, folder, write_version, bucketed_by=list(keys), **facts
    )


def list_parts(version: outputs.Version | None) -> list[BucketPart]:
    """List the parts that make up an output as of ``version``."""
    return [BucketPart(*part) for part in version.facts["parts"]] if version else []


def _prune_parts(parts: list[BucketPart], near: KeyFilter) -> list[BucketPart]:
    """Return the parts that can contain the filter's keys. Collects at most one row per part."""
    depths = sorted({part.depth for part in parts})
    if not any(depths):
        return parts
    stored_df = create_small_table(
        near.wanted.sparkSession, {part[:1] for part in parts}, "_bucket long"
    )
    requested_df = near.wanted.withColumn("_depth", F.explode(F.lit(depths))).select(
        bucket_id(near.keys)
    )
    matched_df = requested_df.join(
        F.broadcast(stored_df), "_bucket", "left_semi"
    ).distinct()
    matched_buckets = {bucket for (bucket,) in matched_df.collect()}
    return [part for part in parts if part.bucket in matched_buckets]


def scan(
    spark: SparkSession,
    folder: str,
    schema: str,
    parts: list[BucketPart],
    near: KeyFilter | None = None,
) -> DataFrame:
    """Read the given parts. Buckets pruned by the key filter ``near`` are not listed or opened."""
    parts = _prune_parts(parts, near) if near else parts
    if not parts:
        return create_small_table(spark, [], schema)
    paths = (
        f"{outputs.version_path(folder, version)}/_bucket={bucket}"
        for bucket, version in parts
    )
    with filesystem.limit_listing_parallelism(spark):
        df = spark.read.schema(schema).parquet(*paths)
    return near.thin(df) if near else df


def write_bucketed(
    rows: DataFrame, folder: str, keys: Sequence[str]
) -> outputs.Version:
    """Overwrite an output with ``rows``, bucketed by ``keys`` for lookups."""
    rows, n_rows = checkpoint_with_total(rows)
    with_depth_df = rows.withColumn(
        "_depth", F.lit(choose_bucket_depth(rows.sparkSession, n_rows))
    )
    return publish_bucketed_version(
        with_depth_df, n_rows, folder, keys, schema=rows.schema.jsonValue()
    )


def read_bucketed(
    spark: SparkSession, folder: str, near: KeyFilter | None = None
) -> DataFrame:
    """Read the latest ``write_bucketed`` output: all rows, or at least those matching ``near``."""
    version = outputs.get_current_version(spark, folder)
    return scan(spark, folder, version.schema.toDDL(), list_parts(version), near)
