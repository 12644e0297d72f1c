"""Helpers for creating a Spark session, reading its config and running actions concurrently."""

import re
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BYTE_UNITS = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40, "p": 2**50}
_MAX_PARALLEL_ACTIONS = 16
_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs share upstream steps, whose generated classes exceed the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression doubles the time spent building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the CLI. Jobs can also run with a caller-provided session."""
    builder = SparkSession.builder.appName("cohortrisk")
    builder = builder.config(map=_SESSION_DEFAULTS | (settings or {}))
    return (builder.master(master) if master else builder).getOrCreate()


def parse_bytes(size: str) -> int:
    """Parse a Spark size string, such as ``64MB``, into bytes."""
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * _BYTE_UNITS[unit]


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, or a negative value if disabled."""
    return parse_bytes(spark.conf.get("spark.sql.autoBroadcastJoinThreshold"))


def split_bytes(spark: SparkSession, total_bytes: int = 0) -> int:
    """Compute the input split size in bytes, using the same formula as Spark's file scans."""
    open_cost_bytes, max_partition_bytes = (
        parse_bytes(spark.conf.get(f"spark.sql.files.{name}"))
        for name in ("openCostInBytes", "maxPartitionBytes")
    )
    return min(
        max_partition_bytes,
        max(open_cost_bytes, total_bytes // spark.sparkContext.defaultParallelism, 1),
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config value, unless the session already sets it."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def create_small_table(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of model coefficients, via Arrow to avoid Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
    return df.coalesce(1)


def create_names_table(
    spark: SparkSession, names: Iterable[str], column: str
) -> DataFrame:
    """Create a single-column DataFrame of names, so reports can list those that have no data."""
    return create_small_table(spark, ((name,) for name in names), f"{column} string")


def run_in_parallel(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int = 0
) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    A nonzero ``at_once`` limits concurrency, which never exceeds ``_MAX_PARALLEL_ACTIONS``.
    The actions inherit the caller's job group, so cancelling it cancels them too.
    """
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(
        min(at_once or len(actions), _MAX_PARALLEL_ACTIONS)
    ) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
