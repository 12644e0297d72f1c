"""Test helpers for comparing results, running the jobs' SQL statements and injecting failures."""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, suppress
from pathlib import Path
from unittest import mock

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from cohortrisk.jobs import sql
from cohortrisk.sources import filesystem


def run_sql(name: str, data_dir: str, reports_where: str = "true") -> pa.Table:
    """Run a named SQL statement in DuckDB, optionally filtering the report tables."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            should_filter = (
                path.stem.startswith("report_") and path.stem != "report_lines"
            )
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'"
                f" WHERE {reports_where if should_filter else 'true'}"
            )
        return pa.table(connection.sql(sql.build_statement(name)))


def sql_frame(name: str, data_dir: str) -> pd.DataFrame:
    return run_sql(name, data_dir).to_pandas()


def collect_rows(table: DataFrame | pa.Table | Iterable) -> list[tuple]:
    if isinstance(table, DataFrame):
        return [tuple(row) for row in table.collect()]
    if isinstance(table, pa.Table):
        return [tuple(row.values()) for row in table.to_pylist()]
    return [tuple(row) for row in table]


def _is_close(left, right) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right and type(left) is type(right)


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [f"{value:.6e}" for value in row if isinstance(value, float)]


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match, ignoring order. Floats must agree to nine significant digits."""
    actual_rows, expected_rows = (
        sorted(collect_rows(table), key=_sort_key) for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row
        ), f"found {actual_row}, wanted {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(result: DataFrame, name: str, data_dir: str) -> None:
    expected = run_sql(name, data_dir)
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stored_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame that is checkpointed or written, in any thread."""
    plans = []
    checkpoint = ClassicDataFrame.checkpoint
    write = ClassicDataFrame.write.fget

    def capture_plan(method: Callable) -> Callable:
        def wrapper(df: DataFrame):
            plans.append(physical_plan(df))
            return method(df)

        return wrapper

    patches = {
        "checkpoint": capture_plan(checkpoint),
        "write": property(capture_plan(write)),
    }
    with mock.patch.multiple(ClassicDataFrame, **patches):
        yield plans


@contextmanager
def opened_files(folder: Path) -> Iterator[set[Path]]:
    """Capture every Parquet file under `folder` that is passed to Spark's reader."""
    files = set()
    read_parquet = DataFrameReader.parquet

    def record_and_read(reader: DataFrameReader, *paths: str) -> DataFrame:
        matching_paths = (
            Path(path) for path in paths if Path(path).is_relative_to(folder)
        )
        files.update(file for path in matching_paths for file in parquet_files(path))
        return read_parquet(reader, *paths)

    with mock.patch.object(DataFrameReader, "parquet", record_and_read):
        yield files


def parquet_files(folder: Path) -> set[Path]:
    return set(folder.rglob("part-*.parquet"))


def total_file_size(files: Iterable[Path]) -> int:
    return sum(file.stat().st_size for file in files)


def shuffled_bytes(spark, action: Callable[[], object]) -> int:
    """Run `action` and return the total size in bytes of the new shuffle files."""
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def get_shuffle_file_sizes() -> dict[Path, int]:
        sizes = {}
        for file in (
            file
            for folder in local_dirs
            for file in Path(folder).glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
        return sizes

    existing_files = get_shuffle_file_sizes()
    action()
    return sum(
        size
        for file, size in get_shuffle_file_sizes().items()
        if file not in existing_files
    )


def max_partition_size(df: DataFrame) -> int:
    sizes = (
        df.select(F.spark_partition_id().alias("partition"))
        .groupBy("partition")
        .count()
    )
    return max(size for _, size in sizes.collect())


def simulate_executor_loss(spark) -> None:
    """Discard shuffle outputs and cached RDD blocks, as Spark does on executor loss."""
    spark_env = spark._jsc.sc().env()
    block_manager = spark_env.blockManager()
    spark_env.mapOutputTracker().removeOutputsOnHost(
        block_manager.blockManagerId().host()
    )
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        block_manager.master().removeRdd(rdd_id, True)


class InjectedFailure(Exception):
    """A failure injected by a test."""


def fail_before_commit(path_part: str):
    """Return a context manager that fails matching outputs after the data write but before commit."""
    write_text = filesystem.write_text

    def write_unless_matching(spark, path: str, text: str) -> None:
        if path_part in path:
            raise InjectedFailure(path)
        write_text(spark, path, text)

    return mock.patch.object(filesystem, "write_text", write_unless_matching)
