"""Readers for the raw report and survey tables, stored as ``<folder>/<name>.parquet``."""

from collections.abc import Iterable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cohortrisk.errors import InputError
from cohortrisk.functions.values import missing_to_null
from cohortrisk.session import run_in_parallel
from cohortrisk.sources import filesystem

REPORT_TABLES = ("report_demo", "report_drug", "report_reac", "report_outc")
SURVEY_TABLES = ("survey_demo", "survey_conditions", "survey_rx")


class ReportTables(NamedTuple):
    """Raw adverse event tables: report versions, drugs, reactions and outcomes."""

    demo: DataFrame
    drug: DataFrame
    reac: DataFrame
    outc: DataFrame


class SurveyTables(NamedTuple):
    """Health survey tables: demographics, medical conditions and prescription counts."""

    demo: DataFrame
    conditions: DataFrame
    rx: DataFrame


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def require_paths(spark: SparkSession, paths: Iterable[str]) -> None:
    """Raise ``InputError`` listing any paths that do not exist."""
    missing = [path for path in paths if not filesystem.exists(spark, path)]
    if missing:
        raise InputError(f"Input not found: {', '.join(missing)}")


def require_columns(df: DataFrame, table_name: str, columns: Iterable[str]) -> None:
    """Raise ``InputError`` listing any required columns missing from ``df``."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise InputError(f"{table_name} lacks required columns: {', '.join(missing)}")


def select_keyed_details(
    df: DataFrame, kind: str, fields: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Select rows of detail table ``kind`` that have a ``primaryid``, with missing values as null."""
    columns = ("row_id", *group_cols, "primaryid", *fields)
    require_columns(df, f"report_{kind}", columns)
    return missing_to_null(df, columns, keep=group_cols).where("primaryid IS NOT NULL")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a raw table, or raise ``InputError`` if it does not exist."""
    path = table_path(data_dir, name)
    require_paths(spark, [path])
    return spark.read.parquet(path)


def load_optional_table(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame | None:
    """Load a raw table, or return ``None`` if it does not exist."""
    path = table_path(data_dir, name)
    return spark.read.parquet(path) if filesystem.exists(spark, path) else None


def load_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Load tables into a dict keyed by name, listing their files in parallel."""
    loaders = {name: partial(load_table, spark, data_dir, name) for name in names}
    return dict(zip(loaders, run_in_parallel(spark, *loaders.values()), strict=True))


def load_report_tables(spark: SparkSession, data_dir: str) -> ReportTables:
    return ReportTables(*load_tables(spark, data_dir, REPORT_TABLES).values())


def load_survey_tables(spark: SparkSession, data_dir: str) -> SurveyTables:
    return SurveyTables(*load_tables(spark, data_dir, SURVEY_TABLES).values())


def stream_table(
    spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream, starting with existing files and picking up new ones.

    If ``bytes_per_batch`` is not set, each micro-batch processes all available files.
    """
    reader = spark.readStream.schema(load_table(spark, data_dir, name).schema)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    # Raise maxFileAge so old files are never skipped. The braces make the path a glob, which
    # unlike a plain path can match a single file as well as a folder.
    return reader.option("maxFileAge", "36500d").parquet(
        table_path(data_dir, f"{{{name}}}")
    )
