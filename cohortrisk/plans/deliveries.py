"""Validate quarterly folders of report files and ingest the usable ones into tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrisk.errors import InputError
from cohortrisk.functions.values import names_by_kind
from cohortrisk.operators.keyed import union_all
from cohortrisk.operators.ordering import with_position
from cohortrisk.plans.cases import DATE_COLUMNS, undelivered
from cohortrisk.plans.reports import LIST_COLUMNS
from cohortrisk.session import run_in_parallel
from cohortrisk.sources.archive import with_archived_line_numbers
from cohortrisk.sources.csv import write_csv
from cohortrisk.sources.outputs import read_partitions, replace_partitions, write_table
from cohortrisk.sources.report_files import (
    FILE_COLUMNS,
    index_files,
    known_column_exprs,
    malformed_lines,
    parse_lines,
    records,
    repartition_lines,
)
from cohortrisk.sources.tables import ReportTables
from cohortrisk.workspace import checkpoint

_OPTIONAL_DEMO_COLUMNS = (*DATE_COLUMNS, "rept_cod", "age_cod", "sex")
REQUIRED_COLUMNS = {
    "DEMO": [
        name for name in FILE_COLUMNS["DEMO"] if name not in _OPTIONAL_DEMO_COLUMNS
    ],
    **{kind.upper(): ["primaryid", *fields] for kind, fields in LIST_COLUMNS.items()},
}
_MAX_LINES_PER_FILE = 2**36
_LINEAGE_COLUMNS = ("file_path", "line_no", "file_kind", "status")


def inspect_files(lines_df: DataFrame) -> DataFrame:
    """Return ``index_files`` with per-file ``missing_columns`` and a per-folder ``usable`` flag.

    A folder is usable if it has all four file kinds and none is missing a required column.
    """
    missing_columns = F.array_except(
        names_by_kind("file_kind", REQUIRED_COLUMNS), "header"
    )
    valid_file_count_sql = "count_if(missing_columns = '') OVER (PARTITION BY folder)"
    return checkpoint(
        index_files(lines_df)
        .withColumn(
            "missing_columns", F.array_join(F.sort_array(missing_columns), ", ")
        )
        .withColumn(
            "usable", F.expr(f"{valid_file_count_sql} = {len(REQUIRED_COLUMNS)}")
        )
    )


def list_expected_files(files_df: DataFrame) -> DataFrame:
    """Return four rows per folder in ``inspect_files``: one per file kind, present or not."""
    missing_by_kind = F.map_from_entries(
        F.collect_list(F.struct("file_kind", "missing_columns"))
    )
    return (
        files_df.groupBy("folder", "usable")
        .agg(missing_by_kind.alias("found"))
        .withColumn("file_kind", F.explode(F.lit(list(REQUIRED_COLUMNS))))
        .selectExpr(
            "folder",
            "file_kind",
            "map_contains_key(found, file_kind) AS present",
            "found[file_kind] AS missing_columns",
            "usable",
        )
    )


def build_delivery_report(lines_df: DataFrame) -> DataFrame:
    """Return ``list_expected_files`` with each file's valid and malformed line counts."""
    files_df = inspect_files(lines_df)
    counts_df = (
        parse_lines(repartition_lines(lines_df), files_df)
        .groupBy("folder", "file_kind")
        .agg(F.count("*").alias("n"), F.expr("count_if(status = 'malformed') AS bad"))
    )
    return (
        list_expected_files(files_df)
        .join(counts_df, ["folder", "file_kind"], "left")
        .selectExpr(
            "folder",
            "file_kind",
            "present",
            "coalesce(n - bad, 0) AS n_rows",
            "coalesce(bad, 0) AS n_malformed",
            "missing_columns",
            "usable",
        )
    )


def ingest_deliveries(
    lines_df: DataFrame,
    output_dir: str,
    required: bool = False,
    archived: DataFrame | None = None,
) -> ReportTables:
    """Build the four report tables from usable folders. With ``required``, raise if there are none.

    Skipped folders and malformed lines are recorded under ``output_dir``. ``row_id`` is ordered by
    file path and line number. Rows from a file without a date column are exempt from that date's
    eligibility check. If the lines were restored from ``archived``, quarantined rows use the
    archived line numbers.
    """
    spark = lines_df.sparkSession
    files_df = inspect_files(lines_df)
    parsed, _ = run_in_parallel(
        spark,
        lambda: parse_lines(
            lines_df, with_position(files_df.where("usable"), ["file_path"])
        ),
        lambda: write_csv(
            list_expected_files(files_df).where("NOT usable"),
            f"{output_dir}/skipped_folders",
        ),
    )
    if required and files_df.where("usable").isEmpty():
        raise InputError(
            f"No quarter folder is complete; see {output_dir}/skipped_folders"
        )
    raw_dfs = run_in_parallel(
        spark, *(partial(_parse_file_kind, parsed, kind) for kind in FILE_COLUMNS)
    )
    malformed_df = malformed_lines(union_all(raw_dfs))
    if archived is not None:
        malformed_df = with_archived_line_numbers(malformed_df, archived)
    write_table(malformed_df, f"{output_dir}/quarantine")
    valid_dfs = (df.where("status != 'malformed'") for df in raw_dfs)
    return ReportTables(*(df.drop(*_LINEAGE_COLUMNS, "line_text") for df in valid_dfs))


def _parse_file_kind(parsed: DataFrame, kind: str) -> DataFrame:
    """Parse one file kind into a checkpointed raw table, retaining the text of malformed lines."""
    row_id_expr = f"position * {_MAX_LINES_PER_FILE} + line_no AS row_id"
    missing_date_flags = (
        f"places[{i}] = 0 AS {undelivered(name)}"
        for i, name in enumerate(FILE_COLUMNS[kind])
        if name in DATE_COLUMNS
    )
    line_text_expr = "IF(status = 'malformed', line_text, NULL) AS line_text"
    columns = [
        *_LINEAGE_COLUMNS,
        line_text_expr,
        "quarter_id",
        *known_column_exprs(kind),
        row_id_expr,
        *missing_date_flags,
    ]
    return checkpoint(parsed.where(F.col("file_kind") == kind).selectExpr(*columns))


def load_quarters(
    parsed: DataFrame, kind: str, quarters: Sequence[str], table_dir: str
) -> None:
    """Overwrite the given quarter partitions of one file kind's table and its quarantine table."""
    records_df = records(parsed, kind)
    malformed_df = malformed_lines(parsed.where(F.col("file_kind") == kind))
    run_in_parallel(
        parsed.sparkSession,
        lambda: replace_partitions(
            records_df, f"{table_dir}/rows", "quarter_id", quarters
        ),
        lambda: replace_partitions(
            malformed_df, f"{table_dir}/quarantine", "quarter_id", quarters
        ),
    )


def read_loaded_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the partitioned table written by ``load_quarters``."""
    return read_partitions(spark, f"{table_dir}/rows")
