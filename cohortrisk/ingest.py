"""Ingest the raw tables configured in a settings file, from Parquet or the original source files."""

import posixpath
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrisk.errors import InputError
from cohortrisk.plans.deliveries import ingest_deliveries
from cohortrisk.plans.survey_batches import read_survey_file
from cohortrisk.session import run_in_parallel
from cohortrisk.settings import REPORT_FOLDER, Settings
from cohortrisk.sources import filesystem
from cohortrisk.sources.archive import scan_text_files
from cohortrisk.sources.tables import (
    REPORT_TABLES,
    SURVEY_TABLES,
    ReportTables,
    SurveyTables,
    table_path,
)


def _read_raw_lines(spark: SparkSession, settings: Settings) -> DataFrame:
    """Read the lines of the source text files without opening files from unselected quarters."""
    folder = settings.inputs[REPORT_FOLDER].rstrip("/")
    quarter_suffixes = ",".join(
        quarter[2:] for quarter in settings.parameters.quarters or ()
    )
    lines = scan_text_files(spark, folder, f"*{{{quarter_suffixes}}}.txt*")
    # The input folder may itself be a quarter folder, so include its name in the file paths.
    path_prefix = F.lit(f"{posixpath.basename(folder)}/")
    return lines.withColumn("file_path", F.concat(path_prefix, "file_path"))


def read_report_tables(spark: SparkSession, settings: Settings) -> ReportTables:
    """Read the four report tables, filtered to the configured quarters."""
    if REPORT_FOLDER in settings.inputs:
        lines = _read_raw_lines(spark, settings)
        tables = ingest_deliveries(lines, settings.output_folder, required=True)
    else:
        paths = (settings.inputs[name] for name in REPORT_TABLES)
        tables = ReportTables(*map(spark.read.parquet, paths))
    if settings.parameters.quarters is None:
        return tables
    quarter_filter = F.col("quarter_id").isin(list(settings.parameters.quarters))
    return ReportTables(*(df.where(quarter_filter) for df in tables))


def read_survey_tables(spark: SparkSession, settings: Settings) -> SurveyTables:
    """Read the three survey tables from SAS transport files or Parquet."""

    def read_input(name: str) -> DataFrame:
        path = settings.inputs[name]
        if path.lower().endswith(".xpt"):
            return read_survey_file(
                spark, path, name, settings.parameters.ignore_variable_case
            )
        return spark.read.parquet(path)

    return SurveyTables(*map(read_input, SURVEY_TABLES))


def import_tables(spark: SparkSession, settings_path: str, data_dir: str) -> None:
    """Write the configured inputs to ``data_dir`` as the raw Parquet tables that the jobs read.

    Existing tables are never overwritten.
    """
    settings = Settings.load(spark, settings_path)
    paths = [table_path(data_dir, name) for name in (*REPORT_TABLES, *SURVEY_TABLES)]
    if existing_paths := [path for path in paths if filesystem.exists(spark, path)]:
        raise InputError(f"Tables exist already: {', '.join(existing_paths)}")
    tables = (
        *read_report_tables(spark, settings),
        *read_survey_tables(spark, settings),
    )
    write_tasks = (
        partial(df.write.parquet, path) for df, path in zip(tables, paths, strict=True)
    )
    run_in_parallel(spark, *write_tasks)
