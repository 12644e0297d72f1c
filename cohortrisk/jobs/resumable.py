"""Stateful batch jobs that resume when rerun with the same ``output_dir``."""

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from cohortrisk.jobs.inputs import job_folder
from cohortrisk.plans.incremental import CaseStore, ReportStore, list_quarters
from cohortrisk.sources import filesystem
from cohortrisk.sources.tables import (
    REPORT_TABLES,
    SURVEY_TABLES,
    load_report_tables,
    load_table,
    table_path,
)
from cohortrisk.study import run_study


def upsert_case_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each quarter into the table of best case versions and return its change log."""
    demo_df = load_table(spark, data_dir, "report_demo")
    store = CaseStore(spark, job_folder(spark, output_dir, "upsert_case_versions"))
    store.apply(demo_df, list_quarters(demo_df))
    return store.change_log()


def refresh_reports_by_quarter(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored cleaned reports and return the changes per quarter."""
    tables = load_report_tables(spark, data_dir)
    store = ReportStore(
        spark, job_folder(spark, output_dir, "refresh_reports_by_quarter")
    )
    store.apply(tables, list_quarters(*tables))
    return store.history()


def run_risk_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Execute the study from raw tables to scored participants in two runs and list its stages.

    The first run stops once the cohort is labelled, and the second resumes from the saved
    outputs. To use a custom settings file, see ``cohortrisk.study.run_study``.
    """
    data_dir = filesystem.qualify_path(spark, str(data_dir))
    input_paths = {
        name: table_path(data_dir, name) for name in (*REPORT_TABLES, *SURVEY_TABLES)
    }
    folder = job_folder(spark, output_dir, "run_risk_study")
    settings_path = f"{folder}/settings-{uuid.uuid4().hex}.json"
    filesystem.write_text(
        spark, settings_path, json.dumps({"inputs": input_paths}, indent=2)
    )
    run_study(spark, settings_path, stop_after="enriched")
    return run_study(spark, settings_path)
