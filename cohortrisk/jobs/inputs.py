"""Input loaders and output helpers shared across jobs."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortrisk.plans.cohort import select_cohort
from cohortrisk.plans.labelling import prepare_banded_participants, enrich
from cohortrisk.plans.mentions import build_scored_reports
from cohortrisk.plans.strata import compute_stratum_statistics
from cohortrisk.session import run_in_parallel
from cohortrisk.sources.csv import write_csv
from cohortrisk.sources.tables import (
    SurveyTables,
    load_report_tables,
    load_survey_tables,
)
from cohortrisk.workspace import checkpoint, checkpoint_summary, new_folder_path


def job_folder(spark: SparkSession, output_dir: str | None, job_name: str) -> str:
    """Return the job's output folder."""
    return (
        f"{str(output_dir).rstrip('/')}/{job_name}"
        if output_dir
        else new_folder_path(spark, job_name)
    )


def export(df: DataFrame, folder: str, columns: Sequence[str] = ("*",)) -> DataFrame:
    """Checkpoint ``df`` to avoid recomputation, write ``columns`` as CSV and return the checkpoint."""
    df = checkpoint(df)
    write_csv(df.select(*columns), folder)
    return df


def load_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unadjusted and adjusted statistics per stratum over all cleaned reports."""
    return compute_stratum_statistics(
        build_scored_reports(load_report_tables(spark, data_dir))
    )


def load_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the participants in the study's ethnic group."""
    return select_cohort(load_survey_tables(spark, data_dir))


def _select_study_participants(tables: SurveyTables) -> DataFrame:
    return prepare_banded_participants(select_cohort(tables))


def load_participants_and_strata(
    spark: SparkSession,
    data_dir: str,
    select_participants: Callable[
        [SurveyTables], DataFrame
    ] = _select_study_participants,
) -> list[DataFrame]:
    """Load the participants and compute the stratum statistics in parallel."""
    return run_in_parallel(
        spark,
        lambda: select_participants(load_survey_tables(spark, data_dir)),
        lambda: checkpoint_summary(load_strata(spark, data_dir)),
    )


def load_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labelled cohort. Re-reading the result costs one narrow scan and no shuffle."""
    return enrich(*load_participants_and_strata(spark, data_dir))
