"""Streaming jobs that ingest raw table files as they arrive.

Each call processes all available files and returns the cumulative result. Rerunning with the
same ``output_dir`` reads only the files added since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortrisk.jobs.inputs import job_folder, load_participants_and_strata
from cohortrisk.plans.mentions import aggregate_per_report, build_report_mentions
from cohortrisk.sources.tables import load_report_tables, stream_table
from cohortrisk.streaming.cases import LatestCases
from cohortrisk.streaming.drugs import DrugRollUp, DrugShares
from cohortrisk.streaming.labels import ParticipantLabels
from cohortrisk.streaming.outcomes import StratumEventRates
from cohortrisk.streaming.report_files import ReportFileLoader

_BATCH_BYTES_PER_CORE = 256 * 2**20


def _read_table_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Stream a table in micro-batches sized to the cluster, so a backlog is read incrementally."""
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return stream_table(spark, data_dir, table, batch_bytes)


def stream_report_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each report file exactly once and return the totals per quarter and kind."""
    job = ReportFileLoader(spark, job_folder(spark, output_dir, "stream_report_files"))
    # No batch size limit: it could put a report file's lines and header in different batches.
    return job.catch_up(stream_table(spark, data_dir, "report_lines"))


def stream_latest_cases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the best version of each domestic case as versions arrive out of order."""
    job = LatestCases(spark, job_folder(spark, output_dir, "stream_latest_cases"))
    return job.catch_up(_read_table_stream(spark, data_dir, "report_demo"))


def stream_drug_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each report's drug list and polypharmacy band as its drug rows arrive."""
    job = DrugRollUp(spark, job_folder(spark, output_dir, "stream_drug_rollup"))
    return job.catch_up(_read_table_stream(spark, data_dir, "report_drug"))


def stream_drug_shares(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each drug's share of quarterly mentions and flag any above the high-risk threshold."""
    job = DrugShares(spark, job_folder(spark, output_dir, "stream_drug_shares"))
    return job.catch_up(_read_table_stream(spark, data_dir, "report_drug"))


def stream_stratum_event_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each stratum's adverse event rate as outcomes arrive for the cleaned reports."""
    job = StratumEventRates(
        spark, job_folder(spark, output_dir, "stream_stratum_event_rates")
    )
    if not job.frozen:
        job.freeze(
            aggregate_per_report(
                build_report_mentions(load_report_tables(spark, data_dir))
            )
        )
    return job.catch_up(_read_table_stream(spark, data_dir, "report_outc"))


def stream_label_participants(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute a risk score per incoming prescription answer using frozen statistics and scaling."""
    job = ParticipantLabels(
        spark, job_folder(spark, output_dir, "stream_label_participants")
    )
    if not job.frozen:
        job.freeze(*load_participants_and_strata(spark, data_dir))
    return job.catch_up(_read_table_stream(spark, data_dir, "survey_rx"))
