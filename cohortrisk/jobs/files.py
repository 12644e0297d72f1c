"""Jobs that read, validate and load source files."""

from pyspark.sql import DataFrame, SparkSession

from cohortrisk.jobs.inputs import export, job_folder
from cohortrisk.plans import deliveries, survey_batches
from cohortrisk.plans.incremental import list_quarters
from cohortrisk.plans.reports import clean_reports
from cohortrisk.sources.archive import restore_binary_files, restore_text_files
from cohortrisk.sources.csv import write_csv
from cohortrisk.sources.outputs import write_table
from cohortrisk.sources.report_files import (
    index_files,
    malformed_lines,
    parse_lines,
    repartition_lines,
)
from cohortrisk.sources.tables import load_table
from cohortrisk.sources.transport import decode_values, describe_files
from cohortrisk.workspace import checkpoint


def read_report_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse every line of the report files into fields, using each file's header.

    Writes malformed lines to ``quarantine``.
    """
    lines = load_table(spark, data_dir, "report_lines")
    parsed = parse_lines(repartition_lines(lines), index_files(lines))
    folder = job_folder(spark, output_dir, "read_report_files")
    write_table(malformed_lines(parsed), f"{folder}/quarantine")
    lineage_cols = ("file_path", "line_no", "file_kind", "quarter_id")
    return parsed.select(*lineage_cols, "status", "field_values")


def check_report_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each quarter folder for its four files and required columns, and report line counts."""
    return deliveries.build_delivery_report(load_table(spark, data_dir, "report_lines"))


def load_drug_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the drug files from all quarters into one table, matching columns by name.

    The latest quarter can still receive upstream corrections, so it is then reloaded, overwriting
    only that partition. Writes ``rows`` and ``quarantine``, both partitioned by quarter.
    """
    lines = load_table(spark, data_dir, "report_lines")
    files = checkpoint(index_files(lines).where("file_kind = 'DRUG'"))
    parsed = parse_lines(repartition_lines(lines), files)
    quarters = list_quarters(files)
    folder = job_folder(spark, output_dir, "load_drug_files")
    deliveries.load_quarters(parsed, "DRUG", quarters, folder)
    deliveries.load_quarters(parsed, "DRUG", quarters[-1:], folder)
    return deliveries.read_loaded_table(spark, folder)


def build_reports_from_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the cleaned reports from quarter folders of dollar-delimited text files.

    Restores the archived files to ``deliveries`` and reads them from there. Writes ``reports``,
    ``skipped_folders`` and ``quarantine``.
    """
    folder = job_folder(spark, output_dir, "build_reports_from_files")
    archived = load_table(spark, data_dir, "report_lines")
    lines = restore_text_files(archived, f"{folder}/deliveries")
    cleaned = clean_reports(
        deliveries.ingest_deliveries(lines, folder, archived=archived)
    )
    write_csv(cleaned, f"{folder}/reports")
    return cleaned


def read_survey_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode every value in the SAS transport files, using each file's header.

    Writes the path and error of each unreadable file to ``unreadable_files``.
    """
    files = load_table(spark, data_dir, "survey_files")
    unreadable = (
        describe_files(files)
        .where("problem IS NOT NULL")
        .select("file_path", "problem")
    )
    write_csv(
        unreadable,
        f"{job_folder(spark, output_dir, 'read_survey_files')}/unreadable_files",
    )
    return decode_values(files)


def check_survey_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each batch of survey files is usable and which conditions it is missing."""
    batches = survey_batches.inspect_batches(
        load_table(spark, data_dir, "survey_files")
    )
    return survey_batches.build_batch_report(batches)


def build_cohort_from_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each batch's cohort from its SAS transport files.

    Restores the archived files to ``deliveries`` and reads them from there. Writes ``cohort``
    and ``skipped_batches``.
    """
    folder = job_folder(spark, output_dir, "build_cohort_from_files")
    archived = load_table(spark, data_dir, "survey_files")
    files = restore_binary_files(archived, f"{folder}/deliveries")
    batches = checkpoint(survey_batches.inspect_batches(files))
    skipped = survey_batches.build_batch_report(batches).where("status != 'usable'")
    write_csv(skipped, f"{folder}/skipped_batches")
    return export(
        survey_batches.select_cohort_per_batch(files, batches), f"{folder}/cohort"
    )
