"""Cleaning and auditing adverse event reports."""

from pyspark.sql import DataFrame, SparkSession

from cohortrisk.jobs.inputs import job_folder
from cohortrisk.plans import cases, quality, reports
from cohortrisk.sources.csv import read_csv, write_csv
from cohortrisk.sources.tables import load_report_tables, load_table, load_tables


def build_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build one cleaned row per report, with its drugs, reactions, outcomes and drug score.

    Writes ``reports`` as CSV.
    """
    cleaned_df = reports.clean_reports(load_report_tables(spark, data_dir))
    write_csv(cleaned_df, f"{job_folder(spark, output_dir, 'build_reports')}/reports")
    return cleaned_df


def reload_reports_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned reports to CSV and reload them with types, as the next stage does."""
    folder = f"{job_folder(spark, output_dir, 'reload_reports_csv')}/reports"
    write_csv(reports.clean_reports(load_report_tables(spark, data_dir)), folder)
    return read_csv(spark, folder)


def screen_report_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw report version with its years, age group and exclusion reason, if any."""
    demo_df = load_table(spark, data_dir, "report_demo")
    return cases.screen_versions(demo_df, ["row_id", *cases.DATE_COLUMNS, "age_group"])


def latest_domestic_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case's latest eligible version if its reporter and event are both in the US."""
    latest_df = cases.select_best_versions(load_table(spark, data_dir, "report_demo"))
    return latest_df.where("domestic").select("row_id", *cases.CASE_COLUMNS)


def roll_up_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each report's drug rows into lists of distinct values and a polypharmacy band."""
    return reports.roll_up_drugs(load_table(spark, data_dir, "report_drug"))


def roll_up_reactions_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each report's reactions and outcomes into lists and flag adverse events."""
    reactions_df, outcomes_df = load_tables(
        spark, data_dir, ["report_reac", "report_outc"]
    ).values()
    return reports.roll_up_reactions_outcomes(reactions_df, outcomes_df)


def report_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the report versions dropped by each cleaning rule and those retained, per quarter."""
    return quality.compute_attrition(load_report_tables(spark, data_dir))


def report_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count detail rows that are missing a key, orphaned, late-arriving or duplicated."""
    return quality.audit_referential_integrity(load_report_tables(spark, data_dir))


def suspected_duplicate_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cleaned reports that match another case on external id, patient and event year.

    Cleaning only deduplicates versions within a case id, so these are double-counted in the strata.
    """
    return quality.find_duplicate_cases(load_report_tables(spark, data_dir))


def report_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reported ages and weights that are box-plot outliers for their unit."""
    return quality.find_value_outliers(load_table(spark, data_dir, "report_demo"))


def age_unit_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count versions assigned to the wrong age group because the study ignores age units."""
    return quality.count_age_band_transitions(
        load_table(spark, data_dir, "report_demo")
    )
