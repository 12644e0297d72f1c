"""Jobs that compute stratum statistics and join them to participants to derive risk labels."""

from pyspark.sql import DataFrame, SparkSession

from cohortrisk.functions.bands import STRATUM
from cohortrisk.jobs.inputs import (
    job_folder,
    load_participants_and_strata,
    load_enriched,
    load_strata,
)
from cohortrisk.plans import labelling, strata
from cohortrisk.plans.cohort import select_cohort
from cohortrisk.plans.mentions import (
    aggregate_per_report,
    build_report_mentions,
    build_scored_reports,
)
from cohortrisk.sources.csv import write_csv
from cohortrisk.sources.tables import SurveyTables, load_report_tables

_UNADJUSTED_COLUMNS = ("ade_likelihood", "avg_drug_risk", "confidence")
_ADJUSTED_COLUMNS = ("ade_likelihood_adjusted", "avg_drug_risk_adjusted")


def stratum_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of serious reports, mean drug score and report count per stratum."""
    return load_strata(spark, data_dir).select(*STRATUM, *_UNADJUSTED_COLUMNS)


def adjusted_stratum_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stratum statistics that exclude reports with a flagged drug list."""
    nonempty_strata_df = load_strata(spark, data_dir).where("n_reports > 0")
    return nonempty_strata_df.select(*STRATUM, "n_reports", *_ADJUSTED_COLUMNS)


def stratum_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stratum's event rate and 95% CI, flagging strata that differ from the rest."""
    reports_df = aggregate_per_report(
        build_report_mentions(load_report_tables(spark, data_dir))
    )
    return strata.compute_rate_intervals(reports_df)


def quarterly_stratum_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stratum statistics independently for each quarter, for comparison over time."""
    group_columns = ["quarter_id"]
    reports_df = build_scored_reports(
        load_report_tables(spark, data_dir), group_columns
    )
    return strata.compute_stratum_statistics(reports_df, group_columns).select(
        *group_columns, *STRATUM, *_UNADJUSTED_COLUMNS
    )


def exclusion_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stratum statistics at several drug score thresholds, excluding reports above each."""
    return strata.sweep_exclusion_thresholds(
        build_scored_reports(load_report_tables(spark, data_dir))
    )


def attach_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each participant to the unadjusted and adjusted report statistics of their stratum."""
    joined_df = labelling.attach_stratum_statistics(
        *load_participants_and_strata(spark, data_dir)
    )
    return joined_df.select(
        "participant_id",
        *STRATUM,
        "health_score",
        *_UNADJUSTED_COLUMNS,
        *_ADJUSTED_COLUMNS,
    )


def enrich_cohort(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich each participant with scaled and weighted features, a risk score and a risk class.

    Writes the modelling columns to the ``enriched`` CSV.
    """
    enriched_df = load_enriched(spark, data_dir)
    folder = job_folder(spark, output_dir, "enrich_cohort")
    write_csv(enriched_df.select(*labelling.EXPORT_COLUMNS), f"{folder}/enriched")
    return enriched_df


def risk_by_ethnicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the risk class distribution with each ethnic group labelled as a separate cohort."""

    def prepare_all_participants(tables: SurveyTables) -> DataFrame:
        return labelling.prepare_banded_participants(
            select_cohort(tables, None), "ethnicity_detailed"
        )

    participants_df, stratum_stats_df = load_participants_and_strata(
        spark, data_dir, prepare_all_participants
    )
    return labelling.compute_class_shares_by_group(
        participants_df, stratum_stats_df, "ethnicity_detailed"
    )


def answer_code_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count risk class transitions when the health score counts "yes" instead of "no" answers."""

    def prepare_with_yes_score(tables: SurveyTables) -> DataFrame:
        cohort_df = labelling.with_yes_score(select_cohort(tables))
        return labelling.prepare_banded_participants(cohort_df, "yes_score")

    return labelling.count_class_transitions(
        *load_participants_and_strata(spark, data_dir, prepare_with_yes_score),
        "yes_score",
    )
