"""Jobs that build and analyse the health-survey cohort."""

from pyspark.sql import DataFrame, SparkSession

from cohortrisk.jobs.inputs import export, job_folder, load_cohort
from cohortrisk.plans import cohort, exploration, prevalence
from cohortrisk.sources.tables import (
    load_optional_table,
    load_survey_tables,
    load_table,
)


def build_cohort(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one row per participant in the study's ethnic group, with conditions and health score.

    Writes ``cohort`` as CSV.
    """
    folder = job_folder(spark, output_dir, "build_cohort")
    return export(load_cohort(spark, data_dir), f"{folder}/cohort")


def health_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each participant's sixteen named condition responses and weighted health score."""
    return cohort.health_scores(load_table(spark, data_dir, "survey_conditions"))


def survey_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return participants of all ethnic groups, with their health score and both stratum bands."""
    all_participants = cohort.select_cohort(
        load_survey_tables(spark, data_dir), ethnicities=None
    )
    return cohort.with_prescription_band(all_participants).select(
        "participant_id",
        "ethnicity_detailed",
        "age_group",
        "num_presc_taken",
        "polypharmacy_risk",
        "health_score",
    )


def condition_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each condition's prevalence by ethnic group using the survey's sampling weights.

    The study itself is unweighted, so this shows how much it differs from the population.
    Standard errors account for the strata and clusters in ``survey_design``, if that table exists.
    """
    design = load_optional_table(spark, data_dir, "survey_design")
    return prevalence.condition_prevalence(
        load_survey_tables(spark, data_dir), design=design
    )


def cohort_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure imbalance as the share of the cohort in each age group and polypharmacy band."""
    return exploration.compute_band_shares(
        cohort.with_prescription_band(load_cohort(spark, data_dir))
    )
