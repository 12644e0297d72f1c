"""Jobs for drug name normalisation, drug scoring and co-occurrence analysis."""

from pyspark.sql import DataFrame, SparkSession

from cohortrisk.jobs.inputs import job_folder
from cohortrisk.plans import drugs, ingredients, interactions, reactions
from cohortrisk.plans.mentions import compute_mention_shares, build_report_mentions
from cohortrisk.sources.outputs import read_table, write_table
from cohortrisk.sources.tables import load_report_tables, load_table


def normalize_drug_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the name in every drug row, converting combination products to lists."""
    return drugs.normalized_names(
        load_table(spark, data_dir, "report_drug"), ["row_id"]
    )


def match_drug_ingredients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match each drug token to its active ingredient, allowing for typos, salts and strengths.

    Writes the ``dictionary`` table.
    """
    folder = f"{job_folder(spark, output_dir, 'match_drug_ingredients')}/dictionary"
    drug_df = load_table(spark, data_dir, "report_drug")
    write_table(ingredients.build_ingredient_dictionary(drug_df), folder)
    return read_table(spark, folder)


def drug_mention_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the drug score table: each token's share of all drug mentions in the cleaned reports."""
    return compute_mention_shares(
        build_report_mentions(load_report_tables(spark, data_dir))
    ).table


def flagged_drug_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drug lists excluded from the adjusted statistics, with their report counts."""
    return drugs.find_high_risk_drug_lists(load_report_tables(spark, data_dir))


def drug_event_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each drug's frequency-based score and serious outcome rate."""
    return drugs.compute_event_rates(load_report_tables(spark, data_dir))


def top_drugs_per_stratum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most mentioned drugs in each stratum, which drive its mean drug score."""
    return drugs.find_top_drugs_per_stratum(load_report_tables(spark, data_dir))


def top_reactions_per_drug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequently reported reactions for each drug."""
    return reactions.find_top_reactions(load_report_tables(spark, data_dir))


def drug_reaction_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect disproportionately reported drug-reaction pairs for review.

    A drug's most frequent reactions tend to be common across all drugs, so each pair is
    compared with all other cleaned reports instead.
    """
    return reactions.compute_disproportionality(load_report_tables(spark, data_dir))


def drug_interaction_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute serious outcome rates for co-reported drug pairs: with both, either one and neither."""
    return interactions.compute_interaction_contrasts(
        load_report_tables(spark, data_dir)
    )


def drug_count_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports that move to a lower polypharmacy band without duplicate and empty tokens."""
    return drugs.count_distinct_drug_transitions(load_report_tables(spark, data_dir))


def ingredient_count_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports whose polypharmacy band changes when based on active ingredients.

    The study counts names, so two strengths of one drug count twice and a branded combination
    counts once.
    """
    return drugs.count_ingredient_transitions(load_report_tables(spark, data_dir))


def approx_frequent_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drugs above the high-risk share of all raw rows, without counting rare names."""
    return drugs.find_frequent_tokens(load_table(spark, data_dir, "report_drug"))


def approx_cases_per_drug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct case count for each drug, per quarter and overall."""
    return drugs.estimate_distinct_cases(load_table(spark, data_dir, "report_drug"))
