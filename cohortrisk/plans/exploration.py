"""Exploratory analysis tables for the labelled cohort."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortrisk.functions.bands import STRATUM
from cohortrisk.operators.distributions import compute_pairwise_histograms
from cohortrisk.operators.keyed import compute_category_shares
from cohortrisk.operators.profiling import fill_counts
from cohortrisk.plans.labelling import NUMERIC_COLUMNS

TARGET_COLUMN = "composite_risk"
EXPLANATORY_VARIABLES = (
    "health_score",
    "ade_likelihood",
    "avg_drug_risk",
    "confidence",
)

# Variables included in each type of plot.
KEY_VARIABLES = (*EXPLANATORY_VARIABLES, TARGET_COLUMN)
DENSITY_VARIABLES = (TARGET_COLUMN, "health_score", "ade_likelihood", "avg_drug_risk")
BOX_VARIABLES = (TARGET_COLUMN, "avg_drug_risk")
GRID_VARIABLES = (TARGET_COLUMN, "ade_likelihood", "avg_drug_risk", "health_score")


def preview(enriched: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` participants, ordered by ID."""
    return enriched.orderBy("participant_id").limit(n)


def compute_band_shares(participants: DataFrame) -> DataFrame:
    """Compute and rank the share of participants in each age group and each polypharmacy band."""
    bands = participants.unpivot([], list(STRATUM), "variable_name", "category")
    shares = compute_category_shares(
        bands, "variable_name", "category", "n_participants"
    )
    rank_window = Window.partitionBy("variable_name").orderBy(
        F.desc("share"), "category"
    )
    return shares.withColumn("share_rank", F.row_number().over(rank_window))


def compute_stratum_means(enriched: DataFrame) -> DataFrame:
    """Compute each stratum's size and its mean risk score, event rate and report count."""
    means = (
        F.avg(name).alias(f"mean_{name}")
        for name in (TARGET_COLUMN, "ade_likelihood", "confidence")
    )
    return enriched.groupBy(*STRATUM).agg(F.count("*").alias("n_participants"), *means)


def build_participant_grid(enriched: DataFrame) -> DataFrame:
    """Count participants per 2D histogram bin for each pair of ``GRID_VARIABLES``."""
    return compute_pairwise_histograms(enriched, GRID_VARIABLES).withColumnRenamed(
        "n", "n_participants"
    )


def count_missing_features(enriched: DataFrame) -> DataFrame:
    """Count missing values per stratum and numeric column, and flag columns that have any."""
    return fill_counts(enriched.select(*STRATUM, *NUMERIC_COLUMNS), STRATUM).selectExpr(
        *STRATUM,
        "column_name",
        "n_rows AS n_participants",
        "n_rows - n_filled AS n_missing",
        "any(n_filled < n_rows) OVER (PARTITION BY column_name) AS blocks_training",
    )


def build_overview(summary: DataFrame, correlations: DataFrame) -> DataFrame:
    """Join each numeric column's summary statistics to its correlation with the risk score."""
    target_correlations = correlations.where(
        F.col("y_name") == TARGET_COLUMN
    ).selectExpr("x_name AS column_name", "correlation AS risk_correlation")
    column_stats = summary.withColumnRenamed("variable_name", "column_name")
    return column_stats.join(F.broadcast(target_correlations), "column_name")
