"""Prepare classifier training and test data from the labelled cohort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortrisk.functions.randomness import SEED
from cohortrisk.functions.risk import MODERATE
from cohortrisk.functions.values import quoted
from cohortrisk.operators.sampling import add_gaussian_noise, resample_classes
from cohortrisk.operators.splits import with_ordered_folds
from cohortrisk.plans.labelling import EXPORT_COLUMNS, FEATURES, LABEL_COLUMN, with_risk

PARTICIPANT_KEY = ("participant_id",)
TRAINING_KEY = ("source_risk", "draw_no")
# Features that receive Gaussian noise. The weighted event rate is excluded.
NOISY_FEATURES = (
    "health_score_normalized",
    "ade_likelihood_normalized",
    "avg_drug_risk_normalized",
    "weighted_avg_drug_risk",
)


def with_noise(enriched_df: DataFrame, seed: int = SEED) -> DataFrame:
    """Add Gaussian noise to each participant's ``NOISY_FEATURES``."""
    noisy_columns = {
        name: add_gaussian_noise(name, PARTICIPANT_KEY, seed=seed)
        for name in NOISY_FEATURES
    }
    return enriched_df.withColumns(noisy_columns)


def rebalance(
    enriched_df: DataFrame, anchor_class: str = MODERATE, seed: int = SEED
) -> DataFrame:
    """Build the training set by resampling the other classes, with noise, to the anchor's size.

    The anchor class is unchanged. Rows are relabelled after noise is added, so the classes are only
    approximately balanced. ``source_risk`` records the class that each row was sampled from.
    """
    resampled_df = resample_classes(
        enriched_df,
        LABEL_COLUMN,
        PARTICIPANT_KEY,
        anchor_class,
        keep_anchor=True,
        seed=seed,
    )
    is_anchor = F.col("source_risk") == anchor_class
    noisy_columns = {
        name: F.when(is_anchor, F.col(name)).otherwise(
            add_gaussian_noise(name, TRAINING_KEY, seed=seed)
        )
        for name in NOISY_FEATURES
    }
    relabelled_df = with_risk(
        resampled_df.withColumnRenamed(LABEL_COLUMN, "source_risk").withColumns(
            noisy_columns
        )
    )
    return relabelled_df.select(*TRAINING_KEY, "participant_id", *EXPORT_COLUMNS)


def _all_not_null_sql(columns: Sequence[str]) -> str:
    return " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns)


def filter_complete_rows(df: DataFrame, columns: Sequence[str] = FEATURES) -> DataFrame:
    """Return rows with no nulls in ``columns``, as required for model input."""
    return df.where(_all_not_null_sql(columns))


def filter_incomplete_rows(
    df: DataFrame, columns: Sequence[str] = FEATURES
) -> DataFrame:
    """Return rows with a null in any of ``columns``, which ``filter_complete_rows`` drops."""
    return df.where(f"NOT ({_all_not_null_sql(columns)})")


def assign_participant_folds(enriched_df: DataFrame) -> DataFrame:
    """Assign complete rows to consecutive folds by participant id, stratified by class."""
    return with_ordered_folds(
        filter_complete_rows(enriched_df), PARTICIPANT_KEY, [LABEL_COLUMN]
    )


def with_baseline_prediction(enriched_df: DataFrame) -> DataFrame:
    """Add a baseline ``predicted_risk`` that uses the polypharmacy band as the risk class."""
    return enriched_df.withColumn(
        "predicted_risk", F.expr("polypharmacy_risk || ' Risk'")
    )
