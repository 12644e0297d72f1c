"""Join report statistics to participants and derive their risk score and class."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortrisk.functions.bands import STRATUM
from cohortrisk.functions.risk import (
    evidence_weight,
    risk_class,
    risk_score,
    normalize_label,
)
from cohortrisk.operators.keyed import compute_category_shares
from cohortrisk.operators.scaling import (
    attach_statistics,
    compute_min_max_bounds,
    min_max_scaled,
)
from cohortrisk.plans.cohort import YES, health_score, with_prescription_band
from cohortrisk.workspace import checkpoint

LABEL_COLUMN = "synthetic_risk"
FEATURES = (
    "confidence",
    "health_score_normalized",
    "ade_likelihood_normalized",
    "avg_drug_risk_normalized",
    "weighted_ade_likelihood",
    "weighted_avg_drug_risk",
)
NUMERIC_COLUMNS = (
    "health_score",
    "ade_likelihood",
    "avg_drug_risk",
    *FEATURES,
    "composite_risk",
)
ENRICHED_COLUMNS = ("participant_id", *STRATUM, *NUMERIC_COLUMNS, LABEL_COLUMN)
# Columns exported for modelling: no identifier, and no unscaled feature except the report count.
EXPORT_COLUMNS = (*STRATUM, *FEATURES, LABEL_COLUMN)

_SCALING_SOURCE_COLUMNS = {
    "health_score_normalized": "health_score",
    "ade_likelihood_normalized": "ade_likelihood_adjusted",
    "avg_drug_risk_normalized": "avg_drug_risk_adjusted",
}
_MIN_MAX_COLUMNS = (*_SCALING_SOURCE_COLUMNS.values(), "confidence")


def prepare_banded_participants(cohort: DataFrame, *extra_columns: str) -> DataFrame:
    """Band the cohort and checkpoint the columns needed for labelling, which reads them twice."""
    banded = with_prescription_band(cohort)
    return checkpoint(
        banded.select("participant_id", *STRATUM, "health_score", *extra_columns)
    )


def attach_stratum_statistics(participants: DataFrame, strata: DataFrame) -> DataFrame:
    """Left-join stratum statistics to participants, leaving nulls for strata with no reports.

    There are at most twelve strata, so they are broadcast.
    """
    return participants.join(
        F.broadcast(strata.drop("n_reports")), list(STRATUM), "left"
    )


def compute_scaling_bounds(features: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute min-max bounds for feature scaling. Strata without participants are excluded."""
    return compute_min_max_bounds(features, _MIN_MAX_COLUMNS, by)


def with_risk(features: DataFrame) -> DataFrame:
    """Derive ``composite_risk`` and the risk class from the scaled features."""
    scored = features.withColumn("composite_risk", risk_score())
    return scored.withColumn(
        LABEL_COLUMN, normalize_label(risk_class(F.col("composite_risk")))
    )


def score_participants(
    features: DataFrame, bounds: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Scale and weight the features by the given bounds, and add the score and class.

    Scaling uses the adjusted statistics, while weighting uses the unadjusted report count.
    """
    weight = evidence_weight(F.col("confidence"), F.col("confidence_max"))
    weighted_columns = {
        "weighted_ade_likelihood": F.col("ade_likelihood_normalized") * weight,
        "weighted_avg_drug_risk": F.col("avg_drug_risk_normalized") * weight,
    }
    return with_risk(
        attach_statistics(features, bounds, by)
        .withColumns(
            {
                name: min_max_scaled(source)
                for name, source in _SCALING_SOURCE_COLUMNS.items()
            }
        )
        .withColumns(weighted_columns)
    )


def enrich(
    participants: DataFrame, strata: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Label the output of ``prepare_banded_participants``.

    With ``by``, each group is scaled independently. The number of groups should be small.
    """
    features = attach_stratum_statistics(participants, strata)
    return score_participants(
        features, compute_scaling_bounds(features, by), by
    ).select(*by, *ENRICHED_COLUMNS)


def compute_class_shares_by_group(
    participants: DataFrame, strata: DataFrame, group_column: str
) -> DataFrame:
    """Compute the class distribution per group, labelling each group as a separate cohort."""
    shares = compute_category_shares(
        enrich(participants.dropna(subset=[group_column]), strata, [group_column]),
        group_column,
        LABEL_COLUMN,
        "n_participants",
        F.expr("count_if(composite_risk IS NULL) AS n_unscored"),
        F.avg("composite_risk").alias("mean_risk"),
    )
    return shares.select(
        group_column, LABEL_COLUMN, "n_participants", "share", "n_unscored", "mean_risk"
    )


def with_yes_score(cohort: DataFrame) -> DataFrame:
    """Add ``yes_score``, an alternative health score that counts "yes" answers."""
    return cohort.withColumn("yes_score", health_score(cohort, YES))


def count_class_transitions(
    participants: DataFrame, strata: DataFrame, score_column: str
) -> DataFrame:
    """Count participants' risk class transitions when ``score_column`` replaces the health score."""
    features = attach_stratum_statistics(participants, strata)
    bounds = compute_min_max_bounds(features, [*_MIN_MAX_COLUMNS, score_column])
    relabelled = (
        score_participants(features, bounds)
        .withColumn("health_score_normalized", min_max_scaled(score_column))
        .withColumn("corrected_risk", risk_class(risk_score()))
    )
    return compute_category_shares(
        relabelled, LABEL_COLUMN, "corrected_risk", "n_participants"
    )
