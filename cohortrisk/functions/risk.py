"""The synthetic risk score, which is specific to this study and not a clinical measure."""

import string
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

LOW = "Low Risk"
MODERATE = "Moderate Risk"
HIGH = "High Risk"

# Weights of the scaled features, and the score thresholds between risk classes.
SCORE_WEIGHTS = {
    "health_score_normalized": 0.3,
    "weighted_ade_likelihood": 0.4,
    "weighted_avg_drug_risk": 0.3,
}
CLASS_THRESHOLDS = (0.33, 0.66)


def evidence_weight(n_reports: Column, max_reports: Column) -> Column:
    """Weight a stratum by its log report count, scaled so the largest stratum has weight 1."""
    return F.try_divide(F.log1p(n_reports), F.log1p(max_reports))


def risk_score(weights: dict[str, float] = SCORE_WEIGHTS) -> Column:
    """Return the weighted sum of the named columns, or null if any of them is null."""
    return reduce(add, (F.col(name) * weight for name, weight in weights.items()))


def normalize_label(label: Column) -> Column:
    """Trim and title-case a class label to match the format the classifiers expect."""
    return F.initcap(F.btrim(label, F.lit(string.whitespace)))


def risk_class(
    score: Column,
    cuts: tuple[float, float] = CLASS_THRESHOLDS,
    unscored: str | None = HIGH,
) -> Column:
    """Map a score to a risk class. A null score defaults to high risk."""
    return (
        F.when(score < cuts[0], LOW)
        .when(score < cuts[1], MODERATE)
        .when(score >= cuts[1], HIGH)
        .otherwise(unscored)
    )
