"""Report statistics per stratum (age group and polypharmacy band).

The adjusted statistics exclude every report whose drug list is flagged for a high score. A
report's score depends only on its drug list, so filtering on the report's own score is
equivalent and avoids a join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortrisk.functions.bands import STRATUM
from cohortrisk.functions.estimates import wilson_interval
from cohortrisk.operators.scaling import attach_statistics
from cohortrisk.workspace import checkpoint_summary

# Reports with a drug score above this are excluded from the adjusted statistics.
EXCLUSION_THRESHOLD = 0.2
SWEEP_THRESHOLDS = (0.005, 0.010592, 0.02, 0.2, 1.0)


def _figures(predicate: str, count_col: str, suffix: str = "") -> list[str]:
    """Build SQL for the count, event rate and mean score of reports matching ``predicate``.

    Scores are summed as decimals so that the result does not depend on row order. With
    doubles, equal means could differ in the last bit, which min-max scaling would amplify.
    """
    count_sql = f"count_if({predicate})"
    total_score_sql = (
        f"sum(CAST(drug_risk_score AS DECIMAL(38, 24))) FILTER (WHERE {predicate})"
    )
    return [
        f"{count_sql} AS {count_col}",
        f"try_divide(count_if({predicate} AND has_event), {count_sql}) AS ade_likelihood{suffix}",
        f"double(try_divide({total_score_sql}, {count_sql})) AS avg_drug_risk{suffix}",
    ]


def compute_stratum_statistics(
    reports_df: DataFrame,
    by: Sequence[str] = (),
    threshold: float = EXCLUSION_THRESHOLD,
) -> DataFrame:
    """Compute unadjusted and adjusted statistics per stratum in a single pass.

    Returns at most twelve rows per group. ``reports_df`` must have ``has_event`` and
    ``drug_risk_score``. ``confidence`` counts all reports in a stratum and ``n_reports`` counts
    those included in the adjusted statistics, which are null if no reports qualify.
    """
    unadjusted_aggs = _figures("true", "confidence")
    adjusted_aggs = _figures(
        f"drug_risk_score <= {threshold}D", "n_reports", "_adjusted"
    )
    return reports_df.groupBy(*by, *STRATUM).agg(
        *map(F.expr, unadjusted_aggs + adjusted_aggs)
    )


def sweep_exclusion_thresholds(
    reports_df: DataFrame, thresholds: Sequence[float] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Compute stratum statistics for each exclusion threshold, numbering thresholds from 1."""
    struct_exprs = (
        f"struct({threshold_no} AS threshold_no, {threshold}D AS threshold, {', '.join(STRATUM)},"
        f" {', '.join(_figures(f'drug_risk_score <= {threshold}D', 'n_reports'))})"
        for threshold_no, threshold in enumerate(thresholds, 1)
    )
    sweep_df = reports_df.groupBy(*STRATUM).agg(
        F.expr(f"array({', '.join(struct_exprs)}) AS trials")
    )
    return sweep_df.select(F.inline("trials"))


def compute_rate_intervals(reports_df: DataFrame) -> DataFrame:
    """Compare each stratum's event rate and 95% confidence interval with the overall rate.

    ``stands_out`` is true if the interval excludes the overall rate. Labelling min-max scales
    the stratum rates to [0, 1], even when they differ only by chance.
    """
    counts_df = checkpoint_summary(
        reports_df.groupBy(*STRATUM).agg(
            F.count("*").alias("n_reports"), F.count_if("has_event").alias("n_events")
        )
    )
    overall_df = counts_df.selectExpr("sum(n_events) / sum(n_reports) AS overall_rate")
    rate = F.col("n_events") / F.col("n_reports")
    ci_low, ci_high = wilson_interval(rate, F.col("n_reports"))
    rates_df = counts_df.withColumns(
        {"ade_likelihood": rate, "rate_low": ci_low, "rate_high": ci_high}
    )
    is_significant = F.expr("overall_rate NOT BETWEEN rate_low AND rate_high")
    return attach_statistics(rates_df, overall_df).withColumn(
        "stands_out", is_significant
    )
