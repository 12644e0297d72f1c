"""Weighted proportions and their standard errors for a stratified cluster sample.

The variance is estimated by Taylor linearization, from the within-stratum variance of the cluster
totals of ``weight * (outcome - share)``. This is quadratic in the proportion, so its coefficients
are aggregated alongside the proportion, from clusters to strata to groups, in a single pass.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PRODUCTS = (("hits", "hits"), ("hits", "total"), ("total", "total"))


def _covariance(a: str, b: str) -> Column:
    """Estimate the covariance of two totals from the per-stratum sums over clusters."""
    within_stratum = f"(n_clusters * {a}_{b} - {a} * {b}) / (n_clusters - 1)"
    return F.expr(f"sum(IF(n_clusters > 1, {within_stratum}, {a}_{b})) AS {a}_{b}")


def estimate_weighted_proportions(
    df: DataFrame, by: Sequence[str], outcome: Column
) -> DataFrame:
    """Return per-group ``n_rows``, ``n_hits``, ``share``, ``standard_error``, ``effective_size``.

    ``df`` must have a positive ``weight``, a ``stratum``, a ``cluster`` within it, and the
    stratum's ``n_clusters``, including clusters with no rows in the group. If ``n_clusters`` is 1
    or null, each cluster is centered on the group's proportion, giving a conservative estimate.

    The effective sample size is that of a simple random sample with the same standard error, capped
    at Kish's effective size for the weights. It is therefore also defined for proportions 0 and 1.
    """
    clusters = df.groupBy(*by, "stratum", "n_clusters", "cluster").agg(
        F.count("*").alias("n_rows"),
        F.count_if(outcome).alias("n_hits"),
        F.sum(F.when(outcome, F.col("weight")).otherwise(0)).alias("hits"),
        F.sum("weight").alias("total"),
        F.expr("sum(weight * weight) AS squares"),
    )
    sums = [
        F.sum(name).alias(name)
        for name in ("n_rows", "n_hits", "hits", "total", "squares")
    ]
    products = (F.expr(f"sum({a} * {b}) AS {a}_{b}") for a, b in _PRODUCTS)
    strata = clusters.groupBy(*by, "stratum", "n_clusters").agg(*sums, *products)
    groups = strata.groupBy(*by).agg(*sums, *(_covariance(a, b) for a, b in _PRODUCTS))
    residual_variance = (
        "hits_hits - 2 * share * hits_total + share * share * total_total"
    )
    equivalent_size = "try_divide(nullif(share * (1 - share), 0), variance)"
    return (
        groups.withColumn("share", F.expr("hits / total"))
        .withColumn(
            "variance", F.expr(f"greatest({residual_variance}, 0) / total / total")
        )
        .select(
            *by,
            "n_rows",
            "n_hits",
            "share",
            F.sqrt("variance").alias("standard_error"),
            F.expr(
                f"least(try_divide(total * total, squares), {equivalent_size}) AS effective_size"
            ),
        )
    )
