"""Aggregations for histograms, density curves, box plots and scatter plots."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortrisk.functions.values import missing_to_null_sql, quoted
from cohortrisk.operators.lookup import Lookup
from cohortrisk.operators.quantiles import (
    QUARTILES,
    compute_exact_quartiles,
    iqr_fences,
)
from cohortrisk.operators.scaling import attach_statistics, compute_min_max_bounds
from cohortrisk.session import create_names_table
from cohortrisk.workspace import checkpoint, checkpoint_summary

STATISTICS = ("mean", "std", "minimum", *QUARTILES, "maximum")


def double_array_sql(columns: Sequence[str]) -> str:
    """Return SQL for an array of the columns cast to double, with NaN replaced by null."""
    cast_exprs = (
        missing_to_null_sql(f"double({quoted(name)})", "double") for name in columns
    )
    return f"array({', '.join(cast_exprs)})"


def value_counts(df: DataFrame, columns: Sequence[str], prefix: str = "") -> DataFrame:
    """Count the occurrences ``n`` of each ``value`` per ``variable_name``, including nulls."""
    values = df.selectExpr(f"posexplode({double_array_sql(columns)}) AS (_at, value)")
    name = F.lit([prefix + column for column in columns])[F.col("_at")]
    counts = values.groupBy("_at", "value").agg(F.count("*").alias("n"))
    return counts.select(name.alias("variable_name"), "value", "n")


def _bin_index(value: Column, low: Column, span: Column, n_bins: Column) -> Column:
    """Return the 0-based equal-width bin index. The last bin is closed; constants map to bin 0."""
    bin_no = F.least(F.floor((value - low) * n_bins / span), n_bins - 1)
    return F.when(span > 0, bin_no).otherwise(0)


@dataclass(frozen=True)
class Distributions:
    """Exact distributions of numeric variables, computed in a single pass over the data.

    ``counts`` holds the non-null ``value_counts``. ``summary`` holds ``n_values``, ``n_missing``
    and the ``STATISTICS``. It has one row per variable, so it is safe to broadcast.
    """

    counts: DataFrame
    summary: DataFrame

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Compute the distributions of the given columns of ``df``."""
        return cls.from_counts(value_counts(df, columns), columns)

    @classmethod
    def from_counts(cls, all_counts: DataFrame, names: Sequence[str]) -> Self:
        """Build the distributions of ``names`` from the ``value_counts`` of one or more tables."""
        all_counts = checkpoint(all_counts)
        counts = all_counts.where("value IS NOT NULL")
        quartiles = F.broadcast(compute_exact_quartiles(counts, ["variable_name"]))
        zero_counts = create_names_table(
            counts.sparkSession, names, "variable_name"
        ).withColumn("n", F.lit(0))
        # The median is within one standard deviation of the mean, so centering the sums on it
        # keeps the variance calculation numerically stable.
        sums = (
            all_counts.unionByName(zero_counts, allowMissingColumns=True)
            .join(quartiles, "variable_name", "left")
            .groupBy("variable_name", *QUARTILES)
            .agg(
                F.expr("sum(IF(value IS NULL, 0, n)) AS n_values"),
                F.expr("sum(IF(value IS NULL, n, 0)) AS n_missing"),
                F.expr("sum(n * (value - median)) AS offsets"),
                F.expr("sum(n * (value - median) * (value - median)) AS squares"),
                F.expr("min(value) AS minimum"),
                F.expr("max(value) AS maximum"),
            )
        )
        moments = {
            "mean": F.expr("median + try_divide(offsets, n_values)"),
            "std": F.expr(
                "sqrt(try_divide(squares - try_divide(offsets * offsets, n_values), n_values - 1))"
            ),
        }
        columns = ("variable_name", "n_values", "n_missing", *STATISTICS)
        return cls(
            counts, checkpoint_summary(sums.withColumns(moments).select(*columns))
        )

    def only(self, names: Sequence[str]) -> Self:
        """Return the distributions filtered to the given variables."""
        is_selected = F.col("variable_name").isin(*names)
        return type(self)(
            self.counts.where(is_selected), self.summary.where(is_selected)
        )

    def _described(self) -> DataFrame:
        return self.counts.join(F.broadcast(self.summary), "variable_name")

    def histograms(self) -> DataFrame:
        """Return the non-empty bins, using the finer of the Sturges and Freedman-Diaconis rules."""
        low = F.col("minimum")
        span = F.expr("maximum - minimum")
        sturges = F.expr("length(bin(n_values - 1)) + 1")
        freedman_diaconis = F.ceil(
            F.try_divide(span * F.cbrt("n_values"), F.expr("2 * (q3 - q1)"))
        )
        n_bins = F.col("_n_bins")

        def bin_edge(bin_no: Column, offset_if_constant: float) -> Column:
            return low + F.when(span > 0, bin_no * span / n_bins).otherwise(
                offset_if_constant
            )

        return (
            self._described()
            .withColumn("_n_bins", F.greatest(sturges, freedman_diaconis))
            .withColumn("bin_no", _bin_index(F.col("value"), low, span, n_bins))
            .groupBy(
                "variable_name",
                "bin_no",
                bin_edge(F.col("bin_no"), -0.5).alias("bin_low"),
                bin_edge(F.col("bin_no") + 1, 0.5).alias("bin_high"),
            )
            .agg(F.sum("n").alias("n_values"))
        )

    def densities(
        self, n_points: int = 200, zero_threshold: float = 1e-12
    ) -> DataFrame:
        """Estimate Gaussian kernel densities with Scott's bandwidth on an evenly spaced grid.

        The grid spans each variable's range. Constant variables have no density and are omitted.
        """
        bandwidth = F.col("std") * F.pow("n_values", -0.2)
        distance = (F.col("x") - F.col("value")) / F.col("_bandwidth")
        kernel = F.exp(distance * distance / -2) / (
            F.col("_bandwidth") * math.sqrt(math.tau)
        )
        density = F.sum(kernel * F.col("n") / F.col("n_values"))
        return (
            self._described()
            .where("minimum < maximum")
            .withColumn("_bandwidth", bandwidth)
            .withColumn("point_no", F.expr(f"explode(sequence(0, {n_points - 1}))"))
            .withColumn(
                "x",
                F.expr(f"minimum + point_no * (maximum - minimum) / {n_points - 1}"),
            )
            .groupBy("variable_name", "point_no", "x")
            .agg(
                F.when(density < zero_threshold, 0.0)
                .otherwise(density)
                .alias("density")
            )
        )

    def box_plots(self) -> DataFrame:
        """Return the quartiles, whiskers and number of outliers beyond each IQR fence."""
        value, (low, high) = F.col("value"), iqr_fences()
        inlier = F.when(value.between(low, high), value)
        return (
            self._described()
            .groupBy("variable_name", "n_values", *QUARTILES)
            .agg(
                F.min(inlier).alias("whisker_low"),
                F.max(inlier).alias("whisker_high"),
                F.sum(F.when(value < low, F.col("n")).otherwise(0)).alias("n_below"),
                F.sum(F.when(value > high, F.col("n")).otherwise(0)).alias("n_above"),
            )
        )


def find_iqr_outliers(
    df: DataFrame, by: Sequence[str], tolerance: float = 0.0
) -> DataFrame:
    """Return the rows whose ``value`` is more than ``tolerance`` outside their group's IQR fences.

    Adds ``side`` (``low`` or ``high``), ``q1`` and ``q3``. Scales to any number of groups.
    """
    non_null_df = df.where("value IS NOT NULL")
    counts = checkpoint(non_null_df.groupBy(*by, "value").agg(F.count("*").alias("n")))
    group_sizes = counts.groupBy(*by).agg(F.sum("n").alias("_n_rows"))
    quartiles = Lookup.of(
        compute_exact_quartiles(counts, by).join(group_sizes, list(by)), by, "_n_rows"
    )
    value, (low, high) = F.col("value"), iqr_fences()
    side = F.when(low - value > tolerance, "low").when(value - high > tolerance, "high")
    flagged_df = quartiles.attach(non_null_df).select(
        *df.columns, side.alias("side"), "q1", "q3"
    )
    return flagged_df.where("side IS NOT NULL")


def compute_pairwise_histograms(
    df: DataFrame, columns: Sequence[str], n_bins: int = 20
) -> DataFrame:
    """Compute a 2D histogram for each column pair, with the row count ``n`` per non-empty bin."""

    def bin_column(name: str) -> Column:
        low = F.col(f"{name}_min")
        bin_no = _bin_index(F.col(name), low, F.col(f"{name}_max") - low, F.lit(n_bins))
        return F.when(F.col(name).isNotNull(), bin_no.cast("int")).alias(name)

    def build_bin_pair(x: str, y: str) -> Column:
        names = (F.lit(x).alias("x_name"), F.lit(y).alias("y_name"))
        return F.struct(*names, F.col(x).alias("x_bin"), F.col(y).alias("y_bin"))

    return (
        attach_statistics(df, compute_min_max_bounds(df, columns))
        .select(*map(bin_column, columns))
        .select(
            F.inline(
                F.array(*(build_bin_pair(x, y) for x, y in combinations(columns, 2)))
            )
        )
        .dropna()
        .groupBy("x_name", "y_name", "x_bin", "y_bin")
        .agg(F.count("*").alias("n"))
    )
