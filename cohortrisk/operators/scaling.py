"""Min-max scaling and z-score standardization.

MLlib's scalers are not used because their conventions differ from the study's: they map a
constant column to 0.5 and divide by the sample rather than the population standard deviation.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortrisk.functions.values import double_literal_sql, quoted


def attach_statistics(
    df: DataFrame, stats_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add global statistics to every row, or per-group statistics for a low-cardinality ``by``."""
    if by:
        return df.join(F.broadcast(stats_df), list(by), "left")
    stats = stats_df.first().asDict()
    return df.selectExpr(
        "*", *(f"{double_literal_sql(stats[name])} AS {quoted(name)}" for name in stats)
    )


def compute_min_max_bounds(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``<column>_min`` and ``<column>_max`` for each column."""
    agg_exprs = (
        F.expr(f"{agg_func}({quoted(name)}) AS {quoted(f'{name}_{agg_func}')}")
        for name in columns
        for agg_func in ("min", "max")
    )
    return df.groupBy(*by).agg(*agg_exprs)


def min_max_scaled(name: str) -> Column:
    """Scale a column by its attached ``compute_min_max_bounds``. A constant column becomes 0."""
    value, low, high = map(quoted, (name, f"{name}_min", f"{name}_max"))
    return F.expr(f"({value} - {low}) / IF({low} = {high}, 1, {high} - {low})")


def _centre_and_scale(name: str) -> Column:
    """Return ``[mean, population stddev]``, or exactly ``[value, 1]`` for a constant column."""
    value = f"double({quoted(name)})"
    return F.expr(
        f"IF(min({value}) < max({value}),"
        f" array(avg({value}), stddev_pop({value})), array(min({value}), 1D))"
    )


@dataclass(frozen=True)
class Standardizer:
    """A fitted z-score scaler. ``figures`` maps each column to its centre and scale."""

    figures: dict[str, list[float]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Compute each column's mean and population standard deviation in one pass."""
        [stats] = df.agg(
            *(_centre_and_scale(name).alias(name) for name in columns)
        ).collect()
        return cls(stats.asDict())

    @property
    def columns(self) -> list[str]:
        return list(self.figures)

    def z_scores(self) -> Column:
        """Return the standardized columns as a single array, in the order they were fitted."""
        z_score_exprs = (
            f"({quoted(name)} - {double_literal_sql(centre)}) / {double_literal_sql(scale)}"
            for name, (centre, scale) in self.figures.items()
        )
        return F.expr(f"array({', '.join(z_score_exprs)})")


def standardize_out_of_fold(
    df: DataFrame, columns: Sequence[str], n_folds: int
) -> DataFrame:
    """Standardize each ``fold`` with statistics from all other folds; null if there are none."""
    other_folds = F.expr(f"explode(array_remove(sequence(1, {n_folds}), fold)) AS fold")
    stats_df = (
        df.select(other_folds, *columns)
        .groupBy("fold")
        .agg(F.array(*map(_centre_and_scale, columns)).alias("_figures"))
    )
    z_scores = {
        name: F.expr(f"({quoted(name)} - _figures[{i}][0]) / _figures[{i}][1]")
        for i, name in enumerate(columns)
    }
    return (
        attach_statistics(df, stats_df, ["fold"])
        .withColumns(z_scores)
        .select(*df.columns)
    )
