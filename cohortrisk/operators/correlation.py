"""Pearson correlations over pairwise-complete observations."""

from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortrisk.functions.values import clip, quoted
from cohortrisk.operators import comoments
from cohortrisk.session import create_names_table, create_small_table

# Pickle the helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(comoments)


def _mean_offset(side: str) -> Column:
    """Return the difference between a partition's mean and the global mean."""
    mean = F.col(f"mean_{side}")
    pair_window = Window.partitionBy("i", "j")
    return (
        mean - F.sum(mean * F.col("n")).over(pair_window) / F.sum("n").over(pair_window)
    ).alias(side)


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``x_name``, ``y_name``, ``n_pairs`` and ``correlation`` for each ordered column pair.

    Each partition is reduced to an upper triangle of co-moments in a single pass. Only these
    partial aggregates are shuffled, merged and mirrored. The correlation is null if either column
    is constant. Constants are detected by comparing min and max, because floating-point error can
    give them a tiny variance and therefore an arbitrary correlation.
    """
    if not columns:
        schema = "x_name string, y_name string, n_pairs long, correlation double"
        return create_small_table(df.sparkSession, [], schema)
    schema = ", ".join(
        ["i long", "j long", *(f"{name} double" for name in comoments.COMOMENT_FIELDS)]
    )
    numeric_df = df.selectExpr(*(f"double({quoted(name)})" for name in columns))
    partials = numeric_df.mapInArrow(comoments.of_batches, schema).select(
        "*", *map(_mean_offset, "xy")
    )
    xx, yy, xy = (F.expr(f"sum({a}{b} + n * {a} * {b})") for a, b in ("xx", "yy", "xy"))
    pearson = clip(
        F.nanvl(F.try_divide(xy, F.sqrt(xx) * F.sqrt(yy)), F.lit(None)), -1.0, 1.0
    )
    has_variance = F.expr("min(min_x) < max(max_x) AND min(min_y) < max(max_y)")
    upper_triangle = partials.groupBy("i", "j").agg(
        F.sum(F.col("n").cast("long")).alias("n_pairs"),
        F.when(has_variance, F.when(F.expr("i = j"), 1.0).otherwise(pearson)).alias(
            "correlation"
        ),
    )
    names = F.lit(list(columns))
    mirrored = upper_triangle.selectExpr(
        "*", "explode(array_distinct(array(i, j))) AS side"
    ).select(
        names[F.expr("int(side)")].alias("x_name"),
        names[F.expr("int(i + j - side)")].alias("y_name"),
        "n_pairs",
        "correlation",
    )
    all_pairs = create_names_table(df.sparkSession, columns, "x_name").withColumn(
        "y_name", F.explode(names)
    )
    return all_pairs.join(F.broadcast(mirrored), ["x_name", "y_name"], "left").fillna(
        {"n_pairs": 0}
    )


def to_correlation_matrix(correlations: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pivot the correlations among ``columns`` into a square matrix keyed by ``variable_name``."""
    return (
        correlations.where(F.col("x_name").isin(*columns))
        .groupBy(F.col("x_name").alias("variable_name"))
        .pivot("y_name", list(columns))
        .agg(F.max("correlation"))
    )
