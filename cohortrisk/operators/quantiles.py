"""Exact quartiles from value counts, using selection instead of a full sort.

A quantile sketch splits each group into cells with roughly equal numbers of distinct values. Exact
counts per cell then identify the cells that bracket a quartile. Each run of other cells can be
collapsed into one weighted value without changing any quartile, so each iteration shrinks a group
about 50x. The sketch's error affects only that reduction factor, never the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortrisk.operators.keyed import union_all
from cohortrisk.operators.lookup import Lookup
from cohortrisk.workspace import checkpoint

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
MAX_VALUES_IN_MEMORY = 200_000

_CELL_BITS = 8
# Spark's aggregate buffers _GROUPS_PER_BATCH groups at once, and no iteration shrinks a group
# much below _FEW_VALUES values.
_GROUPS_PER_BATCH = 128
_FEW_VALUES = 16


def compute_exact_quartiles(
    counts_df: DataFrame, by: Sequence[str], max_in_memory: int = MAX_VALUES_IN_MEMORY
) -> DataFrame:
    """Compute ``q1``, ``median`` and ``q3`` per group, interpolated at position ``p * (n - 1)``.

    ``counts_df`` has one row per group and non-null ``value``, with its count ``n``, and is read
    more than once. Spark's ``percentile`` keeps a group's distinct values in one task's memory,
    so groups are reduced until each task holds at most about ``max_in_memory`` values.
    """
    df = counts_df.select(F.struct(*by).alias("_group"), "value", "n")
    if counts_df.count() <= max_in_memory:
        df = df.coalesce(1)
    else:
        df = _reduce_value_counts(
            df, max(max_in_memory // _GROUPS_PER_BATCH, _FEW_VALUES)
        )
    quartiles = F.percentile("value", list(QUARTILES.values()), F.col("n")).alias(
        "_quartiles"
    )
    quartile_columns = (
        F.col("_quartiles")[i].alias(name) for i, name in enumerate(QUARTILES)
    )
    return df.groupBy("_group").agg(quartiles).select("_group.*", *quartile_columns)


def _reduce_value_counts(df: DataFrame, max_values: int) -> DataFrame:
    """Reduce each group to at most ``max_values`` weighted values, preserving its quartiles."""
    n_cells, reduced_dfs = 2**_CELL_BITS, []
    pivots = F.percentile_approx(
        "value", [i / n_cells for i in range(1, n_cells)], 8 * n_cells
    )
    while True:
        sketch_df = df.groupBy("_group").agg(
            F.count("*").alias("_size"), pivots.alias("_pivots")
        )
        large_groups = Lookup.of(
            sketch_df.where(F.col("_size") > max_values), ["_group"], "_size"
        )
        if not large_groups.total:
            return union_all([*reduced_dfs, df])
        reduced_dfs.append(large_groups.exclude(df))
        df = checkpoint(
            _collapse_non_quartile_cells(_with_cell(large_groups.attach(df)))
        )


def _with_cell(df: DataFrame) -> DataFrame:
    """Add ``_cell``, the number of ``_pivots`` below each value, using binary search."""
    df = df.withColumn("_cell", F.lit(0))
    for step in (2**bit for bit in reversed(range(_CELL_BITS))):
        next_cell = F.expr(
            f"_cell + IF(_pivots[_cell + {step - 1}] < value, {step}, 0)"
        )
        df = df.withColumn("_cell", next_cell)
    return df.select("_group", "_cell", "value", "n")


def _collapse_non_quartile_cells(df: DataFrame) -> DataFrame:
    """Keep values in cells that bracket a quartile; collapse each gap to one weighted value."""
    cell_keys = ["_group", "_cell"]
    window = Window.partitionBy("_group")
    cum_count = F.sum("n").over(window.orderBy("_cell"))
    last_index = F.sum("n").over(window) - 1
    is_needed = F.lit(False)
    for p in QUARTILES.values():
        is_needed |= (last_index * p > cum_count - F.col("n") - 1) & (
            last_index * p < cum_count
        )
    cells_df = checkpoint(
        df.groupBy(cell_keys)
        .agg(
            F.expr("min(value) AS value"),
            F.expr("sum(n) AS n"),
            F.expr("count(*) AS _size"),
        )
        .withColumn("_needed", is_needed)
        .withColumn("_gap", F.count_if("_needed").over(window.orderBy("_cell")))
    )
    quartile_cells = Lookup.of(
        cells_df.where("_needed").select(*cell_keys, "_size"), cell_keys, "_size"
    )
    gaps = cells_df.where("NOT _needed").groupBy("_group", "_gap")
    collapsed_df = gaps.agg(F.expr("min(value) AS value"), F.expr("sum(n) AS n"))
    return union_all([quartile_cells.attach(df), collapsed_df]).select(
        "_group", "value", "n"
    )


def iqr_fences() -> tuple[Column, Column]:
    """Return the box-plot outlier fences, ``q1 - 1.5 * IQR`` and ``q3 + 1.5 * IQR``."""
    margin = (F.col("q3") - F.col("q1")) * 1.5
    return F.col("q1") - margin, F.col("q3") + margin
