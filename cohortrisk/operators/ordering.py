"""Row numbers and running totals within groups that are too large for one task.

A window function would shuffle each group to a single task. Instead, rows are range-partitioned
into evenly sized slices, and the cumulative sum runs only over the per-slice counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortrisk.workspace import checkpoint

SLICE_KEYS = ["_group", "_slice"]


def sort_into_slices(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Sort ``df`` and add the ``SLICE_KEYS`` and a ``_serial`` that is consecutive in each slice.

    Spark picks range boundaries by random sampling, so the result is checkpointed to keep them
    stable.
    """
    sorted_df = df.repartitionByRange(*by, *order_by).sortWithinPartitions(
        *by, *order_by
    )
    slice_cols = {
        "_group": F.struct(*by) if by else F.lit(0),
        "_slice": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    return checkpoint(sorted_df.withColumns(slice_cols))


def with_offsets(slice_sizes: DataFrame) -> DataFrame:
    """Add the sums of ``_size`` over preceding slices (``_before``) and the group (``_total``)."""
    group_window = Window.partitionBy("_group")
    running_total = F.sum("_size").over(group_window.orderBy("_slice"))
    offsets = {
        "_before": running_total - F.col("_size"),
        "_total": F.sum("_size").over(group_window),
    }
    return slice_sizes.withColumns(offsets)


def with_position(
    df: DataFrame, order_by: Sequence[str | Column], by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's consecutive 0-based ``position`` within its class, and the ``class_size``.

    ``by`` must have low cardinality, and ``order_by`` must have no ties within a class. This gives
    one slice per shuffle partition plus one per class, few enough to broadcast their offsets.
    """
    sliced_df = sort_into_slices(df, by, order_by)
    slice_sizes = sliced_df.groupBy(*SLICE_KEYS).agg(
        F.expr("count(*) AS _size"), F.expr("min(_serial) _first")
    )
    offsets = F.broadcast(with_offsets(slice_sizes.coalesce(1)))
    return sliced_df.join(offsets, SLICE_KEYS).select(
        *df.columns,
        F.expr("_before + (_serial - _first) AS position"),
        F.expr("_total AS class_size"),
    )
