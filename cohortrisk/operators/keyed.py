"""Per-key deduplication, ranking and counting."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cohortrisk.functions.values import quoted


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def build_presence_flags(
    tables: dict[str, DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Return one row per key found in any table, with a presence flag for each table."""
    tagged_dfs = (
        df.selectExpr(*keys, f"{i} AS source") for i, df in enumerate(tables.values())
    )
    flags = (F.expr(f"any(source = {i}) AS {flag}") for i, flag in enumerate(tables))
    return union_all(tagged_dfs).groupBy(*keys).agg(*flags)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str | Column
) -> DataFrame:
    """Keep the row with the lowest ``order_by`` per key. ``order_by`` must have no nulls or ties.

    Null keys form one group. Using an aggregation instead of a window means each task shuffles
    only one candidate per key, regardless of how many rows the key has.
    """
    value_fields = [field for field in df.schema if field.name not in keys]
    value_cols = [quoted(field.name) for field in value_fields]
    grouped = df.groupBy(*keys)
    if isinstance(order_by, str) and all(
        isinstance(f.dataType, NumericType) for f in value_fields
    ):
        # Separate numeric columns allow a hash aggregate, whereas a struct forces a sort aggregate.
        return grouped.agg(
            *(
                F.expr(f"min_by({name}, {quoted(order_by)}) AS {name}")
                for name in value_cols
            )
        )
    first_row = F.min(
        F.struct(order_by, F.expr(f"struct({', '.join(value_cols)}) AS row"))
    )
    return grouped.agg(first_row.alias("_first")).select(*keys, "_first.row.*")


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Keep the top ``n`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies the limit within each partition before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)


def compute_category_shares(
    df: DataFrame, by: str, category_col: str, count_col: str, *aggregates: Column
) -> DataFrame:
    """Count rows per ``by`` and category, with each category's ``share`` of its ``by`` group.

    Intended for low-cardinality categories; use ``Lookup.with_share`` for high-cardinality ones.
    """
    counts = df.groupBy(by, category_col).agg(
        F.count("*").alias(count_col), *aggregates
    )
    return counts.withColumn(
        "share", F.col(count_col) / F.sum(count_col).over(Window.partitionBy(by))
    )
