"""Aggregate each key's rows into arrays of distinct values, in order of first appearance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortrisk.operators.skew import HOT_KEY_ROWS, find_hot_keys


def _fields(df: DataFrame, keys: Sequence[str]) -> list[str]:
    return [name for name in df.columns if name not in (*keys, "row_id")]


def deduplicate_hot_keys(
    df: DataFrame, keys: Sequence[str], min_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Deduplicate the values of hot keys so ``df`` is safe to pass to ``collect_rows_per_key``.

    Each hot key is reduced to one row per distinct value of each field, which leaves the final
    arrays of distinct values unchanged. Grouping by both key and value distributes this work
    across the cluster. All other keys pass through without a shuffle.
    """
    hot_keys_df = find_hot_keys(df, keys, min_rows)
    if hot_keys_df is None:
        return df
    fields = _fields(df, keys)
    first_seen_df = (
        df.join(hot_keys_df, list(keys), "left_semi")
        .select(
            *keys, "row_id", F.posexplode(F.array(*fields)).alias("_field", "_value")
        )
        .groupBy(*keys, "_field", "_value")
        .agg(F.min("row_id").alias("row_id"))
    )
    sparse_columns = (
        F.when(F.col("_field") == i, F.col("_value")).alias(name)
        for i, name in enumerate(fields)
    )
    deduplicated_df = first_seen_df.select(*keys, "row_id", *sparse_columns)
    return df.join(hot_keys_df, list(keys), "left_anti").unionByName(deduplicated_df)


def collect_rows_per_key(
    df: DataFrame, keys: Sequence[str], output_column: str
) -> DataFrame:
    """Collect each key's rows into the array ``output_column``, sorted by ``row_id``.

    This needs only one shuffle but sends all of a key's rows to the same task, so apply
    ``deduplicate_hot_keys`` first.
    """
    sorted_rows = F.sort_array(F.collect_list(F.struct("row_id", *_fields(df, keys))))
    return df.groupBy(*keys).agg(sorted_rows.alias(output_column))


def distinct_values(array_column: str, field: str) -> Column:
    """Return a field's distinct values, including null, from a ``collect_rows_per_key`` array."""
    return F.array_distinct(f"{array_column}.{field}")
