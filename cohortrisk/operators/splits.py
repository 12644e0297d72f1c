"""Holdout sets and cross-validation folds with exact sizes.

``randomSplit`` gives only approximate sizes and is sensitive to partitioning. These splits
depend only on the rows' unique ``keys`` and the seed.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cohortrisk.functions.randomness import SEED, random_bits
from cohortrisk.operators.ordering import with_position

N_FOLDS = 5
MAX_CUTOFF_CANDIDATES = 10_000

_BAND_BITS = 12


def _find_cutoff_row(
    hashed_df: DataFrame, fraction: Fraction, max_waiting: int
) -> Row | None:
    """Return the last row in the first ``fraction`` of rows, ordered by ``_bits`` and then keys.

    Rows are bucketed by their leading bits and counted. Buckets before the one containing the
    cutoff are accepted and later ones rejected. The remaining candidates, about one row in 4,096,
    are subdivided the same way until they are few enough to sort (``max_waiting``).
    """
    candidates_df, n_remaining = hashed_df, None
    for shift in range(64 - _BAND_BITS, 0, -_BAND_BITS):
        bucket = F.shiftright("_bits", shift)
        bucket_sizes = sorted(candidates_df.groupBy(bucket).count().collect())
        n_remaining = n_remaining or math.ceil(
            fraction * sum(size for _, size in bucket_sizes)
        )
        if not n_remaining:
            return None
        for bucket_id, size in bucket_sizes:
            if n_remaining <= size:
                candidates_df = candidates_df.where(bucket == bucket_id)
                break
            n_remaining -= size
        if size <= max_waiting:
            break
    return candidates_df.orderBy(*hashed_df.columns).take(n_remaining)[-1]


def with_holdout(
    df: DataFrame,
    keys: Sequence[str],
    fraction: float = 0.2,
    seed: int = SEED,
    max_waiting: int = MAX_CUTOFF_CANDIDATES,
) -> DataFrame:
    """Add ``subset``: ``validation`` for ``ceil(fraction * n)`` random rows, else ``train``.

    The table is neither sorted nor shuffled, but its keys are scanned several times.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("The fraction must lie between 0 and 1")
    order_by = [random_bits(keys, "holdout", seed).alias("_bits"), *keys]
    hashed_df = df.select(*order_by)
    is_holdout = F.lit(False)
    if cutoff_row := _find_cutoff_row(
        hashed_df, Fraction(fraction).limit_denominator(10_000), max_waiting
    ):
        cutoff_values = (
            F.lit(cutoff_row[f.name]).cast(f.dataType).alias(f.name)
            for f in hashed_df.schema
        )
        is_holdout = F.struct(*order_by) <= F.struct(*cutoff_values)
    return df.withColumn("subset", F.when(is_holdout, "validation").otherwise("train"))


def with_shuffled_folds(
    df: DataFrame,
    keys: Sequence[str],
    stratify: Sequence[str] = (),
    n_folds: int = N_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add a 1-based ``fold``, assigned round-robin in random order per ``stratify`` class."""
    order_by = [random_bits(keys, f"folds:{','.join(stratify)}", seed), *keys]
    fold = F.expr(f"int(position % {n_folds} + 1) AS fold")
    return with_position(df, order_by, stratify).select(*df.columns, fold)


def with_ordered_folds(
    df: DataFrame,
    order_by: Sequence[str],
    stratify: Sequence[str],
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Add ``class_index`` and ``fold`` by splitting each sorted class into contiguous folds."""
    fold = F.expr(f"int(position * {n_folds} DIV class_size + 1) AS fold")
    indexed_df = with_position(df, order_by, stratify)
    return indexed_df.select(*df.columns, F.col("position").alias("class_index"), fold)
