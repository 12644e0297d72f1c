"""Deterministic resampling and noise generation."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortrisk.errors import InputError
from cohortrisk.functions.randomness import SEED, gaussian, uniform
from cohortrisk.functions.values import clip, decode
from cohortrisk.operators.ordering import with_position
from cohortrisk.operators.skew import hint_shuffle_join
from cohortrisk.session import run_in_parallel

MAX_CLASSES = 100
DRAWS_PER_JOIN_KEY = 10_000


def count_rows_per_class(
    rows: DataFrame, label: str, weight: str | None = None
) -> dict[str, int]:
    """Return the optionally weighted row count per class, sorted by label. Skips null labels."""
    counts_df = (
        rows.dropna(subset=[label]).groupBy(label).agg(F.sum(weight or F.lit(1)))
    )
    class_counts = counts_df.orderBy(label).take(MAX_CLASSES + 1)
    if len(class_counts) > MAX_CLASSES:
        raise InputError(
            f"{label} has over {MAX_CLASSES} values, too many to be classes"
        )
    return dict(class_counts)


def _sample_with_replacement(
    indexed_df: DataFrame,
    label: str,
    class_sizes: dict[str, int],
    n_draws: int,
    seed: int,
) -> DataFrame:
    """Sample ``n_draws`` rows from each class in ``class_sizes`` by joining on random positions.

    Each row of a very small class would match a huge number of draws and skew the join, so the
    join key is salted: rows are replicated and their draws are distributed across the copies.
    """
    if not class_sizes or not n_draws:
        return indexed_df.limit(0).withColumn("draw_no", F.col("position"))
    copies_per_class = {
        name: math.ceil(n_draws / size / DRAWS_PER_JOIN_KEY)
        for name, size in class_sizes.items()
    }
    n_copies = decode(F.col(label), copies_per_class)
    position = F.floor(
        uniform([label, "draw_no"], "draw", seed) * decode(F.col(label), class_sizes)
    )
    draws_df = (
        indexed_df.sparkSession.range(1, n_draws + 1)
        .select(
            F.col("id").alias("draw_no"),
            F.explode(F.lit(list(class_sizes))).alias(label),
        )
        .withColumns({"position": position, "_copy": F.col("draw_no") % n_copies})
    )
    replicated_df = indexed_df.withColumn(
        "_copy", F.explode(F.sequence(F.lit(0), n_copies - 1))
    )
    return replicated_df.join(
        hint_shuffle_join(draws_df), [label, "position", "_copy"]
    ).drop("_copy")


def resample_classes(
    rows: DataFrame,
    label: str,
    keys: Sequence[str],
    anchor_class: str,
    keep_anchor: bool = False,
    seed: int = SEED,
) -> DataFrame:
    """Resample every class with replacement to exactly the size of ``anchor_class``.

    Adds ``draw_no``, starting at 1 within each class. With ``keep_anchor``, the anchor class is
    not resampled: each of its rows appears exactly once.
    """
    class_sizes, indexed_df = run_in_parallel(
        rows.sparkSession,
        lambda: count_rows_per_class(rows, label),
        lambda: with_position(rows, keys, [label]),
    )
    source_sizes = {
        name: size
        for name, size in class_sizes.items()
        if name != anchor_class or not keep_anchor
    }
    sampled_df = _sample_with_replacement(
        indexed_df, label, source_sizes, class_sizes.get(anchor_class, 0), seed
    )
    if keep_anchor:
        anchor_df = indexed_df.where(F.col(label) == anchor_class)
        sampled_df = sampled_df.unionByName(
            anchor_df.withColumn("draw_no", F.col("position") + 1)
        )
    return sampled_df.select("draw_no", *rows.columns)


def add_gaussian_noise(
    name: str, keys: Sequence[str], stddev: float = 0.1, seed: int = SEED
) -> Column:
    """Add independent per-key Gaussian noise to a column and clip the result to [0, 1]."""
    return clip(F.col(name) + gaussian(keys, f"noise:{name}", seed) * stddev)
