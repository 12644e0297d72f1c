"""Prepare training examples for fast, reproducible MLlib training."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortrisk.workspace import checkpoint, checkpoint_with_total

WEIGHT_COLUMN = "weight"


class ExampleLayout(NamedTuple):
    """Partitioning and deduplication settings for a learner's training examples.

    Training makes many passes, each with per-task overhead. Seeded results depend on the
    partitioning, so it is derived from the data and never from the cluster.
    """

    min_rows_per_task: int
    folded: bool
    usual_tasks: int = 4
    max_rows_per_task: int = 500_000

    def n_tasks(self, n_rows: int) -> int:
        """Return the task count, exceeding ``usual_tasks`` only to meet ``max_rows_per_task``."""
        preferred_tasks = min(n_rows // self.min_rows_per_task, self.usual_tasks)
        return max(1, preferred_tasks, math.ceil(n_rows / self.max_rows_per_task))


def build_weighted_examples(
    df: DataFrame, columns: Sequence[str], layout: ExampleLayout
) -> DataFrame:
    """Select ``columns`` and add a ``WEIGHT_COLUMN``.

    With ``layout.folded``, rows are deduplicated and weighted by count. Otherwise all weights are 1.

    Features derive from twelve strata and a small integer, so a cohort of any size has only a
    few hundred distinct rows. They are aggregated to counts before the shuffle, and the duplicates
    of each are then spread evenly across partitions. The result is partitioned and sorted by
    value, so a seeded fit does not depend on the input's physical layout.
    """
    n_examples = F.lit(1) if layout.folded else F.col("count")
    counts, n_rows = checkpoint_with_total(df.groupBy(*columns).count(), n_examples)
    n_partitions = layout.n_tasks(n_rows)
    n_salts = f"least(count, {1 if layout.folded else n_partitions})"
    salted = counts.selectExpr("*", f"explode(sequence(0, {n_salts} - 1)) AS share")
    partition_id = F.pmod(F.hash(*columns) + F.col("share"), n_partitions).cast("int")
    partitioned = salted.repartitionById(
        n_partitions, partition_id
    ).sortWithinPartitions(*columns)
    rows_per_salt = f"(count + share) DIV {n_salts}"
    weight = (
        rows_per_salt
        if layout.folded
        else f"explode(array_repeat(1L, int({rows_per_salt})))"
    )
    return checkpoint(partitioned.selectExpr(*columns, f"{weight} AS {WEIGHT_COLUMN}"))


def feature_vector(values: Column, size: int) -> Column:
    """Convert a numeric array of length ``size`` to an MLlib ``features`` vector column."""
    return array_to_vector(values).alias(
        "features", metadata={"ml_attr": {"num_attrs": size}}
    )
