"""Binary logistic regression on 0/1 features from an open-ended vocabulary, such as drug names.

Input has one row per ``example`` and active ``feature``, with the example's boolean ``label``.
The model minimises the summed log-loss plus half the sum of the squared weights; the intercept is
not regularised. Feature names and weights are stored in a table, and scoring is a join.

MLlib holds all coefficients on the driver. A vocabulary larger than ``max_features`` is therefore
fitted by block coordinate descent, most frequent features first, until the objective converges.
When fitting a block, all other weights form one extra feature: their summed contribution, scaled so
that its coefficient is their norm. This preserves the penalty, so no step can increase the objective.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortrisk.models.examples import build_weighted_examples
from cohortrisk.models.learners import Logistic
from cohortrisk.operators.lookup import Lookup
from cohortrisk.operators.ordering import with_position
from cohortrisk.operators.skew import hint_shuffle_join
from cohortrisk.sources import outputs
from cohortrisk.workspace import checkpoint

MAX_FEATURES = 2_000_000

_LEARNER = Logistic(tolerance=1e-6)
_SWEEP_TOLERANCE = 1e-5


def _sum_weights(weight: Column) -> Column:
    """Sum weights as decimals so that the result does not depend on row order."""
    return F.coalesce(F.sum(weight.cast("decimal(28, 20)")).cast("double"), F.lit(0.0))


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector column via JSON, since Spark has no built-in function to create one."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    struct = F.struct(*(value.alias(name) for name, value in fields.items())).alias(
        "vector"
    )
    return F.from_json(
        F.to_json(F.struct(struct)), StructType().add("vector", VectorUDT())
    ).vector


def _fit_block(
    df: DataFrame, vocabulary: Lookup, block: range, n_examples: int
) -> tuple[DataFrame, float, float]:
    """Fit one block of features and return the updated vocabulary, intercept and objective."""
    slot = F.when(
        F.col("position").between(block[0], block[-1]), F.col("position") - block[0]
    )
    other_weight = F.when(slot.isNull(), F.col("weight"))
    norm = vocabulary.table.agg(F.sqrt(F.sum(other_weight**2))).first()[0] or 1.0
    examples = (
        vocabulary.attach(df)
        .groupBy("example", F.col("label").cast("double").alias("label"))
        .agg(
            F.sort_array(F.collect_list(slot)).alias("slots"),
            _sum_weights(other_weight).alias("rest"),
        )
    )
    examples = build_weighted_examples(
        examples, ["slots", "rest", "label"], _LEARNER.layout
    )
    values = F.array_append(
        F.array_repeat(F.lit(1.0), F.size("slots")), F.col("rest") / norm
    )
    vector = _sparse_vector(len(block) + 1, F.array_append("slots", len(block)), values)
    estimator = _LEARNER.classifier(n_examples).setFamily("binomial")
    model = estimator.fit(examples.withColumn("features", vector))

    *block_weights, new_norm = model.coefficients.toArray()
    block_df = df.sparkSession.createDataFrame(
        pa.table({"position": np.array(block), "own": block_weights})
    )
    weight = F.coalesce("own", F.col("weight") * float(new_norm / norm))
    updated = vocabulary.table.join(hint_shuffle_join(block_df), "position", "left")
    updated = updated.withColumn("weight", weight).drop("own")
    return updated, model.intercept, model.summary.objectiveHistory[-1]


@dataclass(frozen=True)
class IndicatorModel:
    """A fitted model. ``weights`` lists each ``feature`` with its ``weight`` and ``n_examples``."""

    weights: DataFrame
    intercept: float
    base_rate: float

    @classmethod
    def fit(cls, df: DataFrame, max_features: int = MAX_FEATURES) -> Self | None:
        """Fit a weight for every feature, however rare. Return ``None`` unless both labels occur."""
        class_counts = dict(
            df.groupBy("label").agg(F.count_distinct("example")).collect()
        )
        if len(class_counts) < 2:
            return None
        n_examples = sum(class_counts.values())
        feature_counts = checkpoint(
            df.groupBy("feature").agg(F.count("*").alias("n_examples"))
        )
        positions = range(feature_counts.count())
        blocks = [
            positions[start : start + max_features]
            for start in positions[::max_features]
        ]
        weights = with_position(feature_counts, [F.desc("n_examples"), "feature"])
        weights = weights.withColumn("weight", F.lit(0.0))
        objective = math.inf
        for _ in range(_LEARNER.max_iterations):
            prev_objective = objective
            for block in blocks:
                vocabulary = Lookup.of(weights, ["feature"], "n_examples")
                weights, intercept, objective = _fit_block(
                    df, vocabulary, block, n_examples
                )
            if (
                len(blocks) == 1
                or prev_objective - objective < _SWEEP_TOLERANCE * objective
            ):
                break
        return cls(
            weights.select(*feature_counts.columns, "weight"),
            intercept,
            class_counts[True] / n_examples,
        )

    def probabilities(self, df: DataFrame) -> DataFrame:
        """Return each example's predicted ``probability``, ignoring out-of-vocabulary features.

        All columns except ``feature`` are kept as grouping keys and must be constant per example.
        """
        feature_weights = (
            df.groupBy("feature")
            .count()
            .join(hint_shuffle_join(self.weights), "feature", "left")
        )
        weighted = Lookup.of(feature_weights, ["feature"], "count").attach(df)
        probability = 1 / (1 + F.exp(-(_sum_weights(F.col("weight")) + self.intercept)))
        return weighted.groupBy(df.drop("feature").columns).agg(
            probability.alias("probability")
        )

    def save(self, folder: str) -> None:
        """Overwrite the output at ``folder`` with the model, as a table of weights by feature."""
        outputs.write_table(
            self.weights, folder, intercept=self.intercept, rate=self.base_rate
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the most recently saved model from ``folder``."""
        metadata = outputs.get_current_version(spark, folder).facts
        return cls(
            outputs.read_table(spark, folder), metadata["intercept"], metadata["rate"]
        )
