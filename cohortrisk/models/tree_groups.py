"""A random forest that is too large for driver memory, persisted as groups of trees.

MLlib builds the whole forest on the driver, and unpruned trees grow with the training set. Since
trees are independent, they are fitted one group at a time. Each group is trained on all rows with
its own seed and saved before the next begins. Summing the groups' votes is equivalent to scoring
with a single forest.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrisk.sources import filesystem
from cohortrisk.workspace import checkpoint, create_scratch_folder


class TreeGroupMetadata(NamedTuple):
    """Metadata for a saved tree group, available without loading its model."""

    n_trees: int
    n_nodes: int
    importances: list[float]


@dataclass(frozen=True)
class GroupedForest:
    """Tree groups saved under one folder. At most one group is held in memory at a time."""

    folder: str
    groups: list[TreeGroupMetadata]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        make_estimator: Callable[[int, int], RandomForestClassifier],
        n_trees: int,
        initial_group_size: int,
        max_nodes: int,
    ) -> Self:
        """Fit ``n_trees`` in groups, calling ``make_estimator`` with each group's size and index.

        Groups after the first are sized to about ``max_nodes``, based on the previous group's
        average tree size.
        """
        forest = cls(create_scratch_folder(examples.sparkSession), [])
        group_size = initial_group_size
        while n_remaining := n_trees - forest.n_trees:
            group_idx = len(forest.groups)
            group = forest._store(
                group_idx,
                make_estimator(min(group_size, n_remaining), group_idx).fit(examples),
            )
            forest.groups.append(group)
            group_size = max(1, max_nodes * group.n_trees // group.n_nodes)
        return forest

    @classmethod
    def load(cls, path: str) -> Self:
        manifest = json.loads(
            filesystem.read_text(SparkSession.active(), f"{path}/groups.json")
        )
        return cls(path, [TreeGroupMetadata(*group) for group in manifest])

    def save(self, path: str) -> None:
        copy = type(self)(path, self.groups)
        for group_idx in range(len(self.groups)):
            copy._store(group_idx, self._model(group_idx))
        filesystem.write_text(
            SparkSession.active(), f"{path}/groups.json", json.dumps(self.groups)
        )

    @property
    def n_trees(self) -> int:
        return sum(group.n_trees for group in self.groups)

    def importances(self) -> np.ndarray:
        """Return normalised impurity-based feature importances, weighting all trees equally."""
        totals = sum(
            group.n_trees * np.array(group.importances) for group in self.groups
        )
        return totals / (totals.sum() or 1)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a class ``probability`` vector by averaging the votes of all trees."""
        df = df.withColumn("_votes", F.array().cast("array<double>"))
        for group_idx in range(len(self.groups)):
            df = self._with_votes(df, group_idx)
        probabilities = F.transform("_votes", lambda votes: votes / self.n_trees)
        return df.withColumn("probability", array_to_vector(probabilities)).drop(
            "_votes"
        )

    def _with_votes(self, df: DataFrame, group_idx: int) -> DataFrame:
        group_votes = vector_to_array(F.col("rawPrediction"))
        votes = F.zip_with(
            group_votes, "_votes", lambda x, acc: x + F.coalesce(acc, F.lit(0.0))
        )
        scored = self._model(group_idx).transform(df).withColumn("_votes", votes)
        # Checkpoint to truncate the lineage and release this model; a lazy plan would retain all.
        return checkpoint(scored.drop("rawPrediction", "probability", "prediction"))

    def _model(self, group_idx: int) -> RandomForestClassificationModel:
        return RandomForestClassificationModel.load(f"{self.folder}/group{group_idx}")

    def _store(
        self, group_idx: int, model: RandomForestClassificationModel
    ) -> TreeGroupMetadata:
        model.save(f"{self.folder}/group{group_idx}")
        importances = model.featureImportances.toArray().tolist()
        return TreeGroupMetadata(
            len(model.treeWeights), model.totalNumNodes, importances
        )
