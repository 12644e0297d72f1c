"""Hyperparameters and estimators for the study's logistic regression and random forest."""

from dataclasses import dataclass, replace
from typing import ClassVar

from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame

from cohortrisk.functions.randomness import SEED
from cohortrisk.models.branches import BranchedForest, BranchedForestTrainer
from cohortrisk.models.examples import WEIGHT_COLUMN, ExampleLayout
from cohortrisk.models.tree_groups import GroupedForest
from cohortrisk.models.trees import TreeParams


@dataclass(frozen=True)
class Logistic:
    """Multinomial logistic regression that minimises the summed log-loss plus an L2 penalty.

    The penalty is ``penalty`` times half the sum of the squared weights.
    """

    penalty: float = 1.0
    max_iterations: int = 1000
    tolerance: float = 1e-4

    layout: ClassVar[ExampleLayout] = ExampleLayout(
        min_rows_per_task=50_000, folded=True
    )

    def classifier(self, n_rows: int) -> LogisticRegression:
        # MLlib averages the loss over the rows, so divide the penalty by the row count to match.
        return LogisticRegression(
            family="multinomial",
            regParam=self.penalty / n_rows,
            elasticNetParam=0.0,
            standardization=False,
            maxIter=self.max_iterations,
            tol=self.tolerance,
            weightCol=WEIGHT_COLUMN,
        )

    def fit(self, examples: DataFrame, n_rows: int) -> LogisticRegressionModel:
        return self.classifier(n_rows).fit(examples)


@dataclass(frozen=True)
class Forest:
    """A random forest of unpruned trees, up to MLlib's maximum depth of 30.

    A leaf can stay impure if no binned split on its sampled features reduces impurity.
    A classifier that could exceed ``max_nodes`` is fitted and stored in groups of trees. Above
    ``max_mllib_rows``, it is trained with the same hyperparameters in subtrees limited by
    ``max_branch_cells``.
    """

    n_trees: int = 100
    max_depth: int = 30
    max_bins: int = 64
    # ceil(sqrt(6)) for the six features. MLlib stops splitting a node whose candidate features
    # are all constant, and two of the six are constant within a stratum.
    features_per_split: int = 3
    seed: int = SEED
    max_nodes: int = 5_000_000
    max_mllib_rows: int = 50_000
    max_branch_cells: int = 250_000

    # Every tree draws its own bootstrap sample, so rows cannot be deduplicated. MLlib keeps a
    # sample count and a node ID per row and tree, and reads 1.5 KB per row in every pass.
    layout: ClassVar[ExampleLayout] = ExampleLayout(
        min_rows_per_task=2_500, folded=False, max_rows_per_task=50_000
    )

    def classifier(self, n_trees: int, group_idx: int = 0) -> RandomForestClassifier:
        """Build the estimator for one tree group. Splits sample ``features_per_split`` features."""
        # MLlib adds the partition index to the seed, so space group seeds out to avoid collisions.
        group_config = replace(
            self, n_trees=n_trees, seed=self.seed + (group_idx << 32)
        )
        return RandomForestClassifier(
            **group_config._settings(str(self.features_per_split))
        )

    def fit(
        self, examples: DataFrame, n_rows: int
    ) -> RandomForestClassificationModel | GroupedForest | BranchedForest:
        if n_rows > self.max_mllib_rows:
            return self._grower(examples).fit(examples, n_rows)
        # A bootstrap sample covers under two thirds of the rows, and each leaf needs at least one.
        max_nodes_per_tree = min(4 * n_rows // 3 + 1, 2 ** (self.max_depth + 1))
        trees_per_group = max(1, self.max_nodes // max_nodes_per_tree)
        if trees_per_group >= self.n_trees:
            return self.classifier(self.n_trees).fit(examples)
        return GroupedForest.fit(
            examples, self.classifier, self.n_trees, trees_per_group, self.max_nodes
        )

    def regressor(self, target: str) -> RandomForestRegressor:
        """Build a regressor that considers all features at each split."""
        return RandomForestRegressor(labelCol=target, **self._settings("all"))

    def _grower(self, examples: DataFrame) -> BranchedForestTrainer:
        n_features = examples.schema["features"].metadata["ml_attr"]["num_attrs"]
        n_classes = len(examples.schema["label"].metadata["ml_attr"]["vals"])
        dimensions = n_features, self.max_bins, n_classes
        params = TreeParams(*dimensions, self.features_per_split, self.max_depth)
        return BranchedForestTrainer(
            params, self.n_trees, self.max_branch_cells, self.max_nodes, self.seed
        )

    def _settings(self, feature_subset_strategy: str) -> dict:
        return {
            "numTrees": self.n_trees,
            "maxDepth": self.max_depth,
            "maxBins": self.max_bins,
            "minInstancesPerNode": 1,
            "featureSubsetStrategy": feature_subset_strategy,
            "seed": self.seed,
            "weightCol": WEIGHT_COLUMN,
            "cacheNodeIds": True,
        }


Learner = Logistic | Forest
