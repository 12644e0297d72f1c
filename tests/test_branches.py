"""Tests for random forests trained branch by branch, using synthetic data."""

from dataclasses import replace
from unittest import mock

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier

from cohortrisk.models.branches import BranchedForestTrainer
from cohortrisk.models.classifier import Classifier
from cohortrisk.models.learners import Forest
from cohortrisk.models.trees import Cells, TreeParams, find_leaves
from cohortrisk.operators.scaling import Standardizer
from tests.support import assert_same_rows, collect_rows

FOREST = Forest(n_trees=6, max_nodes=500, max_mllib_rows=0, max_branch_cells=600)


def diagonal(spark, n_rows: int):
    """Return a DataFrame labeled by thresholding the sum of two features, and its fitted scaler."""
    df = spark.range(0, n_rows, 1, 2).selectExpr(
        "double(id % 40) AS x",
        "double(id DIV 40 % 40) AS y",
        "0.1D AS constant",
        "IF(id % 40 + id DIV 40 % 40 < 40, 'Low Risk', 'High Risk') AS synthetic_risk",
    )
    return df, Standardizer.fit(df, ["x", "y", "constant"])


def impurity(cells: Cells, selection: np.ndarray) -> float:
    weights = np.bincount(cells.labels[selection], cells.weights[selection])
    return weights.sum() - (weights**2).sum() / weights.sum()


def test_branch_selects_best_split_and_grows_until_leaves_are_pure():
    rng = np.random.default_rng(0)
    bins = np.unique(rng.integers(0, 16, (300, 3), np.uint8), axis=0)
    cells = Cells(
        bins, rng.integers(0, 3, len(bins)), rng.integers(1, 99, len(bins)) * 1.0
    )
    params = TreeParams(
        n_features=3, n_bins=16, n_classes=3, features_per_split=3, max_depth=30
    )
    left_masks = {
        (feature, threshold): bins[:, feature] <= threshold
        for feature in range(3)
        for threshold in range(15)
    }
    impurities = {
        split: impurity(cells, mask) + impurity(cells, ~mask)
        for split, mask in left_masks.items()
    }

    tree, gains = params.finish(cells, 0, rng)
    assert (tree["feature"][0], tree["cut"][0]) == min(impurities, key=impurities.get)
    assert np.array_equal(
        tree["shares"][find_leaves(tree, bins)], np.eye(3)[cells.labels]
    )
    assert gains.sum() == pytest.approx(impurity(cells, np.arange(len(bins))))
    assert len(params.finish(cells, 29, rng)[0]) == 3


def test_large_input_trains_all_trees_without_mllib(spark):
    df, scaler = diagonal(spark, 64_000)
    with mock.patch.object(RandomForestClassifier, "fit", side_effect=AssertionError):
        fitted = Classifier.fit(df, Forest(), scaler)
    assert (
        fitted.model.branches.where("root = 0").select("nodes").distinct().count()
        == 100
    )
    assert fitted.apply(df).where("predicted_risk = synthetic_risk").count() == 64_000


def test_branches_respect_size_limit_and_keep_all_sampled_rows(spark):
    df, scaler = diagonal(spark, 32_000)
    train_branches = BranchedForestTrainer._branches
    with mock.patch.object(
        BranchedForestTrainer, "_branches", autospec=True, side_effect=train_branches
    ) as spy:
        fitted = Classifier.fit(df, FOREST, scaler)
    trainer, blocks, n_cells, trunks = spy.call_args.args
    blocks = blocks.collect()
    assert n_cells == 1600 and len(trunks) == FOREST.n_trees
    for tree_id, trunk in trunks.items():
        leaves = np.flatnonzero(trunk.nodes["child"] == 0)
        samples = [
            trainer._drawn(block, tree_id, trunk.nodes, leaves) for block in blocks
        ]
        assert sum(cells.weights.sum() for cells, _ in samples) == pytest.approx(
            32_000, rel=0.03
        )
        sizes = np.bincount(
            np.concatenate([leaves[leaf_indices] for _, leaf_indices in samples])
        )
        assert 0 < sizes[list(trunk.roots)].max() <= FOREST.max_branch_cells
    correct_and_unanimous = (
        "predicted_risk = synthetic_risk AND array_max(probabilities) = 1"
    )
    assert fitted.apply(df).where(correct_and_unanimous).count() == 32_000


def test_branched_forest_is_independent_of_partitioning_and_model_storage(
    spark, tmp_path
):
    df, scaler = diagonal(spark, 1600)
    fitted = Classifier.fit(df, FOREST, scaler)
    assert len(fitted.model._groups()) > 1
    refitted = Classifier.fit(
        df.repartition(5), replace(FOREST, max_nodes=10**6), scaler
    )
    refitted.save(spark, str(tmp_path))
    loaded = Classifier.load(spark, str(tmp_path))
    assert_same_rows(loaded.predict(df), fitted.apply(df))
    assert loaded.apply(df.where("x < 0")).count() == 0
    importances = collect_rows(fitted.importances(spark))
    assert_same_rows(loaded.importances(spark), importances)
    assert importances[0] == ("constant", 0, 1) and importances[1][1] + importances[2][
        1
    ] == pytest.approx(1)
