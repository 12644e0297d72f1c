"""Tests for classifier convergence, holdout accuracy, persistence and degenerate training sets."""

import math
import weakref
from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.linalg import Vectors
from cohortrisk.jobs.catalog import JOBS
from cohortrisk.models.classifier import Classifier, cross_validate
from cohortrisk.models.examples import ExampleLayout, build_weighted_examples
from cohortrisk.models.explanation import compute_feature_importances
from cohortrisk.models.learners import Forest, Logistic
from cohortrisk.operators.metrics import compute_roc_auc
from cohortrisk.operators.scaling import Standardizer
from cohortrisk.plans.labelling import FEATURES
from cohortrisk.plans.training import rebalance
from cohortrisk.session import create_small_table
from cohortrisk.sources.csv import read_csv
from tests.support import assert_same_rows, max_partition_size, collect_rows, sql_frame

SMALL_FOREST = Forest(n_trees=10, max_depth=6)
GROUPED_FOREST = Forest(n_trees=10, max_depth=6, max_nodes=400)
CLASSES = ["High Risk", "Low Risk", "Moderate Risk"]


@pytest.fixture(scope="module")
def inputs(sizeable_data) -> pd.DataFrame:
    return (
        sql_frame("model_inputs", sizeable_data)
        .set_index("participant_id")
        .sort_index()
    )


@pytest.fixture(scope="module")
def planted(spark):
    """Return a DataFrame whose label depends only on ``signal``, and a scaler fitted on it."""
    df = spark.range(300).selectExpr(
        "id / 300 AS signal",
        "double(hash(id) % 10) AS noise",
        "0.1D AS constant",
        "IF(id < 100, 'Low Risk', 'High Risk') AS synthetic_risk",
        "int(id % 5 + 1) AS fold",
    )
    return df, Standardizer.fit(df, ["signal", "noise", "constant"])


def assert_predicts(
    actual: pd.DataFrame, expected: pd.DataFrame, min_accuracy: float
) -> None:
    actual = actual.set_index("participant_id").sort_index()
    assert actual.synthetic_risk.equals(expected.synthetic_risk)
    assert (actual.predicted_risk == actual.synthetic_risk).mean() >= min_accuracy
    group_keys = [expected.features.map(tuple), *(["fold"] if "fold" in actual else [])]
    assert actual.groupby(group_keys).predicted_risk.nunique().max() == 1


def penalised_loss(weights: np.ndarray, x: np.ndarray, y: np.ndarray):
    """Return the L2-penalised loss, gradient and Hessian. The intercept is last in ``x``."""
    logits = x @ weights.T
    log_p = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
    p = np.exp(log_p)
    ridge = np.append(np.ones(x.shape[1] - 1), 0)
    covariance = p[:, :, None] * (np.eye(y.shape[1]) - p[:, None, :])
    hessian = np.einsum("nab,ni,nj->aibj", covariance, x, x).reshape(weights.size, -1)
    return (
        -(y * log_p).sum() + (ridge * weights**2).sum() / 2,
        ((p - y).T @ x + ridge * weights).ravel(),
        hessian + np.diag(np.tile(ridge, y.shape[1])),
    )


@pytest.mark.parametrize(("folded", "n_examples"), [(True, 11), (False, 1000)])
def test_weighted_examples_preserve_row_counts_and_avoid_skew(
    spark, folded, n_examples
):
    df = spark.range(1000).selectExpr("least(id, 10) AS x")
    examples = build_weighted_examples(df, ["x"], ExampleLayout(100, folded))
    assert examples.count() == n_examples and max_partition_size(examples) < 260
    assert_same_rows(examples.groupBy("x").sum("weight"), df.groupBy("x").count())


def test_forest_uses_all_rows_and_is_independent_of_parallelism(spark, monkeypatch):
    df = spark.range(12_000).selectExpr(
        "double(id % 20) AS x",
        "IF(hash(id) % 30 < id % 20, 'Low Risk', 'High Risk') AS synthetic_risk",
    )
    assert build_weighted_examples(df, ["x"], SMALL_FOREST.layout).count() == 12_000
    scaler = Standardizer.fit(df, ["x"])
    predictions = []
    for n_cores in (2, 64):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", n_cores)
        fitted = Classifier.fit(df, SMALL_FOREST, scaler)
        assert fitted.model.numFeatures == 1
        predictions.append(collect_rows(fitted.apply(df.select("x").distinct())))
    assert_same_rows(*predictions)


def test_forest_identifies_signal_feature_regardless_of_partitioning(spark, planted):
    df, scaler = planted
    importances = collect_rows(
        Classifier.fit(df, SMALL_FOREST, scaler).importances(spark)
    )
    assert [feature for feature, _, _ in importances] == ["constant", "noise", "signal"]
    assert importances[0][1] == 0 and sum(
        value for _, value, _ in importances
    ) == pytest.approx(1)
    refitted = Classifier.fit(df.repartition(5), SMALL_FOREST, scaler)
    assert_same_rows(refitted.importances(spark), importances)
    assert len(refitted.model.trees) == SMALL_FOREST.n_trees


def test_large_forest_keeps_one_tree_group_in_memory_and_averages_votes(
    spark, planted, monkeypatch
):
    df, scaler = planted
    live_models = weakref.WeakSet()
    n_live = []
    row_counts = []
    fit = RandomForestClassifier.fit

    def spy_fit(estimator, examples):
        row_counts.append(examples.count())
        return fit(estimator, examples)

    def spy_init(model, *args, original_init=RandomForestClassificationModel.__init__):
        original_init(model, *args)
        live_models.add(model)
        n_live.append(len(live_models))

    monkeypatch.setattr(RandomForestClassifier, "fit", spy_fit)
    monkeypatch.setattr(RandomForestClassificationModel, "__init__", spy_init)
    fitted = Classifier.fit(df, GROUPED_FOREST, scaler)
    scored = fitted.apply(df).select(scaler.z_scores().alias("z"), "*").collect()
    assert max(n_live) == 1 and row_counts == [300, 300]

    paths = (f"{fitted.model.folder}/group{group_index}" for group_index in range(2))
    trees = [
        tree
        for path in paths
        for tree in RandomForestClassificationModel.load(path).trees
    ]
    assert len(trees) == GROUPED_FOREST.n_trees
    for row in scored[90:110]:
        votes = [tree.predictProbability(Vectors.dense(row.z)) for tree in trees]
        assert row.probabilities == pytest.approx(np.mean(votes, axis=0))
    assert np.mean([row.predicted_risk == row.synthetic_risk for row in scored]) > 0.98
    assert collect_rows(fitted.importances(spark))[-1] == (
        "signal",
        pytest.approx(1, abs=0.05),
        3,
    )


@pytest.mark.parametrize("learner", [Logistic(), SMALL_FOREST, GROUPED_FOREST])
def test_save_and_load_preserve_predictions(spark, planted, tmp_path, learner):
    df, scaler = planted
    fitted = Classifier.fit(df, learner, scaler)
    fitted.save(spark, str(tmp_path))
    loaded = Classifier.load(spark, str(tmp_path))
    assert_same_rows(loaded.predict(df), fitted.apply(df))
    unseen_class_probs = loaded.apply(df).select(loaded.probability("Moderate Risk"))
    assert set(collect_rows(unseen_class_probs)) == {(0.0,)}


def test_cross_validation_excludes_held_out_fold_from_training(planted):
    df, scaler = planted
    single_class_folds = df.where("fold = IF(synthetic_risk = 'Low Risk', 1, 2)")
    for subset, expected in (
        (single_class_folds, {(1, "High Risk"), (2, "Low Risk")}),
        (single_class_folds.where("fold = 1"), {(1, None)}),
    ):
        predictions = cross_validate(subset, Logistic(), scaler)
        assert (
            set(collect_rows(predictions.select("fold", "predicted_risk"))) == expected
        )


def test_scale_per_fold_excludes_held_out_fold_from_scaler(planted):
    df, scaler = planted
    two_folds = df.where("fold <= 2")
    with mock.patch.object(
        Classifier, "from_examples", wraps=Classifier.from_examples
    ) as fit_spy:
        cross_validate(two_folds, Logistic(), scaler, n_folds=2, scale_per_fold=True)
    signal_by_fold = two_folds.toPandas().groupby("fold").signal
    stats = sorted(call.args[2].figures["signal"] for call in fit_spy.call_args_list)
    assert np.allclose(
        stats, np.column_stack([signal_by_fold.mean(), signal_by_fold.std(ddof=0)])
    )


def test_feature_importances_are_zero_for_constant_target(planted):
    actual = compute_feature_importances(planted[0], ["signal", "noise"], "constant")
    assert_same_rows(
        actual, [("noise", 0.0, 1, 300, None), ("signal", 0.0, 2, 300, None)]
    )


def test_forest_importances_cover_all_features(spark, small_data):
    actual = JOBS["forest_feature_importances"](spark, small_data).toPandas()
    assert set(actual.feature) == set(FEATURES)
    assert actual.importance.sum() == pytest.approx(1)


def test_model_comparison_matches_per_model_predictions(spark, small_data):
    report = JOBS["compare_risk_models"](spark, small_data).toPandas()
    totals = report[report.risk_class == "macro avg"].set_index("evaluation").support
    assert totals["validation"] == math.ceil(totals["train"] / 5)
    for model, stats in (
        report[report.evaluation == "test"].set_index("risk_class").groupby("model")
    ):
        scored = JOBS[f"{model}_predictions"](spark, small_data).toPandas()
        for label, column in zip(
            CLASSES, ["p_high", "p_low", "p_moderate"], strict=True
        ):
            is_positive = scored.synthetic_risk == label
            probs = scored[column].to_numpy()
            concordance = (
                np.sign(probs[is_positive, None] - probs[~is_positive]) / 2 + 0.5
            )
            assert stats.roc_auc[label] == pytest.approx(concordance.mean())
            assert (
                stats.n_correct[label]
                == (is_positive & (scored.predicted_risk == label)).sum()
            )
        weighted_auc = np.average(
            stats.roc_auc[CLASSES], weights=stats.support[CLASSES]
        )
        assert stats.roc_auc["weighted avg"] == pytest.approx(weighted_auc)


def test_roc_auc_counts_ties_as_half_and_is_null_for_single_class(spark, as_if_large):
    rows = [
        ("a", 0.1, False, 2),
        ("a", 0.5, False, 1),
        ("a", 0.5, True, 2),
        ("a", 0.7, False, 1),
    ]
    rows += [("a", 0.9, True, 1), ("b", 0.3, True, 4)]
    scored = create_small_table(
        spark, rows, "group string, score double, member boolean, n long"
    )
    assert_same_rows(compute_roc_auc(scored, ["group"]), [("a", 9 / 12), ("b", None)])
