"""Tests for the serious-outcome model against Newton's method, on synthetic reports and drugs."""

import random

import numpy as np
import pytest

from cohortrisk.jobs.catalog import JOBS
from cohortrisk.models.indicators import IndicatorModel
from cohortrisk.session import create_small_table
from cohortrisk.sources.csv import read_csv
from tests.builders import version, write_tables


def reference_probabilities(
    features: list[set], labels: np.ndarray, train: np.ndarray
) -> np.ndarray:
    vocab = sorted(
        set().union(*(names for names, is_train in zip(features, train) if is_train))
    )
    x = np.array([[*(name in names for name in vocab), 1] for names in features], float)
    weights = np.zeros(x.shape[1])
    ridge = np.append(np.ones(len(vocab)), 0)
    for _ in range(10):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ ((p - labels) * train) + ridge * weights
        weights -= np.linalg.solve(
            x.T * (p * (1 - p) * train) @ x + np.diag(ridge), gradient
        )
    assert np.abs(gradient).max() < 1e-8
    return p


def test_blockwise_fit_converges_to_reference_solution(spark):
    rng = random.Random(32)
    features = [
        {f"common {rng.randrange(9)}", f"rare {rng.randrange(90)}"} for _ in range(400)
    ]
    labels = np.array(
        [rng.random() < 0.2 + 0.6 * ("common 1" in names) for names in features]
    )
    rows = [
        (i, bool(labels[i]), name) for i, names in enumerate(features) for name in names
    ]
    df = create_small_table(spark, rows, "example int, label boolean, feature string")
    actual = (
        IndicatorModel.fit(df, max_features=50).probabilities(df).orderBy("example")
    )
    expected = reference_probabilities(features, labels, np.ones(400, bool))
    assert np.abs(actual.toPandas().probability - expected).mean() < 0.002


def test_predictions_ignore_held_out_labels_and_unseen_drugs(spark, tmp_path):
    def predict(*outcomes: str) -> dict[str, float]:
        reports = zip(
            ["2024Q1"] * 3 + ["2024Q2"] * 2, ["A", "A/A/", "B", "A", "A/New"], outcomes
        )
        rows = [
            version(
                str(i),
                str(i),
                quarter_id=quarter,
                drugname=name,
                pt="Rash",
                outc_cod=code,
            )
            for i, (quarter, name, code) in enumerate(reports)
        ]
        tables = {f"report_{kind}": rows for kind in ("demo", "drug", "reac", "outc")}
        predictions = JOBS["predict_serious_outcomes"](
            spark, write_tables(tmp_path, tables)
        )
        return dict(predictions.select("primaryid", "p_event").collect())

    baseline = predict("HO", "OT", "DE", "HO", "HO")
    assert (
        baseline["0"] == baseline["1"] == baseline["3"] == baseline["4"] > baseline["2"]
    )
    assert predict("HO", "OT", "DE", "DE", "DE") == baseline
    assert predict("HO", "HO", "OT", "DE", "HO") == {}
