"""Tests for splits, resampling and noise: exact sizes, lack of bias and partition independence."""

import math

import numpy as np
import pandas as pd
import pytest

from cohortrisk.errors import InputError
from cohortrisk.functions.randomness import random_bits
from cohortrisk.jobs.catalog import JOBS
from cohortrisk.operators import sampling, splits
from cohortrisk.plans.labelling import EXPORT_COLUMNS
from cohortrisk.plans.training import NOISY_FEATURES, rebalance
from cohortrisk.sources.csv import read_csv
from tests.support import (
    assert_same_rows,
    max_partition_size,
    physical_plan,
    collect_rows,
    sql_frame,
)


def assert_independent_of_id(df: pd.DataFrame, is_selected: pd.Series) -> None:
    lower_half = df.participant_id <= df.participant_id.median()
    assert is_selected[lower_half].mean() == pytest.approx(
        0.2, abs=3 / math.sqrt(len(df))
    )


def assert_is_study_noise(before: pd.DataFrame, after: pd.DataFrame) -> None:
    original, noisy = (df[list(NOISY_FEATURES)].to_numpy() for df in (before, after))
    assert np.array_equal(np.isnan(original), np.isnan(noisy))
    assert 0 <= np.nanmin(noisy) and np.nanmax(noisy) <= 1
    noise = (noisy - original)[(original > 0.3) & (original < 0.7)]
    assert noise.mean() == pytest.approx(0, abs=0.5 / math.sqrt(len(noise)))
    assert noise.std() == pytest.approx(0.1, abs=0.4 / math.sqrt(len(noise)))
    assert len(set(noise)) > 0.99 * len(noise)
    np.testing.assert_allclose(
        after.weighted_ade_likelihood, before.weighted_ade_likelihood
    )


@pytest.mark.parametrize(("n", "held_out"), [(0, 0), (1, 1), (15, 3), (16, 4)])
def test_holdout_size_is_20_percent_rounded_up(spark, n, held_out):
    split = splits.with_holdout(spark.range(n), ["id"])
    assert split.where("subset = 'validation'").count() == held_out


@pytest.mark.parametrize(
    ("fraction", "max_waiting"), [(0.2, 10_000), (0.37, 0), (0, 1), (1, 1)]
)
def test_holdout_selects_lowest_random_keys_without_shuffle_or_sort(
    spark, fraction, max_waiting
):
    df = spark.range(30_001).selectExpr(
        "nullif(id % 3, 0) AS a", "string(id DIV 3) AS b"
    )
    split = splits.with_holdout(df, ["a", "b"], fraction, max_waiting=max_waiting)
    sorted_rows = df.orderBy(random_bits(["a", "b"], "holdout")).collect()
    holdout = split.where("subset = 'validation'").drop("subset")
    assert set(holdout.collect()) == set(sorted_rows[: math.ceil(fraction * 30_001)])
    assert "Exchange" not in physical_plan(split) and "Sort" not in physical_plan(split)


def test_folds_depend_on_seed_but_not_partitioning(spark, configure):
    df = spark.range(503)
    folds = sorted(collect_rows(splits.with_shuffled_folds(df, ["id"])))
    assert folds != sorted(collect_rows(splits.with_shuffled_folds(df, ["id"], seed=1)))
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert_same_rows(splits.with_shuffled_folds(df.repartition(5), ["id"]), folds)


def test_cohort_splits_have_exact_sizes_and_no_id_bias(spark, sizeable_data):
    cohort_ids = sorted(sql_frame("build_cohort", sizeable_data).participant_id)
    split = JOBS["holdout_split"](spark, sizeable_data).toPandas()
    assert sorted(split.participant_id) == cohort_ids
    assert (split.subset == "validation").sum() == math.ceil(len(cohort_ids) / 5)
    assert_independent_of_id(split, split.subset == "validation")

    folds = JOBS["shuffled_folds"](spark, sizeable_data).toPandas()
    assert sorted(folds.participant_id) == cohort_ids
    for fold in range(1, 6):
        assert (folds.fold == fold).sum() == len(cohort_ids) // 5 + (
            fold <= len(cohort_ids) % 5
        )
        assert_independent_of_id(folds, folds.fold == fold)


def test_oversampling_single_row_class_avoids_partition_skew(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(sampling, "DRAWS_PER_JOIN_KEY", 50)
    df = spark.range(4001).selectExpr("id", "IF(id = 0, 'rare', 'common') AS kind")
    resampled = sampling.resample_classes(df, "kind", ["id"], "common").where(
        "kind = 'rare'"
    )
    assert_same_rows(resampled, [(draw_no, 0, "rare") for draw_no in range(1, 4001)])
    assert max_partition_size(resampled) < 1200


@pytest.mark.parametrize(("anchor", "n_rows"), [("absent", 0), ("only", 10)])
def test_resampling_handles_single_class_and_missing_anchor_class(
    spark, anchor, n_rows
):
    df = spark.range(10).selectExpr("id", "'only' AS kind")
    resampled = sampling.resample_classes(df, "kind", ["id"], anchor, keep_anchor=True)
    assert resampled.count() == n_rows


def test_rejects_high_cardinality_class_column(spark):
    with pytest.raises(InputError, match="too many"):
        sampling.count_rows_per_class(spark.range(1000), "id")


def test_bands_are_resampled_uniformly_with_replacement(spark, sizeable_data):
    participants = sql_frame("survey_participants", sizeable_data)
    resampled = JOBS["resample_participants"](spark, sizeable_data).toPandas()
    m = (participants.polypharmacy_risk == "Moderate").sum()
    assert len(resampled.merge(participants)) == len(resampled) == 3 * m
    for band, sample in resampled.groupby("polypharmacy_risk"):
        scores = participants[participants.polypharmacy_risk == band].health_score
        expected_distinct = len(scores) * (1 - (1 - 1 / len(scores)) ** m)
        assert sorted(sample.draw_no) == [*range(1, m + 1)]
        assert sample.participant_id.nunique() == pytest.approx(
            expected_distinct, abs=math.sqrt(m)
        )
        assert abs(
            sample.health_score.mean() - scores.mean()
        ) <= 5 * scores.std() / math.sqrt(m)
