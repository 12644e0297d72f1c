"""Tests for distributions, correlations, scaling, metrics and sketches against NumPy and pandas."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cohortrisk.functions.values import MISSING_MARKERS
from cohortrisk.jobs.catalog import JOBS
from cohortrisk.operators import metrics
from cohortrisk.operators.correlation import to_correlation_matrix, compute_correlations
from cohortrisk.operators.distributions import (
    Distributions,
    compute_pairwise_histograms,
)
from cohortrisk.operators.quantiles import compute_exact_quartiles
from cohortrisk.operators.scaling import Standardizer, standardize_out_of_fold
from cohortrisk.plans.drugs import find_frequent_tokens
from cohortrisk.session import create_small_table
from cohortrisk.sources.tables import REPORT_TABLES, SURVEY_TABLES, table_path
from tests.support import (
    assert_same_rows,
    physical_plan,
    collect_rows,
    sql_frame,
    stored_plans,
)


@pytest.fixture(scope="module")
def frame():
    rng = np.random.default_rng(1)
    skewed = rng.lognormal(size=600)
    return pd.DataFrame(
        {
            "skewed": skewed,
            "gappy": np.where(
                rng.random(600) < 0.3, np.nan, rng.normal(size=600) - skewed
            ),
            "offset": 1e9 + rng.integers(0, 5, 600),
            "constant": 0.1,
            "single": [7.0] + [np.nan] * 599,
            "absent": np.nan,
        }
    )


@pytest.fixture(scope="module")
def table(spark, frame):
    schema = ", ".join(f"`{name}` double" for name in frame)
    return create_small_table(spark, frame.itertuples(index=False), schema).repartition(
        3
    )


@pytest.fixture(scope="module")
def distributions(table):
    return Distributions.of(table, table.columns)


@pytest.mark.parametrize("max_in_memory", [0, 10_000])
def test_in_memory_and_iterative_quartiles_are_exact(spark, as_if_large, max_in_memory):
    rng = np.random.default_rng(2)
    groups = {
        size: rng.zipf(1.3, size).astype(float)
        for size in (1, 2, 3, 4, 6, 11, 50, 2000)
    }
    groups[0] = np.array([5.0] * 900 + [*range(100)])
    rows = [(key, value) for key, values in groups.items() for value in values]
    counts = (
        create_small_table(spark, rows, "g int, value double")
        .groupBy("g", "value")
        .count()
    )
    expected = [
        (key, *np.percentile(groups[key], [25, 50, 75]).tolist()) for key in groups
    ]
    actual = compute_exact_quartiles(
        counts.withColumnRenamed("count", "n"), ["g"], max_in_memory
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("n", [4, 40])
def test_quartiles_interpolate_across_bucket_boundaries(spark, as_if_large, n):
    counts = spark.range(1, n + 1).selectExpr(
        "0 AS g", "double(id) AS value", "1L AS n"
    )
    expected = [(0, (n + 3) / 4, (n + 1) / 2, (3 * n + 1) / 4)]
    assert_same_rows(compute_exact_quartiles(counts, ["g"], 0), expected)


def test_weighted_quartiles_of_large_input_use_multiple_passes_without_global_sort(
    spark,
):
    ids = np.arange(300_000)
    counts = spark.range(len(ids)).selectExpr(
        "nullif(id % 2, 0) AS g",
        "sqrt(id) AS value",
        "IF(id = 7, 400000, 1 + id % 5) AS n",
    )
    weights = np.where(ids == 7, 400_000, 1 + ids % 5)
    expected = []
    for parity, group in enumerate([None, 1]):
        values = np.repeat(np.sqrt(ids[parity::2]), weights[parity::2])
        expected.append((group, *np.percentile(values, [25, 50, 75]).tolist()))
    with stored_plans() as plans:
        assert_same_rows(compute_exact_quartiles(counts, ["g"], 20_000), expected)
    assert sum("percentile_approx" in plan for plan in plans) > 2
    assert not any("rangepartitioning" in plan for plan in plans)


def test_summary_matches_pandas(distributions, frame):
    actual = (
        distributions.summary.toPandas().set_index("variable_name").loc[frame.columns]
    )
    assert actual.pop("n_missing").tolist() == frame.isna().sum().tolist()
    np.testing.assert_allclose(actual, frame.describe().T, rtol=1e-9, atol=1e-12)
    assert actual.loc["constant", ["mean", "std"]].tolist() == [0.1, 0.0]


def test_histograms_match_numpy(distributions, frame):
    actual = (
        distributions.histograms()
        .toPandas()
        .sort_values("bin_no")
        .groupby("variable_name")
    )
    for name in ("skewed", "gappy"):
        values = frame[name].dropna()
        n_bins = max(
            len(np.histogram_bin_edges(values, rule)) - 1 for rule in ("fd", "sturges")
        )
        counts, edges = np.histogram(values, n_bins)
        assert actual.get_group(name).n_values.tolist() == counts[counts > 0].tolist()
        np.testing.assert_allclose(
            actual.get_group(name).bin_low, edges[:-1][counts > 0]
        )
    assert actual.get_group("single").values.tolist() == [["single", 0, 6.5, 7.5, 1]]
    assert "absent" not in actual.groups


def test_densities_match_reference_gaussian_kde(distributions, frame):
    actual = (
        distributions.only(["skewed", "constant", "absent"])
        .densities()
        .orderBy("point_no")
    )
    values = frame.skewed.to_numpy()
    grid = np.linspace(values.min(), values.max(), 200)
    bw = values.std(ddof=1) * len(values) ** -0.2
    kernels = np.exp(-(((grid[:, None] - values) / bw) ** 2) / 2) / (
        bw * np.sqrt(2 * np.pi)
    )
    expected = np.column_stack([grid, kernels.mean(axis=1)])
    np.testing.assert_allclose(
        collect_rows(actual.select("x", "density")), expected, atol=1e-12
    )


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    values = [-2.0, -1, 2, 2, 3, 4, 4, 7, 7.5]
    df = create_small_table(
        spark, [(value, 0.1) for value in values], "x double, same double"
    )
    assert_same_rows(
        Distributions.of(df, df.columns).box_plots(),
        [("x", 9, 2.0, 3.0, 4.0, -1.0, 7.0, 1, 1), ("same", 9, *[0.1] * 5, 0, 0)],
    )


def test_pairwise_histograms_include_upper_edge_and_skip_nulls_per_pair(spark):
    df = create_small_table(
        spark, [(0, 5, None), (10, 5, 1), (5, 5, 3)], "a int, b int, c int"
    )
    expected = [
        ("a", "b", 0, 0, 1),
        ("a", "b", 1, 0, 2),
        ("a", "c", 1, 0, 1),
        ("a", "c", 1, 1, 1),
    ]
    expected += [("b", "c", 0, 0, 1), ("b", "c", 0, 1, 1)]
    assert_same_rows(compute_pairwise_histograms(df, df.columns, n_bins=2), expected)


def test_correlations_are_pairwise_and_null_for_constants(table, frame):
    matrix = to_correlation_matrix(
        compute_correlations(table, table.columns), table.columns
    )
    actual = matrix.toPandas().set_index("variable_name")
    varying = ["skewed", "gappy", "offset"]
    np.testing.assert_allclose(
        actual.loc[varying, varying], frame[varying].corr(), atol=1e-6
    )
    assert actual.drop(varying).isna().all(axis=None)


def test_co_moments_merge_across_batches_and_partitions_without_explode(
    spark, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    rng = np.random.default_rng(33)
    values = rng.normal(size=(500, 1)).cumsum(axis=0) + rng.normal(size=(500, 40))
    values[rng.random(values.shape) < 0.3] = np.nan
    # The second column varies overall but is constant wherever the first is non-null.
    values[:300, 0], values[300:, 1] = np.nan, 0.1
    wide = pd.DataFrame(values).add_prefix("x")
    pairs = compute_correlations(
        spark.createDataFrame(pa.table(wide)).coalesce(3), list(wide)
    )
    actual = pairs.toPandas().pivot(index="x_name", columns="y_name").loc[list(wide)]
    expected = wide.corr()
    non_null = wide.notna().to_numpy(int)
    expected.iloc[0, 1] = expected.iloc[1, 0] = np.nan
    np.testing.assert_allclose(actual.correlation[list(wide)], expected, atol=1e-12)
    np.testing.assert_array_equal(actual.n_pairs[list(wide)], non_null.T @ non_null)
    assert (
        "Generate"
        not in physical_plan(pairs).partition("MapInArrow")[2].partition("==")[0]
    )


def test_z_scores_use_population_stddev(table, frame):
    scaler = Standardizer.fit(table, ["skewed", "constant"])
    assert scaler.figures["skewed"] == pytest.approx(
        [np.mean(frame.skewed), np.std(frame.skewed)]
    )
    assert set(collect_rows(table.select(scaler.z_scores()[1]))) == {(0.0,)}


def test_out_of_fold_scaling_uses_only_other_folds(spark):
    df = create_small_table(
        spark, [(1, 1.0), (1, 3.0), (2, 10.0)], "fold int, x double"
    )
    assert_same_rows(
        standardize_out_of_fold(df, ["x"], 5), [(1, -9.0), (1, -7.0), (2, 8.0)]
    )
    assert_same_rows(
        standardize_out_of_fold(df.where("fold = 2"), ["x"], 5), [(2, None)]
    )


def make_confusion_counts(spark, actual: str, predicted: str):
    df = create_small_table(
        spark, zip(actual, predicted, strict=True), "a string, p string"
    )
    return metrics.confusion_counts(df, "a", "p")


def test_classification_metrics_match_hand_computed_values(spark):
    counts = make_confusion_counts(spark, "HLLMMMM", "HLMMMMH")
    matrix = metrics.confusion_matrix(counts).orderBy("actual", "predicted")
    assert [row.n for row in matrix.collect()] == [1, 0, 0, 0, 1, 1, 1, 0, 3]
    assert_same_rows(
        metrics.with_averages(metrics.build_classification_report(counts)),
        [
            ("H", 1, 2, 1, 1 / 2, 1.0, 2 / 3, 5 / 7),
            ("L", 2, 1, 1, 1.0, 1 / 2, 2 / 3, 5 / 7),
            ("M", 4, 4, 3, 3 / 4, 3 / 4, 3 / 4, 5 / 7),
            ("macro avg", 7, 7, 5, 3 / 4, 3 / 4, 25 / 36, 5 / 7),
            ("weighted avg", 7, 7, 5, 11 / 14, 5 / 7, 5 / 7, 5 / 7),
        ],
    )


def test_metrics_are_zero_when_denominator_is_zero(spark):
    report = metrics.build_classification_report(make_confusion_counts(spark, "H", "L"))
    assert_same_rows(report, [("H", 1, 0, 0, *[0.0] * 4), ("L", 0, 1, 0, *[0.0] * 4)])


def test_identical_fold_scores_have_exactly_zero_stddev(spark):
    counts = make_confusion_counts(spark, "HLL", "HLH").withColumn(
        "fold", F.explode(F.lit([1, 2, 3]))
    )
    summary = metrics.summarize_fold_scores(
        metrics.compute_fold_scores(
            metrics.build_classification_report(counts, ["fold"])
        )
    )
    assert [(row.n_folds, row.std) for row in summary.collect()] == [(3, 0.0)] * 3


def test_column_profile_matches_reference_counts(spark, awkward_data):
    spark_types = {"int64": "bigint", "double": "double", "string": "string"}
    expected = []
    for name in (*REPORT_TABLES, *SURVEY_TABLES):
        arrow_table = pq.read_table(table_path(awkward_data, name))
        for field in arrow_table.schema:
            values = pd.Series(
                arrow_table[field.name].drop_null().to_pylist(), dtype=object
            )
            n_missing_markers = int(
                (values.isna() | values.isin(MISSING_MARKERS)).sum()
            )
            counts = (
                arrow_table.num_rows,
                len(values) - n_missing_markers,
                n_missing_markers,
            )
            expected.append((name, field.name, spark_types[str(field.type)], *counts))
    assert_same_rows(JOBS["column_profile"](spark, awkward_data), expected)


def test_approximate_quartiles_are_within_rank_error_bound(spark, sizeable_data):
    columns = (
        sql_frame("survey_values", sizeable_data)
        .groupby(["table_name", "column_name"])
        .x
    )
    actual = JOBS["approx_survey_quartiles"](spark, sizeable_data).collect()
    assert len(actual) == columns.ngroups
    for row in actual:
        values = np.sort(columns.get_group((row.table_name, row.column_name)).dropna())
        if not len(values):
            assert row[2:] == (0, *[None] * 5)
            continue
        assert (row.n_values, row.minimum, row.maximum) == (
            len(values),
            values[0],
            values[-1],
        )
        for p, estimate in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            ranks = np.flatnonzero(values == estimate) + 1
            assert np.abs(ranks - p * len(values)).min() <= 0.001 * len(values) + 1


def test_approximate_quartiles_include_all_null_columns(spark, awkward_data):
    actual = JOBS["approx_survey_quartiles"](spark, awkward_data).where(
        "column_name = 'rxq033'"
    )
    assert_same_rows(actual, [("survey_rx", "rxq033", 0, *[None] * 5)])


def test_finds_frequent_drug_when_long_tail_exceeds_sketch_capacity(spark):
    expr = "IF(id % 94 = 0, 'just above', IF(id % 106 = 1, 'below', string(id)))"
    [row] = find_frequent_tokens(
        spark.range(500_000).selectExpr(f"{expr} AS drugname")
    ).collect()
    assert row.token == "just above"
    assert row.estimated_share == pytest.approx(1 / 94, abs=0.0005)
