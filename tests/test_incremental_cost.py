"""Tests that small batches need little I/O or shuffle at any table size. All data is synthetic."""

from collections.abc import Callable
from functools import partial
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from cohortrisk.operators.skew import join_details
from cohortrisk.plans.incremental import CaseStore, ReportStore
from cohortrisk.sources import buckets
from cohortrisk.sources.tables import REPORT_TABLES, ReportTables
from cohortrisk.streaming.drugs import DrugRollUp
from cohortrisk.streaming.labels import ParticipantLabels
from cohortrisk.streaming.outcomes import StratumEventRates
from tests.builders import SCHEMAS, version
from tests.support import opened_files, parquet_files, shuffled_bytes, total_file_size

N_STORED = 50_000
N_BUCKETS = 64
N_CHANGED = 5
# The keys of the stored rows alone take eight bytes each, since hashes do not compress.
MAX_INCREMENTAL_BYTES = 2 * N_STORED


@pytest.fixture
def stored(spark, configure):
    configure(buckets.ROWS_PER_BUCKET_SETTING, str(3 * N_STORED // N_BUCKETS))
    return spark.range(0, N_STORED, 1, 2).selectExpr(
        "id AS row_id",
        "string(xxhash64(id)) AS primaryid",
        "xxhash64(id) AS participant_id",
        "'alpha' AS drugname",
        "'Child' AS age_group",
        "'Low' AS polypharmacy_risk",
        "id % 30 AS health_score",
    )


def assert_incremental_cost(
    spark, folder: Path, run_batch: Callable[[], object]
) -> None:
    """Assert that the batch shuffles, reads and writes only a fraction of the stored data.

    It may open at most one bucket per changed key in each table's large initial version.
    """
    existing_files = parquet_files(folder)
    with opened_files(folder) as opened:
        assert shuffled_bytes(spark, run_batch) < MAX_INCREMENTAL_BYTES
    base_versions = [
        path
        for path in folder.rglob("v000001")
        if len([*path.glob("_b*")]) == N_BUCKETS
    ]
    assert base_versions
    for version_folder in base_versions:
        scanned = opened & parquet_files(version_folder)
        assert (
            0 < len({f.parent for f in scanned}) <= N_CHANGED
            and len(scanned) <= 2 * N_CHANGED
        )
    assert total_file_size(opened) < total_file_size(existing_files) / 7
    assert (
        total_file_size(parquet_files(folder) - existing_files)
        < total_file_size(existing_files) / 50
    )


def make_report_batch(df, quarter: str, **overrides) -> ReportTables:
    values = dict.fromkeys(
        name for table in REPORT_TABLES for name in SCHEMAS[table].names
    )
    values |= version(
        F.col("primaryid"), F.col("primaryid"), quarter_id=quarter, **overrides
    )
    columns = {name: F.lit(value).cast("string") for name, value in values.items()}
    return ReportTables(*[df.withColumns(columns | {"row_id": F.col("row_id")})] * 4)


@pytest.fixture
def amended(stored) -> ReportTables:
    changed_df = stored.where(f"row_id < {N_CHANGED}").withColumn(
        "row_id", F.col("row_id") + N_STORED
    )
    return make_report_batch(changed_df, "2024Q2", caseversion="2", drugname="Beta")


def test_case_store_update_reads_only_affected_buckets(
    spark, stored, amended, tmp_path
):
    store = CaseStore(spark, str(tmp_path))
    store.apply(make_report_batch(stored, "2024Q1").demo, ["2024Q1"])
    assert_incremental_cost(
        spark, tmp_path, lambda: store.apply(amended.demo, ["2024Q2"])
    )
    assert store.change_log().where("change_kind = 'update'").count() == N_CHANGED


def test_report_store_update_reads_only_affected_buckets(
    spark, stored, amended, tmp_path
):
    def refresh(tables: ReportTables, quarter: str):
        store.apply(tables, [quarter])
        return store.history()

    store = ReportStore(spark, str(tmp_path))
    refresh(make_report_batch(stored, "2024Q1", drugname="Alpha"), "2024Q1")
    assert_incremental_cost(spark, tmp_path, partial(refresh, amended, "2024Q2"))
    assert max(store.history().collect()) == (
        "2024Q2",
        N_STORED,
        0,
        0,
        5,
        N_STORED + 5,
        N_STORED,
    )


def test_micro_batch_reads_only_affected_buckets(spark, stored, tmp_path):
    job_classes = (DrugRollUp, StratumEventRates, ParticipantLabels)
    rollup, rates, labels = (
        cls(spark, f"{tmp_path}/{cls.__name__}") for cls in job_classes
    )
    metrics = ("confidence", "ade_likelihood_adjusted", "avg_drug_risk_adjusted")
    strata = stored.where("row_id = 0").select("age_group", "polypharmacy_risk")
    rates.freeze(stored)
    labels.freeze(
        stored.drop("row_id"), strata.withColumns(dict.fromkeys(metrics, F.lit(1.0)))
    )
    for job, columns in (
        (rollup, ["primaryid", "row_id", "drugname"]),
        (rates, ["primaryid"]),
        (labels, ["participant_id", "row_id", "polypharmacy_risk"]),
    ):
        batch_df = stored.where(f"row_id < {N_CHANGED}").select(columns)
        job.store(stored.select(columns), 0)
        job.store(batch_df, 1)
        assert_incremental_cost(
            spark, Path(job.folder), partial(job.store, batch_df, 2)
        )


def test_filtered_out_ids_are_not_rebuilt_or_joined_to_details(spark, tmp_path):
    df = spark.range(0, 1000, 1, 2).selectExpr(
        "id AS row_id", "string(id) AS primaryid"
    )
    country = F.expr("IF(row_id < 10, 'US', 'FR')")
    tables = make_report_batch(df, "2024Q1", drugname="Alpha", occr_country=country)
    store = ReportStore(spark, str(tmp_path))
    with mock.patch(
        "cohortrisk.plans.incremental.join_details", wraps=join_details
    ) as join_spy:
        store.apply(tables, ["2024Q1"])
    assert [call.args[1].count() for call in join_spy.call_args_list] == [10, 10, 10]
    assert store._rebuilt(["2024Q1"]).count() == store.read().count() == 10
