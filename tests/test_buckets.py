"""Bucketed table tests: correctness against an in-memory reference, and per-batch I/O cost."""

import random
from collections import Counter
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cohortrisk.errors import InputError
from cohortrisk.operators.key_filter import KeyFilter
from cohortrisk.session import create_small_table
from cohortrisk.sources import buckets, filesystem, outputs
from cohortrisk.sources.batches import BucketedTable
from tests.support import (
    InjectedFailure,
    assert_same_rows,
    fail_before_commit,
    opened_files,
    parquet_files,
)

SCHEMA = "key long, value long"


def count_parquet_rows(files) -> int:
    return sum(pq.read_metadata(file).num_rows for file in files)


@pytest.mark.parametrize("unique", [True, False])
def test_batches_round_trip_across_compaction_and_bucket_splits(
    spark, tmp_path, configure, unique
):
    def open_table() -> BucketedTable:
        return BucketedTable(
            spark, str(tmp_path), SCHEMA, ["key"], unique, compact_after=2
        )

    configure(buckets.ROWS_PER_BUCKET_SETTING, "20")
    rng, keys, added_rows, snapshots = random.Random(30), [None, *range(150)], [], []
    for batch, size in enumerate([15, 70, 15, 0, 15, 100, 70, 3, 15, 70, 2]):
        rows = [(key, batch) for key in rng.sample(keys, size)]
        open_table().add(batch, create_small_table(spark, rows, SCHEMA))
        added_rows += rows
        snapshots.append([*dict(added_rows).items()] if unique else [*added_rows])

    table = open_table()
    parts = buckets.list_parts(outputs.get_current_version(spark, str(tmp_path)))
    assert max(Counter(part.bucket for part in parts).values()) <= 2
    assert_same_rows(table.read(), snapshots[-1])
    assert_same_rows(table.read(through=5), snapshots[5])
    assert_same_rows(
        table.changes(4, 6), [row for row in added_rows if 4 <= row[1] <= 6]
    )
    predicate = F.col("key").isNull() | F.col("key").isin(7, 8, 999)
    key_filter = KeyFilter(
        create_small_table(spark, [(None,), (7,), (8,), (999,)], "key long"), ["key"]
    )
    assert_same_rows(
        table.read(near=key_filter).where(predicate), table.read().where(predicate)
    )
    if unique:
        expected = [
            (batch_id, *row)
            for batch_id in (2, 6, 10)
            for row in snapshots[batch_id]
            if row[0] in (None, 7, 8)
        ]
        assert_same_rows(
            table.snapshots([2, 6, 10], "batch", key_filter).where(predicate), expected
        )


def test_batch_io_is_independent_of_table_size(spark, tmp_path, configure):
    configure(buckets.ROWS_PER_BUCKET_SETTING, "3000")
    io_costs = []
    for n_stored in (4_000, 64_000):
        table_dir = tmp_path / str(n_stored)
        table = BucketedTable(spark, str(table_dir), SCHEMA, ["key"], compact_after=2)
        table.add(0, spark.range(n_stored).selectExpr("id AS key", "0L AS value"))
        initial_files = parquet_files(table_dir)
        n_read = 0
        for batch in range(1, 8):
            key_filter = KeyFilter(
                spark.range(batch, batch + 1, 1, 1).toDF("key"), ["key"], 1
            )
            with opened_files(table_dir) as files_read:
                table.add(
                    batch,
                    table.read(near=key_filter).withColumn("value", F.expr("1L")),
                    n_rows=1,
                )
            n_read += count_parquet_rows(files_read)
        assert (
            len(table.additions())
            < outputs.get_current_version(spark, str(table_dir)).number
        )
        assert tuple(table.read().agg(F.count("*"), F.sum("value")).first()) == (
            n_stored,
            7,
        )
        io_costs.append(
            (n_read, count_parquet_rows(parquet_files(table_dir) - initial_files))
        )
    assert io_costs[0] == pytest.approx(io_costs[1], rel=0.1) and io_costs[1][1] < 30


def test_buckets_stay_small_as_table_grows_incrementally(spark, tmp_path, configure):
    configure(buckets.ROWS_PER_BUCKET_SETTING, "100")
    table = BucketedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_after=2)
    for batch in range(10):
        table.add(
            batch, spark.range(batch, 1000, 10, 1).selectExpr("id key", "id value")
        )
    assert max(count_parquet_rows([file]) for file in parquet_files(tmp_path)) <= 110
    with opened_files(tmp_path) as files_read:
        assert (
            table.read(near=KeyFilter(spark.range(1).toDF("key"), ["key"])).count() == 1
        )
    assert count_parquet_rows(files_read) < 250 and table.read().count() == 1000


def test_open_table_does_not_reread_commit_history(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path), SCHEMA, ["key"])
    for batch in range(5):
        with mock.patch.object(
            filesystem, "read_text", wraps=filesystem.read_text
        ) as read_spy:
            table.add(batch, create_small_table(spark, [(batch, 0)], SCHEMA), n_rows=1)
            assert table.batches == list(range(batch + 1))
            assert table.changes(since=batch).count() == 1
        assert read_spy.call_count <= 2


def test_hot_key_bucket_is_written_by_multiple_tasks(spark, tmp_path, configure):
    configure(buckets.ROWS_PER_BUCKET_SETTING, "1000")
    df = spark.range(9000).selectExpr("IF(id % 3 = 0, 0, id) AS key", "id AS value")
    BucketedTable(spark, str(tmp_path), SCHEMA, ["key"], unique=False).add(0, df)
    assert max(count_parquet_rows([file]) for file in parquet_files(tmp_path)) < 1400


def test_interrupted_compaction_is_retried_without_data_loss(spark, tmp_path):
    def add_batch(batch: int) -> BucketedTable:
        table = BucketedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_after=1)
        table.add(
            batch, create_small_table(spark, [(0, batch), (batch + 1, batch)], SCHEMA)
        )
        return table

    add_batch(0)
    with fail_before_commit("v000003"), pytest.raises(InjectedFailure):
        add_batch(1)
    assert_same_rows(add_batch(1).read(), [(0, 1), (1, 0), (2, 1)])
    compacted_df = add_batch(2).read()
    assert len(compacted_df.inputFiles()) == 1
    assert_same_rows(compacted_df, [(0, 2), (1, 0), (2, 1), (3, 2)])
    with pytest.raises(InputError, match="not bucketed by value"):
        BucketedTable(spark, str(tmp_path), SCHEMA, ["value"])


@pytest.mark.parametrize("unique", [True, False])
def test_batch_without_hot_keys_is_computed_once(spark, tmp_path, configure, unique):
    configure(buckets.ROWS_PER_BUCKET_SETTING, "100")
    n_computed = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda key: n_computed.add(1) or key, "long")
    df = spark.range(0, 900, 1, 2).select(
        F.col("id").alias("key"), counting_udf("id").alias("value")
    )
    table = BucketedTable(spark, str(tmp_path), SCHEMA, ["key"], unique=unique)
    table.add(0, df, n_rows=900)
    assert n_computed.value == 900
    assert_same_rows(table.read(), [(key, key) for key in range(900)])
