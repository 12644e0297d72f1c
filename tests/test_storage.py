"""Tests for output storage, CSV I/O, batch tables and the checkpoint directory."""

import random
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pandas as pd
import pytest

from cohortrisk import workspace
from cohortrisk.errors import InputError, SettingsError
from cohortrisk.functions.values import MISSING_MARKERS
from cohortrisk.operators.profiling import get_numeric_columns
from cohortrisk.session import (
    get_broadcast_threshold,
    default_setting,
    create_small_table,
)
from cohortrisk.sources import filesystem, outputs
from cohortrisk.sources.batches import AppendOnlyTable, BucketedTable
from cohortrisk.sources.csv import read_csv, read_untyped_csv, scan_csv, write_csv
from tests.support import assert_same_rows, collect_rows


@pytest.mark.parametrize("split_bytes", ["128MB", "20KB"])
def test_csv_round_trips_arbitrary_text(spark, tmp_path, configure, split_bytes):
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    # Synthetic strings that cover CSV quoting, escaping and encoding edge cases.
    fragments = [
        *"a ,\"\\\n\r\t#$'",
        "\r\n",
        '""',
        "é",
        "😀",
        "\ufeff",
        "\uffff",
        "\0",
        "NA",
    ]
    rng = random.Random(2)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(3000)]
    texts += ["007", "x" * 500_000]
    rows = [(text, i, 1 / (i + 1), text) for i, text in enumerate(texts)]
    write_csv(
        create_small_table(spark, rows, "a string, n long, x double, b string"),
        str(tmp_path),
    )
    expected = [
        tuple(None if value in MISSING_MARKERS else value for value in row)
        for row in rows
    ]
    assert (
        sorted(collect_rows(read_csv(spark, str(tmp_path))), key=lambda row: row[1])
        == expected
    )


def test_csv_output_is_readable_by_pandas(spark, tmp_path):
    rows = [(1, 'say "a, b"\\\n')]
    output = write_csv(
        create_small_table(spark, rows, "n long, text string"), str(tmp_path)
    )
    [part_file] = Path(output.path).glob("*.csv")
    assert list(pd.read_csv(part_file).itertuples(index=False)) == rows


def test_infers_schema_for_external_csv(spark, tmp_path):
    content = (
        b"n,x,text,gappy,flag,dose\r\n1,0.5,NA,NA,True,4d\r\n2,,kept,7,false,5\r\n"
    )
    (tmp_path / "in.csv").write_bytes(content)
    df = scan_csv(spark, str(tmp_path / "in.csv"))
    assert_same_rows(
        df, [(1, 0.5, None, None, True, "4d"), (2, None, "kept", 7, False, "5")]
    )


def test_overwrite_replaces_output_without_deleting_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    first_output = write_csv(spark.range(5), str(tmp_path))
    write_csv(spark.range(2), str(tmp_path))
    assert_same_rows(read_csv(spark, str(tmp_path)), [(0,), (1,)])
    assert Path(first_output.path).exists() and (tmp_path / "notes.txt").exists()


def test_interrupted_write_leaves_output_unchanged(spark, tmp_path):
    def write_then_interrupt(path):
        spark.range(9).write.parquet(path)
        raise KeyboardInterrupt

    with pytest.raises(InputError, match="No complete output"):
        outputs.read_table(spark, str(tmp_path))
    outputs.write_table(spark.range(1), str(tmp_path))
    with pytest.raises(KeyboardInterrupt):
        outputs.publish(spark, str(tmp_path), write_then_interrupt)
    assert outputs.read_table(spark, str(tmp_path)).count() == 1
    outputs.write_table(spark.range(3), str(tmp_path))
    assert outputs.read_table(spark, str(tmp_path)).count() == 3


def test_overwrites_only_listed_partitions(spark, tmp_path):
    def overwrite_and_read(rows, quarters):
        df = create_small_table(spark, rows, "quarter string, n int")
        outputs.replace_partitions(df, str(tmp_path), "quarter", quarters)
        return outputs.read_partitions(spark, str(tmp_path))

    overwrite_and_read([("a", 1), ("b", 2), ("c", 3)], ["a", "b", "c"])
    assert_same_rows(
        overwrite_and_read([("a", 9), ("b", 4)], ["b"]), [("a", 1), ("b", 4), ("c", 3)]
    )
    assert_same_rows(overwrite_and_read([], ["c"]), [("a", 1), ("b", 4)])


def test_upserts_are_idempotent_and_preserved_by_compaction(spark, tmp_path):
    schema = "key string, value int"

    def open_table():
        return BucketedTable(
            spark, str(tmp_path), schema, keys=["key"], compact_after=2
        )

    assert open_table().read().count() == 0
    batches = [[("a", 1), (None, 1)], [("a", 2), ("b", 2)], [(None, None)], [("b", 4)]]
    for batch_id, rows in enumerate(batches):
        open_table().add(batch_id, create_small_table(spark, rows, schema))
    table = open_table()
    table.add(1, create_small_table(spark, [("a", 99)], schema))

    assert table.batches == [0, 1, 2, 3]
    assert_same_rows(table.read(), [("a", 2), ("b", 4), (None, None)])
    assert_same_rows(table.read(["value"], through=1), [(1,), (2,), (2,)])
    assert_same_rows(table.changes(), [row for rows in batches for row in rows])
    assert_same_rows(table.changes(through=0), batches[0])
    expected = [
        (batch_id, *row)
        for batch_id in (0, 2, 3)
        for row in collect_rows(table.read(through=batch_id))
    ]
    assert_same_rows(table.snapshots([0, 2, 3], "batch"), expected)
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_append_only_table_compacts_in_tiers_and_reads_one_marker(spark, tmp_path):
    def open_table():
        return AppendOnlyTable(spark, str(tmp_path), "id long", compact_after=2)

    for batch_id in range(13):
        open_table().add(batch_id, spark.range(batch_id, batch_id + 1, 1, 1))
    with mock.patch.object(
        filesystem, "read_text", wraps=filesystem.read_text
    ) as read_text_spy:
        df = open_table().read()
    assert read_text_spy.call_count == 1
    assert_same_rows(df, spark.range(13))
    assert_same_rows(open_table().read(through=9), spark.range(10))
    assert len({Path(file).parent for file in df.inputFiles()}) == 3


def test_detects_only_fully_numeric_columns(spark, tmp_path):
    rows = [("1", " 2.5", "4d", None, "NA"), ("", "070", "5", None, "2")]
    schema = ", ".join(f"{name} string" for name in "abcde")
    write_csv(create_small_table(spark, rows, schema), str(tmp_path))
    df = read_untyped_csv(spark, str(tmp_path))
    assert_same_rows(df.select(get_numeric_columns(df)), [(1.0, 2.5), (None, 70.0)])
    assert get_numeric_columns(
        spark.range(1).selectExpr("id", "id AS row_id", "'1'")
    ) == ["id"]


def test_materialize_writes_to_checkpoint_dir(spark):
    [file] = workspace.materialize(spark.range(0, 3, 1, 1)).inputFiles()
    assert workspace.get_checkpoint_folder(spark).removeprefix("file:") in file


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_default_setting_is_reverted_and_respects_user_config(spark):
    with default_setting(spark, "spark.sql.files.openCostInBytes", "1"):
        assert spark.conf.get("spark.sql.files.openCostInBytes") == "1"
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None
    with default_setting(spark, "spark.sql.shuffle.partitions", "3"):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


@pytest.mark.parametrize(
    ("setting", "n_bytes"), [("-1", -1), ("64MB", 2**26), ("512b", 512)]
)
def test_reads_broadcast_threshold_from_session_config(
    spark, configure, setting, n_bytes
):
    configure("spark.sql.autoBroadcastJoinThreshold", setting)
    assert get_broadcast_threshold(spark) == n_bytes
