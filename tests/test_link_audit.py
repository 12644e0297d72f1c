"""Tests that the referential integrity audit keeps partitions small. All data is synthetic."""

import re

from pyspark.sql import functions as F

from cohortrisk.operators import skew
from cohortrisk.plans.quality import audit_referential_integrity
from cohortrisk.sources.tables import ReportTables
from tests.support import assert_same_rows, max_partition_size, physical_plan


def test_shuffle_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    df = spark.range(700).selectExpr(
        "id AS row_id", "string(id % 2) quarter_id", "-id primaryid"
    )
    plan = physical_plan(audit_referential_integrity(ReportTables(*[df] * 4)))
    shuffles = re.findall(
        r"Exchange hashpartitioning\(.*primaryid.*, (\d+)\), (\w+)", plan
    )
    assert set(shuffles) == {("7", "REPARTITION_BY_NUM"), ("28", "REPARTITION_BY_NUM")}


def test_merge_groups_preaggregates_hot_keys_before_shuffle(spark):
    df = spark.range(0, 60_000, 1, 4).selectExpr(
        "IF(id < 900, id, NULL) AS key", "1L AS n"
    )
    merged_df = skew.merge_groups(df, ["key"], {"n": F.sum("n")}, 3)
    assert_same_rows(merged_df, [(None, 59_100), *((key, 1) for key in range(900))])
    assert (
        "LeftSemi" in physical_plan(merged_df) and max_partition_size(merged_df) < 400
    )


def test_large_duplicate_group_has_single_first_occurrence(spark):
    df = spark.range(0, 60_000, 1, 4).selectExpr(
        "id AS row_id",
        "IF(id < 20000, 'Q2', 'Q1') AS quarter_id",
        "CASE WHEN id < 10 THEN string(id) WHEN id % 2 = 0 THEN 'hot' ELSE 'NA' END AS primaryid",
    )
    audit_df = audit_referential_integrity(
        ReportTables(df.where("row_id >= 4"), df, df, df)
    )
    counts = [
        ("Q1", 40_000, 20_000, 0, 0, 40_000),
        ("Q2", 20_000, 9995, 4, 9995, 19_988),
    ]
    tables = ("report_drug", "report_reac", "report_outc")
    assert_same_rows(audit_df, [(table, *row) for table in tables for row in counts])
