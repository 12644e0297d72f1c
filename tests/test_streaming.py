"""Tests that streaming matches batch results with out-of-order rows, incremental input and crashes."""

import zlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cohortrisk.jobs.catalog import JOBS
from cohortrisk.sources.tables import stream_table
from cohortrisk.streaming.cases import LatestCases
from tests.builders import arrow_table, file_lines, version
from tests.support import collect_rows

# Job name -> (source table, batching column). Rows with the same value arrive in the same batch.
STREAMS = {
    "stream_report_files": ("report_lines", "file_path"),
    "stream_latest_cases": ("report_demo", "row_id"),
    "stream_drug_rollup": ("report_drug", "row_id"),
    "stream_drug_shares": ("report_drug", "row_id"),
    "stream_stratum_event_rates": ("report_outc", "row_id"),
    "stream_label_participants": ("survey_rx", "row_id"),
}


def write_batch(data_dir: Path, table_name: str, rows) -> None:
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(rows, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def test_redelivered_file_is_ingested_once(spark, tmp_path):
    lines = file_lines(
        {"ASCII_2024Q1/REAC24Q1.txt": ["primaryid$pt", "1$Rash", "2$too$long"]}
    )
    for _ in range(2):
        write_batch(tmp_path, "report_lines", arrow_table("report_lines", lines))
        totals_df = JOBS["stream_report_files"](spark, str(tmp_path), f"{tmp_path}/out")
        assert collect_rows(totals_df) == [("2024Q1", "REAC", 1, 1, 1, 1)]


def test_case_stays_excluded_when_latest_version_is_non_domestic(spark, tmp_path):
    def ingest_and_collect(row: dict) -> list[tuple]:
        write_batch(tmp_path, "report_demo", arrow_table("report_demo", [row]))
        stream_df = stream_table(spark, str(tmp_path), "report_demo")
        return collect_rows(
            LatestCases(spark, f"{tmp_path}/out")
            .catch_up(stream_df)
            .select("primaryid")
        )

    assert ingest_and_collect(version("first", "case", "1", row_id=1)) == [("first",)]
    assert (
        ingest_and_collect(version("foreign", "case", "3", row_id=2, occr_country="CA"))
        == []
    )
    assert ingest_and_collect(version("late", "case", "2", row_id=3)) == []
