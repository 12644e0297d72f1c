"""Streaming ingestion of report files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrisk.operators.keyed import union_all
from cohortrisk.session import run_in_parallel
from cohortrisk.sources.batches import AppendOnlyTable
from cohortrisk.sources.report_files import (
    FILE_COLUMNS,
    index_files,
    malformed_lines,
    parse_lines,
    records,
)
from cohortrisk.streaming.job import StreamJob
from cohortrisk.workspace import checkpoint

_LINEAGE_SCHEMA = "file_path string, line_no bigint, quarter_id string"


class ReportFileLoader(StreamJob):
    """Appends parsed lines to one table per file kind and quarantines malformed lines.

    The input stream contains numbered lines. All lines of a file must arrive in the same
    micro-batch, because parsing depends on the file's header. Redelivered files are ignored.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.tables = {
            kind: AppendOnlyTable(
                spark,
                f"{folder}/{kind.lower()}",
                ", ".join([_LINEAGE_SCHEMA, *(f"{name} string" for name in columns)]),
            )
            for kind, columns in FILE_COLUMNS.items()
        }
        self.quarantine = AppendOnlyTable(
            spark,
            f"{folder}/quarantine",
            f"{_LINEAGE_SCHEMA}, file_kind string, line_text string",
        )
        self.files = AppendOnlyTable(
            spark,
            f"{folder}/files",
            "file_path string, quarter_id string, file_kind string, batch_no bigint",
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        return df.select("file_path", "line_no", "line_text")

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        loaded_df = self.files.read().where(F.col("batch_no") < batch_no)
        new_files_df = checkpoint(
            index_files(batch_df).join(loaded_df, "file_path", "left_anti")
        )
        parsed_df = parse_lines(batch_df, new_files_df)
        appends = [
            (
                self.files,
                new_files_df.withColumn("batch_no", F.lit(batch_no).cast("long")),
            ),
            (self.quarantine, malformed_lines(parsed_df)),
            *((table, records(parsed_df, kind)) for kind, table in self.tables.items()),
        ]
        run_in_parallel(
            self.spark, *(partial(table.add, batch_no, df) for table, df in appends)
        )

    def result(self) -> DataFrame:
        """Return ingestion counts per quarter and file kind."""
        group_keys = ["quarter_id", "file_kind"]
        records_df = union_all(
            table.read(["quarter_id", "primaryid"]).withColumn("file_kind", F.lit(kind))
            for kind, table in self.tables.items()
        )
        metric_dfs = {
            "n_files": self.files.read(group_keys),
            "n_rows": records_df,
            "n_malformed": self.quarantine.read(group_keys),
        }
        tagged_df = union_all(
            df.withColumn("total", F.lit(name)) for name, df in metric_dfs.items()
        )
        counts = (F.count_if(F.col("total") == name).alias(name) for name in metric_dfs)
        return tagged_df.groupBy(*group_keys).agg(
            *counts, F.count_distinct("primaryid").alias("n_reports")
        )
