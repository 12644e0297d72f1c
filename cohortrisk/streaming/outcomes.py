"""Streaming adverse event rates per stratum, updated as outcomes arrive for cleaned reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrisk.functions.bands import STRATUM
from cohortrisk.functions.drugs import has_event
from cohortrisk.operators.key_filter import KeyFilter
from cohortrisk.operators.skew import hint_shuffle_join
from cohortrisk.sources import outputs
from cohortrisk.sources.batches import BucketedTable
from cohortrisk.sources.buckets import read_bucketed, write_bucketed
from cohortrisk.sources.tables import select_keyed_details
from cohortrisk.streaming.job import StreamJob
from cohortrisk.workspace import checkpoint_with_total


class StratumEventRates(StreamJob):
    """Tracks adverse event rates for a snapshot of reports. Call ``freeze`` first.

    Each report is written to the events table once, when its first event arrives. A micro-batch
    reads only the snapshot and event buckets that match its keys.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._reports = f"{folder}/frozen_reports"
        self._sizes = f"{folder}/frozen_strata"
        schema = "primaryid string, age_group string, polypharmacy_risk string"
        self.events = BucketedTable(
            spark, f"{folder}/events", schema, ["primaryid"], unique=False
        )

    @property
    def frozen(self) -> bool:
        return outputs.find_current_version(self.spark, self._sizes) is not None

    def freeze(self, reports_df: DataFrame) -> None:
        """Snapshot the reports and strata that outcomes are counted against."""
        write_bucketed(
            reports_df.select("primaryid", *STRATUM), self._reports, ["primaryid"]
        )
        by_stratum = read_bucketed(self.spark, self._reports).groupBy(*STRATUM)
        outputs.write_table(
            by_stratum.agg(F.count("*").alias("confidence")), self._sizes
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        outcomes_df = select_keyed_details(df, "outc", ["outc_cod"])
        return outcomes_df.where(has_event(F.col("outc_cod"))).select("primaryid")

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        report_ids_df, n_reports = checkpoint_with_total(batch_df.distinct())
        key_filter = KeyFilter(report_ids_df, ["primaryid"], n_reports)
        first_events_df = (
            read_bucketed(self.spark, self._reports, near=key_filter)
            .join(hint_shuffle_join(report_ids_df), "primaryid")
            .join(
                hint_shuffle_join(self.events.read(["primaryid"], near=key_filter)),
                "primaryid",
                "left_anti",
            )
        )
        self.events.add(batch_no, first_events_df, n_rows=n_reports)

    def result(self) -> DataFrame:
        event_counts_df = self.events.read().groupBy(*STRATUM).count()
        return (
            outputs.read_table(self.spark, self._sizes)
            .join(event_counts_df, list(STRATUM), "left")
            .selectExpr(*STRATUM, "confidence", "coalesce(count, 0) AS n_events")
            .withColumn("ade_likelihood", F.expr("n_events / confidence"))
        )
