"""Streaming jobs that incrementally update drug lists and drug mention shares."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrisk.functions.drugs import LIST_SEPARATOR, high_risk_flag
from cohortrisk.operators.key_filter import KeyFilter
from cohortrisk.operators.lookup import Lookup
from cohortrisk.operators.skew import hint_shuffle_join
from cohortrisk.plans.drugs import normalized_names
from cohortrisk.plans.mentions import explode_mentions
from cohortrisk.plans.reports import with_polypharmacy
from cohortrisk.sources.batches import BucketedTable
from cohortrisk.streaming.job import AggregatingJob, StreamJob
from cohortrisk.workspace import checkpoint_with_total

_ROLLUP_COLUMNS = ("primaryid", "drugname", "num_drugs", "polypharmacy_risk")


class DrugRollUp(StreamJob):
    """Maintains each report's drug list and polypharmacy band.

    The output table also holds the state. It tracks the minimum ``row_id`` per drug name, so a
    late-arriving row can still move its name earlier in the list. Each micro-batch reads only the
    buckets containing its reports and upserts only those reports.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "primaryid string, drugname string, num_drugs bigint, polypharmacy_risk string,"
            " names array<struct<row_id: bigint, drugname: string>>"
        )
        self.table = BucketedTable(spark, f"{folder}/table", schema, ["primaryid"])

    def prepare(self, df: DataFrame) -> DataFrame:
        return normalized_names(df, ["primaryid", "row_id"]).where(
            "primaryid IS NOT NULL"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        report_ids, n_reports = checkpoint_with_total(
            batch_df.select("primaryid").distinct()
        )
        key_filter = KeyFilter(report_ids, ["primaryid"], n_reports)
        existing_df = (
            self.table.read(["primaryid", "names"], near=key_filter)
            .join(hint_shuffle_join(report_ids), "primaryid", "left_semi")
            .selectExpr("primaryid", "inline(names)")
        )
        updated_df = (
            existing_df.unionByName(batch_df)
            .groupBy("primaryid", "drugname")
            .agg(F.min("row_id").alias("row_id"))
            .groupBy("primaryid")
            .agg(F.expr("sort_array(collect_list(struct(row_id, drugname))) AS names"))
            .withColumn("drugname", F.array_join("names.drugname", LIST_SEPARATOR))
        )
        self.table.add(batch_id, with_polypharmacy(updated_df), n_rows=n_reports)

    def result(self) -> DataFrame:
        return self.table.read(_ROLLUP_COLUMNS)


class DrugShares(AggregatingJob):
    """Tracks each token's share of drug mentions per quarter.

    Only counts are stored. Shares are computed on read, because each new row changes every share
    in its quarter.
    """

    schema = "quarter_id string, token string, n_mentions bigint"
    keys = ("quarter_id", "token")

    def prepare(self, df: DataFrame) -> DataFrame:
        tokens = explode_mentions(normalized_names(df, ["quarter_id"]), ["quarter_id"])
        return tokens.groupBy(*self.keys).agg(F.count("*").alias("n_mentions"))

    def result(self) -> DataFrame:
        counts = Lookup.of(self.table.read(), self.keys, "n_mentions")
        shares = counts.with_share("share", ["quarter_id"]).table
        return shares.withColumn("high_risk_drug", high_risk_flag(F.col("share")))
