"""Streaming deduplication to each case's latest version, allowing late and out-of-order data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrisk.plans.cases import (
    DEFAULT_RULES,
    CaseRules,
    filter_eligible_versions,
    version_rank,
)
from cohortrisk.streaming.job import AggregatingJob

_LATEST_CASE_COLUMNS = ("row_id", "primaryid", "caseversion", "age_group")


class LatestCases(AggregatingJob):
    """Maintains one row of state per case, holding its top-ranked version.

    Cases whose top-ranked version is foreign remain in state but are excluded from the result.
    """

    schema = (
        "row_id bigint, caseid string, primaryid string, caseversion double, age_group string,"
        " n_versions bigint, domestic boolean"
    )
    keys = ("caseid",)

    def __init__(
        self, spark: SparkSession, folder: str, rules: CaseRules = DEFAULT_RULES
    ):
        super().__init__(spark, folder)
        self.rules = rules

    def prepare(self, df: DataFrame) -> DataFrame:
        latest_version = F.min_by(
            F.struct(*_LATEST_CASE_COLUMNS, "domestic"), version_rank()
        )
        return (
            filter_eligible_versions(df, ["caseid", *_LATEST_CASE_COLUMNS], self.rules)
            .groupBy("caseid")
            .agg(latest_version.alias("best"), F.count("*").alias("n_versions"))
            .select("caseid", "best.*", "n_versions")
        )

    def result(self) -> DataFrame:
        return self.table.read().where("domestic").drop("domestic")
