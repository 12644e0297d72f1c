"""Streaming risk scoring for prescription survey responses."""

from pyspark.sql import DataFrame, SparkSession

from cohortrisk.operators.key_filter import KeyFilter
from cohortrisk.operators.lookup import Lookup
from cohortrisk.operators.skew import hint_shuffle_join
from cohortrisk.plans.cohort import select_prescription_counts, with_prescription_band
from cohortrisk.plans.labelling import (
    attach_stratum_statistics,
    compute_scaling_bounds,
    score_participants,
)
from cohortrisk.sources import outputs
from cohortrisk.sources.batches import AppendOnlyTable
from cohortrisk.sources.buckets import read_bucketed, write_bucketed
from cohortrisk.streaming.job import StreamJob
from cohortrisk.workspace import checkpoint_with_total

_KEY = ["participant_id"]


class ParticipantLabels(StreamJob):
    """Scores each response against the cohort, strata and scaling bounds saved by ``freeze``.

    A restarted stream reuses the same snapshot, so scores stay comparable over time. Each
    micro-batch reads only the cohort buckets containing its respondents.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "row_id bigint, participant_id bigint, polypharmacy_risk string,"
            " composite_risk double, synthetic_risk string"
        )
        self.table = AppendOnlyTable(spark, f"{folder}/table", schema)

    @property
    def frozen(self) -> bool:
        return (
            outputs.find_current_version(self.spark, self._path("bounds")) is not None
        )

    def freeze(self, participants: DataFrame, strata: DataFrame) -> None:
        """Snapshot the cohort, the stratum statistics and the scaling bounds derived from them.

        ``participants`` is the output of ``prepare_banded_participants``.
        """
        write_bucketed(
            participants.drop("polypharmacy_risk"), self._path("cohort"), _KEY
        )
        tables = {
            "strata": strata,
            "bounds": compute_scaling_bounds(
                attach_stratum_statistics(participants, strata)
            ),
        }
        for name, df in tables.items():
            outputs.write_table(df, self._path(name))

    def prepare(self, df: DataFrame) -> DataFrame:
        return with_prescription_band(select_prescription_counts(df))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        respondents, n_respondents = checkpoint_with_total(
            batch_df.groupBy(_KEY).count()
        )
        cohort = read_bucketed(
            self.spark,
            self._path("cohort"),
            near=KeyFilter(respondents, _KEY, n_respondents),
        )
        cohort_lookup = Lookup.of(
            cohort.join(hint_shuffle_join(respondents), _KEY), _KEY, "count"
        )
        enriched_df = attach_stratum_statistics(
            cohort_lookup.attach(batch_df), self._frozen("strata")
        )
        self.table.add(
            batch_id, score_participants(enriched_df, self._frozen("bounds"))
        )

    def result(self) -> DataFrame:
        return self.table.read()

    def _frozen(self, name: str) -> DataFrame:
        return outputs.read_table(self.spark, self._path(name))

    def _path(self, name: str) -> str:
        return f"{self.folder}/frozen_{name}"
