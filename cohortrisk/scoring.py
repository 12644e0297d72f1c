"""Fit and persist the study artifacts once, then use them to score new survey files."""

from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrisk.functions.drugs import has_event
from cohortrisk.functions.values import missing_to_null
from cohortrisk.models.classifier import PREDICTION_COLUMN, Classifier
from cohortrisk.models.evaluation import FOREST, LOGISTIC, Experiment
from cohortrisk.operators.lookup import Lookup
from cohortrisk.plans import labelling
from cohortrisk.plans.strata import compute_stratum_statistics
from cohortrisk.plans.survey_batches import (
    build_batch_report,
    select_cohort_per_batch,
    inspect_batches,
)
from cohortrisk.plans.training import rebalance
from cohortrisk.session import run_in_parallel
from cohortrisk.sources import outputs
from cohortrisk.sources.batches import AppendOnlyTable, BucketedTable
from cohortrisk.sources.csv import scan_csv_fields, write_csv
from cohortrisk.sources.tables import require_columns, require_paths
from cohortrisk.workspace import checkpoint, checkpoint_summary

MODELS = ("logistic", "forest")

# Required columns and types of the study's two input tables.
_REPORT_COLUMN_TYPES = {
    "age_group": "string",
    "polypharmacy_risk": "string",
    "outc_cod": "string",
    "drug_risk_score": "double",
}
_COHORT_COLUMN_TYPES = {
    "participant_id": "bigint",
    "age_group": "string",
    "num_presc_taken": "double",
    "health_score": "bigint",
}
_SCORES_SCHEMA = (
    "batch string, participant_id bigint, age_group string, polypharmacy_risk string,"
    " health_score bigint, n_conditions int, composite_risk double, synthetic_risk string,"
    " logistic_risk string, forest_risk string"
)


def _read_typed_table(
    spark: SparkSession, path: str, column_types: dict[str, str]
) -> DataFrame:
    require_paths(spark, [path])
    df = scan_csv_fields(spark, path)
    require_columns(df, path, column_types)
    # Cast via decimal: other tools write integers as "12.0", which a direct bigint cast rejects.
    decimal_casts = {
        name: F.col(name).cast("decimal(19, 0)")
        for name in column_types
        if column_types[name] == "bigint"
    }
    df = missing_to_null(df, list(column_types)).withColumns(decimal_casts)
    return df.select(*(F.col(name).cast(dtype) for name, dtype in column_types.items()))


@dataclass(frozen=True)
class FrozenStudy:
    """Artifacts required for scoring: stratum statistics, scaling bounds and fitted classifiers."""

    strata: DataFrame
    bounds: DataFrame
    classifiers: dict[str, Classifier]

    @classmethod
    def from_csv(cls, spark: SparkSession, reports_path: str, cohort_path: str) -> Self:
        """Fit the study from its cleaned reports and cohort, each a CSV file or a folder."""

        def compute_strata() -> DataFrame:
            reports_df = _read_typed_table(spark, reports_path, _REPORT_COLUMN_TYPES)
            flagged_df = reports_df.withColumn(
                "has_event", has_event(F.col("outc_cod"))
            )
            return checkpoint_summary(compute_stratum_statistics(flagged_df))

        def load_participants() -> DataFrame:
            return labelling.prepare_banded_participants(
                _read_typed_table(spark, cohort_path, _COHORT_COLUMN_TYPES)
            )

        return cls.fit(*run_in_parallel(spark, load_participants, compute_strata))

    @classmethod
    def fit(cls, participants_df: DataFrame, strata_df: DataFrame) -> Self:
        """Label the participants and train both classifiers, as the standalone jobs do.

        ``participants_df`` is the output of ``prepare_banded_participants``.
        """
        enriched_df = labelling.enrich(participants_df, strata_df)
        experiment = Experiment.of(rebalance(enriched_df), enriched_df)
        classifiers = run_in_parallel(
            experiment.spark,
            lambda: experiment.fit(LOGISTIC),
            lambda: experiment.fit_with_holdout(FOREST)[0],
        )
        bounds_df = labelling.compute_scaling_bounds(
            labelling.attach_stratum_statistics(participants_df, strata_df)
        )
        return cls(strata_df, bounds_df, dict(zip(MODELS, classifiers, strict=True)))

    def save(self, folder: str) -> None:
        """Atomically replace the output at ``folder`` with all study artifacts."""
        spark = self.strata.sparkSession

        def write_artifacts(path: str) -> None:
            run_in_parallel(
                spark,
                partial(outputs.write_table, self.strata, f"{path}/strata"),
                partial(outputs.write_table, self.bounds, f"{path}/bounds"),
                *(
                    partial(self.classifiers[name].save, spark, f"{path}/{name}")
                    for name in MODELS
                ),
            )

        outputs.publish(spark, folder, write_artifacts)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the latest version written by ``save``."""
        path = outputs.get_current_version(spark, folder).path
        tables = (
            outputs.read_table(spark, f"{path}/{name}") for name in ("strata", "bounds")
        )
        return cls(
            *tables, {name: Classifier.load(spark, f"{path}/{name}") for name in MODELS}
        )

    def score(self, participants_df: DataFrame) -> DataFrame:
        """Add features, risk and each model's prediction to ``prepare_banded_participants`` output.

        Scaled values are not clipped. A prediction is null if any feature is null or the model was
        trained on fewer than two classes. Each participant is scored independently.
        """
        joined_df = labelling.attach_stratum_statistics(participants_df, self.strata)
        scored_df = labelling.score_participants(joined_df, self.bounds)
        for name, classifier in self.classifiers.items():
            prediction = F.when(
                F.lit(len(classifier.classes) > 1), F.col(PREDICTION_COLUMN)
            )
            scored_df = classifier.predict(scored_df).select(
                *scored_df.columns, prediction.alias(f"{name}_risk")
            )
        return scored_df


class ScoreStore:
    """Stores participant scores by batch. Rescoring a batch replaces only that batch.

    Rows are appended with their run number and become visible once the run is committed to the
    batches table. An interrupted run leaves the scores unchanged, and the batch count is unbounded.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._rows = AppendOnlyTable(
            spark, f"{folder}/rows", f"{_SCORES_SCHEMA}, run int"
        )
        self._batches = BucketedTable(
            spark,
            f"{folder}/batches",
            "batch string, run int, n_bytes bigint",
            ["batch"],
        )

    def score(self, study: FrozenStudy, files_df: DataFrame) -> None:
        """Score the usable batches of transport files and list the rest in ``skipped_batches``."""
        batches_df = checkpoint(inspect_batches(files_df))
        report_df = build_batch_report(batches_df, "n_bytes")
        run_version = write_csv(
            report_df.where("status != 'usable'"), f"{self._folder}/skipped_batches"
        )
        usable_df = report_df.where("status = 'usable'").selectExpr(
            "batch", "n_conditions", "n_bytes", f"{run_version.number} AS run"
        )
        cohort_df = Lookup.of(usable_df, ["batch"], "n_bytes").attach(
            select_cohort_per_batch(files_df, batches_df)
        )
        participants_df = labelling.prepare_banded_participants(
            cohort_df, "batch", "n_conditions", "run"
        )
        self._rows.add(run_version.number, study.score(participants_df))
        self._batches.add(run_version.number, usable_df)

    def read(self) -> DataFrame:
        """Return the participant scores from each batch's latest committed run."""
        latest_run_lookup = Lookup.of(self._batches.read(), ["batch", "run"], "n_bytes")
        scores_df = self._rows.read()
        return latest_run_lookup.attach(scores_df).select(scores_df.drop("run").columns)
