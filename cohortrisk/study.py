"""The end-to-end study as a resumable six-stage pipeline, with each stage persisted as CSV."""

import json
from collections.abc import Callable
from dataclasses import asdict
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrisk.errors import InputError
from cohortrisk.functions.drugs import has_event
from cohortrisk.ingest import read_report_tables, read_survey_tables
from cohortrisk.models.evaluation import Experiment
from cohortrisk.models.learners import Forest, Logistic
from cohortrisk.operators.keyed import union_all
from cohortrisk.plans.cohort import select_cohort
from cohortrisk.plans.labelling import prepare_banded_participants, enrich
from cohortrisk.plans.reports import clean_reports
from cohortrisk.plans.strata import compute_stratum_statistics
from cohortrisk.plans.training import rebalance
from cohortrisk.session import run_in_parallel
from cohortrisk.settings import REPORT_FOLDER, Settings
from cohortrisk.sources import filesystem, outputs
from cohortrisk.sources.csv import read_csv, write_csv
from cohortrisk.sources.tables import REPORT_TABLES, SURVEY_TABLES
from cohortrisk.workspace import checkpoint_summary


def _reports(spark: SparkSession, settings: Settings) -> DataFrame:
    return clean_reports(read_report_tables(spark, settings), settings.parameters)


def _build_cohort(spark: SparkSession, settings: Settings) -> DataFrame:
    tables = read_survey_tables(spark, settings)
    params = settings.parameters
    return select_cohort(tables, params.ethnicities, scored_answer=params.scored_answer)


def _build_enriched(spark: SparkSession, settings: Settings) -> DataFrame:
    reports_df, cohort_df = (
        read_csv(spark, settings.output(name)) for name in ("reports", "cohort")
    )
    strata_df = compute_stratum_statistics(
        reports_df.withColumn("has_event", has_event(F.col("outc_cod"))),
        threshold=settings.parameters.exclusion_threshold,
    )
    return enrich(
        *run_in_parallel(
            spark,
            lambda: prepare_banded_participants(cohort_df),
            lambda: checkpoint_summary(strata_df),
        )
    )


def _build_training_set(spark: SparkSession, settings: Settings) -> DataFrame:
    return rebalance(
        read_csv(spark, settings.output("enriched")), seed=settings.parameters.seed
    )


def _build_experiment(spark: SparkSession, settings: Settings) -> Experiment:
    input_dfs = (
        read_csv(spark, settings.output(name)) for name in ("training", "enriched")
    )
    return Experiment.of(*input_dfs, seed=settings.parameters.seed)


def _run_logistic(spark: SparkSession, settings: Settings) -> DataFrame:
    experiment = _build_experiment(spark, settings)
    return experiment.predictions(experiment.fit(Logistic()))


def _run_forest(spark: SparkSession, settings: Settings) -> DataFrame:
    experiment = _build_experiment(spark, settings)
    model, _ = experiment.fit_with_holdout(Forest(seed=experiment.seed))
    return experiment.predictions(model)


class Stage(NamedTuple):
    """A stage's build function and the inputs, parameters and upstream stages it ``uses``."""

    build: Callable[[SparkSession, Settings], DataFrame]
    uses: tuple[str, ...]


_REPORT_PARAMETERS = ("quarters", "report_type", "occupations", "country")
_SURVEY_PARAMETERS = ("ethnicities", "scored_answer", "ignore_variable_case")
STAGES = {
    "reports": Stage(_reports, (*REPORT_TABLES, REPORT_FOLDER, *_REPORT_PARAMETERS)),
    "cohort": Stage(_build_cohort, (*SURVEY_TABLES, *_SURVEY_PARAMETERS)),
    "enriched": Stage(_build_enriched, ("reports", "cohort", "exclusion_threshold")),
    "training": Stage(_build_training_set, ("enriched", "seed")),
    "logistic": Stage(_run_logistic, ("training", "enriched")),
    "forest": Stage(_run_forest, ("training", "enriched", "seed")),
}


def run_study(
    spark: SparkSession, settings_path: str, stop_after: str | None = None
) -> DataFrame:
    """Run any incomplete or stale stages and return a summary of the completed stages.

    A stage is skipped if its output was fully written and its dependencies are unchanged. An
    input counts as changed if the name, size or modification time of any of its files differs.
    The ``attempt`` column identifies the run that wrote each stage.
    """
    if stop_after not in (None, *STAGES):
        raise InputError(
            f"No stage is called {stop_after}; the stages are {', '.join(STAGES)}"
        )
    settings = Settings.load(spark, settings_path)
    attempt = outputs.publish(
        spark, settings.output("starts"), lambda path: None
    ).number

    fingerprint_tasks = (
        partial(filesystem.fingerprint, spark, path)
        for path in settings.inputs.values()
    )
    state = asdict(settings.parameters) | dict(
        zip(settings.inputs, run_in_parallel(spark, *fingerprint_tasks))
    )
    summaries = []
    for stage_no, (name, stage) in enumerate(STAGES.items(), 1):
        folder = settings.output(name)
        cache_key = json.dumps(
            {dependency: state.get(dependency) for dependency in stage.uses}
        )
        version = outputs.find_current_version(spark, folder)
        if version is None or version.facts.get("basis") != cache_key:
            version = write_csv(
                stage.build(spark, settings), folder, attempt=attempt, basis=cache_key
            )
        state[name] = version.number
        summaries.append(
            read_csv(spark, folder).selectExpr(
                f"'{name}' AS stage",
                f"{stage_no} AS stage_no",
                f"{version.facts['attempt']} AS attempt",
                "count(*) AS n_rows",
            )
        )
        if name == stop_after:
            break
    return union_all(summaries)
