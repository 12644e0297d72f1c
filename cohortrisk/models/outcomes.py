"""Model the reports' observed serious outcomes instead of the study's synthetic label."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortrisk.functions.bands import STRATUM
from cohortrisk.operators.keyed import union_all
from cohortrisk.operators.metrics import compute_roc_auc
from cohortrisk.plans.mentions import aggregate_per_report, build_report_mentions
from cohortrisk.sources.tables import ReportTables
from cohortrisk.workspace import checkpoint

PREDICTIONS_SCHEMA = (
    "primaryid string, evaluation string, has_event boolean, p_event double"
)

_MIN_PROBABILITY = 1e-15


def build_report_indicators(tables: ReportTables) -> DataFrame:
    """Build ``IndicatorModel`` input from the cleaned reports, with an ``evaluation`` split column.

    A report's features are its age group, its polypharmacy band and its distinct drugs, named like
    ``drug=alphax``. The latest quarter is ``test`` and all earlier ones are ``train``, since in
    practice a model scores reports that are newer than its training data.
    """
    mentions = checkpoint(build_report_mentions(tables, carry=["quarter_id"]))
    latest_quarter = mentions.agg(F.max("quarter_id")).first()[0]
    stratum_features = F.array(*(F.concat(F.lit(f"{name}="), name) for name in STRATUM))
    feature_dfs = (
        aggregate_per_report(mentions).withColumn(
            "feature", F.explode(stratum_features)
        ),
        mentions.where("token != ''")
        .distinct()
        .withColumn("feature", F.expr("'drug=' || token")),
    )
    return checkpoint(
        union_all(feature_dfs).select(
            F.col("primaryid").alias("example"),
            F.when(F.col("quarter_id") == latest_quarter, "test")
            .otherwise("train")
            .alias("evaluation"),
            F.col("has_event").alias("label"),
            "feature",
        )
    )


def evaluate_predictions(predictions: DataFrame, base_rate: float) -> DataFrame:
    """Compute mean log-loss and ROC AUC per evaluation for the model and a constant baseline."""
    group_keys = ["evaluation", "predictor"]
    predictor_scores = F.create_map(
        F.lit("model"), "p_event", F.lit("constant"), F.lit(base_rate)
    )
    scored = predictions.select(
        "evaluation",
        F.explode(predictor_scores).alias("predictor", "score"),
        F.col("has_event").alias("member"),
        F.lit(1).alias("n"),
    )
    loss = F.expr(
        f"avg(-ln(greatest(IF(member, score, 1 - score), {_MIN_PROBABILITY})))"
    )
    losses = scored.groupBy(group_keys).agg(
        F.count("*").alias("n_reports"), loss.alias("log_loss")
    )
    return losses.join(compute_roc_auc(scored, group_keys), group_keys)
