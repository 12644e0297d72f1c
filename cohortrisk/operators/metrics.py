"""Classification metrics. Most derive from one small table of confusion counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortrisk.operators.ordering import SLICE_KEYS, sort_into_slices, with_offsets
from cohortrisk.workspace import checkpoint

_COUNT_COLUMNS = ("support", "n_predicted", "n_correct")
_SCORE_EXPRESSIONS = {
    "precision_score": "try_divide(n_correct, n_predicted)",
    "recall_score": "try_divide(n_correct, support)",
    "f1_score": "try_divide(2 * n_correct, support + n_predicted)",
}


def confusion_counts(
    df: DataFrame,
    label_col: str,
    prediction_col: str,
    by: Sequence[str] = (),
    weight_col: str | None = None,
) -> DataFrame:
    """Count the rows ``n`` for each observed pair of ``actual`` and ``predicted`` classes."""
    class_cols = (
        F.col(label_col).alias("actual"),
        F.col(prediction_col).alias("predicted"),
    )
    return df.groupBy(*by, *class_cols).agg(
        (F.sum(weight_col) if weight_col else F.count("*")).alias("n")
    )


def confusion_matrix(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the counts with missing cells zero-filled, over all actual and predicted classes."""
    collected = counts.groupBy(*by).agg(
        F.expr("array_union(collect_set(actual), collect_set(predicted)) AS classes"),
        F.expr(
            "map_from_entries(collect_list((array(actual, predicted), n))) AS cells"
        ),
    )
    return (
        collected.selectExpr("*", "explode(classes) AS actual")
        .selectExpr("*", "explode(classes) AS predicted")
        .selectExpr(
            *by,
            "actual",
            "predicted",
            "coalesce(cells[array(actual, predicted)], 0) AS n",
        )
    )


def build_classification_report(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return counts, precision, recall and F1 per ``risk_class``, with the overall accuracy.

    Metrics with a zero denominator are reported as 0.
    """
    stacked = counts.selectExpr(
        *by,
        "stack(2, actual, n, 0L, IF(actual = predicted, n, 0L), predicted, 0L, n, 0L)"
        f" AS (risk_class, {', '.join(_COUNT_COLUMNS)})",
    )
    per_class = (
        stacked.where("risk_class IS NOT NULL")
        .groupBy(*by, "risk_class")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
    )
    with_accuracy = per_class.groupBy(*by).agg(
        F.collect_list(F.struct("risk_class", *_COUNT_COLUMNS)).alias("classes"),
        F.expr("coalesce(try_divide(sum(n_correct), sum(support)), 0) AS accuracy"),
    )
    scores = (
        f"coalesce({ratio}, 0) AS {name}" for name, ratio in _SCORE_EXPRESSIONS.items()
    )
    exploded = with_accuracy.selectExpr(*by, "inline(classes)", "accuracy")
    return exploded.selectExpr(*by, "risk_class", *_COUNT_COLUMNS, *scores, "accuracy")


def with_averages(report: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the rows ``macro avg`` and ``weighted avg``, the latter weighted by support.

    Any additional metric columns are also averaged, ignoring classes where they are null.
    """
    stack_sql = "stack(3, risk_class, 1L, 'macro avg', 1L, 'weighted avg', support) AS (role, weight)"
    mean_sql = "try_divide(sum({0} * weight), sum(weight) FILTER (WHERE {0} IS NOT NULL))".format
    extra_metrics = report.drop(
        *by, "risk_class", *_COUNT_COLUMNS, *_SCORE_EXPRESSIONS, "accuracy"
    ).columns
    return (
        report.selectExpr("*", stack_sql)
        .groupBy(*by, F.col("role").alias("risk_class"))
        .agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
            *(
                F.expr(f"coalesce({mean_sql(name)}, 0) AS {name}")
                for name in _SCORE_EXPRESSIONS
            ),
            F.max("accuracy").alias("accuracy"),
            *(F.expr(f"{mean_sql(name)} AS {name}") for name in extra_metrics),
        )
    )


def compute_roc_auc(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``roc_auc`` per group: the probability that a positive scores above a negative.

    Ties count as half. ``scored_df`` has a ``score``, a row count ``n`` and a positive-class flag
    ``member``. Pairwise comparison is avoided by a distributed sort of the scores and a cumulative
    count of the negatives below each one.
    """
    counts = scored_df.groupBy(*by, "score").agg(
        F.expr("sum(IF(member, n, 0D)) AS members"),
        F.expr("sum(IF(member, 0D, n)) AS others"),
    )
    negatives_below = (
        F.sum("others").over(Window.partitionBy(*SLICE_KEYS).orderBy("score"))
        - F.col("others") / 2
    )
    slice_totals = (
        sort_into_slices(checkpoint(counts), by, ["score"])
        .withColumn("wins", F.col("members") * negatives_below)
        .groupBy(*SLICE_KEYS, *by)
        .agg(
            F.expr("sum(wins) wins"),
            F.expr("sum(members) members"),
            F.expr("sum(others) _size"),
        )
    )
    auc_sql = "try_divide(sum(wins + members * _before), sum(members) * max(_total)) AS roc_auc"
    return with_offsets(slice_totals).groupBy(*by).agg(F.expr(auc_sql))


def compute_fold_scores(report: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``accuracy``, ``macro_f1`` and ``weighted_f1`` per non-empty ``fold`` of a report."""
    return (
        report.where("support + n_predicted > 0")
        .groupBy(*by, "fold")
        .agg(
            F.max("accuracy").alias("accuracy"),
            F.avg("f1_score").alias("macro_f1"),
            F.expr("sum(f1_score * support) / sum(support) AS weighted_f1"),
        )
    )


def summarize_fold_scores(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Summarize ``compute_fold_scores`` across folds, using the population standard deviation."""
    return (
        scores.unpivot(
            list(by), ["accuracy", "macro_f1", "weighted_f1"], "metric", "score"
        )
        .groupBy(*by, "metric")
        .agg(
            F.count("*").cast("int").alias("n_folds"),
            F.avg("score").alias("mean"),
            F.expr("IF(min(score) < max(score), stddev_pop(score), 0) AS std"),
            F.min("score").alias("minimum"),
            F.max("score").alias("maximum"),
        )
    )
