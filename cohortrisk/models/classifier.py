"""Train, apply, persist and cross-validate a risk classifier."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.ml.classification import (
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrisk.functions.values import quoted, string_array_sql
from cohortrisk.models.branches import BranchedForest
from cohortrisk.models.examples import (
    WEIGHT_COLUMN,
    feature_vector,
    build_weighted_examples,
)
from cohortrisk.models.learners import Learner
from cohortrisk.models.tree_groups import GroupedForest
from cohortrisk.operators.keyed import union_all
from cohortrisk.operators.lookup import Lookup
from cohortrisk.operators.sampling import count_rows_per_class
from cohortrisk.operators.scaling import Standardizer
from cohortrisk.operators.splits import N_FOLDS
from cohortrisk.plans.labelling import LABEL_COLUMN
from cohortrisk.plans.training import filter_complete_rows, filter_incomplete_rows
from cohortrisk.session import run_in_parallel, create_small_table
from cohortrisk.sources import outputs
from cohortrisk.workspace import checkpoint

PREDICTION_COLUMN = "predicted_risk"
# Limit concurrent fits: a forest grows with its training set and stays in memory during training.
_MAX_CONCURRENT_EXAMPLES = 2_000_000
_MODEL_TYPES = {
    "logistic": LogisticRegressionModel,
    "forest": RandomForestClassificationModel,
    "grouped_forest": GroupedForest,
    "branched_forest": BranchedForest,
}

Model = (
    LogisticRegressionModel
    | RandomForestClassificationModel
    | GroupedForest
    | BranchedForest
)


def _scaled_feature_vector(scaler: Standardizer) -> Column:
    return feature_vector(scaler.z_scores(), len(scaler.columns))


def class_index(classes: Sequence[str]) -> Column:
    """Return the zero-based index of each row's label in ``classes``."""
    return F.expr(
        f"int(array_position({string_array_sql(classes)}, {LABEL_COLUMN})) - 1"
    )


def rank_feature_importances(
    spark: SparkSession, features: Sequence[str], importances: Iterable[float]
) -> DataFrame:
    """Rank features by ascending importance, breaking ties by name."""
    ascending = sorted(zip(map(float, importances), features, strict=True))
    rows = (
        (name, importance, rank) for rank, (importance, name) in enumerate(ascending, 1)
    )
    return create_small_table(
        spark, rows, "feature string, importance double, importance_rank int"
    )


@dataclass(frozen=True)
class Classifier:
    """A fitted model with its scaler and alphabetically sorted class labels.

    With fewer than two classes, training is skipped: ``model`` is ``None``, and the prediction is
    the only class, or null if there is none.
    """

    scaler: Standardizer
    classes: list[str]
    model: Model | None

    @classmethod
    def fit(cls, df: DataFrame, learner: Learner, scaler: Standardizer) -> Self:
        """Fit a classifier using the scaler's columns as features. They must not contain nulls."""
        examples = build_weighted_examples(
            df, [*scaler.columns, LABEL_COLUMN], learner.layout
        )
        return cls.from_examples(examples, learner, scaler)

    @classmethod
    def from_examples(
        cls, examples: DataFrame, learner: Learner, scaler: Standardizer
    ) -> Self:
        """Fit a classifier on the output of ``build_weighted_examples``."""
        class_counts = count_rows_per_class(examples, LABEL_COLUMN, WEIGHT_COLUMN)
        classes = list(class_counts)
        if len(classes) < 2:
            return cls(scaler, classes, None)
        label_metadata = {"ml_attr": {"type": "nominal", "vals": classes}}
        label = (
            class_index(classes).cast("double").alias("label", metadata=label_metadata)
        )
        train_df = examples.select(_scaled_feature_vector(scaler), label, WEIGHT_COLUMN)
        return cls(scaler, classes, learner.fit(train_df, sum(class_counts.values())))

    def apply(self, df: DataFrame) -> DataFrame:
        """Score every row, adding the class ``probabilities`` and the predicted class."""
        if self.model is None:
            scored = df.withColumn("probabilities", F.lit([1.0]))
        else:
            scored = self.model.transform(
                df.select("*", _scaled_feature_vector(self.scaler))
            )
            scored = scored.withColumn(
                "probabilities", vector_to_array(F.col("probability"))
            )
        argmax_sql = "int(array_position(probabilities, array_max(probabilities))) - 1"
        prediction = f"get({string_array_sql(self.classes)}, {argmax_sql}) AS {PREDICTION_COLUMN}"
        return scored.selectExpr(*map(quoted, df.columns), prediction, "probabilities")

    def predict(self, df: DataFrame) -> DataFrame:
        """Like ``apply``, but score each distinct feature vector once and join the results back.

        Rows with a missing feature get a null prediction.
        """
        features = self.scaler.columns
        distinct = (
            filter_complete_rows(df, features)
            .groupBy(*features)
            .agg(F.expr("count(*) _n_rows"))
        )
        scored = Lookup.of(self.apply(distinct), features, "_n_rows").attach(df)
        return union_all([scored.drop("_n_rows"), filter_incomplete_rows(df, features)])

    def probability(self, risk_class: str) -> Column:
        """Return the predicted probability of ``risk_class``, or 0 if it was unseen in training."""
        if risk_class not in self.classes:
            return F.lit(0.0)
        return F.col("probabilities")[self.classes.index(risk_class)]

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return a logistic model's standardised coefficients, with intercepts that sum to 0."""
        rows = []
        if self.model is not None:
            intercepts = self.model.interceptVector.toArray()
            weights = self.model.coefficientMatrix.toArray()
            for class_idx, name in enumerate(self.classes):
                terms = dict(zip(self.scaler.columns, weights[class_idx], strict=True))
                terms["intercept"] = intercepts[class_idx] - intercepts.mean()
                rows += [(name, term, float(value)) for term, value in terms.items()]
        return create_small_table(
            spark, rows, "risk_class string, term string, coefficient double"
        )

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return a forest's normalised Gini feature importances, all 0 if it has no splits."""
        features = self.scaler.columns
        if self.model is None:
            return rank_feature_importances(spark, features, [0.0] * len(features))
        if isinstance(self.model, GroupedForest | BranchedForest):
            return rank_feature_importances(spark, features, self.model.importances())
        return rank_feature_importances(
            spark, features, self.model.featureImportances.toArray()
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Overwrite the output at ``folder`` with the model, scaler statistics and class labels."""

        def write_model(path: str) -> None:
            if self.model is not None:
                self.model.save(f"{path}/model")

        type_names = (
            name
            for name, type_ in _MODEL_TYPES.items()
            if isinstance(self.model, type_)
        )
        metadata = {"scaling": self.scaler.figures, "classes": self.classes}
        outputs.publish(
            spark, folder, write_model, model=next(type_names, None), **metadata
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the most recently saved classifier from ``folder``."""
        version = outputs.get_current_version(spark, folder)
        model_type = _MODEL_TYPES.get(version.facts["model"])
        model = model_type.load(f"{version.path}/model") if model_type else None
        return cls(
            Standardizer(version.facts["scaling"]), version.facts["classes"], model
        )


def cross_validate(
    df: DataFrame,
    learner: Learner,
    scaler: Standardizer,
    n_folds: int = N_FOLDS,
    scale_per_fold: bool = False,
) -> DataFrame:
    """Score each ``fold`` with a model trained on the other folds. Small fits run concurrently.

    Returns the weighted examples with their fold, label and prediction. The study uses one scaler
    for all folds, which leaks held-out data into training. With ``scale_per_fold``, the scaler is
    refitted on each fold's training rows instead.
    """
    columns = [*scaler.columns, LABEL_COLUMN, "fold"]
    examples = build_weighted_examples(df, columns, learner.layout)
    parallelism = max(1, _MAX_CONCURRENT_EXAMPLES // max(1, examples.count()))

    def score_fold(fold: int) -> DataFrame:
        is_train = F.col("fold") != fold
        fold_scaler = (
            Standardizer.fit(df.where(is_train), scaler.columns)
            if scale_per_fold
            else scaler
        )
        fitted = Classifier.from_examples(
            examples.where(is_train), learner, fold_scaler
        )
        return checkpoint(
            fitted.apply(examples.where(f"fold = {fold}")).drop("probabilities")
        )

    fold_jobs = (partial(score_fold, fold) for fold in range(1, n_folds + 1))
    return union_all(run_in_parallel(df.sparkSession, *fold_jobs, at_once=parallelism))


def join_out_of_fold_predictions(
    df: DataFrame, cv_results: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Join the predictions from ``cross_validate`` back to its input rows."""
    join_keys = ["fold", *features]
    distinct = cv_results.groupBy(*join_keys, PREDICTION_COLUMN).agg(
        F.sum(WEIGHT_COLUMN).alias("_n_rows")
    )
    return Lookup.of(distinct, join_keys, "_n_rows").attach(df).drop("_n_rows")
