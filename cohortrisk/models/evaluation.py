"""The study's experiments: train on the rebalanced set, and test on labelled participants.

The study's scores are inflated by data leakage: training rows are sampled from the test
participants, and the label is a function of three of the features. An ``Experiment`` takes
the two tables separately, so that a caller can hold participants out first.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrisk.errors import InputError
from cohortrisk.functions.randomness import SEED
from cohortrisk.functions.risk import HIGH, LOW, MODERATE
from cohortrisk.models.classifier import PREDICTION_COLUMN, Classifier, cross_validate
from cohortrisk.models.examples import WEIGHT_COLUMN
from cohortrisk.models.learners import Forest, Learner, Logistic
from cohortrisk.operators import metrics
from cohortrisk.operators.keyed import union_all
from cohortrisk.operators.sampling import count_rows_per_class
from cohortrisk.operators.scaling import Standardizer
from cohortrisk.operators.splits import (
    N_FOLDS,
    with_holdout,
    with_ordered_folds,
    with_shuffled_folds,
)
from cohortrisk.plans.labelling import FEATURES, LABEL_COLUMN
from cohortrisk.plans.training import (
    TRAINING_KEY,
    filter_complete_rows,
    filter_incomplete_rows,
)
from cohortrisk.session import run_in_parallel, create_small_table
from cohortrisk.workspace import checkpoint, checkpoint_summary

LOGISTIC = Logistic()
FOREST = Forest()
STRATIFIED_ITERATIONS = 500

_RUN_KEYS = ("evaluation", "fold")
_CROSS_VALIDATIONS = ("kfold", "stratified", "cv")
_PROBABILITY_COLUMNS = {"p_high": HIGH, "p_low": LOW, "p_moderate": MODERATE}


@dataclass(frozen=True)
class Evaluation:
    """A classification report per evaluation and fold, with supporting tables keyed by name."""

    report: DataFrame
    tables: dict[str, DataFrame]


@dataclass(frozen=True)
class Experiment:
    """Complete training and test rows, with the training set's scaler and class labels.

    ``set_aside`` counts the rows excluded from each table for missing features. ``seed`` controls
    the splits. For ``scale_per_fold`` see ``cross_validate``.
    """

    training: DataFrame
    test: DataFrame
    scaler: Standardizer
    classes: list[str]
    set_aside: DataFrame
    seed: int
    scale_per_fold: bool = False

    @classmethod
    def of(
        cls,
        rebalanced: DataFrame,
        labelled: DataFrame,
        seed: int = SEED,
        scale_per_fold: bool = False,
    ) -> Self:
        """Create an experiment from a rebalanced training set and labelled test participants."""
        rebalanced = checkpoint(
            rebalanced.select(*TRAINING_KEY, *FEATURES, LABEL_COLUMN)
        )
        train_df = filter_complete_rows(rebalanced)
        scaler, class_counts = run_in_parallel(
            train_df.sparkSession,
            lambda: Standardizer.fit(train_df, FEATURES),
            lambda: count_rows_per_class(train_df, LABEL_COLUMN),
        )
        excluded_counts = union_all(
            filter_incomplete_rows(df).selectExpr(
                f"'{name}' AS table_name", "count(*) AS n_rows"
            )
            for name, df in (("training", rebalanced), ("test", labelled))
        )
        test_df = filter_complete_rows(labelled)
        return cls(
            train_df,
            test_df,
            scaler,
            list(class_counts),
            excluded_counts,
            seed,
            scale_per_fold,
        )

    @property
    def spark(self) -> SparkSession:
        return self.training.sparkSession

    def fit(self, learner: Learner) -> Classifier:
        """Fit on all training rows."""
        return Classifier.fit(self.training, learner, self.scaler)

    def fit_with_holdout(self, learner: Learner) -> tuple[Classifier, DataFrame]:
        """Fit on 80% of the training rows and return the classifier and the 20% validation set."""
        split = with_holdout(self.training, TRAINING_KEY, seed=self.seed)
        fitted = Classifier.fit(split.where("subset = 'train'"), learner, self.scaler)
        return fitted, split.where("subset = 'validation'")

    def predictions(self, classifier: Classifier) -> DataFrame:
        """Return test predictions and probabilities; empty with fewer than two training classes."""
        prob_cols = (
            classifier.probability(c).alias(name)
            for name, c in _PROBABILITY_COLUMNS.items()
        )
        scored = classifier.predict(self.test).select(
            "participant_id", LABEL_COLUMN, PREDICTION_COLUMN, *prob_cols
        )
        return self._if_learnable(scored)

    def importances(self, forest: Classifier) -> DataFrame:
        """Return ranked feature importances; empty with fewer than two training classes."""
        return self._if_learnable(forest.importances(self.spark))

    def evaluate_logistic(self, learner: Logistic = LOGISTIC) -> Evaluation:
        """Run k-fold and stratified cross-validation, and score a full fit on train and test."""
        self._reject_unseen_classes()

        def run_full_fit() -> DataFrame:
            return self._counts(self.fit(learner), train=self.training, test=self.test)

        def run_kfold() -> DataFrame:
            folds = with_shuffled_folds(self.training, TRAINING_KEY, seed=self.seed)
            return self._fold_counts("kfold", folds, learner)

        def run_stratified_cv() -> DataFrame:
            folds = with_shuffled_folds(
                self.training, TRAINING_KEY, [LABEL_COLUMN], seed=self.seed
            )
            capped_learner = replace(learner, max_iterations=STRATIFIED_ITERATIONS)
            return self._fold_counts("stratified", folds, capped_learner)

        counts = union_all(
            run_in_parallel(self.spark, run_full_fit, run_kfold, run_stratified_cv)
        )
        return self._summarize(counts, ("kfold", "stratified", "train", "test"))

    def evaluate_forest(self, learner: Forest = FOREST) -> Evaluation:
        """Score an 80/20 holdout fit on validation and test, and run unshuffled cross-validation."""
        self._reject_unseen_classes()

        def run_holdout() -> tuple[Classifier, DataFrame]:
            fitted, validation = self.fit_with_holdout(learner)
            return fitted, self._counts(fitted, validation=validation, test=self.test)

        def run_unshuffled_cv() -> DataFrame:
            source_order = F.array_position(
                F.lit([LOW, HIGH, MODERATE]), F.col("source_risk")
            )
            ordered = self.training.withColumn("source_no", source_order)
            folds = with_ordered_folds(
                ordered, ["source_no", "draw_no"], [LABEL_COLUMN]
            )
            return self._fold_counts("cv", folds, learner)

        (fitted, holdout_counts), cv_counts = run_in_parallel(
            self.spark, run_holdout, run_unshuffled_cv
        )
        return self._summarize(
            holdout_counts.unionByName(cv_counts),
            ("validation", "test", "cv"),
            feature_importances=self.importances(fitted),
        )

    def compare(
        self, logistic: Logistic = LOGISTIC, forest: Forest = FOREST
    ) -> DataFrame:
        """Return both models' classification reports, with averages and per-class ROC AUC."""

        def report_logistic() -> DataFrame:
            fitted = self.fit(logistic)
            return self._ranked_report(
                "logistic", fitted, train=self.training, test=self.test
            )

        def report_forest() -> DataFrame:
            fitted, validation = self.fit_with_holdout(forest)
            return self._ranked_report(
                "forest", fitted, validation=validation, test=self.test
            )

        return self._if_learnable(
            union_all(run_in_parallel(self.spark, report_logistic, report_forest))
        )

    def _ranked_report(
        self, model_name: str, classifier: Classifier, **datasets: DataFrame
    ) -> DataFrame:
        scored = checkpoint(self._scored(classifier, **datasets))
        group_keys = ["evaluation"]
        class_keys = ["evaluation", "risk_class"]
        counts = metrics.confusion_counts(
            scored, LABEL_COLUMN, PREDICTION_COLUMN, group_keys, "n"
        )
        class_scores = (
            F.struct(
                F.lit(name).alias("risk_class"),
                classifier.probability(name).alias("score"),
            )
            for name in _PROBABILITY_COLUMNS.values()
        )
        exploded = scored.select("*", F.inline(F.array(*class_scores)))
        is_positive = F.col(LABEL_COLUMN) == F.col("risk_class")
        roc_auc = metrics.compute_roc_auc(
            exploded.withColumn("member", is_positive), class_keys
        )
        report = metrics.build_classification_report(counts, group_keys).join(
            roc_auc, class_keys, "left"
        )
        averaged = metrics.with_averages(report, group_keys)
        return checkpoint_summary(
            averaged.select(F.lit(model_name).alias("model"), "*")
        )

    def _if_learnable(self, df: DataFrame) -> DataFrame:
        return df.where(F.lit(len(self.classes) > 1))

    def _reject_unseen_classes(self) -> None:
        unseen = [
            name
            for name in count_rows_per_class(self.test, LABEL_COLUMN)
            if name not in self.classes
        ]
        if unseen and len(self.classes) > 1:
            raise InputError(
                f"The test rows have classes unseen in training: {', '.join(unseen)}"
            )

    def _scored(self, classifier: Classifier, **datasets: DataFrame) -> DataFrame:
        combined = union_all(
            df.selectExpr(
                *FEATURES, LABEL_COLUMN, f"'{name}' AS evaluation", "0 AS fold"
            )
            for name, df in datasets.items()
        )
        return classifier.apply(
            combined.groupBy(*combined.columns).agg(F.count("*").alias("n"))
        )

    def _counts(self, classifier: Classifier, **datasets: DataFrame) -> DataFrame:
        scored = self._scored(classifier, **datasets)
        return checkpoint(
            metrics.confusion_counts(
                scored, LABEL_COLUMN, PREDICTION_COLUMN, _RUN_KEYS, "n"
            )
        )

    def _fold_counts(
        self, evaluation: str, folds: DataFrame, learner: Learner
    ) -> DataFrame:
        scored = cross_validate(
            folds, learner, self.scaler, scale_per_fold=self.scale_per_fold
        )
        scored = scored.withColumn("evaluation", F.lit(evaluation))
        return metrics.confusion_counts(
            scored, LABEL_COLUMN, PREDICTION_COLUMN, _RUN_KEYS, WEIGHT_COLUMN
        )

    def _summarize(
        self, counts: DataFrame, evaluations: Sequence[str], **extra: DataFrame
    ) -> Evaluation:
        """Summarise confusion counts, zero-filling any training class that is absent from a run."""
        zero_rows = [
            (name, fold, risk_class, risk_class, 0)
            for name in evaluations
            for fold in (range(1, N_FOLDS + 1) if name in _CROSS_VALIDATIONS else [0])
            for risk_class in self.classes
        ]
        zero_counts = create_small_table(self.spark, zero_rows, counts.schema.toDDL())
        filled_counts = checkpoint_summary(
            self._if_learnable(counts.unionByName(zero_counts))
            .groupBy(*_RUN_KEYS, "actual", "predicted")
            .agg(F.sum("n").alias("n"))
        )
        report = metrics.build_classification_report(filled_counts, _RUN_KEYS)
        scores = metrics.compute_fold_scores(report.where("fold > 0"), ["evaluation"])
        tables = {
            "class_reports": metrics.with_averages(report, _RUN_KEYS),
            "confusion_matrices": metrics.confusion_matrix(filled_counts, _RUN_KEYS),
            "fold_summary": metrics.summarize_fold_scores(scores, ["evaluation"]),
            "rows_set_aside": self.set_aside,
        }
        return Evaluation(report, tables | extra)
