"""Jobs that train, apply and evaluate risk classifiers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrisk.jobs.inputs import job_folder, load_cohort, load_enriched
from cohortrisk.models import outcomes
from cohortrisk.models.classifier import (
    PREDICTION_COLUMN,
    Classifier,
    cross_validate,
    join_out_of_fold_predictions,
)
from cohortrisk.models.evaluation import (
    FOREST,
    LOGISTIC,
    STRATIFIED_ITERATIONS,
    Experiment,
)
from cohortrisk.models.examples import WEIGHT_COLUMN
from cohortrisk.models.indicators import IndicatorModel
from cohortrisk.models.learners import Learner, Logistic
from cohortrisk.operators import metrics
from cohortrisk.operators.keyed import union_all
from cohortrisk.operators.scaling import Standardizer
from cohortrisk.operators.splits import N_FOLDS, with_shuffled_folds
from cohortrisk.plans import training
from cohortrisk.plans.labelling import FEATURES, LABEL_COLUMN
from cohortrisk.plans.reports import clean_reports
from cohortrisk.scoring import FrozenStudy, ScoreStore
from cohortrisk.session import run_in_parallel, create_small_table
from cohortrisk.sources import outputs
from cohortrisk.sources.archive import restore_binary_files
from cohortrisk.sources.csv import write_csv, write_csvs
from cohortrisk.sources.tables import load_report_tables, load_table
from cohortrisk.workspace import checkpoint, checkpoint_summary


def _build_experiment(spark: SparkSession, data_dir: str) -> Experiment:
    enriched = load_enriched(spark, data_dir)
    return Experiment.of(training.rebalance(enriched), enriched)


def _predict_with_saved_model(
    experiment: Experiment, classifier: Classifier, folder: str
) -> DataFrame:
    classifier.save(experiment.spark, f"{folder}/classifier")
    return experiment.predictions(
        Classifier.load(experiment.spark, f"{folder}/classifier")
    )


def _cross_validate_participants(
    folds: DataFrame, learner: Learner
) -> tuple[DataFrame, DataFrame]:
    """Return each participant's out-of-fold prediction and the per-fold confusion counts."""
    folds = checkpoint(folds)
    cv_results = cross_validate(folds, learner, Standardizer.fit(folds, FEATURES))
    fold_counts = metrics.confusion_counts(
        cv_results, LABEL_COLUMN, PREDICTION_COLUMN, ["fold"], WEIGHT_COLUMN
    )
    predictions, counts = run_in_parallel(
        folds.sparkSession,
        lambda: join_out_of_fold_predictions(folds, cv_results, FEATURES),
        lambda: checkpoint_summary(fold_counts),
    )
    return (
        predictions.select("participant_id", "fold", LABEL_COLUMN, PREDICTION_COLUMN),
        counts,
    )


def _baseline_confusion_counts(labelled: DataFrame, *by: str) -> DataFrame:
    predictions = training.with_baseline_prediction(labelled)
    return checkpoint_summary(
        metrics.confusion_counts(predictions, LABEL_COLUMN, PREDICTION_COLUMN, by)
    )


def evaluate_logistic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the logistic model with cross-validation, on the training set and on the cohort.

    Returns the classification reports. Writes them with their averages, along with the confusion
    matrices, the fold summary and the count of excluded rows.
    """
    evaluation = _build_experiment(spark, data_dir).evaluate_logistic()
    write_csvs(
        spark, evaluation.tables, job_folder(spark, output_dir, "evaluate_logistic")
    )
    return evaluation.report


def evaluate_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the random forest with cross-validation, on the holdout set and on the cohort.

    Produces the same outputs as ``evaluate_logistic`` and also writes the feature importances.
    """
    evaluation = _build_experiment(spark, data_dir).evaluate_forest()
    write_csvs(
        spark, evaluation.tables, job_folder(spark, output_dir, "evaluate_forest")
    )
    return evaluation.report


def compare_risk_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare both classifiers on per-class metrics, their averages and ROC AUC.

    Writes the results to ``class_reports``.
    """
    reports = _build_experiment(spark, data_dir).compare()
    write_csv(
        reports, f"{job_folder(spark, output_dir, 'compare_risk_models')}/class_reports"
    )
    return reports


def evaluate_without_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both models' predictions for participants held out before rebalancing and scaling."""
    folds = checkpoint(
        training.assign_participant_folds(load_enriched(spark, data_dir))
    )
    is_holdout = F.col("fold") == N_FOLDS
    experiment = Experiment.of(
        training.rebalance(folds.where(~is_holdout)), folds.where(is_holdout)
    )

    def fit_and_predict(name: str, learner: Learner) -> DataFrame:
        predictions = experiment.predictions(experiment.fit(learner))
        return predictions.select(
            F.lit(name).alias("model"),
            "participant_id",
            LABEL_COLUMN,
            PREDICTION_COLUMN,
        )

    return union_all(
        run_in_parallel(
            spark,
            lambda: fit_and_predict("logistic", LOGISTIC),
            lambda: fit_and_predict("forest", FOREST),
        )
    )


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regularised logistic regression coefficients of risk class on standardised features."""
    train_df = training.filter_complete_rows(load_enriched(spark, data_dir))
    classifier = Classifier.fit(
        train_df, Logistic(tolerance=1e-6), Standardizer.fit(train_df, FEATURES)
    )
    return classifier.coefficients(spark)


def logistic_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict every participant's class probabilities with the logistic model.

    Saves the model to ``classifier`` and reloads it for scoring.
    """
    experiment = _build_experiment(spark, data_dir)
    folder = job_folder(spark, output_dir, "logistic_predictions")
    return _predict_with_saved_model(experiment, experiment.fit(LOGISTIC), folder)


def logistic_cross_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each participant's out-of-fold logistic prediction, using shuffled, stratified folds.

    Writes per-fold ``class_reports`` and ``confusion_matrices``.
    """
    complete_df = training.filter_complete_rows(load_enriched(spark, data_dir))
    folds = with_shuffled_folds(complete_df, training.PARTICIPANT_KEY, [LABEL_COLUMN])
    learner = Logistic(max_iterations=STRATIFIED_ITERATIONS)
    predictions, counts = _cross_validate_participants(folds, learner)
    tables = {
        "class_reports": metrics.with_averages(
            metrics.build_classification_report(counts, ["fold"]), ["fold"]
        ),
        "confusion_matrices": metrics.confusion_matrix(counts, ["fold"]),
    }
    write_csvs(
        spark, tables, job_folder(spark, output_dir, "logistic_cross_validation")
    )
    return predictions


def forest_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict every participant's class probabilities with the random forest.

    Saves the model to ``classifier`` and reloads it for scoring.
    """
    experiment = _build_experiment(spark, data_dir)
    folder = job_folder(spark, output_dir, "forest_predictions")
    return _predict_with_saved_model(
        experiment, experiment.fit_with_holdout(FOREST)[0], folder
    )


def forest_cross_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each participant's out-of-fold forest prediction, using unshuffled, stratified folds.

    Writes ``fold_scores`` and ``fold_summary``.
    """
    folds = training.assign_participant_folds(load_enriched(spark, data_dir))
    predictions, counts = _cross_validate_participants(folds, FOREST)
    scores = metrics.compute_fold_scores(
        metrics.build_classification_report(counts, ["fold"])
    )
    tables = {
        "fold_scores": scores,
        "fold_summary": metrics.summarize_fold_scores(scores),
    }
    write_csvs(spark, tables, job_folder(spark, output_dir, "forest_cross_validation"))
    return predictions


def forest_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the six features by their importance in the random forest risk classifier."""
    experiment = _build_experiment(spark, data_dir)
    classifier, _ = experiment.fit_with_holdout(FOREST)
    return experiment.importances(classifier)


def score_new_participants(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every participant in the survey files with the frozen study.

    Returns each participant's risk and both predicted classes. The first run exports ``reports``
    and ``cohort`` as CSV, then builds and saves ``study`` from them. Every run restores the
    archived files to ``deliveries``, scores them with the reloaded study and writes ``scores``.
    Later runs with the same ``output_dir`` need only the ``survey_files`` table.
    """
    folder = job_folder(spark, output_dir, "score_new_participants")

    def export_reports() -> str:
        cleaned = clean_reports(load_report_tables(spark, data_dir))
        return write_csv(cleaned, f"{folder}/reports").path

    def export_cohort() -> str:
        return write_csv(load_cohort(spark, data_dir), f"{folder}/cohort").path

    archived = load_table(spark, data_dir, "survey_files")
    if outputs.find_current_version(spark, f"{folder}/study") is None:
        FrozenStudy.from_csv(
            spark, *run_in_parallel(spark, export_reports, export_cohort)
        ).save(f"{folder}/study")
    store = ScoreStore(spark, f"{folder}/scores")
    files = restore_binary_files(archived, f"{folder}/deliveries")
    store.score(FrozenStudy.load(spark, f"{folder}/study"), files)
    return store.read()


def predict_serious_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each report's probability of a serious outcome from its drugs and stratum.

    The last quarter is the test set. Saves ``model``, reloads it for scoring and writes its metrics
    to ``quality`` along with those of a constant baseline. Returns an empty DataFrame unless the
    training quarters contain both outcome classes.
    """
    indicators = outcomes.build_report_indicators(load_report_tables(spark, data_dir))
    fitted_model = IndicatorModel.fit(indicators.where("evaluation = 'train'"))
    if fitted_model is None:
        return create_small_table(spark, [], outcomes.PREDICTIONS_SCHEMA)
    folder = job_folder(spark, output_dir, "predict_serious_outcomes")
    fitted_model.save(f"{folder}/model")
    model = IndicatorModel.load(spark, f"{folder}/model")
    scored = checkpoint(model.probabilities(indicators))
    predictions = scored.toDF("primaryid", "evaluation", "has_event", "p_event")
    write_csv(
        outcomes.evaluate_predictions(predictions, model.base_rate), f"{folder}/quality"
    )
    return predictions


def baseline_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of the polypharmacy-only baseline."""
    matrix = metrics.confusion_matrix(
        _baseline_confusion_counts(load_enriched(spark, data_dir))
    )
    return matrix.toDF("actual_risk", "predicted_risk", "n_participants")


def baseline_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and accuracy of the polypharmacy-only baseline."""
    counts = _baseline_confusion_counts(load_enriched(spark, data_dir))
    return metrics.with_averages(metrics.build_classification_report(counts))


def baseline_fold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise accuracy and F1 of the polypharmacy-only baseline over five folds."""
    counts = _baseline_confusion_counts(
        training.assign_participant_folds(load_enriched(spark, data_dir)), "fold"
    )
    return metrics.summarize_fold_scores(
        metrics.compute_fold_scores(
            metrics.build_classification_report(counts, ["fold"])
        )
    )
