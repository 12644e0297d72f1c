"""Training data preparation: features, resampling, hold-out sets and cross-validation folds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrisk.jobs import cohort
from cohortrisk.jobs.inputs import export, job_folder, load_cohort, load_enriched
from cohortrisk.models.classifier import class_index
from cohortrisk.operators.sampling import count_rows_per_class, resample_classes
from cohortrisk.operators.scaling import standardize_out_of_fold
from cohortrisk.operators.splits import N_FOLDS, with_holdout, with_shuffled_folds
from cohortrisk.plans import exploration, training
from cohortrisk.plans.labelling import EXPORT_COLUMNS, FEATURES, LABEL_COLUMN
from cohortrisk.plans.training import PARTICIPANT_KEY as KEY
from cohortrisk.session import create_small_table
from cohortrisk.sources.csv import write_csvs
from cohortrisk.workspace import checkpoint


def build_training_set(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebalance the labelled cohort by resampling low and high risk rows with noise, then relabel.

    Writes the modelling columns to the ``training`` CSV.
    """
    folder = job_folder(spark, output_dir, "build_training_set")
    rebalanced_df = training.rebalance(load_enriched(spark, data_dir))
    return export(rebalanced_df, f"{folder}/training", EXPORT_COLUMNS)


def model_inputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the ordered feature array and class index of each participant with all six features.

    Writes the label index mapping to ``classes`` and the excluded participants to ``set_aside``.
    """
    enriched_df = load_enriched(spark, data_dir)
    complete_df = training.filter_complete_rows(enriched_df)
    classes = list(count_rows_per_class(complete_df, LABEL_COLUMN))
    tables = {
        "classes": create_small_table(
            spark, enumerate(classes), f"label_index int, {LABEL_COLUMN} string"
        ),
        "set_aside": training.filter_incomplete_rows(enriched_df),
    }
    write_csvs(spark, tables, job_folder(spark, output_dir, "model_inputs"))
    features = F.array(*FEATURES).cast("array<double>").alias("features")
    return complete_df.select(
        *KEY, features, LABEL_COLUMN, class_index(classes).alias("label_index")
    )


def missing_feature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing feature and risk score values by stratum and column."""
    return exploration.count_missing_features(load_enriched(spark, data_dir))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the features to z-scores, scaling each fold with out-of-fold statistics."""
    folds_df = training.assign_participant_folds(load_enriched(spark, data_dir))
    return standardize_out_of_fold(
        folds_df.select(*KEY, "fold", *FEATURES), FEATURES, N_FOLDS
    )


def jitter_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the noise used in rebalancing to every participant's scaled features."""
    noisy_df = training.with_noise(load_enriched(spark, data_dir))
    return noisy_df.select(*KEY, *FEATURES).drop("confidence")


def resample_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each polypharmacy band to the size of the moderate band."""
    participants_df = cohort.survey_participants(spark, data_dir)
    population_df = checkpoint(
        participants_df.select(*KEY, "polypharmacy_risk", "age_group", "health_score")
    )
    resampled_df = resample_classes(population_df, "polypharmacy_risk", KEY, "Moderate")
    return resampled_df.select(
        "polypharmacy_risk", "draw_no", *KEY, "age_group", "health_score"
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the cohort into training and validation sets, holding out exactly 20%."""
    return with_holdout(checkpoint(load_cohort(spark, data_dir).select(*KEY)), KEY)


def shuffled_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the cohort into five folds of equal size."""
    return with_shuffled_folds(load_cohort(spark, data_dir).select(*KEY), KEY)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the labelled participants into five folds, stratified by class."""
    labelled_df = training.filter_complete_rows(load_enriched(spark, data_dir)).select(
        *KEY, LABEL_COLUMN
    )
    return with_shuffled_folds(labelled_df, KEY, [LABEL_COLUMN])


def ordered_stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each risk class into five contiguous folds, ordered by participant id."""
    folds_df = training.assign_participant_folds(load_enriched(spark, data_dir))
    return folds_df.select(*KEY, LABEL_COLUMN, "class_index", "fold")
