"""Raw table profiling and exploratory analysis of the labelled cohort."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrisk.jobs.inputs import job_folder, load_cohort, load_enriched
from cohortrisk.models.explanation import compute_feature_importances
from cohortrisk.operators.correlation import to_correlation_matrix, compute_correlations
from cohortrisk.operators.distributions import STATISTICS, Distributions, value_counts
from cohortrisk.operators.keyed import union_all
from cohortrisk.operators.profiling import (
    approximate_quartiles,
    fill_counts,
    get_numeric_columns,
)
from cohortrisk.plans import exploration
from cohortrisk.plans.exploration import (
    BOX_VARIABLES,
    DENSITY_VARIABLES,
    EXPLANATORY_VARIABLES,
    KEY_VARIABLES,
    TARGET_COLUMN,
)
from cohortrisk.plans.labelling import EXPORT_COLUMNS
from cohortrisk.plans.reports import clean_reports
from cohortrisk.session import run_in_parallel
from cohortrisk.sources.csv import read_csv, read_untyped_csv, write_csv, write_csvs
from cohortrisk.sources.tables import (
    REPORT_TABLES,
    SURVEY_TABLES,
    load_report_tables,
    load_table,
    load_tables,
)
from cohortrisk.workspace import checkpoint


def _profile_tables(
    tables: dict[str, DataFrame], profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return union_all(
        profile_fn(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type, row count and non-missing count of each column in the seven raw tables."""
    return _profile_tables(
        load_tables(spark, data_dir, (*REPORT_TABLES, *SURVEY_TABLES)), fill_counts
    )


def survey_summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, stddev, min, max and exact quartiles of each survey variable."""
    tables = load_tables(spark, data_dir, SURVEY_TABLES)
    numeric_columns = {name: get_numeric_columns(df) for name, df in tables.items()}
    counts_df = union_all(
        value_counts(tables[name], numeric_columns[name], f"{name}.") for name in tables
    )
    qualified_names = [
        f"{name}.{column}" for name in tables for column in numeric_columns[name]
    ]
    return Distributions.from_counts(counts_df, qualified_names).summary.selectExpr(
        "substring_index(variable_name, '.', 1) AS table_name",
        "substring(variable_name, instr(variable_name, '.') + 1) AS column_name",
        "n_values",
        *STATISTICS,
    )


def approx_survey_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the quartiles of each survey variable. Use when exact ones are too expensive."""
    tables = load_tables(spark, data_dir, SURVEY_TABLES)
    return _profile_tables(
        tables, lambda df: approximate_quartiles(df, get_numeric_columns(df))
    )


def survey_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between demographic variables using pairwise complete rows."""
    demo_df = load_table(spark, data_dir, "survey_demo")
    return compute_correlations(demo_df, get_numeric_columns(demo_df))


def correlate_stored_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute correlations between the columns inferred as numeric in the study's CSV tables.

    Writes ``reports``, ``cohort`` and ``enriched``, then reads them back without a schema.
    """
    folder = job_folder(spark, output_dir, "correlate_stored_tables")
    builders = {
        "reports": lambda: clean_reports(load_report_tables(spark, data_dir)),
        "cohort": lambda: load_cohort(spark, data_dir),
        "enriched": lambda: load_enriched(spark, data_dir).select(*EXPORT_COLUMNS),
    }

    def write_and_reload(name: str) -> DataFrame:
        write_csv(builders[name](), f"{folder}/{name}")
        return read_untyped_csv(spark, f"{folder}/{name}")

    tables = dict(
        zip(
            builders,
            run_in_parallel(
                spark, *(partial(write_and_reload, name) for name in builders)
            ),
        )
    )
    return _profile_tables(
        tables, lambda df: compute_correlations(df, get_numeric_columns(df))
    )


def risk_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the risk score and its four inputs using adaptive binning."""
    return Distributions.of(load_enriched(spark, data_dir), KEY_VARIABLES).histograms()


def risk_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate smooth density curves for the risk score and three of its inputs."""
    return Distributions.of(
        load_enriched(spark, data_dir), DENSITY_VARIABLES
    ).densities()


def risk_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for the risk score and mean drug score."""
    return Distributions.of(load_enriched(spark, data_dir), BOX_VARIABLES).box_plots()


def risk_pair_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise 20x20 participant histograms of four variables for binned scatter plots."""
    return exploration.build_participant_grid(load_enriched(spark, data_dir))


def stratum_risk_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the labelled cohort's mean risk score, event rate and report count per stratum."""
    return exploration.compute_stratum_means(load_enriched(spark, data_dir))


def export_risk_correlations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the correlation matrix of the risk score and its four inputs, then read it back.

    Writes ``correlation_matrix`` as CSV, with the row labels in the first column.
    """
    correlations_df = compute_correlations(
        load_enriched(spark, data_dir), KEY_VARIABLES
    )
    folder = f"{job_folder(spark, output_dir, 'export_risk_correlations')}/correlation_matrix"
    write_csv(to_correlation_matrix(correlations_df, KEY_VARIABLES), folder)
    return read_csv(spark, folder)


def risk_score_importances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the risk score's four inputs by importance in a shallow random forest regressor.

    Writes ``feature_importances``, and ``missing_values`` to explain rows excluded from the fit.
    """
    enriched = load_enriched(spark, data_dir)
    folder = job_folder(spark, output_dir, "risk_score_importances")
    return _explain_score(enriched, folder)


def _explain_score(enriched: DataFrame, folder: str) -> DataFrame:
    write_csv(fill_counts(enriched.select(*KEY_VARIABLES)), f"{folder}/missing_values")
    importances_df = compute_feature_importances(
        enriched, EXPLANATORY_VARIABLES, TARGET_COLUMN
    )
    write_csv(importances_df, f"{folder}/feature_importances")
    return importances_df


def explore_cohort(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full exploratory analysis and return an overview of the numeric columns.

    Writes CSVs of a preview, the column types, both correlation matrices, the data for
    all charts, the group means and the feature importances.
    """
    enriched = load_enriched(spark, data_dir)
    numeric_columns = get_numeric_columns(enriched)
    folder = job_folder(spark, output_dir, "explore_cohort")
    distributions, correlations_df, pair_grid_df, _ = run_in_parallel(
        spark,
        lambda: Distributions.of(enriched, numeric_columns),
        lambda: checkpoint(compute_correlations(enriched, numeric_columns)),
        lambda: exploration.build_participant_grid(enriched),
        lambda: _explain_score(enriched, folder),
    )
    tables = {
        "preview": exploration.preview(enriched),
        "column_types": fill_counts(enriched),
        "all_correlations": to_correlation_matrix(correlations_df, numeric_columns),
        "correlation_matrix": to_correlation_matrix(correlations_df, KEY_VARIABLES),
        "histograms": distributions.only(KEY_VARIABLES).histograms(),
        "densities": distributions.only(DENSITY_VARIABLES).densities(),
        "box_stats": distributions.only(BOX_VARIABLES).box_plots(),
        "pair_grid": pair_grid_df,
        "category_shares": exploration.compute_band_shares(enriched),
        "stratum_means": exploration.compute_stratum_means(enriched),
    }
    write_csvs(spark, tables, folder)
    return exploration.build_overview(distributions.summary, correlations_df)
