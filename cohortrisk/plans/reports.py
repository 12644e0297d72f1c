"""Build one cleaned row per adverse event report, with list columns and a drug risk score."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortrisk.functions.bands import polypharmacy_band
from cohortrisk.functions.drugs import (
    LIST_SEPARATOR,
    normalize_drug_list,
    has_event,
    high_risk_flag,
    token_count,
)
from cohortrisk.operators.key_filter import KeyFilter
from cohortrisk.operators.rollup import (
    distinct_values,
    collect_rows_per_key,
    deduplicate_hot_keys,
)
from cohortrisk.operators.skew import hint_shuffle_join
from cohortrisk.plans.cases import (
    CASE_COLUMNS,
    DEFAULT_RULES,
    CaseRules,
    select_best_versions,
    deduplicate_domestic_reports,
)
from cohortrisk.plans.mentions import compute_drug_scores, explode_mentions
from cohortrisk.session import run_in_parallel
from cohortrisk.sources.tables import ReportTables, select_keyed_details
from cohortrisk.workspace import checkpoint, checkpoint_with_total, materialize

# The columns of each detail table that are aggregated into per-report lists.
LIST_COLUMNS = {
    "drug": ("drugname", "role_cod", "route", "dose_vbm"),
    "reac": ("pt",),
    "outc": ("outc_cod",),
}
MERGED_COLUMNS = (
    *CASE_COLUMNS,
    *LIST_COLUMNS["drug"],
    "num_drugs",
    "polypharmacy_risk",
    "pt",
    "outc_cod",
)


def list_rows(
    rows: DataFrame,
    kind: str,
    fields: Sequence[str] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Prepare detail rows for list aggregation, deduplicating hot keys to handle large reports."""
    details_df = select_keyed_details(rows, kind, fields or LIST_COLUMNS[kind], by)
    return deduplicate_hot_keys(details_df, [*by, "primaryid"])


def _list_column(kind: str, field: str) -> Column:
    """Build a comma-separated list of distinct ``field`` values from collected ``kind`` rows."""
    values = distinct_values(kind, field)
    text = (
        normalize_drug_list(values)
        if field == "drugname"
        else F.array_join(values, LIST_SEPARATOR)
    )
    return text.alias(field)


def _list_columns(*kinds: str) -> list[Column]:
    return [_list_column(kind, field) for kind in kinds for field in LIST_COLUMNS[kind]]


def with_polypharmacy(reports_df: DataFrame) -> DataFrame:
    """Add the ``drugname`` token count and the corresponding polypharmacy band."""
    counted_df = reports_df.withColumn("num_drugs", token_count(F.col("drugname")))
    return counted_df.withColumn(
        "polypharmacy_risk", polypharmacy_band(F.col("num_drugs"))
    )


def roll_up_drugs(drug_df: DataFrame) -> DataFrame:
    """List each report's distinct drug names, roles, routes and doses, with its polypharmacy band.

    The four lists are built independently, so their positions do not line up.
    """
    collected_df = collect_rows_per_key(
        list_rows(drug_df, "drug"), ["primaryid"], "drug"
    )
    return with_polypharmacy(collected_df.select("primaryid", *_list_columns("drug")))


def roll_up_reactions_outcomes(reac_df: DataFrame, outc_df: DataFrame) -> DataFrame:
    """List the distinct reactions and outcomes of each report that has a reaction row."""
    reactions_df, outcomes_df = run_in_parallel(
        reac_df.sparkSession,
        lambda: collect_rows_per_key(list_rows(reac_df, "reac"), ["primaryid"], "reac"),
        lambda: collect_rows_per_key(list_rows(outc_df, "outc"), ["primaryid"], "outc"),
    )
    return (
        reactions_df.join(hint_shuffle_join(outcomes_df), "primaryid", "left")
        .select("primaryid", *_list_columns("reac", "outc"))
        .withColumn("has_event", has_event(F.col("outc_cod")))
    )


def with_drug_list(reports_df: DataFrame, drug_df: DataFrame) -> DataFrame:
    """Add only the ``drugname`` list column. Reports without drug rows are dropped."""
    drug_names_df = collect_rows_per_key(
        list_rows(drug_df, "drug", ["drugname"]), ["primaryid"], "drug"
    )
    joined_df = reports_df.join(hint_shuffle_join(drug_names_df), "primaryid")
    return joined_df.select(*reports_df.columns, _list_column("drug", "drugname"))


def attach_lists(
    cases_df: DataFrame,
    drug_df: DataFrame,
    reac_df: DataFrame,
    outc_df: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add list columns from ``list_rows`` output, dropping cases that lack drugs or reactions.

    Outcomes are optional. Each table is aggregated before the join to avoid fan-out, and all joins
    reuse the aggregations' partitioning. Drug names are normalized only for the remaining reports.
    """
    join_keys = [*by, "primaryid"]
    joined_df = (
        cases_df.join(
            hint_shuffle_join(collect_rows_per_key(drug_df, join_keys, "drug")),
            join_keys,
        )
        .join(
            hint_shuffle_join(collect_rows_per_key(reac_df, join_keys, "reac")),
            join_keys,
        )
        .join(
            hint_shuffle_join(collect_rows_per_key(outc_df, join_keys, "outc")),
            join_keys,
            "left",
        )
        .select(*by, *CASE_COLUMNS, *_list_columns(*LIST_COLUMNS))
    )
    return with_polypharmacy(joined_df).select(*by, *MERGED_COLUMNS)


def merge_reports(tables: ReportTables, rules: CaseRules = DEFAULT_RULES) -> DataFrame:
    """Build the cleaned, unscored reports, aggregating lists only for the selected versions."""
    (cases_df, n_cases), *detail_dfs = run_in_parallel(
        tables.demo.sparkSession,
        lambda: checkpoint_with_total(
            deduplicate_domestic_reports(select_best_versions(tables.demo, rules=rules))
        ),
        *(partial(list_rows, getattr(tables, kind), kind) for kind in LIST_COLUMNS),
    )
    return attach_lists(
        cases_df, *map(KeyFilter(cases_df, ["primaryid"], n_cases).select, detail_dfs)
    )


def with_scores(reports_df: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Join ``compute_drug_scores`` output to the reports and flag those with a high-risk drug."""
    scored_df = reports_df.join(
        hint_shuffle_join(scores_df.select("primaryid", "drug_risk_score")), "primaryid"
    )
    return scored_df.withColumn(
        "high_risk_drug", high_risk_flag(F.col("drug_risk_score"))
    )


def clean_reports(tables: ReportTables, rules: CaseRules = DEFAULT_RULES) -> DataFrame:
    """Build the final merged, scored and flagged report table. Re-evaluating it costs one join."""
    merged_df = materialize(merge_reports(tables, rules))
    return with_scores(
        merged_df,
        checkpoint(compute_drug_scores(explode_mentions(merged_df, ["primaryid"]))),
    )
