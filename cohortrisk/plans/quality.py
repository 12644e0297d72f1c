"""Data quality audits of the raw report tables: cleaning attrition and remaining issues."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortrisk.functions.bands import age_in_years, contiguous_age_band
from cohortrisk.functions.values import missing_to_null, parse_number
from cohortrisk.operators.distributions import find_iqr_outliers
from cohortrisk.operators.keyed import build_presence_flags, union_all
from cohortrisk.operators.lookup import Lookup
from cohortrisk.operators.skew import merge_groups, hint_shuffle_join, choose_task_count
from cohortrisk.plans.cases import (
    DEFAULT_RULES,
    CaseRules,
    select_best_versions,
    filter_eligible_versions,
    deduplicate_domestic_reports,
    screen_versions,
    version_rank,
)
from cohortrisk.plans.reports import LIST_COLUMNS
from cohortrisk.session import run_in_parallel
from cohortrisk.sources.tables import (
    ReportTables,
    select_keyed_details,
    require_columns,
)
from cohortrisk.workspace import checkpoint


def _build_detail_presence_flags(tables: ReportTables) -> DataFrame:
    details_by_flag = {
        "has_drug": select_keyed_details(tables.drug, "drug", []),
        "has_reaction": select_keyed_details(tables.reac, "reac", []),
    }
    return build_presence_flags(details_by_flag, ["primaryid"])


def _count_best_version_statuses(tables: ReportTables, rules: CaseRules) -> DataFrame:
    """Return partial counts of best case versions by quarter and cleaning status (``fate``)."""
    # Any number of cases may share a report id, so aggregate before the join.
    candidates_df = (
        select_best_versions(tables.demo, ["primaryid", "quarter_id"], rules=rules)
        .groupBy("primaryid", "quarter_id", "domestic")
        .agg(F.count("*").alias("n"), F.min(version_rank()).alias("rank"))
        .join(
            hint_shuffle_join(_build_detail_presence_flags(tables)), "primaryid", "left"
        )
    )
    classified_df = candidates_df.selectExpr(
        "quarter_id",
        "n",
        """CASE WHEN NOT domestic THEN 'not_domestic'
                WHEN has_drug IS NOT TRUE THEN 'no_drugs'
                WHEN NOT has_reaction THEN 'no_reactions' END AS failure""",
        "bigint(rank = min(rank) OVER (PARTITION BY primaryid, domestic)) AS n_best",
    )
    return classified_df.selectExpr(
        "quarter_id",
        """stack(2, coalesce(failure, 'kept'), n_best,
                    coalesce(failure, 'repeated_report'), n - n_best) AS (fate, n)""",
    )


def compute_attrition(
    tables: ReportTables, rules: CaseRules = DEFAULT_RULES
) -> DataFrame:
    """Count, per quarter, the versions removed by each cleaning rule and those ``kept``.

    Every eligible version is first counted as superseded. Each case's best version is then moved
    from that count to its final status, which avoids joining best versions back to all versions.
    """
    screened_df = screen_versions(tables.demo, ["quarter_id"], rules).selectExpr(
        "quarter_id", "IF(status = 'eligible', 'superseded', status) AS fate", "1L AS n"
    )
    adjustments_df = _count_best_version_statuses(tables, rules).selectExpr(
        "quarter_id", "stack(2, fate, n, 'superseded', -n) AS (fate, n)"
    )
    share = F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy("quarter_id"))
    return (
        screened_df.unionByName(adjustments_df)
        .groupBy("quarter_id", "fate")
        .agg(F.sum("n").alias("n_rows"))
        .where("n_rows > 0")
        .withColumn("share", share)
    )


def _with_table_name(rows: DataFrame, kind: str) -> DataFrame:
    return rows.withColumn("table_name", F.lit(f"report_{kind}"))


def _count_deduplicated_rows(rows: DataFrame, n_rows: int) -> DataFrame:
    """Count rows per ``quarter_key``, excluding duplicates of any earlier row."""
    dedup_columns = [
        name for name in rows.columns if name not in ("row_id", "quarter_id")
    ]
    # A numeric quarter key lets Spark use hash aggregation instead of sort aggregation.
    hashed_df = rows.withColumn("quarter_key", F.xxhash64("quarter_id")).drop(
        "quarter_id"
    )
    aggregations = {
        "quarter_key": F.min_by("quarter_key", "row_id"),
        "row_id": F.min("row_id"),
    }
    deduplicated_df = merge_groups(
        hashed_df,
        dedup_columns,
        aggregations,
        choose_task_count(rows.sparkSession, n_rows),
    )
    return deduplicated_df.groupBy("quarter_key").agg(F.count("*").alias("n_first"))


def audit_referential_integrity(tables: ReportTables) -> DataFrame:
    """Count null-key, orphaned, late-arriving and duplicate rows per detail table and quarter."""

    def prepare_table(kind: str) -> DataFrame:
        df = getattr(tables, kind)
        table_name = f"report_{kind}"
        require_columns(df, table_name, ["row_id", "quarter_id", "primaryid"])
        return missing_to_null(df, keep=["quarter_id"])

    spark = tables.demo.sparkSession
    group_keys = ["table_name", "quarter_id"]
    detail_dfs = [prepare_table(kind) for kind in LIST_COLUMNS]
    versions_df = prepare_table("demo").selectExpr("primaryid", "quarter_id AS since")
    n_versions, *row_counts = run_in_parallel(
        spark, *(df.count for df in (versions_df, *detail_dfs))
    )
    n_tasks = choose_task_count(spark, n_versions + sum(row_counts))
    key_dfs = (df.selectExpr("quarter_id", "primaryid", "1L AS n") for df in detail_dfs)
    foreign_keys_df = union_all(map(_with_table_name, key_dfs, LIST_COLUMNS))
    parent_keys_df, key_counts_df, *dedup_count_dfs = run_in_parallel(
        spark,
        partial(
            merge_groups, versions_df, ["primaryid"], {"since": F.min("since")}, n_tasks
        ),
        partial(
            merge_groups, foreign_keys_df, ["primaryid"], {"n": F.sum("n")}, n_tasks
        ),
        *(
            partial(_count_deduplicated_rows, *args)
            for args in zip(detail_dfs, row_counts, strict=True)
        ),
    )
    integrity_df = (
        key_counts_df.join(hint_shuffle_join(parent_keys_df), "primaryid", "left")
        .groupBy(*group_keys, F.xxhash64("quarter_id").alias("quarter_key"))
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("sum(IF(primaryid IS NULL, n, 0)) AS n_keyless"),
            F.expr(
                "sum(IF(primaryid IS NOT NULL AND since IS NULL, n, 0)) AS n_orphans"
            ),
            F.expr("sum(IF(quarter_id > since, n, 0)) AS n_late"),
        )
    )
    all_dedup_counts_df = union_all(
        map(_with_table_name, dedup_count_dfs, LIST_COLUMNS)
    )
    return (
        integrity_df.join(all_dedup_counts_df, ["table_name", "quarter_key"], "left")
        .withColumn("n_repeats", F.expr("n_rows - coalesce(n_first, 0)"))
        .drop("quarter_key", "n_first")
    )


def find_duplicate_cases(
    tables: ReportTables, rules: CaseRules = DEFAULT_RULES
) -> DataFrame:
    """Find cleaned reports that duplicate an earlier cleaned report under a different case id.

    External case numbers are not unique, so the patient's sex, age in whole years and event year
    must also match. A case is ``matched_on`` its authority number or, if it names a sender, its
    sender number, and may be listed for both. Each duplicate references the first matching case
    loaded, so the output grows by one row per group member rather than one per pair.
    """
    match_columns = [
        "mfr_sndr",
        "mfr_num",
        "auth_num",
        "sex",
        "age",
        "age_cod",
        "event_dt",
    ]
    require_columns(tables.demo, "report_demo", match_columns)
    complete_reports_df = _build_detail_presence_flags(tables).where(
        "has_drug AND has_reaction"
    )
    cases_df = (
        deduplicate_domestic_reports(
            select_best_versions(
                tables.demo, ["primaryid", *match_columns], rules=rules
            )
        )
        .join(hint_shuffle_join(complete_reports_df), "primaryid", "left_semi")
        .where("caseid IS NOT NULL")
        .withColumn(
            "years", age_in_years(F.col("age"), F.coalesce("age_cod", F.lit("YR")))
        )
    )
    case_numbers_df = checkpoint(
        cases_df.selectExpr(
            "row_id",
            "caseid",
            "struct(nullif(sex, 'UNK') AS sex, floor(years) AS years, event_dt) AS patient",
            """stack(2, 'sender_number', mfr_sndr, mfr_num,
                        'authority_number', '', auth_num) AS (matched_on, issuer, case_number)""",
        ).where(
            "issuer IS NOT NULL AND trim(case_number) != '' AND patient.years IS NOT NULL"
        )
    )
    match_keys = ["matched_on", "issuer", "case_number", "patient"]
    groups_df = case_numbers_df.groupBy(*match_keys).agg(
        F.min_by("caseid", "row_id").alias("first_caseid"),
        F.count("*").alias("n_cases"),
    )
    return (
        Lookup.of(groups_df.where("n_cases > 1"), match_keys, "n_cases")
        .attach(case_numbers_df)
        .where("caseid != first_caseid")
        .select("caseid", "matched_on", "case_number", "first_caseid", "n_cases")
    )


def find_value_outliers(demo_df: DataFrame) -> DataFrame:
    """Find ages and weights that are IQR outliers among values with the same unit."""
    require_columns(
        demo_df, "report_demo", ["row_id", "age", "age_cod", "wt", "wt_cod"]
    )
    unpivoted_df = demo_df.selectExpr(
        "row_id",
        "stack(2, 'age', age_cod, age, 'wt', wt_cod, wt) AS (variable_name, unit_code, value)",
    )
    measurements_df = (
        missing_to_null(unpivoted_df, keep=["variable_name", "value"])
        .where("unit_code IS NOT NULL")
        .withColumn("value", parse_number(F.col("value")))
    )
    outliers_df = find_iqr_outliers(
        measurements_df, ["variable_name", "unit_code"], tolerance=1e-9
    )
    return outliers_df.withColumnRenamed("value", "measured")


def count_age_band_transitions(
    demo_df: DataFrame, rules: CaseRules = DEFAULT_RULES
) -> DataFrame:
    """Count eligible versions by original and corrected age group.

    The corrected group converts ages to years and uses contiguous bands.
    """
    corrected_band = contiguous_age_band(age_in_years(F.col("age"), F.col("age_cod")))
    return (
        filter_eligible_versions(demo_df, ["age_group", "age", "age_cod"], rules)
        .groupBy(
            "age_group",
            F.coalesce(corrected_band, F.lit("Unknown")).alias("corrected_group"),
        )
        .agg(F.count("*").alias("n_rows"))
    )
