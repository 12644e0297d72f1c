"""Drug-level aggregations over the cleaned reports and the raw drug rows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortrisk.functions.bands import STRATUM, polypharmacy_band
from cohortrisk.functions.drugs import HIGH_RISK_SHARE, normalize_drug_name
from cohortrisk.functions.values import missing_to_null, missing_to_null_sql
from cohortrisk.operators.keyed import top_per_key
from cohortrisk.operators.lookup import Lookup
from cohortrisk.operators.skew import hint_shuffle_join
from cohortrisk.plans.mentions import (
    compute_mention_shares,
    explode_mentions,
    aggregate_per_report,
    select_cases_with_reactions,
    build_report_mentions,
)
from cohortrisk.plans.reports import with_drug_list
from cohortrisk.plans.strata import EXCLUSION_THRESHOLD
from cohortrisk.session import run_in_parallel
from cohortrisk.sources.tables import ReportTables, require_columns
from cohortrisk.workspace import checkpoint

_DISTINCT_COUNT_SQL = "count(DISTINCT nullif(token, '')) AS n_distinct"
_SKETCH_GROUPS = 1000


def normalized_names(drug: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return the normalised ``drugname`` and the ``carry`` columns of each raw drug row."""
    require_columns(drug, "report_drug", [*carry, "drugname"])
    df = missing_to_null(drug, [*carry, "drugname"], keep=["quarter_id"])
    return df.withColumn("drugname", normalize_drug_name(F.col("drugname")))


def find_high_risk_drug_lists(
    tables: ReportTables, threshold: float = EXCLUSION_THRESHOLD
) -> DataFrame:
    """Return the drug lists scoring above the threshold, with their cleaned report counts."""
    reports = checkpoint(
        with_drug_list(
            select_cases_with_reactions(tables).select("primaryid"), tables.drug
        )
    )
    flagged_tokens = compute_mention_shares(explode_mentions(reports)).where(
        F.col("risk_score") > threshold
    )
    scores = (
        flagged_tokens.attach(explode_mentions(reports, ["primaryid"]))
        .groupBy("primaryid")
        .agg(F.max("risk_score").alias("drug_risk_score"))
    )
    flagged_reports = reports.join(hint_shuffle_join(scores), "primaryid")
    return flagged_reports.groupBy("drugname", "drug_risk_score").agg(
        F.count("*").alias("n_reports")
    )


def compute_event_rates(tables: ReportTables) -> DataFrame:
    """Compute each drug's share of reports with an adverse event, and its frequency-based score."""
    counts = (
        build_report_mentions(tables)
        .groupBy("primaryid", "has_event", "token")
        .count()
        .groupBy("token")
        .agg(
            F.count("*").alias("n_reports"),
            F.count_if("has_event").alias("n_events"),
            F.sum("count").alias("n_mentions"),
        )
    )
    scored = Lookup.of(counts, ["token"], "n_mentions").with_share("risk_score").table
    return scored.where("token != ''").selectExpr(
        "token",
        "n_reports",
        "n_events",
        "n_events / n_reports AS ade_likelihood",
        "risk_score",
    )


def find_top_drugs_per_stratum(tables: ReportTables, n: int = 5) -> DataFrame:
    """Return the ``n`` most mentioned drugs per stratum, with their share of its mentions."""
    mentions = checkpoint(build_report_mentions(tables).drop("has_event"))
    report_lookup = Lookup.of(
        aggregate_per_report(mentions), ["primaryid", "age_group"], "num_drugs"
    )
    totals = report_lookup.table.groupBy(*STRATUM).agg(
        F.sum("num_drugs").alias("total")
    )
    counts = (
        report_lookup.attach(mentions.where("token != ''"))
        .groupBy(*STRATUM, "token")
        .agg(F.count("*").alias("n_mentions"))
    )
    top_drugs = top_per_key(
        counts, STRATUM, [F.desc("n_mentions"), "token"], n, "token_rank"
    )
    return top_drugs.join(F.broadcast(totals), list(STRATUM)).selectExpr(
        *STRATUM, "token_rank", "token", "n_mentions", "n_mentions / total AS share"
    )


def _count_band_transitions(
    reports: DataFrame, band_column: str, total_column: str
) -> DataFrame:
    """Count reports by their polypharmacy band and the band derived from ``n_distinct``."""
    distinct_band = polypharmacy_band(F.col("n_distinct")).alias(band_column)
    return reports.groupBy("polypharmacy_risk", distinct_band).agg(
        F.count("*").alias("n_reports"),
        F.sum("num_drugs").alias("n_tokens"),
        F.sum("n_distinct").alias(total_column),
    )


def count_distinct_drug_transitions(tables: ReportTables) -> DataFrame:
    """Count polypharmacy band transitions when reports are banded by distinct, named drugs."""
    reports = aggregate_per_report(
        build_report_mentions(tables), F.expr(_DISTINCT_COUNT_SQL)
    )
    return _count_band_transitions(reports, "corrected_risk", "n_distinct_drugs")


def count_ingredient_transitions(tables: ReportTables) -> DataFrame:
    """Count polypharmacy band transitions when reports are banded by distinct active ingredients.

    Drug rows with no listed ingredients fall back to their product name.
    """
    require_columns(tables.drug, "report_drug", ["drugname", "prod_ai"])
    ingredients = F.expr(f"coalesce({missing_to_null_sql('prod_ai')}, drugname)")
    ingredient_tables = tables._replace(
        drug=tables.drug.withColumn("drugname", ingredients)
    )
    by_name, by_ingredient = run_in_parallel(
        tables.drug.sparkSession,
        lambda: aggregate_per_report(build_report_mentions(tables)),
        lambda: build_report_mentions(ingredient_tables)
        .groupBy("primaryid")
        .agg(F.expr(_DISTINCT_COUNT_SQL)),
    )
    reports = by_name.join(hint_shuffle_join(by_ingredient), "primaryid")
    return _count_band_transitions(reports, "ingredient_risk", "n_ingredients")


def find_frequent_tokens(
    drug: DataFrame, threshold: float = HIGH_RISK_SHARE, max_error: float = 0.0005
) -> DataFrame:
    """Find tokens above a share of all raw mentions, in one pass with a fixed-size sketch.

    The frequent-items sketch never undercounts and overcounts by at most ``max_error`` of the
    total, so no token above the threshold is missed. Per-partition sketches are merged in two
    stages, so even with a million scan tasks, no task merges more than a thousand sketches.
    """
    top_k = math.ceil(1 / (threshold - max_error))
    max_items_tracked = math.ceil(4 / max_error)
    # Spark cannot combine zero sketches. A null token guarantees one without affecting the counts.
    placeholder = drug.sparkSession.sql("SELECT string(NULL) AS token")
    tokens = explode_mentions(normalized_names(drug)).union(placeholder)
    groups = tokens.withColumn("group", F.spark_partition_id() % _SKETCH_GROUPS)
    sketches = groups.groupBy("group").agg(
        F.expr(f"approx_top_k_accumulate(token, {max_items_tracked}) AS sketch"),
        F.expr("count(token) AS n"),
    )
    estimates = sketches.selectExpr(
        f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch",
        "sum(n) AS total_mentions",
    ).selectExpr(f"approx_top_k_estimate(sketch, {top_k}) AS top", "total_mentions")
    return (
        estimates.selectExpr("inline(top) AS (token, n)", "total_mentions")
        .selectExpr(
            "token",
            "try_divide(n, total_mentions) AS estimated_share",
            "total_mentions",
        )
        .where(F.isnotnull("token") & (F.col("estimated_share") > threshold))
    )


def estimate_distinct_cases(drug: DataFrame, precision: int = 13) -> DataFrame:
    """Count each token's mentions and estimate its distinct cases, per quarter and overall (``all``).

    The quarterly HyperLogLog sketches, of at most ``2 ** precision`` slots, are merged for the
    overall estimate, so the input is scanned once. The default has a standard error of about 1%.
    """
    normalized = normalized_names(drug, ["quarter_id", "caseid"]).where(
        "caseid IS NOT NULL"
    )
    quarterly_sketches = (
        explode_mentions(normalized, ["quarter_id", "caseid"])
        .where("token != ''")
        .groupBy("token", "quarter_id")
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg("caseid", precision).alias("cases"),
        )
    )
    return (
        quarterly_sketches.withColumn(
            "quarter_id", F.expr("explode(array(quarter_id, 'all'))")
        )
        .groupBy("token", "quarter_id")
        .agg(
            F.sum("n").alias("n_mentions"),
            F.hll_sketch_estimate(F.hll_union_agg("cases")).alias("estimated_cases"),
        )
    )
