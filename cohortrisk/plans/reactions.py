"""Drug-reaction co-occurrence analysis of the cleaned reports.

Reactions are read from the raw rows rather than a report's comma-separated list, because a term
may itself contain a comma.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortrisk.functions.estimates import Z_95
from cohortrisk.operators.cooccurrence import find_frequent_pairs, find_top_partners
from cohortrisk.operators.lookup import Lookup
from cohortrisk.operators.skew import find_hot_keys, join_details, hint_shuffle_join
from cohortrisk.plans.mentions import build_report_mentions
from cohortrisk.session import run_in_parallel
from cohortrisk.sources.tables import ReportTables, select_keyed_details
from cohortrisk.workspace import checkpoint

# Standard signal detection criteria (Evans, Waller and Davis, 2001): at least three reports,
# a proportional reporting ratio of at least 2 and a chi-square of at least 4.
MIN_SIGNAL_REPORTS = 3
MIN_SIGNAL_RATIO = 2
MIN_SIGNAL_CHI_SQUARE = 4


def _select_report_drugs(tables: ReportTables) -> DataFrame:
    """Select the distinct drug tokens of each cleaned report, including the empty token."""
    mentions_df = build_report_mentions(tables).selectExpr(
        "primaryid AS basket", "token AS item"
    )
    return checkpoint(mentions_df.distinct())


def _select_reported_reactions(tables: ReportTables) -> DataFrame:
    reactions_df = select_keyed_details(tables.reac, "reac", ["pt"]).where(
        "pt IS NOT NULL"
    )
    return reactions_df.selectExpr("row_id", "primaryid AS basket", "pt AS partner")


def _count_reports(df: DataFrame, group_key: str, count_col: str) -> DataFrame:
    return df.groupBy(group_key).agg(F.count("*").alias(count_col))


def find_top_reactions(tables: ReportTables, n: int = 5) -> DataFrame:
    """Return each drug's ``n`` most frequent reactions and their share of its reports."""
    drugs_df, reactions_df = run_in_parallel(
        tables.reac.sparkSession,
        lambda: _select_report_drugs(tables).where("item != ''"),
        lambda: checkpoint(
            _select_reported_reactions(tables).drop("row_id").distinct()
        ),
    )
    return (
        find_top_partners(drugs_df, reactions_df, n)
        .join(
            hint_shuffle_join(_count_reports(drugs_df, "item", "n_drug_reports")),
            "item",
        )
        .selectExpr(
            "item AS token",
            "rank AS reaction_rank",
            "partner AS pt",
            "n_baskets AS n_reports",
            "n_baskets / n_drug_reports AS share",
        )
    )


def compute_disproportionality(tables: ReportTables) -> DataFrame:
    """Compute how much more often each reaction is reported with a drug than without it.

    Covers every drug-reaction pair in at least ``MIN_SIGNAL_REPORTS`` cleaned reports. Reactions
    are trimmed and lowercased so that a rare spelling is not mistaken for a rare reaction.
    """
    spark = tables.reac.sparkSession
    terms_df = _select_reported_reactions(tables).withColumn(
        "partner", F.expr("lower(trim(partner))")
    )
    terms_df = terms_df.where("partner != ''")
    mentions_df, hot_keys = run_in_parallel(
        spark,
        lambda: _select_report_drugs(tables),
        lambda: find_hot_keys(terms_df, ["basket"]),
    )
    drugs_df = mentions_df.where("item != ''")
    reports_df = mentions_df.select("basket").distinct()
    matched_terms_df = (
        join_details(reports_df, terms_df, ["basket"], hot_keys)
        .drop("row_id")
        .distinct()
    )
    reactions_df, n_total = run_in_parallel(
        spark, lambda: checkpoint(matched_terms_df), reports_df.count
    )
    pairs_df, drug_lookup, reaction_lookup = run_in_parallel(
        spark,
        lambda: find_frequent_pairs(drugs_df, reactions_df, MIN_SIGNAL_REPORTS),
        lambda: Lookup.of(
            _count_reports(drugs_df, "item", "n_drug"), ["item"], "n_drug"
        ),
        lambda: Lookup.of(
            _count_reports(reactions_df, "partner", "n_pt"), ["partner"], "n_pt"
        ),
    )
    counts_df = reaction_lookup.attach(drug_lookup.attach(pairs_df)).selectExpr(
        "item AS token",
        "partner AS pt",
        "n_baskets AS n_reports",
        "n_drug AS n_drug_reports",
        "n_pt AS n_reaction_reports",
    )
    return with_signal_measures(counts_df, n_total)


def with_signal_measures(counts_df: DataFrame, n_total: int) -> DataFrame:
    """Add signal measures from each pair's 2x2 contingency table over ``n_total`` reports.

    These are the proportional reporting ratio ``prr``, the reporting odds ratio ``ror`` with the
    lower bound of its 95% confidence interval, and the chi-square with Yates' correction. Division
    by zero yields null. ``is_signal`` skips the PRR check for a reaction seen only with this drug.
    """
    contingency_df = counts_df.selectExpr(
        "*",
        "double(n_reports) AS a",
        "double(n_drug_reports - n_reports) AS b",
        "double(n_reaction_reports - n_reports) AS c",
        f"double({n_total} - n_drug_reports - n_reaction_reports + n_reports) AS d",
    )
    log_ror_se = "sqrt(1 / a + try_divide(1, b) + try_divide(1, c) + try_divide(1, d))"
    yates_diff = f"greatest(abs(a * d - b * c) - {n_total} / 2, 0)"
    margin_product = "(a + b) * (c + d) * (a + c) * (b + d)"
    measures_df = contingency_df.selectExpr(
        "*",
        "try_divide(a * (c + d), c * (a + b)) AS prr",
        "try_divide(a * d, b * c) AS ror",
        f"try_divide(a * d, b * c) / exp({Z_95}D * {log_ror_se}) AS ror_low",
        f"try_divide({n_total} * pow({yates_diff}, 2), {margin_product}) AS chi_square",
    )
    is_signal = f"(c = 0 OR prr >= {MIN_SIGNAL_RATIO}) AND chi_square >= {MIN_SIGNAL_CHI_SQUARE}"
    return measures_df.withColumn("is_signal", F.expr(f"({is_signal}) IS TRUE")).drop(
        *"abcd"
    )
