"""Cleaned reports in long format (one row per drug mention), and frequency-based drug scores.

Every analysis starts from this format rather than the final report table. It avoids collecting a
report's rows into lists, and it never reads doses or reaction terms, which make up the bulk of
the raw data.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortrisk.functions.bands import polypharmacy_band
from cohortrisk.functions.drugs import has_event, normalize_drug_name
from cohortrisk.operators.keyed import build_presence_flags
from cohortrisk.operators.lookup import Lookup
from cohortrisk.operators.skew import find_hot_keys, join_details, hint_shuffle_join
from cohortrisk.plans.cases import (
    DEFAULT_RULES,
    CaseRules,
    select_best_versions,
    deduplicate_domestic_reports,
)
from cohortrisk.session import run_in_parallel
from cohortrisk.sources.tables import ReportTables, select_keyed_details
from cohortrisk.workspace import checkpoint


def explode_mentions(df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Explode ``drugname`` into one row per ``token``, keeping empty and duplicate tokens."""
    exploded = df.selectExpr(*carry, "explode(split(drugname, ',')) AS piece")
    return exploded.selectExpr(*carry, "trim(piece) AS token")


def select_cases_with_reactions(
    tables: ReportTables,
    by: Sequence[str] = (),
    rules: CaseRules = DEFAULT_RULES,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the deduplicated domestic cases that have a reaction, with their ``age_group``.

    A case also needs a drug row to become a cleaned report. ``has_event`` flags an outcome that
    counts as an adverse event, and ``has_unnamed_drug`` flags a drug row with no name. With
    ``by``, each group is cleaned independently.
    """
    join_keys = [*by, "primaryid"]
    outcomes = select_keyed_details(tables.outc, "outc", ["outc_cod"], by)
    drugs = select_keyed_details(tables.drug, "drug", ["drugname"], by)
    flag_sources = {
        "has_reaction": select_keyed_details(tables.reac, "reac", [], by),
        "has_event": outcomes.where(has_event(F.col("outc_cod"))),
        "has_unnamed_drug": drugs.where("drugname IS NULL"),
    }
    best_versions = select_best_versions(
        tables.demo, ["primaryid", "age_group", *carry], by, rules
    )
    return (
        deduplicate_domestic_reports(best_versions.drop("caseid"), by)
        .join(
            hint_shuffle_join(
                build_presence_flags(flag_sources, join_keys).where("has_reaction")
            ),
            join_keys,
        )
        .select(*join_keys, *carry, "age_group", "has_event", "has_unnamed_drug")
    )


def build_report_mentions(
    tables: ReportTables,
    by: Sequence[str] = (),
    rules: CaseRules = DEFAULT_RULES,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return one row per drug ``token`` in each cleaned report, with age group and ``has_event``.

    A report with only unnamed drugs has an empty drug list, which yields one empty token.
    ``carry`` lists additional columns to pass through from the report's case version.
    """
    join_keys = [*by, "primaryid"]
    named_drugs = select_keyed_details(tables.drug, "drug", ["drugname"], by).where(
        "drugname IS NOT NULL"
    )
    hot_keys, cases = run_in_parallel(
        named_drugs.sparkSession,
        lambda: find_hot_keys(named_drugs, join_keys),
        lambda: select_cases_with_reactions(tables, by, rules, carry),
    )
    report_columns = [*join_keys, *carry, "age_group", "has_event"]
    normalized_name = F.coalesce(normalize_drug_name(F.col("drugname")), F.lit(""))
    report_drugs = (
        join_details(cases, named_drugs, join_keys, hot_keys, "left")
        .where("drugname IS NOT NULL OR has_unnamed_drug")
        .select(*report_columns, normalized_name.alias("drugname"))
        .distinct()
    )
    return explode_mentions(report_drugs, report_columns)


def compute_mention_shares(mentions: DataFrame, by: Sequence[str] = ()) -> Lookup:
    """Compute each token's ``n_mentions`` and ``risk_score`` (its share of all mentions).

    Despite its name, the score measures frequency only and does not depend on outcomes.
    """
    counts = mentions.groupBy(*by, "token").agg(F.expr("count(*) AS n_mentions"))
    return Lookup.of(counts, [*by, "token"], "n_mentions").with_share("risk_score", by)


def aggregate_per_report(
    mentions: DataFrame, *aggregates: Column, without: Sequence[str] = ()
) -> DataFrame:
    """Aggregate mentions per report, adding ``num_drugs``, its band and any extra aggregates.

    Every column except ``token`` and those in ``without`` is a grouping key and must be report-level.
    """
    report_columns = [
        name for name in mentions.columns if name not in ("token", *without)
    ]
    reports = mentions.groupBy(*report_columns).agg(
        F.expr("count(*) AS num_drugs"), *aggregates
    )
    return reports.withColumn(
        "polypharmacy_risk", polypharmacy_band(F.col("num_drugs"))
    )


def score_reports_from_shares(shares: Lookup, mentions: DataFrame) -> DataFrame:
    """Compute each report's ``drug_risk_score`` as the maximum share among its tokens."""
    score = F.expr("max(risk_score) AS drug_risk_score")
    return aggregate_per_report(
        shares.attach(mentions), score, without=["n_mentions", "risk_score"]
    )


def compute_drug_scores(mentions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Score reports using token shares computed from ``mentions``, which is read twice.

    With ``by``, shares are computed within each group.
    """
    return score_reports_from_shares(compute_mention_shares(mentions, by), mentions)


def build_scored_reports(
    tables: ReportTables, by: Sequence[str] = (), rules: CaseRules = DEFAULT_RULES
) -> DataFrame:
    """Return each cleaned report's stratum, ``has_event`` and ``drug_risk_score``."""
    return compute_drug_scores(checkpoint(build_report_mentions(tables, by, rules)), by)
