"""Drug-drug interactions: serious outcome rates of drug pairs versus their individual effects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortrisk.operators.cooccurrence import find_frequent_pairs
from cohortrisk.operators.lookup import Lookup
from cohortrisk.plans.mentions import build_report_mentions
from cohortrisk.plans.reactions import MIN_SIGNAL_REPORTS
from cohortrisk.session import run_in_parallel
from cohortrisk.sources.tables import ReportTables
from cohortrisk.workspace import checkpoint

_ROUNDING_TOLERANCE = 1e-12


def _build_drug_lookup(items: DataFrame, suffix: str) -> Lookup:
    counts = items.groupBy(F.col("item").alias(f"token_{suffix}")).agg(
        F.count("*").alias(f"reports_{suffix}"),
        F.count_if("basket.has_event").alias(f"events_{suffix}"),
    )
    frequent_drugs = counts.where(F.col(f"reports_{suffix}") >= MIN_SIGNAL_REPORTS)
    return Lookup.of(frequent_drugs, [f"token_{suffix}"], f"reports_{suffix}")


def compute_interaction_contrasts(tables: ReportTables) -> DataFrame:
    """Compute event rates for cleaned reports with both, one or neither drug of each frequent pair.

    ``excess_rate`` is the additive interaction contrast: the second drug's rate difference with
    the first drug present, minus that with it absent. A rate is null if its group has no reports.
    """
    mentions = build_report_mentions(tables).selectExpr(
        "(primaryid, has_event) basket", "token item"
    )
    mentions = checkpoint(mentions.distinct())
    items = mentions.where("item != ''")
    has_event = F.col("basket.has_event")
    partners = items.withColumnRenamed("item", "partner")
    pair_filter = "item < partner"
    pairs, lookup_a, lookup_b, (total_reports, total_events) = run_in_parallel(
        items.sparkSession,
        lambda: find_frequent_pairs(
            items, partners, MIN_SIGNAL_REPORTS, only=pair_filter, n_events=has_event
        ),
        lambda: _build_drug_lookup(items, "a"),
        lambda: _build_drug_lookup(items, "b"),
        mentions.select("basket")
        .distinct()
        .agg(F.count("*"), F.count_if(has_event))
        .first,
    )
    pairs = pairs.toDF("token_a", "token_b", "n_reports", "n_events")
    rates = lookup_b.attach(lookup_a.attach(checkpoint(pairs))).selectExpr(
        *pairs.columns,
        "n_events / n_reports AS rate_both",
        "try_divide(events_a - n_events, reports_a - n_reports) AS rate_a_only",
        "try_divide(events_b - n_events, reports_b - n_reports) AS rate_b_only",
        f"try_divide({total_events} - events_a - events_b + n_events,"
        f" {total_reports} - reports_a - reports_b + n_reports) AS rate_neither",
    )
    excess = F.expr("(rate_both - rate_a_only) - (rate_b_only - rate_neither)")
    return rates.withColumn(
        "excess_rate", F.when(F.abs(excess) <= _ROUNDING_TOLERANCE, 0).otherwise(excess)
    )
