"""Filter and deduplicate delivered report versions to one version per case.

Rule order matters. Eligibility is checked first, so a follow-up never replaces an initial report.
The country filter runs last, so a case whose best version is foreign is dropped entirely.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortrisk.functions.bands import age_band
from cohortrisk.functions.values import (
    parse_number,
    partial_date_year,
    missing_to_null_sql,
    quoted,
)
from cohortrisk.operators.keyed import first_per_key
from cohortrisk.sources.tables import require_columns

CASE_COLUMNS = (
    "primaryid",
    "caseid",
    "caseversion",
    "quarter_id",
    "i_f_code",
    "event_dt",
    "rept_dt",
    "rept_cod",
    "age_group",
    "sex",
    "occp_cod",
    "reporter_country",
    "occr_country",
)
DATE_COLUMNS = ("event_dt", "rept_dt")

_OPTIONAL_COLUMNS = (*DATE_COLUMNS, "rept_cod", "sex")
_REQUIRED_COLUMNS = (
    "row_id",
    "age",
    *(c for c in CASE_COLUMNS if c not in (*_OPTIONAL_COLUMNS, "age_group")),
)


@dataclass(frozen=True)
class CaseRules:
    """Report inclusion criteria. Defaults to initial reports from US health professionals."""

    report_type: str = "I"
    occupations: tuple[str, ...] = ("MD", "PH", "OT")
    country: str = "US"


DEFAULT_RULES = CaseRules()


def undelivered(date_column: str) -> str:
    """Return the name of the optional flag marking rows whose source file lacked the column."""
    return f"lacks_{date_column}"


# All raw columns that can affect a case's best version.
RAW_COLUMNS = (*_REQUIRED_COLUMNS, *_OPTIONAL_COLUMNS, *map(undelivered, DATE_COLUMNS))


def _has_year(demo_df: DataFrame, column: str) -> Column:
    if column not in demo_df.columns:
        return F.lit(True)
    has_year = partial_date_year(F.col(column)).isNotNull()
    return (
        has_year | F.col(undelivered(column))
        if undelivered(column) in demo_df.columns
        else has_year
    )


def _eligibility_checks(demo_df: DataFrame, rules: CaseRules) -> dict[str, Column]:
    """Return the eligibility predicates in evaluation order, keyed by failure status."""
    require_columns(demo_df, "report_demo", _REQUIRED_COLUMNS)
    return {
        "not_initial": F.col("i_f_code") == rules.report_type,
        "not_professional": F.col("occp_cod").isin(*rules.occupations),
        "no_event_year": _has_year(demo_df, "event_dt"),
        "no_report_year": _has_year(demo_df, "rept_dt"),
        "no_age": parse_number(F.col("age")).isNotNull(),
    }


def _typed_column(demo_df: DataFrame, name: str) -> Column:
    """Return the expression that derives a cleaned, typed column from the raw columns."""
    if name == "age_group":
        return F.when(F.col("_years").isNotNull(), age_band(F.col("_years")))
    if name not in demo_df.columns:
        return F.lit(None).cast("int" if name in DATE_COLUMNS else "string")
    if name in DATE_COLUMNS:
        return partial_date_year(F.col(name))
    if name in ("caseversion", "age"):
        return parse_number(F.col(name))
    return (
        F.col(name)
        if name in ("row_id", "quarter_id")
        else F.expr(missing_to_null_sql(quoted(name)))
    )


def _select_typed_columns(
    demo_df: DataFrame, columns: Sequence[str], *extra_columns: Column
) -> DataFrame:
    with_age_df = demo_df.withColumn("_years", parse_number(F.col("age")))
    return with_age_df.select(
        *(_typed_column(demo_df, name).alias(name) for name in dict.fromkeys(columns)),
        *extra_columns,
    )


def screen_versions(
    demo_df: DataFrame, columns: Sequence[str], rules: CaseRules = DEFAULT_RULES
) -> DataFrame:
    """Return typed ``columns`` and a ``status`` per version: ``eligible`` or the first failure."""
    status = F.lit("eligible")
    for failure_status, check in reversed(_eligibility_checks(demo_df, rules).items()):
        status = F.when(check, status).otherwise(failure_status)
    return _select_typed_columns(demo_df, columns, status.alias("status"))


def filter_eligible_versions(
    demo_df: DataFrame, columns: Sequence[str], rules: CaseRules = DEFAULT_RULES
) -> DataFrame:
    """Return typed ``columns`` for eligible versions, with the filter pushed down to the scan.

    Adds ``domestic``, which is true when both reporter and event are in the study's country.
    """
    eligible_df = demo_df.where(
        reduce(and_, _eligibility_checks(demo_df, rules).values())
    )
    is_domestic_reporter = F.col("reporter_country").eqNullSafe(rules.country)
    is_domestic = is_domestic_reporter & F.col("occr_country").eqNullSafe(rules.country)
    return _select_typed_columns(eligible_df, columns, is_domestic.alias("domestic"))


def version_rank() -> Column:
    """Return the version sort key: ``caseversion`` descending, nulls last, then load order."""
    return F.expr(
        "struct(coalesce(-caseversion, double('inf')) AS descending_version, row_id)"
    )


def select_best_versions(
    demo_df: DataFrame,
    columns: Sequence[str] = CASE_COLUMNS,
    by: Sequence[str] = (),
    rules: CaseRules = DEFAULT_RULES,
) -> DataFrame:
    """Select each case's best eligible version, keeping foreign cases with ``domestic`` false.

    Versions with a null case ID count as one case. With ``by``, versions are ranked per group.
    """
    versions_df = filter_eligible_versions(
        demo_df, ("row_id", *by, *columns, "caseid", "caseversion"), rules
    )
    return first_per_key(versions_df, [*by, "caseid"], version_rank())


def deduplicate_domestic_reports(
    cases_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Keep the best domestic row from ``select_best_versions`` for each non-null report ID."""
    domestic_df = cases_df.where("domestic AND primaryid IS NOT NULL").drop("domestic")
    return first_per_key(domestic_df, [*by, "primaryid"], version_rank())
