"""Survey-weighted population prevalence estimates for each medical condition."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortrisk.functions.estimates import wilson_interval
from cohortrisk.functions.values import decode, missing_to_null
from cohortrisk.operators.cluster_sample import estimate_weighted_proportions
from cohortrisk.operators.keyed import first_per_key
from cohortrisk.operators.lookup import Lookup
from cohortrisk.operators.skew import hint_shuffle_join
from cohortrisk.plans.cohort import (
    ETHNICITIES,
    NO,
    YES,
    get_condition_columns,
    health_scores,
)
from cohortrisk.sources.tables import SurveyTables, require_columns
from cohortrisk.workspace import checkpoint

INTERVIEW_WEIGHT = "wtint2yr"
# Maps each follow-up question, in survey order, to the lead questions where a "yes" triggers it.
# Adults and children have different lead questions about the liver.
LEAD_QUESTIONS = {
    "current_asthma": ("ever_asthma",),
    "asthma_attack_past_year": ("current_asthma",),
    "asthma_emergency_past_year": ("current_asthma",),
    "fatty_liver": ("liver_condition", "any_liver_condition"),
    "liver_cirrhosis": ("liver_condition", "any_liver_condition"),
}


def _select_weighted_participants(demo_df: DataFrame, weight_col: str) -> DataFrame:
    """Select participants whose first row has a known ethnicity and a positive weight."""
    columns = ["row_id", "seqn", "ridreth3", weight_col]
    require_columns(demo_df, "survey_demo", columns)
    participants_df = first_per_key(
        missing_to_null(demo_df, columns), ["seqn"], "row_id"
    ).select(
        F.col("seqn").alias("participant_id"),
        decode(F.col("ridreth3"), ETHNICITIES).alias("ethnicity_detailed"),
        F.col(weight_col).alias("weight"),
    )
    return participants_df.where("ethnicity_detailed IS NOT NULL AND weight > 0")


def _with_clusters(participants_df: DataFrame, design: DataFrame | None) -> DataFrame:
    """Add ``stratum``, ``cluster`` and ``n_clusters`` using each participant's first design row.

    Participants missing a stratum or cluster are kept, each as its own cluster with a null stratum.
    """
    if design is None:
        null_col = F.lit(None).cast("long")
        clustered_df = participants_df.withColumns(
            dict.fromkeys(["stratum", "cluster", "n_clusters"], null_col)
        )
    else:
        columns = ["row_id", "seqn", "sdmvstra", "sdmvpsu"]
        require_columns(design, "survey_design", columns)
        assignments_df = (
            first_per_key(design.select(columns), ["seqn"], "row_id")
            .selectExpr(
                "seqn AS participant_id", "sdmvstra AS stratum", "sdmvpsu AS cluster"
            )
            .dropna()
        )
        assignments_df = checkpoint(assignments_df)
        strata_df = assignments_df.groupBy("stratum").agg(
            F.expr("count(DISTINCT cluster) AS n_clusters"),
            F.expr("count(*) AS n_people"),
        )
        assignments_df = (
            Lookup.of(strata_df, ["stratum"], "n_people")
            .attach(assignments_df)
            .drop("n_people")
        )
        clustered_df = participants_df.join(
            hint_shuffle_join(assignments_df), "participant_id", "left"
        )
    return clustered_df.withColumn("cluster", F.coalesce("cluster", "participant_id"))


def with_implied_answers(health_df: DataFrame) -> DataFrame:
    """Propagate a "no" from each lead question to the follow-ups that the survey then skips.

    A follow-up's own answer counts only after a "yes", unless the table lacks the lead question.
    """
    columns = set(health_df.columns)
    for question, leads in LEAD_QUESTIONS.items():
        if question in columns and (
            leads_sql := ", ".join(lead for lead in leads if lead in columns)
        ):
            implied_sql = f"IF({YES} IN ({leads_sql}), {question}, IF({NO} IN ({leads_sql}), {NO}, 0))"
            health_df = health_df.withColumn(question, F.expr(implied_sql))
    return health_df


def condition_prevalence(
    tables: SurveyTables,
    weight_col: str = INTERVIEW_WEIGHT,
    design: DataFrame | None = None,
) -> DataFrame:
    """Estimate the proportion of "yes" among yes/no answers per ethnicity and condition.

    Implied answers are included, so each proportion refers to the whole group. ``sample_share`` is
    unweighted and ``prevalence`` uses the sampling weights. Unequal weights and correlation within
    the ``design`` clusters both reduce the effective sample size. ``standard_error`` accounts for
    both, and the 95% confidence interval is based on the resulting ``effective_size``.
    """
    health_df = with_implied_answers(health_scores(tables.conditions))
    participants_df = _select_weighted_participants(tables.demo, weight_col).join(
        hint_shuffle_join(health_df), "participant_id"
    )
    id_columns = ["ethnicity_detailed", "weight", "stratum", "cluster", "n_clusters"]
    answers_df = (
        _with_clusters(participants_df, design)
        .unpivot(id_columns, get_condition_columns(health_df), "condition", "answer")
        .where(F.col("answer").isin(YES, NO))
    )
    group_keys = ["ethnicity_detailed", "condition"]
    ci_low, ci_high = wilson_interval(F.col("share"), F.col("effective_size"))
    return estimate_weighted_proportions(
        answers_df, group_keys, F.col("answer") == YES
    ).select(
        *group_keys,
        F.col("n_rows").alias("n_answered"),
        F.expr("n_hits / n_rows AS sample_share"),
        F.col("share").alias("prevalence"),
        "effective_size",
        ci_low.alias("prevalence_low"),
        ci_high.alias("prevalence_high"),
        "standard_error",
    )
