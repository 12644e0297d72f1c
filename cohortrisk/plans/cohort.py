"""Build one row per survey participant, with their conditions, prescriptions and health score."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortrisk.functions.bands import age_band, polypharmacy_band
from cohortrisk.functions.values import decode
from cohortrisk.operators.keyed import first_per_key
from cohortrisk.operators.skew import hint_shuffle_join
from cohortrisk.sources.tables import SurveyTables, require_columns


class Condition(NamedTuple):
    """A questionnaire item. Its source column name is ``variable`` in lowercase."""

    variable: str
    name: str
    weight: int


# The medical conditions in the health score: survey variable, column name and weight.
CONDITIONS = (
    Condition("MCQ010", "ever_asthma", 1),
    Condition("MCQ035", "current_asthma", 1),
    Condition("MCQ040", "asthma_attack_past_year", 1),
    Condition("MCQ050", "asthma_emergency_past_year", 1),
    Condition("MCQ160a", "arthritis", 1),
    Condition("MCQ160b", "congestive_heart_failure", 2),
    Condition("MCQ160c", "coronary_heart_disease", 2),
    Condition("MCQ160d", "angina", 2),
    Condition("MCQ160e", "heart_attack", 3),
    Condition("MCQ160f", "stroke", 3),
    Condition("MCQ160p", "copd_emphysema", 2),
    Condition("MCQ160l", "liver_condition", 1),
    Condition("MCQ500", "any_liver_condition", 2),
    Condition("MCQ510a", "fatty_liver", 2),
    Condition("MCQ510c", "liver_cirrhosis", 3),
    Condition("MCQ220", "cancer_malignancy", 3),
)
# The survey's ethnicity codes, and the code of the study population.
ETHNICITIES = {
    1: "Mexican-American",
    2: "Other-Hispanic",
    3: "Non-Hispanic White",
    4: "Non-Hispanic Black",
    6: "Non-Hispanic Asian",
    7: "Other/Multi-Racial",
}
STUDY_ETHNICITIES = (6,)
# The survey's answer codes.
YES, NO = 1, 2


def get_condition_columns(df: DataFrame) -> list[str]:
    """Return the names of the condition columns present in ``df``."""
    available_columns = set(df.columns)
    return [
        condition.name
        for condition in CONDITIONS
        if condition.name in available_columns
    ]


def health_score(df: DataFrame, scored_answer: int = NO) -> Column:
    """Sum the weights of the condition columns in ``df`` that equal ``scored_answer``.

    The study scores answer code 2, even though it means "no" in the survey.
    """
    condition_columns = get_condition_columns(df)
    terms = [
        f"IF({c.name} = {scored_answer}, {c.weight}, 0)"
        for c in CONDITIONS
        if c.name in condition_columns
    ]
    return F.expr(" + ".join(["0L", *terms]))


def health_scores(
    conditions_df: DataFrame, by: Sequence[str] = (), scored_answer: int = NO
) -> DataFrame:
    """Return each participant's first response, with readable column names and ``health_score``.

    Missing answers are filled with 0. Conditions absent from the input schema are omitted.
    """
    require_columns(conditions_df, "survey_conditions", ["row_id", "seqn"])
    available_columns = set(conditions_df.columns)
    answer_exprs = (
        f"coalesce(nanvl({c.variable.lower()}, 0D), 0D) AS {c.name}"
        for c in CONDITIONS
        if c.variable.lower() in available_columns
    )
    renamed_df = conditions_df.selectExpr(
        *by, "seqn AS participant_id", "row_id", *answer_exprs
    )
    scored_df = renamed_df.withColumn(
        "health_score", health_score(renamed_df, scored_answer)
    )
    return first_per_key(scored_df, [*by, "participant_id"], "row_id").drop("row_id")


def _select_answers(
    df: DataFrame, table_name: str, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    require_columns(df, table_name, ["row_id", "seqn", *columns])
    return df.selectExpr(*by, "seqn AS participant_id", "row_id", *columns)


def select_prescription_counts(rx_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Select rows with a non-missing prescription count, renamed to ``num_presc_taken``."""
    answers_df = _select_answers(rx_df, "survey_rx", ["rxq050"], by)
    valid_df = answers_df.where("rxq050 IS NOT NULL AND NOT isnan(rxq050)")
    return valid_df.withColumnRenamed("rxq050", "num_presc_taken")


def select_cohort(
    tables: SurveyTables,
    ethnicities: Sequence[int] | None = STUDY_ETHNICITIES,
    by: Sequence[str] = (),
    scored_answer: int = NO,
) -> DataFrame:
    """Select participants of the given ethnicities (``None`` for all) with a prescription count.

    Each table is deduplicated to a participant's first valid row before joining, to prevent
    fan-out. With ``by``, participants are matched only within those groups.
    """
    join_keys = [*by, "participant_id"]
    participants_df = _select_answers(
        tables.demo, "survey_demo", ["ridageyr", "ridreth3"], by
    )
    if ethnicities is not None:
        participants_df = participants_df.where(
            F.col("ridreth3").isin(list(ethnicities))
        )
    rx_counts_df = select_prescription_counts(tables.rx, by)
    health_df = health_scores(tables.conditions, by, scored_answer)
    return (
        first_per_key(participants_df, join_keys, "row_id")
        .join(
            hint_shuffle_join(first_per_key(rx_counts_df, join_keys, "row_id")),
            join_keys,
        )
        .join(hint_shuffle_join(health_df), join_keys, "left")
        .select(
            *join_keys,
            decode(F.col("ridreth3"), ETHNICITIES).alias("ethnicity_detailed"),
            age_band(F.col("ridageyr")).alias("age_group"),
            *(
                F.expr(f"coalesce({name}, 0D) AS {name}")
                for name in get_condition_columns(health_df)
            ),
            "num_presc_taken",
            F.expr("coalesce(health_score, 0L) AS health_score"),
        )
    )


def with_prescription_band(participants_df: DataFrame) -> DataFrame:
    """Add ``polypharmacy_risk`` from the number of prescriptions taken."""
    return participants_df.withColumn(
        "polypharmacy_risk", polypharmacy_band(F.col("num_presc_taken"))
    )
