"""Validate batches of survey files and build a cohort from each usable batch."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrisk.errors import InputError
from cohortrisk.functions.values import names_by_kind
from cohortrisk.operators.lookup import Lookup
from cohortrisk.plans.cohort import CONDITIONS, STUDY_ETHNICITIES, select_cohort
from cohortrisk.sources.archive import scan_binary_files
from cohortrisk.sources.tables import SURVEY_TABLES, SurveyTables
from cohortrisk.sources.transport import decode_numbers, describe_files

# The three files in a batch and the required variables of each.
REQUIRED_VARIABLES = {
    "DEMO.xpt": ("SEQN", "RIDAGEYR", "RIDRETH3"),
    "MCQ.xpt": ("SEQN",),
    "RXQ.xpt": ("SEQN", "RXQ050"),
}
_CONDITIONS_FILE = "MCQ.xpt"
_CONDITION_VARIABLES = [condition.variable for condition in CONDITIONS]


def _file_name() -> Column:
    return F.substring_index("file_path", "/", -1)


def _batch_path() -> Column:
    return F.left("file_path", F.length("file_path") - F.length(_file_name()) - 1)


def inspect_batches(files_df: DataFrame) -> DataFrame:
    """Return each batch's ``status``, size in bytes and numeric MCQ variables (``asked``)."""
    status_sql = f"""
        CASE WHEN count(required) < {len(REQUIRED_VARIABLES)} THEN 'absent_file'
             WHEN any(required IS NOT NULL AND problem IS NOT NULL) THEN 'unreadable_file'
             WHEN any(array_size(array_except(required, numeric)) > 0) THEN 'absent_variable'
             ELSE 'usable' END"""
    return (
        describe_files(files_df)
        .withColumns({"batch": _batch_path(), "name": _file_name()})
        .withColumn("required", names_by_kind("name", REQUIRED_VARIABLES))
        .groupBy("batch")
        .agg(
            F.expr(status_sql).alias("status"),
            F.expr(f"max(numeric) FILTER (WHERE name = '{_CONDITIONS_FILE}') AS asked"),
            F.sum("n_bytes").alias("n_bytes"),
        )
    )


def build_batch_report(batches_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Report condition coverage and the maximum possible health score per ``inspect_batches`` row.

    Variable names are case-sensitive, so a batch with uppercase names silently loses ten conditions.
    """
    missing_conditions = F.array_except(F.lit(_CONDITION_VARIABLES), "asked")
    weight_exprs = (
        f"int(array_contains(asked, '{c.variable}')) * {c.weight}" for c in CONDITIONS
    )
    return batches_df.select(
        "batch",
        "status",
        (len(CONDITIONS) - F.array_size(missing_conditions)).alias("n_conditions"),
        F.expr(" + ".join(weight_exprs)).alias("top_score"),
        F.array_join(missing_conditions, ", ").alias("missing_conditions"),
        *passthrough_columns,
    )


def _get_variables_to_read(file_name: str) -> list[str]:
    optional = _CONDITION_VARIABLES if file_name == _CONDITIONS_FILE else []
    return [*REQUIRED_VARIABLES[file_name], *optional]


def _to_survey_rows(files_df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Decode records into the survey table schema, keeping those with an integer participant key."""
    key_columns = {
        "batch": _batch_path(),
        "row_id": F.col("record_no"),
        "seqn": F.expr("IF(seqn = rint(seqn), try_cast(seqn AS BIGINT), NULL)"),
    }
    return (
        decode_numbers(files_df, variables)
        .withColumns(key_columns)
        .where("seqn IS NOT NULL")
    )


def read_survey_file(
    spark: SparkSession, path: str, table_name: str, ignore_case: bool = False
) -> DataFrame:
    """Read the numeric variables of a SAS transport file as the survey table ``table_name``.

    The file can have any name. Condition variables with different casing, such as ``MCQ160A`` for
    ``MCQ160a``, are dropped unless ``ignore_case`` is set.
    """
    file_df = scan_binary_files(spark, path)
    header = describe_files(file_df).first()
    if header is None or header.problem:
        raise InputError(
            f"Cannot read {path}: {header.problem if header else 'it is empty'}"
        )
    required = dict(zip(SURVEY_TABLES, REQUIRED_VARIABLES.values(), strict=True))[
        table_name
    ]
    if missing := [name for name in required if name not in header.numeric]:
        raise InputError(f"{path} lacks required variables: {', '.join(missing)}")
    canonical_names = (
        {} if ignore_case else {name.lower(): name for name in _CONDITION_VARIABLES}
    )
    variables = [
        name
        for name in header.numeric
        if canonical_names.get(name.lower(), name) == name
    ]
    return _to_survey_rows(file_df, variables).drop("file_path", "record_no", "batch")


def select_cohort_per_batch(
    files_df: DataFrame,
    batches_df: DataFrame,
    ethnicities: Sequence[int] | None = STUDY_ETHNICITIES,
) -> DataFrame:
    """Select a cohort per usable batch from ``inspect_batches``. Missing conditions are null."""
    survey_dfs = (
        _to_survey_rows(
            files_df.where(_file_name() == name), _get_variables_to_read(name)
        )
        for name in REQUIRED_VARIABLES
    )
    cohort_df = select_cohort(SurveyTables(*survey_dfs), ethnicities, by=["batch"])
    usable_lookup = Lookup.of(
        batches_df.where("status = 'usable'"), ["batch"], "n_bytes"
    )
    condition_columns = {
        c.name: F.expr(f"IF(array_contains(asked, '{c.variable}'), {c.name}, NULL)")
        for c in CONDITIONS
    }
    return (
        usable_lookup.attach(cohort_df)
        .withColumns(condition_columns)
        .select(*cohort_df.columns)
    )
