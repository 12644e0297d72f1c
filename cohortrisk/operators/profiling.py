"""Per-column profiling statistics, each computed in a single pass."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cohortrisk.functions.values import missing_to_null_sql, quoted, text_sql
from cohortrisk.operators.distributions import double_array_sql
from cohortrisk.operators.quantiles import QUARTILES
from cohortrisk.session import create_names_table

ID_COLUMNS = ("row_id", "seqn", "participant_id", "primaryid", "caseid")


def get_numeric_columns(rows: DataFrame, keys: Sequence[str] = ID_COLUMNS) -> list[str]:
    """Return the names of all numeric columns, integral or fractional, excluding ``keys``."""
    numeric_columns = (
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    )
    return [name for name in numeric_columns if name not in keys]


def _aggregate_per_column(
    rows: DataFrame, agg_exprs: dict[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute all SQL aggregates in one pass, then unpivot to one row per group and column."""
    structs = (
        f"struct({text_sql(name)} AS column_name, {sql})"
        for name, sql in agg_exprs.items()
    )
    wide_df = rows.groupBy(*by).agg(F.expr(f"array({', '.join(structs)}) AS _columns"))
    return wide_df.select(*by, F.inline("_columns"))


def fill_counts(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each column's data type, row count and number of non-missing values.

    ``n_disguised`` counts missing values that are not null: sentinel values and NaN.
    """
    agg_exprs = {}
    for name, dtype in rows.dtypes:
        if name not in by:
            filled_count_sql = f"count({missing_to_null_sql(quoted(name), dtype)})"
            agg_exprs[name] = (
                f"{text_sql(dtype)} AS data_type, count(*) AS n_rows, {filled_count_sql} AS n_filled,"
                f" count({quoted(name)}) - {filled_count_sql} AS n_disguised"
            )
    return _aggregate_per_column(rows, agg_exprs, by)


def approximate_quartiles(
    rows: DataFrame, columns: Sequence[str], accuracy: int = 4000
) -> DataFrame:
    """Return each column's exact count, minimum and maximum, and its approximate quartiles.

    Quartiles come from a fixed-size sketch. Each is an actual value of the column, with a rank
    error of at most ``n / accuracy``.
    """
    values_df = rows.selectExpr(
        f"posexplode({double_array_sql(columns)}) AS (_at, value)"
    ).dropna()
    stats_df = values_df.groupBy("_at").agg(
        F.count("*").alias("n_values"),
        F.min("value").alias("minimum"),
        F.percentile_approx("value", list(QUARTILES.values()), accuracy).alias(
            "_quartiles"
        ),
        F.max("value").alias("maximum"),
    )
    summary_df = stats_df.select(
        F.lit(list(columns))[F.col("_at")].alias("column_name"),
        "n_values",
        "minimum",
        *(F.col("_quartiles")[i].alias(name) for i, name in enumerate(QUARTILES)),
        "maximum",
    )
    names_df = create_names_table(rows.sparkSession, columns, "column_name")
    return names_df.join(F.broadcast(summary_df), "column_name", "left").fillna(
        {"n_values": 0}
    )
