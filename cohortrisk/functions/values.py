"""Parse raw values into typed values. Downstream, missing values are always null."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Strings that represent a missing value in source files.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
_NUMBER = r"\A *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_PARTIAL_DATE = r"(?s)\A[0-9]{4}(?:..){0,2}\z"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def text_sql(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_array_sql(values: Iterable[str]) -> str:
    """Build a SQL array expression from zero or more strings."""
    return f"CAST(array({', '.join(map(text_sql, values))}) AS ARRAY<STRING>)"


def double_literal_sql(number: float | None) -> str:
    """Format a number as a SQL double without losing precision."""
    return "double(NULL)" if number is None else f"double('{number!r}')"


def missing_to_null_sql(value: str, data_type: str = "string") -> str:
    """Wrap the SQL expression ``value`` so that missing-value markers and NaN become null."""
    if data_type == "string":
        return f"IF({value} IN ({_MARKERS_SQL}), NULL, {value})"
    if data_type in ("double", "float"):
        return f"IF(isnan({value}), NULL, {value})"
    return value


def missing_to_null(
    df: DataFrame, columns: Sequence[str] = (), keep: Sequence[str] = ()
) -> DataFrame:
    """Select ``columns`` (all by default), replacing missing-value markers and NaN with null.

    Columns listed in ``keep`` are left unchanged.
    """
    dtypes = dict(df.dtypes)

    def build_select_expr(name: str) -> str:
        identifier = quoted(name)
        return (
            identifier
            if name in keep
            else f"{missing_to_null_sql(identifier, dtypes[name])} AS {identifier}"
        )

    return df.selectExpr(*map(build_select_expr, columns or dtypes))


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a finite double, returning null on failure.

    The regex is needed because a plain cast also accepts ``4d``, ``NaN`` and ``Infinity``.
    """
    number = text.try_cast("double")
    return F.when(text.rlike(_NUMBER) & (F.abs(number) < float("inf")), number)


def partial_date_year(text: Column) -> Column:
    """Extract the year from ``yyyy``, ``yyyyMM`` or ``yyyyMMdd`` without validating the date."""
    return F.when(text.rlike(_PARTIAL_DATE), F.substring(text, 1, 4).try_cast("int"))


def decode(code: Column, mapping: dict) -> Column:
    """Look up a code in a small mapping, returning null for unknown codes."""
    (first_code, first_value), *remaining_items = mapping.items()
    result = F.when(code == first_code, first_value)
    for other_code, value in remaining_items:
        result = result.when(code == other_code, value)
    return result


def names_by_kind(kind_col: str, mapping: dict[str, Sequence[str]]) -> Column:
    """Look up the array of names for the value in ``kind_col``, returning null if unmapped."""
    cases = (
        f"WHEN {text_sql(value)} THEN {string_array_sql(names)}"
        for value, names in mapping.items()
    )
    return F.expr(f"CASE {quoted(kind_col)} {' '.join(cases)} END")


def clip(value: Column, low: float = 0.0, high: float = 1.0) -> Column:
    """Clamp a value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)
