"""Parser for dollar-delimited report files, using each file's own header.

These files have differing columns, and malformed lines must be traceable to their source.
Spark's CSV reader applies one schema to all files and does not expose line numbers, so the files
are read as numbered lines (see ``sources.archive``) and split with built-in expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortrisk.functions.values import names_by_kind, missing_to_null_sql
from cohortrisk.operators.lookup import Lookup
from cohortrisk.operators.skew import hint_shuffle_join, repartition_small_scan
from cohortrisk.workspace import checkpoint

# Known columns for each file kind.
FILE_COLUMNS = {
    "DEMO": (
        "primaryid caseid caseversion i_f_code event_dt mfr_dt init_fda_dt fda_dt rept_cod auth_num"
        " mfr_num mfr_sndr lit_ref age age_cod age_grp sex e_sub wt wt_cod rept_dt to_mfr occp_cod"
        " reporter_country occr_country"
    ).split(),
    "DRUG": (
        "primaryid caseid drug_seq role_cod drugname prod_ai route dose_vbm dose_amt dose_unit"
    ).split(),
    "REAC": "primaryid caseid pt".split(),
    "OUTC": "primaryid caseid outc_cod".split(),
}

_REPORT_PATH = (
    r"(?s)\A(.*ASCII_([0-9]{2}([0-9]{2}Q[1-4])))/(DEMO|DRUG|REAC|OUTC)\3\.txt\z"
)
_PATH_GROUPS = {"folder": 1, "quarter_id": 2, "file_kind": 4}
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD = rf"({_QUOTED}|[^$]*+)\$"


def split_fields(line: Column) -> Column:
    """Split a line into untrimmed fields. Quoted fields may contain ``$`` and doubled quotes."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.like('"%"'), unescaped).otherwise(field)

    raw_fields = F.regexp_extract_all(F.concat(line, F.lit("$")), F.lit(_FIELD))
    return F.when(line.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(line, r"\$")
    )


def count_fields(line: Column) -> Column:
    """Count the fields that ``split_fields`` would return, without building the array."""
    without_quoted_fields = F.regexp_replace(line, rf"(?<![^$]){_QUOTED}(?![^$])", "")
    stripped = F.when(line.contains('"'), without_quoted_fields).otherwise(line)
    return (
        F.octet_length(stripped) - F.octet_length(F.replace(stripped, F.lit("$"))) + 1
    )


def infer_file_kind(path: Column) -> Column:
    """Infer the report file kind from the file name prefix, defaulting to ``other``."""
    prefix = F.substring(F.substring_index(path, "/", -1), 1, 4)
    return F.when(prefix.isin(*FILE_COLUMNS), prefix).otherwise("other")


def index_files(lines: DataFrame) -> DataFrame:
    """One row per report file, such as ``ASCII_2024Q3/DEMO24Q3.txt``; other files are ignored.

    It has the file's ``folder``, ``quarter_id``, ``file_kind`` and ``n_lines``, and its first
    line as ``header`` and ``header_no``. ``places`` says where in the header each known column
    stands, from 1, or 0 if nowhere.
    """
    file_stats = checkpoint(
        lines.groupBy("file_path").agg(
            F.min("line_no").alias("header_no"), F.count("*").alias("n_lines")
        )
    ).where(F.col("file_path").rlike(_REPORT_PATH))
    # This is almost always line 1, so only one candidate row per file enters the join.
    [(max_header_no,)] = file_stats.agg(F.max("header_no")).collect()
    candidates = lines.where(F.col("line_no") <= F.lit(max_header_no))
    headers = candidates.selectExpr("file_path", "line_no AS header_no", "line_text")
    path_cols = {
        k: F.regexp_extract("file_path", _REPORT_PATH, n)
        for k, n in _PATH_GROUPS.items()
    }
    known_cols = names_by_kind("file_kind", FILE_COLUMNS)
    positions = F.transform(
        known_cols, lambda name: F.array_position("header", name).cast("int")
    )
    return (
        file_stats.join(hint_shuffle_join(headers), ["file_path", "header_no"])
        .withColumns({**path_cols, "header": split_fields(F.col("line_text"))})
        .withColumn("places", positions)
        .drop("line_text")
    )


def parse_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Parse the non-empty data lines of ``files``, retaining all of each file's columns.

    ``status`` is ``ok``, ``short`` (fewer fields than the header) or ``malformed`` (more fields).
    ``field_values`` is in header order, with nulls for missing values. The array itself is null
    for a malformed line.
    """
    file_widths = files.withColumn("width", F.array_size("header")).drop("header")
    line_text = F.col("line_text")
    field_count_diff = count_fields(line_text) - F.col("width")
    values_sql = f"transform(fields, field -> {missing_to_null_sql('field')})"
    padding_sql = "array_repeat(string(NULL), width - size(fields))"
    # Joining on file_kind lets a later filter on it be pushed down to lines partitioned by kind.
    join_keys = [name for name in ("file_path", "file_kind") if name in lines.columns]
    return (
        Lookup.of(file_widths, join_keys, "n_lines")
        .attach_once(lines.select(*join_keys, "line_no", "line_text"), "line_no")
        .where("line_no > header_no AND line_text != ''")
        .withColumns({"fields": split_fields(line_text), "surplus": field_count_diff})
        .selectExpr(
            "*",
            "array('short', 'ok', 'malformed')[int(sign(surplus)) + 1] AS status",
            f"IF(size(fields) > width, NULL, {values_sql} || {padding_sql}) AS field_values",
        )
        .drop("fields", "surplus")
    )


def repartition_lines(lines: DataFrame) -> DataFrame:
    """Repartition stored lines in chunks of 1,000 if the scan would use only a few cores."""
    return repartition_small_scan(lines, "file_path", F.expr("line_no DIV 1000"))


def known_column_exprs(kind: str) -> list[str]:
    """Return SQL expressions that extract a file kind's known columns from parsed lines.

    Columns missing from a file evaluate to null.
    """
    indexed_cols = enumerate(FILE_COLUMNS[kind])
    return [f"get(field_values, places[{i}] - 1) AS {name}" for i, name in indexed_cols]


def records(parsed_lines: DataFrame, kind: str) -> DataFrame:
    """Select the known columns of one file kind, excluding malformed lines."""
    valid_df = parsed_lines.where(f"file_kind = '{kind}' AND status != 'malformed'")
    return valid_df.selectExpr(
        "file_path", "line_no", "quarter_id", *known_column_exprs(kind)
    )


def malformed_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the raw text and source location of each malformed line, for quarantine."""
    malformed_df = parsed_lines.where("status = 'malformed'")
    quarantine_df = malformed_df.select(
        "file_path", "line_no", "quarter_id", "file_kind", "line_text"
    )
    # Malformed lines are sparse, so rebalance to avoid writing one small file per task.
    return quarantine_df.hint("rebalance")
