"""Read and write CSV with a header row, the interchange format between pipeline stages."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import chain, compress, count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cohortrisk.errors import InputError
from cohortrisk.functions.values import missing_to_null, parse_number, quoted
from cohortrisk.session import run_in_parallel, split_bytes
from cohortrisk.sources import compressed, direct, filesystem, outputs
from cohortrisk.sources.csv_ranges import split_byte_ranges, read_records

# Escape quotes by doubling them and preserve whitespace, so that any string round-trips.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_STRICT_CSV_OPTIONS = _CSV_OPTIONS | {"mode": "FAILFAST"}
# Other tools cannot split files with multiline values, so keep each small enough for one task.
_ROWS_PER_FILE = 500_000
# Candidate types for schema inference, narrowest first, mapped to their parsers.
_PARSERS: dict[str, Callable[[Column], Column]] = {
    "bigint": lambda text: F.when(
        text.rlike(r"\A *+[+-]?[0-9]++ *+\z"), text.try_cast("bigint")
    ),
    "double": parse_number,
    "boolean": lambda text: F.when(
        F.lower(text).isin("true", "false"), text.try_cast("boolean")
    ),
}


def _read_header(spark: SparkSession, path: str, line_end: str | None) -> list[str]:
    reader = spark.read.options(**_CSV_OPTIONS | {"header": False}, multiLine=True)
    if (first_row := reader.csv(path, lineSep=line_end).first()) is None:
        raise InputError(f"{path} has no header")
    return [name or "" for name in first_row]


def _deduplicate_column_names(header: Sequence[str]) -> list[str]:
    """Make the header's column names unique, comparing them case-insensitively."""
    names = {}
    for index, raw_name in enumerate(header):
        base_name = raw_name or f"Unnamed: {index}"
        candidates = chain(
            [base_name], (f"{base_name}.{suffix}" for suffix in count(1))
        )
        name = next(
            candidate for candidate in candidates if candidate.lower() not in names
        )
        names[name.lower()] = name
    return list(names.values())


def _string_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def _scan_whole_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None,
    line_end: str | None,
) -> tuple[DataFrame, list[str]]:
    """Read files with Spark's built-in reader and return the DataFrame and the expected header."""
    reader = spark.read.options(**_STRICT_CSV_OPTIONS, multiLine=True)
    if schema is not None:
        df = reader.csv(path, schema, enforceSchema=False, lineSep=line_end)
        return df, df.columns
    header = _read_header(spark, path, line_end)
    names = _deduplicate_column_names(header)
    # Spark validates file headers against the schema, which cannot contain duplicate names.
    has_duplicates = len({name.lower() for name in header}) < len(header)
    schema = _string_schema(names if has_duplicates else header)
    df = reader.csv(path, schema, enforceSchema=has_duplicates, lineSep=line_end)
    return df.toDF(*names), header


def scan_csv_fields(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    line_end: str | None = None,
) -> DataFrame:
    """Read CSV files, as strings unless a schema is given. Only empty fields become null.

    Without a schema, an unnamed column, such as a row index, is named by position (``Unnamed: 0``),
    and a duplicate name ``a`` becomes ``a.1``. All files must have the same header. If the header
    has duplicate names, this is validated for large files only.

    Files larger than two splits are read by byte range, after decompression if needed (see
    ``compressed``). Spark's built-in reader handles the rest, including files that tasks cannot
    open directly. Both paths use the same parser.
    """
    whole_file_df, header = _scan_whole_files(spark, path, schema, line_end)
    n_bytes = filesystem.total_bytes(spark, path)
    size_threshold = 2 * split_bytes(spark, n_bytes)
    if n_bytes <= size_threshold or not direct.reaches(
        filesystem.qualify_path(spark, path)
    ):
        return whole_file_df
    file_name = F.col("_metadata.file_name")
    file_size = F.col("_metadata.file_size")
    is_large = (file_size > size_threshold) & compressed.is_plain_or_decompressible(
        file_name
    )
    large_files = (
        spark.read.load(path, "binaryFile").where(is_large).select("path", "length")
    )
    decompressed_df = compressed.decompress_files(large_files)
    if decompressed_df is None or not (
        n_large_bytes := decompressed_df.agg(F.sum("length")).first()[0]
    ):
        return whole_file_df
    ranges = split_byte_ranges(
        decompressed_df, n_large_bytes, split_bytes(spark, n_large_bytes), line_end
    )
    parsed_record = F.from_csv(
        "record", whole_file_df.schema.toDDL(), _STRICT_CSV_OPTIONS
    )
    byte_range_df = read_records(ranges, header, line_end).select(
        F.inline(F.array(parsed_record))
    )
    return byte_range_df.union(whole_file_df.where(~is_large))


def _with_inferred_types(rows: DataFrame, types: Sequence[str]) -> DataFrame:
    """Cast each string column to the first type that parses all of its non-null values.

    All-null columns stay strings. Spark's built-in inference is avoided because it also treats
    ``4d`` and ``Infinity`` as numbers.
    """
    columns = {name: F.col(quoted(name)) for name in rows.columns}
    casts = [
        (name, _PARSERS[dtype](columns[name]))
        for dtype in reversed(types)
        for name in columns
    ]
    cast_checks = (
        F.when(columns[name].isNotNull(), value.isNotNull()) for name, value in casts
    )
    return rows.withColumns(
        dict(compress(casts, rows.agg(*map(F.bool_and, cast_checks)).first()))
    )


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    line_end: str | None = None,
) -> DataFrame:
    """Read CSV with a header, converting missing-value markers to null and splitting large files.

    Without a schema, a column is inferred as bigint, double or boolean if all its values parse.
    Without ``line_end``, the line separator is detected from each file's first line.
    """
    df = missing_to_null(scan_csv_fields(spark, path, schema, line_end))
    return _with_inferred_types(df, list(_PARSERS)) if schema is None else df


def write_csv(rows: DataFrame, folder: str, **facts) -> outputs.Version:
    """Overwrite an output with ``rows`` as CSV part files with headers, and record the schema."""
    writer = rows.write.options(
        **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=_ROWS_PER_FILE
    )
    schema = rows.schema.jsonValue()
    return outputs.publish(
        rows.sparkSession, folder, writer.csv, schema=schema, **facts
    )


def read_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest ``write_csv`` output using its recorded schema.

    Values round-trip, except that missing-value markers, including empty strings, become null.
    """
    version = outputs.get_current_version(spark, folder)
    return scan_csv(spark, version.path, version.schema, line_end="\n")


def read_untyped_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read a CSV output without its schema, inferring all-numeric columns as doubles.

    Only empty fields count as missing, so a marker such as ``NA`` leaves its column as strings.
    """
    raw_df = scan_csv_fields(
        spark, outputs.get_current_version(spark, folder).path, line_end="\n"
    )
    return _with_inferred_types(raw_df, ["double"])


def write_csvs(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> None:
    """Write the tables in parallel, each to the CSV output of the same name under ``folder``."""
    writes = (partial(write_csv, df, f"{folder}/{name}") for name, df in tables.items())
    run_in_parallel(spark, *writes)
