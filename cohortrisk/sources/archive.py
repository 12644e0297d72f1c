"""Convert between folders of delivered files and the tables that archive them.

Text files are archived one row per line (``file_path``, ``line_no``, ``line_text``) and binary
files one row per file (``file_path``, ``file_bytes``). The ``scan`` functions read a folder into
those schemas, so the same parser handles folders and archives. The ``restore`` functions write an
archive back to files, then scan them with ``restored=True`` to recover exactly what was archived.
"""

import re
import urllib.parse
import uuid
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortrisk.operators.keyed import union_all
from cohortrisk.operators.lookup import Lookup
from cohortrisk.operators.skew import hint_shuffle_join
from cohortrisk.session import split_bytes
from cohortrisk.sources import direct, filesystem, outputs
from cohortrisk.sources.report_files import infer_file_kind
from cohortrisk.sources.tables import require_paths
from cohortrisk.workspace import checkpoint, materialize

# Longer text files are restored in pieces, so no single task has to write a whole file. The first
# piece keeps the original file name, and later ones add a suffix such as "+part000000001".
LINES_PER_PIECE = 50_000
_PIECE_SUFFIX = r"\+part[0-9]{9}\z"

# Pickle the helpers by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(direct)


def _load_tree(
    spark: SparkSession, root: str, file_format: str, pattern: str, **options
) -> DataFrame:
    require_paths(spark, [root])
    with filesystem.limit_listing_parallelism(spark):
        reader = spark.read.options(
            recursiveFileLookup=True, pathGlobFilter=pattern, **options
        )
        return reader.load(root, file_format)


def _relative_path(
    spark: SparkSession, root: str, uri: Column, restored: bool
) -> Column:
    """Convert a file URI to a path relative to ``root``, or to its archived path if ``restored``."""
    fs, root_path = filesystem.locate(spark, root)
    prefix = fs.makeQualified(root_path).toUri().getPath().rstrip("/")
    encoded_path = F.regexp_replace(uri, r"\A[^:/]+:(//[^/]*)?", "")
    absolute_path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    path = F.regexp_replace(
        F.substr(absolute_path, F.lit(len(prefix) + 2)), _PIECE_SUFFIX, ""
    )
    return F.url_decode(F.replace(path, F.lit("+"))) if restored else path


def scan_binary_files(
    spark: SparkSession, root: str, pattern: str = "*", restored: bool = False
) -> DataFrame:
    """Return each non-empty file under ``root`` matching ``pattern``, with its size in ``n_bytes``.

    Files larger than one split are not loaded if tasks can open them directly. Their rows have a
    ``location`` instead of ``file_bytes``.
    """
    path = _relative_path(spark, root, F.col("_metadata.file_path"), restored)
    files = _load_tree(spark, root, "binaryFile", pattern).select(
        path.alias("file_path"),
        F.col("length").alias("n_bytes"),
        F.col("content").alias("file_bytes"),
        F.col("path").alias("location"),
    )
    has_direct_access = direct.reaches(filesystem.qualify_path(spark, root))
    is_large = F.lit(has_direct_access) & (F.col("n_bytes") > split_bytes(spark))
    subsets = (
        files.where(~is_large).drop("location"),
        files.where(is_large).drop("file_bytes"),
    )
    return union_all(subsets)


def scan_text_files(
    spark: SparkSession, root: str, pattern: str = "*", restored: bool = False
) -> DataFrame:
    """Return the numbered lines of every file under ``root`` whose name matches ``pattern``.

    Large files are read in blocks, in parallel. A line's number is its position in its block plus
    the line count of the preceding blocks. Lines are materialized with ``file_kind`` as the
    partition column, so filtering on one kind skips the others.
    """
    # Delivered files may use LF or CRLF. Restored files always use CRLF, which preserves any
    # bare LF inside an archived line.
    line_end = "\r\n" if restored else "\n"
    strip_cr_expr = r"IF(endswith(value, '\r'), left(value, length(value) - 1), value)"
    raw_df = _load_tree(spark, root, "text", pattern, lineSep=line_end).selectExpr(
        "_metadata.file_path AS uri",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS serial",
        f"{'value' if restored else strip_cr_expr} AS line_text",
    )
    lines = materialize(
        raw_df.withColumn("file_kind", infer_file_kind(F.col("uri"))), "file_kind"
    )
    running_total = F.sum("n").over(
        Window.partitionBy("file_path").orderBy("uri", "block")
    )
    block_offsets = (
        lines.groupBy("uri", "block")
        .agg(F.count("*").alias("n"), F.max("serial").alias("last"))
        .withColumn("file_path", _relative_path(spark, root, F.col("uri"), restored))
        .withColumn("shift", running_total - F.col("last"))
    )
    joined_df = Lookup.of(block_offsets, ["uri", "block"], "n").attach_once(
        lines, "serial"
    )
    return joined_df.selectExpr(
        "file_path", "serial + shift AS line_no", "line_text", "file_kind"
    )


def _make_file_writer(root: str) -> Callable:
    """Build a ``mapInArrow`` function that writes ``content`` to files under ``root``.

    Consecutive rows with the same ``file_path`` and ``piece`` go to one file. This is needed
    because Spark has no sink that takes file names from row values.
    """

    def escape_path(path: str, piece: int) -> str:
        # Percent-encode the path and prefix empty or underscore-prefixed segments with "+". This
        # prevents path traversal and stops Spark's readers from skipping or decompressing the file.
        name = re.sub(r"(?<![^/])\.|\.(?!(txt|xpt)\Z)", "%2E", urllib.parse.quote(path))
        name = re.sub(r"(?<![^/])(?=[_/]|\Z)", "+", name)
        return f"{name}+part{piece:09d}" if piece else name

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = direct.resolve_filesystem(root)
        columns = (
            [column.to_numpy(zero_copy_only=False) for column in b.columns]
            for b in batches
        )
        rows = (row for batch in columns for row in zip(*batch, strict=True))
        for (path, piece), group in groupby(rows, lambda row: row[:2]):
            target_path = f"{base_path}/{escape_path(path, piece)}"
            parent = target_path.rpartition("/")[0]
            fs.create_dir(parent)
            # Write to a hidden temp file so a failed or retried task can't expose partial output.
            temp_path = f"{parent}/.{uuid.uuid4().hex}"
            with fs.open_output_stream(temp_path, compression=None) as stream:
                stream.write(b"".join(row[2] for row in group))
            fs.move(temp_path, target_path)
        yield from ()

    return write_partition


def _write_files(content_df: DataFrame, folder: str) -> str:
    """Write files on the executors using ``_make_file_writer`` and return the published path."""
    spark = content_df.sparkSession

    def write_version(path: str) -> None:
        fs, output_path = filesystem.locate(spark, path)
        fs.mkdirs(output_path)
        content_df.mapInArrow(
            _make_file_writer(filesystem.qualify_path(spark, path)), "unused int"
        ).collect()

    return outputs.publish(spark, folder, write_version).path


def restore_binary_files(files: DataFrame, folder: str) -> DataFrame:
    """Restore archived binary files under ``folder`` and return a checkpointed scan of them."""
    content_df = files.selectExpr("file_path", "0 AS piece", "file_bytes AS content")
    root = _write_files(content_df, folder)
    return checkpoint(
        scan_binary_files(files.sparkSession, root, restored=True).hint("rebalance")
    )


def restore_text_files(
    lines: DataFrame, folder: str, lines_per_piece: int = LINES_PER_PIECE
) -> DataFrame:
    """Restore archived text files under ``folder`` and return a scan of them.

    The scan numbers lines consecutively; ``with_archived_line_numbers`` recovers the originals.
    """
    content_df = (
        lines.withColumn("piece", F.expr(f"(line_no - 1) DIV {lines_per_piece}"))
        .repartition("file_path", "piece")
        .sortWithinPartitions("file_path", "line_no")
        .selectExpr("file_path", "piece", r"binary(line_text || '\r\n') AS content")
    )
    return scan_text_files(
        lines.sparkSession, _write_files(content_df, folder), restored=True
    )


def with_archived_line_numbers(
    restored_df: DataFrame, archive_df: DataFrame
) -> DataFrame:
    """Replace each restored line's ``line_no`` with its archived value, preserving any gaps."""
    piece_keys = ["file_path", "piece"]
    lines = archive_df.selectExpr(
        "file_path", "line_no", f"line_no DIV {LINES_PER_PIECE} AS piece"
    )
    renumbered_pieces = (
        lines.groupBy(*piece_keys)
        .agg(
            F.expr("count(*) AS n"),
            F.expr("min(line_no) AS low"),
            F.expr("max(line_no) AS high"),
        )
        .withColumn(
            "before", F.expr("sum(n) OVER (PARTITION BY file_path ORDER BY piece) - n")
        )
        .where("low != before + 1 OR high != before + n")
    )
    piece_lookup = Lookup.of(renumbered_pieces, piece_keys, "n")
    if not piece_lookup.total:
        return restored_df
    mapping_df = piece_lookup.attach(lines).selectExpr(
        "file_path",
        "line_no AS archived_no",
        "before + row_number() OVER (PARTITION BY file_path, piece ORDER BY line_no) AS line_no",
    )
    joined_df = restored_df.join(
        hint_shuffle_join(mapping_df), ["file_path", "line_no"], "left"
    )
    return joined_df.withColumn("line_no", F.coalesce("archived_no", "line_no")).drop(
        "archived_no"
    )
