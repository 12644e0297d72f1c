"""Parallel reader for large CSV files whose quoted values may contain line breaks.

In multiline mode, Spark's CSV reader assigns each file to a single task, because a task starting
mid-file cannot tell whether it is inside quotes. This reader uses two passes instead. The first
computes the quote parity of each byte range, which is much cheaper than parsing. A prefix sum over
a file's ranges gives each range's initial quote state, and the second pass extracts its records.
Only range metadata is shuffled.
See Ge et al., "Speculative Distributed CSV Data Parsing for Big Data Analytics".
"""

import csv
import io
import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortrisk.sources import csv_bytes, direct
from cohortrisk.workspace import checkpoint

# Pickle the helper modules by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(csv_bytes)
cloudpickle.register_pickle_by_value(direct)


def _with_quote_parities(ranges: DataFrame, line_sep: str | None) -> DataFrame:
    def compute_parities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            with direct.open_file(row["path"]) as file:
                is_odd, resets_state = csv_bytes.CsvFile(file, line_sep).parity(
                    row["start"], row["end"]
                )
            yield pa.RecordBatch.from_pylist(
                [row | {"odd": is_odd, "settles": resets_state}]
            )

    return ranges.mapInArrow(
        compute_parities, f"{ranges.schema.toDDL()}, odd boolean, settles boolean"
    )


def split_byte_ranges(
    files: DataFrame, total_bytes: int, range_bytes: int, line_sep: str | None = None
) -> DataFrame:
    """Split files into byte ranges, one per task, and flag those that start inside quotes.

    ``files`` must have a fully qualified ``path`` and a ``length``; ``total_bytes`` is the sum of
    the lengths. The result has columns ``path``, ``start``, ``end`` and ``quoted``.
    """
    n_partitions = math.ceil(total_bytes / range_bytes)
    ranges = (
        files.withColumn(
            "start", F.expr(f"explode(sequence(0, length - 1, {range_bytes}))")
        )
        .selectExpr("path", "start", f"least(start + {range_bytes}, length) AS end")
        .repartition(n_partitions)
    )
    file_window = Window.partitionBy("path").orderBy("start")
    since_reset_window = Window.partitionBy("path", "n_settled").orderBy("start")
    ends_quoted = F.count_if("odd").over(since_reset_window) % 2 == 1
    return checkpoint(
        _with_quote_parities(ranges, line_sep)
        .withColumn("n_settled", F.count_if("settles").over(file_window))
        .withColumn("ends_quoted", ends_quoted)
        .select(
            *ranges.columns,
            F.lag("ends_quoted", default=False).over(file_window).alias("quoted"),
        )
        .repartition(n_partitions)
    )


def read_records(
    ranges: DataFrame, columns: Sequence[str], line_sep: str | None = None
) -> DataFrame:
    """Read the ranges from ``split_byte_ranges`` into one ``record`` string per CSV record.

    Each file's header must match ``columns``, ignoring case.
    """
    expected = [name.lower() for name in columns]

    def validate_header(path: str, record: bytes) -> None:
        [actual] = csv.reader(io.StringIO(record.decode(errors="replace"), newline=""))
        if [name.lower() for name in actual] != expected:
            raise ValueError(
                f"The header of {path} has {actual} in place of {expected}"
            )

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.values() for batch in batches for row in batch.to_pylist())
        for path, start, end, starts_quoted in rows:
            with direct.open_file(path) as file:
                chunks = csv_bytes.CsvFile(file, line_sep).records(
                    start, end, starts_quoted
                )
                for chunk_index, records in enumerate(filter(len, chunks)):
                    if start == chunk_index == 0:
                        validate_header(path, records[0].as_py())
                        records = records[1:]
                    yield pa.record_batch(
                        {"record": csv_bytes.quote_ambiguous_fields(records)}
                    )

    return ranges.mapInArrow(read_ranges, "record binary").selectExpr(
        "string(record) AS record"
    )
