"""Distributed decoding of SAS transport files.

The ``files`` input has a ``file_path`` and either ``file_bytes`` or a ``location`` that tasks can
open directly (see ``archive.scan_binary_files``). Each file's schema is read from its own header.

Records are fixed-width, so their offsets follow from the header and the file length. A file with
a location is split into record-aligned byte ranges that tasks read directly, so it can be any
size and its contents are never shuffled. A file supplied as bytes is split into blocks, which are
shuffled before decoding.
"""

import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortrisk.functions.values import quoted
from cohortrisk.session import split_bytes
from cohortrisk.sources import direct, xport

BYTES_PER_BLOCK = 256 * 1024

_TABLES_PER_BATCH = 32
_BLOCKS_PER_READ = 32
_SPLIT_SCHEMA = (
    "file_path string, variables array<struct<name: string, numeric: boolean, size: int>>,"
    " first_record bigint, file_bytes binary, location string, start bigint, end bigint"
)

# Pickle the helper modules by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(direct)
cloudpickle.register_pickle_by_value(xport)


def _flat_map_files(
    df: DataFrame, map_fn: Callable[..., Iterable[list]], schema: str
) -> DataFrame:
    """Flat-map each row with ``map_fn``, which yields tables as lists of columns.

    ``map_fn`` receives an open file for the row's bytes or location, and every column except
    ``file_bytes`` as a keyword argument.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    names = arrow_schema.names
    types = arrow_schema.types

    def map_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for i in range(batch.num_rows):
            [row] = batch.slice(i, 1).to_pylist()
            content = row.pop("file_bytes")
            location = row["location"]
            with (
                direct.open_file(location) if location else pa.BufferReader(content)
            ) as file:
                for columns in map_fn(file, **row):
                    typed_cols = zip(columns, types, strict=True)
                    arrays = [
                        pa.array(values, dtype, from_pandas=True)
                        for values, dtype in typed_cols
                    ]
                    yield pa.record_batch(arrays, names)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for output_batches in itertools.batched(
                map_batch(batch), _TABLES_PER_BATCH
            ):
                yield from pa.Table.from_batches(
                    output_batches
                ).combine_chunks().to_batches()

    return df.mapInArrow(map_partition, schema)


def _select_file_sources(files: DataFrame) -> DataFrame:
    location_sql = (
        "location" if "location" in files.columns else "string(NULL) AS location"
    )
    return files.selectExpr("file_path", "file_bytes", location_sql)


def describe_files(files: DataFrame) -> DataFrame:
    """Return each file's size and either its ``numeric`` variables or an error in ``problem``."""

    def describe_file(
        file: pa.NativeFile, file_path: str, location: str | None
    ) -> Iterator[list]:
        variables, _, error = xport.read_header(file)
        numeric_names = (
            None if error else [v["name"] for v in variables if v["numeric"]]
        )
        yield [[file_path], [file.size()], [numeric_names], [error]]

    schema = "file_path string, n_bytes bigint, numeric array<string>, problem string"
    return _flat_map_files(_select_file_sources(files), describe_file, schema)


def split_files(files: DataFrame, block_bytes: int = BYTES_PER_BLOCK) -> DataFrame:
    """Divide readable files into record-aligned splits and repartition them across tasks.

    A split covers bytes ``start`` to ``end`` of either its own ``file_bytes`` or its ``location``.
    """
    total_bytes = None
    if "location" in files.columns:
        [(total_bytes,)] = files.agg(
            F.when(F.count("location") > 0, F.sum("n_bytes"))
        ).collect()
    range_bytes = split_bytes(files.sparkSession, total_bytes or 0)

    def split_file(
        file: pa.NativeFile, file_path: str, location: str | None
    ) -> Iterator[list]:
        variables, data_offset, _ = xport.read_header(file)
        if not (width := xport.record_width(variables)):
            return
        n_records = xport.count_records(file, data_offset, width)
        records_per_split = math.ceil(
            (range_bytes if location else block_bytes) / width
        )
        for i in range(0, n_records, records_per_split):
            start = data_offset + i * width
            size = min(records_per_split, n_records - i) * width
            content, start = (
                (None, start) if location else (file.read_at(size, start), 0)
            )
            split = (
                file_path,
                variables,
                i + 1,
                content,
                location,
                start,
                start + size,
            )
            yield [[value] for value in split]

    splits = _flat_map_files(_select_file_sources(files), split_file, _SPLIT_SCHEMA)
    if total_bytes is None:
        return splits.repartition("file_path", "first_record")
    # Set the partition count explicitly: range rows are tiny but expensive to process.
    return splits.repartition(math.ceil(total_bytes / range_bytes))


def _decode(
    files: DataFrame, block_bytes: int, decode_fn: Callable, schema: str
) -> DataFrame:
    """Split the files and apply ``decode_fn`` to each block of records."""

    def decode_split(
        file: pa.NativeFile, variables: list[dict], start: int, end: int, **split
    ) -> Iterator[list]:
        width = xport.record_width(variables)
        size = math.ceil(block_bytes / width) * width
        for offset in range(0, end - start, size * _BLOCKS_PER_READ):
            data = file.read_at(
                min(size * _BLOCKS_PER_READ, end - start - offset), start + offset
            )
            for pos in range(0, len(data), size):
                first_record = split["first_record"] + (offset + pos) // width
                yield decode_fn(
                    split["file_path"], variables, first_record, data[pos : pos + size]
                )

    return _flat_map_files(split_files(files, block_bytes), decode_split, schema)


def decode_values(files: DataFrame, block_bytes: int = BYTES_PER_BLOCK) -> DataFrame:
    """Decode readable files to long format, with one row per file, record and variable.

    Each value is in ``num_value`` or ``text_value``, depending on the variable's type.
    """

    def decode(
        file_path: str, variables: list[dict], first_record: int, records: bytes
    ) -> list:
        numbers, texts = xport.decode_block(records, variables)
        variable_indices, record_indices = np.indices(numbers.shape).reshape(2, -1)
        names = pa.array([variable["name"] for variable in variables]).take(
            variable_indices
        )
        paths = pa.repeat(file_path, numbers.size)
        return [
            paths,
            first_record + record_indices,
            names,
            numbers.ravel(),
            texts.ravel(),
        ]

    schema = (
        "file_path string, record_no bigint, variable_name string,"
        " num_value double, text_value string"
    )
    return _decode(files, block_bytes, decode, schema)


def decode_numbers(
    files: DataFrame, names: Sequence[str], block_bytes: int = BYTES_PER_BLOCK
) -> DataFrame:
    """Decode only the named numeric variables, with one row per readable file and record.

    Names are matched case-sensitively and lowercased in the output. Variables missing from a file
    are null.
    """

    def decode(
        file_path: str, variables: list[dict], first_record: int, records: bytes
    ) -> list:
        indices = {v["name"]: i for i, v in enumerate(variables) if v["numeric"]}
        present = [name for name in names if name in indices]
        numbers = xport.decode_numbers(
            records, variables, [indices[name] for name in present]
        )
        values_by_name = dict(zip(present, numbers, strict=True))
        null_col = np.full(numbers.shape[1], np.nan)
        key_cols = [
            pa.repeat(file_path, null_col.size),
            first_record + np.arange(null_col.size),
        ]
        return key_cols + [values_by_name.get(name, null_col) for name in names]

    fields = (f"{quoted(name.lower())} double" for name in names)
    schema = ", ".join(["file_path string", "record_no bigint", *fields])
    return _decode(files, block_bytes, decode, schema)
