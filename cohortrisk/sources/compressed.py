"""Decompress files into the shared scratch folder so that they can be read by byte range.

A compressed stream is not splittable, so a single task has to read it from the start. Decompression
is much faster than parsing, so only that step runs in a single task, and it runs only once.
"""

import shutil
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortrisk.functions.values import decode
from cohortrisk.sources import direct, filesystem
from cohortrisk.workspace import checkpoint, create_scratch_folder

# File extensions that tasks can decompress, mapped to Arrow codec names.
_CODECS = {"bz2": "bz2", "gz": "gzip", "gzip": "gzip", "zst": "zstd", "zstd": "zstd"}
# Extensions of formats with Hadoop-specific framing, which only Spark's readers support.
_HADOOP_EXTENSIONS = ("deflate", "lz4", "snappy")
_CHUNK_BYTES = 2**22

# Pickle the helpers by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(direct)


def _file_extension(path: Column) -> Column:
    return F.lower(F.regexp_extract(path, r"\.(\w+)\z", 1))


def is_plain_or_decompressible(path: Column) -> Column:
    """Check whether a file is uncompressed or in a format that ``decompress_files`` supports."""
    return ~_file_extension(path).isin(*_HADOOP_EXTENSIONS)


def decompress_files(files: DataFrame) -> DataFrame | None:
    """Return each file's ``path`` and ``length``, using a decompressed copy where needed.

    The copies last until the application ends. Returns ``None`` if any files need decompressing
    but tasks cannot write directly to the shared scratch folder.
    """
    spark = files.sparkSession
    codec = decode(_file_extension(F.col("path")), _CODECS)
    compressed_df = files.where(codec.isNotNull()).select("path", codec.alias("codec"))
    if not (n_compressed := compressed_df.count()):
        return files
    scratch_folder = filesystem.qualify_path(spark, create_scratch_folder(spark))
    if not direct.reaches(scratch_folder):
        return None

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            # Use a unique name per attempt so partial output from a failed task is never read.
            path = f"{scratch_folder}/{uuid.uuid4().hex}"
            fs, fs_path = direct.resolve_filesystem(path)
            with (
                pa.CompressedInputStream(
                    direct.open_file(row["path"]), row["codec"]
                ) as source,
                fs.open_output_stream(fs_path, compression=None) as sink,
            ):
                shutil.copyfileobj(source, sink, _CHUNK_BYTES)
                length = sink.tell()
            yield pa.record_batch({"path": [path], "length": [length]})

    decompressed_df = checkpoint(
        compressed_df.repartition(n_compressed).mapInArrow(
            decompress, "path string, length long"
        )
    )
    return files.where(codec.isNull()).unionByName(decompressed_df.where("length > 0"))
