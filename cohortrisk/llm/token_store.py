"""Binary token files with random access to individual documents.

Each document is a separate Zstandard frame. Short frames compress poorly on their own, so all
frames share one dictionary, trained on a sample of the serialised token id arrays. A store is a
versioned output (see ``sources.outputs``) that contains

* ``dictionary.zstd``, the compression dictionary;
* ``tokens/*.tok``, each with a range of documents sorted by id: a header with the id width and
  the dictionary's SHA-256, the frames, an offset index, and the document count;
* ``manifest``, a table with one row per token file.

Each task attempt writes its own file, and only attempts that Spark commits are recorded in the
manifest, so retries and speculative execution are safe. Tasks access the files through
``pyarrow.fs``, so the folder must be on a shared mount, HDFS or an object store.
"""

import hashlib
import itertools
import struct
import uuid
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortrisk.errors import InputError
from cohortrisk.llm import corpus, tasks
from cohortrisk.llm.tokenizing import END_ID, ID_TYPE, document_ids
from cohortrisk.llm.vocabulary import TokenizerFile
from cohortrisk.session import get_shuffle_partitions
from cohortrisk.sources import direct, filesystem, outputs

SAMPLE_DOCS = 2000
DICTIONARY_BYTES = 2**16
COMPRESSION_LEVEL = 3

_SLICE_BYTES = 2**12
_MAGIC = b"ZTOKENS1"
_HEADER = struct.Struct("<8sQ32s")
_FOOTER = struct.Struct("<Q")
_INDEX_ENTRY = np.dtype(
    [("doc_id", "<i8"), ("has_id", "?"), ("frame_end", "<i8"), ("token_end", "<i8")]
)
_MANIFEST_SCHEMA = (
    "part int, file string, first_id long, last_id long, n_docs long, n_tokens long"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, ids binary"


@dataclass(frozen=True)
class _TokenFiles:
    """Executor-side reader and writer for the token files of one store."""

    folder: str
    id_bytes: int
    dictionary: bytes

    def _locate(self, file_name: str) -> tuple[FileSystem, str]:
        return direct.resolve_filesystem(f"{self.folder}/tokens/{file_name}")

    def _header(self) -> bytes:
        return _HEADER.pack(
            _MAGIC, self.id_bytes, hashlib.sha256(self.dictionary).digest()
        )

    def write(
        self, tokenizer: TokenizerFile, end_id: int, level: int, batches: tasks.Batches
    ) -> tasks.Batches:
        """Write a sorted partition to one file and yield its manifest row."""
        batches = tasks.split_batches_by_bytes(batches, "text")
        if (first_batch := next(batches, None)) is None:
            return
        partition_id = first_batch["part"][0].as_py()
        file_name = f"{partition_id:06d}-{uuid.uuid4().hex}.tok"
        fs, path = self._locate(file_name)
        fs.create_dir(path.rpartition("/")[0])
        dictionary = zstandard.ZstdCompressionDict(self.dictionary)
        compressor = zstandard.ZstdCompressor(
            level, dictionary, write_checksum=True, write_dict_id=False
        )
        index_chunks, n_tokens = [], 0
        with fs.open_output_stream(path) as file:
            n_bytes = file.write(self._header())
            for batch in itertools.chain([first_batch], batches):
                id_arrays = _serialise(tokenizer, end_id, batch["text"])
                frames = list(map(compressor.compress, tasks.iter_values(id_arrays)))
                entries = np.empty(len(batch), _INDEX_ENTRY)
                entries["doc_id"] = batch["id_order"]
                entries["has_id"] = batch["doc_id"].is_valid()
                entries["frame_end"] = n_bytes + np.cumsum(list(map(len, frames)))
                entries["token_end"] = (
                    n_tokens + tasks.raw_bytes(id_arrays)[1][1:] // self.id_bytes
                )
                index_chunks.append(entries)
                n_bytes += file.write(b"".join(frames))
                n_tokens = entries["token_end"][-1]
            index = np.concatenate(index_chunks)
            file.write(index.tobytes() + _FOOTER.pack(len(index)))
        manifest_row = {
            "part": np.int32(partition_id),
            "file": file_name,
            "first_id": index["doc_id"][0],
            "last_id": index["doc_id"][-1],
            "n_docs": len(index),
            "n_tokens": n_tokens,
        }
        yield pa.RecordBatch.from_pylist([manifest_row])

    def read(self, doc_ids: list[int] | None, batches: tasks.Batches) -> tasks.Batches:
        """Read documents from the files in the manifest rows, optionally filtered by id."""
        for batch in batches:
            for row in batch.to_pylist():
                fs, path = self._locate(row["file"])
                with fs.open_input_file(path) as file:
                    if file.read(_HEADER.size) != self._header():
                        raise InputError(
                            f"{path} was not written with this store's dictionary"
                        )
                    yield from self._documents(file, row["start"], doc_ids)

    def _documents(
        self, file: pa.NativeFile, base_token_offset: int, doc_ids: list[int] | None
    ) -> Iterator[pa.RecordBatch]:
        index_end = file.size() - _FOOTER.size
        n_bytes = (
            _FOOTER.unpack(file.read_at(_FOOTER.size, index_end))[0]
            * _INDEX_ENTRY.itemsize
        )
        index = np.frombuffer(file.read_at(n_bytes, index_end - n_bytes), _INDEX_ENTRY)
        frame_offsets = np.append(_HEADER.size, index["frame_end"])
        token_offsets = np.append(0, index["token_end"])
        if doc_ids is None:
            slices = tasks.iter_bounded_slices(
                token_offsets * ID_TYPE.itemsize, tasks.BLOCK_BYTES
            )
        else:
            matched_rows = np.flatnonzero(
                np.isin(index["doc_id"], doc_ids) & index["has_id"]
            )
            slices = (slice(i, i + 1) for i in matched_rows)
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(self.dictionary)
        )
        for rows in slices:
            bounds, starts = (
                x[rows.start : rows.stop + 1] for x in (frame_offsets, token_offsets)
            )
            data = file.read_at(bounds[-1] - bounds[0], bounds[0])
            frames = tasks.iter_values(tasks.binary_array(data, bounds - bounds[0]))
            serialised = b"".join(map(decompressor.decompress, frames))
            ids = np.frombuffer(serialised, f"<u{self.id_bytes}").astype(ID_TYPE)
            columns = {
                "doc_id": pa.array(
                    index["doc_id"][rows].copy(), mask=~index["has_id"][rows]
                ),
                "start": base_token_offset + starts[:-1],
                "ids": tasks.binary_array(ids, (starts - starts[0]) * ID_TYPE.itemsize),
            }
            yield pa.record_batch(columns)


def _bytes_per_id(tokenizer: TokenizerFile) -> int:
    return 2 if tokenizer.n_ids <= 2**16 else 4


def _serialise(
    tokenizer: TokenizerFile, end_id: int, texts: pa.Array
) -> pa.BinaryArray:
    """Encode each text as little-endian token ids, 16 or 32 bits wide by vocabulary size."""
    ids, offsets = document_ids(tokenizer, texts, end_id)
    id_bytes = _bytes_per_id(tokenizer)
    return tasks.binary_array(ids.astype(f"<u{id_bytes}"), offsets * id_bytes)


def _train_dictionary(
    texts: DataFrame,
    tokenizer: TokenizerFile,
    end_id: int,
    sample_docs: int,
    n_bytes: int,
) -> bytes:
    """Train a dictionary on slices of the sampled documents' token ids, lowest offsets first."""

    def slice_token_ids(batches: tasks.Batches) -> tasks.Batches:
        for batch in tasks.split_batches_by_bytes(batches, "text"):
            id_arrays = tasks.iter_values(_serialise(tokenizer, end_id, batch["text"]))
            yield pa.RecordBatch.from_pylist(
                [
                    {"start": start, "ids": ids[start : start + _SLICE_BYTES]}
                    for ids in id_arrays
                    for start in range(0, len(ids), _SLICE_BYTES)
                ]
            )

    sampled = texts.where(
        corpus.deterministic_uniform("id_order") * texts.count() < sample_docs
    )
    rebalanced = sampled.select("text").hint("rebalance")
    slices = tasks.map_batches(rebalanced, slice_token_ids, "start long, ids binary")
    training_data = (
        slices.orderBy("start", F.xxhash64("ids")).limit(sample_docs).toArrow()
    )
    try:
        return zstandard.train_dictionary(
            n_bytes, training_data["ids"].to_pylist()
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


@dataclass(frozen=True)
class TokenStore:
    """A published version of a token store."""

    spark: SparkSession
    version: outputs.Version

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        end_id: int = END_ID,
        tokenizer_path: str | None = None,
        sample_docs: int = SAMPLE_DOCS,
        dictionary_bytes: int = DICTIONARY_BYTES,
        level: int = COMPRESSION_LEVEL,
    ) -> Self:
        """Overwrite the store in ``folder`` with all documents, each terminated by ``end_id``.

        The dictionary is trained on about ``sample_docs`` documents of any length; it affects
        file size but never content. If Zstandard has too little training data, the dictionary is
        empty and ``dictionary_trained`` is false in the store's metadata.

        A null or empty text is stored as just the end id, and long texts are not truncated. Null
        ids sort last, and duplicate rows are preserved. Other columns are ignored, and an empty
        DataFrame produces an empty store.
        """
        spark = docs.sparkSession
        tokenizer = TokenizerFile.read(spark, tokenizer_path)
        if not 0 <= end_id < tokenizer.n_ids:
            raise ValueError("end_id must be an id of the tokenizer")
        texts = corpus.select_texts(docs, *corpus.identity_columns())
        dictionary = _train_dictionary(
            texts, tokenizer, end_id, sample_docs, dictionary_bytes
        )
        # Salt the range key with the source partition id so heavily duplicated rows can span files.
        sorted_texts = (
            texts.withColumn("part", F.spark_partition_id())
            .repartitionByRange(*corpus.IDENTITY_COLUMNS, "part")
            .sortWithinPartitions(*corpus.IDENTITY_COLUMNS)
            .withColumn("part", F.spark_partition_id())
        )

        def write_files(path: str) -> None:
            filesystem.write_bytes(spark, f"{path}/dictionary.zstd", dictionary)
            files = _TokenFiles(
                filesystem.qualify_path(spark, path),
                _bytes_per_id(tokenizer),
                dictionary,
            )
            writer = partial(files.write, tokenizer, end_id, level)
            tasks.map_batches(sorted_texts, writer, _MANIFEST_SCHEMA).write.parquet(
                f"{path}/manifest"
            )

        metadata = {
            "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
            "dictionary_trained": bool(dictionary),
            "tokenizer_sha256": tokenizer.sha256,
            "id_bytes": _bytes_per_id(tokenizer),
            "end_id": end_id,
        }
        return cls(spark, outputs.publish(spark, folder, write_files, **metadata))

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        """Open the latest version of the store in ``folder``."""
        return cls(spark, outputs.get_current_version(spark, folder))

    def manifest(self) -> DataFrame:
        """Return one row per token file, with its global token offset as ``start``."""
        files = self.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{self.version.path}/manifest"
        )
        cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("part"))
        return files.withColumn("start", cumulative_tokens - F.col("n_tokens"))

    def read(self, doc_ids: Collection[int] | None = None) -> DataFrame:
        """Return ``doc_id``, ``start`` and 32-bit ``ids`` for all documents, or only ``doc_ids``.

        ``start`` is the total token count of all preceding documents. When ``doc_ids`` is given,
        files are pruned by id range, and only their indexes and the matching frames are read.
        """
        path = self.version.path
        metadata = self.version.facts
        dictionary = filesystem.read_bytes(self.spark, f"{path}/dictionary.zstd")
        if hashlib.sha256(dictionary).hexdigest() != metadata["dictionary_sha256"]:
            raise InputError(
                f"The dictionary in {path} is not the one the store was written with"
            )
        files = _TokenFiles(
            filesystem.qualify_path(self.spark, path), metadata["id_bytes"], dictionary
        )
        manifest = self.manifest()
        if doc_ids is not None:
            doc_ids = sorted(doc_ids)
            id_array = F.lit(np.array(doc_ids, np.int64))
            first_id = F.col("first_id")
            last_id = F.col("last_id")
            manifest = manifest.where(
                F.exists(id_array, lambda x: x.between(first_id, last_id))
            )
        repartitioned = manifest.repartition(get_shuffle_partitions(self.spark))
        return tasks.map_batches(
            repartitioned, partial(files.read, doc_ids), _DOCUMENT_SCHEMA
        )
