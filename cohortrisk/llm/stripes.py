"""N-gram counting with the stripes pattern: each prefix maps to counts of its next words.

Tasks emit one partial stripe per prefix and text block, and the stripes of each prefix are then
summed element-wise. Occurrences with no next word are counted under the empty string. A merged
stripe therefore gives the prefix's total count, its frequent extensions and the top extension.

Prefixes grow by one word per pass, with Apriori pruning: an n-gram can be frequent only if both of
its (n-1)-grams are. Each pass checks a Bloom filter of the previous pass's frequent phrases and
also counts pruned extensions under the empty string. The filter's size is capped. A saturated
filter increases shuffle volume, but counts remain exact.

To mitigate skew, the stripe of a hot prefix such as "the" is sharded by the next word.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cohortrisk.llm import tasks
from cohortrisk.llm.minhash import mix64
from cohortrisk.operators.keyed import union_all
from cohortrisk.operators.skew import max_hot_keys, repartition_small_scan
from cohortrisk.session import default_setting
from cohortrisk.workspace import checkpoint

MAX_FILTER_BYTES = 2**25

_FILTER_BYTES_PER_PHRASE = 2
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_LETTER, _BLANK, _STOP = range(3)
# _STOP bytes end a segment, and phrases never cross segments. _BLANK bytes separate words.
_BYTE_CLASSES = bytes(
    _STOP if byte in b".,;:!?\n\v\f\r" else _BLANK if byte in b" \t" else _LETTER
    for byte in range(256)
)
_STRIPE_KEY = ["lang", "prefix", "shard"]
# For the shuffle, a stripe is serialized as space-separated words and an array of their counts.
_PARTIAL_SCHEMA = (
    "lang string, prefix string, shard int, words string, counts array<int>"
)
_MERGED_SCHEMA = "lang string, prefix string, total long, extensions map<string, long>"


def _hash_texts(texts: pa.Array) -> np.ndarray:
    values = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, values), np.uint64, len(values))


def _numbered(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode ``values`` and return the indices and the dictionary."""
    encoded = values.dictionary_encode(null_encoding="encode")
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


@dataclass(frozen=True)
class _WordBlock:
    """A block of tokenized text, stored as parallel arrays of word, segment and language IDs.

    Word IDs index into ``vocabulary``, whose last entry is the empty string.
    """

    words: np.ndarray
    pieces: np.ndarray
    languages: np.ndarray
    vocabulary: pa.Array
    word_hashes: np.ndarray
    language_names: pa.Array

    @classmethod
    def each_of(cls, batch: pa.RecordBatch) -> Iterator[Self]:
        """Tokenize a batch into blocks split at segment boundaries, even within a long text."""
        data, text_bounds = tasks.raw_bytes(batch["text"])
        byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
        bounds = np.sort(
            np.concatenate([text_bounds, np.flatnonzero(byte_classes == _STOP)])
        )
        lang_ids, lang_names = _numbered(batch["lang"].cast(pa.string()))
        for block_slice in tasks.iter_bounded_slices(bounds, tasks.BATCH_BYTES):
            block_bounds = bounds[block_slice.start : block_slice.stop + 1]
            in_word = byte_classes[block_bounds[0] : block_bounds[-1]] == _LETTER
            is_start = np.append(True, ~in_word)
            is_start[block_bounds - block_bounds[0]] = True
            is_start = is_start[:-1] & in_word
            word_bytes = (
                data[block_bounds[0] : block_bounds[-1]][in_word].tobytes().lower()
            )
            offsets = np.append(
                np.flatnonzero(is_start[in_word]), [len(word_bytes)] * 2
            )
            word_ids, vocabulary = _numbered(
                tasks.binary_array(word_bytes, offsets).view(pa.string())
            )
            n_words = np.diff(
                np.searchsorted(
                    np.flatnonzero(is_start), block_bounds - block_bounds[0]
                )
            )
            segment_ids = np.repeat(np.arange(len(n_words), dtype=np.int32), n_words)
            row_indices = (
                np.searchsorted(text_bounds[:-1], block_bounds[:-1], "right") - 1
            )
            hashes = _hash_texts(vocabulary)
            yield cls(
                word_ids[:-1],
                segment_ids,
                lang_ids[row_indices][segment_ids],
                vocabulary,
                hashes,
                lang_names,
            )

    def phrases(self, n_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's start position and a hash of its language and words."""
        last_offset = max(0, n_words - 1)
        end_segment_ids = self.pieces[last_offset:]
        starts = np.flatnonzero(self.pieces[: len(end_segment_ids)] == end_segment_ids)
        hashes = _hash_texts(self.language_names)[self.languages[starts]]
        for offset in range(n_words):
            hashes = mix64(hashes) + self.word_hashes[self.words[starts + offset]]
        return starts, hashes


def _bloom_positions(hashes: np.ndarray, n_cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Map each hash to a 64-bit Bloom filter cell and a mask of the three bits it sets."""
    one = np.uint64(1)
    bits = one << (hashes & 63) | one << (hashes >> 6 & 63) | one << (hashes >> 12 & 63)
    return ((hashes >> 32) * n_cells >> 32).astype(np.int32), bits.view(np.int64)


def _bloom_filter_rows(
    n_words: int, n_cells: int, batches: tasks.Batches
) -> tasks.Batches:
    for batch in batches:
        for block in _WordBlock.each_of(batch):
            cells, bits = _bloom_positions(block.phrases(n_words)[1], n_cells)
            yield pa.record_batch({"cell": cells, "bits": bits})


@dataclass(frozen=True)
class _PrefixFilter:
    """A Bloom filter of the prefixes for one pass, with shard counts for the hot prefixes."""

    n_words: int
    cells: np.ndarray
    common: np.ndarray
    n_shards: np.ndarray

    @classmethod
    def empty_prefix(cls, n_shards: int) -> Self:
        return cls(
            0, np.array([-1]), np.empty(0, np.uint64), np.array([n_shards], np.uint64)
        )

    @classmethod
    def extending(
        cls, stripes_df: DataFrame, n_words: int, max_bytes: int
    ) -> Self | None:
        """Return a filter of the frequent phrases in merged stripes, or ``None`` if none exist."""
        phrases_df = frequent_phrases(stripes_df).withColumnRenamed("phrase", "text")
        n_phrases, n_occurrences = phrases_df.agg(F.count("*"), F.sum("count")).first()
        if not n_phrases:
            return None
        n_bytes = min(n_phrases * _FILTER_BYTES_PER_PHRASE, max_bytes)
        cells = np.zeros(math.ceil(n_bytes / 8), np.int64)
        map_fn = partial(_bloom_filter_rows, n_words, len(cells))
        bits_df = tasks.map_batches(phrases_df, map_fn, "cell int, bits long")
        cell_masks = (
            bits_df.groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
        )
        cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()

        # At most ``max_hot_keys`` phrases can exceed this threshold.
        count_per_shard = n_occurrences / max_hot_keys(stripes_df.sparkSession)
        hot_phrases = phrases_df.where(F.col("count") > count_per_shard).toArrow()
        blocks = (
            block
            for batch in hot_phrases.to_batches()
            for block in _WordBlock.each_of(batch)
        )
        hashes = np.concatenate(
            [np.empty(0, np.uint64), *(b.phrases(n_words)[1] for b in blocks)]
        )
        n_shards = np.append(
            np.ceil(hot_phrases["count"].to_numpy() / count_per_shard), 1
        )
        return cls(n_words, cells, hashes, n_shards.astype(np.uint64))

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        cells, bits = _bloom_positions(hashes, len(self.cells))
        return self.cells[cells] & bits == bits

    def shards_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return each prefix's shard count, defaulting to ``n_shards[-1]`` for non-hot prefixes."""
        return self.n_shards[
            pc.index_in(hashes, pa.array(self.common)).fill_null(-1).to_numpy()
        ]


def _block_stripes(block: _WordBlock, prefixes: _PrefixFilter) -> pa.RecordBatch:
    n_words = prefixes.n_words
    vocab_size = len(block.vocabulary)
    starts, hashes = block.phrases(n_words)
    is_candidate = prefixes.may_hold(hashes)
    starts = starts[is_candidate]
    hashes = hashes[is_candidate]
    next_word_ids = block.words.take(starts + n_words, mode="clip")
    if n_words:
        can_extend = (np.diff(starts, append=0) == 1) & (
            np.diff(block.pieces[starts], append=-1) == 0
        )
        next_word_ids[~can_extend] = vocab_size - 1

    stripe_ids = block.languages[starts]
    for offset in range(n_words):
        stripe_ids = _numbered(
            pa.array(stripe_ids * vocab_size + block.words[starts + offset])
        )[0]
    representatives = np.zeros(stripe_ids.max(initial=0) + 1, np.int64)
    representatives[stripe_ids] = np.arange(len(stripe_ids))
    entry_keys, counts = np.unique(
        stripe_ids * vocab_size + next_word_ids, return_counts=True
    )
    stripe_ids, next_word_ids = np.divmod(entry_keys, vocab_size)

    n_shards = prefixes.shards_of(hashes[representatives[stripe_ids]])
    shard_ids = (block.word_hashes[next_word_ids] % n_shards).astype(np.int32)
    row_keys = stripe_ids << 32 | shard_ids
    order = np.argsort(row_keys, kind="stable")
    bounds = np.flatnonzero(np.diff(row_keys[order], prepend=-1, append=-2)).astype(
        np.int32
    )
    first_indices = order[bounds[:-1]]
    prefix_starts = starts[representatives[stripe_ids[first_indices]]]

    def join_words(word_ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, block.vocabulary.take(word_ids)), " "
        )

    prefix_word_ids = block.words[(prefix_starts[:, None] + np.arange(n_words)).ravel()]
    columns = {
        "lang": block.language_names.take(block.languages[prefix_starts]),
        "prefix": join_words(
            prefix_word_ids, np.arange(len(bounds), dtype=np.int32) * n_words
        ),
        "shard": pa.array(shard_ids[first_indices], mask=n_shards[first_indices] == 1),
        "words": join_words(next_word_ids[order], bounds),
        "counts": pa.ListArray.from_arrays(bounds, counts[order].astype(np.int32)),
    }
    return pa.record_batch(columns)


def _partial_stripes(prefixes: Broadcast, batches: tasks.Batches) -> tasks.Batches:
    for batch in batches:
        for block in _WordBlock.each_of(batch):
            yield _block_stripes(block, prefixes.value)


@dataclass(frozen=True)
class _StripeCounts:
    """Stripes stored as a ``keys`` table and an ``entries`` table of ``(stripe, word, count)``."""

    keys: pa.Table
    entries: pa.Table

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> Self:
        entries = {
            "stripe": pc.list_parent_indices(batch["counts"]),
            "word": pc.split_pattern(batch["words"], " ").flatten(),
            "count": batch["counts"].flatten().cast(pa.int64()),
        }
        return cls(pa.table(batch.select(["run", *_STRIPE_KEY])), pa.table(entries))

    def merged(self, previous: Self | None) -> Self:
        """Sum stripes with equal keys element-wise, including any in ``previous``."""
        parts = [self] if previous is None else [self, previous]
        keys = pa.concat_tables(part.keys for part in parts).combine_chunks()
        group_ids = np.zeros(len(keys), np.int64)
        for name in _STRIPE_KEY:
            group_ids = _numbered(
                pa.array(group_ids * len(keys) + _numbered(keys[name].chunk(0))[0])
            )[0]
        reindexed = (
            part.entries.set_column(
                0, "stripe", [stripe_ids[part.entries["stripe"].to_numpy()]]
            )
            for part, stripe_ids in zip(parts, np.split(group_ids, [len(self.keys)]))
        )
        groups = pa.concat_tables(reindexed).group_by(
            ["stripe", "word"], use_threads=False
        )
        sums = groups.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )
        return type(self)(keys.take(np.unique(group_ids, return_index=True)[1]), sums)

    def only(self, mask: np.ndarray) -> Self:
        entries = self.entries.filter(mask[self.entries["stripe"].to_numpy()])
        stripe_ids = (np.cumsum(mask) - 1)[entries["stripe"].to_numpy()]
        return type(self)(
            self.keys.filter(mask), entries.set_column(0, "stripe", [stripe_ids])
        )

    def summaries(self, min_count: int) -> tasks.Batches:
        """Yield each stripe's total and frequent extensions, skipping prefixes known to be rare."""
        totals = np.zeros(len(self.keys), np.int64)
        np.add.at(
            totals, self.entries["stripe"].to_numpy(), self.entries["count"].to_numpy()
        )
        frequent = self.entries.filter(self.entries["count"].to_numpy() >= min_count)
        frequent = frequent.filter(pc.not_equal(frequent["word"], ""))
        stripe_ids, words, counts = (
            c.combine_chunks() for c in frequent.sort_by("stripe").columns
        )
        offsets = np.searchsorted(stripe_ids, np.arange(len(totals) + 1)).astype(
            np.int32
        )
        extensions = pa.MapArray.from_arrays(offsets, words, counts)
        columns = {name: self.keys[name] for name in ("lang", "prefix")}
        summary = pa.table(columns | {"total": totals, "extensions": extensions})
        is_sharded = self.keys["shard"].is_valid().to_numpy()
        yield from summary.filter(is_sharded | (totals >= min_count)).to_batches()


def _merge_stripes(min_count: int, batches: tasks.Batches) -> tasks.Batches:
    """Merge stripes sorted by ``run``, buffering only the last run between batches."""
    pending = None
    for batch in tasks.split_batches_by_bytes(batches, "words"):
        stripe_counts = _StripeCounts.of(batch).merged(pending)
        in_last_run = stripe_counts.keys["run"].to_numpy() == batch["run"][-1].as_py()
        yield from stripe_counts.only(~in_last_run).summaries(min_count)
        pending = stripe_counts.only(in_last_run)
    if pending is not None:
        yield from pending.summaries(min_count)


def _count_pass(
    texts_df: DataFrame, prefixes: _PrefixFilter, min_count: int
) -> DataFrame:
    prefixes_bc = texts_df.sparkSession.sparkContext.broadcast(prefixes)
    sorted_df = (
        tasks.map_batches(
            texts_df, partial(_partial_stripes, prefixes_bc), _PARTIAL_SCHEMA
        )
        .repartition(*_STRIPE_KEY)
        .withColumn("run", F.xxhash64(*_STRIPE_KEY))
        .sortWithinPartitions("run")
    )
    # Clean up shuffle files eagerly, or they accumulate across passes until garbage collection.
    with default_setting(texts_df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        merge_fn = partial(_merge_stripes, min_count)
        stripes_df = checkpoint(tasks.map_batches(sorted_df, merge_fn, _MERGED_SCHEMA))
    prefixes_bc.unpersist()
    return stripes_df


def frequent_phrases(stripes_df: DataFrame) -> DataFrame:
    """Explode merged stripes into one row per extension: ``lang``, full ``phrase``, ``count``."""
    exploded_df = stripes_df.select(
        "lang", "prefix", F.explode("extensions").alias("word", "count")
    )
    return exploded_df.selectExpr(
        "lang", "concat_ws(' ', nullif(prefix, ''), word) AS phrase", "count"
    )


def count_stripes(
    texts_df: DataFrame,
    max_words: int,
    min_count: int,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Count the n-grams in ``text`` per ``lang`` and return them as merged stripes.

    The output columns are ``lang``, ``prefix``, ``total`` and ``extensions``. Every phrase shorter
    than ``max_words`` with at least ``min_count`` occurrences is a prefix, as is the empty string,
    whose total is the language's word count. ``extensions`` maps each word that follows the prefix
    at least ``min_count`` times to its count. A sharded stripe has one row per shard.
    """
    texts_df = repartition_small_scan(texts_df.select("lang", "text"))
    pass_dfs = []
    prefixes = _PrefixFilter.empty_prefix(max_hot_keys(texts_df.sparkSession))
    while prefixes:
        pass_dfs.append(_count_pass(texts_df, prefixes, min_count))
        if len(pass_dfs) == max_words:
            break
        prefixes = _PrefixFilter.extending(
            pass_dfs[-1], len(pass_dfs), max_filter_bytes
        )
    return union_all(pass_dfs)
