"""Passage-level deduplication using spans of consecutive sentences.

Each span of a few sentences is hashed, and hashes are compared across the corpus in one shuffle.
The first occurrence of a span is kept, and sentences covered by later ones are removed. That
shuffle carries no text; only documents that may need edits are shuffled, once, to join their spans.

A span may occur in most documents. To avoid skew, each batch is deduplicated locally and only its
first occurrence of a hash is ranked globally. Local duplicates are merged into ranges and salted.

Optionally, unpunctuated text such as a transcript is split using content-defined chunking.
(Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting".)
"""

import re
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from cohortrisk.llm import corpus, tasks
from cohortrisk.operators.skew import hint_shuffle_join, repartition_small_scan
from cohortrisk.workspace import checkpoint_with_total

# A sentence ends at terminal punctuation plus whitespace, a full-width terminator or a newline.
_SENTENCE_END = re.compile(
    r"""[.!?…\n。！？](?:(?<=[.!?…])["'”’»)\]]*\s+|(?<![.!?…])\s*)"""
)
_WORD = re.compile(r"\S+\s*")
_MAX_PHRASE_WORDS = 8
_DIGEST_BYTES = 16
_SPAN_SCHEMA = "high long, low long, id_order long, text_hash long, first int, size int, later boolean"
_REMOVED_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_EDIT_TYPE = pa.struct(
    [
        ("text", pa.string()),
        ("n_removed_sentences", pa.int64()),
        ("removed_spans", _REMOVED_SPANS_TYPE),
    ]
)
_EDIT_SCHEMA = "text string, n_removed_sentences long, removed_spans array<struct<start: int, end: int>>"


def _phrase_bounds(text: str, start: int, end: int, max_words: int) -> list[int]:
    """Return split offsets for a long sentence: the minimum-hash word boundary in each window."""
    words = text[start:end].split()
    if len(words) <= max(max_words, _MAX_PHRASE_WORDS):
        return []
    bigrams = (" ".join(pair).encode() for pair in pairwise(words))
    hashes = np.fromiter(map(xxh3_64_intdigest, bigrams), np.uint64)
    min_indices = sliding_window_view(hashes, _MAX_PHRASE_WORDS).argmin(axis=1)
    word_ends = np.fromiter(
        (word.end() for word in _WORD.finditer(text, start, end)), np.int64
    )
    return word_ends[np.unique(np.arange(len(min_indices)) + min_indices)].tolist()


def sentence_bounds(text: str, max_words: int | None = None) -> list[int]:
    """Return sentence boundary offsets. Whitespace belongs to the preceding sentence.

    Sentences longer than ``max_words`` are split into short phrases, each treated as a sentence.
    Except near its ends, a passage is split the same way regardless of the surrounding text.
    """
    text_start = len(text) - len(text.lstrip())
    bounds = [
        text_start,
        *(match.end() for match in _SENTENCE_END.finditer(text, text_start)),
    ]
    if bounds[-1] < len(text):
        bounds.append(len(text))
    if max_words is None:
        return bounds
    long_sentences = (
        (start, end) for start, end in pairwise(bounds) if end - start > 2 * max_words
    )
    return sorted(
        chain(
            bounds,
            *(_phrase_bounds(text, *offsets, max_words) for offsets in long_sentences)
        )
    )


@dataclass(frozen=True)
class SpanRule:
    """Rule for forming spans: by default, any ``n_sentences`` consecutive sentences of any length.

    Three options are disabled by default. ``min_bytes`` extends a span until it reaches that size,
    which preserves stock phrases such as "Yes. No. Maybe." ``enough_bytes`` ends a span early once
    it reaches that size, which catches passages of one or two long sentences. Both count UTF-8
    bytes after whitespace normalization. For ``max_sentence_words``, see ``sentence_bounds``.
    """

    n_sentences: int = 3
    min_bytes: int = 0
    enough_bytes: int | None = None
    max_sentence_words: int | None = None

    def __post_init__(self) -> None:
        if self.n_sentences < 1 or (
            self.enough_bytes is not None and self.enough_bytes < 1
        ):
            raise ValueError("The sizes of a span must be positive")

    def _shortest_ends(self, lengths: np.ndarray) -> np.ndarray:
        """Return the end index of the shortest span from each sentence (out of range if none)."""
        offsets = np.append(0, np.cumsum(lengths))
        ends_by_count = np.arange(len(lengths)) + self.n_sentences
        default_ends = np.maximum(
            ends_by_count, np.searchsorted(offsets, offsets[:-1] + self.min_bytes)
        )
        if self.enough_bytes is None:
            return default_ends
        return np.minimum(
            default_ends, np.searchsorted(offsets, offsets[:-1] + self.enough_bytes)
        )

    def spans(self, lengths: np.ndarray) -> list[tuple[int, int]]:
        """Return the shortest spans starting and ending at each sentence, as index ranges.

        The spans are sorted, and together cover any passage long enough to contain a span.
        """
        n = len(lengths)
        forward_spans = enumerate(self._shortest_ends(lengths).tolist())
        backward_spans = enumerate(self._shortest_ends(lengths[::-1]).tolist())
        spans = {(start, end) for start, end in forward_spans if end <= n}
        return sorted(
            spans.union(
                (n - end, n - start) for start, end in backward_spans if end <= n
            )
        )


# Tuned for web text, where the default rule misses about 10% of duplicate passages over 50 words
# and wrongly removes runs of short stock sentences from about 10% of clean documents.
WEB_TEXT = SpanRule(
    n_sentences=3, min_bytes=120, enough_bytes=180, max_sentence_words=48
)


def _hash_spans(rule: SpanRule, text: str) -> tuple[np.ndarray, bytes]:
    bounds = sentence_bounds(text, rule.max_sentence_words)
    sentences = [
        " ".join(text[a:b].split()).encode() for a, b in zip(bounds, bounds[1:])
    ]
    spans = rule.spans(np.fromiter(map(len, sentences), np.int64, len(sentences)))
    hashes = b"".join(map(xxh3_128_digest, sentences))
    digests = [
        xxh3_128_digest(hashes[a * _DIGEST_BYTES : b * _DIGEST_BYTES]) for a, b in spans
    ]
    return np.array(spans, np.int32).reshape(-1, 2), b"".join(digests)


def _merged_span_sizes(
    doc_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Merge sorted, overlapping spans: each group's first gets the merged size, the rest zero."""
    running_max_end = np.maximum.accumulate(doc_indices << 32 | ends)
    first_indices = np.flatnonzero(
        (doc_indices << 32 | starts) > np.append(-1, running_max_end)[:-1]
    )
    sizes = np.zeros_like(starts)
    sizes[first_indices] = (
        np.maximum.reduceat(ends, first_indices) - starts[first_indices]
    )
    return sizes


def _span_rows(rule: SpanRule, batches: tasks.Batches) -> tasks.Batches:
    """Yield each span's first occurrence per batch, plus merged duplicates flagged ``later``."""
    for batch in tasks.split_batches_by_bytes(batches, "text", 2 * tasks.BATCH_BYTES):
        doc_keys = np.column_stack([batch[name] for name in corpus.IDENTITY_COLUMNS])
        doc_keys, unique_indices = np.unique(doc_keys, axis=0, return_index=True)
        texts = tasks.iter_values(batch["text"].take(unique_indices))
        spans, digests = zip(
            *(_hash_spans(rule, text.decode(errors="replace")) for text in texts)
        )
        doc_indices = np.repeat(np.arange(len(spans)), list(map(len, spans)))
        starts, ends = np.concatenate(spans).T
        high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
        order = np.lexsort((starts, doc_indices, low, high))
        is_duplicate = np.zeros(len(order), bool)
        is_duplicate[order[1:]] = (np.diff(high[order]) == 0) & (
            np.diff(low[order]) == 0
        )
        sizes = ends - starts
        sizes[is_duplicate] = _merged_span_sizes(
            doc_indices[is_duplicate], starts[is_duplicate], ends[is_duplicate]
        )
        columns = {
            "high": high,
            "low": low,
            **dict(zip(corpus.IDENTITY_COLUMNS, doc_keys[doc_indices].T)),
        }
        span_batch = pa.record_batch(
            columns | {"first": starts, "size": sizes, "later": is_duplicate}
        )
        yield span_batch.filter(sizes > 0)


def repeated_spans(docs_df: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Return each document's duplicate ranges as a ``first`` sentence index and a ``size``."""
    # Local deduplication depends on batch contents, so task retries must see the same row order.
    texts_df = repartition_small_scan(
        corpus.select_texts(docs_df, *corpus.identity_columns())
    ).sortWithinPartitions(corpus.IDENTITY_COLUMNS)
    spans_df = tasks.map_batches(texts_df, partial(_span_rows, rule), _SPAN_SCHEMA)
    position_cols = [*corpus.IDENTITY_COLUMNS, "first"]
    hash_window = Window.partitionBy(
        "high", "low", F.when(F.col("later"), F.hash(*position_cols))
    )
    ranked_df = spans_df.withColumn(
        "rank", F.rank().over(hash_window.orderBy(*position_cols))
    )
    return ranked_df.where("later OR rank > 1").select(*position_cols, "size")


def _remove_spans(
    rule: SpanRule, text: str, starts: np.ndarray, sizes: np.ndarray
) -> tuple:
    bounds = np.array(sentence_bounds(text, rule.max_sentence_words))
    deltas = np.bincount(starts, None, len(bounds)) - np.bincount(
        starts + sizes, None, len(bounds)
    )
    is_removed = np.cumsum(deltas) > 0
    edges = bounds[np.diff(is_removed, prepend=False)].tolist()
    removed_spans = list(zip(edges[::2], edges[1::2]))
    parts = [text[a:b] for a, b in zip([0, *edges[1::2]], [*edges[::2], len(text)])]
    for i, (start, end) in enumerate(removed_spans):
        # Preserve the line break so that removing a span does not merge two lines.
        if "\n" in text[start:end] and parts[i].endswith(" ") and parts[i + 1]:
            parts[i] = parts[i][:-1] + "\n"
    return "".join(parts), int(is_removed.sum()), removed_spans


def _with_edits(docs_df: DataFrame, rule: SpanRule) -> DataFrame:
    """Return each ``row`` with an ``edit`` struct, which is null if the text is unchanged."""

    @F.arrow_udf(_EDIT_SCHEMA)
    def compute_edits(
        texts: pa.Array, span_starts: pa.Array, span_sizes: pa.Array
    ) -> pa.Array:
        decoded = (text.decode(errors="replace") for text in tasks.iter_values(texts))
        edits = (
            (
                _remove_spans(
                    rule, text, starts.values.to_numpy(), sizes.values.to_numpy()
                )
                if text
                else None
            )
            for text, starts, sizes in zip(decoded, span_starts, span_sizes)
        )
        return pa.array(edits, _EDIT_TYPE)

    spans_by_doc = repeated_spans(docs_df, rule).groupBy(*corpus.IDENTITY_COLUMNS)
    removals_df, n_affected = checkpoint_with_total(
        spans_by_doc.agg(F.expr("collect_set(struct(first, size)) AS cuts"))
    )
    candidates_df, unaffected_df = corpus.split_by_bloom_filter(
        corpus.nest_with_identity(docs_df), removals_df, n_affected
    )
    text_col = F.when(F.isnotnull("cuts"), F.col("row.text"))
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a downstream filter.
    edit_col = compute_edits.asNondeterministic()(
        text_col, "cuts.first", "cuts.size"
    ).alias("edit")
    edited_df = candidates_df.join(
        hint_shuffle_join(removals_df), corpus.IDENTITY_COLUMNS, "left"
    ).select("row", edit_col)
    return edited_df.unionByName(unaffected_df.select("row"), allowMissingColumns=True)


def find_repeated_passages(
    docs_df: DataFrame, rule: SpanRule = SpanRule()
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``n_removed_sentences`` and ``removed_spans``.

    There is one output row per input row. Spans are code point ranges in the original text.
    Sentences (see ``sentence_bounds``) are matched exactly after whitespace normalization. The
    occurrence with the smallest ID (nulls last), then the earliest position, is kept; duplicates
    within a text are also removed. Texts with nothing to remove, including null and empty ones,
    are returned unchanged, and long texts are searched in full. Duplicate rows count as one
    document and get the same result. Other columns are ignored. Empty input gives empty output.
    """
    return _with_edits(docs_df.select("doc_id", "text"), rule).selectExpr(
        "row.doc_id",
        "coalesce(edit.text, row.text) AS text",
        "coalesce(edit.n_removed_sentences, 0) AS n_removed_sentences",
        "coalesce(edit.removed_spans, array()) AS removed_spans",
    )


def remove_repeated_passages(
    docs_df: DataFrame, rule: SpanRule = SpanRule()
) -> DataFrame:
    """Remove duplicate passages, keeping all columns. Drop rows whose text is entirely removed."""
    remaining_df = _with_edits(docs_df, rule).where(
        r"edit IS NULL OR edit.text RLIKE '(?U)\\S'"
    )
    edited_row = F.col("row").withField("text", F.coalesce("edit.text", "row.text"))
    return remaining_df.select(edited_row.alias("row")).select("row.*")
