"""Byte-pair encoding and decoding as streaming transducers.

For a given merge list, a token depends on a bounded number of later bytes. ``MergeList`` computes
this lookahead, and ``StreamEncoder`` emits a token as soon as its word ends or that many bytes
follow it. Memory usage is therefore constant, even for arbitrarily long words.
``StreamDecoder`` buffers only the bytes of one incomplete character.
(Berglund and van der Merwe, "Formalizing BPE Tokenization".)

In tables, token ids are stored as a binary column of little-endian unsigned 32-bit integers.
"""

import codecs
import heapq
import json
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortrisk.errors import InputError
from cohortrisk.llm import corpus, tasks
from cohortrisk.llm.tokenizing import ID_TYPE, encode_texts, encode_words, pack_ids
from cohortrisk.llm.vocabulary import TokenizerFile, token_bytes
from cohortrisk.llm.words import WordCache, StreamingWordSplitter
from cohortrisk.operators.skew import repartition_small_scan

_MIN_LOOKAHEAD = 16
_IDS_PER_STEP = 2**16


class MergeList:
    """The vocabulary and ranked merges of a byte-level tokenizer."""

    def __init__(self, definition: dict):
        vocab = definition["model"]["vocab"]
        self.specials = {
            t["content"].encode(): t["id"] for t in definition["added_tokens"]
        }
        id_to_token = {token_id: content for content, token_id in self.specials.items()}
        id_to_token |= {
            i: token_bytes(token) for token, i in vocab.items() if i not in id_to_token
        }
        self.tokens = [
            id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 1)
        ]
        self.token_table = pa.array([*self.tokens, b""], pa.binary())
        self._byte_ids = {
            token[0]: i for i, token in enumerate(self.tokens) if len(token) == 1
        }

        pairs = (
            m.split(" ") if isinstance(m, str) else m
            for m in definition["model"]["merges"]
        )
        self._merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._ranks = {merge[:2]: rank for rank, merge in enumerate(self._merges)}
        self.lookahead = max(_MIN_LOOKAHEAD, self._sufficient_lookahead())
        self.window = 4 * self.lookahead + max(map(len, self.tokens))
        self.memo = WordCache(
            lambda words: pack_ids(map(self.encode, tasks.iter_values(words)))
        )

    def _sufficient_lookahead(self) -> int:
        """Return an upper bound on how many trailing bytes later input can cause to be retokenized.

        Merges apply in rank order. If a merge's right token is unstable, so is its left token.
        ``lookaheads`` tracks the longest unstable suffix each token can start at the current rank.
        """
        lookaheads = dict.fromkeys(self._byte_ids.values(), 0)
        for left, right, merged in self._merges:
            if (
                left not in lookaheads
                or right not in lookaheads
                or merged in lookaheads
            ):
                raise InputError(
                    "Every merge must make a new token out of two earlier ones"
                )
            lookaheads[left] = lookaheads[merged] = max(
                lookaheads[left], len(self.tokens[left]) + lookaheads[right]
            )
        return max(lookaheads.values())

    def merge(self, data: bytes) -> list[int]:
        """Apply the merges to ``data`` in ascending rank order, breaking ties left to right."""
        get_rank, merges = self._ranks.get, self._merges
        ids = [*map(self._byte_ids.__getitem__, data), None]
        next_links = list(range(1, len(ids) + 1))
        prev_links = list(range(-1, len(ids)))
        ranks = map(get_rank, zip(ids, ids[1:]))
        heap = [(rank, pos) for pos, rank in enumerate(ranks) if rank is not None]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            left, right, merged = merges[rank]
            right_pos = next_links[pos]
            if ids[pos] != left or ids[right_pos] != right:
                continue
            prev_pos = prev_links[pos]
            next_pos = next_links[right_pos]
            ids[pos], ids[right_pos], next_links[pos], prev_links[next_pos] = (
                merged,
                None,
                next_pos,
                pos,
            )
            if (rank := get_rank((ids[prev_pos], merged))) is not None:
                heapq.heappush(heap, (rank, prev_pos))
            if (rank := get_rank((merged, ids[next_pos]))) is not None:
                heapq.heappush(heap, (rank, pos))
        return [token_id for token_id in ids if token_id is not None]

    def stable_start(self, word: bytes) -> tuple[list[int], int]:
        """Encode a word's stable prefix with a sliding window; return its ids and byte length."""
        ids, position = [], 0
        while len(word) - position >= self.window:
            stable_end = position + self.window - self.lookahead
            for token_id in self.merge(word[position : position + self.window]):
                if position + len(self.tokens[token_id]) > stable_end:
                    break
                ids.append(token_id)
                position += len(self.tokens[token_id])
        return ids, position

    def encode(self, word: bytes) -> list[int]:
        """Encode a complete word as token ids."""
        if word in self.specials:
            return [self.specials[word]]
        ids, position = self.stable_start(word)
        return ids + self.merge(word[position:])


class StreamEncoder:
    """Incrementally encodes bytes as token ids, buffering about one window between blocks."""

    def __init__(self, merges: MergeList):
        self._merges = merges
        self.words = StreamingWordSplitter(list(merges.specials))

    def feed(
        self, block: bytes, doc_ends: Sequence[int] = ()
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode a block; return the newly stable ids and how many precede each of ``doc_ends``.

        ``doc_ends`` holds the document end offsets within the block.
        """
        ids, n_ids = encode_words(self._merges.memo, *self.words.feed(block, doc_ends))
        prefix_ids, n_bytes = self._merges.stable_start(self.words.open_word())
        if prefix_ids:
            self.words.take(n_bytes)
            ids = np.concatenate([ids, np.array(prefix_ids, ID_TYPE)])
        return ids, n_ids


class StreamDecoder:
    """Incrementally decodes token ids. Invalid UTF-8 becomes U+FFFD; unknown ids are skipped."""

    def __init__(self, merges: MergeList):
        self._tokens = merges.token_table
        self._unfinished = b""

    def feed(self, ids: np.ndarray) -> str:
        """Decode ``ids`` to text, buffering any incomplete trailing character."""
        tokens = self._tokens.take(np.minimum(ids, len(self._tokens) - 1))
        data = self._unfinished + tasks.raw_bytes(tokens)[0].tobytes()
        text, n_consumed = codecs.utf_8_decode(data, "replace", False)
        self._unfinished = data[n_consumed:]
        return text

    def finish(self) -> str:
        """Flush the buffered bytes and reset the decoder for the next document."""
        remaining, self._unfinished = self._unfinished, b""
        return remaining.decode(errors="replace")


@tasks.per_worker
def _load_merge_list(tokenizer: TokenizerFile) -> MergeList:
    return MergeList(json.loads(tokenizer.content.value))


def _encode(tokenizer: TokenizerFile, batches: tasks.Batches) -> tasks.Batches:
    encoder = StreamEncoder(_load_merge_list(tokenizer))
    for batch in tasks.split_batches_by_bytes(batches, "text"):
        ids, offsets = encode_texts(encoder.feed, batch["text"])
        packed_ids = tasks.binary_array(ids, offsets * ID_TYPE.itemsize)
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": packed_ids})


def _decode(tokenizer: TokenizerFile, batches: tasks.Batches) -> tasks.Batches:
    decoder = StreamDecoder(_load_merge_list(tokenizer))

    def decode_document(packed_ids: bytes) -> str:
        ids = np.frombuffer(packed_ids, ID_TYPE)
        chunks = (
            ids[start : start + _IDS_PER_STEP]
            for start in range(0, len(ids), _IDS_PER_STEP)
        )
        return "".join(map(decoder.feed, chunks)) + decoder.finish()

    for batch in tasks.split_batches_by_bytes(batches, "ids"):
        decoded = pa.array(
            map(decode_document, tasks.iter_values(batch["ids"])), pa.string()
        )
        yield batch.append_column("decoded", decoded)


def encode(docs_df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenize each row's full text, returning ``doc_id`` and ``ids`` with no tokens added.

    Special tokens that appear in the text map to their ids. Null and empty texts produce no ids.
    Rows are processed independently, so null document ids and duplicate rows pass through. Other
    columns are ignored, and empty input returns an empty result.
    """
    encode_batches = partial(
        _encode, TokenizerFile.read(docs_df.sparkSession, tokenizer_path)
    )
    return tasks.map_batches(
        repartition_small_scan(corpus.select_texts(docs_df)),
        encode_batches,
        "doc_id long, ids binary",
    )


def decode(encoded_df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return each row's ``doc_id``, ``ids`` and ``decoded`` text. Null ids are treated as empty."""
    decode_batches = partial(
        _decode, TokenizerFile.read(encoded_df.sparkSession, tokenizer_path)
    )
    ids_df = encoded_df.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(ids, X'') AS ids"
    )
    return tasks.map_batches(
        ids_df, decode_batches, "doc_id long, ids binary, decoded string"
    )


def round_trip(docs_df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Apply ``encode`` then ``decode``, using one Python worker per task instead of two."""
    tokenizer = TokenizerFile.read(docs_df.sparkSession, tokenizer_path)
    return tasks.map_batches(
        repartition_small_scan(corpus.select_texts(docs_df)),
        lambda batches: _decode(tokenizer, _encode(tokenizer, batches)),
        "doc_id long, ids binary, decoded string",
    )
