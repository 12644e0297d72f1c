"""Cached tokenization that calls the tokenizers library once per distinct word.

BPE merges never cross word boundaries, and most words in a corpus repeat. Caching their token ids
gives the same result as encoding whole texts, many times faster.
"""

from array import array
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from cohortrisk.llm import tasks
from cohortrisk.llm.vocabulary import BYTE_TO_UNICODE, TokenizerFile
from cohortrisk.llm.words import WordCache, StreamingWordSplitter, blocks

END_ID = 2
ID_TYPE = np.dtype("<u4")

Encoded = tuple[np.ndarray, np.ndarray]


def pack_ids(id_lists: Iterable[list[int]]) -> pa.BinaryArray:
    """Pack each list of token ids into a binary value."""
    ids, offsets = array("I"), array("q", [0])
    for id_list in id_lists:
        ids.fromlist(id_list)
        offsets.append(len(ids))
    return tasks.binary_array(
        np.array(ids, ID_TYPE), np.array(offsets) * ID_TYPE.itemsize
    )


def encode_words(
    cache: WordCache, words: pa.BinaryArray, word_offsets: np.ndarray
) -> Encoded:
    """Return the words' concatenated token ids, and ``word_offsets`` converted to token offsets."""
    values, indices = cache.look_up(words)
    data, byte_offsets = tasks.raw_bytes(values.take(indices))
    return data.view(ID_TYPE), byte_offsets[word_offsets] // ID_TYPE.itemsize


def encode_texts(
    encode_block: Callable[[bytes, np.ndarray], Encoded], texts: pa.Array
) -> Encoded:
    """Encode texts block by block, returning the concatenated token ids and per-text offsets."""
    chunks, offsets, n_tokens = [], [[0]], 0
    for block, ends in blocks(texts):
        ids, token_ends = encode_block(block, ends)
        chunks.append(ids)
        offsets.append(n_tokens + token_ends)
        n_tokens += len(ids)
    return np.concatenate(chunks), np.concatenate(offsets)


@tasks.per_worker
def _build_word_encoder(tokenizer: TokenizerFile) -> tuple[WordCache, list[bytes]]:
    backend = Tokenizer.from_str(tokenizer.content.value)
    tokenize = backend.model.tokenize
    specials = {
        t.content.encode(): i for i, t in backend.get_added_tokens_decoder().items()
    }
    byte_encoder = [BYTE_TO_UNICODE.get(byte, byte) for byte in range(256)]

    def encode(word: bytes) -> list[int]:
        if word in specials:
            return [specials[word]]
        return [
            token.id
            for token in tokenize(word.decode("latin-1").translate(byte_encoder))
        ]

    return WordCache(
        lambda words: pack_ids(map(encode, tasks.iter_values(words)))
    ), list(specials)


def document_ids(tokenizer: TokenizerFile, texts: pa.Array, end_id: int) -> Encoded:
    """Tokenize texts, appending ``end_id`` to each, and return the ids and per-text offsets."""
    cache, specials = _build_word_encoder(tokenizer)
    splitter = StreamingWordSplitter(specials)
    ids, offsets = encode_texts(
        lambda *block: encode_words(cache, *splitter.feed(*block)), texts
    )
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
