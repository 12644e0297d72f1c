"""Tests that compare the streaming BPE encoder and decoder with the tokenizers library."""

import hashlib
import itertools
import json
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortrisk.errors import InputError
from cohortrisk.llm import bpe, queries
from cohortrisk.llm.vocabulary import TokenizerFile
from cohortrisk.llm.words import WordCache, blocks
from cohortrisk.session import create_small_table
from tests.llm.builders import TRICKY_PIECES, edge_case_documents, pack_ids
from tests.support import assert_same_rows

tricky_texts = st.lists(st.sampled_from(TRICKY_PIECES) | st.text(max_size=2)).map(
    "".join
)


@pytest.fixture(scope="module")
def merges(library) -> bpe.MergeList:
    return bpe.MergeList(json.loads(library.to_str()))


def toy_merges(pairs: list[tuple[str, str]]) -> bpe.MergeList:
    tokens = dict.fromkeys([*"abcdefghijklmnopqrstuvwxyz", *map("".join, pairs)])
    model = {"vocab": {token: i for i, token in enumerate(tokens)}, "merges": pairs}
    return bpe.MergeList({"model": model, "added_tokens": []})


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(texts=st.lists(tricky_texts, max_size=4), block_bytes=st.integers(1, 40))
def test_token_ids_are_independent_of_block_size(merges, ids_of, texts, block_bytes):
    encoder, ids, ends = bpe.StreamEncoder(merges), [], []
    for block in blocks(pa.array(texts, pa.string()), block_bytes):
        emitted_ids, end_offsets = encoder.feed(*block)
        ends += (len(ids) + end_offsets).tolist()
        ids += emitted_ids.tolist()
    assert [ids[start:end] for start, end in zip([0, *ends], ends)] == list(
        map(ids_of, texts)
    )


@pytest.mark.parametrize("alphabet", ["a", "thé漢", " ", " \n　", "=-'", "0123"])
def test_encodes_very_long_word_in_constant_memory(merges, ids_of, alphabet):
    text = "".join(random.Random(2).choices(alphabet, k=20_000)) + "s end"
    encoder, ids = bpe.StreamEncoder(merges), []
    for block in blocks(pa.array([text]), 257):
        ids += encoder.feed(*block)[0].tolist()
        assert encoder.words.n_held < merges.window + 32
    assert ids == ids_of(text)


def test_lookahead_covers_longest_merge_chain():
    letters = "abcdefghijklmnopqrstuvwxyz"
    chain = toy_merges(list(itertools.pairwise(letters))[::-1])
    assert chain.lookahead == 25
    assert chain.merge(letters[:25].encode())[0] != chain.merge(letters.encode())[0]


def test_tokens_before_lookahead_are_unaffected_by_later_input():
    rng = random.Random(3)
    for _ in range(40):
        tokens, pairs = ["a", "b"], []
        while len(pairs) < 25:
            pair = tuple(rng.choices(tokens, k=2))
            if "".join(pair) not in tokens and len("".join(pair)) < 8:
                tokens.append("".join(pair))
                pairs.append(pair)
        merge_list = toy_merges(pairs)
        word = "".join(rng.choices("ab", k=3000)).encode()
        assert merge_list.encode(word) == merge_list.merge(word)


def test_rejects_out_of_order_merges_and_unsupported_tokenizers(spark):
    with pytest.raises(InputError, match="two earlier ones"):
        toy_merges([("ab", "c"), ("a", "b")])
    with pytest.raises(InputError, match="byte-level"):
        TokenizerFile.read(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


@settings(deadline=None, derandomize=True, database=None)
@given(ids=st.lists(st.integers(90, 255) | st.integers(0, 50_300) | st.just(50_256)))
def test_incremental_decoding_matches_reference_tokenizer(merges, library, ids):
    decoder = bpe.StreamDecoder(merges)
    text = (
        "".join(decoder.feed(np.array([token_id])) for token_id in ids)
        + decoder.finish()
    )
    assert text == library.decode(ids, skip_special_tokens=False)


def test_word_cache_evicts_old_entries_and_keeps_recently_used():
    cache_misses = []

    def compute(words: pa.Array) -> pa.Array:
        cache_misses.extend(words.to_pylist())
        return words

    cache = WordCache(compute, max_bytes=500)
    for i in [*range(100), 0]:
        words = pa.array([b"common", b"%d" % i, b"common"])
        values, indices = cache.look_up(words)
        assert values.take(indices) == words
    assert (cache_misses.count(b"common"), cache_misses.count(b"0")) == (1, 2)


def test_edge_case_documents_round_trip(odd_docs, no_docs, ids_of):
    expected = [
        (doc_id, pack_ids(ids_of(text)), text or "")
        for doc_id, text in edge_case_documents()
    ]
    assert_same_rows(bpe.round_trip(odd_docs), expected)
    assert_same_rows(bpe.decode(bpe.encode(odd_docs)), expected)
    assert bpe.round_trip(no_docs).count() == 0


def test_null_ids_decode_to_empty_string(spark):
    encoded_df = create_small_table(spark, [(1, None)], "doc_id long, ids binary")
    assert_same_rows(bpe.decode(encoded_df), [(1, b"", "")])


def test_query_digests_match_reference_tokenizer(
    spark, small_data, small_texts, ids_of
):
    def sha256_hex(content: bytes) -> str:
        return hashlib.sha256(content).hexdigest()

    expected = [
        (
            doc_id,
            len(ids := ids_of(text)),
            sha256_hex(pack_ids(ids)),
            sha256_hex(text.encode()),
        )
        for doc_id, text in small_texts.items()
    ]
    assert_same_rows(queries.bpe_round_trip(spark, small_data), expected)
