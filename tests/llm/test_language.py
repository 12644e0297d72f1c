"""Test language identification: lattice scores against enumeration, and held-out accuracy."""

import math
import random
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortrisk.errors import InputError
from cohortrisk.llm import queries
from cohortrisk.llm.language import (
    LanguageModel,
    identify_languages,
    filter_by_language_score,
)
from cohortrisk.llm.lattice import (
    LATTICE_BYTES,
    PieceTrie,
    expected_piece_counts,
    word_log_likelihoods,
)
from cohortrisk.llm.vocabulary import read_pieces
from tests.llm.builders import (
    CLASHING_NAMES,
    SYLLABLES,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows

PIECES = [*(bytes([byte]) for byte in range(256)), b"ab", b"ba", b"abab", b"bbb", b" a"]


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rng = random.Random(16)
    rows = [
        (doc_id, generate_text(rng, 5, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 40)
    ]
    rows += [(None, None, "en"), (1, "", "de"), (2, generate_text(rng, 5), None)]
    docs_df = with_clashing_columns(make_documents_df(spark, rows, ", lang string"))
    return LanguageModel.train(docs_df, docs_per_language=30)


def segmentations(word: bytes) -> Iterator[list[int]]:
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from ([piece_id, *rest] for rest in segmentations(word[len(piece) :]))


def reference_forward(
    word: bytes, piece_to_id: dict[bytes, int], log_probs: np.ndarray
) -> np.ndarray:
    log_alphas = [np.zeros(log_probs.shape[1])]
    for end in range(1, len(word) + 1):
        starts = (
            start
            for start in range(max(0, end - 200), end)
            if word[start:end] in piece_to_id
        )
        path_scores = [
            log_alphas[start] + log_probs[piece_to_id[word[start:end]]]
            for start in starts
        ]
        log_alphas.append(np.logaddexp.reduce(path_scores))
    return log_alphas[-1]


@pytest.mark.parametrize("lattice_bytes", [1, 5, LATTICE_BYTES])
def test_lattice_sums_all_segmentations_for_any_window_size(lattice_bytes):
    probs = np.random.default_rng(17).dirichlet(np.ones(len(PIECES)), 2).T
    words = [b"a", b" ababab", b"bbbbab", "é".encode(), b"abababbbbbabababa"]
    likelihoods = []
    piece_counts = np.zeros(probs.shape)
    word_counts = np.arange(1, 6)
    for word, count in zip(words, word_counts):
        paths = [
            (piece_ids, probs[piece_ids].prod(axis=0))
            for piece_ids in segmentations(word)
        ]
        likelihoods.append(sum(path_prob for _, path_prob in paths))
        for piece_ids, path_prob in paths:
            np.add.at(piece_counts, piece_ids, count * path_prob / likelihoods[-1])
    trie = PieceTrie(PIECES)
    words = pa.array(words)
    log_probs = np.log(probs)
    assert word_log_likelihoods(trie, words, log_probs, lattice_bytes) == pytest.approx(
        np.log(likelihoods)
    )
    for lang_log_probs, expected in zip(log_probs.T, piece_counts.T):
        assert expected_piece_counts(
            trie, words, word_counts, lang_log_probs, lattice_bytes
        ) == pytest.approx(expected)


def test_long_word_likelihood_includes_all_segmentations():
    log_probs = np.log(np.random.default_rng(25).dirichlet(np.ones(len(PIECES)), 2).T)
    word = b"ab" * 2500
    piece_to_id = {piece: piece_id for piece_id, piece in enumerate(PIECES)}
    for lattice_bytes in (999, LATTICE_BYTES):
        [actual] = word_log_likelihoods(
            PieceTrie(PIECES), pa.array([word]), log_probs, lattice_bytes
        )
        assert actual == pytest.approx(
            reference_forward(word, piece_to_id, log_probs), rel=1e-12
        )


def test_predictions_match_reference_forward_algorithm(spark, model):
    texts = ["en", "x", "er en", "Enin, q!", "zu 12 ο", "heung", "λο an ü"]
    piece_to_id = {piece: piece_id for piece_id, piece in enumerate(read_pieces(None))}
    log_probs = np.column_stack(
        [model.log_probs, np.full(len(piece_to_id), -np.log(len(piece_to_id)))]
    )
    for doc_id, lang, score in identify_languages(
        make_documents_df(spark, enumerate(texts)), model
    ).collect():
        words = (word.encode() for word in re.findall(r" ?[^\W\d]+", texts[doc_id]))
        log_likelihoods = sum(
            reference_forward(word, piece_to_id, log_probs) for word in words
        )
        joint_probs = np.exp(log_likelihoods) * [*np.exp(model.log_priors), 0.001]
        assert lang == model.languages[joint_probs[:-1].argmax()]
        assert score == pytest.approx(
            joint_probs[:-1].max() / joint_probs.sum(), rel=1e-3
        )


def test_piece_probabilities_sum_to_one_per_language(model):
    assert model.languages == sorted(SYLLABLES)
    assert np.exp(model.log_probs.astype(float)).sum(axis=0) == pytest.approx(
        1, abs=1e-4
    )


def test_classifies_and_filters_edge_case_rows(spark, model):
    rng = random.Random(18)
    cases = [
        *(
            ((doc_id, generate_text(rng, 1, lang)), lang)
            for doc_id, lang in enumerate([*SYLLABLES] * 5)
        ),
        *(((20, text), "und") for text in (None, "", " \n", "12 + ½ = ²?", "😀")),
        *[((None, "Schlichkeit!"), "de")] * 2,
        ((21, generate_text(rng, 1000) + generate_text(rng, 1000, "de") * 70), "de"),
        ((22, "καλομε" * 20_000), "el"),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, [row for row, _ in cases]))
    predictions = identify_languages(docs_df, model).collect()
    assert_same_rows(
        [row[:2] for row in predictions], [(row[0], lang) for row, lang in cases]
    )
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.9 < row.score <= 1
        for row in predictions
    )
    expected_kept = [(*row, *CLASHING_NAMES) for row, lang in cases if lang != "und"]
    assert_same_rows(filter_by_language_score(docs_df, model), expected_kept)


def test_unknown_languages_score_low_and_are_filtered_out(spark, model):
    docs_df = make_documents_df(
        spark, [(1, "这句话是为了测试而编的。"), (2, "Это предложение придумано.")]
    )
    assert all(row.score < 0.01 for row in identify_languages(docs_df, model).collect())
    assert filter_by_language_score(docs_df, model).count() == 0


def test_ties_resolve_to_first_language_and_fall_below_threshold(spark):
    uniform_model = LanguageModel(
        PieceTrie(PIECES), ["a", "b", "c"], np.zeros(3), -np.ones((261, 3))
    )
    docs_df = make_documents_df(spark, [(1, "abab")])
    assert collect_rows(identify_languages(docs_df, uniform_model)) == [
        (1, "a", pytest.approx(1 / 3, abs=1e-4))
    ]
    assert filter_by_language_score(docs_df, uniform_model).count() == 0


def test_empty_model_predicts_und_and_drops_only_texts_without_letters(spark, no_docs):
    empty_model = LanguageModel.train(no_docs)
    docs_df = make_documents_df(spark, [(1, "Words."), (2, "123")])
    assert_same_rows(
        identify_languages(docs_df, empty_model), [(1, "und", 0.0), (2, "und", 0.0)]
    )
    assert_same_rows(filter_by_language_score(docs_df, empty_model), [(1, "Words.")])
    assert identify_languages(no_docs, empty_model).count() == 0
    with pytest.raises(InputError, match="lang"):
        LanguageModel.train(docs_df)


def test_query_is_accurate_on_held_out_documents(spark, medium_data):
    labels_table = pq.read_table(
        f"{medium_data}/documents.parquet", columns=["doc_id", "lang"]
    )
    true_labels = dict(collect_rows(labels_table))
    predictions = queries.document_languages(spark, medium_data).collect()
    assert {row[:2] for row in predictions} == {
        (doc_id, zlib.crc32(b"%d" % doc_id) % 4 == 2) for doc_id in true_labels
    }
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) >= math.ceil(0.99 * len(is_correct))
