"""Language identification using unigram models marginalized over all segmentations.

Each language has its own probability distribution over the subword pieces of one fixed, public
vocabulary. A text's likelihood is the sum over all its segmentations, computed with the forward
algorithm (see ``lattice``). Pieces never cross word boundaries, so the sum factorizes over words
and each distinct word is scored once. Digits, punctuation and whitespace carry no signal and are
skipped. An additional uniform model represents unseen languages.

The probabilities are fitted by expectation maximization (EM) on a table of word counts. The E-step
runs on the executors, and only one value per language and piece is collected to the driver.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrisk.errors import InputError
from cohortrisk.llm import corpus, tasks, words
from cohortrisk.llm.lattice import (
    PieceTrie,
    expected_piece_counts,
    word_log_likelihoods,
)
from cohortrisk.llm.vocabulary import read_pieces
from cohortrisk.operators.skew import repartition_small_scan
from cohortrisk.session import create_small_table
from cohortrisk.sources.tables import require_columns
from cohortrisk.workspace import checkpoint

DOCS_PER_LANGUAGE = 10_000
N_ITERATIONS = 3
MIN_SCORE = 0.5
MAX_LANGUAGES = 256

# Fraction of each language's probability mass that is spread uniformly over the vocabulary.
_SMOOTHING = 0.01
_UNSEEN_LANGUAGE_PRIOR = 0.001


def _iter_alphabetic_words(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, pa.BinaryArray]]:
    """Yield ``(row_indices, words)`` for the alphabetic words in each block of ``texts``."""
    splitter = words.StreamingWordSplitter()
    row_offset = 0
    for block in words.blocks(texts):
        block_words, n_words = splitter.feed(*block)
        data, offsets = tasks.raw_bytes(block_words)
        is_alphabetic = (
            words.classify_bytes(data.tobytes())[offsets[1:] - 1] == words.LETTER
        )
        words_per_row = np.diff(n_words, prepend=0, append=len(block_words))
        row_indices = np.repeat(
            row_offset + np.arange(len(words_per_row)), words_per_row
        )
        yield row_indices[is_alphabetic], block_words.filter(is_alphabetic)
        row_offset += len(n_words)


def _count_words(batches: tasks.Batches) -> tasks.Batches:
    for batch in batches:
        for row_indices, block_words in _iter_alphabetic_words(batch["text"]):
            occurrences = pa.table(
                {"language": batch["language"].take(row_indices), "word": block_words}
            )
            grouped = occurrences.group_by(["language", "word"], use_threads=False)
            yield from grouped.aggregate([([], "count_all")]).to_batches()


def _expected_counts(shared: Broadcast, batches: tasks.Batches) -> tasks.Batches:
    model = shared.value
    expected = np.zeros(model.log_probs.shape[::-1])
    for batch in batches:
        languages = batch["language"].to_numpy()
        for language in np.unique(languages):
            language_rows = batch.filter(languages == language)
            log_probs = model.log_probs[:, language]
            counts = language_rows["n_uses"].to_numpy()
            expected[language] += expected_piece_counts(
                model.trie, language_rows["word"], counts, log_probs
            )
    language, piece = np.nonzero(expected)
    yield pa.record_batch(
        {"language": language, "piece": piece, "uses": expected[language, piece]}
    )


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Language log-priors and a log-probability matrix of pieces (rows) by languages (columns)."""

    trie: PieceTrie
    languages: list[str]
    log_priors: np.ndarray
    log_probs: np.ndarray

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        docs_per_language: int | None = DOCS_PER_LANGUAGE,
        n_iterations: int = N_ITERATIONS,
        vocabulary_path: str | None = None,
    ) -> Self:
        """Train on the full text of the documents with a non-null ``lang``.

        Languages with more than ``docs_per_language`` documents are downsampled to about that
        many; ``None`` disables sampling. With no labelled rows, the model has no languages.
        """
        spark = docs.sparkSession
        require_columns(docs, "documents", ["lang"])
        labelled = corpus.select_texts(docs, F.col("lang").cast("string")).where(
            "lang IS NOT NULL"
        )
        doc_counts = dict(
            labelled.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
        )
        if len(doc_counts) > MAX_LANGUAGES:
            raise InputError(f"lang has more than {MAX_LANGUAGES} values")
        trie = PieceTrie(read_pieces(vocabulary_path))
        log_priors = np.log(
            [n_docs / sum(doc_counts.values()) for n_docs in doc_counts.values()]
        )
        uniform = np.full(
            (trie.n_pieces, len(doc_counts)), -np.log(trie.n_pieces), np.float32
        )
        model = cls(trie, list(doc_counts), log_priors, uniform)

        sample_rates = (
            (lang, index, (docs_per_language or n_docs) / n_docs)
            for index, (lang, n_docs) in enumerate(doc_counts.items())
        )
        sample = labelled.join(
            F.broadcast(
                create_small_table(
                    spark, sample_rates, "lang string, language int, rate double"
                )
            ),
            "lang",
        ).where(corpus.deterministic_uniform("doc_id", "text") < F.col("rate"))
        partial_counts = tasks.map_batches(
            sample.select("language", "text"),
            _count_words,
            "language int, word binary, count_all long",
        )
        word_counts = checkpoint(
            partial_counts.groupBy("language", "word").agg(
                F.expr("sum(count_all) n_uses")
            )
        )
        for _ in range(n_iterations):
            model = model._improved(word_counts)
        return model

    def _improved(self, word_counts: DataFrame) -> Self:
        broadcast_model = word_counts.sparkSession.sparkContext.broadcast(self)
        partial_counts = tasks.map_batches(
            word_counts,
            partial(_expected_counts, broadcast_model),
            "language long, piece long, uses double",
        )
        language, piece, counts = (
            partial_counts.groupBy("language", "piece").sum("uses").toArrow().columns
        )
        broadcast_model.unpersist()
        expected = np.zeros(self.log_probs.shape)
        expected[piece.to_numpy(), language.to_numpy()] = counts.to_numpy()
        probs = expected / np.maximum(expected.sum(axis=0), 1)
        log_probs = np.log((1 - _SMOOTHING) * probs + _SMOOTHING / self.trie.n_pieces)
        return type(self)(
            self.trie, self.languages, self.log_priors, log_probs.astype(np.float32)
        )

    def word_likelihoods(self, word_array: pa.Array) -> np.ndarray:
        """Return the log-likelihood of each word (row) in each language (column).

        An extra final column holds the log-likelihood under the unseen-language model.
        """
        uniform = -np.log(self.trie.n_pieces)
        log_probs = np.pad(self.log_probs, [(0, 0), (0, 1)], constant_values=uniform)
        return word_log_likelihoods(self.trie, word_array, log_probs)


@dataclass(frozen=True)
class _Predictor:
    """A broadcast model with a cache key that lets workers reuse word scores across tasks."""

    shared: Broadcast = field(compare=False)
    key: uuid.UUID = field(default_factory=uuid.uuid4)

    def predict(self, texts: pa.Array) -> pa.Array:
        model = self.shared.value
        n_languages = len(model.languages)
        log_priors = np.append(model.log_priors, np.log(_UNSEEN_LANGUAGE_PRIOR))
        log_joint = np.tile(log_priors, (len(texts), 1))
        has_letter = np.zeros(len(texts), bool)
        for row_indices, block_words in _iter_alphabetic_words(texts):
            values, indices = _build_word_score_cache(self).look_up(block_words)
            scores = (
                tasks.raw_bytes(values)[0].view(np.float32).reshape(-1, len(log_priors))
            )
            has_letter[row_indices] = True
            for language, language_scores in enumerate(scores.T):
                log_joint[:, language] += np.bincount(
                    row_indices, language_scores[indices], len(texts)
                )

        best_language = np.full(len(texts), n_languages)
        score = np.zeros(len(texts))
        if n_languages:
            known_log_joint = log_joint[has_letter, :-1]
            log_marginal = np.logaddexp.reduce(log_joint[has_letter], 1)
            best_language[has_letter] = known_log_joint.argmax(axis=1)
            score[has_letter] = np.exp(known_log_joint.max(axis=1) - log_marginal)
        labels = pa.array([*model.languages, corpus.UNDETERMINED]).take(best_language)
        fields = ["lang_pred", "score", "has_letter"]
        return pa.StructArray.from_arrays([labels, score, has_letter], fields)


@tasks.per_worker
def _build_word_score_cache(predictor: _Predictor) -> words.WordCache:
    def compute_packed_scores(word_array: pa.Array) -> pa.BinaryArray:
        scores = predictor.shared.value.word_likelihoods(word_array).astype(np.float32)
        row_bytes = scores.shape[1] * scores.itemsize
        return tasks.binary_array(
            scores.tobytes(), np.arange(len(word_array) + 1) * row_bytes
        )

    return words.WordCache(compute_packed_scores)


def _prediction_column(spark: SparkSession, model: LanguageModel) -> Column:
    tasks.prepare_workers(spark)
    predictor = _Predictor(spark.sparkContext.broadcast(model))

    @F.arrow_udf("lang_pred string, score double, has_letter boolean")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return tasks.with_memory_cleanup(map(predictor.predict, batches))

    # Mark the UDF nondeterministic so that Spark does not evaluate it again for a filter.
    return predict.asNondeterministic()(corpus.text_or_empty()).alias("prediction")


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, the most likely language ``lang_pred`` and its ``score`` for each row.

    The score is the posterior probability given only the full text, and is near 0 for a text that
    resembles no known language. Ties go to the language that sorts first. Texts that are null,
    empty or have no letters get ``und`` with score 0, as do all texts if the model has no
    languages. Rows are scored independently, so null ids and duplicate rows pass through. Other
    columns are ignored, and empty input gives an empty result.
    """
    predictions = repartition_small_scan(corpus.select_texts(docs)).select(
        "doc_id", _prediction_column(docs.sparkSession, model)
    )
    return predictions.select("doc_id", "prediction.lang_pred", "prediction.score")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows whose language score is at least ``min_score``, with all their columns.

    If the model has no languages, the threshold is ignored and only texts with no letters are
    dropped.
    """
    predictions = docs.select(
        F.struct("*").alias("row"), _prediction_column(docs.sparkSession, model)
    )
    is_confident = F.col("prediction.score") >= (min_score if model.languages else 0)
    return predictions.where(F.col("prediction.has_letter") & is_confident).select(
        "row.*"
    )
