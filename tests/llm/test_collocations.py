"""Test stripe counts and collocations against worked examples and a brute-force reference."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortrisk.errors import InputError
from cohortrisk.llm import queries, stripes, tasks
from cohortrisk.llm.collocations import (
    PhraseRule,
    dice_score,
    find_collocations,
    rank_collocations,
)
from tests.llm.builders import (
    make_documents_df,
    edge_case_documents,
    with_clashing_columns,
    words,
)
from tests.support import assert_same_rows, simulate_executor_loss


def phrase_counts(rows: list[tuple], max_words: int) -> Counter:
    """Count each (language, phrase) pair. The empty phrase is counted once per word."""
    counts = Counter()
    for _, text, lang in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            tokens = tuple(re.findall(r"[^\x20\x09]+", segment))
            for start in range(len(tokens)):
                for end in range(start, min(start + max_words, len(tokens)) + 1):
                    counts["und" if lang is None else lang, tokens[start:end]] += 1
    return counts


def brute_force(rows: list[tuple], rule: PhraseRule) -> list[tuple]:
    counts = phrase_counts(rows, rule.max_words)
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= rule.min_count
    }
    subsumed = {
        (lang, subphrase)
        for (lang, phrase), count in candidates.items()
        for subphrase in (phrase[i:j] for j in range(len(phrase) + 1) for i in range(j))
        if subphrase != phrase
        and 100 * count >= rule.subsuming_percent * counts[lang, subphrase]
    }
    results = []
    for lang, phrase in candidates.keys() - subsumed:
        count = counts[lang, phrase]
        split_counts = [
            (counts[lang, phrase[:k]], counts[lang, phrase[k:]])
            for k in range(1, len(phrase))
        ]
        weakest_split = min(
            split_counts, key=lambda pair: 2_000_000 * count // sum(pair)
        )
        results.append(
            (
                lang,
                " ".join(phrase),
                count,
                *weakest_split,
                counts[lang, ()],
                2_000_000 * count // sum(weakest_split),
            )
        )
    return results


def make_skewed_corpus() -> list[tuple]:
    """Generate texts from a small vocabulary and fixed phrases, with a third being one word."""
    rng = random.Random(24)
    vocabulary = [
        *words(rng, 40),
        *(" ".join(words(rng, n)) for n in (2, 3, 4, 6)),
        *"ÉéAa",
    ]
    vocabulary += ["the"] * 25 + [",", "\n", "\t", "\xa0", "?!"]
    texts = (
        " ".join(rng.choices(vocabulary, k=rng.randrange(200))) for _ in range(300)
    )
    return [
        (doc_id, text, rng.choice(["en", "en", "und", None, ""]))
        for doc_id, text in enumerate(texts)
    ]


def make_labelled_df(spark, rows: list[tuple]):
    return make_documents_df(spark, rows, ", lang string")


def test_collocations_match_worked_example(spark):
    texts = ["New York City. " * 4, "new york; new", "york la la\tla la", "new"]
    result_df = find_collocations(
        make_labelled_df(spark, [(1, t, "en") for t in texts]), PhraseRule(3, 3)
    )
    # "new york" occurs five times, four of them within the longer phrase. "la la" overlaps itself.
    expected = [
        ("en", 1, "la la", 3, 4, 4, 21, 750_000),
        ("en", 2, "new york city", 4, 7, 4, 21, 727_272),
    ]
    assert_same_rows(rank_collocations(result_df, 5), expected)


@pytest.mark.parametrize(
    ("rule", "max_filter_bytes"), [(PhraseRule(4, 5), 2**20), (PhraseRule(5, 3, 60), 8)]
)
def test_collocations_match_brute_force_for_any_filter_size(
    spark, as_if_large, rule, max_filter_bytes
):
    result_df = find_collocations(
        make_labelled_df(spark, make_skewed_corpus()), rule, max_filter_bytes
    )
    simulate_executor_loss(spark)
    assert_same_rows(result_df, brute_force(make_skewed_corpus(), rule))


def test_stripes_aggregate_across_batches_and_shard_hot_prefixes(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rows = [(doc_id, text, "en") for doc_id, text, _ in make_skewed_corpus()[:60]]
    counts = phrase_counts(rows, 2)
    totals = Counter()
    n_shards = Counter()
    extensions = {}
    for row in stripes.count_stripes(make_labelled_df(spark, rows), 2, 4).collect():
        prefix = tuple(filter(None, row.prefix.split(" ")))
        totals[prefix] += row.total
        n_shards[prefix] += 1
        extensions |= {(*prefix, word): count for word, count in row.extensions.items()}
    frequent = {phrase: count for (_, phrase), count in counts.items() if count >= 4}
    assert totals == {
        phrase: count for phrase, count in frequent.items() if len(phrase) < 2
    }
    assert extensions == {phrase: count for phrase, count in frequent.items() if phrase}
    assert n_shards["the",] > 10 and min(n_shards.values()) == 1


def test_long_text_is_split_into_blocks_at_segment_boundaries(monkeypatch):
    monkeypatch.setattr(tasks, "BATCH_BYTES", 12)
    batch = pa.record_batch(
        {"lang": ["a", "b", "a"], "text": ["x y. x y z y x y z, y", "", "Z x"]}
    )
    segments = [
        [
            block.vocabulary[word_id].as_py()
            for word_id in block.words[block.pieces == segment_id]
        ]
        for block in stripes._WordBlock.each_of(batch)
        for segment_id in sorted(set(block.pieces))
    ]
    assert segments == [[*"xy"], [*"xyzyxyz"], ["y"], [*"zx"]]


def test_ranking_breaks_ties_by_count_then_byte_order(spark, configure):
    configure("spark.sql.shuffle.partitions", "40")
    rule = PhraseRule(2, 2)
    rows = [
        (0, f"{letter}1 {letter}2," * 2, "x") for letter in "z😀Ａé"
    ] + make_skewed_corpus()
    expected, n_ranked = [], Counter()
    for lang, *rest in sorted(
        brute_force(rows, rule), key=lambda r: (-r[6], -r[2], r[1].encode())
    ):
        n_ranked[lang] += 1
        expected += [(lang, n_ranked[lang], *rest)] * (n_ranked[lang] <= 50)
    assert_same_rows(
        rank_collocations(find_collocations(make_labelled_df(spark, rows), rule), 50),
        expected,
    )


def test_dice_score_avoids_int64_overflow(spark):
    phrase_count = 2**62 - 1
    prefix_count = 2**62
    suffix_count = 2**62
    score = (
        spark.range(1)
        .select(dice_score(*map(F.lit, (phrase_count, prefix_count, suffix_count))))
        .first()[0]
    )
    assert score == 2_000_000 * phrase_count // (prefix_count + suffix_count) == 999_999


def test_edge_case_rows_match_brute_force(spark):
    rows = [(*row, ["en", None][i % 2]) for i, row in enumerate(edge_case_documents())]
    rows.append((99, "la " * 100_000, "en"))
    result_df = find_collocations(
        with_clashing_columns(make_labelled_df(spark, rows)), PhraseRule(min_count=2)
    )
    assert_same_rows(result_df, brute_force(rows, PhraseRule(min_count=2)))


def test_empty_and_invalid_inputs(spark, no_docs):
    rows_without_words = [(1, None, None), (2, " .", "en")]
    for docs_df in (
        no_docs,
        make_labelled_df(spark, rows_without_words),
        make_labelled_df(spark, [(3, "a." * 40, "en")]),
    ):
        assert rank_collocations(find_collocations(docs_df), 5).count() == 0
    with pytest.raises(InputError, match="lang"):
        find_collocations(no_docs.drop("lang"))


def test_query_matches_reference_sql(spark, medium_data, on_documents):
    expected = on_documents(queries.TOP_COLLOCATIONS_SQL)
    assert len(expected) > 100
    assert_same_rows(queries.top_collocations(spark, medium_data), expected)
