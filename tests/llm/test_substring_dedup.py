"""Substring deduplication tests against worked examples and a brute-force reference."""

import random
import re
from itertools import pairwise

import pytest

from cohortrisk.llm import queries
from cohortrisk.llm.substring_dedup import (
    WEB_TEXT,
    SpanRule,
    find_repeated_passages,
    remove_repeated_passages,
    repeated_spans,
    sentence_bounds,
)
from tests.llm.builders import (
    CLASHING_NAMES,
    make_documents_df,
    generate_text,
    with_clashing_columns,
    words,
)
from tests.support import assert_same_rows, physical_plan


def split_sentences(text: str) -> list[str]:
    bounds = sentence_bounds(text, WEB_TEXT.max_sentence_words)
    return [text[start:end] for start, end in zip(bounds, bounds[1:])]


def brute_force(texts: dict[int, str], rule: SpanRule) -> list[tuple]:
    """Deduplicate by checking every sufficiently long sentence span, not just the shortest ones."""
    seen, rows = set(), []
    for doc_id, text in sorted(texts.items()):
        sentences, removed = re.findall(r"[^.]+\. ", text), set()
        for start in range(len(sentences)):
            for end in range(start + 1, len(sentences) + 1):
                span = tuple(sentence.strip() for sentence in sentences[start:end])
                n_bytes = sum(map(len, span))
                meets_minimums = (
                    len(span) >= rule.n_sentences and n_bytes >= rule.min_bytes
                )
                if (
                    meets_minimums or n_bytes >= (rule.enough_bytes or len(text) + 1)
                ) and span in seen:
                    removed.update(range(start, end))
                seen.add(span)
        rows.append(
            (
                doc_id,
                "".join(s for i, s in enumerate(sentences) if i not in removed),
                len(removed),
            )
        )
    return rows


def test_sentences_split_on_terminal_punctuation_and_line_breaks():
    parts = [
        "Pi is 3.14, or so.  ",
        '"Really?!" ',
        "A title\n\n",
        "好。",
        "はい！",
        "no stop",
    ]
    assert split_sentences(" " + "".join(parts)) == parts
    assert split_sentences("") == split_sentences(" \n") == []


def test_only_sentences_over_word_limit_are_split():
    long_sentence = words(random.Random(20), WEB_TEXT.max_sentence_words + 1)
    assert len(split_sentences(" ".join(long_sentence[1:]))) == 1
    phrases = [phrase.split() for phrase in split_sentences(" ".join(long_sentence))]
    assert sum(phrases, []) == long_sentence and max(map(len, phrases)) <= 8
    assert [
        phrase.split() for phrase in split_sentences(" \t\xa0".join(long_sentence))
    ] == phrases


def test_unpunctuated_passage_is_detected_at_any_offset(spark):
    rng = random.Random(21)
    passages = [" ".join(words(rng, 51)) for _ in range(50)]
    parts = [
        (" ".join(words(rng, rng.randrange(70))), passage, " ".join(words(rng, i % 30)))
        for i, passage in enumerate(passages * 3)
    ]
    actual = find_repeated_passages(
        make_documents_df(spark, enumerate(map(" ".join, parts))), WEB_TEXT
    )
    for doc_id, text, _, removed_spans in actual.collect():
        before, passage, after = parts[doc_id]
        assert text.startswith(before) and text.endswith(after)
        n_removed = sum(end - start for start, end in removed_spans)
        assert (
            n_removed == 0 if doc_id < len(passages) else n_removed > len(passage) / 2
        )


def test_long_repetition_is_removed_as_single_span(spark):
    docs = make_documents_df(spark, [(1, "la " * 50_000)])
    assert repeated_spans(docs, WEB_TEXT).count() == 1
    # The first word is kept, as is the last phrase, which is the only one with eight words.
    assert find_repeated_passages(docs, WEB_TEXT).first().text == "la " * 9


@pytest.mark.parametrize("rule", [SpanRule(), SpanRule(3, 30, 60), WEB_TEXT])
def test_matches_brute_force_when_most_documents_share_passages(
    spark, as_if_large, rule
):
    rng = random.Random(10)
    sentence_pool = [
        " ".join(words(rng, rng.choice([1, 1, 2, 4, 12, 30]))) + ". "
        for _ in range(400)
    ]

    def sample_passage() -> str:
        start = rng.choice([0, rng.randrange(400)])
        return "".join(sentence_pool[start : start + rng.randrange(1, 7)])

    texts = {
        doc_id: "".join(sample_passage() for _ in range(4))
        for doc_id in rng.sample(range(999), 90)
    }
    actual = find_repeated_passages(make_documents_df(spark, texts.items()), rule)
    assert_same_rows(actual.drop("removed_spans"), brute_force(texts, rule))


def test_default_rule_ignores_sentence_length(spark):
    long_sentences = [" ".join(words(random.Random(n), n)) + "." for n in (48, 49, 300)]
    texts = [
        "A. B. C.",
        "Z. A. B. C.",
        " ".join(long_sentences),
        " ".join(long_sentences[1:]),
        " ".join(["Y.", *long_sentences]),
    ]
    actual = find_repeated_passages(make_documents_df(spark, enumerate(texts))).select(
        "doc_id", "text"
    )
    assert_same_rows(actual, enumerate([texts[0], "Z. ", *texts[2:4], "Y. "]))


def test_spans_are_independent_of_row_order_within_partitions(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    n_partitions = spark.sparkContext.defaultParallelism
    docs = spark.range(0, 5 * n_partitions, 1, n_partitions).selectExpr(
        "id doc_id", "'A. B. C. D. E.' text"
    )
    reversed_docs = docs.sortWithinPartitions(docs.doc_id.desc()).checkpoint()
    assert_same_rows(repeated_spans(reversed_docs), repeated_spans(docs))


def test_edge_cases_match_expected_output(spark):
    rng = random.Random(11)
    passage, repeated_text, duplicate_text, long_text = (
        generate_text(rng, n) for n in (7, 4, 5, 20_000)
    )
    long_sentence = " ".join(words(rng, 55)) + "."
    # Pairs of (input row, expected text after deduplication).
    cases = [
        ((1, f"Opening. {passage}"), f"Opening. {passage}"),
        ((2, f"Before é. {passage} After."), "Before é. After."),
        (
            (3, f"Line one. {passage.replace(' ', '  ')}\nLine two."),
            "Line one.\nLine two.",
        ),
        ((4, passage), ""),
        ((None, f"{passage} No id."), "No id."),
        (
            (5, f"{repeated_text} Between. {repeated_text}"),
            f"{repeated_text} Between. ",
        ),
        ((6, f"Yes. No. Maybe. {long_sentence}"), f"Yes. No. Maybe. {long_sentence}"),
        ((7, f"{long_sentence} Yes. No. Maybe."), "Yes. No. Maybe."),
        *[((8, duplicate_text), duplicate_text)] * 2,
        ((9, None), None),
        ((10, ""), ""),
        ((2, "Shares its id."), "Shares its id."),
        ((11, f"{long_text} {passage} End."), f"{long_text} End."),
    ]
    docs = with_clashing_columns(make_documents_df(spark, [row for row, _ in cases]))
    actual = find_repeated_passages(docs, WEB_TEXT).collect()
    assert_same_rows(
        [row[:2] for row in actual], [(row[0], text) for row, text in cases]
    )
    [edited_row] = (row for row in actual if row.text == "Before é. After.")
    assert (edited_row.n_removed_sentences, edited_row.removed_spans) == (
        7,
        [(10, 11 + len(passage))],
    )
    expected = [(row[0], text, *CLASHING_NAMES) for row, text in cases if row[0] != 4]
    assert_same_rows(remove_repeated_passages(docs, WEB_TEXT), expected)


def test_remove_repeated_passages_evaluates_udf_once(odd_docs):
    assert (
        physical_plan(remove_repeated_passages(odd_docs)).count("ArrowEvalPython") == 1
    )


def test_empty_input_yields_no_passages(no_docs):
    assert find_repeated_passages(no_docs).count() == 0


def test_query_empties_later_duplicates_and_removes_only_repeated_text(
    spark, small_data, small_texts
):
    corpus_text = " ".join(" ".join(small_texts.values()).split())
    actual = queries.repeated_passages(spark, small_data).orderBy("doc_id").collect()
    seen = set()
    assert [row.doc_id for row in actual] == sorted(small_texts)
    preceding_text = ""
    for row in actual:
        original = small_texts[row.doc_id]
        assert (row.text == original) == (not row.removed_spans)
        assert not (original in seen and len(original) > 300 and row.text)
        seen.add(original)
        for start, end in row.removed_spans:
            bounds = sentence_bounds(original, WEB_TEXT.max_sentence_words)
            for a, b in pairwise(bound for bound in bounds if start <= bound <= end):
                assert corpus_text.count(" ".join(original[a:b].split())) > 1
            span_offset = len(
                " ".join(f"{preceding_text} {original[:start]}".split()).encode()
            )
            span_prefix = " ".join(original[start:end].split()).encode()[
                : WEB_TEXT.min_bytes
            ]
            assert 0 <= corpus_text.encode().find(span_prefix) < span_offset
        preceding_text += f" {original}"
