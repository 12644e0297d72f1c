"""Detect licence and rights notices with prioritised signature rules.

Text is normalised to words joined by single spaces, so matching ignores case, punctuation, comment
markers, line breaks, and typographic quotes, dashes and spaces. A single Aho-Corasick pass finds
the rules' keywords, and only rules with a keyword hit are evaluated. Overlapping detections are
ranked by priority, then by length, and a detection nested in a higher-ranked one is suppressed.
For example, "GNU Lesser General Public License, version 2.1" is not also reported as the GPL or
an unversioned LGPL. A detection that directly follows a negation, such as "not licensed under
the", has its label prefixed with ``no-``.

The rules are defined in ``license_rules.txt``. The three ``BASE_PHRASES`` provide a fixed baseline:
every occurrence is reported, and they neither suppress nor are suppressed. Base phrases, word
counts and positions all use *plain* words, which are split on ASCII separators only.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from importlib.resources import files
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortrisk.llm import corpus, tasks
from cohortrisk.operators.skew import repartition_small_scan

BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Lower-cases A to Z and replaces non-alphanumeric ASCII characters with spaces.
_WORD_TRANSLATION_TABLE = bytes(
    b if b > 0x7F or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()
# Rule matching also splits on non-ASCII characters that are neither alphanumeric nor invisible.
_OTHER_SEPARATOR = re.compile(r"[^\w ]")
_INVISIBLE = re.compile("[\xad\u200c\u200d\u2060\ufeff]")
_RULE_WORD = re.compile(r"\w+|©")
_NEGATION = re.compile(
    " (?:not|never|no longer|(?:is|are|was|were)n t)(?: be| been| being| yet)?"
    " (?:(?:licen[cs]ed|released|distributed|available|offered|published) under"
    "|(?:covered|governed) by|included in|subject to)"
    "(?: (?:the )?terms of)?(?: the| an?| any| this| our)?(?: article s)?(?= )"
)
_DETECTION_TYPE = pa.struct(
    {
        "label": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "priority": pa.int32(),
        "base": pa.bool_(),
    }
)
_SCAN_SCHEMA = (
    "doc_id long, n_words long, detections"
    " array<struct<label: string, start: long, end: long, priority: int, base: boolean>>"
)
_BASE_PRIORITY = 30


class Rule(NamedTuple):
    """A whole-word matching rule. Every match of ``pattern`` must contain one of ``keywords``."""

    priority: int
    label: str
    keywords: tuple[str, ...]
    pattern: str


class Detection(NamedTuple):
    """A match over the zero-based word range from ``start`` to ``end`` (exclusive)."""

    label: str
    start: int
    end: int
    priority: int
    base: bool


def parse_rules(source: str) -> tuple[Rule, ...]:
    """Parse rules in the format documented in ``license_rules.txt``."""
    rules, macros, priority = [], {}, 0
    for line in map(str.strip, source.splitlines()):
        if heading := re.fullmatch(r"\[(\d+)\].*", line):
            priority = int(heading[1])
        elif macro := re.fullmatch(r"(<\w+>) = (.+)", line):
            macros[macro[1]] = macro[2]
        elif line and not line.startswith("#"):
            label, keywords, pattern = re.split(r" {2,}", line)
            pattern = re.sub(r"<\w+>", lambda match: macros[match[0]], pattern)
            rules.append(Rule(priority, label, tuple(keywords.split(",")), pattern))
    return tuple(rules)


def default_rules() -> tuple[Rule, ...]:
    return parse_rules(
        (files(__package__) / "license_rules.txt").read_text(encoding="utf-8")
    )


def drop_nested_detections(detections: list[Detection]) -> list[Detection]:
    """Drop detections nested in another of equal or higher priority. Ties keep the first."""
    retained, end_by_priority = [], {}
    for detection in sorted(detections, key=lambda d: (d.start, -d.end, -d.priority)):
        competing_ends = (
            end
            for priority, end in end_by_priority.items()
            if priority >= detection.priority
        )
        if detection.end > max(competing_ends, default=0):
            retained.append(detection)
            end_by_priority[detection.priority] = detection.end
    return retained


def _compile_whole_word_pattern(pattern: str) -> re.Pattern:
    return re.compile(f" (?:{pattern})(?= )")


def _find_word_spans(pattern: re.Pattern, text: str) -> Iterator[tuple[int, int]]:
    """Yield the word span of each match. Every word in ``text`` must be preceded by a space."""
    position = start = 0
    for match in pattern.finditer(text):
        start += text.count(" ", position, match.start())
        position = match.start()
        yield start, start + match[0].count(" ")


class Scanner:
    """Match text against keyword-prefiltered rules and the base phrases."""

    def __init__(self, rules: Sequence[Rule]):
        self._rules = [
            (rule, _compile_whole_word_pattern(rule.pattern)) for rule in rules
        ]
        self._base = [
            (label, _compile_whole_word_pattern(phrase))
            for phrase, label in BASE_PHRASES.items()
        ]
        rule_ids_by_keyword = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords:
                rule_ids_by_keyword[f" {keyword}"].append(rule_id)
        self._keywords = ahocorasick.Automaton()
        for keyword, rule_ids in rule_ids_by_keyword.items():
            self._keywords.add_word(keyword, rule_ids)
        self._keywords.make_automaton()

    def _by_rules(self, text: str) -> list[Detection]:
        hits = self._keywords.iter(text) if self._rules else ()
        candidate_rules = (
            self._rules[i] for i in sorted({n for _, ids in hits for n in ids})
        )
        detections = [
            Detection(rule.label, *span, rule.priority, False)
            for rule, pattern in candidate_rules
            for span in _find_word_spans(pattern, text)
        ]
        negations = _find_word_spans(_NEGATION, text) if detections else ()
        negated = {i for start, end in negations for i in range(start + 1, end + 1)}
        return [
            d._replace(label="no-" * (d.start in negated) + d.label)
            for d in drop_nested_detections(detections)
        ]

    def _by_finer_words(self, plain: str) -> list[Detection]:
        visible = _INVISIBLE.sub("", plain)
        detections = self._by_rules(" ".join(["", *_RULE_WORD.findall(visible), ""]))
        words = enumerate(visible.split(" ")[1:] if detections else ())
        word_ids = [i for i, word in words for _ in _RULE_WORD.findall(word)]
        return [
            d._replace(start=word_ids[d.start], end=word_ids[d.end - 1] + 1)
            for d in detections
        ]

    def scan(self, text: bytes) -> tuple[int, list[Detection]]:
        """Return the plain word count of a UTF-8 text and its detections, sorted by position."""
        words = text.translate(_WORD_TRANSLATION_TABLE).split()
        plain = b" ".join([b"", *words, b""]).decode(errors="replace")
        match_rules = (
            self._by_finer_words if _OTHER_SEPARATOR.search(plain) else self._by_rules
        )
        base = (
            Detection(label, *span, _BASE_PRIORITY, True)
            for label, pattern in self._base
            for span in _find_word_spans(pattern, plain)
        )
        return len(words), sorted(
            [*match_rules(plain), *base], key=lambda d: (d.start, -d.end)
        )


@tasks.per_worker
def _get_scanner(rules: tuple[Rule, ...]) -> Scanner:
    return Scanner(rules)


def _scan(rules: tuple[Rule, ...], batches: tasks.Batches) -> tasks.Batches:
    scanner = _get_scanner(rules)
    for batch in tasks.split_batches_by_bytes(batches, "text"):
        n_words, detections = zip(*map(scanner.scan, tasks.iter_values(batch["text"])))
        detections = pa.array(detections, pa.list_(_DETECTION_TYPE))
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "n_words": n_words, "detections": detections}
        )


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``detections``, sorted ``labels`` and ``score`` per row.

    The score is the highest detected priority divided by 100, and indicates the confidence that
    the text states terms of use. Null and empty texts have no words, no detections and a score of
    0; long texts are not truncated. If rules tie on span and priority, the first one listed wins.
    Rows are processed independently, so null ids and duplicate rows pass through. Other columns
    are ignored, and empty input gives an empty result.
    """
    scan_fn = partial(_scan, default_rules() if rules is None else tuple(rules))
    return tasks.map_batches(
        repartition_small_scan(corpus.select_texts(docs)), scan_fn, _SCAN_SCHEMA
    ).selectExpr(
        "*",
        "array_sort(array_distinct(detections.label)) AS labels",
        "coalesce(array_max(detections.priority), 0) / 100 AS score",
    )
