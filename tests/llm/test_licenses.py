"""Test license notice detection. All notices are synthetic."""

import random
import re
import unicodedata

import pytest

from cohortrisk.llm import queries
from cohortrisk.llm.licenses import (
    BASE_PHRASES,
    Detection,
    Rule,
    Scanner,
    default_rules,
    drop_nested_detections,
    scan_licenses,
)
from tests.llm.builders import (
    make_documents_df,
    edge_case_documents,
    with_clashing_columns,
)
from tests.support import assert_same_rows

RULES = default_rules()
NOTICES = {
    "Released under the MIT License.": {"mit"},
    "// SPDX-License-Identifier: Apache-2.0 WITH LLVM-exception": {
        "apache-2.0",
        "llvm-exception",
        "spdx-tag",
    },
    "This work is licensed under the GNU General Public License, version 3.": {
        "gpl-3.0"
    },
    " * GNU Lesser General\n * Public License, version 2.1": {"lgpl-2.1"},
    "the GNU General Public License as published by the Free Software Foundation; either version"
    " 2 of the License, or (at your option) any later version.": {"gpl-2.0-or-later"},
    "GNU Affero General Public Licence": {"agpl"},
    "Dual-licensed: GPLv2 or 3-clause BSD license": {
        "dual-licensed",
        "gpl-2.0",
        "bsd-3-clause",
    },
    "Licensed under CC BY-NC 4.0.": {"cc-by-nc-4.0"},
    "https://creativecommons.org/licenses/by-nc-sa/3.0/": {"cc-by-nc-sa-3.0"},
    "a Creative Commons Attribution-ShareAlike licence": {"cc-by-sa"},
    "It is not licensed under the GPL v3, and not in the public domain.": {
        "no-gpl-3.0",
        "no-public-domain",
    },
    "not licensed under the Apache License 2.0": {"no-apache-2.0"},
    "It isn’t licensed under the MIT License, but under the ISC license.": {
        "no-mit",
        "isc",
    },
    "not included in the article’s Creative Commons licence": {"no-creative-commons"},
    "“MIT License”": {"mit"},
    "Licensed under “CC BY-NC 4.0”.": {"cc-by-nc-4.0"},
    "CC BY–NC–ND 4.0": {"cc-by-nc-nd-4.0"},
    "©2020 «All\xa0rights\u202freser\xadved»": {"copyright", "rights-reserved"},
    "Copyright © 2021 Somebody. Tous droits réservés.": {
        "copyright",
        "rights-reserved",
    },
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
    " software": {"mit"},
    "Sie kam mit dem Zug. An Apache helicopter, a fishing license and artistic license.": set(),
}


@pytest.fixture(scope="module")
def scanner() -> Scanner:
    return Scanner(default_rules())


def base_report(text: str | None) -> tuple:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for phrase, label in BASE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def labels_without_prefilter(text: str | None) -> dict[str, int]:
    """Run every rule and return the unsuppressed labels and priorities, ignoring negations."""
    normalized_chars = (
        (
            c
            if unicodedata.category(c)[0] in "LN"
            else {"©": " © ", "\xad": ""}.get(c, " ")
        )
        for c in (text or "").encode().lower().decode()
    )
    normalized_text = f" {' '.join(''.join(normalized_chars).split())} "
    matches = [
        (rule, match.span())
        for rule in RULES
        for match in re.finditer(f" (?:{rule.pattern})(?= )", normalized_text)
    ]
    unsuppressed = []
    for rule, (start, end) in sorted(
        matches, key=lambda m: (-m[0].priority, m[1][0] - m[1][1])
    ):
        if not any(
            outer_start <= start and end <= outer_end
            for _, outer_start, outer_end in unsuppressed
        ):
            unsuppressed.append((rule, start, end))
    return {rule.label: rule.priority for rule, _, _ in reversed(unsuppressed)}


def generate_matching_text(pattern: str, rng: random.Random) -> str:
    """Generate random text that matches a rule's pattern."""
    quantifier = r"(?:\?|\{(\d+),\d+\}\??)?"

    def sample_option(options: str | list[str], match: re.Match) -> str:
        is_optional = match[0].endswith("?") and not match[2]
        return rng.choice(options) * (
            rng.randrange(2) if is_optional else int(match[2] or 1)
        )

    text = f"({pattern})".replace(r"\S+", "x").replace(r"\d", "1").replace("(?:", "(")
    text = re.sub(
        rf"\[(.+?)\]{quantifier}", lambda match: sample_option(match[1], match), text
    )
    text = re.sub(r"([^)}])()\?", lambda match: sample_option(match[1], match), text)
    while "(" in text:
        text = re.sub(
            rf"\(([^()]*)\){quantifier}",
            lambda m: sample_option(m[1].split("|"), m),
            text,
        )
    return text


@pytest.mark.parametrize("notice", NOTICES)
def test_labels_notice_with_most_specific_rule(scanner, notice):
    _, detections = scanner.scan(notice.encode())
    assert {
        detection.label for detection in detections if not detection.base
    } == NOTICES[notice]


def test_no_rule_is_masked_by_keyword_prefilter_or_other_rules(scanner):
    rng = random.Random(12)
    assert len(default_rules()) > 250
    for rule in default_rules():
        for _ in range(20):
            example = generate_matching_text(rule.pattern, rng)
            assert re.fullmatch(rule.pattern, example)
            _, detections = scanner.scan(example.encode())
            assert rule.label in {detection.label for detection in detections}, example


def test_drops_only_detections_nested_in_equal_or_higher_priority_spans():
    rng = random.Random(13)
    for _ in range(300):
        spans = [
            (rng.randrange(8), rng.randrange(1, 6), rng.randrange(3)) for _ in range(8)
        ]
        detections = [
            Detection(str(i), start, start + n, priority, False)
            for i, (start, n, priority) in enumerate(spans)
        ]
        expected = []
        for detection in sorted(
            detections, key=lambda d: (-d.priority, d.start - d.end)
        ):
            if not any(
                outer.start <= detection.start and detection.end <= outer.end
                for outer in expected
            ):
                expected.append(detection)
        assert set(drop_nested_detections(detections)) == set(expected)


def test_query_reports_all_base_phrases_in_edge_case_and_regular_rows(
    spark, small_texts, tmp_path
):
    edge_case_texts = ["CC-BY cc_by, cc\nby", "acc by; cc bye; cc\xa0by"]
    edge_case_texts.append("x " * 500_000 + "ALL rights reserved")
    rows = [
        *edge_case_documents(),
        *small_texts.items(),
        *enumerate([*NOTICES, *edge_case_texts], 1000),
    ]
    with_clashing_columns(make_documents_df(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = queries.license_notices(spark, str(tmp_path)).collect()
    assert_same_rows(
        [row[:6] for row in actual],
        [(doc_id, *base_report(text)) for doc_id, text in rows],
    )
    for row in actual:
        labels = row.labels.split(",")
        assert labels == sorted(set(labels)) and set(row.base_labels.split(",")) <= {
            *labels,
            "",
        }
        assert 0 < row.score <= 1 if row.labels else row.score == 0


def test_query_matches_scan_without_keyword_prefilter(spark, small_texts, tmp_path):
    rng = random.Random(27)
    separators = [" ", " ", "\xa0", "–", "” “", "\n * "]

    def generate_notices() -> str:
        examples = (
            generate_matching_text(rule.pattern, rng) for rule in rng.sample(RULES, 3)
        )
        return re.sub(" ", lambda _: rng.choice(separators), " so ".join(examples))

    texts = [*small_texts.values(), *(generate_notices() for _ in range(400))]
    make_documents_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    for row in queries.license_notices(spark, str(tmp_path)).collect():
        base_labels = filter(None, base_report(texts[row.doc_id])[-1].split(","))
        expected = dict.fromkeys(base_labels, 30) | labels_without_prefilter(
            texts[row.doc_id]
        )
        assert row.labels == ",".join(sorted(expected))
        assert row.score == max(expected.values(), default=0) / 100


def test_detection_offsets_count_ascii_delimited_words(scanner):
    n_words, [detection] = scanner.scan("a—b … \xad see “MIT\xa0License” end".encode())
    assert (n_words, detection[:3]) == (6, ("mit", 4, 5))


def test_scan_accepts_custom_rules_and_reports_offsets(spark, no_docs):
    rules = [Rule(80, "house", ("acme",), "acme (?:public )?terms")]
    docs_df = make_documents_df(spark, [(1, "See: the ACME terms, not the GPL")])
    [row] = scan_licenses(docs_df, rules).collect()
    assert (row.detections, row.score) == ([("house", 2, 4, 80, False)], 0.8)
    assert scan_licenses(no_docs).count() == 0
