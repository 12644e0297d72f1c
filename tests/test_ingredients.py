"""Tests for fuzzy name matching against worked examples and brute force. Names are synthetic."""

import itertools

from cohortrisk.jobs.catalog import JOBS
from cohortrisk.operators.spelling import match_longest_prefix, match_one_edit_apart
from cohortrisk.session import create_names_table
from cohortrisk.sources.outputs import read_table
from tests.builders import write_tables
from tests.support import assert_same_rows


def test_matching_rules_apply_in_priority_order(spark, tmp_path):
    rows = [
        ("ALPHAX", "Alphax"),
        ("Alphax 5mg/Alphax Sodium 1", "ALPHAX\\Alphax Sodium"),
        ("Alphay", "Alphaz"),
        ("Betal", "Betol and Betil"),
        ("Bétol,, Beto", "N/A"),
        ("Alphaxes", "Betol x"),
        ("Betol y", None),
        (None, "Gammin"),
        *[("Gamin", None)] * 2,
    ]
    drug_rows = [
        {"drugname": name, "prod_ai": ingredients} for name, ingredients in rows
    ]
    data_dir = write_tables(tmp_path, {"report_drug": drug_rows})
    expected = [
        ("alphax", 1, "exact", 1, "alphax", 3 / 11),
        ("alphax 5mg", 1, "leading", 1, "alphax", 3 / 11),
        ("alphax sodium 1", 1, "leading", 1, "alphax sodium", 1 / 11),
        ("alphay", 1, "typo", 2, "alphax", 3 / 11),
        ("betal", 1, "typo", 2, "betil", 1 / 11),
        ("bétol", 1, "typo", 1, "betol", 2 / 11),
        ("betol y", 1, "leading", 1, "betol", 2 / 11),
        ("gamin", 2, "typo", 1, "gammin", 2 / 11),
        ("beto", 1, "unmatched", 0, None, None),
        ("alphaxes", 1, "unmatched", 0, None, None),
    ]
    assert_same_rows(
        JOBS["match_drug_ingredients"](spark, data_dir, data_dir), expected
    )
    JOBS["match_drug_ingredients"](spark, write_tables(tmp_path, {}), data_dir)
    assert (
        read_table(spark, f"{data_dir}/match_drug_ingredients/dictionary").count() == 0
    )


def test_finds_each_pair_at_edit_distance_one_exactly_once(spark, as_if_large):
    texts = ["".join(t) for n in range(5) for t in itertools.product("aé😀", repeat=n)]
    edits = {
        (text, text[:i] + letter + text[i + n_removed :])
        for text in texts
        for i in range(len(text) + 1)
        for letter, n_removed in itertools.product(["", *"aé😀"], (0, 1))
    }
    vocabulary = [text for text in texts if len(text) < 4]
    matches_df = match_one_edit_apart(
        create_names_table(spark, texts, "text"),
        create_names_table(spark, vocabulary, "match"),
    )
    assert_same_rows(
        matches_df, [(a, b) for a, b in edits if a != b and b in vocabulary]
    )


def test_longest_prefix_match_handles_hot_prefix(spark, as_if_large):
    df = spark.range(40_000).selectExpr("concat('hot ', id % 100, ' ', id) AS text")
    matches_df = match_longest_prefix(
        df, create_names_table(spark, ["hot", "hot 7", "ho"], "match")
    )
    assert_same_rows(
        matches_df.groupBy("match").count(), [("hot", 39_600), ("hot 7", 400)]
    )
