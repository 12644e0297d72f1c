import itertools
import random
import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortrisk.functions import bands, drugs, estimates, randomness, risk, values
from cohortrisk.plans.mentions import explode_mentions
from cohortrisk.session import create_small_table


def evaluate(spark, function, inputs, data_type="string"):
    df = create_small_table(spark, [(value,) for value in inputs], f"x {data_type}")
    return [result for (result,) in df.select(function(F.col("x"))).collect()]


def assert_maps(spark, function, cases, data_type="string"):
    assert (
        dict(zip(cases, evaluate(spark, function, cases, data_type), strict=True))
        == cases
    )


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {
        "070": 70.0,
        " 52 ": 52.0,
        "+33": 33.0,
        ".5": 0.5,
        "5.": 5.0,
        "-5E1": -50.0,
    }
    invalid = ["4d", "4f", ">89", "1,5", "Infinity", "NaN", "1e999", "0x10"]
    invalid += ["5\n", "\t5", "٣", ".", ""]
    assert_maps(spark, values.parse_number, valid | dict.fromkeys([*invalid, None]))


def test_partial_date_year_requires_four_digits_and_valid_length(spark):
    valid = dict.fromkeys(
        ["20240115", "202401", "2024", "20249999", "2024-1-1", "2024\n😀"], 2024
    )
    invalid = dict.fromkeys(
        ["20241", "2024-01-15", "abcd", " 202", "20.5", "-202", None]
    )
    assert_maps(spark, values.partial_date_year, valid | invalid)


def test_missing_to_null_replaces_only_exact_markers_and_nan(spark):
    rows = [
        (text, float("nan"), text)
        for text in (*values.MISSING_MARKERS, "NONE", " ", "NA ")
    ]
    df = create_small_table(
        spark, rows, "`odd.name` string, number double, kept string"
    )
    cleaned = values.missing_to_null(df, keep=("kept",)).collect()
    assert [row[0] for row in cleaned] == [None] * 19 + ["NONE", " ", "NA "]
    assert {row.number for row in cleaned} == {None}
    assert [row.kept for row in cleaned] == [row[2] for row in rows]


def test_clip_preserves_null(spark):
    assert_maps(
        spark, values.clip, {-0.1: 0.0, 0.4: 0.4, 1.1: 1.0, None: None}, "double"
    )


def test_age_bands_have_gaps_unless_contiguous(spark):
    shared = {
        -1: "Child",
        17.9: "Child",
        18: "Young Adult",
        44: "Young Adult",
        65: "Elderly",
    }
    gaps = {44.5: "Young Adult", 64.5: "Middle Aged", None: None}
    assert_maps(
        spark, bands.age_band, shared | dict.fromkeys(gaps, "Elderly"), "double"
    )
    assert_maps(spark, bands.contiguous_age_band, shared | gaps, "double")


def test_polypharmacy_bands(spark):
    cases = {
        0: "Low",
        4: "Low",
        4.5: "High",
        5: "Moderate",
        8: "Moderate",
        9: "High",
        None: "High",
    }
    assert_maps(spark, bands.polypharmacy_band, cases, "double")


def test_normalize_drug_name(spark):
    cases = {
        "Aspirin AND Caffeine": "aspirin , caffeine",
        "Aspirin&Caffeine": "aspirin, caffeine",
        "Aspirin & Caffeine": "aspirin caffeine",
        "A\\B/C": "a, b, c",
        "Candesartan": "candesartan",
        "Saline 0.9% 5 mg/ml": "saline 09 5 mg, ml",
        "Aspirin/": "aspirin,",
        "CAFÉINE ½\té": "caféine ½ e",
        "AND": ",",
        "???": "",
        None: None,
    }
    assert_maps(spark, drugs.normalize_drug_name, cases)


def normalize_by_scanning(name: str) -> str:
    def is_word_char(character: str) -> bool:
        return character == "_" or unicodedata.category(character)[0] in "LN"

    runs = ["".join(run) for _, run in itertools.groupby(name.lower(), is_word_char)]
    runs[1:-1] = ["," if run == "&" else run for run in runs[1:-1]]
    delimited = "".join("," if run == "and" else run for run in runs)
    cleaned = (
        ", " if c in ",/\\" else c if is_word_char(c) or c.isspace() else ""
        for c in delimited
    )
    return " ".join("".join(cleaned).split())


def test_normalize_drug_name_matches_reference_on_random_text(spark):
    fragments = [
        *"aB7_&/\\,.- \t\n",
        "and",
        "AND",
        "É",
        "é",
        "½",
        " ",
        " ",
        "Ж",
        "𝒜",
        "İ",
    ]
    rng = random.Random(1)
    names = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(5000)]
    names += map("".join, itertools.product(["a", "AND", " ", "/", "\\"], repeat=5))
    names += ["long and winding " * 20_000, "long winding/" * 20_000]
    assert evaluate(spark, drugs.normalize_drug_name, names) == [
        *map(normalize_by_scanning, names)
    ]


def test_tokenization_preserves_empty_and_duplicate_tokens(spark):
    df = create_small_table(spark, [("a , b, a,",), ("",), (None,)], "drugname string")
    assert [row.token for row in explode_mentions(df).collect()] == [
        "a",
        "b",
        "a",
        "",
        "",
    ]
    assert_maps(spark, drugs.token_count, {"a , b, a,": 4, "": 1})


def test_event_codes_match_as_case_sensitive_substrings(spark):
    cases = {
        "HO": True,
        "DE, OT": True,
        "NOT KNOWN": True,
        "DE": False,
        "ho": False,
        None: False,
    }
    assert_maps(spark, drugs.has_event, cases)


def test_high_risk_threshold_is_exclusive(spark):
    assert_maps(spark, drugs.high_risk_flag, {0.010592: 0, 0.0106: 1}, "double")


def test_null_score_defaults_to_high_risk_unless_overridden(spark):
    cases = {0.3299: "Low Risk", 0.33: "Moderate Risk", 0.66: "High Risk"}
    assert_maps(spark, risk.risk_class, cases | {None: "High Risk"}, "double")
    assert_maps(
        spark,
        lambda x: risk.risk_class(x, unscored=None),
        cases | {None: None},
        "double",
    )


def test_wilson_intervals_match_published_values(spark):
    def compute_interval(rate):
        return F.array(*estimates.wilson_interval(rate, F.lit(20)))

    actual = evaluate(spark, compute_interval, [0.0, 0.5, 1.0], "double")
    np.testing.assert_allclose(
        actual, [[0, 0.1611], [0.2993, 0.7007], [0.8389, 1]], atol=5e-5
    )
    assert (actual[0][0], actual[2][1]) == (0, 1)


def test_keyed_noise_is_standard_normal_independent_and_deterministic(spark):
    def generate_noise(n_partitions):
        df = spark.range(20_000).repartition(n_partitions).orderBy("id")
        return np.array(
            df.select([randomness.gaussian(["id"], p) for p in "ab"]).collect()
        )

    samples = generate_noise(1)
    assert np.array_equal(samples, generate_noise(7))
    assert samples.mean(axis=0) == pytest.approx([0, 0], abs=0.03)
    assert np.cov(samples.T) == pytest.approx(np.eye(2), abs=0.04)
    assert (np.abs(samples) > 1.96).mean() == pytest.approx(0.05, abs=0.005)


def test_labels_are_normalized_to_canonical_class_names(spark):
    cases = {
        " low RISK\t": risk.LOW,
        risk.MODERATE: risk.MODERATE,
        "high risk\n": risk.HIGH,
    }
    labels_df = create_small_table(
        spark, [(label,) for label in (*cases, None)], "label string"
    )
    normalized_df = labels_df.select("label", risk.normalize_label(F.col("label")))
    assert dict(normalized_df.collect()) == cases | {None: None}
