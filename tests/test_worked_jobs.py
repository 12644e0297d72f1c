"""End-to-end job tests on a small synthetic dataset with hand-computed expected results.

Four reports remain after cleaning, with ten drug mentions in total:

    report  stratum                tokens                          score  event
    1       Young Adult, Moderate  alpha, alpha, beta, gamma, ""   0.3    yes
    2       Young Adult, Low       alpha                           0.3    no
    3       Young Adult, Low       delta                           0.1    yes
    4       Elderly, Low           beta, zeta, eta                 0.2    no

The adjusted statistics exclude reports 1 and 2, so they are missing for the first stratum.
"""

import math
from concurrent.futures import ThreadPoolExecutor

import pytest

from cohortrisk.jobs.catalog import JOBS
from tests.builders import version, write_tables
from tests.support import assert_same_rows, collect_rows

DEMO = [
    version("1", "1", age_cod="YR"),
    version("2", "2", age_cod="MON"),
    version("3", "3"),
    version("4", "4", age="70", age_cod="YR"),
    version("5", "1", "0", age_cod="YR"),
    version("6", "6", i_f_code="F"),
    version("7", "7", occp_cod="CN"),
    version("8", "8", age="44.5", age_cod="YR", occr_country="CA"),
    version("9", "9", age_cod="YR"),
    version("10", "10", age_cod="YR"),
]
# Report ID, product name and active ingredients.
DRUGS = [
    *[("1", "Alpha", "X"), ("1", "Alpha/Beta", "X"), ("1", "Gamma/", None)],
    *[("2", "Alpha", "P/Q/R/S/T"), ("3", "Delta", None)],
    *[
        ("4", "Beta", None),
        ("4", "Zeta", None),
        ("4", "Eta", None),
        ("10", "Omega", None),
    ],
]
# Participant ID, ethnicity, age, prescription count and cancer response code.
PEOPLE = [(1, 6, 30, 1, 2), (2, 6, 70, 1, 1), (3, 6, 30, 6, None), (4, 1, 70, 1, 2)]

MANY = ("Young Adult", "Moderate")
FEW = ("Young Adult", "Low")
OLD = ("Elderly", "Low")
ATTRITION_REASONS = (
    "superseded not_initial not_professional not_domestic no_drugs no_reactions".split()
)
UNADJUSTED_COLUMNS = "health_score health_score_normalized ade_likelihood avg_drug_risk confidence".split()
ADJUSTED_COLUMNS = [
    *("ade_likelihood_normalized", "avg_drug_risk_normalized"),
    *("weighted_ade_likelihood", "weighted_avg_drug_risk", "composite_risk"),
]
EXPECTED = {
    "report_attrition": [
        ("2024Q1", "kept", 4, 0.4),
        *(("2024Q1", x, 1, 0.1) for x in ATTRITION_REASONS),
    ],
    "report_link_audit": [
        ("report_drug", "2024Q1", 9, 0, 0, 0, 0),
        ("report_reac", "2024Q1", 7, 1, 1, 0, 0),
        ("report_reac", "2024Q2", 1, 0, 0, 1, 1),
        ("report_outc", "2024Q1", 3, 0, 0, 0, 0),
    ],
    "age_unit_sensitivity": [
        ("Young Adult", "Young Adult", 4),
        ("Young Adult", "Child", 1),
        ("Young Adult", "Unknown", 1),
        ("Elderly", "Elderly", 1),
        ("Elderly", "Young Adult", 1),
    ],
    "drug_count_sensitivity": [("Moderate", "Low", 1, 5, 3), ("Low", "Low", 3, 5, 5)],
    "ingredient_count_sensitivity": [
        ("Moderate", "Low", 1, 5, 2),
        ("Low", "Moderate", 1, 1, 5),
        ("Low", "Low", 2, 4, 4),
    ],
    "flagged_drug_lists": [("alpha, alpha, beta, gamma,", 0.3, 1), ("alpha", 0.3, 1)],
    "drug_event_rates": [
        ("alpha", 2, 1, 0.5, 0.3),
        ("beta", 2, 1, 0.5, 0.2),
        *((token, 1, 1, 1.0, 0.1) for token in ("gamma", "delta")),
        *((token, 1, 0, 0.0, 0.1) for token in ("zeta", "eta")),
    ],
    "top_drugs_per_stratum": [
        *[
            (*MANY, 1, "alpha", 2, 0.4),
            (*MANY, 2, "beta", 1, 0.2),
            (*MANY, 3, "gamma", 1, 0.2),
        ],
        *[(*FEW, 1, "alpha", 1, 0.5), (*FEW, 2, "delta", 1, 0.5)],
        *[
            (*OLD, 1, "beta", 1, 1 / 3),
            (*OLD, 2, "eta", 1, 1 / 3),
            (*OLD, 3, "zeta", 1, 1 / 3),
        ],
    ],
    "exclusion_threshold_sweep": [
        *(
            (*threshold, *stratum, 0, None, None)
            for threshold in enumerate([0.005, 0.010592, 0.02], 1)
            for stratum in (MANY, FEW, OLD)
        ),
        *[
            (4, 0.2, *MANY, 0, None, None),
            (4, 0.2, *FEW, 1, 1.0, 0.1),
            (4, 0.2, *OLD, 1, 0.0, 0.2),
        ],
        *[
            (5, 1.0, *MANY, 1, 1.0, 0.3),
            (5, 1.0, *FEW, 2, 0.5, 0.2),
            (5, 1.0, *OLD, 1, 0.0, 0.2),
        ],
    ],
    "risk_by_ethnicity": [
        ("Non-Hispanic Asian", "High Risk", 2, 2 / 3, 1, 0.3 + 0.4),
        (
            "Non-Hispanic Asian",
            "Low Risk",
            1,
            1 / 3,
            0,
            0.3 * math.log(2) / math.log(3),
        ),
        ("Mexican-American", "Low Risk", 1, 1.0, 0, 0.0),
    ],
    "answer_code_sensitivity": [
        ("High Risk", "Moderate Risk", 1, 0.5),
        ("High Risk", "High Risk", 1, 0.5),
        ("Low Risk", "Moderate Risk", 1, 1.0),
    ],
    "missing_feature_check": [
        (
            *stratum,
            name,
            1,
            int(stratum == MANY and name in ADJUSTED_COLUMNS),
            name in ADJUSTED_COLUMNS,
        )
        for stratum in (MANY, FEW, OLD)
        for name in UNADJUSTED_COLUMNS + ADJUSTED_COLUMNS
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict:
    drug_rows = [dict(zip(["primaryid", "drugname", "prod_ai"], row)) for row in DRUGS]
    reaction_rows = [
        {"primaryid": report_id, "pt": "Rash"}
        for report_id in [*"12349", None, "unknown"]
    ]
    outcome_rows = [
        {"primaryid": report_id, "outc_cod": code}
        for report_id, code in zip("123", ["HO", "DE", "OT"])
    ]
    variables = ["seqn", "ridreth3", "ridageyr", "rxq050", "mcq220"]
    survey_rows = [dict(zip(variables, row)) for row in PEOPLE]
    tables = {
        "report_demo": DEMO,
        "report_drug": drug_rows,
        "report_reac": [*reaction_rows, reaction_rows[0] | {"quarter_id": "2024Q2"}],
        "report_outc": outcome_rows,
        **dict.fromkeys(["survey_demo", "survey_conditions", "survey_rx"], survey_rows),
    }
    data_dir = write_tables(tmp_path_factory.mktemp("worked"), tables)

    def run_job(name: str) -> list[tuple]:
        return collect_rows(JOBS[name](spark, data_dir))

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_job, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_hand_computed_rows(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name])


def test_interaction_screen_detects_superadditive_drug_pair(spark, tmp_path):
    # Drug list -> outcome codes, one per report. Gamma co-occurs in too few reports to be included.
    outcomes = {
        "Beta/Alpha/Alpha": ["HO", "OT"],
        "Alpha/Beta/Gamma": ["HO", "DE"],
        "Alpha": ["HO", "DE", "DE"],
        "Beta/": ["HO", "DE", "DE", "DE"],
        None: ["HO", "DE", "DE", "DE", "DE"],
    }
    reports = enumerate(
        (name, code) for name, codes in outcomes.items() for code in codes
    )
    rows = [
        version(f"{i}", f"{i}", drugname=name, outc_cod=code)
        for i, (name, code) in reports
    ]
    tables = {f"report_{kind}": rows for kind in ("demo", "drug", "reac", "outc")}
    interactions_df = JOBS["drug_interaction_screen"](
        spark, write_tables(tmp_path, tables)
    )
    excess_risk = (3 / 4 - 1 / 3) - (1 / 4 - 1 / 5)
    assert_same_rows(
        interactions_df,
        [("alpha", "beta", 4, 3, 3 / 4, 1 / 3, 1 / 4, 1 / 5, excess_risk)],
    )
