"""Tests for scoring new survey files with a frozen study, on synthetic participants and reports."""

import shutil

import pytest

from cohortrisk import cli
from cohortrisk.errors import InputError
from cohortrisk.scoring import FrozenStudy, ScoreStore
from cohortrisk.sources.csv import read_csv
from tests.builders import transport_file
from tests.support import InjectedFailure, assert_same_rows, fail_before_commit

REPORTS = """primaryid,dose_vbm,age_group,polypharmacy_risk,outc_cod,drug_risk_score
1,"two
lines",Child,Low,HO,0.1
2,,Elderly,Low,NA,0.2
"""
COHORT = "participant_id,age_group,num_presc_taken,health_score\n1.0,Child,1,0.0\n2,Elderly,1,2\n"


def write_participant_batch(folder, rows: list[tuple]) -> None:
    """Write one batch of XPT files from (seqn, age, prescription count, cancer response) rows."""
    folder.mkdir(parents=True)
    files = {
        "DEMO": (
            ["SEQN", "RIDAGEYR", "RIDRETH3"],
            [(seqn, age, 6) for seqn, age, _, _ in rows],
        ),
        "RXQ": (["SEQN", "RXQ050"], [(seqn, count) for seqn, _, count, _ in rows]),
        "MCQ": (
            ["SEQN", "MCQ220"],
            [(seqn, response) for seqn, _, _, response in rows],
        ),
    }
    for name, content in files.items():
        (folder / f"{name}.xpt").write_bytes(transport_file(*content))


def test_scoring_applies_frozen_stats_without_clipping_and_overwrites_by_batch(
    spark, tmp_path
):
    for name, content in (("reports", REPORTS), ("cohort", COHORT)):
        (tmp_path / f"{name}.csv").write_text(content)
    study_arg = f"--study={tmp_path}/study"
    table_args = (f"--{name}={tmp_path}/{name}.csv" for name in ("reports", "cohort"))
    assert cli.main(["freeze", *table_args, study_arg]) == 0

    def run_scoring(input_dir: str):
        output = f"{tmp_path}/scores"
        assert (
            cli.main(
                ["score", f"{tmp_path}/{input_dir}", study_arg, f"--output={output}"]
            )
            == 0
        )
        return ScoreStore(spark, output).read()

    write_participant_batch(tmp_path / "first/a", [(1, 5, 1, 2), (2, 30, 1, 1)])
    write_participant_batch(tmp_path / "first/b", [(1, 70, 1, 1), (2, 70, 1, 1)])
    write_participant_batch(tmp_path / "first/c", [(1, 70, 1, 1)])
    (tmp_path / "first/DEMO.xpt").write_text("A batch of one junk file")
    # Both participants in the frozen cohort are moderate risk, so no model can be trained.
    expected_a = [
        ("a", 1, "Child", "Low", 3, 1, 0.3 * 1.5 + 0.4, "High Risk", None, None),
        ("a", 2, "Young Adult", "Low", 0, 1, None, "High Risk", None, None),
    ]
    assert_same_rows(run_scoring("first").where("batch = 'a'"), expected_a)
    skipped = read_csv(spark, f"{tmp_path}/scores/skipped_batches")
    assert_same_rows(skipped.select("status"), [("absent_file",)])

    write_participant_batch(tmp_path / "second/b", [(3, 70, 1, 1)])
    write_participant_batch(tmp_path / "second/c", [])
    with fail_before_commit("scores/batches"), pytest.raises(InjectedFailure):
        run_scoring("second")
    assert ScoreStore(spark, f"{tmp_path}/scores").read().count() == 5
    expected_b_row = ("b", 3, "Elderly", "Low", 0, 1, 0.3, "Low Risk", None, None)
    assert_same_rows(run_scoring("second"), [*expected_a, expected_b_row])
    with pytest.raises(InputError, match="health_score"):
        FrozenStudy.from_csv(
            spark, f"{tmp_path}/reports.csv", f"{tmp_path}/reports.csv"
        )
