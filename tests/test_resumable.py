"""Tests for idempotency and failure recovery of incremental quarterly loads and study stages."""

import json
import shutil
from pathlib import Path

import pytest
from cohortrisk.errors import InputError, SettingsError
from cohortrisk.jobs.catalog import JOBS
from cohortrisk.plans.incremental import CaseStore, ReportStore
from cohortrisk.sources.csv import read_csv
from cohortrisk.sources.tables import (
    REPORT_TABLES,
    SURVEY_TABLES,
    load_report_tables,
    table_path,
)
from cohortrisk.study import run_study
from tests.builders import (
    QUARTERS,
    transport_file,
    version,
    write_tables,
)
from tests.support import (
    InjectedFailure,
    assert_matches_sql,
    assert_same_rows,
    fail_before_commit,
    collect_rows,
    run_sql,
)


def write_settings(folder: Path, data_dir: str, parameters=(), **inputs: str) -> str:
    tables = {
        name: table_path(data_dir, name) for name in (*REPORT_TABLES, *SURVEY_TABLES)
    }
    settings = {"inputs": tables | inputs, "parameters": dict(parameters)}
    (folder / "study.json").write_text(json.dumps(settings))
    return str(folder / "study.json")


def write_source_files(
    folder: Path, tables: dict, report_folder: str, **parameters
) -> str:
    """Write archived files in their raw source format, plus a settings file referencing them."""
    for line in tables["report_lines"]:
        path = folder / "raw" / line["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        with path.open("a", encoding="utf-8") as file:
            file.write(line["line_text"] + "\n")
    for name, archived in zip(SURVEY_TABLES, tables["survey_files"], strict=True):
        (folder / f"{name}.XPT").write_bytes(archived["file_bytes"])
    inputs = {name: f"{name}.XPT" for name in SURVEY_TABLES} | {
        "report_folder": report_folder
    }
    settings = {"inputs": inputs, "output_folder": "out", "parameters": parameters}
    (folder / "study.json").write_text(json.dumps(settings))
    return str(folder / "study.json")


def test_case_upsert_is_idempotent_and_resumable(
    spark, awkward_data, tmp_path, small_buckets
):
    demo = load_report_tables(spark, awkward_data).demo
    with fail_before_commit("v000002"), pytest.raises(InjectedFailure):
        CaseStore(spark, str(tmp_path)).apply(demo, QUARTERS)
    store = CaseStore(spark, str(tmp_path))
    assert store.table.batches == [QUARTERS[0]]
    store.apply(demo, QUARTERS)
    store.apply(demo, QUARTERS[1:])
    assert_matches_sql(store.change_log(), "upsert_case_versions", awkward_data)
    expected = run_sql("latest_domestic_cases", awkward_data)
    assert_same_rows(
        store.table.read().where("domestic").select(expected.column_names), expected
    )


def test_rejects_modified_or_out_of_order_quarter(spark, awkward_data, tmp_path):
    tables = load_report_tables(spark, awkward_data)
    CaseStore(spark, f"{tmp_path}/cases").apply(
        tables.demo.where("row_id < 400"), ["2024Q2"]
    )
    for quarter, message in (("2024Q2", "has other rows"), ("2024Q1", "is older")):
        with pytest.raises(InputError, match=f"{quarter} {message}"):
            CaseStore(spark, f"{tmp_path}/cases").apply(tables.demo, [quarter])

    store = ReportStore(spark, f"{tmp_path}/store")
    with fail_before_commit("store/reports"), pytest.raises(InjectedFailure):
        store.apply(tables._replace(reac=tables.reac.where("row_id < 400")), ["2024Q1"])
    with pytest.raises(InputError, match="2024Q1 has other rows"):
        store.apply(tables, QUARTERS)

    with fail_before_commit("begun/cases"), pytest.raises(InjectedFailure):
        ReportStore(spark, f"{tmp_path}/begun").apply(tables, ["2024Q1"])
    with pytest.raises(InputError, match="2024Q1 was begun"):
        ReportStore(spark, f"{tmp_path}/begun").apply(tables, ["2024Q2"])


@pytest.mark.parametrize(
    ("name", "corrections"),
    [
        (
            "upsert_case_versions",
            [{"occr_country": "FR"}, {"rept_cod": None, "sex": "F"}],
        ),
        (
            "refresh_reports_by_quarter",
            [{"age": "31"}, {"dose_vbm": "2"}, {"outc_cod": "DE"}],
        ),
    ],
)
def test_rejects_changed_value_with_same_row_id(spark, tmp_path, name, corrections):
    def run_job(**overrides) -> list[tuple]:
        row = (
            version("1", "1", rept_cod="F", drugname="A", pt="Rash", outc_cod="HO")
            | overrides
        )
        data_dir = write_tables(tmp_path, dict.fromkeys(REPORT_TABLES, [row]))
        return collect_rows(JOBS[name](spark, data_dir, f"{tmp_path}/out"))

    assert run_job() == run_job(lit_ref="No job reads this column.")
    for correction in corrections:
        with pytest.raises(InputError, match="2024Q1 has other rows"):
            run_job(**correction)


def test_reruns_incomplete_and_stale_stages(spark, small_data, awkward_data, tmp_path):
    def run_and_get_attempts(path: str) -> dict[str, int]:
        return dict(
            collect_rows(run_study(spark, path, "cohort").select("stage", "attempt"))
        )

    settings_path = write_settings(tmp_path, small_data)
    with fail_before_commit("processed/cohort"), pytest.raises(InjectedFailure):
        run_study(spark, settings_path)
    assert run_and_get_attempts(settings_path) == {"reports": 1, "cohort": 2}
    updated_settings_path = write_settings(tmp_path, small_data, survey_rx="rx.parquet")
    for attempt, source in enumerate([awkward_data, small_data], 3):
        shutil.copyfile(table_path(source, "survey_rx"), tmp_path / "rx.parquet")
        assert run_and_get_attempts(updated_settings_path) == {
            "reports": 1,
            "cohort": attempt,
        }


def test_reruns_stage_when_input_changes_with_same_file_size(
    spark, empty_data, tmp_path
):
    participants = [{"seqn": 1, "ridreth3": 6}, {"seqn": 2, "ridreth3": 6}]
    demo_path = table_path(
        write_tables(tmp_path, {"survey_demo": participants}), "survey_demo"
    )
    settings_path = write_settings(
        tmp_path, empty_data, survey_demo=demo_path, survey_rx="RXQ.xpt"
    )
    for count, n_participants in ((None, 1), (3, 2)):
        (tmp_path / "RXQ.xpt").write_bytes(
            transport_file(["SEQN", "RXQ050"], [[1, 2], [2, count]])
        )
        stages = run_study(spark, settings_path, "cohort")
        assert stages.where("stage = 'cohort'").first().n_rows == n_participants


def test_inputs_are_validated_before_any_stage_runs(spark, small_data, tmp_path):
    with pytest.raises(InputError, match="nowhere"):
        run_study(spark, write_settings(tmp_path, small_data, survey_rx="nowhere"))
    (tmp_path / "bare.json").write_text("{}")
    with pytest.raises(SettingsError, match="report_demo"):
        run_study(spark, str(tmp_path / "bare.json"))
    with pytest.raises(SettingsError, match="unknown parameters: colour"):
        run_study(spark, write_settings(tmp_path, small_data, {"colour": "red"}))
    assert not (tmp_path / "processed").exists()
