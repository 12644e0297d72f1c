from cohortrisk import cli
from cohortrisk.jobs.catalog import JOBS
from cohortrisk.sources.csv import read_csv
from tests.support import assert_matches_sql


def test_every_job_is_listed_with_a_description(capsys):
    assert cli.main(["list"]) == 0
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(listed_jobs) == list(JOBS)


def test_run_writes_job_result_and_outputs(spark, small_data, tmp_path, capsys):
    assert (
        cli.main(
            ["run", "build_cohort", "--data", small_data, "--output", str(tmp_path)]
        )
        == 0
    )
    result_df = spark.read.parquet(capsys.readouterr().out.strip())
    assert_matches_sql(result_df, "build_cohort", small_data)
    cohort_df = read_csv(spark, f"{tmp_path}/build_cohort/cohort")
    assert_matches_sql(cohort_df, "build_cohort", small_data)


def test_missing_input_is_reported_without_traceback(spark, tmp_path, capsys):
    assert cli.main(["run", "health_scores", "--data", str(tmp_path)]) == 1
    assert "Input not found" in capsys.readouterr().err
