"""Tests that job results are unchanged after losing executors, shuffle files and cached blocks."""

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from cohortrisk.jobs.catalog import JOBS
from tests.support import assert_same_rows, simulate_executor_loss, collect_rows


@pytest.mark.parametrize(
    "name", ["build_reports_from_files", "resample_participants", "stratified_folds"]
)
def test_job_tolerates_executor_loss_after_each_checkpoint(
    spark, small_data, monkeypatch, name
):
    expected = collect_rows(JOBS[name](spark, small_data))

    def checkpoint_with_executor_loss(df, checkpoint=DataFrame.checkpoint):
        checkpointed_df = checkpoint(df)
        simulate_executor_loss(spark)
        return checkpointed_df

    # Run actions sequentially so that simulated losses cannot repeatedly fail a running stage.
    monkeypatch.setattr("cohortrisk.session._MAX_PARALLEL_ACTIONS", 1)
    monkeypatch.setattr(DataFrame, "checkpoint", checkpoint_with_executor_loss)
    result_df = JOBS[name](spark, small_data)
    assert_same_rows(result_df, expected)
    simulate_executor_loss(spark)
    assert_same_rows(result_df, expected)
