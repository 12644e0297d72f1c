"""Tests that forest training partitions stay bounded as the input grows. All data is synthetic."""

from cohortrisk.models.examples import build_weighted_examples
from cohortrisk.models.learners import Forest
from tests.support import max_partition_size


def test_partition_size_stays_bounded_as_example_count_grows(spark):
    for n_rows in (200_000, 600_000):
        df = spark.range(n_rows).selectExpr("id % 100 AS x")
        examples = build_weighted_examples(df, ["x"], Forest.layout)
        assert examples.count() == n_rows and max_partition_size(examples) < 55_000
