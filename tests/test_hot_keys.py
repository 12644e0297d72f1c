"""End-to-end tests on tables where one report is large enough to trigger hot-key handling.

All data is synthetic.
"""

import pytest
from cohortrisk.operators.skew import HOT_KEY_ROWS, find_hot_keys
from cohortrisk.plans.mentions import build_report_mentions
from cohortrisk.sources.tables import load_report_tables
from tests.builders import QUARTERS, make_messy_tables, write_tables
from tests.support import max_partition_size


@pytest.fixture(scope="module")
def hot_data(tmp_path_factory) -> str:
    tables = make_messy_tables()
    for i in range(6 * HOT_KEY_ROWS):
        key = {"primaryid": "hot", "quarter_id": QUARTERS[i % 3]}
        name = f"Rarol {i % 9001}{'.' * (i % 2)}" if i % 50 else None
        tables["report_drug"].append(
            key | {"drugname": name, "dose_vbm": f"{i % 70} mg"}
        )
        tables["report_reac"].append(key | {"pt": f"Term {i % 200}"})
    return write_tables(tmp_path_factory.mktemp("hot"), tables)


def test_hot_report_mentions_are_distributed_across_partitions(
    spark, hot_data, as_if_large
):
    tables = load_report_tables(spark, hot_data)
    assert find_hot_keys(tables.drug, ["primaryid"]).first().primaryid == "hot"
    mentions_df = build_report_mentions(tables)
    assert max_partition_size(mentions_df) < mentions_df.count() / 6
