"""Tests for reading SAS transport files. All files, valid and corrupt, are synthetic."""

import io
import random

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from cohortrisk.errors import InputError
from cohortrisk.jobs.catalog import JOBS
from cohortrisk.plans.cohort import CONDITIONS
from cohortrisk.plans.survey_batches import (
    build_batch_report,
    select_cohort_per_batch,
    inspect_batches,
    read_survey_file,
)
from cohortrisk.sources.csv import read_csv
from cohortrisk.sources.transport import decode_numbers, decode_values
from tests.builders import raw_table, transport_file, write_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    max_partition_size,
    collect_rows,
)

CONDITION_VARIABLES = [condition.variable for condition in CONDITIONS]


def file_rows(files: dict[str, bytes]) -> list[dict]:
    return [
        {"file_path": path, "file_bytes": content} for path, content in files.items()
    ]


def make_survey_files_df(spark, files: dict[str, bytes]):
    return raw_table(spark, "survey_files", file_rows(files))


def batch(
    prefix: str, condition_vars=CONDITION_VARIABLES, **overrides: bytes | None
) -> dict[str, bytes]:
    participants = [[6, 1, 30], [6, 2.5, 30], [6, ".", 30]]
    files = {
        "DEMO": transport_file(["RIDRETH3", "SEQN", "RIDAGEYR"], participants),
        "MCQ": transport_file(
            ["SEQN", *condition_vars], [[1, ".", *[2] * (len(condition_vars) - 1)]]
        ),
        "RXQ": transport_file(
            ["SEQN", "RXQ050"], [[1, "A"], [1, 3], [2.5, 3], [2, 3], [".", 3]]
        ),
        **overrides,
    }
    return {
        f"{prefix}{name}.xpt": files[name] for name in files if files[name] is not None
    }


@pytest.mark.parametrize("block_bytes", [1, 100, 10**6])
def test_decodes_numbers_exactly_for_any_block_size(spark, block_bytes):
    rng = random.Random(4)
    numbers = [0.0, 1.0, -1.0, 0.1, 5_000_000_001.0]
    numbers += [rng.uniform(-1, 1) * 10.0 ** rng.randrange(-70, 70) for _ in range(200)]
    files_df = make_survey_files_df(
        spark, {"f": transport_file(["Other", "X"], [[1, x] for x in numbers])}
    )
    decoded_df = decode_numbers(files_df, ["X", "OTHER"], block_bytes)
    assert sorted(collect_rows(decoded_df)) == [
        ("f", i, x, None) for i, x in enumerate(numbers, 1)
    ]


def test_decodes_missing_codes_text_and_short_numerics(spark):
    variables = [("Short", "number", 3), ("SITE", "text", 6)]
    records = [[1.5, " é "], [".", ""], ["_", "x"], ["A", "x"], ["Z", ""]]
    decoded_df = decode_values(
        make_survey_files_df(spark, {"f": transport_file(variables, records)})
    )
    numeric_rows = [
        (i, "Short", x, None) for i, x in enumerate([1.5, None, None, None, None], 1)
    ]
    text_rows = [
        (i, "SITE", None, x) for i, x in enumerate([" é", "", "x", "x", ""], 1)
    ]
    assert_same_rows(decoded_df.drop("file_path"), numeric_rows + text_rows)


def test_ignores_padding_and_truncated_records(spark):
    files = {
        "padded": transport_file(["A"], [[1]]),
        "cut": transport_file(["A", "B", "C"], [[1, 2, 3]] * 6)[:-80],
        "no records": transport_file(["A"], []),
        "no variables": transport_file([], []),
    }
    counts_df = (
        decode_numbers(make_survey_files_df(spark, files), ["A"])
        .groupBy("file_path")
        .count()
    )
    assert_same_rows(counts_df, [("padded", 1), ("cut", 3)])


def test_unreadable_files_are_listed_with_a_reason(spark, tmp_path):
    valid = transport_file(["A"], [[1]])
    corrupt_files = {
        "empty": (b"", "not a transport file"),
        "web page": (b"<html>".ljust(800), "not a transport file"),
        "odd length": (valid[:-1], "length is not a multiple of 80"),
        "cut headers": (valid[:720], "incomplete headers"),
        "junk count": (valid[:614] + b"\xff\xfe!!" + valid[618:], "incomplete headers"),
        "negative count": (valid[:614] + b"-999" + valid[618:], "incomplete headers"),
    }
    files = {"good": valid} | {
        name: content for name, (content, _) in corrupt_files.items()
    }
    data_dir = write_tables(tmp_path, {"survey_files": file_rows(files)})
    decoded_df = JOBS["read_survey_files"](spark, data_dir, data_dir)
    assert_same_rows(decoded_df, [("good", 1, "A", 1.0, None)])
    unreadable_df = read_csv(spark, f"{data_dir}/read_survey_files/unreadable_files")
    assert_same_rows(
        unreadable_df, [(name, reason) for name, (_, reason) in corrupt_files.items()]
    )


def test_decoded_values_match_pandas(spark, small_data):
    values_by_file = (
        JOBS["read_survey_files"](spark, small_data).toPandas().groupby("file_path")
    )
    contents = dict(collect_rows(pq.read_table(f"{small_data}/survey_files.parquet")))
    assert values_by_file.ngroups > 3
    for path, values in values_by_file:
        expected = pd.read_sas(
            io.BytesIO(contents[path]), format="xport", encoding="latin-1"
        )
        wide = values.pivot(index="record_no", columns="variable_name")
        for name, column in expected.items():
            if column.dtype == object:
                assert wide.text_value[name].tolist() == column.tolist()
            else:
                # pandas reads a stored zero as about 5e-79.
                np.testing.assert_allclose(
                    wide.num_value[name], column, rtol=0, atol=1e-78
                )


def test_batch_status_reports_first_validation_failure(spark):
    text_key_file = transport_file([("SEQN", "text", 8), "RXQ050"], [])
    files = (
        batch("", NOTES=b"stray")
        | batch("a/upper/", [name.upper() for name in CONDITION_VARIABLES])
        | batch("absent/", MCQ=None, RXQ=b"junk")
        | batch("unreadable/", MCQ=b"junk", RXQ=text_key_file)
        | batch("text key/", CONDITION_VARIABLES[1:], RXQ=text_key_file)
    )
    mixed_case_vars = ", ".join(
        name for name in CONDITION_VARIABLES if name != name.upper()
    )
    assert_same_rows(
        build_batch_report(inspect_batches(make_survey_files_df(spark, files))),
        [
            ("", "usable", 16, 30, ""),
            ("a/upper", "usable", 6, 9, mixed_case_vars),
            ("absent", "absent_file", None, None, None),
            ("unreadable", "unreadable_file", None, None, None),
            ("text key", "absent_variable", 15, 29, "MCQ010"),
        ],
    )


def test_selects_one_cohort_per_usable_batch(spark):
    upper_case_vars = [name.upper() for name in CONDITION_VARIABLES]
    files_df = make_survey_files_df(
        spark,
        batch("full/") | batch("upper/", upper_case_vars) | batch("bad/", MCQ=b""),
    )
    columns = [
        "participant_id",
        "ever_asthma",
        "stroke",
        "num_presc_taken",
        "health_score",
    ]
    assert_same_rows(
        select_cohort_per_batch(files_df, inspect_batches(files_df)).select(
            "batch", *columns
        ),
        [("full", 1, 0.0, 2.0, 3.0, 29), ("upper", 1, 0.0, None, 3.0, 8)],
    )


def test_large_file_is_decoded_across_partitions(spark, as_if_large):
    files_df = make_survey_files_df(
        spark, {"f": transport_file(["A"], [[n] for n in range(8000)])}
    )
    assert max_partition_size(decode_values(files_df, block_bytes=800)) < 2000


def test_read_survey_file_supports_case_insensitive_variables(spark, tmp_path):
    path = tmp_path / "conditions.xpt"
    path.write_bytes(transport_file(["SEQN", "MCQ010", "MCQ160A"], [[1, 2, 2]]))
    assert (
        "mcq160a" not in read_survey_file(spark, str(path), "survey_conditions").columns
    )
    case_insensitive_df = read_survey_file(
        spark, str(path), "survey_conditions", ignore_case=True
    )
    assert collect_rows(case_insensitive_df.select("seqn", "mcq010", "mcq160a")) == [
        (1, 2.0, 2.0)
    ]
    with pytest.raises(InputError, match="lacks required variables: RXQ050"):
        read_survey_file(spark, str(path), "survey_rx")


def test_cohort_from_files_matches_cohort_from_tables(spark, awkward_data):
    cohort_df = JOBS["build_cohort_from_files"](spark, awkward_data)
    assert_matches_sql(cohort_df.drop("batch"), "build_cohort", awkward_data)
