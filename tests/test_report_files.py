"""Tests for ingesting dollar-delimited report files. All files and corrupt rows are synthetic."""

import re

import pytest

from cohortrisk.jobs.catalog import JOBS
from cohortrisk.plans.deliveries import REQUIRED_COLUMNS
from cohortrisk.sources import archive
from cohortrisk.sources.csv import read_csv
from cohortrisk.sources.outputs import read_partitions, read_table
from cohortrisk.sources.report_files import index_files, parse_lines
from tests.builders import (
    make_messy_tables,
    delimited,
    file_lines,
    raw_table,
    version,
    write_tables,
)
from tests.support import assert_same_rows, collect_rows, stored_plans


def test_parse_lines_handles_quoting_and_field_counts(spark):
    cases = {
        "1$ 2 $3": ("ok", ["1", " 2 ", "3"]),
        '"a$b"$"say ""hi"""$c\\': ("ok", ["a$b", 'say "hi"', "c\\"]),
        '5" disc$x"$ "y"': ("ok", ['5" disc', 'x"', ' "y"']),
        '"NA"$""$NONE': ("ok", [None, None, "NONE"]),
        '"$$$"': ("short", ["$$$", None, None]),
        " ": ("short", [" ", None, None]),
        "1$2$3$": ("malformed", None),
        '"' + '""x' * 50_000 + '"$$': ("ok", ['"x' * 50_000, None, None]),
    }
    rows = file_lines({"ASCII_2024Q3/REAC24Q3.txt": ['a$"b$"$c', "", *cases]})
    rows_with_gaps = [row | {"line_no": 10 * row["line_no"]} for row in rows]
    lines = raw_table(spark, "report_lines", rows_with_gaps)
    parsed = parse_lines(lines, index_files(lines))
    assert {
        row.line_text: (row.status, row.field_values) for row in parsed.collect()
    } == cases


def test_index_files_requires_valid_path_with_matching_quarters(spark):
    bad = [
        f"ASCII_2024Q3/{name}"
        for name in ("DEMO24Q2.txt", "demo24Q3.txt", "DEMO24Q3.txt.bak")
    ]
    files = dict.fromkeys(
        ["a/b/ASCII_2024Q3/DEMO24Q3.txt", "DEMO24Q3.txt", *bad], ["primaryid"]
    )
    actual = index_files(raw_table(spark, "report_lines", file_lines(files)))
    expected = [("a/b/ASCII_2024Q3", "2024Q3", "DEMO")]
    assert collect_rows(actual.select("folder", "quarter_id", "file_kind")) == expected


def test_line_numbers_are_contiguous_across_file_splits(spark, configure, tmp_path):
    (tmp_path / "sub dir").mkdir()
    (tmp_path / "sub dir" / "a+b.txt").write_bytes(
        b"".join(b"%d\r\n" % n for n in range(1, 3001))
    )
    configure("spark.sql.files.maxPartitionBytes", "1000")
    lines = archive.scan_text_files(spark, str(tmp_path))
    assert_same_rows(
        lines, [("sub dir/a+b.txt", n, str(n), "other") for n in range(1, 3001)]
    )


def test_restore_preserves_content_and_prevents_path_traversal(spark, tmp_path):
    paths = [
        "plain/a.txt",
        "../../out.txt",
        "/root.txt",
        "_hidden//.b",
        "odd: *[é]+%41/c.gz",
    ]
    files = dict.fromkeys(paths, ["", "two é", "three\r", "fo\rur", "fi\nve", ""])
    lines = raw_table(spark, "report_lines", file_lines(files))
    restored = archive.restore_text_files(
        lines, f"{tmp_path}/in side", lines_per_piece=2
    )
    assert_same_rows(restored.drop("file_kind"), lines.drop("line_id"))
    assert [path.name for path in tmp_path.iterdir()] == ["in side"]
    assert len(list(tmp_path.glob("*/*/plain/a.txt*"))) == 3


def test_each_kind_is_parsed_once_and_quarantine_keeps_line_numbers(
    spark, tmp_path, as_if_large
):
    lines = [
        row | {"line_no": row["line_no"] ** 2 + 1}
        for row in make_messy_tables()["report_lines"]
    ]
    data_dir = write_tables(tmp_path, {"report_lines": lines})
    with stored_plans() as plans:
        JOBS["build_reports_from_files"](spark, data_dir, str(tmp_path))
    scans = re.findall(
        r"parquet \[uri.*line_text.*PartitionFilters: (.*?\])", "".join(plans)
    )
    kinds = [re.findall("DEMO|DRUG|OUTC|REAC", scan) for scan in scans]
    # Extracting the headers takes one extra scan with no partition filter on file kind.
    assert sorted(kinds) == [[], ["DEMO"], ["DRUG"], ["OUTC"], ["REAC"]]

    quarantined = read_table(spark, f"{tmp_path}/build_reports_from_files/quarantine")
    expected = [
        (row["file_path"], row["line_no"])
        for row in lines
        if row["line_text"] == "$" * 40
    ]
    assert_same_rows(quarantined.select("file_path", "line_no"), expected)


def test_date_filter_is_skipped_only_for_files_without_date_column(spark, tmp_path):
    files = {}
    for name, date_columns in (("undated", []), ("dated", ["event_dt"])):
        for kind, columns in REQUIRED_COLUMNS.items():
            lines = delimited(
                [*columns, *date_columns], [version(name, name, event_dt=None)]
            )
            files[f"{name}/ASCII_2024Q1/{kind}24Q1.txt"] = lines
    data_dir = write_tables(tmp_path, {"report_lines": file_lines(files)})
    reports = JOBS["build_reports_from_files"](spark, data_dir)
    assert collect_rows(reports.select("primaryid", "event_dt", "sex")) == [
        ("undated", None, None)
    ]


@pytest.mark.parametrize(
    ("job", "read", "n_lines"),
    [("read_report_files", read_table, 12), ("load_drug_files", read_partitions, 3)],
)
def test_malformed_lines_are_quarantined_once(
    spark, awkward_data, tmp_path, job, read, n_lines
):
    JOBS[job](spark, awkward_data, str(tmp_path))
    quarantined = read(spark, f"{tmp_path}/{job}/quarantine").select(
        "file_path", "line_no"
    )
    assert quarantined.count() == quarantined.distinct().count() == n_lines
