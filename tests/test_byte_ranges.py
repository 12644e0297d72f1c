"""Tests for reading a large file in parallel by byte range. All data is synthetic."""

import bz2
import csv
import gzip
import io
import random
import zlib

import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortrisk.errors import InputError
from cohortrisk.plans.survey_batches import read_survey_file
from cohortrisk.sources import direct, xport
from cohortrisk.sources.archive import scan_binary_files
from cohortrisk.sources.csv import scan_csv
from cohortrisk.sources.csv_bytes import CsvFile
from cohortrisk.sources.transport import (
    split_files,
    decode_numbers,
    decode_values,
    describe_files,
)
from tests.builders import ibm_float, raw_table, transport_file
from tests.support import (
    assert_same_rows,
    max_partition_size,
    simulate_executor_loss,
    physical_plan,
    collect_rows,
)

SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"


def make_multiline_csv(n_rows: int, line_end: str = "\n") -> tuple[list[tuple], bytes]:
    """Return rows with CSV-like text fields, and their CSV bytes. One field spans many splits."""
    rng = random.Random(31)
    buffer = io.StringIO(newline=line_end)
    fragments = ["\n", '"', '""', ",", "é", "7,0.5,x\n", '\n"', "n,x,note\n"]
    rows = [
        (i, i / 4, "<" + "".join(rng.choices(fragments, k=i % 7)))
        for i in range(n_rows)
    ]
    rows[n_rows // 2] = (-1, 0.5, "1,2.5,plain\n" * (n_rows // 4))
    csv.writer(buffer, lineterminator="\n").writerows([("n", "x", "note"), *rows])
    return rows, buffer.getvalue().encode()


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.text('a,""\n', max_size=40),
    st.integers(1, 12),
    st.sampled_from(["\n", "\r\n", "\r"]),
)
def test_split_read_matches_sequential_read_for_any_split_size(text, size, line_end):
    content = text.replace("\n", line_end).encode()
    file, in_quotes, records = CsvFile(pa.BufferReader(content), None), False, []
    for start in range(0, len(content), size):
        end = min(start + size, len(content))
        records += [
            rec.as_py()
            for chunk in file.records(start, end, in_quotes)
            for rec in chunk
        ]
        odd_quotes, resets_state = file.parity(start, end)
        in_quotes = odd_quotes if resets_state else in_quotes != odd_quotes
    actual = [[*csv.reader(io.StringIO(record.decode()))] for record in records]
    assert actual == [[row] for row in csv.reader(io.StringIO(text)) if row]


def test_records_stay_intact_across_chunk_boundaries():
    records = [
        b'1,"' + b"line\n" * n_lines + b'"' for n_lines in (1, 2_000_000, 0, 900_000, 3)
    ]
    content = b"\n".join(records)
    chunks = CsvFile(pa.BufferReader(content), None).records(0, len(content), False)
    assert [rec.as_py() for chunk in chunks for rec in chunk] == records


@pytest.mark.parametrize(("line_end", "mark"), [("\n", b""), ("\r\n", b"\xef\xbb\xbf")])
def test_multiline_csv_is_read_in_parallel(spark, tmp_path, configure, line_end, mark):
    rows, content = make_multiline_csv(3000, line_end)
    path = tmp_path / "100% one + only.csv"
    path.write_bytes(
        mark + content + f'{line_end}9,1,5" nail{line_end}9,2,"a"'.encode()
    )
    rows += [(9, 1.0, '5" nail'), (9, 2.0, "a")]
    unsplit_df = scan_csv(spark, str(path))
    assert max_partition_size(unsplit_df) == len(rows)
    configure(SPLIT_BYTES, "3000")
    split_df = scan_csv(spark, str(path))
    assert max_partition_size(split_df) < len(rows) / 10
    assert (
        "Exchange" not in physical_plan(split_df)
        and split_df.dtypes == unsplit_df.dtypes
    )
    assert_same_rows(split_df, rows)
    assert_same_rows(unsplit_df, rows)
    assert pd.read_csv(path).n.tolist() == [row[0] for row in rows]


def test_reads_mix_of_large_small_and_compressed_files(
    spark, tmp_path, configure, monkeypatch
):
    configure(SPLIT_BYTES, "2000")
    (large_rows, large), (small_rows, small) = make_multiline_csv(
        800
    ), make_multiline_csv(8)
    files = {
        "a.csv": large,
        "b.csv": large,
        "c.csv": small,
        "d.csv.gz": gzip.compress(large, 0),
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    schema = "n int, x double, note string"
    assert_same_rows(
        scan_csv(spark, str(tmp_path), schema), large_rows * 3 + small_rows
    )
    monkeypatch.setattr(direct, "reaches", lambda path: False)
    assert_same_rows(
        scan_csv(spark, f"{tmp_path}/*.csv", schema), large_rows * 2 + small_rows
    )


COMPRESSORS = {
    "gz": lambda content: gzip.compress(content[:5000]) + gzip.compress(content[5000:]),
    "bz2": bz2.compress,
}


@pytest.mark.parametrize("ending", COMPRESSORS)
def test_compressed_file_is_parsed_in_parallel(spark, tmp_path, configure, ending):
    configure(SPLIT_BYTES, "5000")
    rows, content = make_multiline_csv(3000)
    (tmp_path / f"in.csv.{ending}").write_bytes(COMPRESSORS[ending](content))
    df = scan_csv(spark, str(tmp_path))
    simulate_executor_loss(spark)
    assert max_partition_size(df) < len(rows) / 10
    assert_same_rows(df, rows)


def test_falls_back_to_spark_when_tasks_cannot_decompress(
    spark, tmp_path, configure, monkeypatch
):
    configure(SPLIT_BYTES, "1000")
    rows, content = make_multiline_csv(800)
    (tmp_path / "a.csv.deflate").write_bytes(zlib.compress(content))
    assert_same_rows(scan_csv(spark, str(tmp_path)), rows)
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(content))
    monkeypatch.setattr(direct, "reaches", lambda path: str(tmp_path) in path)
    assert_same_rows(scan_csv(spark, str(tmp_path)), rows * 2)


@pytest.mark.parametrize("split", ["1MB", "1000"])
@pytest.mark.parametrize(
    ("header", "names"),
    [(",a,b", ["Unnamed: 0", "a", "b"]), ("a,A,a", ["a", "A.1", "a.2"])],
)
def test_blank_and_duplicate_column_names_are_made_unique(
    spark, tmp_path, configure, split, header, names
):
    configure(SPLIT_BYTES, split)
    rows = [(f"row {i}", i, i / 2) for i in range(300)]
    lines = [header, *(",".join(map(str, row)) for row in rows)]
    (tmp_path / "large.csv").write_text("\n".join(lines))
    (tmp_path / "small.csv").write_text("\n".join(lines[:3]))
    df = scan_csv(spark, str(tmp_path))
    assert df.columns == names
    assert_same_rows(df, rows + rows[:2])


def test_rejects_missing_or_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("")
    with pytest.raises(InputError, match="has no header"):
        scan_csv(spark, str(tmp_path))
    (tmp_path / "a.csv").write_text(",a,b\nx,1,2\n")
    (tmp_path / "b.csv").write_text(",b,a\nx,2,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        scan_csv(spark, str(tmp_path))


def test_split_read_fails_on_malformed_record_or_header_mismatch(
    spark, tmp_path, configure
):
    configure(SPLIT_BYTES, "500")
    (tmp_path / "in.csv").write_text("a,b\n" + "1,2\n" * 400 + "1,2,3\n")
    with pytest.raises(Exception, match="MALFORMED"):
        scan_csv(spark, str(tmp_path), "a int, b int").collect()
    (tmp_path / "in.csv").write_text("a,b\n" + "1,2\n" * 400)
    with pytest.raises(Exception, match="The header of"):
        scan_csv(spark, str(tmp_path), "b int, a int").collect()


def test_transport_file_is_read_in_parallel(spark, tmp_path, configure):
    variables = ["SEQN", ("SITE", "text", 5), ("RXQ050", "number", 4)]
    files = {
        "a/100% + large.xpt": transport_file(
            variables, [[n, "é", n % 9] for n in range(4000)]
        ),
        "blank end.xpt": transport_file(
            variables[1:2], [["x"], [""], ["y"], *[[""]] * 30_000]
        ),
        "small.xpt": transport_file(["A"], [[1]]),
        "damaged.xpt": b"junk" * 2000,
    }
    (tmp_path / "a").mkdir()
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    rows = [
        {"file_path": name, "file_bytes": content} for name, content in files.items()
    ]
    unsplit_df = raw_table(spark, "survey_files", rows)

    configure(SPLIT_BYTES, "7000")
    scanned_df = scan_binary_files(spark, str(tmp_path))
    assert collect_rows(
        scanned_df.where("file_bytes IS NOT NULL").select("file_path")
    ) == [("small.xpt",)]
    assert_same_rows(describe_files(scanned_df), describe_files(unsplit_df))
    assert_same_rows(
        decode_values(scanned_df, block_bytes=100), decode_values(unsplit_df)
    )
    survey_df = read_survey_file(spark, f"{tmp_path}/a/100% + large.xpt", "survey_rx")
    assert max_partition_size(survey_df) < 500
    assert_same_rows(
        survey_df.select("row_id", "seqn"), [(n + 1, n) for n in range(4000)]
    )


def test_decodes_only_selected_variables():
    layout = ["A", ("SITE", "text", 5), ("B", "number", 3)]
    content = transport_file(layout, [[n, "north", -n] for n in range(5)])
    variables, start, _ = xport.read_header(pa.BufferReader(content))
    numbers = xport.decode_numbers(content[start:], variables, [2, 0])
    assert numbers.tolist() == [[0, -1, -2, -3, -4], [0, 1, 2, 3, 4]]
    assert xport.decode_numbers(content[start:], variables, []).shape == (0, 5)


def test_reads_transport_file_larger_than_2gb(spark, tmp_path):
    width, n_records = 32_000, 70_000
    header = transport_file(["SEQN", ("FILLER", "number", width - 8)], [])
    # The file is sparse: all records but the last are zeros that use no disk space.
    with (tmp_path / "huge.xpt").open("wb") as file:
        file.write(header)
        file.seek(len(header) + width * (n_records - 1))
        file.write(ibm_float(7).ljust(width, b"\0"))
    files = scan_binary_files(spark, str(tmp_path))
    assert split_files(files).where(F.col("end") > 2**31).count() >= 1
    actual = (
        decode_numbers(files, ["SEQN"])
        .groupBy("seqn")
        .agg(F.count("*"), F.max("record_no"))
    )
    assert_same_rows(actual, [(0.0, n_records - 1, n_records - 1), (7.0, 1, n_records)])


def test_converts_hadoop_paths_to_arrow_uris():
    assert direct.to_arrow_uri("s3a://bucket/a b%") == "s3://bucket/a%20b%25"
    assert direct.reaches("file:/anywhere") and not direct.reaches("nofs://store/in")
