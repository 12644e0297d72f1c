"""Builders for small raw tables and files. All reports, participants and drugs are synthetic."""

import math
import random
import struct
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cohortrisk.plans.cohort import CONDITIONS
from cohortrisk.sources.report_files import FILE_COLUMNS
from cohortrisk.sources.tables import REPORT_TABLES, ReportTables

NAN = float("nan")
QUARTERS = ("2024Q1", "2024Q2", "2024Q3")

_SURVEY_COLUMNS = {
    "survey_demo": (
        "sddsrvyr riagendr ridageyr ridagemn ridreth3 ridexprg dmdhhsiz indfmpir wtint2yr wtmec2yr"
    ).split(),
    "survey_conditions": [
        *(condition.variable.lower() for condition in CONDITIONS),
        "mcq053",
    ],
    "survey_rx": ["rxq033", "rxq050"],
}
SCHEMAS = {
    **{
        f"report_{kind.lower()}": pa.schema(
            {"row_id": pa.int64()}
            | dict.fromkeys(["quarter_id", *columns], pa.string())
        )
        for kind, columns in FILE_COLUMNS.items()
    },
    **{
        name: pa.schema(
            {"row_id": pa.int64(), "seqn": pa.int64()}
            | dict.fromkeys(columns, pa.float64())
        )
        for name, columns in _SURVEY_COLUMNS.items()
    },
    "survey_design": pa.schema(
        dict.fromkeys(["row_id", "seqn", "sdmvstra", "sdmvpsu"], "int64")
    ),
    "report_lines": pa.schema(
        {
            "line_id": "int64",
            "file_path": "string",
            "line_no": "int64",
            "line_text": "string",
        }
    ),
    "survey_files": pa.schema({"file_path": pa.string(), "file_bytes": pa.binary()}),
}


def arrow_table(name: str, rows: Sequence[dict]) -> pa.Table:
    """Build a raw Arrow table, numbering rows in input order and null-filling omitted columns."""
    records = [
        {"row_id": i, "quarter_id": QUARTERS[0], **row} for i, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(records, SCHEMAS[name])


def raw_table(spark: SparkSession, name: str, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows))


def report_tables(spark: SparkSession, demo, drug, reac, outc=()) -> ReportTables:
    tables = zip(ReportTables._fields, (demo, drug, reac, outc), strict=True)
    return ReportTables(
        *(raw_table(spark, f"report_{kind}", rows) for kind, rows in tables)
    )


def write_tables(folder: Path, tables: dict[str, Sequence[dict]]) -> str:
    """Write all raw tables to Parquet in reverse row order. Omitted tables are written empty."""
    for name in SCHEMAS:
        table = arrow_table(name, tables.get(name, []))
        pq.write_table(table[::-1], folder / f"{name}.parquet")
    return str(folder)


def version(primaryid, caseid, caseversion="1", **overrides) -> dict:
    """Build a report version from defaults that pass every rule, then apply ``overrides``."""
    return {
        "primaryid": primaryid,
        "caseid": caseid,
        "caseversion": caseversion,
        "i_f_code": "I",
        "occp_cod": "MD",
        "event_dt": "2024",
        "rept_dt": "2024",
        "age": "30",
        "reporter_country": "US",
        "occr_country": "US",
        **overrides,
    }


def file_lines(files: dict[str, Sequence[str]]) -> list[dict]:
    """Convert text files to ``report_lines`` rows."""
    numbered = [
        (path, *line) for path, lines in files.items() for line in enumerate(lines, 1)
    ]
    return [
        {"line_id": line_id, "file_path": path, "line_no": line_no, "line_text": text}
        for line_id, (path, line_no, text) in enumerate(numbered)
    ]


def delimited(columns: Sequence[str], rows: Sequence[dict]) -> list[str]:
    """Serialize rows as dollar-delimited lines with a header."""

    def format_field(value: str | None) -> str:
        text = value or ""
        return (
            '"' + text.replace('"', '""') + '"' if "$" in text or '"' in text else text
        )

    return [
        "$".join(columns),
        *("$".join(format_field(row.get(c)) for c in columns) for row in rows),
    ]


def ibm_float(value: float | str | None) -> bytes:
    """Encode an 8-byte IBM float. ``None``, NaN and one-character codes become missing values."""
    if isinstance(value, str):
        return value.encode().ljust(8, b"\0")
    if value is None or math.isnan(value):
        return ibm_float(".")
    if value == 0:
        return bytes(8)
    exponent = math.ceil(math.frexp(value)[1] / 4)
    fraction = int(math.ldexp(abs(value), 56 - 4 * exponent))
    return bytes([128 * (value < 0) + 64 + exponent]) + fraction.to_bytes(7)


def transport_file(variables: Sequence, records: Sequence[Sequence]) -> bytes:
    """Build a SAS XPORT file. Each variable is a name or a (name, "number" | "text", size) tuple."""

    def pad_records(content: bytes) -> bytes:
        return content.ljust(math.ceil(len(content) / 80) * 80)

    def make_header(name: str, digits: str = "") -> bytes:
        return pad_records(
            f"HEADER RECORD*******{name:<8}HEADER RECORD!!!!!!!{digits:0<30}".encode()
        )

    def encode_value(value, kind: str, size: int) -> bytes:
        return (
            value.encode("latin-1").ljust(size)
            if kind == "text"
            else ibm_float(value)[:size]
        )

    layout = [(v, "number", 8) if isinstance(v, str) else v for v in variables]
    descriptors, offset = b"", 0
    for var_no, (name, kind, size) in enumerate(layout, 1):
        prefix = struct.pack(
            ">4h8s", 1 + (kind == "text"), 0, size, var_no, name.encode().ljust(8)
        )
        descriptors += (prefix.ljust(84) + struct.pack(">i", offset)).ljust(140, b"\0")
        offset += size
    data = b"".join(
        encode_value(value, kind, size)
        for record in records
        for value, (_, kind, size) in zip(record, layout, strict=True)
    )
    return b"".join(
        [
            make_header("LIBRARY"),
            b"SAS     SAS     SASLIB".ljust(160),
            make_header("MEMBER", "000000000000000001600000000140"),
            make_header("DSCRPTR"),
            b"SAS     TEST    SASDATA".ljust(160),
            make_header("NAMESTR", f"{len(layout):010d}"),
            pad_records(descriptors),
            make_header("OBS"),
            pad_records(data),
        ]
    )


# Deliberately messy synthetic values.
_DRUG_NAMES = (
    *(
        "Alphax",
        "ALPHAX.",
        "Betol AND Gammin",
        "betol&gammin",
        "Betol & Gammin",
        "Deltor/",
    ),
    *("Candelex", "Éta ½ mg\\ml", "???", "NA", "NAN", " ", None),
)
_ROUTES = ("Oral", "oral", "")
_DOSES = ('1 "big", $5', "a\\b\\", "two\nlines", " padded ", "N/A", "NONE", None)


def _make_messy_reports(rng: random.Random) -> dict[str, list[dict]]:
    def add_noise(default, *alternatives):
        return default if rng.random() < 0.9 else rng.choice(alternatives)

    def make_detail_row(**values) -> dict:
        key = (
            "hot"
            if rng.random() < 1 / 3
            else add_noise(str(rng.randrange(420)), None, "NA")
        )
        return {
            "primaryid": key,
            "caseid": key,
            "quarter_id": rng.choice(QUARTERS),
            **values,
        }

    def sample_drug_name() -> str | None:
        return rng.choice(
            ["Hotamex", rng.choice(_DRUG_NAMES), f"Rarol {rng.randrange(3000)}"]
        )

    demo = [version("hot", "hot")]
    demo += [
        version(
            add_noise(str(rng.randrange(400)), None, "null", "7"),
            rng.choice([None, str(rng.randrange(600)), str(rng.randrange(600))]),
            rng.choice(["1", "2", "02", "9", "10", "1.5", "v2", None]),
            quarter_id=rng.choice(QUARTERS),
            i_f_code=add_noise("I", "F", "i", None),
            occp_cod=add_noise("PH", "CN", "MD ", "OT", None),
            event_dt=add_noise("20240115", "202401", "20241", "2024-1-1", "abcd", ""),
            rept_dt=add_noise("2024", " 2024", "20249999", None),
            age=add_noise(
                str(rng.randrange(90)),
                "44.5",
                " 52",
                "5e1",
                "4d",
                "1e999",
                "900",
                "-300",
            ),
            age_cod=add_noise("YR", "MON", "DEC", "DY", "yr", "NA"),
            wt=add_noise(str(rng.randrange(50, 90)), ".5", "7000", "Infinity"),
            wt_cod=add_noise("KG", "LBS", None),
            sex=rng.choice(["F", "M", "nan"]),
            occr_country=add_noise("US", "CA", "us", "NA"),
        )
        for _ in range(900)
    ]
    drug = [
        make_detail_row(
            drugname=sample_drug_name(),
            route=rng.choice(_ROUTES),
            dose_vbm=rng.choice(_DOSES),
        )
        for _ in range(1800)
    ]
    reac = [
        make_detail_row(
            pt=add_noise(
                f"Term {int(rng.expovariate(0.03))}", "Rash, red", " Rash", "n/a"
            )
        )
        for _ in range(1500)
    ]
    outcome_codes = ["HO", "OT", "DE", "DE", "LT", "ho", "NOT KNOWN", None]
    outc = [make_detail_row(outc_cod=rng.choice(outcome_codes)) for _ in range(600)]
    for i, row in enumerate(demo):
        row["mfr_sndr"] = ["Firm A", "Firm B", None, "NA"][i % 4]
        row["mfr_num"] = ["same", f"N-{i % 250}", [" ", "null"][i % 2]][i % 3]
        row["auth_num"] = f"R-{i % 400}" if i % 5 == 0 else None
    for i, row in enumerate(drug):
        row["prod_ai"] = [
            None,
            "N/A",
            _DRUG_NAMES[i % len(_DRUG_NAMES)],
            f"A{i % 9}\\B{i % 7}",
        ][i % 4]
    return {
        "report_demo": demo,
        "report_drug": drug,
        "report_reac": reac,
        "report_outc": outc,
    }


def _make_messy_survey(rng: random.Random, n_people: int) -> dict[str, list[dict]]:
    def generate_responses(choices: dict[str, Sequence]) -> list[dict]:
        return [
            {"seqn": 1 if rng.random() < 1 / 3 else rng.randrange(n_people)}
            | {name: rng.choice(values) for name, values in choices.items()}
            for _ in range(n_people * 5 // 2)
        ]

    demo = {
        "ridageyr": [3, 17.9, 18, 44, 44.5, 45, 64, 80, NAN, None],
        "ridreth3": [6, 6, 6, 6, 1, 3, 5, NAN, None],
        "indfmpir": [0.1],
        "wtint2yr": [NAN, *(rng.lognormvariate(9, 1) for _ in range(99))],
    }
    conditions = dict.fromkeys(
        _SURVEY_COLUMNS["survey_conditions"], (1, 2, 2, 2, 7, NAN, None)
    )
    return {
        "survey_demo": generate_responses(demo),
        "survey_conditions": generate_responses(conditions),
        "survey_rx": generate_responses(
            {"rxq050": [0, 1, 2, 3, 4, 4.5, 5, 8, 99, NAN, None]}
        ),
    }


def to_source_layout(tables: dict[str, list[dict]]) -> dict[str, list[dict]]:
    """Return the report tables as stored in source files: ordered by quarter, without newlines."""
    return {
        name: [
            {
                column: value and value.replace("\n", " ")
                for column, value in row.items()
            }
            for quarter in QUARTERS
            for row in tables[name]
            if row.get("quarter_id") == quarter
        ]
        for name in REPORT_TABLES
    }


def _as_report_files(
    tables: dict[str, list[dict]], rng: random.Random
) -> dict[str, list[str]]:
    files = {}
    for quarter in QUARTERS:
        for kind, columns in FILE_COLUMNS.items():
            table = tables[f"report_{kind.lower()}"]
            rows = [row for row in table if row.get("quarter_id") == quarter]
            lines = delimited(rng.sample([*columns, "extra"], len(columns) + 1), rows)
            files[f"ASCII_{quarter}/{kind}{quarter[2:]}.txt"] = [
                *lines,
                "",
                "$",
                "$" * 40,
            ]
    return files | {
        "late/ASCII_2024Q1/DRUG24Q1.txt": ["drugname$route$drugname", "First$$Second"],
        "late/ASCII_2024Q1/REAC24Q1.txt": ["primaryid$pt"],
        "late/ASCII_2024Q1/DEMO24Q2.txt": ["primaryid", "1"],
        "README.txt": ["Not a report file"],
    }


def _make_messy_design(rng: random.Random, participants: Sequence[dict]) -> list[dict]:
    """Generate zero or more survey design rows per participant. Stratum 1 has a single cluster."""
    rows = []
    for participant in rng.choices(participants, k=2 * len(participants)):
        stratum = rng.choice([None, 1, 2, 2, 2, 3, 4, 5, 6])
        cluster = rng.choice([None, *range(1, (stratum or 1) + 1)])
        rows.append(
            {"seqn": participant["seqn"], "sdmvstra": stratum, "sdmvpsu": cluster}
        )
    return rows


def make_messy_tables(n_people: int = 300) -> dict[str, list[dict]]:
    """Generate all raw tables with nulls, bad values, duplicates and a hot key on 1/3 of rows."""
    rng = random.Random(7)
    tables = _make_messy_reports(rng) | _make_messy_survey(rng, n_people)
    file_specs = {
        "DEMO": ("survey_demo", ["SEQN", "RIDAGEYR", "RIDRETH3"]),
        "MCQ": (
            "survey_conditions",
            ["SEQN", *(condition.variable for condition in CONDITIONS)],
        ),
        "RXQ": ("survey_rx", ["RXQ050", "SEQN"]),
    }
    survey_files = []
    for file, (table, names) in file_specs.items():
        content = transport_file(
            names, [[row[n.lower()] for n in names] for row in tables[table]]
        )
        survey_files.append({"file_path": f"only/{file}.xpt", "file_bytes": content})
    lines = file_lines(_as_report_files(to_source_layout(tables), rng))
    design = _make_messy_design(rng, tables["survey_demo"])
    return tables | {
        "report_lines": lines,
        "survey_files": survey_files,
        "survey_design": design,
    }
