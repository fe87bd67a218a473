"""Tests for file landing, checksums and CSV parsing. All malformed lines are synthetic."""

import csv
import hashlib
import random
import re
import sys

import pytest
from pyspark.sql.types import StructType

from tests.builders import claim, delivery, build_delivery_rows, summary, create_tables
from tests.comparing import collect_sorted_rows
from twinledger import Store, Tables
from twinledger.functions.csv import parse_header, split_fields
from twinledger.jobs import ingest, intake
from twinledger.operators.csv_records import parse_lines
from twinledger.operators.frames import create_literal_df
from twinledger.sources import landing

ACCEPTED_LINES = {
    b"1.5,007, padded ,x": (" padded ", 7, 1.5, None),
    b'-0.07,-2147483648,"a, ""b""",\r': ('a, "b"', -2147483648, -0.07, None),
    b'"12","3","",': (None, 3, 12.0, None),
    b"10000000000000,,,": (None, None, 1e13, None),
    b"-%d.99,,," % (2**1024 - 2**970 - 1): (None, None, -sys.float_info.max, None),
    b',,5" disk,': ('5" disk', None, None, None),
    b'0000000000000000.10,0,"' + b'x""' * 50_000 + b'",': ('x"' * 50_000, 0, 0.1, None),
}
REJECTED_LINES = {
    b"1,1,caf\xe9,": "invalid_utf8",
    b'1,1,"open,': "unclosed_quote",
    b'1,1,x,"open""': "unclosed_quote",
    b"": "field_count",
    b"1,1,x,,": "field_count",
    **{
        f"{amount},1,x,".encode(): "bad_number"
        for amount in [
            "1.234",
            "1.",
            ".5",
            "1e3",
            "NaN",
            "-",
            '"1,0"',
            "9" * 400,
            2**1024 - 2**970,
        ]
    },
    **{
        f"1,{count},x,".encode(): "bad_number"
        for count in ["2147483648", "1.0", " 1", "+1", "١", "COUNT"]
    },
}


def test_parse_lines_accepts_valid_lines_and_reports_rejection_reasons(spark):
    files_df = create_literal_df(
        spark,
        "file_id bigint, names array<string>",
        [(1, ["AMOUNT", "COUNT", "NAME", "NAME"])],
    )
    lines_df = create_literal_df(
        spark,
        "file_id bigint, raw_line binary",
        [(1, line) for line in ACCEPTED_LINES | REJECTED_LINES],
    )
    parsed = parse_lines(
        lines_df,
        files_df,
        StructType.fromDDL("name string, count int, amount double, absent bigint"),
    )
    assert {
        bytes(row[-1]): row[:-1] for row in parsed.accepted("raw_line").collect()
    } == ACCEPTED_LINES
    assert {
        bytes(row.raw_line): row.reason for row in parsed.rejected().collect()
    } == REJECTED_LINES


def test_split_fields_matches_python_csv_reader(spark):
    rng = random.Random(3)
    tokens = ["a", "é", " ", "", '"b"', '"c,d"', '""', '"e""f"', '"g"h', 'i"j']
    lines = [",".join(rng.choices(tokens, k=rng.randrange(2, 6))) for _ in range(300)]
    fields_df = create_literal_df(
        spark, "text string", [[line] for line in lines]
    ).selectExpr(split_fields("text"))
    assert [row[0] for row in fields_df.collect()] == list(csv.reader(lines))


def test_parse_header_extracts_column_names(spark):
    headers = {
        b'\xef\xbb\xbf"A",b\r': ["A", "b"],
        b"A;B": ["A;B"],
        b"\xff\xfeA": [],
        b"\xef\xbb\xbf\r": [],
        b"": [],
        None: [],
    }
    names_df = create_literal_df(
        spark, "raw binary", [[header] for header in headers]
    ).selectExpr(parse_header("raw"))
    assert [row[0] for row in names_df.collect()] == list(headers.values())


@pytest.mark.parametrize("hashed_on_landing", [False, True])
def test_landing_preserves_bytes_and_line_numbers(
    spark, settings, tmp_path, hashed_on_landing
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "4000",
            "spark.sql.files.openCostInBytes": "10",
        }
    )
    contents = {
        "long.csv": b"".join(b"%d\n" % number for number in range(1, 5_000)),
        "marked (März) 100%+.csv": b"\xef\xbb\xbfA,B\r\n\r\n\ncaf\xe9\rx\n",
        "unfinished.csv": b"A\n1",
        "marked and unfinished.csv": b"\xef\xbb\xbfA",
        "blank.csv": b"\n",
        "empty.csv": b"",
    }
    source_dir = tmp_path / "old [1]"
    source_dir.mkdir()
    for name, content in (
        contents | {"read me.txt": b"ignored\n", "_Carrier_C.csv": b"A\n1\n"}
    ).items():
        (source_dir / name).write_bytes(content)
    store = Store(spark, tmp_path / "store")
    landing.land_folders(
        spark, {"old": str(source_dir)}, "lot", store.write, hashed_on_landing
    )
    assert collect_sorted_rows(
        store.read("hidden_files"), "file_name", "size_bytes"
    ) == [("_Carrier_C.csv", 4)]
    lines_df = landing.delivery_lines(
        store.read("landed_bytes"), store.read("landed_splits")
    )
    tables = Tables(
        spark,
        frames={
            "delivery_files": store.read("delivery_files"),
            "delivery_lines": lines_df,
        },
    )
    if hashed_on_landing:
        tables["landed_checksums"] = store.read("landed_checksums")

    expected = sorted(
        (name, len(content), hashlib.sha256(content).hexdigest())
        for name, content in contents.items()
    )
    assert (
        collect_sorted_rows(
            intake.file_inventory(spark, tables), "file_name", "size_bytes", "sha256"
        )
        == expected
    )
    landed_counts_df = landing.get_landed_line_counts(store.read("landed_splits"))
    assert collect_sorted_rows(
        landed_counts_df.where("lines > 0")
    ) == collect_sorted_rows(intake.line_counts(tables))
    long_file_df = lines_df.join(tables["delivery_files"], "file_id").where(
        "file_name = 'long.csv'"
    )
    assert collect_sorted_rows(long_file_df, "line_id", "raw_line") == [
        (number, b"%d" % number) for number in range(2, 5_000)
    ]


@pytest.fixture
def lots(spark):
    files = delivery([summary("A")], [claim("A", 1), claim("A", "T2")])
    files_without_2010 = {
        name: lines for name, lines in files.items() if "2010" not in name
    }
    undated_files = {
        "Beneficiary.csv": files["DE1_0_2008_Beneficiary.csv"],
        "notes.csv": [b"A", b"\xff"],
    }
    return create_tables(
        spark,
        **build_delivery_rows(
            {
                ("one", "old"): files,
                ("one", "new"): undated_files,
                ("two", "old"): files_without_2010,
            }
        ),
    )


def test_quality_gates_record_failure_reasons(spark, lots, tmp_path, caplog):
    intake.receive_deliveries(spark, lots, tmp_path)
    intake.schema_gate(spark, lots, tmp_path)
    assert caplog.messages == [
        "two halted: old summary files: found 2, need 3",
        "one: new claim files: found 0, need 1",
        "one halted: new/notes.csv: 1 lines are not valid UTF-8",
        "one: new/notes.csv: unknown layout",
    ]
    summary_df = Store(spark, tmp_path).read("gate_summary")
    assert collect_sorted_rows(summary_df) == [
        ("one", 6, 7, 4, 2, 1, False),
        ("two", 4, 4, 2, 2, 0, True),
    ]


def test_ingest_overwrites_tables_quarantines_bad_rows_and_warns(
    spark, lots, tmp_path, caplog
):
    for _ in range(2):
        ingest.ingest_claim_files(spark, lots, tmp_path)
    store = Store(spark, tmp_path)
    assert collect_sorted_rows(store.read("carrier_claims"), "clm_id") == [(1,), (1,)]
    assert (
        collect_sorted_rows(store.read("claim_quarantine"), "file_name", "reason")
        == [("Carrier_1.csv", "bad_number")] * 2
    )
    ingest.ingest_beneficiary_files(spark, lots, tmp_path)
    assert caplog.messages[-2:] == [
        "the new system has no readable summary file",
        "one: skipped summary file new/Beneficiary.csv: its name gives no summary_year",
    ]


def test_ingest_records_all_skipped_files_and_logs_table_location(
    spark, tmp_path, caplog
):
    backups = {f"Carrier_{number}.csv.bak": [b"A"] for number in range(150)}
    tables = create_tables(spark, **build_delivery_rows({("lot", "old"): backups}))
    ingest.ingest_claim_files(spark, tables, tmp_path)
    store = Store(spark, tmp_path)
    assert (
        collect_sorted_rows(store.read("skipped_claim_files"), "skip_reason")
        == [("its name does not end in .csv",)] * 150
    )
    assert caplog.messages[-1].endswith(
        f"all 150 notices are in {store.folder('skipped_claim_files').location}"
    )


def test_ingest_validates_each_line_once(spark, lots):
    plans, store = {}, Store(spark)

    def capture_plan_and_write(name, df):
        plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        return store.write(name, df)

    ingest.load_feeds(
        lots["delivery_files"],
        lots["delivery_lines"],
        [ingest.CLAIM_FEED],
        capture_plan_and_write,
    )
    assert [name for name, plan in plans.items() if "RLIKE" in plan] == ["quarantine"]


def test_fingerprints_cover_all_files_and_flag_duplicates(spark):
    files = {
        "a": [b"H", b"1", b"2"],
        "b": [b"H", b"2", b"1"],
        "c": [b"H", b"1", b"2", b"2"],
        "d": [b"H", b"12", b""],
    }
    files |= {"e": [b"2", b"1", b"H"], "f": [b"H"], "g": []}
    fingerprints_df = intake.file_fingerprints(
        spark, create_tables(spark, **build_delivery_rows({("lot", "old"): files}))
    )
    expected = [
        (name, len(lines[1:]), 1 if name == "b" else None)
        for name, lines in files.items()
    ]
    assert (
        collect_sorted_rows(
            fingerprints_df, "file_name", "row_count", "repeats_file_id"
        )
        == expected
    )


def test_files_are_checked_against_a_manifest(spark):
    files = {
        "a.csv": [b"H", b"1"],
        "b.csv": [b"H"],
        "c.csv": [b"H", b"1", b""],
        "d.csv": [],
    }
    manifest_rows = [("lot", "old", f"{name}.csv", 1) for name in "abce"]
    manifest_df = create_literal_df(
        spark,
        "delivery string, side string, file_name string, expected_rows bigint",
        manifest_rows,
    )
    result_df = intake.check_manifest(
        create_tables(spark, **build_delivery_rows({("lot", "old"): files})),
        manifest_df,
    )
    statuses = [
        status for _, status in collect_sorted_rows(result_df, "file_name", "status")
    ]
    assert statuses == [
        "as_announced",
        "too_short",
        "too_long",
        "not_announced",
        "not_delivered",
    ]


@pytest.mark.parametrize("names", [["A", "N", "B"], ["B", "N", "A"]])
def test_parse_lines_preserves_special_characters(spark, names):
    tokens = [
        "",
        "a",
        " ",
        "\t",
        "\r",
        "\\",
        '"',
        ",",
        "#",
        "\x00",
        "\x85",
        "\u2028",
        "\ufeff",
        "\uffff",
        "😀",
        "null",
    ]
    texts = [first + second for first in tokens for second in tokens]
    fields = [
        '"' + text.replace('"', '""') + '"' if set(text) & set('",') else text
        for text in texts
    ]
    rows = [
        (1, f"{field},{number},{field}\r".encode())
        for number, field in enumerate(fields)
    ]
    files_df = create_literal_df(
        spark, "file_id bigint, names array<string>", [(1, names)]
    )
    lines_df = create_literal_df(spark, "file_id bigint, raw_line binary", rows)
    accepted_df = parse_lines(
        lines_df, files_df, StructType.fromDDL("a string, n int, b string")
    ).accepted()
    assert collect_sorted_rows(accepted_df, "n", "a", "b") == [
        (number, text or None, text or None) for number, text in enumerate(texts)
    ]


def parse_with_python(raw_line: bytes) -> tuple | None:
    """Parse a (string, int, bigint, amount) line with Python's decoder and CSV reader; return None if invalid."""
    try:
        text = raw_line.decode().removesuffix("\r")
    except UnicodeDecodeError:
        return None
    # Append a sentinel to detect unclosed quotes, which would make it part of the quoted field.
    *fields, sentinel = next(csv.reader([f"{text},end"]))
    patterns = [".*", r"(-?[0-9]+)?", r"(-?[0-9]+)?", r"(-?[0-9]+(\.[0-9][0-9]?)?)?"]
    if (
        sentinel != "end"
        or len(fields) != 4
        or not all(map(re.fullmatch, patterns, fields))
    ):
        return None
    values = tuple(
        field_type(field) if field else None
        for field_type, field in zip((str, int, int, float), fields)
    )
    in_range = all(
        -(2**bits) <= (value or 0) < 2**bits
        for value, bits in zip(values[1:], (31, 63))
    )
    return values if in_range else None


def test_parse_lines_matches_python_parser_on_fuzzed_input(spark):
    rng = random.Random(9)
    valid_lines = [
        b"ab,2147483647,9223372036854775807,1.50",
        b'"a,""b",-2147483648,-9223372036854775808,-0.1',
        b",0,,12",
    ]
    invalid_utf8 = map(
        bytes.fromhex,
        ["c080", "e09fbf", "eda080", "f4908080", "f5808080", "e282", "80"],
    )
    mutations = [
        b"",
        *(character.encode() for character in ',"-. 0789é😀\ufffd'),
        *invalid_utf8,
    ]
    raw_lines = set()
    while len(raw_lines) < 5_000:
        line = rng.choice(valid_lines)
        for _ in range(rng.randrange(1, 4)):
            offset = rng.randrange(len(line) + 1)
            line = (
                line[:offset]
                + rng.choice(mutations)
                + line[offset + rng.randrange(2) :]
            )
        raw_lines.add(line + rng.choice([b"", b"\r"]))

    files_df = create_literal_df(
        spark, "file_id bigint, names array<string>", [(1, list("ABCD"))]
    )
    lines_df = create_literal_df(
        spark, "file_id bigint, raw_line binary", [(1, line) for line in raw_lines]
    )
    parsed = parse_lines(
        lines_df, files_df, StructType.fromDDL("a string, b int, c bigint, d double")
    )
    accepted = {
        bytes(row[-1]): row[:-1] for row in parsed.accepted("raw_line").collect()
    }
    assert accepted == {
        line: values for line in raw_lines if (values := parse_with_python(line))
    }
    assert len(accepted) > 100 and len(accepted) + parsed.rejected().count() == len(
        raw_lines
    )
