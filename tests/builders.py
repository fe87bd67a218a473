"""Test table builders. All people, codes, amounts and data errors are synthetic."""

from __future__ import annotations

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from twinledger import Tables, layout

SCHEMAS = {
    **{
        name: to_arrow_schema(layout.SUMMARY_SCHEMA)
        for name in layout.SUMMARY_TABLES.values()
    },
    **{
        name: to_arrow_schema(layout.CLAIM_SCHEMAS[side])
        for side, name in layout.CLAIM_TABLES.items()
    },
    "resent_claims": to_arrow_schema(layout.RESEND_SCHEMA),
    "delivery_lines": to_arrow_schema(layout.DELIVERY_LINE_SCHEMA),
    "delivery_files": pa.schema(
        {
            "file_id": "int64",
            "delivery": "string",
            "side": "string",
            "file_name": "string",
            "header_line": "binary",
        }
    ),
    "impact_notes": pa.schema(
        {"check_name": "string", "table_prefix": "string", "impact": "string"}
    ),
    "condition_codes": pa.schema({"flag_column": "string", "code_prefix": "string"}),
}
SUMMARY_COLUMNS = layout.SUMMARY_FILE_SCHEMA.names
CLAIM_COLUMNS = layout.CLAIM_SCHEMAS["old"].names


def summary(beneficiary: str | None, year: int = 2008, **overrides) -> dict:
    """Build a summary row that passes every check, then apply the overrides."""
    return {
        "desynpuf_id": beneficiary,
        "bene_birth_dt": 19400101,
        "bene_death_dt": 0,
        "bene_sex_ident_cd": 1,
        "bene_race_cd": 1,
        "bene_esrd_ind": "0",
        "sp_state_code": 5,
        "bene_county_cd": 100,
        **dict.fromkeys(layout.COVERAGE_MONTHS, 12),
        **dict.fromkeys(layout.CONDITION_FLAGS, 2),
        **dict.fromkeys(layout.SUMMARY_AMOUNTS, 0.0),
        "summary_year": year,
        **overrides,
    }


def claim(
    beneficiary: str | None,
    claim_id: int | str | None,
    day: int = 20080301,
    paid=10.0,
    **overrides,
) -> dict:
    """Build a valid claim row with one allowed line, then apply the overrides."""
    return {
        **dict.fromkeys(CLAIM_COLUMNS),
        **dict.fromkeys(layout.expand_numbered_columns(*layout.LINE_AMOUNTS), 0.0),
        "desynpuf_id": beneficiary,
        "clm_id": claim_id,
        "clm_from_dt": day,
        "clm_thru_dt": day,
        "icd9_dgns_cd_1": "4011",
        "prf_physn_npi_1": "0123456789",
        "tax_num_1": "012345678",
        "hcpcs_cd_1": "A1234",
        "line_nch_pmt_amt_1": paid,
        "line_alowd_chrg_amt_1": paid,
        "line_prcsg_ind_cd_1": "A",
        **overrides,
    }


def to_new_claims(claims: list[dict]) -> list[dict]:
    """Return the claims with their ids cast to strings, as in the new system."""
    return [
        row | {"clm_id": None if row["clm_id"] is None else str(row["clm_id"])}
        for row in claims
    ]


def create_tables(spark, **rows: list[dict]) -> Tables:
    return Tables(
        spark,
        frames={
            name: spark.createDataFrame(create_arrow_table(name, rows[name]))
            for name in rows
        },
    )


def create_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, SCHEMAS[name])


def write_tables(output_dir: Path, **rows: list[dict]) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in rows:
        pq.write_table(
            create_arrow_table(name, rows[name]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def csv_lines(columns: list[str], rows: list[dict]) -> list[bytes]:
    """Serialize the rows as CSV lines, starting with a header."""
    buffer = io.StringIO()
    records = [
        [name.upper() for name in columns],
        *([row[name] for name in columns] for row in rows),
    ]
    csv.writer(buffer, lineterminator="\n").writerows(records)
    return buffer.getvalue().encode().split(b"\n")[:-1]


def delivery(
    summaries: list[dict], claims: list[dict], suffix: str = ""
) -> dict[str, list[bytes]]:
    """Build one complete side of a delivery as {file name: lines}: three summary files and two claim files."""
    files = {
        f"DE1_0_{year}_Beneficiary{suffix}.csv": csv_lines(
            SUMMARY_COLUMNS, [row for row in summaries if row["summary_year"] == year]
        )
        for year in (2008, 2009, 2010)
    }
    return files | {
        f"Carrier_{part}{suffix}.csv": csv_lines(CLAIM_COLUMNS, claims[part::2])
        for part in (0, 1)
    }


def write_files(output_dir: Path, files: dict[str, list[bytes]]) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (output_dir / name).write_bytes(b"".join(line + b"\n" for line in lines))
    return str(output_dir)


def build_delivery_rows(
    deliveries: dict[tuple[str, str], dict[str, list[bytes]]],
) -> dict[str, list[dict]]:
    """Build `delivery_files` and `delivery_lines` rows from {(delivery, side): {file name: lines}}."""
    files, lines = [], []
    for (name, side), lines_by_file in deliveries.items():
        for file_name, content in lines_by_file.items():
            file = {
                "file_id": len(files) + 1,
                "delivery": name,
                "side": side,
                "file_name": file_name,
            }
            files.append(file | {"header_line": content[0] if content else None})
            for raw_line in content[1:]:
                lines.append(
                    {
                        "line_id": 100 * (len(lines) + 1),
                        "file_id": file["file_id"],
                        "raw_line": raw_line,
                    }
                )
    return {"delivery_files": files, "delivery_lines": lines[::-1]}


_IDS = [
    *(f"B{i:02d}" for i in range(25)),
    "b01",
    "B01 ",
    "ZZ1",
    "ZZ2",
    "zz3",
    "",
    'Bé,"\r\n',
    "😀",
    "ｚ",
    None,
]
_DATES = [
    20080229,
    20081231,
    20090229,
    20090615,
    20090615,
    20100101,
    20101301,
    19000229,
    20300101,
    0,
    -20090101,
    None,
]
_AMOUNTS = [
    0.0,
    -0.0,
    0.01,
    0.07,
    1.0,
    9.0,
    10.0,
    100.01,
    181.0,
    200.0,
    -35.5,
    2621.44,
    9_999_999_999.99,
    None,
]
_CODES = ["4011", "V55", "E6601", "0123456789", "012345678", None]
_CODES += [" 4011 ", "401.1", "4011\n", "", " ", "é11", "X" * 3000]
_INTEGERS = [1, 1, 2, 0, -1, 12, 13, 56, 57, None]


def _random_edge_case_value(rng: random.Random, field: pa.Field):
    if field.name == "desynpuf_id":
        return rng.choice(_IDS)
    if field.name.endswith("_dt"):
        return rng.choice(_DATES)
    if field.name.startswith(("line_prcsg_ind_cd", "bene_esrd_ind")):
        return rng.choice(["A", "A", "R", "S", "a", "Y", "Y", "y", "0", None])
    return rng.choice(
        {"double": _AMOUNTS, "string": _CODES, "int32": _INTEGERS}[str(field.type)]
    )


def _corrupt_row(rng: random.Random, table: str, row: dict, error_rate: float) -> dict:
    fields = (
        field
        for field in SCHEMAS[table]
        if field.name not in ("clm_id", "summary_year")
    )
    return row | {
        field.name: _random_edge_case_value(rng, field)
        for field in fields
        if rng.random() < error_rate
    }


def _simulate_faulty_migration(
    rng: random.Random, table: str, rows: list[dict]
) -> list[dict]:
    """Copy the rows, randomly dropping, duplicating or corrupting some of them."""
    copies = (row for row in rows for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 2])))
    return [
        _corrupt_row(rng, table, row, rng.choice([0, 0, 0.02, 0.2])) for row in copies
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all tables with nulls, duplicates and boundary values, plus a skewed key in each table pair."""
    rng = random.Random(seed)
    keys = [("B00", 2009)] * 60 + [
        (rng.choice(_IDS), rng.choice([2008, 2009, 2010, 2011])) for _ in range(120)
    ]
    summaries = [
        _corrupt_row(
            rng, "beneficiary_summary", summary(*key), rng.choice([0, 0.1, 0.5])
        )
        for key in keys
    ]
    claim_ids = [77] * 70 + [None] * 5 + [rng.randrange(-5, 150) for _ in range(135)]
    claims = [
        claim(rng.choice(_IDS), claim_id, rng.choice(_DATES), rng.choice(_AMOUNTS))
        for claim_id in claim_ids
    ]
    claims = [
        _corrupt_row(rng, "carrier_claims", row, rng.choice([0, 0.1, 0.4]))
        for row in claims
    ]
    new_summaries = _simulate_faulty_migration(rng, "beneficiary_summary", summaries)
    new_claims = to_new_claims(
        _simulate_faulty_migration(rng, "carrier_claims", claims)
    )
    for row in rng.sample(new_claims, 30):
        row["clm_id"] = rng.choice(
            [
                f"0{row['clm_id']}",
                f"{row['clm_id']}.0",
                f"T{rng.randrange(20)}",
                "",
                None,
            ]
        )

    messages = [
        {
            "resend_id": resend_id,
            "sent_at": datetime(2011, 3, 1, 23, 30)
            + timedelta(hours=rng.choice([0, 0, 1, 30])),
            "resend_kind": rng.choice(["replace", "replace", "void"]),
            **row,
        }
        for resend_id, row in enumerate(
            rng.sample(to_new_claims(claims) + new_claims, 80)
            + [claim("B01", "unheard of")]
        )
    ]
    old_files = delivery(summaries, claims)
    new_files = delivery(new_summaries, new_claims, "_v2")
    sample_files = delivery(summaries[-20:], claims[-20:])
    deliveries = {
        ("whole", "old"): old_files,
        ("whole", "new"): new_files,
        ("alone", "old"): sample_files
        | {
            "notes.csv": [b"A,B", b"1,2"],
            "Beneficiary_undated.csv": sample_files["Carrier_0.csv"],
        },
        ("short", "old"): dict(list(sample_files.items())[1:])
        | {"Carrier_empty.csv": []},
        ("garbled", "old"): sample_files,
        ("garbled", "new"): {
            "Carrier_0.csv": [*sample_files["Carrier_0.csv"], b"caf\xe9"],
            "Carrier_1.csv.bak": [b"\xff"],
        },
    }
    prefixes = {
        "401": "sp_chf",
        "4011": "sp_chf",
        "401.": "sp_copd",
        "": "sp_cncr",
        "V": "no_such_flag",
    }
    return {
        "beneficiary_summary": summaries,
        "new_beneficiary_summary": new_summaries,
        "carrier_claims": claims,
        "new_carrier_claims": new_claims,
        "resent_claims": messages + messages[:10],
        **build_delivery_rows(deliveries),
        "impact_notes": [
            {
                "check_name": "keys_missing_in_new",
                "table_prefix": "",
                "impact": "😀" * 130,
            },
            {
                "check_name": "keys_missing_in_new",
                "table_prefix": "carrier",
                "impact": "Claims go unpaid.",
            },
            {
                "check_name": "keys_extra_in_new",
                "table_prefix": "carrier",
                "impact": "Claims are paid twice.",
            },
        ],
        "condition_codes": [
            {"flag_column": flag, "code_prefix": prefix}
            for prefix, flag in prefixes.items()
        ],
    }
