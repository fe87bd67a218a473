"""The claims data model: table names, column groups, schemas and comparison specs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from twinledger.operators.pairing import PairSpec

SIDES = ("old", "new")
SUMMARY_TABLES = {"old": "beneficiary_summary", "new": "new_beneficiary_summary"}
CLAIM_TABLES = {"old": "carrier_claims", "new": "new_carrier_claims"}
SYSTEM_TABLES = (*SUMMARY_TABLES.values(), *CLAIM_TABLES.values())

# Beneficiary ids with this prefix are test records.
FABRICATED_PREFIX = "ZZ"

# Summary table columns. The table has one row per beneficiary and year.
COVERAGE_MONTHS = (
    "bene_hi_cvrage_tot_mons",
    "bene_smi_cvrage_tot_mons",
    "bene_hmo_cvrage_tot_mons",
    "plan_cvrg_mos_num",
)
CONDITION_FLAGS = (
    "sp_alzhdmta",
    "sp_chf",
    "sp_chrnkidn",
    "sp_cncr",
    "sp_copd",
    "sp_depressn",
    "sp_diabetes",
    "sp_ischmcht",
    "sp_osteoprs",
    "sp_ra_oa",
    "sp_strketia",
)
SERVICES = ("ip", "op", "car")
PAYERS = ("medreimb", "benres", "pppymt")
SUMMARY_AMOUNTS = tuple(
    f"{payer}_{service}" for service in SERVICES for payer in PAYERS
)
REIMBURSEMENTS = tuple(f"medreimb_{service}" for service in SERVICES)
CARRIER_AMOUNTS = tuple(f"{payer}_car" for payer in PAYERS)
SUMMARY_DATES = ("bene_birth_dt", "bene_death_dt")

# Valid values for summary columns; ranges are inclusive.
SEX_CODES = (1, 2)
RACE_CODES = (1, 2, 3, 5)
MONTHS_RANGE = (0, 12)
STATE_RANGE = (1, 56)

# Fields that determine whether a beneficiary-year was migrated correctly, mapped to their class.
FIELD_CLASSES = {
    **dict.fromkeys(SUMMARY_AMOUNTS, "financial"),
    **dict.fromkeys(
        ("bene_sex_ident_cd", "bene_race_cd", *SUMMARY_DATES), "demographic"
    ),
    **dict.fromkeys(CONDITION_FLAGS, "clinical"),
}
TRACKED_FIELDS = tuple(FIELD_CLASSES)

# Claim table columns. A claim has up to 13 lines; line i is stored in the ten columns with suffix _i.
MAX_CLAIM_LINES = 13
CLAIM_DATES = ("clm_from_dt", "clm_thru_dt")
PROVIDER = "prf_physn_npi"
TAX_NUMBER = "tax_num"
PROCEDURE = "hcpcs_cd"
PAYMENT = "line_nch_pmt_amt"
DEDUCTIBLE = "line_bene_ptb_ddctbl_amt"
PRIMARY_PAYER = "line_bene_prmry_pyr_pd_amt"
COINSURANCE = "line_coinsrnc_amt"
ALLOWED = "line_alowd_chrg_amt"
INDICATOR = "line_prcsg_ind_cd"
LINE_DIAGNOSIS = "line_icd9_dgns_cd"
LINE_AMOUNTS = (PAYMENT, DEDUCTIBLE, PRIMARY_PAYER, COINSURANCE, ALLOWED)
LINE_FIELDS = (
    PROVIDER,
    TAX_NUMBER,
    PROCEDURE,
    *LINE_AMOUNTS,
    INDICATOR,
    LINE_DIAGNOSIS,
)


def expand_numbered_columns(
    *fields: str, upto: int = MAX_CLAIM_LINES
) -> tuple[str, ...]:
    """Return the column names `<field>_1` to `<field>_<upto>`, ordered by field and then by suffix."""
    return tuple(
        f"{field}_{suffix}" for field in fields for suffix in range(1, upto + 1)
    )


DIAGNOSES = expand_numbered_columns("icd9_dgns_cd", upto=8)
PAYMENTS = expand_numbered_columns(PAYMENT)
FIRST_PAYMENT = PAYMENTS[0]
TRACKED_CLAIM_AMOUNTS = (
    *expand_numbered_columns(PAYMENT, upto=5),
    *expand_numbered_columns(DEDUCTIBLE, COINSURANCE, ALLOWED, upto=2),
)
REQUIRED_CLAIM_FIELDS = ("icd9_dgns_cd_1", "prf_physn_npi_1")

# Regex patterns that a valid code must match in full.
DIAGNOSIS_FORMAT = "[A-Za-z0-9]{3,5}"
PROVIDER_FORMAT = "[0-9]{10}"
PROCEDURE_FORMAT = "[A-Za-z0-9]{5}"
TAX_NUMBER_FORMAT = "[0-9]{9}"


def _build_schema(*column_groups: tuple[Iterable[str], DataType]) -> StructType:
    return StructType(
        [
            StructField(name, data_type)
            for names, data_type in column_groups
            for name in names
        ]
    )


def _build_claim_schema(id_type: DataType) -> StructType:
    return _build_schema(
        (["desynpuf_id"], StringType()),
        (["clm_id"], id_type),
        (CLAIM_DATES, LongType()),
        (DIAGNOSES, StringType()),
        *(
            (
                expand_numbered_columns(field),
                DoubleType() if field in LINE_AMOUNTS else StringType(),
            )
            for field in LINE_FIELDS
        ),
    )


SUMMARY_FILE_SCHEMA = _build_schema(
    (["desynpuf_id"], StringType()),
    (SUMMARY_DATES, LongType()),
    (["bene_sex_ident_cd", "bene_race_cd"], IntegerType()),
    (["bene_esrd_ind"], StringType()),
    (
        ["sp_state_code", "bene_county_cd", *COVERAGE_MONTHS, *CONDITION_FLAGS],
        IntegerType(),
    ),
    (SUMMARY_AMOUNTS, DoubleType()),
)
SUMMARY_SCHEMA = StructType(
    [*SUMMARY_FILE_SCHEMA, StructField("summary_year", IntegerType())]
)
CLAIM_SCHEMAS = {
    "old": _build_claim_schema(LongType()),
    "new": _build_claim_schema(StringType()),
}
OLD_SCHEMAS = {
    SUMMARY_TABLES["old"]: SUMMARY_SCHEMA,
    CLAIM_TABLES["old"]: CLAIM_SCHEMAS["old"],
}
RESEND_SCHEMA = StructType(
    [
        StructField("resend_id", LongType()),
        StructField("sent_at", TimestampNTZType()),
        StructField("resend_kind", StringType()),
        *CLAIM_SCHEMAS["new"],
    ]
)
DELIVERY_LINE_SCHEMA = _build_schema(
    (["line_id", "file_id"], LongType()), (["raw_line"], BinaryType())
)

SUMMARY_PAIR = PairSpec(
    old_table=SUMMARY_TABLES["old"],
    new_table=SUMMARY_TABLES["new"],
    keys=("desynpuf_id", "summary_year"),
    compared=tuple(
        name for name in SUMMARY_FILE_SCHEMA.names[1:] if name not in SUMMARY_AMOUNTS
    ),
    amounts=SUMMARY_AMOUNTS,
)
CLAIM_PAIR = PairSpec(
    old_table=CLAIM_TABLES["old"],
    new_table=CLAIM_TABLES["new"],
    keys=("clm_id",),
    compared=(
        "desynpuf_id",
        *CLAIM_DATES,
        *DIAGNOSES,
        *expand_numbered_columns(PROCEDURE),
        *expand_numbered_columns(
            PROVIDER, TAX_NUMBER, INDICATOR, LINE_DIAGNOSIS, upto=5
        ),
    ),
    amounts=(
        *expand_numbered_columns(PAYMENT, DEDUCTIBLE, upto=5),
        *expand_numbered_columns(PRIMARY_PAYER, upto=3),
        *expand_numbered_columns(COINSURANCE, ALLOWED, upto=5),
    ),
)
TABLE_PAIRS = (SUMMARY_PAIR, CLAIM_PAIR)
