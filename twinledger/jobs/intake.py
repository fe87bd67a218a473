"""Pre-ingestion validation and audit trail for delivered files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from twinledger import layout
from twinledger.functions.csv import parse_header, is_utf8, decode_line
from twinledger.functions.digests import fingerprint, row_digest
from twinledger.functions.numbers import rounded_ratio
from twinledger.functions.sql import (
    array_of,
    case_value,
    case_when,
    literal,
    named_columns,
    int_flag,
    sum_or_zero,
)
from twinledger.operators.checksums import compute_checksums_from_lines
from twinledger.operators.frames import sum_by, get_top_rows, union_all
from twinledger.sources.landing import get_landed_line_counts
from twinledger.sources.store import Store
from twinledger.sources.tables import Source, Tables, open_tables, reusable_result

logger = logging.getLogger(__name__)

IS_CSV = "endswith(file_name, '.csv')"
# File name predicate for each file kind, and the minimum number of each the old system must deliver.
FILE_KINDS = {
    "summary": "contains(file_name, 'Beneficiary')",
    "claim": "contains(file_name, 'Carrier')",
}
REQUIRED_OLD_FILES = {"summary": 3, "claim": 2}
# Expected header columns per file type, and the minimum number that must match to infer that type.
EXPECTED_COLUMNS = {
    "beneficiary": layout.SUMMARY_FILE_SCHEMA.names,
    "carrier_claims": [
        "desynpuf_id",
        "clm_id",
        *layout.CLAIM_DATES,
        *layout.DIAGNOSES,
        *layout.expand_numbered_columns(
            layout.PROCEDURE, layout.INDICATOR, *layout.LINE_AMOUNTS, upto=1
        ),
    ],
}
MIN_MATCHING_COLUMNS = {"beneficiary": 20, "carrier_claims": 10}
# Maximum messages logged per table. If exceeded, a final message gives the total count and the table's location.
MAX_LOGGED_NOTICES = 100


def receive_deliveries(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Count each delivery's files by kind and side, and halt deliveries that lack required old-system files.

    The stored table also includes the halt reason. An incomplete new side only produces a warning.
    """
    store = Store(spark, output_dir)
    receipts_df = open_tables(spark, source).keep(store, delivery_receipts)
    for message in notices(store, delivery_receipts.name, receipts_df):
        logger.warning(message)
    return receipts_df.drop("halt_reason", "warning")


def schema_gate(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Validate each CSV file's encoding and header, storing the results with reasons and a summary per delivery.

    An invalid file halts its delivery; an unknown layout or missing columns only produce a warning.
    """
    tables = open_tables(spark, source)
    store = Store(spark, output_dir)
    checks_df = tables.keep(store, file_checks)
    tables.keep(store, gate_summary)
    for message in notices(store, file_checks.name, checks_df):
        logger.warning(message)
    return checks_df.drop("delivery", "side", "file_name", "halt_reason", "warning")


def schema_gate_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return each delivery's valid, total and per-type CSV file counts, and whether it passed schema validation."""
    return gate_summary(open_tables(spark, source))


def file_inventory(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write an audit trail of the delivered CSV files: size, SHA-256 checksum and row count."""
    return open_tables(spark, source).keep(Store(spark, output_dir), inventory)


def file_fingerprints(spark: SparkSession, source: Source) -> DataFrame:
    """Compute an order-independent fingerprint of each file's lines and flag duplicates of earlier files.

    The fingerprint includes the header, and empty files still get a row. Unlike a SHA-256 checksum,
    it is computed in parallel within a file, so it scales to files of any size.
    """
    tables = open_tables(spark, source)
    lines_df = union_all(
        [
            tables["delivery_lines"],
            tables["delivery_files"].select("file_id", "header_line"),
        ]
    )
    digests_df = lines_df.select(
        "file_id",
        "line_id",
        *named_columns(digest=row_digest(["header_line", "raw_line"])),
    )
    fingerprints_df = digests_df.groupBy("file_id").agg(
        *named_columns(row_count="count(line_id)", fingerprint=fingerprint("digest"))
    )
    files_df = (
        tables["delivery_files"]
        .select("file_id", "delivery", "side", "file_name")
        .join(fingerprints_df, "file_id")
    )
    return files_df.selectExpr(
        "*",
        "nullif(min(file_id) OVER (PARTITION BY fingerprint), file_id) AS repeats_file_id",
    )


def file_previews(spark: SparkSession, source: Source, lines: int = 3) -> DataFrame:
    """Return the first data lines of each CSV file for inspection. Lines that cannot be decoded are null."""
    tables = open_tables(spark, source)
    preview_df = get_top_rows(
        tables["delivery_lines"], lines, "line_id", by=["file_id"]
    )
    files_df = tables["delivery_files"].where(IS_CSV)
    return preview_df.join(files_df, "file_id").select(
        "file_id", "place", "file_name", *named_columns(line=decode_line("raw_line"))
    )


def file_pair_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Check that each old CSV file and its matching new file have the same row count and column names.

    The match is the first new file in the delivery whose name contains the old name without '.csv'.
    """
    tables = open_tables(spark, source)
    files_df = tables["delivery_files"]
    stems_df = files_df.where(f"side = 'old' AND {IS_CSV}").selectExpr(
        "delivery",
        "file_id AS old_file_id",
        "left(file_name, length(file_name) - 4) AS stem",
    )
    # Explode the new file names into substrings so 'contains' becomes an equi-join, avoiding a cross join of files.
    stem_lengths_df = stems_df.selectExpr(
        "delivery", "length(stem) AS stem_length"
    ).distinct()
    candidates_df = (
        files_df.where("side = 'new'")
        .join(stem_lengths_df, "delivery")
        .selectExpr(
            "*",
            "explode(sequence(1, greatest(length(file_name) - stem_length + 1, 1))) AS start",
        )
        .groupBy(
            "delivery", *named_columns(stem="substring(file_name, start, stem_length)")
        )
        .agg(*named_columns(new_file_id="min(file_id)"))
    )
    file_metadata_df = files_df.join(line_counts(tables), "file_id", "left").selectExpr(
        "file_id",
        "coalesce(lines, 0)",
        f"sort_array(array_distinct({parse_header('header_line')}))",
    )
    pairs_df = stems_df.join(candidates_df, ["delivery", "stem"], "left")
    for side in layout.SIDES:
        pairs_df = pairs_df.join(
            file_metadata_df.toDF(f"{side}_file_id", f"{side}_rows", f"{side}_names"),
            f"{side}_file_id",
            "left",
        )
    return pairs_df.select(
        "old_file_id",
        "new_file_id",
        "old_rows",
        "new_rows",
        *named_columns(
            rows_match="old_rows <=> new_rows", headers_match="old_names <=> new_names"
        ),
    )


def check_manifest(tables: Tables, manifest_df: DataFrame) -> DataFrame:
    """Reconcile CSV row counts with the sender's manifest (`delivery`, `side`, `file_name`, `expected_rows`)."""
    join_keys = ["delivery", "side", "file_name"]
    delivered_df = (
        tables["delivery_files"]
        .where(IS_CSV)
        .join(line_counts(tables), "file_id", "left")
    )
    status_conditions = {
        "not_delivered": "row_count IS NULL",
        "not_announced": "expected_rows IS NULL",
        "too_short": "row_count < expected_rows",
        "too_long": "row_count > expected_rows",
    }
    joined_df = manifest_df.join(
        delivered_df.selectExpr(*join_keys, "coalesce(lines, 0) AS row_count"),
        join_keys,
        "full",
    )
    return joined_df.select(
        *join_keys,
        "expected_rows",
        "row_count",
        *named_columns(status=case_when(status_conditions, "as_announced")),
    )


@reusable_result("line_counts")
def line_counts(tables: Tables) -> DataFrame:
    """Count total `lines` and `bad` (non-UTF-8) lines for each file that has data lines.

    The completeness and schema checks share this single scan.
    """
    if "landed_splits" in tables:
        return get_landed_line_counts(tables["landed_splits"])
    return sum_by(
        tables["delivery_lines"],
        ["file_id"],
        {"lines": "1", "bad": int_flag(f"NOT {is_utf8('raw_line')}")},
    )


@reusable_result("delivery_receipts")
def delivery_receipts(tables: Tables) -> DataFrame:
    """Return each delivery's file counts, completeness `status`, and any `halt_reason` or `warning`."""
    side_filters = {"old": f"side = 'old' AND {IS_CSV}", "new": "side = 'new'"}
    count_exprs = {
        f"{side}_{kind}_files": f"count_if({side_filters[side]} AND {kind_filter})"
        for side in layout.SIDES
        for kind, kind_filter in FILE_KINDS.items()
    }
    count_exprs |= {
        "csv_files": f"count_if({IS_CSV})",
        "csv_lines": sum_or_zero("lines", IS_CSV),
    }
    files_df = tables["delivery_files"].join(line_counts(tables), "file_id", "left")
    deliveries_df = files_df.groupBy("delivery").agg(
        *named_columns(**count_exprs, has_new_side="max(side = 'new')")
    )

    def build_missing_files_message(side: str, required_counts: dict[str, int]) -> str:
        clauses = {}
        for kind, min_count in required_counts.items():
            count_column = f"{side}_{kind}_files"
            clauses[f"{count_column} < {min_count}"] = (
                f"'{side} {kind} files: found ', {count_column}, ', need {min_count}'"
            )
        return _build_message(clauses)

    status_conditions = {
        "halted": "halt_reason IS NOT NULL",
        "old_only": "NOT has_new_side",
        "new_incomplete": "warning IS NOT NULL",
    }
    return deliveries_df.selectExpr(
        "*",
        f"{build_missing_files_message('old', REQUIRED_OLD_FILES)} AS halt_reason",
        f"if(has_new_side, {build_missing_files_message('new', dict.fromkeys(FILE_KINDS, 1))}, NULL) AS warning",
    ).selectExpr(
        "delivery",
        *count_exprs,
        f"{case_when(status_conditions, 'complete')} AS status",
        "halt_reason",
        "warning",
    )


@reusable_result("file_checks")
def file_checks(tables: Tables) -> DataFrame:
    """Return each CSV file's inferred type, header and encoding check results, and any `halt_reason` or `warning`."""
    expected_headers = {
        kind: array_of(literal(name.upper()) for name in names)
        for kind, names in EXPECTED_COLUMNS.items()
    }
    type_conditions = {
        kind: f"size(array_intersect(names, {expected_headers[kind]})) >= {n}"
        for kind, n in MIN_MATCHING_COLUMNS.items()
    }
    files_df = (
        tables["delivery_files"]
        .where(IS_CSV)
        .join(line_counts(tables), "file_id", "left")
        .selectExpr("*", f"{parse_header('header_line')} AS names")
        .selectExpr("*", f"{case_when(type_conditions, 'unknown')} AS file_type")
        .selectExpr(
            "*",
            f"{case_value('file_type', expected_headers, otherwise='names')} AS expected",
        )
    )
    check_columns = named_columns(
        header_count="size(names)",
        missing_columns="array_join(sort_array(array_except(expected, names)), ',')",
        extra_columns="array_join(sort_array(array_except(names, expected)), ',')",
        bad_lines=f"coalesce(bad, 0) + {int_flag('NOT ' + is_utf8('header_line'))}",
    )
    error_clauses = {
        "header_count = 0": "'no readable header'",
        "bad_lines > 0": "bad_lines, ' lines are not valid UTF-8'",
    }
    warning_clauses = {
        "file_type = 'unknown'": "'unknown layout'",
        "missing_columns <> ''": "'missing ', missing_columns",
    }
    return files_df.select(
        "file_id", "delivery", "side", "file_name", "file_type", *check_columns
    ).select(
        "*",
        *named_columns(
            is_valid="header_count > 0 AND bad_lines = 0",
            halt_reason=f"concat(side, '/', file_name, ': ', {_build_message(error_clauses)})",
            warning=f"concat(side, '/', file_name, ': ', {_build_message(warning_clauses)})",
        ),
    )


@reusable_result("inventory")
def inventory(tables: Tables) -> DataFrame:
    """Return each CSV file's size, checksum and row count, computed from its lines unless landing checksums exist."""
    files_df = tables["delivery_files"].where(IS_CSV)
    if "landed_checksums" in tables:
        landed_df = tables["landed_checksums"].join(
            line_counts(tables), "file_id", "left"
        )
        checksums_df = landed_df.selectExpr("*", "coalesce(lines, 0) AS row_count")
    else:
        checksums_df = compute_checksums_from_lines(files_df, tables["delivery_lines"])
    return files_df.join(checksums_df, "file_id").selectExpr(
        "file_id",
        "delivery",
        "side",
        "file_name",
        "size_bytes",
        f"{rounded_ratio('size_bytes', str(2**20), 1)} AS size_mb",
        "sha256",
        "row_count",
    )


@reusable_result("gate_summary")
def gate_summary(tables: Tables) -> DataFrame:
    """Aggregate `file_checks` to one row per delivery."""
    count_exprs = {
        f"{kind}_files": f"count_if(file_type = {literal(kind)})"
        for kind in (*EXPECTED_COLUMNS, "unknown")
    }
    return (
        file_checks(tables)
        .groupBy("delivery")
        .agg(
            *named_columns(
                valid_files="count_if(is_valid)",
                total_files="count(*)",
                **count_exprs,
                passed="min(is_valid)",
            )
        )
    )


@reusable_result("admitted_files")
def admitted_files(tables: Tables) -> DataFrame:
    """Return the files of deliveries that pass both the completeness and schema checks."""
    return tables["delivery_files"].join(halts(tables), "delivery", "left_anti")


def halts(tables: Tables) -> DataFrame:
    """Return the `delivery` and `halt_reason` of each failed completeness or schema check."""
    reasons_df = union_all(
        check(tables).select("delivery", "halt_reason")
        for check in (delivery_receipts, file_checks)
    )
    return reasons_df.where("halt_reason IS NOT NULL")


def notices(store: Store, table_name: str, df: DataFrame) -> list[str]:
    """Format a stored table's `halt_reason` and `warning` values as log messages, halt reasons first.

    Output beyond `MAX_LOGGED_NOTICES` is replaced by one message with the total count and the table's location.
    """
    halt_expr = (
        "concat(delivery, ' halted: ', halt_reason)"
        if "halt_reason" in df.columns
        else "NULL"
    )
    messages_expr = f"posexplode(array({halt_expr}, concat(delivery, ': ', warning))) AS (urgency, notice)"
    messages_df = df.selectExpr(messages_expr).where("notice IS NOT NULL")
    messages = [
        row.notice
        for row in messages_df.orderBy("urgency", "notice").take(MAX_LOGGED_NOTICES + 1)
    ]
    if len(messages) > MAX_LOGGED_NOTICES:
        messages[-1] = (
            f"and so on: all {messages_df.count()} notices are in {store.folder(table_name).location}"
        )
    return messages


def _build_message(clauses: dict[str, str]) -> str:
    """Build SQL that joins the messages in {condition: concat arguments} whose condition holds; null if none do."""
    parts = ", ".join(
        f"if({condition}, concat({concat_args}), NULL)"
        for condition, concat_args in clauses.items()
    )
    return f"nullif(concat_ws('; ', {parts}), '')"
