"""Classify records as matched, old-only or new-only using per-key row counts instead of a join."""

from __future__ import annotations

from pyspark.sql import DataFrame

from twinledger.functions.numbers import percent
from twinledger.functions.sql import any_null, explode_rows, literal, int_flag
from twinledger.operators.frames import sum_by
from twinledger.operators.pairing import TablePair
from twinledger.operators.skew import repeat_rows

MATCH_STATUSES = ("matched", "old_only", "new_only")


def count_matches_by_key(pairing: TablePair) -> DataFrame:
    """Count rows (`old_rows`, `new_rows`), `matched` pairs and unmatched rows (`old_only`, `new_only`) per key."""
    is_matched = (
        f"old_rows > 0 AND new_rows > 0 AND NOT {any_null(pairing.key_columns)}"
    )
    return pairing.key_counts.selectExpr(
        "*",
        f"if({is_matched}, old_rows * new_rows, 0) AS matched",
        f"if({is_matched}, 0, old_rows) AS old_only",
        f"if({is_matched}, 0, new_rows) AS new_only",
    )


def match_records(pairing: TablePair) -> DataFrame:
    """Return the keys and `match_status` of every matched pair and unmatched row."""
    unpivot_expr = explode_rows(
        {"match_status": literal(status), "records": status}
        for status in MATCH_STATUSES
    )
    return repeat_rows(
        count_matches_by_key(pairing).selectExpr(*pairing.key_columns, unpivot_expr),
        "records",
    )


def summarize_matches(pairing: TablePair) -> DataFrame:
    """Return one row with both row counts, the count per status, the match rate and the missing and extra key counts.

    Keys with a null in any column are not counted as missing or extra.
    """
    key_not_null = f"NOT {any_null(pairing.key_columns)}"
    count_exprs = {name: name for name in ("old_rows", "new_rows", *MATCH_STATUSES)}
    count_exprs["keys_missing"] = int_flag(f"old_only > 0 AND {key_not_null}")
    count_exprs["keys_extra"] = int_flag(f"new_only > 0 AND {key_not_null}")
    return sum_by(count_matches_by_key(pairing), [], count_exprs).selectExpr(
        "old_rows",
        "new_rows",
        "new_rows - old_rows AS row_diff",
        *MATCH_STATUSES,
        f"{percent('matched', ' + '.join(MATCH_STATUSES), 2)} AS match_rate",
        "keys_missing",
        "keys_extra",
    )
