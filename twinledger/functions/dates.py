"""Helpers for dates stored as YYYYMMDD integers, which may not be valid calendar dates."""

from __future__ import annotations

from twinledger.functions.sql import case_when, is_out_of_range


def extract_year(date: str) -> str:
    return f"({date} div 10000)"


def extract_year_month(date: str) -> str:
    """Extract the year and month as YYYYMM."""
    return f"({date} div 100)"


def invalid_date_reason(date: str) -> str:
    """Return the reason a value is not a valid Gregorian date, or null if it is valid or null."""
    month = f"({extract_year_month(date)} % 100)"
    day = f"({date} % 100)"
    last_day = f"day(last_day(make_date(int({extract_year(date)}), int({month}), 1)))"
    return case_when(
        {
            "not_eight_digits": is_out_of_range(date, (10_000_000, 99_999_999)),
            "bad_month": is_out_of_range(month, (1, 12)),
            "bad_day": f"{day} < 1 OR ({day} > 28 AND {day} > {last_day})",
        }
    )


def is_real_date(date: str) -> str:
    """Check whether the value is a valid Gregorian date; false for null."""
    return f"({date} IS NOT NULL AND {invalid_date_reason(date)} IS NULL)"
