"""Exact monetary arithmetic and rounding.

Input amounts are doubles. They are summed as integer cents and rounded by integer division, so results
do not depend on task completion order or on the floating-point representation of rounding ties.
"""

from __future__ import annotations

from collections.abc import Iterable

from twinledger.functions.sql import added

MONEY_TYPE = "DECIMAL(18, 2)"
# Doubles lack cent precision at or above this magnitude. Such values are still loaded and compared, but
# sums in cents treat them as null to avoid overflow, and the run reports a warning.
MAX_AMOUNT = 1e14


def fits_in_cents(amount: str) -> str:
    """Check whether an amount is small enough to be represented as integer cents."""
    return f"(abs({amount}) < {MAX_AMOUNT!r}D)"


def cents(amount: str) -> str:
    """Convert a dollar amount to integer cents."""
    return f"if({fits_in_cents(amount)}, bigint(rint({amount} * 100D)), NULL)"


def total_cents(amounts: Iterable[str]) -> str:
    """Sum amounts row-wise in cents, treating nulls as 0."""
    return f"bigint({added(f'if({fits_in_cents(amount)}, rint({amount} * 100D), 0D)' for amount in amounts)})"


def dollars(amount_in_cents: str) -> str:
    """Convert integer cents to dollars, as the nearest double."""
    return f"(double({amount_in_cents}) / 100D)"


def format_money(amount: str) -> str:
    """Format an amount with two decimals and no exponent, or cast it to a string if it does not fit `MONEY_TYPE`."""
    return f"coalesce(string(try_cast({amount} AS {MONEY_TYPE})), string({amount}))"


def to_wide_decimal(integer: str) -> str:
    """Cast an integer to a 38-digit decimal, for products and sums that may overflow a bigint."""
    return f"CAST({integer} AS DECIMAL(38, 0))"


def exact_product(left: str, right: str) -> str:
    """Multiply two integers exactly, even if the product exceeds the bigint range."""
    return f"({to_wide_decimal(left)} * ({right}))"


def ratio(numerator: str, denominator: str) -> str:
    """Divide without rounding; null on division by zero."""
    return f"try_divide(double({numerator}), double({denominator}))"


def rounded_ratio(numerator: str, denominator: str, decimals: int) -> str:
    """Divide two integers exactly and round half away from zero; null on division by zero."""
    scaled_quotient = (
        f"(({numerator}) * {10 ** (decimals + 1)}L) div nullif({denominator}, 0)"
    )
    return f"((round({scaled_quotient}, -1) div 10) / {10**decimals}D)"


def scaled_range(old_cents: str, target_ratio: float) -> tuple[str, str]:
    """Return the min and max cents whose ratio to a positive `old_cents` rounds to a positive two-decimal target."""
    hundredths = round(100 * target_ratio)
    # The unrounded ratio lies in the half-open interval [target_ratio - 0.005, target_ratio + 0.005).
    lower, upper_exclusive = (
        f"({old_cents} * {2 * hundredths + offset} + 199) div 200" for offset in (-1, 1)
    )
    return (
        f"if({old_cents} > 0, {lower}, NULL)",
        f"if({old_cents} > 0, {upper_exclusive} - 1, NULL)",
    )


def percent(part: str, total: str, decimals: int) -> str:
    """Compute 100 * part / total, rounded half up; a total of 0 is treated as 1."""
    return rounded_ratio(
        f"{to_wide_decimal(part)} * 100", f"greatest({total}, 1)", decimals
    )


def first_digit(positive_integer: str) -> str:
    return f"(ascii(string({positive_integer})) - ascii('0'))"
