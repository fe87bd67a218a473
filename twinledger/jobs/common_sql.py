"""Shared SQL fragments for the jobs' DuckDB queries, which join all matching rows and use decimals for money."""

from __future__ import annotations

from collections.abc import Iterable

from twinledger import layout

SUMMARY_JOIN_CONDITION = (
    "o.desynpuf_id = n.desynpuf_id AND o.summary_year = n.summary_year"
)
CLAIM_JOIN_CONDITION = "o.clm_id::VARCHAR = n.clm_id"
SUMMARY_PAIRS = (
    f"beneficiary_summary o JOIN new_beneficiary_summary n ON {SUMMARY_JOIN_CONDITION}"
)
CLAIM_PAIRS = f"carrier_claims o JOIN new_carrier_claims n ON {CLAIM_JOIN_CONDITION}"
JOIN_CONDITIONS = {
    layout.SUMMARY_PAIR: SUMMARY_JOIN_CONDITION,
    layout.CLAIM_PAIR: CLAIM_JOIN_CONDITION,
}
NEW_IS_GENUINE = "NOT starts_with(n.desynpuf_id, 'ZZ')"
FABRICATED = "coalesce(starts_with(desynpuf_id, 'ZZ'), false)"
QUALIFIES = "(line_prcsg_ind_cd = 'A' OR (line_prcsg_ind_cd IN ('R', 'S') AND line_alowd_chrg_amt > 0))"


def union(statements: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)


def money(amount: str) -> str:
    return f"({amount})::DECIMAL(18, 2)"


def money_total(amounts: Iterable[str]) -> str:
    """Return SQL for the row-wise sum of the amounts, treating nulls as 0."""
    return "(" + " + ".join(f"coalesce({money(amount)}, 0)" for amount in amounts) + ")"


def total(expr: str, as_type: str = "DOUBLE") -> str:
    """Return SQL for a sum that defaults to 0 when there are no non-null values."""
    return f"coalesce(sum({expr}), 0)::{as_type}"


def divide_half_up(numerator: str, denominator: str, decimals: int) -> str:
    """Return SQL that divides two integers, rounding half away from zero. Division by 0 yields null."""
    dividend = f"({numerator})::HUGEINT"
    divisor = f"nullif(({denominator})::HUGEINT, 0)"
    scaled_quotient = f"(2 * {10**decimals} * abs({dividend}) + abs({divisor})) // (2 * abs({divisor}))"
    return f"((sign({dividend}) * sign({divisor}) * ({scaled_quotient}))::DOUBLE / {10**decimals})"


def pct(numerator: str, denominator: str, decimals: int) -> str:
    """Return SQL for a percentage rounded half up, treating a denominator of 0 as 1."""
    return divide_half_up(
        f"100 * ({numerator})", f"greatest({denominator}, 1)", decimals
    )


def any_change(columns: Iterable[str]) -> str:
    """Return a null-safe predicate that is true if old row `o` and new row `n` differ in any of the columns."""
    return (
        "("
        + " OR ".join(f"o.{column} IS DISTINCT FROM n.{column}" for column in columns)
        + ")"
    )


def delta(amount: str) -> str:
    """Return SQL for the new amount minus the old amount, or 0 if either is null."""
    return f"coalesce({money(f'n.{amount}')} - {money(f'o.{amount}')}, 0)"


def unpivot_columns(
    columns: Iterable[str],
    template: str,
    value_alias: str,
    name_alias: str = "column_name",
) -> str:
    """Return select expressions that unpivot each column into a row of its name and `template` applied to it."""
    columns = list(columns)
    values = ", ".join(template.format(column) for column in columns)
    return f"unnest({columns}) AS {name_alias}, unnest([{values}]) AS {value_alias}"


def unnest_claim_lines(table: str) -> str:
    """Return a subquery with one row per claim and line number (`slot`)."""
    fields = ", ".join(
        f"unnest([{', '.join(layout.expand_numbered_columns(field))}]) AS {field}"
        for field in layout.LINE_FIELDS
    )
    return f"""(SELECT desynpuf_id, clm_id, clm_from_dt // 10000 AS claim_year, unnest(range(1, 14))::INT AS slot,
                {fields} FROM {table})"""


def is_valid_date(column: str) -> str:
    parsed_date = (
        f"try(make_date({column} // 10000, {column} // 100 % 100, {column} % 100))"
    )
    return f"coalesce({column} BETWEEN 10000000 AND 99999999 AND {parsed_date} IS NOT NULL, false)"


TOTAL_PAID = money_total(layout.PAYMENTS)
TOTAL_REIMBURSED = money_total(layout.REIMBURSEMENTS)
MISMATCHED = any_change(layout.TRACKED_FIELDS)
DOLLAR_IMPACT = (
    "(" + " + ".join(f"abs({delta(amount)})" for amount in layout.SUMMARY_AMOUNTS) + ")"
)
PAID_LINE_COUNT = (
    "("
    + " + ".join(f"coalesce({payment} <> 0, false)::INT" for payment in layout.PAYMENTS)
    + ")"
)
