"""Helpers for building SQL expression strings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from itertools import batched

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quote(name: str) -> str:
    """Quote and escape an identifier for safe use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | bool | None) -> str:
    """Convert a Python constant to a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    return f"{value!r}D" if isinstance(value, float) else str(value)


def named_columns(**expressions: str) -> list[Column]:
    """Build aliased columns for `select` or `agg` from name="expression" arguments."""
    return [
        expr(f"{expression} AS {quote(name)}")
        for name, expression in expressions.items()
    ]


def _join_terms(operator: str, terms: Iterable[str], default: str) -> str:
    return "(" + (f" {operator} ".join(f"({term})" for term in terms) or default) + ")"


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with OR; false if there are none."""
    return _join_terms("OR", conditions, "false")


def all_of(conditions: Iterable[str]) -> str:
    """Combine conditions with AND; true if there are none."""
    return _join_terms("AND", conditions, "true")


def added(terms: Iterable[str]) -> str:
    """Sum terms row-wise; 0 if there are none."""
    return _join_terms("+", terms, "0")


def array_of(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def is_in(value: str, allowed_values: Iterable[str | int]) -> str:
    return f"({value} IN ({', '.join(map(literal, allowed_values))}))"


def is_out_of_range(value: str, bounds: tuple[int, int]) -> str:
    """Check whether a value is outside the inclusive bounds; null for null input."""
    return f"({value} < {bounds[0]} OR {value} > {bounds[1]})"


def differs(left: str, right: str) -> str:
    """Build a null-safe inequality check."""
    return f"(NOT ({left} <=> {right}))"


def any_null(values: Iterable[str]) -> str:
    return any_of(f"{value} IS NULL" for value in values)


def matches_fully(value: str, pattern: str) -> str:
    """Check whether the entire value matches a regex; unlike `$`, this does not ignore a trailing newline."""
    anchored_pattern = rf"\A(?:{pattern})\z"
    return f"({value} RLIKE {literal(anchored_pattern)})"


def int_flag(condition: str) -> str:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return f"if({condition}, 1, 0)"


def bit_mask(conditions: Iterable[str]) -> str:
    """Build an integer bitmask with bit i set when the i-th condition is true."""
    return _join_terms(
        "|",
        (f"if({condition}, {1 << bit}, 0)" for bit, condition in enumerate(conditions)),
        "0",
    )


def count_true(conditions: Iterable[str]) -> str:
    """Count the true conditions in a row. Using `bit_count` avoids an overflow check per condition."""
    return added(f"bit_count({bit_mask(batch)})" for batch in batched(conditions, 31))


def literal_at(choices: Iterable[str | int], index: str) -> str:
    """Look up the constant at a zero-based index."""
    return f"{array_of(map(literal, choices))}[{index}]"


def case_when(cases: Mapping[str, str], otherwise: str | None = None) -> str:
    """Build a CASE expression that returns the first label in {label: condition} whose condition is true."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}" for label, condition in cases.items()
    )
    return f"CASE {branches} ELSE {literal(otherwise)} END"


def case_value(
    value: str, cases: Mapping[str | int, str], otherwise: str = "NULL"
) -> str:
    """Build a CASE expression that looks up a value in a {constant: expression} mapping."""
    branches = " ".join(
        f"WHEN {literal(constant)} THEN {result}" for constant, result in cases.items()
    )
    return f"CASE {value} {branches} ELSE {otherwise} END"


def sum_or_zero(value: str, where: str | None = None) -> str:
    """Sum with an optional filter, returning 0 instead of null when there are no values."""
    return f"coalesce(sum({f'if({where}, {value}, NULL)' if where else value}), 0)"


def json_object(fields: Mapping[str, str]) -> str:
    """Serialize {name: expression} fields to a JSON string."""
    pairs = ", ".join(f"{literal(name)}, {value}" for name, value in fields.items())
    return (
        f"to_json(named_struct({pairs}), map('ignoreNullFields', 'false'))"
        if fields
        else "'{}'"
    )


def explode_rows(rows: Iterable[Mapping[str, str]]) -> str:
    """Build a SQL generator that explodes each input row into the given {column: expression} rows."""
    structs = (
        ", ".join(f"{literal(name)}, {value}" for name, value in row.items())
        for row in rows
    )
    return f"inline({array_of(f'named_struct({struct})' for struct in structs)})"
