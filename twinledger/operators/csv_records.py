"""Parse raw CSV lines into typed rows. Every line is either accepted or rejected with a reason.

Spark's CSV parser is fast but permissive, so each line is first validated against a single regex. Nearly all
lines are *plain*: unquoted and from a file whose header exactly matches the schema. Only those go to the
parser; the others are split field by field.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from twinledger.functions.csv import (
    has_quote,
    has_unclosed_quote,
    decode_line,
    split_fields,
    decode_line_unchecked,
)
from twinledger.functions.sql import array_of, case_when, matches_fully, literal, quote
from twinledger.operators.skew import MAX_BROADCAST_KEYS, broadcast_or_salted_join

_LINE_KEY = ["file_id", "line_id"]
# A file's layout may hold a position for every column, so the broadcast threshold is lower than for narrow rows.
_MAX_BROADCAST_LAYOUTS = 20_000


def _build_int_range_pattern(max_value: int) -> str:
    """Build a regex matching the integers from 0 to `max_value`, allowing leading zeros."""
    digits, full_length_pattern = str(max_value), ""
    # A full-length number has either a smaller digit and any suffix, or the same digit and a suffix within the maximum's.
    for suffix_length, digit in enumerate(reversed(digits)):
        smaller_digit_pattern = (
            f"[0-{int(digit) - 1}][0-9]{{{suffix_length}}}|" if digit != "0" else ""
        )
        full_length_pattern = f"(?:{smaller_digit_pattern}{digit}{full_length_pattern})"
    return f"(?=[0-9])0*+(?:[0-9]{{0,{len(digits) - 1}}}+|{full_length_pattern})"


# The largest integer that does not round to infinity as a double.
_LARGEST_FINITE = 2**1024 - 2**970 - 1
# Valid field patterns per data type. The most common, which are also the cheapest to match, come first.
_FIELD_PATTERNS = {
    "string": ["", "[^,]*"],
    "int": [
        "",
        _build_int_range_pattern(2**31 - 1),
        f"-{_build_int_range_pattern(2**31)}",
    ],
    "bigint": [
        "",
        _build_int_range_pattern(2**63 - 1),
        f"-{_build_int_range_pattern(2**63)}",
    ],
    "double": [
        r"0\.00",
        "",
        rf"-?{_build_int_range_pattern(_LARGEST_FINITE)}(?:\.\d\d?)?",
    ],
}
# Data type -> (conservative pattern that covers nearly all valid values, pattern for an unused field).
_FAST_PATH_PATTERNS = {
    "string": (r"[ !#-+\--~]*+", ""),
    "int": (r"(?:-?\d{1,9})?", ""),
    "bigint": (r"(?:-?\d{1,18})?", ""),
    "double": (r"(?:-?\d{1,18}(?:\.\d\d?)?)?", r"0\.00"),
}
# Also exclude lines that Spark's parser would alter: it strips a leading byte-order mark and truncates at U+FFFF.
_IS_PLAIN = rf"(positions IS NULL AND NOT ({has_quote('text')} OR text LIKE '\uFEFF%' OR text LIKE '%\uFFFF%'))"


@dataclass(frozen=True)
class ParsedLines:
    """Lines joined to their file layouts. Each line appears in exactly one of `accepted` and `rejected`."""

    lines: DataFrame
    schema: StructType

    def accepted(
        self, *passthrough_columns: str, rejected: DataFrame | None = None
    ) -> DataFrame:
        """Return the valid rows with the schema's columns, followed by `passthrough_columns` from the line or its file.

        Pass the persisted `file_id` and `line_id` of all `rejected` lines to skip revalidation.
        """
        if rejected is None:
            valid_df = _decode_lines(self.lines).where(
                _valid_line_condition(self.schema)
            )
        else:
            remaining_df = broadcast_or_salted_join(
                self.lines,
                rejected.select(_LINE_KEY),
                _LINE_KEY,
                "left_anti",
                MAX_BROADCAST_KEYS,
            )
            valid_df = remaining_df.selectExpr(
                "*", f"{decode_line_unchecked('raw_line')} AS text"
            )
        from_csv_expr = (
            f"from_csv(text, {literal(self.schema.toDDL())}, map('mode', 'FAILFAST'))"
        )
        field_exprs = (
            f"CAST(if(fields[{index}] = '', NULL, fields[{index}]) AS {field.dataType.simpleString()}) AS {quote(field.name)}"
            for index, field in enumerate(self.schema)
        )
        fallback_expr = _with_fields(f"struct({', '.join(field_exprs)})")
        parsed_expr = f"if({_IS_PLAIN}, {from_csv_expr}, {fallback_expr}) AS parsed"
        return valid_df.selectExpr(parsed_expr, *passthrough_columns).select(
            "parsed.*", *passthrough_columns
        )

    def rejected(self, *passthrough_columns: str) -> DataFrame:
        """Return the invalid lines with `passthrough_columns`, the rejection `reason` and the original `raw_line`."""
        error_conditions = {
            "invalid_utf8": "text IS NULL",
            "unclosed_quote": has_unclosed_quote("text"),
            "field_count": f"size({split_fields('text')}) <> field_count",
        }
        reason = case_when(error_conditions, otherwise="bad_number")
        candidates_df = _decode_lines(
            self.lines.where(f"NOT {_fast_path_condition(self.schema)}")
        )
        return candidates_df.where(
            f"NOT {_valid_line_condition(self.schema)}"
        ).selectExpr(*passthrough_columns, f"{reason} AS reason", "raw_line")


def parse_lines(
    lines_df: DataFrame, files_df: DataFrame, schema: StructType
) -> ParsedLines:
    """Parse the lines (`file_id`, `raw_line`) of the given files (`file_id`, header `names`) against a declared schema.

    Fields map to columns by upper-case header name, so column order may vary between files. Missing columns
    and empty fields are null, and strings are not trimmed. Other columns of both inputs are preserved.
    """
    expected_header = array_of(literal(name.upper()) for name in schema.names)
    layouts_df = files_df.selectExpr(
        "* EXCEPT (names)",
        "size(names) AS field_count",
        f"if(names = {expected_header}, NULL, transform({expected_header}, name -> int(array_position(names, name)) - 1)) AS positions",
    )
    # Lines are usually clustered by file, so a range filter on the ID lets the scan skip most other files.
    min_file_id, max_file_id = files_df.selectExpr(
        "min(file_id)", "max(file_id)"
    ).first()
    lines_df = lines_df.where(
        f"file_id BETWEEN {literal(min_file_id)} AND {literal(max_file_id)}"
    )
    return ParsedLines(
        broadcast_or_salted_join(
            lines_df, layouts_df, ["file_id"], max_broadcast_rows=_MAX_BROADCAST_LAYOUTS
        ),
        schema,
    )


def _decode_lines(lines_df: DataFrame) -> DataFrame:
    # explode() stops Spark from inlining the decode expression wherever a filter references `text`.
    return lines_df.selectExpr(
        "*", f"explode(array({decode_line('raw_line')})) AS text"
    )


def _fast_path_condition(schema: StructType) -> str:
    """Build a cheap predicate for plain ASCII lines with short numbers: nearly all valid lines, and no invalid ones.

    In a series of numbered columns, the trailing ones are usually unused and are matched as a single literal.
    """
    pattern = ""
    column_groups = groupby(
        (field.name.rstrip(string.digits), field.dataType.simpleString())
        for field in schema
    )
    for (_, data_type), group in column_groups:
        (field_pattern, unused_pattern), group_pattern = (
            _FAST_PATH_PATTERNS[data_type],
            "",
        )
        for remaining, _ in enumerate(group, 1):
            group_pattern = f"(?>{f'{unused_pattern},' * remaining}|{field_pattern},{group_pattern})"
        pattern += group_pattern
    terminated_line = f"concat({decode_line_unchecked('raw_line')}, ',')"
    return f"coalesce(positions IS NULL AND {matches_fully(terminated_line, pattern)}, false)"


def _with_fields(expression: str) -> str:
    """Bind `fields` in `expression` to the line's fields in schema order. Evaluates to null if the field count is wrong."""
    ordered_fields = (
        "if(positions IS NULL, found, transform(positions, at -> get(found, at)))"
    )
    # transform() over a single-element array binds an intermediate value to a name within an expression.
    result_expr = f"transform(array({ordered_fields}), fields -> {expression})[0]"
    return f"transform(array({split_fields('text')}), found -> if(size(found) = field_count, {result_expr}, NULL))[0]"


def _valid_line_condition(schema: StructType) -> str:
    """Build a predicate that checks a line's field count against its header and each field against its column type."""
    patterns_by_type = {
        data_type: "|".join(f"{regex}," for regex in regexes)
        for data_type, regexes in _FIELD_PATTERNS.items()
    }
    column_groups = groupby(field.dataType.simpleString() for field in schema)
    pattern = "".join(
        f"(?:{patterns_by_type[data_type]}){{{len(list(group))}}}+"
        for data_type, group in column_groups
    )
    # Replacing quoted commas with semicolons keeps such fields valid as strings and invalid as numbers.
    normalized_line = _with_fields(
        "array_join(transform(fields, field -> replace(field, ',', ';')), ',', '')"
    )
    terminated_line = f"concat(CASE WHEN {_IS_PLAIN} THEN text WHEN NOT {has_unclosed_quote('text')} THEN {normalized_line} END, ',')"
    return f"coalesce({matches_fully(terminated_line, pattern)}, false)"
