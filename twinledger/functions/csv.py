"""Parse individual CSV lines into fields.

Spark's CSV reader silently repairs malformed input: it replaces undecodable bytes, closes open quotes and
skips blank lines. An audited load must detect these cases, so these functions operate on the raw lines.
"""

from __future__ import annotations

from twinledger.functions.sql import matches_fully, literal

# An opening quote is only recognized at the start of a field; inside it, a doubled quote is an escaped quote.
# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_INSIDE_QUOTES = '(?:[^"]++|"")*+'
_QUOTED = f'"{_INSIDE_QUOTES}"'
_FIELD = f"((?:{_QUOTED})?[^,]*+),"
_QUOTED_FIELD = rf'(?s)\A"({_INSIDE_QUOTES})"?(.*)'
_CLOSED_FIELDS = f'(?:(?:{_QUOTED}|(?!"))[^,]*+,)*+'


def is_utf8(raw_bytes: str) -> str:
    """Check whether the bytes are valid UTF-8."""
    return f"is_valid_utf8(string({raw_bytes}))"


def decode_line_unchecked(raw_bytes: str) -> str:
    """Cast a raw line to a string and strip a trailing carriage return, without validating UTF-8."""
    return f"string(if(endswith({raw_bytes}, X'0D'), substring({raw_bytes}, 1, length({raw_bytes}) - 1), {raw_bytes}))"


def decode_line(raw_bytes: str) -> str:
    """Decode a line like `decode_line_unchecked`, but return null for invalid UTF-8."""
    return f"if({is_utf8(raw_bytes)}, {decode_line_unchecked(raw_bytes)}, NULL)"


def has_quote(line: str) -> str:
    return f"""contains({line}, '"')"""


def has_unclosed_quote(line: str) -> str:
    """Check whether the line contains an unterminated quoted field."""
    terminated_line = f"concat({line}, ',')"
    return (
        f"({has_quote(line)} AND NOT {matches_fully(terminated_line, _CLOSED_FIELDS)})"
    )


def split_fields(line: str) -> str:
    """Split a line into unquoted fields, using a plain split for the common case of a line without quotes."""
    quoted_text, trailing_text = (
        f"regexp_extract(field, {literal(_QUOTED_FIELD)}, {group})" for group in (1, 2)
    )
    unquoted = f"""if(startswith(field, '"'), concat(replace({quoted_text}, '""', '"'), {trailing_text}), field)"""
    fields = f"regexp_extract_all(concat({line}, ','), {literal(_FIELD)}, 1)"
    return f"if({has_quote(line)}, transform({fields}, field -> {unquoted}), split({line}, ','))"


def parse_header(raw_bytes: str) -> str:
    """Parse a header into column names, stripping any BOM; a null, empty or undecodable line gives an empty array."""
    line = rf"regexp_replace({decode_line(raw_bytes)}, '\\A\uFEFF', '')"
    return f"if({line} <> '', {split_fields(line)}, array())"
