"""Render report data as a self-contained HTML page of tables."""

from __future__ import annotations

from collections.abc import Mapping
from html import escape

# Sections with more rows are collapsed by default.
_MAX_EXPANDED_ROWS = 30
_STYLE = """
body { font: 14px system-ui, sans-serif; margin: 2em; }
summary { font-size: 1.2em; font-weight: 600; margin-top: 1em; cursor: pointer; }
table { border-collapse: collapse; margin: .5em 0; }
th, td { border-bottom: 1px solid #ddd; padding: .25em .75em; text-align: left; vertical-align: top; }
"""


def render_report(report: Mapping[str, object]) -> str:
    """Render the report as an HTML page with collapsible sections."""
    sections = []
    for name, content in report.items():
        open_attr = (
            ""
            if isinstance(content, list) and len(content) > _MAX_EXPANDED_ROWS
            else " open"
        )
        sections.append(
            f"<details{open_attr}><summary>{_format_title(name)}</summary>{_render_value(content)}</details>"
        )
    head = (
        f'<meta charset="utf-8"><title>System comparison</title><style>{_STYLE}</style>'
    )
    return "\n".join(
        ["<!DOCTYPE html>", head, "<h1>System comparison</h1>", *sections, ""]
    )


def _format_title(name: str) -> str:
    return escape(name.replace("_", " ").capitalize())


def _render_value(value: object) -> str:
    if isinstance(value, Mapping):
        return _render_table(
            f"<th>{_format_title(name)}</th><td>{_render_value(item)}</td>"
            for name, item in value.items()
        )
    if isinstance(value, list) and value and isinstance(value[0], Mapping):
        header = "".join(f"<th>{_format_title(name)}</th>" for name in value[0])
        return _render_table(
            [
                header,
                *(
                    "".join(f"<td>{_render_value(cell)}</td>" for cell in row.values())
                    for row in value
                ),
            ]
        )
    if isinstance(value, list):
        return "<br>".join(map(_render_value, value)) or "none"
    return "" if value is None else escape(str(value))


def _render_table(rows) -> str:
    return "<table>" + "".join(f"<tr>{row}</tr>" for row in rows) + "</table>"
