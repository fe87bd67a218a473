"""Labelled text spans, as reported by the PII and credential scanners."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame

from twinledger.functions.sql import literal, named_columns

SPANS_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>>"
)


class Span(NamedTuple):
    """A match at `text[start:end]` (code point offsets), detected by either a fixed pattern or a model."""

    kind: str
    start: int
    end: int
    by_pattern: bool = False


def drop_contained_spans(
    candidates: Iterable[Span], accepted: Sequence[Span]
) -> list[Span]:
    """Return the candidate spans that are not fully contained in any accepted span."""
    sorted_spans = sorted(accepted, key=lambda span: span.start)
    starts = [span.start for span in sorted_spans]
    max_ends = list(accumulate((span.end for span in sorted_spans), max, initial=0))
    return [
        span
        for span in candidates
        if max_ends[bisect_left(starts, span.start + 1)] < span.end
    ]


def summarize_spans(spans_df: DataFrame, pattern_kinds: Sequence[str]) -> DataFrame:
    """Flatten the `spans` array of each `doc_id` into summary columns, preserving span order.

    `n_<kind>` and `base_sha256` cover pattern matches only, so they are stable across model changes.
    `spans` serializes all spans as comma-separated kind:start:end entries, the same format used for hashing.
    """

    def serialize_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    pattern_spans = "filter(spans, span -> span.by_pattern)"
    counts = {
        f"n_{kind}": f"bigint(size(filter({pattern_spans}, one -> one.kind = {literal(kind)})))"
        for kind in pattern_kinds
    }
    return spans_df.select(
        "doc_id",
        *named_columns(
            **counts,
            base_sha256=f"sha2({serialize_spans(pattern_spans)}, 256)",
            spans=serialize_spans("spans"),
        ),
    )
