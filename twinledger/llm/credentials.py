"""Secret detection using regex patterns for obvious cases and inferred format automata for other long strings."""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list

from twinledger.functions.sql import literal, named_columns
from twinledger.llm.corpus import TEXT_EXPR, select_texts
from twinledger.llm.credential_formats import (
    CredentialFormat,
    infer_format,
    generate_synthetic_examples,
    classify_secret,
)
from twinledger.llm.spans import SPANS_TYPE, Span, drop_contained_spans
from twinledger.llm.tasks import Columns, map_partitions, map_texts
from twinledger.operators.frames import create_literal_df, get_top_rows

# Each format is inferred in a single task, so cap the number and length of its examples.
MAX_EXAMPLES_PER_KIND = 300
MAX_EXAMPLE_CHARS = 512
# With fewer examples, a format overfits to individual strings.
MIN_EXAMPLES_PER_KIND = 20
MIN_CANDIDATE_CHARS = 16

_ASSIGNMENT_PATTERN = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
# Maps each kind to its regex and the minimum length of the capture group.
_PATTERNS = {
    "assign": (re.compile(_ASSIGNMENT_PATTERN, re.ASCII), 6),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile("([0-9a-f]{24,})"), 24),
}
PATTERN_KINDS = tuple(_PATTERNS)
_CANDIDATE_PATTERN = re.compile(
    rf"[A-Za-z0-9+/_.-]{{{MIN_CANDIDATE_CHARS},}}+(?:={{1,2}}+(?![A-Za-z0-9+/_\"'-]))?"
)


def find_secrets(
    documents: DataFrame, formats: Sequence[CredentialFormat] | None = None
) -> DataFrame:
    """Return `doc_id` and the `spans` of detected secrets for each row, in one pass without a shuffle.

    Regex patterns match assignments to names like "password", access key ids and long hex strings. Every other
    run of 16 or more credential characters is scored against `formats`, which by default are inferred from
    `bootstrap_credential_examples`. Spans are ordered by start and then kind. Null and blank texts have no spans.
    For fixed formats, a row's result depends only on its text.
    Other columns are ignored, and empty input produces no rows.
    """
    formats = (
        infer_formats(bootstrap_credential_examples(documents))
        if formats is None
        else formats
    )
    broadcast_formats = documents.sparkSession.sparkContext.broadcast(formats)

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        spans = []
        for text, pattern_spans in zip(
            batch["text"].to_pylist(), _find_pattern_spans(batch["text"])
        ):
            row_spans = [
                *pattern_spans,
                *drop_contained_spans(
                    _find_model_spans(text, broadcast_formats.value), pattern_spans
                ),
            ]
            spans.append(sorted(row_spans, key=lambda span: span.start))
        return {"doc_id": batch["doc_id"], "spans": spans}

    return map_texts(
        select_texts(documents), scan_batch, f"doc_id bigint, spans {SPANS_TYPE}"
    )


def infer_formats(
    labelled_df: DataFrame, max_examples: int = MAX_EXAMPLES_PER_KIND
) -> list[CredentialFormat]:
    """Infer one format per (`kind`, `is_secret`) group in parallel, from a bounded sample of its distinct values.

    Rows containing nulls are skipped, as are kinds with fewer than `MIN_EXAMPLES_PER_KIND` values.
    """

    def infer_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield {
                "format": [
                    pickle.dumps(infer_format(**row)) for row in batch.to_pylist()
                ]
            }

    label_cols = ["kind", "is_secret"]
    values_df = (
        labelled_df.select(*label_cols, "value")
        .dropna()
        .where(f"length(value) <= {MAX_EXAMPLE_CHARS}")
        .distinct()
    )
    sample_df = get_top_rows(
        values_df, max_examples, "xxhash64(value), value", label_cols
    )
    grouped_df = sample_df.groupBy(*label_cols).agg(
        collect_list("value").alias("examples")
    )
    formats_df = map_partitions(
        grouped_df.where(f"size(examples) >= {MIN_EXAMPLES_PER_KIND}"),
        infer_partition,
        "format binary",
    )
    return sorted(
        (pickle.loads(row.format) for row in formats_df.collect()),
        key=lambda fmt: fmt.kind,
    )


def bootstrap_credential_examples(documents: DataFrame) -> DataFrame:
    """Build labelled examples (`kind`, `is_secret`, `value`) for an unlabelled corpus.

    Synthetic examples cover common formats. Long values that mix digits and letters and are assigned to names like
    "token" in the corpus are added as `house_key`, so they can also be detected outside assignments.
    """
    schema = "kind string, is_secret boolean, value string"
    synthetic_df = create_literal_df(
        documents.sparkSession,
        schema,
        generate_synthetic_examples(MAX_EXAMPLES_PER_KIND),
    )
    candidates_df = documents.where("contains(text, '=') OR contains(text, ':')")
    values_df = candidates_df.select(
        *named_columns(
            value=f"explode(regexp_extract_all({TEXT_EXPR}, {literal(_ASSIGNMENT_PATTERN)}, 1))"
        )
    )
    looks_random = f"length(value) >= {MIN_CANDIDATE_CHARS} AND regexp_count(value, '[0-9][A-Za-z]') >= 3"
    example_cols = named_columns(
        kind="'house_key'", is_secret="true", value="btrim(value, '.')"
    )
    return synthetic_df.unionByName(values_df.where(looks_random).select(*example_cols))


def _find_pattern_spans(texts: pa.Array) -> list[list[Span]]:
    """Return each text's leftmost non-overlapping matches per kind that meet the minimum capture group length."""
    spans = [[] for _ in range(len(texts))]
    for kind, (pattern, min_length) in _PATTERNS.items():
        # Prefilter with Arrow's regex engine, which rejects most texts much faster than a backtracking one.
        for row_index in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern.pattern)
        ).to_pylist():
            matches = (
                match
                for match in pattern.finditer(texts[row_index].as_py())
                if len(match[1]) >= min_length
            )
            spans[row_index] += [
                Span(kind, *match.span(), by_pattern=True) for match in matches
            ]
    return spans


def _find_model_spans(text: str, formats: Sequence[CredentialFormat]) -> Iterator[Span]:
    for match in _CANDIDATE_PATTERN.finditer(text):
        value = match[0].strip(".")
        if len(value) >= MIN_CANDIDATE_CHARS and (
            kind := classify_secret(value, formats)
        ):
            start = match.start() + match[0].index(value)
            yield Span(kind, start, start + len(value))
