"""Personal data (PII) detection: regexes for fixed formats and a skip-chain CRF for context-dependent entities."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from twinledger.functions.sql import named_columns
from twinledger.llm.corpus import TEXT_EXPR, collect_bounded_sample, select_texts
from twinledger.llm.entity_tagger import EntityTagger
from twinledger.llm.personal_examples import WORD_CLASSES, generate_training_examples
from twinledger.llm.spans import SPANS_TYPE, Span, drop_contained_spans
from twinledger.llm.tasks import Columns, map_texts

# Training runs in a single process, so cap the number of texts and the size of each.
MAX_TRAINING_TEXTS = 2000
MAX_TRAINING_TEXT_BYTES = 4000


def _is_ipv4_address(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(match: str) -> bool:
    digits = [int(digit) for digit in reversed(match) if digit.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(match: str) -> bool:
    return 9 <= sum(map(str.isdigit, match)) <= 15


class _LinearTimeMatcher:
    """Find the leftmost non-overlapping matches of a regex in linear time.

    A pattern that starts with a repeated character class would be retried at every character of a long
    non-matching run. A match can only begin at the start of a run or at the end of the previous match,
    so only those positions are tried.
    """

    def __init__(self, pattern: str, leading_char_class: str | None = None):
        self._here = re.compile(pattern)
        self._further_on = (
            re.compile(f"(?<!{leading_char_class}){pattern}")
            if leading_char_class
            else self._here
        )

    def matches(self, text: str) -> Iterator[re.Match]:
        pos = 0
        while match := self._here.match(text, pos) or self._further_on.search(
            text, pos
        ):
            yield match
            pos = match.end()


_PATTERNS = {
    "email": (
        _LinearTimeMatcher(
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "[A-Za-z0-9._%+-]"
        ),
        bool,
    ),
    "ip": (
        _LinearTimeMatcher(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", "[0-9]"),
        _is_ipv4_address,
    ),
    "card": (_LinearTimeMatcher(r"[0-9](?:[ -]?[0-9])++"), _is_card_number),
    "phone": (_LinearTimeMatcher(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone_number),
}
PATTERN_KINDS = tuple(_PATTERNS)
# Any match of the patterns above contains at least one of these characters.
_PREFILTER_PATTERN = "[0-9@]"


def find_personal_data(
    documents: DataFrame, tagger: EntityTagger | None = None
) -> DataFrame:
    """Return `doc_id` and PII `spans` for each row, scanning every word in a single pass without a shuffle.

    Regexes detect emails, IPv4 addresses, card numbers and international phone numbers. The tagger, built by
    `bootstrap_tagger` by default, adds its spans unless they are contained in a regex match. Spans are sorted
    by kind (regex kinds first), then by start offset. Null and blank texts have no spans. For a given tagger,
    a row's result depends only on its text.
    Other columns are ignored, and empty input returns no rows.
    """
    tagger = tagger or bootstrap_tagger(documents)
    kinds = [*PATTERN_KINDS, *tagger.kinds]
    broadcast_tagger = documents.sparkSession.sparkContext.broadcast(tagger)

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        texts, spans = batch["text"], []
        candidate_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
        for text, is_candidate, tagger_spans in zip(
            texts, candidate_mask, broadcast_tagger.value.find(texts)
        ):
            pattern_spans = find_pattern_spans(text.as_py()) if is_candidate else []
            text_spans = [
                *pattern_spans,
                *drop_contained_spans(tagger_spans, pattern_spans),
            ]
            spans.append(
                sorted(
                    text_spans, key=lambda span: (kinds.index(span.kind), span.start)
                )
            )
        return {"doc_id": batch["doc_id"], "spans": spans}

    return map_texts(
        select_texts(documents), scan_batch, f"doc_id bigint, spans {SPANS_TYPE}"
    )


def find_pattern_spans(text: str) -> list[Span]:
    """Return a span for each regex match that passes validation. Substrings of a rejected match are not retried."""
    return [
        Span(kind, *match.span(), by_pattern=True)
        for kind, (matcher, is_valid) in _PATTERNS.items()
        for match in matcher.matches(text)
        if is_valid(match[0])
    ]


def fit_tagger(
    labelled_documents: DataFrame,
    max_texts: int = MAX_TRAINING_TEXTS,
    max_text_bytes: int = MAX_TRAINING_TEXT_BYTES,
) -> EntityTagger:
    """Fit a tagger on a bounded sample of rows with `text` and `spans` (kind, start, end) columns.

    Null `spans` means the text has no entities. Spans with a null field are skipped.
    """
    valid_spans_expr = (
        "filter(spans, span -> span.kind IS NOT NULL AND span.start < span.end)"
    )
    training_rows = labelled_documents.select(
        *named_columns(text=TEXT_EXPR, spans=valid_spans_expr)
    ).where(f"octet_length(text) <= {max_text_bytes}")
    examples = [
        (text, [Span(span.kind, span.start, span.end) for span in spans or []])
        for text, spans in collect_bounded_sample(training_rows, max_texts)
    ]
    return EntityTagger(examples, WORD_CLASSES)


def bootstrap_tagger(
    documents: DataFrame,
    max_texts: int = MAX_TRAINING_TEXTS,
    max_text_bytes: int = MAX_TRAINING_TEXT_BYTES,
) -> EntityTagger:
    """Train a tagger for names, street addresses, local phone numbers, ID numbers and birth dates without labels.

    A bounded sample of the corpus supplies the non-PII text, and synthetic phrases inserted into it supply the
    PII. The tagger only learns the context cues in those phrases; `fit_tagger` performs better given real labels.
    """
    texts = documents.where(f"octet_length(text) <= {max_text_bytes}").select(
        *named_columns(text=TEXT_EXPR)
    )
    background_texts = [row.text for row in collect_bounded_sample(texts, max_texts)]
    return EntityTagger(
        generate_training_examples(background_texts, max_texts), WORD_CLASSES
    )
