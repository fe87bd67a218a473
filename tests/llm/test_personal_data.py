"""Test PII patterns against reference regexes, and the CRF against exact inference and held-out examples.

All names, addresses and numbers in these tests are synthetic.
"""

import hashlib
import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    load_sample_rows,
    sort_rows,
    generate_text,
)
from twinledger.llm.personal_data import (
    PATTERN_KINDS,
    find_personal_data,
    fit_tagger,
    find_pattern_spans,
    bootstrap_tagger,
)
from twinledger.llm.personal_examples import generate_training_examples
from twinledger.llm.skip_chain import CONTEXT_RADIUS, SkipChainCRF, Tokens
from twinledger.llm.spans import summarize_spans


def find_reference_matches(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def luhn_checksum(match: str) -> int:
        return (
            sum(
                [0, 2, 4, 6, 8, 1, 3, 5, 7, 9][d] if i % 2 else d
                for i, d in enumerate(extract_digits(match)[::-1])
            )
            % 10
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda m: max(map(int, m.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda m: 13 <= len(extract_digits(m)) <= 19 and luhn_checksum(m) == 0,
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return bootstrap_tagger(create_documents_df(spark, load_sample_rows()[:600]))


def extract_tagged_spans(tagger, text: str) -> list[tuple[str, str]]:
    return [
        (span.kind, text[span.start : span.end])
        for span in tagger.find(pa.array([text]))[0]
    ]


def test_pattern_spans_match_reference_regexes():
    rng, seen_kinds = random.Random(0), set()
    fragments = [*"10.. -+(@_é٣", "25", "256", "007", "1.2", "a@b.c", "4111 1111 "]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(16)))
        assert [
            span[:3] for span in find_pattern_spans(text)
        ] == find_reference_matches(text)
        seen_kinds.update(kind for kind, *_ in find_reference_matches(text))
    assert seen_kinds == set(PATTERN_KINDS)


def test_scans_long_non_matching_input_in_linear_time():
    assert find_pattern_spans("a" * 300_000 + " @ " + "7" * 300_000 + ".1.1.1") == []


@pytest.mark.parametrize(
    ("layout", "tolerance"), [("..abc..da..", 1e-5), ("..abcda..", 0.02)]
)
def test_belief_propagation_is_exact_on_trees_and_approximate_on_loopy_graphs(
    layout, tolerance
):
    rng = np.random.default_rng(0)
    crf = SkipChainCRF(
        *(
            rng.normal(0, 0.6, shape).astype(np.float32)
            for shape in [(5, 5, 3), (3, 3), (3, 3)]
        )
    )
    codes = np.array(["abcd.".index(token) for token in layout])
    messages = crf.propagate(
        Tokens(np.arange(5)[:, None], codes, (codes == 0).astype(int)), sweeps=30
    )

    free_positions = np.flatnonzero(codes < 4)
    marginals = np.zeros((3, len(codes)))
    for assignment in product(range(3), repeat=len(free_positions)):
        labels = np.zeros(len(codes), int)
        labels[free_positions] = assignment
        score = sum(
            crf.unary[offset, codes[i + offset - CONTEXT_RADIUS], labels[i]]
            for i in free_positions
            for offset in range(5)
        )
        score += crf.chain[labels[:-1], labels[1:]].sum()
        score += crf.skip[labels[messages.anchors], labels[messages.others]].sum()
        marginals[labels, np.arange(len(codes))] += np.exp(score)
    assert len(messages.anchors) == 1
    assert (
        np.abs(messages.marginals() - marginals / marginals.sum(axis=0)).max()
        < tolerance
    )


def test_precision_and_recall_on_held_out_examples(tagger):
    examples = generate_training_examples(
        [text for _, text in load_sample_rows()[600:]], 400, seed=1
    )
    predicted = {
        (i, span)
        for i, spans in enumerate(tagger.find(pa.array([t for t, _ in examples])))
        for span in spans
    }
    expected = {(i, span) for i, (_, spans) in enumerate(examples) for span in spans}
    assert len(predicted & expected) / len(predicted) > 0.9
    assert len(predicted & expected) / len(expected) > 0.85


def test_name_label_propagates_to_distant_mentions_within_document(tagger):
    ambiguous_text = (
        f"{generate_text(0, 500)} then Quillfeather left. "
        + "We asked Quillfeather again. " * 30
    )
    assert (
        extract_tagged_spans(
            tagger, f"We met Dr. Quillfeather at the station. {ambiguous_text}"
        )
        == [("name", "Quillfeather")] * 32
    )
    assert extract_tagged_spans(tagger, ambiguous_text) == []
    batch_spans = tagger.find(pa.array(["We met Dr. Quillfeather", ambiguous_text]))
    assert [len(spans) for spans in batch_spans] == [1, 0]


def test_detects_free_form_pii_without_false_positives(tagger):
    text = "😀 Write to Maria Okonkwo at 12 Elm Street, or call (555) 010-1234. Born on 3 May 1980, SSN 000-12-3456."
    assert extract_tagged_spans(tagger, text) == [
        ("name", "Maria Okonkwo"),
        ("address", "12 Elm Street"),
        ("local_phone", "(555) 010-1234"),
        ("birth_date", "3 May 1980"),
        ("identifier", "000-12-3456"),
    ]
    assert (
        extract_tagged_spans(
            tagger,
            "The Apache License, Version 2.0 was released on 1999-01-01 with order 123456789.",
        )
        == []
    )


def test_scan_preserves_pattern_spans_and_rarely_flags_clean_documents(spark, tagger):
    rows = [
        *EDGE_CASE_ROWS,
        (-1, "é +1 (555) 010-2345 and 10.0.0.1, signed by Ada Quill, ada@mail.example"),
        *load_sample_rows(),
    ]
    expected = []
    for doc_id, text in rows:
        matches = find_reference_matches(text) if text and len(text) != 70_000 else []
        serialized_spans = ",".join(":".join(map(str, match)) for match in matches)
        counts = (
            sum(kind == match_kind for match_kind, *_ in matches)
            for kind in PATTERN_KINDS
        )
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    result = collect_sorted_rows(
        summarize_spans(
            find_personal_data(create_documents_df(spark, rows), tagger), PATTERN_KINDS
        )
    )
    assert [row[:-1] for row in result] == [row[:-1] for row in sort_rows(expected)]
    assert all(
        actual_row[-1].startswith(expected_row[-1])
        for actual_row, expected_row in zip(result, sort_rows(expected))
    )
    assert result[1][-1] == "email:55:71,ip:24:32,phone:2:19,name:44:53"
    assert len(set(result) - set(expected)) < 0.01 * len(rows)


def test_fit_tagger_learns_custom_entity_types(spark):
    rows = [
        (
            f"{generate_text(n, 3)[:9]} badge K{n:04d} {generate_text(-n, 9)}",
            [("badge", 16, 21)],
        )
        for n in range(300)
    ]
    rows += [(None, None), (generate_text(0, 30), [(None, 0, 3)])]
    training_df = spark.createDataFrame(
        rows, "text string, spans array<struct<kind: string, start: int, end: int>>"
    )
    assert extract_tagged_spans(
        fit_tagger(training_df), "lost my badge K7777 today"
    ) == [("badge", "K7777")]
