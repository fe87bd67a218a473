"""Test credential patterns against reference regexes, and inferred automata against their sources and held-out data.

All credentials in this file are synthetic.
"""

import hashlib
import random
import re
from collections import Counter

import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    load_sample_rows,
    sort_rows,
)
from twinledger.llm.automata import UNSEEN_TRANSITION_BITS, infer_automaton
from twinledger.llm.credential_formats import (
    generate_synthetic_examples,
    classify_secret,
)
from twinledger.llm.credentials import (
    PATTERN_KINDS,
    find_secrets,
    infer_formats,
    bootstrap_credential_examples,
)
from twinledger.llm.spans import summarize_spans

NON_SECRET_TEXTS = [
    "getUserAccountSettingsFromDatabase",
    "AbstractSingletonProxyFactoryBean",
    "//www.example.org/wiki/Main_Page/2020/index.html",
    "Donaudampfschifffahrtsgesellschaft",
    "x86_64-unknown-linux-gnu-gcc-12.2.0",
    "IMG_20200101_123456_HDR.jpg",
    "123e4567-e89b-12d3-a456-426614174000",
    "4111111111111111",
]


def find_reference_matches(text: str) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def formats(spark):
    return infer_formats(bootstrap_credential_examples(create_documents_df(spark, [])))


def test_state_merging_recovers_source_automaton():
    rng = random.Random(0)
    # The source emits "x" followed by repetitions of "ab", stopping with probability 1/4 at each step.
    examples = [
        "x" + "ab" * next(n for n in range(999) if rng.random() < 0.25)
        for _ in range(3000)
    ]
    automaton = infer_automaton(examples)
    assert len(automaton.steps) == 3
    for repeats in (0, 3, 60):
        assert 2 ** -(
            automaton.bits("x" + "ab" * repeats) / (repeats + 1)
        ) == pytest.approx((0.75**repeats * 0.25) ** (1 / (repeats + 1)), rel=0.05)
    assert automaton.bits("xba") > UNSEEN_TRANSITION_BITS


def test_classifies_held_out_strings(formats):
    outcomes = Counter(
        (is_secret, classify_secret(value, formats) == (kind if is_secret else None))
        for kind, is_secret, value in generate_synthetic_examples(100, seed=1)
    )
    assert outcomes[True, False] <= 0.02 * outcomes[True, True]
    assert outcomes[False, False] == 0
    assert [classify_secret(value, formats) for value in NON_SECRET_TEXTS] == [
        None
    ] * len(NON_SECRET_TEXTS)


def test_base_spans_match_reference_regexes(spark, formats):
    rng = random.Random(0)
    fragments = [
        "Token",
        "API_key",
        "paſſword",
        "secret",
        "=",
        ": ",
        " ",
        '"',
        "abc",
        "0f" * 6,
        "AKIA",
        "Z7" * 4,
        "é",
        "\n",
    ]
    fuzz_rows = [(2000 + i, "".join(rng.choices(fragments, k=25))) for i in range(2000)]
    rows = [*EDGE_CASE_ROWS, *fuzz_rows, *load_sample_rows()]
    expected = []
    for doc_id, text in rows:
        matches = find_reference_matches(text or "")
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
            find_secrets(create_documents_df(spark, rows), formats), PATTERN_KINDS
        )
    )
    assert [row[:-1] for row in result] == [row[:-1] for row in sort_rows(expected)]
    assert all(
        set(base[-1].split(",")) <= {"", *actual[-1].split(",")}
        for actual, base in zip(result, sort_rows(expected))
    )
    assert {doc_id for doc_id, *_ in set(result) - set(expected)} <= {
        doc_id for doc_id, _ in fuzz_rows
    }


def test_inferred_formats_detect_secrets_missed_by_patterns(spark, formats):
    token = next(
        value
        for kind, _, value in generate_synthetic_examples(1, seed=2)
        if kind == "repository_token"
    )
    text = f"é export AUTH={token}. Then token={token} and {' '.join(NON_SECRET_TEXTS)}"
    (spans,) = (
        find_secrets(create_documents_df(spark, [(1, text)]), formats)
        .select("spans")
        .first()
    )
    assert [(span.kind, text[span.start : span.end]) for span in spans] == [
        ("repository_token", token),
        ("assign", f"token={token}"),
    ]


def test_infers_custom_key_format_from_corpus(spark):
    rng = random.Random(0)
    keys = [
        f"hx7q-{rng.randbytes(4).hex()}-{rng.randbytes(4).hex()}" for _ in range(150)
    ]
    rows = [
        *((doc_id, f'api_key: "{key}"') for doc_id, key in enumerate(keys[1:], 1)),
        (0, f"use {keys[0]} here"),
    ]
    (spans,) = (
        find_secrets(create_documents_df(spark, rows))
        .where("doc_id = 0")
        .select("spans")
        .first()
    )
    assert [tuple(span) for span in spans] == [
        ("house_key", 4, 4 + len(keys[0]), False)
    ]
