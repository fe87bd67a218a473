"""Test quality signals against a brute-force reference, and filtering against synthetic and labelled documents."""

import random
from collections import Counter

import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    load_sample_rows,
    sort_rows,
    generate_text,
    with_clashing_columns,
    split_words,
)
from twinledger.llm.quality import QualityRules, drop_low_quality, quality_signals

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
NGRAM_LENGTHS = sorted(QualityRules().max_ngram_coverage)


def find_repeated_ngram_words(words: list[str], n: int) -> list[str]:
    ngrams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    covered_indices = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(n)
    }
    return [words[i] for i in covered_indices]


def compute_reference_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    line_counts = Counter(
        line for line in (text or "").split("\n") if split_words(line)
    )
    word_chars = len("".join(words))
    n_repeat_words = len(find_repeated_ngram_words(words, 8))
    return (
        doc_id,
        len(words),
        word_chars,
        sum(character in "#*$%&|<>" for character in text or ""),
        line_counts.total() - len(line_counts),
        n_repeat_words,
        len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
        sum(
            (count - 1) * len("".join(split_words(line)))
            for line, count in line_counts.items()
        )
        / max(word_chars, 1),
        *(
            len("".join(find_repeated_ngram_words(words, n))) / max(word_chars, 1)
            for n in NGRAM_LENGTHS
        ),
    )


def test_signals_match_brute_force(spark):
    rng = random.Random(1)
    repetitive_texts = [
        "".join(
            rng.choices(["a ", "é ", "#\n", " \n"], [9, 3, 1, 1], k=rng.randrange(90))
        )
        for _ in range(200)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(repetitive_texts, 2000),
        *load_sample_rows()[:300],
    ]
    coverage_columns = ["line_coverage", *(f"coverage_{n}gram" for n in NGRAM_LENGTHS)]
    signals_df = quality_signals(create_documents_df(spark, rows))
    assert collect_sorted_rows(
        signals_df, "doc_id", *COUNT_COLUMNS, *coverage_columns
    ) == sort_rows(compute_reference_metrics(*row) for row in rows)


def test_each_rule_reports_its_rejection_reason(spark):
    texts_by_reason = {
        None: generate_text(0, 20),
        "too_short": generate_text(0, 19),
        "repeated_words": f"{generate_text(1, 8)} {generate_text(2, 37)} {generate_text(1, 8)}",
        "repeated_lines": "\n".join(
            f"{generate_text(line, 4)}\n{generate_text('menu', 3)}"
            for line in range(20)
        ),
        "repeated_5grams": " ".join(
            f"{generate_text(phrase, 4)} {generate_text('refrain', 6)}"
            for phrase in range(20)
        ),
        "symbols": generate_text(0, 50).replace(" ", " | "),
        "capitals": generate_text(0, 50).upper(),
    }
    signals_df = quality_signals(
        create_documents_df(spark, list(enumerate(texts_by_reason.values())))
    )
    expected = [
        (doc_id, reason is None, reason)
        for doc_id, reason in enumerate(texts_by_reason)
    ]
    assert collect_sorted_rows(signals_df, "doc_id", "kept", "reason") == expected


@pytest.mark.parametrize(("quality", "least_agreement"), [(1, 0.99), (0, 0.95)])
def test_filter_agrees_with_quality_labels(spark, quality, least_agreement):
    labelled_ids = {
        doc_id
        for doc_id, label in load_sample_rows("labels", "doc_id", "quality")
        if label == quality
    }
    rows = [
        (doc_id, text)
        for doc_id, text in load_sample_rows()
        if doc_id in labelled_ids and len(split_words(text)) >= 20
    ]
    kept_flags = [
        is_kept
        for (is_kept,) in collect_sorted_rows(
            quality_signals(create_documents_df(spark, rows)), "kept"
        )
    ]
    assert kept_flags.count(bool(quality)) / len(kept_flags) >= least_agreement


def test_drop_low_quality_filters_rows_and_preserves_columns(spark):
    documents_df = with_clashing_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    filtered_df = drop_low_quality(documents_df)
    assert filtered_df.schema == documents_df.schema
    assert collect_sorted_rows(filtered_df, "doc_id", "kept") == [
        (doc_id, "mine") for doc_id in (7, 7, 7, 9, None)
    ]
