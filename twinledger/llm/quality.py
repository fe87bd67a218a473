"""Quality filters based on repetition coverage: the fraction of a text in repeated word n-grams and lines."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from twinledger.llm.corpus import TEXT_EXPR, select_texts
from twinledger.llm.tasks import (
    sizes_to_offsets,
    map_texts,
    distribute_package,
    split_text_batches,
)
from twinledger.llm.words import WordBatch, slice_bytes, splitmix64

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
_ROLLING_HASH_MULTIPLIER = np.uint64(0x9E3779B185EBCA87)
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a text.

    Coverage is a fraction of the characters in words. N-gram coverage includes first occurrences, and its
    threshold decreases with n, because long prose repeats most of its bigrams but few long phrases.
    """

    min_words: int = 20
    max_repeat_word_percent: int = 30
    max_ngram_coverage: Mapping[int, float] = field(
        default_factory=lambda: {2: 0.9, 3: 0.7, 5: 0.5, 8: 0.4, 10: 0.35}
    )
    max_line_coverage: float = 0.3
    max_symbols_per_word: float = 0.1
    max_capital_share: float = 0.4


def quality_signals(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality signals and evaluate the rules for each row, in a single pass without a shuffle.

    Counts: `n_words`; `word_chars`; `n_symbols`; `n_dup_lines`, the non-blank lines that duplicate an earlier
    line; and `n_repeat_words`, the words inside any repeated 8-word window. `base_failed` flags too few words
    or too many repeated words. `kept` is false if any rule fails, and `reason` names the first failed rule.
    `line_coverage` and each `coverage_<n>gram` are the fractions checked against the thresholds.

    A null or blank text has all-zero signals and fails as too short. Rows are evaluated independently, so ids
    and duplicate rows have no effect. Windows are compared by 64-bit hash, lines by exact match.
    Other columns are ignored, and empty input returns no rows.
    """
    coverage_columns = [
        "line_coverage",
        *(f"coverage_{n}gram" for n in sorted(rules.max_ngram_coverage)),
    ]
    schema_fields = [
        *(f"{name} bigint" for name in ("doc_id", *_COUNT_COLUMNS)),
        "base_failed boolean, kept boolean, reason string",
        *(f"{name} double" for name in coverage_columns),
    ]
    return map_texts(
        select_texts(documents),
        lambda batch: {
            "doc_id": batch["doc_id"],
            **_apply_quality_rules(batch["text"], rules),
        },
        ", ".join(schema_fields),
    )


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that `quality_signals` marks as `kept`, unchanged."""
    distribute_package(documents.sparkSession)

    @arrow_udf("boolean")
    def passes_quality_rules(texts: pa.Array) -> pa.Array:
        batches = split_text_batches([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate(
                [
                    _apply_quality_rules(batch["text"], rules)["kept"]
                    for batch in batches
                ]
            )
        )

    return documents.where(passes_quality_rules(expr(TEXT_EXPR)))


def _apply_quality_rules(texts: pa.Array, rules: QualityRules) -> dict[str, np.ndarray]:
    signals = _compute_signals(WordBatch(texts), set(rules.max_ngram_coverage))
    n_words = signals["n_words"]
    failures = {
        "too_short": n_words < rules.min_words,
        "repeated_words": 100 * signals["n_repeat_words"]
        > rules.max_repeat_word_percent * n_words,
        "repeated_lines": signals["line_coverage"] > rules.max_line_coverage,
        **{
            f"repeated_{n}grams": signals[f"coverage_{n}gram"] > threshold
            for n, threshold in rules.max_ngram_coverage.items()
        },
        "symbols": signals["n_symbols"] > rules.max_symbols_per_word * n_words,
        "capitals": signals["n_capitals"]
        > rules.max_capital_share * signals["word_chars"],
    }
    failure_matrix = np.stack(list(failures.values()))
    passed = ~failure_matrix.any(axis=0)
    return signals | {
        "base_failed": failures["too_short"] | failures["repeated_words"],
        "kept": passed,
        "reason": pa.array(list(failures)).take(
            pa.array(failure_matrix.argmax(axis=0), mask=passed)
        ),
    }


def _compute_signals(
    words: WordBatch, ngram_lengths: set[int]
) -> dict[str, np.ndarray]:
    word_lengths = pc.utf8_length(words.distinct).to_numpy()[words.codes]
    word_chars = words.total(word_lengths)
    n_dup_lines, dup_line_chars = _count_duplicate_lines(words, word_lengths)
    signals = {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": _count_bytes(
            words, np.logical_or.reduce([words.data == symbol for symbol in SYMBOLS])
        ),
        "n_capitals": _count_bytes(
            words, (words.data >= ord("A")) & (words.data <= ord("Z"))
        ),
        "n_dup_lines": n_dup_lines,
        "line_coverage": dup_line_chars / np.maximum(word_chars, 1),
    }
    for n, starts in _find_repeated_ngrams(words, max(ngram_lengths | {REPEAT_WINDOW})):
        if n == REPEAT_WINDOW or n in ngram_lengths:
            covered_indices = _find_covered_words(starts, n, len(word_lengths))
            if n == REPEAT_WINDOW:
                signals["n_repeat_words"] = np.bincount(
                    words.text_of[covered_indices], minlength=len(word_chars)
                )
            covered_chars = np.bincount(
                words.text_of[covered_indices],
                word_lengths[covered_indices],
                len(word_chars),
            )
            signals[f"coverage_{n}gram"] = covered_chars / np.maximum(word_chars, 1)
    return signals


def _find_repeated_ngrams(
    words: WordBatch, max_n: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n from 1 to `max_n` with the start indices of the n-grams that repeat within their text.

    Each iteration extends the rolling hashes by one word. An n-gram can only repeat if its first
    n - 1 words do, so in typical prose most candidates are pruned in the first few iterations.
    """
    word_hashes = splitmix64(np.arange(len(words.distinct)))[words.codes]
    starts = np.arange(len(word_hashes))
    hashes = splitmix64(~np.arange(len(words.counts)))[words.text_of]
    for n in range(1, max_n + 1):
        in_bounds = starts + n <= words.bounds[1:][words.text_of[starts]]
        starts = starts[in_bounds]
        hashes = (
            hashes[in_bounds] * _ROLLING_HASH_MULTIPLIER + word_hashes[starts + n - 1]
        )
        hash_codes = pa.array(hashes).dictionary_encode().indices.to_numpy()
        is_repeated = np.bincount(hash_codes)[hash_codes] > 1
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]
        yield n, starts


def _find_covered_words(
    starts: np.ndarray, ngram_length: int, n_words: int
) -> np.ndarray:
    is_covered = np.zeros(n_words, bool)
    for offset in range(ngram_length):
        is_covered[starts + offset] = True
    return np.flatnonzero(is_covered)


def _count_duplicate_lines(
    words: WordBatch, word_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count, per text, the non-blank lines that duplicate an earlier line and the characters in their words."""
    line_bounds = np.append(0, np.flatnonzero(words.data == ord("\n")) + 1)
    line_chars = np.diff(
        sizes_to_offsets(word_lengths)[np.searchsorted(words.starts, line_bounds)]
    )
    line_text_indices = (
        np.searchsorted(words.text_starts, line_bounds[:-1], "right") - 1
    )
    line_codes = (
        slice_bytes(words.data, line_bounds).dictionary_encode().indices.to_numpy()
    )
    is_duplicate = line_chars > 0
    is_duplicate[
        np.unique(line_text_indices << 32 | line_codes, return_index=True)[1]
    ] = False
    dup_text_indices = line_text_indices[is_duplicate]
    n_texts = len(words.counts)
    return np.bincount(dup_text_indices, minlength=n_texts), np.bincount(
        dup_text_indices, line_chars[is_duplicate], n_texts
    )


def _count_bytes(words: WordBatch, byte_mask: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(byte_mask), words.text_starts))
