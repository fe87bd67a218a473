"""Named entity tagging with a skip-chain CRF: feature extraction and conversion of word labels to spans."""

from __future__ import annotations

import re
import string
import unicodedata
import zlib
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa

from twinledger.llm.skip_chain import CONTEXT_RADIUS, Tokens, fit_crf
from twinledger.llm.spans import Span
from twinledger.llm.tasks import split_ranges_by_size
from twinledger.llm.words import WordCache, WordBatch

Example = tuple[str, Sequence[Span]]

# Features seen in fewer examples are treated as unknown, so the CRF learns to handle out-of-vocabulary words.
MIN_EXAMPLES_PER_FEATURE = 3

_PUNCTUATION = string.punctuation + "«»„“”‘’¿¡…–—"
_WORD_SHAPE_TABLE = str.maketrans(
    string.digits + string.ascii_letters, 10 * "0" + 26 * "x" + 26 * "X"
)
_MAX_SHAPE_LENGTH = 14
_AREA_CODE_PATTERN = re.compile(r"\([0-9]+\)")
_FEATURES_PER_WORD = 3
_NEW_WORD, _NEW_SHAPE, _NEW_CLASS, _PADDING = range(4)
_TRAINING_BATCH_SIZE = 50
# Whole texts are decoded in batches of up to this many words, so the CRF's messages fit in the CPU cache.
_WORDS_PER_BATCH = 1 << 14


class EntityTagger:
    """A CRF tagger trained on labelled examples, whose spans define the entity types.

    `word_classes` maps lowercase words to classes such as "title", so that similar words share weights.
    """

    def __init__(self, examples: Sequence[Example], word_classes: Mapping[str, str]):
        self._word_classes = word_classes
        self._memo = WordCache(pa.list_(pa.int32(), _FEATURES_PER_WORD + 1))
        self.kinds = [
            None,
            *sorted({span.kind for _, spans in examples for span in spans}),
        ]
        feature_counts = Counter(
            name
            for text, _ in examples
            for name in set().union(*map(self._features, set(text.split())))
        )
        frequent_features = sorted(
            name
            for name, count in feature_counts.items()
            if count >= MIN_EXAMPLES_PER_FEATURE
        )
        self._feature_ids = {
            name: feature_id
            for feature_id, name in enumerate(frequent_features, _PADDING + 1)
        }
        training_batches = [
            self._labelled_tokens(batch)
            for batch in batched(examples, _TRAINING_BATCH_SIZE)
        ]
        self.field = fit_crf(
            training_batches, _PADDING + 1 + len(frequent_features), len(self.kinds)
        )
        self._inner_shapes = {
            (span.kind, self._features(word)[1])
            for text, spans in examples
            for span in spans
            for word in text[span.start : span.end].split()[:-1]
        }

    def find(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's entity spans: consecutive words with the same label, trimmed of surrounding punctuation."""
        words = WordBatch(texts)
        cached_features = self._memo.look_up(words.distinct, self._describe)
        word_features = cached_features.values.to_numpy().reshape(
            -1, _FEATURES_PER_WORD + 1
        )
        spans_by_text = [[] for _ in range(len(texts))]
        for start, stop in split_ranges_by_size(
            words.counts + CONTEXT_RADIUS, _WORDS_PER_BATCH
        ):
            tokens, positions = _build_padded_tokens(words, word_features, start, stop)
            for first_idx, last_idx, kind in self._entities(
                words, words.bounds[start], self.field.label(tokens)[positions]
            ):
                spans_by_text[words.text_of[first_idx]] += _build_trimmed_span(
                    words, first_idx, last_idx, kind
                )
        return spans_by_text

    def _entities(
        self, words: WordBatch, word_offset: int, labels: np.ndarray
    ) -> Iterator[tuple[int, int, str]]:
        """Yield (first word index, last word index, entity type) for each run of the same label within a text.

        Trailing punctuation also ends a run, unless the training examples contain that word shape inside an entity
        of the same type (e.g. an initial in a name).
        """
        labels, first_idx = np.append(labels, 0), None
        for i in np.flatnonzero(labels).tolist():
            word_idx = word_offset + i
            kind = self.kinds[labels[i]]
            first_idx = word_idx if first_idx is None else first_idx
            word = words.distinct[words.codes[word_idx]].as_py()
            can_continue = (
                word[-1] not in _PUNCTUATION
                or (kind, self._features(word)[1]) in self._inner_shapes
            )
            if not (
                can_continue
                and labels[i + 1] == labels[i]
                and words.text_of[word_idx + 1] == words.text_of[word_idx]
            ):
                yield first_idx, word_idx, kind
                first_idx = None

    def _labelled_tokens(
        self, examples: Sequence[Example]
    ) -> tuple[Tokens, np.ndarray]:
        words = WordBatch(pa.array([text for text, _ in examples]))
        word_features = np.array(
            self._describe(words.distinct.to_pylist()), np.int32
        ).reshape(-1, _FEATURES_PER_WORD + 1)
        tokens, positions = _build_padded_tokens(words, word_features, 0, len(examples))
        starts, ends = (
            words.character_offsets(words.text_of, offsets)
            for offsets in (words.starts, words.ends)
        )
        labels = np.zeros(len(tokens.codes), np.int64)
        for example_idx, (_, spans) in enumerate(examples):
            for span in spans:
                overlaps_span = (
                    (words.text_of == example_idx)
                    & (starts < span.end)
                    & (ends > span.start)
                )
                labels[positions[overlaps_span]] = self.kinds.index(span.kind)
        return tokens, labels

    def _describe(self, words: list[str]) -> list[tuple[int, ...]]:
        """Return each word's feature ids, followed by its mention id from `_compute_mention_id`."""
        get_feature_id = self._feature_ids.get
        return [
            (
                get_feature_id(word_form, _NEW_WORD),
                get_feature_id(shape, _NEW_SHAPE),
                get_feature_id(word_class, _NEW_CLASS),
                _compute_mention_id(word),
            )
            for word, (word_form, shape, word_class) in zip(
                words, map(self._features, words)
            )
        ]

    def _features(self, word: str) -> tuple[str, str, str]:
        stripped = _strip_punctuation_and_possessive(word)
        lower = stripped.lower()
        case = "X" if stripped.isupper() else "Xx" if stripped[:1].isupper() else "x"
        shape = (
            case
            if stripped.isalpha()
            else stripped[:_MAX_SHAPE_LENGTH].translate(_WORD_SHAPE_TABLE)
        )
        trailing_punctuation = word[-1] if word[-1] in _PUNCTUATION else ""
        return (
            f"word {lower}",
            f"shape {shape} {trailing_punctuation}",
            f"class {self._word_classes.get(lower)} {case}",
        )


def _strip_punctuation_and_possessive(word: str) -> str:
    return word.strip(_PUNCTUATION).removesuffix("'s").removesuffix("’s")


def _compute_mention_id(word: str) -> int:
    """Return an id shared by words that differ only in case, accents, punctuation or a possessive suffix.

    The id is 0 (no skip edges) unless the word is a candidate entity mention: capitalised or containing a digit.
    """
    stripped = _strip_punctuation_and_possessive(word)
    if (
        len(stripped) < 3
        or not stripped[0].isupper()
        and (stripped.isalpha() or not any(map(str.isdigit, stripped)))
    ):
        return 0
    normalized = "".join(
        filter(str.isalnum, unicodedata.normalize("NFKD", stripped).casefold())
    )
    return zlib.crc32(normalized.encode()) >> 1 | 1


def _build_padded_tokens(
    words: WordBatch, word_features: np.ndarray, start: int, stop: int
) -> tuple[Tokens, np.ndarray]:
    """Return padded tokens for the texts in [`start`, `stop`) and each word's position in the padded sequence."""
    word_slice = slice(words.bounds[start], words.bounds[stop])
    encoded = pa.array(words.codes[word_slice]).dictionary_encode()
    word_features = word_features[encoded.dictionary.to_numpy()]
    word_codes = encoded.indices.to_numpy()
    text_indices = words.text_of[word_slice].astype(np.int64) - start
    positions = np.arange(len(word_codes)) + CONTEXT_RADIUS * (text_indices + 1)

    codes = np.full(
        len(word_codes) + CONTEXT_RADIUS * (stop - start + 1), len(word_features)
    )
    codes[positions] = word_codes
    mentions = np.zeros(len(codes), np.int64)
    mention_ids = word_features[:, -1][word_codes]
    mentions[positions] = np.where(mention_ids > 0, text_indices << 32 | mention_ids, 0)
    features = np.vstack([word_features[:, :-1], np.full(_FEATURES_PER_WORD, _PADDING)])
    return Tokens(features, codes, mentions), positions


def _build_trimmed_span(
    words: WordBatch, first_idx: int, last_idx: int, kind: str
) -> list[Span]:
    """Return the span of an inclusive word range without surrounding punctuation, or an empty list if nothing remains."""
    first_word, last_word = (
        words.distinct[words.codes[word_idx]].as_py()
        for word_idx in (first_idx, last_idx)
    )
    start, end = words.character_offsets(
        words.text_of[[first_idx, last_idx]], words.starts[[first_idx, last_idx]]
    ).tolist()
    start += (
        0
        if _AREA_CODE_PATTERN.match(first_word)
        else first_word.find(_strip_punctuation_and_possessive(first_word))
    )
    end += last_word.find(_strip_punctuation_and_possessive(last_word)) + len(
        _strip_punctuation_and_possessive(last_word)
    )
    return [Span(kind, start, end)] if start < end else []
