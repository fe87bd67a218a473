"""Vectorized word splitting for batches of texts, and a cache of per-word results."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from twinledger.llm.tasks import sizes_to_offsets

MEMO_BYTES = 32 << 20
_WORDS_PER_CALL = 8192


class WordBatch:
    """A batch of texts split into words on ASCII whitespace. Texts must not be null.

    `data` holds the UTF-8 texts, each followed by a newline, and `text_starts` holds their byte offsets.
    Word i is `data[starts[i]:ends[i]]`, and text t contains the words in `range(bounds[t], bounds[t + 1])`.
    """

    def __init__(self, texts: pa.Array):
        terminated_texts = pc.binary_join_element_wise(
            texts.cast(pa.string()), "", "\n"
        )
        self.text_starts = sizes_to_offsets(
            pc.binary_length(terminated_texts).to_numpy()
        )
        self.data = np.frombuffer(
            terminated_texts.buffers()[2], np.uint8, self.text_starts[-1]
        )
        self.in_word = (self.data != ord(" ")) & (
            (self.data < ord("\t")) | (self.data > ord("\r"))
        )
        word_boundaries = np.flatnonzero(np.diff(self.in_word, prepend=False))
        self.starts = word_boundaries[::2].copy()
        self.ends = word_boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    @property
    def distinct(self) -> pa.Array:
        """The distinct words in the batch."""
        return self._encoded.dictionary

    @property
    def codes(self) -> np.ndarray:
        """The index of each word in `distinct`."""
        return self._encoded.indices.to_numpy()

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        return np.diff(sizes_to_offsets(word_values)[self.bounds])

    def spell_out(
        self, distinct_word_lists: pa.ListArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand one list per distinct word to every occurrence; return the flattened values and per-text offsets."""
        word_lists = distinct_word_lists.take(self.codes)
        return word_lists.values.to_numpy(), word_lists.offsets.to_numpy()[
            self.bounds
        ].astype(np.int64)

    def character_offsets(
        self, text_indices: np.ndarray, byte_offsets: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in `data` to code point offsets relative to the start of their texts."""
        starts = self.text_starts[text_indices]
        n_continuation_bytes = np.searchsorted(
            self._continuations, byte_offsets
        ) - np.searchsorted(self._continuations, starts)
        return byte_offsets - starts - n_continuation_bytes

    @cached_property
    def _continuations(self) -> np.ndarray:
        return np.flatnonzero(self.data >> 6 == 0b10)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return slice_bytes(
            self.data[self.in_word],
            sizes_to_offsets(self.ends - self.starts),
            pa.string(),
        ).dictionary_encode()


class WordCache:
    """Caches the results of a single per-word function, using up to roughly `MEMO_BYTES`.

    Most words in a text are cache hits, so the expensive computation runs on only a small fraction of them.
    The cache does not store the function: a reference cycle with its owner would keep both in memory after a job.
    """

    def __init__(self, result_type: pa.DataType):
        self._words = pa.array([], pa.string())
        self._results = pa.array([], result_type)

    def look_up(
        self, distinct_words: pa.Array, compute: Callable[[list[str]], Sequence]
    ) -> pa.Array:
        """Return the result for each distinct word, calling `compute` only on cache misses."""
        if self._words.nbytes + self._results.nbytes > MEMO_BYTES:
            # Evict the newer half, since frequent words tend to be cached first.
            half = len(self._words) // 2
            self._words, self._results = self._words[:half], self._results[:half]
        query_indices = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(query_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[query_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._learn(distinct_words.take(misses), compute)
        return self._results.take(cache_indices)

    def _learn(self, words: pa.Array, compute: Callable[[list[str]], Sequence]) -> None:
        batches = (
            words[start : start + _WORDS_PER_CALL].to_pylist()
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        results = [pa.array(compute(batch), self._results.type) for batch in batches]
        self._results = pa.concat_arrays([self._results, *results])
        self._words = pa.concat_arrays([self._words, words])


def slice_bytes(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType = pa.binary()
) -> pa.Array:
    """Return a zero-copy Arrow array of the byte ranges in `data` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def splitmix64(numbers: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 output function."""
    mixed = numbers.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)
