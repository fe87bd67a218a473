"""Encode texts as token ids using a Hugging Face `tokenizers` file."""

from __future__ import annotations

import os
import re
import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from twinledger.llm.tasks import sizes_to_offsets
from twinledger.llm.words import WordCache, WordBatch, slice_bytes

DEFAULT_TOKENIZER = "word_bpe_49k.json"
# Columns named `ids` are binary: one little-endian unsigned 32-bit integer per token.
ID_TYPE = np.dtype("<u4")

_ID_LIST_TYPE = pa.list_(pa.uint32())
# Latin-1 letters, which remain letters under any Unicode normalization or case conversion.
_LETTERS = "".join(
    filter(str.isalpha, string.ascii_letters + "".join(map(chr, range(0xC0, 0x100))))
)
_STEM_PATTERN = re.compile(f"^[{_LETTERS}]+$")
_WHITESPACE_PROBE_TEXT = " It's 12 34\tof ,, .. the\n\nÉté \r\n  end\x0b-\x0c- "


def tokenizer_file(name: str) -> str:
    """Resolve a file name against the directory in the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give the tokenizer's path, or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(
    spark: SparkSession, path: str | None = None
) -> Broadcast[Encoder]:
    """Read a tokenizer file on the driver and broadcast an `Encoder`, whose cache persists across tasks."""
    with open(path or tokenizer_file(DEFAULT_TOKENIZER), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(Encoder(file.read()))


class Encoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, without padding or truncation.

    Some tokenizers drop whitespace, fold case, and pre-tokenize each run of letters as one word. These use a
    fast path: "The" and "the," share a stem regardless of context, so only cache misses are
    tokenized. Other tokenizers fall back to encoding whole texts, which is several times slower.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._memo = WordCache(_ID_LIST_TYPE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        if self._works_by_stems:
            words = WordBatch(texts)
            return words.spell_out(self._word_ids(words.distinct))
        id_lists = pa.concat_arrays(
            [pa.array([self._text_ids(text.as_py())], _ID_LIST_TYPE) for text in texts]
        )
        return id_lists.values.to_numpy(), id_lists.offsets.to_numpy().astype(np.int64)

    def encode_ended(
        self, texts: pa.Array, eos_token_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like `encode`, but append `eos_token_id` to each text."""
        ids, offsets = self.encode(texts)
        return np.insert(ids, offsets[1:], eos_token_id).astype(
            ID_TYPE, copy=False
        ), offsets + np.arange(len(offsets))

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        """Encode each word as two cached parts: (lowercase stem, trailing punctuation), or (word, "") if it has no stem."""
        stems = pc.ascii_rtrim(words, string.punctuation)
        has_stem = pc.match_substring_regex(stems, _STEM_PATTERN.pattern)
        word_sizes = pc.binary_length(words).to_numpy()
        prefix_sizes = np.where(has_stem, pc.binary_length(stems), word_sizes)
        normalized = pc.if_else(has_stem, pc.ascii_lower(words), words)
        part_offsets = sizes_to_offsets(
            np.column_stack([prefix_sizes, word_sizes - prefix_sizes]).ravel()
        )
        parts = slice_bytes(
            normalized.buffers()[2], part_offsets, pa.string()
        ).dictionary_encode()
        ids = self._memo.look_up(parts.dictionary, self._part_ids).take(parts.indices)
        return pa.ListArray.from_arrays(ids.offsets.to_numpy()[::2].copy(), ids.values)

    def _part_ids(self, parts: list[str]) -> list[list[int]]:
        """Encode word parts. Stems go directly to the model, which is 4x faster than the full tokenizer pipeline."""
        tokenize = self._tokenizer.model.tokenize
        char_map = self._model_spelling
        return [
            (
                [token.id for token in tokenize(part.translate(char_map))]
                if _STEM_PATTERN.match(part)
                else self._text_ids(part)
            )
            for part in parts
        ]

    def _text_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _model_words(self, *texts: str) -> list[str]:
        """Normalize and pre-tokenize texts into the words that the tokenizer's model receives."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = map(normalizer.normalize_str, texts) if normalizer else texts
        return [
            word
            for text in normalized
            for word, _ in pre_tokenizer.pre_tokenize_str(text)
        ]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    @cached_property
    def _model_spelling(self) -> dict[int, str]:
        return {ord(letter): "".join(self._model_words(letter)) for letter in _LETTERS}

    @cached_property
    def _works_by_stems(self) -> bool:
        """Whether the tokenizer supports the stem fast path. Added tokens can rule it out, as they are matched first."""
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        if self._tokenizer.pre_tokenizer is None or any(
            re.fullmatch(r"(?s)\w*\W*|.*\s.*", token) for token in added_tokens
        ):
            return False
        stem = _LETTERS.translate(self._model_spelling)
        return (
            self._model_words(_WHITESPACE_PROBE_TEXT)
            == self._model_words(*_WHITESPACE_PROBE_TEXT.split())
            and self._model_words(string.ascii_uppercase)
            == self._model_words(string.ascii_lowercase)
            and all(
                self._model_words(_LETTERS + suffix)
                == [stem, *self._model_words(suffix)]
                for suffix in string.punctuation
            )
        )
