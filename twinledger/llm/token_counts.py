"""Token counting with a linear-time longest-match automaton (Song et al., "Fast WordPiece Tokenization", 2021)."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from twinledger.llm.corpus import select_texts
from twinledger.llm.tasks import Columns, map_texts
from twinledger.llm.tokenizing import tokenizer_file
from twinledger.llm.words import WordCache, WordBatch

DEFAULT_VOCABULARY = "piece_bpe_32k.model"
CONTINUATION_PREFIX = "##"
_WORD_START_MARKER = "▁"
# The trie has two roots: one for word-initial pieces and one for continuation pieces.
_START, _INSIDE, _STUCK = 0, 1, -1


def count_tokens(
    documents: DataFrame, vocabulary: Iterable[str] | None = None
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_tokens` and `n_unknown_words` for each row, in one pass without a shuffle.

    Text is split on ASCII whitespace, and each word is tokenized by greedy longest match against the
    vocabulary, where "##" marks a continuation piece. A word that cannot be fully tokenized is
    unknown and counts as one token. Runtime is linear in word length. Null and blank texts have zero counts.
    Rows are processed independently, so ids and duplicates do not affect the counts.
    Other columns are ignored, and empty input returns no rows.
    """
    pieces = load_vocabulary() if vocabulary is None else vocabulary
    automaton = documents.sparkSession.sparkContext.broadcast(
        LongestMatchAutomaton(pieces)
    )

    def count_batch_tokens(batch: pa.RecordBatch) -> Columns:
        words = WordBatch(batch["text"])
        pieces_per_word = automaton.value.count_all(words.distinct)[words.codes]
        unknown_counts = words.total(pieces_per_word == 0)
        return {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "n_tokens": words.total(pieces_per_word) + unknown_counts,
            "n_unknown_words": unknown_counts,
        }

    schema_ddl = (
        "doc_id bigint, n_words bigint, n_tokens bigint, n_unknown_words bigint"
    )
    return map_texts(select_texts(documents), count_batch_tokens, schema_ddl)


def load_vocabulary(path: str | None = None) -> list[str]:
    """Load a WordPiece vocabulary from a text file (one piece per line) or a SentencePiece `.model` file.

    For a SentencePiece model, pieces with the word-start marker become word-initial pieces and the rest become
    continuation pieces. A single character can be both.
    """
    path = path or tokenizer_file(DEFAULT_VOCABULARY)
    if not path.endswith(".model"):
        with open(path, encoding="utf-8") as file:
            return [piece for piece in file.read().split("\n") if piece]
    model = SentencePieceProcessor(model_file=path)
    special_checks = (model.is_unknown, model.is_control, model.is_byte)
    pieces = [
        model.id_to_piece(i)
        for i in range(len(model))
        if not any(check(i) for check in special_checks)
    ]
    initial_pieces = {
        piece.removeprefix(_WORD_START_MARKER)
        for piece in pieces
        if piece[0] == _WORD_START_MARKER or len(piece) == 1
    }
    continuation_pieces = {CONTINUATION_PREFIX + piece for piece in pieces}
    return sorted(
        piece
        for piece in initial_pieces | continuation_pieces
        if piece and _WORD_START_MARKER not in piece
    )


class LongestMatchAutomaton:
    """A vocabulary trie that counts the pieces in a word without backtracking or building substrings.

    When the next character has no transition, greedy matching would emit pieces from the consumed prefix
    and continue with the remaining suffix. Both depend only on the state, so each state stores the number of
    pieces emitted (failure pops, `_pops`) and the state for the suffix (failure link, `_failures`).
    """

    def __init__(self, vocabulary: Iterable[str]):
        self._memo = WordCache(pa.int32())
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_states = {self._insert(piece) for piece in vocabulary if piece}
        self._failures = [_STUCK] * len(self._edges)
        self._pops = [0] * len(self._edges)
        queue = deque([_START, _INSIDE])
        while queue:
            parent = queue.popleft()
            for character, state in self._edges[parent].items():
                failure_link = (
                    (_INSIDE, 1)
                    if state in terminal_states
                    else self._fail_over(parent, character)
                )
                self._failures[state], self._pops[state] = failure_link
                queue.append(state)

    def count(self, word: str) -> int:
        """Return the number of pieces in a word, or 0 if it cannot be fully tokenized."""
        edges, state, total = self._edges, _START, 0
        for character in word:
            next_state = edges[state].get(character)
            if next_state is None:
                next_state, n_popped = self._fail_over(state, character)
                if next_state == _STUCK:
                    return 0
                total += n_popped
            state = next_state
        while state not in (_INSIDE, _STUCK):
            total += self._pops[state]
            state = self._failures[state]
        return total if state == _INSIDE else 0

    def count_all(self, distinct_words: pa.Array) -> np.ndarray:
        """Apply `count` to an array of distinct words, caching the results."""
        return self._memo.look_up(
            distinct_words, lambda words: np.fromiter(map(self.count, words), np.int32)
        ).to_numpy()

    def _fail_over(self, state: int, character: str) -> tuple[int, int]:
        """Follow failure links until `character` has a transition; return the next state and the pop count."""
        n_popped = 0
        while self._failures[state] != _STUCK:
            n_popped += self._pops[state]
            state = self._failures[state]
            if character in self._edges[state]:
                return self._edges[state][character], n_popped
        return _STUCK, 0

    def _insert(self, piece: str) -> int:
        is_continuation = (
            piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
        )
        state = _INSIDE if is_continuation else _START
        for character in (
            piece.removeprefix(CONTINUATION_PREFIX) if is_continuation else piece
        ):
            state = self._edges[state].setdefault(character, len(self._edges))
            if state == len(self._edges):
                self._edges.append({})
        return state
