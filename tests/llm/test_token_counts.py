"""Test the longest-match automaton and encoder against naive greedy matching and the tokenizers library."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    load_sample_rows,
    sort_rows,
    reference_token_ids,
    generate_text,
    split_words,
)
from twinledger.llm import words
from twinledger.llm.token_counts import (
    LongestMatchAutomaton,
    count_tokens,
    load_vocabulary,
)
from twinledger.llm.tokenizing import Encoder, tokenizer_file

WORD_PIECE_SETS = st.sets(st.text("abé", min_size=1, max_size=5), max_size=25)


def count_tokens_greedily(
    word: str, initial_pieces: set[str], continuation_pieces: set[str]
) -> int:
    count = 0
    while word:
        matches = [
            piece
            for piece in (continuation_pieces if count else initial_pieces)
            if word.startswith(piece)
        ]
        if not matches:
            return 0
        word, count = word[max(map(len, matches)) :], count + 1
    return count


@settings(max_examples=400, deadline=None, database=None)
@given(
    WORD_PIECE_SETS, WORD_PIECE_SETS, st.lists(st.text("abé", max_size=14), max_size=20)
)
def test_automaton_counts_match_greedy_reference(
    initial_pieces, continuation_pieces, input_words
):
    automaton = LongestMatchAutomaton(
        [*initial_pieces, *(f"##{piece}" for piece in continuation_pieces)]
    )
    assert list(map(automaton.count, input_words)) == [
        count_tokens_greedily(w, initial_pieces, continuation_pieces)
        for w in input_words
    ]


def test_long_partial_match_takes_linear_time():
    automaton = LongestMatchAutomaton(["a", "##a", "##" + "a" * 5000 + "b"])
    assert automaton.count("a" * 300_000) == 300_000


def test_counts_match_wordpiece_tokenizer(spark):
    pieces = ["[UNK]", *load_vocabulary()]
    model = WordPiece(
        dict(zip(pieces, range(len(pieces)))),
        unk_token="[UNK]",
        max_input_chars_per_word=1000,
    )
    rows = [
        row
        for row in [
            *EDGE_CASE_ROWS,
            (10, "\U0010fffd is unknown"),
            *load_sample_rows()[:100],
        ]
        if row[0] != 8
    ]
    expected = []
    for doc_id, text in rows:
        ids = [token.id for word in split_words(text) for token in model.tokenize(word)]
        expected.append((doc_id, len(split_words(text)), len(ids), ids.count(0)))
    assert collect_sorted_rows(
        count_tokens(create_documents_df(spark, rows))
    ) == sort_rows(expected)


def test_count_tokens_with_custom_vocabulary_and_long_word(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("x\n##xxx\n##x\n")
    documents_df = create_documents_df(spark, [(1, "x" * 70_001), (2, "##x xy")])
    counts_df = count_tokens(documents_df, load_vocabulary(str(tmp_path / "vocab.txt")))
    assert collect_sorted_rows(counts_df) == [(1, 1, 1 + 23_333 + 1, 0), (2, 2, 2, 2)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_when_cache_overflows(monkeypatch, name):
    monkeypatch.setattr(words, "MEMO_BYTES", 2000)
    with open(tokenizer_file(name), encoding="utf-8") as file:
        encoder = Encoder(file.read())
    for texts in (
        [text or "" for _, text in EDGE_CASE_ROWS[:-1]],
        [generate_text(1, 300)],
        [""],
        [generate_text(2, 90), generate_text(1, 300)],
    ):
        ids, offsets = encoder.encode(pa.array(texts))
        assert [
            ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
        ] == reference_token_ids(texts, name)


def test_encoder_matches_reference_on_mixed_case_combining_marks_and_punctuation():
    rng = random.Random(0)
    fragments = [
        *"AJIsSté'.,<|>_1 \n\u030c\u0301\u0338\u00a0İΣ中\u1100\u1161",
        "'LL",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(20_000)]
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        ids, offsets = Encoder(file.read()).encode(pa.array(texts))
    assert [
        ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ] == reference_token_ids(texts)
