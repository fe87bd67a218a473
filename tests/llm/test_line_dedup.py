"""Test patience diff and cross-document deduplication of line blocks."""

import random
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    load_sample_rows,
    sort_rows,
    generate_text,
    with_clashing_columns,
)
from twinledger.llm import line_dedup
from twinledger.llm.line_dedup import (
    OverlapRules,
    deduplicate_lines,
    line_dedup_report,
    shared_blocks,
)
from twinledger.llm.patience import IndexedSequence, align, find_common_blocks


def text_of(letters: str, words_per_line: int = 10) -> str:
    """Generate one line per letter. Equal letters produce identical lines, and a space produces a blank line."""
    return "\n".join(
        generate_text(letter, words_per_line) if letter != " " else ""
        for letter in letters
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.text("abcdef", max_size=25), st.text("abcdef", max_size=25))
def test_alignment_is_maximal_common_subsequence(left, right):
    anchors = [(-1, -1), *align(left, right), (len(left), len(right))]
    assert all(left[i] == right[j] for i, j in anchors[1:-1])
    for (i, j), (next_i, next_j) in zip(anchors, anchors[1:]):
        assert i < next_i and j < next_j
        assert not set(left[i + 1 : next_i]) & set(right[j + 1 : next_j])


def test_alignment_anchors_on_unique_items_over_frequent_items():
    assert align("1xxxAB2", "3ABxxx4") == [(4, 1), (5, 2)]
    assert list(find_common_blocks("ABxCDE", "ABCDyE")) == [
        range(0, 2),
        range(3, 5),
        range(5, 6),
    ]


@settings(max_examples=500, deadline=None, database=None)
@given(st.text("abcdUVW", max_size=30), st.text("abcdXYZ", max_size=30))
def test_aligning_only_shared_items_matches_full_alignment(left, right):
    assert IndexedSequence(left).aligned_blocks(IndexedSequence(right)) == list(
        find_common_blocks(left, right)
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.text("abcdUV", max_size=25), st.text("abcdXY", max_size=25))
def test_moved_blocks_occur_in_other_sequence_and_cover_all_shared_positions(
    left, right
):
    left_seq = IndexedSequence(left)
    right_seq = IndexedSequence(right)
    blocks = left_seq.moved_blocks(right_seq, left_seq.shared_places(right_seq))
    assert all(left[block.start : block.stop] in right for block in blocks)
    assert [pos for block in blocks for pos in block] == [
        i for i, item in enumerate(left) if item in right
    ]


def test_removes_aligned_blocks_from_later_document_only(spark):
    lines = {5: "xB CyD", 2: "ABCD", 9: "ABCD", 11: "zxw", 1: "qq"}
    documents_df = create_documents_df(
        spark, [(doc_id, text_of(letters)) for doc_id, letters in lines.items()]
    )
    expected = [(1, "qq"), (2, "ABCD"), (5, "xy"), (9, ""), (11, "zw")]
    assert collect_sorted_rows(deduplicate_lines(documents_df)) == [
        (doc_id, text_of(remaining)) for doc_id, remaining in expected
    ]
    assert collect_sorted_rows(shared_blocks(documents_df)) == [
        (5, 2, 1, 3),
        (5, 2, 5, 5),
        (9, 2, 0, 3),
        (11, 5, 1, 1),
    ]


def test_removes_frequent_passages_and_long_footers_but_keeps_short_lines(spark):
    passage = text_of("PASGEOFMNYL", words_per_line=5)
    footer = text_of("f")
    bodies = [
        f"{generate_text(i, 12)}\nYes.\n{generate_text(~i, 12)}" for i in range(500)
    ]
    with_footer = [(i, f"{bodies[i]}\n{footer}") for i in range(300, 500)]
    rows = [*((i, f"{passage}\n{bodies[i]}") for i in range(300)), *with_footer]
    expected = [
        rows[0],
        *enumerate(bodies[1:300], 1),
        with_footer[0],
        *enumerate(bodies[301:], 301),
    ]
    assert (
        collect_sorted_rows(deduplicate_lines(create_documents_df(spark, rows)))
        == expected
    )


@pytest.mark.parametrize("copies", [100, 101, 5_000])
def test_empties_duplicates_of_short_text_regardless_of_count(spark, copies):
    text = generate_text("short text", 30)[:119] + "."
    report_df = line_dedup_report(
        create_documents_df(spark, [(doc_id, text) for doc_id in range(copies)])
    )
    assert collect_sorted_rows(report_df) == [
        (0, text, 0, 0),
        *((doc_id, "", 1, 120) for doc_id in range(1, copies)),
    ]


def test_moved_and_aligned_blocks_use_same_minimum_length(spark):
    rows = [(1, text_of("ABC")), (2, text_of("CxAB"))]
    assert collect_sorted_rows(deduplicate_lines(create_documents_df(spark, rows))) == [
        rows[0],
        (2, text_of("x")),
    ]


@pytest.mark.parametrize(
    "sizes", [(40, 47), (60, 10), (10, 60), (1,) * 50], ids=lambda sizes: str(sizes[0])
)
def test_removes_duplicate_block_whose_lines_first_appear_in_different_documents(
    spark, sizes
):
    lines = [chr(ord("A") + i) * size for i, size in enumerate(sizes)]
    block = "\n".join(lines)
    originals = [*enumerate(lines), (100, f"{generate_text(100, 12)}\n{block}")]
    documents_df = create_documents_df(
        spark, [*originals, (101, f"{block}\n{generate_text(101, 12)}")]
    )
    assert (101, 100, 0, len(lines) - 1) in collect_sorted_rows(
        shared_blocks(documents_df)
    )
    assert collect_sorted_rows(deduplicate_lines(documents_df))[-1] == (
        101,
        generate_text(101, 12),
    )


def test_removes_exactly_the_duplicate_blocks_meeting_minimum_length(spark):
    rng = random.Random(1)
    line_pool = [
        letter * size
        for letter, size in zip("abcdefghij", (1, 3, 8, 12, 20, 24, 25, 30, 49, 50))
    ]
    texts = [rng.choices(line_pool, k=rng.randint(0, 14)) for _ in range(300)]
    seen, expected = set(), []
    for lines in texts:
        blocks = {
            range(i, j): tuple(lines[i:j])
            for i, j in combinations(range(len(lines) + 1), 2)
        }
        removed_positions = {
            pos
            for positions, block in blocks.items()
            if block in seen
            for pos in positions
        }
        expected.append(
            "\n".join(
                line for pos, line in enumerate(lines) if pos not in removed_positions
            )
        )
        seen |= {
            block
            for block in blocks.values()
            if len("".join(block)) >= OverlapRules().min_block_chars
        }
    documents_df = create_documents_df(spark, list(enumerate(map("\n".join, texts))))
    assert collect_sorted_rows(deduplicate_lines(documents_df)) == list(
        enumerate(expected)
    )


def test_detects_moved_and_repeated_passages_with_different_line_endings(spark):
    later_text = text_of("CxByAzA", 60).replace("\n", " \r\n")
    report_df = line_dedup_report(
        create_documents_df(spark, [(1, text_of("ABC", 60)), (2, later_text)])
    )
    (*_, first_doc_n_chars), (_, text, n_lines, n_chars) = collect_sorted_rows(
        report_df
    )
    assert (first_doc_n_chars, text.split(), n_lines, n_chars) == (
        0,
        text_of("xyz", 60).split(),
        4,
        len(later_text) - len(text),
    )


def test_removes_moved_passage_when_alignment_prefers_short_lines(spark):
    passage = generate_text("passage", 60)
    body = f"Home\n{generate_text(2, 9)}\nMenu"
    rows = [
        (1, f"Home\n{generate_text(1, 9)}\nMenu\n{passage}"),
        (2, f"{passage}\n{body}"),
    ]
    assert collect_sorted_rows(deduplicate_lines(create_documents_df(spark, rows))) == [
        rows[0],
        (2, body),
    ]


def test_handles_long_concatenated_widely_quoted_and_reversed_documents(spark):
    concatenated, quoted = (
        [generate_text((name, i), 12) for i in range(12_000)]
        for name in ("stitched", "quoted")
    )
    originals = [*enumerate(concatenated), (20_000, "\n".join(quoted))]
    duplicates = [
        (20_001, "\n".join(concatenated)),
        (20_002, "\n".join(reversed(quoted))),
        *enumerate(quoted, 30_000),
    ]
    result_df = deduplicate_lines(create_documents_df(spark, [*originals, *duplicates]))
    assert collect_sorted_rows(result_df) == [
        *originals,
        *((doc_id, "") for doc_id, _ in duplicates),
    ]


def test_deduplicates_candidates_split_across_buckets_and_arrow_batches(
    spark, settings, monkeypatch
):
    monkeypatch.setattr(line_dedup, "LINES_PER_ROOM", 10)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    rows = [(doc_id, text_of("AB" if doc_id % 3 else "CDE")) for doc_id in range(90)]
    expected = [*rows[:2], *((doc_id, "") for doc_id in range(2, 90))]
    assert (
        collect_sorted_rows(deduplicate_lines(create_documents_df(spark, rows)))
        == expected
    )


def test_preserves_edge_case_rows_and_extra_columns(spark):
    null_id_duplicate = (None, generate_text("same id", 40))
    documents_df = with_clashing_columns(
        create_documents_df(spark, [*EDGE_CASE_ROWS, null_id_duplicate])
    )
    result_df = deduplicate_lines(documents_df)
    assert result_df.dtypes == documents_df.dtypes
    assert collect_sorted_rows(result_df, "doc_id", "text", "key") == sort_rows(
        (*row, "mine") for row in [*EDGE_CASE_ROWS, (None, "")]
    )


def test_keeps_long_lines_only_in_earliest_sample_document(spark):
    rows = sorted(load_sample_rows())
    deduplicated_texts = dict(
        collect_sorted_rows(deduplicate_lines(create_documents_df(spark, rows)))
    )
    seen = set()
    for doc_id, text in rows:
        lines, retained_lines = set(text.split("\n")), set(
            deduplicated_texts[doc_id].split("\n")
        )
        assert lines - seen <= retained_lines
        assert not {
            line
            for line in retained_lines & seen
            if len(line) >= OverlapRules().min_block_chars
        }
        seen |= lines
