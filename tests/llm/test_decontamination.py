"""Test that spaced seeds find exactly the same overlaps as a brute-force comparison of every window."""

import random
from itertools import combinations

import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    load_sample_rows,
    sort_rows,
    generate_text,
    with_clashing_columns,
)
from twinledger.llm import decontamination
from twinledger.llm.decontamination import (
    MASKS,
    MIN_EQUAL_WORDS,
    WINDOW,
    benchmark_overlaps,
    contamination_report,
    drop_contaminated,
)


def create_benchmark_df(spark, rows: list[tuple]):
    return create_documents_df(spark, rows, id_name="item_id")


def find_overlapping_word_indices(document: list[str], item: list[str]) -> set[int]:
    indices = set()
    for shift in range(-len(item), len(document)):
        matches = [
            0 <= shift + i < len(document) and document[shift + i] == word
            for i, word in enumerate(item)
        ]
        for i in range(len(item)):
            if sum(matches[i : i + WINDOW]) >= min(MIN_EQUAL_WORDS, len(item)) >= 7:
                indices |= {
                    shift + pos
                    for pos, is_match in enumerate(matches[i : i + WINDOW], i)
                    if is_match
                }
    return indices


def test_masks_tolerate_any_two_substitutions_per_window():
    shifted_masks = [
        {shift + i for i, bit in enumerate(mask) if bit == "1"}
        for mask in MASKS
        for shift in range(WINDOW - len(mask) + 1)
    ]
    for substituted in combinations(range(WINDOW), WINDOW - MIN_EQUAL_WORDS):
        assert any(positions.isdisjoint(substituted) for positions in shifted_masks)


@pytest.mark.parametrize(
    "max_items_per_seed", [decontamination.MAX_ITEMS_PER_SEED, 1, 0]
)
def test_overlaps_match_brute_force_regardless_of_seed_extension(
    spark, monkeypatch, max_items_per_seed
):
    monkeypatch.setattr(decontamination, "MAX_ITEMS_PER_SEED", max_items_per_seed)
    rng = random.Random(0)
    items = [
        generate_text(f"item {length}", length).split()
        for length in (5, 7, 9, 11, 12, 13, 16, 30)
    ] + [["la"] * 20]
    items += [items[6][:9] + items[7][-9:], items[7][4:12]]
    documents = []
    for seed in range(400):
        item, substitution_rate = rng.choice(items), rng.choice([0, 0.1, 0.2, 0.3])
        quoted = [
            word if rng.random() > substitution_rate else "other"
            for word in item[rng.choice([0, 0, 2]) :]
        ]
        documents.append(
            [
                *generate_text(seed, rng.choice([0, 9])).split(),
                *quoted,
                *generate_text(-seed, seed % 2 * 9).split(),
            ]
        )
    expected = [
        (doc_id, item_id, min(positions), max(positions))
        for doc_id, words in enumerate(documents)
        for item_id, item in enumerate(items)
        if (positions := find_overlapping_word_indices(words, item))
    ]
    assert 100 < len(expected) < 300

    document_rows, item_rows = (
        list(enumerate(map(" ".join, texts))) for texts in (documents, items)
    )
    input_dfs = create_documents_df(spark, document_rows), create_benchmark_df(
        spark, item_rows
    )
    assert collect_sorted_rows(benchmark_overlaps(*input_dfs)) == expected
    first_match = {doc_id: item_id for doc_id, item_id, *_ in reversed(expected)}
    assert collect_sorted_rows(contamination_report(*input_dfs)) == [
        (i, i in first_match, first_match.get(i)) for i in range(len(documents))
    ]


def test_shared_template_causes_no_false_positives_or_negatives(spark):
    # Joining every document to every item on the template's seeds would produce 450 million matches.
    template = generate_text("template", 8)
    count = 15_000
    items = [(i, f"{template} q{i} r{i} s{i} t{i}") for i in range(count)]
    rows = [
        (i, text if i % 3 else f"{template} {generate_text(i, 5)}") for i, text in items
    ]
    report_df = contamination_report(
        create_documents_df(spark, rows), create_benchmark_df(spark, items)
    )
    assert collect_sorted_rows(report_df) == [
        (i, True, i) if i % 3 else (i, False, None) for i in range(count)
    ]


def test_matching_ignores_case_punctuation_and_newlines_but_respects_document_boundaries(
    spark,
):
    words = generate_text("item", 14).split()
    rows = [
        (1, "Quote: «" + ",\n".join(words).upper() + "»"),
        (2, " ".join(words[:7])),
        (3, " ".join(words[7:])),
    ]
    overlaps_df = benchmark_overlaps(
        create_documents_df(spark, rows, partitions=1),
        create_benchmark_df(spark, [(4, " ".join(words))]),
    )
    assert collect_sorted_rows(overlaps_df) == [(1, 4, 1, 14)]


def test_flags_sample_documents_that_quote_benchmark(spark):
    rows = load_sample_rows()
    items = load_sample_rows("benchmark", "item_id", "text")
    passages = [" ".join(text.split()) for _, text in items]
    expected_ids = {
        doc_id
        for doc_id, text in rows
        if any(passage in " ".join(text.split()) for passage in passages)
    }
    report_df = contamination_report(
        create_documents_df(spark, rows), create_benchmark_df(spark, items)
    )
    flagged_ids = {
        doc_id
        for doc_id, contaminated, _ in collect_sorted_rows(report_df)
        if contaminated
    }
    assert (
        expected_ids
        and expected_ids <= flagged_ids
        and len(flagged_ids - expected_ids) <= 2
    )


def test_handles_edge_case_rows_in_documents_and_benchmark(spark):
    items = [
        (None, generate_text("repeated row", 20)),
        (1, None),
        (2, ""),
        (3, generate_text(1499, 30)),
        (3, generate_text(1499, 30)),
    ]
    documents_df, benchmark_df = map(
        with_clashing_columns,
        (create_documents_df(spark, EDGE_CASE_ROWS), create_benchmark_df(spark, items)),
    )
    contaminated_rows = [EDGE_CASE_ROWS[6], EDGE_CASE_ROWS[-1]]
    expected = [
        (row[0], row in contaminated_rows, 3 if row == contaminated_rows[1] else None)
        for row in EDGE_CASE_ROWS
    ]
    assert collect_sorted_rows(
        contamination_report(documents_df, benchmark_df)
    ) == sort_rows(expected)
    clean_df = drop_contaminated(documents_df, benchmark_df)
    assert clean_df.dtypes == documents_df.dtypes
    assert collect_sorted_rows(clean_df, "doc_id", "text") == sort_rows(
        row for row in EDGE_CASE_ROWS if row not in contaminated_rows
    )
    assert drop_contaminated(
        documents_df, create_benchmark_df(spark, [])
    ).count() == len(EDGE_CASE_ROWS)
