"""Tests for matching and comparing generic tables with type changes, missing columns and skewed join keys."""

import json
import random

import pytest

from tests.comparing import collect_sorted_rows
from twinledger import PairSpec, Store, Tables
from twinledger.jobs.comparison import compare_systems, record_findings
from twinledger.operators import pairing as pairing_module
from twinledger.operators import ranking
from twinledger.operators.frames import (
    create_literal_df,
    sum_by,
    get_top_rows,
    get_top_weighted_rows,
)
from twinledger.operators.matching import match_records, summarize_matches
from twinledger.operators.pairing import TablePair, find_largest_diff_candidates
from twinledger.operators.tally import per_column_differences, aggregate_pair_diffs


def ids(spark, *values):
    return create_literal_df(spark, "id string", [[value] for value in values])


def test_match_rate_includes_unmatched_rows_from_both_sides(spark):
    totals = summarize_matches(
        TablePair(ids(spark, *"ABCD"), ids(spark, *"ABE"), ["id"])
    ).first()
    assert (totals.matched, totals.old_only, totals.new_only, totals.match_rate) == (
        2,
        2,
        1,
        40.0,
    )


def test_null_keys_stay_unmatched_and_duplicate_keys_join_many_to_many(spark):
    matches_df = match_records(
        TablePair(ids(spark, None, "A", "A"), ids(spark, None, "A", "A", "A"), ["id"])
    )
    assert collect_sorted_rows(matches_df) == [("A", "matched")] * 6 + [
        (None, "new_only"),
        (None, "old_only"),
    ]


@pytest.fixture
def accounts(spark):
    nan = float("nan")
    old_rows = [
        (1, "eu", 300, 0.0, "x"),
        (2, "eu", 5, nan, "x"),
        (3, "us", 7, None, "x"),
        (4, "us", 1, 1.0, "x"),
    ]
    new_rows = [
        ("1", "eu", 300.0, -0.0, 1),
        ("2", "eu", 5.5, nan, 1),
        ("3", "us", 7.0, 0.0, 1),
        ("04", "us", 1.0, 1.0, 1),
    ]
    frames = {
        "accounts": create_literal_df(
            spark,
            "`no.` bigint, area string, due int, `a rate` double, gone string",
            old_rows,
        ),
        "new_accounts": create_literal_df(
            spark,
            "`no.` string, area string, due double, `a rate` double, added int",
            new_rows,
        ),
    }
    return Tables(spark, frames=frames)


def test_values_are_compared_semantically_across_type_changes(accounts):
    assert collect_sorted_rows(
        record_findings(accounts, PairSpec("accounts", "new_accounts", ("no.", "area")))
    ) == [
        ("04|us", "new_only", None),
        ("2|eu", "changed", "due"),
        ("3|us", "changed", "a rate"),
        ("4|us", "old_only", None),
    ]


def test_missing_column_is_reported_without_failing(spark, accounts, tmp_path):
    accounts_spec = PairSpec(
        "accounts",
        "new_accounts",
        ("no.",),
        compared=("gone", "a rate"),
        amounts=("due",),
    )
    missing_tables_spec = PairSpec("ledgers", "new_ledgers", ("id",))
    assert dict(
        collect_sorted_rows(
            compare_systems(
                spark, accounts, tmp_path, [accounts_spec, missing_tables_spec]
            ),
            "check_name",
            "metric_value",
        )
    ) == {
        "missing_columns_in_new": 1,
        "extra_columns_in_new": 1,
        "type_mismatches": 2,
        "row_count_difference": 0,
        "keys_missing_in_new": 1,
        "keys_extra_in_new": 1,
        "field_mismatch_gone": None,
        "field_mismatch_a rate": 1,
        "aggregate_divergence_due": 0.5,
    }
    details = dict(
        collect_sorted_rows(
            Store(spark, tmp_path).read("comparisons"), "check_name", "details"
        )
    )
    assert json.loads(details["type_mismatches"]) == {
        "due": {"old_type": "int", "new_type": "double"},
        "no.": {"old_type": "bigint", "new_type": "string"},
    }
    assert json.loads(details["aggregate_divergence_due"])["new_sum"] == 313.5


def test_output_is_overwritten_with_empty_result_when_new_table_is_missing(
    spark, tmp_path
):
    Store(spark, tmp_path).write("comparisons", spark.range(3))
    result_df = compare_systems(spark, Tables(spark), tmp_path)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "string",
        "string",
        "string",
        "double",
    ]
    assert result_df.count() == Store(spark, tmp_path).read("comparisons").count() == 0


def test_only_high_frequency_keys_are_flagged_as_skewed(spark):
    def get_skewed_fraction(key_expr: str) -> float:
        df = spark.range(1_000_000).selectExpr(f"{key_expr} AS key")
        table_pair = TablePair(df, df, ["key"])
        return (
            table_pair.crowded_rows([], [])[0].count() / 1_000_000
            if table_pair.has_crowded_keys
            else 0
        )

    assert (
        get_skewed_fraction("id")
        == get_skewed_fraction("if(id % 3 = 0, NULL, id)")
        == 0
    )
    assert get_skewed_fraction("if(id % 3 = 0, 0, id)") == pytest.approx(
        1 / 3, abs=0.001
    )
    assert get_skewed_fraction("if(id < 200, 0, id)") == pytest.approx(
        0.00026, abs=0.00005
    )
    assert get_skewed_fraction("id div 100") == 1


def test_bucket_count_scales_with_input_to_detect_skewed_keys(monkeypatch, spark):
    df = spark.range(2_000_000).selectExpr("if(id < 60, 0, id) AS key")
    assert not TablePair(df, df, ["key"]).has_crowded_keys
    monkeypatch.setattr(pairing_module, "MAX_USUAL_BUCKET_ROWS", 16)
    assert 60 <= TablePair(df, df, ["key"]).crowded_rows([], [])[0].count() < 100


@pytest.mark.parametrize("spread", [3, 1_000])
def test_candidate_pruning_preserves_top_diff_pairs(monkeypatch, spark, spread):
    monkeypatch.setattr(ranking, "TRIAL_ROWS", 10)
    rng = random.Random(spread)
    values = [None, *range(spread)]
    old_rows, new_rows = (
        [(0, *rng.choices(values, k=2), rng.randrange(2), 1) for _ in range(150)]
        for _ in range(2)
    )
    scores = [
        [
            sum(x != y for x, y in zip(left, right)),
            0 if None in (left[1], right[1]) else abs(left[1] - right[1]),
        ]
        for left in old_rows
        for right in new_rows
    ]
    input_dfs = (
        create_literal_df(spark, "key int, a bigint, b bigint, c int, d int", rows)
        for rows in (old_rows, new_rows)
    )
    candidates_df = ranking.find_top_diff_candidates(
        TablePair(*input_dfs, ["key"]), list("abcd"), ["a"], 10
    )
    assert collect_sorted_rows(
        get_top_weighted_rows(candidates_df, 10, "score DESC", "pairs"), "score"
    ) == [(s,) for s in sorted(scores)[-10:]]
    assert candidates_df.count() < len(scores) / 10


def test_aggregates_forty_billion_pairs_without_materializing_them(spark):
    n = 200_000
    df = spark.range(n).selectExpr(
        "'hot' AS key", "id % 4 AS kind", "id * 1000D AS amount"
    )
    diffs_df = aggregate_pair_diffs(
        TablePair(df, df, ["key"]),
        per_column_differences(["kind", "amount"]),
        ["amount"],
    )
    totals = sum_by(diffs_df, [], diffs_df.columns[1:]).first()
    assert (totals.pairs, totals.diff_kind, totals.diff_amount) == (
        n * n,
        n * n * 3 // 4,
        n * n - n,
    )
    assert totals.raised_amount == totals.lowered_amount == n * (n - 1) // 2
    assert totals.gain_amount == totals.loss_amount == 100_000 * (n**3 - n) // 6
    assert totals.old_amount == totals.new_amount == 100_000 * n * n * (n - 1) // 2


def test_extreme_values_of_skewed_key_yield_largest_diffs(spark):
    old_df = spark.range(300).selectExpr("0 AS key", "nullif(id * id % 211, 0) AS x")
    new_df = spark.range(200).selectExpr("0 AS key", "id * 7 % 223 - 5 AS x")
    order_by = "abs(new_x - old_x) DESC, old_x, new_x"
    candidates_df = find_largest_diff_candidates(
        TablePair(old_df, new_df, ["key"]), "x", 20
    )
    all_pairs_df = old_df.toDF("key", "old_x").join(new_df.toDF("key", "new_x"), "key")
    assert collect_sorted_rows(
        get_top_weighted_rows(candidates_df, 20, order_by, "pairs")
    ) == collect_sorted_rows(get_top_rows(all_pairs_df, 20, order_by))
    assert candidates_df.count() == 40 * 40
