"""Check that physical plans suit large tables, even when small inputs could lead Spark to choose other strategies."""

import re

import pytest

from twinledger.jobs import (
    comparison,
    matching,
    offenders,
    patterns,
    profiling,
    statistics,
    validation,
)


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(job) -> str:
        job(spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def extract_scan_column_counts(plan: str) -> list[int]:
    return sorted(map(int, re.findall(r"Scan parquet \nOutput \[(\d+)\]", plan)))


def test_all_66_fields_are_compared_in_one_join_per_table_pair(plan_of):
    plan = plan_of(comparison.field_mismatches)
    assert [name for name in extract_operators(plan) if "Join" in name] == [
        "SortMergeJoin"
    ] * 2
    assert extract_scan_column_counts(plan) == [24, 24, 45, 45]


def test_match_rates_scans_only_key_columns_without_joins(plan_of):
    plan = plan_of(matching.match_rates)
    assert "Join" not in plan
    assert extract_scan_column_counts(plan) == [1, 1, 2, 2]


def test_approx_distinct_counts_scan_each_column_once(plan_of):
    plan = plan_of(profiling.approx_profile_distincts)
    assert "Expand" not in extract_operators(plan)
    assert sum(extract_scan_column_counts(plan)) == 2 * (33 + 142)


def test_fabricated_beneficiary_filter_is_pushed_down(plan_of):
    assert (
        plan_of(matching.fabricated_beneficiaries).count(
            "StringStartsWith(desynpuf_id,ZZ)"
        )
        == 2
    )


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert "20, Partial" in plan_of(statistics.top_codes_and_providers)


@pytest.mark.parametrize(
    "job",
    [
        comparison.claim_changes_before_after,
        matching.phantom_claims,
        matching.rekeyed_claims,
        offenders.claims_outside_coverage,
        offenders.records_after_death,
        patterns.payment_ratio_histogram,
        validation.validate_both_systems,
    ],
)
def test_large_tables_are_not_broadcast_or_cross_joined(plan_of, job):
    assert not [
        name
        for name in extract_operators(plan_of(job))
        if name.startswith(("Broadcast", "Cartesian"))
    ]
