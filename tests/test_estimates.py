"""Test samples, sketches and fingerprints against exact results computed in Python."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.builders import summary, create_tables
from tests.comparing import collect_sorted_rows
from twinledger import Tables, layout
from twinledger.jobs import comparison, profiling, statistics
from twinledger.operators.distributions import sample_deterministically
from twinledger.operators.profiling import estimate_distinct_counts


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def read(folder: str, table: str):
    return pq.read_table(f"{folder}/{table}.parquet")


def test_approx_distinct_counts_are_exact_for_small_tables(spark, folder):
    expected = [
        (table, column, len(values) - values.count(None), len(set(values) - {None}))
        for table in layout.SYSTEM_TABLES
        for column, values in read(folder, table).to_pydict().items()
    ]
    assert collect_sorted_rows(
        profiling.approx_profile_distincts(spark, folder)
    ) == sorted(expected)


def test_approx_distinct_counts_are_within_tolerance_and_independent_of_partitioning(
    spark,
):
    def compute_estimates(partitions):
        df = spark.range(0, 400_000, 1, partitions).selectExpr(
            "id", "string(id % 25000) AS text"
        )
        return dict(
            collect_sorted_rows(
                estimate_distinct_counts({"t": df}), "column_name", "approx_distinct"
            )
        )

    assert (
        compute_estimates(1)
        == compute_estimates(7)
        == pytest.approx({"id": 400_000, "text": 25_000}, rel=0.03)
    )


def test_payment_quantiles_are_within_rank_tolerance(spark, folder):
    payments_by_group = defaultdict(list)
    for side, table in layout.CLAIM_TABLES.items():
        for row in read(folder, table).to_pylist():
            year = (
                None if row["clm_from_dt"] is None else int(row["clm_from_dt"] / 10000)
            )
            payments_by_group[side, year] += [
                row[column] for column in layout.PAYMENTS if (row[column] or 0) > 0
            ]
    estimates = collect_sorted_rows(statistics.approx_payment_quantiles(spark, folder))
    assert len(estimates) == 5 * sum(map(bool, payments_by_group.values()))
    for side, year, percentile, count, amount in estimates:
        values = sorted(payments_by_group[side, year])
        tolerance = 0.001 * count + 1
        assert count == len(values) and amount in values
        assert (
            bisect_left(values, amount) + 1 - tolerance
            <= percentile * count / 100
            <= bisect_right(values, amount) + tolerance
        )


def test_sample_includes_all_eligible_rows_of_small_population(spark):
    rows = [summary(None, medreimb_car=5.0)] * 2 + [
        summary("A", medreimb_car=0.0),
        summary("B", medreimb_car=None),
    ]
    sample_df = statistics.payment_sample(
        spark, create_tables(spark, beneficiary_summary=rows)
    )
    assert collect_sorted_rows(sample_df) == [(None, 2008, 5.0, 0.0, 0.0)] * 2


def test_sampling_is_deterministic_and_uniform_over_duplicate_rows(spark):
    population_df = spark.range(60_000).selectExpr("if(id % 3 = 0, -1, id) AS value")
    sample = collect_sorted_rows(sample_deterministically(population_df, 5_000, seed=1))
    unique_values = [value for (value,) in sample if value >= 0]
    assert len(sample) == 5_000 and len(set(unique_values)) == len(unique_values)
    assert len(unique_values) / 5_000 == pytest.approx(2 / 3, abs=0.03)
    assert sum(unique_values) / len(unique_values) == pytest.approx(30_000, rel=0.04)
    assert (
        collect_sorted_rows(
            sample_deterministically(population_df.repartition(5), 5_000, seed=1)
        )
        == sample
    )
    assert (
        collect_sorted_rows(sample_deterministically(population_df, 5_000, seed=2))
        != sample
    )


def test_claim_fingerprints_match_iff_rows_match(spark, folder):
    claims_by_beneficiary = defaultdict(
        lambda: {side: Counter() for side in layout.SIDES}
    )
    for side, table in layout.CLAIM_TABLES.items():
        for row in read(folder, table).to_pylist():
            row["clm_id"] = None if row["clm_id"] is None else str(row["clm_id"])
            claims_by_beneficiary[row["desynpuf_id"]][side][tuple(row.values())] += 1
    fingerprints = collect_sorted_rows(comparison.claim_fingerprints(spark, folder))
    assert {row[0]: row[1:4] for row in fingerprints} == {
        beneficiary: (
            rows["old"].total(),
            rows["new"].total(),
            rows["old"] == rows["new"],
        )
        for beneficiary, rows in claims_by_beneficiary.items()
    }
    for (
        _,
        old_count,
        new_count,
        is_identical,
        old_fingerprint,
        new_fingerprint,
    ) in fingerprints:
        assert (
            old_fingerprint is None,
            new_fingerprint is None,
            old_fingerprint == new_fingerprint,
        ) == (not old_count, not new_count, is_identical)


def test_table_fingerprints_ignore_row_order_and_detect_value_changes(
    spark, awkward_dir
):
    before = collect_sorted_rows(profiling.table_catalog(spark, awkward_dir))
    tables = Tables(spark, awkward_dir)
    tables["beneficiary_summary"] = tables["beneficiary_summary"].replace("B01 ", "B01")
    tables["carrier_claims"] = tables["carrier_claims"].repartition(3)
    after = collect_sorted_rows(profiling.table_catalog(spark, tables))
    assert [row[:3] for row in before] == sorted(
        (t, *read(awkward_dir, t).shape[::-1]) for t in layout.SYSTEM_TABLES
    )
    assert [old == new for old, new in zip(before, after)] == [False, True, True, True]
