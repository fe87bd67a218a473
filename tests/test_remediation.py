"""Check that the remediation worklist classifies only changed cells and scales its task count with table size."""

import pytest

from tests.builders import to_new_claims, claim, create_tables
from tests.comparing import collect_sorted_rows
from twinledger import layout
from twinledger.jobs import remediation
from twinledger.operators.ranges import value_histogram

INTACT, SCALED = {}, {layout.FIRST_PAYMENT: 9.0}


def collect_issues(tables) -> list[tuple]:
    return collect_sorted_rows(
        remediation.remediation_worklist(tables.spark, tables), "record_id", "issue"
    )


def classify_scaled_claim_cells(spark, monkeypatch, num_claims: int) -> list:
    """Scale one payment per claim and return the old and new cell DataFrames that the worklist classifies."""
    captured_dfs = []

    def value_histogram_spy(old_cells_df, new_cells_df, series):
        captured_dfs.extend([old_cells_df, new_cells_df])
        return value_histogram(old_cells_df, new_cells_df, series)

    monkeypatch.setattr(remediation, "value_histogram", value_histogram_spy)
    old_claims, new_claims = (
        [claim("A", claim_id, **overrides) for claim_id in range(num_claims)]
        for overrides in (INTACT, SCALED)
    )
    tables = create_tables(
        spark, carrier_claims=old_claims, new_carrier_claims=to_new_claims(new_claims)
    )
    assert collect_issues(tables) == sorted(
        (str(claim_id), "scaled_payment") for claim_id in range(num_claims)
    )
    return captured_dfs


def test_unchanged_cells_of_changed_claims_are_not_shuffled_individually(
    spark, monkeypatch
):
    assert [
        cells_df.count()
        for cells_df in classify_scaled_claim_cells(spark, monkeypatch, 50)
    ] == [50, 50]


def test_task_count_scales_with_table_size(spark, monkeypatch):
    # Target 20 rows of 76 cells (10 pairs) per task; hash partitioning distributes them slightly unevenly.
    monkeypatch.setattr(remediation, "CELLS_PER_TASK", 20 * 76)
    cells_df, _ = classify_scaled_claim_cells(spark, monkeypatch, 400)
    partition_counts_df = (
        cells_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(count for _, count in partition_counts_df.collect()) <= 25


@pytest.mark.parametrize(("copies", "is_crowded"), [(1, False), (40, True)])
def test_duplicate_claims_have_same_issues_regardless_of_key_skew(
    spark, copies, is_crowded
):
    overrides_by_id = {
        1: ([INTACT, SCALED], [SCALED]),
        2: ([INTACT, SCALED], [INTACT, SCALED]),
        3: ([INTACT], [INTACT, {"hcpcs_cd_1": None}]),
        4: ([INTACT], [{"line_prcsg_ind_cd_1": None, "line_prcsg_ind_cd_2": "A"}]),
        5: ([INTACT], [{"line_coinsrnc_amt_1": -0.0}]),
        6: ([INTACT, SCALED], []),
    }
    old_claims, new_claims = (
        [
            claim("A", claim_id, **overrides)
            for claim_id, versions in overrides_by_id.items()
            for overrides in versions[side]
        ]
        for side in (0, 1)
    )
    tables = create_tables(
        spark,
        carrier_claims=old_claims * copies,
        new_carrier_claims=to_new_claims(new_claims) * copies,
    )
    assert tables.pairing(layout.CLAIM_PAIR).has_crowded_keys == is_crowded
    assert collect_issues(tables) == [
        ("1", "scaled_payment"),
        ("2", "other"),
        ("2", "scaled_payment"),
        ("3", "scrubbed_code"),
        ("4", "other"),
    ]
