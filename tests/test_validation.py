"""Tests that each injected defect fails only its corresponding validation check."""

import pytest

from tests.builders import claim, summary, create_tables
from tests.comparing import collect_sorted_rows
from twinledger import Store
from twinledger.jobs import reconciliation, validation


def build_valid_tables() -> dict:
    return {
        "beneficiary_summary": [
            summary("A", 2008, medreimb_car=10.0),
            summary("A", 2009),
            summary("B", medreimb_car=10.01),
        ],
        "carrier_claims": [claim("A", 1), claim("B", 2)],
    }


def issues(results_df) -> dict:
    return dict(
        collect_sorted_rows(
            results_df.where("NOT passed"), "check_name", "issues_found"
        )
    )


def test_valid_data_passes_all_21_checks(spark, tmp_path):
    results_df = validation.validate_old_system(
        spark, create_tables(spark, **build_valid_tables()), tmp_path
    )
    assert collect_sorted_rows(results_df, "passed") == [(True,)] * 21
    store = Store(spark, tmp_path)
    assert ("all", 21, 21, 0, 0) in collect_sorted_rows(
        store.read("validation_summary")
    )
    assert store.read("financial_reconciliation").count() == 2


def test_detects_injected_defects(spark, caplog):
    rows_by_table = build_valid_tables()
    rows_by_table["beneficiary_summary"] += [
        summary("idle", 2008, bene_esrd_ind="Y", bene_hmo_cvrage_tot_mons=13),
        summary(
            "idle", 2010, bene_esrd_ind=None, bene_sex_ident_cd=2, bene_race_cd=None
        ),
        summary("dead", 2008, bene_death_dt=20080201, medreimb_car=10.02),
        summary("dead", 2009, bene_death_dt=20080201),
    ]
    rows_by_table["carrier_claims"] += [
        claim("dead", 3),
        claim(
            "stranger",
            3,
            clm_thru_dt=20080229,
            icd9_dgns_cd_2="401.1",
            icd9_dgns_cd_3=" V55 ",
        ),
    ]
    assert issues(
        validation.validate_old_system(spark, create_tables(spark, **rows_by_table))
    ) == {
        "orphan_claims_beneficiaries": 1,
        "beneficiaries_without_claims": 1,
        "duplicate_claim_ids": 1,
        "claims_after_death": 2,
        "claim_date_inversion": 1,
        "summary_after_death": 1,
        "sex_change_across_years": 1,
        "esrd_regression": 1,
        "coverage_range_bene_hmo_cvrage_tot_mons": 1,
        "financial_recon_medreimb_car": 1,
        "icd9_format_validation": 1,
    }
    assert "claims_after_death: 2 issues" in caplog.messages


@pytest.mark.parametrize(
    ("table", "column", "unrunnable"),
    [
        ("beneficiary_summary", "bene_race_cd", ["race_change_across_years"]),
        ("beneficiary_summary", "benres_car", ["financial_recon_benres_car"]),
        (
            "carrier_claims",
            "line_prcsg_ind_cd_2",
            [check.name for check in validation.RECONCILIATION_CHECKS],
        ),
    ],
)
def test_check_error_is_reported_without_affecting_other_checks(
    spark, tmp_path, table, column, unrunnable
):
    tables = create_tables(spark, **build_valid_tables())
    tables[table] = tables[table].drop(column)
    results_df = validation.validate_old_system(spark, tables, tmp_path)
    assert results_df.count() == 21
    assert issues(results_df) == dict.fromkeys(unrunnable)
    stored_df = Store(spark, tmp_path).read("validation_results")
    assert column.removesuffix("_car") in stored_df.where("NOT passed").first().error


def test_range_checks_handle_string_columns(spark):
    tables = create_tables(
        spark, beneficiary_summary=[summary("A"), summary("B"), summary("C")]
    )
    months_expr = "CASE desynpuf_id WHEN 'A' THEN '09' WHEN 'B' THEN '13' ELSE 'XX' END AS plan_cvrg_mos_num"
    tables["beneficiary_summary"] = tables["beneficiary_summary"].selectExpr(
        "* EXCEPT (plan_cvrg_mos_num)", months_expr
    )
    assert issues(validation.range_checks(spark, tables)) == {
        "coverage_range_plan_cvrg_mos_num": 1
    }


@pytest.mark.parametrize(("claims", "passed"), [(100, False), (101, True)])
def test_date_inversion_rate_must_be_below_one_percent(spark, claims, passed):
    rows = [
        claim("A", 0, clm_thru_dt=20080101),
        *(claim("A", claim_id) for claim_id in range(1, claims)),
    ]
    results_df = validation.data_expectations(
        spark,
        create_tables(spark, beneficiary_summary=[summary("A")], carrier_claims=rows),
    )
    assert ("date_inversions_rare", claims, 1, passed) in collect_sorted_rows(
        results_df
    )


def test_only_qualifying_lines_are_reconciled(spark):
    claims = [
        claim(
            "A", 1, paid=1.0, line_bene_ptb_ddctbl_amt_1=0.1, line_coinsrnc_amt_1=0.2
        ),
        claim(
            "A",
            2,
            paid=2.0,
            line_prcsg_ind_cd_1="R",
            line_bene_ptb_ddctbl_amt_1=50.0,
            line_coinsrnc_amt_1=None,
        ),
        claim("A", 3, paid=4.0, line_prcsg_ind_cd_1="S", line_alowd_chrg_amt_1=0.0),
        claim(
            "A",
            4,
            paid=8.0,
            line_prcsg_ind_cd_1="a",
            line_prcsg_ind_cd_13="A",
            line_nch_pmt_amt_13=16.0,
        ),
        claim("A", 5, 20090101, paid=32.0),
    ]
    tables = create_tables(
        spark,
        beneficiary_summary=[summary("A", pppymt_car=None)],
        carrier_claims=claims,
    )
    assert collect_sorted_rows(
        reconciliation.financial_reconciliation(spark, tables)
    ) == [("A", 2008, 0.0, 19.0, 0.0, 0.3, None, 0.0, 19.0, 0.3, None)]
