"""Test each job against hand-calculated results for a small synthetic migration.

The new system increases A's carrier amount by 5, decreases B's inpatient amount by 20, changes B's birth date,
drops C and adds a fabricated ZZ1. It scales claim 1's payment to 90% and nulls its tax number, reassigns claim 2
from A to B, zero-pads claim 3's ID, drops claim 4 and adds a fabricated claim T5. Corrections then restore claim 2
on one day and void T5 on the next.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from tests.builders import claim, delivery, build_delivery_rows, summary, write_tables
from tests.comparing import collect_sorted_rows
from twinledger.catalog import discover_jobs

OLD_SUMMARIES = [
    summary("A", medreimb_car=300.0, sp_chf=1),
    summary("A", 2009, sp_state_code=6),
    summary("B", medreimb_ip=100.0, medreimb_car=10.0),
    summary("C", bene_death_dt=20080201, bene_hi_cvrage_tot_mons=-1, benres_op=-2.0),
]
NEW_SUMMARIES = [
    summary("A", medreimb_car=305.0, sp_chf=1),
    summary("A", 2009, sp_state_code=6),
    summary("B", medreimb_ip=80.0, medreimb_car=10.0, bene_birth_dt=19400102),
    *[summary("ZZ1")] * 2,
]
OLD_CLAIMS = [
    claim("A", 1, paid=100.0),
    claim("A", 2, paid=200.0),
    claim("B", 3, icd9_dgns_cd_1="401.1"),
    claim("C", 4, 20080230, paid=40.0),
]
NEW_CLAIMS = [
    claim("A", "1", paid=90.0, line_alowd_chrg_amt_1=100.0, tax_num_1=None),
    claim("B", "2", paid=200.0),
    claim("B", "03", icd9_dgns_cd_1="401.1"),
    claim("ZZ1", "T5", paid=7.0, line_alowd_chrg_amt_1=5.0),
]
CORRECTIONS = [
    {
        "resend_id": 8,
        "sent_at": datetime(2011, 3, 1, 9),
        "resend_kind": "replace",
        **claim("A", "2", paid=200.0),
    },
    {
        "resend_id": 7,
        "sent_at": datetime(2011, 3, 2, 9),
        "resend_kind": "void",
        "clm_id": "T5",
    },
]
SUMMARIES = "beneficiary_summary"
CLAIMS = "carrier_claims"
FIRST_PAYMENT = "line_nch_pmt_amt_1"
CHECK_COUNTS = "check_name, total_checked, issues_found"

# Job name -> (columns to select, filter condition, expected rows).
EXPECTED = {
    # Deliveries and runs. One old claim file contains an extra truncated line.
    "schema_gate_summary": ("*", "true", [("lot", 10, 10, 6, 4, 0, True)]),
    "file_previews": ("place, line", "line LIKE 'cut%'", [(3, "cut,short")]),
    "file_pair_checks": (
        "old_file_id, new_file_id, old_rows, new_rows",
        "NOT rows_match",
        [(1, 6, 3, 4), (4, 9, 3, 2)],
    ),
    "rejected_line_reasons": (
        "file_name, reason, lines",
        "true",
        [("Carrier_0.csv", "field_count", 1)],
    ),
    "full_comparison_run": (
        "*",
        "row_count <> 4",
        [
            ("discrepancy_detail", 3),
            ("financial_reconciliation", 3),
            ("match_beneficiaries", 6),
            ("match_claims", 6),
            ("new_beneficiary_summary", 5),
        ],
    ),
    "old_system_only_run": ("*", "true", [(1, 4, 4, 2, 1, 5, 0)]),
    "resume_stopped_run": (
        "*",
        "row_count = 3",
        [("discrepancy_detail", 2, 3), ("financial_reconciliation", 1, 3)],
    ),
    "export_analysis_tables": (
        "row_count, distinct_ids",
        "table_name = 'match_beneficiaries'",
        [(6, 4), (6, 4)],
    ),
    "publish_report": ("*", "true", [(4, 4, 2, 16, 5, 43, 1, 2)]),
    # Profiles and statistics.
    "profile_tables": (
        "distinct_count, min_value, max_value, mean_value",
        f"column_name = '{FIRST_PAYMENT}'",
        [(4, 7, 200, 76.75), (4, 10, 200, 87.5)],
    ),
    "profile_top_values": (
        "place, value_text, row_count",
        f"table_name = '{SUMMARIES}' AND column_name = 'medreimb_car'",
        [(1, "0.00", 2), (2, "10.00", 1), (3, "300.00", 1)],
    ),
    "detect_anomalies": (
        "*",
        "true",
        [("negative_payment", SUMMARIES, "benres_op", 1, "high")],
    ),
    "value_distributions": (
        "*",
        "out_of_range",
        [("bene_hi_cvrage_tot_mons", "-1", 1, True)],
    ),
    "duplicate_keys": ("*", "true", [("new_beneficiary_summary", "ZZ1", 2008, 2, 1)]),
    "invalid_dates": (
        "table_name, date_value, reason",
        "true",
        [(CLAIMS, 20080230, "bad_day")] * 2,
    ),
    "claim_lines_table": (
        "clm_id, claim_year, slot, qualifies",
        "true",
        [(n, 2008, 1, True) for n in (1, 2, 3, 4)],
    ),
    "claim_line_histogram": ("*", "true", [("non_zero", 1, 4), ("not_null", 13, 4)]),
    "claim_line_utilization": (
        "*",
        "basis = 'non_zero'",
        [("non_zero", 4, 1, 1, 1, 100, 100, 100)],
    ),
    "payment_distribution": (
        "*",
        "value_count = 4",
        [(FIRST_PAYMENT, 4, 10, 32.5, 70, 125, 200, 87.5, 0)],
    ),
    "bad_code_values": ("*", "true", [("icd9_dgns_cd_1", 1, "401.1", 1)]),
    "top_codes_and_providers": (
        "place, code, claims",
        "true",
        [(1, "0123456789", 4), (1, "4011", 3), (2, "401.1", 1)],
    ),
    "yearly_trends": (
        "*",
        "true",
        [(2008, 3, 4, 100, 0, 310, 410, 395), (2009, 1, 0, 0, 0, 0, 0, 0)],
    ),
    "condition_prevalence": ("*", "flagged > 0", [("sp_chf", 2008, 3, 1, 33.3)]),
    # Internal consistency of the old system.
    "key_integrity_checks": (
        "total_checked, passed",
        "true",
        [(3, True), (3, True), (4, True)],
    ),
    "temporal_checks": (CHECK_COUNTS, "NOT passed", [("claims_after_death", 4, 1)]),
    "cross_year_checks": (
        CHECK_COUNTS,
        "NOT passed",
        [("state_change_across_years", 3, 1)],
    ),
    "range_checks": (
        CHECK_COUNTS,
        "NOT passed",
        [("coverage_range_bene_hi_cvrage_tot_mons", 4, 1)],
    ),
    "code_format_checks": (
        CHECK_COUNTS,
        "NOT passed",
        [("icd9_format_validation", 4, 1)],
    ),
    "validation_by_category": (
        "*",
        "category IN ('all', 'temporal')",
        [("all", 21, 16, 5, 0), ("temporal", 3, 2, 1, 0)],
    ),
    "validate_both_systems": (
        "check_name, issue_diff",
        "trend = 'worse'",
        [("financial_recon_medreimb_car", 3)],
    ),
    "reconciliation_checks": (
        "issue_pct, avg_diff, max_diff, up_to_100",
        "NOT passed",
        [(33.33, 13.33, 40, 1)],
    ),
    "reconciliation_gaps": ("*", "true", [("A", 2009, "no_lines", 1, 0)]),
    "reconciliation_top_beneficiaries": ("*", "true", [(1, "C", -40, 1)]),
    "records_after_death": ("*", "true", [("C", 20080201, "claim", 4, 20080230, None)]),
    "cross_year_changes": ("*", "true", [("A", "state_change", 2008, 2009, "5", "6")]),
    "claims_outside_coverage": ("*", "true", [(4, "C", 20080230, "no_coverage")]),
    "payment_waterfall_violations": (
        "*",
        "true",
        [("new", "T5", 1, 7, 5, 2, True, True)],
    ),
    "condition_flags_vs_diagnoses": (
        "*",
        "neither = 0",
        [("sp_chf", 2008, 1, 0, 2, 0)],
    ),
    # Matching.
    "match_beneficiaries": (
        "*",
        "match_status <> 'matched'",
        [("C", 2008, "old_only"), ("ZZ1", 2008, "new_only"), ("ZZ1", 2008, "new_only")],
    ),
    "match_claims": ("clm_id", "match_status = 'new_only'", [("03",), ("T5",)]),
    "match_rates": (
        "table_pair, match_rate",
        "true",
        [(SUMMARIES, 50), (CLAIMS, 33.33)],
    ),
    "beneficiary_id_overlap": (
        "*",
        "true",
        [(2008, 3, 3, 2, 200 / 3, False), (2009, 1, 1, 1, 100, True)],
    ),
    "lost_and_added_beneficiaries": (
        "*",
        "true",
        [("C", 0, 1, 0, "dropped", False), ("ZZ1", 0, 0, 1, "added", True)],
    ),
    "fabricated_beneficiaries": ("*", "true", [("ZZ1", 2, 1, 0, 7)]),
    "phantom_claims": (
        "clm_id, total_payment, origin",
        "true",
        [("03", 10, "known_beneficiary"), ("T5", 7, "fabricated")],
    ),
    "rekeyed_claims": (
        "old_clm_id, new_clm_id, id_change",
        "true",
        [(3, "03", "respelled")],
    ),
    "mixed_up_beneficiary_groups": (
        "*",
        "true",
        [("A", "A", 2, 1, 0), ("B", "A", 2, 0, 1)],
    ),
    # Comparison.
    "schema_diff": (
        "*",
        "status <> 'same'",
        [(CLAIMS, "clm_id", 2, 2, "bigint", "string", "type_mismatch")],
    ),
    "field_mismatches": (
        "column_name, mismatch_pct",
        "mismatches > 0",
        [("bene_birth_dt", 33.33), ("desynpuf_id", 50), ("tax_num_1", 50)],
    ),
    "aggregate_divergence": (
        "*",
        "old_sum = 310",
        [(SUMMARIES, "medreimb_car", 310, 315, 5, 5, 77.5, 63, 14.5)],
    ),
    "payment_mismatch_columns": ("*", "place = 1", [(FIRST_PAYMENT, 1, 0, 1, 1)]),
    "summary_changes_before_after": (
        "desynpuf_id, old_value, new_value",
        "true",
        [
            ("A", "300.00", "305.00"),
            ("B", "100.00", "80.00"),
            ("B", "19400101", "19400102"),
        ],
    ),
    "claim_changes_before_after": (
        "clm_id, column_name, change_kind",
        "true",
        [
            ("1", FIRST_PAYMENT, "changed"),
            ("1", "tax_num_1", "nulled"),
            ("2", "desynpuf_id", "changed"),
        ],
    ),
    "discrepancy_detail": (
        "delta_medreimb_ip, total_diffs",
        "true",
        [(-20, 2), (0, 0), (0, 1)],
    ),
    "worst_discrepancies": (
        "*",
        "true",
        [(1, "B", 2008, 2, 20, 0), (2, "A", 2008, 1, 0, 5)],
    ),
    "discrepancy_by_year": (
        "*",
        "summary_year IS NULL",
        [(None, 3, 2, 66.67, 25, 100, False)],
    ),
    "discrepancy_by_field": (
        "field_name, field_class",
        "field_place = 1",
        [("bene_birth_dt", "demographic")],
    ),
    "discrepancy_by_state": ("*", "true", [(5, 2, 2, 100, 1), (6, 1, 0, 0, None)]),
    "discrepancy_by_condition": (
        "*",
        "pairs < 3",
        [("sp_chf", False, 2, 1, 50, 20), ("sp_chf", True, 1, 1, 100, 5)],
    ),
    "matched_divergence_by_service": (
        "*",
        "payer = 'all' AND old_sum > 0",
        [("car", "all", 310, 315, 5, 5, 1, 0), ("ip", "all", 100, 80, -20, 20, 0, 1)],
    ),
    # Patterns and drift.
    "largest_payment_changes": ("*", "true", [(1, "1", 100, 90, -10, 0.9)]),
    "payment_ratio_histogram": ("*", "true", [(1, 0.9, 1), (2, 1, 1)]),
    "scaled_payments": ("*", "true", [("1", 1, 100, 90, 10)]),
    "payment_ratio_by_slot": (
        "*",
        "old_total > 0",
        [(1, 300, 290, 0.9667, 1, 0, 1, 0.9)],
    ),
    "nulled_fields": ("*", "nulled > 0", [("tax_num_1", 2, 1, 1)]),
    "defect_cooccurrence": (
        "*",
        "pairs_both > 0",
        [("payment", "provider", 1, 1, 1, 2)],
    ),
    "payment_bridge": (
        "cause, claim_ids, net_change",
        "true",
        [
            ("fabricated", 1, 7),
            ("lost", 2, -50),
            ("lowered", 1, -10),
            ("phantom", 1, 10),
            ("unchanged", 1, 0),
        ],
    ),
    "payment_ks_distance": (
        "*",
        "at_amount = 7",
        [("line_nch_pmt_amt", 4, 4, 0.25, 7)],
    ),
    "diagnosis_rank_preservation": (
        "*",
        "true",
        [("401.1", 1, 1, 2, 2, 0, True), ("4011", 3, 3, 1, 1, 0, True)],
    ),
    "benford_first_digits": (
        "digit, observed_share",
        "population = 'old' AND digit < 4",
        [(1, 0.5), (2, 0.25), (3, 0)],
    ),
    "utilization_continuity": (
        "*",
        "true",
        [("B", 1, 2, 100), ("C", 1, 0, -100), ("ZZ1", 0, 1, None)],
    ),
    "provider_panel_stability": ("*", "true", [("0123456789", 3, 3, 2, 0.5)]),
    # Findings, quality gates and remediation.
    "analysis_findings": (
        "*",
        "true",
        [(3, 2, 1, 33.33, "high", 3, 2, "medreimb_ip", 1, 33.3)],
    ),
    "financial_impact_findings": ("*", "true", [(2, -15, 25, "mixed", 6.0976, 12.5)]),
    "divergence_totals": ("*", "true", [(27, 3, -40, 40, -40 / 3)]),
    "findings_digest": (
        "place, metric_value",
        "category = 'aggregate'",
        [(1, 20), (2, 2), (3, 5), (4, 43), (5, 35)],
    ),
    "top_findings": (
        "place, score",
        "list_name = 'divergences' AND score <> 0",
        [(1, -20), (2, 5), (3, 2)],
    ),
    "question_context": (
        "section, item_value",
        "item LIKE 'comparison%'",
        [("headline", 14), ("headline", 110)],
    ),
    "stock_answers": (
        "figure_value",
        "question_no IN (3, 4)",
        [(0,), (0,), (13.5,), (27,), (155,), (155,)],
    ),
    "acceptance_hard_gates": (
        "measured",
        "NOT passed AND NOT release_allowed",
        [(1,), (3,), (4,), (100 / 3,)],
    ),
    "acceptance_quality_gates": (
        "gate, measured",
        "NOT passed",
        [("icd9_format", 75), ("payment_ratio", 29 / 30)],
    ),
    "monitoring_gates": (
        "measured, passed",
        "true",
        [(0, True), (1.5, True), (100, False)],
    ),
    "clean_new_claims": (
        "*",
        "claims > 0",
        [("fabricated", 1, 7), ("published", 3, 300)],
    ),
    "verify_fixes": (
        "*",
        "status_before <> status_after",
        [("different", "equal", 1), ("new_only", "absent", 1)],
    ),
    "remediation_worklist": (
        "record_id, issue, priority",
        "true",
        [
            ("1", "scaled_payment", 1),
            ("1", "scrubbed_code", 2),
            ("2", "other", None),
            ("A", "other", None),
            ("B", "birth_day", 3),
            ("B", "other", None),
            ("T5", "fabricated", 2),
            ("ZZ1", "fabricated", 2),
        ],
    ),
    "daily_reconciliation": (
        "*",
        "true",
        [(date(2011, 3, 1), 4, 4, 3, 0, 1, 29), (date(2011, 3, 2), 3, 2, 1, 0, 2, 15)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a future per selected job. Jobs run concurrently because one small job leaves most cores idle."""
    old_files = delivery(OLD_SUMMARIES, OLD_CLAIMS)
    new_files = delivery(NEW_SUMMARIES, NEW_CLAIMS)
    old_files["Carrier_0.csv"].append(b"cut,short")
    input_dir = write_tables(
        tmp_path_factory.mktemp("example"),
        beneficiary_summary=OLD_SUMMARIES,
        new_beneficiary_summary=NEW_SUMMARIES,
        carrier_claims=OLD_CLAIMS,
        new_carrier_claims=NEW_CLAIMS,
        resent_claims=CORRECTIONS,
        condition_codes=[{"flag_column": "sp_chf", "code_prefix": "401"}],
        **build_delivery_rows({("lot", "old"): old_files, ("lot", "new"): new_files}),
    )

    def run_and_collect(job_name: str) -> list[tuple]:
        columns, condition, _ = EXPECTED[job_name]
        return collect_sorted_rows(
            jobs[job_name](spark, input_dir).where(condition), *columns.split(", ")
        )

    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    ]
    jobs = discover_jobs()
    pool = ThreadPoolExecutor(5)
    yield {
        job_name: pool.submit(run_and_collect, job_name) for job_name in selected_jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", EXPECTED)
def test_job_returns_expected_rows(results, job):
    assert results[job].result() == EXPECTED[job][2]
