"""End-to-end and CLI tests for pipeline runs, including halts, failures, retries and resumes."""

import shutil
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    create_arrow_table,
    to_new_claims,
    claim,
    delivery,
    summary,
    create_tables,
    write_files,
    write_tables,
)
from tests.comparing import collect_sorted_rows
from twinledger import Store, layout
from twinledger.cli import main
from twinledger.plans import report as report_module
from twinledger.plans import run as run_module
from twinledger.plans.exports import ANALYSIS_TABLES
from twinledger.plans.journal import RunSettings
from twinledger.plans.report import read_report, report_check_details
from twinledger.plans.run import Run, RunFailedError
from twinledger.plans.scenarios import rerun_from_stored_tables
from twinledger.plans.steps import STEPS

SUMMARIES = [
    summary("A", medreimb_car=300.0),
    summary("A", 2009),
    summary("B"),
    summary("C"),
]
NEW_SUMMARIES = [
    summary("A", medreimb_car=305.0),
    summary("A", 2009),
    summary("B", bene_race_cd=5),
    summary("ZZ1"),
]
CLAIMS = [claim("A", 1, paid=100.0), claim("A", 2, paid=200.0), claim("B", 3)]
NEW_CLAIMS = to_new_claims([claim("A", 1, paid=90.0), CLAIMS[1], claim("ZZ1", "T4")])


def get_step_statuses(run: Run) -> list[str]:
    return [step.status for step in run.journal.steps.values()]


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    """Run the full pipeline on old and new CSV deliveries and return the output directory."""
    base_dir = tmp_path_factory.mktemp("run")
    old_files = delivery(SUMMARIES, CLAIMS)
    old_files["Carrier_0.csv"].insert(2, b"a,line,cut,short")
    old_dir = write_files(base_dir / "old", old_files)
    new_dir = write_files(base_dir / "new", delivery(NEW_SUMMARIES, NEW_CLAIMS))
    assert (
        main(
            [
                "run",
                "--old",
                old_dir,
                "--new",
                new_dir,
                "--output",
                str(base_dir / "out"),
            ]
        )
        == 0
    )
    return str(base_dir / "out")


def test_report_contains_injected_differences(spark, finished):
    run = Run.reopen(spark, finished)
    report = read_report(run.store)
    assert report["summary"] == {
        "total_beneficiaries": 4,
        "total_claims": 3,
        "summary_years": 2,
        "passed_checks": 19,
        "failed_checks": 2,
        "total_claims_pmt_divergence": 10.0,
        "claims_with_pmt_changes": 1,
        "benes_with_any_change": 1,
    }
    expected_sizes = {
        "validations": 21,
        "failed_validations": 2,
        "comparisons": 110,
        "profiles": 350,
        "exports": 8,
    }
    assert {
        section: len(report[section]) for section in expected_sizes
    } == expected_sizes
    assert report["files"]["row_count"] == 10
    changed_fields = report["discrepancy_by_field"]["first_rows"]
    assert [row["field_name"] for row in changed_fields] == [
        "bene_race_cd",
        "medreimb_car",
    ]
    impact = report["financial_impact_findings"][0]
    assert (
        impact["affected_beneficiaries"],
        impact["net_dollar_total"],
        impact["direction"],
    ) == (2, 5.0, "overstates")
    assert all(
        list(Path(export["location"]).glob(f"*.{export['file_format']}"))
        for export in report["exports"]
    )
    assert "Failed validations" in run.store.folder("report").read_text("report.html")
    assert collect_sorted_rows(
        run.tables["quarantine"], "file_name", "line_id", "reason"
    ) == [("Carrier_0.csv", 3, "field_count")]


def test_cli_queries_stored_run(finished, capsys):
    statement = "SELECT clm_id FROM match_claims WHERE match_status = 'new_only'"
    assert main(["sql", statement, "--from-run", finished]) == 0
    assert "T4" in capsys.readouterr().out
    assert main(["job", "fabricated_beneficiaries", "--from-run", finished]) == 0
    assert "ZZ1" in capsys.readouterr().out
    assert (
        main(["sql", "SELECT string(raw_line) FROM quarantine", "--from-run", finished])
        == 0
    )
    assert "a,line,cut,short" in capsys.readouterr().out
    assert main(["job", "file_pair_checks", "--from-run", finished]) == 0
    assert main(["sql", "DROP VIEW carrier_claims", "--from-run", finished]) == 1


def test_reuse_tables_preserves_inputs_and_ignores_stale_results(spark, tmp_path):
    old_dir = write_files(tmp_path / "old", delivery(SUMMARIES, CLAIMS))
    first_run = Run.start(
        spark, tmp_path, RunSettings(old_dir=old_dir, new_dir=old_dir, checksums=False)
    )
    first_run.execute(stop_after="load")
    claims_location = first_run.store.folder("carrier_claims").location
    stale_tables = [
        "comparisons",
        "match_claims",
        "discrepancy_detail",
        "exports/csv/match_claims",
    ]
    first_run.store.write_all(dict.fromkeys(stale_tables, spark.range(1)))
    first_run.store.publish("comparisons", "reused")

    rerun = Run.start(
        spark, tmp_path, RunSettings(reuse_tables=True, old_only=True)
    ).execute()
    assert get_step_statuses(rerun) == ["skipped"] * 3 + ["succeeded"] * 2 + [
        "skipped"
    ] * 2 + ["succeeded"]
    assert rerun.store.folder("carrier_claims").location == claims_location
    report = read_report(rerun.store)
    assert "comparisons" not in report and not any(map(rerun.store.has, stale_tables))
    rerun.publish("reused")
    assert [
        spark.table(f"reused.{name}").count()
        for name in ("carrier_claims", "comparisons")
    ] == [3, 0]
    assert {export["table_name"] for export in report["exports"]} == {
        "financial_reconciliation"
    }


def test_skips_pair_without_new_table_and_preserves_section_structure(
    monkeypatch, spark, tmp_path
):
    monkeypatch.setattr(report_module, "SHOWN_ROWS", 5)
    input_dir = write_tables(
        tmp_path / "in",
        beneficiary_summary=SUMMARIES,
        carrier_claims=CLAIMS,
        new_carrier_claims=NEW_CLAIMS,
    )
    run = (
        Run.start(spark, tmp_path, RunSettings(tables_dir=input_dir))
        .execute()
        .raise_if_failed()
    )
    report = read_report(run.store)
    assert {row["table_pair"] for row in report["comparisons"]} == {"carrier_claims"}
    assert (
        "beneficiary_summary is skipped: new_beneficiary_summary is missing"
        in run.journal.steps["match"].warnings
    )
    assert len(report["profiles"]) == 33 + 2 * 142
    for section, row_count in (("yearly_trends", 2), ("condition_prevalence", 22)):
        assert (
            spark.read.json(report[section]["location"]).count()
            == report[section]["row_count"]
            == row_count
        )
        assert len(report[section]["first_rows"]) == min(row_count, 5)


def test_rerun_preserves_types_with_missing_inputs_and_oversized_amounts(
    spark, tmp_path
):
    oversized_claims = [claim("B", 4, paid=1e300), claim("B", 5, paid=9e13)]
    input_dir = write_tables(tmp_path / "in", carrier_claims=CLAIMS + oversized_claims)
    summaries = create_arrow_table("beneficiary_summary", SUMMARIES).drop_columns(
        ["benres_car"]
    )
    pq.write_table(summaries, f"{input_dir}/beneficiary_summary.parquet")
    metrics_df = rerun_from_stored_tables(spark, input_dir, str(tmp_path))
    assert [
        dtype for _, dtype in metrics_df.dtypes
    ] == "bigint bigint double double bigint double bigint bigint".split()
    assert collect_sorted_rows(metrics_df) == [(4, 5, 0, 0, 0, 0, 3, 0)]
    assert (
        "sums leave out"
        in Run.reopen(spark, tmp_path).journal.steps["profile"].warnings[-1]
    )


def test_report_includes_details_for_every_check(spark):
    rows_by_table = {
        "beneficiary_summary": SUMMARIES,
        "new_beneficiary_summary": NEW_SUMMARIES,
    }
    rows_by_table |= {"carrier_claims": CLAIMS, "new_carrier_claims": NEW_CLAIMS}
    details_df = report_check_details(spark, create_tables(spark, **rows_by_table))
    actual = defaultdict(dict)
    for (
        subject,
        check,
        detail,
        value,
        old_type,
        new_type,
        description,
    ) in details_df.collect():
        actual[subject, check][detail] = (old_type, new_type) if old_type else value
        assert description
    assert len(actual) == 21 + 110
    expected_diffs = {
        "avg_diff": 5,
        "max_diff": 10,
        "within_cent": 1,
        "up_to_1": 0,
        "up_to_100": 1,
        "over_100": 0,
    }
    expected_totals = dict(
        old_sum=310,
        new_sum=300,
        abs_sum_diff=10,
        old_avg=103.33,
        new_avg=100,
        abs_avg_diff=3.33,
    )
    assert actual["validation", "financial_recon_medreimb_car"] == expected_diffs
    assert (
        actual["carrier_claims", "aggregate_divergence_line_nch_pmt_amt_1"]
        == expected_totals
    )
    assert actual["carrier_claims", "type_mismatches"] == {
        "clm_id": ("bigint", "string")
    }
    assert actual["carrier_claims", "row_count_difference"] == {
        "old_rows": 3,
        "new_rows": 3,
    }
    assert list(
        actual["beneficiary_summary", "field_mismatch_bene_race_cd"].values()
    ) == [3, 1, 33.33]
    assert (
        actual["carrier_claims", "keys_extra_in_new"]
        == actual["validation", "esrd_regression"]
        == {None: None}
    )


def test_compares_external_tables_with_uppercase_and_missing_columns(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in", beneficiary_summary=SUMMARIES, carrier_claims=CLAIMS
    )
    drifted_table = create_arrow_table(
        "new_beneficiary_summary", SUMMARIES
    ).drop_columns(["medreimb_ip"])
    drifted_table = drifted_table.rename_columns(
        [name.upper() for name in drifted_table.column_names]
    )
    pq.write_table(drifted_table, f"{input_dir}/new_beneficiary_summary.parquet")
    report = read_report(
        Run.start(spark, tmp_path, RunSettings(tables_dir=input_dir))
        .execute()
        .raise_if_failed()
        .store
    )
    assert {
        row["check_name"]: row["metric_value"]
        for row in report["comparisons"]
        if row["metric_value"] != 0
    } == {
        "missing_columns_in_new": 1,
        "aggregate_divergence_medreimb_ip": None,
    }
    assert report["analysis_findings"][0]["top_field"] == "medreimb_ip"


@pytest.mark.parametrize(
    ("lines", "last_step"),
    [(None, "receive"), ([b"\xff\xfeDESYNPUF_ID"], "schema_gate")],
)
def test_halt_if_empty_loads_nothing_and_stays_halted_on_resume(
    spark, tmp_path, lines, last_step
):
    files = delivery(SUMMARIES, CLAIMS) | {"Carrier_1.csv": lines}
    old_dir = write_files(
        tmp_path / "old", {name: content for name, content in files.items() if content}
    )
    assert (
        main(
            [
                "run",
                "--old",
                old_dir,
                "--no-checksums",
                "--halt-if-empty",
                "--output",
                str(tmp_path),
            ]
        )
        == 3
    )
    assert main(["resume", "--output", str(tmp_path)]) == 3
    run = Run.reopen(spark, tmp_path)
    assert list(run.journal.steps)[-1] == last_step
    assert not run.store.has("carrier_claims")


def test_replaces_report_and_writes_empty_tables_when_all_deliveries_halt(
    spark, finished, tmp_path
):
    output_dir = str(shutil.copytree(finished, tmp_path / "out"))
    incomplete_dir = write_files(
        tmp_path / "short",
        {"Carrier_0.csv": delivery(SUMMARIES, CLAIMS)["Carrier_0.csv"]},
    )
    assert (
        main(
            [
                "run",
                "--old",
                incomplete_dir,
                "--new",
                incomplete_dir,
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    store = Run.reopen(spark, output_dir).store
    table_names = [*layout.SYSTEM_TABLES, *(table.name for table in ANALYSIS_TABLES)]
    assert [store.read(name).count() for name in table_names] == [0] * 8
    report = read_report(store)
    assert report["summary"]["total_claims"] == 0
    assert (
        "old summary files: found 0, need 3"
        in report["halts"]["first_rows"][0]["halt_reason"]
    )


def test_missing_input_reports_clear_error(spark, tmp_path, capsys):
    input_dir = write_tables(tmp_path / "in", beneficiary_summary=SUMMARIES)
    assert main(["run", "--tables", input_dir, "--output", str(tmp_path)]) == 1
    assert "no table 'carrier_claims'" in capsys.readouterr().err
    assert main(["run", "--reuse-tables", "--output", str(tmp_path)]) == 1
    assert "no table 'beneficiary_summary'" in capsys.readouterr().err
    assert (
        main(["run", "--old", str(tmp_path / "nowhere"), "--output", str(tmp_path)])
        == 1
    )
    assert "folder does not exist" in capsys.readouterr().out


@pytest.fixture
def toy_run(monkeypatch, spark, tmp_path):
    """Create a run with stub steps that each save one row, then raise their next injected error, if any."""
    calls, errors = [], {name: [] for name in STEPS}

    def make_stub_step(name):
        def stub_step(context):
            calls.append(name)
            context.save(name, spark.range(1))
            if errors[name]:
                raise errors[name].pop()

        return stub_step

    for name in STEPS:
        monkeypatch.setitem(STEPS, name, make_stub_step(name))
    monkeypatch.setattr(run_module, "RETRY_PAUSES_SECONDS", (0, 0))
    return Run.start(spark, tmp_path, RunSettings(old_dir="unused")), calls, errors


def test_retries_transient_failure(toy_run):
    run, calls, errors = toy_run
    errors["load"] += [ConnectionError("storage hiccup")] * 2
    assert run.execute().status == "succeeded"
    assert calls.count("load") == 3
    assert len(run.journal.steps["load"].errors) == 2


def test_resumes_from_failed_step(spark, tmp_path, toy_run):
    run, calls, errors = toy_run
    errors["load"].append(KeyError("a bug"))
    with pytest.raises(RunFailedError, match="a bug"):
        run.execute().raise_if_failed()
    assert calls == ["receive", "schema_gate", "load"]

    resumed_run = Run.reopen(spark, tmp_path)
    assert "load" not in resumed_run.tables
    assert resumed_run.execute().status == "succeeded"
    assert calls[3:] == list(STEPS)[2:]
    assert list(resumed_run.journal.written_in_attempt().values()) == [
        1,
        1,
        2,
        2,
        2,
        2,
        2,
        2,
    ]


def test_single_step_requires_upstream_and_invalidates_downstream_steps(
    spark, tmp_path, toy_run
):
    run, _, _ = toy_run
    with pytest.raises(RunFailedError, match="before 'receive'"):
        run.execute_step("load")
    run.execute()
    assert main(["resume", "--output", str(tmp_path), "--step", "load"]) == 0
    assert list(Run.reopen(spark, tmp_path).journal.steps) == [
        "receive",
        "schema_gate",
        "load",
    ]


def test_diff_compares_arbitrary_tables_from_config(spark, tmp_path):
    spark.range(3).selectExpr("id", "id * 2 AS stock").write.parquet(
        str(tmp_path / "parts.parquet")
    )
    (tmp_path / "new_parts.csv").write_text("id,stock\n1,2.0\n2,3.0\n")
    config_path = tmp_path / "pairs.json"
    config_path.write_text(
        '[{"old_table": "parts", "new_table": "new_parts", "keys": ["id"]}]'
    )
    assert (
        main(
            [
                "diff",
                "--config",
                str(config_path),
                "--tables",
                str(tmp_path),
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    findings_df = Store(spark, tmp_path / "out").read("findings/parts")
    assert collect_sorted_rows(findings_df) == [
        ("0", "old_only", None),
        ("2", "changed", "stock"),
    ]


def test_cli_lists_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    assert "match_rates: Per table pair" in capsys.readouterr().out
