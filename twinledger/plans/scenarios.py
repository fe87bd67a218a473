"""Common comparison run scenarios, each returning a summary of its outputs."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from twinledger import layout
from twinledger.functions.numbers import dollars
from twinledger.functions.sql import literal, named_columns, sum_or_zero
from twinledger.jobs.tallies import IMPACT_CENTS
from twinledger.operators.frames import (
    create_literal_df,
    combine_single_rows,
    union_all,
)
from twinledger.plans.exports import ANALYSIS_TABLES
from twinledger.plans.journal import RunSettings
from twinledger.plans.run import Run
from twinledger.sources.store import Store

_ANALYSIS_NAMES = [result.name for result in ANALYSIS_TABLES]


def full_comparison_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run from landed deliveries through to report and exports, and return row counts for the eight main tables."""
    run = _execute(
        spark, output_dir, RunSettings(deliveries_dir=data_dir, notes_dir=data_dir)
    )
    return _count_table_rows(run, [*layout.SYSTEM_TABLES, *_ANALYSIS_NAMES]).drop(
        "written_in_attempt"
    )


def old_system_only_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load, profile, validate and report on the old system only, skipping the match and compare steps."""
    run = _execute(
        spark, output_dir, RunSettings(deliveries_dir=data_dir, old_only=True)
    )
    return _compute_metrics(
        run,
        deliveries_loaded=("admitted_files", "count(DISTINCT delivery)"),
        summary_rows=("beneficiary_summary", "count(*)"),
        claim_rows=("carrier_claims", "count(*)"),
        summary_years=("beneficiary_summary", "count(DISTINCT summary_year)"),
        anomalies=("anomalies", "count(*)"),
        failed_checks=("validation_results", "count_if(NOT passed)"),
        comparison_checks=("comparisons", "count(*)"),
    )


def rerun_from_stored_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Skip loading and rerun all downstream steps on the tables in `data_dir`, without modifying those tables."""
    run = _execute(
        spark, output_dir, RunSettings(tables_dir=data_dir, notes_dir=data_dir)
    )
    rate_exprs = [
        f"max(if(table_pair = {literal(pair.name)}, match_rate, 0D))"
        for pair in layout.TABLE_PAIRS
    ]
    metrics_df = _compute_metrics(
        run,
        summary_rows=("beneficiary_summary", "count(*)"),
        claim_rows=("carrier_claims", "count(*)"),
        beneficiary_match_rate=("match_summary", rate_exprs[0]),
        claim_match_rate=("match_summary", rate_exprs[1]),
        mismatched_summaries=("summary_tallies", sum_or_zero("diff_tracked")),
        dollar_impact=("summary_tallies", dollars(sum_or_zero(IMPACT_CENTS))),
        failed_checks=("validation_results", "count_if(NOT passed)"),
        comparisons_with_findings=("comparisons", "count_if(metric_value <> 0)"),
    )
    double_columns = ("beneficiary_match_rate", "claim_match_rate", "dollar_impact")
    return metrics_df.withColumns(
        {name: metrics_df[name].cast("double") for name in double_columns}
    )


def resume_stopped_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run in two attempts that share only persisted state, and return which attempt wrote each analysis table.

    The first attempt stops after matching. The second resumes by run ID and executes the compare and report steps.
    """
    output_dir = Store(spark, output_dir).root.location
    run_id = uuid.uuid4().hex
    settings = RunSettings(tables_dir=data_dir, notes_dir=data_dir)
    Run.start(spark, output_dir, settings, run_id).execute(
        stop_after="match"
    ).raise_if_failed()
    return _count_table_rows(
        Run.reopen(spark, output_dir, run_id).execute().raise_if_failed(),
        _ANALYSIS_NAMES,
    )


def _execute(spark: SparkSession, output_dir: str | None, settings: RunSettings) -> Run:
    return (
        Run.start(spark, Store(spark, output_dir).root.location, settings)
        .execute()
        .raise_if_failed()
    )


def _compute_metric(run: Run, name: str, table_name: str, agg_expr: str) -> DataFrame:
    """Compute an aggregate over one of the run's tables, defaulting to 0 if its step was skipped."""
    if table_name in run.tables:
        return run.tables[table_name].agg(*named_columns(**{name: agg_expr}))
    return create_literal_df(run.store.spark, f"{name} bigint", [[0]])


def _compute_metrics(run: Run, **metric_specs: tuple[str, str]) -> DataFrame:
    return combine_single_rows(
        *(_compute_metric(run, name, *spec) for name, spec in metric_specs.items())
    )


def _count_table_rows(run: Run, table_names: Iterable[str]) -> DataFrame:
    attempts = run.journal.written_in_attempt()
    return union_all(
        _compute_metric(run, "row_count", name, "count(*)").select(
            *named_columns(
                table_name=literal(name),
                written_in_attempt=f"int({literal(attempts.get(name))})",
            ),
            "row_count",
        )
        for name in table_names
    )
