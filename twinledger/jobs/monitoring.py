"""Daily reconciliation monitoring for the new system as claim corrections arrive.

Metrics are computed incrementally, without building a daily claims snapshot. Claims are aggregated once, each
correction adds its own lines and subtracts those it supersedes, and cumulative sums give the state on each day.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from twinledger import layout
from twinledger.functions.numbers import cents, dollars
from twinledger.functions.sql import added, any_of, named_columns, int_flag
from twinledger.jobs.reconciliation import (
    BENEFICIARY_YEAR,
    TOLERANCE_CENTS,
    key_by_beneficiary_year,
    line_totals,
)
from twinledger.operators.frames import sum_by, get_top_rows, union_all
from twinledger.operators.skew import broadcast_or_salted_join, salted_join
from twinledger.sources.store import materialize
from twinledger.sources.tables import Source, open_tables

logger = logging.getLogger(__name__)

# A null `day` marks the uncorrected baseline claims and sorts before all dates.
_NULL_DATE = "CAST(NULL AS DATE)"
_TOTAL_COLUMNS = ["qualifying_lines", *layout.PAYERS]
_CUMULATIVE_METRICS = ["claim_rows", "reconciled", "failing", "gap"]
_EVENT_METRICS = ["newly_failing", "cleared"]


def daily_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile new summaries against the corrected claims as of each day's end, and warn about new failures.

    Returns one row per day on which corrections were sent. `newly_failing` and `cleared` count summaries whose
    status changed since the previous day. The first day is compared with the uncorrected claims.
    """
    tables = open_tables(spark, source)
    messages = tables["resent_claims"].selectExpr("*", "date(sent_at) AS day")
    versions = _build_claim_versions(tables.new.claims, messages)
    active_row_counts = versions.groupBy("since", "until").agg(
        *named_columns(claim_rows="count(*)")
    )
    deltas = union_all(
        [
            messages.select("day"),
            _to_daily_deltas(active_row_counts, [], ["claim_rows"]),
            _compute_summary_deltas(tables.new.summaries, _build_histories(versions)),
        ]
    )
    # The unpartitioned window stays small: it holds one row per day of the correction period.
    running_totals = {
        name: f"sum({name}) OVER (ORDER BY day)" for name in _CUMULATIVE_METRICS
    }
    daily_metrics = sum_by(
        deltas, ["day"], [*_CUMULATIVE_METRICS, *_EVENT_METRICS]
    ).select(*named_columns(sent_day="day", **running_totals), *_EVENT_METRICS)
    columns = [
        "sent_day",
        "claim_rows",
        "reconciled",
        "failing",
        *_EVENT_METRICS,
        *named_columns(abs_gap=dollars("gap")),
    ]
    result = materialize(daily_metrics.where("sent_day IS NOT NULL").select(*columns))
    for day, count in sorted(
        result.where("newly_failing > 0").select("sent_day", "newly_failing").collect()
    ):
        logger.warning("%s: %s summaries newly fail to reconcile", day, count)
    return result


def _build_claim_versions(claims: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each claim version with its validity interval [`since`, `until`), where null means unbounded."""
    required_columns = [
        "clm_id",
        "desynpuf_id",
        "clm_from_dt",
        *layout.expand_numbered_columns(layout.INDICATOR, *layout.LINE_AMOUNTS),
    ]
    messages_with_id = messages.where("clm_id IS NOT NULL").select(
        *required_columns, "day", "sent_at", "resend_id", "resend_kind"
    )
    latest_per_day = get_top_rows(
        messages_with_id, 1, "sent_at DESC, resend_id DESC", ["clm_id", "day"]
    )
    validity_columns = named_columns(
        since="day", until="lead(day) OVER (PARTITION BY clm_id ORDER BY day)"
    )
    corrections = materialize(
        latest_per_day.select(*required_columns, "resend_kind", *validity_columns)
    )
    first_correction_dates = materialize(
        corrections.groupBy("clm_id").agg(*named_columns(until="min(since)"))
    )
    originals = broadcast_or_salted_join(
        claims.select(*required_columns, *named_columns(since=_NULL_DATE)),
        first_correction_dates,
        ["clm_id"],
        "left",
    )
    return originals.unionByName(
        corrections.where("resend_kind = 'replace'").drop("resend_kind")
    )


def _to_daily_deltas(
    intervals: DataFrame, group_columns: list[str], measures: list[str]
) -> DataFrame:
    """Compute each measure's net change per `day`, adding intervals that start and subtracting those that end."""
    boundaries = intervals.selectExpr(
        "*", "stack(2, since, 1, until, -1) AS (day, sign)"
    ).where("sign = 1 OR day IS NOT NULL")
    return sum_by(
        boundaries,
        [*group_columns, "day"],
        {name: f"sign * {name}" for name in measures},
    )


def _build_histories(versions: DataFrame) -> DataFrame:
    """Build a `steps` array per beneficiary-year with the line totals `before` and `after` each day's updates."""
    deltas = _to_daily_deltas(
        line_totals(versions, by=["since", "until"]), BENEFICIARY_YEAR, _TOTAL_COLUMNS
    )
    running_totals = {
        name: f"sum({name}) OVER (PARTITION BY {', '.join(BENEFICIARY_YEAR)} ORDER BY day)"
        for name in _TOTAL_COLUMNS
    }
    state_columns = named_columns(
        before=f"struct({', '.join(f'{total} - {name} AS {name}' for name, total in running_totals.items())})",
        after=f"struct({', '.join(f'{total} AS {name}' for name, total in running_totals.items())})",
    )
    steps = deltas.select(*BENEFICIARY_YEAR, "day", *state_columns)
    return steps.groupBy(*BENEFICIARY_YEAR).agg(
        *named_columns(steps="collect_list(struct(day, before, after))")
    )


def _compute_summary_deltas(summaries: DataFrame, histories: DataFrame) -> DataFrame:
    """Compute the change in the daily metrics for each summary at each step of its history."""
    reported = key_by_beneficiary_year(summaries).select(
        *BENEFICIARY_YEAR, *layout.CARRIER_AMOUNTS
    )
    metrics = {}
    for state in ("before", "after"):
        has_lines = f"{state}.qualifying_lines > 0"
        abs_diffs = [
            f"coalesce(abs({cents(f'{payer}_car')} - {state}.{payer}), 0)"
            for payer in layout.PAYERS
        ]
        metrics |= {
            f"reconciled_{state}": int_flag(has_lines),
            f"failing_{state}": int_flag(
                f"{has_lines} AND {any_of(f'{diff} > {TOLERANCE_CENTS}' for diff in abs_diffs)}"
            ),
            f"gap_{state}": f"if({has_lines}, {added(abs_diffs)}, 0)",
        }
    steps = salted_join(reported, histories, BENEFICIARY_YEAR).selectExpr(
        *layout.CARRIER_AMOUNTS, "inline(steps)"
    )
    return steps.select("day", *named_columns(**metrics)).select(
        "day",
        *named_columns(
            **{
                name: f"{name}_after - {name}_before"
                for name in ("reconciled", "failing", "gap")
            }
        ),
        *named_columns(
            newly_failing="int(failing_after > failing_before)",
            cleared="int(failing_after < failing_before)",
        ),
    )
