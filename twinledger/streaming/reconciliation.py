"""Streaming reconciliation of the new system's reported reimbursement against its claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from twinledger import layout
from twinledger.functions.numbers import cents, dollars
from twinledger.jobs.reconciliation import (
    BENEFICIARY_YEAR,
    TOLERANCE_CENTS,
    key_by_beneficiary_year,
    line_totals,
)
from twinledger.operators.skew import salted_join
from twinledger.sources.store import Store
from twinledger.sources.tables import Tables
from twinledger.streaming.batches import (
    UNTIL_CAUGHT_UP,
    LatestRows,
    Trigger,
    start_stream,
    stream_table,
)


def stream_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate incoming new-system claims; return summaries whose carrier reimbursement differs by over a cent."""
    store = Store(spark, output_dir)
    claims = stream_table(
        spark, data_dir, layout.CLAIM_TABLES["new"], layout.CLAIM_SCHEMAS["new"]
    )
    start_line_totals(claims, store).awaitTermination()
    return unreconciled(Tables(spark, data_dir).new.summaries, store)


def start_line_totals(
    claims: DataFrame, store: Store, trigger: Trigger = UNTIL_CAUGHT_UP
) -> StreamingQuery:
    """Start a stateful aggregation of totals per beneficiary-year. Each batch writes only the updated totals."""

    def upsert_totals(updates: DataFrame, batch_id: int) -> None:
        get_stored_line_totals(store).update(batch_id, updates)

    totals = line_totals(claims).select(
        *BENEFICIARY_YEAR, "qualifying_lines", "medreimb"
    )
    return start_stream(
        totals, store, "line_totals", upsert_totals, trigger, output_mode="update"
    )


def get_stored_line_totals(store: Store) -> LatestRows:
    """Return the table of latest totals per beneficiary-year."""
    key_schema = "desynpuf_id string, data_year bigint"
    value_schema = "qualifying_lines bigint, medreimb bigint"
    return LatestRows(store, "line_total", key_schema, value_schema)


def unreconciled(summaries: DataFrame, store: Store) -> DataFrame:
    """Return summaries that do not match the claims processed so far. Safe to call while the stream is running."""
    reported_df = key_by_beneficiary_year(summaries).selectExpr(
        *BENEFICIARY_YEAR, "summary_year", "medreimb_car AS reported"
    )
    diff_cents = f"({cents('reported')} - medreimb)"
    return (
        salted_join(reported_df, get_stored_line_totals(store).read(), BENEFICIARY_YEAR)
        .where(f"abs({diff_cents}) > {TOLERANCE_CENTS}")
        .selectExpr(
            "desynpuf_id",
            "summary_year",
            "reported",
            f"{dollars('medreimb')} AS calculated",
            "qualifying_lines",
            f"{dollars(diff_cents)} AS difference",
        )
    )
