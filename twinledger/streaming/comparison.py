"""Streaming comparison of incoming claims and corrections against the old system's claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from twinledger import layout
from twinledger.functions.claims import IS_FABRICATED, PAYMENTS_DIGEST
from twinledger.functions.dates import extract_year_month
from twinledger.functions.sql import named_columns, int_flag
from twinledger.operators.skew import salted_join, prefilter_by_keys
from twinledger.sources.store import Store, materialize
from twinledger.sources.tables import Tables
from twinledger.streaming.batches import (
    UNTIL_CAUGHT_UP,
    RunningTotals,
    Trigger,
    start_stream,
    stream_table,
)

# Matching needs only the claim ID and a digest of its payments.
_PAYMENT_KEY = ("string(clm_id) AS clm_id", f"{PAYMENTS_DIGEST} AS payments")


def stream_claim_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare incoming claims with the old system's; return monthly phantom, repriced and fabricated counts."""
    store = Store(spark, output_dir)
    claims = stream_table(
        spark, data_dir, layout.CLAIM_TABLES["new"], layout.CLAIM_SCHEMAS["new"]
    )
    start_claim_comparison(
        claims, Tables(spark, data_dir).old.claims, store
    ).awaitTermination()
    return monthly_counts(store).read()


def stream_daily_resends(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process incoming corrections; return daily counts of resent claims by whether payments match the old system."""
    store = Store(spark, output_dir)
    messages = stream_table(spark, data_dir, "resent_claims", layout.RESEND_SCHEMA)
    start_resend_monitor(
        messages, Tables(spark, data_dir).old.claims, store
    ).awaitTermination()
    return daily_counts(store).read()


def start_claim_comparison(
    new_claims: DataFrame,
    old_claims: DataFrame,
    store: Store,
    trigger: Trigger = UNTIL_CAUGHT_UP,
) -> StreamingQuery:
    """Start a query that updates `monthly_counts` from a stream of new-system claims."""
    old_payments = _materialize_old_payments(old_claims)
    count_columns = named_columns(
        new_claims="1",
        phantom=int_flag("NOT is_known"),
        payment_changed=int_flag("is_known AND NOT agrees"),
        fabricated=int_flag("is_fabricated"),
    )

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        monthly_counts(store).add(
            batch_id,
            _compare_payments(batch_df, old_payments).select(
                "service_month", *count_columns
            ),
        )

    projected_df = new_claims.selectExpr(
        *_PAYMENT_KEY,
        f"{extract_year_month('clm_from_dt')} AS service_month",
        f"{IS_FABRICATED} AS is_fabricated",
    )
    return start_stream(projected_df, store, "claim_comparison", update_counts, trigger)


def start_resend_monitor(
    messages: DataFrame,
    old_claims: DataFrame,
    store: Store,
    trigger: Trigger = UNTIL_CAUGHT_UP,
) -> StreamingQuery:
    """Start a query that updates `daily_counts` from a stream of corrections.

    Messages may be redelivered at any time, any number of times. A streaming aggregation deduplicates them,
    combining copies before the shuffle and tracking them in Spark's state store, so no batch rereads earlier ones.
    """
    old_payments = _materialize_old_payments(old_claims)
    count_columns = named_columns(
        messages="1",
        voided=int_flag("is_void"),
        unknown_claims=int_flag("NOT is_void AND NOT is_known"),
        payments_right=int_flag("NOT is_void AND agrees"),
        payments_wrong=int_flag("NOT is_void AND is_known AND NOT agrees"),
    )

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        new_messages = materialize(batch_df.where("is_new"))
        daily_counts(store).add(
            batch_id,
            _compare_payments(new_messages, old_payments).select(
                "sent_day", *count_columns
            ),
        )

    projected_df = messages.selectExpr(
        "resend_id",
        *_PAYMENT_KEY,
        "date(sent_at) AS sent_day",
        "resend_kind = 'void' AS is_void",
    )
    # In a streaming query, current_timestamp() is the micro-batch timestamp and is stable across replays.
    timestamped_df = projected_df.selectExpr("*", "current_timestamp() AS batch_time")
    deduplicated_df = timestamped_df.groupBy(*projected_df.columns).agg(
        *named_columns(is_new="min(batch_time) = max(batch_time)")
    )
    return start_stream(
        deduplicated_df,
        store,
        "resend_watch",
        update_counts,
        trigger,
        output_mode="update",
    )


def monthly_counts(store: Store) -> RunningTotals:
    """Return the running claim comparison counts per service month."""
    measure_schema = (
        "new_claims bigint, phantom bigint, payment_changed bigint, fabricated bigint"
    )
    return RunningTotals(
        store, "monthly_counts", "service_month bigint", measure_schema
    )


def daily_counts(store: Store) -> RunningTotals:
    """Return the running correction counts per send date."""
    measure_schema = "messages bigint, voided bigint, unknown_claims bigint, payments_right bigint, payments_wrong bigint"
    return RunningTotals(store, "daily_counts", "sent_day date", measure_schema)


def _materialize_old_payments(old_claims: DataFrame) -> DataFrame:
    """Checkpoint the distinct old claim IDs and payment digests to avoid scanning the wide table in each batch."""
    return materialize(
        old_claims.where("clm_id IS NOT NULL").selectExpr(*_PAYMENT_KEY).distinct()
    )


def _compare_payments(df: DataFrame, old_payments: DataFrame) -> DataFrame:
    """Flag whether each claim ID exists in the old system (`is_known`) and all 13 payments match (`agrees`)."""
    candidates = prefilter_by_keys(old_payments, df.select("clm_id"))
    flagged_df = salted_join(
        df,
        candidates.selectExpr("clm_id", "true AS is_known").distinct(),
        ["clm_id"],
        "left",
    )
    payment_lookup = candidates.selectExpr("*", "true AS agrees")
    return salted_join(
        flagged_df, payment_lookup, ["clm_id", "payments"], "left", skew_of=df
    ).fillna(False, ["is_known", "agrees"])
