"""Streaming ingestion of claim file lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from twinledger import layout
from twinledger.functions.claims import PAID_CENTS
from twinledger.functions.numbers import dollars, fits_in_cents
from twinledger.functions.sql import added, literal, named_columns
from twinledger.jobs.ingest import CLAIM_FEED, load_feeds
from twinledger.operators.frames import union_all
from twinledger.sources.store import Store
from twinledger.sources.tables import Tables
from twinledger.streaming.batches import (
    UNTIL_CAUGHT_UP,
    BatchTable,
    RunningTotals,
    Trigger,
    start_stream,
    stream_table,
)


def stream_claim_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest incoming claim lines using the batch job's rules; return accepted and rejected counts per file."""
    store = Store(spark, output_dir)
    lines = stream_table(spark, data_dir, "delivery_lines", layout.DELIVERY_LINE_SCHEMA)
    start_claim_ingest(
        lines, Tables(spark, data_dir)["delivery_files"], store
    ).awaitTermination()
    total_payment_expr = f"{dollars('paid_cents')} + huge_payments AS total_payment"
    return (
        file_totals(store)
        .read()
        .selectExpr("* EXCEPT (paid_cents, huge_payments)", total_payment_expr)
    )


def start_claim_ingest(
    lines: DataFrame, files: DataFrame, store: Store, trigger: Trigger = UNTIL_CAUGHT_UP
) -> StreamingQuery:
    """Append accepted rows to each side's claim table and rejected lines to 'quarantine', and update `file_totals`.

    The store's folder follows the standard table layout, so batch jobs can use it as their source.
    """
    overflow_sum_expr = added(
        f"if(NOT {fits_in_cents(payment)}, {payment}, 0D)"
        for payment in layout.PAYMENTS
    )
    measures = named_columns(
        accepted_lines="1", paid_cents=PAID_CENTS, huge_payments=overflow_sum_expr
    )

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        def write_partition(name: str, df: DataFrame) -> DataFrame:
            return BatchTable(store, name).put(batch_id, df)

        loaded_tables = load_feeds(
            files,
            batch_df,
            [CLAIM_FEED],
            write_partition,
            carried=["file_id", "line_id"],
        )
        accepted_dfs = [
            loaded_tables[name].select(
                "file_id", *named_columns(side=literal(side)), *measures
            )
            for side, name in CLAIM_FEED.tables.items()
        ]
        rejected_df = loaded_tables["quarantine"].selectExpr(
            "file_id", "side", "1 AS rejected_lines"
        )
        file_totals(store).add(batch_id, union_all([*accepted_dfs, rejected_df]))

    return start_stream(lines, store, "claim_ingest", load_batch, trigger)


def file_totals(store: Store) -> RunningTotals:
    """Return running line counts and payment totals per file. Payments too large for cents are summed separately."""
    measure_schema = "accepted_lines bigint, rejected_lines bigint, paid_cents bigint, huge_payments double"
    return RunningTotals(
        store, "file_totals", "file_id bigint, side string", measure_schema
    )
