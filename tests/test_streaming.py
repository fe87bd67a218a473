"""Tests that streaming results match batch results for any micro-batch split, even after a pre-commit failure."""

import random
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    create_arrow_table,
    to_new_claims,
    generate_edge_case_tables,
    claim,
    delivery,
    build_delivery_rows,
    create_tables,
    write_tables,
)
from tests.comparing import assert_matches_sql, connect, collect_sorted_rows
from twinledger import Store, Tables, layout
from twinledger.jobs.matching import match_rates
from twinledger.streaming import batches, results_sql
from twinledger.streaming.batches import BatchTable, LatestRows, stream_table
from twinledger.streaming.comparison import (
    daily_counts,
    start_resend_monitor,
    stream_claim_comparison,
    stream_daily_resends,
)
from twinledger.streaming.ingest import stream_claim_ingest
from twinledger.streaming.reconciliation import stream_reconciliation


@pytest.mark.parametrize(
    ("job", "streamed", "last_written"),
    [
        (stream_claim_ingest, "delivery_lines", "file_totals"),
        (stream_claim_comparison, "new_carrier_claims", "monthly_counts"),
        (stream_reconciliation, "new_carrier_claims", "line_total_updates"),
        (stream_daily_resends, "resent_claims", "daily_counts"),
    ],
)
def test_batch_replay_is_idempotent(
    monkeypatch, spark, awkward_dir, tmp_path, job, streamed, last_written
):
    tables = generate_edge_case_tables(seed=7)
    rows = tables.pop(streamed)
    random.Random(1).shuffle(rows)
    input_dir = write_tables(tmp_path / "in", **tables)
    output_dir = str(tmp_path / "out")
    landing_dir = tmp_path / "in" / f"{streamed}.parquet"
    landing_dir.mkdir()
    assert job(spark, input_dir, output_dir).count() == 0

    pq.write_table(
        create_arrow_table(streamed, rows[::2]), landing_dir / "first.parquet"
    )
    assert job(spark, input_dir, output_dir).count() > 0

    def put_and_crash(table, batch_id, batch_df, original_put=BatchTable.put):
        stored_df = original_put(table, batch_id, batch_df)
        if last_written in stored_df.inputFiles()[0]:
            raise ConnectionError("lost before the commit")
        return stored_df

    pq.write_table(
        create_arrow_table(streamed, rows[1::2]), landing_dir / "second.parquet"
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost before the commit"
    ):
        patch.setattr(BatchTable, "put", put_and_crash)
        job(spark, input_dir, output_dir)

    result_df = job(spark, input_dir, output_dir)
    assert_matches_sql(
        result_df, connect(awkward_dir), getattr(results_sql, job.__name__.upper())
    )
    if job is stream_claim_ingest:
        streamed_tables = Tables(spark, output_dir)
        row_counts = [
            streamed_tables[name].count()
            for name in ("carrier_claims", "new_carrier_claims", "quarantine")
        ]
        assert streamed_tables.old.claims.columns == layout.CLAIM_SCHEMAS["old"].names
        assert collect_sorted_rows(
            match_rates(spark, output_dir), "old_rows", "new_rows"
        ) == [tuple(row_counts[:2])]
        assert (sum(row_counts[:2]), row_counts[2]) == result_df.selectExpr(
            "sum(accepted_lines)", "sum(rejected_lines)"
        ).first()


def test_resend_monitor_counts_duplicate_and_late_messages_once(spark, tmp_path):
    old_claims = [claim("A", 1)]
    message = {
        "resend_id": 9,
        "sent_at": datetime(2011, 3, 1, 23, 59),
        "resend_kind": "replace",
        **to_new_claims(old_claims)[0],
    }
    newer_message = message | {
        "resend_id": 2,
        "sent_at": datetime(2012, 1, 1),
        "line_nch_pmt_amt_13": None,
    }
    landing_dir = tmp_path / "resent_claims.parquet"
    landing_dir.mkdir()
    for file_index, rows in enumerate(
        [[newer_message], [message] * 50, [message, newer_message]]
    ):
        pq.write_table(
            create_arrow_table("resent_claims", rows),
            landing_dir / f"{file_index}.parquet",
        )

    store = Store(spark, tmp_path / "out")
    messages_df = stream_table(
        spark, tmp_path, "resent_claims", layout.RESEND_SCHEMA, files_per_batch=1
    )
    start_resend_monitor(
        messages_df, create_tables(spark, carrier_claims=old_claims).old.claims, store
    ).awaitTermination()
    assert collect_sorted_rows(daily_counts(store).read()) == [
        (date(2011, 3, 1), 1, 0, 0, 1, 0),
        (date(2012, 1, 1), 1, 0, 0, 0, 1),
    ]


def test_latest_rows_reads_bounded_number_of_files(monkeypatch, spark):
    monkeypatch.setattr(batches, "BATCHES_PER_SNAPSHOT", 3)
    latest_rows = LatestRows(Store(spark), "totals", "key bigint", "total bigint")
    file_counts = []
    for batch_id in range(10):
        latest_rows.update(
            batch_id,
            spark.range(0, 1, 1, 1).selectExpr(
                f"{batch_id % 4}L key", f"{batch_id}L total"
            ),
        )
        file_counts.append(len(latest_rows.read().inputFiles()))
    assert max(file_counts) == 3
    assert collect_sorted_rows(latest_rows.read()) == [(0, 8), (1, 9), (2, 6), (3, 7)]


def test_ingest_loads_and_sums_very_large_payments(spark, tmp_path):
    files = delivery(
        [],
        [claim("A", 1, paid="1" + "0" * 30), claim("A", 2, paid="10000000000000.25")],
    )
    totals_df = stream_claim_ingest(
        spark, write_tables(tmp_path, **build_delivery_rows({("lot", "old"): files}))
    )
    assert collect_sorted_rows(totals_df, "accepted_lines", "total_payment") == [
        (1, 10000000000000.25),
        (1, 1e30),
    ]
