"""Shared DataFrame helpers for the corpus operators."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, expr

from twinledger.functions.sql import named_columns
from twinledger.operators.frames import create_literal_df
from twinledger.operators.skew import get_hashable_columns

TEXT_EXPR = "make_valid_utf8(coalesce(string(text), ''))"
# Join and sort key for a document, valid even when ids are null or duplicated. Its fields are never null.
DOC_KEY_EXPR = f"named_struct('no_id', doc_id IS NULL, 'id', coalesce(bigint(doc_id), 0), 'text_hash', xxhash64({TEXT_EXPR}))"
DOC_KEY_TYPE = "struct<no_id: boolean, id: bigint, text_hash: bigint>"


def select_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and a non-null `text`."""
    return documents.select(*named_columns(doc_id="bigint(doc_id)", text=TEXT_EXPR))


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select the same columns as `select_texts`, plus a `key` for joining results back to the input rows."""
    return documents.select(
        *named_columns(key=DOC_KEY_EXPR, doc_id="bigint(doc_id)", text=TEXT_EXPR)
    )


def select_keyed_rows(documents: DataFrame) -> DataFrame:
    """Select `key` and nest all input columns in a `row` struct to avoid column name collisions."""
    return documents.select(*named_columns(key=DOC_KEY_EXPR, row="struct(*)"))


def collect_bounded_sample(df: DataFrame, max_rows: int) -> list[Row]:
    """Collect a deterministic sample of up to `max_rows` distinct rows, independent of partitioning."""
    sample_key = (
        f"pmod(xxhash64({', '.join(get_hashable_columns(df))}), {2**53}) / {2**53}D"
    )
    # Downsample first; otherwise each of potentially many partitions contributes `max_rows` rows to the limit.
    fraction = 2 * max_rows / max(df.count(), 1)
    return (
        df.where(f"{sample_key} < {fraction!r}D")
        .distinct()
        .orderBy(expr(sample_key))
        .limit(max_rows)
        .collect()
    )


def with_partition_offsets(df: DataFrame, amount_expr: str) -> DataFrame:
    """Add `part_start`: the sum of `amount_expr` over all rows with a smaller `part`.

    `part` is the partition id from a range shuffle, so the driver collects only one total per shuffle partition.
    """
    totals = sorted(df.groupBy("part").agg(expr(f"sum({amount_expr})")).collect())
    offsets = zip(
        (part for part, _ in totals),
        accumulate((total for _, total in totals), initial=0),
    )
    return df.join(
        broadcast(
            create_literal_df(df.sparkSession, "part int, part_start bigint", offsets)
        ),
        "part",
    )
