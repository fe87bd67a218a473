"""Export record-level results for analysis outside Spark."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from twinledger.functions.digests import row_digest
from twinledger.functions.numbers import to_wide_decimal
from twinledger.functions.sql import literal, named_columns, quote, sum_or_zero
from twinledger.jobs.discrepancies import pair_details
from twinledger.jobs.matching import beneficiary_matches, claim_matches
from twinledger.jobs.reconciliation import old_reconciliation
from twinledger.operators.frames import sum_by, union_all
from twinledger.session import run_concurrently
from twinledger.sources.store import Store
from twinledger.sources.tables import Source, open_tables

ANALYSIS_TABLES = (beneficiary_matches, claim_matches, pair_details, old_reconciliation)
FILE_FORMATS = ("parquet", "csv")


class Export(NamedTuple):
    """An exported table, with its output location and the rows read back from it."""

    table_name: str
    file_format: str
    location: str
    rows: DataFrame


def export_analysis_tables(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Export the match, discrepancy and reconciliation tables, then read each back to count its rows and distinct ids.

    Raises RuntimeError if a table's CSV and Parquet exports do not contain the same rows.
    """
    tables = open_tables(spark, source)
    store = Store(spark, output_dir)
    named_dfs = run_concurrently(
        spark, lambda table_def: (table_def.name, table_def(tables)), ANALYSIS_TABLES
    )
    audit_df = store.write(
        "export_audit",
        union_all(map(_audit_export, export_tables(store, dict(named_dfs)))),
    )
    fingerprints = {
        (row.table_name, row.row_count, row.checksum) for row in audit_df.collect()
    }
    if len(fingerprints) > len(ANALYSIS_TABLES):
        raise RuntimeError(
            f"the CSV and Parquet exports differ; see {store.folder('export_audit').location}"
        )
    return audit_df.drop("checksum")


def export_tables(store: Store, tables: Mapping[str, DataFrame]) -> list[Export]:
    """Write each table as ZSTD Parquet, then convert that copy to CSV with a header, overwriting previous exports.

    Previous exports of analysis tables that are not in `tables` are removed.
    """
    for table_def, file_format in product(ANALYSIS_TABLES, FILE_FORMATS):
        if table_def.name not in tables:
            store.withdraw(f"exports/{file_format}/{table_def.name}")

    def export_table(name: str) -> list[Export]:
        df, exports = tables[name], []
        for file_format in FILE_FORMATS:
            target = f"exports/{file_format}/{name}"
            df = store.write(target, df, file_format)
            exports.append(Export(name, file_format, store.folder(target).location, df))
        return exports

    return [
        export
        for exports in run_concurrently(store.spark, export_table, tables)
        for export in exports
    ]


def _audit_export(export: Export) -> DataFrame:
    """Compute the row count, the first column's distinct count and an order-independent checksum."""
    columns = [quote(name) for name in export.rows.columns]
    checksums_df = export.rows.select(
        *named_columns(
            id=columns[0], checksum=to_wide_decimal(f"{row_digest(columns)}.low")
        )
    )
    return sum_by(checksums_df, ["id"], {"row_count": "1", "checksum": "checksum"}).agg(
        *named_columns(
            table_name=literal(export.table_name),
            file_format=literal(export.file_format),
            row_count=sum_or_zero("row_count"),
            distinct_ids="count(id)",
            checksum=sum_or_zero("checksum"),
        )
    )
