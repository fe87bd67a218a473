"""Schema, row, field, aggregate and cell-level comparisons of the old and new systems."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from twinledger import layout
from twinledger.functions.digests import fingerprint, row_digest
from twinledger.functions.sql import (
    case_when,
    literal,
    named_columns,
    quote,
    sum_or_zero,
)
from twinledger.jobs.tallies import claim_tallies, summary_tallies
from twinledger.operators.comparison import (
    CHECK_RESULT_SCHEMA,
    DIFF_SCHEMA,
    ColumnDiff,
    amount_divergence,
    find_changed_cells,
    comparison_checks,
    diff_schemas,
    mismatch_counts,
)
from twinledger.operators.frames import create_literal_df, union_all
from twinledger.operators.matching import match_records
from twinledger.operators.pairing import PairSpec
from twinledger.session import run_concurrently
from twinledger.sources.store import Store
from twinledger.sources.tables import Source, Tables, open_tables, reusable_result

_AGGREGATES_BY_PAIR = {
    layout.SUMMARY_PAIR: summary_tallies,
    layout.CLAIM_PAIR: claim_tallies,
}


def compare_systems(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    pairs: Iterable[PairSpec] = layout.TABLE_PAIRS,
) -> DataFrame:
    """Run all schema, row, field and aggregate checks on the configured table pairs and write the detailed results.

    Pairs whose new table is missing are skipped, so the result may be empty. The claims configuration has 110 checks.
    """
    results_df = Store(spark, output_dir).write(
        comparisons.name, _compare(open_tables(spark, source), pairs)
    )
    return results_df.select("table_pair", "check_name", "category", "metric_value")


def schema_diff(spark: SparkSession, source: Source) -> DataFrame:
    """List both systems' columns side by side, flagging missing columns, extra columns and type mismatches."""
    tables = open_tables(spark, source)
    rows = [
        (pair.name, *diff)
        for pair in tables.comparable()
        for diff in column_diffs(tables, pair)
    ]
    return create_literal_df(spark, f"table_pair string, {DIFF_SCHEMA}", rows)


def field_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """For each compared column, count the matched records whose old and new values differ."""
    tables = open_tables(spark, source)
    counts_df = _union_per_pair(
        tables,
        lambda pair: mismatch_counts(
            _AGGREGATES_BY_PAIR[pair](tables, pair.compared), pair.compared
        ),
    )
    return counts_df.drop("position")


def aggregate_divergence(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the sum and mean of each amount column over all rows, matched or not."""
    tables = open_tables(spark, source)
    return _union_per_pair(
        tables, lambda pair: amount_divergence(tables.pairing(pair), pair.amounts)
    ).drop("position")


def payment_mismatch_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the tracked amount columns by mismatch count on matched claims, comparing each count with the total."""
    aggregates_df = claim_tallies(
        open_tables(spark, source), layout.TRACKED_CLAIM_AMOUNTS
    )
    return mismatch_counts(aggregates_df, layout.TRACKED_CLAIM_AMOUNTS).selectExpr(
        "column_name",
        "mismatches",
        "sum(mismatches) OVER () - mismatches AS other_mismatches",
        "sum(mismatches) OVER () AS total_mismatches",
        "row_number() OVER (ORDER BY mismatches DESC, position) AS place",
    )


def summary_changes_before_after(spark: SparkSession, source: Source) -> DataFrame:
    """List every changed field of every matched beneficiary-year with its old and new value."""
    pairing = open_tables(spark, source).pairing(layout.SUMMARY_PAIR)
    return find_changed_cells(pairing, pairing.shared_columns, layout.SUMMARY_AMOUNTS)


def claim_changes_before_after(spark: SparkSession, source: Source) -> DataFrame:
    """List every changed cell of every matched claim with its old and new value and the kind of change."""
    pairing = open_tables(spark, source).pairing(layout.CLAIM_PAIR)
    change_kind = case_when(
        {"nulled": "new_value IS NULL", "filled": "old_value IS NULL"}, "changed"
    )
    changes_df = find_changed_cells(
        pairing,
        pairing.shared_columns,
        layout.expand_numbered_columns(*layout.LINE_AMOUNTS),
    )
    return changes_df.select("*", *named_columns(change_kind=change_kind))


def claim_fingerprints(spark: SparkSession, source: Source) -> DataFrame:
    """Fingerprint each beneficiary's claims in both systems to verify they migrated unchanged, without a join."""
    pairing = open_tables(spark, source).pairing(layout.CLAIM_PAIR)
    digest = row_digest(map(quote, pairing.old.columns))
    fingerprints_df = union_all(
        claims_df.select("desynpuf_id", *named_columns(digest=digest))
        .groupBy("desynpuf_id")
        .agg(
            *named_columns(
                **{
                    f"{side}_rows": "count(*)",
                    f"{side}_fingerprint": fingerprint("digest"),
                }
            )
        )
        for side, claims_df in zip(layout.SIDES, (pairing.old, pairing.new))
    )
    return fingerprints_df.groupBy("desynpuf_id").agg(
        *named_columns(
            old_rows=sum_or_zero("old_rows"),
            new_rows=sum_or_zero("new_rows"),
            identical="max(old_fingerprint) <=> max(new_fingerprint)",
            old_fingerprint="max(old_fingerprint)",
            new_fingerprint="max(new_fingerprint)",
        )
    )


def record_findings(tables: Tables, pair: PairSpec) -> DataFrame:
    """Return one finding per unmatched row and per changed column of a matched row, for any configured table pair.

    `record_key` holds the join key columns, cast to strings and concatenated with '|'.
    """
    pairing = tables.pairing(pair)
    key_expr = f"concat_ws('|', {', '.join(f'string({column})' for column in pairing.key_columns)}) AS record_key"
    unmatched_df = (
        match_records(pairing)
        .where("match_status <> 'matched'")
        .selectExpr(key_expr, "match_status AS finding")
    )
    changes_df = find_changed_cells(
        pairing, _get_compared_columns(tables, pair), pair.amounts
    )
    return union_all(
        [
            unmatched_df,
            changes_df.selectExpr(key_expr, "'changed' AS finding", "column_name"),
        ]
    )


def column_diffs(tables: Tables, pair: PairSpec) -> list[ColumnDiff]:
    """Compare the stored schemas of a table pair, column by column."""
    return diff_schemas(tables[pair.old_table].schema, tables[pair.new_table].schema)


@reusable_result("comparisons")
def comparisons(tables: Tables) -> DataFrame:
    """Return every comparison check result for the claims configuration, with its position and details."""
    return _compare(tables, layout.TABLE_PAIRS)


def _compare(tables: Tables, pairs: Iterable[PairSpec]) -> DataFrame:
    def run_checks(pair: PairSpec) -> DataFrame:
        compared_columns = _get_compared_columns(tables, pair)
        aggregates_df = (
            _AGGREGATES_BY_PAIR[pair](tables, compared_columns)
            if pair in _AGGREGATES_BY_PAIR
            else None
        )
        return comparison_checks(
            tables.pairing(pair),
            column_diffs(tables, pair),
            compared_columns,
            pair.amounts,
            aggregates_df,
        )

    available_pairs = tables.present_pairs(pairs)
    if not available_pairs:
        return create_literal_df(
            tables.spark, f"table_pair string, {CHECK_RESULT_SCHEMA}", []
        )
    return _union_per_pair(tables, run_checks, available_pairs)


def _get_compared_columns(tables: Tables, pair: PairSpec) -> list[str]:
    return (
        tables.pairing(pair).shared_columns
        if pair.compared is None
        else list(pair.compared)
    )


def _union_per_pair(
    tables: Tables,
    build_df: Callable[[PairSpec], DataFrame],
    pairs: Iterable[PairSpec] = layout.TABLE_PAIRS,
) -> DataFrame:
    def build_labelled_df(pair: PairSpec) -> DataFrame:
        return build_df(pair).selectExpr(f"{literal(pair.name)} AS table_pair", "*")

    return union_all(
        run_concurrently(tables.spark, build_labelled_df, tables.comparable(pairs))
    )
