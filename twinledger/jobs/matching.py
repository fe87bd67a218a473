"""Match records across systems and identify those that are missing, extra or reassigned in the new system."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession

from twinledger import layout
from twinledger.functions.claims import IS_FABRICATED, PAID_CENTS, REIMBURSED_CENTS
from twinledger.functions.numbers import dollars, ratio
from twinledger.functions.sql import case_when, literal, named_columns
from twinledger.operators.components import connected_components
from twinledger.operators.frames import sum_by, union_all
from twinledger.operators.matching import (
    MATCH_STATUSES,
    count_matches_by_key,
    match_records,
    summarize_matches,
)
from twinledger.operators.pairing import TablePair
from twinledger.operators.skew import broadcast_or_salted_join, salted_join
from twinledger.operators.tally import per_column_differences, aggregate_pair_diffs
from twinledger.sources.store import Store, materialize
from twinledger.sources.tables import (
    Result,
    Source,
    Tables,
    open_tables,
    reusable_result,
)

logger = logging.getLogger(__name__)

MIN_OVERLAP_PCT = 90
# Natural key used to match claims independently of their ids.
CLAIM_SIGNATURE = ("desynpuf_id", *layout.CLAIM_DATES, "prf_physn_npi_1", "hcpcs_cd_1")


def match_beneficiaries(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write each beneficiary-year's match status: 'matched', 'old_only' or 'new_only'."""
    return _store_matches(
        open_tables(spark, source), beneficiary_matches, Store(spark, output_dir)
    )


def match_claims(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write each claim's match status: 'matched', 'old_only' or 'new_only'.

    Claim ids are compared as strings because their type differs between the systems.
    """
    return _store_matches(
        open_tables(spark, source), claim_matches, Store(spark, output_dir)
    )


def match_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Return each table pair's row counts, matched, missing and extra record counts, and match rate."""
    return match_summary(open_tables(spark, source))


def beneficiary_id_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Check per year that more than 90% of the old system's beneficiary ids are also in the new system."""
    count_columns = named_columns(
        old_rows="sum(old_rows)",
        old_ids="count_if(old_rows > 0 AND desynpuf_id IS NOT NULL)",
        new_ids="count_if(new_rows > 0 AND desynpuf_id IS NOT NULL)",
        shared_ids="count_if(matched > 0)",
    )
    yearly_counts_df = (
        count_matches_by_key(open_tables(spark, source).pairing(layout.SUMMARY_PAIR))
        .groupBy("summary_year")
        .agg(*count_columns)
    )
    return yearly_counts_df.where("old_rows > 0").selectExpr(
        "* EXCEPT (old_rows)",
        f"{ratio('100 * shared_ids', 'greatest(old_ids, 1)')} AS overlap_pct",
        f"100 * shared_ids > {MIN_OVERLAP_PCT} * old_ids AS passed",
    )


def lost_and_added_beneficiaries(spark: SparkSession, source: Source) -> DataFrame:
    """List the beneficiaries that the new system dropped or added for some or all years."""
    year_count_columns = named_columns(
        years_kept="count_if(old_rows > 0 AND new_rows > 0)",
        years_lost="count_if(new_rows = 0)",
        years_added="count_if(old_rows = 0)",
    )
    outcome_expr = case_when(
        {
            "dropped": "years_kept + years_added = 0",
            "added": "years_kept + years_lost = 0",
        },
        "years_differ",
    )
    key_counts_df = (
        open_tables(spark, source)
        .pairing(layout.SUMMARY_PAIR)
        .key_counts.where("desynpuf_id IS NOT NULL")
    )
    changed_df = (
        key_counts_df.groupBy("desynpuf_id")
        .agg(*year_count_columns)
        .where("years_lost + years_added > 0")
    )
    return changed_df.select(
        "*", *named_columns(outcome=outcome_expr, fabricated=IS_FABRICATED)
    )


def fabricated_beneficiaries(spark: SparkSession, source: Source) -> DataFrame:
    """List the test beneficiaries in the new system, with their record counts and reimbursement and payment totals."""
    new_system = open_tables(spark, source).new
    is_test_id = f"startswith(desynpuf_id, {literal(layout.FABRICATED_PREFIX)})"
    test_records_df = union_all(
        [
            new_system.summaries.where(is_test_id).select(
                "desynpuf_id",
                *named_columns(summary_rows="1", reported=REIMBURSED_CENTS),
            ),
            new_system.claims.where(is_test_id).select(
                "desynpuf_id", *named_columns(claims="1", paid=PAID_CENTS)
            ),
        ]
    )
    return sum_by(
        test_records_df, ["desynpuf_id"], ["summary_rows", "claims", "reported", "paid"]
    ).select(
        "desynpuf_id",
        "summary_rows",
        "claims",
        *named_columns(
            reported_reimbursement=dollars("reported"), claim_payments=dollars("paid")
        ),
    )


def phantom_claims(spark: SparkSession, source: Source) -> DataFrame:
    """List claims found only in the new system, classifying each beneficiary as fabricated, known or unknown."""
    tables = open_tables(spark, source)
    new_claims_df = tables.new.claims.select(
        *named_columns(clm_id="string(clm_id)"),
        "desynpuf_id",
        "clm_from_dt",
        *named_columns(total_payment=dollars(PAID_CENTS)),
    )
    old_ids_df = tables.old.claims.selectExpr("string(clm_id) AS clm_id").distinct()
    known_beneficiaries_df = tables.old.summaries.selectExpr(
        "desynpuf_id", "true AS is_known"
    ).distinct()
    new_only_df = salted_join(new_claims_df, old_ids_df, ["clm_id"], "left_anti")
    origin_expr = case_when(
        {"fabricated": IS_FABRICATED, "known_beneficiary": "is_known"},
        "unknown_beneficiary",
    )
    return salted_join(
        new_only_df,
        known_beneficiaries_df,
        ["desynpuf_id"],
        "left",
        skew_of=new_claims_df,
    ).select(*new_claims_df.columns, *named_columns(origin=origin_expr))


def rekeyed_claims(spark: SparkSession, source: Source) -> DataFrame:
    """Find claims whose id changed by matching old-only and new-only claims one-to-one on `CLAIM_SIGNATURE`."""
    tables = open_tables(spark, source)
    unmatched_keys_df = tables.pairing(layout.CLAIM_PAIR).key_counts.where(
        "old_rows = 0 OR new_rows = 0"
    )
    claims_df = union_all(
        system.claims.selectExpr(
            "string(clm_id) AS clm_id", f"clm_id AS {system.side}_id", *CLAIM_SIGNATURE
        )
        for system in tables.systems
    ).dropna(subset=list(CLAIM_SIGNATURE))
    id_aggregates = named_columns(
        old_clm_id="min(old_id)",
        new_clm_id="min(new_id)",
        is_clear="min(old_id) = max(old_id) AND min(new_id) = max(new_id)",
    )
    return (
        salted_join(
            claims_df,
            unmatched_keys_df.selectExpr("string(clm_id) AS clm_id"),
            ["clm_id"],
            "left_semi",
        )
        .groupBy(*CLAIM_SIGNATURE)
        .agg(*id_aggregates)
        .where("is_clear")
        .selectExpr(
            "* EXCEPT (is_clear)",
            "if(contains(new_clm_id, string(old_clm_id)), 'respelled', 'replaced') AS id_change",
        )
    )


def mixed_up_beneficiary_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group beneficiaries linked by reassigned claims into connected components, so each can be fixed as a unit.

    Every beneficiary on a reassigned claim, on either side, gets an edge to that claim's lowest beneficiary id.
    This yields the same components as linking every old beneficiary to every new one, without the cross join.
    """
    claim_beneficiaries_df = _count_reassigned_claim_rows(
        open_tables(spark, source).pairing(layout.CLAIM_PAIR)
    )
    claim_totals_df = claim_beneficiaries_df.groupBy("clm_id").agg(
        *named_columns(
            all_old="sum(old_rows)",
            all_new="sum(new_rows)",
            first_holder="min(desynpuf_id)",
        )
    )
    claim_beneficiaries_df = salted_join(
        claim_beneficiaries_df, claim_totals_df, ["clm_id"]
    )
    reassignment_exprs = {
        "moved_out": "old_rows * (all_new - new_rows)",
        "moved_in": "new_rows * (all_old - old_rows)",
    }
    components_df = connected_components(
        claim_beneficiaries_df.selectExpr("desynpuf_id AS a", "first_holder AS b")
    )
    members_df = sum_by(
        claim_beneficiaries_df, ["desynpuf_id"], reassignment_exprs
    ).join(components_df.toDF("desynpuf_id", "component"), "desynpuf_id")
    members_df = materialize(members_df)
    groups_df = members_df.groupBy("component").agg(
        *named_columns(group_id="min(desynpuf_id)", group_size="count(*)")
    )
    return salted_join(members_df, groups_df, ["component"]).select(
        "desynpuf_id", "group_id", "group_size", *reassignment_exprs
    )


@reusable_result("match_beneficiaries")
def beneficiary_matches(tables: Tables) -> DataFrame:
    """Return the match status of every beneficiary-year."""
    return match_records(tables.pairing(layout.SUMMARY_PAIR))


@reusable_result("match_claims")
def claim_matches(tables: Tables) -> DataFrame:
    """Return the match status of every claim."""
    return match_records(tables.pairing(layout.CLAIM_PAIR))


@reusable_result("match_summary")
def match_summary(tables: Tables) -> DataFrame:
    """Return match totals per table pair; `phantom_total` sums the absolute row count differences across pairs."""
    totals_df = union_all(
        summarize_matches(tables.pairing(pair)).selectExpr(
            f"{literal(pair.name)} AS table_pair", "*"
        )
        for pair in tables.comparable()
    )
    return totals_df.selectExpr("*", "sum(abs(row_diff)) OVER () AS phantom_total")


def build_match_warnings(
    table_name: str, status_counts: Mapping[str, int]
) -> list[str]:
    """Build warning messages for missing and extra records from the counts per match status."""
    labels = {"old_only": "missing from", "new_only": "extra in"}
    return [
        f"{table_name}: {n} records {label} the new system"
        for status, label in labels.items()
        if (n := status_counts.get(status))
    ]


def _count_reassigned_claim_rows(pairing: TablePair) -> DataFrame:
    """Count `old_rows` and `new_rows` per claim and beneficiary, for claims whose beneficiary changed."""
    non_null_pairing = pairing.where(
        "desynpuf_id IS NOT NULL", "desynpuf_id IS NOT NULL"
    )
    reassigned_ids_df = materialize(
        aggregate_pair_diffs(non_null_pairing, per_column_differences(["desynpuf_id"]))
        .where("diff_desynpuf_id > 0")
        .select("clm_id")
        .distinct()
    )
    claim_rows_df = union_all(
        claims_df.selectExpr("clm_id", "desynpuf_id", f"1 AS {side}_rows")
        for side, claims_df in zip(
            layout.SIDES, (non_null_pairing.old, non_null_pairing.new)
        )
    )
    row_counts_df = sum_by(
        broadcast_or_salted_join(
            claim_rows_df, reassigned_ids_df, ["clm_id"], "left_semi"
        ),
        ["clm_id", "desynpuf_id"],
        ["old_rows", "new_rows"],
    )
    return materialize(row_counts_df)


def _store_matches(tables: Tables, matches: Result, store: Store) -> DataFrame:
    observation = Observation()
    count_columns = named_columns(
        **{
            status: f"count_if(match_status = {literal(status)})"
            for status in MATCH_STATUSES
        }
    )
    stored_df = store.write(
        matches.name, matches(tables).observe(observation, *count_columns)
    )
    for warning in build_match_warnings(matches.name, observation.get):
        logger.warning(warning)
    return stored_df
