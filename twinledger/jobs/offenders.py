"""Row-level reports of failed data quality checks, and cross-table checks between claims and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinledger import layout
from twinledger.functions.claims import CLAIM_YEAR, DEATH_DATE, explode_claim_lines
from twinledger.functions.dates import extract_year
from twinledger.functions.numbers import cents, dollars, total_cents
from twinledger.functions.sql import (
    array_of,
    bit_mask,
    case_when,
    literal,
    named_columns,
)
from twinledger.operators.frames import union_all
from twinledger.operators.skew import broadcast_or_salted_join, salted_join, tiled_join
from twinledger.sources.store import materialize
from twinledger.sources.tables import Source, open_tables


def records_after_death(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per old claim or summary dated after the beneficiary's earliest recorded death date."""
    old = open_tables(spark, source).old
    deaths = (
        old.summaries.where("bene_death_dt <> 0")
        .groupBy("desynpuf_id")
        .agg(*named_columns(death_dt=f"min({DEATH_DATE})"))
    )
    records = union_all(
        [
            old.claims.selectExpr(
                "desynpuf_id", "'claim' AS record_kind", "clm_id", "clm_from_dt"
            ),
            old.summaries.selectExpr(
                "desynpuf_id", "'summary' AS record_kind", "summary_year"
            ),
        ]
    )
    return (
        salted_join(records, deaths, ["desynpuf_id"])
        .where(f"clm_from_dt > death_dt OR summary_year > {extract_year('death_dt')}")
        .select(
            "desynpuf_id",
            "death_dt",
            "record_kind",
            "clm_id",
            "clm_from_dt",
            "summary_year",
        )
    )


def cross_year_changes(spark: SparkSession, source: Source) -> DataFrame:
    """List each beneficiary's state changes and ESRD indicator regressions between any two years, with both values.

    The self-join is tiled and limited to the distinct (year, value) combinations of beneficiaries with a change.
    """
    unpivot_expr = "stack(2, 'state_change', string(sp_state_code), 'esrd_regression', bene_esrd_ind) AS (change_kind, value)"
    summaries = open_tables(spark, source).old.summaries.where(
        "desynpuf_id IS NOT NULL"
    )
    history, join_keys = summaries.selectExpr(
        "desynpuf_id", "summary_year", unpivot_expr
    ), ["desynpuf_id", "change_kind"]
    has_changed = named_columns(
        varies="min(value) <> max(value) OR count(value) BETWEEN 1 AND count(*) - 1"
    )
    changed_keys = materialize(
        history.groupBy(*join_keys).agg(*has_changed).where("varies")
    )
    history = materialize(
        broadcast_or_salted_join(
            history, changed_keys, join_keys, "left_semi"
        ).distinct()
    )
    before, after = (
        history.where(
            f"if(change_kind = 'state_change', value IS NOT NULL, {esrd_condition})"
        ).select(
            *join_keys,
            *named_columns(
                **{f"year_{suffix}": "summary_year", f"value_{suffix}": "value"}
            ),
        )
        for suffix, esrd_condition in (
            ("before", "value = 'Y'"),
            ("after", "NOT value <=> 'Y'"),
        )
    )
    changes = tiled_join(before, after, join_keys).where(
        "year_before < year_after AND NOT value_before <=> value_after"
    )
    return changes.select(
        *join_keys, "year_before", "year_after", "value_before", "value_after"
    )


def claims_outside_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """List the old claims whose beneficiary is unknown or had no hospital insurance in the claim's year."""
    old = open_tables(spark, source).old
    enrolment = old.summaries.groupBy("desynpuf_id").agg(
        *named_columns(
            years="collect_set(summary_year)",
            covered_years="collect_set(if(bene_hi_cvrage_tot_mons > 0, summary_year, NULL))",
        )
    )
    reason = case_when(
        {
            "missing_key": "desynpuf_id IS NULL OR clm_from_dt IS NULL",
            "unknown_beneficiary": "years IS NULL",
            "no_summary_for_year": f"NOT array_contains(years, {CLAIM_YEAR})",
            "no_coverage": f"NOT array_contains(covered_years, {CLAIM_YEAR})",
        }
    )
    claims = old.claims.select("clm_id", "desynpuf_id", "clm_from_dt")
    classified_claims = salted_join(claims, enrolment, ["desynpuf_id"], "left").select(
        *claims.columns, *named_columns(reason=reason)
    )
    return classified_claims.where("reason IS NOT NULL")


def payment_waterfall_violations(spark: SparkSession, source: Source) -> DataFrame:
    """List claim lines in either system whose payment, alone or with cost sharing, exceeds the allowed charge."""
    payment_components = (layout.PAYMENT, layout.DEDUCTIBLE, layout.COINSURANCE)
    amounts = named_columns(
        payment=f"coalesce({layout.PAYMENT}, 0D)",
        allowed=layout.ALLOWED,
        excess=dollars(f"{total_cents(payment_components)} - {cents(layout.ALLOWED)}"),
    )
    lines = union_all(
        system.claims.selectExpr(
            f"{literal(system.side)} AS side",
            "string(clm_id) AS clm_id",
            explode_claim_lines(*payment_components, layout.ALLOWED),
        )
        for system in open_tables(spark, source).systems
    )
    return (
        lines.select("side", "clm_id", "slot", *amounts)
        .selectExpr(
            "*", "payment > allowed AS payment_over", "excess > 0 AS waterfall_over"
        )
        .where("payment_over OR waterfall_over")
    )


def condition_flags_vs_diagnoses(spark: SparkSession, source: Source) -> DataFrame:
    """Cross-tabulate summary flags against claim diagnoses for each chronic condition and year.

    The eleven conditions are encoded as a single integer bitmask per beneficiary-year.
    """
    tables = open_tables(spark, source)
    summary_flags = tables.old.summaries.select(
        "desynpuf_id",
        *named_columns(
            year="bigint(summary_year)",
            flagged=bit_mask(f"{flag} = 1" for flag in layout.CONDITION_FLAGS),
        ),
    )
    beneficiary_years = (
        union_all(
            [
                summary_flags,
                _match_diagnoses_to_conditions(
                    tables.old.claims, tables["condition_codes"]
                ),
            ]
        )
        .where("desynpuf_id IS NOT NULL")
        .groupBy("desynpuf_id", "year")
        .agg(
            *named_columns(
                flagged="bit_or(flagged)", diagnosed="coalesce(bit_or(diagnosed), 0)"
            )
        )
        .where("flagged IS NOT NULL")
    )
    categories = {
        "flagged_and_diagnosed": (1, 1),
        "flagged_only": (1, 0),
        "diagnosed_only": (0, 1),
        "neither": (0, 0),
    }
    counts = {
        category: f"count_if(getbit(flagged, bit) = {flag} AND getbit(diagnosed, bit) = {diagnosis})"
        for category, (flag, diagnosis) in categories.items()
    }
    return (
        beneficiary_years.selectExpr(
            "*",
            f"posexplode({array_of(map(literal, layout.CONDITION_FLAGS))}) AS (bit, flag_column)",
        )
        .groupBy("flag_column", *named_columns(summary_year="int(year)"))
        .agg(*named_columns(**counts))
    )


def _match_diagnoses_to_conditions(
    claims: DataFrame, condition_codes: DataFrame
) -> DataFrame:
    """Return one row per diagnosis and matching prefix. Truncating codes to each prefix length allows an equi-join."""
    condition_mask = bit_mask(
        f"flag_column = {literal(flag)}" for flag in layout.CONDITION_FLAGS
    )
    prefixes = condition_codes.groupBy("code_prefix").agg(
        *named_columns(diagnosed=f"bit_or({condition_mask})")
    )
    prefix_lengths = condition_codes.selectExpr(
        "collect_set(length(code_prefix))"
    ).first()[0] or [0]
    truncated_codes = array_of(
        f"left(trim(code), {length})" for length in sorted(prefix_lengths)
    )
    candidates = (
        claims.selectExpr(
            "desynpuf_id",
            f"{CLAIM_YEAR} AS year",
            f"explode({array_of(layout.DIAGNOSES)}) AS code",
        )
        .where("code IS NOT NULL")
        .selectExpr("desynpuf_id", "year", f"explode({truncated_codes}) AS code_prefix")
    )
    return broadcast_or_salted_join(candidates, prefixes, ["code_prefix"]).drop(
        "code_prefix"
    )
