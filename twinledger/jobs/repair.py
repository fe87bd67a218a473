"""Publish valid new claims, quarantine invalid ones and verify resubmitted corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinledger import layout
from twinledger.functions.claims import (
    HAS_INVALID_DATE,
    IS_FABRICATED,
    LACKS_REQUIRED_FIELD,
    PAID_CENTS,
)
from twinledger.functions.digests import row_digest
from twinledger.functions.numbers import dollars
from twinledger.functions.sql import case_when, named_columns
from twinledger.operators.frames import (
    fill_missing_groups,
    create_literal_df,
    sum_by,
    union_all,
)
from twinledger.sources.store import Store
from twinledger.sources.tables import Source, open_tables

# Conditions are evaluated in order; the first match determines the quarantine reason.
QUARANTINE_REASONS = {
    "fabricated": IS_FABRICATED,
    "missing_id": "desynpuf_id IS NULL OR clm_id IS NULL",
    "invalid_date": HAS_INVALID_DATE,
    "missing_required": LACKS_REQUIRED_FIELD,
}


def clean_new_claims(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write each new claim to `clean_claims` or `quarantined_claims`; return counts and payment totals per outcome."""
    classified_df = open_tables(spark, source).new.claims.selectExpr(
        "*", f"{case_when(QUARANTINE_REASONS)} AS reason"
    )
    output_dfs = Store(spark, output_dir).write_all(
        {
            "clean_claims": classified_df.where("reason IS NULL").drop("reason"),
            "quarantined_claims": classified_df.where("reason IS NOT NULL"),
        }
    )
    written_df = union_all(
        output_dfs[name].select(
            *named_columns(outcome=outcome, claims="1", paid=PAID_CENTS)
        )
        for name, outcome in (
            ("clean_claims", "'published'"),
            ("quarantined_claims", "reason"),
        )
    )
    outcomes_df = create_literal_df(
        spark,
        "outcome string",
        [[outcome] for outcome in (*QUARANTINE_REASONS, "published")],
    )
    return fill_missing_groups(written_df, outcomes_df).select(
        "outcome", "claims", *named_columns(total_payment=dollars("paid"))
    )


def verify_fixes(spark: SparkSession, source: Source) -> DataFrame:
    """Count claims by match status against the old system, before and after each claim's latest correction.

    A claim is 'equal' if both sides have the same set of distinct rows for its ID.
    """
    tables = open_tables(spark, source)
    digest = row_digest(
        column for column in layout.CLAIM_SCHEMAS["new"].names if column != "clm_id"
    )

    def hash_claims(claims_df: DataFrame, *extra_exprs: str) -> DataFrame:
        return claims_df.where("clm_id IS NOT NULL").selectExpr(
            "string(clm_id) AS clm_id", f"{digest} AS version", *extra_exprs
        )

    latest_corrections_df = (
        hash_claims(tables["resent_claims"], "sent_at", "resend_id", "resend_kind")
        .groupBy("clm_id")
        .agg(
            *named_columns(
                latest="max(struct(sent_at, resend_id, resend_kind, version))"
            )
        )
        .selectExpr(
            "clm_id",
            "latest.version",
            "1 AS corrected",
            "int(latest.resend_kind = 'replace') AS in_fix",
        )
    )
    versions_df = union_all(
        [
            hash_claims(tables.old.claims, "1 AS in_old"),
            hash_claims(tables.new.claims, "1 AS in_new"),
            latest_corrections_df,
        ]
    )

    def build_status_sql(presence_column: str) -> str:
        cases = {
            "absent": f"max(in_old + {presence_column}) = 0",
            "old_only": f"max({presence_column}) = 0",
            "new_only": "max(in_old) = 0",
            "equal": f"every((in_old > 0) = ({presence_column} > 0))",
        }
        return case_when(cases, "different")

    status_after = f"if(max(corrected) > 0, {build_status_sql('in_fix')}, {build_status_sql('in_new')})"
    return (
        sum_by(
            versions_df,
            ["clm_id", "version"],
            ["in_old", "in_new", "in_fix", "corrected"],
        )
        .groupBy("clm_id")
        .agg(
            *named_columns(
                status_before=build_status_sql("in_new"), status_after=status_after
            )
        )
        .groupBy("status_before", "status_after")
        .agg(*named_columns(claim_ids="count(*)"))
    )
