"""Descriptive statistics for claims and summaries: claim lines, payments, yearly trends, conditions and codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinledger import layout
from twinledger.functions.claims import (
    CLAIM_YEAR,
    LINE_QUALIFIES,
    REIMBURSED_CENTS,
    explode_claim_lines,
)
from twinledger.functions.numbers import cents, dollars, percent, rounded_ratio
from twinledger.functions.sql import (
    any_of,
    array_of,
    explode_rows,
    matches_fully,
    count_true,
    literal,
    named_columns,
    int_flag,
    literal_at,
    sum_or_zero,
)
from twinledger.operators.distributions import (
    compute_box_plot_stats,
    sample_deterministically,
)
from twinledger.operators.frames import (
    fill_missing_groups,
    create_literal_df,
    sum_by,
    get_top_rows,
    union_all,
)
from twinledger.sources.tables import Source, Tables, open_tables, reusable_result

# Unused lines usually have a payment of 0, so 'not_null' counts nearly all 13 while 'non_zero' counts only paid lines.
POPULATED_LINE_COUNT_EXPRS = {
    "not_null": count_true(f"{payment} IS NOT NULL" for payment in layout.PAYMENTS),
    "non_zero": count_true(f"{payment} <> 0" for payment in layout.PAYMENTS),
}
PRIMARY_CODE_FORMATS = {
    "icd9_dgns_cd_1": layout.DIAGNOSIS_FORMAT,
    "prf_physn_npi_1": layout.PROVIDER_FORMAT,
}
PERCENTILES = (25, 50, 75, 95, 99)


def claim_lines_table(spark: SparkSession, source: Source) -> DataFrame:
    """Unpivot the old claims to one row per populated line, flagging lines that qualify for reimbursement."""
    is_populated = any_of(
        f"{field} <> 0" if field in layout.LINE_AMOUNTS else f"{field} IS NOT NULL"
        for field in layout.LINE_FIELDS
    )
    claims_df = open_tables(spark, source).old.claims
    lines_df = claims_df.selectExpr(
        "desynpuf_id",
        "clm_id",
        f"{CLAIM_YEAR} AS claim_year",
        explode_claim_lines(*layout.LINE_FIELDS),
    )
    return lines_df.where(is_populated).selectExpr(
        "*", f"coalesce({LINE_QUALIFIES}, false) AS qualifies"
    )


def claim_line_histogram(spark: SparkSession, source: Source) -> DataFrame:
    """Count the old claims by number of populated lines, for each basis in `POPULATED_LINE_COUNT_EXPRS`."""
    return line_histogram(open_tables(spark, source))


def claim_line_utilization(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize lines per old claim: mean, median, maximum and the percentage with at most 1, 3 and 5 lines."""
    default_groups_df = create_literal_df(
        spark,
        "basis string, populated_lines int",
        [(basis, 0) for basis in POPULATED_LINE_COUNT_EXPRS],
    )
    histogram_df = fill_missing_groups(
        line_histogram(open_tables(spark, source)), default_groups_df
    ).selectExpr(
        "*",
        "sum(claims) OVER (PARTITION BY basis ORDER BY populated_lines) AS upto",
        "sum(claims) OVER (PARTITION BY basis) AS total",
    )
    lower_median = "min(if(2 * upto >= total, populated_lines, NULL))"
    upper_median = "min(if(2 * upto > total, populated_lines, NULL))"

    def build_cumulative_pct_sql(max_lines: int) -> str:
        return percent(
            sum_or_zero("claims", f"populated_lines <= {max_lines}"), "sum(claims)", 1
        )

    return histogram_df.groupBy("basis").agg(
        *named_columns(
            total_claims="sum(claims)",
            avg_lines=rounded_ratio(
                "sum(populated_lines * claims)", "greatest(sum(claims), 1)", 2
            ),
            median_lines=f"coalesce(({lower_median} + {upper_median}) / 2D, 0D)",
            max_lines="max(populated_lines)",
            pct_single_line=build_cumulative_pct_sql(1),
            pct_lte_3_lines=build_cumulative_pct_sql(3),
            pct_lte_5_lines=build_cumulative_pct_sql(5),
        )
    )


def payment_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact box plot statistics for carrier amounts of paid beneficiary-years and for paid first lines."""
    old_system = open_tables(spark, source).old
    amounts_df = union_all(
        df.selectExpr(
            explode_rows(
                {"column_name": literal(column), "cents": cents(column)}
                for column in columns
            )
        )
        for df, columns in (
            (old_system.summaries.where("medreimb_car > 0"), layout.CARRIER_AMOUNTS),
            (
                old_system.claims.where(f"{layout.FIRST_PAYMENT} > 0"),
                [layout.FIRST_PAYMENT],
            ),
        )
    )
    amount_columns = [*layout.CARRIER_AMOUNTS, layout.FIRST_PAYMENT]
    column_names_df = create_literal_df(
        spark, "column_name string", [[name] for name in amount_columns]
    )
    stats_df = column_names_df.join(
        compute_box_plot_stats(amounts_df, "column_name"), "column_name", "left"
    )
    return stats_df.fillna(0, ["value_count", "outliers"])


def payment_sample(
    spark: SparkSession, source: Source, size: int = 5_000, seed: int = 1
) -> DataFrame:
    """Return a reproducible random sample of paid beneficiary-years for box plots."""
    paid_df = open_tables(spark, source).old.summaries.where("medreimb_car > 0")
    return sample_deterministically(
        paid_df.select("desynpuf_id", "summary_year", *layout.CARRIER_AMOUNTS),
        size,
        seed,
    )


def approx_payment_quantiles(
    spark: SparkSession, source: Source, accuracy: int = 10_000
) -> DataFrame:
    """Estimate percentiles of positive line payments per system and year, with relative rank error 1 / `accuracy`."""
    payments_df = union_all(
        system.claims.selectExpr(
            f"{literal(system.side)} AS side",
            f"{CLAIM_YEAR} AS claim_year",
            f"explode({array_of(layout.PAYMENTS)}) AS amount",
        ).where("amount > 0")
        for system in open_tables(spark, source).systems
    )
    probabilities = array_of(literal(percentile / 100) for percentile in PERCENTILES)
    return (
        payments_df.groupBy("side", "claim_year")
        .agg(
            *named_columns(
                payments="count(*)",
                amounts=f"percentile_approx(amount, {probabilities}, {accuracy})",
            )
        )
        .selectExpr("*", "posexplode(amounts) AS (position, approx_amount)")
        .select(
            "side",
            "claim_year",
            *named_columns(percent_level=literal_at(PERCENTILES, "position")),
            "payments",
            "approx_amount",
        )
    )


def yearly_trends(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate the old system's beneficiary counts, claim counts and reimbursement per service by year.

    The new system's total reimbursement is included when its summaries are available.
    """
    tables = open_tables(spark, source)
    service_amounts = dict(
        zip(("inpatient", "outpatient", "carrier"), map(cents, layout.REIMBURSEMENTS))
    )
    amount_columns = [*service_amounts, "old_total"]
    metric_sources = [
        (
            tables.old.summaries,
            "summary_year",
            {"beneficiaries": "1", **service_amounts, "old_total": REIMBURSED_CENTS},
        ),
        (tables.old.claims, CLAIM_YEAR, {"claims": "1"}),
    ]
    if layout.SUMMARY_PAIR in tables.present_pairs():
        amount_columns.append("new_total")
        metric_sources.append(
            (
                tables.pairing(layout.SUMMARY_PAIR).new,
                "summary_year",
                {"new_total": REIMBURSED_CENTS},
            )
        )
    metrics_df = union_all(
        df.select(*named_columns(data_year=f"bigint({year_expr})", **metrics))
        for df, year_expr, metrics in metric_sources
    )
    return sum_by(
        metrics_df, ["data_year"], ["beneficiaries", "claims", *amount_columns]
    ).select(
        "data_year",
        "beneficiaries",
        "claims",
        *named_columns(**{name: dollars(name) for name in amount_columns}),
    )


def condition_prevalence(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the percentage of old summaries flagged with each chronic condition, by year."""
    count_exprs = {flag: int_flag(f"{flag} = 1") for flag in layout.CONDITION_FLAGS}
    yearly_df = sum_by(
        open_tables(spark, source).old.summaries,
        ["summary_year"],
        {"summary_rows": "1", **count_exprs},
    )
    unpivot_expr = explode_rows(
        {"flag_column": literal(flag), "flagged": flag} for flag in count_exprs
    )
    return yearly_df.selectExpr(
        "summary_year", "summary_rows", unpivot_expr
    ).selectExpr(
        "flag_column",
        "summary_year",
        "summary_rows",
        "flagged",
        f"{percent('flagged', 'summary_rows', 1)} AS prevalence_pct",
    )


def top_codes_and_providers(
    spark: SparkSession, source: Source, places: int = 20
) -> DataFrame:
    """Find the most common primary diagnoses and the providers with the most claims."""
    return get_top_rows(
        _count_primary_codes(spark, source),
        places,
        "claims DESC, code",
        by=["column_name"],
    )


def bad_code_values(spark: SparkSession, source: Source, places: int = 20) -> DataFrame:
    """Return the most frequent malformed primary diagnoses and provider numbers, exactly as stored."""
    is_malformed = any_of(
        f"column_name = {literal(name)} AND NOT {matches_fully('code', pattern)}"
        for name, pattern in PRIMARY_CODE_FORMATS.items()
    )
    counts_df = (
        _count_primary_codes(spark, source)
        .where(is_malformed)
        .withColumnRenamed("code", "bad_value")
    )
    return get_top_rows(counts_df, places, "claims DESC, bad_value", by=["column_name"])


@reusable_result("line_histogram")
def line_histogram(tables: Tables) -> DataFrame:
    """Count the old claims by basis and number of populated lines."""
    unpivot_expr = explode_rows(
        {"basis": literal(basis), "populated_lines": basis}
        for basis in POPULATED_LINE_COUNT_EXPRS
    )
    counts_df = tables.old.claims.groupBy(
        *named_columns(**POPULATED_LINE_COUNT_EXPRS)
    ).agg(*named_columns(claims="count(*)"))
    return sum_by(
        counts_df.selectExpr(unpivot_expr, "claims"),
        ["basis", "populated_lines"],
        ["claims"],
    )


def _count_primary_codes(spark: SparkSession, source: Source) -> DataFrame:
    unpivot_expr = explode_rows(
        {"column_name": literal(column), "code": column}
        for column in PRIMARY_CODE_FORMATS
    )
    codes_df = (
        open_tables(spark, source)
        .old.claims.selectExpr(unpivot_expr)
        .where("code IS NOT NULL")
    )
    return codes_df.groupBy("column_name", "code").agg(
        *named_columns(claims="count(*)")
    )
