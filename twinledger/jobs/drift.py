"""Distribution drift checks between the old and new systems' claims, without record-level matching."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from twinledger import layout
from twinledger.functions.claims import IS_FABRICATED
from twinledger.functions.numbers import cents, first_digit, ratio
from twinledger.functions.sql import array_of, named_columns
from twinledger.operators.distributions import ks_distance, rank_top_items
from twinledger.operators.frames import (
    fill_missing_groups,
    create_literal_df,
    sum_by,
    union_all,
)
from twinledger.sources.tables import Source, Tables, open_tables


def payment_ks_distance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between the systems' non-zero values for each line amount."""

    def explode_amounts(claims_df: DataFrame) -> DataFrame:
        amounts_df = claims_df.selectExpr(
            f"posexplode({array_of(layout.expand_numbered_columns(*layout.LINE_AMOUNTS))}) AS (position, value)"
        )
        return amounts_df.where("value <> 0").select(
            *named_columns(
                kind=f"int(position div {layout.MAX_CLAIM_LINES})", cents=cents("value")
            )
        )

    distances_df = ks_distance(
        _count_per_side(open_tables(spark, source), explode_amounts), "kind"
    )
    amount_names_df = create_literal_df(
        spark, "kind int, amount_name string", enumerate(layout.LINE_AMOUNTS)
    )
    return (
        amount_names_df.join(distances_df, "kind", "left")
        .drop("kind")
        .fillna(0, ["old_values", "new_values"])
    )


def diagnosis_rank_preservation(
    spark: SparkSession, source: Source, top_n: int = 20
) -> DataFrame:
    """Check whether the `top_n` most frequent diagnoses in either system have the same rank in the other."""

    def explode_diagnosis_codes(claims_df: DataFrame) -> DataFrame:
        return claims_df.selectExpr(
            f"explode({array_of(layout.DIAGNOSES)}) AS code"
        ).dropna()

    counts_df = _count_per_side(open_tables(spark, source), explode_diagnosis_codes)
    return rank_top_items(counts_df, "code", ["old_n", "new_n"], top_n).selectExpr(
        "code",
        "old_n AS old_count",
        "new_n AS new_count",
        "old_n_place AS old_place",
        "new_n_place AS new_place",
        "new_n_place - old_n_place AS place_shift",
        "old_n_place <=> new_n_place AS preserved",
    )


def benford_first_digits(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the payments' first-digit distribution with Benford's law, which fabricated amounts tend to violate."""
    population_exprs = {
        "old": "'old'",
        "new": f"if({IS_FABRICATED}, 'new_fabricated', 'new_other')",
    }
    counts_df = union_all(
        system.claims.selectExpr(
            f"{population_exprs[system.side]} AS population", *layout.PAYMENTS
        )
        .selectExpr("population", f"explode({array_of(layout.PAYMENTS)}) AS payment")
        .where("payment > 0")
        .groupBy("population", *named_columns(digit=first_digit(cents("payment"))))
        .agg(*named_columns(payments="count(*)"))
        for system in open_tables(spark, source).systems
    )
    expected_groups = [
        (population, digit)
        for population in ("old", "new_fabricated", "new_other")
        for digit in range(1, 10)
    ]
    return (
        fill_missing_groups(
            counts_df,
            create_literal_df(spark, "population string, digit int", expected_groups),
        )
        .selectExpr(
            "*",
            f"{ratio('payments', 'sum(payments) OVER (PARTITION BY population)')} AS observed_share",
            "log10(1 + 1D / digit) AS expected_share",
        )
        .selectExpr("*", "observed_share / expected_share AS share_ratio")
    )


def utilization_continuity(spark: SparkSession, source: Source) -> DataFrame:
    """Return the beneficiaries whose claim count changes by more than 50%."""
    counts_df = _count_per_side(
        open_tables(spark, source),
        lambda claims_df: claims_df.select("desynpuf_id").dropna(),
    )
    return counts_df.where("2 * abs(new_n - old_n) > old_n").select(
        "desynpuf_id",
        *named_columns(
            old_claims="old_n",
            new_claims="new_n",
            change_pct=ratio("100 * (new_n - old_n)", "old_n"),
        ),
    )


def provider_panel_stability(spark: SparkSession, source: Source) -> DataFrame:
    """Find the providers whose patient sets differ between the systems, with the Jaccard similarity of the sets."""

    def extract_provider_patients(claims_df: DataFrame) -> DataFrame:
        providers_expr = array_of(layout.expand_numbered_columns(layout.PROVIDER))
        return claims_df.selectExpr(
            f"explode({providers_expr}) AS provider", "desynpuf_id"
        ).dropna()

    patient_count_aggs = named_columns(
        old_patients="count_if(old_n > 0)",
        new_patients="count_if(new_n > 0)",
        shared_patients="count_if(old_n > 0 AND new_n > 0)",
        patients="count(*)",
    )
    providers_df = (
        _count_per_side(open_tables(spark, source), extract_provider_patients)
        .groupBy("provider")
        .agg(*patient_count_aggs)
    )
    return providers_df.where("shared_patients < patients").selectExpr(
        "* EXCEPT (patients)", "shared_patients / patients AS similarity"
    )


def _count_per_side(
    tables: Tables, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Count occurrences of each distinct row of `transform(claims)` in the old (`old_n`) and new (`new_n`) systems."""
    combined_df = union_all(
        transform(system.claims).withColumn(f"{system.side}_n", lit(1))
        for system in tables.systems
    )
    count_columns = ["old_n", "new_n"]
    return sum_by(
        combined_df,
        [column for column in combined_df.columns if column not in count_columns],
        count_columns,
    )
