"""Models that explain claim payment mismatches and detect test records from their content."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from twinledger import layout
from twinledger.functions.claims import CLAIM_YEAR, IS_FABRICATED, PAYMENTS_DIGEST
from twinledger.functions.numbers import cents
from twinledger.functions.sql import bit_mask, count_true
from twinledger.operators.frames import create_literal_df, sum_by
from twinledger.operators.models import fit_logistic, score_naive_bayes
from twinledger.operators.tally import per_column_differences, aggregate_pair_diffs
from twinledger.sources.tables import Source, open_tables

# Binary features of the old claim that may explain a payment change.
CHANGE_FEATURES = {
    "year_2009": f"{CLAIM_YEAR} = 2009",
    "year_2010": f"{CLAIM_YEAR} = 2010",
    "third_line": "hcpcs_cd_3 IS NOT NULL",
    "large_payment": f"{layout.FIRST_PAYMENT} > 100",
    "deductible": f"{layout.DEDUCTIBLE}_1 > 0",
    "multi_day": "clm_thru_dt > clm_from_dt",
    "second_diagnosis": "icd9_dgns_cd_2 IS NOT NULL",
}
REGULARIZATION_STRENGTH = 0.0005

_FIRST_PAYMENT_CENTS = cents(layout.FIRST_PAYMENT)
_TRAILING_ZEROS = count_true(
    f"{_FIRST_PAYMENT_CENTS} % {divisor} = 0" for divisor in (10, 100, 1000)
)
# Claim features, excluding ids. Fabricated claims tend to use a few procedure codes and large, round amounts.
CONTENT_FEATURES = {
    "procedure": "hcpcs_cd_1",
    "indicator": f"{layout.INDICATOR}_1",
    "payment_size": f"floor(log2(1 + abs({layout.FIRST_PAYMENT})))",
    "payment_roundness": f"if({_FIRST_PAYMENT_CENTS} = 0, -1, {_TRAILING_ZEROS})",
    "paid_in_full": f"{layout.FIRST_PAYMENT} = {layout.ALLOWED}_1",
    "lines": count_true(
        f"{column} IS NOT NULL"
        for column in layout.expand_numbered_columns(layout.PROCEDURE)
    ),
    "diagnoses": count_true(f"{column} IS NOT NULL" for column in layout.DIAGNOSES),
    "multi_day": CHANGE_FEATURES["multi_day"],
}


def payment_change_drivers(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a logistic regression of payment changes on `CHANGE_FEATURES` and return the odds ratios.

    Odds ratios far from 1 indicate a systematic cause. All claim pairs are aggregated into at most
    128 feature combinations, on which the model is solved exactly. The result is empty unless both
    changed and unchanged pairs are present.
    """
    pairing = open_tables(spark, source).pairing(layout.CLAIM_PAIR)
    pairing = pairing.derive(
        features=bit_mask(CHANGE_FEATURES.values()), payments=PAYMENTS_DIGEST
    )
    diff_counts_df = aggregate_pair_diffs(
        pairing, per_column_differences(["payments"]), by=["features"]
    )
    grouped_counts = sorted(
        sum_by(diff_counts_df, ["features"], ["pairs", "diff_payments"]).collect()
    )
    feature_masks, pair_counts, changed_counts = (
        np.array(grouped_counts, dtype=np.int64).reshape(-1, 3).T
    )
    rows = []
    if 0 < changed_counts.sum() < pair_counts.sum():
        feature_matrix = (feature_masks[:, None] >> np.arange(len(CHANGE_FEATURES))) & 1
        odds_ratios = np.exp(
            fit_logistic(
                feature_matrix, pair_counts, changed_counts, REGULARIZATION_STRENGTH
            )
        )
        rows = zip(
            [*CHANGE_FEATURES, "intercept"],
            np.append(pair_counts @ feature_matrix, pair_counts.sum()).tolist(),
            odds_ratios.tolist(),
        )
    return create_literal_df(
        spark, "feature string, pairs bigint, odds_ratio double", rows
    )


def fabricated_claim_scores(
    spark: SparkSession, source: Source, held_out_year: int = 2010
) -> DataFrame:
    """Score one year's claims for fabrication with naive Bayes, trained on the other years' `CONTENT_FEATURES`."""
    claims_df = open_tables(spark, source).new.claims.selectExpr(
        "clm_id",
        "desynpuf_id",
        f"{IS_FABRICATED} AS is_fabricated",
        f"{CLAIM_YEAR} <=> {held_out_year} AS is_held_out",
        *(
            f"{feature_expr} AS {name}"
            for name, feature_expr in CONTENT_FEATURES.items()
        ),
    )
    scored_df = score_naive_bayes(
        claims_df.where("NOT is_held_out"),
        "is_fabricated",
        claims_df.where("is_held_out"),
        list(CONTENT_FEATURES),
    )
    return scored_df.select("clm_id", "desynpuf_id", "is_fabricated", "score")
