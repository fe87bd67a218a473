"""Classifiers trained on aggregated counts.

Spark aggregates the rows into integer counts in one pass, and training uses only those counts. The model
is therefore independent of partitioning, and the data is not rescanned on each iteration.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from twinledger.functions.sql import added, array_of, literal, named_columns
from twinledger.operators.frames import sum_by
from twinledger.sources.store import materialize

# Each feature is hashed into this many buckets, which bounds the model size regardless of cardinality.
BUCKETS_PER_FEATURE = 1 << 18
_MAX_NEWTON_STEPS = 200


def fit_logistic(
    features: np.ndarray,
    sample_counts: np.ndarray,
    positive_counts: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Fit an L2-regularized logistic regression and return its weights, with the intercept last.

    Minimizes mean log loss plus `penalty` times the sum of squared feature weights. Row i of `features` is a
    distinct feature vector shared by `sample_counts[i]` samples, of which `positive_counts[i]` are positive.
    """
    design_matrix = np.column_stack([features, np.ones(len(features))])
    sample_weights = sample_counts / sample_counts.sum()
    positive_weights = positive_counts / sample_counts.sum()
    l2_penalties = np.append(np.full(features.shape[1], penalty), 0.0)

    def loss(weights: np.ndarray) -> float:
        margins = design_matrix @ weights
        return (
            sample_weights @ np.logaddexp(0, margins)
            - positive_weights @ margins
            + l2_penalties @ weights**2
        )

    weights = np.zeros(design_matrix.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probs = np.exp(-np.logaddexp(0, -design_matrix @ weights))
        gradient = (
            design_matrix.T @ (sample_weights * probs - positive_weights)
            + 2 * l2_penalties * weights
        )
        hessian = (
            design_matrix.T * (sample_weights * probs * (1 - probs))
        ) @ design_matrix + np.diag(2 * l2_penalties)
        step = np.linalg.solve(hessian, gradient)
        while np.abs(step).max() > 1e-4 and loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-10:
            break
    return weights


def score_naive_bayes(
    training_df: DataFrame, label: str, scoring_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add a naive Bayes `score` between 0 and 1 to `scoring_df`, using categorical features given as SQL expressions.

    Each feature value adds its log-likelihood ratio to the prior log odds. Counts are smoothed with one
    positive and the number of negatives implied by the prior, so rare values have little influence.
    """
    bucket_exprs = [
        f"{i * BUCKETS_PER_FEATURE}L + pmod(xxhash64({feature}), {BUCKETS_PER_FEATURE})"
        for i, feature in enumerate(features)
    ]
    counts_df = materialize(
        training_df.selectExpr(
            f"{label} AS label", f"explode({array_of(bucket_exprs)}) AS cell"
        )
        .groupBy("cell")
        .agg(*named_columns(yes="count_if(label)", no="count_if(NOT label)"))
    )
    positive_count, negative_count = sum_by(
        counts_df.where(f"cell < {BUCKETS_PER_FEATURE}"), [], ["yes", "no"]
    ).first()
    prior_odds = literal((positive_count + 1) / (negative_count + 1))
    weights_df = counts_df.selectExpr(
        "cell", f"ln((yes + 1) / (no * {prior_odds} + 1))"
    )

    scored_df = scoring_df.selectExpr(
        "*", *(f"{expr} AS _cell_{i}" for i, expr in enumerate(bucket_exprs))
    )
    for i in range(len(bucket_exprs)):
        scored_df = scored_df.join(
            broadcast(weights_df.toDF(f"_cell_{i}", f"_weight_{i}")),
            f"_cell_{i}",
            "left",
        )
    log_odds = added(
        [
            f"ln({prior_odds})",
            *(f"coalesce(_weight_{i}, 0D)" for i in range(len(bucket_exprs))),
        ]
    )
    return scored_df.select(
        *scoring_df.columns, *named_columns(score=f"1D / (1D + exp(-{log_odds}))")
    )
