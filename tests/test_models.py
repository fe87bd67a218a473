"""Tests for the payment-change and fabricated-claim models, the risk scorecard and connected components."""

import random

import numpy as np
import pandas as pd
import pytest

from tests.builders import to_new_claims, claim, summary, create_tables
from tests.comparing import connect, collect_sorted_rows
from twinledger import Tables, layout
from twinledger.jobs import learning, release
from twinledger.jobs.common_sql import CLAIM_PAIRS, FABRICATED, any_change
from twinledger.operators.components import connected_components
from twinledger.operators.frames import create_literal_df
from twinledger.operators.models import fit_logistic

PAIR_FEATURES = f"""
SELECT o.clm_from_dt // 10000 = 2009, o.clm_from_dt // 10000 = 2010, o.hcpcs_cd_3 IS NOT NULL,
    o.line_nch_pmt_amt_1 > 100, o.line_bene_ptb_ddctbl_amt_1 > 0, o.clm_thru_dt > o.clm_from_dt,
    o.icd9_dgns_cd_2 IS NOT NULL, true, {any_change(layout.PAYMENTS)}
FROM {CLAIM_PAIRS}
"""
SHARE_PER_PROCEDURE = f"""
WITH claims AS (
    SELECT hcpcs_cd_1, {FABRICATED}::INT AS label, clm_from_dt // 10000 IS NOT DISTINCT FROM 2010 AS held_out
    FROM new_carrier_claims
)
SELECT label = 1, coalesce(share, (SELECT avg(label) FROM claims WHERE NOT held_out))
FROM claims LEFT JOIN (SELECT hcpcs_cd_1, avg(label) AS share FROM claims WHERE NOT held_out GROUP BY ALL)
    USING (hcpcs_cd_1)
WHERE held_out
"""


def compute_roc_auc(labelled_scores) -> float:
    labels, scores = map(np.array, zip(*labelled_scores))
    positives = labels.sum()
    return (
        pd.Series(scores).rank()[labels].sum() - positives * (positives + 1) / 2
    ) / (positives * (~labels).sum())


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_payment_change_model_minimizes_loss_over_all_pairs(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    pairs = np.array(
        [
            list(map(bool, row))
            for row in connect(data_dir).sql(PAIR_FEATURES).fetchall()
        ],
        dtype=float,
    )
    features, labels = pairs[:, :-1], pairs[:, -1]
    model_rows = learning.payment_change_drivers(spark, data_dir).collect()
    weights = np.log([row.odds_ratio for row in model_rows])
    gradient = (
        features.T @ (1 / (1 + np.exp(-features @ weights)) - labels) / len(labels)
    )
    assert gradient + 0.001 * np.append(weights[:-1], 0) == pytest.approx(0, abs=1e-10)
    assert [row.pairs for row in model_rows] == features.sum(axis=0).tolist()


def test_payment_change_model_requires_both_classes(spark, empty_dir):
    claims = [claim("A", 1), claim("A", 2)]
    unchanged_tables = create_tables(
        spark, carrier_claims=claims, new_carrier_claims=to_new_claims(claims)
    )
    assert learning.payment_change_drivers(spark, unchanged_tables).count() == 0
    assert learning.payment_change_drivers(spark, empty_dir).count() == 0


def test_fit_logistic_converges_with_extreme_class_imbalance():
    weights = fit_logistic(
        np.array([[0], [1]]), np.array([10**12, 1]), np.array([0, 1]), penalty=0.0005
    )
    assert weights[-1] == pytest.approx(np.log(1e-12), rel=1e-3)


def test_fabricated_claim_model_outperforms_procedure_code_baseline(spark, sample_dir):
    scores = collect_sorted_rows(
        learning.fabricated_claim_scores(spark, sample_dir), "is_fabricated", "score"
    )
    baseline_scores = connect(sample_dir).sql(SHARE_PER_PROCEDURE).fetchall()
    assert len(scores) == len(baseline_scores)
    assert compute_roc_auc(scores) > max(compute_roc_auc(baseline_scores), 0.85)


def test_scores_ignore_held_out_labels_and_partitioning(spark, awkward_dir):
    scores = collect_sorted_rows(
        learning.fabricated_claim_scores(spark, awkward_dir), "clm_id", "score"
    )
    tables = Tables(spark, awkward_dir)
    relabel_expr = "if(clm_from_dt div 10000 = 2010, 'ZZ9', desynpuf_id) AS desynpuf_id"
    tables["new_carrier_claims"] = tables.new.claims.selectExpr(
        relabel_expr, "* EXCEPT (desynpuf_id)"
    ).repartition(3)
    assert (
        collect_sorted_rows(
            learning.fabricated_claim_scores(spark, tables), "clm_id", "score"
        )
        == scores
    )
    assert scores and all(0 <= score <= 1 for _, score in scores)


def test_claims_are_scored_even_without_training_rows(spark):
    tables = create_tables(spark, new_carrier_claims=[claim(None, None, 20100101)])
    assert collect_sorted_rows(learning.fabricated_claim_scores(spark, tables)) == [
        (None, None, False, 0.5)
    ]


def test_risk_scorecard_scores_each_domain_by_defect_rate(spark):
    summaries = [summary(f"B{number}") for number in range(100)]
    claims = [claim("B0", claim_id) for claim_id in range(100)]
    tables = create_tables(
        spark,
        beneficiary_summary=summaries,
        new_beneficiary_summary=[summary("B0", bene_birth_dt=19400115), *summaries[1:]],
        carrier_claims=claims,
        new_carrier_claims=to_new_claims(
            [*(claim("B0", claim_id, paid=9.0) for claim_id in range(20)), *claims[20:]]
        ),
    )
    assert collect_sorted_rows(
        release.risk_scorecard(spark, tables), "domain", "defect_pct", "score", "rating"
    ) == [
        ("clinical", 0.0, 1.0, "low"),
        ("completeness", 0.0, 1.0, "low"),
        ("demographic", 1.0, 3.0, "medium_high"),
        ("financial", 10.0, 5.0, "critical"),
        ("overall", None, 2.5, "medium"),
        ("temporal", 0.0, 1.0, "low"),
    ]


def test_connected_components_on_long_chain_star_and_isolated_pairs(spark):
    nodes = [f"n{number}" for number in range(400)]
    random.Random(5).shuffle(nodes)
    chain = nodes[:200]
    star = nodes[200:380]
    pairs = list(zip(nodes[380::2], nodes[381::2]))
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        *pairs,
        *pairs,
        (None, "n1"),
    ]
    components_pdf = connected_components(
        create_literal_df(spark, "a string, b string", edges)
    ).toPandas()
    assert sorted(
        map(sorted, components_pdf.groupby("component").node.agg(list))
    ) == sorted(map(sorted, [chain, star, *pairs]))
