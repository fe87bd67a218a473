"""Connected components by iterative graph contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from twinledger.functions.sql import named_columns
from twinledger.operators.skew import broadcast_or_salted_join
from twinledger.sources.store import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with a representative node of its `component`.

    Each iteration merges every node into its minimum-hash neighbour. This shrinks both path and star graphs
    by a constant factor, so the iteration count is logarithmic in the size of the largest component.
    Iteration stops when no edges remain. Self-loops and edges with a null endpoint are ignored.
    """
    contractions = []
    edges_df = _deduplicate_edges(edges_df)
    while edges_df.count():
        neighbours_df = edges_df.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
        )
        representative_expr = f"min(struct(xxhash64({len(contractions)}, neighbour), neighbour)).neighbour"
        representatives_df = materialize(
            neighbours_df.groupBy("node").agg(
                *named_columns(leader=representative_expr)
            )
        )
        contractions.append(representatives_df)
        for endpoint in ("a", "b"):
            edges_df = broadcast_or_salted_join(
                edges_df,
                representatives_df.toDF(endpoint, f"{endpoint}_leader"),
                [endpoint],
            )
        edges_df = _deduplicate_edges(
            edges_df.selectExpr("a_leader AS a", "b_leader AS b")
        )

    labels_df = (contractions.pop() if contractions else edges_df).toDF(
        "node", "component"
    )
    for representatives_df in reversed(contractions):
        joined_df = broadcast_or_salted_join(
            representatives_df,
            labels_df.toDF("leader", "component"),
            ["leader"],
            "left",
        )
        labels_df = materialize(
            joined_df.selectExpr("node", "coalesce(component, leader) AS component")
        )
    return labels_df


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    return materialize(
        edges_df.where("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
