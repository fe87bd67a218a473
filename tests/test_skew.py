"""Tests that skew-aware joins match plain joins and distribute hot keys across partitions."""

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.comparing import collect_sorted_rows
from twinledger.operators import skew
from twinledger.operators.frames import create_literal_df


def max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def facts(spark):
    return spark.range(6_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END AS key", "id % 700 AS payload"
    )


@pytest.fixture
def dimension(spark):
    return spark.range(1, 3_000, 2).selectExpr("id AS key", "-id AS detail")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(monkeypatch, facts, dimension, how):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 50)
    assert collect_sorted_rows(
        skew.salted_join(facts, dimension, ["key"], how)
    ) == collect_sorted_rows(facts.join(dimension, "key", how))


def test_salted_join_distributes_hot_and_null_keys(
    monkeypatch, settings, facts, dimension
):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 50)
    settings({"spark.sql.adaptive.enabled": "false"})
    assert (
        max_partition_fraction(facts.join(dimension.hint("merge"), "key", "left"))
        > 1 / 3
    )
    assert (
        max_partition_fraction(skew.salted_join(facts, dimension, ["key"], "left"))
        < 1 / 5
    )


def test_large_dimension_is_not_broadcast(facts, dimension):
    joined_df = skew.broadcast_or_salted_join(
        facts, dimension, ["key"], max_broadcast_rows=10
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skew.broadcast_or_salted_join(facts, dimension, ["key"])
    )
    assert "SortMergeJoin" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_prefilter_applies_only_within_broadcast_limit(spark, dimension):
    keys_df = create_literal_df(spark, "key bigint", [[1], [1], [2], [None]])
    assert collect_sorted_rows(skew.prefilter_by_keys(dimension, keys_df)) == [(1, -1)]
    assert skew.prefilter_by_keys(dimension, keys_df, max_broadcast_rows=3) is dimension


def test_tiled_join_distributes_hot_key_pairs(monkeypatch, spark):
    monkeypatch.setattr(skew, "TILE_SIDE", 10)
    left_df = spark.range(150).selectExpr("if(id < 140, 0, id) AS key", "id AS a")
    right_df = spark.range(145).selectExpr("if(id < 120, 0, id) AS key", "id AS b")
    joined_df = skew.tiled_join(left_df, right_df, ["key"])
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key")
    )
    assert max_partition_fraction(joined_df) < 1 / 4


def test_repeat_rows_numbers_copies_sequentially(monkeypatch, spark):
    monkeypatch.setattr(skew, "COPIES_PER_PIECE", 10)
    counts = {"none": 0, "one": 1, "piece": 10, "just over": 11, "many": 2_005}
    repeated_df = skew.repeat_rows(
        create_literal_df(spark, "name string, n bigint", counts.items()),
        "n",
        number_as="copy",
    )
    assert collect_sorted_rows(repeated_df) == sorted(
        (name, i + 1) for name, n in counts.items() for i in range(n)
    )
    assert max_partition_fraction(repeated_df) < 1 / 4
