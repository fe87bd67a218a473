"""Joins and row expansion that keep partitions balanced when keys are skewed."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from twinledger.functions.sql import named_columns, is_in, quote

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_KEYS = 1_000_000
# Skewed keys are detected by counting rows per hash bucket, which scans only the keys and shuffles very little.
KEY_BUCKETS = 1 << 14
# Minimum target row count per salt value; the target is otherwise a quarter of an average partition.
ROWS_PER_SALT = 500
# Approximate number of rows from each side in one tile of a tiled join.
TILE_SIDE = 500
COPIES_PER_PIECE = 100_000


def get_shuffle_parallelism(df: DataFrame) -> int:
    """Return the larger of the session's shuffle partition count and its default parallelism."""
    spark = df.sparkSession
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def get_hashable_columns(df: DataFrame) -> list[str]:
    """Return the quoted names of the columns Spark can hash, which excludes maps and variants."""
    return [
        quote(name)
        for name, dtype in df.dtypes
        if not re.search(r"\bmap<|\bvariant\b(?!:)", dtype)
    ]


def hash_bucket_expr(keys: Iterable[str], num_buckets: int = KEY_BUCKETS) -> str:
    """Return a SQL expression for the hash bucket of a row's key. `num_buckets` must be a power of two."""
    return f"(xxhash64({', '.join(map(quote, keys))}) & {num_buckets - 1})"


def count_rows_per_bucket(df: DataFrame, keys: Sequence[str]) -> np.ndarray:
    """Count the rows in each of the `KEY_BUCKETS`. Non-skewed keys fill them evenly, so outliers indicate skew."""
    counts = df.groupBy(*named_columns(bucket=hash_bucket_expr(keys))).count().toArrow()
    bucket_sizes = np.zeros(KEY_BUCKETS, np.int64)
    bucket_sizes[counts["bucket"].to_numpy()] = counts["count"].to_numpy()
    return bucket_sizes


def salted_join(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed fact table to a dimension table with one row per key. Both may be large.

    Fact rows in skewed buckets are salted across several tasks, and only those buckets' dimension rows
    are replicated. `how` is 'inner', 'left', 'left_semi' or 'left_anti'. Bucket sizes are counted eagerly;
    if `fact_df` is expensive to compute, pass a cheaper superset as `skew_of` to count instead.
    """
    fact_types = dict(fact_df.dtypes)
    dimension_types = dict(dimension_df.dtypes)
    if any(fact_types[key] != dimension_types[key] for key in keys):
        raise ValueError(
            f"the keys {list(keys)} must have the same types on both sides"
        )
    bucket_sizes = count_rows_per_bucket(fact_df if skew_of is None else skew_of, keys)
    salt_counts = np.ceil(
        bucket_sizes
        / max(
            ROWS_PER_SALT,
            2 * bucket_sizes.mean(),
            bucket_sizes.sum() / (4 * get_shuffle_parallelism(fact_df)),
        )
    )
    skewed_buckets = {
        int(bucket): int(salt_counts[bucket])
        for bucket in np.argsort(-bucket_sizes)
        if salt_counts[bucket] > 1
    }
    if not skewed_buckets:
        return fact_df.join(dimension_df.hint("merge"), list(keys), how)

    map_entries = ", ".join(
        f"{bucket}, {count}" for bucket, count in skewed_buckets.items()
    )
    salt_count_expr = f"if({is_in(hash_bucket_expr(keys), skewed_buckets)}, map({map_entries})[{hash_bucket_expr(keys)}], 1)"
    # The partition id spreads duplicate rows across salts. Unlike a random number, it is stable across task retries.
    row_hash = (
        f"xxhash64(spark_partition_id(), {', '.join(get_hashable_columns(fact_df))})"
    )
    salted_df = fact_df.selectExpr(
        "*", f"int(pmod({row_hash}, {salt_count_expr})) AS _salt"
    )
    replicated_df = dimension_df.selectExpr(
        "*", f"explode(sequence(0, {salt_count_expr} - 1)) AS _salt"
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def broadcast_or_salted_join(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Count the (usually small) dimension table and broadcast it if it fits; otherwise fall back to `salted_join`."""
    if dimension_df.count() <= max_broadcast_rows:
        return fact_df.join(broadcast(dimension_df), list(keys), how)
    return salted_join(fact_df, dimension_df, keys, how)


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Semi-join `df` to `keys_df` if the keys are few enough to broadcast; otherwise return `df` unfiltered.

    This avoids shuffling all of a large table that is about to be joined with a small batch.
    """
    if keys_df.count() > max_broadcast_rows:
        return df
    return df.join(broadcast(keys_df), keys_df.columns, "left_semi")


def tiled_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner-join deduplicated rows on keys that are skewed on both sides.

    Each side's rows for a key are hashed into stripes, and each combination of a left and a right stripe is a
    tile with its own join key. A key's tiles are roughly equal in size and are distributed across tasks.
    """
    key_columns = [quote(key) for key in keys]
    stripe_counts = [
        df.groupBy(*key_columns).agg(
            *named_columns(**{f"_{side}_stripes": f"ceil(count(*) / {TILE_SIDE})"})
        )
        for side, df in (("left", left_df), ("right", right_df))
    ]
    grid_df = stripe_counts[0].join(stripe_counts[1], list(keys))

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        columns = [quote(name) for name in df.columns]
        striped_df = salted_join(df, grid_df, keys).selectExpr(
            *columns,
            f"pmod(xxhash64({', '.join(columns)}), _{side}_stripes) AS _{side}",
            f"explode(sequence(0L, _{other_side}_stripes - 1)) AS _{other_side}",
        )
        # A fixed partition count stops AQE from coalescing tiles with small input but large join output.
        return striped_df.repartition(
            get_shuffle_parallelism(df), *key_columns, "_left", "_right"
        )

    left_tiles_df = assign_tiles(left_df, "left", "right")
    right_tiles_df = assign_tiles(right_df, "right", "left")
    return left_tiles_df.join(
        right_tiles_df.hint("merge"), [*keys, "_left", "_right"]
    ).drop("_left", "_right")


def repeat_rows(
    df: DataFrame, count_column: str, number_as: str | None = None
) -> DataFrame:
    """Repeat each row `count_column` times and drop that column. Large counts are split across tasks.

    If `number_as` is set, add a column of that name that numbers each row's copies from 1.
    """
    columns = [quote(name) for name in df.columns if name != count_column]
    single_chunk_df = df.where(
        f"{count_column} > 0 AND {count_column} <= {COPIES_PER_PIECE}"
    ).selectExpr("*", "1L AS _first")
    multi_chunk_df = (
        df.where(f"{count_column} > {COPIES_PER_PIECE}")
        .selectExpr(
            "*", f"explode(sequence(1L, {count_column}, {COPIES_PER_PIECE})) AS _first"
        )
        .repartition(get_shuffle_parallelism(df), *columns, "_first")
    )
    sequence_expr = (
        f"sequence(_first, least({count_column}, _first + {COPIES_PER_PIECE - 1}))"
    )
    repeated_df = single_chunk_df.union(multi_chunk_df).selectExpr(
        *columns, f"explode({sequence_expr}) AS {number_as or '_number'}"
    )
    return repeated_df if number_as else repeated_df.drop("_number")
