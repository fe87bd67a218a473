"""Exact order statistics from histograms, without sorting a whole series in one task."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, desc, expr

from twinledger.functions.digests import row_digest
from twinledger.functions.numbers import dollars, exact_product, ratio
from twinledger.functions.sql import (
    explode_rows,
    literal,
    named_columns,
    quote,
    sum_or_zero,
)
from twinledger.operators.frames import sum_by, union_all
from twinledger.operators.skew import repeat_rows
from twinledger.sources.store import materialize

# A bucket spans 2^18 consecutive integers, which bounds the rows sorted per window partition.
BUCKET_BITS = 18


def add_running_totals(
    histogram_df: DataFrame,
    by: Sequence[str],
    value_column: str,
    weight_columns: Collection[str],
) -> DataFrame:
    """Add an inclusive cumulative sum (`upto_<weight>`) and a series total (`total_<weight>`) per weight column.

    The histogram must have one row per series (`by`, non-null) and integer `value_column`. Rows are summed
    in parallel within buckets of consecutive values; only the bucket totals are summed sequentially.
    """
    partition_keys = ", ".join(map(quote, by))
    bucketed_df = histogram_df.selectExpr(
        "*", f"shiftright({value_column}, {BUCKET_BITS}) AS _bucket"
    )
    offsets_df = sum_by(bucketed_df, [*by, "_bucket"], list(weight_columns)).selectExpr(
        *map(quote, by),
        "_bucket",
        *(
            f"sum({w}) OVER (PARTITION BY {partition_keys} ORDER BY _bucket) - {w} AS _before_{w}"
            for w in weight_columns
        ),
        *(
            f"sum({w}) OVER (PARTITION BY {partition_keys}) AS total_{w}"
            for w in weight_columns
        ),
    )
    bucket_window = f"PARTITION BY {partition_keys}, _bucket ORDER BY {value_column} ROWS UNBOUNDED PRECEDING"
    return bucketed_df.join(offsets_df.hint("merge"), [*by, "_bucket"]).selectExpr(
        *map(quote, histogram_df.columns),
        *(
            f"_before_{w} + sum({w}) OVER ({bucket_window}) AS upto_{w}"
            for w in weight_columns
        ),
        *(f"total_{w}" for w in weight_columns),
    )


def compute_box_plot_stats(amounts_df: DataFrame, series_column: str) -> DataFrame:
    """Compute the count, range, mean, interpolated quartiles and outlier count of `cents` for a fixed set of series.

    Amounts are returned in dollars. Quartiles are computed in quarter cents so that the 1.5 * IQR fences are exact.
    """
    histogram_df = materialize(
        amounts_df.where("cents IS NOT NULL")
        .groupBy(series_column, "cents")
        .agg(*named_columns(n="count(*)"))
    )
    quartiles_df = (
        add_running_totals(histogram_df, [series_column], "cents", ["n"])
        .groupBy(series_column)
        .agg(
            *named_columns(
                low=_quartile_expr(1), middle=_quartile_expr(2), high=_quartile_expr(3)
            )
        )
    )
    return (
        histogram_df.join(broadcast(quartiles_df), series_column)
        .groupBy(series_column)
        .agg(
            *named_columns(
                value_count="sum(n)",
                min_value=dollars("min(cents)"),
                q1="max(low) / 400D",
                median_value="max(middle) / 400D",
                q3="max(high) / 400D",
                max_value=dollars("max(cents)"),
                mean_value=ratio(f"sum({exact_product('cents', 'n')})", "sum(n) * 100"),
                outliers=sum_or_zero(
                    "n",
                    "2 * greatest(low - 4 * cents, 4 * cents - high) > 3 * (high - low)",
                ),
            )
        )
    )


def _quartile_expr(quartile: int) -> str:
    """Build the expression for a quartile in quarter cents, linearly interpolated at rank quartile / 4 * (count - 1)."""

    def value_at(rank: str) -> str:
        return sum_or_zero("cents", where=f"{rank} BETWEEN upto_n - n AND upto_n - 1")

    rank = f"({quartile} * (total_n - 1) div 4)"
    remainder = f"({quartile} * (total_n - 1) % 4)"
    upper_weight = f"max({remainder})"
    return f"{value_at(rank)} * (4 - {upper_weight}) + {value_at(f'{rank} + 1')} * {upper_weight}"


def ks_distance(histogram_df: DataFrame, series_column: str) -> DataFrame:
    """Compute the two-sample Kolmogorov-Smirnov distance per series and the smallest amount at which it occurs.

    The histogram has `old_n` and `new_n` per `cents`. CDF differences are compared as integers over a common
    denominator. The distance and amount are null if either sample is empty.
    """
    cdf_diff = f"abs({exact_product('upto_old_n', 'total_new_n')} - {exact_product('upto_new_n', 'total_old_n')})"
    return (
        add_running_totals(
            materialize(histogram_df), [series_column], "cents", ["old_n", "new_n"]
        )
        .groupBy(series_column)
        .agg(
            *named_columns(
                old_values="sum(old_n)",
                new_values="sum(new_n)",
                widest=f"min(struct(-{cdf_diff} AS gap, cents))",
            )
        )
        .selectExpr(
            series_column,
            "old_values",
            "new_values",
            f"{ratio('-widest.gap', exact_product('old_values', 'new_values'))} AS ks_distance",
            f"if(old_values > 0 AND new_values > 0, {dollars('widest.cents')}, NULL) AS at_amount",
        )
    )


def sample_deterministically(df: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Return a uniform sample without replacement that depends on the rows and seed, not on partitioning or order.

    Duplicate rows are numbered first so that each copy is sampled independently.
    """
    columns = [quote(name) for name in df.columns]
    numbered_df = repeat_rows(
        df.groupBy(*columns).agg(*named_columns(_members="count(*)")),
        "_members",
        number_as="_member",
    )
    sort_key = expr(f"{row_digest([f'{seed}L', '_member', *columns])}.low")
    return (
        numbered_df.withColumn("_lot", sort_key)
        .orderBy("_lot", *columns)
        .limit(sample_size)
        .select(*columns)
    )


def rank_top_items(
    counts_df: DataFrame, item_column: str, count_columns: Sequence[str], top_n: int
) -> DataFrame:
    """Return the items in the top `top_n` of any count column, with their rank in each as `<column>_place`.

    Ties are broken by ascending item, and a count of 0 has a null rank. To avoid a global sort, only the top
    items are collected, and each rank is computed by counting the items that sort at or before it.
    """
    counts_df = materialize(counts_df)
    top_dfs = [
        counts_df.where(f"{c} > 0").orderBy(desc(c), item_column).limit(top_n)
        for c in count_columns
    ]
    top_rows = sorted(
        set(union_all(top_dfs).select(item_column, *count_columns).collect())
    )
    if not top_rows:
        return counts_df.limit(0).select(
            item_column,
            *count_columns,
            *named_columns(**{f"{c}_place": "bigint(NULL)" for c in count_columns}),
        )

    def build_rank_exprs(row: Row) -> dict[str, str]:
        item_literal = literal(row[item_column])
        exprs = {item_column: item_literal, **{c: f"{row[c]}L" for c in count_columns}}
        for c in count_columns:
            sorts_at_or_before = f"{c} > {row[c]} OR ({c} = {row[c]} AND {item_column} <= {item_literal})"
            exprs[f"{c}_place"] = (
                f"count_if({sorts_at_or_before})" if row[c] else "bigint(NULL)"
            )
        return exprs

    return counts_df.selectExpr(explode_rows(map(build_rank_exprs, top_rows)))
