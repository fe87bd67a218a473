"""Pairing the rows of an old and a new table by key.

Null keys never pair, and a key held by m old and n new rows makes m * n pairs. Nearly all keys are
held by a row or two, and those go through one plain join. A narrow count of rows per hash bucket finds
the *crowded* keys beforehand; they are kept out of that join, and each operator deals with them on
pre-aggregated rows instead. Both ways are exact, so the split only ever affects the cost.
"""

from __future__ import annotations

import copy
import math
import threading
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import DataType, IntegralType, NumericType, StructField

from twinledger.functions.numbers import cents
from twinledger.functions.sql import (
    all_of,
    any_null,
    any_of,
    differs,
    named_columns,
    is_in,
    quote,
)
from twinledger.operators.frames import (
    sum_by,
    get_top_rows,
    union_all,
    add_missing_columns,
)
from twinledger.operators.skew import (
    hash_bucket_expr,
    count_rows_per_bucket,
    get_shuffle_parallelism,
    tiled_join,
)
from twinledger.sources.store import materialize

# The keys of a bucket are crowded if it exceeds the usual size by this many rows plus this many standard deviations.
CROWDED_ROWS = 32
CROWDED_DEVIATIONS = 8
# Buckets multiply with the input so that they stay this small. An ordinary key then has at most some 150,000 pairs.
MAX_USUAL_BUCKET_ROWS = 4_096
MAX_CROWDED_BUCKETS = 100_000


@dataclass(frozen=True)
class PairSpec:
    """Which two tables to compare and how. Without `compared`, all shared columns but the keys are."""

    old_table: str
    new_table: str
    keys: tuple[str, ...]
    compared: tuple[str, ...] | None = None
    amounts: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return self.old_table

    @classmethod
    def from_config(cls, config: Mapping) -> PairSpec:
        """Read the fields from parsed JSON."""
        return cls(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in config.items()
            }
        )


def old(column: str) -> str:
    """The name under which a pair carries the old row's column."""
    return quote(f"old_{column}")


def new(column: str) -> str:
    """The name under which a pair carries the new row's column."""
    return quote(f"new_{column}")


def changed(column: str) -> str:
    """Whether a pair differs in a column; null equals only null."""
    return differs(old(column), new(column))


class TablePair:
    """An old and a new table, made comparable column by column.

    Attributes:
        old: The old table, with each column whose type changed cast to a type that holds both sides.
        new: The new table likewise. A column that it lost is there again, as nulls.
        keys: The names of the key columns; `key_columns` has them quoted.
        shared_columns: The other columns that both tables came with, in the old table's order.
    """

    def __init__(
        self,
        old_table: DataFrame,
        new_table: DataFrame,
        keys: Sequence[str],
        expected: Iterable[StructField] = (),
    ):
        """`expected` columns that the old table lacks are null there, and in the new one unless it has them."""
        in_both = set(old_table.columns) & set(new_table.columns)
        if not in_both.issuperset(keys):
            raise ValueError(f"the keys {list(keys)} must be columns of both tables")
        self.keys = list(keys)
        self.key_columns = [quote(key) for key in keys]
        self.shared_columns = [
            name for name in old_table.columns if name in in_both and name not in keys
        ]
        self.old, self.new = _align_column_types(
            add_missing_columns(old_table, expected), new_table
        )
        self._presence = self.old.selectExpr(
            *self.key_columns, "1 AS old_rows", "0 AS new_rows"
        ).union(self.new.selectExpr(*self.key_columns, "0", "1"))
        # Derived pairings share this, so the keys are counted once for all of them.
        self._is_crowded = cache(
            partial(_skewed_key_condition, self._presence, self.keys)
        )
        self._lock = threading.Lock()
        self._join_width: int | None = None

    @property
    def key_counts(self) -> DataFrame:
        """Per key of the two whole tables, null or not: its `old_rows` and `new_rows`."""
        return sum_by(self._presence, self.keys, ["old_rows", "new_rows"])

    @property
    def has_crowded_keys(self) -> bool:
        """The first use runs a job that reads the key columns."""
        with self._lock:
            return self._is_crowded() is not None

    def derive(self, **expressions: str) -> TablePair:
        """The same pairs with added or replaced columns, which are computed on each side before any shuffle."""
        columns = {name: expr(expression) for name, expression in expressions.items()}
        return (
            self._with_sides(
                self.old.withColumns(columns), self.new.withColumns(columns)
            )
            if columns
            else self
        )

    def in_cents(self, amounts: Iterable[str]) -> TablePair:
        """The same pairs with the given dollar columns turned into whole cents."""
        return self.derive(**{amount: cents(quote(amount)) for amount in amounts})

    def where(self, old_rows: str = "true", new_rows: str = "true") -> TablePair:
        """The pairs whose old and new row each meet a condition."""
        return self._with_sides(self.old.where(old_rows), self.new.where(new_rows))

    def spread(self, rows_per_task: int) -> TablePair:
        """The same pairs, with the ordinary ones joined in so many tasks that each sorts about this many rows at most.

        The rows of both tables are counted at once.
        """
        other = copy.copy(self)
        other._join_width = max(
            get_shuffle_parallelism(self.old),
            math.ceil(self._presence.count() / rows_per_task),
        )
        return other

    def ordinary_pairs(
        self, old_columns: Iterable[str], new_columns: Iterable[str]
    ) -> DataFrame:
        """One row per pair under a key that is not crowded: the keys and the `old_` and `new_` columns."""
        old_side, new_side = self._sides(old_columns, new_columns)
        if self.has_crowded_keys:
            old_side, new_side = (
                side.where(f"NOT {self._is_crowded()}") for side in (old_side, new_side)
            )
        if width := self._join_width:
            old_side, new_side = (
                side.repartition(width, *self.key_columns)
                for side in (old_side, new_side)
            )
        # Compressed, pruned Parquet looks far smaller than it is; the hint rules out broadcasting a whole table.
        return old_side.join(new_side.hint("merge"), self.keys)

    def crowded_rows(
        self, old_columns: Iterable[str], new_columns: Iterable[str]
    ) -> list[DataFrame]:
        """The old and the new rows under crowded keys, with the same column names as in `ordinary_pairs`."""
        return [
            side.where(self._is_crowded())
            for side in self._sides(old_columns, new_columns)
        ]

    def _sides(
        self, old_columns: Iterable[str], new_columns: Iterable[str]
    ) -> list[DataFrame]:
        return [
            table.selectExpr(
                *self.key_columns,
                *(f"{quote(name)} AS {side(name)}" for name in dict.fromkeys(columns)),
            )
            for table, side, columns in (
                (self.old, old, old_columns),
                (self.new, new, new_columns),
            )
        ]

    def _with_sides(self, old_table: DataFrame, new_table: DataFrame) -> TablePair:
        other = copy.copy(self)
        other.old, other.new = old_table, new_table
        return other


def build_row_pairs(pairing: TablePair, columns: Sequence[str]) -> DataFrame:
    """The keys and the `old_` and `new_` columns of all pairs; `pairs` says how many equal pairs a row stands for."""
    pairs = pairing.ordinary_pairs(columns, columns).selectExpr("*", "1L AS pairs")
    if not pairing.has_crowded_keys:
        return pairs
    return pairs.unionByName(
        build_weighted_pairs(
            *map(versions_of, pairing.crowded_rows(columns, columns)), pairing.keys
        )
    )


def find_largest_diff_candidates(
    pairing: TablePair, column: str, count: int
) -> DataFrame:
    """Enough of the `row_pairs` of a numeric column to hold the `count` whose values lie farthest apart.

    A pair with a value outside the `count` smallest and largest of its key and side is beaten by at
    least `count` others, so a crowded key needs only its extremes paired. Nulls take no part.
    """
    is_filled = f"{quote(column)} IS NOT NULL"
    filled = pairing.where(is_filled, is_filled)
    pairs = filled.ordinary_pairs([column], [column]).selectExpr("*", "1L AS pairs")
    if not pairing.has_crowded_keys:
        return pairs
    extremes = []
    for rows, value in zip(
        filled.crowded_rows([column], [column]), (old(column), new(column))
    ):
        ends = (
            get_top_rows(versions_of(rows), count, f"{value} {way}", pairing.keys)
            for way in ("ASC", "DESC")
        )
        extremes.append(union_all(ends).drop("place").distinct())
    return pairs.unionByName(build_weighted_pairs(*extremes, pairing.keys))


def build_cell_pairs(
    pairing: TablePair,
    columns: Sequence[str],
    cells: Callable[..., str],
    skip_unchanged: bool = False,
) -> DataFrame:
    """All pairs cell by cell: the keys, `position`, `old_value`, `new_value` and the weight `pairs`.

    `cells` takes one side's `columns` and returns the array of that side's values. Under a crowded key
    each position is paired on its own, so the work follows the distinct values and not the rows.
    """
    pairs = build_non_skewed_cell_pairs(pairing, columns, cells, skip_unchanged)
    if pairing.has_crowded_keys:
        values = map(versions_of, get_skewed_cells(pairing, columns, cells))
        pairs = pairs.unionByName(
            build_weighted_pairs(*values, [*pairing.keys, "position"])
        )
    return pairs.where(changed("value")) if skip_unchanged else pairs


def build_non_skewed_cell_pairs(
    pairing: TablePair,
    columns: Sequence[str],
    cells: Callable[..., str],
    skip_unchanged_rows: bool = False,
) -> DataFrame:
    """The `cell_pairs` under keys that are not crowded."""
    old_cells, new_cells = (cells(*map(side, columns)) for side in (old, new))
    rows = pairing.ordinary_pairs(columns, columns)
    if skip_unchanged_rows:
        rows = rows.where(any_of(map(changed, columns)))
    return (
        rows.selectExpr(
            *pairing.key_columns,
            f"{old_cells} AS old_value",
            f"{new_cells} AS new_value",
        )
        .selectExpr(
            *pairing.key_columns,
            "posexplode(arrays_zip(old_value, new_value)) AS (position, cell)",
        )
        .selectExpr(
            *pairing.key_columns,
            "position",
            "cell.old_value",
            "cell.new_value",
            "1L AS pairs",
        )
    )


def get_skewed_cells(
    pairing: TablePair, columns: Sequence[str], cells: Callable[..., str]
) -> list[DataFrame]:
    """The old and the new cells under crowded keys, unpaired: the keys, `position`, and `old_value` or `new_value`."""
    return [
        rows.selectExpr(
            *pairing.key_columns,
            f"posexplode({cells(*map(side, columns))}) AS (position, {value})",
        )
        for rows, side, value in zip(
            pairing.crowded_rows(columns, columns),
            (old, new),
            ("old_value", "new_value"),
        )
    ]


def versions_of(rows: DataFrame) -> DataFrame:
    """The distinct rows, each with the number of its `_copies`."""
    return rows.groupBy(*map(quote, rows.columns)).agg(
        *named_columns(_copies="count(*)")
    )


def build_weighted_pairs(
    old_versions: DataFrame, new_versions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Pair two sides' `versions_of` in tiles; `pairs` says how many pairs of rows each result stands for."""
    sides = map(
        materialize,
        (old_versions, new_versions.withColumnRenamed("_copies", "_partners")),
    )
    return tiled_join(*sides, keys).selectExpr(
        "* EXCEPT (_copies, _partners)", "_copies * _partners AS pairs"
    )


def _skewed_key_condition(keys_of_both: DataFrame, keys: Sequence[str]) -> str | None:
    """The condition that the rows under crowded keys meet; None if there are none."""
    can_pair = f"(NOT {any_null(map(quote, keys))})"
    rows = keys_of_both.where(can_pair)
    sizes = count_rows_per_bucket(rows, keys)
    usual = float(np.median(sizes))
    buckets = len(sizes)
    if usual <= MAX_USUAL_BUCKET_ROWS:
        overfull = np.flatnonzero(sizes > _compute_skew_threshold(usual)).tolist()
    else:
        # In buckets this full, chance would hide a key with millions of pairs. Finer ones are too many to fetch.
        finer = 2 ** math.ceil(math.log2(usual / MAX_USUAL_BUCKET_ROWS))
        buckets *= finer
        counts = rows.groupBy(
            *named_columns(bucket=hash_bucket_expr(keys, buckets))
        ).count()
        found = counts.where(f"count > {_compute_skew_threshold(usual / finer)}").take(
            MAX_CROWDED_BUCKETS + 1
        )
        overfull = sorted(row.bucket for row in found)
    if len(overfull) > min(buckets // 8, MAX_CROWDED_BUCKETS):
        # Sizes that scatter so widely mean that heavily repeated keys are the rule.
        return can_pair
    return (
        all_of([can_pair, is_in(hash_bucket_expr(keys, buckets), overfull)])
        if overfull
        else None
    )


def _compute_skew_threshold(usual: float) -> float:
    # Ordinary keys come as an old and a new row together, which doubles the variance of a bucket's size.
    return usual + CROWDED_ROWS + CROWDED_DEVIATIONS * math.sqrt(2 * usual)


def _common_type(left: DataType, right: DataType) -> str:
    for family, common in ((IntegralType, "bigint"), (NumericType, "double")):
        if isinstance(left, family) and isinstance(right, family):
            return common
    return "string"


def _align_column_types(
    old_table: DataFrame, new_table: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Where a column changed its type, numbers still compare as numbers and all else compares as text."""
    new_types = {field.name: field.dataType for field in new_table.schema}
    casts, lost = {}, {}
    for field in old_table.schema:
        if field.name not in new_types:
            lost[field.name] = lit(None).cast(field.dataType)
        elif new_types[field.name] != field.dataType:
            casts[field.name] = col(quote(field.name)).cast(
                _common_type(field.dataType, new_types[field.name])
            )
    return old_table.withColumns(casts), new_table.withColumns(casts | lost)
