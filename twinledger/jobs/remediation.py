"""Classify the new system's changed and fabricated records by issue type and remediation priority."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from twinledger import layout
from twinledger.functions.claims import IS_FABRICATED, SUSPECTED_RATIO
from twinledger.functions.dates import is_real_date, extract_year_month
from twinledger.functions.digests import row_digest
from twinledger.functions.numbers import cents, scaled_range
from twinledger.functions.sql import (
    array_of,
    case_value,
    literal,
    named_columns,
    is_in,
    is_out_of_range,
    quote,
)
from twinledger.operators.frames import sum_by, union_all
from twinledger.operators.pairing import (
    TablePair,
    PairSpec,
    changed,
    build_non_skewed_cell_pairs,
)
from twinledger.operators.ranges import count_pairs_in_range, value_histogram
from twinledger.operators.skew import broadcast_or_salted_join
from twinledger.session import run_concurrently
from twinledger.sources.store import materialize
from twinledger.sources.tables import Source, Tables, open_tables

# Maps each issue to (verdict, remediation priority). Priority 1 is the most urgent.
VERDICTS = {
    "invalid_date": ("corruption", 1),
    "scaled_payment": ("modification", 1),
    "fabricated": ("corruption", 2),
    "scrubbed_code": ("corruption", 2),
    "birth_day": ("modification", 3),
    "coverage_months": ("acceptable", 3),
    "state_change": ("acceptable", None),
    "other": ("unclassified", None),
}
# Approximate limit on the number of 8-byte cells each join task sorts, regardless of table size.
CELLS_PER_TASK = 12_000_000


class ChangeRule(NamedTuple):
    """Rule that classifies a change in any of `columns` as `issue`.

    It matches when `point`, evaluated on the new value, is within the `reach` bounds, evaluated on the old value.
    Both are SQL expressions over `value`, and a null result never matches. Changes that match no rule are 'other'.
    """

    issue: str
    columns: Sequence[str]
    point: str
    reach: tuple[str, str]


def _build_predicate_rule(
    issue: str, columns: Sequence[str], old_predicate: str, new_predicate: str
) -> ChangeRule:
    """Build a rule from independent old and new predicates by mapping all matching values to the same point."""
    return ChangeRule(
        issue,
        columns,
        f"if({new_predicate}, 0L, NULL)",
        (f"if({old_predicate}, 0L, NULL)",) * 2,
    )


_LINE_CODES = layout.expand_numbered_columns(
    layout.LINE_DIAGNOSIS, layout.PROVIDER, layout.PROCEDURE, layout.TAX_NUMBER
)
_IS_MONTHS, _IS_STATE = (
    f"NOT {is_out_of_range('value', bounds)}"
    for bounds in (layout.MONTHS_RANGE, layout.STATE_RANGE)
)
CHANGE_RULES = {
    layout.SUMMARY_PAIR: [
        ChangeRule(
            "birth_day",
            ["bene_birth_dt"],
            extract_year_month("value"),
            (extract_year_month("value"),) * 2,
        ),
        _build_predicate_rule(
            "coverage_months", layout.COVERAGE_MONTHS, _IS_MONTHS, _IS_MONTHS
        ),
        _build_predicate_rule("state_change", ["sp_state_code"], _IS_STATE, _IS_STATE),
    ],
    layout.CLAIM_PAIR: [
        _build_predicate_rule(
            "invalid_date", layout.CLAIM_DATES, "true", f"NOT {is_real_date('value')}"
        ),
        ChangeRule(
            "scaled_payment",
            layout.PAYMENTS,
            "value",
            scaled_range("value", SUSPECTED_RATIO),
        ),
        _build_predicate_rule(
            "scrubbed_code",
            [*layout.DIAGNOSES, *_LINE_CODES],
            "value IS NOT NULL",
            "value IS NULL",
        ),
    ],
}


def remediation_worklist(spark: SparkSession, source: Source) -> DataFrame:
    """List each record's issues as corruption, systematic modification or acceptable variation, with a priority.

    Fabricated new rows are reported directly. The remaining rows are matched to the old rows by key, and each
    changed column is classified using `CHANGE_RULES`. Issues are deduplicated per record.
    """
    tables = open_tables(spark, source)
    issues_df = union_all(
        run_concurrently(spark, lambda pair: _issues(tables, pair), tables.comparable())
    )
    verdict, priority = (
        case_value(
            "issue", {issue: literal(values[i]) for issue, values in VERDICTS.items()}
        )
        for i in range(2)
    )
    return issues_df.select("*", *named_columns(verdict=verdict, priority=priority))


def _issues(tables: Tables, pair: PairSpec) -> DataFrame:
    table_pair = tables.pairing(pair)
    fabricated_df = table_pair.new.where(IS_FABRICATED).selectExpr(
        *pair.keys, "'fabricated' AS issue"
    )
    changes_df = _count_classified_changes(
        table_pair.where(new_rows=f"NOT {IS_FABRICATED}"), CHANGE_RULES[pair]
    )
    record_columns = named_columns(
        table_pair=literal(pair.name),
        record_id=f"string({pair.keys[0]})",
        summary_year="summary_year" if "summary_year" in pair.keys else "int(NULL)",
    )
    return (
        fabricated_df.unionByName(changes_df)
        .select(*record_columns, "issue")
        .distinct()
    )


def _count_classified_changes(
    table_pair: TablePair, rules: Sequence[ChangeRule]
) -> DataFrame:
    """Derive issues by counting, per key and column, the changed value pairs and those matching the column's rule.

    Both counts come from per-side value histograms, which avoids a many-to-many join on skewed keys.
    """
    columns = [
        column
        for column in table_pair.shared_columns
        if any(column in rule.columns for rule in rules)
    ]
    group_keys = [*table_pair.keys, "position"]

    def build_rule_case(get_expr: Callable[[ChangeRule], str]) -> str:
        rule_positions = (
            [i for i, column in enumerate(columns) if column in rule.columns] or [None]
            for rule in rules
        )
        branches = (
            f"WHEN {is_in('position', positions)} THEN {get_expr(rule)}"
            for positions, rule in zip(rule_positions, rules)
        )
        return f"CASE {' '.join(branches)} END"

    values_df = value_histogram(
        *_get_candidate_cells(table_pair, columns), group_keys
    ).select(
        *group_keys,
        *named_columns(
            old_n="least(old_n, 1)",
            new_n="least(new_n, 1)",
            point=build_rule_case(lambda rule: rule.point),
        ),
        *named_columns(
            low=build_rule_case(lambda rule: rule.reach[0]),
            high=build_rule_case(lambda rule: rule.reach[1]),
        ),
    )
    equal_count_exprs = {
        "equal": "old_n * new_n",
        "equal_in_range": "if(point BETWEEN low AND high, old_n * new_n, 0)",
    }
    count_dfs = [
        values_df.select("*", *named_columns(**equal_count_exprs)),
        count_pairs_in_range(values_df, group_keys, "point", "low", "high"),
    ]
    counts_df = sum_by(
        union_all(count_dfs),
        group_keys,
        ["old_n", "new_n", *equal_count_exprs, "in_range"],
    )
    classified_count = "in_range - equal_in_range"
    changed_count = "old_n * new_n - equal"
    rule_issue = f"if({classified_count} > 0, {build_rule_case(lambda rule: literal(rule.issue))}, NULL)"
    other_issue = f"if({changed_count} > {classified_count}, 'other', NULL)"
    return counts_df.selectExpr(
        *table_pair.key_columns,
        f"explode(array_compact(array({rule_issue}, {other_issue}))) AS issue",
    )


def _get_candidate_cells(
    table_pair: TablePair, columns: Sequence[str]
) -> list[DataFrame]:
    """Return a superset of the changed cells for each side. Unchanged cells cannot produce an issue."""
    packed_pair = table_pair.derive(
        cells=_build_packed_cells_sql(table_pair, columns)
    ).spread(CELLS_PER_TASK // (len(columns) + 1))
    cell_pairs_df = build_non_skewed_cell_pairs(
        packed_pair, ["cells"], lambda cells: cells, skip_unchanged_rows=True
    )
    changed_df = materialize(cell_pairs_df.where(changed("value")).drop("pairs"))
    if not table_pair.has_crowded_keys:
        return [changed_df, changed_df]
    return [
        union_all([changed_df, skewed_cells_df])
        for skewed_cells_df in _explode_changed_key_cells(packed_pair)
    ]


def _build_packed_cells_sql(table_pair: TablePair, columns: Sequence[str]) -> str:
    """Build SQL that encodes a row as an integer array, hashing strings.

    The array has one element for each of `columns`, followed by a single digest of all other shared columns.
    """
    dtypes = dict(table_pair.old.dtypes)

    def encode_as_bigint(name: str) -> str:
        column, dtype = quote(name), dtypes[name]
        if dtype in ("int", "bigint"):
            return f"bigint({column})"
        # Shift the hash right so that it can be scaled like an amount without overflowing.
        hash_expr = f"if({column} IS NULL, NULL, shiftright(xxhash64({column}), 8))"
        return (
            f"coalesce({cents(column)}, {hash_expr})"
            if dtype == "double"
            else hash_expr
        )

    remaining_digest = row_digest(
        encode_as_bigint(name)
        for name in table_pair.shared_columns
        if name not in columns
    )
    return array_of([*map(encode_as_bigint, columns), f"{remaining_digest}.low"])


def _explode_changed_key_cells(packed_pair: TablePair) -> list[DataFrame]:
    """Explode each side's `cells` for skewed keys that exist on both sides and whose rows are not all equal."""
    hashed_pair = packed_pair.derive(
        digest=f"{row_digest(map(quote, packed_pair.shared_columns))}.low"
    )
    digests_df = union_all(hashed_pair.crowded_rows(["digest"], ["digest"]))
    diff_aggregates = named_columns(
        differs="min(old_digest) <> max(new_digest) OR max(old_digest) <> min(new_digest)"
    )
    changed_keys_df = materialize(
        digests_df.groupBy(*packed_pair.key_columns)
        .agg(*diff_aggregates)
        .where("differs")
    )
    return [
        broadcast_or_salted_join(
            skewed_df, changed_keys_df, packed_pair.keys, "left_semi"
        ).selectExpr(
            *packed_pair.key_columns,
            f"posexplode({side}_cells) AS (position, {side}_value)",
        )
        for side, skewed_df in zip(
            layout.SIDES, packed_pair.crowded_rows(["cells"], ["cells"])
        )
    ]
