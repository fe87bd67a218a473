"""Jobs that detect patterns in how the new system changed claims, for root cause analysis."""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from twinledger import layout
from twinledger.functions.claims import (
    IS_FABRICATED,
    IS_GENUINE,
    PAID_CENTS,
    SUSPECTED_RATIO,
)
from twinledger.functions.digests import row_digest
from twinledger.functions.numbers import (
    cents,
    dollars,
    exact_product,
    ratio,
    rounded_ratio,
    scaled_range,
    to_wide_decimal,
)
from twinledger.functions.sql import (
    array_of,
    explode_rows,
    bit_mask,
    case_when,
    literal,
    named_columns,
    literal_at,
    sum_or_zero,
)
from twinledger.operators.frames import (
    fill_missing_groups,
    create_literal_df,
    sum_by,
    get_top_rows,
    get_top_weighted_rows,
    union_all,
)
from twinledger.operators.pairing import (
    TablePair,
    get_skewed_cells,
    find_largest_diff_candidates,
    build_non_skewed_cell_pairs,
    build_row_pairs,
    versions_of,
    build_weighted_pairs,
)
from twinledger.operators.ranges import count_pairs_in_range, value_histogram
from twinledger.operators.skew import repeat_rows
from twinledger.operators.tally import per_column_differences, aggregate_pair_diffs
from twinledger.sources.tables import Source, open_tables

NULL_CHECK_FIELDS = (*layout.REQUIRED_CLAIM_FIELDS, "hcpcs_cd_1", "tax_num_1")
CHANGE_KINDS = {
    "allowed": layout.expand_numbered_columns(layout.ALLOWED),
    "beneficiary": ("desynpuf_id",),
    "cost_share": layout.expand_numbered_columns(
        layout.DEDUCTIBLE, layout.COINSURANCE, layout.PRIMARY_PAYER
    ),
    "dates": layout.CLAIM_DATES,
    "diagnosis": (
        *layout.DIAGNOSES,
        *layout.expand_numbered_columns(layout.LINE_DIAGNOSIS),
    ),
    "indicator": layout.expand_numbered_columns(layout.INDICATOR),
    "payment": layout.PAYMENTS,
    "procedure": layout.expand_numbered_columns(layout.PROCEDURE),
    "provider": layout.expand_numbered_columns(layout.PROVIDER, layout.TAX_NUMBER),
}


def largest_payment_changes(
    spark: SparkSession, source: Source, places: int = 50
) -> DataFrame:
    """List the matched claims whose first-line payment changed most, with the ratio of new to old."""
    changes = find_largest_diff_candidates(
        _pair_first_payments(spark, source), "cents", places
    ).where("old_cents <> new_cents")
    order_by = "abs(new_cents - old_cents) DESC, clm_id, old_cents, new_cents"
    return get_top_weighted_rows(changes, places, order_by, "pairs").select(
        "place",
        "clm_id",
        *named_columns(
            old_payment=dollars("old_cents"),
            new_payment=dollars("new_cents"),
            payment_diff=dollars("new_cents - old_cents"),
            ratio=rounded_ratio("new_cents", "old_cents", 4),
        ),
    )


def payment_ratio_histogram(
    spark: SparkSession, source: Source, places: int = 20
) -> DataFrame:
    """Return the most common new-to-old first-line payment ratios on genuine, paid claims to detect systematic scaling."""
    is_paid = f"{layout.FIRST_PAYMENT} > 0"
    paid_claims = _pair_first_payments(spark, source).where(
        is_paid, f"{is_paid} AND {IS_GENUINE}"
    )
    ratios = build_row_pairs(paid_claims, ["cents"]).selectExpr(
        "pairs", f"{rounded_ratio('new_cents', 'old_cents', 2)} AS ratio"
    )
    return get_top_rows(
        sum_by(ratios, ["ratio"], ["pairs"]), places, "pairs DESC, ratio"
    )


def scaled_payments(
    spark: SparkSession, source: Source, at_ratio: float = SUSPECTED_RATIO
) -> DataFrame:
    """List every line of a genuine claim whose payment was scaled by `at_ratio`, with the shortfall to be repaid.

    The ratio must be positive with at most two decimal places. Skewed keys use a bucketed range join: each old
    amount is joined only to new amounts in the few buckets that its scaled value can fall into.
    """
    if at_ratio <= 0 or round(at_ratio, 2) != at_ratio:
        raise ValueError("the ratio must be positive and have at most two decimals")
    table_pair = _pair_genuine_amounts(spark, source, layout.PAYMENT)
    lower_bound, upper_bound = scaled_range("old_value", at_ratio)
    cell_pairs = build_non_skewed_cell_pairs(
        table_pair, ["amounts"], _as_packed, skip_unchanged_rows=at_ratio != 1
    )
    if table_pair.has_crowded_keys:
        to_bucket = f"floor(ln({{}}) / {math.log((at_ratio + 0.005) / (at_ratio - 0.005)) / 4!r}D)".format
        old_values, new_values = map(
            versions_of, get_skewed_cells(table_pair, ["amounts"], _as_packed)
        )
        old_bucketed = old_values.selectExpr(
            "*",
            f"explode(sequence({to_bucket(lower_bound)}, {to_bucket(upper_bound)})) AS bucket",
        )
        new_bucketed = new_values.where("new_value > 0").selectExpr(
            "*", f"{to_bucket('new_value')} AS bucket"
        )
        cell_pairs = cell_pairs.unionByName(
            build_weighted_pairs(
                old_bucketed, new_bucketed, ["clm_id", "position", "bucket"]
            ).drop("bucket")
        )
    amounts = named_columns(
        old_payment=dollars("old_value"),
        new_payment=dollars("new_value"),
        shortfall=dollars("old_value - new_value"),
    )
    scaled_lines = cell_pairs.where(
        f"new_value BETWEEN {lower_bound} AND {upper_bound}"
    )
    return repeat_rows(
        scaled_lines.select(
            "clm_id", *named_columns(slot="position + 1"), *amounts, "pairs"
        ),
        "pairs",
    )


def payment_ratio_by_slot(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize payment changes, payments scaled to 90% and allowed charge changes per line slot of genuine claims."""
    table_pair = _pair_genuine_amounts(spark, source, layout.PAYMENT, layout.ALLOWED)
    totals = _aggregate_unskewed_amount_changes(table_pair)
    if table_pair.has_crowded_keys:
        totals = union_all([totals, *_aggregate_skewed_amount_changes(table_pair)])
    measures = totals.columns[1:]
    slot_exprs = {
        name: f"if(position < {layout.MAX_CLAIM_LINES}, {name}, 0)" for name in measures
    }
    slot_exprs["allowed_changed"] = (
        f"if(position >= {layout.MAX_CLAIM_LINES}, changed, 0)"
    )
    slot_metrics = totals.select(
        *named_columns(slot=f"position % {layout.MAX_CLAIM_LINES} + 1", **slot_exprs)
    )
    all_slots = create_literal_df(
        spark, "slot int", [[slot + 1] for slot in range(layout.MAX_CLAIM_LINES)]
    )
    return fill_missing_groups(slot_metrics, all_slots).selectExpr(
        "slot",
        f"{dollars('old_cents')} AS old_total",
        f"{dollars('new_cents')} AS new_total",
        f"{rounded_ratio('new_cents', 'old_cents', 4)} AS overall_ratio",
        "changed AS payment_changed",
        "allowed_changed",
        "in_range AS at_ratio_090",
        f"{ratio('ratios', 'repriced')} AS avg_changed_ratio",
    )


def nulled_fields(spark: SparkSession, source: Source) -> DataFrame:
    """Count how often the new system nulled each checked field, and how often a genuine claim's payment also changed."""
    # Non-null bitmask with one bit per field, payment last: `had` is the old row's mask and `has` the new row's.
    not_null_mask = bit_mask(
        f"{column} IS NOT NULL" for column in (*NULL_CHECK_FIELDS, layout.FIRST_PAYMENT)
    )
    table_pair = open_tables(spark, source).pairing(layout.CLAIM_PAIR)
    table_pair = table_pair.derive(
        had=not_null_mask, has=not_null_mask, is_genuine=IS_GENUINE
    )
    diff_counts = aggregate_pair_diffs(
        table_pair,
        {"payment": [layout.FIRST_PAYMENT]},
        by=["had"],
        by_new=["has", "is_genuine"],
    )
    both_have_payment = f"getbit(had & has, {len(NULL_CHECK_FIELDS)}) = 1"
    rows = []
    for bit, column in enumerate(NULL_CHECK_FIELDS):
        is_nulled = f"getbit(had, {bit}) > getbit(has, {bit})"
        rows.append(
            {
                "column_name": literal(column),
                "filled_in_old": sum_or_zero("pairs", f"getbit(had, {bit}) = 1"),
                "nulled": sum_or_zero("pairs", is_nulled),
                "nulled_and_payment_changed": sum_or_zero(
                    "diff_payment",
                    f"{is_nulled} AND {both_have_payment} AND is_genuine",
                ),
            }
        )
    return diff_counts.selectExpr(explode_rows(rows))


def defect_cooccurrence(spark: SparkSession, source: Source) -> DataFrame:
    """Compute claim-level co-occurrence and lift for each pair of `CHANGE_KINDS`. High lift suggests a shared bug."""
    digests = {kind: row_digest(columns) for kind, columns in CHANGE_KINDS.items()}
    table_pair = open_tables(spark, source).pairing(layout.CLAIM_PAIR).derive(**digests)
    kind_pairs = list(combinations(sorted(CHANGE_KINDS), 2))
    # Count the claim pairs with either kind of change, then derive those with both by inclusion-exclusion.
    diff_specs = per_column_differences(list(CHANGE_KINDS)) | {
        f"{a}_or_{b}": [a, b] for a, b in kind_pairs
    }
    totals = sum_by(
        aggregate_pair_diffs(table_pair, diff_specs),
        [],
        ["pairs", *(f"diff_{name}" for name in diff_specs)],
    )
    counts = array_of(
        f"array(diff_{a}, diff_{b}, diff_{a}_or_{b})" for a, b in kind_pairs
    )
    return totals.selectExpr(
        "pairs", f"posexplode({counts}) AS (position, counts)"
    ).selectExpr(
        f"{literal_at((a for a, _ in kind_pairs), 'position')} AS kind_a",
        f"{literal_at((b for _, b in kind_pairs), 'position')} AS kind_b",
        "counts[0] AS pairs_a",
        "counts[1] AS pairs_b",
        "pairs_a + pairs_b - counts[2] AS pairs_both",
        f"{ratio(exact_product('pairs_both', 'pairs'), exact_product('pairs_a', 'pairs_b'))} AS lift",
    )


def payment_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Break down the full difference in total claim payments into lost, phantom, duplicated and repriced claims."""
    rows = union_all(
        system.claims.selectExpr(
            "string(clm_id) AS claim",
            # Each row with a null ID counts as a separate claim. Those guaranteed to share a cause are aggregated.
            f"if(clm_id IS NULL, {2 * system_index} + int({IS_FABRICATED}), NULL) AS anonymous_kind",
            f"1 AS {system.side}_rows",
            f"{PAID_CENTS} AS {system.side}_cents",
            f"int({IS_FABRICATED}) AS fabricated_rows",
        )
        for system_index, system in enumerate(open_tables(spark, source).systems)
    )
    claim_totals = sum_by(
        rows,
        ["claim", "anonymous_kind"],
        ["old_rows", "new_rows", "old_cents", "new_cents", "fabricated_rows"],
    )
    causes = {
        "lost": "new_rows = 0",
        "fabricated": "old_rows = 0 AND fabricated_rows > 0",
        "phantom": "old_rows = 0",
        "copies_differ": "old_rows <> new_rows",
        "lowered": "new_cents < old_cents",
        "raised": "new_cents > old_cents",
    }
    return claim_totals.groupBy(
        *named_columns(cause=case_when(causes, "unchanged"))
    ).agg(
        *named_columns(
            claim_ids="sum(if(claim IS NULL, old_rows + new_rows, 1))",
            old_payment=dollars("sum(old_cents)"),
            new_payment=dollars("sum(new_cents)"),
            net_change=dollars("sum(new_cents - old_cents)"),
        )
    )


def _pair_first_payments(spark: SparkSession, source: Source) -> TablePair:
    return (
        open_tables(spark, source)
        .pairing(layout.CLAIM_PAIR)
        .derive(cents=cents(layout.FIRST_PAYMENT))
    )


def _pair_genuine_amounts(
    spark: SparkSession, source: Source, *fields: str
) -> TablePair:
    """Pair old claims with genuine new claims, packing every slot of `fields` into an `amounts` array of cents."""
    table_pair = (
        open_tables(spark, source).pairing(layout.CLAIM_PAIR).where(new_rows=IS_GENUINE)
    )
    return table_pair.derive(
        amounts=array_of(map(cents, layout.expand_numbered_columns(*fields)))
    )


def _as_packed(amounts: str) -> str:
    return amounts


def _aggregate_unskewed_amount_changes(table_pair: TablePair) -> DataFrame:
    """Sum the old and new amounts and count `changed` pairs per array position, for non-skewed keys.

    Changed pairs with a positive old amount count as `repriced`. `ratios` sums their new-to-old ratios, and
    `in_range` counts those at the suspected ratio.
    """
    cell_pairs = build_non_skewed_cell_pairs(table_pair, ["amounts"], _as_packed).where(
        "old_value <> 0 OR new_value <> 0"
    )
    is_repriced = "old_value <> new_value AND old_value > 0"
    measures = {
        "old_cents": to_wide_decimal("old_value"),
        "new_cents": to_wide_decimal("new_value"),
        "changed": "int(old_value <> new_value)",
        "repriced": f"int({is_repriced})",
        "ratios": f"if({is_repriced}, {ratio('new_value', 'old_value')}, 0)",
        "in_range": "int(new_value BETWEEN {} AND {})".format(
            *scaled_range("old_value", SUSPECTED_RATIO)
        ),
    }
    return sum_by(cell_pairs, ["position"], measures)


def _aggregate_skewed_amount_changes(table_pair: TablePair) -> list[DataFrame]:
    """Compute the same measures as `_aggregate_unskewed_amount_changes` for skewed keys.

    To avoid a per-key cross join, each sum is factored into an old-side sum times a new-side sum, subtracting
    equal pairs where needed.
    """
    group_columns = [*table_pair.keys, "position"]
    histogram = value_histogram(
        *get_skewed_cells(table_pair, ["amounts"], _as_packed), group_columns
    )
    factors = {
        "equal": "if(value IS NULL, 0, old_n * new_n)",
        "equal_paid": "if(value > 0, old_n * new_n, 0)",
    }
    factors |= {
        "old_paid": "if(value > 0, old_n, 0)",
        "old_inverses": f"if(value > 0, {ratio('old_n', 'value')}, 0)",
    }
    for side in layout.SIDES:
        count_column = f"{side}_n"
        factors |= {
            count_column: count_column,
            f"{side}_values": f"if(value IS NULL, 0, {count_column})",
        }
        factors[f"{side}_sum"] = exact_product("value", count_column)
    measures = {
        "old_cents": "old_sum * new_n",
        "new_cents": "new_sum * old_n",
        "changed": "old_values * new_values - equal",
        "repriced": "old_paid * new_values - equal_paid",
        "ratios": "old_inverses * double(new_sum) - equal_paid",
    }
    in_range_counts = count_pairs_in_range(
        histogram, group_columns, "value", *scaled_range("value", SUSPECTED_RATIO)
    )
    return [
        sum_by(sum_by(histogram, group_columns, factors), ["position"], measures),
        in_range_counts.select("position", "in_range"),
    ]
