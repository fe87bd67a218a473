"""Data profiling jobs: column statistics, anomalies, duplicate keys and invalid dates."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from twinledger import layout
from twinledger.functions.claims import PAID_CENTS
from twinledger.functions.dates import invalid_date_reason
from twinledger.functions.digests import fingerprint, row_digest
from twinledger.functions.numbers import MAX_AMOUNT, fits_in_cents
from twinledger.functions.sql import (
    explode_rows,
    literal,
    named_columns,
    int_flag,
    is_in,
    is_out_of_range,
    quote,
)
from twinledger.operators import profiling
from twinledger.operators.frames import sum_by, union_all, add_missing_columns
from twinledger.sources.store import Store
from twinledger.sources.tables import Source, Tables, open_tables, reusable_result

logger = logging.getLogger(__name__)

LATEST_BIRTH_DATE = 20250101
# Rules that flag invalid values in each table, as (type, column, severity, condition).
ANOMALY_RULES = {
    layout.SUMMARY_TABLES["old"]: [
        *(
            ("negative_payment", column, "high", f"{column} < 0")
            for column in layout.SUMMARY_AMOUNTS
        ),
        (
            "future_birth_date",
            "bene_birth_dt",
            "high",
            f"bene_birth_dt > {LATEST_BIRTH_DATE}",
        ),
        (
            "invalid_sex_code",
            "bene_sex_ident_cd",
            "medium",
            f"NOT {is_in('bene_sex_ident_cd', layout.SEX_CODES)}",
        ),
    ],
    layout.CLAIM_TABLES["old"]: [
        ("zero_total_payment", f"{layout.PAYMENT}_*", "medium", f"{PAID_CENTS} <= 0")
    ],
}


def profile_tables(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write column profiles and per-table summaries, flagging mostly-null and constant columns."""
    store = Store(spark, output_dir)
    dfs_by_table = open_tables(spark, source).system_tables()
    profiles_df = store.write(
        "column_profiles",
        profiling.profile_columns(dfs_by_table, profiling.value_counts(dfs_by_table)),
    )
    store.write("table_profiles", profiling.summarize_profiles(profiles_df))
    return profiles_df


def profile_top_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ten most frequent values of each column with at most 30 distinct values."""
    return profiling.get_top_values(
        profiling.value_counts(open_tables(spark, source).system_tables())
    )


def approx_profile_distincts(spark: SparkSession, source: Source) -> DataFrame:
    """Return approximate distinct counts per column, for a quick profile with minimal shuffle."""
    return profiling.estimate_distinct_counts(
        open_tables(spark, source).system_tables()
    )


def table_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """Return each table's column count, row count and content fingerprint, for verifying a copy or reload."""
    return union_all(
        df.select(*named_columns(digest=row_digest(map(quote, df.columns)))).agg(
            *named_columns(
                table_name=literal(table_name),
                column_count=str(len(df.columns)),
                row_count="count(*)",
                fingerprint=fingerprint("digest"),
            )
        )
        for table_name, df in open_tables(spark, source).system_tables().items()
    )


def detect_anomalies(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Count anomalies in the old tables by type and column. High severity logs a warning but never fails the job."""
    anomalies_df = open_tables(spark, source).keep(Store(spark, output_dir), anomalies)
    for warning in build_anomaly_warnings(anomalies_df):
        logger.warning(warning)
    return anomalies_df


def value_distributions(spark: SparkSession, source: Source) -> DataFrame:
    """Return value counts for coverage months, the ESRD indicator and state code, flagging out-of-range values."""
    valid_ranges = {
        **dict.fromkeys(layout.COVERAGE_MONTHS, layout.MONTHS_RANGE),
        "sp_state_code": layout.STATE_RANGE,
    }
    unpivot_expr = explode_rows(
        {
            "column_name": literal(column),
            "value_text": f"string({column})",
            "out_of_range": (
                f"{is_out_of_range(column, valid_ranges[column])} <=> true"
                if column in valid_ranges
                else "false"
            ),
        }
        for column in (*valid_ranges, "bene_esrd_ind")
    )
    values_df = open_tables(spark, source).old.summaries.selectExpr(unpivot_expr)
    return values_df.groupBy("column_name", "value_text").agg(
        *named_columns(row_count="count(*)", out_of_range="max(out_of_range)")
    )


def duplicate_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return duplicate keys with their row count (`copies`) and distinct row count (`versions`)."""
    tables = open_tables(spark, source)
    return union_all(
        _find_duplicate_keys(tables[table_name], pair.keys).selectExpr(
            f"{literal(table_name)} AS table_name", "*"
        )
        for pair in layout.TABLE_PAIRS
        for table_name in (pair.old_table, pair.new_table)
    )


def invalid_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Count invalid calendar dates in both systems, with the reason each value is invalid."""
    tables = open_tables(spark, source)
    dates_df = union_all(
        tables[table_name].selectExpr(
            f"{literal(table_name)} AS table_name",
            explode_rows(
                {"column_name": literal(column), "date_value": column}
                for column in columns
            ),
        )
        for table_names, columns in (
            (layout.SUMMARY_TABLES, layout.SUMMARY_DATES),
            (layout.CLAIM_TABLES, layout.CLAIM_DATES),
        )
        for table_name in table_names.values()
    )
    return (
        dates_df.where("NOT (column_name = 'bene_death_dt' AND date_value = 0)")
        .selectExpr("*", f"{invalid_date_reason('date_value')} AS reason")
        .where("reason IS NOT NULL")
        .groupBy("table_name", "column_name", "date_value", "reason")
        .agg(*named_columns(row_count="count(*)"))
    )


@reusable_result("column_profiles")
def column_profiles(tables: Tables) -> DataFrame:
    """Return each column's profile and `top_values`, both derived from the same value counts."""
    dfs_by_table = tables.system_tables()
    value_counts_df = profiling.value_counts(dfs_by_table)
    top_values_expr = "sort_array(collect_list(struct(place, value_text, row_count)))"
    top_values_df = (
        profiling.get_top_values(value_counts_df)
        .groupBy(*profiling.COLUMN_KEY)
        .agg(*named_columns(top_values=top_values_expr))
    )
    return profiling.profile_columns(dfs_by_table, value_counts_df).join(
        top_values_df, profiling.COLUMN_KEY, "left"
    )


@reusable_result("table_profiles")
def table_profiles(tables: Tables) -> DataFrame:
    """Return each table's size and number of mostly-null columns."""
    return profiling.summarize_profiles(column_profiles(tables))


@reusable_result("anomalies")
def anomalies(tables: Tables) -> DataFrame:
    """Return one row per violated rule in `ANOMALY_RULES`. A missing column does not count as a violation."""
    anomaly_dfs = []
    for table_name, rules in ANOMALY_RULES.items():
        df = add_missing_columns(tables[table_name], layout.OLD_SCHEMAS[table_name])
        counts_df = sum_by(
            df,
            [],
            {f"rule_{index}": int_flag(rule[-1]) for index, rule in enumerate(rules)},
        )
        unpivot_expr = explode_rows(
            {
                "anomaly_type": literal(anomaly_type),
                "table_name": literal(table_name),
                "column_name": literal(column),
                "row_count": f"rule_{index}",
                "severity": literal(severity),
            }
            for index, (anomaly_type, column, severity, _) in enumerate(rules)
        )
        anomaly_dfs.append(counts_df.selectExpr(unpivot_expr))
    return union_all(anomaly_dfs).where("row_count > 0")


def build_anomaly_warnings(anomalies_df: DataFrame) -> list[str]:
    """Return a warning with the number of high-severity anomalies, if there are any."""
    high_severity_count = anomalies_df.where("severity = 'high'").count()
    return (
        [f"{high_severity_count} high-severity anomalies"]
        if high_severity_count
        else []
    )


def build_amount_overflow_warnings(profiles_df: DataFrame) -> list[str]:
    """Return a warning for each amount column with a value too large to sum in cents."""
    overflow_df = profiles_df.where(
        f"data_type = 'double' AND NOT ({fits_in_cents('min_value')} AND {fits_in_cents('max_value')})"
    )
    return [
        f"{table}.{column} has values of {MAX_AMOUNT:g} dollars or more in size, which sums leave out"
        for table, column in sorted(overflow_df.select(*profiling.COLUMN_KEY).collect())
    ]


def _find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find duplicate keys, casting the first key column to a string `record_id`. Rows are hashed to reduce shuffle."""
    id_column, *other_keys = keys
    digest_expr = row_digest(
        quote(column) for column in df.columns if column not in keys
    )
    hashed_df = df.where(f"{id_column} IS NOT NULL").select(
        *other_keys,
        *named_columns(record_id=f"string({id_column})", digest=digest_expr),
    )
    versions_df = hashed_df.groupBy("record_id", *other_keys, "digest").count()
    key_counts_df = versions_df.groupBy("record_id", *other_keys).agg(
        *named_columns(copies="sum(count)", versions="count(*)")
    )
    return key_counts_df.where("copies > 1")
