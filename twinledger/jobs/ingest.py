"""Load delivered CSV lines into typed tables and quarantine malformed lines."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import product
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from twinledger import layout
from twinledger.functions.csv import parse_header
from twinledger.functions.sql import case_when, literal, named_columns
from twinledger.jobs.intake import FILE_KINDS, IS_CSV, notices
from twinledger.operators.csv_records import ParsedLines, parse_lines
from twinledger.operators.frames import union_all
from twinledger.session import run_concurrently
from twinledger.sources.store import Store
from twinledger.sources.tables import Source, Tables, open_tables

logger = logging.getLogger(__name__)

# Captures the year from a beneficiary summary file name.
FILE_NAME_YEAR_PATTERN = "DE1_0_([0-9]{4})_Beneficiary"
QUARANTINE_COLUMNS = ("delivery", "side", "file_id", "file_name", "line_id")


@dataclass(frozen=True)
class Feed:
    """Ingestion config for one file kind: target table and schema per side, and columns derived from the file name."""

    kind: str
    tables: Mapping[str, str]
    schemas: Mapping[str, StructType]
    from_name: Mapping[str, str] = field(default_factory=dict)

    def files(self, files_df: DataFrame) -> DataFrame:
        """Return this feed's files with their header `names` and a `skip_reason`, which is null for readable files."""
        skip_conditions = {
            "its name does not end in .csv": f"NOT {IS_CSV}",
            **{
                f"its name gives no {name}": f"{name} IS NULL"
                for name in self.from_name
            },
            "it has no readable header with DESYNPUF_ID": "NOT array_contains(names, 'DESYNPUF_ID')",
        }
        derived_columns = named_columns(
            names=parse_header("header_line"), **self.from_name
        )
        feed_files_df = files_df.where(FILE_KINDS[self.kind]).select(
            "file_id", "delivery", "side", "file_name", *derived_columns
        )
        return feed_files_df.select(
            "*", *named_columns(skip_reason=case_when(skip_conditions))
        )

    def parse(self, files_df: DataFrame, lines_df: DataFrame, side: str) -> ParsedLines:
        """Parse the lines of one side's readable files and validate them against that side's schema."""
        readable_files_df = self.files(files_df).where(
            f"skip_reason IS NULL AND side = {literal(side)}"
        )
        return parse_lines(lines_df, readable_files_df, self.schemas[side])


SUMMARY_FEED = Feed(
    kind="summary",
    tables=layout.SUMMARY_TABLES,
    schemas=dict.fromkeys(layout.SIDES, layout.SUMMARY_FILE_SCHEMA),
    from_name={
        "summary_year": f"try_cast(regexp_extract(file_name, {literal(FILE_NAME_YEAR_PATTERN)}, 1) AS INT)"
    },
)
CLAIM_FEED = Feed(
    kind="claim", tables=layout.CLAIM_TABLES, schemas=layout.CLAIM_SCHEMAS
)
FEEDS = (SUMMARY_FEED, CLAIM_FEED)


def ingest_beneficiary_files(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Load the yearly summary files into one table per side, taking the year from each file's name."""
    return _ingest(open_tables(spark, source), SUMMARY_FEED, Store(spark, output_dir))


def ingest_claim_files(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Load the claim files into one table per side. Old claim ids must be numeric but are returned as strings."""
    return _ingest(open_tables(spark, source), CLAIM_FEED, Store(spark, output_dir))


def rejected_line_reasons(spark: SparkSession, source: Source) -> DataFrame:
    """Count rejected lines by file and reason, with the first line id of each to help the sender fix its export."""
    tables = open_tables(spark, source)
    rejected_df = _union_rejected_lines(
        _parse_feeds(
            tables["delivery_files"], tables["delivery_lines"], FEEDS, layout.SIDES
        )
    )
    return rejected_df.groupBy("file_id", "file_name", "reason").agg(
        *named_columns(lines="count(*)", first_line_id="min(line_id)")
    )


def load_feeds(
    files_df: DataFrame,
    lines_df: DataFrame,
    feeds: Sequence[Feed],
    write_table: Callable[[str, DataFrame], DataFrame],
    sides: Sequence[str] = layout.SIDES,
    carried: Sequence[str] = (),
    quarantine: str = "quarantine",
) -> dict[str, DataFrame]:
    """Write a shared `quarantine` table, then a typed table per feed and side, passing through `carried` columns.

    Lines are validated only once, when building the quarantine; the typed tables get all remaining lines.
    Returns the written tables, read back and keyed by name.
    """
    parsed_by_table = _parse_feeds(files_df, lines_df, feeds, sides)
    rejected_df = write_table(quarantine, _union_rejected_lines(parsed_by_table))
    extra_columns = {
        feed.tables[side]: (*feed.from_name, *carried)
        for feed, side in product(feeds, sides)
    }

    def load_table(name: str) -> DataFrame:
        return write_table(
            name,
            parsed_by_table[name].accepted(*extra_columns[name], rejected=rejected_df),
        )

    return {
        **dict(
            zip(
                parsed_by_table,
                run_concurrently(files_df.sparkSession, load_table, parsed_by_table),
            )
        ),
        quarantine: rejected_df,
    }


def skipped_files(files_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return files that match a feed by name but cannot be loaded, with a `skip_reason` and a `warning`."""
    warning_expr = (
        "concat('skipped ', kind, ' file ', side, '/', file_name, ': ', skip_reason)"
    )
    return (
        _select_feed_files(files_df, feeds)
        .where("skip_reason IS NOT NULL")
        .select("*", *named_columns(warning=warning_expr))
    )


def describe_missing_feeds(
    files_df: DataFrame, feeds: Sequence[Feed], sides: Sequence[str] = layout.SIDES
) -> list[str]:
    """Return a message for each feed and side that has no readable file."""
    available_feeds = set(
        _select_feed_files(files_df, feeds)
        .where("skip_reason IS NULL")
        .select("kind", "side")
        .distinct()
        .collect()
    )
    missing_feeds = [
        (feed.kind, side)
        for feed, side in product(feeds, sides)
        if (feed.kind, side) not in available_feeds
    ]
    return [
        f"the {side} system has no readable {kind} file" for kind, side in missing_feeds
    ]


def _select_feed_files(files_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    columns = ["delivery", "side", "file_id", "file_name", "skip_reason"]
    return union_all(
        feed.files(files_df).select(*columns, *named_columns(kind=literal(feed.kind)))
        for feed in feeds
    )


def _parse_feeds(
    files_df: DataFrame,
    lines_df: DataFrame,
    feeds: Sequence[Feed],
    sides: Sequence[str],
) -> dict[str, ParsedLines]:
    def parse_feed(feed_and_side: tuple[Feed, str]) -> tuple[str, ParsedLines]:
        feed, side = feed_and_side
        return feed.tables[side], feed.parse(files_df, lines_df, side)

    return dict(
        run_concurrently(files_df.sparkSession, parse_feed, product(feeds, sides))
    )


def _union_rejected_lines(parsed_by_table: Mapping[str, ParsedLines]) -> DataFrame:
    return union_all(
        parsed_lines.rejected(*QUARANTINE_COLUMNS)
        for parsed_lines in parsed_by_table.values()
    )


def _ingest(tables: Tables, feed: Feed, store: Store) -> DataFrame:
    files_df = tables["delivery_files"]
    lines_df = tables["delivery_lines"]

    def load_tables() -> dict[str, DataFrame]:
        return load_feeds(
            files_df,
            lines_df,
            [feed],
            store.write,
            carried=["line_id"],
            quarantine=f"{feed.kind}_quarantine",
        )

    def audit_files() -> list[str]:
        name = f"skipped_{feed.kind}_files"
        return [
            *describe_missing_feeds(files_df, [feed]),
            *notices(store, name, store.write(name, skipped_files(files_df, [feed]))),
        ]

    loaded_tables, warnings = run_concurrently(
        tables.spark, call, [load_tables, audit_files]
    )
    for warning in warnings:
        logger.warning(warning)
    cast_exprs = [
        f"CAST({column.name} AS {column.dataType.simpleString()})"
        for column in feed.schemas["new"]
    ]
    return union_all(
        loaded_tables[name].selectExpr(
            "line_id", f"{literal(side)} AS side", *cast_exprs, *feed.from_name
        )
        for side, name in feed.tables.items()
    )
