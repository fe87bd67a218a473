"""Build the report as a single JSON document of aggregated results, with a plain HTML view."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping
from datetime import datetime, timezone
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession

from twinledger import layout
from twinledger.jobs import (
    comparison,
    discrepancies,
    findings,
    intake,
    matching,
    profiling,
    statistics,
    tallies,
    validation,
)
from twinledger.operators.frames import create_literal_df
from twinledger.plans.html import render_report
from twinledger.session import run_concurrently
from twinledger.sources.store import Store
from twinledger.sources.tables import Source, Tables, open_tables

REPORT = "report"
JSON_FILE = "report_data.json"
HTML_FILE = "report.html"
# These sections have a row per file, year or state code, so their size depends on the data rather than the schema.
GROWING_SECTIONS = (
    "files",
    "halts",
    "yearly_trends",
    "condition_prevalence",
    "discrepancy_by_year",
    "discrepancy_by_field",
    "discrepancy_by_state",
)
SHOWN_ROWS = 1_000

_DETAIL_COLUMNS = (
    "subject string, check_name string, detail string, detail_value double, old_type string, new_type string, "
    "description string"
)


def publish_report(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write the report for the loaded tables, replacing any previous one, and return its summary metrics."""
    tables = open_tables(spark, source)
    store = Store(spark, output_dir)
    shared_results = [
        profiling.column_profiles,
        validation.validation_results,
        statistics.line_histogram,
    ]
    shared_results += [
        tallies.DIFF_AGGREGATORS_BY_PAIR[pair] for pair in tables.present_pairs()
    ]
    run_concurrently(spark, partial(tables.keep, store), shared_results)
    tables.keep(store, comparison.comparisons)
    summary_df = tables.keep(store, findings.headline)
    write_report(store, gather_sections(tables, store))
    return summary_df


def report_check_details(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish the report and return the description and details of every validation and comparison check.

    Each row holds one detail: a metric or, for a schema check, a column with its old and new type. A check
    without details produces one row with null detail fields.
    """
    store = Store(spark, output_dir)
    publish_report(spark, source, store.root.location)
    report = read_report(store)
    rows = (
        (
            check.get("table_pair", "validation"),
            check["check_name"],
            *detail,
            check["description"],
        )
        for check in report["validations"] + report.get("comparisons", [])
        for detail in list(_flatten_details(check["details"]))
        or [(None, None, None, None)]
    )
    return create_literal_df(spark, _DETAIL_COLUMNS, rows)


def gather_sections(tables: Tables, store: Store) -> dict[str, object]:
    """Build every report section the available tables support. A section's structure never depends on its size.

    Sections bounded by the schema are sorted lists of records. Spark writes each of the `GROWING_SECTIONS`
    in full as JSON Lines, and the report holds its `location`, `row_count` and `first_rows`.
    Sections that require a missing column are listed under `unavailable`, with the reason.
    """
    builders = _get_section_builders(tables)
    unavailable = {}

    def collect_section(name: str) -> list[dict] | dict | None:
        try:
            section_df = builders[name]()
        except AnalysisException as error:
            unavailable[name] = str(error).partition("\n")[0]
            return None
        if name not in GROWING_SECTIONS:
            return _collect_records(section_df.collect())
        stored_df = store.write(f"report_sections/{name}", section_df, "json")
        first_rows = _collect_records(
            stored_df.orderBy(*stored_df.columns).take(SHOWN_ROWS)
        )
        return {
            "location": store.folder(f"report_sections/{name}").location,
            "row_count": (
                len(first_rows) if len(first_rows) < SHOWN_ROWS else stored_df.count()
            ),
            "first_rows": first_rows,
        }

    for name in set(GROWING_SECTIONS) - set(builders):
        store.withdraw(f"report_sections/{name}")
    results = zip(builders, run_concurrently(tables.spark, collect_section, builders))
    sections = {name: content for name, content in results if content is not None}
    return sections | {"summary": sections["summary"][0], "unavailable": unavailable}


def write_report(store: Store, sections: Mapping[str, object]) -> str:
    """Write the sections as JSON and HTML, replacing any previous report, and return the report directory."""
    report = {
        "generated_at": datetime.now(timezone.utc).isoformat(timespec="seconds"),
        **sections,
    }
    file_contents = {
        JSON_FILE: json.dumps(report, indent=1, ensure_ascii=False),
        HTML_FILE: render_report(report),
    }
    return store.write_texts(REPORT, file_contents)


def read_report(store: Store) -> dict:
    """Read the current report's JSON data."""
    return json.loads(store.folder(REPORT).read_text(JSON_FILE))


def _collect_records(rows: list[Row]) -> list[dict]:
    sorted_rows = sorted(
        rows, key=lambda row: [(value is None, value) for value in row]
    )
    records = [row.asDict(recursive=True) for row in sorted_rows]
    for record in records:
        if "details" in record:
            record["details"] = json.loads(record["details"])
    return records


def _flatten_details(details: Mapping[str, object]) -> Iterator[tuple]:
    for name, value in details.items():
        if isinstance(value, Mapping):
            yield name.lower(), None, value["old_type"], value["new_type"]
        else:
            yield name, (
                float(value) if isinstance(value, int | float) else None
            ), None, None


def _get_section_builders(tables: Tables) -> dict[str, Callable[[], DataFrame]]:
    results = {
        "summary": findings.headline,
        "failed_validations": lambda tables: validation.validation_results(
            tables
        ).where("NOT passed"),
        "validations": validation.validation_results,
        "anomalies": profiling.anomalies,
        "tables": profiling.table_profiles,
        "profiles": profiling.column_profiles,
    }
    jobs = [
        statistics.claim_line_utilization,
        statistics.claim_line_histogram,
        statistics.yearly_trends,
        statistics.condition_prevalence,
        statistics.payment_distribution,
        statistics.payment_sample,
    ]
    if tables.stored(intake.inventory) is not None:
        results["files"] = intake.inventory
    if tables.stored(intake.file_checks) is not None:
        results["halts"] = intake.halts
    if tables.present_pairs():
        results |= {
            "match_rates": matching.match_summary,
            "comparisons": findings.explained_comparisons,
        }
    if layout.CLAIM_PAIR in tables.present_pairs():
        jobs.append(comparison.payment_mismatch_columns)
    if layout.SUMMARY_PAIR in tables.present_pairs():
        results["financial_divergence"] = findings.summary_divergence
        jobs += [
            findings.analysis_findings,
            findings.financial_impact_findings,
            discrepancies.discrepancy_by_year,
            discrepancies.discrepancy_by_field,
            discrepancies.discrepancy_by_state,
        ]
    builders = {name: partial(result, tables) for name, result in results.items()}
    return builders | {job.__name__: partial(job, tables.spark, tables) for job in jobs}
