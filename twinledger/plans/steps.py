"""Pipeline steps. Each step reads upstream tables and writes its own outputs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from operator import call

from pyspark.sql import DataFrame

from twinledger import layout
from twinledger.functions.sql import is_in
from twinledger.jobs import (
    comparison,
    discrepancies,
    ingest,
    intake,
    matching,
    profiling,
    statistics,
    tallies,
    validation,
)
from twinledger.operators.pairing import PairSpec
from twinledger.plans.exports import ANALYSIS_TABLES, export_tables
from twinledger.plans.journal import Journal, RunSettings, StepOutcome
from twinledger.plans.report import gather_sections, write_report
from twinledger.session import run_concurrently
from twinledger.sources import landing
from twinledger.sources.store import Store
from twinledger.sources.tables import Result, Tables

# Outputs of the match and compare steps for each table pair.
_MATCH_TABLES = {
    layout.SUMMARY_PAIR: (matching.beneficiary_matches,),
    layout.CLAIM_PAIR: (matching.claim_matches,),
}
_COMPARE_TABLES = {
    layout.SUMMARY_PAIR: (tallies.all_summary_tallies, discrepancies.pair_details),
    layout.CLAIM_PAIR: (tallies.all_claim_tallies,),
}


class Skip(Exception):
    """Raised when a step does not apply to this run."""


class Halt(Exception):
    """Raised when no delivery passes an intake check and `halt_if_empty` is set."""


@dataclass(frozen=True)
class Work:
    """Provides a step with its inputs and storage, and records its outcome."""

    journal: Journal
    tables: Tables
    store: Store
    outcome: StepOutcome

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table as an output of this step and return the DataFrame read back from storage."""
        self.tables[name] = self.store.write(name, df)
        self.outcome.tables.append(name)
        return self.tables[name]

    def keep(self, *chains: Sequence[Result]) -> None:
        """Materialize the chains concurrently, writing the results within each chain in order."""

        def materialize_chain(chain: Sequence[Result]) -> None:
            for result in chain:
                self.save(result.name, result(self.tables))

        run_concurrently(self.tables.spark, materialize_chain, chains)

    def withdraw(self, names: Iterable[str]) -> None:
        """Invalidate tables that this run skips, in case a previous run with the same ID wrote them."""
        for name in names:
            self.store.withdraw(name)

    def warn_of(self, name: str) -> None:
        """Record a stored table's halt reasons and warnings as step warnings."""
        self.warn(intake.notices(self.store, name, self.tables[name]))

    def halt_if_empty(self, valid_df: DataFrame, reason: str) -> None:
        if self.journal.settings.halt_if_empty and valid_df.isEmpty():
            raise Halt(reason)

    def warn(self, warnings: Iterable[str]) -> None:
        self.outcome.warnings.extend(warnings)


def open_deliveries(tables: Tables, journal: Journal) -> None:
    """Register `delivery_files` and `delivery_lines` from the input directory or landed data, if available."""
    input_tables = Tables(tables.spark, journal.settings.deliveries_dir)
    if "delivery_files" in input_tables:
        tables["delivery_files"] = input_tables["delivery_files"].where(
            is_in("side", journal.settings.sides)
        )
        tables["delivery_lines"] = input_tables["delivery_lines"]
    elif "landed_splits" in tables:
        tables["delivery_lines"] = landing.delivery_lines(
            tables["landed_bytes"], tables["landed_splits"]
        )


def receive(work: Work) -> None:
    """Land the input files, write their inventory and reject incomplete deliveries."""
    settings = _require_files(work)
    if settings.old_dir:
        folders = dict(zip(settings.sides, (settings.old_dir, settings.new_dir)))
        landing.land_folders(
            work.tables.spark, folders, settings.old_dir, work.save, settings.checksums
        )
        work.warn_of("hidden_files")
    open_deliveries(work.tables, work.journal)
    work.keep([intake.line_counts])
    work.keep(
        [intake.delivery_receipts], [intake.inventory] if settings.checksums else []
    )
    work.withdraw(
        name
        for name in (intake.inventory.name, "hidden_files")
        if name not in work.tables
    )
    work.warn_of(intake.delivery_receipts.name)
    complete_deliveries_df = intake.delivery_receipts(work.tables).where(
        "halt_reason IS NULL"
    )
    work.halt_if_empty(
        complete_deliveries_df, "no delivery has all of the old system's files"
    )


def schema_gate(work: Work) -> None:
    """Validate encodings and headers, and reject deliveries that contain an invalid file."""
    _require_files(work)
    work.keep([intake.file_checks])
    work.keep([intake.gate_summary], [intake.admitted_files])
    work.warn_of(intake.file_checks.name)
    work.halt_if_empty(
        intake.admitted_files(work.tables),
        "every complete delivery has an invalid file",
    )


def load(work: Work) -> None:
    """Load all accepted deliveries and quarantine malformed lines. Write empty tables if no delivery was accepted."""
    sides = _require_files(work).sides
    accepted_files_df = intake.admitted_files(work.tables)
    work.withdraw(
        feed.tables[side]
        for feed in ingest.FEEDS
        for side in layout.SIDES
        if side not in sides
    )
    ingest.load_feeds(
        accepted_files_df, work.tables["delivery_lines"], ingest.FEEDS, work.save, sides
    )
    work.save("skipped_files", ingest.skipped_files(accepted_files_df, ingest.FEEDS))
    work.warn(ingest.describe_missing_feeds(accepted_files_df, ingest.FEEDS, sides))
    work.warn_of("skipped_files")
    if quarantined_count := work.tables["quarantine"].count():
        work.warn([f"{quarantined_count} lines were quarantined"])


def profile(work: Work) -> None:
    """Profile the loaded tables and detect anomalies."""
    work.keep(
        [profiling.column_profiles, profiling.table_profiles],
        [profiling.anomalies],
        [statistics.line_histogram],
    )
    work.warn(profiling.build_anomaly_warnings(profiling.anomalies(work.tables)))
    work.warn(
        profiling.build_amount_overflow_warnings(profiling.column_profiles(work.tables))
    )


def validate(work: Work) -> None:
    """Run the consistency checks on the old system."""
    work.keep(validation.build_validation_outputs(work.tables, work.store))
    work.warn(
        validation.format_validation_warnings(
            validation.validation_results(work.tables)
        )
    )


def match(work: Work) -> None:
    """Classify every record as matched, old only or new only."""
    results = _resolve_available_results(work, _MATCH_TABLES, matching.match_summary)
    work.keep([matching.match_summary], *([result] for result in results))
    for totals in sorted(matching.match_summary(work.tables).collect()):
        work.warn(matching.build_match_warnings(totals.table_pair, totals.asDict()))


def compare(work: Work) -> None:
    """Aggregate each table pair's differences once and derive all comparison checks from the aggregates."""
    work.keep(
        *(
            [result]
            for result in _resolve_available_results(
                work, _COMPARE_TABLES, comparison.comparisons
            )
        )
    )
    work.keep([comparison.comparisons])


def report(work: Work) -> None:
    """Export the analysis tables and write the report."""
    analysis_dfs = {
        result.name: result(work.tables)
        for result in ANALYSIS_TABLES
        if result.name in work.tables
    }
    tasks = [
        partial(export_tables, work.store, analysis_dfs),
        partial(gather_sections, work.tables, work.store),
    ]
    exports, sections = run_concurrently(work.tables.spark, call, tasks)
    locations = [
        {
            "table_name": e.table_name,
            "file_format": e.file_format,
            "location": e.location,
        }
        for e in exports
    ]
    write_report(
        work.store, sections | {"exports": locations, "run": asdict(work.journal)}
    )


STEPS: dict[str, Callable[[Work], None]] = {
    step.__name__: step
    for step in (receive, schema_gate, load, profile, validate, match, compare, report)
}


def _require_files(work: Work) -> RunSettings:
    if not work.journal.settings.loads_files:
        raise Skip("the run uses tables that were loaded earlier")
    return work.journal.settings


def _resolve_available_results(
    work: Work,
    results_by_pair: Mapping[PairSpec, Sequence[Result]],
    combined_result: Result,
) -> list[Result]:
    """Return results for pairs with a new table. Invalidate the rest, plus `combined_result` if no pair has one."""
    missing_pairs = [
        pair for pair in results_by_pair if pair.new_table not in work.tables
    ]
    work.withdraw(
        result.name for pair in missing_pairs for result in results_by_pair[pair]
    )
    if len(missing_pairs) == len(results_by_pair):
        work.withdraw([combined_result.name])
        raise Skip("there is no data of the new system")
    work.warn(
        f"{pair.name} is skipped: {pair.new_table} is missing" for pair in missing_pairs
    )
    return [
        result
        for pair, results in results_by_pair.items()
        if pair not in missing_pairs
        for result in results
    ]
