"""Validate an old claims system and compare a new one with it."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from dataclasses import fields
from pathlib import Path

from pyspark.sql import DataFrame

from twinledger.catalog import discover_jobs
from twinledger.jobs import analyst, comparison
from twinledger.operators.pairing import PairSpec
from twinledger.plans.journal import FAILED, HALTED, SUCCEEDED, RunSettings
from twinledger.plans.report import REPORT
from twinledger.plans.run import DEFAULT_RUN_ID, Run, RunFailedError
from twinledger.plans.steps import STEPS
from twinledger.session import build_session
from twinledger.sources.store import MissingTableError, Store
from twinledger.sources.tables import Source, Tables

EXIT_CODES = {SUCCEEDED: 0, FAILED: 1, HALTED: 3}
SHOWN_ROWS = 50


def main(arguments: Sequence[str] | None = None) -> int:
    """Carry out a command and return its exit code."""
    options = _parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("twinledger").setLevel(logging.INFO)
    try:
        return options.command(options)
    except (MissingTableError, RunFailedError, ValueError) as error:
        print(f"error: {error}", file=sys.stderr)
        return EXIT_CODES[FAILED]


def _run(options: argparse.Namespace) -> int:
    """Run the comparison from the start."""
    settings = RunSettings(
        **{field.name: getattr(options, field.name) for field in fields(RunSettings)}
    )
    run = Run.start(build_session(), options.output, settings, options.run_id)
    return _finalize_run(run.execute(options.stop_after), options.database)


def _resume(options: argparse.Namespace) -> int:
    """Go on with a stored run, or do just one of its steps."""
    run = Run.reopen(build_session(), options.output, options.run_id)
    return _finalize_run(
        run.execute_step(options.step) if options.step else run.execute(),
        options.database,
    )


def _jobs(options: argparse.Namespace) -> int:
    """List the jobs."""
    print(
        "\n".join(
            f"{name}: {inspect.getdoc(job).splitlines()[0]}"
            for name, job in discover_jobs().items()
        )
    )
    return 0


def _job(options: argparse.Namespace) -> int:
    """Run one job and show its first rows."""
    spark = build_session()
    job = discover_jobs().get(options.name)
    if job is None:
        raise ValueError(
            f"there is no job '{options.name}'; the command 'jobs' lists them"
        )
    parameters = inspect.signature(job).parameters
    if "data_dir" in parameters and not options.tables:
        raise ValueError(f"'{options.name}' reads a folder of tables; give --tables")
    result = job(
        spark,
        _resolve_source(options),
        **({"output_dir": options.output} if "output_dir" in parameters else {}),
    )
    if options.output:
        store = Store(spark, options.output)
        name = f"results/{options.name}"
        result = store.write(name, result)
        print(f"stored in {store.folder(name).location}")
    return _show(result)


def _sql(options: argparse.Namespace) -> int:
    """Show the first rows of a read-only SQL statement."""
    result = analyst.adhoc_sql_preview(
        build_session(), _resolve_source(options), options.statement
    )
    if result.columns == ["error"]:
        raise ValueError(result.first().error)
    return _show(result)


def _ask(options: argparse.Namespace) -> int:
    """Answer a question about the comparison."""
    spark = build_session()
    source = _resolve_source(options)
    answer = analyst.answer_data_question(
        spark, source, options.question, output_dir=options.answers
    ).collect()
    context = (
        [answer[0].finding, answer[0].statement]
        if answer
        else ["The statement found no rows."]
    )
    print(*filter(None, [*context, *(row.answer for row in answer)]), sep="\n")
    return 0


def _diff(options: argparse.Namespace) -> int:
    """Compare any pairs of Parquet or CSV tables, described in a JSON file."""
    spark = build_session()
    tables = Tables(spark, options.tables)
    store = Store(spark, options.output)
    pairs = [
        PairSpec.from_config(pair) for pair in json.loads(options.config.read_text())
    ]
    for pair in tables.comparable(pairs):
        store.write(f"findings/{pair.name}", comparison.record_findings(tables, pair))
    return _show(
        comparison.compare_systems(spark, tables, options.output, pairs).where(
            "NOT metric_value <=> 0"
        )
    )


def _resolve_source(options: argparse.Namespace) -> Source:
    return (
        options.tables
        or Run.reopen(build_session(), options.from_run, options.run_id).tables
    )


def _show(result: DataFrame) -> int:
    result.show(SHOWN_ROWS, truncate=False)
    return 0


def _finalize_run(run: Run, database: str | None) -> int:
    if database:
        run.publish(database)
    for name, step in run.journal.steps.items():
        note = step.errors[-1].splitlines()[0] if step.status == FAILED else step.reason
        print(
            f"{name:<12} {step.status:<10} {step.seconds:>7.1f} s {len(step.warnings):>3} warnings  {note}".rstrip()
        )
    if run.status == SUCCEEDED and "report" in run.journal.steps:
        print(f"report: {run.store.folder(REPORT).location}")
    return EXIT_CODES[run.status]


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="twinledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def command(action) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(command=action)
        return subparser

    run, resume, _, job, sql, ask, diff = map(
        command, (_run, _resume, _jobs, _job, _sql, _ask, _diff)
    )

    data = run.add_mutually_exclusive_group(required=True)
    data.add_argument(
        "--old", dest="old_dir", help="folder with the old system's CSV files"
    )
    data.add_argument(
        "--deliveries",
        dest="deliveries_dir",
        help="folder with delivery_files and delivery_lines",
    )
    data.add_argument(
        "--tables",
        dest="tables_dir",
        help="folder with loaded Parquet tables; skips loading",
    )
    data.add_argument(
        "--reuse-tables",
        action="store_true",
        help="use the tables that this run id loaded before",
    )
    run.add_argument(
        "--new", dest="new_dir", help="folder with the new system's CSV files"
    )
    run.add_argument("--old-only", action="store_true", help="ignore the new system")
    run.add_argument(
        "--notes", dest="notes_dir", help="folder with the table impact_notes"
    )
    run.add_argument(
        "--no-checksums",
        dest="checksums",
        action="store_false",
        help="keep no SHA-256 inventory",
    )
    run.add_argument(
        "--halt-if-empty",
        action="store_true",
        help="halt if the gates let no delivery through",
    )
    run.add_argument("--stop-after", choices=STEPS, help="the last step to do for now")
    resume.add_argument("--step", choices=STEPS, help="do only this step")
    for runner in (run, resume):
        runner.add_argument(
            "--database",
            help="offer the run's tables as views in this database of the catalog",
        )

    job.add_argument("name")
    job.add_argument(
        "--output", help="folder for the whole result and for what the job stores"
    )
    sql.add_argument("statement")
    ask.add_argument("question")
    ask.add_argument(
        "--answers", metavar="OUTPUT", help="output folder of the job stock_answers"
    )
    diff.add_argument(
        "--config", type=Path, required=True, help="JSON list of table pairs"
    )
    diff.add_argument(
        "--tables", required=True, help="folder with <name>.parquet or <name>.csv"
    )

    for reader in (job, sql, ask):
        source = reader.add_mutually_exclusive_group(required=True)
        source.add_argument("--tables", help="folder with the Parquet tables")
        source.add_argument(
            "--from-run",
            metavar="OUTPUT",
            help="output folder of a run whose tables to use",
        )
    for writer in (run, resume, diff):
        writer.add_argument("--output", required=True, help="folder for the results")
    for subparser in (run, resume, job, sql, ask):
        subparser.add_argument(
            "--run-id",
            default=DEFAULT_RUN_ID,
            help="name of the run within the output folder",
        )
    return parser
