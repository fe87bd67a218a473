"""Execute pipeline steps under a run ID so that an interrupted run can be resumed."""

from __future__ import annotations

import logging
import time
from dataclasses import replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import UnknownException
from pyspark.sql import SparkSession

from twinledger import layout
from twinledger.functions.sql import quote
from twinledger.plans.journal import (
    FAILED,
    HALTED,
    SKIPPED,
    SUCCEEDED,
    Journal,
    RunSettings,
    StepOutcome,
)
from twinledger.plans.steps import STEPS, Halt, Skip, Work, open_deliveries
from twinledger.session import run_concurrently
from twinledger.sources.store import MissingTableError, Store
from twinledger.sources.tables import Tables

logger = logging.getLogger(__name__)

DEFAULT_RUN_ID = "main"
# Lost executors and flaky storage raise these errors; an invalid query plan or a missing table does not.
TRANSIENT_ERRORS = (Py4JJavaError, UnknownException, ConnectionError, TimeoutError)
RETRY_PAUSES_SECONDS = (2, 10)


class RunFailedError(RuntimeError):
    """Raised when a pipeline step fails."""


class Run:
    """A comparison run stored under `<output_dir>/<run_id>`. Create instances with `start` or `reopen`."""

    def __init__(self, store: Store, journal: Journal):
        self.store = store
        self.journal = journal
        self._tables: Tables | None = None

    @classmethod
    def start(
        cls,
        spark: SparkSession,
        output_dir: str,
        settings: RunSettings,
        run_id: str = DEFAULT_RUN_ID,
    ) -> Run:
        """Start a new run. Results are recomputed and replace those of any previous run with the same ID."""
        store = Store(spark, f"{output_dir}/{run_id}")
        journal = (
            _create_journal_for_reuse(store, settings)
            if settings.reuse_tables
            else Journal(settings)
        )
        run = cls(store, journal)
        if not settings.loads_files:
            for pair in layout.TABLE_PAIRS:
                if pair.old_table not in run.tables:
                    location = journal.settings.tables_dir or store.root.location
                    raise MissingTableError(
                        f"cannot skip loading: there is no table '{pair.old_table}' in {location}"
                    )
        journal.save(store)
        return run

    @classmethod
    def reopen(
        cls, spark: SparkSession, output_dir: str, run_id: str = DEFAULT_RUN_ID
    ) -> Run:
        """Load a stored run by ID and increment its attempt number."""
        store = Store(spark, f"{output_dir}/{run_id}")
        journal = Journal.load(store)
        journal.attempt += 1
        return cls(store, journal)

    @property
    def tables(self) -> Tables:
        """The run's input tables and the outputs of its finished steps."""
        if self._tables is None:
            self._tables = self._open_tables()
        return self._tables

    @property
    def status(self) -> str:
        """The run status: 'failed' or 'halted' if a step has that status, otherwise 'succeeded'."""
        return next(
            (step.status for step in self.journal.steps.values() if not step.finished),
            SUCCEEDED,
        )

    def execute(self, stop_after: str | None = None) -> Run:
        """Execute unfinished steps in order, up to and including `stop_after`, until one fails or halts."""
        step_names = list(STEPS)
        for name in step_names[
            : step_names.index(stop_after) + 1 if stop_after else None
        ]:
            previous_outcome = self.journal.steps.get(name)
            if previous_outcome is None or previous_outcome.status == FAILED:
                self.execute_step(name)
            if not self.journal.steps[name].finished:
                break
        return self

    def execute_step(self, name: str) -> Run:
        """Execute one step. All upstream steps must be finished; rerunning a step invalidates downstream steps."""
        upstream_steps = list(STEPS)[: list(STEPS).index(name)]
        for step in upstream_steps:
            if step not in self.journal.steps or not self.journal.steps[step].finished:
                raise RunFailedError(
                    f"step '{name}' cannot start before '{step}' has finished"
                )
        if name in self.journal.steps:
            self.journal.steps = {
                step: self.journal.steps[step] for step in upstream_steps
            }
            self.journal.save(self.store)
            self._tables = None
        outcome = self.journal.steps[name] = self._attempt(name)
        self.journal.save(self.store)
        for warning in outcome.warnings:
            logger.warning("%s: %s", name, warning)
        logger.info(
            "%s %s after %.1f s %s",
            name,
            outcome.status,
            outcome.seconds,
            outcome.reason,
        )
        return self

    def publish(self, database: str) -> None:
        """Publish each stored table under the stable name `<database>.<name>`. Withdrawn tables' views become empty."""
        spark = self.store.spark
        for name in self.journal.table_names():
            self.store.publish(name, database)
        for name in self.store.root.names():
            view = f"{quote(database)}.{quote(name)}"
            if not self.store.has(name) and spark.catalog.tableExists(view):
                null_exprs = (
                    f"CAST(NULL AS {dtype}) AS {quote(column)}"
                    for column, dtype in spark.table(view).dtypes
                )
                spark.sql(
                    f"CREATE OR REPLACE VIEW {view} AS SELECT {', '.join(null_exprs)} LIMIT 0"
                )

    def raise_if_failed(self) -> Run:
        """Raise `RunFailedError` if a step failed. A halt from an intake check does not count as a failure."""
        for name, step in self.journal.steps.items():
            if step.status == FAILED:
                raise RunFailedError(f"step '{name}' failed: {step.errors[-1]}")
        return self

    def _attempt(self, name: str) -> StepOutcome:
        outcome = StepOutcome(self.journal.attempt)
        start_time = time.monotonic()
        for retry_delay in (*RETRY_PAUSES_SECONDS, None):
            try:
                STEPS[name](Work(self.journal, self.tables, self.store, outcome))
                outcome.status = SUCCEEDED
            except (Skip, Halt) as exc:
                outcome.status, outcome.reason = (
                    SKIPPED if isinstance(exc, Skip) else HALTED
                ), str(exc)
            except Exception as error:
                logger.exception("step '%s' raised an error", name)
                outcome = StepOutcome(
                    outcome.attempt,
                    errors=[*outcome.errors, f"{type(error).__name__}: {error}"],
                )
                self._tables = None
                if retry_delay is not None and isinstance(error, TRANSIENT_ERRORS):
                    time.sleep(retry_delay)
                    continue
            break
        outcome.seconds = round(time.monotonic() - start_time, 1)
        return outcome

    def _open_tables(self) -> Tables:
        spark = self.store.spark
        settings = self.journal.settings
        stored_names = self.journal.table_names()
        tables = Tables(
            spark,
            frames=dict(
                zip(
                    stored_names, run_concurrently(spark, self.store.read, stored_names)
                )
            ),
        )
        for folder, names in (
            (settings.tables_dir, _get_loaded_table_names(settings)),
            (settings.notes_dir, ["impact_notes"]),
        ):
            input_tables = Tables(spark, folder)
            for name in names:
                if name in input_tables:
                    tables[name] = input_tables[name]
        open_deliveries(tables, self.journal)
        return tables


def _get_loaded_table_names(settings: RunSettings) -> list[str]:
    return [
        names[side]
        for names in (layout.SUMMARY_TABLES, layout.CLAIM_TABLES)
        for side in settings.sides
    ]


def _create_journal_for_reuse(store: Store, settings: RunSettings) -> Journal:
    """Create a journal that reuses any of the previous run's loaded tables that still exist."""
    if not Journal.is_stored(store):
        return Journal(settings)
    previous_journal = Journal.load(store)
    settings = replace(
        settings, notes_dir=settings.notes_dir or previous_journal.settings.notes_dir
    )
    if previous_journal.settings.tables_dir:
        return Journal(
            replace(
                settings,
                reuse_tables=False,
                tables_dir=previous_journal.settings.tables_dir,
            )
        )
    reusable_tables = {*_get_loaded_table_names(settings), "inventory"}.intersection(
        previous_journal.table_names()
    )
    return Journal(settings, reused_tables=sorted(filter(store.has, reusable_tables)))
