"""Run settings and the journal that tracks a run's progress."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from twinledger.sources.store import Store

SUCCEEDED = "succeeded"
SKIPPED = "skipped"
HALTED = "halted"
FAILED = "failed"
_NAME, _FILE = "journal", "journal.json"


@dataclass(frozen=True)
class RunSettings:
    """Run configuration. Set exactly one of `old_dir`, `deliveries_dir`, `tables_dir` and `reuse_tables`.

    Attributes:
        old_dir: Directory containing the old system's CSV files.
        new_dir: Directory containing the new system's CSV files. If omitted, only the old system is processed.
        deliveries_dir: Directory containing files already landed as `delivery_files` and `delivery_lines`.
        tables_dir: Directory containing the loaded Parquet tables. If set, loading is skipped.
        reuse_tables: Skip loading and reuse the tables from the previous run with the same ID.
        old_only: Ignore any data from the new system.
        notes_dir: Directory containing the `impact_notes` table, whose text is included in the report.
        checksums: Whether to write the SHA-256 inventory, the only operation that is sequential within a file.
        halt_if_empty: If no delivery passes the intake checks, halt the run and preserve the previous
            results instead of overwriting them with empty ones.
    """

    old_dir: str | None = None
    new_dir: str | None = None
    deliveries_dir: str | None = None
    tables_dir: str | None = None
    reuse_tables: bool = False
    old_only: bool = False
    notes_dir: str | None = None
    checksums: bool = True
    halt_if_empty: bool = False

    def __post_init__(self):
        if (
            sum(
                map(
                    bool,
                    (
                        self.old_dir,
                        self.deliveries_dir,
                        self.tables_dir,
                        self.reuse_tables,
                    ),
                )
            )
            != 1
        ):
            raise ValueError(
                "give exactly one of old_dir, deliveries_dir, tables_dir and reuse_tables"
            )
        if self.new_dir and not self.old_dir:
            raise ValueError("new_dir needs an old_dir to be compared with")

    @property
    def loads_files(self) -> bool:
        return bool(self.old_dir or self.deliveries_dir)

    @property
    def sides(self) -> tuple[str, ...]:
        """The systems included in the run."""
        return (
            ("old",)
            if self.old_only or (self.old_dir and not self.new_dir)
            else ("old", "new")
        )


@dataclass
class StepOutcome:
    """A step's final status, run attempt number and output tables."""

    attempt: int
    status: str = FAILED
    reason: str = ""
    seconds: float = 0.0
    tables: list[str] = field(default_factory=list)
    warnings: list[str] = field(default_factory=list)
    errors: list[str] = field(default_factory=list)

    @property
    def finished(self) -> bool:
        return self.status in (SUCCEEDED, SKIPPED)


@dataclass
class Journal:
    """Persisted run state. A step is recorded after its tables are fully written, and only recorded tables are read."""

    settings: RunSettings
    attempt: int = 1
    reused_tables: list[str] = field(default_factory=list)
    steps: dict[str, StepOutcome] = field(default_factory=dict)

    @staticmethod
    def is_stored(store: Store) -> bool:
        return store.has(_NAME)

    @classmethod
    def load(cls, store: Store) -> Journal:
        record = json.loads(store.folder(_NAME).read_text(_FILE))
        steps = {
            name: StepOutcome(**outcome) for name, outcome in record["steps"].items()
        }
        return cls(
            RunSettings(**record["settings"]),
            record["attempt"],
            record["reused_tables"],
            steps,
        )

    def save(self, store: Store) -> None:
        store.write_texts(_NAME, {_FILE: json.dumps(asdict(self), indent=2)})

    def written_in_attempt(self) -> dict[str, int]:
        """Map each output table of a finished step to the attempt that wrote it."""
        return {
            name: step.attempt
            for step in self.steps.values()
            if step.finished
            for name in step.tables
        }

    def table_names(self) -> list[str]:
        """Return the names of the stored tables that the run may read."""
        return [*self.reused_tables, *self.written_in_attempt()]
