"""Registry of a job's named input tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from twinledger import layout
from twinledger.operators.pairing import TablePair, PairSpec
from twinledger.session import run_concurrently
from twinledger.sources.filesystem import Folder, escape_glob
from twinledger.sources.store import MissingTableError, Store

# CSV tables are read with a header and schema inference, which lets comparisons detect type drift.
_READ_OPTIONS = {
    "parquet": {},
    "csv": {"header": True, "inferSchema": True, "escape": '"', "mode": "FAILFAST"},
}
# Lineage columns added by streaming ingestion; excluded from comparisons.
_STREAM_COLUMNS = {"batch_id", "file_id", "line_id"}


class Tables:
    """Resolves table names to the supplied DataFrames, falling back to `<folder>/<name>.parquet` or `.csv`.

    Jobs that share an instance reuse the cached key statistics of each table pair and every
    persisted `Result`. Create a new instance when the input changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        frames: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.old = SystemTables(self, "old")
        self.new = SystemTables(self, "new")
        self.systems = (self.old, self.new)
        self._folder = Folder(spark, folder) if folder else None
        self._frames = dict(frames or {})
        self._pairings: dict[PairSpec, TablePair] = {}

    def __contains__(self, name: str) -> bool:
        return name in self._frames or self._format_of(name) is not None

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._read(name)
        return self._frames[name]

    def __setitem__(self, name: str, df: DataFrame) -> None:
        self._frames[name] = df
        for pair in list(self._pairings):
            if name in (pair.old_table, pair.new_table):
                del self._pairings[pair]

    def names(self) -> set[str]:
        """Return the names of all available tables."""
        name_parts = (
            name.rpartition(".")
            for name in (self._folder.names() if self._folder else [])
        )
        return {
            *self._frames,
            *(stem for stem, _, extension in name_parts if extension in _READ_OPTIONS),
        }

    def keep(self, store: Store, result: Result) -> DataFrame:
        """Persist a result to the store and register the stored copy for reuse."""
        self[result.name] = store.write(result.name, result(self))
        return self[result.name]

    def stored(self, result: Result) -> DataFrame | None:
        """Return a persisted or supplied result, if any. Skips the input folder to avoid reading a stale file."""
        return self._frames.get(result.name)

    def system_tables(self) -> dict[str, DataFrame]:
        """Return both old-system tables and any available new-system tables."""
        optional_tables = {pair.new_table for pair in layout.TABLE_PAIRS}
        names = [
            name
            for name in layout.SYSTEM_TABLES
            if name not in optional_tables or name in self
        ]
        return dict(zip(names, run_concurrently(self.spark, self.__getitem__, names)))

    def present_pairs(
        self, pairs: Iterable[PairSpec] = layout.TABLE_PAIRS
    ) -> list[PairSpec]:
        """Return the table pairs whose new-system table exists."""
        return [pair for pair in pairs if pair.new_table in self]

    def comparable(
        self, pairs: Iterable[PairSpec] = layout.TABLE_PAIRS
    ) -> list[PairSpec]:
        """Return `present_pairs`, raising `MissingTableError` if there are none."""
        available_pairs = self.present_pairs(pairs)
        if not available_pairs:
            raise MissingTableError(
                "there is no table of the new system to compare with"
            )
        return available_pairs

    def pairing(self, pair: PairSpec) -> TablePair:
        """Return the cached `TablePair` for matching and comparison, creating it on first use."""
        if pair not in self._pairings:
            dfs = run_concurrently(
                self.spark, self.__getitem__, [pair.old_table, pair.new_table]
            )
            self._pairings.setdefault(
                pair,
                TablePair(*dfs, pair.keys, layout.OLD_SCHEMAS.get(pair.old_table, ())),
            )
        return self._pairings[pair]

    def _format_of(self, name: str) -> str | None:
        if self._folder is None:
            return None
        return next(
            (
                extension
                for extension in _READ_OPTIONS
                if self._folder.exists(f"{name}.{extension}")
            ),
            None,
        )

    def _read(self, name: str) -> DataFrame:
        file_format = self._format_of(name)
        if file_format is None:
            location_hint = f" in {self._folder.location}" if self._folder else ""
            raise MissingTableError(f"table '{name}' is missing{location_hint}")
        path = escape_glob(f"{self._folder.location}/{name}.{file_format}")
        df = self.spark.read.load(path, file_format, **_READ_OPTIONS[file_format])
        if name not in layout.SYSTEM_TABLES:
            return df
        if _STREAM_COLUMNS.issubset(df.columns):
            df = df.drop(*_STREAM_COLUMNS)
        # Tables loaded by other tools usually retain the uppercase column names from the file headers.
        renames = {
            column: column.lower() for column in df.columns if not column.islower()
        }
        return df.withColumnsRenamed(renames) if renames else df


@dataclass(frozen=True)
class SystemTables:
    """The summary and claim tables for one side, 'old' or 'new'."""

    tables: Tables
    side: str

    @property
    def summaries(self) -> DataFrame:
        return self.tables[layout.SUMMARY_TABLES[self.side]]

    @property
    def claims(self) -> DataFrame:
        return self.tables[layout.CLAIM_TABLES[self.side]]


@dataclass(frozen=True)
class Result:
    """A named table derived from the input tables. Calling it returns the stored copy, or builds it if absent."""

    name: str
    build: Callable[[Tables], DataFrame]

    def __call__(self, tables: Tables) -> DataFrame:
        stored_df = tables.stored(self)
        return self.build(tables) if stored_df is None else stored_df


def reusable_result(name: str) -> Callable[[Callable[[Tables], DataFrame]], Result]:
    """Return a decorator that wraps a DataFrame builder in a `Result` with the given name."""
    return partial(Result, name)


Source = str | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Resolve a job's source, either a folder of Parquet tables or an existing instance, to `Tables`."""
    return source if isinstance(source, Tables) else Tables(spark, source)
