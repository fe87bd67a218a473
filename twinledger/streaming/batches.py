"""Streaming sources and idempotent sinks with exactly-once semantics across restarts."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from twinledger.functions.sql import named_columns
from twinledger.operators.frames import create_literal_df, sum_by, union_all
from twinledger.sources.filesystem import escape_glob
from twinledger.sources.store import Store

Trigger = Mapping[str, object]
UNTIL_CAUGHT_UP: Trigger = {"availableNow": True}
MAX_FILES_PER_BATCH = 1_000
BATCHES_PER_SNAPSHOT = 20
_PARTITION = "batch_id="


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: StructType,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Read the Parquet table `<folder>/<name>.parquet` as a stream with an explicit schema."""
    # The file source requires a directory or a glob; a glob also matches a single-file table.
    pattern = f"{escape_glob(str(folder))}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(pattern)
    )


def start_stream(
    stream: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, int], object],
    trigger: Trigger,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a `foreachBatch` query, checkpointing offsets and state in the store alongside the results."""
    return (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", (store.root / "progress" / name).location)
        .trigger(**trigger)
        .start()
    )


class BatchTable:
    """A plain Parquet table `<name>.parquet`, partitioned by `batch_id` and readable by any Spark job.

    Each partition is written to a hidden staging directory and then renamed, so it is committed atomically
    and exactly once. Like Spark's streaming checkpoints, this requires storage with atomic renames.
    """

    def __init__(self, store: Store, name: str):
        self._folder = store.root / f"{name}.parquet"

    def put(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write a batch's partition, unless it is already committed (a replay), and return the stored rows."""
        if self._folder.exists(f"{_PARTITION}{batch_id}"):
            # Force evaluation: Spark only commits a batch's state when its rows are computed.
            rows.write.format("noop").mode("append").save()
        else:
            staging_dir = f"_draft-{uuid.uuid4().hex}"
            rows.write.parquet(
                (self._folder / staging_dir).location, compression="zstd"
            )
            self._folder.rename(staging_dir, f"{_PARTITION}{batch_id}")
        return self.read([batch_id], rows.schema.toDDL())

    def read(self, batch_ids: Iterable[int], schema: str) -> DataFrame:
        """Read only the partitions of the given batches. Negative batch IDs are ignored."""
        paths = [
            escape_glob((self._folder / f"{_PARTITION}{batch_id}").location)
            for batch_id in batch_ids
            if batch_id >= 0
        ]
        spark = self._folder.spark
        return (
            spark.read.load(paths, "parquet", schema)
            if paths
            else create_literal_df(spark, schema, [])
        )

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or -1 if there is none."""
        partitions = (
            name for name in self._folder.names() if name.startswith(_PARTITION)
        )
        return max(
            (int(name.removeprefix(_PARTITION)) for name in partitions), default=-1
        )


class RunningTotals:
    """Running totals per group. Each batch writes a full snapshot of the previous totals plus its increments."""

    def __init__(self, store: Store, name: str, group_schema: str, measure_schema: str):
        """`group_schema` and `measure_schema` are DDL strings, e.g. 'day date' and 'messages bigint'."""
        self._snapshots = BatchTable(store, name)
        self._columns = f"{group_schema}, {measure_schema}"
        self._groups, self._measures = (
            StructType.fromDDL(ddl).names for ddl in (group_schema, measure_schema)
        )

    def add(self, batch_id: int, increments: DataFrame) -> None:
        """Write the updated totals for a batch. Measures missing from `increments` count as 0."""
        previous_totals = self._snapshots.read([batch_id - 1], self._columns)
        self._snapshots.put(
            batch_id,
            sum_by(
                union_all([previous_totals, increments]), self._groups, self._measures
            ),
        )

    def read(self) -> DataFrame:
        return self._snapshots.read([self._snapshots.last_batch()], self._columns)


class LatestRows:
    """A merge-on-read table of the latest row per key, for when there are too many keys to snapshot every batch.

    Each batch writes only its updates, which are compacted into a snapshot every `BATCHES_PER_SNAPSHOT` batches.
    A read therefore merges one snapshot and a bounded number of updates, however long the stream has run.
    """

    def __init__(self, store: Store, name: str, keys: str, values: str):
        self._updates = BatchTable(store, f"{name}_updates")
        self._snapshots = BatchTable(store, f"{name}_snapshots")
        self._columns = f"{keys}, {values}, updated_in bigint"
        self._keys, self._values = (
            StructType.fromDDL(ddl).names for ddl in (keys, values)
        )

    def update(self, batch_id: int, rows: DataFrame) -> None:
        self._updates.put(batch_id, rows.selectExpr("*", f"{batch_id}L AS updated_in"))
        if (batch_id + 1) % BATCHES_PER_SNAPSHOT == 0:
            self._snapshots.put(
                batch_id, self._fold(batch_id - BATCHES_PER_SNAPSHOT, batch_id)
            )

    def read(self) -> DataFrame:
        return self._fold(
            self._snapshots.last_batch(), self._updates.last_batch()
        ).drop("updated_in")

    def _fold(self, snapshot_batch_id: int, last_batch_id: int) -> DataFrame:
        updates = self._updates.read(
            range(snapshot_batch_id + 1, last_batch_id + 1), self._columns
        )
        latest_exprs = {
            name: f"max_by({name}, updated_in)"
            for name in [*self._values, "updated_in"]
        }
        return (
            self._snapshots.read([snapshot_batch_id], self._columns)
            .union(updates)
            .groupBy(*self._keys)
            .agg(*named_columns(**latest_exprs))
        )
