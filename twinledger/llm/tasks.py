"""Helpers for running Arrow and NumPy code on size-limited batches inside Spark tasks."""

from __future__ import annotations

import io
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from twinledger.sources.filesystem import Folder
from twinledger.sources.store import make_temp_path

# Intermediate arrays use roughly 20x the memory of the batch they are derived from.
MAX_BATCH_TEXT_BYTES = 2 << 20

Columns = Mapping[str, object]

_CONTEXTS_WITH_PACKAGE = weakref.WeakSet()
_PACKAGE_DISTRIBUTION_LOCK = threading.Lock()


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema_ddl: str,
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches; it must yield {name: values} matching `schema_ddl`."""
    distribute_package(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for result in func(batches):
            yield pa.RecordBatch.from_pydict(result, arrow_schema)
        # Release memory now: the Python worker outlives the task and may idle while the executor starts others.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema_ddl: str
) -> DataFrame:
    """Apply `func` to each batch from `split_text_batches`. The DataFrame must have a `text` column."""
    return map_partitions(
        df, lambda batches: map(func, split_text_batches(batches)), schema_ddl
    )


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches to at most `MAX_BATCH_TEXT_BYTES` of text each; an oversized text gets its own batch, unsplit."""
    for batch in batches:
        for start, stop in split_ranges_by_size(
            pc.binary_length(batch["text"]).to_numpy(), MAX_BATCH_TEXT_BYTES
        ):
            yield batch.slice(start, stop - start)


def split_ranges_by_size(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive (start, stop) ranges totalling at most `max_size` each; an oversized item gets its own range."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, stop
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the prefix sums of `sizes`: each item's start offset, followed by the last item's end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it does not need to be installed there."""
    sc = spark.sparkContext
    with _PACKAGE_DISTRIBUTION_LOCK:
        if sc in _CONTEXTS_WITH_PACKAGE:
            return
        package_path = Path(__file__).resolve().parents[1]
        # If the package is not a directory, it was loaded from an archive that spark-submit already distributes.
        if package_path.is_dir():
            zip_buffer = io.BytesIO()
            with zipfile.ZipFile(zip_buffer, "w") as zip_file:
                for source in package_path.rglob("*.py"):
                    zip_file.writestr(
                        source.relative_to(package_path.parent).as_posix(),
                        source.read_bytes(),
                    )
            folder = Folder(spark, make_temp_path(spark))
            file_name = f"{package_path.name}-{uuid.uuid4().hex}.zip"
            folder.write_bytes(file_name, zip_buffer.getvalue())
            sc.addPyFile(f"{folder.uri()}/{file_name}")
        _CONTEXTS_WITH_PACKAGE.add(sc)
