"""Load landing folders of CSV files into the two raw tables used for ingestion.

`delivery_files` has one row per file with its header line; `delivery_lines` has one row per data line.
Raw bytes are preserved so that validation, checksums and quarantine operate on the data as delivered.
Files are read in parallel splits regardless of size.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from twinledger.functions.sql import literal, named_columns
from twinledger.operators.checksums import can_stream, compute_checksums_from_storage
from twinledger.operators.frames import create_literal_df, sum_by, union_all
from twinledger.operators.skew import broadcast_or_salted_join
from twinledger.sources.filesystem import Folder, escape_glob

_SPLIT_KEY = ["file_id", "split_start"]
_MAX_BROADCAST_SPLITS = 1_000_000
_IS_HIDDEN = "(left(file_name, 1) IN ('_', '.'))"
_BYTE_ORDER_MARK = "X'EFBBBF'"


def land_folders(
    spark: SparkSession,
    folders: Mapping[str, str],
    delivery: str,
    write_table: Callable[[str, DataFrame], DataFrame],
    compute_checksums: bool = False,
) -> None:
    """Load {side: folder} as one delivery, writing `delivery_files`, `landed_bytes` and `landed_splits`.

    Spark skips files whose names start with '_' or '.', so those are recorded in `hidden_files` instead.
    If `compute_checksums` is set and tasks can open the CSV files directly, also write `landed_checksums`.
    """
    all_files = _list_files(spark, folders)
    warning = (
        "concat('skipped ', side, '/', file_name, ': its name marks it as hidden')"
    )
    hidden_file_columns = named_columns(
        delivery=literal(delivery),
        side="side",
        file_name="file_name",
        size_bytes="size",
        warning=warning,
    )
    write_table(
        "hidden_files", all_files.where(_IS_HIDDEN).select(*hidden_file_columns)
    )
    visible_files = all_files.where(f"NOT {_IS_HIDDEN}")
    if compute_checksums and all(
        can_stream(Folder(spark, folder).uri()) for folder in folders.values()
    ):
        write_table(
            "landed_checksums",
            compute_checksums_from_storage(
                visible_files.where("endswith(file_name, '.csv')")
            ),
        )

    lines = union_all(
        _read_lines(spark, side, folder) for side, folder in folders.items()
    )
    lines_with_file_id = broadcast_or_salted_join(
        lines, visible_files.select("side", "uri_name", "file_id"), ["side", "uri_name"]
    )
    landed_bytes = write_table(
        "landed_bytes",
        lines_with_file_id.select(
            *_SPLIT_KEY, "position", "byte_count", "is_bad", "raw_line"
        ),
    )

    splits = landed_bytes.groupBy(*_SPLIT_KEY).agg(
        *named_columns(
            first_position="min(position)",
            line_count="count(*)",
            split_bytes="sum(byte_count)",
        ),
        *named_columns(
            bad_lines="count_if(is_bad)", first_is_bad="min_by(is_bad, position)"
        ),
    )
    lines_before = (
        "sum(line_count) OVER (PARTITION BY file_id ORDER BY split_start) - line_count"
    )
    splits = write_table(
        "landed_splits", splits.select("*", *named_columns(lines_before=lines_before))
    )

    headers = _assign_line_ids(landed_bytes.where("split_start = 0"), splits).where(
        "line_id = 1"
    )
    sizes = splits.groupBy("file_id").agg(*named_columns(bytes_read="sum(split_bytes)"))
    # The text reader strips a leading BOM (file size is 3 bytes above bytes_read) and does not report a
    # missing trailing newline (1 byte below). Recover both from the size difference.
    files = visible_files.join(headers, "file_id", "left").join(
        sizes, "file_id", "left"
    )
    columns = named_columns(
        delivery=literal(delivery),
        header_line=f"if(size - bytes_read >= 2, concat({_BYTE_ORDER_MARK}, raw_line), raw_line)",
        lacks_final_line_feed="coalesce(size - bytes_read IN (-1, 2), false)",
    )
    write_table(
        "delivery_files", files.select("file_id", "side", "file_name", *columns)
    )


def delivery_lines(landed_bytes: DataFrame, landed_splits: DataFrame) -> DataFrame:
    """Return the landed lines, excluding headers. `line_id` is the 1-based line number within the file."""
    return _assign_line_ids(landed_bytes, landed_splits).where("line_id > 1")


def get_landed_line_counts(landed_splits: DataFrame) -> DataFrame:
    """Return each file's total (`lines`) and invalid UTF-8 (`bad`) line counts at landing, excluding the header."""
    counts = {
        "lines": "line_count - int(split_start = 0)",
        "bad": "bad_lines - int(split_start = 0 AND first_is_bad)",
    }
    return sum_by(landed_splits, ["file_id"], counts)


def _list_files(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    rows = []
    for side, location in folders.items():
        folder = Folder(spark, location)
        if not folder.exists():
            raise FileNotFoundError(
                f"the {side} system's folder does not exist: {location}"
            )
        uri = folder.uri()
        for entry in folder.entries():
            if entry.is_file:
                rows.append(
                    (
                        len(rows) + 1,
                        side,
                        entry.name,
                        entry.uri_name,
                        f"{uri}/{quote(entry.name)}",
                        entry.size,
                    )
                )
    schema = "file_id bigint, side string, file_name string, uri_name string, uri string, size bigint"
    return create_literal_df(spark, schema, rows)


def _read_lines(spark: SparkSession, side: str, folder: str) -> DataFrame:
    return spark.read.text(
        escape_glob(str(folder)), lineSep="\n", pathGlobFilter="*.csv"
    ).select(
        *named_columns(
            side=literal(side),
            uri_name="_metadata.file_name",
            split_start="_metadata.file_block_start",
            position="monotonically_increasing_id()",
            byte_count="octet_length(value) + 1",
            is_bad="NOT is_valid_utf8(value)",
            raw_line="binary(value)",
        )
    )


def _assign_line_ids(landed_bytes: DataFrame, splits: DataFrame) -> DataFrame:
    return broadcast_or_salted_join(
        landed_bytes, splits, _SPLIT_KEY, max_broadcast_rows=_MAX_BROADCAST_SPLITS
    ).selectExpr(
        "lines_before + position - first_position + 1 AS line_id", "file_id", "raw_line"
    )
