"""Queries that run each corpus operator with production settings on a full table in a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, expr

from twinledger.llm import (
    credentials,
    decontamination,
    line_dedup,
    packing,
    personal_data,
    quality,
    simhash,
    token_counts,
    token_files,
    warc,
)
from twinledger.llm.spans import summarize_spans
from twinledger.sources.store import make_temp_path
from twinledger.sources.tables import Source, open_tables


def word_piece_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the words and word pieces in each document, for budgeting a training run."""
    return token_counts.count_tokens(_load_documents(spark, source))


def deduplicated_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Remove blocks of lines that occur in an earlier document, and report the amount removed per document."""
    return line_dedup.line_dedup_report(_load_documents(spark, source))


def simhash_components(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(_load_documents(spark, source))
    return groups.withColumn(
        "fingerprint", expr("lpad(lower(hex(fingerprint)), 16, '0')")
    )


def packed_sequences(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document chunk's position in the packed 2,048-token sequences, with a checksum of its token ids."""
    return packing.packing_layout(_load_documents(spark, source))


def token_file_round_trip(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, read them back, and return each one's location, length and checksum."""
    output_path = output_dir or make_temp_path(spark)
    token_files.write_token_files(_load_documents(spark, source), output_path)
    return (
        token_files.read_token_files(spark, output_path)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def warc_round_trip(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read back and verify them, and return each record's metadata."""
    output_path = output_dir or make_temp_path(spark)
    warc.write_archives(open_tables(spark, source)["pages"], output_path)
    records = warc.read_archives(spark, output_path)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def personal_data_spans(spark: SparkSession, source: Source) -> DataFrame:
    """Return the PII spans in each document, with counts of the regex matches."""
    return summarize_spans(
        personal_data.find_personal_data(_load_documents(spark, source)),
        personal_data.PATTERN_KINDS,
    )


def secret_spans(spark: SparkSession, source: Source) -> DataFrame:
    """Return the credential spans in each document, with counts of the regex matches."""
    return summarize_spans(
        credentials.find_secrets(_load_documents(spark, source)),
        credentials.PATTERN_KINDS,
    )


def benchmark_contamination(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether each document overlaps the `benchmark` table, and how many benchmark items it matches."""
    tables = open_tables(spark, source)
    return decontamination.contamination_report(
        tables["documents"], tables["benchmark"]
    )


def quality_verdicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    return quality.quality_signals(_load_documents(spark, source))


def _load_documents(spark: SparkSession, source: Source) -> DataFrame:
    return open_tables(spark, source)["documents"]
