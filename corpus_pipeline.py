"""Pipeline that turns raw documents into token ids packed into training sequences.

Each stage takes a Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve their input columns. See `twinledger.llm` for how null texts, null or
duplicate ids, extra columns and empty tables are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from twinledger import Store, Tables
from twinledger.llm import decontamination, line_dedup, packing, quality, simhash


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, repetitive, or mostly symbols or uppercase."""
    return quality.drop_low_quality(docs)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove blocks of lines that appear in an earlier document and recompute `n_chars`. No rows are dropped."""
    deduplicated_df = line_dedup.deduplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the earliest row of each near-duplicate cluster. Documents emptied by line dedup form one cluster."""
    return simhash.drop_near_duplicates(
        docs, simhash.SHINGLE_WORDS, simhash.MAX_DISTANCE
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap an item in the `benchmark` table."""
    return decontamination.drop_contaminated(docs, Tables(spark, sf_dir)["benchmark"])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return each chunk's token ids and position in a 2,048-token sequence."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table, writing each output to Parquet and reading it back for the next."""
    store = Store(spark, output_dir)
    docs = Tables(spark, sf_dir)["documents"]
    for name, stage in STAGES:
        docs = store.write(name, stage(spark, docs, sf_dir))
    return docs
