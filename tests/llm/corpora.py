"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from twinledger.llm.tokenizing import DEFAULT_TOKENIZER, tokenizer_file

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé qui ro sü ta ve wi xo zu".split()
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key row count copy removed lines fingerprint component kept length a.b".split()
)


def generate_text(seed: object, n_words: int) -> str:
    """Generate deterministic pseudo-random text that is unlikely to collide across seeds."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "one"),
    (5, "Two joined WORDS"),
    (6, "😀 ÉCOLE İstanbul ΟΔΟΣ é ́ 中文 a\x00b\x1cc\x85d <|endoftext|> it's"),
    (7, generate_text("repeated row", 40)),
    (7, generate_text("repeated row", 40)),
    (7, generate_text("same id", 40)),
    (None, generate_text("no id", 40)),
    (None, None),
    (-(2**63), "\n\nfirst\r\n\r\nfirst\r\n"),
    (2**63 - 1, "last of all"),
    (8, "x" * 70_000),
    (9, "\n".join(generate_text(line, 30) for line in range(1500))),
]


def create_documents_df(
    spark, rows: list[tuple], partitions: int = 3, id_name: str = "doc_id"
) -> DataFrame:
    schema = pa.schema({id_name: pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows or [(0, "")]], schema
    )
    return spark.createDataFrame(table).repartition(partitions).where(str(bool(rows)))


def with_clashing_columns(documents: DataFrame) -> DataFrame:
    return documents.selectExpr(
        "*",
        *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES),
        "map(1, 2) AS unhashable",
    )


def load_sample_rows(table: str = "documents", *columns: str) -> list[tuple]:
    """Load the given columns (default: `doc_id`, `text`) from a realistic sample table of about 1,000 rows."""
    arrow_table = pq.read_table(
        os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", f"{table}.parquet")
    )
    return list(
        zip(*(arrow_table[name].to_pylist() for name in columns or ("doc_id", "text")))
    )


def reference_token_ids(
    texts: list[str | None], name: str = DEFAULT_TOKENIZER
) -> list[list[int]]:
    """Return the expected token IDs by encoding each full text directly with the tokenizer."""
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def sort_rows(rows) -> list[tuple]:
    """Sort rows in the same order as `collect_sorted_rows`."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )
