"""Every corpus query, and the pipeline, from tables in a folder: their columns, odd tables and planted cases."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    reference_token_ids,
    generate_text,
)
from twinledger import Store
from twinledger.llm import packing, queries
from twinledger.session import run_concurrently

PACKING_SCHEMA = "piece:int,start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint,offset:bigint"
EXPECTED_SCHEMAS = {
    queries.word_piece_counts: "n_words:bigint,n_tokens:bigint,n_unknown_words:bigint",
    queries.deduplicated_lines: "text:string,n_removed_lines:bigint,n_removed_chars:bigint",
    queries.simhash_components: "fingerprint:string,component_id:bigint",
    queries.packed_sequences: PACKING_SCHEMA,
    queries.token_file_round_trip: "start:bigint,n_tokens:bigint,ids_crc32:bigint",
    queries.personal_data_spans: (
        "n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint,base_sha256:string,spans:string"
    ),
    queries.secret_spans: "n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string,spans:string",
    queries.benchmark_contamination: "contaminated:boolean,first_item_id:bigint",
    queries.quality_verdicts: (
        "n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,"
        "base_failed:boolean,kept:boolean"
    ),
}
BENCHMARK_ITEM = generate_text("benchmark item", 25)


def write_corpus(folder, rows: list[tuple]) -> str:
    texts = [text.encode() if isinstance(text, str) else text for _, text in rows]
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array(texts, pa.binary()).view(pa.string()),
        "n_chars": pa.nulls(len(rows), pa.int64()),
        **{
            name: pa.array(["mine"] * len(rows), pa.string())
            for name in CONFLICTING_COLUMN_NAMES
        },
    }
    pq.write_table(pa.table(columns), folder / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [0], "text": [BENCHMARK_ITEM]}),
        folder / "benchmark.parquet",
    )
    return str(folder)


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None)], [*EDGE_CASE_ROWS, (10, b"made-up \xff\xfe damage")]],
    ids=len,
)
def test_every_query_has_its_columns_and_a_result_for_every_row(spark, tmp_path, rows):
    folder = write_corpus(tmp_path, rows)

    def check(query) -> None:
        result = query(spark, folder)
        assert result.schema.simpleString().startswith(
            f"struct<doc_id:bigint,{EXPECTED_SCHEMAS[query]}"
        )
        assert len(
            [row for row in result.collect() if not row.asDict().get("piece")]
        ) == len(rows), query.__name__

    run_concurrently(spark, check, EXPECTED_SCHEMAS)


def test_each_stage_removes_its_planted_case_and_clean_documents_stay(spark, tmp_path):
    passage = generate_text("passage", 60)
    long_line = generate_text("long line", 3000)
    rows = [
        (20, f"{generate_text(20, 40)}\n{passage}"),
        (21, f"{passage}\n{generate_text(21, 40)}"),
        (22, "buy now " * 50),
        (23, long_line),
        (24, f"{long_line} again"),
        (25, f"{generate_text(25, 30)} {BENCHMARK_ITEM} {generate_text(-25, 30)}"),
    ]
    output = str(tmp_path / "out")
    layout = corpus_pipeline.run(
        spark, write_corpus(tmp_path, [*EDGE_CASE_ROWS, *rows]), output
    )
    assert (
        layout.schema.simpleString()
        == f"struct<doc_id:bigint,{PACKING_SCHEMA},ids:binary>"
    )

    stages = [Store(spark, output).read(name) for name, _ in corpus_pipeline.STAGES]
    assert all(
        stage.columns == ["doc_id", "text", "n_chars", *CONFLICTING_COLUMN_NAMES]
        for stage in stages[:-1]
    )
    kept = [
        {doc_id for (doc_id,) in collect_sorted_rows(stage, "doc_id")}
        for stage in stages
    ]
    clean = {7, 9, 20, 21, 23, None}
    assert kept == [clean | {24, 25}, clean | {24, 25}, clean | {25}, clean, clean]
    assert collect_sorted_rows(stages[3].where("doc_id = 21"), "text", "n_chars") == [
        (generate_text(21, 40), len(generate_text(21, 40)))
    ]

    ((sequence_id, offset, length),) = collect_sorted_rows(
        layout.where("doc_id = 21"), "sequence_id", "offset", "length"
    )
    sequences = dict(
        collect_sorted_rows(packing.assemble_sequences(layout), "sequence_id", "ids")
    )
    sequence = np.frombuffer(sequences[sequence_id], "<u4")
    assert sequence[offset : offset + length].tolist() == [
        *reference_token_ids([generate_text(21, 40)])[0],
        packing.EOS_TOKEN_ID,
    ]


def test_the_pipeline_ends_well_when_nothing_is_kept(spark, tmp_path):
    layout = corpus_pipeline.run(spark, write_corpus(tmp_path, [(1, "too short")]))
    assert (layout.count(), layout.schema.simpleString()) == (
        0,
        f"struct<doc_id:bigint,{PACKING_SCHEMA},ids:binary>",
    )
