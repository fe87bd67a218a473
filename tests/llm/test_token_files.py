"""Test lossless round trips and random access for directly addressable codes and token files."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    load_sample_rows,
    sort_rows,
    reference_token_ids,
)
from twinledger.llm.addressable_codes import CodeReader, encode
from twinledger.llm.queries import token_file_round_trip
from twinledger.llm.token_files import TokenFile, read_token_files, write_token_files


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1)),
        max_size=40,
    ),
    st.data(),
)
def test_arbitrary_slices_round_trip(values, data):
    values *= data.draw(st.sampled_from([1, 64, 77]))
    reader = CodeReader(pa.BufferReader(encode(np.array(values, "<u4"))).read_at)
    start, stop = sorted(data.draw(st.integers(0, len(values))) for _ in range(2))
    assert reader.read(0, len(reader)).tolist() == values
    assert reader.read(start, stop).tolist() == values[start:stop]


def test_point_lookups_read_few_bytes_and_small_values_compress_well():
    values = np.minimum(np.random.default_rng(0).zipf(1.3, 200_000), 60_000).astype(
        "<u4"
    )
    encoded, read_sizes = encode(values), []

    def read_at(size: int, offset: int) -> bytes:
        read_sizes.append(size)
        return encoded[offset : offset + size]

    reader = CodeReader(read_at)
    for index in [0, 511, 512, 199_999, *np.flatnonzero(values == 60_000)[-20:]]:
        read_sizes.clear()
        assert reader.read(index, index + 1) == values[index]
        assert sum(read_sizes) < 500
    assert len(encoded) < len(values)
    with pytest.raises(IndexError):
        reader.read(200_000, 200_001)


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path):
    output_dir = tmp_path / "tokens [é 100%]"
    manifest_df = write_token_files(
        create_documents_df(spark, EDGE_CASE_ROWS), str(output_dir), tokens_per_file=50
    )
    stored_rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    ids_per_doc = [np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows]
    expected = [
        (doc_id, [*ids, 1])
        for (doc_id, _), ids in zip(
            EDGE_CASE_ROWS, reference_token_ids([t for _, t in EDGE_CASE_ROWS])
        )
    ]
    assert sort_rows(
        zip((row.doc_id for row in stored_rows), ids_per_doc)
    ) == sort_rows(expected)
    assert [row.doc_id for row in stored_rows] == [
        doc_id for doc_id, _ in sort_rows(expected)
    ]
    assert [row.start + row.n_tokens for row in stored_rows] == list(
        accumulate(map(len, ids_per_doc))
    )

    corpus_tokens = [token for ids in ids_per_doc for token in ids]
    for name, first_token, n_tokens in collect_sorted_rows(
        manifest_df, "file", "first_token", "n_tokens"
    ):
        file = TokenFile(pa.memory_map(str(output_dir / name)))
        assert [file[index] for index in range(0, len(file), 997)] == corpus_tokens[
            first_token : first_token + n_tokens : 997
        ]


def test_sample_corpus_checksums_match_reference(spark, sample_dir):
    rows = sorted(load_sample_rows())
    ids_per_doc = [
        np.array([*ids, 1], "<u4")
        for ids in reference_token_ids([text for _, text in rows])
    ]
    start_offsets = accumulate(map(len, ids_per_doc), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(ids))
        for (doc_id, _), start, ids in zip(rows, start_offsets, ids_per_doc)
    ]
    assert collect_sorted_rows(token_file_round_trip(spark, sample_dir)) == expected


def test_rejects_existing_output_and_truncated_file(spark, tmp_path):
    documents_df = create_documents_df(spark, [(1, "some words")])
    write_token_files(documents_df, str(tmp_path))
    with pytest.raises(FileExistsError):
        write_token_files(documents_df, str(tmp_path))
    with pytest.raises(ValueError, match="bytes instead of"):
        TokenFile(pa.BufferReader(next(tmp_path.glob("*.dac")).read_bytes()[:-1]))
