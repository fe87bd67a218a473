"""Test task size limits, skew handling and idempotent retries."""

import numpy as np
import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import create_documents_df, generate_text
from twinledger.llm.corpus import collect_bounded_sample
from twinledger.llm.files import published_file
from twinledger.llm.tasks import split_ranges_by_size
from twinledger.llm.token_files import write_token_files


def test_ranges_cover_all_items_and_only_single_item_ranges_exceed_limit():
    assert list(split_ranges_by_size(np.array([0, 4, 6, 1, 25, 0, 10]), 10)) == [
        (0, 3),
        (3, 4),
        (4, 5),
        (5, 7),
    ]
    assert list(split_ranges_by_size(np.array([], int), 10)) == []


def test_file_publishing_is_atomic_and_idempotent(tmp_path):
    with pytest.raises(ConnectionError), published_file(
        tmp_path.as_uri(), "part"
    ) as file:
        file.write(b"half")
        raise ConnectionError("the executor is lost")
    assert not (tmp_path / "part").exists()
    for _ in range(2):
        with published_file(tmp_path.as_uri(), "part") as file:
            file.write(b"whole")
    assert [file.read_bytes() for file in tmp_path.glob("[!.]*")] == [b"whole"]


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    rows = [(doc_id, generate_text(doc_id, 3)) for doc_id in range(500)]
    single_partition_sample, multi_partition_sample = (
        collect_bounded_sample(create_documents_df(spark, rows, partitions), 40)
        for partitions in (1, 7)
    )
    assert (
        single_partition_sample == multi_partition_sample
        and len(set(single_partition_sample)) == 40
    )


def test_heavily_duplicated_rows_are_distributed_across_write_tasks(spark, tmp_path):
    manifest_df = write_token_files(
        create_documents_df(spark, [(None, None)] * 800, partitions=8), str(tmp_path)
    )
    document_counts = [
        count for (count,) in collect_sorted_rows(manifest_df, "n_documents")
    ]
    assert sum(document_counts) == 800 and max(document_counts) <= 300
