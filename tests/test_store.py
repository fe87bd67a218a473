"""Tests that Store replaces tables atomically and never deletes files."""

from types import SimpleNamespace

import pytest

from tests.comparing import collect_sorted_rows
from twinledger import Store
from twinledger.operators.frames import create_literal_df
from twinledger.sources.store import MissingTableError


def test_write_can_overwrite_its_source_table(spark, tmp_path):
    store = Store(spark, tmp_path / "with {odd} [name]")
    store.write("numbers", store.write("numbers", spark.range(3)).where("id > 0"))
    assert collect_sorted_rows(store.read("numbers")) == [(1,), (2,)]


def test_failed_write_preserves_previous_version_and_unmanaged_files(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.write("numbers", spark.range(2))
    (tmp_path / "numbers" / "notes.txt").write_text("not the library's")
    with pytest.raises(Exception, match="disk on fire"):
        store.write(
            "numbers",
            spark.range(100).selectExpr(
                "if(id = 99, raise_error('disk on fire'), id) AS id"
            ),
        )
    assert store.read("numbers").count() == 2
    assert (
        store.write("numbers", spark.range(5)).count()
        == store.read("numbers").count()
        == 5
    )
    assert (tmp_path / "numbers" / "notes.txt").exists()


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingTableError, match="numbers"):
        Store(spark, tmp_path).read("numbers")


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        " a ",
        'q"q',
        '"',
        "a,b",
        "a\nb",
        "a\r\nb",
        "a\r",
        "\\",
        "#a",
        "\ta",
        "null",
        "😀",
        "text",
    ]
    texts += ["\ufeffa", "a\x00", "\x00", "\u2028", '""', "\n"]
    df = create_literal_df(
        spark,
        "text string, amount double",
        [(text, 9_999_999_999.99) for text in texts] + [(None, None)],
    )
    assert collect_sorted_rows(
        Store(spark, tmp_path).write("texts", df, "csv")
    ) == collect_sorted_rows(df)


def test_store_defaults_to_checkpoint_dir(spark):
    assert Store(spark).root.location.startswith(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_default_store_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        Store(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_withdraw_hides_table_until_rewritten_and_publish_refreshes_view(
    spark, tmp_path
):
    store = Store(spark, tmp_path / "with {odd} [name]")
    store.write("numbers", spark.range(2))
    store.withdraw("numbers")
    assert not store.has("numbers")
    for row_count in (3, 4):
        store.write("numbers", spark.range(row_count))
        store.publish("numbers", "shown")
        assert spark.table("shown.numbers").count() == row_count
