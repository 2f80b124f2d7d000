"""Tests for warehouse tables and scratch storage."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from reelwright.plans.ingest.loads import load_titles
from reelwright.schemas import LONG, TEXT, record
from reelwright.storage import files, scratch
from reelwright.storage.formats import CSV, JSON_LINES
from reelwright.storage.tables import KeyedTable
from reelwright.storage.warehouse import Warehouse
from tests.support import (
    get_physical_plan,
    stopped_while_writing,
    collect_sorted_tuples,
)

KEY_VALUE_SCHEMA = record(key=TEXT, value=LONG)


def pairs(spark, *rows):
    return spark.createDataFrame(rows, KEY_VALUE_SCHEMA).coalesce(1)


def test_append_preserves_history_and_is_idempotent_with_token(
    spark, warehouse, tmp_path
):
    pairs(spark, ("a", 1)).write.parquet(f"{tmp_path}/source")
    table = warehouse.table("pairs", KEY_VALUE_SCHEMA)
    assert table.read().schema == KEY_VALUE_SCHEMA and table.read().isEmpty()
    table.create(f"{tmp_path}/source")
    for _ in range(2):
        table.append(pairs(spark, ("b", 2)), token="first")
        table.create()
    assert collect_sorted_tuples(table.read_marked()) == [
        ("a", 1, False),
        ("b", 2, True),
    ]
    table.create(replace=True)
    assert table.read().isEmpty()
    assert spark.read.parquet(f"{tmp_path}/source").count() == 1


def test_uncommitted_write_is_not_visible(spark, warehouse):
    table = warehouse.table("pairs", KEY_VALUE_SCHEMA)
    table.replace(pairs(spark, ("a", 1)))
    for write in (table.append, table.replace):
        with stopped_while_writing("pairs"):
            write(pairs(spark, ("b", 2)))
        assert collect_sorted_tuples(table.read()) == [("a", 1)]
    table.replace(table.read().selectExpr("key", "value + 1 AS value"))
    assert collect_sorted_tuples(table.read()) == [("a", 2)]


def test_upsert_keeps_latest_value_across_resharding(
    spark, warehouse, tmp_path, monkeypatch
):
    pairs(spark, ("old", 0), ("a", 0), (None, 0)).write.parquet(f"{tmp_path}/source")
    table = warehouse.keyed_table("pairs", KEY_VALUE_SCHEMA, ["key"])
    table.create(f"{tmp_path}/source")
    for value, key in enumerate(["a", None, "b", "a", "a"], 1):
        if value == 4:
            monkeypatch.setattr(KeyedTable, "SHARD_BYTES", 1)
            monkeypatch.setattr(KeyedTable, "MAX_SHARDS", 16)
        table.upsert(pairs(spark, (key, value)))
    assert collect_sorted_tuples(table.read_marked()) == [
        (None, 2, True),
        ("a", 5, True),
        ("b", 3, True),
        ("old", 0, False),
    ]
    assert all(16 <= int(shard) < 32 for shard in table.versions.partitions("shard"))


def test_upsert_writes_only_affected_shards_and_read_needs_no_join(
    spark, warehouse, tmp_path
):
    rows = {f"k{i}": i for i in range(80)}
    pairs(spark, *rows.items()).write.parquet(f"{tmp_path}/source")
    table = warehouse.keyed_table("pairs", KEY_VALUE_SCHEMA, ["key"])
    table.create(f"{tmp_path}/source")
    table.upsert(pairs(spark, ("k1", -1)))
    (shard_path,) = table.versions.partitions("shard").values()
    shard_df = spark.read.parquet(shard_path)
    assert shard_df.count() < 20

    with stopped_while_writing("pairs"):
        table.upsert(pairs(spark, ("k2", -2)), deleted=pairs(spark, ("k1", None)))
    assert dict(table.read().collect()) == rows | {"k1": -1}
    table.upsert(pairs(spark), deleted=shard_df)
    deleted_keys = {row.key for row in shard_df.collect()}
    assert collect_sorted_tuples(table.read()) == sorted(
        (key, value) for key, value in rows.items() if key not in deleted_keys
    )
    assert not re.search("Join|Exchange", get_physical_plan(table.read()))


@pytest.mark.parametrize("file_format", [CSV, JSON_LINES], ids=["csv", "json"])
def test_round_trip_preserves_text(spark, warehouse, file_format):
    texts = [
        None,
        " a ",
        '"',
        '""',
        '"a"',
        "\\",
        '\\"',
        "a,b",
        "\r",
        "a\r\nb\n",
        "\n",
        "#",
        "\ufeffé🎬\u2028",
        "a\0b",
        "x" * 10**5,
    ]
    table = warehouse.table("texts", KEY_VALUE_SCHEMA, file_format)
    table.replace(pairs(spark, *((text, i) for i, text in enumerate(texts))))
    assert collect_sorted_tuples(table.read(), "value", "key") == list(enumerate(texts))


def test_scratch_tables_are_written_under_scratch_root(spark):
    file_path, *_ = scratch.materialize(spark.range(3)).inputFiles()
    assert scratch.get_scratch_root(spark).removeprefix("file:") in file_path


def test_scope_cleans_up_only_its_own_scratch_tables(spark, tmp_path):
    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scope(spark):
        scoped_path, *_ = scratch.materialize(spark.range(3)).inputFiles()
    files.remove_temporary_folder(spark, str(tmp_path))
    assert (
        not files.exists(spark, scoped_path)
        and unscoped_df.count() == 3
        and tmp_path.exists()
    )


def test_missing_input_dir_raises_without_creating_tables(spark, warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_titles(spark, tmp_path / "mistyped", warehouse.root)
    assert not list(tmp_path.iterdir())


def test_relative_warehouse_root_resolves_to_absolute_uri(spark):
    assert Warehouse(spark, "kept/").root == f"file:{Path.cwd()}/kept"


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(cluster_session)
