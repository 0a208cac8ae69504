"""Test the store's guarantees: atomic commits, isolated working copies and rewriting only affected files."""

from __future__ import annotations

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import assert_rows, append_table_file
from tillwise.errors import (
    ConcurrentChangeError,
    DataQualityError,
    MissingTableError,
    TillwiseError,
)
from tillwise.operators.relational import matching
from tillwise.sources.schemas import PRODUCTS
from tillwise.sources.scratch import materialize, get_checkpoint_dir, create_local_table
from tillwise.sources.store import Store, register_views

COLUMNS = {"id": "bigint", "note": "string"}


def make_notes_df(spark, *rows):
    return create_local_table(spark, rows, COLUMNS).coalesce(1)


def test_missing_table_raises(spark, tmp_path):
    with pytest.raises(MissingTableError, match="fact_sales"):
        Store(spark, str(tmp_path)).read("fact_sales")


def test_failed_transaction_leaves_all_tables_unchanged(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with store.change() as txn:
        txn.replace("left", make_notes_df(spark, (1, "old")))
    with pytest.raises(ZeroDivisionError), store.change() as txn:
        txn.append("left", make_notes_df(spark, (2, "new")))
        txn.replace("right", make_notes_df(spark, (2, "new")))
        txn.marks["ratio"] = 1 / 0
    for snapshot in (store, Store(spark, str(tmp_path))):
        assert_rows(snapshot.read("left"), [(1, "old")])
        assert not snapshot.has("right") and not snapshot.marks


def test_readers_have_snapshot_isolation(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with store.change() as txn:
        txn.replace("notes", make_notes_df(spark, (1, "old")))
    snapshot_df = store.read("notes")
    snapshot_paths = store.paths("notes")
    with store.change() as txn:
        txn.replace("notes", make_notes_df(spark, (1, "new")))
    assert_rows(snapshot_df, [(1, "old")])
    assert_rows(store.read("notes"), [(1, "new")])
    assert store.superseded_paths() == snapshot_paths


def test_reopened_store_loads_latest_commit(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for version in range(1, 20):
        with store.change() as txn:
            txn.marks["number"] = version
        reopened = Store(spark, str(tmp_path))
        assert reopened.version == reopened.marks["number"] == version


def test_concurrent_write_is_rejected(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    first_writer.create_missing({"first": COLUMNS})
    with pytest.raises(ConcurrentChangeError):
        second_writer.create_missing({"second": COLUMNS})
    assert Store(spark, str(tmp_path)).has("first")


def test_append_rejects_schema_mismatch(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.create_missing({"notes": COLUMNS})
    with pytest.raises(DataQualityError), store.change() as txn:
        txn.append(
            "notes",
            create_local_table(
                spark, [("1", "text id")], {"id": "string", "note": "string"}
            ),
        )


def test_add_columns_defaults_to_null_and_is_idempotent(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with store.change() as txn:
        txn.replace("notes", make_notes_df(spark, (1, "old")))
    for _ in range(2):
        with store.change() as txn:
            txn.add_columns("notes", {"score": "double"})
    assert_rows(store.read("notes"), [(1, "old", None)])


@pytest.mark.parametrize("folder", ["plain", "with space and 100% odd é+"])
def test_upsert_rewrites_only_affected_files_and_preserves_source(
    spark, tmp_path, folder
):
    source = tmp_path / folder / "source"
    for first_id in (1, 3, 5):
        append_table_file(
            source,
            "dim_products",
            [(first_id, "Soap", "Bath", 1.0), (first_id + 1, "Towel", "Bath", 2.0)],
        )
    store = Store(spark, str(source)).working_copy(
        str(tmp_path / folder / "copy"), "dim_products"
    )

    for price in (7.0, 9.0):
        updates_df = create_local_table(
            spark,
            [(3, "Soap", "Bath", price), (8, "Mat", "Bath", price)],
            PRODUCTS.columns,
        )
        matched_df = matching(
            store.read_with_files("dim_products"), updates_df, "product_id"
        )
        with store.change() as txn:
            txn.upsert("dim_products", updates_df, "product_id", matched_df)

    prices_df = store.read("dim_products").select("product_id", "price")
    assert (
        dict(prices_df.collect())
        == {1: 1.0, 2: 2.0, 3: 9.0, 4: 2.0, 5: 1.0, 6: 2.0, 8: 9.0}
        and prices_df.count() == 7
    )
    shared_files = [
        Path(path).name for path in store.paths("dim_products") if "/source/" in path
    ]
    assert shared_files == ["part-000.parquet", "part-002.parquet"]
    assert Store(spark, str(source)).read("dim_products").filter("price > 2").isEmpty()
    assert all("/copy/" in path for path in store.superseded_paths())


def test_store_is_relocatable(spark, tmp_path):
    with Store(spark, str(tmp_path / "here")).change() as txn:
        txn.replace("notes", make_notes_df(spark, (1, "kept")))
    shutil.copytree(tmp_path / "here", tmp_path / "there")
    copied_store = Store(spark, str(tmp_path / "there"))
    assert all("/there/" in path for path in copied_store.paths("notes"))
    assert_rows(copied_store.read("notes"), [(1, "kept")])


def test_tables_can_be_queried_in_sql(spark, tmp_path):
    append_table_file(tmp_path, "dim_products", [(1, "Soap", "Bath", 1.0)])
    with Store(spark, str(tmp_path)).change() as txn:
        txn.replace("notes", make_notes_df(spark, (1, "lavender")))
    session = spark.newSession()
    assert register_views(session, str(tmp_path)) == ["dim_products", "notes"]
    joined_df = session.sql(
        "SELECT note, product_name FROM notes JOIN dim_products ON id = product_id"
    )
    assert_rows(joined_df, [("lavender", "Soap")])


def test_materialize_writes_to_checkpoint_dir(spark):
    (path,) = materialize(make_notes_df(spark, (1, "kept"))).inputFiles()
    assert get_checkpoint_dir(spark).removeprefix("file:") in path


@pytest.mark.parametrize(
    "master", ["yarn", "k8s://https://cluster.example", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(TillwiseError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)
