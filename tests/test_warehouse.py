"""Tests for transaction guarantees: atomicity, no lost updates and immutable files."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import at, populate_warehouse, make_df, tick, trade, collect_sorted
from tradekeel.plans.setup import init_warehouse
from tradekeel.schemas import LAYERS, PRICES, REGISTRY, TRADES, WAREHOUSE_TABLES
from tradekeel.scratch import materialize, scratch_scope, get_checkpoint_root
from tradekeel.sources.snapshot import Snapshot
from tradekeel.sources.warehouse import ConcurrentModificationError, Warehouse


def ids(rows):
    return [row_id for (row_id,) in collect_sorted(rows, "id")]


def replace_file(warehouse, source_file, rows):
    with warehouse.transaction() as txn:
        txn.delete(
            TRADES, make_df(warehouse.spark, "source_file string", [(source_file,)])
        )
        txn.append(TRADES, make_df(warehouse.spark, TRADES, rows))


def test_replace_by_key_removes_only_previous_rows_for_that_key(spark, warehouse):
    populate_warehouse(
        warehouse,
        {TRADES: [trade(1), trade(2, source_file="b.csv"), trade(3, source_file=None)]},
    )
    first_version = warehouse.current()
    replace_file(warehouse, "a.csv", [trade(4), trade(5)])
    replace_file(warehouse, "a.csv", [trade(6)])
    assert ids(Warehouse(spark, warehouse.folder.path).read(TRADES)) == [2, 3, 6]
    assert ids(first_version.read(TRADES)) == [1, 2, 3]
    assert list(map(ids, warehouse.current().changes(TRADES, since=1))) == [[6], [1]]
    assert list(map(ids, warehouse.current().changes(TRADES, since=2))) == [[6], [4, 5]]

    warehouse.compact(TRADES)
    assert ids(warehouse.read(TRADES)) == [2, 3, 6]
    assert len(warehouse.current().entry(TRADES).rows) == 1
    assert warehouse.current().changes(TRADES, since=2) is None


def test_failed_write_rolls_back_transaction(spark, warehouse):
    populate_warehouse(warehouse, {TRADES: [trade(1)]})
    failing_df = materialize(
        make_df(spark, PRICES, [tick(1, "10 10:00", 5)])
    ).selectExpr("* EXCEPT (source)", "raise_error('lost executor') AS source")
    with pytest.raises(
        Exception, match="lost executor"
    ), warehouse.transaction() as txn:
        txn.overwrite(TRADES, make_df(spark, TRADES, [trade(2)]))
        txn.append(PRICES, failing_df)
    assert ids(warehouse.read(TRADES)) == [1]
    assert warehouse.read(PRICES).isEmpty()


def test_concurrent_transactions_conflict_only_on_same_table(spark, warehouse):
    other_writer = Warehouse(spark, warehouse.folder.path)
    with warehouse.transaction() as txn:
        txn.append(TRADES, make_df(spark, TRADES, [trade(1)]))
        populate_warehouse(other_writer, {PRICES: [tick(7, "10 10:00", 5)]})
    with pytest.raises(ConcurrentModificationError), warehouse.transaction() as txn:
        txn.append(TRADES, make_df(spark, TRADES, [trade(2)]))
        populate_warehouse(other_writer, {TRADES: [trade(3)]})
    assert (ids(warehouse.read(TRADES)), ids(warehouse.read(PRICES))) == ([1, 3], [7])


def test_publish_does_not_overwrite_existing_file(warehouse):
    assert warehouse.folder.publish("note", "first")
    assert not warehouse.folder.publish("note", "second")
    assert warehouse.folder.read("note") == "first"


def test_ids_of_deleted_rows_are_not_reused(warehouse):
    populate_warehouse(warehouse, {TRADES: [trade(1), trade(40)]})
    with warehouse.transaction() as txn:
        assert txn.reserve_ids(TRADES, 10) == 41
    replace_file(warehouse, "a.csv", [])
    with warehouse.transaction() as txn:
        assert txn.reserve_ids(TRADES, 1) == 51


def test_sandbox_writes_do_not_modify_source(spark, warehouse):
    populate_warehouse(warehouse, {TRADES: [trade(1)]})
    snapshot = Snapshot(spark, warehouse.folder.path)
    sandbox = snapshot.sandbox(TRADES)
    replace_file(sandbox, "a.csv", [trade(2)])
    assert (ids(sandbox.read(TRADES)), ids(warehouse.read(TRADES))) == ([2], [1])
    assert snapshot.read_as_stored(TRADES).dtypes == list(TRADES.columns.items())


def test_materialize_writes_under_checkpoint_root(spark):
    root = get_checkpoint_root(spark).removeprefix("file:")
    assert all(root in file for file in materialize(spark.range(3)).inputFiles())


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    outer_df = materialize(spark.range(2))
    with pytest.raises(InterruptedError), scratch_scope(spark):
        scoped_files = materialize(outer_df).inputFiles()
        raise InterruptedError
    assert scoped_files and not any(
        Path(file.removeprefix("file:")).exists() for file in scoped_files
    )
    assert ids(materialize(outer_df)) == [0, 1]


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


def test_init_warehouse_is_idempotent_and_preserves_existing_data(
    spark, warehouse, tmp_path
):
    existing_entry = ("raw.trades", "side", "text", None, None)
    populate_warehouse(warehouse, {TRADES: [trade(1)], REGISTRY: [existing_entry]})
    first_version = init_warehouse(
        spark, warehouse.folder.path, at("01 00:00")
    ).current()
    second_version = init_warehouse(
        spark, warehouse.folder.path, at("02 00:00")
    ).current()
    assert second_version.number == first_version.number
    assert all(second_version.has(table) for table in WAREHOUSE_TABLES)
    assert all(Path(tmp_path, "warehouse", layer).is_dir() for layer in LAYERS)
    registry = collect_sorted(second_version.read(REGISTRY))
    assert len(registry) == 5 and existing_entry in registry
    assert ids(second_version.read(TRADES)) == [1]
