"""Undoing loads of several tables, and finding the folders they leave.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from lendstar.plans import jobs
from lendstar.sources import schemas
from lendstar.sources.store import Store
from lendstar.sources.workspace import new_workspace, run_id

JUNE = dt.datetime(2024, 6, 1, 11, 30)


def _stores(spark):
    base, tag = new_workspace(spark, "versions"), run_id("versions").replace("-", "_")
    return Store(spark, f"ops_{tag}", f"{base}/ops").ensure(), Store(spark, f"dw_{tag}", f"{base}/dw")


def _fill(ops: Store, orders: list[tuple]) -> None:
    """One customer and merchant; orders are (order_id, customer_id, order_date), each with a plan."""
    def put(name, rows):
        ops.replace(name, ops.spark.createDataFrame(rows, schemas.OPERATIONAL[name]))

    put("customers", [(1, f"A{len(orders)}", "Giza", "1", D("1.00"), dt.datetime(2024, 1, 1))])
    put("merchants", [(1, "Shop", "Retail", D("3.50"))])
    put("purchases", [(i, c, 1, D("5.00"), at, JUNE) for i, c, at in orders])
    put("payment_plans", [(100 + i, i, 3, D("5.00"), JUNE) for i, _, _ in orders])


def _contents(dw: Store) -> dict:
    return {name: sorted(map(str, dw.table(name).collect())) for name in jobs.WAREHOUSE}


@pytest.fixture
def loaded(spark):
    """A warehouse of two orders, one without a date, and its contents before and after a load of two more."""
    ops, dw = _stores(spark)
    first = [(1, 1, JUNE), (2, 1, None)]
    _fill(ops, first)
    jobs.build_warehouse(ops, dw)
    before = _contents(dw)
    _fill(ops, [*first, (3, 1, JUNE), (4, 1, dt.datetime(2024, 3, 1))])
    jobs.incremental_load(ops, dw, "2024-06-01 12:00:00", None)
    return ops, dw, before, _contents(dw)


def test_undo_brings_all_tables_back_and_can_be_repeated(loaded):
    ops, dw, before, after = loaded
    assert len(after[jobs.FACT]) == 4 and before["dim_customers"] != after["dim_customers"]
    version = jobs.undo_load(dw)
    assert _contents(dw) == before
    assert jobs.undo_load(dw) == version and _contents(dw) == before
    jobs.incremental_load(ops, dw, "2024-06-01 12:00:00", None)
    assert _contents(dw) == after
    assert jobs.undo_load(dw, dw.versions()[0]) and not any(dw.exists(name) for name in jobs.WAREHOUSE)


def test_a_load_that_lost_its_driver_between_two_tables_can_be_undone(spark, loaded):
    _, dw, _, after = loaded
    dw.save_version(*jobs.WAREHOUSE)
    dw.publish(dw.stage("dim_customers", dw.table("dim_customers").where("false")))
    dw.append(jobs.FACT, dw.table(jobs.FACT).withColumn("order_id", F.col("order_id") + 100))
    assert dw.table(jobs.FACT).count() == 8
    another = Store(spark, dw.database, dw.location)  # as a new session would
    jobs.undo_load(another)
    assert _contents(another) == after


def test_a_failed_load_or_undo_changes_no_table(loaded, monkeypatch):
    ops, dw, _, after = loaded
    add, point = Store.add, Store._point

    def no_add(self, staged):
        add(self, staged)
        raise OSError("no space")

    _fill(ops, [(9, 1, JUNE)])
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(Store, "add", no_add)
        jobs.incremental_load(ops, dw, "2024-06-01 12:00:00", None)
    assert _contents(dw) == after

    first = dw.versions()[1]
    calls = []

    def fails_once(self, *staged):
        calls.append(staged)
        if len(calls) == 3:
            raise OSError("no space")
        point(self, *staged)

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(Store, "_point", fails_once)
        dw.restore(first)
    assert _contents(dw) == after


@pytest.mark.parametrize("order", [(5, 7, JUNE), (5, 1, dt.datetime(2031, 1, 1))], ids=["customer", "date"])
def test_a_load_with_unknown_keys_changes_nothing(loaded, order):
    ops, dw, _, after = loaded
    _fill(ops, [order])
    with pytest.raises(jobs.LoadCheckFailed):
        jobs.incremental_load(ops, dw, "2024-06-01 12:00:00")
    assert _contents(dw) == after


def test_unused_folders_hold_none_of_the_tables_rows(spark, loaded):
    _, dw, before, after = loaded
    jobs.undo_load(dw)
    rows = jobs.unused_folders(dw).collect()
    assert {r.table_name for r in rows} == {"dim_customers", "dim_merchants", jobs.FACT}
    in_use = {f for name in jobs.WAREHOUSE for f in dw.table(name).inputFiles()}
    assert not any(f.split(":", 1)[1].lstrip("/").startswith(r.folder.split(":", 1)[1].lstrip("/") + "/") for f in in_use for r in rows)
    assert not any(r.needed_for_undo for r in rows)
    assert _contents(dw) == before
    orders = next(r for r in rows if r.table_name == jobs.FACT)
    assert spark.read.parquet(orders.folder).count() == 2 and orders.files > 0 and orders.bytes > 0


def test_unused_parts_of_a_folder_in_use(spark):
    """Rows split into two folders of one write, of which a table uses one."""
    ops, _ = _stores(spark)
    kept, _ = ops.stage_split("t", spark.createDataFrame([(1, True), (2, False)], "v long, ok boolean"), "ok",
                              spark.createDataFrame([], "v long").schema)
    ops.publish(kept)
    assert [(table, folder.rsplit("/", 1)[1]) for table, folder in ops.unused_folders()] == [("_split_t", "ok=false")]
