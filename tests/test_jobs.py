"""Writing jobs: admission, cleaning reload, warehouse rebuild and incremental loads."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lendstar.operators import quality
from lendstar.plans import jobs
from lendstar.sources import schemas
from lendstar.sources.store import Store
from lendstar.sources.workspace import new_workspace, run_id

D = Decimal
T = dt.datetime


def _stores(spark, name):
    base = new_workspace(spark, name)
    tag = run_id(name).replace("-", "_")
    return Store(spark, f"ops_{tag}", f"{base}/ops"), Store(spark, f"dw_{tag}", f"{base}/dw")


def _write(spark, root, name, rows):
    spark.createDataFrame(rows, schemas.ALL_TABLES[name]).write.parquet(os.path.join(root, f"{name}.parquet"))


@pytest.fixture
def tiny_root(spark, tmp_path):
    """Made-up operational rows with one problem of each kind."""
    root = str(tmp_path / "tables")
    t = T(2024, 6, 1, 12)
    _write(spark, root, "customers", [
        (1, "A", "Giza", "1", D("1.00"), t), (1, "A2", "Giza", "1", D("1.00"), t),
        (2, "x" * 151, "Giza", "2", D("1.00"), t), (3, "C", "Tanta", "3", D("1.00"), t),
        (None, "N", "Giza", "4", D("1.00"), t)])
    _write(spark, root, "merchants", [(1, "Shop", "Retail", D("3.50"))])
    _write(spark, root, "products", [(1, 1, "p", D("1.00")), (2, 9, "q", D("1.00")), (3, None, "r", None)])
    _write(spark, root, "purchases", [
        (10, 1, 1, D("5.00"), t, t), (11, 3, 1, D("5.00"), t, t), (12, 2, 1, D("5.00"), t, t),
        (13, None, 1, D("5.00"), t, t)])
    _write(spark, root, "payment_plans", [
        (100, 10, 3, D("5.00"), t), (101, 11, 3, D("5.00"), t), (102, None, 3, D("5.00"), t)])
    _write(spark, root, "installments", [(1000, 100, t, D("1.00"), "active"), (1001, 101, t, D("1.00"), "active")])
    _write(spark, root, "repayments_log", [(5000, 1000, D("1.00"), t, "Cash"), (5001, 1001, D("1.00"), t, "Cash")])
    return root


def test_ingest_rejects_and_cascades(spark, tiny_root):
    from lendstar.sources import tables
    ops, _ = _stores(spark, "ingest-test")
    quarantine = jobs.ingest_operational_tables(tables.read_operational(spark, tiny_root), ops)
    got = sorted((r.table_name, r.row_key if r.row_key is not None else -1, r.reason) for r in quarantine.collect())
    assert got == sorted([
        ("customers", 1, "duplicate key"), ("customers", 1, "duplicate key"),
        ("customers", 2, "too long: full_name"), ("customers", -1, "null key"),
        ("products", 2, "missing parent: merchant_id"),
        ("purchases", 10, "missing parent: customer_id"), ("purchases", 12, "missing parent: customer_id"),
        ("payment_plans", 100, "missing parent: order_id"),
        ("installments", 1000, "missing parent: plan_id"),
        ("repayments_log", 5000, "missing parent: installment_id"),
    ])
    assert sorted(r.order_id for r in ops.table("purchases").collect()) == [11, 13]
    assert sorted(r.plan_id for r in ops.table("payment_plans").collect()) == [101, 102]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_cleaning_reload_is_idempotent_and_removes_defects(spark, small_root):
    ops, _ = _stores(spark, "clean-test")
    jobs.prepare_operational(spark, small_root, ops, names=schemas.LOAD_ORDER)
    first = {n: _rows(ops.table(n)) for n in schemas.LOAD_ORDER}
    counts = jobs.clean_operational_tables(ops)
    second = {n: _rows(ops.table(n)) for n in schemas.LOAD_ORDER}
    assert first == second
    assert {r.table_name: r.rows_read == r.rows_written for r in counts.collect()}["customers"]
    audit = quality.defect_audit(ops.table("customers"), ops.table("purchases"), ops.table("installments"),
                                 ops.table("repayments_log"))
    assert {r.defect: r.rows for r in audit.collect() if r.rows} == {}


def test_rebuild_checks_before_replacing(spark, small_root):
    ops, dw = _stores(spark, "build-test")
    jobs.prepare_operational(spark, small_root, ops)
    fact = jobs.build_warehouse(ops, dw)
    n = fact.count()
    assert n == fact.select("order_id").distinct().count() > 0
    # An order far outside the calendar must stop the next rebuild.
    bad = ops.table("purchases").limit(1).withColumn("order_date", F.lit("2040-01-01 00:00:00").cast("timestamp_ntz"))
    ops.replace("purchases", ops.table("purchases").join(bad.select("order_id"), "order_id", "left_anti")
                .unionByName(bad))
    with pytest.raises(jobs.LoadCheckFailed):
        jobs.build_warehouse(ops, dw)
    assert dw.table(jobs.FACT).count() == n


def test_hourly_load_replay_changes_nothing(spark, small_root):
    t0, as_of = "2026-01-01 00:00:00", "2026-03-01 00:00:00"
    ops, dw = _stores(spark, "hourly-test")
    jobs.prepare_operational(spark, small_root, ops, visible_at=t0)
    before = _rows(jobs.build_warehouse(ops, dw))
    later, _ = _stores(spark, "hourly-test-later")
    jobs.prepare_operational(spark, small_root, later, visible_at=as_of)
    once = _rows(jobs.incremental_load(later, dw, as_of, "30 days"))
    twice = _rows(jobs.incremental_load(later, dw, as_of, "30 days"))
    assert once == twice
    assert set(before) <= set(once) and len(once) > len(before)


def test_catch_up_equals_rebuild_for_new_orders(spark, small_root):
    t0, as_of = "2025-06-01 00:00:00", "2026-06-01 00:00:00"
    ops, dw = _stores(spark, "catchup-test")
    jobs.prepare_operational(spark, small_root, ops, visible_at=t0)
    before = {r.order_id for r in jobs.build_warehouse(ops, dw).collect()}
    later, rebuilt = _stores(spark, "catchup-test-later")
    jobs.prepare_operational(spark, small_root, later, visible_at=as_of)
    caught_up = {r.order_id: tuple(r) for r in jobs.incremental_load(later, dw, as_of, None).collect()}
    full = {r.order_id: tuple(r) for r in jobs.build_warehouse(later, rebuilt).collect()}
    assert set(caught_up) == set(full)
    assert all(caught_up[k] == full[k] for k in set(full) - before)


def test_end_to_end_months_add_up_to_the_fact(spark, small_root):
    months = jobs.monthly_financials_end_to_end(spark, small_root).collect()
    ops, dw = _stores(spark, "e2e-test")
    jobs.prepare_operational(spark, small_root, ops)
    fact = jobs.build_warehouse(ops, dw)
    dated = fact.where(F.col("order_time").isNotNull())
    assert sum(r.orders for r in months) == dated.count()
    assert sum(r.gmv for r in months if r.gmv is not None) == dated.agg(F.sum("total_amount")).first()[0]


def test_an_order_whose_date_was_corrected_stays_one_fact_row(spark):
    """Made-up order, first dated in January and corrected to the hour of the next load."""
    ops, dw = _stores(spark, "redated-test")
    t = T(2024, 1, 15, 9)
    ops.ensure()
    ops.replace("customers", spark.createDataFrame([(1, "A", "Giza", "1", D("1.00"), t)], schemas.CUSTOMERS))
    ops.replace("merchants", spark.createDataFrame([(1, "Shop", "Retail", D("3.50"))], schemas.MERCHANTS))
    ops.replace("payment_plans", spark.createDataFrame([(100, 10, 3, D("5.00"), t)], schemas.PAYMENT_PLANS))
    ops.replace("purchases", spark.createDataFrame([(10, 1, 1, D("5.00"), t, t)], schemas.PURCHASES))
    before = jobs.build_warehouse(ops, dw).collect()
    ops.replace("purchases", spark.createDataFrame([(10, 1, 1, D("5.00"), T(2024, 6, 1, 11, 30), t)], schemas.PURCHASES))
    for _ in range(2):
        assert jobs.incremental_load(ops, dw, "2024-06-01 12:00:00").collect() == before


def test_a_failed_publish_leaves_all_previous_tables(spark, monkeypatch):
    ops, _ = _stores(spark, "undo-test")
    ops.ensure()
    for name in ("a", "b"):
        ops.replace(name, spark.createDataFrame([(1,)], "v int"))
    staged = [ops.stage(name, spark.createDataFrame([(2,)], "v int")) for name in ("a", "b", "c")]
    point = Store._point

    def broken(self, *tables):
        for table in tables:
            if table.name == "c":
                raise OSError("no space")
            point(self, table)

    monkeypatch.setattr(Store, "_point", broken)
    for publish in (ops.publish, ops.publish_only):
        with pytest.raises(OSError):
            publish(*staged)
        assert [ops.table(name).first().v for name in ("a", "b")] == [1, 1]
        assert not ops.exists("c")
