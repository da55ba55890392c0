"""Boundary cases of the cleaning, warehouse and merge rules on small rows built here.

Names, phone numbers, cities and amounts in these rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from lendstar.functions import text
from lendstar.operators import cleaning, lending, merges, quality, sequence, warehouse
from lendstar.sources import schemas

D = Decimal
T = dt.datetime


def _one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_strip_removes_outer_white_space_only(spark):
    df = _one_col(spark, ["  Ann Lee ", "\tAnn\n", None, "　Mona ", "a  b"], "v string")
    got = [r[0] for r in df.select(text.strip("v")).collect()]
    assert got == ["Ann Lee", "Ann", None, "Mona", "a  b"]


def test_city_labels(spark):
    df = _one_col(spark, ["cAiRo", "new CAIRO", None, " NONE ", "", "  "], "v string")
    got = [r[0] for r in df.select(text.normalize_label("v")).collect()]
    assert got == ["Cairo", "New cairo", "Unknown", "Unknown", "", ""]


def test_phone_repair(spark):
    df = _one_col(spark, ["010-ERR-30", "ERR-err-ERR", None], "v string")
    assert [r[0] for r in df.select(text.repair_text("v")).collect()] == ["010-00-30", "00-err-00", None]


def test_flip_negative(spark):
    df = _one_col(spark, [D("-5000.00"), D("0.00"), None], "v decimal(10,2)")
    assert [r[0] for r in cleaning.flip_negative(df, "v").collect()] == [D("5000.00"), D("0.00"), None]


def test_mean_rounds_half_up_exactly(spark):
    df = _one_col(spark, [D("10.00"), D("10.01"), None], "v decimal(10,2)")
    assert [r[0] for r in cleaning.impute_mean(df, "v").collect()] == [D("10.00"), D("10.01"), D("10.01")]


def test_mean_is_not_rounded_twice(spark):
    values = [D("0.01")] * 10_000 + [D("0.00")] * 10_001 + [None]
    df = _one_col(spark, values, "v decimal(10,2)")
    filled = cleaning.impute_mean(df, "v").where(F.col("v").isNull() | (F.col("v") == 0)).distinct().collect()
    assert [r[0] for r in filled] == [D("0.00")]


def test_mean_counts_orders_dropped_later(spark):
    # Made-up orders; customer 9 does not exist.
    orders = spark.createDataFrame(
        [(1, 1, 1, D("100.00"), T(2024, 5, 1), T(2024, 5, 1)),
         (2, 1, 1, None, T(2024, 5, 2), T(2024, 5, 2)),
         (3, 9, 1, D("300.00"), T(2024, 5, 3), T(2024, 5, 3))], schemas.PURCHASES)
    customers = spark.createDataFrame([(1, "A", "Giza", "1", D("10.00"), T(2024, 1, 1))], schemas.CUSTOMERS)
    got = sorted((r.order_id, r.total_amount) for r in cleaning.clean_orders(orders, customers).collect())
    assert got == [(1, D("100.00")), (2, D("200.00"))]


def test_order_dates_before_signup_move(spark):
    signup = T(2024, 3, 1, 10, 0, 0)
    orders = spark.createDataFrame(
        [(1, 1, 1, D("1.00"), signup - dt.timedelta(seconds=1), signup),
         (2, 1, 1, D("1.00"), signup, signup),
         (3, 1, 1, D("1.00"), None, signup)], schemas.PURCHASES)
    customers = spark.createDataFrame([(1, "A", "Giza", "1", D("1.00"), signup)], schemas.CUSTOMERS)
    got = dict((r.order_id, r.order_date) for r in cleaning.repair_order_dates(orders, customers).collect())
    assert got == {1: signup + dt.timedelta(hours=1), 2: signup, 3: None}


def test_outliers(spark):
    df = _one_col(spark, [D("100.00"), D("300.00"), D("50000.00"), D("99999.00"), None], "v decimal(10,2)")
    got = [r[0] for r in cleaning.replace_outliers(df, "v").collect()]
    assert got == [D("100.00"), D("300.00"), D("50000.00"), D("200.00"), None]
    alone = _one_col(spark, [D("99999.00")], "v decimal(10,2)")
    assert [r[0] for r in cleaning.replace_outliers(alone, "v").collect()] == [None]


def test_status_domain_is_case_sensitive(spark):
    df = _one_col(spark, ["late", "Late", "unknown_status", None, " active"], "v string")
    got = [r[0] for r in cleaning.coerce_domain(df, "v").collect()]
    assert got == ["late", "active", "active", "active", "active"]


def test_payment_date_repair_is_strict(spark):
    due = T(2025, 6, 1, 9, 30)
    installments = spark.createDataFrame(
        [(1, 1, due, D("10.00"), "completed"), (2, 1, due, D("10.00"), "completed")], schemas.INSTALLMENTS)
    repayments = spark.createDataFrame(
        [(10, 1, D("10.00"), due - dt.timedelta(days=360), "Cash"),
         (11, 2, D("10.00"), due - dt.timedelta(days=360, seconds=1), "Cash"),
         (12, 3, D("10.00"), due, "Cash")], schemas.REPAYMENTS_LOG)
    got = dict((r.repayment_id, r.payment_date) for r in cleaning.clean_repayments(repayments, installments).collect())
    assert got == {10: due - dt.timedelta(days=360), 11: due - dt.timedelta(days=1)}


def test_payments_of_an_installment_add_up_to_one_row(spark):
    at = T(2025, 6, 1)
    # Made up: the first payment is listed twice, one amount is missing and one payment names no installment.
    rows = [(10, 1, D("4.00"), at, "Cash"), (10, 1, D("4.00"), at, "Cash"), (11, 1, None, None, None),
            (12, 2, None, at, "Cash"), (13, None, D("9.00"), at, "Cash"), (14, 3, D("7.50"), at, "Cash")]
    paid = lending.paid_per_installment(spark.createDataFrame(rows, schemas.REPAYMENTS_LOG).repartition(3))
    assert sorted(map(tuple, paid.collect())) == [(1, D("8.00"), 3), (2, None, 1), (3, D("7.50"), 1)]


def test_calendar(spark):
    cal = warehouse.calendar_dimension(spark)
    assert cal.count() == 2557
    assert cal.where("is_weekend").count() == 730
    rows = {r.date_key: r for r in cal.where(F.col("date_key").isin(dt.date(2024, 1, 5), dt.date(2024, 1, 7)))
            .collect()}
    fri, sun = rows[dt.date(2024, 1, 5)], rows[dt.date(2024, 1, 7)]
    assert (fri.month_name, fri.day_name, fri.day_of_week, fri.is_weekend) == ("January  ", "Friday   ", 6, True)
    assert (sun.day_of_week, sun.is_weekend) == (1, False)


def test_fact_keeps_lowest_plan_and_drops_unplanned(spark):
    orders = spark.createDataFrame(
        [(1, 1, 1, D("10.00"), T(2024, 2, 1, 12), T(2024, 2, 1)),
         (2, 1, 1, D("10.00"), T(2024, 2, 1, 12), T(2024, 2, 1))], schemas.PURCHASES)
    plans = spark.createDataFrame(
        [(7, 1, 12, D("10.00"), T(2024, 2, 1)), (3, 1, 3, D("5.00"), T(2024, 2, 1)),
         (5, None, 6, D("1.00"), T(2024, 2, 1))], schemas.PAYMENT_PLANS)
    rows = warehouse.fact_orders(orders, plans).collect()
    assert [(r.order_id, r.duration_months, r.interest_rate, r.order_date_key) for r in rows] == [
        (1, 3, D("5.00"), dt.date(2024, 2, 1))]


def test_orphans_skip_null_references(spark):
    parent = spark.createDataFrame([(1,)], "merchant_id bigint")
    child = spark.createDataFrame([(10, 1), (11, None), (12, 99)], "product_id bigint, merchant_id bigint")
    got = quality.find_orphans(child, "merchant_id", parent, "merchant_id", "products", "product_id").collect()
    assert [(r.child_key, r.fk_value) for r in got] == [(12, 99)]


def test_schedule(spark):
    orders = spark.createDataFrame(
        [(1, 1, 1, D("10000.00"), T(2024, 1, 31, 8), T(2024, 1, 31)),
         (2, 1, 1, None, T(2024, 1, 31, 8), T(2024, 1, 31)),
         (3, 1, 1, D("0.00"), None, T(2024, 1, 31))], schemas.PURCHASES)
    plans = spark.createDataFrame(
        [(1, 1, 3, D("0.00"), T(2024, 1, 31)), (2, 2, 6, D("0.00"), T(2024, 1, 31)),
         (3, 3, 6, D("0.00"), T(2024, 1, 31)), (4, 1, 0, D("0.00"), T(2024, 1, 31)),
         (5, None, 3, D("0.00"), T(2024, 1, 31))], schemas.PAYMENT_PLANS)
    rows = lending.installment_schedule(plans, orders).collect()
    first = sorted((r.installment_no, r.due_date, r.amount) for r in rows if r.plan_id == 1)
    assert first == [(1, T(2024, 3, 1, 8), D("3333.33")), (2, T(2024, 3, 31, 8), D("3333.33")),
                     (3, T(2024, 4, 30, 8), D("3333.33"))]
    assert sorted(r.amount for r in rows if r.plan_id == 2) == [D("2000.00")] * 6
    assert [r.due_date for r in rows if r.plan_id == 3] == [None] * 6
    assert {r.plan_id for r in rows} == {1, 2, 3}


def test_recent_window_bounds(spark):
    as_of = T(2024, 5, 1, 12)
    orders = spark.createDataFrame(
        [(i, 1, 1, D("1.00"), ts, as_of) for i, ts in enumerate(
            [T(2024, 5, 1, 10, 59, 59), T(2024, 5, 1, 11), T(2024, 5, 1, 13), None])], schemas.PURCHASES)
    got = sorted(r.order_date for r in lending.recent_rows(orders, "order_date", as_of).collect())
    assert got == [T(2024, 5, 1, 11), T(2024, 5, 1, 13)]


def test_upsert_overwrites_with_nulls(spark):
    target = spark.createDataFrame([(1, "Giza"), (2, "Tanta")], "id bigint, city string")
    source = spark.createDataFrame([(1, None), (3, "Cairo")], "id bigint, city string")
    got = sorted(merges.upsert(target, source, "id").collect())
    assert [tuple(r) for r in got] == [(1, None), (2, "Tanta"), (3, "Cairo")]


def test_insert_missing_is_replay_safe(spark):
    target = spark.createDataFrame([(1, 100)], "id bigint, v int")
    source = spark.createDataFrame([(1, 999), (2, 50)], "id bigint, v int")
    once = target.unionByName(merges.insert_missing(target, source, "id"))
    twice = once.unionByName(merges.insert_missing(once, source, "id"))
    assert sorted(tuple(r) for r in twice.collect()) == [(1, 100), (2, 50)]


def test_latest_version_prefers_newest_then_greatest(spark):
    feed = spark.createDataFrame(
        [(1, "a", T(2024, 1, 1), D("5.00")), (1, "b", T(2024, 1, 2), None), (1, "c", T(2024, 1, 2), D("1.00")),
         (1, "c", T(2024, 1, 2), D("1.00")), (2, "x", T(2024, 1, 1), None)],
        "id bigint, name string, updated_at timestamp_ntz, limit_ decimal(10,2)")
    got = merges.latest_version(feed, "id", [F.col("updated_at"), merges.nulls_lowest("limit_")],
                                ["id", "name", "updated_at", "limit_"])
    assert sorted((r.id, r.name) for r in got.collect()) == [(1, "c"), (2, "x")]


def test_sequence_is_consecutive_with_a_hot_key(spark):
    # A third of the rows share one value of the leading sort key.
    rows = [(i, 0 if i % 3 == 0 else i) for i in range(3000)]
    df = spark.createDataFrame(rows, "id bigint, k bigint")
    out = sequence.assign_ids(df, [F.asc("k"), F.asc("id")], num_partitions=7).collect()
    by_id = {r.id: r.seq for r in out}
    assert sorted(by_id.values()) == list(range(1, 3001))
    expected = sorted(rows, key=lambda r: (r[1], r[0]))
    assert [by_id[i] for i, _ in expected] == list(range(1, 3001))


def test_flatten_catalog(spark):
    df = spark.createDataFrame(
        [({1: [("Phone", D("900.00")), ("Case", D("50.00"))], 2: [("Desk", D("3000.00"))]},)],
        "catalog map<bigint, array<struct<product_name: string, price: decimal(10,2)>>>")
    got = sorted(tuple(r) for r in lending.flatten_catalog(df, "catalog").collect())
    assert got == [(1, "Case", D("50.00")), (1, "Phone", D("900.00")), (2, "Desk", D("3000.00"))]


def test_repayment_ledger_pays_completed_in_full(spark):
    inst = spark.createDataFrame(
        [(1, 1, T(2024, 2, 1), D("10.00"), "completed"), (2, 1, T(2024, 3, 1), D("10.00"), "late")],
        schemas.INSTALLMENTS)
    got = lending.repayment_ledger(inst, F.col("due_date") - F.expr("INTERVAL 2 DAYS"), F.lit("Cash")).collect()
    assert [(r.installment_id, r.amount_paid, r.payment_date, r.payment_method) for r in got] == [
        (1, D("10.00"), T(2024, 1, 30), "Cash")]


def test_trim_can_label_missing_names(spark):
    df = _one_col(spark, [" a ", None], "v string")
    assert [r[0] for r in cleaning.trim_text(df, "v", null_as="None").collect()] == ["a", "None"]


def test_store_declares_appends_and_replaces(spark):
    from lendstar.sources.store import Store
    from lendstar.sources.workspace import new_workspace, run_id
    store = Store(spark, f"t_{run_id('store').replace('-', '_')}", new_workspace(spark, "store")).ensure()
    store.declare("dim_merchants", schemas.DIM_MERCHANTS)
    assert store.table("dim_merchants").count() == 0
    row = spark.createDataFrame([(1, "Shop", "Retail", D("3.50"))], schemas.DIM_MERCHANTS)
    store.append("dim_merchants", row)
    store.append("dim_merchants", row.withColumn("merchant_id", F.lit(2).cast("long")))
    assert sorted(r.merchant_id for r in store.table("dim_merchants").collect()) == [1, 2]
    store.replace("dim_merchants", row)
    assert [r.merchant_id for r in store.table("dim_merchants").collect()] == [1]


def test_conform_casts_and_rejects_long_text(spark):
    import pytest
    df = spark.createDataFrame([(1, "Shop", "Retail", 3.5)], "merchant_id int, merchant_name string, "
                               "category string, commission_rate double")
    out = warehouse.conform(df, schemas.MERCHANTS, {"merchant_name": 100})
    assert out.schema == schemas.MERCHANTS
    assert out.first().commission_rate == D("3.50")
    long_name = df.withColumn("merchant_name", F.lit("x" * 101))
    with pytest.raises(Exception):
        warehouse.conform(long_name, schemas.MERCHANTS, {"merchant_name": 100}).collect()
