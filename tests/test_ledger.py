"""Ledger upkeep, customer history and overdue stages on hand-built rows.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from lendstar.operators import history, ledger, risk
from lendstar.plans import dimensions
from lendstar.plans import ledger as jobs
from lendstar.sources import schemas
from lendstar.sources.store import Store
from lendstar.sources.workspace import new_workspace, run_id

T = dt.datetime
START = T(2024, 1, 1, 9)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _store(spark):
    return Store(spark, f"ops_{run_id('ledger').replace('-', '_')}", new_workspace(spark, "ledger")).ensure()


@pytest.fixture(scope="module")
def customers(spark):
    return spark.createDataFrame([(1, " Ann ", "giza", "1", D("100.00"), START), (2, "Bo", None, "2", None, START)], schemas.CUSTOMERS)


@pytest.fixture(scope="module")
def feed(spark):
    def version(i, name, city, limit, at):
        return i, name, city, "x", limit, START, at

    return spark.createDataFrame([
        version(1, "Ann", "Giza", D("-100.00"), T(2024, 2, 1)),  # only cleaning makes it equal to the row before
        version(1, "Ann", "Giza", D("50.00"), T(2024, 3, 1)), version(1, "Ann", "Giza", D("50.00"), T(2024, 3, 1)),
        version(1, "Ann", "Giza", None, T(2024, 3, 1)), version(1, None, "Giza", None, T(2024, 4, 1)),
        version(3, "Cy", "Tanta", D("9.00"), T(2024, 5, 1))], schemas.CUSTOMER_UPDATES)


def test_history_merges_equal_versions_and_ends_at_the_current_dimension(spark, customers, feed):
    got = history.customer_history(customers, feed)
    assert _rows(got) == _rows(spark.createDataFrame([
        (1, 1, "Ann", "Giza", D("100.00"), None, T(2024, 3, 1), False),
        (1, 2, "Ann", "Giza", D("50.00"), T(2024, 3, 1), T(2024, 4, 1), False),
        (1, 3, None, "Giza", None, T(2024, 4, 1), None, True),
        (2, 1, "Bo", "Unknown", None, None, None, True),
        (3, 1, "Cy", "Tanta", D("9.00"), T(2024, 5, 1), None, True)], got.schema))
    dw = _store(spark)
    dw.replace("dim_customers", customers.select(*schemas.DIM_CUSTOMERS.fieldNames()).where("customer_id = 1").unionByName(
        spark.createDataFrame([(2, "Bo", "Unknown", None)], schemas.DIM_CUSTOMERS)))
    assert _rows(got.where("is_current").select(*schemas.DIM_CUSTOMERS.fieldNames())) == _rows(dimensions.apply_customer_feed(dw, feed))


def test_exposure_counts_orders_at_the_same_instant_and_drops_what_fell_due(spark, customers, feed):
    def order(i, customer, amount, at, months=3):
        return i, customer, 1, at and at.date(), amount, at, months, D("5.00")

    fact = spark.createDataFrame([
        order(1, 1, D("100.00"), START), order(2, 1, D("10.00"), START, 1),
        order(3, 1, D("30.00"), START + dt.timedelta(days=30)),  # the first parts fall due at this very instant
        order(4, 1, None, T(2024, 3, 1)), order(5, 1, D("1.00"), T(2024, 4, 1)), order(6, 2, D("1.00"), START),
        order(7, 3, D("1.00"), START), order(8, 1, D("9.00"), None), order(9, 1, D("9.00"), START, 0)], schemas.FACT_ORDERS)
    got = {r.order_id: (r.exposure, r.credit_limit, r.over_limit)
           for r in history.credit_limit_check(fact, history.customer_history(customers, feed)).collect()}
    # 100.00 in three parts owes 3 x 33.33.
    assert got == {1: (D("109.99"), D("100.00"), True), 2: (D("109.99"), D("100.00"), True), 3: (D("96.66"), D("100.00"), False),
                   4: (D("96.66"), D("50.00"), True), 5: (D("10.99"), None, None), 6: (D("0.99"), None, None), 7: (D("0.99"), None, None)}


def _installments(spark, rows):
    return spark.createDataFrame([(i, plan, due, amount, status) for i, plan, due, amount, status in rows], schemas.INSTALLMENTS)


def _repayments(spark, rows):
    return spark.createDataFrame([(i, installment, amount, at, "Cash") for i, installment, amount, at in rows], schemas.REPAYMENTS_LOG)


def test_statuses_follow_the_ledger_and_stay_when_refreshed_again(spark):
    ops, as_of = _store(spark), "2024-07-01 00:00:00"
    due, ten = T(2024, 6, 1), D("10.00")
    ops.replace("installments", _installments(spark, [
        (1, 1, due, ten, "active"), (2, 1, due, ten, "active"), (3, 1, due, ten, "active"), (4, 1, T(2024, 7, 1), ten, "active"),
        (5, 1, None, ten, "active"), (6, 1, due, None, "active"), (7, 1, due, ten, "completed"), (8, 1, due, ten, "late")]))
    ops.replace("repayments_log", _repayments(spark, [
        (1, 1, D("5.00"), due), (2, 1, D("5.00"), due), (3, 2, ten, T(2024, 7, 1)), (4, 3, ten, None), (5, 6, ten, due), (6, 8, ten, due)]))
    want = ["completed", "late", "late", "active", "active", "late", "completed", "late"]
    for _ in range(2):
        assert [r.installment_status for r in jobs.update_statuses(ops, as_of).orderBy("installment_id").collect()] == want


def test_missing_entries_continue_the_ledger_once(spark):
    ops, due, ten = _store(spark), T(2024, 6, 1, 8), D("10.00")
    ops.replace("installments", _installments(spark, [
        (1, 1, due, ten, "completed"), (2, 1, None, None, "completed"), (3, 1, T(2024, 5, 1), ten, "completed"),
        (4, 1, due, ten, "completed"), (5, 1, due, ten, "active")]))
    ops.replace("repayments_log", jobs._ledger_layout(_repayments(spark, [(40, 4, None, None), (7, None, ten, due)])), jobs.LEDGER_PARTITION)
    assert [tuple(r)[:4] for r in jobs.add_missing_repayments(ops).orderBy("repayment_id").collect()] == [
        (41, 3, ten, T(2024, 4, 30)), (42, 1, ten, T(2024, 5, 31, 8)), (43, 2, None, None)]
    assert jobs.add_missing_repayments(ops).count() == 0
    assert sorted(r.repayment_id for r in ops.table("repayments_log").collect()) == [7, 40, 41, 42, 43]


def test_plans_roll_through_the_stages(spark):
    installments = _installments(spark, [
        (1, 1, T(2024, 1, 31), None, "late"), (2, 1, T(2024, 2, 15), None, "completed"),  # never paid
        (3, 2, T(2024, 1, 15), None, "late"), (4, 2, T(2024, 3, 15), None, "active"),  # paid late, then nothing due
        (5, None, T(2024, 1, 1), None, "late"), (6, 3, None, None, "late")])
    settled = ledger.with_settlement(installments, _repayments(spark, [(1, 3, None, T(2024, 2, 20)), (2, 3, None, None), (3, 3, None, T(2024, 2, 25))]))
    got = ledger.roll_rates(settled, "2024-02-01", "2024-05-01").collect()
    assert sorted((r.month_start.month, r.from_stage, r.to_stage, r.plans, r.share) for r in got) == [
        (2, "0-30", "0-30", 1, 0.5), (2, "0-30", "current", 1, 0.5), (3, "0-30", "61-90", 1, 1.0), (3, "current", "0-30", 1, 1.0),
        (4, "0-30", "31-60", 1, 1.0), (4, "61-90", "91+", 1, 1.0), (5, "31-60", "61-90", 1, 1.0), (5, "91+", "91+", 1, 1.0)]


def test_interest_is_earned_in_full_by_the_last_month(spark):
    fact = spark.createDataFrame([
        (1, 1, 1, START.date(), D("100.00"), START, 3, D("10.01")), (2, 1, 1, START.date(), D("0.10"), START, 6, D("10.00")),
        (3, 1, 1, START.date(), D("5.00"), START, 1, None), (4, 1, 1, None, D("5.00"), None, 1, D("1.00"))], schemas.FACT_ORDERS)
    got = [tuple(r) for r in ledger.interest_by_month(fact).orderBy("year", "month").collect()]
    # Order 1 earns 3.34 and 3.34 in January and March, then 3.33; 0.01 over six parts is 0.00 five times, then 0.01.
    assert got[0] == (2024, 1, D("10.02"), D("3.34"), D("6.68")) and got[1] == (2024, 3, D("0.00"), D("6.67"), D("0.01"))
    assert got[-1] == (2024, 6, D("0.00"), D("0.01"), D("0.00")) and len(got) == 5


def test_balances_over_nothing_are_zero(spark):
    installments = _installments(spark, [(1, 1, None, D("3.00"), "active"), (2, 2, T(2024, 1, 1), None, "late")])
    plans = spark.createDataFrame([(1, 1, 3, None, START), (2, 2, 3, None, START)], schemas.PAYMENT_PLANS)
    orders = spark.createDataFrame([(1, 1, 1, None, None, START), (2, 2, 1, None, None, START)], schemas.PURCHASES)
    balances = risk.customer_outstanding_balance(installments, plans, orders, "2024-07-01 00:00:00")
    assert _rows(balances) == [(1, 1, D("3.00"), 0, D("0.00")), (2, 1, D("0.00"), 1, D("0.00"))]
    total = risk.portfolio_snapshot(balances.where(F.col("customer_id") == 1), spark.createDataFrame([], "over_limit boolean")).first()
    assert (total.overdue, total.overdue_share) == (D("0.00"), 0.0)
