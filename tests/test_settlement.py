"""Allocation, payouts, expected losses and erasure on hand-built rows.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from lendstar.operators import ledger, payouts, privacy
from lendstar.plans import dimensions, settlement
from lendstar.sources import schemas
from lendstar.sources.store import Store
from lendstar.sources.workspace import new_workspace, run_id

T = dt.datetime
SUNDAY = T(2024, 6, 2)


def test_money_settles_the_oldest_dues_first(spark):
    def due(i, plan, at, amount):
        return i, plan, at, amount, "active"

    def paid(i, installment, amount):
        return i, installment, amount, None, "Cash"

    ten = D("10.00")
    installments = spark.createDataFrame([
        due(1, 1, T(2024, 2, 1, 9), ten), due(2, 1, T(2024, 2, 1, 8), ten), due(3, 1, T(2024, 1, 1), ten), due(4, 1, None, ten),
        due(5, 2, T(2024, 1, 1), ten), due(6, 2, T(2024, 2, 1), None),  # paid too much
        due(7, 3, T(2024, 1, 1), ten), due(8, None, T(2024, 1, 1), ten), due(9, 4, None, D("-5.00"))], schemas.INSTALLMENTS)
    repayments = spark.createDataFrame([
        paid(1, 4, ten), paid(2, 4, ten), paid(3, 1, D("5.00")), paid(4, 2, None),
        paid(5, 5, D("90000.00")), paid(6, 6, D("4.00")), paid(7, 7, D("-3.00")), paid(8, 8, ten), paid(9, 99, ten)], schemas.REPAYMENTS_LOG)
    got = {r.installment_id: (str(r.amount_due), str(r.applied), str(r.still_owed), str(r.surplus))
           for r in ledger.allocate(installments, repayments).collect()}
    assert got == {
        3: ("10.00", "10.00", "0.00", "0.00"), 2: ("10.00", "10.00", "0.00", "0.00"), 1: ("10.00", "5.00", "5.00", "0.00"),
        4: ("10.00", "0.00", "10.00", "0.00"), 5: ("10.00", "10.00", "0.00", "0.00"), 6: ("0.00", "0.00", "0.00", "4.00"),
        7: ("10.00", "0.00", "10.00", "0.00"), 9: ("0.00", "0.00", "0.00", "0.00")}


def test_payouts_take_the_rate_of_the_order_time_and_the_sunday_after_landing(spark):
    def order(i, merchant, amount, at, landed):
        return i, 1, merchant, D(amount), at, landed

    late = SUNDAY + dt.timedelta(microseconds=1)
    orders = spark.createDataFrame([
        order(1, 1, "100.00", T(2024, 1, 1), SUNDAY), order(2, 1, "0.50", T(2024, 3, 1), SUNDAY),
        order(3, 1, "100.00", T(2024, 3, 1, 1), T(2024, 5, 27)),  # its plan lands after Sunday has begun
        order(4, 1, "7.00", None, SUNDAY), order(5, 1, "8.00", T(2024, 4, 2), SUNDAY),
        order(6, 2, "9.00", T(2024, 4, 30), SUNDAY), order(7, 2, "9.00", T(2024, 5, 1), SUNDAY),
        order(8, 1, "1.00", T(2024, 1, 1), SUNDAY), order(9, None, "1.00", T(2024, 1, 1), SUNDAY)], schemas.PURCHASES)
    plans = spark.createDataFrame([(i, i, 3, None, late if i == 3 else T(2024, 5, 28)) for i in (1, 2, 3, 4, 5, 6, 7, 9)]
                                  + [(20, 3, 3, None, T(2024, 7, 1))], schemas.PAYMENT_PLANS)
    merchants = spark.createDataFrame([(1, "A", "Food", D("10.00"))], schemas.MERCHANTS)
    feed = spark.createDataFrame([
        (1, "A", "Food", D("1.00"), T(2024, 3, 1)), (1, "A", "Food", D("3.00"), T(2024, 3, 1)), (1, "A", "Food", None, T(2024, 3, 1)),
        (1, "A", "Food", None, T(2024, 4, 1)), (2, "B", "Food", D("50.00"), T(2024, 5, 1))], schemas.MERCHANT_UPDATES)
    got = {(r.merchant_id, r.payout_date): tuple(map(str, r[2:])) for r in payouts.merchant_payouts(orders, plans, merchants, feed).collect()}
    # 3 % of 0.50 is 0.015, which rounds up to 0.02.
    assert got == {
        (1, SUNDAY.date()): ("2", "100.50", "10.02", "90.48", "2", "15.00"),
        (1, dt.date(2024, 6, 9)): ("1", "100.00", "3.00", "97.00", "0", "0.00"),
        (2, SUNDAY.date()): ("1", "9.00", "4.50", "4.50", "1", "9.00")}


def test_default_probabilities_match_moving_month_by_month():
    moves = {("current", "current"): 6, ("current", "0-30"): 3, ("current", "closed"): 1, ("0-30", "current"): 1, ("0-30", "31-60"): 1,
             ("31-60", "61-90"): 3, ("31-60", "closed"): 1, ("91+", "current"): 5}
    got = ledger.default_probabilities(moves)
    assert (got["31-60"], got["61-90"], got["closed"], got["91+"]) == (0.0, 0.0, 0.0, 1.0)  # nothing ever left 61-90
    moves |= {("61-90", "91+"): 1, ("61-90", "61-90"): 1}
    chance = dict.fromkeys(got, 0.0) | {"91+": 1.0}
    for _ in range(2000):
        for stage in ("current", "0-30", "31-60", "61-90"):
            out = {b: n for (a, b), n in moves.items() if a == stage}
            chance[stage] = sum(n * chance[b] for b, n in out.items()) / sum(out.values())
    assert ledger.default_probabilities(moves) == pytest.approx(chance)
    assert ledger.default_probabilities({}) == dict.fromkeys(got, 0.0) | {"91+": 1.0}


def test_expected_loss_counts_plans_with_nothing_due_yet(spark):
    installments = spark.createDataFrame([
        (1, 1, T(2024, 2, 10), D("10.00"), "late"), (2, 1, T(2027, 1, 1), D("5.00"), "active"),
        (3, 2, T(2027, 1, 1), None, "active"), (4, 3, T(2024, 2, 10), D("7.00"), "completed")], schemas.INSTALLMENTS)
    settled = ledger.with_settlement(installments, spark.createDataFrame([], schemas.REPAYMENTS_LOG))
    got = sorted(tuple(r) for r in ledger.expected_loss(settled, "2026-07-01 00:00:00").collect())
    assert got == [("91+", 1, D("15.00"), 1.0, 15.0), ("current", 1, D("0.00"), 0.0, 0.0)]


@pytest.fixture
def store(spark):
    customers = [(i, f"Name {i}", " giza", f"{i}", D("-1.00"), at) for i, at in
                 ((1, T(2024, 1, 1)), (2, T(2024, 1, 1)), (3, T(2024, 1, 1)), (4, None), (5, T(2025, 7, 1)), (6, T(2024, 1, 1)))]
    kept = Store(spark, f"ops_{run_id('forget').replace('-', '_')}", new_workspace(spark, "forget")).ensure()
    kept.replace("customers", spark.createDataFrame(customers, schemas.CUSTOMERS))
    kept.replace("dim_customers", spark.createDataFrame([(c[0], c[1], "Giza", D("1.00")) for c in customers], schemas.DIM_CUSTOMERS))
    kept.replace("customer_updates", spark.createDataFrame([
        (1, "Name 1b", "Giza", "1", None, None, T(2024, 5, 1)), (6, "Name 6", "Giza", "6", None, None, T(2026, 5, 1))],
        schemas.CUSTOMER_UPDATES))
    return kept


def test_inactive_customers_are_forgotten_everywhere_for_good(spark, store):
    purchases = spark.createDataFrame([(1, 2, 1, None, None, T(2026, 1, 1))], schemas.PURCHASES)
    balances = spark.createDataFrame([(3,)], "customer_id bigint")
    for _ in range(2):
        ids = privacy.inactive_customers(store.table("customers"), store.table("customer_updates"), purchases, balances,
                                         "2026-07-01 00:00:00", "365 days")
        # 2 ordered, 3 owes money, 4 has no date, 5 signed up exactly 365 days before, 6 changed their details.
        assert [r[0] for r in ids.collect()] == [1]
        settlement.erase_customers(store, ids)
        rows = {r.customer_id: tuple(r)[1:5] for r in store.table("customers").collect()}
        assert rows[1] == (None, " giza", None, D("-1.00")) and all(rows[i] == (f"Name {i}", " giza", f"{i}", D("-1.00")) for i in range(2, 7))
    names = {r.customer_id: r.full_name for r in dimensions.apply_customer_feed(store, store.table("customer_updates")).collect()}
    assert names == {1: None} | {i: f"Name {i}" for i in range(2, 7)}


def test_a_failed_erasure_changes_no_table(spark, store, monkeypatch):
    point, ids = Store._point, spark.createDataFrame([(1,)], "customer_id bigint")

    def failing(self, *staged):
        if len(staged) > 1:
            point(self, staged[0])
            raise RuntimeError("stopped between two tables")
        point(self, *staged)

    monkeypatch.setattr(Store, "_point", failing)
    with pytest.raises(RuntimeError):
        settlement.erase_customers(store, ids)
    assert store.table("customers").where("full_name IS NULL").count() == 0
