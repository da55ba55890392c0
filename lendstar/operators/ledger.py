"""Installments against the repayment ledger: statuses, missing entries, overdue stages and interest over time."""

from __future__ import annotations

import datetime as _dt

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendstar.functions import money
from lendstar.functions import time as tf
from lendstar.operators import lending, sequence
from lendstar.operators.cleaning import OUTLIER_THRESHOLD

FIRST_MONTH, LAST_MONTH = "2024-02-01", "2026-06-01"
STAGES = ((30, "0-30"), (60, "31-60"), (90, "61-90"))
LAST_STAGE = "91+"


def refresh_statuses(installments: DataFrame, repayments: DataFrame, as_of) -> DataFrame:
    """Active installments become completed once paid in full before ``as_of``, or else late once past due.

    All other rows stay as they are, so doing it again changes nothing.
    """
    cutoff = tf.ts_literal(as_of)
    paid = lending.paid_per_installment(repayments.where(F.col("payment_date") < cutoff))
    rows = installments.join(paid, "installment_id", "left")
    in_full = F.col("payments").isNotNull() & (F.coalesce("paid", F.lit(0)) >= F.col("monthly_payment_amount"))
    status = F.col("installment_status")
    return rows.withColumn("installment_status", F.when(status != "active", status).when(in_full, "completed")
                           .when(F.col("due_date") < cutoff, "late").otherwise(status)).select(*installments.columns)


def missing_repayments(installments: DataFrame, ledger: DataFrame, method: str = "Backfill") -> DataFrame:
    """A ledger entry, paid in full a day early, for every completed installment that the ledger lacks.

    Their ids continue the ledger's without gaps, in order of due date (NULL
    last), then installment.
    """
    lacking = installments.join(ledger.select("installment_id"), "installment_id", "left_anti")
    # Entries are dated by the due date, so they sort by it too.
    entries = lending.repayment_ledger(lacking, F.col("due_date") - tf.days(1), F.lit(method))
    last = ledger.agg(F.max("repayment_id")).first()[0] or 0
    numbered = sequence.assign_ids(entries, [F.asc_nulls_last("payment_date"), F.asc("installment_id")],
                                   name="repayment_id", start=last + 1)
    return numbered.select(*ledger.columns)


def _month_starts(first: str, last: str) -> list[_dt.datetime]:
    at, end, found = _dt.datetime.fromisoformat(first), _dt.datetime.fromisoformat(last), []
    while at <= end:
        found.append(at)
        at = (at + _dt.timedelta(days=31)).replace(day=1)
    return found


def overdue_stage(earliest_open: Column, at: Column) -> Column:
    """A plan's stage at a time, by the due date of its earliest open installment (NULL: none is open)."""
    late = tf.whole_days_between(at, earliest_open)
    stage = F.when(earliest_open.isNull(), "closed").when(earliest_open >= at, "current")
    for days, name in STAGES:
        stage = stage.when(late <= days, name)
    return stage.otherwise(LAST_STAGE)


def with_settlement(installments: DataFrame, repayments: DataFrame) -> DataFrame:
    """Installments of plans with ``settled_at``: when they were first paid, their due date if completed without an entry, or NULL."""
    first = repayments.where(F.col("payment_date").isNotNull()).groupBy("installment_id").agg(F.min("payment_date").alias("paid_at"))
    dated = installments.where(F.col("plan_id").isNotNull() & F.col("due_date").isNotNull())
    unrecorded = F.when(F.col("installment_status") == "completed", F.col("due_date"))
    return dated.join(first, "installment_id", "left").withColumn("settled_at", F.coalesce("paid_at", unrecorded)).drop("paid_at")


def roll_rates(settled: DataFrame, first: str = FIRST_MONTH, last: str = LAST_MONTH) -> DataFrame:
    """How plans with something due move between overdue stages from one month start to the next.

    ``settled`` comes from ``with_settlement``.  Each plan is reduced to its
    earliest open due date at every month start by one aggregate, which combines
    inside each task: a catch-all plan with a large share of all installments
    sends one row per task.
    """
    starts = _month_starts(first, last)
    starts.append((starts[-1] + _dt.timedelta(days=31)).replace(day=1))
    times = [tf.ts_literal(t) for t in starts]
    still_open = [F.min(F.when(F.col("settled_at").isNull() | (F.col("settled_at") >= t), F.col("due_date"))).alias(f"open_{i}")
                  for i, t in enumerate(times)]
    plans = settled.groupBy("plan_id").agg(F.min("due_date").alias("first_due"), *still_open)
    # One row per plan and month, with what was open then and a month later.
    months = plans.select("first_due", F.inline(F.array(*[
        F.struct(now.alias("at"), then.alias("next"), F.col(f"open_{i}").alias("open_now"), F.col(f"open_{i + 1}").alias("open_next"))
        for i, (now, then) in enumerate(zip(times, times[1:]))])))
    counted = (months.where((F.col("first_due") < F.col("at")) & F.col("open_now").isNotNull())
               .select(F.to_date("at").alias("month_start"), overdue_stage(F.col("open_now"), F.col("at")).alias("from_stage"),
                       overdue_stage(F.col("open_next"), F.col("next")).alias("to_stage"))
               .groupBy("month_start", "from_stage", "to_stage").agg(F.count(F.lit(1)).alias("plans")))
    # At most one row per month and pair of stages is left here.
    return counted.withColumn("share", money.ratio("plans", F.sum("plans").over(Window.partitionBy("month_start", "from_stage"))))


def default_probabilities(moves: dict[tuple[str, str], int]) -> dict[str, float]:
    """The chance that a plan in each stage ever reaches the last one, moving month after month by these counts.

    ``moves`` counts plans per (from_stage, to_stage).  A stage that nothing
    leads out of towards the last one has a chance of zero.
    """
    out = {a: sum(n for (b, _), n in moves.items() if b == a) for a, _ in moves}
    steps = {(a, b): n / out[a] for (a, b), n in moves.items() if a not in (LAST_STAGE, "closed")}
    # Only stages with some way to the last one: for these the equations have exactly one solution.
    leading: set[str] = set()
    while more := {a for a, b in steps if b in leading | {LAST_STAGE}} - leading:
        leading |= more
    names = sorted(leading)
    stay = np.array([[steps.get((a, b), 0.0) for b in names] for a in names]).reshape(len(names), len(names))
    reach = np.array([steps.get((a, LAST_STAGE), 0.0) for a in names])
    chances = np.linalg.solve(np.eye(len(names)) - stay, reach)
    every = dict.fromkeys(["closed", "current", *[name for _, name in STAGES]], 0.0)
    return every | dict(zip(names, chances.tolist())) | {LAST_STAGE: 1.0}


def expected_loss(settled: DataFrame, as_of) -> DataFrame:
    """Open balance per overdue stage at ``as_of``, and how much of it past moves between stages say will be lost.

    ``settled`` comes from ``with_settlement``.  Only the counts per pair of
    stages reach the driver.
    """
    moves = roll_rates(settled).groupBy("from_stage", "to_stage").agg(F.sum("plans").alias("plans")).collect()
    chances = default_probabilities({(r.from_stage, r.to_stage): r.plans for r in moves})
    at = tf.ts_literal(as_of)
    still_open = settled.where(F.col("settled_at").isNull() | (F.col("settled_at") >= at))
    plans = still_open.groupBy("plan_id").agg(F.min("due_date").alias("earliest"), money.money_total("monthly_payment_amount").alias("owed"))
    stages = plans.groupBy(overdue_stage(F.col("earliest"), at).alias("stage")).agg(
        F.count(F.lit(1)).alias("plans"), money.money_total("owed").alias("exposure"))
    chance = F.create_map(*[F.lit(v) for pair in chances.items() for v in pair])[F.col("stage")]
    return stages.withColumn("default_probability", chance).withColumn(
        "expected_loss", F.col("exposure").cast("double") * F.col("default_probability"))


def allocate(installments: DataFrame, repayments: DataFrame) -> DataFrame:
    """Applies the money received for each plan to its installments, the oldest due first.

    Double charges and overpayments so settle what is still owed.  A payment
    beyond the outlier threshold counts as its installment's amount.  What is
    left after a plan's last installment is that installment's ``surplus``.

    Amounts are added up per plan and due day first, and then within the day, so
    a catch-all plan is spread over as many tasks as it has due days.
    """
    zero = F.lit(0).cast("decimal(10,2)")
    copied = F.col("amount_paid") > F.lit(OUTLIER_THRESHOLD)
    received = repayments.groupBy("installment_id").agg(
        money.money_total(F.when(~copied, F.col("amount_paid"))).alias("paid"), F.count_if(copied).alias("copied"))
    last_day = F.lit("9999-12-31").cast("date")  # installments without a due date come last
    rows = (installments.where(F.col("plan_id").isNotNull())
            .select("installment_id", "plan_id", "due_date", F.coalesce(F.to_date("due_date"), last_day).alias("day"),
                    F.greatest(F.coalesce("monthly_payment_amount", zero), zero).alias("amount_due"))
            .join(received, "installment_id", "left"))
    money_in = F.coalesce(F.col("paid") + F.col("copied") * F.col("amount_due"), zero).cast("decimal(20,2)")
    days = rows.groupBy("plan_id", "day").agg(money.money_sum("amount_due").alias("due"), money.money_sum(money_in).alias("money"))
    by_day = Window.partitionBy("plan_id").orderBy("day")
    carried = days.select(
        "plan_id", "day", F.coalesce(F.sum("due").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), zero).alias("due_before"),
        F.greatest(F.sum("money").over(Window.partitionBy("plan_id")), zero).alias("money"),
        F.lead("plan_id").over(by_day).isNull().alias("is_last_day"))
    in_day = Window.partitionBy("plan_id", "day").orderBy(F.asc_nulls_last("due_date"), "installment_id")
    here = rows.select("installment_id", "plan_id", "day", "amount_due",
                       F.sum("amount_due").over(in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("due_today"),
                       F.lead("plan_id").over(in_day).isNull().alias("is_last"))
    left = F.col("money") - F.col("due_before") - F.col("due_today")  # after this installment
    applied = F.greatest(F.least("amount_due", left + F.col("amount_due")), zero).cast("decimal(10,2)")
    surplus = F.when(F.col("is_last") & F.col("is_last_day"), F.greatest(left, zero)).otherwise(zero)
    return here.join(carried, ["plan_id", "day"]).select(
        "installment_id", "plan_id", "amount_due", applied.alias("applied"),
        (F.col("amount_due") - applied).cast("decimal(10,2)").alias("still_owed"), surplus.cast("decimal(20,2)").alias("surplus"))


def interest_by_month(fact: DataFrame) -> DataFrame:
    """Interest booked, earned and still deferred per calendar month.

    An order's interest is booked when it is placed and earned in equal parts,
    one every 30 days over its term; the last part takes what rounding left.
    """
    n = F.col("duration_months")
    orders = (fact.where((n >= 1) & F.col("order_time").isNotNull())
              .select("order_time", n, money.percent_amount("total_amount", "interest_rate").alias("interest"))
              .where(F.col("interest").isNotNull()))
    part = money.split_evenly("interest", n)
    m = F.col("m")
    zero = F.lit(0).cast("decimal(20,2)")
    # Step 0 is the booking, steps 1 to n are the parts.
    steps = orders.select("*", F.explode(F.sequence(F.lit(0), n)).alias("m")).select(
        (F.col("order_time") + tf.days(m * lending.PERIOD_DAYS)).alias("at"),
        F.when(m == 0, F.col("interest")).otherwise(zero).alias("booked"),
        F.when(m == 0, zero).when(m < n, part).otherwise(F.col("interest") - part * (n - 1)).cast("decimal(20,2)").alias("earned"))
    months = steps.groupBy(F.year("at").cast("int").alias("year"), F.month("at").cast("int").alias("month")).agg(
        money.money_sum("booked").alias("booked"), money.money_sum("earned").alias("earned"))
    # One row per month is left, so one task can keep the running balance.
    so_far = Window.orderBy("year", "month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.withColumn("deferred", F.sum(F.col("booked") - F.col("earned")).over(so_far).cast("decimal(20,2)"))
