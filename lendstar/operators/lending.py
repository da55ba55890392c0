"""Loan-book operators: payment schedules, reconciliation and repayment analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendstar.functions import money, text
from lendstar.functions import time as tf
from lendstar.operators import sequence

PERIOD_DAYS = 30
FALLBACK_AMOUNT = "12000.00"


def installment_schedule(plans: DataFrame, purchases: DataFrame, period_days: int = PERIOD_DAYS,
                         fallback_amount: str = FALLBACK_AMOUNT) -> DataFrame:
    """Expected schedule: ``duration_months`` equal principal payments per plan.

    The m-th payment is due ``period_days * m`` exact days after the order (time
    of day kept).  A NULL or zero order amount counts as ``fallback_amount``.
    Plans without a matching order or with fewer than one month give no rows.
    """
    orders = purchases.select("order_id", "order_date", "total_amount")
    rows = (plans.where(F.col("order_id").isNotNull() & (F.col("duration_months") >= 1))
            .select("plan_id", "order_id", "duration_months")
            .join(orders, "order_id", "inner"))
    base = F.coalesce(F.nullif(F.col("total_amount"), F.lit(0)), F.lit(fallback_amount).cast("decimal(10,2)"))
    m = F.col("installment_no")
    return (rows.withColumn("installment_no", F.explode(F.sequence(F.lit(1), F.col("duration_months"))))
            .select("plan_id",
                    m.cast("int").alias("installment_no"),
                    (F.col("order_date") + tf.days(m * period_days)).alias("due_date"),
                    money.split_evenly(base, "duration_months").alias("amount")))


def schedule_mismatches(expected: DataFrame, installments: DataFrame, k: int) -> DataFrame:
    """Plans whose recorded installments differ from the expected schedule.

    Recorded rows are numbered per plan by due date (NULL last), then id, and
    paired with expected rows by number.  No plan expects more than the
    longest term, ``k`` rows, so a recorded row numbered above ``k`` can
    never be paired and only adds to its plan's count.  Installments without a
    plan are left out.  Numbering therefore
    keeps the first ``k`` rows per plan, which Spark limits inside each task
    before the shuffle: a catch-all plan holding a large share of all
    installments sends at most ``k`` rows per task, while the exact counts come
    from a separate map-side aggregate.
    """
    # Installments without a plan belong to no schedule.
    installments = installments.where(F.col("plan_id").isNotNull())
    per_plan = Window.partitionBy("plan_id").orderBy(F.asc_nulls_last("due_date"), F.asc("installment_id"))
    actual = (installments.select("installment_id", "plan_id", "due_date", "monthly_payment_amount")
              .withColumn("installment_no", F.row_number().over(per_plan))
              .where(F.col("installment_no") <= k)
              .select("plan_id", F.col("installment_no").cast("int").alias("installment_no"),
                      F.col("due_date").alias("a_due"), F.col("monthly_payment_amount").alias("a_amount"),
                      F.lit(True).alias("a")))
    exp = expected.select("plan_id", "installment_no", F.col("due_date").alias("e_due"),
                          F.col("amount").alias("e_amount"), F.lit(True).alias("e"))
    pairs = exp.join(actual, ["plan_id", "installment_no"], "full_outer")
    both = F.col("a").isNotNull() & F.col("e").isNotNull()
    compared = pairs.groupBy("plan_id").agg(
        F.count("e").alias("expected_count"),
        F.count_if(both & ~F.col("a_due").eqNullSafe(F.col("e_due"))).alias("date_mismatches"),
        F.count_if(both & ~F.col("a_amount").eqNullSafe(F.col("e_amount"))).alias("amount_mismatches"))
    counts = installments.groupBy("plan_id").agg(F.count(F.lit(1)).alias("actual_count"))
    per = (compared.join(counts, "plan_id", "full_outer")
           .select("plan_id",
                   F.coalesce("expected_count", F.lit(0).cast("long")).alias("expected_count"),
                   F.coalesce("actual_count", F.lit(0).cast("long")).alias("actual_count"),
                   F.coalesce("date_mismatches", F.lit(0).cast("long")).alias("date_mismatches"),
                   F.coalesce("amount_mismatches", F.lit(0).cast("long")).alias("amount_mismatches")))
    return per.where((F.col("expected_count") != F.col("actual_count"))
                     | (F.col("date_mismatches") > 0) | (F.col("amount_mismatches") > 0))


def repayment_ledger(installments: DataFrame, paid_at, method) -> DataFrame:
    """One ledger row per completed installment, paid in full at ``paid_at`` by ``method``."""
    return (installments.where(F.col("installment_status") == "completed")
            .select("installment_id",
                    F.col("monthly_payment_amount").alias("amount_paid"),
                    paid_at.alias("payment_date"), method.alias("payment_method")))


def paid_per_installment(repayments: DataFrame) -> DataFrame:
    """Sum of non-NULL amounts paid and number of payments per installment.

    Most installments are paid once, so grouping would keep nearly every
    payment in a task's memory.  A window instead reads the sorted payments
    one installment at a time and keeps the totals on one row of each.
    """
    each = Window.partitionBy("installment_id")
    return (repayments.where(F.col("installment_id").isNotNull())
            # Repayment ids may repeat, so rows are told apart by a number of their own.
            .select("installment_id", "amount_paid", F.monotonically_increasing_id().alias("_row"))
            .select("installment_id", "_row",
                    F.sum("amount_paid").over(each).cast("decimal(20,2)").alias("paid"),
                    F.count(F.lit(1)).over(each).alias("payments"),
                    F.max("_row").over(each).alias("_last"))
            .where(F.col("_row") == F.col("_last"))
            .select("installment_id", "paid", "payments"))


def repayment_reconciliation(installments: DataFrame, repayments: DataFrame) -> DataFrame:
    """Installments whose status disagrees with the ledger, or paid under or over the amount due."""
    paid = paid_per_installment(repayments)
    rows = installments.select("installment_id", "installment_status",
                               F.col("monthly_payment_amount").alias("amount_due")).join(
        paid, "installment_id", "left")
    payments = F.coalesce(F.col("payments"), F.lit(0).cast("long"))
    has_paid = F.col("payments").isNotNull()
    amount_paid = F.when(has_paid, F.col("paid")).otherwise(F.lit(0).cast("decimal(20,2)"))
    completed = F.col("installment_status") == "completed"
    finding = (F.when(completed & ~has_paid, "unpaid_completed")
               .when(has_paid & ~completed, "paid_not_completed")
               .when(completed & (amount_paid < F.col("amount_due")), "underpaid")
               .when(completed & (amount_paid > F.col("amount_due")), "overpaid"))
    return (rows.select("installment_id", "installment_status", "amount_due",
                        amount_paid.cast("decimal(20,2)").alias("paid"), payments.alias("payments"),
                        finding.alias("finding"))
            .where(F.col("finding").isNotNull()))


def payment_amount_mismatches(repayments: DataFrame, installments: DataFrame) -> DataFrame:
    """Repayments whose amount differs from the installment amount due."""
    due = installments.select("installment_id", F.col("monthly_payment_amount").alias("amount_due"))
    rows = (repayments.select("repayment_id", "installment_id", "amount_paid")
            .join(due, "installment_id", "inner")
            .where(F.col("amount_paid").isNotNull() & F.col("amount_due").isNotNull()
                   & (F.col("amount_paid") != F.col("amount_due"))))
    return rows.select("repayment_id", "installment_id", "amount_paid", "amount_due",
                       (F.col("amount_paid") - F.col("amount_due")).cast("decimal(11,2)").alias("difference"))


def duplicate_payments(repayments: DataFrame) -> DataFrame:
    """Same installment charged the same amount more than once."""
    return (repayments.where(F.col("installment_id").isNotNull() & F.col("amount_paid").isNotNull())
            .groupBy("installment_id", "amount_paid")
            .agg(F.count(F.lit(1)).alias("charges"),
                 F.min("repayment_id").alias("first_repayment_id"),
                 F.min("payment_date").alias("first_payment"),
                 F.max("payment_date").alias("last_payment"))
            .where(F.col("charges") >= 2))


def early_payment_days(repayments_with_due: DataFrame) -> DataFrame:
    """Distribution of whole days paid before due (negative: late)."""
    rows = repayments_with_due.where(F.col("payment_date").isNotNull() & F.col("due_date").isNotNull())
    return (rows.groupBy(tf.whole_days_between("due_date", "payment_date").alias("days_early"))
            .agg(F.count(F.lit(1)).alias("payments")))


def with_method(repayments: DataFrame) -> DataFrame:
    """Adds ``method``: the payment method trimmed and lower-cased, NULL as 'unknown'."""
    return repayments.withColumn("method", text.normalize_method("payment_method"))


def monthly_collections(repayments: DataFrame) -> DataFrame:
    """Payments and money collected per month of payment and method."""
    rows = with_method(repayments).where(F.col("payment_date").isNotNull())
    return rows.groupBy(F.year("payment_date").cast("int").alias("year"),
                        F.month("payment_date").cast("int").alias("month"), "method").agg(
        F.count(F.lit(1)).alias("payments"), money.money_sum("amount_paid").alias("collected"))


def payment_method_mix(repayments: DataFrame) -> DataFrame:
    """Payments, money and share of all payments per method."""
    per = with_method(repayments).groupBy("method").agg(
        F.count(F.lit(1)).alias("payments"), money.money_sum("amount_paid").alias("collected"))
    # One row per method is left, so one task can add them up.
    return per.withColumn("payment_share", money.ratio("payments", F.sum("payments").over(Window.partitionBy())))


def ledger_sequence_numbers(repayments: DataFrame) -> DataFrame:
    """Consecutive ledger numbers 1..n by payment date (NULL last), then repayment id."""
    numbered = sequence.assign_ids(repayments.select("repayment_id", "payment_date"),
                                   [F.asc_nulls_last("payment_date"), F.asc("repayment_id")], name="seq")
    return numbered.select("repayment_id", "seq")


def multi_plan_orders(plans: DataFrame) -> DataFrame:
    """Orders with two or more plans: plan count, kept and last plan, distinct terms."""
    return (plans.where(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("plans"),
                 F.min("plan_id").alias("kept_plan_id"),
                 F.max("plan_id").alias("last_plan_id"),
                 F.count_distinct(F.struct("duration_months", "interest_rate")).alias("distinct_terms"))
            .where(F.col("plans") >= 2))


def orders_without_plan(orders: DataFrame, plans: DataFrame) -> DataFrame:
    """Orders that no plan names."""
    return orders.join(plans.where(F.col("order_id").isNotNull()).select("order_id"), "order_id", "left_anti")


def merchant_catalog_summary(products: DataFrame, merchants: DataFrame) -> DataFrame:
    """Catalogue size and price range per merchant id, flagging ids unknown to merchants."""
    per = (products.where(F.col("merchant_id").isNotNull())
           .groupBy("merchant_id")
           .agg(F.count(F.lit(1)).alias("products"),
                F.count("price").alias("priced"),
                F.min("price").alias("min_price"),
                F.max("price").alias("max_price"),
                money.exact_mean("price").cast("decimal(10,2)").alias("avg_price")))
    known = merchants.select("merchant_id").distinct().withColumn("_known", F.lit(True))
    out = per.join(known, "merchant_id", "left")
    return out.select("merchant_id", F.coalesce("_known", F.lit(False)).alias("known"),
                      "products", "priced", "min_price", "max_price", "avg_price")


def missed_by_hourly_window(purchases: DataFrame, plans: DataFrame, lookback: str = "1 hour") -> DataFrame:
    """Orders an hourly run with a ``lookback`` window would never pick up."""
    first_plan = (plans.where(F.col("order_id").isNotNull())
                  .groupBy("order_id").agg(F.min("loaded_at").alias("plan_loaded")))
    rows = purchases.select("order_id", "order_date", "loaded_at").join(first_plan, "order_id", "inner")
    ready = F.greatest("loaded_at", "plan_loaded")
    rows = rows.withColumn("ready", ready).withColumn("first_run", tf.hour_ceiling("ready"))
    missed = F.col("order_date").isNull() | (F.col("order_date") < F.col("first_run") - tf.interval(lookback))
    return rows.where(missed).select(
        "order_id", "order_date", "ready", "first_run",
        tf.whole_minutes_between("ready", "order_date").alias("delay_minutes"))


def recent_rows(df: DataFrame, ts: str, as_of, lookback: str | None = "1 hour") -> DataFrame:
    """Rows with ``ts >= as_of - lookback`` (inclusive, no upper bound, NULL never passes)."""
    if lookback is None:
        return df.where(F.col(ts).isNotNull())
    return df.where(F.col(ts) >= tf.ts_literal(as_of) - tf.interval(lookback))


def flatten_catalog(df: DataFrame, col: str) -> DataFrame:
    """A map of merchant_id to a list of (product_name, price) structs becomes one row per product."""
    return (df.select(F.explode(col).alias("merchant_id", "items"))
            .select("merchant_id", F.inline("items")))


def collection_efficiency(installments: DataFrame, repayments: DataFrame) -> DataFrame:
    """Per due month: installments and amount due, cash collected against them, and the collected share.

    Repayments are summed per installment first, then joined to the
    installments they pay, so an installment charged twice counts both charges.
    """
    paid = paid_per_installment(repayments)
    rows = (installments.where(F.col("due_date").isNotNull())
            .select("installment_id", "due_date", "monthly_payment_amount")
            .join(paid, "installment_id", "left"))
    per = rows.groupBy(F.year("due_date").cast("int").alias("year"),
                       F.month("due_date").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("installments"),
        money.money_sum("monthly_payment_amount").alias("due"),
        F.count_if(F.col("payments") > 0).alias("paid_installments"),
        F.coalesce(money.money_sum("paid"), F.lit(0).cast("decimal(20,2)")).alias("collected"))
    return per.withColumn("collected_share", money.ratio("collected", "due"))
