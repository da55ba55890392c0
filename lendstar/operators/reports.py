"""Dashboard reports over the fact table and the star.

Every report is an aggregate that Spark combines map-side, so a hot merchant
or a shared guest account adds one partial row per task to the shuffle rather
than all of its orders.  Windows run only over already-aggregated rows
(merchants per year, categories, days), never over raw orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendstar.functions import money
from lendstar.functions import time as tf
from lendstar.operators import sequence


def gmv_total() -> Column:
    """Aggregate: exact GMV (sum of order amounts)."""
    return money.money_sum("total_amount").alias("gmv")


def order_count() -> Column:
    """Aggregate: number of fact rows."""
    return F.count(F.lit(1)).alias("orders")


def interest_total() -> Column:
    """Aggregate: flat interest revenue, rounded once."""
    return money.interest_sum().alias("interest_revenue")


def _year(c: str = "order_time") -> Column:
    return F.year(c).cast("int").alias("year")


def _month(c: str = "order_time") -> Column:
    return F.month(c).cast("int").alias("month")


def gmv(fact: DataFrame) -> DataFrame:
    """Gross merchandise value in one row."""
    return fact.agg(gmv_total())


def total_orders(fact: DataFrame) -> DataFrame:
    """Number of financed orders in one row."""
    return fact.agg(order_count())


def interest_revenue(fact: DataFrame) -> DataFrame:
    """Flat interest revenue in one row."""
    return fact.agg(interest_total())


def executive_overview(fact: DataFrame) -> DataFrame:
    """GMV, order count and interest revenue in one row (one pass over the fact)."""
    return fact.agg(gmv_total(), order_count(), interest_total())


def monthly_trend(fact: DataFrame) -> DataFrame:
    """GMV, orders and interest per calendar month of order time."""
    return (fact.where(F.col("order_time").isNotNull())
            .groupBy(_year(), _month())
            .agg(gmv_total(), order_count(), interest_total()))


def merchant_volumes(fact: DataFrame, merchants: DataFrame) -> DataFrame:
    """GMV and order count per merchant id (NULL its own row), with the merchant's name."""
    per = fact.groupBy("merchant_id").agg(gmv_total(), order_count())
    names = merchants.select("merchant_id", "merchant_name")
    return per.join(names, "merchant_id", "left").select("merchant_id", "merchant_name", "gmv", "orders")


def orders_by_hour(fact: DataFrame) -> DataFrame:
    """Orders per hour of day of order time."""
    return (fact.where(F.col("order_time").isNotNull())
            .groupBy(F.hour("order_time").cast("int").alias("hour"))
            .agg(order_count()))


def peak_order_hour(fact: DataFrame) -> DataFrame:
    """The busiest hour; the earliest hour wins a tie."""
    return orders_by_hour(fact).orderBy(F.desc("orders"), F.asc("hour")).limit(1)


PATH = ("category", "merchant_name", "duration_months")


def interest_decomposition(star: DataFrame, path=PATH) -> DataFrame:
    """Interest at every level of the drill path, as one rollup with subtotals."""
    depth = len(path)
    level = F.lit(depth) - F.bit_count(F.col("_gid"))
    return (star.rollup(*path)
            .agg(order_count(), interest_total(), F.grouping_id(*path).alias("_gid"))
            .select(level.cast("int").alias("level"), *path, "orders", "interest_revenue"))


def avg_credit_limit(customers: DataFrame, by: str = "city") -> DataFrame:
    """Mean credit limit per group of customers (per customer, not per order)."""
    return customers.groupBy(by).agg(
        F.count(F.lit(1)).alias("customers"),
        money.exact_mean("credit_limit").cast("decimal(10,2)").alias("avg_credit_limit"))


def interest_by_merchant_year(fact: DataFrame, measure: str = "interest_revenue") -> DataFrame:
    """Revenue per (year, merchant): flat interest by default, or GMV with ``measure="gmv"``."""
    value = money.interest_sum() if measure == "interest_revenue" else money.money_sum("total_amount")
    return (fact.where(F.col("merchant_id").isNotNull() & F.col("order_time").isNotNull())
            .groupBy(_year(), "merchant_id")
            .agg(value.alias("revenue")))


def _previous_year(per: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Joins each (key, year) row with the same key's row of the calendar year before."""
    prev = per.select(key, (F.col("year") + 1).alias("year"), *[F.col(c).alias(f"prev_{c}") for c in cols])
    return per.join(prev, [key, "year"], "left")


def merchant_rank_by_year(fact: DataFrame, measure: str = "interest_revenue") -> DataFrame:
    """Each merchant's revenue rank per year and its move since the year before."""
    per = interest_by_merchant_year(fact, measure)
    ranked = per.withColumn(
        "rank", F.rank().over(Window.partitionBy("year").orderBy(F.desc_nulls_last("revenue"))).cast("int"))
    out = _previous_year(ranked, "merchant_id", ["rank"])
    return out.select("year", "merchant_id", "revenue", "rank", "prev_rank",
                      (F.col("prev_rank") - F.col("rank")).cast("int").alias("rank_change"))


def merchant_yoy_growth(fact: DataFrame) -> DataFrame:
    """Merchant GMV per year and growth over the calendar year before."""
    per = (fact.where(F.col("merchant_id").isNotNull() & F.col("order_time").isNotNull())
           .groupBy("merchant_id", _year()).agg(gmv_total()))
    out = _previous_year(per, "merchant_id", ["gmv"])
    growth = money.ratio(F.col("gmv") - F.col("prev_gmv"), F.col("prev_gmv"))
    return out.select("merchant_id", "year", "gmv", "prev_gmv", growth.alias("growth"))


def top_customers(fact: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the largest GMV (ties to the smaller id), with names."""
    per = fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(gmv_total(), order_count())
    order = [F.desc_nulls_last("gmv"), F.asc("customer_id")]
    top = per.orderBy(*order).limit(k)
    named = top.join(customers.select("customer_id", "full_name"), "customer_id", "left")
    # The window covers at most k rows.
    pos = F.row_number().over(Window.orderBy(*order)).cast("int")
    return named.select(pos.alias("position"), "customer_id", "full_name", "gmv", "orders")


def top_merchants_per_category(star: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` merchants with the highest GMV per category."""
    per = (star.where(F.col("merchant_id").isNotNull())
           .groupBy("category", "merchant_id").agg(gmv_total(), order_count()))
    w = Window.partitionBy("category").orderBy(F.desc_nulls_last("gmv"), F.asc("merchant_id"))
    return (per.withColumn("position", F.row_number().over(w).cast("int"))
            .where(F.col("position") <= k)
            .select("category", "position", "merchant_id", "gmv", "orders"))


def city_order_volume(star: DataFrame) -> DataFrame:
    """Orders, distinct buyers and GMV per customer city."""
    return star.groupBy("city").agg(
        order_count(), F.count_distinct("customer_id").alias("buyers"), gmv_total())


def plan_mix_by_category(star: DataFrame) -> DataFrame:
    """Orders and GMV per category, duration and rate, with the share within the category."""
    per = star.groupBy("category", "duration_months", "interest_rate").agg(order_count(), gmv_total())
    share = F.col("orders") / F.sum("orders").over(Window.partitionBy("category"))
    return per.select("category", "duration_months", "interest_rate", "orders", "gmv",
                      share.cast("double").alias("order_share"))


def quarterly_interest_by_category(star: DataFrame) -> DataFrame:
    """Orders and interest revenue per quarter and category."""
    return (star.where(F.col("order_time").isNotNull())
            .groupBy(_year(), F.quarter("order_time").cast("int").alias("quarter"), "category")
            .agg(order_count(), interest_total()))


def merchant_commission_revenue(fact: DataFrame, merchants: DataFrame) -> DataFrame:
    """GMV and commission per merchant and month, at the merchant's rate."""
    per = (fact.where(F.col("merchant_id").isNotNull() & F.col("order_time").isNotNull())
           .groupBy("merchant_id", _year(), _month()).agg(order_count(), gmv_total()))
    rates = merchants.select("merchant_id", "commission_rate")
    out = per.join(rates, "merchant_id", "left")
    return out.select("merchant_id", "year", "month", "orders", "gmv",
                      money.percent_amount("gmv", "commission_rate").alias("commission"))


def weekend_vs_weekday(star: DataFrame) -> DataFrame:
    """Orders, days and value on weekend days versus working days (calendar matches only)."""
    return (star.where(F.col("order_date_key").isNotNull() & F.col("is_weekend").isNotNull())
            .groupBy("is_weekend")
            .agg(order_count(),
                 F.count_distinct("order_date_key").alias("days"),
                 gmv_total(),
                 money.exact_mean("total_amount").cast("decimal(20,2)").alias("avg_order_value")))


def rolling_gmv(fact: DataFrame, days: int = 7) -> DataFrame:
    """Daily GMV and orders with trailing ``days``-day totals over calendar days.

    Each day's totals are fanned out to the ``days`` days whose window holds
    it and summed there, which keeps the work distributed (a window ordered by
    date without a partition key would run in one task).
    """
    daily = (fact.where(F.col("order_date_key").isNotNull())
             .groupBy(F.col("order_date_key").alias("day")).agg(order_count(), gmv_total()))
    fanned = (daily.select("day", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("k"),
                           F.col("orders").alias("o"), F.col("gmv").alias("g"))
              .withColumn("day", F.date_add("day", F.col("k"))))
    window = fanned.groupBy("day").agg(
        F.sum("o").alias("orders_7d"), F.sum("g").cast("decimal(20,2)").alias("gmv_7d"))
    return daily.join(window, "day", "left").select("day", "orders", "gmv", "orders_7d", "gmv_7d")


def signup_cohort_activity(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Buyers, orders and GMV by signup-month cohort and months since signup."""
    signups = customers.where(F.col("signup_date").isNotNull()).select("customer_id", "signup_date")
    rows = fact.where(F.col("order_time").isNotNull()).join(signups, "customer_id", "inner")
    cohort = (F.year("signup_date") * 100 + F.month("signup_date")).cast("int")
    since = ((F.year("order_time") * 12 + F.month("order_time"))
             - (F.year("signup_date") * 12 + F.month("signup_date"))).cast("int")
    return (rows.groupBy(cohort.alias("cohort"), since.alias("months_since"))
            .agg(F.count_distinct("customer_id").alias("buyers"), order_count(), gmv_total()))


def first_order_lag(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Whole days from signup to each customer's first financed order."""
    first = (fact.where(F.col("order_time").isNotNull() & F.col("customer_id").isNotNull())
             .groupBy("customer_id").agg(F.min("order_time").alias("first_order")))
    signups = customers.where(F.col("signup_date").isNotNull()).select("customer_id", "signup_date")
    out = first.join(signups, "customer_id", "inner")
    return out.select("customer_id", "signup_date", "first_order",
                      tf.whole_days_between("first_order", "signup_date").alias("lag_days"))


def repeat_customers_by_merchant(fact: DataFrame) -> DataFrame:
    """Buyers per merchant and how many came back for a second order."""
    pairs = (fact.where(F.col("merchant_id").isNotNull() & F.col("customer_id").isNotNull())
             .groupBy("merchant_id", "customer_id").agg(F.count(F.lit(1)).alias("n")))
    per = pairs.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("n") >= 2).alias("repeat_buyers"))
    return per.withColumn("repeat_share", money.ratio("repeat_buyers", "buyers"))


def customer_lifetime_value(fact: DataFrame) -> DataFrame:
    """Per customer: orders, spend, interest, first and last order, average order value."""
    return (fact.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(order_count(), gmv_total(),
                 money.interest_sum().alias("interest"),
                 F.min("order_time").alias("first_order"),
                 F.max("order_time").alias("last_order"),
                 money.exact_mean("total_amount").cast("decimal(20,2)").alias("avg_order_value")))


RFM_MEASURES = ("r_score", "f_score", "m_score")


def customer_rfm_segments(fact: DataFrame, as_of) -> DataFrame:
    """Recency, frequency and monetary scores of 1..5 (quintiles by position).

    With n customers sorted worst to best (ties by customer id), position p
    scores 1 + floor(5 (p - 1) / n).  The three orders are ranked in one
    pass: each customer becomes three rows keyed by (measure, sort key, id),
    one consecutive numbering covers them all, and each measure's first
    number turns the numbering back into positions.
    """
    active = fact.where(F.col("customer_id").isNotNull())
    per = (active.groupBy("customer_id")
           .agg(F.max("order_time").alias("last_order"),
                F.count(F.lit(1)).alias("frequency"),
                F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(20,2)").alias("monetary"))
           .where(F.col("last_order").isNotNull()))
    base = per.select("customer_id",
                      tf.whole_days_between(tf.ts_literal(as_of), "last_order").alias("recency_days"),
                      "frequency", "monetary")
    key = "decimal(38,2)"
    # Sort keys run from worst to best: more days since the last order is worse.
    keyed = base.select(
        "customer_id", "recency_days", "frequency", "monetary",
        F.explode(F.array(
            F.struct(F.lit(0).alias("measure"), (-F.col("recency_days")).cast(key).alias("key")),
            F.struct(F.lit(1).alias("measure"), F.col("frequency").cast(key).alias("key")),
            F.struct(F.lit(2).alias("measure"), F.col("monetary").cast(key).alias("key")))).alias("_m"))
    keyed = keyed.select("customer_id", "recency_days", "frequency", "monetary", "_m.measure", "_m.key")
    ranked = sequence.assign_ids(keyed, [F.asc("measure"), F.asc("key"), F.asc("customer_id")], name="_seq")
    # Three rows, one per measure.
    first = F.broadcast(ranked.groupBy("measure").agg(F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_n")))
    score = (F.floor((F.col("_seq") - F.col("_first")) * 5 / F.col("_n")) + 1).cast("int")
    scored = ranked.join(first, "measure").withColumn("_score", score)
    return scored.groupBy("customer_id").agg(
        F.first("recency_days").alias("recency_days"),
        F.first("frequency").alias("frequency"),
        F.first("monetary").alias("monetary"),
        *[F.max(F.when(F.col("measure") == i, F.col("_score"))).alias(name) for i, name in enumerate(RFM_MEASURES)])


CANDIDATES = ("category", "merchant_name", "duration_months", "city")


def decomposition_high_value_split(star: DataFrame, candidates=CANDIDATES) -> DataFrame:
    """For each candidate dimension, its best value by interest and that value's share.

    One grouping-sets aggregate computes every candidate's groups and the total
    in a single pass over the star.
    """
    gid = F.grouping_id(*candidates)
    sets = [*[[c] for c in candidates], []]
    agg = star.groupingSets(sets, *candidates).agg(interest_total(), gid.alias("_gid"))
    width = len(candidates)
    dim = F.lit(None).cast("string")
    value = F.lit(None).cast("string")
    for i, c in enumerate(candidates):
        mask = ((1 << width) - 1) ^ (1 << (width - 1 - i))
        dim = F.when(F.col("_gid") == mask, F.lit(c)).otherwise(dim)
        value = F.when(F.col("_gid") == mask, F.col(c).cast("string")).otherwise(value)
    groups = agg.select(dim.alias("dimension"), value.alias("top_value"),
                        F.col("interest_revenue").alias("top_revenue"))
    w = Window.partitionBy("dimension").orderBy(F.desc_nulls_last("top_revenue"), F.asc_nulls_last("top_value"))
    best = groups.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")
    # One row per candidate and one, without a dimension, for the total: the windows below span a handful of rows.
    total = F.max(F.when(F.col("dimension").isNull(), F.col("top_revenue"))).over(Window.partitionBy())
    best = best.withColumn("_total", total).where(F.col("dimension").isNotNull())
    order = F.when(F.col("dimension") == candidates[0], 0)
    for i, c in enumerate(candidates[1:], start=1):
        order = order.when(F.col("dimension") == c, i)
    pick = F.row_number().over(Window.orderBy(F.desc_nulls_last("top_revenue"), order)) == 1
    return best.select("dimension", "top_value", "top_revenue",
                       money.ratio("top_revenue", "_total").alias("share"),
                       pick.alias("chosen"))
