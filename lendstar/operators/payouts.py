"""What merchants are paid for their financed orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendstar.functions import money
from lendstar.operators import history, merges


def sunday_from(at: Column) -> Column:
    """The date of the first Sunday 00:00 at or after a time."""
    day = F.to_date(at)
    start = F.when(day.cast("timestamp_ntz") == at, day).otherwise(F.date_add(day, 1))
    return F.date_add(start, F.pmod(F.lit(8) - F.dayofweek(start), F.lit(7)))


def commission_versions(merchants: DataFrame, feed: DataFrame) -> DataFrame:
    """(merchant_id, valid_from, version): each merchant's commission rate over time, from ``merchants`` and then the change feed.

    Of several rows for one moment the greatest rate counts, as when the feed is
    applied to the dimension.
    """
    first = merchants.select("merchant_id", F.lit(None).cast("timestamp_ntz").alias("valid_from"), "commission_rate")
    later = feed.where(F.col("updated_at").isNotNull()).select("merchant_id", F.col("updated_at").alias("valid_from"), "commission_rate")
    return first.unionByName(later).groupBy("merchant_id", "valid_from").agg(
        F.max(merges.nulls_lowest("commission_rate"))["value"].alias("commission_rate")).select(
        "merchant_id", "valid_from", F.struct("commission_rate").alias("version"))


def merchant_payouts(orders: DataFrame, plans: DataFrame, merchants: DataFrame, feed: DataFrame) -> DataFrame:
    """Weekly payout per merchant: financed orders less the commission in force when they were placed.

    An order belongs to the first Sunday after both it and a plan of it had
    landed, so it is paid once however late it comes.  Orders without a time or
    a known rate are held and not paid.
    """
    financed = plans.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.min("loaded_at").alias("financed_at"))
    landed = (orders.where(F.col("merchant_id").isNotNull()).join(financed, "order_id")
              .select("merchant_id", "order_date", "total_amount", sunday_from(F.greatest("loaded_at", "financed_at")).alias("payout_date")))
    rated = history.with_version_at(landed, commission_versions(merchants, feed), "merchant_id", "order_date")
    rate, amount = F.col("version")["commission_rate"], F.col("total_amount")
    paid = rate.isNotNull() & F.col("order_date").isNotNull()
    return rated.groupBy("merchant_id", "payout_date").agg(
        F.count_if(paid).alias("orders"), money.money_total(F.when(paid, amount)).alias("gross"),
        money.money_total(F.when(paid, money.percent_amount(amount, rate))).alias("commission"),
        F.count_if(~paid).alias("held_orders"), money.money_total(F.when(~paid, amount)).alias("held")).select(
        "merchant_id", "payout_date", "orders", "gross", "commission",
        (F.col("gross") - F.col("commission")).cast("decimal(20,2)").alias("payout"), "held_orders", "held")
