"""Customers over time: their versions with validity periods, and what they owed at a given moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendstar.functions import money
from lendstar.functions import time as tf
from lendstar.operators import cleaning, merges
from lendstar.operators.lending import PERIOD_DAYS

DESCRIBED = ("full_name", "city", "credit_limit")


def customer_history(customers: DataFrame, feed: DataFrame) -> DataFrame:
    """Every version of each customer with the time it was valid.

    A customer starts with their row in ``customers``, valid from the beginning
    (valid_from NULL), followed by their rows in ``feed`` from updated_at on.
    Of several rows for one moment the greatest credit limit counts, as when the
    feed is applied to the dimension.  Versions that change none of the
    described columns are merged into the one before.
    """
    every = customers.withColumn("updated_at", F.lit(None).cast("timestamp_ntz")).unionByName(feed)
    columns = [c for c in customers.columns if c != "customer_id"]
    # One row per customer and moment first: repeats never reach the windows below.
    chosen = every.groupBy("customer_id", "updated_at").agg(
        F.max(F.struct(merges.nulls_lowest("credit_limit").alias("_limit"), *columns)).alias("v"))
    versions = cleaning.clean_customers(chosen.select("customer_id", F.col("updated_at").alias("valid_from"),
                                                      *[F.col(f"v.{c}").alias(c) for c in columns]))
    in_time = Window.partitionBy("customer_id").orderBy(F.asc_nulls_first("valid_from"))
    now = F.struct(*DESCRIBED)
    changed = (versions.withColumn("_before", F.lag(now).over(in_time))
               .where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(now)))
    valid_to = F.lead("valid_from").over(in_time)
    return changed.select("customer_id", F.row_number().over(in_time).alias("version"), *DESCRIBED, "valid_from",
                          valid_to.alias("valid_to"), valid_to.isNull().alias("is_current"))


def credit_limit_check(fact: DataFrame, history: DataFrame) -> DataFrame:
    """What each financed order's customer owed at that moment, against the credit limit then in force.

    An order adds all its installments to what is owed, and each takes its part
    off when it falls due.  Orders, due dates and changes of the limit become
    events, and the state at an order is the sum of all events up to it.  That
    sum is taken in two steps, over whole days and then within the day, so the
    orders of one shared account are spread over as many tasks as there are days.
    """
    orders = (fact.where(F.col("order_time").isNotNull() & (F.col("duration_months") >= 1))
              .select("order_id", "customer_id", "order_time", "duration_months",
                      F.coalesce(money.split_evenly("total_amount", "duration_months"), F.lit(0)).cast("decimal(20,2)").alias("part")))
    no_limit, no_order = F.lit(None).cast("struct<credit_limit:decimal(10,2)>"), F.lit(None).cast("long")
    placed = orders.select("customer_id", F.col("order_time").alias("at"), "order_id",
                           (F.col("part") * F.col("duration_months")).cast("decimal(20,2)").alias("owed"), no_limit.alias("limit"))
    due = orders.select("customer_id", F.explode(F.sequence(F.lit(1), "duration_months")).alias("m"), "order_time", "part").select(
        "customer_id", (F.col("order_time") + tf.days(F.col("m") * PERIOD_DAYS)).alias("at"), no_order.alias("order_id"),
        (-F.col("part")).cast("decimal(20,2)").alias("owed"), no_limit.alias("limit"))
    limits = history.select("customer_id", F.col("valid_from").alias("at"), no_order.alias("order_id"),
                            F.lit(0).cast("decimal(20,2)").alias("owed"), F.struct("credit_limit").alias("limit"))
    events = placed.unionByName(due).unionByName(limits).withColumn("day", F.to_date("at"))

    days = events.groupBy("customer_id", "day").agg(
        F.sum("owed").alias("owed"), F.max(F.when(F.col("limit").isNotNull(), F.struct("at", "limit")))["limit"].alias("limit"))
    earlier_days = (Window.partitionBy("customer_id").orderBy(F.asc_nulls_first("day"))
                    .rowsBetween(Window.unboundedPreceding, -1))
    carried = days.select("customer_id", "day", F.sum("owed").over(earlier_days).alias("owed_before"),
                          F.last("limit", ignorenulls=True).over(earlier_days).alias("limit_before"))

    # Everything at the same instant counts, whatever its order.
    so_far = Window.partitionBy("customer_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    here = events.select("customer_id", "day", "at", "order_id", F.sum("owed").over(so_far).alias("owed_today"),
                         F.last("limit", ignorenulls=True).over(so_far).alias("limit_today")).where(F.col("order_id").isNotNull())
    exposure = (F.col("owed_today") + F.coalesce("owed_before", F.lit(0))).cast("decimal(20,2)")
    limit = F.coalesce("limit_today", "limit_before")["credit_limit"]
    return here.join(carried, ["customer_id", "day"]).select(
        "order_id", "customer_id", F.col("at").alias("order_time"), limit.alias("credit_limit"), exposure.alias("exposure"),
        (exposure > limit).alias("over_limit"))


def with_version_at(rows: DataFrame, versions: DataFrame, key: str, at: str) -> DataFrame:
    """Adds ``version``: the version of ``key`` in force at each row's time, or NULL if there was none yet.

    ``versions`` (key, valid_from, version) has one struct per key and moment;
    a NULL valid_from means from the beginning.  The last version of each day is
    carried forward first, and then only rows of one key and day meet, so a key
    with a large share of all rows is spread over as many tasks as there are days.
    """
    no_row = F.lit(None).cast(rows.select(F.struct(*rows.columns)).schema[0].dataType)
    no_version = F.lit(None).cast(versions.schema["version"].dataType)
    events = (rows.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.struct(*rows.columns).alias("_row"), no_version.alias("version"))
              .unionByName(versions.select(F.col(key).alias("_key"), F.col("valid_from").alias("_at"), no_row.alias("_row"), "version"))
              .withColumn("_day", F.to_date("_at")))
    days = events.groupBy("_key", "_day").agg(
        F.max(F.when(F.col("version").isNotNull(), F.struct("_at", "version")))["version"].alias("_last"))
    earlier_days = Window.partitionBy("_key").orderBy(F.asc_nulls_first("_day")).rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("_key", "_day", F.last("_last", ignorenulls=True).over(earlier_days).alias("_before"))
    so_far = Window.partitionBy("_key", "_day").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    here = events.withColumn("_today", F.last("version", ignorenulls=True).over(so_far)).where(F.col("_row").isNotNull())
    return here.join(carried, ["_key", "_day"], "left").select("_row.*", F.coalesce("_today", "_before").alias("version"))
