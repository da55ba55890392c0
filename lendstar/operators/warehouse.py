"""Star-schema building blocks: dimensions, calendar, fact and the joined star."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


CALENDAR_START = "2024-01-01"
CALENDAR_END = "2030-12-31"
# Weekend days as Spark's dayofweek numbers them (Sunday = 1): Friday and Saturday.
WEEKEND_DAYS = (6, 7)
NAME_WIDTH = 9


def dim_customers(customers: DataFrame) -> DataFrame:
    """Customer dimension: id, name, city and credit limit (of cleaned customers)."""
    return customers.select("customer_id", "full_name", "city", "credit_limit")


def dim_merchants(merchants: DataFrame) -> DataFrame:
    """Merchant dimension: id, name, category and commission rate, as stored."""
    return merchants.select("merchant_id", "merchant_name", "category", "commission_rate")


def calendar_dimension(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END,
                       weekend=WEEKEND_DAYS, pad_names: bool = True) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, with its calendar attributes.

    Month and day names are blank-padded to nine characters; day_of_week runs
    from Sunday = 1 to Saturday = 7.
    """
    first = _dt.date.fromisoformat(start)
    n = (_dt.date.fromisoformat(end) - first).days + 1
    d = F.date_add(F.lit(first), F.col("id").cast("int"))
    month_name = F.date_format("date_key", "MMMM")
    day_name = F.date_format("date_key", "EEEE")
    if pad_names:
        month_name = F.rpad(month_name, NAME_WIDTH, " ")
        day_name = F.rpad(day_name, NAME_WIDTH, " ")
    return (spark.range(n)
            .select(d.alias("date_key"))
            .select(
                "date_key",
                F.year("date_key").alias("year"),
                F.quarter("date_key").alias("quarter"),
                F.month("date_key").alias("month"),
                month_name.alias("month_name"),
                F.dayofmonth("date_key").alias("day"),
                F.dayofweek("date_key").alias("day_of_week"),
                day_name.alias("day_name"),
                F.dayofweek("date_key").isin(*weekend).alias("is_weekend"),
            ))


def first_per_key(df: DataFrame, key: str, order_by: str, cols: list[str]) -> DataFrame:
    """Keeps, for each non-NULL ``key``, the ``cols`` of the row with the smallest ``order_by``.

    A grouped ``min`` over a struct led by ``order_by`` rather than a window:
    the aggregate combines map-side, so a hot key costs one row per task in the
    shuffle instead of all of its rows.
    """
    best = F.min(F.struct(F.col(order_by), *[F.col(c) for c in cols])).alias("_best")
    return (df.where(F.col(key).isNotNull())
            .groupBy(key).agg(best)
            .select(key, *[F.col(f"_best.{c}").alias(c) for c in [order_by, *cols]]))


def first_plans(plans: DataFrame) -> DataFrame:
    """The lowest plan_id of every order, with its terms."""
    return first_per_key(plans, "order_id", "plan_id", ["duration_months", "interest_rate"])


def fact_orders(orders: DataFrame, plans: DataFrame) -> DataFrame:
    """One row per cleaned order with at least one plan, carrying its lowest plan's terms."""
    chosen = first_plans(plans).drop("plan_id")
    return (orders.join(chosen, "order_id", "inner")
            .select(
                "order_id", "customer_id", "merchant_id",
                F.to_date("order_date").alias("order_date_key"),
                "total_amount",
                F.col("order_date").alias("order_time"),
                "duration_months", "interest_rate"))


STAR_COLUMNS = (
    "order_id", "customer_id", "full_name", "city", "credit_limit",
    "merchant_id", "merchant_name", "category", "commission_rate",
    "order_date_key", "year", "quarter", "month", "day_of_week", "is_weekend",
    "total_amount", "order_time", "duration_months", "interest_rate",
)


def star_view(fact: DataFrame, customers: DataFrame | None = None, merchants: DataFrame | None = None,
              dates: DataFrame | None = None) -> DataFrame:
    """Left joins from the fact to its dimensions; no fact row is dropped or repeated.

    Reports pass only the dimensions they read, so a report on merchants never
    joins the (large) customer dimension.  The calendar has a fixed size bound
    and is broadcast.  Customers and merchants grow with the data: Spark
    broadcasts them while their measured size is small, and otherwise joins by
    shuffle, with skewed keys split by adaptive execution.
    """
    out = fact
    if customers is not None:
        out = out.join(dim_customers(customers), "customer_id", "left")
    if merchants is not None:
        out = out.join(dim_merchants(merchants), "merchant_id", "left")
    if dates is not None:
        cal = dates.select(F.col("date_key").alias("order_date_key"), "year", "quarter", "month",
                           "day_of_week", "is_weekend")
        out = out.join(F.broadcast(cal), "order_date_key", "left")
    return out.select(*[c for c in STAR_COLUMNS if c in out.columns])


def order_month(col: str = "order_time"):
    """Partition column of the fact: the first day of the order's month (NULL stays NULL)."""
    return F.trunc(F.col(col), "month").alias("order_month")


def attach_parent(child: DataFrame, parent: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Adds parent columns to each child row by key (inner equi-join)."""
    return child.join(parent.select(key, *cols), key, "inner")


def conform(df: DataFrame, schema, text_limits: dict[str, int] | None = None) -> DataFrame:
    """Casts columns to a declared schema and fails the job on text longer than its limit.

    Money is cast to cents (ANSI mode rejects a value that overflows its
    precision); a text column named in ``text_limits`` raises an error for any
    value with more characters than allowed.
    """
    cols = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType)
        limit = (text_limits or {}).get(f.name)
        if limit is not None:
            c = F.when(F.char_length(c) > limit,
                       F.raise_error(F.lit(f"{f.name} longer than {limit} characters"))).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)

