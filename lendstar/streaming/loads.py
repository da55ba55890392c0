"""Structured Streaming loads of the warehouse and its monitors.

Sources are streaming DataFrames (typically a folder of Parquet files that
land over time).  Every query keeps its progress in a checkpoint folder, so a
stopped query resumes where it left off; every sink is an idempotent keyed
upsert or insert-only append through ``foreachBatch``, so a micro-batch that
is replayed after a failure changes nothing.

Running totals (arrivals per hour, collections per day, latest customer
version) live in Spark's state store: the aggregation emits, per batch, the
full current value of each key it touched (update mode), and the sink
overwrites those keys.  The order load is a stream-stream join whose state
holds orders still waiting for a plan and the plans seen so far.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lendstar.functions import money
from lendstar.functions import time as tf
from lendstar.operators import cleaning, merges, warehouse
from lendstar.sources import schemas
from lendstar.sources.store import Store


def _start(stream: DataFrame, batch_fn, checkpoint: str, name: str, out: Store, mode: str = "update",
           available_now: bool = True, interval: str = "1 hour") -> StreamingQuery:
    def run(batch: DataFrame, batch_id: int) -> None:
        # The sink reads the batch more than once.  Writing it once first keeps the
        # micro-batch (stateful operators included) from being computed per read.
        batch_fn(out.read_staged(out.stage(f"_batch_{name}", batch)), batch_id)

    writer = (stream.writeStream.outputMode(mode).foreachBatch(run)
              .option("checkpointLocation", checkpoint).queryName(name))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def _upsert_table(out: Store, table: str, rows: DataFrame, key: list[str]) -> None:
    """Replaces the rows of ``key`` values present in ``rows`` (stage, then publish)."""
    if out.exists(table):
        current = out.table(table)
        kept = current.join(rows.select(*key), key, "left_anti")
        merged = kept.unionByName(rows.select(*current.columns))
    else:
        merged = rows
    out.replace(table, merged)


# Arrivals per hour ---------------------------------------------------------------------

def arrivals_per_hour(orders: DataFrame) -> DataFrame:
    """Orders landed per hour of loaded_at; late = placed over an hour before landing (or undated)."""
    late = F.col("order_date").isNull() | (F.col("order_date") < F.col("loaded_at") - tf.hours(1))
    return orders.groupBy(tf.hour_start("loaded_at").alias("arrival_hour")).agg(
        F.count(F.lit(1)).alias("arrived"),
        F.count_if(late).alias("late"),
        money.money_sum("total_amount").alias("amount"))


def start_arrivals_per_hour(orders_stream: DataFrame, out: Store, checkpoint: str, table: str = "arrivals_per_hour",
                            available_now: bool = True) -> StreamingQuery:
    """Starts the arrivals-per-hour monitor over an order stream."""
    out.ensure()

    def sink(batch: DataFrame, batch_id: int) -> None:
        _upsert_table(out, table, batch, ["arrival_hour"])

    return _start(arrivals_per_hour(orders_stream), sink, checkpoint, f"{out.database}_{table}", out,
                  available_now=available_now)


# Collections per day -------------------------------------------------------------------

def collections_per_day(repayments: DataFrame) -> DataFrame:
    """Payments and money collected per calendar day of payment."""
    rows = repayments.where(F.col("payment_date").isNotNull())
    return rows.groupBy(F.to_date("payment_date").alias("day")).agg(
        F.count(F.lit(1)).alias("payments"), money.money_sum("amount_paid").alias("collected"))


def start_collections_by_day(repayments_stream: DataFrame, out: Store, checkpoint: str,
                             table: str = "collections_by_day", available_now: bool = True) -> StreamingQuery:
    """Running daily collections; a repayment id delivered twice is counted once."""
    out.ensure()
    once = repayments_stream.dropDuplicates(["repayment_id"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        _upsert_table(out, table, batch, ["day"])

    return _start(collections_per_day(once), sink, checkpoint, f"{out.database}_{table}", out,
                  available_now=available_now)


# Customer dimension from the change feed -------------------------------------------------

def version_order() -> list[Column]:
    """How versions of one customer compare: newest updated_at, then the greatest credit limit."""
    return [F.col("updated_at"), merges.nulls_lowest("credit_limit")]


VERSION_COLUMNS = ("customer_id", "full_name", "city", "phone_number", "credit_limit", "signup_date", "updated_at")


def latest_customer_versions(feed: DataFrame) -> DataFrame:
    """Newest version per customer_id (exact repeats collapse; ties by greatest credit limit)."""
    return merges.latest_version(feed, "customer_id", version_order(), list(VERSION_COLUMNS))


def apply_customer_versions(dim: DataFrame, versions: DataFrame) -> DataFrame:
    """Upserts the cleaned chosen versions into a customer dimension (NULL overwrites)."""
    chosen = warehouse.dim_customers(cleaning.clean_customers(versions))
    return merges.upsert(dim.select(*schemas.DIM_CUSTOMERS.fieldNames()), chosen, "customer_id")


def start_customer_updates(feed_stream: DataFrame, out: Store, checkpoint: str, table: str = "dim_customers",
                           available_now: bool = True) -> StreamingQuery:
    """Keeps ``table`` current from the change feed, whatever order versions arrive in.

    The state store holds the newest version seen per customer; each batch
    emits the keys it changed with their newest version, and the dimension
    takes exactly those keys.  A version never replaces a newer one.
    """
    out.ensure()

    def sink(batch: DataFrame, batch_id: int) -> None:
        dim = out.table(table)
        out.replace(table, apply_customer_versions(dim, batch))

    return _start(latest_customer_versions(feed_stream), sink, checkpoint, f"{out.database}_{table}", out,
                  available_now=available_now)


# Fact load from the order and plan streams -------------------------------------------------

FACT = "fact_orders"


def cleaned_order_stream(orders_stream: DataFrame, customers: DataFrame, fill: Column) -> DataFrame:
    """Orders cleaned as they arrive: amounts filled with ``fill``, unknown customers dropped, dates repaired.

    The customer lookup is a stream-static join; a batch alone cannot compute
    the global mean amount, so the fill value is given.
    """
    return cleaning.clean_orders(orders_stream, customers, fill)


def order_plan_pairs(orders: DataFrame, plans_stream: DataFrame) -> DataFrame:
    """Stream-stream join of cleaned orders with their plans, keyed by order_id.

    Spark's state store keeps each order until plans arrive and each plan
    until its order arrives; every micro-batch emits the pairs that became
    complete in it.
    """
    plans = (plans_stream.where(F.col("order_id").isNotNull())
             .select("order_id", "plan_id", "duration_months", "interest_rate"))
    return orders.select(*[f.name for f in schemas.PURCHASES.fields]).join(plans, "order_id", "inner")


def load_pair_batch(pairs: DataFrame, out: Store) -> None:
    """Appends each order of the batch the fact lacks, with its lowest plan among the pairs.

    An order's first batch holds a pair for every plan that had arrived by
    then, so the lowest of them is the plan to keep; later plans meet an order
    already in the fact and are ignored, and so is a replayed batch.
    """
    fields = ["plan_id", "customer_id", "merchant_id", "total_amount", "order_date", "duration_months",
              "interest_rate"]
    best = pairs.groupBy("order_id").agg(F.min(F.struct(*fields)).alias("_b")).select("order_id", "_b.*")
    chosen = best.select("order_id", "customer_id", "merchant_id", F.to_date("order_date").alias("order_date_key"),
                         "total_amount", F.col("order_date").alias("order_time"), "duration_months",
                         "interest_rate")
    known = out.table(FACT).select("order_id").join(chosen.select("order_id"), "order_id", "left_semi")
    out.append(FACT, chosen.join(known, "order_id", "left_anti"))


def start_order_load(orders_stream: DataFrame, plans_stream: DataFrame, customers: DataFrame, out: Store,
                     checkpoint: str, fill: Column, available_now: bool = True) -> StreamingQuery:
    """Appends each cleaned order to the fact once, when its first plan has arrived.

    Orders that arrive before any plan wait in the join state (there is no
    time bound: a plan may come weeks later), and the checkpoint carries both
    the source offsets and that state across restarts.
    """
    out.ensure()
    if not out.exists(FACT):
        out.replace(FACT, out.spark.createDataFrame([], schemas.FACT_ORDERS))
    pairs = order_plan_pairs(cleaned_order_stream(orders_stream, customers, fill), plans_stream)

    def sink(batch: DataFrame, batch_id: int) -> None:
        load_pair_batch(batch, out)

    return _start(pairs, sink, checkpoint, f"{out.database}_{FACT}", out, mode="append",
                  available_now=available_now)
