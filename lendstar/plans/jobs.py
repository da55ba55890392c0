"""Batch jobs that write: admission, cleaning reload, warehouse rebuild, hourly and catch-up loads.

Each job reads from and writes to ``Store`` namespaces (catalog databases of
Parquet tables).  Writes are staged to fresh folders, checked, and only then
published, so a failed run leaves the previous tables as they were and a
retried run converges to the same tables.

The ``(spark, root)`` functions at the bottom run a job end to end on the
operational tables under ``root``, in a fresh workspace under the shared
checkpoint folder, and return what the job wrote, read back.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendstar.functions import time as tf
from lendstar.operators import cleaning, ingest, merges, reports, warehouse
from lendstar.plans import dimensions
from lendstar.plans.sql_fragments import (ADMITTED_CLEAN, admitted_ctes, interest, money_sum, quarantine_sql,
                                          snapshot_fact_ctes, with_)
from lendstar.sources import files, schemas, tables
from lendstar.sources.store import LOAD, Staged, Store
from lendstar.sources.workspace import new_workspace, run_id

QUARANTINE = "quarantine"
FACT = "fact_orders"
FACT_PARTITION = ("order_month",)
WAREHOUSE = ("dim_customers", "dim_merchants", "dim_date", FACT)
# What the star is built from; the largest tables (installments, repayments) have no part in it.
WAREHOUSE_SOURCES = ("customers", "merchants", "purchases", "payment_plans")


class LoadCheckFailed(RuntimeError):
    """The staged warehouse broke a key or reference rule; nothing was published."""


def ingest_operational_tables(raw: dict[str, DataFrame], ops: Store) -> DataFrame:
    """Admits the given raw tables into ``ops`` and quarantines rejected rows with reasons.

    A table's parents must be given with it.  Tables are checked parents first.  Each accepted table is staged and read
    back before its children are checked, which fixes what "accepted" means
    for the children and keeps every plan shallow.  All tables and the
    quarantine are staged before any of them is published.
    """
    ops.ensure()
    staged, accepted, rejects = [], {}, []
    for name in [name for name in schemas.LOAD_ORDER if name in raw]:
        table_schema = schemas.OPERATIONAL[name]
        checked = (ingest.check_table(raw[name], name, accepted)
                   .withColumn("_accepted", F.size("_reasons") == 0))
        # One write per table: accepted and rejected rows land in two folders of it.
        ok, bad = ops.stage_split(name, checked, "_accepted", table_schema)
        ok = ok or ops.stage(name, ops.spark.createDataFrame([], table_schema))
        staged.append(ok)
        accepted[name] = ops.read_staged(ok)
        if bad is not None:
            rejected_schema = T.StructType([*table_schema.fields, T.StructField("_reasons", T.ArrayType(T.StringType()))])
            rows = ops.spark.read.schema(rejected_schema).parquet(bad.path)
            rejects.append(ingest.rejected(rows, name))
    quarantine = reduce(DataFrame.unionByName, rejects) if rejects else ops.spark.createDataFrame(
        [], "table_name string, row_key bigint, reason string")
    staged.append(ops.stage(QUARANTINE, quarantine))
    ops.publish(*staged)
    return ops.table(QUARANTINE)


def clean_operational_tables(ops: Store, names=schemas.LOAD_ORDER) -> DataFrame:
    """Replaces the accepted tables in ``ops`` with cleaned versions, keeping ids.

    All cleaned tables (``names``, in load order) are staged before any is
    published.  Returns one row per table with the rows read and written.
    """
    current = {name: ops.table(name) for name in names}
    staged = {}
    for name in names:
        if name == "customers":
            df = cleaning.clean_customers(current[name])
        elif name == "purchases":
            df = cleaning.clean_orders(current["purchases"], current["customers"])
        elif name == "installments":
            df = cleaning.clean_installments(current[name])
        elif name == "repayments_log":
            df = cleaning.clean_repayments(current[name], ops.read_staged(staged["installments"]))
        else:
            df = current[name]
        staged[name] = ops.stage(name, df)
    # All row counts, before and after, in one job.
    counts = reduce(DataFrame.unionByName, [
        current[name].select(F.lit(name).alias("table_name"), F.lit(0).alias("w")).unionByName(
            ops.read_staged(staged[name]).select(F.lit(name).alias("table_name"), F.lit(1).alias("w")))
        for name in names])
    totals = {r.table_name: (r.rows_read, r.rows_written) for r in counts.groupBy("table_name").agg(
        F.count_if(F.col("w") == 0).alias("rows_read"), F.count_if(F.col("w") == 1).alias("rows_written")).collect()}
    ops.publish(*[staged[name] for name in names])
    rows = [(name, *totals.get(name, (0, 0))) for name in names]
    return ops.spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_written bigint")


def _check_fact(fact: DataFrame, customers: DataFrame, merchants: DataFrame, dates: DataFrame) -> list[str]:
    """Every broken rule of the staged fact, found in one job."""
    checks = [fact.groupBy("order_id").count().where(F.col("count") > 1)
              .select(F.lit("repeated order_id in the fact").alias("problem")).limit(1)]
    for col, dim, key in (("customer_id", customers, "customer_id"), ("merchant_id", merchants, "merchant_id"),
                          ("order_date_key", dates, "date_key")):
        keys = dim.select(F.col(key).alias(col))
        checks.append(fact.where(F.col(col).isNotNull()).join(keys, col, "left_anti")
                      .select(F.lit(f"fact {col} without a dimension row").alias("problem")).limit(1))
    return sorted(r.problem for r in reduce(DataFrame.unionByName, checks).collect())


def _fact_layout(fact: DataFrame) -> DataFrame:
    return fact.select(*schemas.FACT_COLUMNS, warehouse.order_month())


def build_warehouse(ops: Store, dw: Store, calendar_start: str = warehouse.CALENDAR_START,
                    calendar_end: str = warehouse.CALENDAR_END) -> DataFrame:
    """Rebuilds the star from the cleaned operational tables in ``ops``.

    Dimensions, calendar and fact are staged and checked first (fact keys
    unique; every non-NULL customer, merchant and date key present in its
    dimension).  Only then is the namespace dropped and recreated, dimensions
    published before the fact; if that fails, the previous tables come back.
    The fact is partitioned by order month.
    """
    spark = ops.spark
    customers = warehouse.dim_customers(ops.table("customers"))
    merchants = warehouse.dim_merchants(ops.table("merchants"))
    dates = warehouse.calendar_dimension(spark, calendar_start, calendar_end)
    fact = warehouse.fact_orders(ops.table("purchases"), ops.table("payment_plans"))
    s_cust = dw.stage("dim_customers", customers)
    s_merch = dw.stage("dim_merchants", merchants)
    s_date = dw.stage("dim_date", dates)
    s_fact = dw.stage(FACT, _fact_layout(fact), FACT_PARTITION)
    problems = _check_fact(dw.read_staged(s_fact), dw.read_staged(s_cust), dw.read_staged(s_merch),
                           dw.read_staged(s_date))
    if problems:
        raise LoadCheckFailed("; ".join(problems))
    with dw.ensure().all_or_none(*WAREHOUSE):
        dw.publish_only(s_cust, s_merch, s_date, s_fact)
    return dw.table(FACT).select(*schemas.FACT_COLUMNS)


def stage_new_orders(ops: Store, dw: Store, as_of, lookback: str | None, customers: DataFrame, merchants: DataFrame) -> Staged:
    """Writes the financed orders that the fact lacks, without adding them to it yet.

    Takes orders stamped at or after ``as_of - lookback``, or every order when
    ``lookback`` is None, with their lowest plan's terms.  Fails if one of them
    has a customer, merchant or date without a row in these dimensions.
    """
    orders = ops.table("purchases")
    if lookback is not None:
        cutoff = tf.ts_literal(as_of) - tf.interval(lookback)
        orders = orders.where(F.col("order_date") >= cutoff)
    # Plans are narrowed to the window's orders before the lowest plan per order is chosen.
    plans = ops.table("payment_plans").join(orders.select("order_id"), "order_id", "left_semi")
    candidates = warehouse.fact_orders(orders, plans)
    # An order keeps its first fact row even if its date was corrected since, so ids of every month count.
    existing = dw.table(FACT).select("order_id").join(candidates.select("order_id"), "order_id", "left_semi")
    staged = dw.stage(FACT, _fact_layout(candidates.join(existing, "order_id", "left_anti")), FACT_PARTITION)
    problems = _check_fact(dw.read_staged(staged), customers, merchants, dw.table("dim_date"))
    if problems:
        raise LoadCheckFailed("; ".join(problems))
    return staged


def incremental_load(ops: Store, dw: Store, as_of, lookback: str | None = "1 hour") -> DataFrame:
    """Upserts both dimensions from full snapshots, then appends new financed orders.

    Everything is staged and checked first, and all tables change or none.
    Existing facts never change, so a replay or retry appends nothing new.
    """
    dims = {}
    for name, source in (("dim_customers", warehouse.dim_customers(ops.table("customers"))),
                         ("dim_merchants", warehouse.dim_merchants(ops.table("merchants")))):
        dims[name] = dw.stage(name, merges.upsert(dw.table(name), source, source.columns[0]))
    orders = stage_new_orders(ops, dw, as_of, lookback, *map(dw.read_staged, dims.values()))
    with dw.all_or_none(*WAREHOUSE):
        dw.publish(*dims.values())
        dw.add(orders)
    return dw.table(FACT).select(*schemas.FACT_COLUMNS)


def undo_load(dw: Store, version: str | None = None) -> str:
    """Brings all warehouse tables back together to a recorded version: by default, to before the last load.

    This also mends a warehouse whose last load stopped between two tables.
    Undoing again changes nothing.  Returns the version's name.
    """
    version = version or max(dw.versions(), default=None)
    if version is None:
        raise LookupError("no load on record")
    dw.restore(version)
    return version


def prepare_operational(spark: SparkSession, root: str, ops: Store, visible_at=None,
                        names=WAREHOUSE_SOURCES) -> DataFrame:
    """Admits and cleans the raw tables ``names`` under ``root`` (rows loaded by ``visible_at`` only)."""
    raw = {name: tables.read_table(spark, root, name) for name in names}
    if visible_at is not None:
        cutoff = tf.ts_literal(visible_at)
        raw = {name: (df.where(F.col("loaded_at") <= cutoff) if "loaded_at" in df.columns else df)
               for name, df in raw.items()}
    quarantine = ingest_operational_tables(raw, ops)
    clean_operational_tables(ops, names)
    return quarantine


def _stores(spark: SparkSession, name: str) -> tuple[Store, Store]:
    base = new_workspace(spark, name)
    tag = run_id(name).replace("-", "_")
    return Store(spark, f"ops_{tag}", f"{base}/ops"), Store(spark, f"dw_{tag}", f"{base}/dw")


# Jobs of (spark, root) ------------------------------------------------------------------

def ingest_operational_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """Admits the raw tables under ``root``; returns the quarantine (table, row key, reason)."""
    ops, _ = _stores(spark, "ingest")
    return ingest_operational_tables(tables.read_operational(spark, root), ops)


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected rows per table and reason after admitting the raw tables under ``root``."""
    quarantine = ingest_operational_tables_job(spark, root)
    return quarantine.groupBy("table_name", "reason").agg(F.count(F.lit(1)).alias("rows"))


def clean_operational_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """Admits, then cleans in place; returns rows read and written per table."""
    ops, _ = _stores(spark, "clean")
    ingest_operational_tables(tables.read_operational(spark, root), ops)
    return clean_operational_tables(ops)


def build_warehouse_job(spark: SparkSession, root: str) -> DataFrame:
    """Admits, cleans and rebuilds the star; returns the fact as written."""
    ops, dw = _stores(spark, "warehouse")
    prepare_operational(spark, root, ops)
    return build_warehouse(ops, dw)


def monthly_financials_end_to_end(spark: SparkSession, root: str) -> DataFrame:
    """Admit, clean and rebuild from the raw tables, then report GMV, orders and interest per month."""
    ops, dw = _stores(spark, "monthly")
    prepare_operational(spark, root, ops)
    build_warehouse(ops, dw)
    return reports.monthly_trend(dw.table(FACT))


HOURLY_AS_OF = "2025-05-23 14:00:00"
HOURLY_T0 = "2025-05-23 13:00:00"
CATCH_UP_AS_OF = "2026-07-01 00:00:00"
CATCH_UP_T0 = "2026-01-01 00:00:00"


def _warehouse_and_later_rows(spark: SparkSession, root: str, name: str, t0, as_of) -> tuple[Store, Store]:
    """The warehouse built from rows loaded by ``t0``, and the operational tables with rows loaded by ``as_of``.

    The two snapshots are independent, so they are prepared from two threads
    and Spark runs their jobs side by side.
    """
    ops, dw = _stores(spark, name)
    later, _ = _stores(spark, f"{name}-later")

    def initial() -> None:
        prepare_operational(spark, root, ops, visible_at=t0)
        build_warehouse(ops, dw)

    with ThreadPoolExecutor(max_workers=2) as pool:
        done = [pool.submit(initial), pool.submit(prepare_operational, spark, root, later, as_of)]
        for future in done:
            future.result()
    return dw, later


def hourly_incremental_load(spark: SparkSession, root: str, as_of: str = HOURLY_AS_OF, t0: str = HOURLY_T0,
                            lookback: str = "1 hour") -> DataFrame:
    """Warehouse built at ``t0``, then one hourly run at ``as_of``; returns the whole fact."""
    dw, later = _warehouse_and_later_rows(spark, root, "hourly", t0, as_of)
    return incremental_load(later, dw, as_of, lookback)


def catch_up_fact_load(spark: SparkSession, root: str, as_of: str = CATCH_UP_AS_OF,
                       t0: str = CATCH_UP_T0) -> DataFrame:
    """Warehouse built at ``t0``, then a catch-up run at ``as_of`` with no time window."""
    dw, later = _warehouse_and_later_rows(spark, root, "catchup", t0, as_of)
    return incremental_load(later, dw, as_of, None)


def _row_counts(dw: Store) -> dict[str, int]:
    """Rows of each warehouse table, in one job."""
    every = reduce(DataFrame.unionByName, [dw.table(name).select(F.lit(name).alias("table_name")) for name in WAREHOUSE])
    return dict(every.groupBy("table_name").count().collect())


def undo_warehouse_load(spark: SparkSession, root: str, as_of: str = CATCH_UP_AS_OF, t0: str = CATCH_UP_T0) -> DataFrame:
    """Warehouse built at ``t0``, then a load of all later orders and both change feeds, then its undo.

    Returns each table's rows before the load, after it and after the undo.
    """
    dw, later = _warehouse_and_later_rows(spark, root, "undo", t0, as_of)
    before = _row_counts(dw)
    with dw.all_or_none(*WAREHOUSE):
        customers = dimensions.apply_customer_feed(dw, tables.read_table(spark, root, "customer_updates"))
        merchants = dimensions.apply_merchant_feed(dw, tables.read_table(spark, root, "merchant_updates"))
        dw.add(stage_new_orders(later, dw, as_of, None, customers, merchants))
    loaded = _row_counts(dw)
    undo_load(dw)
    after = _row_counts(dw)
    return spark.createDataFrame([(name, *(counts.get(name, 0) for counts in (before, loaded, after))) for name in WAREHOUSE],
                                 "table_name string, rows_before bigint, rows_loaded bigint, rows_after bigint")


def unused_folders(store: Store) -> DataFrame:
    """Data folders of a namespace that no table or partition uses any more; nothing is deleted.

    ``needed_for_undo`` marks folders that a recorded version refers to:
    without them, that version can't be restored.
    """
    spark = store.spark
    recorded = {f"{t.path}/{folder}" if t.partition_by else t.path
                for version in store.versions() for t in store.recorded(version).values() if t
                for folder in t.partitions or [f"{LOAD}={load}" for load in t.loads] or ("",)}
    needed = {files.absolute(spark, path) for path in recorded}
    rows = []
    for table, folder in store.unused_folders():
        count, size, changed = files.usage(spark, folder)
        rows.append((table, folder, count, size, changed, any(f"{folder}/".startswith(f"{n}/") or n.startswith(f"{folder}/") for n in needed)))
    return spark.createDataFrame(rows, "table_name string, folder string, files bigint, bytes bigint, changed bigint, needed_for_undo boolean"
                                 ).withColumn("changed", F.timestamp_millis("changed").cast("timestamp_ntz"))


def unused_table_folders(spark: SparkSession, root: str, as_of: str = CATCH_UP_AS_OF, t0: str = CATCH_UP_T0) -> DataFrame:
    """Folders that a rebuild at ``t0``, a catch-up load and its undo leave without a table in the warehouse."""
    dw, later = _warehouse_and_later_rows(spark, root, "unused", t0, as_of)
    incremental_load(later, dw, as_of, None)
    undo_load(dw)
    return unused_folders(dw)


# Plain-SQL statements of what the writing jobs return (admission, cleaning reload, rebuild).

INGEST_OPERATIONAL_TABLES_SQL = with_(admitted_ctes()) + quarantine_sql()

QUARANTINE_SUMMARY_SQL = with_(admitted_ctes()) + (
    "SELECT table_name, reason, count(*) AS rows FROM (" + quarantine_sql() + ") GROUP BY 1, 2")

CLEAN_OPERATIONAL_TABLES_SQL = with_(ADMITTED_CLEAN) + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ok_{name}) AS rows_read, "
    f"(SELECT count(*) FROM {written}) AS rows_written"
    for name, written in (("customers", "cl_customers"), ("merchants", "ok_merchants"),
                          ("products", "ok_products"), ("purchases", "cl_purchases"),
                          ("payment_plans", "ok_payment_plans"), ("installments", "cl_installments"),
                          ("repayments_log", "cl_repayments")))

BUILD_WAREHOUSE_SQL = with_(ADMITTED_CLEAN) + "SELECT " + ", ".join(schemas.FACT_COLUMNS) + " FROM dw_fact"

MONTHLY_FINANCIALS_END_TO_END_SQL = with_(ADMITTED_CLEAN) + f"""
SELECT CAST(year(order_time) AS INTEGER) AS year, CAST(month(order_time) AS INTEGER) AS month,
       {money_sum('total_amount')} AS gmv, count(*) AS orders, {interest()} AS interest_revenue
FROM dw_fact WHERE order_time IS NOT NULL GROUP BY 1, 2"""


def _load_sql(t0: str, as_of: str, lookback_hours: int | None) -> str:
    window = (f" AND order_time >= TIMESTAMP '{as_of}' - INTERVAL {lookback_hours} HOUR"
              if lookback_hours is not None else "")
    cols = ", ".join(schemas.FACT_COLUMNS)
    return with_(snapshot_fact_ctes(t0, "0"), snapshot_fact_ctes(as_of, "1")) + f"""
SELECT {cols} FROM fact0
UNION ALL
SELECT {cols} FROM fact1 WHERE order_id NOT IN (SELECT order_id FROM fact0){window}"""


HOURLY_INCREMENTAL_LOAD_SQL = _load_sql(HOURLY_T0, HOURLY_AS_OF, 1)

CATCH_UP_FACT_LOAD_SQL = _load_sql(CATCH_UP_T0, CATCH_UP_AS_OF, None)

_UNDO_COUNTS = {
    "dim_customers": ("(SELECT count(*) FROM ok0_customers)",
                      "(SELECT count(*) FROM (SELECT customer_id FROM ok0_customers UNION SELECT customer_id FROM customer_updates))"),
    "dim_merchants": ("(SELECT count(*) FROM ok0_merchants)",
                      "(SELECT count(*) FROM (SELECT merchant_id FROM ok0_merchants UNION SELECT merchant_id FROM merchant_updates))"),
    "dim_date": ("2557", "2557"),
    FACT: ("(SELECT count(*) FROM fact0)",
           "(SELECT count(*) FROM (SELECT order_id FROM fact0 UNION SELECT order_id FROM fact1))"),
}
UNDO_WAREHOUSE_LOAD_SQL = with_(snapshot_fact_ctes(CATCH_UP_T0, "0"), snapshot_fact_ctes(CATCH_UP_AS_OF, "1")) + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, {before} AS rows_before, {loaded} AS rows_loaded, {before} AS rows_after"
    for name, (before, loaded) in _UNDO_COUNTS.items())
