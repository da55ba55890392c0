"""Streaming loads: restart from checkpoints, replayed batches, out-of-order feeds."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from lendstar.sources import schemas
from lendstar.sources.store import Store
from lendstar.sources.workspace import new_workspace, run_id
from lendstar.streaming import loads

D = Decimal
T = dt.datetime


def _store(spark, name):
    base = new_workspace(spark, name)
    return base, Store(spark, f"st_{run_id(name).replace('-', '_')}", f"{base}/tables")


def _land(spark, folder, name, part, rows):
    spark.createDataFrame(rows, schemas.ALL_TABLES[name]).coalesce(1).write.parquet(f"{folder}/{name}/{part:04d}")


def _stream(spark, folder, name):
    return (spark.readStream.schema(schemas.ALL_TABLES[name]).option("maxFilesPerTrigger", 1)
            .parquet(f"{folder}/{name}/*"))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_order_load_waits_for_plans_and_resumes(spark, tmp_path):
    base, out = _store(spark, "order-stream-test")
    landing = str(tmp_path / "landing")
    t = T(2024, 3, 1, 12)
    customers = spark.createDataFrame([(1, "A", "Giza", "1", D("10.00"), T(2024, 1, 1))], schemas.CUSTOMERS)
    fill = F.lit("7.00").cast("decimal(10,2)")

    def run():
        loads.start_order_load(_stream(spark, landing, "purchases"), _stream(spark, landing, "payment_plans"),
                               customers, out, f"{base}/checkpoint", fill).awaitTermination()

    # Made-up orders: 3 has an unknown customer, 2 has no amount and its plan comes later.
    _land(spark, landing, "purchases", 0, [(1, 1, 1, D("100.00"), t, t), (2, 1, 1, None, t, t),
                                           (3, 9, 1, D("5.00"), t, t)])
    _land(spark, landing, "payment_plans", 0, [(10, 1, 3, D("5.00"), t)])
    run()
    assert [r.order_id for r in out.table(loads.FACT).collect()] == [1]

    _land(spark, landing, "payment_plans", 1, [(5, 2, 6, D("2.00"), t), (11, 1, 12, D("9.00"), t)])
    _land(spark, landing, "purchases", 1, [(1, 1, 1, D("100.00"), t, t)])
    run()
    fact = {r.order_id: (r.total_amount, r.duration_months) for r in out.table(loads.FACT).collect()}
    assert fact == {1: (D("100.00"), 3), 2: (D("7.00"), 6)}

    # Replaying a batch that was already applied adds nothing.
    replay = spark.createDataFrame([(2, 1, 1, None, t, t, 5, 6, D("2.00"))],
                                   "order_id bigint, customer_id bigint, merchant_id bigint, "
                                   "total_amount decimal(10,2), order_date timestamp_ntz, loaded_at timestamp_ntz, "
                                   "plan_id bigint, duration_months int, interest_rate decimal(4,2)")
    loads.load_pair_batch(replay, out)
    assert out.table(loads.FACT).count() == 2


def test_customer_feed_in_any_order_matches_batch(spark, tmp_path):
    base, out = _store(spark, "customer-stream-test")
    landing = str(tmp_path / "landing")
    out.ensure().replace("dim_customers", spark.createDataFrame(
        [(1, "Old", "Giza", D("1.00")), (2, "Keep", "Tanta", D("2.00"))], schemas.DIM_CUSTOMERS))
    v = [(1, " New ", "cairo", "1", D("-5.00"), None, T(2024, 2, 1)),
         (1, "Older", "giza", "1", D("9.00"), None, T(2024, 1, 1)),
         (1, "Tie-low", "x", "1", None, None, T(2024, 2, 1)),
         (3, "Fresh", None, "3", D("3.00"), None, T(2024, 1, 5))]
    # Newest versions land first, the older one afterwards.
    _land(spark, landing, "customer_updates", 0, [v[0], v[3]])
    _land(spark, landing, "customer_updates", 1, [v[1], v[2], v[0]])
    loads.start_customer_updates(_stream(spark, landing, "customer_updates"), out,
                                 f"{base}/checkpoint").awaitTermination()
    got = _rows(out.table("dim_customers"))
    assert got == [(1, "New", "Cairo", D("5.00")), (2, "Keep", "Tanta", D("2.00")), (3, "Fresh", "Unknown", D("3.00"))]


def test_arrivals_and_collections_resume_without_double_counting(spark, tmp_path):
    base, out = _store(spark, "monitor-stream-test")
    landing = str(tmp_path / "landing")
    t = T(2024, 3, 1, 12, 30)
    orders = [(1, 1, 1, D("10.00"), t, t), (2, 1, 1, D("5.00"), t - dt.timedelta(hours=2), t),
              (3, 1, 1, None, None, t + dt.timedelta(hours=1))]
    repayments = [(1, 1, D("3.00"), t, "Cash"), (2, 1, D("4.00"), t, "Cash"), (3, 1, D("1.00"), None, "Cash")]
    _land(spark, landing, "purchases", 0, orders[:2])
    _land(spark, landing, "repayments_log", 0, repayments[:2])

    def run():
        loads.start_arrivals_per_hour(_stream(spark, landing, "purchases"), out,
                                      f"{base}/ck-arrivals").awaitTermination()
        loads.start_collections_by_day(_stream(spark, landing, "repayments_log"), out,
                                       f"{base}/ck-collections").awaitTermination()

    run()
    _land(spark, landing, "purchases", 1, orders[2:])
    # Repayment 2 is delivered a second time.
    _land(spark, landing, "repayments_log", 1, repayments[1:])
    run()
    assert _rows(out.table("arrivals_per_hour")) == [
        (T(2024, 3, 1, 12), 2, 1, D("15.00")), (T(2024, 3, 1, 13), 1, 1, None)]
    assert _rows(out.table("collections_by_day")) == [(dt.date(2024, 3, 1), 2, D("7.00"))]
