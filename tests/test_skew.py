"""A customer holding a third of all orders is split across tasks, and results stay whole."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
from decimal import Decimal

from lendstar.operators import cleaning
from lendstar.sources import schemas

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_hot_customer_is_split_and_no_order_is_lost(spark):
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    try:
        t = dt.datetime(2024, 6, 1, 12)
        # Made-up orders: customer 1 (a shared guest account) places every third order.
        orders = spark.createDataFrame(
            [(i, 1 if i % 3 == 0 else 2 + i % 500, 1, Decimal("10.00"), t, t) for i in range(30_000)],
            schemas.PURCHASES)
        customers = spark.createDataFrame(
            [(c, f"name {c}", "Giza", "0", Decimal("1.00"), dt.datetime(2024, 1, 1)) for c in range(1, 502)],
            schemas.CUSTOMERS)
        cleaned = cleaning.repair_order_dates(orders, customers)
        rows = cleaned.collect()
        assert len(rows) == 30_000
        assert sum(1 for r in rows if r.customer_id == 1) == 10_000
        # After the run, the adaptive plan shows its final form.
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            cleaned.explain()
        assert "skew=true" in out.getvalue()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
