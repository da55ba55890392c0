"""Declared schemas of the operational and warehouse tables.

Reading with a declared schema avoids footer sampling on large folders and
fails loudly when a file's types drift.  Ids are BIGINT, money is
DECIMAL(10,2), rates are DECIMAL(4,2) percentages and timestamps carry no
time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

ID = T.LongType()
MONEY = T.DecimalType(10, 2)
RATE = T.DecimalType(4, 2)
TS = T.TimestampNTZType()
TEXT = T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CUSTOMERS = _schema(
    ("customer_id", ID), ("full_name", TEXT), ("city", TEXT), ("phone_number", TEXT),
    ("credit_limit", MONEY), ("signup_date", TS),
)
CUSTOMER_UPDATES = _schema(*[(f.name, f.dataType) for f in CUSTOMERS.fields], ("updated_at", TS))
MERCHANTS = _schema(
    ("merchant_id", ID), ("merchant_name", TEXT), ("category", TEXT), ("commission_rate", RATE),
)
MERCHANT_UPDATES = _schema(*[(f.name, f.dataType) for f in MERCHANTS.fields], ("updated_at", TS))
PRODUCTS = _schema(
    ("product_id", ID), ("merchant_id", ID), ("product_name", TEXT), ("price", MONEY),
)
PURCHASES = _schema(
    ("order_id", ID), ("customer_id", ID), ("merchant_id", ID), ("total_amount", MONEY),
    ("order_date", TS), ("loaded_at", TS),
)
PAYMENT_PLANS = _schema(
    ("plan_id", ID), ("order_id", ID), ("duration_months", T.IntegerType()),
    ("interest_rate", RATE), ("loaded_at", TS),
)
INSTALLMENTS = _schema(
    ("installment_id", ID), ("plan_id", ID), ("due_date", TS), ("monthly_payment_amount", MONEY),
    ("installment_status", TEXT),
)
REPAYMENTS_LOG = _schema(
    ("repayment_id", ID), ("installment_id", ID), ("amount_paid", MONEY), ("payment_date", TS),
    ("payment_method", TEXT),
)

OPERATIONAL = {
    "customers": CUSTOMERS,
    "merchants": MERCHANTS,
    "products": PRODUCTS,
    "purchases": PURCHASES,
    "payment_plans": PAYMENT_PLANS,
    "installments": INSTALLMENTS,
    "repayments_log": REPAYMENTS_LOG,
}
FEEDS = {"customer_updates": CUSTOMER_UPDATES, "merchant_updates": MERCHANT_UPDATES}
ALL_TABLES = {**OPERATIONAL, **FEEDS}

# The seven operational tables in load order: every parent precedes its children.
LOAD_ORDER = ("customers", "merchants", "products", "purchases", "payment_plans",
              "installments", "repayments_log")

# Primary key of each operational table (always its first column).
KEYS = {name: schema.fields[0].name for name, schema in OPERATIONAL.items()}

# References between operational tables: (child, column, parent).
REFERENCES = (
    ("products", "merchant_id", "merchants"),
    ("purchases", "customer_id", "customers"),
    ("purchases", "merchant_id", "merchants"),
    ("payment_plans", "order_id", "purchases"),
    ("installments", "plan_id", "payment_plans"),
    ("repayments_log", "installment_id", "installments"),
)

# Longest text, in characters, that each column may hold (VARCHAR(n) of the store).
TEXT_LIMITS = {
    "customers": {"full_name": 150, "city": 50, "phone_number": 50},
    "merchants": {"merchant_name": 100, "category": 50},
    "products": {"product_name": 150},
    "installments": {"installment_status": 20},
    "repayments_log": {"payment_method": 30},
}

DIM_CUSTOMERS = _schema(("customer_id", ID), ("full_name", TEXT), ("city", TEXT), ("credit_limit", MONEY))
DIM_MERCHANTS = MERCHANTS
DIM_DATE = _schema(
    ("date_key", T.DateType()), ("year", T.IntegerType()), ("quarter", T.IntegerType()),
    ("month", T.IntegerType()), ("month_name", TEXT), ("day", T.IntegerType()),
    ("day_of_week", T.IntegerType()), ("day_name", TEXT), ("is_weekend", T.BooleanType()),
)
FACT_ORDERS = _schema(
    ("order_id", ID), ("customer_id", ID), ("merchant_id", ID), ("order_date_key", T.DateType()),
    ("total_amount", MONEY), ("order_time", TS), ("duration_months", T.IntegerType()),
    ("interest_rate", RATE),
)
FACT_COLUMNS = tuple(f.name for f in FACT_ORDERS.fields)
