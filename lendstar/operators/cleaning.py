"""Cleaning rules for the operational tables.

Each rule is a DataFrame-to-DataFrame function.  Global statistics (the mean
order amount, the mean normal installment) are scalar subqueries: Spark runs
the one-row aggregate once and feeds the value to the row-wise projection, so
no data is collected on the driver and no join is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendstar.functions import money, text
from lendstar.functions import time as tf

ALLOWED_STATUSES = ("completed", "active", "late")
OUTLIER_THRESHOLD = "50000.00"


def trim_text(df: DataFrame, col: str, null_as: str | None = None) -> DataFrame:
    """Strips outer white space from a text column; NULL stays NULL unless ``null_as`` is given."""
    out = text.strip(col)
    if null_as is not None:
        out = F.coalesce(out, F.lit(null_as))
    return df.withColumn(col, out)


def normalize_label(df: DataFrame, col: str, missing: str = "Unknown") -> DataFrame:
    """Strips and capitalizes a label; NULL and 'none' in any case become ``missing``."""
    return df.withColumn(col, text.normalize_label(col, missing))


def repair_text(df: DataFrame, col: str, old: str = "ERR", new: str = "00") -> DataFrame:
    """Replaces every exact occurrence of ``old`` with ``new`` in a text column."""
    return df.withColumn(col, text.repair_text(col, old, new))


def flip_negative(df: DataFrame, col: str) -> DataFrame:
    """Negative values become positive; zero and NULL stay."""
    return df.withColumn(col, F.abs(F.col(col)))


def coerce_domain(df: DataFrame, col: str, allowed=ALLOWED_STATUSES, default: str = "active") -> DataFrame:
    """Any value outside ``allowed`` (case-sensitive, NULL included) becomes ``default``."""
    c = F.col(col)
    return df.withColumn(col, F.when(c.isin(*allowed), c).otherwise(F.lit(default)))


def mean_value(df: DataFrame, col: str, where: Column | None = None) -> Column:
    """Scalar subquery: exact mean of ``col`` (optionally over rows matching ``where``)."""
    src = df if where is None else df.where(where)
    return src.select(money.exact_mean(col).alias("mean")).scalar()


def impute_mean(df: DataFrame, col: str, fill: Column | None = None) -> DataFrame:
    """Fills NULLs of ``col`` with the exact global mean (or a given fill value)."""
    dtype = df.schema[col].dataType.simpleString()
    fill = mean_value(df, col) if fill is None else fill
    return df.withColumn(col, F.coalesce(F.col(col), fill.cast(dtype)))


def replace_outliers(df: DataFrame, col: str, threshold: str = OUTLIER_THRESHOLD) -> DataFrame:
    """Values strictly above ``threshold`` become the exact mean of values strictly below it."""
    dtype = df.schema[col].dataType.simpleString()
    limit = F.lit(threshold).cast(dtype)
    mean = mean_value(df, col, F.col(col) < limit)
    return df.withColumn(col, F.when(F.col(col) > limit, mean.cast(dtype)).otherwise(F.col(col)))


def clean_customers(customers: DataFrame) -> DataFrame:
    """Trims names, normalizes cities, repairs phone numbers, flips negative limits."""
    return (customers
            .withColumn("full_name", text.strip("full_name"))
            .withColumn("city", text.normalize_label("city"))
            .withColumn("phone_number", text.repair_text("phone_number"))
            .withColumn("credit_limit", F.abs("credit_limit")))


def repair_order_dates(orders: DataFrame, customers: DataFrame, offset: str = "1 hour") -> DataFrame:
    """Inner join on customer; an order dated before signup moves to signup plus ``offset``.

    Orders with a NULL or unknown customer are dropped.  The join shuffles on
    customer_id; adaptive execution splits a hot customer (a shared guest
    account) across tasks instead of sending it to one.
    """
    signups = customers.select("customer_id", "signup_date")
    joined = orders.join(signups, "customer_id", "inner")
    early = F.col("order_date") < F.col("signup_date")
    return (joined
            .withColumn("order_date",
                        F.when(early, F.col("signup_date") + tf.interval(offset)).otherwise(F.col("order_date")))
            .select(*orders.columns))


def clean_orders(purchases: DataFrame, customers: DataFrame, fill: Column | None = None) -> DataFrame:
    """Mean-imputes amounts over all orders, then drops unknown customers and repairs dates."""
    filled = impute_mean(purchases, "total_amount", fill)
    return repair_order_dates(filled, customers)


def clean_installments(installments: DataFrame) -> DataFrame:
    """Replaces amounts above 50,000 with the mean normal amount; coerces unknown statuses."""
    out = replace_outliers(installments, "monthly_payment_amount")
    return coerce_domain(out, "installment_status")


def repair_payment_dates(repayments: DataFrame, installments: DataFrame,
                         max_early: str = "360 days", offset: str = "1 day",
                         keep_due: bool = False) -> DataFrame:
    """Inner join on installment; a payment over ``max_early`` before due moves to due minus ``offset``.

    With ``keep_due`` the installment's due_date stays as an extra column.
    """
    dues = installments.select("installment_id", "due_date")
    joined = repayments.join(dues, "installment_id", "inner")
    too_early = F.col("payment_date") < F.col("due_date") - tf.interval(max_early)
    return (joined
            .withColumn("payment_date",
                        F.when(too_early, F.col("due_date") - tf.interval(offset)).otherwise(F.col("payment_date")))
            .select(*repayments.columns, *(["due_date"] if keep_due else [])))


def clean_repayments(repayments: DataFrame, installments: DataFrame, keep_due: bool = False) -> DataFrame:
    """Drops payments of unknown installments and repairs payments dated far too early."""
    return repair_payment_dates(repayments, installments, keep_due=keep_due)


def clean_tables(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Applies every cleaning rule; merchants, products and plans pass through."""
    customers = clean_customers(tables["customers"])
    installments = clean_installments(tables["installments"])
    return {
        "customers": customers,
        "merchants": tables["merchants"],
        "products": tables["products"],
        "purchases": clean_orders(tables["purchases"], tables["customers"]),
        "payment_plans": tables["payment_plans"],
        "installments": installments,
        "repayments_log": clean_repayments(tables["repayments_log"], installments),
    }
