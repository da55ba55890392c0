"""Data-quality checks: keys, references, text limits and known defect classes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendstar.functions import text
from lendstar.functions import time as tf
from lendstar.operators.cleaning import ALLOWED_STATUSES, OUTLIER_THRESHOLD
from lendstar.sources import schemas


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def find_duplicate_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values that occur more than once, and the count of NULL keys."""
    return (df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("occurrences"))
            .where((F.col("occurrences") > 1) | F.col("key_value").isNull())
            .select(F.lit(table_name).alias("table_name"), F.col("key_value").cast("long").alias("key_value"),
                    "occurrences"))


def duplicate_key_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated or NULL keys of all seven operational tables."""
    return _union([find_duplicate_keys(tables[name], schemas.KEYS[name], name) for name in schemas.LOAD_ORDER])


def find_orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str, child_table: str,
                 child_key: str) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent key."""
    keys = parent.select(F.col(pk).alias(fk)).where(F.col(fk).isNotNull())
    orphans = child.where(F.col(fk).isNotNull()).join(keys, fk, "left_anti")
    return orphans.select(F.lit(child_table).alias("child_table"), F.col(child_key).alias("child_key"),
                          F.lit(fk).alias("fk_column"), F.col(fk).alias("fk_value"))


def orphan_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphaned references of every parent-child relationship."""
    return _union([
        find_orphans(tables[child], col, tables[parent], schemas.KEYS[parent], child, schemas.KEYS[child])
        for child, col, parent in schemas.REFERENCES])


def _defect(name: str, table: str, count: Column) -> Column:
    return F.struct(F.lit(name).alias("defect"), F.lit(table).alias("table_name"), count.alias("rows"))


def defect_audit(customers: DataFrame, purchases: DataFrame, installments: DataFrame,
                 repayments: DataFrame) -> DataFrame:
    """Rows showing each known defect class; every count is zero after cleaning.

    Each table is scanned once with all of its counters; the two date checks
    join only the columns they need.
    """
    name, city = F.col("full_name"), F.col("city")
    c = customers.agg(F.array(
        _defect("name_padding", "customers", F.count_if(name != text.strip(name))),
        _defect("city_not_normalised", "customers",
                F.count_if(city.isNotNull() & (city != text.normalize_label(city)))),
        _defect("city_missing", "customers", F.count_if(city.isNull())),
        _defect("phone_err", "customers", F.count_if(F.col("phone_number").contains("ERR"))),
        _defect("negative_credit_limit", "customers", F.count_if(F.col("credit_limit") < 0)),
    ).alias("d"))
    p = purchases.agg(F.array(
        _defect("order_amount_missing", "purchases", F.count_if(F.col("total_amount").isNull()))).alias("d"))
    signups = customers.select("customer_id", "signup_date")
    before = (purchases.select("customer_id", "order_date").join(signups, "customer_id", "inner")
              .agg(F.array(_defect("order_before_signup", "purchases",
                                   F.count_if(F.col("order_date") < F.col("signup_date")))).alias("d")))
    status = F.col("installment_status")
    i = installments.agg(F.array(
        _defect("status_invalid", "installments", F.count_if(status.isNull() | ~status.isin(*ALLOWED_STATUSES))),
        _defect("installment_outlier", "installments",
                F.count_if(F.col("monthly_payment_amount") > F.lit(OUTLIER_THRESHOLD).cast("decimal(10,2)"))),
    ).alias("d"))
    dues = installments.select("installment_id", "due_date")
    early = (repayments.select("installment_id", "payment_date").join(dues, "installment_id", "inner")
             .agg(F.array(_defect("payment_too_early", "repayments_log",
                                  F.count_if(F.col("payment_date") < F.col("due_date") - tf.days(360))))
                  .alias("d")))
    return (_union([c, p, before, i, early])
            .select(F.inline("d"))
            .select("defect", "table_name", F.col("rows").cast("long").alias("rows")))


def too_long(df: DataFrame, table: str) -> list[tuple[str, Column]]:
    """(reason, condition) for every text column of ``table`` that exceeds its limit."""
    return [(f"too long: {col}", F.char_length(F.col(col)) > limit)
            for col, limit in schemas.TEXT_LIMITS.get(table, {}).items()]
