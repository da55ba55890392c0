"""Data-quality audits of the operational tables, as jobs of ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendstar.operators import quality
from lendstar.plans.context import Lending
from lendstar.plans.sql_fragments import normalize_label, strip
from lendstar.sources import schemas, tables


def duplicate_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Repeated or NULL primary keys in each of the seven operational tables."""
    return quality.duplicate_key_audit(tables.read_operational(spark, root))


DUPLICATE_KEY_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, CAST({key} AS BIGINT) AS key_value, count(*) AS occurrences "
    f"FROM {name} GROUP BY {key} HAVING count(*) > 1 OR {key} IS NULL"
    for name, key in ((n, schemas.KEYS[n]) for n in schemas.LOAD_ORDER))


def orphan_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose non-NULL reference has no parent, for every relationship."""
    return quality.orphan_audit(tables.read_operational(spark, root))


ORPHAN_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}' AS child_table, c.{schemas.KEYS[child]} AS child_key, '{col}' AS fk_column, "
    f"c.{col} AS fk_value FROM {child} c WHERE c.{col} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {parent} p WHERE p.{schemas.KEYS[parent]} = c.{col})"
    for child, col, parent in schemas.REFERENCES)


def defect_audit(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of each known defect class, to measure quality before and after cleaning."""
    ctx = Lending(spark, root)
    return quality.defect_audit(ctx.raw("customers"), ctx.raw("purchases"), ctx.raw("installments"),
                                ctx.raw("repayments_log"))


DEFECT_AUDIT_SQL = f"""
SELECT 'name_padding' AS defect, 'customers' AS table_name, count(*) FILTER (WHERE full_name <> {strip('full_name')}) AS rows FROM customers
UNION ALL SELECT 'city_not_normalised', 'customers', count(*) FILTER (WHERE city IS NOT NULL AND city <> {normalize_label('city')}) FROM customers
UNION ALL SELECT 'city_missing', 'customers', count(*) FILTER (WHERE city IS NULL) FROM customers
UNION ALL SELECT 'phone_err', 'customers', count(*) FILTER (WHERE contains(phone_number, 'ERR')) FROM customers
UNION ALL SELECT 'negative_credit_limit', 'customers', count(*) FILTER (WHERE credit_limit < 0) FROM customers
UNION ALL SELECT 'order_amount_missing', 'purchases', count(*) FILTER (WHERE total_amount IS NULL) FROM purchases
UNION ALL SELECT 'order_before_signup', 'purchases', count(*) FILTER (WHERE p.order_date < c.signup_date)
  FROM purchases p JOIN customers c ON p.customer_id = c.customer_id
UNION ALL SELECT 'status_invalid', 'installments', count(*) FILTER (WHERE installment_status IS NULL
  OR installment_status NOT IN ('completed', 'active', 'late')) FROM installments
UNION ALL SELECT 'installment_outlier', 'installments', count(*) FILTER (WHERE monthly_payment_amount > 50000.00) FROM installments
UNION ALL SELECT 'payment_too_early', 'repayments_log', count(*) FILTER (WHERE r.payment_date < i.due_date - INTERVAL 360 DAY)
  FROM repayments_log r JOIN installments i ON r.installment_id = i.installment_id"""
