"""Cleaned operational tables and warehouse tables as jobs of ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendstar.operators import warehouse
from lendstar.plans.context import Lending
from lendstar.plans.sql_fragments import (CALENDAR, CLEAN_CUSTOMERS, CLEAN_INSTALLMENTS, CLEAN_ORDERS,
                                          CLEAN_REPAYMENTS, FACT, STAR, with_)


def clean_customers(spark: SparkSession, root: str) -> DataFrame:
    """Every customer with trimmed name, normalized city, repaired phone and non-negative limit."""
    return Lending(spark, root).customers


CLEAN_CUSTOMERS_SQL = with_(CLEAN_CUSTOMERS) + "SELECT * FROM clean_customers"


def clean_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders with missing amounts filled, unknown customers dropped, early dates repaired."""
    return Lending(spark, root).orders


CLEAN_ORDERS_SQL = with_(CLEAN_ORDERS) + "SELECT * FROM clean_orders"


def clean_installments(spark: SparkSession, root: str) -> DataFrame:
    """Installments with outlier amounts replaced and unknown statuses coerced to active."""
    return Lending(spark, root).installments


CLEAN_INSTALLMENTS_SQL = with_(CLEAN_INSTALLMENTS) + "SELECT * FROM clean_installments"


def clean_repayments(spark: SparkSession, root: str) -> DataFrame:
    """Repayments of known installments with far-too-early payment dates repaired."""
    return Lending(spark, root).repayments


CLEAN_REPAYMENTS_SQL = with_(CLEAN_REPAYMENTS) + (
    "SELECT repayment_id, installment_id, amount_paid, payment_date, payment_method FROM clean_repayments")


def dim_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension from the cleaned customers."""
    return warehouse.dim_customers(Lending(spark, root).customers)


DIM_CUSTOMERS_SQL = with_(CLEAN_CUSTOMERS) + "SELECT customer_id, full_name, city, credit_limit FROM clean_customers"


def dim_merchants(spark: SparkSession, root: str) -> DataFrame:
    """Merchant dimension, values as stored."""
    return warehouse.dim_merchants(Lending(spark, root).merchants)


DIM_MERCHANTS_SQL = "SELECT merchant_id, merchant_name, category, commission_rate FROM merchants"


def fact_orders(spark: SparkSession, root: str) -> DataFrame:
    """One row per cleaned order with a plan, carrying its lowest plan's terms."""
    return Lending(spark, root).fact


FACT_ORDERS_SQL = with_(FACT) + "SELECT * FROM fact"


def star_view(spark: SparkSession, root: str) -> DataFrame:
    """Every fact row with its customer, merchant and calendar attributes."""
    return Lending(spark, root).star(customers=True, merchants=True, dates=True)


STAR_VIEW_SQL = with_(STAR) + (
    "SELECT " + ", ".join(warehouse.STAR_COLUMNS) + " FROM star")

CALENDAR_DIMENSION_SQL = with_(CALENDAR) + "SELECT * FROM calendar"
