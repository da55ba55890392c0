"""Lazily built cleaned tables, fact and star for one snapshot of the operational store.

Every property is a DataFrame plan; nothing runs until a report acts on it.
Reports pick only the pieces they read, so a merchant report never joins the
customer dimension and a fact-only report never touches dimensions at all.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendstar.operators import cleaning, warehouse
from lendstar.sources import tables

# Default point in time for balance, aging and forecast views.
DEFAULT_AS_OF = "2026-07-01 00:00:00"
# Default evaluation time for recency scores.
RFM_AS_OF = "2027-01-01 00:00:00"


class Lending:
    """The operational tables under ``root`` and everything derived from them."""

    def __init__(self, spark: SparkSession, root: str, layout: str = tables.DEFAULT_LAYOUT,
                 visible_at=None):
        self.spark = spark
        self.root = root
        self.layout = layout
        self.visible_at = visible_at

    def raw(self, name: str) -> DataFrame:
        df = tables.read_table(self.spark, self.root, name, self.layout)
        if self.visible_at is not None and "loaded_at" in df.columns:
            # Rows land in the store at loaded_at; later rows are not yet visible.
            df = df.where(F.col("loaded_at") <= F.lit(str(self.visible_at)).cast("timestamp_ntz"))
        return df

    @cached_property
    def customers(self) -> DataFrame:
        return cleaning.clean_customers(self.raw("customers"))

    @cached_property
    def merchants(self) -> DataFrame:
        return self.raw("merchants")

    @cached_property
    def orders(self) -> DataFrame:
        return cleaning.clean_orders(self.raw("purchases"), self.raw("customers"))

    @cached_property
    def plans(self) -> DataFrame:
        return self.raw("payment_plans")

    @cached_property
    def installments(self) -> DataFrame:
        return cleaning.clean_installments(self.raw("installments"))

    @cached_property
    def repayments(self) -> DataFrame:
        return cleaning.clean_repayments(self.raw("repayments_log"), self.raw("installments"))

    @cached_property
    def repayments_with_due(self) -> DataFrame:
        """Cleaned repayments that keep their installment's due date."""
        return cleaning.clean_repayments(self.raw("repayments_log"), self.raw("installments"), keep_due=True)

    @cached_property
    def calendar(self) -> DataFrame:
        return warehouse.calendar_dimension(self.spark)

    @cached_property
    def fact(self) -> DataFrame:
        return warehouse.fact_orders(self.orders, self.plans)

    def star(self, customers: bool = False, merchants: bool = False, dates: bool = False) -> DataFrame:
        return warehouse.star_view(
            self.fact,
            self.customers if customers else None,
            self.merchants if merchants else None,
            self.calendar if dates else None)
