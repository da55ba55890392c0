"""Each job's Spark result equals its plain-SQL statement on the shared tables."""

from __future__ import annotations

import pytest

from lendstar.plans import analytics, cleaning, dimensions, jobs, ledger, lending, quality, reports, risk, settlement
from tests.conftest import assert_same

CASES = {
    "clean_customers": (cleaning.clean_customers, cleaning.CLEAN_CUSTOMERS_SQL),
    "clean_orders": (cleaning.clean_orders, cleaning.CLEAN_ORDERS_SQL),
    "clean_installments": (cleaning.clean_installments, cleaning.CLEAN_INSTALLMENTS_SQL),
    "clean_repayments": (cleaning.clean_repayments, cleaning.CLEAN_REPAYMENTS_SQL),
    "dim_customers": (cleaning.dim_customers, cleaning.DIM_CUSTOMERS_SQL),
    "dim_merchants": (cleaning.dim_merchants, cleaning.DIM_MERCHANTS_SQL),
    "fact_orders": (cleaning.fact_orders, cleaning.FACT_ORDERS_SQL),
    "star_view": (cleaning.star_view, cleaning.STAR_VIEW_SQL),
    "duplicate_key_audit": (quality.duplicate_key_audit, quality.DUPLICATE_KEY_AUDIT_SQL),
    "orphan_audit": (quality.orphan_audit, quality.ORPHAN_AUDIT_SQL),
    "defect_audit": (quality.defect_audit, quality.DEFECT_AUDIT_SQL),
    "gmv": (reports.gmv, reports.GMV_SQL),
    "total_orders": (reports.total_orders, reports.TOTAL_ORDERS_SQL),
    "interest_revenue": (reports.interest_revenue, reports.INTEREST_REVENUE_SQL),
    "executive_overview": (reports.executive_overview, reports.EXECUTIVE_OVERVIEW_SQL),
    "monthly_trend": (reports.monthly_trend, reports.MONTHLY_TREND_SQL),
    "merchant_volumes": (reports.merchant_volumes, reports.MERCHANT_VOLUMES_SQL),
    "orders_by_hour": (reports.orders_by_hour, reports.ORDERS_BY_HOUR_SQL),
    "peak_order_hour": (reports.peak_order_hour, reports.PEAK_ORDER_HOUR_SQL),
    "interest_decomposition": (reports.interest_decomposition, reports.INTEREST_DECOMPOSITION_SQL),
    "avg_credit_limit_by_city": (reports.avg_credit_limit_by_city, reports.AVG_CREDIT_LIMIT_BY_CITY_SQL),
    "merchant_rank_by_year": (reports.merchant_rank_by_year, reports.MERCHANT_RANK_BY_YEAR_SQL),
    "merchant_yoy_growth": (reports.merchant_yoy_growth, reports.MERCHANT_YOY_GROWTH_SQL),
    "top_customers": (reports.top_customers, reports.TOP_CUSTOMERS_SQL),
    "top_merchants_per_category": (reports.top_merchants_per_category, reports.TOP_MERCHANTS_PER_CATEGORY_SQL),
    "city_order_volume": (reports.city_order_volume, reports.CITY_ORDER_VOLUME_SQL),
    "plan_mix_by_category": (reports.plan_mix_by_category, reports.PLAN_MIX_BY_CATEGORY_SQL),
    "quarterly_interest_by_category": (reports.quarterly_interest_by_category,
                                       reports.QUARTERLY_INTEREST_BY_CATEGORY_SQL),
    "merchant_commission_revenue": (reports.merchant_commission_revenue, reports.MERCHANT_COMMISSION_REVENUE_SQL),
    "weekend_vs_weekday_orders": (reports.weekend_vs_weekday_orders, reports.WEEKEND_VS_WEEKDAY_ORDERS_SQL),
    "rolling_7day_gmv": (reports.rolling_7day_gmv, reports.ROLLING_7DAY_GMV_SQL),
    "signup_cohort_activity": (reports.signup_cohort_activity, reports.SIGNUP_COHORT_ACTIVITY_SQL),
    "first_order_lag": (reports.first_order_lag, reports.FIRST_ORDER_LAG_SQL),
    "repeat_customers_by_merchant": (reports.repeat_customers_by_merchant, reports.REPEAT_CUSTOMERS_BY_MERCHANT_SQL),
    "customer_lifetime_value": (reports.customer_lifetime_value, reports.CUSTOMER_LIFETIME_VALUE_SQL),
    "customer_rfm_segments": (reports.customer_rfm_segments, reports.CUSTOMER_RFM_SEGMENTS_SQL),
    "decomposition_high_value_split": (reports.decomposition_high_value_split,
                                       reports.DECOMPOSITION_HIGH_VALUE_SPLIT_SQL),
    "installment_schedule": (lending.installment_schedule, lending.INSTALLMENT_SCHEDULE_SQL),
    "schedule_mismatches": (lending.schedule_mismatches, lending.SCHEDULE_MISMATCHES_SQL),
    "repayment_reconciliation": (lending.repayment_reconciliation, lending.REPAYMENT_RECONCILIATION_SQL),
    "payment_amount_mismatches": (lending.payment_amount_mismatches, lending.PAYMENT_AMOUNT_MISMATCHES_SQL),
    "duplicate_payments": (lending.duplicate_payments, lending.DUPLICATE_PAYMENTS_SQL),
    "early_payment_days": (lending.early_payment_days, lending.EARLY_PAYMENT_DAYS_SQL),
    "monthly_collections": (lending.monthly_collections, lending.MONTHLY_COLLECTIONS_SQL),
    "payment_method_mix": (lending.payment_method_mix, lending.PAYMENT_METHOD_MIX_SQL),
    "ledger_sequence_numbers": (lending.ledger_sequence_numbers, lending.LEDGER_SEQUENCE_NUMBERS_SQL),
    "multi_plan_orders": (lending.multi_plan_orders, lending.MULTI_PLAN_ORDERS_SQL),
    "orders_without_plan": (lending.orders_without_plan, lending.ORDERS_WITHOUT_PLAN_SQL),
    "merchant_catalog_summary": (lending.merchant_catalog_summary, lending.MERCHANT_CATALOG_SUMMARY_SQL),
    "missed_by_hourly_window": (lending.missed_by_hourly_window, lending.MISSED_BY_HOURLY_WINDOW_SQL),
    "recent_orders_window": (lending.recent_orders_window, lending.RECENT_ORDERS_WINDOW_SQL),
    "customer_outstanding_balance": (risk.customer_outstanding_balance, risk.CUSTOMER_OUTSTANDING_BALANCE_SQL),
    "credit_utilization": (risk.credit_utilization, risk.CREDIT_UTILIZATION_SQL),
    "portfolio_snapshot": (risk.portfolio_snapshot, risk.PORTFOLIO_SNAPSHOT_SQL),
    "installment_aging": (risk.installment_aging, risk.INSTALLMENT_AGING_SQL),
    "cash_flow_forecast": (risk.cash_flow_forecast, risk.CASH_FLOW_FORECAST_SQL),
    "late_rate_by_merchant": (risk.late_rate_by_merchant, risk.LATE_RATE_BY_MERCHANT_SQL),
    "late_rate_by_duration": (risk.late_rate_by_duration, risk.LATE_RATE_BY_DURATION_SQL),
    "installment_status_by_due_month": (risk.installment_status_by_due_month,
                                        risk.INSTALLMENT_STATUS_BY_DUE_MONTH_SQL),
    "merchant_risk_scorecard": (risk.merchant_risk_scorecard, risk.MERCHANT_RISK_SCORECARD_SQL),
    "installment_vintage_delinquency": (risk.installment_vintage_delinquency,
                                        risk.INSTALLMENT_VINTAGE_DELINQUENCY_SQL),
    "collection_efficiency": (lending.collection_efficiency, lending.COLLECTION_EFFICIENCY_SQL),
    "ingest_operational_tables": (jobs.ingest_operational_tables_job, jobs.INGEST_OPERATIONAL_TABLES_SQL),
    "quarantine_summary": (jobs.quarantine_summary, jobs.QUARANTINE_SUMMARY_SQL),
    "clean_operational_tables": (jobs.clean_operational_tables_job, jobs.CLEAN_OPERATIONAL_TABLES_SQL),
    "build_warehouse": (jobs.build_warehouse_job, jobs.BUILD_WAREHOUSE_SQL),
    "monthly_financials_end_to_end": (jobs.monthly_financials_end_to_end, jobs.MONTHLY_FINANCIALS_END_TO_END_SQL),
    "hourly_incremental_load": (jobs.hourly_incremental_load, jobs.HOURLY_INCREMENTAL_LOAD_SQL),
    "catch_up_fact_load": (jobs.catch_up_fact_load, jobs.CATCH_UP_FACT_LOAD_SQL),
    "undo_warehouse_load": (jobs.undo_warehouse_load, jobs.UNDO_WAREHOUSE_LOAD_SQL),
    "apply_customer_updates": (dimensions.apply_customer_updates, dimensions.APPLY_CUSTOMER_UPDATES_SQL),
    "apply_merchant_updates": (dimensions.apply_merchant_updates, dimensions.APPLY_MERCHANT_UPDATES_SQL),
    "refresh_installment_statuses": (ledger.refresh_installment_statuses, ledger.REFRESH_INSTALLMENT_STATUSES_SQL),
    "backfill_repayment_ledger": (ledger.backfill_repayment_ledger, ledger.BACKFILL_REPAYMENT_LEDGER_SQL),
    "customer_history": (ledger.customer_history, ledger.CUSTOMER_HISTORY_SQL),
    "credit_limit_check_at_order": (ledger.credit_limit_check_at_order, ledger.CREDIT_LIMIT_CHECK_AT_ORDER_SQL),
    "delinquency_roll_rates": (ledger.delinquency_roll_rates, ledger.DELINQUENCY_ROLL_RATES_SQL),
    "interest_earned_by_month": (ledger.interest_earned_by_month, ledger.INTEREST_EARNED_BY_MONTH_SQL),
    "allocate_repayments": (settlement.allocate_repayments, settlement.ALLOCATE_REPAYMENTS_SQL),
    "merchant_payouts": (settlement.merchant_payouts, settlement.MERCHANT_PAYOUTS_SQL),
    "forget_inactive_customers": (settlement.forget_inactive_customers, settlement.FORGET_INACTIVE_CUSTOMERS_SQL),
    "linked_customer_groups": (analytics.linked_customer_groups, analytics.LINKED_CUSTOMER_GROUPS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, mid_root, name):
    job, sql = CASES[name]
    assert_same(job(spark, mid_root), mid_root, sql)


@pytest.mark.parametrize("name", ["clean_orders", "fact_orders", "monthly_trend", "orphan_audit",
                                  "ingest_operational_tables", "clean_operational_tables",
                                  "apply_customer_updates", "apply_merchant_updates", "linked_customer_groups",
                                  "duplicate_key_audit", "repayment_reconciliation", "customer_rfm_segments",
                                  "ledger_sequence_numbers", "schedule_mismatches", "top_customers",
                                  "allocate_repayments", "merchant_payouts", "forget_inactive_customers"])
def test_matches_sql_on_odd_rows(spark, name):
    """The same on a copy of the tables with NULLs, repeated rows and repeated keys."""
    import os

    from tests.conftest import data_dir
    root = os.path.join(data_dir(), "odd")
    job, sql = CASES[name]
    assert_same(job(spark, root), root, sql)
