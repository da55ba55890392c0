"""Shapes of the physical plans: no Python in the hot path, narrow scans, pushed filters."""

from __future__ import annotations

import contextlib
import io

import pytest

from lendstar.plans import cleaning, lending, quality, reports, risk


def _explained(df, mode: str) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def _plan(df) -> str:
    return _explained(df, "simple")


READ_ONLY = [
    cleaning.clean_customers, cleaning.clean_orders, cleaning.clean_installments, cleaning.clean_repayments,
    cleaning.fact_orders, cleaning.star_view, quality.defect_audit, quality.orphan_audit,
    quality.duplicate_key_audit, reports.monthly_trend, reports.merchant_volumes, reports.interest_decomposition,
    reports.top_customers, reports.city_order_volume, reports.rolling_7day_gmv, reports.merchant_rank_by_year,
    reports.decomposition_high_value_split, lending.installment_schedule, lending.repayment_reconciliation,
    lending.missed_by_hourly_window, risk.customer_outstanding_balance, risk.merchant_risk_scorecard,
]


@pytest.mark.parametrize("job", READ_ONLY, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, small_root, job):
    plan = _plan(job(spark, small_root))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_scans_read_only_needed_columns(spark, small_root):
    plan = _plan(reports.monthly_trend(spark, small_root))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "purchases" in line]
    assert scans and all("loaded_at" not in line and "merchant_id" not in line for line in scans)


def test_time_window_reaches_the_scan(spark, small_root):
    plan = _plan(lending.recent_orders_window(spark, small_root))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "GreaterThanOrEqual(order_date" in scan


def test_fact_only_reports_do_not_join_customers_dimension(spark, small_root):
    plan = _plan(reports.merchant_volumes(spark, small_root))
    assert "full_name" not in plan and "credit_limit" not in plan


def test_only_bounded_tables_are_broadcast_by_hint(spark, small_root):
    # Plans built by the library hint broadcasts only for the calendar.
    df = cleaning.star_view(spark, small_root)
    text = _explained(df, "extended")
    analyzed = text.split("== Analyzed Logical Plan ==")[1].split("== Optimized Logical Plan ==")[0]
    assert analyzed.count("ResolvedHint (strategy=broadcast)") == 1


@pytest.mark.parametrize("job", [lending.collection_efficiency, lending.repayment_reconciliation],
                         ids=lambda j: j.__name__)
def test_payments_are_summed_without_holding_every_installment(spark, small_root, job):
    # An aggregate keyed by installment would hold about as many groups as there are payments.
    plan = _plan(job(spark, small_root))
    assert "Window [" in plan and "Aggregate(keys=[installment_id" not in plan
