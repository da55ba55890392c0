"""The command line runs a report and a full refresh."""

from __future__ import annotations

from lendstar.__main__ import main


def test_report_and_refresh(spark, small_root, tmp_path):
    out = str(tmp_path / "gmv")
    assert main(["report", "gmv", "--root", small_root, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1
    ops, dw = f"ops_cli@{tmp_path / 'ops'}", f"dw_cli@{tmp_path / 'dw'}"
    assert main(["refresh", "--raw", small_root, "--ops", ops, "--dw", dw]) == 0
    fact = spark.table("dw_cli.fact_orders")
    rows = fact.count()
    assert rows == fact.select("order_id").distinct().count() > 0
    assert main(["compact", "--dw", dw]) == 0
    assert spark.table("dw_cli.fact_orders").count() == rows
