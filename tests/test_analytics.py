"""Linked accounts, sketches, the change-feed upserts and the risk model, against brute force."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from lendstar.operators import graph, model
from lendstar.plans import analytics, dimensions
from lendstar.plans.context import Lending
from lendstar.sources import schemas
from lendstar.sources.store import Store
from lendstar.sources.workspace import new_workspace, run_id
from tests.conftest import duck

D = Decimal
T = dt.datetime


def _components(pairs_by_key: dict[str, list[int]], nodes: list[int]) -> dict[int, int]:
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for members in pairs_by_key.values():
        for a in members[1:]:
            ra, rb = find(a), find(members[0])
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_linked_groups_match_union_find(spark):
    # Made-up customers: a chain 1-2 (phone), 2-3 (name in city), 3-4 (phone); 5 alone; 6-7 same name other case.
    rows = [(1, "Ann", "Giza", "p1"), (2, "Bob", "Tanta", "p1"), (3, "bob", "Tanta", "p3"), (4, "Cy", "Giza", "p3"),
            (5, "Dee", "Giza", None), (6, "EVE", "Giza", None), (7, "eve", "Giza", "p7"), (8, "Eve", "Tanta", None)]
    df = spark.createDataFrame([(i, n, c, p, D("1.00"), None) for i, n, c, p in rows], schemas.CUSTOMERS)
    got = {r.customer_id: (r.group_id, r.group_size) for r in graph.linked_customer_groups(df).collect()}
    keys: dict[str, list[int]] = {}
    for i, n, c, p in rows:
        if p is not None:
            keys.setdefault("p" + p, []).append(i)
        keys.setdefault("n" + n.lower() + "|" + c, []).append(i)
    comp = _components(keys, [r[0] for r in rows])
    sizes = {}
    for label in comp.values():
        sizes[label] = sizes.get(label, 0) + 1
    want = {n: (label, sizes[label]) for n, label in comp.items() if sizes[label] >= 2}
    assert got == want
    assert got[4] == (1, 4) and 5 not in got


def test_approx_distinct_within_five_percent(spark, mid_root):
    got = {r.merchant_id: r for r in analytics.approx_distinct_customers_per_merchant(spark, mid_root).collect()}
    con = duck(mid_root)
    exact = con.execute(analytics.APPROX_DISTINCT_CUSTOMERS_PER_MERCHANT_EXACT_SQL).fetchall()
    assert len(exact) == len(got)
    for merchant, orders, buyers in exact:
        assert got[merchant].orders == orders
        assert abs(got[merchant].approx_buyers - buyers) <= 0.05 * buyers


def test_approx_quantiles_within_tolerance(spark, mid_root):
    got = {r.category: r for r in analytics.approx_order_amount_quantiles(spark, mid_root).collect()}
    exact = duck(mid_root).execute(analytics.APPROX_ORDER_AMOUNT_QUANTILES_EXACT_SQL).fetchall()
    assert len(exact) == len(got)
    for category, orders, *qs in exact:
        row = got[category]
        assert row.orders == orders
        for name, want in zip(("p25", "p50", "p75", "p90"), qs):
            assert abs(getattr(row, name) - want) <= 0.05 * abs(want)


def _brute_force_feed(customers, feed, key, rank):
    latest = {}
    for r in feed:
        k = r[key]
        if k not in latest or rank(r) > rank(latest[k]):
            latest[k] = r
    return latest


def test_customer_feed_matches_brute_force_and_replays(spark, mid_root):
    ctx = Lending(spark, mid_root)
    got = {r.customer_id: tuple(r) for r in dimensions.apply_customer_updates(spark, mid_root).collect()}
    feed = [r.asDict() for r in ctx.raw("customer_updates").collect()]

    def rank(r):
        return (r["updated_at"], r["credit_limit"] is not None, r["credit_limit"] or 0)

    latest = _brute_force_feed(None, feed, "customer_id", rank)
    base = {r.customer_id: tuple(r) for r in ctx.customers.select(*schemas.DIM_CUSTOMERS.fieldNames()).collect()}
    assert set(got) == set(base) | set(latest)
    for k, v in latest.items():
        assert got[k][3] == (abs(v["credit_limit"]) if v["credit_limit"] is not None else None)
    for k in set(base) - set(latest):
        assert got[k] == base[k]
    # Applying the same feed again changes nothing.
    dw = Store(spark, f"dw_{run_id('replay').replace('-', '_')}", new_workspace(spark, "replay")).ensure()
    dw.replace("dim_customers", spark.createDataFrame(list(got.values()), schemas.DIM_CUSTOMERS))
    again = {r.customer_id: tuple(r) for r in dimensions.apply_customer_feed(dw, ctx.raw("customer_updates")).collect()}
    assert again == got


def test_merchant_feed_takes_newest_version_as_given(spark, mid_root):
    ctx = Lending(spark, mid_root)
    got = {r.merchant_id: tuple(r) for r in dimensions.apply_merchant_updates(spark, mid_root).collect()}
    feed = [r.asDict() for r in ctx.raw("merchant_updates").collect()]

    def rank(r):
        return (r["updated_at"], r["commission_rate"] is not None, r["commission_rate"] or 0)

    latest = _brute_force_feed(None, feed, "merchant_id", rank)
    for k, v in latest.items():
        assert got[k][:2] == (k, v["merchant_name"])
        assert got[k][3] == v["commission_rate"]


def test_late_model_beats_chance_on_held_out_rows(spark, mid_root):
    ctx = Lending(spark, mid_root)
    features = model.installment_features(ctx.installments, ctx.plans, ctx.raw("purchases"), ctx.customers,
                                          ctx.merchants).cache()
    assert model.holdout_auc(features) > 0.55
    scored = analytics.late_payment_risk_model(spark, mid_root)
    probs = scored.agg(F.min("late_probability"), F.max("late_probability"), F.count(F.lit(1))).first()
    assert 0.0 <= probs[0] <= probs[1] <= 1.0
    assert probs[2] == ctx.installments.where("installment_status = 'active'").count()
    features.unpersist()


def test_odd_tables_run_everywhere(spark):
    """Sketches and groups also run on tables with NULLs, repeated rows and repeated keys."""
    from tests.conftest import data_dir
    root = os.path.join(data_dir(), "odd")
    for job in (analytics.approx_distinct_customers_per_merchant, analytics.approx_order_amount_quantiles,
                analytics.linked_customer_groups, dimensions.apply_customer_updates):
        job(spark, root).count()


def test_linked_groups_match_sql_on_linked_rows(spark, tmp_path):
    from tests.conftest import assert_same
    # Made-up customers with chains of shared phones and names.
    rows = [(1, "Ann", "Giza", "p1"), (2, "Bob", "Tanta", "p1"), (3, "bob ", "tanta", "p3"), (4, "Cy", "Giza", "p3"),
            (5, "Dee", "Giza", None), (6, "EVE", "Giza", None), (7, "eve", "Giza", "p7"), (8, "Eve", "Tanta", None),
            (9, None, None, "p7"), (10, "Zed", None, None), (11, "zed", "none", None)]
    root = str(tmp_path / "tables")
    spark.createDataFrame([(i, n, c, p, D("1.00"), None) for i, n, c, p in rows], schemas.CUSTOMERS) \
        .write.parquet(os.path.join(root, "customers.parquet"))
    assert_same(analytics.linked_customer_groups(spark, root), root, analytics.LINKED_CUSTOMER_GROUPS_SQL)
    assert analytics.linked_customer_groups(spark, root).count() == 9


def test_a_long_chain_of_links_is_one_group(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 905), (905, 901), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in graph.components(links).collect()}
    assert found == {**{i: 0 for i in range(301)}, 900: 900, 901: 900, 905: 900}


def test_no_links_no_components(spark):
    assert graph.components(spark.createDataFrame([(1, 1), (None, 2)], "a long, b long")).count() == 0
