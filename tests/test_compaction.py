"""Merging the files of the fact.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lendstar.operators import warehouse
from lendstar.plans import compaction, jobs
from lendstar.sources import schemas
from lendstar.sources.store import Store
from lendstar.sources.workspace import new_workspace, run_id


def _load(spark, ids):
    """Orders of January, February and without a time, by the remainder of their id; March only has order 100."""
    times = {0: dt.datetime(2024, 1, 5), 1: dt.datetime(2024, 2, 5), 2: None}
    rows = [(i, 1, 1, None, None, dt.datetime(2024, 3, 1) if i == 100 else times[i % 3], 3, None) for i in ids]
    return spark.createDataFrame(rows, schemas.FACT_ORDERS).withColumn("order_month", F.trunc("order_time", "month")).coalesce(1)


@pytest.fixture
def dw(spark):
    store = Store(spark, f"dw_{run_id('compact').replace('-', '_')}", new_workspace(spark, "compact")).ensure()
    store.replace(jobs.FACT, _load(spark, [*range(10), 100]), jobs.FACT_PARTITION)
    for first in (10, 20):
        store.append(jobs.FACT, _load(spark, range(first, first + 10)))
    return store


def _report(df):
    return {(r.year, r.month): (r.orders, r.files_before, r.files_after) for r in df.collect()}


def test_months_get_the_fewest_files_and_keep_their_rows(dw):
    rows = sorted(map(str, dw.table(jobs.FACT).collect()))
    assert _report(compaction.compact_fact(dw, 4)) == {
        (2024, 1): (10, 3, 3), (2024, 2): (10, 3, 3), (None, None): (10, 3, 3), (2024, 3): (1, 1, 1)}
    assert _report(compaction.compact_fact(dw, 7)) == {
        (2024, 1): (10, 3, 2), (2024, 2): (10, 3, 2), (None, None): (10, 3, 2), (2024, 3): (1, 1, 1)}
    march = [p for p in dw.current(jobs.FACT).partitions if p.endswith("2024-03-01")]
    at_once = dw.current(jobs.FACT)
    assert _report(compaction.compact_fact(dw, 7))[2024, 1] == (10, 2, 2) and dw.current(jobs.FACT) == at_once
    assert sorted(map(str, dw.table(jobs.FACT).collect())) == rows
    # Loads go on as before, and an undo brings the old files back.
    dw.append(jobs.FACT, dw.table(jobs.FACT).where("order_id = 100").withColumn("order_id", F.lit(101).cast("long")))
    assert _report(compaction.compact_fact(dw, 100)) == {
        (2024, 1): (10, 2, 1), (2024, 2): (10, 2, 1), (None, None): (10, 2, 1), (2024, 3): (2, 2, 1)}
    jobs.undo_load(dw)
    assert march[0] in dw.current(jobs.FACT).partitions and dw.table(jobs.FACT).count() == 32


def test_a_failed_swap_leaves_the_old_files_in_use(dw, monkeypatch):
    before, add = dw.current(jobs.FACT), Store._add_loads
    failures = iter([True])

    def failing(self, staged):
        if next(failures, False):
            raise RuntimeError("stopped while the table was re-registered")
        add(self, staged)

    monkeypatch.setattr(Store, "_add_loads", failing)
    with pytest.raises(RuntimeError):
        compaction.compact_fact(dw, 100)
    assert dw.current(jobs.FACT) == before and dw.table(jobs.FACT).count() == 31


def test_changed_rows_are_never_published(dw, monkeypatch):
    before, distributed = dw.current(jobs.FACT), compaction._in_full_files
    monkeypatch.setattr(compaction, "_in_full_files", lambda *given: distributed(*given).where("order_id != 7"))
    with pytest.raises(jobs.LoadCheckFailed):
        compaction.compact_fact(dw, 100)
    assert dw.current(jobs.FACT) == before
