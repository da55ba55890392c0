"""Property tests: the text rules agree with plain Python and cleaning is idempotent."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lendstar.functions import text
from lendstar.operators import cleaning
from lendstar.sources import schemas

PADDING = st.sampled_from([" ", "\t", "\n", "\r", "\x0b", "\x1c", "\x1f", "\xa0", " ", "　", ""])
WORD = st.text(alphabet=st.characters(min_codepoint=0x41, max_codepoint=0x7a) | st.sampled_from("éÉ ńŃ-"),
               min_size=0, max_size=8)
PADDED = st.builds(lambda a, w, b: a + w + b, st.lists(PADDING, max_size=3).map("".join), WORD,
                   st.lists(PADDING, max_size=3).map("".join))


def _python_label(v):
    if v is None:
        return "Unknown"
    s = v.strip()
    if s.lower() == "none":
        return "Unknown"
    return s[:1].upper() + s[1:].lower()


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(st.none(), PADDED, st.sampled_from(["none", " NONE\t", "None"])), min_size=1,
                max_size=40))
def test_text_rules_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(text.strip("v").alias("s"), text.normalize_label("v").alias("c")).collect()
    assert [r.s for r in got] == [None if v is None else v.strip() for v in values]
    assert [r.c for r in got] == [_python_label(v) for v in values]


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(PADDED, st.one_of(st.none(), PADDED),
                          st.one_of(st.none(), st.sampled_from(["010-ERR-1", "ERRERR", "x"])),
                          st.one_of(st.none(), st.integers(-10_000, 10_000))), min_size=1, max_size=20))
def test_cleaning_customers_twice_equals_once(spark, rows):
    df = spark.createDataFrame(
        [(i, n, c, p, None if lim is None else Decimal(lim), None) for i, (n, c, p, lim) in enumerate(rows)],
        schemas.CUSTOMERS)
    once = cleaning.clean_customers(df)
    twice = cleaning.clean_customers(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert once.where(F.col("city") != text.strip("city")).count() == 0


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(st.none(), st.integers(-2_000_000, 9_999_999)), min_size=1, max_size=60))
def test_exact_mean_rounds_half_up_like_decimal(spark, cents):
    from decimal import ROUND_HALF_UP

    from lendstar.functions import money
    values = [None if c is None else Decimal(c).scaleb(-2) for c in cents]
    df = spark.createDataFrame([(v,) for v in values], "v decimal(10,2)")
    got = df.agg(money.exact_mean("v").cast("decimal(10,2)")).first()[0]
    present = [v for v in values if v is not None]
    want = (sum(present) / len(present)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) if present else None
    assert got == want
