"""Render-then-extract and format-then-parse round trips on generated values."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridlake.functions.html import cell_text
from gridlake.functions.numbers import parse_number

TEXT = st.text(alphabet=st.sampled_from(list("abcXYZ ç&<>;019.,-")), min_size=0, max_size=12)


def escape(s):
    return s.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;").replace(" ", "&nbsp;")


@settings(max_examples=25, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=8))
def test_cell_text_round_trip(spark, texts):
    df = spark.createDataFrame([(f"\n  <b>{escape(t)}</b><!-- x -->  ", t) for t in texts],
                               "inner string, want string")
    got = df.select(cell_text(F.col("inner")).alias("got"), "want").collect()
    for r in got:
        assert r.got == r.want.replace(" ", " ").strip("  ")


def brazilian(x):
    whole, frac = f"{x:.3f}".split(".")
    groups = []
    while len(whole) > 3:
        groups.insert(0, whole[-3:])
        whole = whole[:-3]
    return ".".join([whole] + groups) + "," + frac


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=10**12), min_size=1, max_size=8))
def test_number_round_trip(spark, thousandths):
    values = [t / 1000 for t in thousandths]
    df = spark.createDataFrame([(brazilian(v), v) for v in values], "raw string, want double")
    for r in df.select(parse_number(F.col("raw")).alias("got"), "want").collect():
        assert abs(r.got - r.want) <= 1e-9 * max(1.0, abs(r.want))
