from pyspark.sql import functions as F

from gridlake.functions.numbers import is_fallback, normalize_separators, parse_number

CASES = [
    ("1.234.567", "1234567", 1234567.0, False),
    ("0,439", "0.439", 0.439, False),
    ("12,5%", "12.5%", 12.5, False),
    ("-", "-", 0.0, True),
    ("", "", 0.0, True),
    ("abc", "abc", 0.0, True),
    ("1,2,3", "1.2,3", 1.2, False),
    ("-0", "-0", 0.0, False),
]


def test_brazilian_numbers(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "raw string")
    out = df.select("raw", normalize_separators(F.col("raw")).alias("n"),
                    parse_number(F.col("raw")).alias("v"), is_fallback(F.col("raw")).alias("f"))
    got = {r.raw: (r.n, r.v, r.f) for r in out.collect()}
    for raw, norm, value, fallback in CASES:
        assert got[raw] == (norm, value, fallback), raw


def test_null_is_zero(spark):
    df = spark.createDataFrame([(None,)], "raw string")
    assert df.select(parse_number(F.col("raw"))).first()[0] == 0.0
