"""The lenient number rule and the missing-value test."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tarmac.functions.numbers import is_missing_text, lenient_float, lenient_int, plain_decimal
from tarmac.operators.cleaning import cast_numeric
from tarmac.plans.cleaning import cast_validation_counts
from tarmac.sources.tables import flight_records

CASES = [
    ("NA", None), ("", None), ("NaN", None), ("2147483648", None), ("1e2", None), (".", None),
    (" 12 ", 12), ("0005", 5), ("+3", 3), ("12.7", 12), ("-12.7", -12), ("0.00", 0),
    (".5", 0), ("-.5", 0), ("12.", 12), ("2147483647", 2147483647), ("-2147483648", -2147483648),
    ("00000000000000000000007", 7), (None, None), ("1 2", None), ("12ab", None),
]


def test_lenient_int(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "t string")
    got = dict((r.t, r.v) for r in df.select("t", lenient_int("t").alias("v")).collect())
    assert got == dict(CASES)


def test_lenient_float(spark):
    df = spark.createDataFrame([("1718",), (" 12.5 ",), ("NA",), ("1e3",), ("0.1",)], "t string")
    got = {r.t: r.v for r in df.select("t", lenient_float("t").alias("v")).collect()}
    assert got["1718"] == 1718.0 and got[" 12.5 "] == 12.5
    assert got["NA"] is None and got["1e3"] is None
    assert abs(got["0.1"] - 0.1) < 1e-7


def test_missing_text(spark):
    df = spark.createDataFrame([(None,), ("",), ("NaN",), (" nan ",), ("NA",), ("0",)], "t string")
    got = [r.m for r in df.select(is_missing_text("t").alias("m")).collect()]
    assert got == [True, True, True, True, False, False]


def test_cast_validation_counts(spark):
    from tests.flights import edge_rows

    raw = edge_rows(spark, {"DepDelay": "12.0", "TaxiOut": " 15", "Distance": "606.0"})
    report = {r.column: r for r in cast_validation_counts(raw).collect()}
    assert report["DepDelay"].n_na == 1 and report["DepDelay"].n_unreadable == 1
    assert report["DepDelay"].n_noncanonical == 1 and report["DepDelay"].n_truncated == 0
    assert report["TaxiOut"].n_noncanonical == 1
    assert report["DepTime"].n_noncanonical == 1  # 0005
    assert report["Cancelled"].n_noncanonical == 1  # 0.00
    assert report["Distance"].n_noncanonical == 1 and report["Distance"].n_rows == 6


def _python_rule(text):
    """The lenient integer rule written directly in Python, for comparison."""
    import re

    if text is None:
        return None
    m = re.fullmatch(r"[ \t\n\x0b\f\r]*([+-]?)(\d*)(?:\.(\d*))?[ \t\n\x0b\f\r]*", text)
    if not m or not (m.group(2) or m.group(3)):
        return None
    value = int(m.group(1) + (m.group(2) or "0"))
    return value if -2 ** 31 <= value < 2 ** 31 else None


def test_lenient_int_matches_python_rule(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    pieces = st.sampled_from(["", " ", "\t", "+", "-", "0", "00", "7", "12", "2147483647",
                              "2147483648", "9999999999", ".", ".5", "5.", "e", "NA", "x"])
    texts = st.lists(st.lists(pieces, max_size=5).map("".join), min_size=1, max_size=40)

    @settings(max_examples=25, deadline=None)
    @given(texts)
    def check(batch):
        df = spark.createDataFrame([(t,) for t in batch], "t string")
        got = [r.v for r in df.select(lenient_int("t").alias("v")).collect()]
        assert got == [_python_rule(t) for t in batch]

    check()


@pytest.mark.parametrize("text, plain", [("606", "606"), ("606.50", "606.5"), ("0.00000000001", "0.00000000001"), ("-0.00025", "-0.00025"),
                                         ("1" + 30 * "0", "1" + 30 * "0"), ("16777216", "16777216"), ("0012", "12")])
def test_plain_decimal(spark, text, plain):
    value = lenient_float(F.lit(text))
    assert spark.range(1).select(plain_decimal(value)).first()[0] == plain


def test_typing_all_columns_stays_small_enough_to_be_compiled(spark, sf0001):
    """The JVM only interprets methods of more than 8,000 bytes, however often they run."""
    typed = cast_numeric(flight_records(spark, sf0001))
    debug = getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package")
    code = debug.codegenString(typed._jdf.queryExecution().executedPlan())
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) <= 8000
