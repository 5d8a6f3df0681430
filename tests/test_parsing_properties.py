"""Property tests: the lenient parsers against plain-Python readings of
the same rules, on generated text including malformed values."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forecourt.functions import address_postcode, address_suburb, lenient_decimal, lenient_timestamp

WS = " \t\n\f\r"
ws = st.text(alphabet=WS, max_size=2)
digits = st.text(alphabet="0123456789", min_size=1, max_size=12)


def py_decimal(text):
    if text is None:
        return None
    t = text.strip(WS)
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", t):
        return None
    try:
        v = Decimal(t).quantize(Decimal("1e-9"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal(10) ** 9 else None


def py_timestamp(text):
    if text is None:
        return None
    t = text.strip(WS)
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})", t)
    if not m:
        return None
    d, mo, y, h, mi, s = map(int, m.groups())
    try:
        return dt.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None


def py_suburb(address):
    if address is None:
        return None
    w = "[ \t\n\f\r]"
    m = re.search(rf",{w}*(.+?){w}+(?:NSW|TAS|ACT){w}+[0-9]{{4}}{w}*\Z", address, re.S)
    return m.group(1) if m else None


def py_postcode(address):
    if address is None:
        return None
    m = re.search(r"([0-9]{4})[ \t\n\f\r]*\Z", address)
    return m.group(1) if m else None


price_text = st.one_of(
    st.none(),
    st.builds(lambda a, s, i, f, e, b: f"{a}{s}{i}{f}{e}{b}", ws, st.sampled_from(["", "-", "+"]),
              digits, st.one_of(st.just(""), digits.map(lambda x: "." + x)),
              st.one_of(st.just(""), st.integers(-12, 12).map(lambda x: f"e{x:+d}")), ws),
    st.text(alphabet="0123456789.,-+eE na/", max_size=10))

time_text = st.one_of(
    st.none(),
    st.builds(lambda a, d, m, y, h, mi, s, b: f"{a}{d}/{m}/{y} {h}:{mi}:{s}{b}", ws,
              st.integers(0, 32), st.integers(0, 13), st.integers(990, 10100), st.integers(0, 25),
              st.integers(0, 61), st.integers(0, 61), ws),
    st.text(alphabet="0123456789/: -T", max_size=20))

address_text = st.one_of(
    st.none(),
    st.builds(lambda street, sep, sub, gap, state, gap2, pc, tail: f"{street}{sep}{sub}{gap}{state}{gap2}{pc}{tail}",
              st.text(alphabet="0123456789 ABCabc,", max_size=12), st.sampled_from([",", ", ", "", ",\n"]),
              st.text(alphabet="ABC abc, ", min_size=0, max_size=10),
              st.sampled_from([" ", "  ", "\t", " ", ""]),
              st.sampled_from(["NSW", "TAS", "ACT", "VIC", "NEW SOUTH WALES", "nsw"]),
              st.sampled_from([" ", "", "\n"]),
              st.text(alphabet="0123456789", min_size=3, max_size=5),
              st.sampled_from(["", " ", ", AU", "\r\n"])))


def _spark_values(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


@settings(max_examples=25, deadline=None)
@given(st.lists(price_text, min_size=1, max_size=40))
def test_lenient_decimal_matches_python(spark, values):
    assert _spark_values(spark, values, lenient_decimal) == [py_decimal(v) for v in values]


@settings(max_examples=25, deadline=None)
@given(st.lists(time_text, min_size=1, max_size=40))
def test_lenient_timestamp_matches_python(spark, values):
    assert _spark_values(spark, values, lenient_timestamp) == [py_timestamp(v) for v in values]


@settings(max_examples=25, deadline=None)
@given(st.lists(address_text, min_size=1, max_size=40))
def test_address_parsing_matches_python(spark, values):
    assert _spark_values(spark, values, address_suburb) == [py_suburb(v) for v in values]
    assert _spark_values(spark, values, address_postcode) == [py_postcode(v) for v in values]
