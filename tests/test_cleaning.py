"""Lenient parsing of prices, timestamps, addresses and coordinates."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from forecourt.functions import (
    address_postcode, address_suburb, json_number, lenient_decimal, lenient_timestamp, local_date,
)
from tests.fixtures import ADDRESSES


def _one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_address_suburb_and_postcode(spark):
    addresses = [a for _, a, _, _, _ in ADDRESSES]
    assert _one_col(spark, addresses, address_suburb) == [s for *_, s, _ in ADDRESSES]
    assert _one_col(spark, addresses, address_postcode) == [p for *_, p in ADDRESSES]


@pytest.mark.parametrize("address,suburb", [
    ("1 A St, NO\u00a0BREAK NSW 2000", "NO\u00a0BREAK"),  # no-break space inside the suburb
    ("1 A St, SUBURB\u00a0NSW 2000", None),  # no-break space before the state
    ("1 A St,   SPACED   NSW   2000  ", "SPACED"),
    ("1 A St,\tTABBED\tTAS\t7000\n", "TABBED"),
    ("1 A St, VT\x0bNSW 2000", None),                     # vertical tab is not white space
    (None, None),
])
def test_suburb_white_space_rules(spark, address, suburb):
    assert _one_col(spark, [address], address_suburb) == [suburb]


@pytest.mark.parametrize("text,expected", [
    ("184.9", Decimal("184.9")), (" 184.90 ", Decimal("184.9")), ("\t101.5\n", Decimal("101.5")),
    ("1.1040e+02", Decimal("110.4")), ("-1", Decimal("-1")), ("9999.9", Decimal("9999.9")),
    ("0", Decimal("0")), ("1.0000000005", Decimal("1.000000001")),
    ("-1.0000000005", Decimal("-1.000000001")),
    ("1,849", None), ("n/a", None), ("", None), (None, None), ("1e9", None),
    ("999999999.9999999995", None), (".5", None), ("5.", None), ("0x10", None),
])
def test_lenient_decimal(spark, text, expected):
    got = _one_col(spark, [text], lenient_decimal)[0]
    assert (got is None and expected is None) or got == expected


UTC = dt.timezone.utc


@pytest.mark.parametrize("text,expected", [
    ("26/08/2026 09:05:17", dt.datetime(2026, 8, 26, 9, 5, 17)),
    ("1/8/2026 9:05:7", dt.datetime(2026, 8, 1, 9, 5, 7)),
    (" 01/06/2025 00:14:07  ", dt.datetime(2025, 6, 1, 0, 14, 7)),
    ("29/02/2024 23:59:59", dt.datetime(2024, 2, 29, 23, 59, 59)),
    ("31/09/2026 01:02:03", None), ("29/02/2025 00:00:00", None),
    ("1/1/2026 24:00:00", None), ("1/1/2026 23:59:60", None),
    ("2026-08-26T09:05:17", None), ("05/05/20261 1:2:3", None), ("", None), (None, None),
])
def test_lenient_timestamp_is_utc(spark, text, expected):
    got = _one_col(spark, [text], lenient_timestamp)[0]
    assert got == expected  # the test session renders instants in UTC


def test_lenient_timestamp_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([("26/08/2026 09:05:17",)], "v string")
        micros = df.select(F.unix_micros(lenient_timestamp("v"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == int(dt.datetime(2026, 8, 26, 9, 5, 17, tzinfo=UTC).timestamp()) * 1_000_000


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_sydney_date_across_daylight_saving(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([("15/01/2026 12:59:59",), ("15/01/2026 13:00:00",),
                                    ("26/08/2026 13:59:59",), ("26/08/2026 14:00:00",)], "v string")
        got = [r[0] for r in df.select(local_date(lenient_timestamp("v"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.date(2026, 1, 15), dt.date(2026, 1, 16),
                   dt.date(2026, 8, 26), dt.date(2026, 8, 27)]


@pytest.mark.parametrize("location,latitude", [
    ('{"latitude": -33.5}', -33.5), ('{"latitude": "-33.5"}', -33.5),
    ('{"latitude": true}', None), ('{"latitude": "unknown"}', None),
    ('{"longitude": 1}', None), ('{"latitude": -33.5', None), (None, None),
    ('{"latitude": 0}', 0.0), ('"{\\"latitude\\": 1}"', None), ('{"latitude": {"a": 1}}', None),
])
def test_json_number(spark, location, latitude):
    assert _one_col(spark, [location], lambda c: json_number(c, "latitude")) == [latitude]
