"""Staging and the three marts on hand-built rows with known answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from forecourt import jobs
from forecourt.plans import marts, staging
from tests.conftest import tables_dir
from tests.fixtures import POLL, price_rows, raw_prices, raw_stations

D = Decimal


def _staged(spark):
    return (staging.stage_prices(raw_prices(spark)),
            staging.stage_stations(raw_stations(spark)))


def test_staging_drops_keyless_rows(spark):
    prices, stations = _staged(spark)
    assert prices.count() == 14
    assert stations.count() == 10
    assert prices.where(F.col("price_cents_per_litre").isNull()).count() == 1
    assert prices.where(F.col("last_updated_at").isNull()).count() == 1


def test_latest_by_station(spark):
    prices, stations = _staged(spark)
    got = {(r.stationcode, r.fueltype): r.price_cents_per_litre
           for r in marts.latest_by_station(prices, stations).collect()}
    assert got == {("1", "U91"): D("171"), ("2", "U91"): None, ("3", "U91"): D("170"),
                   ("4", "U91"): D("171"), ("5", "U91"): D("171"), ("6", "EV"): D("45"),
                   ("7", "E85"): D("475")}


def test_daily_and_cycle(spark):
    prices, stations = _staged(spark)
    cycle = marts.price_cycle(marts.daily_by_suburb(prices, stations))
    got = {(r.report_date, r.suburb, r.fueltype): (
        r.avg_price_cents_per_litre, r.min_price_cents_per_litre, r.max_price_cents_per_litre,
        r.station_count, r.day_over_day_change_cents_per_litre, r.day_over_day_pct_change,
        r.rolling_7day_min_price_cents_per_litre, r.rolling_14day_max_price_cents_per_litre)
        for r in cycle.collect()}
    day = dt.date
    assert got == {
        (day(2026, 8, 26), "SEAVIEW", "U91"): (D("180.5"), D("177"), D("184"), 2, None, None,
                                              D("180.5"), D("180.5")),
        (day(2026, 8, 27), "SEAVIEW", "U91"): (D("190"), D("190"), D("190"), 1, D("9.5"),
                                              D("0.052631579"), D("180.5"), D("190")),
        (day(2026, 8, 30), "SEAVIEW", "U91"): (D("171"), D("171"), D("171"), 1, D("-19"),
                                              D("-0.1"), D("171"), D("190")),
        (day(2026, 8, 26), None, "U91"): (D("170.666666667"), D("170"), D("171"), 3, None, None,
                                         D("170.666666667"), D("170.666666667")),
        (day(2026, 8, 26), None, "EV"): (D("0"), D("0"), D("0"), 1, None, None, D("0"), D("0")),
        (day(2026, 8, 27), None, "EV"): (D("45"), D("45"), D("45"), 1, D("45"), None, D("0"),
                                        D("45")),
        (day(2025, 6, 15), "8 Hill St, ORANGE", "E85"): (D("475"), D("475"), D("475"), 1, None,
                                                         None, D("475"), D("475")),
    }


def test_cycle_types(spark):
    prices, stations = _staged(spark)
    types = dict(marts.price_cycle(marts.daily_by_suburb(prices, stations)).dtypes)
    assert types["avg_price_cents_per_litre"] == "decimal(18,9)"
    assert types["day_over_day_change_cents_per_litre"] == "decimal(19,9)"
    assert types["day_over_day_pct_change"] == "decimal(28,9)"
    assert types["station_count"] == "bigint"


def test_rows_not_days_frames(spark):
    # One series of 16 rows on alternate days: 100, 300, then 200 fourteen times.
    values = ["100", "300"] + ["200"] * 14
    rows = [(1, "U91", v, (dt.datetime(2026, 3, 1) + dt.timedelta(days=2 * i))
             .strftime("%d/%m/%Y 02:00:00")) for i, v in enumerate(values)]
    prices = staging.stage_prices(raw_prices(spark, price_rows(rows)))
    stations = staging.stage_stations(raw_stations(spark))
    cycle = marts.price_cycle(marts.daily_by_suburb(prices, stations)).orderBy("report_date")
    got = [(int(r.rolling_7day_min_price_cents_per_litre), int(r.rolling_7day_max_price_cents_per_litre),
            int(r.rolling_14day_min_price_cents_per_litre), int(r.rolling_14day_max_price_cents_per_litre))
           for r in cycle.collect()]
    min7 = [100] * 7 + [200] * 9
    max7 = [100] + [300] * 7 + [200] * 8
    min14 = [100] * 14 + [200] * 2
    max14 = [100] + [300] * 14 + [200]
    assert got == list(zip(min7, max7, min14, max14))


def test_ties_prefer_greater_price_and_nulls_last(spark):
    # Two spellings of one instant with different prices, and a NULL price.
    rows = [(1, "U91", "180", "26/08/2026 02:00:00"), (1, "U91", "190", "26/8/2026 2:00:00"),
            (1, "U91", "n/a", "26/08/2026 2:0:0")]
    prices = staging.stage_prices(raw_prices(spark, price_rows(rows)))
    stations = staging.stage_stations(raw_stations(spark))
    latest = marts.latest_by_station(prices, stations).collect()
    assert [(r.stationcode, r.price_cents_per_litre) for r in latest] == [("1", D("190"))]
    closing = marts.closing_prices(prices).collect()
    assert [r.closing_price_cents_per_litre for r in closing] == [D("190")]


def test_upsert_keeps_latest_write_and_missing_stations(spark):
    later = POLL + dt.timedelta(days=7)
    rows = [("1", "", "", "Brand", "Old name", "10 Beach Rd, SEAVIEW NSW 2257", "NSW", None, POLL, 0),
            ("2", "", "", "Brand", "Gone", "5 West St, SEAVIEW NSW 2257", "NSW", None, POLL, 1),
            ("1", "", "", "Brand", "New name", "10 Beach Rd, SEAVIEW NSW 2257", "NSW", None, later, 0),
            ("1", "", "", "Brand", "New name", "10 Beach Rd, SEAVIEW NSW 2257", "NSW", None, later, 0)]
    stations = staging.stage_stations(raw_stations(spark, rows))
    got = {r.stationcode: r.station_name for r in stations.collect()}
    assert got == {"1": "New name", "2": "Gone"}


def test_price_upsert_is_idempotent_and_order_free(spark):
    first = price_rows([(1, "U91", "180", "28/08/2026 00:00:00")], POLL)
    second = price_rows([(1, "U91", "185", "28/08/2026 06:00:00"),
                         (1, "U91", "186", "28/08/2026 06:00:00")], POLL + dt.timedelta(hours=6))
    once = staging.upsert_price_log(raw_prices(spark, first + second))
    twice = staging.upsert_price_log(raw_prices(spark, second + first + second + first))
    expected = {("28/08/2026 00:00:00", "180"), ("28/08/2026 06:00:00", "186")}
    assert {(r.lastupdated, r.price) for r in once.collect()} == expected
    assert {(r.lastupdated, r.price) for r in twice.collect()} == expected


def test_mart_properties_on_real_tables(spark):
    daily = jobs.daily_price_by_suburb(spark, tables_dir("odd"))
    cycle = marts.price_cycle(daily)
    assert daily.where("NOT (min_price_cents_per_litre <= avg_price_cents_per_litre AND "
                       "avg_price_cents_per_litre <= max_price_cents_per_litre)").count() == 0
    assert cycle.count() == daily.count()
    assert cycle.where(
        "rolling_14day_min_price_cents_per_litre > rolling_7day_min_price_cents_per_litre OR "
        "rolling_14day_max_price_cents_per_litre < rolling_7day_max_price_cents_per_litre").count() == 0
