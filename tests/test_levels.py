"""Nearest cheaper stations and restoration alarms, against all pairs and all instants.

All stations and prices here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

import pytest

from forecourt import jobs
from forecourt.plans import levels, marts, nearby, staging
from forecourt.sources.tables import LANDED_RESPONSES
from forecourt.streaming import alarms
from tests.fixtures import POLL, raw_prices, raw_stations

LATEST = "stationcode string, fueltype string, price_cents_per_litre decimal(18,9), latitude double, longitude double"


def apart(a, b):
    (lat1, lon1), (lat2, lon2) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((lat1 - lat2) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    return 2 * nearby.EARTH_KM * math.asin(min(1, math.sqrt(h)))


def test_nearest_cheaper_station_equals_all_pairs(spark):
    rng = random.Random(4)
    places = [(rng.uniform(-37, -28), rng.uniform(141, 153)) for _ in range(60)]
    places += [(-33.8 + rng.gauss(0, 0.01), 151.2 + rng.gauss(0, 0.01)) for _ in range(120)]  # a dense area
    places += [(-33.8, 151.2)] * 40 + [(-17.0, 179.99), (-17.0, -179.99), (89.9, 10.0), (None, 151.0), (0.0, 0.0)]
    rows = [(str(i), fuel, rng.choice([None, *map(Decimal, range(150, 190))]), *place)
            for i, place in enumerate(places) for fuel in ("U91", "DL") if rng.random() < 0.9]
    rows.append(("alone", "LPG", Decimal(90), -33.0, 150.0))
    found = {(r.stationcode, r.fueltype): r for r in
             nearby.nearest_cheaper_station(spark.createDataFrame(rows, LATEST)).collect()}
    assert len(found) == len(rows)
    located = [r for r in rows if r[2] is not None and r[3] is not None and (r[3], r[4]) != (0.0, 0.0)]
    for code, fuel, price, *place in rows:
        cheaper = [(round(apart(place, other[3:]), 6), other[2], other[0]) for other in located
                   if other[1] == fuel and price is not None and other[2] < price] if (code, fuel, price, *place) in located else []
        row = found[code, fuel]
        if cheaper:
            km, low, seller = min(cheaper)
            assert row.distance_km == pytest.approx(km, abs=1e-5)
            assert (row.cheaper_price_cents_per_litre, row.cheaper_stationcode) == (low, seller)
        else:
            assert row.cheaper_stationcode is None and row.distance_km is None
    assert nearby.nearest_cheaper_station(spark.createDataFrame([], LATEST)).count() == 0


def element(code, fuel, price, at):
    return f'{{"stationcode": {code}, "fueltype": "{fuel}", "price": {price}, "lastupdated": "{at:%d/%m/%Y %H:%M:%S}"}}'


def alarms_plainly(updates, suburbs):
    """Alarms from every instant at which a station raised its price."""
    series = {}
    for code, fuel, price, at in updates:
        series.setdefault((code, fuel), {})[at] = price
    raises = {}
    for (code, fuel), prices in series.items():
        times = sorted(prices)
        for before, at in zip(times, times[1:]):
            if prices[at] - prices[before] >= 5 and suburbs.get(code):
                raises.setdefault((suburbs[code], fuel), []).append((at, code))
    found = set()
    for (suburb, fuel), events in raises.items():
        alarmed = False
        for at in sorted({t for t, _ in events}):
            stations = len({c for t, c in events if at - dt.timedelta(hours=24) < t <= at})
            if stations >= 3 and not alarmed:
                found.add((suburb, fuel, at, stations))
            alarmed = stations >= 3
    return found


def test_alarms_equal_a_check_of_every_instant_in_any_order(spark, tmp_path):
    rng = random.Random(9)
    start = dt.datetime(2026, 10, 15)
    times = [start + dt.timedelta(hours=4 * i) for i in range(40)]  # many exactly a day apart
    updates = [(code, fuel, rng.choice([170, 173, 178, 190]), at) for code in range(1, 9) for fuel in ("U91", "DL")
               for at in rng.sample(times, 12)]
    folder = f"{tmp_path}/tables"
    address = "{} Bay Rd, {} NSW 2257"
    places = {c: "SEAVIEW" if c < 6 else "NEWTOWN" if c < 8 else None for c in range(1, 9)}
    raw_stations(spark, [(str(c), "", "", "A", "S", address.format(c, p) if p else None, "NSW", None, POLL, c)
                         for c, p in places.items()]).write.parquet(f"{folder}/fuel_stations.parquet")
    rng.shuffle(updates)

    def land(part, first):
        bodies = ['{"prices": [' + ",".join(element(*u) for u in part[i::5]) + "]}" for i in range(5)]
        spark.createDataFrame([(first + i, "prices", start + dt.timedelta(days=9, hours=i), 200, b)
                               for i, b in enumerate(bodies)], LANDED_RESPONSES
                              ).write.mode("append").parquet(f"{folder}/landed_responses.parquet")

    root = f"{tmp_path}/alarms"
    for part, first in ((updates[:100], 0), (updates[100:] + updates[:20], 50)):
        land(part, first)
        got = {tuple(r) for r in jobs.stream_restoration_alarms(spark, folder, root).collect()}
    want = alarms_plainly(updates, places)
    assert got == want and len(want) >= 5
    none = spark.createDataFrame([], "stationcode string, fueltype string, price_cents_per_litre decimal(18,9), "
                                     "last_updated_at timestamp")
    assert alarms.restoration_alarms(none, jobs.stage_stations(spark, folder)).count() == 0


def test_levels_of_an_empty_log(spark):
    prices, stations = raw_prices(spark, []), raw_stations(spark)
    staged, places = staging.stage_prices(prices), staging.stage_stations(stations)
    assert levels.matched_price_index(marts.closing_prices(staged), places).count() == 0
    assert levels.time_weighted_price(staged, places, prices).count() == 0
    assert levels.daily_price_revisions(prices, places).count() == 0


def test_a_first_price_never_moves_the_index(spark):
    day = "{}/08/2026 02:00:00".format
    rows = [(1, "U91", "200", day("03")), (2, "U91", "100", day("04")), (1, "U91", "210", day("05")),
            (2, "U91", "120", day("06"))]
    prices = raw_prices(spark, [(c, "NSW", f, p, t, POLL, i) for i, (c, f, p, t) in enumerate(rows)])
    index = levels.matched_price_index(marts.closing_prices(staging.stage_prices(prices)),
                                       staging.stage_stations(raw_stations(spark))).orderBy("report_date").collect()
    assert [(round(r.price_index, 6), r.matched_stations) for r in index] == [
        (100, 0), (100, 1), (pytest.approx(100 * 310 / 300, abs=1e-6), 2), (pytest.approx(100 * 330 / 300, abs=1e-6), 2)]
