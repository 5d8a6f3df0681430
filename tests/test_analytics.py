"""Analyses checked against brute-force computations on small inputs."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

from pyspark.sql import functions as F

from forecourt import jobs
from forecourt.plans import analytics, marts, staging
from tests.conftest import tables_dir
from tests.fixtures import price_rows, raw_prices, raw_stations


def test_approx_quantiles_within_rank_bound(spark):
    staged = jobs.stage_prices(spark, tables_dir("sf0.01"))
    got = {r.fueltype: r for r in analytics.approx_price_quantiles_by_fuel(staged).collect()}
    values = defaultdict(list)
    for r in staged.where("price_cents_per_litre IS NOT NULL").collect():
        values[r.fueltype].append(float(r.price_cents_per_litre))
    for fuel, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[fuel].rows == n
        for q, name in ((0.01, "p01"), (0.5, "p50"), (0.99, "p99")):
            exact_rank = max(1, math.ceil(q * n))
            slack = max(1, math.ceil(0.01 * n))
            allowed = set(vs[max(0, exact_rank - 1 - slack):exact_rank + slack])
            assert getattr(got[fuel], name) in allowed


def test_approx_distinct_within_five_percent(spark):
    closing = jobs.closing_price_by_station_day(spark, tables_dir("sf0.01"))
    stations = jobs.stage_stations(spark, tables_dir("sf0.01"))
    approx = analytics.approx_distinct_stations_by_state(closing, stations)
    exact = (closing.join(stations.select("stationcode", "state"), "stationcode")
             .groupBy("report_date", "state", "fueltype")
             .agg(F.countDistinct("stationcode").alias("exact")))
    joined = approx.alias("a").join(
        exact.alias("e"), (F.col("a.report_date") == F.col("e.report_date"))
        & F.col("a.state").eqNullSafe(F.col("e.state")) & (F.col("a.fueltype") == F.col("e.fueltype")))
    rows = joined.select("approx_stations", "exact").collect()
    assert rows and all(abs(r.approx_stations - r.exact) <= 0.05 * r.exact for r in rows)


def test_update_bursts_match_brute_force(spark):
    # Made-up update times for two stations, one of them flooding the feed.
    rng = random.Random(3)
    base = dt.datetime(2026, 8, 1)
    rows, times = [], defaultdict(list)
    minute = 0
    for i in range(300):
        minute += rng.choice([1, 5, 20, 29, 30, 31, 90, 600])
        ts = base + dt.timedelta(minutes=minute)
        code = 17 if i % 4 else 3
        fuel = rng.choice(["U91", "E10", "DL"])
        rows.append((code, fuel, "180", ts.strftime("%d/%m/%Y %H:%M:%S")))
        times[str(code)].append((ts, fuel))
    staged = staging.stage_prices(raw_prices(spark, price_rows(rows)))
    got = {(r.stationcode, r.burst_start.replace(tzinfo=None)): (r.burst_end.replace(tzinfo=None),
                                                                 r.updates, r.fuel_types)
           for r in analytics.update_bursts_by_station(staged).collect()}
    want = {}
    for code, events in times.items():
        events.sort()
        run = [events[0]]
        for ev in events[1:] + [None]:
            if ev is not None and ev[0] - run[-1][0] <= dt.timedelta(minutes=30):
                run.append(ev)
                continue
            if len(run) >= 10:
                want[(code, run[0][0])] = (run[-1][0], len(run), len({f for _, f in run}))
            if ev is not None:
                run = [ev]
    assert got == want


def test_station_attribute_history_versions(spark):
    t0 = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
    week = dt.timedelta(days=7)
    def row(name, when, pos):
        return ("1", "", "", "Brand", name, "1 A St, X NSW 2000", "NSW", None, when, pos)

    rows = [row("A", t0, 0), row("A", t0 + week, 0), row("B", t0 + 2 * week, 0),
            row("B", t0 + 3 * week, 0), row("A", t0 + 4 * week, 0), row("A", t0 + 4 * week, 0)]
    got = [(r.name, r.valid_from, r.valid_to, r.is_current) for r in
           analytics.station_attribute_history(raw_stations(spark, rows)).orderBy("valid_from").collect()]
    def naive(d):
        return d.replace(tzinfo=None)

    assert [(n, f, t, c) for n, f, t, c in got] == [
        ("A", naive(t0), naive(t0 + 2 * week), False),
        ("B", naive(t0 + 2 * week), naive(t0 + 4 * week), False),
        ("A", naive(t0 + 4 * week), None, True)]


def test_stale_prices_use_as_of_and_age(spark):
    staged = staging.stage_prices(raw_prices(spark))
    stations = staging.stage_stations(raw_stations(spark))
    latest = marts.latest_by_station(staged, stations)
    as_of = analytics.newest_price_time(staged)
    got = {(r.stationcode, r.fueltype): r.age_days
           for r in analytics.stale_latest_prices(latest, as_of).collect()}
    assert got == {("7", "E85"): 440}  # 441 days less three hours


def test_approx_median_within_rank_bound(spark):
    closing = jobs.closing_price_by_station_day(spark, tables_dir("odd"))
    stations = jobs.stage_stations(spark, tables_dir("odd"))
    got = {(r.report_date, r.suburb, r.fueltype): r for r in
           analytics.approx_median_price_by_suburb_day(closing, stations).collect()}
    groups = defaultdict(list)
    for r in closing.join(stations.select("stationcode", "suburb"), "stationcode").collect():
        groups[(r.report_date, r.suburb, r.fueltype)].append(float(r.closing_price_cents_per_litre))
    assert set(got) == set(groups)
    for key, vs in groups.items():
        vs.sort()
        n = len(vs)
        assert got[key].station_count == n
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            exact_rank = max(1, math.ceil(q * n))
            slack = max(1, math.ceil(0.01 * n))
            assert getattr(got[key], name) in set(vs[max(0, exact_rank - 1 - slack):exact_rank + slack])


def test_silent_stations(spark):
    # Made-up refreshes and prices: station 4 closed (missing from the last refresh).
    t0 = dt.datetime(2026, 8, 1, tzinfo=dt.timezone.utc)
    last = t0 + dt.timedelta(days=7)

    def station(code, when, pos):
        return (code, "", "", "Brand", f"Station {code}", "1 A St, SEAVIEW NSW 2257", "NSW",
                None, when, pos)

    stations = raw_stations(spark, [station("1", t0, 0), station("2", t0, 1), station("3", t0, 2),
                                    station("4", t0, 3), station("1", last, 0),
                                    station("2", last, 1), station("3", last, 2)])
    prices = staging.stage_prices(raw_prices(spark, price_rows([
        (1, "U91", "180", "20/08/2026 00:00:00"), (2, "U91", "181", "09/08/2026 23:00:00"),
        (4, "U91", "182", "01/08/2026 00:00:00")])))
    current = staging.upsert_station_log(stations)
    as_of = dt.datetime(2026, 8, 20, tzinfo=dt.timezone.utc)
    got = {r.stationcode: r.days_silent for r in
           analytics.silent_stations(prices, current, last, as_of).collect()}
    assert got == {"2": 10, "3": None}


def test_suburb_price_volatility_matches_statistics(spark):
    import statistics
    daily = jobs.daily_price_by_suburb(spark, tables_dir())
    got = analytics.suburb_price_volatility(daily).collect()
    series = defaultdict(list)
    for r in sorted(daily.collect(), key=lambda r: r.report_date):
        series[(r.suburb, r.fueltype)].append((r.report_date, float(r.avg_price_cents_per_litre)))
    want = {}
    for key, points in series.items():
        for i, (day, _) in enumerate(points):
            window = [v for _, v in points[max(0, i - 13):i + 1]]
            sd = statistics.stdev(window) if len(window) > 1 else None
            want[(day, *key)] = (len(window), sd, max(window) - min(window))
    assert len(got) == len(want)
    for r in got:
        n, sd, rng = want[(r.report_date, r.suburb, r.fueltype)]
        assert r.window_rows == n
        assert (r.stddev_cents_per_litre is None) == (sd is None)
        if sd is not None:
            assert math.isclose(r.stddev_cents_per_litre, sd, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(float(r.range_cents_per_litre), rng, abs_tol=1e-9)
