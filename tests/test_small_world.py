"""Jobs over a few made-up stations and prices, with results worked out by hand.

Stations 1 and 2 lie in Seaview; 3 has no readable suburb; 9 is unknown.
All updates are at noon in Sydney; 3 August 2026 is a Monday.
"""

from __future__ import annotations

import datetime as dt
import shutil
from decimal import Decimal

import pytest

from forecourt import jobs
from forecourt.plans import analytics, cycles
from tests.fixtures import POLL, raw_prices, raw_stations

PRICES = [
    (1, "U91", "180", 3), (2, "U91", "170", 3), (3, "U91", "160", 3), (9, "U91", "100", 3),
    (1, "U91", "180.0", 4), (1, "U91", "190", 5), (2, "U91", "190", 5),
    (1, "P98", "200", 3), (1, "EV", "0", 3), (2, "EV", "30", 3), (2, "DL", None, 4),
]


def day(n):
    return dt.date(2026, 8, n)


def noon(n):
    return dt.datetime(2026, 8, n, 2)


@pytest.fixture(scope="module")
def world(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("world"))
    raw_stations(spark, [
        ("1", "", "", "A", "One", "1 Bay Rd, SEAVIEW NSW 2257", "NSW", None, POLL, 0),
        ("2", "", "", "B", "Two", "2 Bay Rd, SEAVIEW NSW 2257", "NSW", None, POLL, 1),
        ("3", "", "", None, "Three", None, "TAS", None, POLL, 2)]).write.parquet(f"{folder}/fuel_stations.parquet")
    rows = [(code, "NSW", fuel, price, f"{n:02d}/08/2026 02:00:00", noon(n) + dt.timedelta(hours=1), pos)
            for pos, (code, fuel, price, n) in enumerate(PRICES)]
    # Written again three days later with another price, then as it was.
    rows += [(3, "NSW", "U91", price, "03/08/2026 02:00:00", noon(6), 50 + i) for i, price in enumerate(("9", "160"))]
    raw_prices(spark, rows).write.parquet(f"{folder}/fuel_prices.parquet")
    return folder


def plain(value):
    return float(value) if isinstance(value, Decimal) else value


# Columns of each job's result, and its rows.
EXPECTED = {
    "brand_daily_average": (
        "report_date brand fueltype avg_price_cents_per_litre station_count",
        {(day(3), "A", "U91", 180, 1), (day(3), "B", "U91", 170, 1), (day(3), None, "U91", 160, 1),
         (day(4), "A", "U91", 180, 1), (day(5), "A", "U91", 190, 1), (day(5), "B", "U91", 190, 1),
         (day(3), "A", "P98", 200, 1), (day(3), "A", "EV", 0, 1), (day(3), "B", "EV", 30, 1)}),
    "state_daily_average": (
        "report_date state fueltype avg_price_cents_per_litre min_price_cents_per_litre "
        "max_price_cents_per_litre station_count",
        {(day(3), "NSW", "U91", 175, 170, 180, 2), (day(3), "TAS", "U91", 160, 160, 160, 1),
         (day(4), "NSW", "U91", 180, 180, 180, 1), (day(5), "NSW", "U91", 190, 190, 190, 2),
         (day(3), "NSW", "P98", 200, 200, 200, 1), (day(3), "NSW", "EV", 15, 0, 30, 2)}),
    "weekday_price_pattern": (
        "weekday fueltype avg_price_cents_per_litre observations",
        {(1, "U91", 152.5, 4), (2, "U91", 180, 1), (3, "U91", 190, 2), (1, "P98", 200, 1), (1, "EV", 15, 2)}),
    "cheapest_station_by_suburb": (
        "suburb fueltype stationcode price_cents_per_litre stations_in_group",
        {("SEAVIEW", "U91", "1", 190, 2), ("SEAVIEW", "U91", "2", 190, 2), ("SEAVIEW", "P98", "1", 200, 1),
         ("SEAVIEW", "EV", "1", 0, 2)}),
    "price_change_events": (
        "stationcode fueltype last_updated_at previous_price_cents_per_litre change_cents_per_litre "
        "hours_since_previous",
        {("1", "U91", noon(5), 180, 10, 24), ("2", "U91", noon(5), 170, 20, 48)}),
    "price_hold_durations": (
        "stationcode fueltype changes mean_hold_hours max_hold_hours increases decreases",
        {("1", "U91", 1, 24, 24, 1, 0), ("2", "U91", 1, 48, 48, 1, 0)}),
    "station_premium_vs_suburb": (
        "stationcode fueltype report_date suburb premium_cents_per_litre rank_in_suburb",
        {("1", "U91", day(3), "SEAVIEW", 5, 2), ("2", "U91", day(3), "SEAVIEW", -5, 1),
         ("3", "U91", day(3), None, 0, 1), ("1", "U91", day(4), "SEAVIEW", 0, 1),
         ("1", "U91", day(5), "SEAVIEW", 0, 1), ("2", "U91", day(5), "SEAVIEW", 0, 1),
         ("1", "P98", day(3), "SEAVIEW", 0, 1), ("1", "EV", day(3), "SEAVIEW", -15, 1),
         ("2", "EV", day(3), "SEAVIEW", 15, 2)}),
    "premium_grade_spread": ("report_date suburb u91_avg p98_avg spread_cents_per_litre",
                             {(day(3), "SEAVIEW", 175, 200, 25)}),
    "ev_price_summary": ("report_date suburb avg_price min_price max_price station_count free_stations",
                         {(day(3), "SEAVIEW", 15, 0, 30, 2, 1)}),
    "top_daily_movers": ("report_date fueltype suburb day_over_day_change_cents_per_litre move_rank",
                         {(day(4), "U91", "SEAVIEW", 5, 1), (day(5), "U91", "SEAVIEW", 10, 1)}),
    "late_arriving_prices": ("stationcode fueltype lastupdated lag_hours",
                             {(3, "U91", "03/08/2026 02:00:00", 72)}),
    "price_corrections": ("stationcode fueltype first_price final_price writes distinct_prices",
                          {(3, "U91", "160", "160", 3, 2)}),
    "cycle_position": ("report_date suburb fueltype position",
                       {(day(3), "SEAVIEW", "U91", None), (day(4), "SEAVIEW", "U91", 1),
                        (day(5), "SEAVIEW", "U91", 1), (day(3), None, "U91", None),
                        (day(3), "SEAVIEW", "P98", None), (day(3), "SEAVIEW", "EV", None)}),
    "calendar_day_rolling_extremes": (
        "report_date suburb fueltype min_7d max_7d",
        {(day(3), "SEAVIEW", "U91", 175, 175), (day(4), "SEAVIEW", "U91", 175, 180),
         (day(5), "SEAVIEW", "U91", 175, 190), (day(3), None, "U91", 160, 160),
         (day(3), "SEAVIEW", "P98", 200, 200), (day(3), "SEAVIEW", "EV", 15, 15)}),
}


@pytest.mark.parametrize("name", EXPECTED)
def test_results_by_hand(spark, world, name):
    columns, rows = EXPECTED[name]
    got = [tuple(map(plain, r)) for r in getattr(jobs, name)(spark, world).select(*columns.split()).collect()]
    assert len(got) == len(rows) and set(got) == rows


def test_coverage_and_unknown_stations(spark, world):
    coverage = {(r["suburb"], r["fueltype"]): (r["stations_known"], r["stations_priced"], r["share"])
                for r in jobs.suburb_station_coverage(spark, world).collect()}
    assert coverage[("SEAVIEW", "U91")] == (2, 2, 1.0) and coverage[("SEAVIEW", "P98")] == (2, 1, 0.5)
    assert coverage[(None, "U91")] == (1, 1, 1.0)
    assert [r["stationcode"] for r in jobs.unknown_station_prices(spark, world).collect()] == ["9"]


def test_new_files_show_in_the_same_session(spark, world, tmp_path):
    """Results follow the files, also for jobs that share steps."""
    folder = f"{tmp_path}/grown"
    shutil.copytree(world, folder)
    names = ("price_change_events", "station_premium_vs_suburb", "daily_price_by_suburb")
    before = {n: getattr(jobs, n)(spark, folder).count() for n in names}
    raw_prices(spark, [(2, "NSW", "U91", "150", "07/08/2026 02:00:00", noon(7), 0)]).write.parquet(f"{tmp_path}/more")
    for part in (tmp_path / "more").glob("part-*"):
        shutil.copy(part, f"{folder}/fuel_prices.parquet/")
    after = {n: getattr(jobs, n)(spark, folder).count() for n in names}
    assert after == {n: count + 1 for n, count in before.items()}


def cycle_of(spark, averages, suburb="SEAVIEW"):
    rows = [(day(1) + dt.timedelta(days=i), suburb, "U91", Decimal(v)) for i, v in enumerate(averages)]
    return spark.createDataFrame(rows, "report_date date, suburb string, fueltype string, "
                                       "avg_price_cents_per_litre decimal(18,9)")


# A fall to 5 August, a rise to 9 August, and a fall.
WAVE = [190, 185, 180, 175, 170, 180, 190, 195, 200, 195, 190, 185, 180]


def test_turns_and_who_leads_a_restoration(spark):
    turns = analytics.cycle_peaks_and_troughs(cycle_of(spark, WAVE))
    assert sorted((r["report_date"], r["kind"], r["change_since_previous_turn"]) for r in turns.collect()) == [
        (day(5), "trough", None), (day(9), "peak", 30)]
    raises = [("1", 6, 1, 10), ("1", 7, 1, 5), ("2", 6, 1, 9), ("3", 8, 1, 9), ("4", 9, 1, 9), ("5", 5, 1, 9),
              ("6", 10, 1, 9), ("7", 6, 0, -4)]
    changes = spark.createDataFrame(
        [(code, "U91", noon(n) + dt.timedelta(hours=h), Decimal(190), Decimal(move)) for code, n, h, move in raises],
        "stationcode string, fueltype string, last_updated_at timestamp, price_cents_per_litre decimal(18,9), "
        "change_cents_per_litre decimal(19,9)")
    brands = {"1": "A", "2": "B", "3": "A", "4": None, "5": "A", "6": "A", "7": "A"}
    stations = spark.createDataFrame([(c, b, "SEAVIEW") for c, b in brands.items()],
                                     "stationcode string, brand string, suburb string")
    got = cycles.cycle_restoration_leaders(turns, changes, stations).collect()
    assert {(r["stationcode"], r["brand"], int(r["change_cents_per_litre"]), r["station_rank"], r["brand_rank"])
            for r in got} == {("1", "A", 10, 1, 1), ("2", "B", 9, 1, 1), ("3", "A", 9, 3, 1), ("4", None, 9, 4, 3)}


def test_holidays_against_ordinary_days(spark):
    cycle = cycle_of(spark, WAVE)
    stations = spark.createDataFrame([("SEAVIEW", "NSW"), ("SEAVIEW", "NSW"), ("OTHER", "TAS")],
                                     "suburb string, state string")
    periods = spark.createDataFrame(
        [(1, "NSW", "public", "Show day", day(8), day(9)), (2, "NSW", "public", "Show day", day(8), day(9)),
         (3, "NSW", "school", "Break", day(9), day(12)), (4, "TAS", "public", "Elsewhere", day(1), day(13)),
         (5, "NSW", "public", "Later", day(20), day(21))],
        "period_id long, state string, kind string, name string, first_day date, last_day date")
    got = cycles.holiday_period_comparison(cycle, analytics.cycle_peaks_and_troughs(cycle), stations, periods)
    ordinary = Decimal(sum(WAVE[:7]) + WAVE[12]) / 8
    assert {(r["name"], r["holiday_avg"], r["ordinary_avg"], r["nearest_trough_date"], r["trough_offset_days"])
            for r in got.collect()} == {("Show day", Decimal("197.5"), ordinary, day(5), -3),
                                        ("Break", Decimal("192.5"), ordinary, day(5), -4)}


def test_forecast_follows_the_cycle_and_not_the_future(spark):
    """A made-up price that repeats every 20 days."""
    averages = [170 + 3 * (i % 20) for i in range(90)]
    daily = cycle_of(spark, averages).unionByName(cycle_of(spark, [150], suburb=None))
    as_of = day(1) + dt.timedelta(days=79)
    changed = cycle_of(spark, averages[:80] + [999] * 10).unionByName(cycle_of(spark, [150], suburb=None))
    got, other = (sorted(((r["suburb"] or "", r["report_date"], r["forecast"], r["last_known"])
                          for r in cycles.forecast_suburb_prices(d, as_of).collect())) for d in (daily, changed))
    assert got == other and len(got) == 14
    assert [forecast for suburb, _, forecast, _ in got if suburb == ""] == [150.0] * 7
    seaview = [forecast for suburb, _, forecast, _ in got if suburb]
    assert all(abs(f - a) <= 9 for f, a in list(zip(seaview, averages[80:]))[2:])
    default = cycles.forecast_suburb_prices(daily).where("actual IS NOT NULL").collect()
    assert len(default) == 7
