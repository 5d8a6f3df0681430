"""The check suite: outcomes on hand-built tables, boundaries and empties."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F
from forecourt.plans import checks, marts, staging
from tests.fixtures import raw_prices, raw_stations


def _tables(prices, stations):
    daily = marts.daily_by_suburb(prices, stations)
    return {"stage_stations": stations, "stage_prices": prices,
            "latest_price_by_station": marts.latest_by_station(prices, stations),
            "daily_price_by_suburb": daily, "price_cycle_by_suburb": marts.price_cycle(daily)}


def _report(spark, prices_raw, stations_raw):
    prices = staging.stage_prices(prices_raw)
    stations = staging.stage_stations(stations_raw)
    return {(r.table_name, r.check_name): (r.failures, r.status)
            for r in checks.quality_report(_tables(prices, stations)).collect()}


def test_suite_has_34_checks_and_expected_failures(spark):
    report = _report(spark, raw_prices(spark), raw_stations(spark))
    assert len(report) == 34
    failing = {k: v for k, v in report.items() if v[1] != "pass"}
    assert failing == {
        ("stage_stations", "not_null_station_name"): (1, "error"),
        ("stage_stations", "accepted_values_state"): (1, "error"),
        ("stage_prices", "not_null_price_cents_per_litre"): (1, "error"),
        ("stage_prices", "not_null_last_updated_at"): (1, "error"),
        ("latest_price_by_station", "not_null_price_cents_per_litre"): (1, "error"),
        ("latest_price_by_station", "accepted_range_price_cents_per_litre"): (1, "warn"),
        ("daily_price_by_suburb", "accepted_range_avg_price_cents_per_litre"): (1, "warn"),
    }


def test_empty_inputs_fail_only_not_empty(spark):
    report = _report(spark, raw_prices(spark).limit(0), raw_stations(spark).limit(0))
    failing = {k for k, v in report.items() if v[1] != "pass"}
    assert failing == {("latest_price_by_station", "not_empty"),
                       ("daily_price_by_suburb", "not_empty"),
                       ("price_cycle_by_suburb", "not_empty")}


def test_range_bounds_are_inclusive_and_ev_exempt(spark):
    # Made-up prices on and around the range bounds.
    df = spark.createDataFrame(
        [("U91", Decimal(v)) for v in ("50", "400", "49.9", "400.1")] + [("EV", Decimal("0")),
                                                                        ("U91", None)],
        "fueltype string, price_cents_per_litre decimal(18,9)")
    bad = checks.out_of_range_prices(df.withColumn("stationcode", F.lit("1"))
                                       .withColumn("last_updated_at", F.current_timestamp()))
    assert sorted(str(r.price_cents_per_litre.normalize()) for r in bad.collect()) == ["400.1", "49.9"]


def test_null_price_violations_once_per_null_column(spark):
    prices = staging.stage_prices(raw_prices(spark))
    got = sorted(r.failed_column for r in checks.null_price_violations(prices).collect())
    assert got == ["last_updated_at", "price_cents_per_litre"]


def test_accepted_values_exact_text(spark):
    df = spark.createDataFrame([("U91",), ("u91",), ("U91 ",), (None,), ("u91",)], "fueltype string")
    got = {r.fueltype: r.occurrences for r in checks.unexpected_fuel_types(df).collect()}
    assert got == {"u91": 2, "U91 ": 1}


def test_address_parse_failures_reasons(spark):
    stations = staging.stage_stations(raw_stations(spark))
    got = {r.stationcode: r.failure for r in checks.address_parse_failures(stations).collect()}
    assert got == {"3": "no_suburb", "4": "no_suburb", "5": "both", "6": "no_suburb",
                   "9": "no_suburb", "10": "no_suburb"}


def test_station_location_problems(spark):
    stations = staging.stage_stations(raw_stations(spark))
    got = {r.stationcode: r.problem for r in checks.station_location_checks(stations).collect()}
    assert got == {"3": "missing", "4": "missing", "5": "missing", "6": "missing",
                   "7": "missing", "8": "zero"}
