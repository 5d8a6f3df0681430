"""Compaction, backfill, incremental refresh and the scheduled refresh."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from forecourt import jobs
from forecourt.plans import incremental, marts, staging
from forecourt.sources.tables import read_prices, read_stations
from forecourt.streaming import ingest
from tests.conftest import spark_rows, tables_dir
from tests.fixtures import price_rows, raw_prices, raw_stations, station_rows
from tests.test_ingest import LANDED


def test_incremental_refresh_equals_full_rebuild(spark):
    got = jobs.incremental_daily_refresh(spark, tables_dir())
    work = tempfile.mkdtemp(prefix="run-full-", dir="/tmp")
    ingest.run_ingest(spark, f"{tables_dir()}/landed_responses*.parquet", f"{work}/logs",
                      f"{work}/ckpt")
    prices = staging.type_prices(staging.require_price_keys(
        ingest.price_table(spark, read_prices(spark, tables_dir()), f"{work}/logs")))
    stations = staging.type_stations(
        ingest.station_table(spark, read_stations(spark, tables_dir()), f"{work}/logs"))
    assert spark_rows(got) == spark_rows(marts.daily_by_suburb(prices, stations))


def test_refresh_blocks_exports_on_error_checks(spark):
    report = {r.artifact: (r.row_count, r.written)
              for r in jobs.refresh_build_test_export(spark, tables_dir()).collect()}
    checks = jobs.data_quality_report(spark, tables_dir())
    blocked = checks.where("status = 'error'").count() > 0
    assert report["latest_price_by_station"][1] and report["price_cycle_by_suburb"][1]
    assert report["current_by_station"][1] is (not blocked)
    assert report["price_cycle"][1] is (not blocked)
    assert report["current_by_station"][0] == jobs.latest_price_by_station(
        spark, tables_dir()).count()
    assert report["price_cycle"][0] == jobs.price_cycle_by_suburb(spark, tables_dir()).count()


def test_incremental_refresh_follows_a_station_that_moves_suburb(spark):
    m = incremental
    work = tempfile.mkdtemp(prefix="run-move-", dir="/tmp")
    stations = raw_stations(spark, [r for r in station_rows() if r[0] in ("1", "2")])
    prices = raw_prices(spark, price_rows([
        (1, "U91", "180.0", "20/07/2026 02:00:00"), (2, "U91", "170.0", "20/07/2026 03:00:00"),
        (1, "U91", "181.0", "21/07/2026 02:00:00"), (2, "U91", "182.0", "22/07/2026 02:00:00")]))
    m_stored = marts.daily_by_suburb(staging.stage_prices(prices), staging.stage_stations(stations))
    m.publish_days(m_stored, f"{work}/daily")
    before = m.current_days(spark, f"{work}/daily")
    # Made-up station refresh moving station 1 to another suburb, plus one late price.
    landed = [
        dict(response_id=1, feed="stations", status=200,
             polled_at=dt.datetime(2026, 10, 15, 0, 2, tzinfo=dt.timezone.utc),
             body=json.dumps({"stations": {"items": [
                 {"code": "1", "brand": "Brand", "name": "Station 1",
                  "address": "10 Hill Rd, NEWTOWN NSW 2042", "state": "NSW",
                  "location": {"latitude": -33.9, "longitude": 151.2}}]}})),
        dict(response_id=2, feed="prices", status=200,
             polled_at=dt.datetime(2026, 10, 15, 1, 5, tzinfo=dt.timezone.utc),
             body=json.dumps({"prices": [{"stationcode": 2, "state": "NSW", "fueltype": "U91",
                                          "price": 175.5, "lastupdated": "19/07/2026 23:00:00"}]})),
    ]
    landing = f"{work}/landing"
    os.makedirs(landing)
    pq.write_table(pa.Table.from_pylist(landed, LANDED), f"{landing}/landed-000.parquet")
    ingest.run_ingest(spark, landing, f"{work}/logs", f"{work}/ckpt")
    old_stations = staging.stage_stations(stations)
    new_stations = staging.type_stations(ingest.station_table(spark, stations, f"{work}/logs"))
    writes = ingest.price_writes(spark, prices, f"{work}/logs")
    m.store_writes(writes, work)
    stored = m.stored_writes(spark, work, writes)
    days = m.touched_dates(ingest.landed_price_writes(spark, f"{work}/logs"), stored,
                           m.moved_stations(old_stations, new_stations))
    assert days == [dt.date(2026, 7, 20), dt.date(2026, 7, 21)]
    touched = m.on_dates(stored, days)
    plan = touched._jdf.queryExecution().executedPlan().toString()
    assert "_day" in plan.split("PartitionFilters: [")[1].split("]")[0]
    typed = staging.type_prices(staging.require_price_keys(ingest.resolve_price_writes(touched)))
    got = m.refresh_days(typed, new_stations, days, f"{work}/daily")
    after = m.current_days(spark, f"{work}/daily")
    assert {day for day in after if after[day] != before.get(day)} == set(days)
    full_prices = staging.type_prices(staging.require_price_keys(ingest.resolve_price_writes(writes)))
    assert spark_rows(got) == spark_rows(marts.daily_by_suburb(full_prices, new_stations))
    assert "NEWTOWN" in {r.suburb for r in got.collect()}
