"""Odd landed bodies, and jobs that carry on in a lasting folder.

All responses here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest

from forecourt import jobs
from forecourt.sources.tables import  LANDED_RESPONSES
from tests.fixtures import raw_prices, raw_stations

GOOD = '{"stationcode": 7, "state": "NSW", "fueltype": "U91", "price": 184.90, "lastupdated": "15/10/2026 01:00:00"}'


def landed(spark, bodies, feed="prices", first=1, day=15):
    at = dt.datetime(2026, 10, day, 1)
    return spark.createDataFrame([(first + i, feed, at + dt.timedelta(hours=i), 200, body)
                                  for i, body in enumerate(bodies)], LANDED_RESPONSES)


@pytest.fixture
def tables(spark, tmp_path):
    folder = f"{tmp_path}/tables"
    raw_prices(spark).write.parquet(f"{folder}/fuel_prices.parquet")
    raw_stations(spark).write.parquet(f"{folder}/fuel_stations.parquet")
    landed(spark, [f'{{"prices": [{GOOD}]}}', "broken"]).write.parquet(f"{folder}/landed_responses.parquet")
    return folder


def test_files_with_an_old_time_stamp_are_ingested(spark, tables, tmp_path):
    def run(job, name):
        return job(spark, tables, f"{tmp_path}/{name}")
    streams = {"prices": jobs.ingest_landed_prices, "stations": jobs.ingest_landed_stations,
               "latest": jobs.stream_latest_price, "hourly": jobs.stream_hourly_update_counts}
    before = {name: run(job, name).count() for name, job in streams.items()}
    folder = f"{tables}/landed_responses.parquet"
    known = set(os.listdir(folder))
    station = '{"stations": {"items": [{"code": "70", "name": "Late"}]}}'
    late = GOOD.replace(" 7,", " 70,").replace("15/10/2026 01", "14/10/2026 05")
    (landed(spark, [f'{{"prices": [{late}]}}'], first=30)
     .unionByName(landed(spark, [station], feed="stations", first=31))
     .write.mode("append").parquet(folder))
    for name in set(os.listdir(folder)) - known:
        os.utime(f"{folder}/{name}", (time.time() - 30 * 86400,) * 2)
    assert {name: run(job, name).count() for name, job in streams.items()} == {k: n + 1 for k, n in before.items()}
