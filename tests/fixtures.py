"""Small hand-built raw tables with known answers.

All station names, addresses and prices here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from forecourt.sources.tables import FUEL_PRICES, FUEL_STATIONS

POLL = dt.datetime(2026, 8, 28, 0, 10, tzinfo=dt.timezone.utc)

# (code, address, state, expected suburb, expected postcode)
ADDRESSES = [
    ("1", "10 Beach Rd, SEAVIEW NSW 2257", "NSW", "SEAVIEW", "2257"),
    ("2", "5 West St, SEAVIEW NSW 2257 ", "NSW", "SEAVIEW", "2257"),
    ("3", "9 High St PENRITH NSW 2750", "NSW", None, "2750"),
    ("4", "1 King St, NEWTOWN NEW SOUTH WALES 2042", "NSW", None, "2042"),
    ("5", "2 Bay Rd, HOBART TAS 7000, AU", "TAS", None, None),
    ("6", "FYSHWICK ACT 2609", "ACT", None, "2609"),
    ("7", "Shop 1, 8 Hill St, ORANGE NSW 2800", "NSW", "8 Hill St, ORANGE", "2800"),
    ("8", "3 Vale Rd, Seaview NSW 2257", "NSW", "Seaview", "2257"),
    ("9", "4 Dock Rd, WODONGA VIC 3690", "VIC", None, "3690"),
    ("10", "6 Long Rd, DUBBO NSW 28300", "NSW", None, "8300"),
]

LOCATIONS = {
    "1": '{"latitude": -33.5, "longitude": 151.2}',
    "2": '{"latitude": "-33.5", "longitude": "151.2"}',
    "3": '{"latitude": true, "longitude": 151.2}',
    "4": '{"latitude": "unknown", "longitude": 151.2}',
    "5": '{"longitude": 147.3}',
    "6": '{"latitude": -35.3, "longitude": 149.1',
    "7": None,
    "8": '{"latitude": 0, "longitude": 0}',
    "9": '{"latitude": -36.1, "longitude": 146.9}',
    "10": '{"latitude": -32.2, "longitude": 148.6}',
}


def station_rows() -> list[tuple]:
    rows = []
    for pos, (code, address, state, _, _) in enumerate(ADDRESSES):
        name = None if code == "10" else f"Station {code}"
        rows.append((code, "", "", "Brand", name, address, state, LOCATIONS[code], POLL, pos))
    rows.append((None, "", "", "Brand", "Keyless", "1 Nowhere St, SEAVIEW NSW 2257", "NSW",
                 None, POLL, len(rows)))
    return rows


def raw_stations(spark: SparkSession, rows: list[tuple] | None = None) -> DataFrame:
    return spark.createDataFrame(rows if rows is not None else station_rows(), FUEL_STATIONS)


# (stationcode, fueltype, price, lastupdated): 17 rows, 14 survive staging.
PRICE_ROWS = [
    (1, "U91", "180.0", "25/08/2026 22:00:00"),
    (1, "U91", "184.0", "26/08/2026 13:59:59"),
    (1, "U91", "190.0", "26/08/2026 14:00:00"),
    (1, "U91", "171.0", "30/08/2026 00:00:00"),
    (2, "U91", "177.0", "26/08/2026 01:00:00"),
    (2, "U91", "n/a", "26/08/2026 05:00:00"),
    (3, "U91", "170.0", "26/08/2026 02:00:00"),
    (4, "U91", "171.0", "26/08/2026 02:00:00"),
    (5, "U91", "171.0", "26/08/2026 02:00:00"),
    (999, "U91", "200.0", "26/08/2026 02:00:00"),
    (7, "E85", "475.0", "15/06/2025 03:00:00"),
    (6, "EV", "0.0", "26/08/2026 00:00:00"),
    (6, "EV", "45.0", "27/08/2026 00:00:00"),
    (1, "DL", "200.0", "2026-08-26T09:05:17"),
    (1, "", "200.0", "26/08/2026 02:00:00"),
    (None, "U91", "200.0", "26/08/2026 02:00:00"),
    (1, "P98", "200.0", ""),
]


def price_rows(rows=None, polled_at=POLL) -> list[tuple]:
    return [(code, "NSW", fuel, price, updated, polled_at, pos)
            for pos, (code, fuel, price, updated) in enumerate(rows or PRICE_ROWS)]


def raw_prices(spark: SparkSession, rows: list[tuple] | None = None) -> DataFrame:
    return spark.createDataFrame(rows if rows is not None else price_rows(), FUEL_PRICES)
