"""Staging: resolve the write logs to current rows, then type and clean.

The feeds are logs, not tables: a station is re-sent on every refresh and
a price key may be written several times (daily snapshots re-send known
prices, some with corrections).  Staging first resolves each log on its
key, newest write first, then types every column leniently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions import (
    address_postcode, address_suburb, json_number, key_string, lenient_decimal,
    lenient_timestamp,
)
from forecourt.operators.ranking import latest_per_key
from forecourt.operators.relational import require_keys

# Write order of both logs: poll landing time, then position in the poll.
WRITE_ORDER = ("polled_at", "pos")

# Key of the price log, compared as raw values.
PRICE_KEY = ("stationcode", "fueltype", "lastupdated")


def upsert_station_log(raw_stations: DataFrame) -> DataFrame:
    """One current row per non-NULL station code: the newest write wins.

    Stations missing from later refreshes keep their last row.
    """
    keyed = require_keys(raw_stations, not_null=["code"])
    return latest_per_key(keyed, ["code"], WRITE_ORDER)


def upsert_price_log(raw_prices: DataFrame) -> DataFrame:
    """One row per raw price key (NULLs equal), holding its latest write."""
    return latest_per_key(raw_prices, PRICE_KEY, WRITE_ORDER)


def type_stations(stations: DataFrame) -> DataFrame:
    """Rename and type station rows, parsing suburb, postcode and coordinates."""
    return stations.select(
        key_string("code").alias("stationcode"),
        "brand",
        F.col("name").alias("station_name"),
        "address",
        "state",
        address_suburb("address").alias("suburb"),
        address_postcode("address").alias("postcode"),
        json_number("location", "latitude").alias("latitude"),
        json_number("location", "longitude").alias("longitude"),
    )


def require_price_keys(raw_prices: DataFrame) -> DataFrame:
    """Drop keyless price rows: no code, empty fuel type or empty timestamp."""
    return require_keys(raw_prices, not_null=["stationcode"],
                        not_blank=["fueltype", "lastupdated"])


def type_prices(prices: DataFrame) -> DataFrame:
    """Rename and type price rows: text key, decimal price, UTC timestamp.

    A timestamp that is already typed is taken as it is.
    """
    typed = "last_updated_at" in prices.columns
    return prices.select(
        key_string("stationcode").alias("stationcode"),
        "fueltype",
        lenient_decimal("price").alias("price_cents_per_litre"),
        F.col("last_updated_at") if typed else lenient_timestamp("lastupdated").alias("last_updated_at"),
    )


def stage_stations(raw_stations: DataFrame) -> DataFrame:
    """Current, typed stations: one row per station code."""
    return type_stations(upsert_station_log(raw_stations))


def stage_station_rows(raw_stations: DataFrame) -> DataFrame:
    """Every keyed station write typed as in staging, without resolution."""
    return type_stations(require_keys(raw_stations, not_null=["code"]))


def stage_prices(raw_prices: DataFrame) -> DataFrame:
    """Current, typed price history: one row per raw price key."""
    keyed = require_price_keys(raw_prices)
    return type_prices(upsert_price_log(keyed))
