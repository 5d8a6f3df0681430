"""Explicit schemas and readers for the raw feed tables.

Types are declared, never inferred: station codes arrive as text in the
station feed but as integers in the price feed, and prices arrive as text
so a bad value reaches the lenient parser instead of failing the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Price write log: one row per price write; (polled_at, pos) is write order.
FUEL_PRICES = T.StructType([
    T.StructField("stationcode", T.LongType()),
    T.StructField("state", T.StringType()),
    T.StructField("fueltype", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("lastupdated", T.StringType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("pos", T.IntegerType()),
])

# Station write log: one row per station per refresh.
FUEL_STATIONS = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("brandid", T.StringType()),
    T.StructField("stationid", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("pos", T.IntegerType()),
])

# Raw API responses as the poller lands them.
LANDED_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# Public and school holidays; a period entered twice has two ids.
HOLIDAY_PERIODS = T.StructType([
    T.StructField("period_id", T.LongType()),
    T.StructField("state", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("first_day", T.DateType()),
    T.StructField("last_day", T.DateType()),
])

SCHEMAS = {
    "holiday_periods": HOLIDAY_PERIODS,
    "fuel_prices": FUEL_PRICES,
    "fuel_stations": FUEL_STATIONS,
    "landed_responses": LANDED_RESPONSES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table (``<tables_dir>/<name>.parquet``) with its schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fuel_prices")


def read_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fuel_stations")


def read_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_responses")


# Formats the landing folder may hold.  JSON Lines is read with the same
# explicit schema (one response per line, ``polled_at`` as an ISO instant);
# text values are never inferred.
LANDING_FORMATS = ("parquet", "json")


def read_landed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed responses from a folder of Parquet or JSON Lines files."""
    if fmt not in LANDING_FORMATS:
        raise ValueError(f"unsupported landing format: {fmt}")
    return spark.read.schema(LANDED_RESPONSES).format(fmt).load(path)
