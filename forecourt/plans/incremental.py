"""Keep the daily mart up to date by recomputing only the dates that changed.

Price writes and mart rows are both stored by report date.  A refresh finds
the dates that new writes, or a station's move to another suburb, can have
changed, reads the writes of those dates alone, and stores the dates' new
mart rows.  An index names the current folder of each date, so the files of
all other dates stay as they are.
"""

from __future__ import annotations

import time
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions import lenient_timestamp, local_date
from forecourt.plans import marts
from forecourt.plans.maintenance import DAILY_SCHEMA

DAY = "_day"
INDEX = "report_date date, version bigint, path string"


def _write_date(writes: DataFrame):
    """Sydney report date of a raw write, from its own ``lastupdated`` text."""
    return local_date(lenient_timestamp("lastupdated"))


def store_writes(writes: DataFrame, root: str) -> None:
    """Append raw price writes to those stored under ``root``, by report date.

    All writes of a price key share its date.
    """
    dated = writes.withColumn(DAY, _write_date(writes))
    # Files follow the dates, and a large date is split among several.
    dated.hint("rebalance", F.col(DAY)).write.mode("append").partitionBy(DAY).parquet(f"{root}/writes")


def stored_writes(spark: SparkSession, root: str, like: DataFrame) -> DataFrame:
    """The stored writes, in the columns of ``like`` and their date."""
    schema = like.withColumn(DAY, F.lit(None).cast("date")).schema
    return spark.read.schema(schema).parquet(f"{root}/writes")


def moved_stations(old_stations: DataFrame, new_stations: DataFrame) -> DataFrame:
    """Codes whose suburb changed, or that appeared or disappeared."""
    old = old_stations.select("stationcode", F.col("suburb").alias("_old"),
                              F.lit(True).alias("_was"))
    new = new_stations.select("stationcode", F.col("suburb").alias("_new"),
                              F.lit(True).alias("_present"))
    return (old.join(new, "stationcode", "full_outer")
            .where(F.col("_was").isNull() | F.col("_present").isNull()
                   | ~F.col("_old").eqNullSafe(F.col("_new")))
            .select("stationcode"))


def touched_dates(landed: DataFrame, stored: DataFrame, moved: DataFrame) -> list[date]:
    """Report dates whose daily rows may change, one entry per calendar day.

    Dates of newly landed writes, however late, and every date on which a
    moved station has a write.
    """
    written = landed.select(_write_date(landed).alias(DAY))
    of_moved = stored.join(moved, stored["stationcode"].cast("string") == moved["stationcode"],
                           "left_semi").select(DAY)
    days = written.unionByName(of_moved).where(F.col(DAY).isNotNull()).distinct()
    return sorted(row[0] for row in days.collect())


def on_dates(stored: DataFrame, days: list[date]) -> DataFrame:
    """The stored writes of some dates; no other date's files are read."""
    return stored.where(F.col(DAY).isin(days)).drop(DAY)


def publish_days(daily: DataFrame, root: str, days: list[date] | None = None) -> None:
    """Store the mart rows of ``days`` (by default those in ``daily``) as current.

    A date without rows is stored as empty.
    """
    spark, version = daily.sparkSession, time.time_ns()
    path = f"{root}/daily-{version}"
    (daily.withColumn(DAY, F.col("report_date")).repartition(DAY)
     .write.partitionBy(DAY).parquet(path))
    schema = daily.withColumn(DAY, F.col("report_date")).schema
    present = {row[0] for row in spark.read.schema(schema).parquet(path).select(DAY).distinct().collect()}
    rows = [(day, version, f"{path}/{DAY}={day}" if day in present else None)
            for day in (present if days is None else days)]
    spark.createDataFrame(rows, INDEX).coalesce(1).write.mode("append").parquet(f"{root}/index")


def current_days(spark: SparkSession, root: str) -> dict[date, str | None]:
    """The current folder of each date."""
    index = spark.read.schema(INDEX).parquet(f"{root}/index")
    latest = index.groupBy("report_date").agg(F.max(F.struct("version", "path")).getField("path"))
    return dict(map(tuple, latest.collect()))


def read_days(spark: SparkSession, root: str) -> DataFrame:
    """The stored daily mart."""
    paths = sorted(path for path in current_days(spark, root).values() if path)
    if not paths:
        return spark.createDataFrame([], DAILY_SCHEMA)
    return spark.read.schema(DAILY_SCHEMA).parquet(*paths)


def refresh_days(staged_prices: DataFrame, staged_stations: DataFrame, days: list[date],
                 root: str) -> DataFrame:
    """Recompute ``days`` from their staged prices; return the whole mart."""
    publish_days(marts.daily_by_suburb(staged_prices, staged_stations), root, days)
    return read_days(staged_prices.sparkSession, root)
