"""Alarms for price-cycle restorations, from the live price stream.

The stream appends every typed price element to a log and leaves its place
in a checkpoint.  Alarms are worked out from the log resolved to its latest
writes.  They depend on the prices alone, so batches, their order, restarts
and late prices make no difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.operators.ranking import latest_per_key
from forecourt.plans.analytics import price_change_events
from forecourt.streaming.ingest import landed_stream
from forecourt.streaming.live import RAW_KEY, STREAM_WRITE_ORDER, keyed_price_elements

SERIES = ["suburb", "fueltype"]


def run_price_log_stream(spark: SparkSession, landing_path: str, root: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, fmt: str = "parquet") -> None:
    """Log the prices of every landed response not yet in ``checkpoint``, then stop."""
    def append(batch: DataFrame, batch_id: int) -> None:
        keyed_price_elements(batch).write.mode("append").parquet(f"{root}/typed_prices")
    query = (landed_stream(spark, landing_path, max_files_per_trigger, fmt).writeStream.foreachBatch(append)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def logged_prices(spark: SparkSession, root: str) -> DataFrame:
    """All logged prices, each raw key at its latest write."""
    return latest_per_key(spark.read.parquet(f"{root}/typed_prices"), RAW_KEY, STREAM_WRITE_ORDER)


def restoration_alarms(prices: DataFrame, staged_stations: DataFrame, min_rise: float = 5,
                       min_stations: int = 3, hours: int = 24) -> DataFrame:
    """When at least ``min_stations`` of a suburb raised a fuel within ``hours``.

    A station counts from a raise until ``hours`` later.  Raises that follow
    sooner prolong that, so the stations counted at any time are those that
    began so far, less those that ended.  One row for the first raise of each
    alarm.
    """
    raises = (price_change_events(prices).where(F.col("change_cents_per_litre") >= min_rise)
              .join(staged_stations.where("suburb IS NOT NULL").select("stationcode", "suburb"), "stationcode")
              .select(*SERIES, "stationcode", F.unix_micros("last_updated_at").alias("_at")))
    span = hours * 3_600_000_000
    own = Window.partitionBy(*SERIES, "stationcode").orderBy("_at")
    gaps = raises.select(*SERIES, "_at", F.lag("_at").over(own).alias("_last"), F.lead("_at").over(own).alias("_next"))
    begins = (F.col("_last").isNull() | (F.col("_at") - F.col("_last") >= span)).cast("int")
    ends = F.col("_next").isNull() | (F.col("_next") - F.col("_at") >= span)
    steps = gaps.select(*SERIES, "_at", begins.alias("_step"), F.lit(True).alias("_raise")).unionByName(
        gaps.where(ends).select(*SERIES, (F.col("_at") + span).alias("_at"), F.lit(-1).alias("_step"),
                                F.lit(False).alias("_raise")))
    instants = steps.groupBy(*SERIES, "_at").agg(F.sum("_step").alias("_step"), F.max("_raise").alias("_raise"))
    series = Window.partitionBy(*SERIES).orderBy("_at")
    counted = (instants.withColumn("stations", F.sum("_step").over(series)).where("_raise")
               .withColumn("_before", F.coalesce(F.lag("stations").over(series), F.lit(0))))
    return (counted.where((F.col("stations") >= min_stations) & (F.col("_before") < min_stations))
            .select(*SERIES, F.timestamp_micros("_at").alias("alarm_at"), "stations"))
