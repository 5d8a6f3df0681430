"""Continuously maintained views over the landed price stream.

Both queries keep their progress in a checkpoint and use no watermark, so
a very late price still counts.

- Latest price: each micro-batch is folded into a small state table (per
  station and fuel, the raw price keys at the newest instant seen, each
  with its latest write), published as a version tagged with the batch
  id.  A batch reads the newest state tagged below its own id, so a
  replayed batch recomputes exactly the same state.  The state holds one
  or two rows per station and fuel however long the history grows.
- Hourly counts: a streaming aggregation per (hour, fuel, station) whose
  updated rows each batch appends to a log tagged with the batch id; the
  answer takes the newest count per key, then sums per hour and fuel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forecourt.functions import hour_start, lenient_decimal, lenient_timestamp
from forecourt.operators.ranking import first_per_key, latest_per_key
from forecourt.sources import snapshots
from forecourt.sources.payloads import unnest_prices
from forecourt.streaming.ingest import landed_stream

RAW_KEY = ("stationcode", "fueltype", "lastupdated")
STREAM_WRITE_ORDER = ("polled_at", "response_id", "pos")


def keyed_price_elements(landed: DataFrame) -> DataFrame:
    """Typed price elements with an integer code, a fuel type and a time text."""
    elements = unnest_prices(landed, with_code=True)
    return (elements
            .where(F.col("code").isNotNull() & F.col("fueltype").isNotNull() & (F.col("fueltype") != "")
                   & F.col("lastupdated").isNotNull() & (F.col("lastupdated") != ""))
            .select(F.col("code").cast("string").alias("stationcode"), "fueltype", "lastupdated",
                    lenient_decimal("price").alias("price_cents_per_litre"),
                    lenient_timestamp("lastupdated").alias("last_updated_at"),
                    "polled_at", "response_id", "pos"))


def newest_candidates(writes: DataFrame) -> DataFrame:
    """Per station and fuel, the raw keys at the newest instant, latest write each."""
    per_key = latest_per_key(writes, RAW_KEY, STREAM_WRITE_ORDER)
    timed = per_key.where(F.col("last_updated_at").isNotNull())
    # A rank of 1 is cut before the shuffle, so a station that floods the feed sends few rows.
    newest_first = Window.partitionBy("stationcode", "fueltype").orderBy(F.desc("last_updated_at"))
    return timed.withColumn("_rank", F.rank().over(newest_first)).where(F.col("_rank") == 1).drop("_rank")


def fold_latest_batch(batch: DataFrame, batch_id: int, state_root: str) -> None:
    """Fold one micro-batch of landed responses into the latest-price state."""
    spark = batch.sparkSession
    writes = keyed_price_elements(batch)
    # The first batch of a new query has no earlier state to read.
    previous = None if batch_id == 0 else snapshots.current(spark, state_root, below_tag=batch_id)
    if previous is not None:
        writes = spark.read.schema(writes.schema).parquet(previous.path).unionByName(writes)
    snapshots.publish(newest_candidates(writes), state_root, tag=batch_id)


def run_latest_price_stream(spark: SparkSession, landing_path: str, root: str,
                            checkpoint: str, max_files_per_trigger: int | None = None,
                            fmt: str = "parquet") -> None:
    """Fold every landed response not yet in ``checkpoint`` into the state, then stop."""
    state_root = f"{root.rstrip('/')}/latest_state"
    query = (landed_stream(spark, landing_path, max_files_per_trigger, fmt).writeStream
             .foreachBatch(lambda batch, batch_id: fold_latest_batch(batch, batch_id, state_root))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def current_latest_prices(spark: SparkSession, root: str) -> DataFrame:
    """Current price per station and fuel: greatest price at the newest instant."""
    state = snapshots.read_current(spark, f"{root.rstrip('/')}/latest_state")
    best = first_per_key(state, ["stationcode", "fueltype"],
                         [F.col("price_cents_per_litre").desc_nulls_last()])
    return best.select("stationcode", "fueltype", "price_cents_per_litre", "last_updated_at")


HOURLY_LOG = T.StructType([
    T.StructField("hour_start", T.TimestampType()),
    T.StructField("fueltype", T.StringType()),
    T.StructField("stationcode", T.StringType()),
    T.StructField("updates", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])


def _append_with_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(path)
    return write


def run_hourly_counts_stream(spark: SparkSession, landing_path: str, root: str,
                             checkpoint: str, max_files_per_trigger: int | None = None,
                             fmt: str = "parquet") -> None:
    """Count price elements per UTC hour of their own time, fuel and station."""
    elements = (unnest_prices(landed_stream(spark, landing_path, max_files_per_trigger, fmt))
                .withColumn("_ts", lenient_timestamp("lastupdated"))
                .where(F.col("_ts").isNotNull()))
    counts = (elements.groupBy(hour_start("_ts").alias("hour_start"), "fueltype", "stationcode")
              .agg(F.count(F.lit(1)).alias("updates")))
    query = (counts.writeStream.outputMode("update")
             .foreachBatch(_append_with_batch(f"{root.rstrip('/')}/hourly_updates"))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def current_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Updates and distinct stations per hour and fuel from the update log."""
    log = spark.read.schema(HOURLY_LOG).parquet(f"{root.rstrip('/')}/hourly_updates")
    latest = latest_per_key(log, ["hour_start", "fueltype", "stationcode"], ["batch_id"])
    return latest.groupBy("hour_start", "fueltype").agg(
        F.sum("updates").alias("updates"), F.count("stationcode").alias("stations"))
