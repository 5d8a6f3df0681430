"""Checkpointed ingest of landed responses into the price and station tables.

The landed folder is read as a file stream with an explicit schema.  Each
micro-batch is classified once; rejected responses are appended to a
quarantine folder, and the unnested price and station elements are
appended to write logs tagged with their write order (poll time, response
id, position).  Spark commits the batch to the checkpoint only after
``foreachBatch`` returns, i.e. after every write has committed.

The tables are resolved from the logs on read: per key, the newest write
wins.  Because write order travels with the data, resolution is
idempotent: a replayed batch or a response landed twice only adds rows
identical in effect, and any batching yields the same tables.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forecourt.functions import lenient_timestamp, local_date
from forecourt.operators.ranking import latest_per_key
from forecourt.plans.staging import PRICE_KEY
from forecourt.sources import parts, snapshots
from forecourt.sources.payloads import classify, unnest_prices, unnest_stations
from forecourt.sources.tables import LANDED_RESPONSES, LANDING_FORMATS

PRICE_LOG_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("stationcode", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("fueltype", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("lastupdated", T.StringType()),
    T.StructField("code", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])

STATION_LOG_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("pos", T.IntegerType()),
    *[T.StructField(c, T.StringType()) for c in
      ("brandid", "stationid", "brand", "code", "name", "address", "state", "location")],
    T.StructField("batch_id", T.LongType()),
])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("reason", T.StringType()),
])

# Order of writes across the base table and the landed responses: every
# base write precedes every landed one.
LANDED_WRITE_ORDER = ("_source", "polled_at", "response_id", "pos")


def landed_stream(spark: SparkSession, landing_path: str,
                  max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Landed responses as a file stream with the declared schema.

    ``fmt`` is ``parquet`` or ``json`` (JSON Lines, one response per line).
    A file counts however old its time stamp is, such as one copied in late.
    Responses are dealt out one by one, as a file of few but long bodies
    would otherwise be parsed by a single task.
    """
    if fmt not in LANDING_FORMATS:
        raise ValueError(f"unsupported landing format: {fmt}")
    reader = spark.readStream.schema(LANDED_RESPONSES).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.format(fmt).load(landing_path).repartition("response_id")


def log_paths(root: str) -> dict[str, str]:
    root = root.rstrip("/")
    return {"prices": f"{root}/price_log", "stations": f"{root}/station_log",
            "quarantine": f"{root}/quarantine"}


def apply_landed_batch(batch: DataFrame, root: str, batch_id: int | None = None) -> None:
    """Append one batch of landed responses to the logs under ``root``.

    Log rows carry the stream's ``batch_id`` so compaction can record which
    batches it has folded in.
    """
    paths = log_paths(root)
    tag = F.lit(batch_id).cast("long")
    classified = classify(batch).persist()
    try:
        (classified.where(F.col("reason").isNotNull())
         .select("response_id", "feed", "polled_at", "status", "reason")
         .write.mode("append").parquet(paths["quarantine"]))
        good = classified.where(F.col("reason").isNull())
        (unnest_prices(good, with_code=True).withColumn("batch_id", tag)
         .write.mode("append").parquet(paths["prices"]))
        (unnest_stations(good).withColumn("batch_id", tag)
         .write.mode("append").parquet(paths["stations"]))
    finally:
        classified.unpersist()


def run_ingest(spark: SparkSession, landing_path: str, root: str, checkpoint: str,
               max_files_per_trigger: int | None = None, fmt: str = "parquet") -> None:
    """Apply every landed response not yet recorded in ``checkpoint``, then stop."""
    query = (landed_stream(spark, landing_path, max_files_per_trigger, fmt)
             .writeStream
             .foreachBatch(lambda batch, batch_id: apply_landed_batch(batch, root, batch_id))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def _read_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A write log; empty when no batch has written to it yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined responses; a replayed batch records a response only once."""
    return _read_log(spark, log_paths(root)["quarantine"], QUARANTINE_SCHEMA).distinct()


PRICE_WRITE_COLUMNS = ["stationcode", "state", "fueltype", "price", "lastupdated",
                       "_source", "polled_at", "response_id", "pos"]

# Current writes with their typed time, kept in parts by month.
COMPACTED_SCHEMA = T.StructType([
    T.StructField("stationcode", T.LongType()),
    *[T.StructField(c, T.StringType()) for c in PRICE_WRITE_COLUMNS[1:5]],
    T.StructField("_source", T.IntegerType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("response_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("last_updated_at", T.TimestampType()),
])


def compacted_root(root: str) -> str:
    return f"{root.rstrip('/')}/price_months"


def with_month(timed: DataFrame) -> DataFrame:
    """Add the report date of ``last_updated_at`` and the month that a price is kept in."""
    month = F.trunc("report_date", "month").cast("string")
    return (timed.withColumn("report_date", local_date("last_updated_at"))
            .withColumn(parts.PART, F.coalesce(month, F.lit("none"))))


def _timed(writes: DataFrame) -> DataFrame:
    return with_month(writes.withColumn("last_updated_at", lenient_timestamp("lastupdated")))


def price_writes(spark: SparkSession, base_prices: DataFrame, root: str,
                 months: list[str] | None = None) -> DataFrame:
    """Every price write with its write order (unresolved).

    Once the logs have been compacted, the compacted table stands in for the
    base table and every batch it folded in, and only later batches are
    read; resolving the result is the same as resolving all writes, because
    the compacted rows keep their write order.  Of the compacted table, only
    ``months`` are read if given.
    """
    cols = ["stationcode", "state", "fueltype", "price", "lastupdated"]
    log = _read_log(spark, log_paths(root)["prices"], PRICE_LOG_SCHEMA)
    folded = snapshots.current(spark, compacted_root(root))
    if folded is None:
        base = base_prices.select(*cols, F.lit(0).alias("_source"), "polled_at",
                                  F.lit(None).cast("long").alias("response_id"), "pos")
    else:
        base = (parts.read_parts(spark, compacted_root(root), COMPACTED_SCHEMA, months)
                .select(*PRICE_WRITE_COLUMNS))
        log = log.where(~(F.col("batch_id") <= F.lit(folded.tag)))
    landed = log.select(
        F.col("code").alias("stationcode"), *cols[1:],
        F.lit(1).alias("_source"), "polled_at", "response_id", "pos")
    return base.unionByName(landed)


def compact_price_log(spark: SparkSession, base_prices: DataFrame, root: str) -> int | None:
    """Fold the price log into one resolved table of current writes.

    Records the last folded batch as the version's tag and returns it (None
    when no batch has been written).  Later reads resolve the compacted
    table plus newer batches only, so their work follows the new data, not
    the whole history.
    """
    log = _read_log(spark, log_paths(root)["prices"], PRICE_LOG_SCHEMA)
    last = log.agg(F.max("batch_id")).first()[0]
    if last is None:
        return None
    fold_price_log(spark, base_prices, root, int(last))
    return int(last)


def fold_price_log(spark: SparkSession, base_prices: DataFrame, root: str, last_batch: int) -> snapshots.Published:
    """Publish the price table with every batch up to ``last_batch`` folded in.

    All writes of a price key share its month, so months without new writes
    stay as they are.
    """
    months = None
    if snapshots.current(spark, compacted_root(root)) is not None:
        new = _timed(price_writes(spark, base_prices, root, months=[]))
        months = [row[0] for row in new.select(parts.PART).distinct().collect()]
    # Few keys have several writes: dealt out first, they are sorted only once.
    # The month leads, as the parts are written in its order.
    keys = [parts.PART, *PRICE_KEY]
    writes = _timed(price_writes(spark, base_prices, root, months)).repartition(*keys)
    current = latest_per_key(writes, keys, LANDED_WRITE_ORDER)
    return parts.publish_parts(current.select(*COMPACTED_SCHEMA.names, parts.PART), compacted_root(root),
                               tag=last_batch)


def resolve_price_writes(writes: DataFrame) -> DataFrame:
    """One row per price key holding its latest write."""
    resolved = latest_per_key(writes, PRICE_KEY, LANDED_WRITE_ORDER)
    return resolved.select("stationcode", "state", "fueltype", "price", "lastupdated")


def price_table(spark: SparkSession, base_prices: DataFrame, root: str) -> DataFrame:
    """The price table: base writes, then landed writes, resolved per key."""
    return resolve_price_writes(price_writes(spark, base_prices, root))


def station_table(spark: SparkSession, base_stations: DataFrame, root: str) -> DataFrame:
    """The station table: one row per non-NULL code, newest write winning."""
    cols = ["code", "brand", "name", "address", "state", "location"]
    base = base_stations.select(*cols, F.lit(0).alias("_source"), "polled_at",
                                F.lit(None).cast("long").alias("response_id"), "pos")
    landed = _read_log(spark, log_paths(root)["stations"], STATION_LOG_SCHEMA).select(
        *cols, F.lit(1).alias("_source"), "polled_at", "response_id", "pos")
    writes = base.unionByName(landed).where(F.col("code").isNotNull())
    return latest_per_key(writes, ["code"], LANDED_WRITE_ORDER).select(*cols)


def landed_price_writes(spark: SparkSession, root: str) -> DataFrame:
    """Every price element written by ingest so far (before resolution)."""
    return _read_log(spark, log_paths(root)["prices"], PRICE_LOG_SCHEMA)
