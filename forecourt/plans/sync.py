"""The scheduled job: one run per day of landed responses, on a lasting folder.

A run applies the day's responses to the price and station tables, adds to
the quarantine, then builds the marts, checks them and exports the
snapshots.  Prices are kept by month, and a run resolves and stages only
months that new prices fall into.  What it applied and its log are written last, so a run that was
stopped starts again; applying a response twice changes nothing.

Responses are remembered one by one.  One that lands after its day's run is
applied by the next run; if there is none, the last day runs again and its
new log rows replace the old ones.
"""

from __future__ import annotations

from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forecourt.functions import local_date
from forecourt.operators.ranking import latest_per_key
from forecourt.plans import maintenance, marts, staging
from forecourt.sources import parts, snapshots
from forecourt.streaming import ingest

RUN_LOG = "run_date date, artifact string, row_count bigint, written boolean, batch bigint"
APPLIED = "response_id bigint"

# Staged prices, with the rows marked that the marts are made of.
STAGED_PRICES = T.StructType([
    T.StructField("stationcode", T.StringType()),
    T.StructField("fueltype", T.StringType()),
    T.StructField("price_cents_per_litre", T.DecimalType(18, 9)),
    T.StructField("last_updated_at", T.TimestampType()),
    T.StructField("report_date", T.DateType()),
    T.StructField("is_newest", T.BooleanType()),
    T.StructField("is_closing", T.BooleanType()),
])


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def run_log(spark: SparkSession, root: str) -> DataFrame:
    """One row per day run and artifact, as its last run left it."""
    return (latest_per_key(_read(spark, f"{root}/run_log", RUN_LOG), ["run_date", "artifact"], ["batch"])
            .drop("batch"))


def stage_months(spark: SparkSession, compacted: str, root: str) -> DataFrame:
    """Stage the months of the price table that changed since they were last staged; return all."""
    staged = parts.current_parts(spark, root)
    changed = {month: part.path for month, part in parts.current_parts(spark, compacted).items()
               if month not in staged or staged[month].source != part.path}
    if changed:
        prices = staging.require_price_keys(
            parts.read_parts(spark, compacted, ingest.COMPACTED_SCHEMA, changed))
        typed = ingest.with_month(staging.type_prices(prices))
        parts.publish_parts(marts.mark_prices(typed, parts.PART).select(*STAGED_PRICES.names, parts.PART),
                            root, changed)
    return parts.read_parts(spark, root, STAGED_PRICES)


def run_day(responses: DataFrame, run_date: date, base_prices: DataFrame, base_stations: DataFrame,
            root: str) -> None:
    """Apply responses to what the folder holds, and publish as of ``run_date``."""
    spark, logs = responses.sparkSession, f"{root}/logs"
    folded = snapshots.current(spark, ingest.compacted_root(logs))
    # Above every batch so far, also after a run that was stopped.
    last = (ingest.landed_price_writes(spark, logs).agg(F.max("batch_id")).first()[0] if folded is None
            else folded.tag)
    batch = (last or 0) + 1
    # Dealt out one by one, as a file of few but long bodies is read by a single task.
    ingest.apply_landed_batch(responses.repartition("response_id"), logs, batch)
    prices = ingest.fold_price_log(spark, base_prices, logs, batch)
    stations = snapshots.publish(ingest.station_table(spark, base_stations, logs), f"{root}/fuel_stations")
    snapshots.publish(staging.type_stations(spark.read.parquet(stations.path)), f"{root}/stage_stations")
    staged_stations = snapshots.read_current(spark, f"{root}/stage_stations")
    staged = stage_months(spark, ingest.compacted_root(logs), f"{root}/stage_price_months")
    closing = staged.where("is_closing").withColumnRenamed("price_cents_per_litre", "closing_price_cents_per_litre")
    built = maintenance.refresh_marts(
        staged, staged_stations, marts.latest_by_station(staged.where("is_newest"), staged_stations),
        marts.daily_of_closing(closing, staged_stations), root)
    rows = [("fuel_prices", prices.rows, True), ("fuel_stations", stations.rows, True),
            ("quarantine", ingest.read_quarantine(spark, logs).count(), True), *map(tuple, built.collect())]
    (spark.createDataFrame([(run_date, *row, batch) for row in rows], RUN_LOG)
     .coalesce(1).write.mode("append").parquet(f"{root}/run_log"))
    responses.select("response_id").write.mode("append").parquet(f"{root}/applied")


def sync_and_publish(responses: DataFrame, base_prices: DataFrame, base_stations: DataFrame,
                     root: str) -> DataFrame:
    """Run every day of ``responses`` with some not applied yet; return the run log."""
    spark, root = responses.sparkSession, root.rstrip("/")
    last = run_log(spark, root).agg(F.max("run_date")).first()[0]
    day = F.greatest(local_date("polled_at", "UTC"), F.lit(last).cast("date"))
    waiting = responses.join(_read(spark, f"{root}/applied", APPLIED), "response_id", "left_anti")
    # One row per calendar day.
    for (run_date,) in sorted(waiting.select(day).distinct().collect()):
        run_day(waiting.where(day == F.lit(run_date)), run_date, base_prices, base_stations, root)
    return run_log(spark, root)
