"""Sequence operators over long, possibly skewed series.

A plain ``lag`` over ``partitionBy(station)`` puts a whole series in one
task; a station that floods the feed would then hold a large share of all
rows in a single partition.  These operators split each series into time
buckets (for example days).  Every bucket gets one more row in front that
carries what earlier buckets left, one window runs per (series, bucket),
and the added rows are dropped.  Results are those of the unsplit window.

The rows are read twice, for the carried rows and for the window, so they
are first written to a new folder in shared storage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.session import new_work_folder


def _bucketed(df: DataFrame, bucket: Column) -> DataFrame:
    rows = df.withColumn("_bucket", bucket).withColumn("_own", F.lit(True))
    path = new_work_folder(df.sparkSession, "series")
    rows.write.parquet(path)
    return df.sparkSession.read.schema(rows.schema).parquet(path)


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  values: Sequence[str], bucket: Column, prefix: str = "previous_") -> DataFrame:
    """Attach the previous row's ``values`` within each series.

    ``keys`` name a series, ``order`` sorts it ascending (ties broken by
    every ``order`` column in turn), and ``bucket`` is a column that never
    decreases along the order, such as the day of the timestamp.  The first
    row of a series gets NULLs.
    """
    rows = _bucketed(df, bucket)
    carried = list(dict.fromkeys([*order, *values]))
    ends = rows.groupBy(*keys, "_bucket").agg(F.max(F.struct(*carried)).alias("_end"))
    across = Window.partitionBy(*keys).orderBy("_bucket")
    heads = (ends.withColumn("_bucket", F.lead("_bucket").over(across))
             .where(F.col("_bucket").isNotNull())
             .select(*keys, "_bucket", F.lit(False).alias("_own"), "_end.*"))
    inner = Window.partitionBy(*keys, "_bucket").orderBy("_own", *order)
    return (rows.unionByName(heads, allowMissingColumns=True)
            .select("*", *[F.lag(v).over(inner).alias(f"{prefix}{v}") for v in values])
            .where("_own").select(*df.columns, *[f"{prefix}{v}" for v in values]))


def with_running_max(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                     value: str, bucket: Column, name: str) -> DataFrame:
    """Attach the running maximum of ``value`` (NULLs ignored) along each series.

    Split by ``bucket`` as in :func:`with_previous`.
    """
    rows = _bucketed(df, bucket)
    totals = rows.groupBy(*keys, "_bucket").agg(F.max(value).alias("_most"))
    across = Window.partitionBy(*keys).orderBy("_bucket")
    heads = (totals.select(*keys, F.lead("_bucket").over(across).alias("_bucket"),
                           F.lit(False).alias("_own"), F.max("_most").over(across).alias(value))
             .where(F.col("_bucket").isNotNull()))
    inner = (Window.partitionBy(*keys, "_bucket").orderBy("_own", *order)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.unionByName(heads, allowMissingColumns=True)
            .withColumn("_run", F.max(value).over(inner))
            .where("_own").select(*df.columns, F.col("_run").alias(name)))


def rolling_extremes(df: DataFrame, keys: Sequence[str], order: str, value: str,
                     rows: int, names: tuple[str, str]) -> DataFrame:
    """Add the min and max of ``value`` over the current row and up to
    ``rows - 1`` preceding rows of each series; short frames are allowed.

    Frames count rows, not time.  Several calls with the same keys and
    order share one Window operator after one shuffle.
    """
    frame = (Window.partitionBy(*keys).orderBy(order)
             .rowsBetween(-(rows - 1), Window.currentRow))
    return df.select("*", F.min(value).over(frame).alias(names[0]),
                     F.max(value).over(frame).alias(names[1]))
