"""What the price cycle is asked for: holidays, who raises first, and next week.

A series is one suburb and fuel of the daily or cycle mart.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions import local_date, mean_half_up
from forecourt.plans.analytics import AVG, PRICE

SERIES = ["suburb", "fueltype"]
PERIOD = ["state", "kind", "name", "first_day", "last_day"]


def holiday_period_comparison(cycle: DataFrame, turns: DataFrame, staged_stations: DataFrame,
                              holiday_periods: DataFrame) -> DataFrame:
    """Each suburb's prices in every holiday period against its ordinary days.

    A period concerns the suburbs with a station in its state; ordinary days
    lie in no period that concerns the suburb.  Also gives the cycle's trough
    nearest to the first day, the earlier of two as near.
    """
    places = staged_stations.where("suburb IS NOT NULL").select(F.col("suburb").alias("_suburb"), "state").distinct()
    periods = holiday_periods.select(*PERIOD).distinct().join(places, "state")
    days = cycle.where("suburb IS NOT NULL").select("report_date", *SERIES, AVG)
    covers = (F.col("suburb") == F.col("_suburb")) & F.col("report_date").between(
        F.col("first_day"), F.col("last_day"))
    mean = mean_half_up(F.sum(AVG), F.count(AVG))
    in_period = days.join(periods, covers).groupBy(*SERIES, *PERIOD).agg(mean.alias("holiday_avg"))
    ordinary = (days.join(periods, covers, "left_anti").groupBy(*SERIES)
                .agg(mean.alias("ordinary_avg")))
    troughs = turns.where("kind = 'trough'").select(*SERIES, F.col("report_date").alias("_trough"))
    offset = F.date_diff("_trough", "first_day")
    nearest = (in_period.select(*SERIES, "first_day").distinct().join(troughs, SERIES)
               .groupBy(*SERIES, "first_day")
               .agg(F.min(F.struct(F.abs(offset), "_trough")).getField("_trough").alias("nearest_trough_date")))
    return (in_period.join(ordinary, SERIES, "left").join(nearest, [*SERIES, "first_day"], "left")
            .select(*SERIES, *PERIOD, "holiday_avg", "ordinary_avg", "nearest_trough_date",
                    F.date_diff("nearest_trough_date", "first_day").alias("trough_offset_days")))


def cycle_restoration_leaders(turns: DataFrame, changes: DataFrame,
                              staged_stations: DataFrame) -> DataFrame:
    """Who raised prices first in each restoration, a trough followed by a peak.

    Of a station's raises after the trough and up to the peak, the earliest
    counts.  Ranks are one more than the stations, or brands, that raised
    strictly earlier.
    """
    ordered = Window.partitionBy(*SERIES).orderBy("report_date")
    rises = (turns.where("suburb IS NOT NULL")
             .select(*SERIES, "kind", F.col("report_date").alias("trough_date"),
                     F.lead("kind").over(ordered).alias("_next"),
                     F.lead("report_date").over(ordered).alias("peak_date"))
             .where("kind = 'trough' AND _next = 'peak'").drop("kind", "_next"))
    raises = (changes.where("change_cents_per_litre > 0")
              .join(staged_stations.select("stationcode", "brand", "suburb"), "stationcode")
              .withColumn("_day", local_date("last_updated_at")))
    first = F.min(F.struct("last_updated_at", PRICE, "change_cents_per_litre"))
    restoration = [*SERIES, "trough_date", "peak_date"]
    # By day, so that a raise meets only the restoration it lies in, however long the history.
    days = F.sequence(F.date_add("trough_date", 1), F.col("peak_date"))
    joined = (rises.withColumn("_day", F.explode(days)).join(raises, [*SERIES, "_day"])
              .groupBy(*restoration, "stationcode", "brand").agg(first.alias("_first"))
              .withColumn("raised_at", F.col("_first.last_updated_at")))
    within = Window.partitionBy(*restoration)
    brand = Window.partitionBy(*restoration, "brand")
    ranked = joined.select(
        *restoration, "stationcode", "brand", "raised_at", "_first.change_cents_per_litre",
        F.rank().over(within.orderBy("raised_at")).alias("station_rank"),
        F.min("raised_at").over(brand).alias("_brand_first"),
        F.row_number().over(brand.orderBy("raised_at", "stationcode")).alias("_in_brand"))
    # One row per brand counts: those up to this time, less those at this time.
    one = (F.col("_in_brand") == 1).cast("int")
    up_to = F.sum(one).over(within.orderBy("_brand_first"))
    at = F.sum(one).over(Window.partitionBy(*restoration, "_brand_first"))
    return ranked.select(*restoration, "stationcode", "brand", "raised_at", "change_cents_per_litre",
                         "station_rank", (up_to - at + 1).cast("int").alias("brand_rank"))


# Cycle lengths weighed, in days.
SHORTEST, LONGEST = 7, 60


def cycle_length(history: DataFrame) -> int:
    """Days after which averages repeat best, over all series together.

    For every length, the median difference between averages that many days
    apart; the length with the smallest wins.
    """
    day = Window.partitionBy(*SERIES).orderBy("_day")
    lengths = range(SHORTEST, LONGEST + 1)
    earlier = [F.abs(F.col(AVG) - F.max(AVG).over(day.rangeBetween(-n, -n))).cast("double").alias(f"d{n}")
               for n in lengths]
    medians = (history.select(*earlier)
               .agg(*[F.percentile_approx(f"d{n}", 0.5, 1000).alias(f"d{n}") for n in lengths]).first())
    known = [(medians[f"d{n}"], n) for n in lengths if medians[f"d{n}"] is not None]
    return min(known)[1] if known else SHORTEST


def forecast_suburb_prices(daily: DataFrame, as_of: date | None = None, days: int = 7,
                           reach: int = 2) -> DataFrame:
    """Each series' expected average on each of the ``days`` after ``as_of``.

    The forecast is the median of the series' averages at the same place of
    earlier cycles, ``reach`` days either way; without any, the last known
    average.  Nothing after ``as_of`` (a week before the newest date by
    default) is learned from; it only fills ``actual``.
    """
    if as_of is None:
        newest = daily.agg(F.date_sub(F.max("report_date"), days)).first()[0]
        as_of = newest or date(1970, 1, 1)
    end = F.lit(as_of)
    history = daily.where(F.col("report_date") <= end).withColumn("_day", F.unix_date("report_date"))
    length = cycle_length(history)
    # Days after as_of on which the cycle is where it was on this row's day.
    ahead = F.transform(F.sequence(F.lit(-reach), F.lit(reach)), lambda shift: F.pmod(
        F.col("_day") - F.unix_date(end) - 1 + shift, F.lit(length)) + 1)
    seen = (history.select(*SERIES, AVG, F.explode(ahead).alias("_ahead")).where(F.col("_ahead") <= days)
            .groupBy(*SERIES, "_ahead").agg(F.median(F.col(AVG).cast("double")).alias("_typical")))
    last = (history.where(F.col(AVG).isNotNull()).groupBy(*SERIES)
            .agg(F.max_by(AVG, "report_date").alias("last_known"))
            .withColumn("_ahead", F.explode(F.sequence(F.lit(1), F.lit(days))))
            .withColumn("report_date", F.date_add(end, F.col("_ahead"))))
    actual = daily.where(F.col("report_date") > end).select(*SERIES, "report_date", F.col(AVG).alias("actual"))

    def attach(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
        named = right.withColumnsRenamed({"suburb": "_suburb", "fueltype": "_fueltype", key: "_key"})
        return left.join(named, F.col("suburb").eqNullSafe(F.col("_suburb"))
                         & F.col("fueltype").eqNullSafe(F.col("_fueltype"))
                         & (F.col(key) == F.col("_key")), "left").drop("_suburb", "_fueltype", "_key")
    return attach(attach(last, seen, "_ahead"), actual, "report_date").select(
        "report_date", *SERIES, F.coalesce("_typical", F.col("last_known").cast("double")).alias("forecast"),
        "last_known", "actual")
