"""The three marts: latest price by station, daily price by suburb and the
price cycle, plus the station-day closing prices the daily mart is built on.

Plan shape: the per-key reductions (latest row per station and fuel,
closing row per station, fuel and day) run before the station join, so the
join sees one row per reduced key and a hot station cannot skew it.  The
station side is left to Spark's size-checked join selection: broadcast
while small, sort-merge with adaptive skew handling beyond that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions import change, change_ratio, local_date, mean_half_up
from forecourt.operators.ranking import first_per_key
from forecourt.operators.relational import enrich, require_parsed
from forecourt.operators.series import rolling_extremes

STATION_COLUMNS = ("station_name", "brand", "address", "suburb", "postcode",
                   "state", "latitude", "longitude")


def newest_price():
    """Newest first; on equal instants the greater price, NULL price last."""
    return [F.col("last_updated_at").desc(),
            F.col("price_cents_per_litre").desc_nulls_last()]


def latest_by_station(staged_prices: DataFrame, staged_stations: DataFrame) -> DataFrame:
    """Current price of each fuel at each known station, with its attributes.

    The price may be NULL (an unreadable latest write); unknown stations
    are dropped by the inner join.
    """
    timed = require_parsed(staged_prices, ["last_updated_at"])
    latest = first_per_key(timed, ["stationcode", "fueltype"], newest_price())
    return enrich(latest, staged_stations, "stationcode", STATION_COLUMNS).select(
        "stationcode", "fueltype", "price_cents_per_litre", "last_updated_at",
        *STATION_COLUMNS)


def closing_prices(staged_prices: DataFrame, only_dates: DataFrame | None = None) -> DataFrame:
    """Closing price per station, fuel and Sydney calendar day.

    ``only_dates`` (a one-column ``report_date`` table) restricts the work
    to those days before any shuffle.
    """
    priced = (require_parsed(staged_prices, ["last_updated_at", "price_cents_per_litre"])
              .withColumn("report_date", local_date("last_updated_at")))
    if only_dates is not None:
        priced = priced.join(only_dates, "report_date", "left_semi")
    closing = first_per_key(priced, ["stationcode", "fueltype", "report_date"],
                            newest_price())
    return closing.select(
        "stationcode", "fueltype", "report_date",
        F.col("price_cents_per_litre").alias("closing_price_cents_per_litre"),
        "last_updated_at")


def mark_prices(staged_prices: DataFrame, part: str) -> DataFrame:
    """Mark the rows that the marts are made of, in one pass over a station's fuel.

    ``is_newest`` marks its newest row within ``part`` (a column that report
    dates determine, such as the month), ``is_closing`` its closing price of each
    ``report_date``.  Of all rows marked newest, :func:`latest_by_station`
    finds the same as of all rows.
    """
    order = Window.partitionBy(part, "stationcode", "fueltype").orderBy(*newest_price())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    timed = F.col("last_updated_at").isNotNull()
    priced_on = F.when(timed & F.col("price_cents_per_litre").isNotNull(), F.col("report_date"))
    # Newest first: a date's closing price is the first one after those of later dates.
    later = F.last("_priced_on", ignorenulls=True).over(before)
    return (staged_prices.repartition(part, "stationcode", "fueltype").withColumn("_priced_on", priced_on)
            .select("*", (timed & (F.row_number().over(order) == 1)).alias("is_newest"),
                    (F.col("_priced_on").isNotNull() & ~F.col("_priced_on").eqNullSafe(later)).alias("is_closing"))
            .drop("_priced_on"))


def closing_with_station(closing: DataFrame, staged_stations: DataFrame,
                         *attributes: str) -> DataFrame:
    """Closing prices of known stations with the given station attributes."""
    return enrich(closing, staged_stations, "stationcode", attributes)


def daily_stats(df: DataFrame, keys, value: str = "closing_price_cents_per_litre",
                with_range: bool = True) -> DataFrame:
    """Per group: exact half-up mean, optional min and max, station count."""
    aggs = [F.sum(value).alias("_total"), F.count(F.lit(1)).alias("station_count")]
    if with_range:
        aggs += [F.min(value).alias("min_price_cents_per_litre"),
                 F.max(value).alias("max_price_cents_per_litre")]
    grouped = df.groupBy(*keys).agg(*aggs)
    cols = [*keys, mean_half_up("_total", "station_count").alias("avg_price_cents_per_litre")]
    if with_range:
        cols += ["min_price_cents_per_litre", "max_price_cents_per_litre"]
    return grouped.select(*cols, "station_count")


def daily_by_suburb(staged_prices: DataFrame, staged_stations: DataFrame,
                    only_dates: DataFrame | None = None) -> DataFrame:
    """Each suburb's mean, lowest and highest closing price per fuel per day.

    Each reporting station counts once; a NULL suburb is one group; no
    carry-forward, so a station counts only on days it reported.
    """
    return daily_of_closing(closing_prices(staged_prices, only_dates), staged_stations)


def daily_of_closing(closing: DataFrame, staged_stations: DataFrame) -> DataFrame:
    """The daily mart from closing prices."""
    located = closing_with_station(closing, staged_stations, "suburb")
    return daily_stats(located, ["report_date", "suburb", "fueltype"])


def price_cycle(daily: DataFrame) -> DataFrame:
    """Day-over-day change and rolling 7- and 14-row extremes per series.

    A series is one (suburb, fuel) ordered by date; windows count rows, not
    days.  All five window expressions share one partitioning and order,
    so Spark runs them in a single Window operator after one shuffle.
    """
    keys = ["suburb", "fueltype"]
    series = Window.partitionBy(*keys).orderBy("report_date")
    avg = F.col("avg_price_cents_per_litre")
    previous = F.lag(avg).over(series)
    with_change = daily.select(
        "report_date", "suburb", "fueltype", "avg_price_cents_per_litre",
        "min_price_cents_per_litre", "max_price_cents_per_litre", "station_count",
        change(avg, previous).alias("day_over_day_change_cents_per_litre"),
        change_ratio(avg, previous).alias("day_over_day_pct_change"))
    week = rolling_extremes(with_change, keys, "report_date", "avg_price_cents_per_litre", 7,
                            ("rolling_7day_min_price_cents_per_litre",
                             "rolling_7day_max_price_cents_per_litre"))
    return rolling_extremes(week, keys, "report_date", "avg_price_cents_per_litre", 14,
                            ("rolling_14day_min_price_cents_per_litre",
                             "rolling_14day_max_price_cents_per_litre"))
