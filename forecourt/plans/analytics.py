"""Analyses built on the staged tables and the marts: cheapest stations,
price moves and hold times, premiums, grade spreads, brand and state
averages, freshness, corrections, station history, cycle turning points
and approximate distributions.

Per-station sequences (price changes, update bursts) are split into daily
buckets by :mod:`forecourt.operators.series`, so a station that floods
the feed does not end up in a single task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions import lenient_timestamp, mean_half_up
from forecourt.operators.ranking import top_per_group
from forecourt.operators.series import with_previous, with_running_max
from forecourt.plans.marts import closing_with_station, daily_stats
from forecourt.plans.staging import type_stations

PRICE = "price_cents_per_litre"
CLOSING = "closing_price_cents_per_litre"
AVG = "avg_price_cents_per_litre"


def _utc_day(ts: str):
    return F.floor(F.unix_seconds(F.col(ts)) / 86400)


def cheapest_station_by_suburb(latest: DataFrame) -> DataFrame:
    """Per suburb and fuel, every station at the lowest current price.

    The lowest price and the group size come from a partially aggregated
    group-by (one row per suburb and fuel), joined back on the group key,
    so a suburb holding a large share of all stations never sits whole in
    one task.
    """
    priced = latest.where(F.col(PRICE).isNotNull() & F.col("suburb").isNotNull())
    groups = priced.groupBy("suburb", "fueltype").agg(
        F.min(PRICE).alias("_min"), F.count(F.lit(1)).alias("stations_in_group"))
    return (priced.join(groups, ["suburb", "fueltype"])
            .where(F.col(PRICE) == F.col("_min"))
            .select("suburb", "fueltype", "stationcode", "station_name", "brand", PRICE,
                    "last_updated_at", "stations_in_group"))


def price_change_events(staged_prices: DataFrame) -> DataFrame:
    """Each change of price per station and fuel, with the move and the gap."""
    priced = staged_prices.where(F.col("last_updated_at").isNotNull()
                                 & F.col(PRICE).isNotNull())
    seq = with_previous(priced, ["stationcode", "fueltype"], ["last_updated_at", PRICE],
                        ["last_updated_at", PRICE], bucket=_utc_day("last_updated_at"))
    prev_price = F.col(f"previous_{PRICE}")
    gap = F.unix_micros("last_updated_at") - F.unix_micros("previous_last_updated_at")
    return (seq.where(prev_price.isNotNull() & (F.col(PRICE) != prev_price))
            .select("stationcode", "fueltype", "last_updated_at", PRICE,
                    prev_price.alias("previous_price_cents_per_litre"),
                    (F.col(PRICE) - prev_price).alias("change_cents_per_litre"),
                    (gap / F.lit(3_600_000_000.0)).alias("hours_since_previous")))


def price_hold_durations(events: DataFrame) -> DataFrame:
    """How long prices were held before each change, per station and fuel."""
    return events.groupBy("stationcode", "fueltype").agg(
        F.count(F.lit(1)).alias("changes"),
        F.avg("hours_since_previous").alias("mean_hold_hours"),
        F.max("hours_since_previous").alias("max_hold_hours"),
        F.count_if(F.col("change_cents_per_litre") > 0).alias("increases"),
        F.count_if(F.col("change_cents_per_litre") < 0).alias("decreases"))


def station_premium_vs_suburb(closing: DataFrame, staged_stations: DataFrame) -> DataFrame:
    """How far each station-day closing price sits above or below its suburb's daily average.

    A (date, suburb, fuel) group holds at most one row per station, so one
    window per group gives rank and average.  Both use the same order, so that
    a group is sorted and held once.
    """
    located = closing_with_station(closing, staged_stations, "suburb")
    group = Window.partitionBy("report_date", "suburb", "fueltype").orderBy(CLOSING)
    whole = group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    average = mean_half_up(F.sum(CLOSING).over(whole), F.count(CLOSING).over(whole))
    return located.select(
        "stationcode", "fueltype", "report_date", "suburb", CLOSING,
        (F.col(CLOSING) - average).alias("premium_cents_per_litre"),
        F.rank().over(group).alias("rank_in_suburb"))


def premium_grade_spread(daily: DataFrame) -> DataFrame:
    """P98 minus U91 suburb average per day, where both are reported."""
    both = (daily.where(F.col("fueltype").isin("U91", "P98"))
            .groupBy("report_date", "suburb")
            .agg(F.max(F.when(F.col("fueltype") == "U91", F.col(AVG))).alias("u91_avg"),
                 F.max(F.when(F.col("fueltype") == "P98", F.col(AVG))).alias("p98_avg")))
    return (both.where(F.col("u91_avg").isNotNull() & F.col("p98_avg").isNotNull())
            .select("report_date", "suburb", "u91_avg", "p98_avg",
                    (F.col("p98_avg") - F.col("u91_avg")).alias("spread_cents_per_litre")))


def brand_daily_average(closing: DataFrame, staged_stations: DataFrame) -> DataFrame:
    located = closing_with_station(closing, staged_stations, "brand")
    return daily_stats(located, ["report_date", "brand", "fueltype"], with_range=False)


def state_daily_average(closing: DataFrame, staged_stations: DataFrame) -> DataFrame:
    located = closing_with_station(closing, staged_stations, "state")
    return daily_stats(located, ["report_date", "state", "fueltype"])


def weekday_price_pattern(closing: DataFrame) -> DataFrame:
    """Mean closing price by Sydney weekday (1 = Monday) and fuel."""
    return (closing.withColumn("weekday", (F.weekday("report_date") + 1).cast("int"))
            .groupBy("weekday", "fueltype")
            .agg(F.avg(F.col(CLOSING).cast("double")).alias(AVG),
                 F.count(F.lit(1)).alias("observations")))


def stale_latest_prices(latest: DataFrame, as_of: datetime, max_age_days: int = 30) -> DataFrame:
    """Latest prices older than ``max_age_days`` at ``as_of``."""
    as_of_col = F.lit(as_of).cast("timestamp")
    cutoff = as_of_col - F.make_interval(days=F.lit(max_age_days))
    age_micros = F.unix_micros(as_of_col) - F.unix_micros("last_updated_at")
    return (latest.where(F.col("last_updated_at") < cutoff)
            .select("stationcode", "fueltype", PRICE, "last_updated_at",
                    F.floor(age_micros / F.lit(86_400_000_000)).cast("int").alias("age_days")))


def newest_price_time(staged_prices: DataFrame) -> datetime | None:
    """The greatest staged ``last_updated_at`` (one aggregated value)."""
    return staged_prices.agg(F.max("last_updated_at")).first()[0]


def late_arriving_prices(raw_prices: DataFrame, max_lag_hours: int = 24) -> DataFrame:
    """Price writes that landed more than ``max_lag_hours`` after their own time."""
    parsed = lenient_timestamp("lastupdated")
    lag = (F.unix_micros("polled_at") - F.unix_micros(parsed)) / F.lit(3_600_000_000.0)
    return (raw_prices.where(F.col("stationcode").isNotNull())
            .select("stationcode", "fueltype", "lastupdated", "polled_at",
                    lag.alias("lag_hours"))
            .where(F.col("lag_hours") > max_lag_hours)
            .distinct())


def price_corrections(raw_prices: DataFrame) -> DataFrame:
    """Price keys written with more than one distinct price text."""
    order = F.struct("polled_at", "pos")
    per_key = raw_prices.groupBy("stationcode", "fueltype", "lastupdated").agg(
        F.min_by("price", order).alias("first_price"),
        F.max_by("price", order).alias("final_price"),
        F.count(F.lit(1)).alias("writes"),
        (F.countDistinct("price") + F.max(F.col("price").isNull().cast("int")))
        .alias("distinct_prices"))
    return per_key.where(F.col("distinct_prices") >= 2)


def station_attribute_history(raw_stations: DataFrame) -> DataFrame:
    """Versions of each station's brand, name, address and state over refreshes.

    A version starts at a code's first write and at each write whose
    attributes differ from the previous write (NULL equal to NULL); it ends
    where the next version starts.  Both steps use the day-bucketed series
    operators, so a code written unusually often is still spread over tasks:
    the previous write along time finds the starts, and the previous start
    along reversed time is the next one.
    """
    attrs = ["brand", "name", "address", "state"]
    writes = (raw_stations.where(F.col("code").isNotNull())
              .select("code", *attrs, "polled_at", "pos",
                      F.unix_micros("polled_at").alias("_at"), F.lit(True).alias("_seen")))
    day = F.floor(F.col("_at") / F.lit(86_400_000_000))
    seq = with_previous(writes, ["code"], ["_at", "pos"], [*attrs, "_seen"], bucket=day)
    same = None
    for a in attrs:
        term = F.col(a).eqNullSafe(F.col(f"previous_{a}"))
        same = term if same is None else same & term
    starts = (seq.where(F.col("previous__seen").isNull() | ~same)
              .select("code", *attrs, "polled_at", (-F.col("_at")).alias("_back"),
                      (-F.col("pos")).alias("_back_pos")))
    back_day = F.floor(F.col("_back") / F.lit(86_400_000_000))
    ends = with_previous(starts, ["code"], ["_back", "_back_pos"], ["polled_at"],
                         bucket=back_day, prefix="next_")
    return ends.select("code", *attrs, F.col("polled_at").alias("valid_from"),
                       F.col("next_polled_at").alias("valid_to"),
                       F.col("next_polled_at").isNull().alias("is_current"))


def top_daily_movers(cycle: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest absolute day-over-day moves per fuel and day."""
    moved = cycle.where(F.col("day_over_day_change_cents_per_litre").isNotNull())
    order = [F.abs("day_over_day_change_cents_per_litre").desc(), F.col("suburb").asc_nulls_last()]
    ranked = top_per_group(moved, ["report_date", "fueltype"], order, n, "move_rank")
    return ranked.select("report_date", "fueltype", "suburb",
                         "day_over_day_change_cents_per_litre", "day_over_day_pct_change",
                         F.col("move_rank").cast("int"))


def suburb_station_coverage(latest: DataFrame, staged_stations: DataFrame) -> DataFrame:
    """Known stations per suburb against stations priced per fuel."""
    priced = latest.groupBy("suburb", "fueltype").agg(
        F.count(F.col(PRICE)).alias("stations_priced"))
    known = (staged_stations.groupBy("suburb").agg(F.count(F.lit(1)).alias("stations_known"))
             .withColumnRenamed("suburb", "_suburb"))
    joined = priced.join(known, F.col("suburb").eqNullSafe(F.col("_suburb")), "left")
    return joined.select(
        "suburb", "fueltype", F.coalesce("stations_known", F.lit(0)).alias("stations_known"),
        "stations_priced",
        (F.col("stations_priced") / F.col("stations_known")).cast("double").alias("share"))


def ev_price_summary(closing: DataFrame, staged_stations: DataFrame) -> DataFrame:
    """Daily EV charging prices per suburb, with stations charging nothing."""
    ev = closing_with_station(closing.where(F.col("fueltype") == "EV"), staged_stations, "suburb")
    grouped = ev.groupBy("report_date", "suburb").agg(
        F.sum(CLOSING).alias("_total"), F.count(F.lit(1)).alias("station_count"),
        F.min(CLOSING).alias("min_price"), F.max(CLOSING).alias("max_price"),
        F.count_if(F.col(CLOSING) == 0).alias("free_stations"))
    return grouped.select("report_date", "suburb",
                          mean_half_up("_total", "station_count").alias("avg_price"),
                          "min_price", "max_price", "station_count", "free_stations")


def update_bursts_by_station(staged_prices: DataFrame, gap_minutes: int = 30,
                             min_updates: int = 10) -> DataFrame:
    """Runs of updates per station, each within ``gap_minutes`` of the last.

    Bursts are found by marking each update that starts a run (first of its
    station, or after a longer gap) and carrying the latest start forward;
    both steps run per (station, day) with a small cross-day hand-over.
    """
    timed = staged_prices.where(F.col("last_updated_at").isNotNull()).select(
        "stationcode", "fueltype", "last_updated_at")
    day = _utc_day("last_updated_at")
    seq = with_previous(timed, ["stationcode"], ["last_updated_at"], ["last_updated_at"],
                        bucket=day)
    gap = F.unix_micros("last_updated_at") - F.unix_micros("previous_last_updated_at")
    starts = seq.withColumn(
        "_start", F.when(F.col("previous_last_updated_at").isNull()
                         | (gap > F.lit(gap_minutes * 60_000_000)), F.col("last_updated_at")))
    runs = with_running_max(starts, ["stationcode"], ["last_updated_at"], "_start",
                            bucket=day, name="burst_start")
    bursts = runs.groupBy("stationcode", "burst_start").agg(
        F.max("last_updated_at").alias("burst_end"),
        F.count(F.lit(1)).alias("updates"),
        F.countDistinct("fueltype").alias("fuel_types"))
    return bursts.where(F.col("updates") >= min_updates)


# Approximate distributions ------------------------------------------------

# Rank accuracy of the approximate percentiles: errors stay within 1/1000
# of the group size, ten times inside the 1% the analyses allow, with
# sketches a tenth the size of a 1/10000 setting.
PERCENTILE_ACCURACY = 1_000


def approx_median_price_by_suburb_day(closing: DataFrame, staged_stations: DataFrame) -> DataFrame:
    located = closing_with_station(closing, staged_stations, "suburb")
    q = F.percentile_approx(F.col(CLOSING).cast("double"), [0.25, 0.5, 0.75],
                            PERCENTILE_ACCURACY)
    grouped = located.groupBy("report_date", "suburb", "fueltype").agg(
        q.alias("_q"), F.count(F.lit(1)).alias("station_count"))
    return grouped.select("report_date", "suburb", "fueltype",
                          *[F.col("_q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75"])],
                          "station_count")


def approx_distinct_stations_by_state(closing: DataFrame, staged_stations: DataFrame,
                                      rsd: float = 0.01) -> DataFrame:
    located = closing_with_station(closing, staged_stations, "state")
    return located.groupBy("report_date", "state", "fueltype").agg(
        F.approx_count_distinct("stationcode", rsd).alias("approx_stations"))


def approx_price_quantiles_by_fuel(staged_prices: DataFrame) -> DataFrame:
    priced = staged_prices.where(F.col(PRICE).isNotNull())
    q = F.percentile_approx(F.col(PRICE).cast("double"), [0.01, 0.5, 0.99], PERCENTILE_ACCURACY)
    grouped = priced.groupBy("fueltype").agg(q.alias("_q"), F.count(F.lit(1)).alias("rows"))
    return grouped.select("fueltype", *[F.col("_q")[i].alias(n)
                                        for i, n in enumerate(["p01", "p50", "p99"])], "rows")


# Cycle analyses ----------------------------------------------------------

def cycle_position(cycle: DataFrame) -> DataFrame:
    """Where the average sits between its 14-row low (0) and high (1)."""
    lo = F.col("rolling_14day_min_price_cents_per_litre")
    hi = F.col("rolling_14day_max_price_cents_per_litre")
    pos = ((F.col(AVG) - lo).cast("double") / (hi - lo).cast("double"))
    return cycle.select("report_date", "suburb", "fueltype",
                        F.when(hi != lo, pos).alias("position"))


def cycle_peaks_and_troughs(cycle: DataFrame, reach: int = 3) -> DataFrame:
    """Local highs and lows of each series over ``reach`` rows either side."""
    series = Window.partitionBy("suburb", "fueltype").orderBy("report_date")
    around = series.rowsBetween(-reach, reach)
    avg = F.col(AVG)
    full = F.count(F.lit(1)).over(around) == 2 * reach + 1
    hi, lo = F.max(avg).over(around), F.min(avg).over(around)
    kind = (F.when(full & (avg == hi) & (avg > lo), "peak")
             .when(full & (avg == lo) & (avg < hi), "trough"))
    turns = cycle.select("report_date", "suburb", "fueltype", avg, kind.alias("kind")) \
                 .where(F.col("kind").isNotNull())
    return turns.select("report_date", "suburb", "fueltype", "kind", AVG,
                        (avg - F.lag(avg).over(series)).alias("change_since_previous_turn"))


def calendar_day_rolling_extremes(daily: DataFrame) -> DataFrame:
    """Rolling lows and highs over true 7 and 14 calendar days."""
    day = F.unix_date("report_date")
    series = Window.partitionBy("suburb", "fueltype").orderBy(day)
    d7, d14 = series.rangeBetween(-6, 0), series.rangeBetween(-13, 0)
    avg = F.col(AVG)
    return daily.select("report_date", "suburb", "fueltype",
                        F.min(avg).over(d7).alias("min_7d"), F.max(avg).over(d7).alias("max_7d"),
                        F.min(avg).over(d14).alias("min_14d"), F.max(avg).over(d14).alias("max_14d"))



def silent_stations(staged_prices: DataFrame, current_station_writes: DataFrame,
                    latest_refresh: datetime, as_of: datetime,
                    max_silent_days: int = 7) -> DataFrame:
    """Stations still listed that have sent no price for ``max_silent_days``.

    ``current_station_writes`` is the resolved station log (latest write per
    code, with its ``polled_at``); a station is listed when its latest write
    came in the latest refresh.  Its last price time is the newest staged
    ``last_updated_at`` of any fuel (a partially aggregated group-by, so a
    flooding station costs one row per task).  Stations that never sent a
    price are included with NULLs.
    """
    listed = type_stations(current_station_writes.where(
        F.col("polled_at") == F.lit(latest_refresh).cast("timestamp")))
    last_price = (staged_prices.where(F.col("last_updated_at").isNotNull())
                  .groupBy("stationcode").agg(F.max("last_updated_at").alias("last_price_at")))
    as_of_col = F.lit(as_of).cast("timestamp")
    cutoff = as_of_col - F.make_interval(days=F.lit(max_silent_days))
    silent_micros = F.unix_micros(as_of_col) - F.unix_micros("last_price_at")
    return (listed.select("stationcode", "station_name", "suburb", "state")
            .join(last_price, "stationcode", "left")
            .where(F.col("last_price_at").isNull() | (F.col("last_price_at") < cutoff))
            .select("stationcode", "station_name", "suburb", "state", "last_price_at",
                    F.floor(silent_micros / F.lit(86_400_000_000)).cast("int").alias("days_silent")))


def suburb_price_volatility(daily: DataFrame, rows: int = 14) -> DataFrame:
    """Trailing spread of each suburb's daily average, to tell cycling suburbs
    from flat ones.

    Per series (suburb, fuel; NULL suburb one series) ordered by date, over
    the current row and up to ``rows - 1`` before it: the sample standard
    deviation of the daily average (NULL with a single row) and its range.
    Windows count rows, like the cycle mart.
    """
    frame = (Window.partitionBy("suburb", "fueltype").orderBy("report_date")
             .rowsBetween(-(rows - 1), Window.currentRow))
    avg = F.col(AVG)
    return daily.select(
        "report_date", "suburb", "fueltype", AVG,
        F.count(F.lit(1)).over(frame).alias("window_rows"),
        F.stddev_samp(avg.cast("double")).over(frame).alias("stddev_cents_per_litre"),
        (F.max(avg).over(frame) - F.min(avg).over(frame)).alias("range_cents_per_litre"))
