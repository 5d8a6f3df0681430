"""Price levels per suburb that don't depend on who reports.

The daily mart averages the stations that set a price that day, so it moves
when others report.  Here stations keep their last price: in a chained index
of the same stations, and in an average weighted by the time each price was
in force.  A third table shows how the daily mart itself was revised as late
and corrected prices landed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions import key_string, lenient_decimal, lenient_timestamp, local_date, mean_half_up
from forecourt.functions.measures import REPORTING_ZONE
from forecourt.operators.ranking import latest_per_key
from forecourt.operators.relational import enrich, require_parsed
from forecourt.plans.analytics import AVG, CLOSING, PRICE
from forecourt.plans.staging import PRICE_KEY, WRITE_ORDER, require_price_keys

SERIES = ["suburb", "fueltype"]
_HOUR = 3_600_000_000
_DAY = 24 * _HOUR


def matched_price_index(closing: DataFrame, staged_stations: DataFrame, low: int = 50, high: int = 400) -> DataFrame:
    """Each suburb's chained price index per fuel, 100 on its first day.

    From one day to the next, the index moves with the summed prices of the
    stations that had a price on the earlier day.  Only changes are summed: a
    station adds its move against its last price, and a new station's first
    price is taken out of that day's ratio.
    """
    priced = closing.where((F.col("fueltype") != "EV") & F.col(CLOSING).between(low, high))
    own = Window.partitionBy("stationcode", "fueltype").orderBy("report_date")
    last = F.lag(CLOSING).over(own)
    moves = priced.select("stationcode", "fueltype", "report_date", F.col(CLOSING).alias("_price"), last.alias("_last"))
    new = F.col("_last").isNull()
    daily = (enrich(moves, staged_stations, "stationcode", ["suburb"]).groupBy(*SERIES, "report_date")
             .agg(F.sum(F.col("_price") - F.coalesce("_last", F.lit(0))).alias("_moved"),
                  F.coalesce(F.sum(F.when(new, F.col("_price"))), F.lit(0)).alias("_joined"),
                  F.count_if(new).alias("_new")))
    days = Window.partitionBy(*SERIES).orderBy("report_date")
    upto = days.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = daily.select("report_date", *SERIES, "_joined", F.sum("_moved").over(upto).alias("_total"),
                          (F.sum("_new").over(upto) - F.col("_new")).alias("matched_stations"))
    ratio = (F.col("_total") - F.col("_joined")).cast("double") / F.lag("_total").over(days).cast("double")
    return (totals.withColumn("_ratio", F.coalesce(ratio, F.lit(1.0)))
            .select("report_date", *SERIES, (100 * F.exp(F.sum(F.log("_ratio")).over(upto))).alias("price_index"),
                    "matched_stations"))


def _micros_of_day(day: Column) -> Column:
    """The instant at which a calendar day begins in the reporting zone."""
    midnight = F.timestamp_micros(F.unix_date(day).cast("long") * _DAY)
    return F.unix_micros(F.to_utc_timestamp(midnight, REPORTING_ZONE))


def time_weighted_price(staged_prices: DataFrame, staged_stations: DataFrame, polls: DataFrame) -> DataFrame:
    """Each suburb's mean price per fuel and day, weighted by the time in force.

    A price holds until the station's next one; only time between the first
    and the last ``polled_at`` of ``polls`` counts.  Days on which a station
    sets a price are added up for each station.  On the days between, its last
    price holds from midnight to midnight: it joins the suburb's running sums
    on the first such day and leaves them after the last, so that a long hold
    takes no more rows than a short one.
    """
    first_poll, last_poll = (F.lit(x).cast("long") for x in polls.agg(
        F.unix_micros(F.min("polled_at")), F.unix_micros(F.max("polled_at"))).first())
    first_day, last_day = (local_date(F.timestamp_micros(x)) for x in (first_poll, last_poll - 1))

    def counted(begin: Column, end: Column) -> Column:
        inside = F.least(end, last_poll) - F.greatest(begin, first_poll)
        return F.greatest(inside, F.lit(0)).cast("decimal(11,0)")

    def midnight(day: str, later: int = 0) -> Column:
        return _micros_of_day(F.date_add(day, later))

    key = ["stationcode", "fueltype"]
    priced = (require_parsed(staged_prices, ["last_updated_at", PRICE])
              .select(*key, local_date("last_updated_at").alias("report_date"),
                      F.unix_micros("last_updated_at").alias("_at"), PRICE))
    # Of several prices at one instant, all but the greatest hold for no time.
    within = Window.partitionBy(*key, "report_date").orderBy("_at", PRICE)
    held = (priced.withColumn("_next", F.lead("_at").over(within))
            .withColumn("_time", counted(F.col("_at"), F.coalesce("_next", midnight("report_date", 1)))))
    days = held.groupBy(*key, "report_date").agg(
        F.min("_at").alias("_first"), F.max(F.when(F.col("_next").isNull(), F.col(PRICE))).alias("_price"),
        F.sum("_time").alias("_time"), F.sum(F.col(PRICE) * F.col("_time")).alias("_weighted"))

    own = Window.partitionBy(*key).orderBy("report_date")
    waited = F.when(F.col("_before").isNotNull(), counted(midnight("report_date"), F.col("_first"))).otherwise(0)
    stations = (enrich(days, staged_stations, "stationcode", ["suburb"])
                .select("*", F.lag("_price").over(own).alias("_before"), F.lead("report_date").over(own).alias("_until"))
                .withColumn("_waited", waited.cast("decimal(11,0)"))
                .withColumn("_from", F.greatest(F.date_add("report_date", 1), first_day)))
    time = F.col("_time") + F.col("_waited")
    weighted = F.col("_weighted") + F.coalesce(F.col("_before") * F.col("_waited"), F.lit(0))
    holds = F.col("_until").isNull() | (F.col("_until") > F.col("_from"))

    def change(day: Column, time=0, weighted=0, setting=0, moved=0, more=0) -> Column:
        values = {"_time": (time, "decimal(38,0)"), "_weighted": (weighted, "decimal(38,9)"), "_setting": (setting, "long"),
                  "_moved": (moved, "decimal(18,9)"), "_more": (more, "long")}
        return F.struct(day.alias("report_date"), *[
            (v if isinstance(v, Column) else F.lit(v)).cast(kind).alias(name) for name, (v, kind) in values.items()])

    changes = (stations.select(*SERIES, F.inline(F.array(
        change(F.col("report_date"), time, weighted, setting=(time > 0).cast("long")),
        change(F.when(holds, F.col("_from")), moved=F.col("_price"), more=1),
        change(F.when(holds, F.col("_until")), moved=-F.col("_price"), more=-1))))
        .where(F.col("report_date").between(first_day, last_day)))
    daily = changes.groupBy(*SERIES, "report_date").agg(
        *[F.sum(c).alias(c) for c in ("_time", "_weighted", "_setting", "_moved", "_more")])

    series = Window.partitionBy(*SERIES).orderBy("report_date")
    upto = series.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.coalesce(F.date_sub(F.lead("report_date").over(series), 1), last_day)
    filled = (daily.select(*SERIES, F.col("report_date").alias("_changed"), "_time", "_weighted", "_setting",
                           F.sum("_moved").over(upto).cast("decimal(26,9)").alias("_held"),
                           F.sum("_more").over(upto).alias("_holding"), last.alias("_last"))
              .withColumn("report_date", F.explode(F.sequence("_changed", "_last")))
              .withColumn("_whole", counted(midnight("report_date"), midnight("report_date", 1))))

    def that_day(name: str) -> Column:
        return F.when(F.col("report_date") == F.col("_changed"), F.col(name)).otherwise(0)

    hours = that_day("_time").cast("decimal(27,0)") + F.col("_holding").cast("decimal(15,0)") * F.col("_whole")
    return (filled.withColumn("_all", hours).where("_all > 0")
            .select("report_date", *SERIES,
                    ((that_day("_weighted") + F.col("_held") * F.col("_whole")).cast("double")
                     / F.col("_all").cast("double")).alias(AVG),
                    (F.col("_all").cast("double") / _HOUR).alias("station_hours"),
                    (that_day("_setting") + F.when(F.col("_whole") > 0, F.col("_holding")).otherwise(0))
                    .alias("station_count")))


def _closing_versions(raw_prices: DataFrame) -> DataFrame:
    """Each closing price as known from UTC date ``known_on`` on, NULL once it was taken back."""
    landed = require_price_keys(raw_prices).withColumn("known_on", local_date("polled_at", "UTC"))
    written = latest_per_key(landed, [*PRICE_KEY, "known_on"], WRITE_ORDER)
    typed = (written.select(key_string("stationcode").alias("stationcode"), "fueltype", "lastupdated", "known_on",
                            lenient_decimal("price").alias(PRICE),
                            lenient_timestamp("lastupdated").alias("last_updated_at"))
             .where("last_updated_at IS NOT NULL").withColumn("report_date", local_date("last_updated_at")))
    # A key sent again unchanged says nothing new.
    one_key = Window.partitionBy(*PRICE_KEY).orderBy("known_on")
    said = (typed.withColumn("_before", F.lag(PRICE).over(one_key)).where(~F.col(PRICE).eqNullSafe(F.col("_before")))
            .withColumn("_until", F.lead("known_on").over(one_key)))
    day = ["stationcode", "fueltype", "report_date"]
    dates = said.select(*day, F.col("known_on").alias("_date")).distinct()
    valid = (F.col("known_on") <= F.col("_date")) & (F.col("_until").isNull() | (F.col("_until") > F.col("_date")))
    best = F.max(F.when(F.col(PRICE).isNotNull(), F.struct("last_updated_at", PRICE)))
    return (dates.join(said, day).where(valid).groupBy(*day, "_date").agg(best.alias("_best"))
            .select(*day, F.col("_date").alias("known_on"), F.col(f"_best.{PRICE}").alias("_price")))


def daily_price_revisions(raw_prices: DataFrame, staged_stations: DataFrame) -> DataFrame:
    """How each suburb's daily average changed as prices landed, from its first state on.

    One row for each UTC landing date that changed the average or the number
    of stations; a group left without any price has a NULL average.
    """
    versions = _closing_versions(raw_prices)
    own = Window.partitionBy("stationcode", "fueltype", "report_date").orderBy("known_on")
    last = F.lag("_price").over(own)
    moves = versions.select("stationcode", "fueltype", "report_date", "known_on", "_price", last.alias("_last"))
    group = ["report_date", *SERIES]
    changes = (enrich(moves, staged_stations, "stationcode", ["suburb"]).groupBy(*group, "known_on")
               .agg(F.sum(F.coalesce("_price", F.lit(0)) - F.coalesce("_last", F.lit(0))).alias("_moved"),
                    (F.count("_price") - F.count("_last")).alias("_more")))
    landings = Window.partitionBy(*group).orderBy("known_on")
    upto = landings.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total, count = F.sum("_moved").over(upto).cast("decimal(28,9)"), F.sum("_more").over(upto)
    states = (changes.select(*group, "known_on", total.alias("_total"), count.alias("station_count"))
              .select(*group, "known_on", mean_half_up("_total", "station_count").alias(AVG), "station_count"))
    same = (F.col(AVG).eqNullSafe(F.col("_avg")) & (F.col("station_count") == F.coalesce("_count", F.lit(0))))
    return (states.select("*", F.lag(AVG).over(landings).alias("_avg"), F.lag("station_count").over(landings).alias("_count"))
            .where(~same)
            .select(*group, "known_on", (F.row_number().over(landings) - 1).alias("revision"), AVG, "station_count"))
