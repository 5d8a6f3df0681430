"""Runnable jobs: each takes a session and the folder holding the raw
tables (``fuel_prices``, ``fuel_stations``, ``landed_responses`` as
Parquet) and returns its result as a DataFrame.

Jobs that write (snapshots, ingest logs, compacted and partitioned
tables) take a fresh folder under ``spark.checkpoint.dir`` and return
what they wrote, read back.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.plans import (analytics, checks, cycles, incremental, levels, maintenance, marts,
                             nearby, staging, sync)
from forecourt.session import new_work_folder
from forecourt.sources import payloads, snapshots
from forecourt.sources.tables import read_prices, read_responses, read_stations, read_table
from forecourt.streaming import alarms, ingest, live


# Staging and marts ---------------------------------------------------------

def stage_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current typed price history, one row per raw price key."""
    return staging.stage_prices(read_prices(spark, tables_dir))


def stage_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current typed stations with parsed suburb, postcode and coordinates."""
    return staging.stage_stations(read_stations(spark, tables_dir))


def upsert_price_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price write log resolved to its latest write per raw key."""
    return staging.upsert_price_log(read_prices(spark, tables_dir))


def upsert_station_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The station write log resolved to its latest write per code."""
    return staging.upsert_station_log(read_stations(spark, tables_dir))


def latest_price_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current price of each fuel at each known station."""
    return marts.latest_by_station(stage_prices(spark, tables_dir),
                                   stage_stations(spark, tables_dir))


def closing_price_by_station_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closing price per station, fuel and Sydney calendar day."""
    return marts.closing_prices(stage_prices(spark, tables_dir))


def daily_price_by_suburb(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean, low and high closing price per suburb and fuel."""
    return marts.daily_by_suburb(stage_prices(spark, tables_dir),
                                 stage_stations(spark, tables_dir))


def price_cycle_by_suburb(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-over-day change and rolling extremes of each suburb's daily mean."""
    return marts.price_cycle(daily_price_by_suburb(spark, tables_dir))


# Price levels and places ------------------------------------------------------

def matched_price_index_by_suburb(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chained index of each suburb's prices, moved only by stations known before."""
    return levels.matched_price_index(closing_price_by_station_day(spark, tables_dir),
                                      stage_stations(spark, tables_dir))


def time_weighted_price_by_suburb(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each suburb's daily average weighted by how long each price was in force."""
    return levels.time_weighted_price(stage_prices(spark, tables_dir), stage_stations(spark, tables_dir),
                                      read_prices(spark, tables_dir))


def daily_price_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each suburb's daily average was revised as late and corrected prices landed."""
    return levels.daily_price_revisions(read_prices(spark, tables_dir), stage_stations(spark, tables_dir))


def nearest_cheaper_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each station and fuel, the nearest other station selling it cheaper now."""
    return nearby.nearest_cheaper_station(latest_price_by_station(spark, tables_dir))


# Checks -----------------------------------------------------------------------

def _check_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Staging and the marts, each written once as a table.

    The checks read every table in several branches, each only the columns
    it needs.
    """
    root = new_work_folder(spark, "checks")

    def written(name: str, table: DataFrame) -> DataFrame:
        table.write.parquet(f"{root}/{name}")
        return spark.read.schema(table.schema).parquet(f"{root}/{name}")
    prices = written("stage_prices", stage_prices(spark, tables_dir))
    stations = written("stage_stations", stage_stations(spark, tables_dir))
    daily = written("daily", marts.daily_by_suburb(prices, stations))
    return {"stage_stations": stations, "stage_prices": prices,
            "latest_price_by_station": written("latest", marts.latest_by_station(prices, stations)),
            "daily_price_by_suburb": daily,
            "price_cycle_by_suburb": written("cycle", marts.price_cycle(daily))}


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 34-check suite over staging and the marts, one row per check."""
    return checks.quality_report(_check_tables(spark, tables_dir))


def null_price_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged price rows failing a not-null check, once per NULL column, for quarantine."""
    return checks.null_price_violations(stage_prices(spark, tables_dir))


def duplicate_station_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station codes written more than once in the raw station log (unique-column check)."""
    return checks.duplicate_station_codes(
        staging.stage_station_rows(read_stations(spark, tables_dir)))


def unexpected_fuel_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fuel type values outside the known list, with row counts (accepted-values check)."""
    return checks.unexpected_fuel_types(stage_prices(spark, tables_dir))


def unexpected_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station states other than NSW, TAS and ACT, with station counts."""
    return checks.unexpected_states(stage_stations(spark, tables_dir))


def duplicate_grain_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged price key tuples occurring more than once (unique-grain check)."""
    return checks.duplicate_grain_rows(stage_prices(spark, tables_dir))


def out_of_range_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest prices outside 50-400 cents, EV exempt (warning-level range check)."""
    return checks.out_of_range_prices(latest_price_by_station(spark, tables_dir))


def out_of_range_daily_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily suburb averages outside 50-400 cents, EV exempt."""
    return checks.out_of_range_daily_averages(daily_price_by_suburb(spark, tables_dir))


def empty_mart_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of each mart and whether it is empty (the guard other checks need)."""
    tables = _check_tables(spark, tables_dir)
    return checks.empty_mart_check({name: tables[name] for name in checks.MART_KEYS})


def address_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations whose suburb or postcode could not be parsed, with the reason."""
    return checks.address_parse_failures(stage_stations(spark, tables_dir))


def unknown_station_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prices of station codes no station record knows, summarised per code."""
    return checks.unknown_station_prices(stage_prices(spark, tables_dir),
                                         stage_stations(spark, tables_dir))


def station_location_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations with missing, zero or out-of-area coordinates."""
    return checks.station_location_checks(stage_stations(spark, tables_dir))


# Analyses -----------------------------------------------------------------------

def cheapest_station_by_suburb(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lowest-priced station(s) per suburb and fuel, for the cheapest-fuel view."""
    return analytics.cheapest_station_by_suburb(latest_price_by_station(spark, tables_dir))


def price_change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of price per station and fuel, with the move and the time since the last one."""
    return analytics.price_change_events(stage_prices(spark, tables_dir))


def price_hold_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long stations hold a price before changing it, per station and fuel."""
    return analytics.price_hold_durations(price_change_events(spark, tables_dir))


def station_premium_vs_suburb(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station-day closing price against its suburb's average, with its rank."""
    return analytics.station_premium_vs_suburb(closing_price_by_station_day(spark, tables_dir),
                                               stage_stations(spark, tables_dir))


def premium_grade_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily gap between premium (P98) and regular (U91) suburb averages."""
    return analytics.premium_grade_spread(daily_price_by_suburb(spark, tables_dir))


def brand_daily_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean closing price per brand and fuel."""
    return analytics.brand_daily_average(closing_price_by_station_day(spark, tables_dir),
                                         stage_stations(spark, tables_dir))


def state_daily_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean, low and high closing price per state and fuel."""
    return analytics.state_daily_average(closing_price_by_station_day(spark, tables_dir),
                                         stage_stations(spark, tables_dir))


def weekday_price_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean closing price per Sydney weekday and fuel, to show the cheapest day."""
    return analytics.weekday_price_pattern(closing_price_by_station_day(spark, tables_dir))


def _newest_price_time(spark: SparkSession, tables_dir: str):
    """The newest staged price time, which resolving the log can't change."""
    return analytics.newest_price_time(
        staging.type_prices(staging.require_price_keys(read_prices(spark, tables_dir))))


def stale_latest_prices(spark: SparkSession, tables_dir: str, as_of=None,
                        max_age_days: int = 30) -> DataFrame:
    """Latest prices older than ``max_age_days`` at ``as_of``.

    ``as_of`` defaults to the newest staged price time.
    """
    if as_of is None:
        as_of = _newest_price_time(spark, tables_dir)
    # With no timed price at all the latest mart is empty, whatever the date.
    as_of = as_of or datetime(1970, 1, 1, tzinfo=timezone.utc)
    return analytics.stale_latest_prices(latest_price_by_station(spark, tables_dir),
                                         as_of, max_age_days)


def silent_stations(spark: SparkSession, tables_dir: str, as_of=None,
                    max_silent_days: int = 7) -> DataFrame:
    """Stations listed in the latest refresh that sent no price for a week or more.

    ``as_of`` defaults to the newest staged price time; the latest refresh
    is the newest station poll.
    """
    prices = stage_prices(spark, tables_dir)
    current = staging.upsert_station_log(read_stations(spark, tables_dir))
    latest_refresh = current.agg(F.max("polled_at")).first()[0]
    if as_of is None:
        as_of = _newest_price_time(spark, tables_dir)
    as_of = as_of or datetime(1970, 1, 1, tzinfo=timezone.utc)
    latest_refresh = latest_refresh or datetime(1970, 1, 1, tzinfo=timezone.utc)
    return analytics.silent_stations(prices, current, latest_refresh, as_of, max_silent_days)


def late_arriving_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price writes that landed more than a day after their own time."""
    return analytics.late_arriving_prices(read_prices(spark, tables_dir))


def price_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price keys rewritten with a different price, with first and final values."""
    return analytics.price_corrections(read_prices(spark, tables_dir))


def station_attribute_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions of each station's brand, name, address and state over refreshes."""
    return analytics.station_attribute_history(read_stations(spark, tables_dir))


def top_daily_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest day-over-day suburb moves per fuel and day."""
    return analytics.top_daily_movers(price_cycle_by_suburb(spark, tables_dir))


def suburb_station_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known stations per suburb against stations priced per fuel."""
    return analytics.suburb_station_coverage(latest_price_by_station(spark, tables_dir),
                                             stage_stations(spark, tables_dir))


def ev_price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily EV charging prices per suburb, kept apart from liquid fuels."""
    return analytics.ev_price_summary(closing_price_by_station_day(spark, tables_dir),
                                      stage_stations(spark, tables_dir))


def update_bursts_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of rapid updates per station (ten or more, each within 30 minutes)."""
    return analytics.update_bursts_by_station(stage_prices(spark, tables_dir))


def approx_median_price_by_suburb_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of closing prices per suburb, fuel and day."""
    return analytics.approx_median_price_by_suburb_day(
        closing_price_by_station_day(spark, tables_dir), stage_stations(spark, tables_dir))


def approx_distinct_stations_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct reporting stations per state, fuel and day."""
    return analytics.approx_distinct_stations_by_state(
        closing_price_by_station_day(spark, tables_dir), stage_stations(spark, tables_dir))


def approx_price_quantiles_by_fuel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 1st, 50th and 99th price percentiles per fuel."""
    return analytics.approx_price_quantiles_by_fuel(stage_prices(spark, tables_dir))


def cycle_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each suburb mean sits between its 14-row low (0) and high (1)."""
    return analytics.cycle_position(price_cycle_by_suburb(spark, tables_dir))


def cycle_peaks_and_troughs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local highs and lows of each suburb series and the move since the last turn."""
    return analytics.cycle_peaks_and_troughs(price_cycle_by_suburb(spark, tables_dir))


def calendar_day_rolling_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling lows and highs over 7 and 14 calendar days rather than rows."""
    return analytics.calendar_day_rolling_extremes(daily_price_by_suburb(spark, tables_dir))


def suburb_price_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 14-row spread of each suburb's daily average, per fuel."""
    return analytics.suburb_price_volatility(daily_price_by_suburb(spark, tables_dir))


def holiday_period_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each suburb's prices in every holiday period against its ordinary days."""
    cycle = price_cycle_by_suburb(spark, tables_dir)
    return cycles.holiday_period_comparison(
        cycle, analytics.cycle_peaks_and_troughs(cycle), stage_stations(spark, tables_dir),
        read_table(spark, tables_dir, "holiday_periods"))


def cycle_restoration_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which stations and brands raised prices first in each cycle restoration."""
    return cycles.cycle_restoration_leaders(
        cycle_peaks_and_troughs(spark, tables_dir), price_change_events(spark, tables_dir),
        stage_stations(spark, tables_dir))


def forecast_suburb_prices(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Each suburb's expected average per fuel on the seven days after ``as_of``.

    ``as_of`` defaults to a week before the newest date, to compare the
    forecast with what came.
    """
    path = f"{new_work_folder(spark, 'forecast')}/daily"
    daily = daily_price_by_suburb(spark, tables_dir)
    daily.write.parquet(path)  # read several times below
    return cycles.forecast_suburb_prices(spark.read.schema(daily.schema).parquet(path), as_of)


# Landed responses ---------------------------------------------------------------

def _landing(tables_dir: str) -> str:
    """Stream source for the landed responses under ``tables_dir``.

    A glob, so it matches a single landed file as well as a folder of
    landed files (a file stream needs a directory or a pattern).
    """
    return f"{tables_dir.rstrip('/')}/landed_responses*.parquet"


def label_poll_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed poll labelled full snapshot or delta from the previous success's UTC date."""
    return payloads.label_poll_modes(read_responses(spark, tables_dir))


def unnest_price_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per price element of each usable price response."""
    return payloads.unnest_prices(read_responses(spark, tables_dir))


def unnest_station_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per station item of each usable station response."""
    return payloads.unnest_stations(read_responses(spark, tables_dir))


def poll_content_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries carried and newest price time of each usable poll."""
    return payloads.poll_content_summary(read_responses(spark, tables_dir))


def repeated_landing_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Response bodies landed more than once per feed."""
    return payloads.repeated_landings(read_responses(spark, tables_dir))


def reconcile_price_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Updates that full snapshots show earlier polls missed, and fuels no longer reported."""
    return payloads.reconcile_price_snapshots(read_responses(spark, tables_dir))


def quarantine_bad_responses(spark: SparkSession, tables_dir: str,
                             root: str | None = None) -> DataFrame:
    """Unusable responses with the reason, written to their own folder."""
    root = root or new_work_folder(spark, "quarantine")
    snapshots.publish(payloads.quarantined(read_responses(spark, tables_dir)), root)
    return snapshots.read_current(spark, root)


def _ingest(spark: SparkSession, tables_dir: str, root: str | None) -> str:
    work = root or new_work_folder(spark, "ingest")
    ingest.run_ingest(spark, _landing(tables_dir), f"{work}/logs",
                      f"{work}/checkpoint")
    return work


def ingest_landed_prices(spark: SparkSession, tables_dir: str,
                         root: str | None = None) -> DataFrame:
    """Stream landed price responses into the price table and return it."""
    work = _ingest(spark, tables_dir, root)
    table = ingest.price_table(spark, read_prices(spark, tables_dir), f"{work}/logs")
    snapshots.publish(table, f"{work}/fuel_prices")
    return snapshots.read_current(spark, f"{work}/fuel_prices")


def ingest_landed_stations(spark: SparkSession, tables_dir: str,
                           root: str | None = None) -> DataFrame:
    """Stream landed station responses into the station table and return it."""
    work = _ingest(spark, tables_dir, root)
    table = ingest.station_table(spark, read_stations(spark, tables_dir), f"{work}/logs")
    snapshots.publish(table, f"{work}/fuel_stations")
    return snapshots.read_current(spark, f"{work}/fuel_stations")


def stream_latest_price(spark: SparkSession, tables_dir: str,
                        root: str | None = None) -> DataFrame:
    """Current price per station and fuel maintained from the landed stream."""
    work = root or new_work_folder(spark, "latest-stream")
    live.run_latest_price_stream(spark, _landing(tables_dir),
                                 f"{work}/out", f"{work}/checkpoint")
    return live.current_latest_prices(spark, f"{work}/out")


def stream_hourly_update_counts(spark: SparkSession, tables_dir: str,
                                root: str | None = None) -> DataFrame:
    """Price updates per UTC hour and fuel, maintained from the landed stream."""
    work = root or new_work_folder(spark, "hourly-stream")
    live.run_hourly_counts_stream(spark, _landing(tables_dir),
                                  f"{work}/out", f"{work}/checkpoint")
    return live.current_hourly_counts(spark, f"{work}/out")


def stream_restoration_alarms(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """When several stations of a suburb raised a fuel within a day, from the landed stream."""
    work = root or new_work_folder(spark, "alarms")
    alarms.run_price_log_stream(spark, _landing(tables_dir), f"{work}/out", f"{work}/checkpoint")
    return alarms.restoration_alarms(alarms.logged_prices(spark, f"{work}/out"), stage_stations(spark, tables_dir))


# Maintenance and snapshots -----------------------------------------------------------

def compact_price_history(spark: SparkSession, tables_dir: str,
                          root: str | None = None) -> DataFrame:
    """Rewrite the price log as one table of current writes, in a new folder."""
    root = root or new_work_folder(spark, "compact")
    return maintenance.compact_prices(read_prices(spark, tables_dir), root)


def backfill_partitioned_marts(spark: SparkSession, tables_dir: str,
                               root: str | None = None) -> DataFrame:
    """Daily and cycle marts stored partitioned by report date."""
    root = root or new_work_folder(spark, "backfill")
    return maintenance.backfill_marts(stage_prices(spark, tables_dir),
                                      stage_stations(spark, tables_dir),
                                      f"{root}/daily", f"{root}/cycle")


def incremental_daily_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the daily mart, ingest landed responses, refresh touched dates.

    Only the writes of touched report dates are read, resolved and
    aggregated again; the files of every other date stay.
    """
    work = new_work_folder(spark, "incremental")
    logs, mart = f"{work}/logs", f"{work}/mart"
    raw_prices, raw_stations = read_prices(spark, tables_dir), read_stations(spark, tables_dir)
    old_stations = staging.stage_stations(raw_stations)
    incremental.publish_days(marts.daily_by_suburb(staging.stage_prices(raw_prices), old_stations), mart)
    base = ingest.price_writes(spark, raw_prices, logs)  # nothing has landed yet
    incremental.store_writes(base, work)

    ingest.run_ingest(spark, _landing(tables_dir), logs, f"{work}/checkpoint")
    incremental.store_writes(ingest.price_writes(spark, raw_prices.limit(0), logs), work)
    snapshots.publish(staging.type_stations(ingest.station_table(spark, raw_stations, logs)), f"{work}/stations")
    new_stations = snapshots.read_current(spark, f"{work}/stations")
    stored = incremental.stored_writes(spark, work, base)
    days = incremental.touched_dates(ingest.landed_price_writes(spark, logs), stored,
                                     incremental.moved_stations(old_stations, new_stations))
    prices = staging.type_prices(staging.require_price_keys(
        ingest.resolve_price_writes(incremental.on_dates(stored, days))))
    return incremental.refresh_days(prices, new_stations, days, mart)


def _export(spark: SparkSession, mart: DataFrame, name: str, root: str | None) -> DataFrame:
    root = root or new_work_folder(spark, f"export-{name}")
    maintenance.export_mart(mart, root, name)
    return maintenance.read_export(spark, root, mart.columns, name)


def export_current_by_station(spark: SparkSession, tables_dir: str,
                              root: str | None = None) -> DataFrame:
    """Latest-price snapshot as text, read back in export order."""
    return _export(spark, latest_price_by_station(spark, tables_dir), "current_by_station", root)


def export_price_cycle(spark: SparkSession, tables_dir: str,
                       root: str | None = None) -> DataFrame:
    """Price-cycle snapshot as text, read back in export order."""
    return _export(spark, price_cycle_by_suburb(spark, tables_dir), "price_cycle", root)


def refresh_build_test_export(spark: SparkSession, tables_dir: str,
                              root: str | None = None) -> DataFrame:
    """Scheduled refresh: build, check, and export unless an error check fails."""
    root = root or new_work_folder(spark, "refresh")
    return maintenance.refresh(read_prices(spark, tables_dir), read_stations(spark, tables_dir),
                               root)


def daily_sync_and_publish(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Run the scheduled sync for each landed day in turn and return its run log."""
    return sync.sync_and_publish(read_responses(spark, tables_dir), read_prices(spark, tables_dir),
                                 read_stations(spark, tables_dir), root or new_work_folder(spark, "sync"))


# SQL access -------------------------------------------------------------------

def register_views(spark: SparkSession, tables_dir: str) -> list[str]:
    """Expose the raw tables, staging and marts as temporary SQL views.

    Staging and marts stay lazy views (nothing is computed until queried),
    so ``spark.sql("select ... from price_cycle_by_suburb where ...")`` lets
    Catalyst push the query's own filters into the whole plan.
    """
    views = {
        "fuel_prices": read_prices(spark, tables_dir),
        "fuel_stations": read_stations(spark, tables_dir),
        "landed_responses": read_responses(spark, tables_dir),
        "stage_prices": stage_prices(spark, tables_dir),
        "stage_stations": stage_stations(spark, tables_dir),
        "latest_price_by_station": latest_price_by_station(spark, tables_dir),
        "closing_price_by_station_day": closing_price_by_station_day(spark, tables_dir),
        "daily_price_by_suburb": daily_price_by_suburb(spark, tables_dir),
        "price_cycle_by_suburb": price_cycle_by_suburb(spark, tables_dir),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
