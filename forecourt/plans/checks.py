"""The fuel check suite: 34 checks over staging and the marts, plus the
single-check queries that return offending rows for quarantine and triage.

Severity is ``error`` except the two price-range checks, which ``warn``:
stale E85 rows at 475 cents are real data, not a broken build.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions import FUEL_TYPES, STATE_CODES
from forecourt.operators import quality
from forecourt.operators.quality import Check

PRICE_FLOOR = 50
PRICE_CEILING = 400

MART_KEYS = {
    "latest_price_by_station": ("stationcode", "fueltype"),
    "daily_price_by_suburb": ("report_date", "suburb", "fueltype"),
    "price_cycle_by_suburb": ("report_date", "suburb", "fueltype"),
}


def _not_null(table: str, *cols: str) -> list[Check]:
    return [Check(table, "not_null", (c,)) for c in cols]


def fuel_checks() -> list[Check]:
    """The fixed suite of 34 checks."""
    fuels = tuple(FUEL_TYPES)
    not_ev = "fueltype <> 'EV'"
    checks: list[Check] = []
    checks += _not_null("stage_stations", "stationcode", "station_name", "state")
    checks += [Check("stage_stations", "unique", ("stationcode",)),
               Check("stage_stations", "accepted_values", ("state",), values=tuple(STATE_CODES))]
    checks += _not_null("stage_prices", "stationcode", "fueltype",
                        "price_cents_per_litre", "last_updated_at")
    checks += [Check("stage_prices", "accepted_values", ("fueltype",), values=fuels)]
    checks += _not_null("latest_price_by_station", "stationcode", "fueltype",
                        "price_cents_per_litre", "last_updated_at")
    checks += [
        Check("latest_price_by_station", "unique_combination",
              MART_KEYS["latest_price_by_station"]),
        Check("latest_price_by_station", "accepted_values", ("fueltype",), values=fuels),
        Check("latest_price_by_station", "accepted_range", ("price_cents_per_litre",),
              severity="warn", min_value=PRICE_FLOOR, max_value=PRICE_CEILING, scope=not_ev),
        Check("latest_price_by_station", "not_empty"),
    ]
    checks += _not_null("daily_price_by_suburb", "report_date", "fueltype",
                        "avg_price_cents_per_litre", "min_price_cents_per_litre",
                        "max_price_cents_per_litre", "station_count")
    checks += [
        Check("daily_price_by_suburb", "unique_combination", MART_KEYS["daily_price_by_suburb"]),
        Check("daily_price_by_suburb", "accepted_values", ("fueltype",), values=fuels),
        Check("daily_price_by_suburb", "accepted_range", ("avg_price_cents_per_litre",),
              severity="warn", min_value=PRICE_FLOOR, max_value=PRICE_CEILING, scope=not_ev),
        Check("daily_price_by_suburb", "not_empty"),
    ]
    checks += _not_null("price_cycle_by_suburb", "report_date", "fueltype",
                        "avg_price_cents_per_litre")
    checks += [
        Check("price_cycle_by_suburb", "unique_combination", MART_KEYS["price_cycle_by_suburb"]),
        Check("price_cycle_by_suburb", "accepted_values", ("fueltype",), values=fuels),
        Check("price_cycle_by_suburb", "not_empty"),
    ]
    return checks


def quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Run the suite over the five tables (keyed by table name)."""
    return quality.run_checks(tables, fuel_checks())


# Single-check queries ---------------------------------------------------

NULL_CHECKED_PRICE_COLUMNS = ("stationcode", "fueltype", "price_cents_per_litre",
                              "last_updated_at")


def null_price_violations(staged_prices: DataFrame) -> DataFrame:
    """Staged price rows failing a not-null check, once per NULL column."""
    failed = F.array(*[F.when(F.col(c).isNull(), F.lit(c))
                       for c in NULL_CHECKED_PRICE_COLUMNS])
    return (staged_prices
            .where(" OR ".join(f"{c} IS NULL" for c in NULL_CHECKED_PRICE_COLUMNS))
            .select(*NULL_CHECKED_PRICE_COLUMNS,
                    F.explode(F.array_compact(failed)).alias("failed_column")))


def duplicate_station_codes(station_rows: DataFrame) -> DataFrame:
    """Station codes occurring more than once among the given staged rows."""
    return quality.unique(station_rows, "stationcode")


def unexpected_fuel_types(staged_prices: DataFrame) -> DataFrame:
    return quality.accepted_values(staged_prices, "fueltype", FUEL_TYPES)


def unexpected_states(staged_stations: DataFrame) -> DataFrame:
    return quality.accepted_values(staged_stations, "state", STATE_CODES)


def duplicate_grain_rows(staged_prices: DataFrame) -> DataFrame:
    return quality.unique_combination(
        staged_prices, ["stationcode", "fueltype", "last_updated_at"])


def out_of_range_prices(latest: DataFrame) -> DataFrame:
    return (quality.accepted_range(latest, "price_cents_per_litre", PRICE_FLOOR,
                                   PRICE_CEILING, F.col("fueltype") != "EV")
            .select("stationcode", "fueltype", "price_cents_per_litre", "last_updated_at"))


def out_of_range_daily_averages(daily: DataFrame) -> DataFrame:
    return (quality.accepted_range(daily, "avg_price_cents_per_litre", PRICE_FLOOR,
                                   PRICE_CEILING, F.col("fueltype") != "EV")
            .select("report_date", "suburb", "fueltype", "avg_price_cents_per_litre"))


def empty_mart_check(marts: dict[str, DataFrame]) -> DataFrame:
    """Row count and not-empty result for each mart."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
               .select(F.lit(name).alias("mart"), "row_count",
                       F.when(F.col("row_count") == 0, 1).otherwise(0).alias("failing_check"))
             for name, df in marts.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def address_parse_failures(staged_stations: DataFrame) -> DataFrame:
    """Stations whose suburb or postcode could not be parsed, with the reason."""
    suburb, postcode = F.col("suburb"), F.col("postcode")
    failure = (F.when(F.col("address").isNull(), "no_address")
                .when(suburb.isNull() & postcode.isNull(), "both")
                .when(suburb.isNull(), "no_suburb")
                .otherwise("no_postcode"))
    return (staged_stations.where(suburb.isNull() | postcode.isNull())
            .select("stationcode", "address", "state", "suburb", "postcode",
                    failure.alias("failure")))


def unknown_station_prices(staged_prices: DataFrame, staged_stations: DataFrame) -> DataFrame:
    """Prices whose code matches no staged station, summarised per code."""
    unknown = staged_prices.join(staged_stations.select("stationcode"), "stationcode", "left_anti")
    return unknown.groupBy("stationcode").agg(
        F.count(F.lit(1)).alias("price_rows"),
        F.countDistinct("fueltype").alias("fuel_types"),
        F.min("last_updated_at").alias("first_seen"),
        F.max("last_updated_at").alias("last_seen"))


# Bounding box that holds every NSW, ACT and TAS station.
LATITUDE_RANGE = (-44.0, -28.0)
LONGITUDE_RANGE = (140.0, 154.0)


def station_location_checks(staged_stations: DataFrame) -> DataFrame:
    """Stations with missing, zero or out-of-area coordinates."""
    lat, lon = F.col("latitude"), F.col("longitude")
    missing = lat.isNull() | lon.isNull()
    zero = (lat == 0) & (lon == 0)
    outside = ~(lat.between(*LATITUDE_RANGE) & lon.between(*LONGITUDE_RANGE))
    problem = (F.when(missing, "missing").when(zero, "zero").when(outside, "outside"))
    return (staged_stations.select("stationcode", "state", "latitude", "longitude",
                                   problem.alias("problem"))
            .where(F.col("problem").isNotNull()))
