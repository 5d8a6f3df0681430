"""Plain SQL statements of what the jobs return, over the raw tables.

Each constant is a self-contained query over views named ``fuel_prices``,
``fuel_stations`` and ``landed_responses``, written in the DuckDB dialect.
They restate each job's result independently of the Spark plans (no
shared code paths), so the test-suite can run both and compare.  Averages
and ratios are computed on integer units of 10^-9 and rounded half away
from zero, which is exact where floating point would not be.
"""

from __future__ import annotations

WS = r"[ \t\n\f\r]"

STRIP = r"regexp_replace({c}, '^[ \t\n\f\r]+|[ \t\n\f\r]+$', '', 'g')"

_PRICE_OK = r"regexp_full_match(p_text, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')"
_TS_OK = (r"regexp_full_match(t_text, "
          r"'[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')")


def _ts_part(i: int) -> str:
    return f"CAST(regexp_split_to_array(t_text, '[/ :]')[{i}] AS INTEGER)"


_TS_VALUE = (f"CASE WHEN {_TS_OK} AND {_ts_part(6)} < 60 THEN timezone('UTC', try(make_timestamp("
             f"{_ts_part(3)}, {_ts_part(2)}, {_ts_part(1)}, {_ts_part(4)}, {_ts_part(5)}, "
             f"{_ts_part(6)}))) END")


def _parsed_ts(col: str) -> str:
    """Lenient day-first timestamp of a raw text column, as UTC."""
    return _TS_VALUE.replace("t_text", STRIP.format(c=col))


SUBURB_RE = rf"(?s),{WS}*(.+?){WS}+(?:NSW|TAS|ACT){WS}+[0-9]{{4}}{WS}*\z"
POSTCODE_RE = rf"([0-9]{{4}}){WS}*\z"
JSON_DECIMAL_RE = r"-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _json_number(field: str) -> str:
    value = f"json_extract(location, '$.{field}')"
    text = f"json_extract_string(location, '$.{field}')"
    return (f"CASE WHEN json_valid(location) AND json_type(location) = 'OBJECT' "
            f"AND json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') "
            f"AND regexp_full_match({text}, '{JSON_DECIMAL_RE}') "
            f"THEN CAST({text} AS DOUBLE) END")


def sydney_date(ts: str) -> str:
    return f"CAST(timezone('Australia/Sydney', {ts}) AS DATE)"


def units(x: str) -> str:
    return f"CAST(CAST(({x}) AS DECIMAL(38,9)) * 1000000000 AS HUGEINT)"


def from_units(u: str, width: int = 18) -> str:
    return f"CAST(CAST({u} AS DECIMAL(38,0)) * CAST(0.000000001 AS DECIMAL(10,9)) AS DECIMAL({width},9))"


def mean_units(total_units: str, n: str) -> str:
    """Half-away-from-zero mean of integer units."""
    return f"(sign({total_units}) * ((2 * abs({total_units}) + {n}) // (2 * {n})))"


def ratio_units(c_units: str, p_units: str) -> str:
    return (f"CASE WHEN {p_units} <> 0 THEN sign({c_units}) * sign({p_units}) * "
            f"((2 * abs({c_units}) * 1000000000 + abs({p_units})) // (2 * abs({p_units}))) END")


STAGED = f"""
upserted_prices AS (
    SELECT * FROM fuel_prices
    WHERE stationcode IS NOT NULL AND fueltype IS NOT NULL AND fueltype <> ''
      AND lastupdated IS NOT NULL AND lastupdated <> ''
    QUALIFY row_number() OVER (PARTITION BY stationcode, fueltype, lastupdated
                               ORDER BY polled_at DESC, pos DESC) = 1
),
stg_prices AS (
    SELECT CAST(stationcode AS VARCHAR) AS stationcode, fueltype,
           CASE WHEN {_PRICE_OK} THEN try_cast(p_text AS DECIMAL(18,9)) END AS price_cents_per_litre,
           {_TS_VALUE} AS last_updated_at
    FROM (SELECT *, {STRIP.format(c='price')} AS p_text, {STRIP.format(c='lastupdated')} AS t_text
          FROM upserted_prices)
),
stg_stations AS (
    SELECT code AS stationcode, brand, name AS station_name, address, state,
           nullif(regexp_extract(address, '{SUBURB_RE}', 1), '') AS suburb,
           nullif(regexp_extract(address, '{POSTCODE_RE}', 1), '') AS postcode,
           {_json_number('latitude')} AS latitude,
           {_json_number('longitude')} AS longitude
    FROM fuel_stations
    WHERE code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY polled_at DESC, pos DESC) = 1
)"""

MARTS = STAGED + f""",
latest AS (
    SELECT l.stationcode, l.fueltype, l.price_cents_per_litre, l.last_updated_at,
           s.station_name, s.brand, s.address, s.suburb, s.postcode, s.state,
           s.latitude, s.longitude
    FROM (SELECT * FROM stg_prices WHERE last_updated_at IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY stationcode, fueltype
                  ORDER BY last_updated_at DESC, price_cents_per_litre DESC NULLS LAST) = 1) l
    JOIN stg_stations s USING (stationcode)
),
closing AS (
    SELECT stationcode, fueltype, {sydney_date('last_updated_at')} AS report_date,
           price_cents_per_litre AS closing_price_cents_per_litre, last_updated_at
    FROM stg_prices
    WHERE last_updated_at IS NOT NULL AND price_cents_per_litre IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stationcode, fueltype, {sydney_date('last_updated_at')}
            ORDER BY last_updated_at DESC, price_cents_per_litre DESC) = 1
),
daily AS (
    SELECT report_date, suburb, fueltype,
           {from_units(mean_units('sum(' + units('c.closing_price_cents_per_litre') + ')', 'count(*)'))}
               AS avg_price_cents_per_litre,
           min(c.closing_price_cents_per_litre) AS min_price_cents_per_litre,
           max(c.closing_price_cents_per_litre) AS max_price_cents_per_litre,
           count(*) AS station_count
    FROM closing c JOIN stg_stations s USING (stationcode)
    GROUP BY report_date, suburb, fueltype
),
cycle AS (
    SELECT *,
           {from_units(ratio_units(units('day_over_day_change_cents_per_litre'), units('prev_avg')), 28)}
               AS day_over_day_pct_change
    FROM (
        SELECT report_date, suburb, fueltype, avg_price_cents_per_litre,
               min_price_cents_per_litre, max_price_cents_per_litre, station_count,
               avg_price_cents_per_litre - lag(avg_price_cents_per_litre) OVER w
                   AS day_over_day_change_cents_per_litre,
               lag(avg_price_cents_per_litre) OVER w AS prev_avg,
               min(avg_price_cents_per_litre) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
                   AS rolling_7day_min_price_cents_per_litre,
               max(avg_price_cents_per_litre) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
                   AS rolling_7day_max_price_cents_per_litre,
               min(avg_price_cents_per_litre) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
                   AS rolling_14day_min_price_cents_per_litre,
               max(avg_price_cents_per_litre) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
                   AS rolling_14day_max_price_cents_per_litre
        FROM daily
        WINDOW w AS (PARTITION BY suburb, fueltype ORDER BY report_date)
    )
)"""

CYCLE_COLUMNS = """report_date, suburb, fueltype, avg_price_cents_per_litre, min_price_cents_per_litre,
       max_price_cents_per_litre, station_count, day_over_day_change_cents_per_litre,
       day_over_day_pct_change, rolling_7day_min_price_cents_per_litre,
       rolling_7day_max_price_cents_per_litre, rolling_14day_min_price_cents_per_litre,
       rolling_14day_max_price_cents_per_litre"""

FUELS = "('U91', 'P95', 'P98', 'E10', 'E85', 'DL', 'PDL', 'B20', 'LPG', 'EV')"
STATES = "('NSW', 'TAS', 'ACT')"


def _with(ctes: str, body: str) -> str:
    return f"WITH {ctes.strip()}\n{body.strip()}\n"


STAGE_PRICES = _with(STAGED, "SELECT * FROM stg_prices")
STAGE_STATIONS = _with(STAGED, "SELECT * FROM stg_stations")

UPSERT_PRICE_LOG = """
SELECT stationcode, state, fueltype, price, lastupdated, polled_at, pos FROM fuel_prices
QUALIFY row_number() OVER (PARTITION BY stationcode, fueltype, lastupdated
                           ORDER BY polled_at DESC, pos DESC) = 1
"""

UPSERT_STATION_LOG = """
SELECT code, brandid, stationid, brand, name, address, state, location, polled_at, pos
FROM fuel_stations WHERE code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY code ORDER BY polled_at DESC, pos DESC) = 1
"""

LATEST_PRICE_BY_STATION = _with(MARTS, "SELECT * FROM latest")
CLOSING_PRICE_BY_STATION_DAY = _with(MARTS, "SELECT * FROM closing")
DAILY_PRICE_BY_SUBURB = _with(MARTS, "SELECT * FROM daily")
PRICE_CYCLE_BY_SUBURB = _with(MARTS, f"SELECT {CYCLE_COLUMNS} FROM cycle")


def _check(table: str, name: str, severity: str, failures_sql: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{name}' AS check_name, '{severity}' AS severity, "
            f"CAST(({failures_sql}) AS BIGINT) AS failures")


def _quality_rows() -> list[str]:
    rows: list[str] = []
    views = {"stage_stations": "stg_stations", "stage_prices": "stg_prices",
             "latest_price_by_station": "latest", "daily_price_by_suburb": "daily",
             "price_cycle_by_suburb": "cycle"}

    def not_null(table, col):
        rows.append(_check(table, f"not_null_{col}", "error",
                           f"SELECT count(*) FROM {views[table]} WHERE {col} IS NULL"))

    def accepted(table, col, values):
        rows.append(_check(table, f"accepted_values_{col}", "error",
                           f"SELECT count(*) FROM {views[table]} WHERE {col} IS NOT NULL "
                           f"AND {col} NOT IN {values}"))

    def grain(table, cols):
        rows.append(_check(table, "unique_combination_of_columns", "error",
                           f"SELECT count(*) FROM (SELECT {cols} FROM {views[table]} "
                           f"GROUP BY {cols} HAVING count(*) > 1)"))

    def in_range(table, col):
        rows.append(_check(table, f"accepted_range_{col}", "warn",
                           f"SELECT count(*) FROM {views[table]} WHERE fueltype <> 'EV' "
                           f"AND {col} IS NOT NULL AND ({col} < 50 OR {col} > 400)"))

    def not_empty(table):
        rows.append(_check(table, "not_empty", "error",
                           f"SELECT CASE WHEN count(*) = 0 THEN 1 ELSE 0 END FROM {views[table]}"))

    for c in ("stationcode", "station_name", "state"):
        not_null("stage_stations", c)
    rows.append(_check("stage_stations", "unique_stationcode", "error",
                       "SELECT count(*) FROM (SELECT stationcode FROM stg_stations "
                       "WHERE stationcode IS NOT NULL GROUP BY stationcode HAVING count(*) > 1)"))
    accepted("stage_stations", "state", STATES)
    for c in ("stationcode", "fueltype", "price_cents_per_litre", "last_updated_at"):
        not_null("stage_prices", c)
    accepted("stage_prices", "fueltype", FUELS)
    for c in ("stationcode", "fueltype", "price_cents_per_litre", "last_updated_at"):
        not_null("latest_price_by_station", c)
    grain("latest_price_by_station", "stationcode, fueltype")
    accepted("latest_price_by_station", "fueltype", FUELS)
    in_range("latest_price_by_station", "price_cents_per_litre")
    not_empty("latest_price_by_station")
    for c in ("report_date", "fueltype", "avg_price_cents_per_litre", "min_price_cents_per_litre",
              "max_price_cents_per_litre", "station_count"):
        not_null("daily_price_by_suburb", c)
    grain("daily_price_by_suburb", "report_date, suburb, fueltype")
    accepted("daily_price_by_suburb", "fueltype", FUELS)
    in_range("daily_price_by_suburb", "avg_price_cents_per_litre")
    not_empty("daily_price_by_suburb")
    for c in ("report_date", "fueltype", "avg_price_cents_per_litre"):
        not_null("price_cycle_by_suburb", c)
    grain("price_cycle_by_suburb", "report_date, suburb, fueltype")
    accepted("price_cycle_by_suburb", "fueltype", FUELS)
    not_empty("price_cycle_by_suburb")
    return rows


DATA_QUALITY_REPORT = _with(MARTS, f"""
SELECT table_name, check_name, severity, failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status
FROM ({' UNION ALL '.join(_quality_rows())})
""")

NULL_PRICE_VIOLATIONS = _with(STAGED, """
SELECT stationcode, fueltype, price_cents_per_litre, last_updated_at, 'stationcode' AS failed_column
FROM stg_prices WHERE stationcode IS NULL
UNION ALL SELECT stationcode, fueltype, price_cents_per_litre, last_updated_at, 'fueltype'
FROM stg_prices WHERE fueltype IS NULL
UNION ALL SELECT stationcode, fueltype, price_cents_per_litre, last_updated_at, 'price_cents_per_litre'
FROM stg_prices WHERE price_cents_per_litre IS NULL
UNION ALL SELECT stationcode, fueltype, price_cents_per_litre, last_updated_at, 'last_updated_at'
FROM stg_prices WHERE last_updated_at IS NULL
""")

DUPLICATE_STATION_CODES = """
SELECT code AS stationcode, count(*) AS occurrences FROM fuel_stations
WHERE code IS NOT NULL GROUP BY code HAVING count(*) > 1
"""

UNEXPECTED_FUEL_TYPES = _with(STAGED, f"""
SELECT fueltype, count(*) AS occurrences FROM stg_prices
WHERE fueltype IS NOT NULL AND fueltype NOT IN {FUELS} GROUP BY fueltype
""")

UNEXPECTED_STATES = _with(STAGED, f"""
SELECT state, count(*) AS occurrences FROM stg_stations
WHERE state IS NOT NULL AND state NOT IN {STATES} GROUP BY state
""")

DUPLICATE_GRAIN_ROWS = _with(STAGED, """
SELECT stationcode, fueltype, last_updated_at, count(*) AS occurrences FROM stg_prices
GROUP BY stationcode, fueltype, last_updated_at HAVING count(*) > 1
""")

OUT_OF_RANGE_PRICES = _with(MARTS, """
SELECT stationcode, fueltype, price_cents_per_litre, last_updated_at FROM latest
WHERE fueltype <> 'EV' AND price_cents_per_litre IS NOT NULL
  AND (price_cents_per_litre < 50 OR price_cents_per_litre > 400)
""")

OUT_OF_RANGE_DAILY_AVERAGES = _with(MARTS, """
SELECT report_date, suburb, fueltype, avg_price_cents_per_litre FROM daily
WHERE fueltype <> 'EV' AND avg_price_cents_per_litre IS NOT NULL
  AND (avg_price_cents_per_litre < 50 OR avg_price_cents_per_litre > 400)
""")

EMPTY_MART_CHECK = _with(MARTS, """
SELECT mart, row_count, CASE WHEN row_count = 0 THEN 1 ELSE 0 END AS failing_check FROM (
    SELECT 'latest_price_by_station' AS mart, count(*) AS row_count FROM latest
    UNION ALL SELECT 'daily_price_by_suburb', count(*) FROM daily
    UNION ALL SELECT 'price_cycle_by_suburb', count(*) FROM cycle)
""")

ADDRESS_PARSE_FAILURES = _with(STAGED, """
SELECT stationcode, address, state, suburb, postcode,
       CASE WHEN address IS NULL THEN 'no_address'
            WHEN suburb IS NULL AND postcode IS NULL THEN 'both'
            WHEN suburb IS NULL THEN 'no_suburb'
            ELSE 'no_postcode' END AS failure
FROM stg_stations WHERE suburb IS NULL OR postcode IS NULL
""")

UNKNOWN_STATION_PRICES = _with(STAGED, """
SELECT stationcode, count(*) AS price_rows, count(DISTINCT fueltype) AS fuel_types,
       min(last_updated_at) AS first_seen, max(last_updated_at) AS last_seen
FROM stg_prices p
WHERE NOT EXISTS (SELECT 1 FROM stg_stations s WHERE s.stationcode = p.stationcode)
GROUP BY stationcode
""")

STATION_LOCATION_CHECKS = _with(STAGED, """
SELECT * FROM (
    SELECT stationcode, state, latitude, longitude,
           CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'missing'
                WHEN latitude = 0 AND longitude = 0 THEN 'zero'
                WHEN NOT (latitude BETWEEN -44 AND -28 AND longitude BETWEEN 140 AND 154)
                    THEN 'outside' END AS problem
    FROM stg_stations)
WHERE problem IS NOT NULL
""")

CHEAPEST_STATION_BY_SUBURB = _with(MARTS, """
SELECT suburb, fueltype, stationcode, station_name, brand, price_cents_per_litre,
       last_updated_at, stations_in_group
FROM (SELECT *, min(price_cents_per_litre) OVER g AS lowest, count(*) OVER g AS stations_in_group
      FROM latest WHERE price_cents_per_litre IS NOT NULL AND suburb IS NOT NULL
      WINDOW g AS (PARTITION BY suburb, fueltype))
WHERE price_cents_per_litre = lowest
""")

_EVENTS = MARTS + """,
events AS (
    SELECT stationcode, fueltype, last_updated_at, price_cents_per_litre,
           prev_price AS previous_price_cents_per_litre,
           price_cents_per_litre - prev_price AS change_cents_per_litre,
           (epoch_us(last_updated_at) - epoch_us(prev_at)) / 3600000000.0 AS hours_since_previous
    FROM (SELECT *, lag(price_cents_per_litre) OVER w AS prev_price, lag(last_updated_at) OVER w AS prev_at
          FROM stg_prices
          WHERE last_updated_at IS NOT NULL AND price_cents_per_litre IS NOT NULL
          WINDOW w AS (PARTITION BY stationcode, fueltype
                       ORDER BY last_updated_at, price_cents_per_litre))
    WHERE prev_price IS NOT NULL AND price_cents_per_litre <> prev_price
)"""

PRICE_CHANGE_EVENTS = _with(_EVENTS, "SELECT * FROM events")

PRICE_HOLD_DURATIONS = _with(_EVENTS, """
SELECT stationcode, fueltype, count(*) AS changes, avg(hours_since_previous) AS mean_hold_hours,
       max(hours_since_previous) AS max_hold_hours,
       count(*) FILTER (WHERE change_cents_per_litre > 0) AS increases,
       count(*) FILTER (WHERE change_cents_per_litre < 0) AS decreases
FROM events GROUP BY stationcode, fueltype
""")

STATION_PREMIUM_VS_SUBURB = _with(MARTS, """
SELECT c.stationcode, c.fueltype, c.report_date, s.suburb, c.closing_price_cents_per_litre,
       c.closing_price_cents_per_litre - d.avg_price_cents_per_litre AS premium_cents_per_litre,
       CAST(rank() OVER (PARTITION BY c.report_date, s.suburb, c.fueltype
                         ORDER BY c.closing_price_cents_per_litre) AS INTEGER) AS rank_in_suburb
FROM closing c JOIN stg_stations s USING (stationcode)
JOIN daily d ON d.report_date = c.report_date AND d.fueltype = c.fueltype
            AND d.suburb IS NOT DISTINCT FROM s.suburb
""")

PREMIUM_GRADE_SPREAD = _with(MARTS, """
SELECT u.report_date, u.suburb, u.avg_price_cents_per_litre AS u91_avg,
       p.avg_price_cents_per_litre AS p98_avg,
       p.avg_price_cents_per_litre - u.avg_price_cents_per_litre AS spread_cents_per_litre
FROM daily u JOIN daily p ON u.report_date = p.report_date AND u.suburb IS NOT DISTINCT FROM p.suburb
WHERE u.fueltype = 'U91' AND p.fueltype = 'P98'
""")


def _group_average(attr: str, with_range: bool) -> str:
    extra = ("min(c.closing_price_cents_per_litre) AS min_price_cents_per_litre, "
             "max(c.closing_price_cents_per_litre) AS max_price_cents_per_litre,"
             if with_range else "")
    mean = from_units(mean_units("sum(" + units("c.closing_price_cents_per_litre") + ")", "count(*)"))
    return _with(MARTS, f"""
SELECT c.report_date, s.{attr}, c.fueltype, {mean} AS avg_price_cents_per_litre, {extra}
       count(*) AS station_count
FROM closing c JOIN stg_stations s USING (stationcode)
GROUP BY c.report_date, s.{attr}, c.fueltype
""")


BRAND_DAILY_AVERAGE = _group_average("brand", with_range=False)
STATE_DAILY_AVERAGE = _group_average("state", with_range=True)

WEEKDAY_PRICE_PATTERN = _with(MARTS, """
SELECT CAST(isodow(report_date) AS INTEGER) AS weekday, fueltype,
       avg(CAST(closing_price_cents_per_litre AS DOUBLE)) AS avg_price_cents_per_litre,
       count(*) AS observations
FROM closing GROUP BY ALL
""")

STALE_LATEST_PRICES = _with(MARTS, """
SELECT stationcode, fueltype, price_cents_per_litre, last_updated_at,
       CAST(floor((epoch_us(as_of) - epoch_us(last_updated_at)) / 86400000000.0) AS INTEGER) AS age_days
FROM latest, (SELECT max(last_updated_at) AS as_of FROM stg_prices)
WHERE last_updated_at < as_of - INTERVAL 30 DAY
""")

LATE_ARRIVING_PRICES = f"""
SELECT DISTINCT stationcode, fueltype, lastupdated, polled_at,
       (epoch_us(polled_at) - epoch_us({_parsed_ts('lastupdated')})) / 3600000000.0 AS lag_hours
FROM fuel_prices
WHERE stationcode IS NOT NULL
  AND (epoch_us(polled_at) - epoch_us({_parsed_ts('lastupdated')})) / 3600000000.0 > 24
"""

PRICE_CORRECTIONS = """
SELECT stationcode, fueltype, lastupdated,
       arg_min_null(price, (polled_at, pos)) AS first_price,
       arg_max_null(price, (polled_at, pos)) AS final_price,
       count(*) AS writes,
       count(DISTINCT price) + max(CASE WHEN price IS NULL THEN 1 ELSE 0 END) AS distinct_prices
FROM fuel_prices GROUP BY stationcode, fueltype, lastupdated
HAVING count(DISTINCT price) + max(CASE WHEN price IS NULL THEN 1 ELSE 0 END) >= 2
"""

STATION_ATTRIBUTE_HISTORY = """
WITH w AS (
    SELECT code, brand, name, address, state, polled_at, pos,
           row_number() OVER s = 1
           OR brand IS DISTINCT FROM lag(brand) OVER s OR name IS DISTINCT FROM lag(name) OVER s
           OR address IS DISTINCT FROM lag(address) OVER s OR state IS DISTINCT FROM lag(state) OVER s
               AS new_version
    FROM fuel_stations WHERE code IS NOT NULL
    WINDOW s AS (PARTITION BY code ORDER BY polled_at, pos)
)
SELECT code, brand, name, address, state, polled_at AS valid_from,
       lead(polled_at) OVER v AS valid_to, lead(polled_at) OVER v IS NULL AS is_current
FROM w WHERE new_version
WINDOW v AS (PARTITION BY code ORDER BY polled_at, pos)
"""

TOP_DAILY_MOVERS = _with(MARTS, """
SELECT report_date, fueltype, suburb, day_over_day_change_cents_per_litre, day_over_day_pct_change,
       CAST(move_rank AS INTEGER) AS move_rank
FROM (SELECT *, row_number() OVER (PARTITION BY report_date, fueltype
          ORDER BY abs(day_over_day_change_cents_per_litre) DESC, suburb ASC NULLS LAST) AS move_rank
      FROM cycle WHERE day_over_day_change_cents_per_litre IS NOT NULL)
WHERE move_rank <= 10
""")

SUBURB_STATION_COVERAGE = _with(MARTS, """
SELECT l.suburb, l.fueltype, coalesce(k.n, 0) AS stations_known,
       count(l.price_cents_per_litre) AS stations_priced,
       CAST(count(l.price_cents_per_litre) AS DOUBLE) / k.n AS share
FROM latest l LEFT JOIN (SELECT suburb, count(*) AS n FROM stg_stations GROUP BY suburb) k
     ON l.suburb IS NOT DISTINCT FROM k.suburb
GROUP BY l.suburb, l.fueltype, k.n
""")

EV_PRICE_SUMMARY = _with(MARTS, """
SELECT d.report_date, d.suburb, d.avg_price_cents_per_litre AS avg_price,
       d.min_price_cents_per_litre AS min_price, d.max_price_cents_per_litre AS max_price,
       d.station_count, coalesce(f.free_stations, 0) AS free_stations
FROM daily d LEFT JOIN (
    SELECT c.report_date, s.suburb, count(*) AS free_stations
    FROM closing c JOIN stg_stations s USING (stationcode)
    WHERE c.fueltype = 'EV' AND c.closing_price_cents_per_litre = 0 GROUP BY ALL) f
  ON f.report_date = d.report_date AND f.suburb IS NOT DISTINCT FROM d.suburb
WHERE d.fueltype = 'EV'
""")

UPDATE_BURSTS_BY_STATION = _with(STAGED + """,
marked AS (
    SELECT stationcode, fueltype, last_updated_at,
           CASE WHEN lag(last_updated_at) OVER w IS NULL
                  OR epoch_us(last_updated_at) - epoch_us(lag(last_updated_at) OVER w) > 1800000000
                THEN 1 ELSE 0 END AS starts
    FROM stg_prices WHERE last_updated_at IS NOT NULL
    WINDOW w AS (PARTITION BY stationcode ORDER BY last_updated_at)
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY stationcode ORDER BY last_updated_at
                                RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS burst
    FROM marked
)""", """
SELECT stationcode, min(last_updated_at) AS burst_start, max(last_updated_at) AS burst_end,
       count(*) AS updates, count(DISTINCT fueltype) AS fuel_types
FROM numbered GROUP BY stationcode, burst HAVING count(*) >= 10
""")

CYCLE_POSITION = _with(MARTS, """
SELECT report_date, suburb, fueltype,
       CASE WHEN rolling_14day_max_price_cents_per_litre <> rolling_14day_min_price_cents_per_litre
            THEN CAST(avg_price_cents_per_litre - rolling_14day_min_price_cents_per_litre AS DOUBLE)
                 / CAST(rolling_14day_max_price_cents_per_litre - rolling_14day_min_price_cents_per_litre AS DOUBLE)
       END AS position
FROM cycle
""")

CYCLE_PEAKS_AND_TROUGHS = _with(MARTS, """
SELECT report_date, suburb, fueltype, kind, avg_price_cents_per_litre,
       avg_price_cents_per_litre - lag(avg_price_cents_per_litre) OVER
           (PARTITION BY suburb, fueltype ORDER BY report_date) AS change_since_previous_turn
FROM (
    SELECT *, CASE
        WHEN n = 7 AND avg_price_cents_per_litre = hi AND avg_price_cents_per_litre > lo THEN 'peak'
        WHEN n = 7 AND avg_price_cents_per_litre = lo AND avg_price_cents_per_litre < hi THEN 'trough'
        END AS kind
    FROM (SELECT *, count(*) OVER a AS n, max(avg_price_cents_per_litre) OVER a AS hi,
                 min(avg_price_cents_per_litre) OVER a AS lo
          FROM cycle
          WINDOW a AS (PARTITION BY suburb, fueltype ORDER BY report_date
                       ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)))
WHERE kind IS NOT NULL
""")

CALENDAR_DAY_ROLLING_EXTREMES = _with(MARTS, """
SELECT report_date, suburb, fueltype,
       min(avg_price_cents_per_litre) OVER d7 AS min_7d, max(avg_price_cents_per_litre) OVER d7 AS max_7d,
       min(avg_price_cents_per_litre) OVER d14 AS min_14d, max(avg_price_cents_per_litre) OVER d14 AS max_14d
FROM daily
WINDOW d7 AS (PARTITION BY suburb, fueltype ORDER BY report_date
              RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW),
       d14 AS (PARTITION BY suburb, fueltype ORDER BY report_date
               RANGE BETWEEN INTERVAL 13 DAY PRECEDING AND CURRENT ROW)
""")

LABEL_POLL_MODES = """
SELECT response_id, feed, polled_at, status = 200 AS successful,
       CASE WHEN prev IS NULL OR CAST(timezone('UTC', prev) AS DATE) <> CAST(timezone('UTC', polled_at) AS DATE)
            THEN 'full' ELSE 'delta' END AS mode,
       prev AS previous_success_at
FROM (SELECT *, max(CASE WHEN status = 200 THEN polled_at END) OVER
          (PARTITION BY feed ORDER BY polled_at, response_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
      FROM landed_responses)
"""

REPEATED_LANDING_DETECTION = """
SELECT feed, count(*) AS copies, min(response_id) AS first_response_id,
       max(response_id) AS last_response_id
FROM landed_responses GROUP BY feed, body HAVING count(*) > 1
"""

QUARANTINE_BAD_RESPONSES = """
SELECT response_id, feed, polled_at, status, reason FROM (
    SELECT *, CASE
        WHEN status <> 200 THEN 'http_error'
        WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'unparseable'
        WHEN feed = 'prices' AND coalesce(json_type(body, '$.prices'), '') <> 'ARRAY' THEN 'missing_list'
        WHEN feed = 'stations' AND coalesce(json_type(body, '$.stations.items'), '') <> 'ARRAY'
            THEN 'missing_list'
        WHEN feed NOT IN ('prices', 'stations') THEN 'missing_list'
        END AS reason
    FROM landed_responses)
WHERE reason IS NOT NULL
"""

SILENT_STATIONS = _with(STAGED, """
SELECT s.stationcode, s.station_name, s.suburb, s.state, p.last_price_at,
       CAST(floor((epoch_us(a.as_of) - epoch_us(p.last_price_at)) / 86400000000.0) AS INTEGER)
           AS days_silent
FROM stg_stations s
JOIN (SELECT code FROM fuel_stations WHERE code IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY code ORDER BY polled_at DESC, pos DESC) = 1
          AND polled_at = (SELECT max(polled_at) FROM fuel_stations WHERE code IS NOT NULL)) l
  ON l.code = s.stationcode
LEFT JOIN (SELECT stationcode, max(last_updated_at) AS last_price_at FROM stg_prices
           WHERE last_updated_at IS NOT NULL GROUP BY stationcode) p USING (stationcode)
CROSS JOIN (SELECT max(last_updated_at) AS as_of FROM stg_prices) a
WHERE p.last_price_at IS NULL OR p.last_price_at < a.as_of - INTERVAL 7 DAY
""")

# Every station keeps its last price; a day's ratio compares the stations known the day before.
MATCHED_PRICE_INDEX_BY_SUBURB = _with(MARTS + """,
spans AS (
    SELECT suburb, fueltype, stationcode, report_date, CAST(closing_price_cents_per_litre AS DOUBLE) AS price,
           coalesce(lead(report_date) OVER (PARTITION BY stationcode, fueltype ORDER BY report_date),
                    DATE '9999-01-01') AS until
    FROM closing JOIN stg_stations USING (stationcode)
    WHERE fueltype <> 'EV' AND closing_price_cents_per_litre BETWEEN 50 AND 400
),
days AS (
    SELECT suburb, fueltype, report_date,
           lag(report_date) OVER (PARTITION BY suburb, fueltype ORDER BY report_date) AS before
    FROM (SELECT DISTINCT suburb, fueltype, report_date FROM spans)
),
ratios AS (
    SELECT d.suburb, d.fueltype, d.report_date, coalesce(sum(n.price) / sum(o.price), 1) AS ratio,
           count(o.price) AS matched_stations
    FROM days d
    LEFT JOIN spans o ON o.suburb IS NOT DISTINCT FROM d.suburb AND o.fueltype = d.fueltype
        AND o.report_date <= d.before AND o.until > d.before
    LEFT JOIN spans n ON n.stationcode = o.stationcode AND n.fueltype = o.fueltype
        AND n.report_date <= d.report_date AND n.until > d.report_date
    GROUP BY ALL
)""", """
SELECT report_date, suburb, fueltype,
       100 * exp(sum(ln(ratio)) OVER (PARTITION BY suburb, fueltype ORDER BY report_date)) AS price_index,
       matched_stations
FROM ratios""")

TIME_WEIGHTED_PRICE_BY_SUBURB = _with(STAGED + """,
polls AS (SELECT min(polled_at) AS low, max(polled_at) AS high FROM fuel_prices),
held AS (
    SELECT stationcode, fueltype, price, greatest(set_at, low) AS begins, least(coalesce(until, high), high) AS ends
    FROM (SELECT stationcode, fueltype, last_updated_at AS set_at, max(price_cents_per_litre) AS price,
                 lead(last_updated_at) OVER (PARTITION BY stationcode, fueltype ORDER BY last_updated_at) AS until
          FROM stg_prices WHERE last_updated_at IS NOT NULL AND price_cents_per_litre IS NOT NULL
          GROUP BY stationcode, fueltype, last_updated_at), polls
),
days AS (SELECT CAST(unnest(generate_series(CAST(low AS DATE) - 1, CAST(high AS DATE) + 1, INTERVAL 1 DAY)) AS DATE)
             AS report_date FROM polls),
parts AS (
    SELECT report_date, suburb, fueltype, stationcode, CAST(price AS DOUBLE) AS price,
           epoch_us(least(ends, timezone('Australia/Sydney', CAST(report_date + 1 AS TIMESTAMP))))
           - epoch_us(greatest(begins, timezone('Australia/Sydney', CAST(report_date AS TIMESTAMP)))) AS micros
    FROM held JOIN stg_stations USING (stationcode), days
    WHERE ends > begins
)""", """
SELECT report_date, suburb, fueltype, sum(price * micros) / sum(micros) AS avg_price_cents_per_litre,
       sum(micros) / 3600000000.0 AS station_hours, count(DISTINCT stationcode) AS station_count
FROM parts WHERE micros > 0
GROUP BY report_date, suburb, fueltype""")

# The daily mart as of every landing date, each built from all writes up to then.
DAILY_PRICE_REVISIONS = f"""
WITH landings AS (SELECT DISTINCT CAST(timezone('UTC', polled_at) AS DATE) AS known_on FROM fuel_prices),
{STAGED.strip().replace(
    "SELECT * FROM fuel_prices", "SELECT * FROM fuel_prices JOIN landings ON CAST(timezone('UTC', polled_at) AS DATE) <= known_on"
).replace("PARTITION BY stationcode, fueltype, lastupdated", "PARTITION BY known_on, stationcode, fueltype, lastupdated"
).replace("SELECT CAST(stationcode AS VARCHAR)", "SELECT known_on, CAST(stationcode AS VARCHAR)")},
closing AS (
    SELECT known_on, stationcode, fueltype, {sydney_date('last_updated_at')} AS report_date,
           arg_max(price_cents_per_litre, (last_updated_at, price_cents_per_litre)) AS price
    FROM stg_prices WHERE last_updated_at IS NOT NULL AND price_cents_per_litre IS NOT NULL
    GROUP BY ALL
),
known AS (
    SELECT known_on, report_date, suburb, fueltype,
           {from_units(mean_units('sum(' + units('price') + ')', 'count(*)'))} AS avg_price, count(*) AS station_count
    FROM closing JOIN stg_stations USING (stationcode) GROUP BY known_on, report_date, suburb, fueltype
),
states AS (
    SELECT l.known_on, g.report_date, g.suburb, g.fueltype, k.avg_price, coalesce(k.station_count, 0) AS station_count
    FROM landings l CROSS JOIN (SELECT DISTINCT report_date, suburb, fueltype FROM known) g
    LEFT JOIN known k ON k.known_on = l.known_on AND k.report_date = g.report_date AND k.fueltype = g.fueltype
        AND k.suburb IS NOT DISTINCT FROM g.suburb
),
changed AS (
    SELECT * FROM states
    WINDOW w AS (PARTITION BY report_date, suburb, fueltype ORDER BY known_on)
    QUALIFY avg_price IS DISTINCT FROM lag(avg_price) OVER w OR station_count <> coalesce(lag(station_count) OVER w, 0)
)
SELECT report_date, suburb, fueltype, known_on,
       row_number() OVER (PARTITION BY report_date, suburb, fueltype ORDER BY known_on) - 1 AS revision,
       avg_price AS avg_price_cents_per_litre, station_count
FROM changed
"""


BY_NAME = {
    "stage_prices": STAGE_PRICES,
    "stage_stations": STAGE_STATIONS,
    "upsert_price_log": UPSERT_PRICE_LOG,
    "upsert_station_log": UPSERT_STATION_LOG,
    "compact_price_history": UPSERT_PRICE_LOG,
    "latest_price_by_station": LATEST_PRICE_BY_STATION,
    "closing_price_by_station_day": CLOSING_PRICE_BY_STATION_DAY,
    "daily_price_by_suburb": DAILY_PRICE_BY_SUBURB,
    "backfill_partitioned_marts": DAILY_PRICE_BY_SUBURB,
    "price_cycle_by_suburb": PRICE_CYCLE_BY_SUBURB,
    "data_quality_report": DATA_QUALITY_REPORT,
    "null_price_violations": NULL_PRICE_VIOLATIONS,
    "duplicate_station_codes": DUPLICATE_STATION_CODES,
    "unexpected_fuel_types": UNEXPECTED_FUEL_TYPES,
    "unexpected_states": UNEXPECTED_STATES,
    "duplicate_grain_rows": DUPLICATE_GRAIN_ROWS,
    "out_of_range_prices": OUT_OF_RANGE_PRICES,
    "out_of_range_daily_averages": OUT_OF_RANGE_DAILY_AVERAGES,
    "empty_mart_check": EMPTY_MART_CHECK,
    "address_parse_failures": ADDRESS_PARSE_FAILURES,
    "unknown_station_prices": UNKNOWN_STATION_PRICES,
    "station_location_checks": STATION_LOCATION_CHECKS,
    "cheapest_station_by_suburb": CHEAPEST_STATION_BY_SUBURB,
    "price_change_events": PRICE_CHANGE_EVENTS,
    "matched_price_index_by_suburb": MATCHED_PRICE_INDEX_BY_SUBURB,
    "time_weighted_price_by_suburb": TIME_WEIGHTED_PRICE_BY_SUBURB,
    "daily_price_revisions": DAILY_PRICE_REVISIONS,
    "price_hold_durations": PRICE_HOLD_DURATIONS,
    "station_premium_vs_suburb": STATION_PREMIUM_VS_SUBURB,
    "premium_grade_spread": PREMIUM_GRADE_SPREAD,
    "brand_daily_average": BRAND_DAILY_AVERAGE,
    "state_daily_average": STATE_DAILY_AVERAGE,
    "weekday_price_pattern": WEEKDAY_PRICE_PATTERN,
    "stale_latest_prices": STALE_LATEST_PRICES,
    "silent_stations": SILENT_STATIONS,
    "late_arriving_prices": LATE_ARRIVING_PRICES,
    "price_corrections": PRICE_CORRECTIONS,
    "station_attribute_history": STATION_ATTRIBUTE_HISTORY,
    "top_daily_movers": TOP_DAILY_MOVERS,
    "suburb_station_coverage": SUBURB_STATION_COVERAGE,
    "ev_price_summary": EV_PRICE_SUMMARY,
    "update_bursts_by_station": UPDATE_BURSTS_BY_STATION,
    "cycle_position": CYCLE_POSITION,
    "cycle_peaks_and_troughs": CYCLE_PEAKS_AND_TROUGHS,
    "calendar_day_rolling_extremes": CALENDAR_DAY_ROLLING_EXTREMES,
    "label_poll_modes": LABEL_POLL_MODES,
    "repeated_landing_detection": REPEATED_LANDING_DETECTION,
    "quarantine_bad_responses": QUARANTINE_BAD_RESPONSES,
}


# Landed responses -----------------------------------------------------------

USABLE = """
usable AS (
    SELECT response_id, feed, polled_at, body FROM landed_responses
    WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
      AND ((feed = 'prices' AND json_type(body, '$.prices') = 'ARRAY')
        OR (feed = 'stations' AND json_type(body, '$.stations.items') = 'ARRAY'))
)"""

PRICE_ELEMENTS = USABLE + """,
price_elements AS (
    SELECT response_id, polled_at, CAST(i AS INTEGER) AS pos,
           json_extract(body, '$.prices[' || i || ']') AS e
    FROM (SELECT *, unnest(range(0, CAST(json_array_length(body, '$.prices') AS BIGINT))) AS i
          FROM usable WHERE feed = 'prices')
),
price_writes AS (
    SELECT response_id, polled_at, pos,
           json_extract_string(e, '$.stationcode') AS stationcode,
           json_extract_string(e, '$.state') AS state,
           json_extract_string(e, '$.fueltype') AS fueltype,
           json_extract_string(e, '$.price') AS price,
           json_extract_string(e, '$.lastupdated') AS lastupdated
    FROM price_elements
)"""

STATION_ELEMENTS = USABLE + """,
station_items AS (
    SELECT response_id, polled_at, CAST(i AS INTEGER) AS pos,
           json_extract(body, '$.stations.items[' || i || ']') AS e
    FROM (SELECT *, unnest(range(0, CAST(json_array_length(body, '$.stations.items') AS BIGINT))) AS i
          FROM usable WHERE feed = 'stations')
),
station_writes AS (
    SELECT response_id, polled_at, pos,
           json_extract_string(e, '$.brandid') AS brandid,
           json_extract_string(e, '$.stationid') AS stationid,
           json_extract_string(e, '$.brand') AS brand,
           json_extract_string(e, '$.code') AS code,
           json_extract_string(e, '$.name') AS name,
           json_extract_string(e, '$.address') AS address,
           json_extract_string(e, '$.state') AS state,
           json_extract_string(e, '$.location') AS location
    FROM station_items
)"""

UNNEST_PRICE_PAYLOADS = _with(PRICE_ELEMENTS, "SELECT * FROM price_writes")
UNNEST_STATION_PAYLOADS = _with(STATION_ELEMENTS, "SELECT * FROM station_writes")

_MODES = """
modes AS (
    SELECT response_id,
           CASE WHEN prev IS NULL OR CAST(timezone('UTC', prev) AS DATE)
                     <> CAST(timezone('UTC', polled_at) AS DATE)
                THEN 'full' ELSE 'delta' END AS mode
    FROM (SELECT *, max(CASE WHEN status = 200 THEN polled_at END) OVER
              (PARTITION BY feed ORDER BY polled_at, response_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
          FROM landed_responses)
)"""

POLL_CONTENT_SUMMARY = _with(PRICE_ELEMENTS + "," + _MODES, f"""
SELECT u.response_id, u.feed, u.polled_at, m.mode,
       CAST(CASE WHEN u.feed = 'prices' THEN json_array_length(u.body, '$.prices')
                 ELSE json_array_length(u.body, '$.stations.items') END AS BIGINT) AS entries,
       n.newest AS newest_price_at
FROM usable u JOIN modes m USING (response_id)
LEFT JOIN (SELECT response_id, max({_parsed_ts('lastupdated')}) AS newest
           FROM price_writes GROUP BY response_id) n USING (response_id)
""")

STREAM_HOURLY_UPDATE_COUNTS = _with(PRICE_ELEMENTS, f"""
SELECT hour_start, fueltype, count(*) AS updates, count(DISTINCT stationcode) AS stations
FROM (SELECT fueltype, stationcode,
             to_timestamp(floor(epoch({_parsed_ts('lastupdated')}) / 3600) * 3600) AS hour_start
      FROM price_writes WHERE {_parsed_ts('lastupdated')} IS NOT NULL)
GROUP BY hour_start, fueltype
""")

_INTEGER_CODE = ("CASE WHEN regexp_full_match(stationcode, '-?[0-9]+') "
                 "THEN try_cast(stationcode AS BIGINT) END")

STREAM_LATEST_PRICE = _with(PRICE_ELEMENTS + f""",
keyed AS (
    SELECT CAST({_INTEGER_CODE} AS VARCHAR) AS code, fueltype, lastupdated,
           CASE WHEN regexp_full_match(p_text, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
                THEN try_cast(p_text AS DECIMAL(18,9)) END AS price_cents_per_litre,
           {_parsed_ts('lastupdated')} AS last_updated_at, polled_at, response_id, pos
    FROM (SELECT *, {STRIP.format(c='price')} AS p_text FROM price_writes)
    WHERE {_INTEGER_CODE} IS NOT NULL AND fueltype IS NOT NULL AND fueltype <> ''
      AND lastupdated IS NOT NULL AND lastupdated <> ''
    QUALIFY row_number() OVER (PARTITION BY CAST({_INTEGER_CODE} AS VARCHAR), fueltype, lastupdated
                               ORDER BY polled_at DESC, response_id DESC, pos DESC) = 1
)""", """
SELECT code AS stationcode, fueltype, price_cents_per_litre, last_updated_at FROM keyed
WHERE last_updated_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY code, fueltype
        ORDER BY last_updated_at DESC, price_cents_per_litre DESC NULLS LAST) = 1
""")

INGESTED = PRICE_ELEMENTS + """,
station_elements_usable AS (SELECT * FROM usable WHERE feed = 'stations'),
station_items AS (
    SELECT response_id, polled_at, CAST(i AS INTEGER) AS pos,
           json_extract(body, '$.stations.items[' || i || ']') AS e
    FROM (SELECT *, unnest(range(0, CAST(json_array_length(body, '$.stations.items') AS BIGINT))) AS i
          FROM station_elements_usable)
),
ingested_prices AS (
    SELECT stationcode, state, fueltype, price, lastupdated, polled_at, pos FROM (
        SELECT stationcode, state, fueltype, price, lastupdated, 0 AS src, polled_at,
               CAST(NULL AS BIGINT) AS response_id, pos FROM fuel_prices
        UNION ALL
        SELECT """ + _INTEGER_CODE + """, state, fueltype, price, lastupdated, 1, polled_at,
               response_id, pos FROM price_writes)
    QUALIFY row_number() OVER (PARTITION BY stationcode, fueltype, lastupdated
            ORDER BY src DESC, polled_at DESC, response_id DESC NULLS LAST, pos DESC) = 1
),
ingested_stations AS (
    SELECT code, brand, name, address, state, location, polled_at, pos FROM (
        SELECT code, brand, name, address, state, location, 0 AS src, polled_at,
               CAST(NULL AS BIGINT) AS response_id, pos FROM fuel_stations
        UNION ALL
        SELECT json_extract_string(e, '$.code'), json_extract_string(e, '$.brand'),
               json_extract_string(e, '$.name'), json_extract_string(e, '$.address'),
               json_extract_string(e, '$.state'), json_extract_string(e, '$.location'),
               1, polled_at, response_id, pos FROM station_items)
    WHERE code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY code
            ORDER BY src DESC, polled_at DESC, response_id DESC NULLS LAST, pos DESC) = 1
)"""

INGEST_LANDED_PRICES = _with(INGESTED, """
SELECT stationcode, state, fueltype, price, lastupdated FROM ingested_prices
""")

INGEST_LANDED_STATIONS = _with(INGESTED, """
SELECT code, brand, name, address, state, location FROM ingested_stations
""")

INCREMENTAL_DAILY_REFRESH = _with(
    INGESTED + "," + MARTS.replace("FROM fuel_prices", "FROM ingested_prices")
                          .replace("FROM fuel_stations", "FROM ingested_stations"),
    "SELECT * FROM daily")


def _plain(col: str) -> str:
    text = f"CAST({col} AS VARCHAR)"
    return (f"coalesce(CASE WHEN contains({text}, '.') THEN regexp_replace(regexp_replace("
            f"{text}, '0+$', ''), '\\.$', '') ELSE {text} END, '')")


def _stamp(col: str) -> str:
    return f"coalesce(strftime(timezone('UTC', {col}), '%Y-%m-%d %H:%M:%S') || '+00:00', '')"


def _text(col: str) -> str:
    return f"coalesce(CAST({col} AS VARCHAR), '')"


EXPORT_CURRENT_BY_STATION = _with(MARTS, f"""
SELECT row_number() OVER (ORDER BY stationcode, fueltype) AS row_number,
       {_text('stationcode')} AS stationcode, {_text('fueltype')} AS fueltype,
       {_plain('price_cents_per_litre')} AS price_cents_per_litre,
       {_stamp('last_updated_at')} AS last_updated_at,
       {_text('station_name')} AS station_name, {_text('brand')} AS brand,
       {_text('address')} AS address, {_text('suburb')} AS suburb,
       {_text('postcode')} AS postcode, {_text('state')} AS state,
       {_text('latitude')} AS latitude, {_text('longitude')} AS longitude
FROM latest
""")

EXPORT_PRICE_CYCLE = _with(MARTS, f"""
SELECT row_number() OVER (ORDER BY report_date, suburb NULLS FIRST, fueltype) AS row_number,
       strftime(report_date, '%Y-%m-%d') AS report_date, {_text('suburb')} AS suburb,
       fueltype,
       {_plain('avg_price_cents_per_litre')} AS avg_price_cents_per_litre,
       {_plain('min_price_cents_per_litre')} AS min_price_cents_per_litre,
       {_plain('max_price_cents_per_litre')} AS max_price_cents_per_litre,
       {_text('station_count')} AS station_count,
       {_plain('day_over_day_change_cents_per_litre')} AS day_over_day_change_cents_per_litre,
       {_plain('day_over_day_pct_change')} AS day_over_day_pct_change,
       {_plain('rolling_7day_min_price_cents_per_litre')} AS rolling_7day_min_price_cents_per_litre,
       {_plain('rolling_7day_max_price_cents_per_litre')} AS rolling_7day_max_price_cents_per_litre,
       {_plain('rolling_14day_min_price_cents_per_litre')} AS rolling_14day_min_price_cents_per_litre,
       {_plain('rolling_14day_max_price_cents_per_litre')} AS rolling_14day_max_price_cents_per_litre
FROM cycle
""")

REFRESH_BUILD_TEST_EXPORT = _with(MARTS + f""",
report AS (
    SELECT CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status
    FROM ({' UNION ALL '.join(_quality_rows())})
),
released AS (SELECT NOT EXISTS (SELECT 1 FROM report WHERE status = 'error') AS ok)""", """
SELECT 'latest_price_by_station' AS artifact, (SELECT count(*) FROM latest) AS row_count, true AS written
UNION ALL SELECT 'daily_price_by_suburb', (SELECT count(*) FROM daily), true
UNION ALL SELECT 'price_cycle_by_suburb', (SELECT count(*) FROM cycle), true
UNION ALL SELECT 'current_by_station', (SELECT count(*) FROM latest), (SELECT ok FROM released)
UNION ALL SELECT 'price_cycle', (SELECT count(*) FROM cycle), (SELECT ok FROM released)
""")

BY_NAME.update({
    "unnest_price_payloads": UNNEST_PRICE_PAYLOADS,
    "unnest_station_payloads": UNNEST_STATION_PAYLOADS,
    "poll_content_summary": POLL_CONTENT_SUMMARY,
    "stream_hourly_update_counts": STREAM_HOURLY_UPDATE_COUNTS,
    "stream_latest_price": STREAM_LATEST_PRICE,
    "ingest_landed_prices": INGEST_LANDED_PRICES,
    "ingest_landed_stations": INGEST_LANDED_STATIONS,
    "incremental_daily_refresh": INCREMENTAL_DAILY_REFRESH,
    "export_current_by_station": EXPORT_CURRENT_BY_STATION,
    "export_price_cycle": EXPORT_PRICE_CYCLE,
    "refresh_build_test_export": REFRESH_BUILD_TEST_EXPORT,
})


# Output instants are returned as naive UTC wall-clock timestamps, the form a
# Spark session in UTC hands back.
TIMESTAMP_COLUMNS = {
    "stage_prices": ["last_updated_at"],
    "upsert_price_log": ["polled_at"],
    "compact_price_history": ["polled_at"],
    "upsert_station_log": ["polled_at"],
    "latest_price_by_station": ["last_updated_at"],
    "closing_price_by_station_day": ["last_updated_at"],
    "null_price_violations": ["last_updated_at"],
    "duplicate_grain_rows": ["last_updated_at"],
    "out_of_range_prices": ["last_updated_at"],
    "unknown_station_prices": ["first_seen", "last_seen"],
    "cheapest_station_by_suburb": ["last_updated_at"],
    "price_change_events": ["last_updated_at"],
    "stale_latest_prices": ["last_updated_at"],
    "silent_stations": ["last_price_at"],
    "late_arriving_prices": ["polled_at"],
    "station_attribute_history": ["valid_from", "valid_to"],
    "update_bursts_by_station": ["burst_start", "burst_end"],
    "label_poll_modes": ["polled_at", "previous_success_at"],
    "quarantine_bad_responses": ["polled_at"],
    "unnest_price_payloads": ["polled_at"],
    "unnest_station_payloads": ["polled_at"],
    "poll_content_summary": ["polled_at", "newest_price_at"],
    "stream_hourly_update_counts": ["hour_start"],
    "stream_latest_price": ["last_updated_at"],
}


def _naive_utc(sql: str, columns: list[str]) -> str:
    replaced = ", ".join(f"timezone('UTC', {c}) AS {c}" for c in columns)
    return f"SELECT * REPLACE ({replaced}) FROM (\n{sql.strip()}\n)\n"


BY_NAME = {name: (_naive_utc(sql, TIMESTAMP_COLUMNS[name]) if name in TIMESTAMP_COLUMNS else sql)
           for name, sql in BY_NAME.items()}
