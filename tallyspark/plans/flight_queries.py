"""Flight queries over a folder of tables, each a function of (spark, tables_dir).

Every query reads ``flight_records`` (and the small ``airports`` or
``carriers`` lists where named) from ``tables_dir`` and returns a lazy
DataFrame. The SQL constants state the same results for DuckDB over the same
tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import flight_quality as fq
from tallyspark.operators import flight_stats as fs
from tallyspark.operators import flights as fl
from tallyspark.operators import network as nw
from tallyspark.plans import classifier as clf
from tallyspark.operators import reports as rp
from tallyspark.operators import warehouse as wh
from tallyspark.plans import flight_reports as fr
from tallyspark.plans import progressive as pg
from tallyspark.sources.tables import airports, carriers, flight_records


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flight_records(spark, tables_dir)


def flag_on_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fl.flag_on_time(_records(spark, tables_dir))


def on_time_rate_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fl.on_time_rate_by_carrier(_records(spark, tables_dir))


def taxi_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fl.taxi_legs(_records(spark, tables_dir))


def avg_taxi_by_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fl.avg_taxi_by_airport(_records(spark, tables_dir))


def zero_taxi_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fl.zero_taxi_airports(_records(spark, tables_dir))


def cancelled_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fl.cancelled_flights(_records(spark, tables_dir))


def cancellations_by_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fl.cancellations_by_code(_records(spark, tables_dir))


def most_common_cancellation_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tallyspark.operators.ranking import most_common

    return most_common(fl.cancellations_by_code(_records(spark, tables_dir)), "cancellation_code", "n_cancelled")


def decode_cancellation_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fl.decode_cancellation_reason(fl.cancellations_by_code(_records(spark, tables_dir)))


def top_bottom_carriers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.top_bottom_carriers(fl.on_time_rate_by_carrier(_records(spark, tables_dir)))


def top_bottom_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.top_bottom_airports(fl.avg_taxi_by_airport(_records(spark, tables_dir)))


def on_time_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.on_time_report(_records(spark, tables_dir))


def taxi_time_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.taxi_time_report(_records(spark, tables_dir))


def cancellation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.cancellation_report(_records(spark, tables_dir))


def flight_workflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.flight_reports(_records(spark, tables_dir))


def flight_analysis_for_years(spark: SparkSession, tables_dir: str, first_year: int = 1995, last_year: int = 2001) -> DataFrame:
    return fr.flight_reports_for_years(_records(spark, tables_dir), first_year, last_year)


def yearly_flight_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.yearly_flight_reports(_records(spark, tables_dir))


def progressive_on_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pg.progressive_on_time(_records(spark, tables_dir))


def progressive_taxi_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pg.progressive_taxi_time(_records(spark, tables_dir))


def progressive_cancellations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pg.progressive_cancellations(_records(spark, tables_dir))


def progressive_flight_workflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pg.progressive_flight_reports(_records(spark, tables_dir))



def clean_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fq.clean_flights(_records(spark, tables_dir))


def flight_record_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fq.validate_flights(_records(spark, tables_dir))


def flight_current_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fq.merge_current_lines(_records(spark, tables_dir))


# Fields the three reports read; merging only these keeps the merged rows narrow.
REPORT_FIELDS = [
    "source_file", "line_no", "loaded_at", "year", "unique_carrier", "arr_delay", "origin", "dest",
    "taxi_in", "taxi_out", "cancelled", "cancellation_code",
]


def flight_reports_on_current_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = fq.merge_current_lines(_records(spark, tables_dir).select(*REPORT_FIELDS))
    return fr.flight_reports(current)


def duplicate_flight_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fq.delivery_duplicates(_records(spark, tables_dir))


def late_loaded_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fq.late_loaded_flights(_records(spark, tables_dir))


def load_flights_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fq.load_counts_by_year(_records(spark, tables_dir))


def flight_warehouse_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current typed flights with their date, carrier name and airport states."""
    return wh.flight_warehouse(_records(spark, tables_dir), carriers(spark, tables_dir), airports(spark, tables_dir))


def on_time_rate_by_carrier_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fs.on_time_rate_by_carrier_year(_records(spark, tables_dir))


def on_time_rollup_carrier_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fs.on_time_rollup_carrier_year(_records(spark, tables_dir))


def on_time_trend_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fs.on_time_trend_by_carrier(fs.on_time_rate_by_carrier_year(_records(spark, tables_dir)))


def on_time_rate_by_carrier_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fs.on_time_rate_by_carrier_month(_records(spark, tables_dir))


def on_time_rate_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fs.on_time_rate_by_route(_records(spark, tables_dir))


def on_time_by_departure_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fs.on_time_by_departure_hour(_records(spark, tables_dir))


def taxi_time_by_airport_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fs.taxi_time_by_airport_year(_records(spark, tables_dir))


def taxi_in_out_by_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fs.taxi_in_out_by_airport(_records(spark, tables_dir))


def cancellation_rate_by_carrier_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fs.cancellation_rate_by_carrier_year(_records(spark, tables_dir))


def cancellations_by_code_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fs.cancellations_by_code_year(_records(spark, tables_dir))


def delay_cause_minutes_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fs.delay_cause_minutes_by_carrier(_records(spark, tables_dir))


def airport_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fs.airport_traffic(_records(spark, tables_dir))


def busiest_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fs.busiest_routes(_records(spark, tables_dir))


def carrier_market_share_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fs.carrier_market_share_by_year(_records(spark, tables_dir))


def taxi_time_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fs.taxi_time_by_state(_records(spark, tables_dir), airports(spark, tables_dir))


def carrier_on_time_named(spark: SparkSession, tables_dir: str) -> DataFrame:
    rates = fl.on_time_rate_by_carrier(_records(spark, tables_dir))
    return fs.carrier_on_time_named(rates, carriers(spark, tables_dir))


def approx_taxi_percentiles_by_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fs.approx_taxi_percentiles_by_airport(_records(spark, tables_dir))


def approx_arr_delay_quantiles_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fs.approx_arr_delay_quantiles_by_carrier(_records(spark, tables_dir))


def approx_distinct_tail_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fs.approx_distinct_tail_numbers(_records(spark, tables_dir))



def airport_route_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nw.airport_route_rank(_records(spark, tables_dir))


def on_time_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clf.on_time_classifier(_records(spark, tables_dir))



def taxi_time_trend_by_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fs.taxi_time_trend_by_airport(fs.taxi_time_by_airport_year(_records(spark, tables_dir)))


def cancellations_by_code_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fs.cancellations_by_code_month(_records(spark, tables_dir))


def on_time_rate_by_route_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fs.on_time_rate_by_route_year(_records(spark, tables_dir))


# DuckDB SQL stating the same results over the same tables (views named after them).

# A numeric field as an int, null when missing or unreadable.
_ARR_DELAY_SQL = "CASE WHEN regexp_full_match(arr_delay, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(arr_delay) AS INTEGER) END"

ON_TIME_RATE_BY_CARRIER_SQL = f"""
WITH r AS (
  SELECT unique_carrier AS carrier, {_ARR_DELAY_SQL} AS d
  FROM flight_records WHERE year <> 'Year')
SELECT carrier,
       CAST(count(*) FILTER (WHERE d <= 10) AS BIGINT) AS n_on_time,
       CAST(count(*) AS BIGINT) AS n_flights,
       count(*) FILTER (WHERE d <= 10) / count(*) AS on_time_rate
FROM r WHERE d IS NOT NULL AND carrier IS NOT NULL
GROUP BY carrier
"""

AVG_TAXI_BY_AIRPORT_SQL = """
WITH r AS (
  SELECT origin, dest,
         CASE WHEN regexp_full_match(taxi_in, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(taxi_in) AS INTEGER) END AS ti,
         CASE WHEN regexp_full_match(taxi_out, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(taxi_out) AS INTEGER) END AS tou,
         (taxi_in IS NULL OR taxi_in = 'NA' OR trim(taxi_in) = '') AS mi,
         (taxi_out IS NULL OR taxi_out = 'NA' OR trim(taxi_out) = '') AS mo
  FROM flight_records WHERE year <> 'Year'),
ok AS (SELECT * FROM r WHERE (mi OR ti IS NOT NULL) AND (mo OR tou IS NOT NULL)),
legs AS (
  SELECT origin AS airport, tou AS minutes FROM ok WHERE tou IS NOT NULL AND origin IS NOT NULL
  UNION ALL
  SELECT dest AS airport, ti AS minutes FROM ok WHERE ti IS NOT NULL AND dest IS NOT NULL)
SELECT airport, CAST(sum(minutes) AS BIGINT) AS total_minutes, CAST(count(*) AS BIGINT) AS n_legs,
       CAST(sum(minutes) AS DOUBLE) / count(*) AS avg_taxi
FROM legs GROUP BY airport
"""

CANCELLATIONS_BY_CODE_SQL = r"""
SELECT cancellation_code, CAST(count(*) AS BIGINT) AS n_cancelled
FROM flight_records
WHERE year <> 'Year' AND cancelled = '1' AND cancellation_code IS NOT NULL
  AND cancellation_code <> 'NA' AND regexp_matches(cancellation_code, '[^\x00-\x20]')
GROUP BY cancellation_code
"""

MOST_COMMON_CANCELLATION_CODE_SQL = f"""
SELECT cancellation_code, n_cancelled FROM ({CANCELLATIONS_BY_CODE_SQL})
ORDER BY n_cancelled DESC, cancellation_code ASC LIMIT 1
"""

TOP_BOTTOM_CARRIERS_SQL = f"""
WITH rates AS ({ON_TIME_RATE_BY_CARRIER_SQL})
SELECT * FROM (
  SELECT 'highest' AS section,
         CAST(row_number() OVER (ORDER BY on_time_rate DESC, carrier ASC) AS INTEGER) AS position,
         carrier, on_time_rate FROM rates)
WHERE position <= 3
UNION ALL
SELECT * FROM (
  SELECT 'lowest' AS section,
         CAST(row_number() OVER (ORDER BY on_time_rate ASC, carrier DESC) AS INTEGER) AS position,
         carrier, on_time_rate FROM rates)
WHERE position <= 3
"""

ON_TIME_REPORT_SQL = f"""
WITH tb AS ({TOP_BOTTOM_CARRIERS_SQL}),
lines AS (
  SELECT 0 AS o, 0 AS p, 'highest' AS key, '' AS value WHERE EXISTS (SELECT 1 FROM tb)
  UNION ALL
  SELECT 1, position, carrier, CAST(on_time_rate AS VARCHAR) FROM tb WHERE section = 'highest'
  UNION ALL
  SELECT 2, 0, 'lowest', '' WHERE EXISTS (SELECT 1 FROM tb)
  UNION ALL
  SELECT 3, position, carrier, CAST(on_time_rate AS VARCHAR) FROM tb WHERE section = 'lowest'
  UNION ALL
  SELECT 0, 0, 'There is no value can be used, so no output.', '' WHERE NOT EXISTS (SELECT 1 FROM tb))
SELECT CAST(row_number() OVER (ORDER BY o, p) AS INTEGER) AS line_no, key, value FROM lines
"""

CANCELLATION_REPORT_SQL = f"""
WITH best AS ({MOST_COMMON_CANCELLATION_CODE_SQL}),
one AS (SELECT 1 AS line_no)
SELECT 1 AS line_no,
       CASE WHEN b.cancellation_code IN ('A', 'B', 'C', 'D')
            THEN 'Cancellation Code is ' || b.cancellation_code || ': ' ||
                 CASE b.cancellation_code WHEN 'A' THEN 'carrier' WHEN 'B' THEN 'weather'
                                          WHEN 'C' THEN 'NAS' ELSE 'security' END
            ELSE 'There is no the most common reason for flight cancellations.' END AS key,
       CASE WHEN b.cancellation_code IN ('A', 'B', 'C', 'D')
            THEN 'The count is: ' || CAST(b.n_cancelled AS VARCHAR) ELSE '' END AS value
FROM one LEFT JOIN best b ON TRUE
"""


def _int_sql(col: str) -> str:
    """DuckDB text for a numeric field as an int (null when missing or unreadable)."""
    return f"CASE WHEN regexp_full_match({col}, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim({col}) AS INTEGER) END"


def _missing_sql(col: str) -> str:
    return f"({col} IS NULL OR {col} = 'NA' OR trim({col}) = '')"


def _ok_sql(col: str) -> str:
    return f"({_missing_sql(col)} OR ({_int_sql(col)}) IS NOT NULL)"


FLAG_ON_TIME_SQL = f"""
SELECT unique_carrier AS carrier, CAST(({_ARR_DELAY_SQL}) <= 10 AS INTEGER) AS on_time
FROM flight_records
WHERE year <> 'Year' AND ({_ARR_DELAY_SQL}) IS NOT NULL AND unique_carrier IS NOT NULL
"""

TAXI_LEGS_SQL = f"""
WITH ok AS (
  SELECT origin, dest, {_int_sql('taxi_out')} AS tou, {_int_sql('taxi_in')} AS ti
  FROM flight_records WHERE year <> 'Year' AND {_ok_sql('taxi_in')} AND {_ok_sql('taxi_out')})
SELECT origin AS airport, 'out' AS leg, tou AS minutes FROM ok WHERE tou IS NOT NULL AND origin IS NOT NULL
UNION ALL
SELECT dest, 'in', ti FROM ok WHERE ti IS NOT NULL AND dest IS NOT NULL
"""

ZERO_TAXI_AIRPORTS_SQL = f"""
SELECT airport, CAST(count(*) AS BIGINT) AS n_legs FROM ({TAXI_LEGS_SQL})
GROUP BY airport HAVING min(minutes) = 0 AND max(minutes) = 0
"""

CANCELLED_FLIGHTS_SQL = r"""
SELECT source_file, line_no, loaded_at, year, unique_carrier, origin, cancellation_code
FROM flight_records
WHERE year <> 'Year' AND cancelled = '1' AND cancellation_code IS NOT NULL
  AND cancellation_code <> 'NA' AND regexp_matches(cancellation_code, '[^\x00-\x20]')
"""

DECODE_CANCELLATION_REASON_SQL = f"""
SELECT cancellation_code,
       CASE cancellation_code WHEN 'A' THEN 'carrier' WHEN 'B' THEN 'weather' WHEN 'C' THEN 'NAS'
                              WHEN 'D' THEN 'security' END AS reason,
       n_cancelled
FROM ({CANCELLATIONS_BY_CODE_SQL})
"""

TOP_BOTTOM_AIRPORTS_SQL = f"""
WITH m AS ({AVG_TAXI_BY_AIRPORT_SQL}), nz AS (SELECT * FROM m WHERE total_minutes <> 0)
SELECT * FROM (
  SELECT 'highest' AS section,
         CAST(row_number() OVER (ORDER BY avg_taxi DESC, airport ASC) AS INTEGER) AS position, airport, avg_taxi
  FROM nz) WHERE position <= 3
UNION ALL
SELECT * FROM (
  SELECT 'lowest' AS section,
         CAST(row_number() OVER (ORDER BY avg_taxi ASC, airport DESC) AS INTEGER) AS position, airport, avg_taxi
  FROM nz) WHERE position <= 3
UNION ALL
SELECT 'zero data', CAST(row_number() OVER (ORDER BY airport) AS INTEGER), airport, avg_taxi
FROM m WHERE total_minutes = 0
"""

DUPLICATE_FLIGHT_LINES_SQL = """
SELECT source_file, line_no, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT loaded_at) AS BIGINT) AS versions,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM flight_records GROUP BY source_file, line_no HAVING count(*) > 1
"""

FLIGHT_CURRENT_ROWS_SQL = """
SELECT DISTINCT * FROM flight_records
QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY source_file, line_no)
"""

_NUMERIC = [
    "year", "month", "day_of_month", "day_of_week", "dep_time", "crs_dep_time", "arr_time", "crs_arr_time",
    "flight_num", "actual_elapsed_time", "crs_elapsed_time", "air_time", "arr_delay", "dep_delay", "distance",
    "taxi_in", "taxi_out", "cancelled", "diverted", "carrier_delay", "weather_delay", "nas_delay",
    "security_delay", "late_aircraft_delay",
]

FLIGHT_RECORD_VALIDATION_SQL = (
    "WITH b AS (SELECT source_file, line_no, loaded_at, CASE "
    + " ".join(f"WHEN NOT {_ok_sql(f)} THEN '{f}'" for f in _NUMERIC)
    + " END AS bad_column, CASE "
    + " ".join(f"WHEN NOT {_ok_sql(f)} THEN {f}" for f in _NUMERIC)
    + " END AS bad_value FROM flight_records WHERE year <> 'Year') "
    + "SELECT * FROM b WHERE bad_column IS NOT NULL"
)

LOAD_FLIGHTS_BY_YEAR_SQL = (
    "SELECT y AS year, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n_loaded, "
    "CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS n_rejected FROM ("
    f"SELECT {_int_sql('year')} AS y, ("
    + " AND ".join(_ok_sql(f) for f in _NUMERIC)
    + ") AS ok FROM flight_records WHERE year <> 'Year') GROUP BY y"
)

ON_TIME_RATE_BY_CARRIER_YEAR_SQL = f"""
WITH r AS (
  SELECT {_int_sql('year')} AS y, unique_carrier AS carrier, {_ARR_DELAY_SQL} AS d
  FROM flight_records WHERE year <> 'Year' AND {_ok_sql('year')})
SELECT y AS year, carrier, CAST(count(*) FILTER (WHERE d <= 10) AS BIGINT) AS n_on_time,
       CAST(count(*) AS BIGINT) AS n_flights, count(*) FILTER (WHERE d <= 10) / count(*) AS on_time_rate
FROM r WHERE y IS NOT NULL AND d IS NOT NULL AND carrier IS NOT NULL GROUP BY y, carrier
"""

ON_TIME_BY_DEPARTURE_HOUR_SQL = f"""
WITH r AS (
  SELECT {_int_sql('crs_dep_time')} AS t, {_ARR_DELAY_SQL} AS d FROM flight_records
  WHERE year <> 'Year')
SELECT CAST(CASE WHEN t // 100 = 24 THEN 0 ELSE t // 100 END AS INTEGER) AS dep_hour,
       CAST(count(*) AS BIGINT) AS n_flights, CAST(count(*) FILTER (WHERE d <= 10) AS BIGINT) AS n_on_time,
       count(*) FILTER (WHERE d <= 10) / count(*) AS on_time_rate
FROM r WHERE t IS NOT NULL AND d IS NOT NULL GROUP BY 1
"""

AIRPORT_TRAFFIC_SQL = """
WITH r AS (SELECT origin, dest, cancelled FROM flight_records WHERE year <> 'Year'),
e AS (
  SELECT origin AS airport, 1 AS dep, 0 AS arr, CASE WHEN cancelled = '1' THEN 1 ELSE 0 END AS cdep FROM r WHERE origin IS NOT NULL
  UNION ALL SELECT dest, 0, 1, 0 FROM r WHERE dest IS NOT NULL)
SELECT airport, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(sum(cdep) AS BIGINT) AS cancelled_departures
FROM e GROUP BY airport
"""

BUSIEST_ROUTES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, origin, dest) AS INTEGER) AS position,
       origin, dest, CAST(count(*) AS BIGINT) AS n_flights
FROM flight_records WHERE year <> 'Year' AND origin IS NOT NULL AND dest IS NOT NULL
GROUP BY origin, dest ORDER BY position LIMIT 10
"""

CANCELLATION_RATE_BY_CARRIER_YEAR_SQL = f"""
SELECT {_int_sql('year')} AS year, unique_carrier AS carrier, CAST(count(*) AS BIGINT) AS n_flights,
       CAST(count(*) FILTER (WHERE cancelled = '1') AS BIGINT) AS n_cancelled,
       count(*) FILTER (WHERE cancelled = '1') / count(*) AS cancel_rate
FROM flight_records
WHERE year <> 'Year' AND ({_int_sql('year')}) IS NOT NULL AND unique_carrier IS NOT NULL
GROUP BY 1, 2
"""

CANCELLATIONS_BY_CODE_YEAR_SQL = f"""
WITH c AS (
  SELECT {_int_sql('year')} AS year, cancellation_code, CAST(count(*) AS BIGINT) AS n_cancelled
  FROM ({CANCELLED_FLIGHTS_SQL}) WHERE ({_int_sql('year')}) IS NOT NULL GROUP BY 1, 2)
SELECT year, cancellation_code, n_cancelled, n_cancelled / sum(n_cancelled) OVER (PARTITION BY year) AS share FROM c
"""

CARRIER_MARKET_SHARE_BY_YEAR_SQL = f"""
WITH g AS (
  SELECT {_int_sql('year')} AS year, unique_carrier AS carrier, count(*) AS n
  FROM flight_records WHERE year <> 'Year' AND ({_int_sql('year')}) IS NOT NULL GROUP BY 1, 2),
t AS (SELECT year, carrier, n, n / sum(n) OVER (PARTITION BY year) AS share FROM g)
SELECT year, carrier, CAST(n AS BIGINT) AS n_flights, share,
       CAST(rank() OVER (PARTITION BY year ORDER BY n DESC) AS INTEGER) AS rank
FROM t WHERE carrier IS NOT NULL
"""

TAXI_IN_OUT_BY_AIRPORT_SQL = f"""
SELECT airport, CAST(count(*) FILTER (WHERE leg = 'out') AS BIGINT) AS n_out,
       avg(minutes) FILTER (WHERE leg = 'out') AS avg_taxi_out,
       CAST(count(*) FILTER (WHERE leg = 'in') AS BIGINT) AS n_in,
       avg(minutes) FILTER (WHERE leg = 'in') AS avg_taxi_in
FROM ({TAXI_LEGS_SQL}) GROUP BY airport
"""

TAXI_TIME_BY_STATE_SQL = f"""
SELECT a.state, CAST(count(DISTINCT l.airport) AS BIGINT) AS n_airports, CAST(count(*) AS BIGINT) AS n_legs,
       CAST(sum(l.minutes) AS DOUBLE) / count(*) AS avg_taxi
FROM ({TAXI_LEGS_SQL}) l LEFT JOIN airports a ON l.airport = a.iata
GROUP BY a.state
"""

CARRIER_ON_TIME_NAMED_SQL = f"""
SELECT r.carrier, c.description, r.n_flights, r.on_time_rate
FROM ({ON_TIME_RATE_BY_CARRIER_SQL}) r LEFT JOIN carriers c ON r.carrier = c.code
"""

DELAY_CAUSE_MINUTES_BY_CARRIER_SQL = (
    "WITH r AS (SELECT unique_carrier AS carrier, "
    + ", ".join(f"{_int_sql(c)} AS {c}" for c in ["carrier_delay", "weather_delay", "nas_delay", "security_delay", "late_aircraft_delay"])
    + " FROM flight_records WHERE year <> 'Year' AND unique_carrier IS NOT NULL AND "
    + " AND ".join(_ok_sql(c) for c in ["carrier_delay", "weather_delay", "nas_delay", "security_delay", "late_aircraft_delay"])
    + ") SELECT carrier, CAST(count(*) FILTER (WHERE "
    + " OR ".join(f"{c} IS NOT NULL" for c in ["carrier_delay", "weather_delay", "nas_delay", "security_delay", "late_aircraft_delay"])
    + ") AS BIGINT) AS n_with_causes, "
    + ", ".join(
        f"CAST(coalesce(sum({c}), 0) AS BIGINT) AS {o}"
        for c, o in [("carrier_delay", "carrier_minutes"), ("weather_delay", "weather_minutes"), ("nas_delay", "nas_minutes"),
                     ("security_delay", "security_minutes"), ("late_aircraft_delay", "late_aircraft_minutes")]
    )
    + " FROM r GROUP BY carrier"
)

LATE_LOADED_FLIGHTS_SQL = f"""
WITH d AS (
  SELECT TRY_CAST(({_int_sql('year')}) || '-' || ({_int_sql('month')}) || '-' || ({_int_sql('day_of_month')}) AS DATE) AS fd,
         CAST(loaded_at AS DATE) AS ld
  FROM flight_records WHERE year <> 'Year'
    AND ({_int_sql('year')}) BETWEEN 1 AND 9999 AND ({_int_sql('month')}) BETWEEN 1 AND 12
    AND ({_int_sql('day_of_month')}) BETWEEN 1 AND 31)
SELECT CAST(year(fd) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE ld - fd > 90) AS BIGINT) AS n_late, CAST(max(ld - fd) AS INTEGER) AS max_lag_days
FROM d WHERE fd IS NOT NULL GROUP BY 1
"""

TAXI_TIME_TREND_BY_AIRPORT_SQL = f"""
WITH ok AS (
  SELECT {_int_sql('year')} AS y, origin, dest, {_int_sql('taxi_out')} AS tou, {_int_sql('taxi_in')} AS ti
  FROM flight_records WHERE year <> 'Year' AND {_ok_sql('taxi_in')} AND {_ok_sql('taxi_out')}),
legs AS (
  SELECT y, origin AS airport, tou AS minutes FROM ok WHERE tou IS NOT NULL AND origin IS NOT NULL
  UNION ALL
  SELECT y, dest, ti FROM ok WHERE ti IS NOT NULL AND dest IS NOT NULL),
yr AS (
  SELECT y AS year, airport, CAST(sum(minutes) AS DOUBLE) / count(*) AS avg_taxi
  FROM legs WHERE y IS NOT NULL GROUP BY 1, 2)
SELECT airport, year, avg_taxi, lag(year) OVER (PARTITION BY airport ORDER BY year) AS prev_year,
       avg_taxi - lag(avg_taxi) OVER (PARTITION BY airport ORDER BY year) AS taxi_change
FROM yr
"""

CANCELLATIONS_BY_CODE_MONTH_SQL = f"""
SELECT {_int_sql('month')} AS month, cancellation_code, CAST(count(*) AS BIGINT) AS n_cancelled
FROM flight_records
WHERE year <> 'Year' AND cancelled = '1' AND cancellation_code IS NOT NULL AND cancellation_code <> 'NA'
  AND regexp_matches(cancellation_code, '[^\\x00-\\x20]') AND ({_int_sql('month')}) IS NOT NULL
GROUP BY 1, 2
"""

ON_TIME_RATE_BY_ROUTE_YEAR_SQL = f"""
WITH r AS (
  SELECT {_int_sql('year')} AS y, origin, dest, {_ARR_DELAY_SQL} AS d FROM flight_records
  WHERE year <> 'Year' AND {_ok_sql('year')} AND unique_carrier IS NOT NULL)
SELECT y AS year, origin, dest, CAST(count(*) AS BIGINT) AS n_flights,
       CAST(count(*) FILTER (WHERE d <= 10) AS BIGINT) AS n_on_time,
       count(*) FILTER (WHERE d <= 10) / count(*) AS on_time_rate
FROM r WHERE y IS NOT NULL AND d IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
GROUP BY 1, 2, 3
"""

_FIELDS = [
    "year", "month", "day_of_month", "day_of_week", "dep_time", "crs_dep_time", "arr_time", "crs_arr_time",
    "unique_carrier", "flight_num", "tail_num", "actual_elapsed_time", "crs_elapsed_time", "air_time",
    "arr_delay", "dep_delay", "origin", "dest", "distance", "taxi_in", "taxi_out", "cancelled",
    "cancellation_code", "diverted", "carrier_delay", "weather_delay", "nas_delay", "security_delay",
    "late_aircraft_delay",
]

CLEAN_FLIGHTS_SQL = (
    "SELECT source_file, line_no, loaded_at, "
    + ", ".join(
        f"{_int_sql(f)} AS {f}" if f in _NUMERIC else f"CASE WHEN {f} = 'NA' THEN NULL ELSE {f} END AS {f}"
        for f in _FIELDS
    )
    + " FROM flight_records WHERE year <> 'Year' AND "
    + " AND ".join(_ok_sql(f) for f in _NUMERIC)
)

FLIGHT_WAREHOUSE_LOAD_SQL = f"""
WITH current_rows AS ({FLIGHT_CURRENT_ROWS_SQL}),
c AS ({CLEAN_FLIGHTS_SQL.replace("flight_records", "current_rows")}),
names AS (
  SELECT code, description, regexp_extract(description, '[(]([0-9]{{4}}) - ([0-9]{{4}})?[)]$', ['first', 'last']) AS years
  FROM carriers)
SELECT c.*, TRY_CAST(printf('%04d-%02d-%02d', c.year, c.month, c.day_of_month) AS DATE) AS flight_date,
       (SELECT min(description) FROM names WHERE code = c.unique_carrier AND c.year IS NOT NULL
          AND (years.first = '' OR c.year >= CAST(years.first AS INTEGER))
          AND (years.last = '' OR c.year <= CAST(years.last AS INTEGER))) AS carrier_name,
       o.state AS origin_state, d.state AS dest_state
FROM c LEFT JOIN airports o ON c.origin = o.iata LEFT JOIN airports d ON c.dest = d.iata
"""
