"""Analytic jobs over the stored flight table.

Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame.  The SQL
constants restate exact results over a view named ``ontime_flights`` for
independent checking; approximate jobs have no statement because more than
one answer is right.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolag.operators import delay_cube as cube
from aerolag.operators import models, network, quality, quantiles, summaries, timelines
from aerolag.session import scratch_path
from aerolag.sources.tables import read_flights


def _job(op):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return op(read_flights(spark, tables_dir))
    run.__name__ = op.__name__
    run.__qualname__ = op.__name__
    run.__doc__ = f"Run ``{op.__module__}.{op.__name__}`` on the ``ontime_flights`` table of ``tables_dir``."
    return run


carrier_delay_scorecard = _job(summaries.carrier_delay_scorecard)
on_time_arrival_share_by_carrier = _job(summaries.on_time_arrival_share_by_carrier)
cancellation_rate_by_origin_month = _job(summaries.cancellation_rate_by_origin_month)
delay_by_departure_hour = _job(summaries.delay_by_departure_hour)
route_monthly_delay_trend = _job(summaries.route_monthly_delay_trend)
busiest_routes_by_year = _job(summaries.busiest_routes_by_year)
airport_daily_traffic = _job(summaries.airport_daily_traffic)
carrier_route_share = _job(summaries.carrier_route_share)
route_network_degree = _job(summaries.route_network_degree)
carrier_year_over_year_delay = _job(summaries.carrier_year_over_year_delay)
delay_histogram_by_carrier = _job(summaries.delay_histogram_by_carrier)
rolling_7day_origin_delay = _job(summaries.rolling_7day_origin_delay)
route_service_span = _job(summaries.route_service_span)
flight_number_reuse = _job(summaries.flight_number_reuse)

delay_percentiles_by_carrier = _job(quantiles.delay_percentiles_by_carrier)
approx_delay_quantiles_by_carrier = _job(quantiles.approx_delay_quantiles_by_carrier)
approx_median_delay_by_route = _job(quantiles.approx_median_delay_by_route)
approx_distinct_flight_numbers_by_carrier = _job(quantiles.approx_distinct_flight_numbers_by_carrier)
approx_distinct_routes_by_carrier = _job(quantiles.approx_distinct_routes_by_carrier)
approx_route_heavy_hitters = _job(quantiles.route_heavy_hitters)

dedupe_flights = _job(quality.dedupe_flights)
duplicate_flight_records = _job(quality.duplicate_flight_records)
null_profile_by_month = _job(quality.null_profile_by_month)
malformed_airport_codes = _job(quality.malformed_airport_codes)
flight_rule_violations = _job(quality.flight_rule_violations)

last_cancellation_before_departure = _job(timelines.last_cancellation_before_departure)
competing_service_periods = _job(timelines.competing_service_periods)


_OP = "cancelled = false"
_ALL9 = "flight_num, carrier, origin, dest, flight_date, crs_dep_time, dep_delay, arr_delay, cancelled"

CARRIER_DELAY_SCORECARD_SQL = f"""
SELECT carrier, count(*) AS flights, count(*) FILTER (WHERE cancelled) AS cancelled,
       count(*) FILTER (WHERE cancelled) / count(*) AS cancel_rate,
       avg(dep_delay) FILTER (WHERE {_OP}) AS avg_dep_delay,
       avg(arr_delay) FILTER (WHERE {_OP}) AS avg_arr_delay
FROM ontime_flights GROUP BY carrier
"""

ON_TIME_ARRIVAL_SHARE_BY_CARRIER_SQL = f"""
SELECT carrier, CAST(year(flight_date) AS INTEGER) AS year, count(*) AS flights,
       count(*) FILTER (WHERE arr_delay < 15) AS on_time,
       count(*) FILTER (WHERE arr_delay < 15) / count(*) AS on_time_share
FROM ontime_flights WHERE {_OP} AND arr_delay IS NOT NULL GROUP BY 1, 2
"""

CANCELLATION_RATE_BY_ORIGIN_MONTH_SQL = """
SELECT origin, CAST(year(flight_date) AS INTEGER) AS year, CAST(month(flight_date) AS INTEGER) AS month,
       count(*) AS flights, count(*) FILTER (WHERE cancelled) AS cancelled,
       count(*) FILTER (WHERE cancelled) / count(*) AS cancel_rate
FROM ontime_flights WHERE flight_date IS NOT NULL GROUP BY 1, 2, 3
"""

DELAY_BY_DEPARTURE_HOUR_SQL = f"""
SELECT carrier, CAST(floor(crs_dep_time / 100) AS INTEGER) AS dep_hour, count(*) AS flights,
       avg(dep_delay) AS avg_dep_delay
FROM ontime_flights WHERE {_OP} AND dep_delay IS NOT NULL AND crs_dep_time IS NOT NULL GROUP BY 1, 2
"""

ROUTE_MONTHLY_DELAY_TREND_SQL = f"""
SELECT *, lag(avg_arr_delay) OVER (PARTITION BY origin, dest ORDER BY year, month) AS prev_avg_arr_delay
FROM (SELECT origin, dest, CAST(year(flight_date) AS INTEGER) AS year,
             CAST(month(flight_date) AS INTEGER) AS month, count(*) AS flights,
             avg(arr_delay) AS avg_arr_delay
      FROM ontime_flights WHERE {_OP} AND arr_delay IS NOT NULL AND flight_date IS NOT NULL
      GROUP BY 1, 2, 3, 4) AS m
"""

BUSIEST_ROUTES_BY_YEAR_SQL = f"""
SELECT year, CAST(rank AS INTEGER) AS rank, origin, dest, flights FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY flights DESC, origin ASC NULLS LAST,
                                                     dest ASC NULLS LAST) AS rank
  FROM (SELECT CAST(year(flight_date) AS INTEGER) AS year, origin, dest, count(*) AS flights
        FROM ontime_flights WHERE {_OP} AND flight_date IS NOT NULL GROUP BY 1, 2, 3) AS c) AS r
WHERE rank <= 10
"""

AIRPORT_DAILY_TRAFFIC_SQL = """
SELECT airport, flight_date, sum(d) AS departures, sum(a) AS arrivals, sum(c) AS cancelled_departures
FROM (SELECT origin AS airport, flight_date, 1 AS d, 0 AS a, CASE WHEN cancelled THEN 1 ELSE 0 END AS c
      FROM ontime_flights WHERE origin IS NOT NULL AND flight_date IS NOT NULL
      UNION ALL
      SELECT dest, flight_date, 0, 1, 0
      FROM ontime_flights WHERE dest IS NOT NULL AND flight_date IS NOT NULL) AS t
GROUP BY airport, flight_date
"""

CARRIER_ROUTE_SHARE_SQL = f"""
SELECT origin, dest, carrier, flights, sum(flights) OVER (PARTITION BY origin, dest) AS route_flights,
       flights / sum(flights) OVER (PARTITION BY origin, dest) AS share
FROM (SELECT origin, dest, carrier, count(*) AS flights FROM ontime_flights WHERE {_OP}
      GROUP BY 1, 2, 3) AS c
"""

ROUTE_NETWORK_DEGREE_SQL = f"""
WITH edges AS (SELECT DISTINCT origin, dest FROM ontime_flights
               WHERE {_OP} AND origin IS NOT NULL AND dest IS NOT NULL),
nodes AS (SELECT origin AS airport FROM edges UNION SELECT dest FROM edges)
SELECT airport,
       (SELECT count(*) FROM edges e WHERE e.origin = n.airport) AS out_degree,
       (SELECT count(*) FROM edges e WHERE e.dest = n.airport) AS in_degree
FROM nodes AS n
"""

CARRIER_YEAR_OVER_YEAR_DELAY_SQL = f"""
WITH y AS (SELECT carrier, CAST(year(flight_date) AS INTEGER) AS year, count(*) AS flights,
                  avg(arr_delay) AS avg_arr_delay
           FROM ontime_flights WHERE {_OP} AND arr_delay IS NOT NULL AND flight_date IS NOT NULL
           GROUP BY 1, 2)
SELECT a.carrier, a.year, a.flights, a.avg_arr_delay, b.avg_arr_delay AS prev_avg_arr_delay,
       a.avg_arr_delay - b.avg_arr_delay AS change
FROM y AS a LEFT JOIN y AS b ON a.carrier IS NOT DISTINCT FROM b.carrier AND b.year = a.year - 1
"""

DELAY_HISTOGRAM_BY_CARRIER_SQL = f"""
SELECT carrier, CAST(floor(arr_delay / 15) * 15 AS INTEGER) AS bin_start, count(*) AS flights
FROM ontime_flights WHERE {_OP} AND arr_delay IS NOT NULL GROUP BY 1, 2
"""

ROLLING_7DAY_ORIGIN_DELAY_SQL = f"""
SELECT origin, flight_date,
       sum(n) OVER w AS flights_7d, sum(s) OVER w / sum(n) OVER w AS avg_dep_delay_7d
FROM (SELECT origin, flight_date, count(*) AS n, sum(dep_delay) AS s
      FROM ontime_flights WHERE {_OP} AND dep_delay IS NOT NULL AND flight_date IS NOT NULL
      GROUP BY 1, 2) AS d
WINDOW w AS (PARTITION BY origin ORDER BY flight_date
             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

ROUTE_SERVICE_SPAN_SQL = """
SELECT origin, dest, min(flight_date) AS first_date, max(flight_date) AS last_date, count(*) AS flights,
       count(DISTINCT carrier) AS carriers
FROM ontime_flights WHERE origin IS NOT NULL AND dest IS NOT NULL AND flight_date IS NOT NULL
GROUP BY 1, 2
"""

FLIGHT_NUMBER_REUSE_SQL = """
SELECT carrier, flight_num, count(*) AS flights,
       count(DISTINCT CASE WHEN origin IS NOT NULL AND dest IS NOT NULL
                           THEN origin || chr(1) || dest END) AS routes,
       min(flight_date) AS first_date, max(flight_date) AS last_date
FROM ontime_flights WHERE carrier IS NOT NULL AND flight_num IS NOT NULL GROUP BY 1, 2
"""

DELAY_PERCENTILES_BY_CARRIER_SQL = f"""
WITH v AS (SELECT carrier, arr_delay,
                  row_number() OVER (PARTITION BY carrier ORDER BY arr_delay) AS pos,
                  count(*) OVER (PARTITION BY carrier) AS n
           FROM ontime_flights WHERE {_OP} AND arr_delay IS NOT NULL)
SELECT carrier, max(n) AS flights,
       max(arr_delay) FILTER (WHERE pos = (n * 50 + 99) // 100) AS p50,
       max(arr_delay) FILTER (WHERE pos = (n * 90 + 99) // 100) AS p90,
       max(arr_delay) FILTER (WHERE pos = (n * 99 + 99) // 100) AS p99
FROM v GROUP BY carrier
"""

DEDUPE_FLIGHTS_SQL = f"SELECT DISTINCT {_ALL9} FROM ontime_flights"

DUPLICATE_FLIGHT_RECORDS_SQL = f"""
SELECT {_ALL9}, count(*) AS copies FROM ontime_flights GROUP BY ALL HAVING count(*) >= 2
"""

NULL_PROFILE_BY_MONTH_SQL = """
SELECT CAST(year(flight_date) AS INTEGER) AS year, CAST(month(flight_date) AS INTEGER) AS month,
       count(*) AS rows,
       count(*) FILTER (WHERE flight_num IS NULL) AS flight_num_nulls,
       count(*) FILTER (WHERE carrier IS NULL) AS carrier_nulls,
       count(*) FILTER (WHERE origin IS NULL) AS origin_nulls,
       count(*) FILTER (WHERE dest IS NULL) AS dest_nulls,
       count(*) FILTER (WHERE crs_dep_time IS NULL) AS crs_dep_time_nulls,
       count(*) FILTER (WHERE dep_delay IS NULL) AS dep_delay_nulls,
       count(*) FILTER (WHERE arr_delay IS NULL) AS arr_delay_nulls
FROM ontime_flights GROUP BY 1, 2
"""

MALFORMED_AIRPORT_CODES_SQL = """
WITH codes AS (SELECT origin AS code, 1 AS o, 0 AS d FROM ontime_flights WHERE origin IS NOT NULL
               UNION ALL SELECT dest, 0, 1 FROM ontime_flights WHERE dest IS NOT NULL)
SELECT code, sum(o) AS as_origin, sum(d) AS as_dest FROM codes
WHERE NOT regexp_full_match(code, '[A-Z]{3}') GROUP BY code
"""

FLIGHT_RULE_VIOLATIONS_SQL = f"""
SELECT {_ALL9}, 'null_code' AS rule FROM ontime_flights
  WHERE carrier IS NULL OR origin IS NULL OR dest IS NULL
UNION ALL SELECT {_ALL9}, 'code_format' FROM ontime_flights
  WHERE (origin IS NOT NULL AND NOT regexp_full_match(origin, '[A-Z]{{3}}'))
     OR (dest IS NOT NULL AND NOT regexp_full_match(dest, '[A-Z]{{3}}'))
UNION ALL SELECT {_ALL9}, 'same_airport' FROM ontime_flights WHERE origin = dest
UNION ALL SELECT {_ALL9}, 'null_date' FROM ontime_flights WHERE flight_date IS NULL
UNION ALL SELECT {_ALL9}, 'bad_time' FROM ontime_flights
  WHERE crs_dep_time IS NULL OR crs_dep_time < 1 OR crs_dep_time > 2400 OR crs_dep_time % 100 > 59
"""


# --- route network and models ----------------------------------------------------

LAST_CANCELLATION_BEFORE_DEPARTURE_SQL = """
WITH timed AS (
  SELECT *, row_number() OVER () AS id,
         (flight_date - DATE '1970-01-01') * 1440 + crs_dep_time // 100 * 60 + crs_dep_time % 100 AS minute
  FROM ontime_flights
  WHERE flight_date IS NOT NULL AND origin IS NOT NULL AND crs_dep_time BETWEEN 1 AND 2400 AND crs_dep_time % 100 < 60)
SELECT d.flight_num, d.carrier, d.origin, d.dest, d.flight_date, d.crs_dep_time, d.dep_delay,
       CAST(d.minute - c.minute AS INTEGER) AS minutes_since, c.carrier AS cancelled_carrier,
       c.flight_num AS cancelled_flight_num
FROM timed AS d LEFT JOIN timed AS c
  ON c.cancelled AND c.origin = d.origin AND d.minute - c.minute BETWEEN 1 AND 1440
WHERE NOT d.cancelled
QUALIFY row_number() OVER (PARTITION BY d.id ORDER BY c.minute DESC NULLS LAST, c.carrier NULLS LAST,
                                                     c.flight_num NULLS LAST) = 1
"""

COMPETING_SERVICE_PERIODS_SQL = """
WITH days AS (
  SELECT DISTINCT origin, dest, carrier, flight_date FROM ontime_flights
  WHERE NOT cancelled AND origin IS NOT NULL AND dest IS NOT NULL AND carrier IS NOT NULL AND flight_date IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN flight_date - lag(flight_date) OVER line <= 30 THEN 0 ELSE 1 END AS starts
  FROM days WINDOW line AS (PARTITION BY origin, dest, carrier ORDER BY flight_date)),
runs AS (
  SELECT *, sum(starts) OVER (PARTITION BY origin, dest, carrier ORDER BY flight_date) AS run FROM marked),
periods AS (
  SELECT origin, dest, carrier, run, min(flight_date) AS f, max(flight_date) AS l FROM runs GROUP BY ALL)
SELECT a.origin, a.dest, a.carrier AS carrier_a, b.carrier AS carrier_b, greatest(a.f, b.f) AS overlap_start,
       least(a.l, b.l) AS overlap_end, CAST(least(a.l, b.l) - greatest(a.f, b.f) + 1 AS INTEGER) AS days
FROM periods AS a JOIN periods AS b ON a.origin = b.origin AND a.dest = b.dest AND a.carrier < b.carrier
WHERE greatest(a.f, b.f) <= least(a.l, b.l)
"""


def reachable_airports(spark: SparkSession, tables_dir: str, year: int = 2008) -> DataFrame:
    """Every airport reachable from each airport in ``year``'s network, with the fewest legs."""
    return network.reachable_airports(read_flights(spark, tables_dir), year)


def airport_rank_by_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport weight as the stationary share of a damped random walk over flights."""
    return network.airport_rank(read_flights(spark, tables_dir))


def predict_arrival_delay(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Train on flights before 2008, save the model, score 2008 flights."""
    path = model_path or scratch_path(spark, "models/arrival_delay")
    return models.predict_arrival_delay(read_flights(spark, tables_dir), path)


def predict_cancellation(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Train on flights before 2008, save the model, score every 2008 flight."""
    path = model_path or scratch_path(spark, "models/cancellation")
    return models.predict_cancellation(read_flights(spark, tables_dir), path)


def delay_cube(spark: SparkSession, tables_dir: str, summaries_path: str | None = None) -> DataFrame:
    """Store monthly summaries of the flights, then answer every level of carrier, origin and year from them alone."""
    path = summaries_path or scratch_path(spark, "delay-summaries")
    cube.store_month_summaries(read_flights(spark, tables_dir), path)
    return cube.delay_cube(spark, path)
