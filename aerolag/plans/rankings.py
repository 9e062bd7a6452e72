"""Ranking and itinerary jobs over a folder of tables.

Each job takes ``(spark, tables_dir)``, reads ``ontime_flights`` from that
folder and returns a lazy DataFrame.  The SQL constants state the same results
in plain SQL over a view named ``ontime_flights``; the test-suite runs them on
an independent engine and compares.  The itinerary SQL deliberately uses the
all-pairs definition, so it also checks the reduce-before-join rewrite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolag.operators import itineraries, rankings, rendering, trip_plans
from aerolag.sources.tables import read_flights


def _ranking_sql(group_cols: str, item: str, delay: str, avg: str, direction: str) -> str:
    select_groups = ", ".join(g.strip() for g in group_cols.split(","))
    return f"""
SELECT {select_groups}, CAST(rank AS INTEGER) AS rank, {item}, {avg}
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY {group_cols}
           ORDER BY {avg} {direction}, {item} ASC NULLS LAST) AS rank
  FROM (SELECT {group_cols}, {item}, avg({delay}) AS {avg}
        FROM ontime_flights
        WHERE cancelled = false AND {delay} IS NOT NULL
        GROUP BY {group_cols}, {item}) AS means
) AS ranked
WHERE rank <= 10
"""


TOP_CARRIERS_BY_ORIGIN_SQL = _ranking_sql("origin", "carrier", "dep_delay", "avg_dep_delay", "DESC")
TOP_DESTINATIONS_BY_ORIGIN_SQL = _ranking_sql("origin", "dest", "dep_delay", "avg_dep_delay", "DESC")
TOP_CARRIERS_BY_ROUTE_SQL = _ranking_sql("origin, dest", "carrier", "arr_delay", "avg_arr_delay", "DESC")
TOP_CARRIERS_BY_ORIGIN_BEST_FIRST_SQL = _ranking_sql("origin", "carrier", "dep_delay", "avg_dep_delay", "ASC")
TOP_DESTINATIONS_BY_ORIGIN_BEST_FIRST_SQL = _ranking_sql("origin", "dest", "dep_delay", "avg_dep_delay", "ASC")
TOP_CARRIERS_BY_ROUTE_BEST_FIRST_SQL = _ranking_sql("origin, dest", "carrier", "arr_delay", "avg_arr_delay", "ASC")

YEARLY_TOP_CARRIERS_BY_ORIGIN_SQL = """
SELECT year, origin, CAST(rank AS INTEGER) AS rank, carrier, avg_dep_delay
FROM (
  SELECT *, row_number() OVER (PARTITION BY year, origin
                               ORDER BY avg_dep_delay DESC, carrier ASC NULLS LAST) AS rank
  FROM (SELECT CAST(year(flight_date) AS INTEGER) AS year, origin, carrier,
               avg(dep_delay) AS avg_dep_delay
        FROM ontime_flights
        WHERE cancelled = false AND dep_delay IS NOT NULL AND flight_date IS NOT NULL
        GROUP BY 1, 2, 3) AS means
) AS ranked
WHERE rank <= 10
"""

MEAN_DEP_DELAY_BY_ORIGIN_CARRIER_SQL = """
SELECT origin, carrier, count(*) AS flights, avg(dep_delay) AS avg_dep_delay
FROM ontime_flights WHERE cancelled = false AND dep_delay IS NOT NULL
GROUP BY origin, carrier
"""

MEAN_DEP_DELAY_BY_ROUTE_SQL = """
SELECT origin, dest, count(*) AS flights, avg(dep_delay) AS avg_dep_delay
FROM ontime_flights WHERE cancelled = false AND dep_delay IS NOT NULL
GROUP BY origin, dest
"""

MEAN_ARR_DELAY_BY_ROUTE_CARRIER_SQL = """
SELECT origin, dest, carrier, count(*) AS flights, avg(arr_delay) AS avg_arr_delay
FROM ontime_flights WHERE cancelled = false AND arr_delay IS NOT NULL
GROUP BY origin, dest, carrier
"""

WORST_DAYS_BY_ORIGIN_SQL = """
SELECT origin, CAST(rank AS INTEGER) AS rank, flight_date, flights, avg_dep_delay
FROM (
  SELECT *, row_number() OVER (PARTITION BY origin
                               ORDER BY avg_dep_delay DESC, flight_date ASC) AS rank
  FROM (SELECT origin, flight_date, count(*) AS flights, avg(dep_delay) AS avg_dep_delay
        FROM ontime_flights
        WHERE cancelled = false AND dep_delay IS NOT NULL AND flight_date IS NOT NULL
        GROUP BY origin, flight_date) AS daily
) AS ranked
WHERE rank <= 10
"""

_LEGS_SQL = """
legs AS (
  SELECT origin, dest, flight_date, crs_dep_time, arr_delay FROM ontime_flights
  WHERE cancelled = false AND arr_delay IS NOT NULL AND crs_dep_time IS NOT NULL
    AND flight_date BETWEEN DATE '{year}-01-01' AND DATE '{year}-12-31'),
pairs AS (
  SELECT a.origin, a.dest AS via, b.dest, a.flight_date AS leg1_date,
         a.crs_dep_time AS leg1_dep_time, a.arr_delay AS leg1_arr_delay,
         b.flight_date AS leg2_date, b.crs_dep_time AS leg2_dep_time,
         b.arr_delay AS leg2_arr_delay, a.arr_delay + b.arr_delay AS total_delay
  FROM legs AS a JOIN legs AS b
    ON a.dest = b.origin AND b.flight_date = a.flight_date + {gap}
  WHERE a.crs_dep_time < {cutoff} AND b.crs_dep_time > {cutoff})
"""


def two_leg_trips_sql(year: int = 2008, gap: int = 2, cutoff: int = 1200) -> str:
    """All-pairs statement of the best-trip definition (independent of the rewrite)."""
    return "WITH " + _LEGS_SQL.format(year=year, gap=gap, cutoff=cutoff) + """
SELECT origin, via, dest, leg1_date, leg1_dep_time, leg1_arr_delay,
       leg2_date, leg2_dep_time, leg2_arr_delay, total_delay
FROM (SELECT *, row_number() OVER (PARTITION BY origin, via, dest, leg1_date
                                   ORDER BY total_delay, leg1_dep_time, leg2_dep_time) AS rn
      FROM pairs) AS ranked
WHERE rn = 1
"""


BEST_TWO_LEG_TRIPS_SQL = two_leg_trips_sql()

TWO_LEG_PAIR_COUNTS_SQL = "WITH " + _LEGS_SQL.format(year=2008, gap=2, cutoff=1200) + """
SELECT origin, via, dest, leg1_date, count(*) AS pairs
FROM pairs GROUP BY origin, via, dest, leg1_date
"""

BEST_LEG_PER_DAY_SQL = """
SELECT origin, dest, flight_date, half,
       CAST(min(crs_dep_time) FILTER (WHERE arr_delay = best) AS INTEGER) AS crs_dep_time,
       min(best) AS arr_delay, count(*) AS flights
FROM (SELECT *, min(arr_delay) OVER (PARTITION BY origin, dest, flight_date, half) AS best
      FROM (SELECT origin, dest, flight_date, crs_dep_time, arr_delay,
                   CASE WHEN crs_dep_time < 1200 THEN 'morning' ELSE 'afternoon' END AS half
            FROM ontime_flights
            WHERE cancelled = false AND arr_delay IS NOT NULL AND crs_dep_time IS NOT NULL
              AND crs_dep_time <> 1200
              AND flight_date BETWEEN DATE '2008-01-01' AND DATE '2008-12-31') AS legs) AS x
GROUP BY origin, dest, flight_date, half
"""


# --- jobs -------------------------------------------------------------------

def top_carriers_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.top_carriers_by_origin(read_flights(spark, tables_dir))


def top_destinations_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.top_destinations_by_origin(read_flights(spark, tables_dir))


def top_carriers_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.top_carriers_by_route(read_flights(spark, tables_dir))


def top_carriers_by_origin_best_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.top_carriers_by_origin(read_flights(spark, tables_dir), order=rankings.BEST_FIRST)


def top_destinations_by_origin_best_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.top_destinations_by_origin(read_flights(spark, tables_dir), order=rankings.BEST_FIRST)


def top_carriers_by_route_best_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.top_carriers_by_route(read_flights(spark, tables_dir), order=rankings.BEST_FIRST)


def yearly_top_carriers_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.yearly_top_carriers_by_origin(read_flights(spark, tables_dir))


def mean_dep_delay_by_origin_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.mean_dep_delay_by_origin_carrier(read_flights(spark, tables_dir))


def mean_dep_delay_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.mean_dep_delay_by_route(read_flights(spark, tables_dir))


def mean_arr_delay_by_route_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.mean_arr_delay_by_route_carrier(read_flights(spark, tables_dir))


def worst_days_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.worst_days_by_origin(read_flights(spark, tables_dir))


def best_two_leg_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return itineraries.best_two_leg_trips(read_flights(spark, tables_dir))


def best_two_leg_trips_params(spark: SparkSession, tables_dir: str, year: int = 2008,
                              gap_days: int = 2, cutoff: int = 1200) -> DataFrame:
    return itineraries.best_two_leg_trips(read_flights(spark, tables_dir), year, gap_days, cutoff)


def two_leg_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return itineraries.two_leg_pair_counts(read_flights(spark, tables_dir))


def best_leg_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return itineraries.best_leg_per_day(read_flights(spark, tables_dir))


def ranking_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rendering.ranking_lines_one_pass(read_flights(spark, tables_dir))


def itinerary_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rendering.itinerary_lines(itineraries.best_two_leg_trips(read_flights(spark, tables_dir)))


BEST_TRIPS_UP_TO_FOUR_LEGS_SQL = """
WITH legs AS (
  SELECT origin, dest, flight_date, crs_dep_time < 1200 AS morning, min(arr_delay) AS delay FROM ontime_flights
  WHERE NOT cancelled AND arr_delay IS NOT NULL AND crs_dep_time <> 1200 AND year(flight_date) = 2008 GROUP BY ALL),
two AS (
  SELECT a.origin, b.dest, a.flight_date AS leg1_date, 2 AS legs, [a.dest] AS stopovers, a.delay + b.delay AS total_delay
  FROM legs AS a JOIN legs AS b ON a.dest = b.origin AND b.flight_date = a.flight_date + 2 WHERE a.morning AND NOT b.morning),
three AS (
  SELECT t.origin, b.dest, leg1_date, 3 AS legs, list_append(stopovers, t.dest) AS stopovers, total_delay + b.delay AS total_delay
  FROM two AS t JOIN legs AS b ON t.dest = b.origin AND b.flight_date = leg1_date + 4 WHERE NOT b.morning),
four AS (
  SELECT t.origin, b.dest, leg1_date, 4 AS legs, list_append(stopovers, t.dest) AS stopovers, total_delay + b.delay AS total_delay
  FROM three AS t JOIN legs AS b ON t.dest = b.origin AND b.flight_date = leg1_date + 6 WHERE NOT b.morning)
SELECT * FROM (FROM two UNION ALL FROM three UNION ALL FROM four)
QUALIFY row_number() OVER (PARTITION BY origin, dest, leg1_date, legs ORDER BY total_delay, stopovers) = 1
"""

PLAN_TRIPS_FROM_HISTORY_SQL = """
WITH known AS (
  SELECT carrier, origin, dest, avg(arr_delay) AS expected FROM ontime_flights
  WHERE NOT cancelled AND arr_delay IS NOT NULL AND flight_date < DATE '2008-01-01' GROUP BY ALL),
legs AS (
  SELECT f.*, expected, CASE WHEN NOT cancelled THEN arr_delay END AS delay
  FROM ontime_flights AS f JOIN known USING (carrier, origin, dest)
  WHERE crs_dep_time IS NOT NULL AND year(flight_date) = 2008)
SELECT a.origin, a.dest AS via, b.dest, a.flight_date AS leg1_date, a.carrier AS leg1_carrier,
       a.flight_num AS leg1_flight_num, a.crs_dep_time AS leg1_dep_time, b.flight_date AS leg2_date,
       b.carrier AS leg2_carrier, b.flight_num AS leg2_flight_num, b.crs_dep_time AS leg2_dep_time,
       a.expected + b.expected AS expected_delay, a.delay + b.delay AS total_delay
FROM legs AS a JOIN legs AS b ON a.dest = b.origin AND b.flight_date = a.flight_date + 2
WHERE a.crs_dep_time < 1200 AND b.crs_dep_time > 1200
QUALIFY row_number() OVER (
  PARTITION BY a.origin, a.dest, b.dest, a.flight_date
  ORDER BY a.expected, a.crs_dep_time, a.carrier, a.flight_num NULLS LAST, a.cancelled, a.arr_delay NULLS LAST,
           b.expected, b.crs_dep_time, b.carrier, b.flight_num NULLS LAST, b.cancelled, b.arr_delay NULLS LAST) = 1
"""


def best_trips_up_to_four_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The least-delayed 2008 trip with one, with two and with three stopovers, per origin, destination and start."""
    return trip_plans.best_trips_by_legs(read_flights(spark, tables_dir))


def plan_trips_from_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2008 trips planned by the delays known before 2008, with how late they really were."""
    return trip_plans.plan_trips_from_history(read_flights(spark, tables_dir))
