"""Descriptive summaries of the flight table: carriers, airports, routes, time.

Every summary is a grouped aggregation (with Spark's map-side partial
aggregation, so a hub airport or a dominant carrier collapses to a few
partial rows per task before the shuffle), optionally followed by a window
over the small aggregated result.  Codes compare exactly and a null code is a
group of its own unless stated otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolag.functions.columns import date_month, date_year, operated, operated_with
from aerolag.operators.topk import top_k_per_group


def _count() -> F.Column:
    return F.count(F.lit(1))


def carrier_delay_scorecard(flights: DataFrame) -> DataFrame:
    """carrier, flights, cancelled, cancel_rate, avg_dep_delay, avg_arr_delay."""
    op = operated()
    agg = flights.groupBy("carrier").agg(
        _count().alias("flights"),
        F.count(F.when(F.col("cancelled"), 1)).alias("cancelled"),
        F.avg(F.when(op, F.col("dep_delay"))).alias("avg_dep_delay"),
        F.avg(F.when(op, F.col("arr_delay"))).alias("avg_arr_delay"))
    return agg.select("carrier", "flights", "cancelled",
                      (F.col("cancelled") / F.col("flights")).alias("cancel_rate"),
                      "avg_dep_delay", "avg_arr_delay")


def on_time_arrival_share_by_carrier(flights: DataFrame, threshold: float = 15) -> DataFrame:
    """carrier, year, flights, on_time, on_time_share: arrivals less than ``threshold`` minutes late."""
    agg = (flights.where(operated_with("arr_delay"))
           .groupBy("carrier", date_year().alias("year"))
           .agg(_count().alias("flights"),
                F.count(F.when(F.col("arr_delay") < F.lit(threshold), 1)).alias("on_time")))
    return agg.select("carrier", "year", "flights", "on_time",
                      (F.col("on_time") / F.col("flights")).alias("on_time_share"))


def cancellation_rate_by_origin_month(flights: DataFrame) -> DataFrame:
    """origin, year, month, flights, cancelled, cancel_rate."""
    agg = (flights.where(F.col("flight_date").isNotNull())
           .groupBy("origin", date_year().alias("year"), date_month().alias("month"))
           .agg(_count().alias("flights"), F.count(F.when(F.col("cancelled"), 1)).alias("cancelled")))
    return agg.select("origin", "year", "month", "flights", "cancelled",
                      (F.col("cancelled") / F.col("flights")).alias("cancel_rate"))


def delay_by_departure_hour(flights: DataFrame) -> DataFrame:
    """carrier, dep_hour, flights, avg_dep_delay (dep_hour = HHMM div 100, so 2400 is 24)."""
    hour = F.floor(F.col("crs_dep_time") / 100).cast("int")
    return (flights.where(operated_with("dep_delay") & F.col("crs_dep_time").isNotNull())
            .groupBy("carrier", hour.alias("dep_hour"))
            .agg(_count().alias("flights"), F.avg("dep_delay").alias("avg_dep_delay")))


def route_monthly_delay_trend(flights: DataFrame) -> DataFrame:
    """origin, dest, year, month, flights, avg_arr_delay, prev_avg_arr_delay.

    The previous value is the route's latest earlier month that has data.
    """
    monthly = (flights.where(operated_with("arr_delay") & F.col("flight_date").isNotNull())
               .groupBy("origin", "dest", date_year().alias("year"), date_month().alias("month"))
               .agg(_count().alias("flights"), F.avg("arr_delay").alias("avg_arr_delay")))
    w = Window.partitionBy("origin", "dest").orderBy("year", "month")
    return monthly.select("origin", "dest", "year", "month", "flights", "avg_arr_delay",
                          F.lag("avg_arr_delay").over(w).alias("prev_avg_arr_delay"))


def busiest_routes_by_year(flights: DataFrame, k: int = 10) -> DataFrame:
    """year, rank, origin, dest, flights: each year's most-flown directed routes."""
    counts = (flights.where(operated() & F.col("flight_date").isNotNull())
              .groupBy(date_year().alias("year"), "origin", "dest").agg(_count().alias("flights")))
    ranked = top_k_per_group(counts, ["year"], [F.col("flights").desc(),
                                                 F.col("origin").asc_nulls_last(),
                                                 F.col("dest").asc_nulls_last()], k)
    return ranked.select("year", "rank", "origin", "dest", "flights")


def airport_daily_traffic(flights: DataFrame) -> DataFrame:
    """airport, flight_date, departures, arrivals, cancelled_departures.

    Departures and arrivals are two projections of the same scan, unioned and
    aggregated once, so each flight is shuffled as two pre-aggregated rows.
    """
    dated = flights.where(F.col("flight_date").isNotNull())
    deps = dated.where(F.col("origin").isNotNull()).select(
        F.col("origin").alias("airport"), "flight_date", F.lit(1).alias("d"), F.lit(0).alias("a"),
        F.when(F.col("cancelled"), 1).otherwise(0).alias("c"))
    arrs = dated.where(F.col("dest").isNotNull()).select(
        F.col("dest").alias("airport"), "flight_date", F.lit(0).alias("d"), F.lit(1).alias("a"),
        F.lit(0).alias("c"))
    return (deps.unionByName(arrs).groupBy("airport", "flight_date")
            .agg(F.sum("d").cast("long").alias("departures"), F.sum("a").cast("long").alias("arrivals"),
                 F.sum("c").cast("long").alias("cancelled_departures")))


def carrier_route_share(flights: DataFrame) -> DataFrame:
    """origin, dest, carrier, flights, route_flights, share of the route's operated flights."""
    counts = flights.where(operated()).groupBy("origin", "dest", "carrier").agg(_count().alias("flights"))
    route = F.sum("flights").over(Window.partitionBy("origin", "dest"))
    return counts.select("origin", "dest", "carrier", "flights", route.alias("route_flights"),
                         (F.col("flights") / route).alias("share"))


def route_network_degree(flights: DataFrame) -> DataFrame:
    """airport, out_degree, in_degree over distinct operated (origin, dest) edges."""
    edges = (flights.where(operated() & F.col("origin").isNotNull() & F.col("dest").isNotNull())
             .select("origin", "dest").distinct())
    out_deg = edges.groupBy(F.col("origin").alias("airport")).agg(_count().alias("out_degree"))
    in_deg = edges.groupBy(F.col("dest").alias("airport")).agg(_count().alias("in_degree"))
    both = out_deg.join(in_deg, "airport", "full_outer")
    return both.select("airport", F.coalesce("out_degree", F.lit(0)).cast("long").alias("out_degree"),
                       F.coalesce("in_degree", F.lit(0)).cast("long").alias("in_degree"))


def carrier_year_over_year_delay(flights: DataFrame) -> DataFrame:
    """carrier, year, flights, avg_arr_delay, prev_avg_arr_delay (year - 1 only), change."""
    yearly = (flights.where(operated_with("arr_delay") & F.col("flight_date").isNotNull())
              .groupBy("carrier", date_year().alias("year"))
              .agg(_count().alias("flights"), F.avg("arr_delay").alias("avg_arr_delay")))
    w = Window.partitionBy("carrier").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev = F.when(prev_year == F.col("year") - 1, F.lag("avg_arr_delay").over(w))
    out = yearly.select("carrier", "year", "flights", "avg_arr_delay", prev.alias("prev_avg_arr_delay"))
    return out.withColumn("change", F.col("avg_arr_delay") - F.col("prev_avg_arr_delay"))


def delay_histogram_by_carrier(flights: DataFrame, width: int = 15) -> DataFrame:
    """carrier, bin_start, flights: operated flights per ``width``-minute arrival-delay band."""
    bin_start = (F.floor(F.col("arr_delay") / width) * width).cast("int")
    return (flights.where(operated_with("arr_delay"))
            .groupBy("carrier", bin_start.alias("bin_start")).agg(_count().alias("flights")))


def rolling_7day_origin_delay(flights: DataFrame, days: int = 7) -> DataFrame:
    """origin, flight_date, flights_7d, avg_dep_delay_7d over that day and the six before it.

    Daily sums and counts are aggregated first; the calendar window then runs
    over at most one row per origin and day.
    """
    daily = (flights.where(operated_with("dep_delay") & F.col("flight_date").isNotNull())
             .groupBy("origin", "flight_date")
             .agg(_count().alias("n"), F.sum("dep_delay").alias("s")))
    w = (Window.partitionBy("origin").orderBy(F.unix_date("flight_date"))
         .rangeBetween(-(days - 1), 0))
    n7 = F.sum("n").over(w)
    return daily.select("origin", "flight_date", n7.alias("flights_7d"),
                        (F.sum("s").over(w) / n7).alias("avg_dep_delay_7d"))


def route_service_span(flights: DataFrame) -> DataFrame:
    """origin, dest, first_date, last_date, flights, carriers per directed route."""
    return (flights.where(F.col("origin").isNotNull() & F.col("dest").isNotNull()
                          & F.col("flight_date").isNotNull())
            .groupBy("origin", "dest")
            .agg(F.min("flight_date").alias("first_date"), F.max("flight_date").alias("last_date"),
                 _count().alias("flights"), F.count_distinct("carrier").alias("carriers")))


def flight_number_reuse(flights: DataFrame) -> DataFrame:
    """carrier, flight_num, flights, routes, first_date, last_date."""
    route = F.when(F.col("origin").isNotNull() & F.col("dest").isNotNull(), F.struct("origin", "dest"))
    return (flights.where(F.col("carrier").isNotNull() & F.col("flight_num").isNotNull())
            .groupBy("carrier", "flight_num")
            .agg(_count().alias("flights"), F.count_distinct(route).alias("routes"),
                 F.min("flight_date").alias("first_date"), F.max("flight_date").alias("last_date")))
