"""Delay percentiles and route counts of any grouping, from small monthly summaries.

A summary is one row per month, carrier and origin with a count and two mergeable
sketches: of arrival delays and of routes.  Summaries are stored by month, so that
new flights of a month renew that month alone, and every answer merges
stored sketches without reading a flight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.functions.columns import date_month, date_year, operated_with

#: Size of the delay sketches: their ranks are off by about 0.1 % of the flights; up to this many values are kept exactly.
DELAY_VALUES = 4096
#: Binary logarithm of the route sketches' registers: counts are off by about 1 %.
ROUTE_REGISTERS = 14
DIMENSIONS = ["carrier", "origin", "year"]
_SUMMARY = "carrier string, origin string, flights bigint, delays binary, routes binary, year int, month int"


def month_summaries(flights: DataFrame) -> DataFrame:
    """carrier, origin, flights, delays, routes, year, month: flights that arrived, with sketches of their delays and routes.

    A group without such flights has a row with 0, so that storing a month replaces all it held before.
    """
    arrived = operated_with("arr_delay")
    known_route = arrived & F.col("origin").isNotNull() & F.col("dest").isNotNull()
    return (flights.groupBy("carrier", "origin", date_year().alias("year"), date_month().alias("month"))
            .agg(F.count(F.when(arrived, 1)).alias("flights"),
                 F.kll_sketch_agg_double(F.when(arrived, F.col("arr_delay")), DELAY_VALUES).alias("delays"),
                 F.hll_sketch_agg(F.when(known_route, F.xxhash64("origin", "dest")), ROUTE_REGISTERS).alias("routes"))
            .select("carrier", "origin", "flights", "delays", "routes", "year", "month"))


def store_month_summaries(flights: DataFrame, path: str) -> None:
    """Renew the summaries at ``path`` of every month that ``flights`` has rows of; they must be all rows of that month."""
    (month_summaries(flights).hint("rebalance", "year", "month").write.partitionBy("year", "month")
     .mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path))


def delay_cube(spark: SparkSession, path: str) -> DataFrame:
    """level, carrier, origin, year, flights, p50, p90, est_routes for every subset of carrier, origin and year.

    ``level`` names the columns that a row is grouped by, or is ``total``; the others are
    null.  A null in a column that ``level`` names is a group of its own.
    """
    stored = spark.read.schema(_SUMMARY).parquet(path).where(F.col("flights") > 0)
    groups = stored.cube(*DIMENSIONS).agg(
        F.array(*[F.grouping(c) for c in DIMENSIONS]).alias("left_out"), F.sum("flights").alias("flights"),
        F.kll_merge_agg_double("delays", DELAY_VALUES).alias("delays"), F.hll_union_agg("routes").alias("routes"))
    named = F.concat_ws(",", *[F.when(F.col("left_out")[k] == 0, F.lit(c)) for k, c in enumerate(DIMENSIONS)])
    return groups.where(F.col("flights") > 0).select(
        F.when(named == "", "total").otherwise(named).alias("level"), *DIMENSIONS, "flights",
        F.kll_sketch_get_quantile_double("delays", F.lit(0.5)).alias("p50"),
        F.kll_sketch_get_quantile_double("delays", F.lit(0.9)).alias("p90"),
        F.hll_sketch_estimate("routes").alias("est_routes"))
