"""Two-leg itineraries: X -> Y in the morning, Y -> Z two days later in the afternoon.

Pairing every eligible flight with every other one (a cartesian product) and
keeping the pair with the least total arrival delay per (X, Y, Z, start date)
would test n^2 pairs.  Once (X, Y, Z, date) is fixed nothing links the
choice of the first leg to the choice of the second, so the best pair is the
best first leg joined to the best second leg.  Every leg is therefore reduced
to one row per (origin, dest, date, half of day) *before* the join, and each
joined row is already a final answer: the join is an equi-join on
(stopover, date + gap) whose output size equals the result size.

Ties on the total go to the earlier first-leg time, then the earlier
second-leg time; ``min(struct(arr_delay, crs_dep_time))`` picks exactly that
flight on each side.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolag.functions.columns import in_year, operated_with

MORNING = "morning"
AFTERNOON = "afternoon"

TRIP_COLUMNS = [
    "origin", "via", "dest", "leg1_date", "leg1_dep_time", "leg1_arr_delay",
    "leg2_date", "leg2_dep_time", "leg2_arr_delay", "total_delay",
]


def trip_legs(flights: DataFrame, year: int = 2008) -> DataFrame:
    """Flights that can be a leg: operated, with arrival delay and time, dated in ``year``."""
    return flights.where(operated_with("arr_delay")
                         & F.col("crs_dep_time").isNotNull()
                         & in_year("flight_date", year))


def _half(cutoff: int):
    t = F.col("crs_dep_time")
    return (F.when(t < cutoff, F.lit(MORNING))
            .when(t > cutoff, F.lit(AFTERNOON)))


def best_leg_per_day(flights: DataFrame, year: int = 2008, cutoff: int = 1200,
                     within: Sequence[str] = ()) -> DataFrame:
    """origin, dest, flight_date, half, crs_dep_time, arr_delay, flights.

    Per route, day and half of the day (before or after ``cutoff``; the
    cutoff itself belongs to neither), the least arrival delay, the earliest
    time among the legs with that delay, and the number of legs; apart for
    each value of the columns ``within``.
    """
    legs = trip_legs(flights, year).withColumn("half", _half(cutoff)).where(F.col("half").isNotNull())
    best = (legs.groupBy(*within, "origin", "dest", "flight_date", "half")
            .agg(F.min(F.struct("arr_delay", "crs_dep_time")).alias("best"),
                 F.count(F.lit(1)).alias("flights")))
    return best.select(*within, "origin", "dest", "flight_date", "half",
                       F.col("best.crs_dep_time").alias("crs_dep_time"),
                       F.col("best.arr_delay").alias("arr_delay"), "flights")


def _join_halves(best: DataFrame, gap_days: int, within: Sequence[str] = ()) -> DataFrame:
    first = best.where(F.col("half") == MORNING).select(
        *within, F.col("origin"), F.col("dest").alias("via"), F.col("flight_date").alias("leg1_date"),
        F.col("crs_dep_time").alias("leg1_dep_time"), F.col("arr_delay").alias("leg1_arr_delay"),
        F.col("flights").alias("leg1_flights"))
    second = best.where(F.col("half") == AFTERNOON).select(
        *[F.col(c).alias(f"{c}2") for c in within], F.col("origin").alias("via2"), F.col("dest"), F.col("flight_date").alias("leg2_date"),
        F.col("crs_dep_time").alias("leg2_dep_time"), F.col("arr_delay").alias("leg2_arr_delay"),
        F.col("flights").alias("leg2_flights"))
    # Null stopovers never match: '==' is not null-safe.
    cond = ((first["via"] == second["via2"])
            & (second["leg2_date"] == F.date_add(first["leg1_date"], gap_days)))
    for column in within:
        cond = cond & first[column].eqNullSafe(second[f"{column}2"])
    return first.join(second, cond, "inner")


def best_two_leg_trips(flights: DataFrame, year: int = 2008, gap_days: int = 2,
                       cutoff: int = 1200, within: Sequence[str] = ()) -> DataFrame:
    """The least-delayed trip for every (origin, via, dest, leg1_date).

    Both legs lie in ``year``; the first leaves before ``cutoff`` (HHMM), the
    second after it, ``gap_days`` calendar days later from the first leg's
    destination.  ``total_delay`` is the sum of the two arrival delays.  With
    ``within``, only flights that agree in these columns pair; they come first
    in the result.
    """
    if gap_days < 0:
        raise ValueError("gap_days must not be negative")
    trips = _join_halves(best_leg_per_day(flights, year, cutoff, within), gap_days, within)
    return trips.select(
        *within, "origin", "via", "dest", "leg1_date", "leg1_dep_time", "leg1_arr_delay",
        "leg2_date", "leg2_dep_time", "leg2_arr_delay",
        (F.col("leg1_arr_delay") + F.col("leg2_arr_delay")).alias("total_delay"))


def two_leg_pair_counts(flights: DataFrame, year: int = 2008, gap_days: int = 2,
                        cutoff: int = 1200) -> DataFrame:
    """origin, via, dest, leg1_date, pairs: how many valid flight pairs each trip key has.

    Repeated rows are separate flights.  The count is the product of the two
    legs' per-day counts, so no pair is ever materialised.
    """
    trips = _join_halves(best_leg_per_day(flights, year, cutoff), gap_days)
    return trips.select("origin", "via", "dest", "leg1_date",
                        (F.col("leg1_flights") * F.col("leg2_flights")).alias("pairs"))


def best_trip_lookup(flights: DataFrame, origin: str, dest: str, start_date: _dt.date | str,
                     year: int = 2008, gap_days: int = 2, cutoff: int = 1200) -> DataFrame:
    """rank, via, leg1_dep_time, leg1_arr_delay, leg2_date, leg2_dep_time, leg2_arr_delay, total_delay.

    One traveller's request: the best trip from ``origin`` to ``dest`` starting
    on ``start_date`` through each possible stopover, ranked by total delay
    (ties by stopover code).  Filters on origin, dest and the two dates are
    applied to the scan, so only the flights of those two days are read.
    """
    if isinstance(start_date, str):
        start_date = _dt.date.fromisoformat(start_date)
    leg2_date = start_date + _dt.timedelta(days=gap_days)
    relevant = flights.where(
        ((F.col("origin") == F.lit(origin)) & (F.col("flight_date") == F.lit(start_date))
         & (F.col("crs_dep_time") < cutoff))
        | ((F.col("dest") == F.lit(dest)) & (F.col("flight_date") == F.lit(leg2_date))
           & (F.col("crs_dep_time") > cutoff)))
    trips = best_two_leg_trips(relevant, year, gap_days, cutoff).where(
        (F.col("origin") == F.lit(origin)) & (F.col("dest") == F.lit(dest))
        & (F.col("leg1_date") == F.lit(start_date)))
    ranked = trips.withColumn(
        "rank", F.row_number().over(
            Window.partitionBy("origin", "dest", "leg1_date")
            .orderBy(F.col("total_delay").asc(), F.col("via").asc_nulls_last())))
    return ranked.select("rank", "via", "leg1_dep_time", "leg1_arr_delay", "leg2_date",
                         "leg2_dep_time", "leg2_arr_delay", "total_delay")
