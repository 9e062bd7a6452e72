"""Trips of up to four legs, and trips planned by what was known beforehand.

Neither enumerates combinations of flights.  Once the place and day where two
parts of a trip meet are fixed, the choice before that point says nothing about the choice
after it, so each part is reduced to its best candidate before it is joined on.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolag.functions.columns import in_year, operated_with
from aerolag.operators.itineraries import AFTERNOON, MORNING, best_leg_per_day

_TRIPS = "origin string, dest string, leg1_date date, legs int, stopovers array<string>, total_delay double"
_NO_TRIPS = pa.schema([("origin", pa.string()), ("dest", pa.string()), ("leg1_date", pa.date32()), ("legs", pa.int32()),
                       ("stopovers", pa.list_(pa.string())), ("total_delay", pa.float64())])
#: Start dates are dealt over this many tasks.
TASKS = 128


def _one_leg_more(ends: np.ndarray, totals: np.ndarray, stops: np.ndarray, onward: tuple[np.ndarray, ...]) -> tuple:
    """The best trips of one origin and start date with one more leg, as ends, totals and stops.

    ``ends`` are airports as numbers in code order, ``stops`` has a row per stopover. ``onward`` holds
    the next legs, from, to and delay, sorted by where they go.
    """
    start, to, delay = onward
    place = np.full(max(ends.max(), start.max(initial=0)) + 1, -1)
    place[ends] = np.arange(len(ends))
    met = place[start] >= 0
    at, to = place[start[met]], to[met]
    if not len(at):
        return ends[:0], totals[:0], np.vstack([stops, ends])[:, :0]
    total = totals[at] + delay[met]
    by_stops = np.lexsort([ends, *stops[::-1]])
    rank = np.empty(len(ends), dtype=np.int64)
    rank[by_stops] = np.arange(len(ends))
    groups = np.flatnonzero(np.r_[True, to[1:] != to[:-1]])
    least = np.fmin.reduceat(total, groups)
    of_group = np.repeat(least, np.diff(np.r_[groups, len(to)]))
    tied = (total == of_group) | np.isnan(of_group)
    best = by_stops[np.minimum.reduceat(np.where(tied, rank[at], len(ends)), groups)]
    return to[groups], least, np.vstack([stops[:, best], ends[best]])


def _trips_of_day(max_legs: int):
    def trips(key: tuple, first: pa.Table, later: pa.Table) -> pa.Table:
        codes = pa.chunked_array([c for t in (first, later) for name in ("origin", "dest") for c in t[name].chunks], pa.string())
        codes = pc.unique(codes).drop_null()
        codes = codes.take(pc.sort_indices(codes))
        named = pa.concat_arrays([codes, pa.nulls(1, pa.string())])  # the last number stands for a null code

        def numbers(column):
            return pc.fill_null(pc.index_in(column, value_set=codes), len(codes)).to_numpy().astype(np.int64)

        start, to, delay, leg = numbers(later["origin"]), numbers(later["dest"]), later["arr_delay"].to_numpy(), later["leg"].to_numpy()
        by_end = np.argsort(to, kind="stable")
        onward = {k: tuple(c[by_end][leg[by_end] == k] for c in (start, to, delay)) for k in range(2, max_legs + 1)}
        origins, dests, delays = numbers(first["origin"]), numbers(first["dest"]), first["arr_delay"].to_numpy()
        by_origin = np.argsort(origins, kind="stable")
        found: dict[int, list] = {legs: [] for legs in onward}
        for mine in np.split(by_origin, np.flatnonzero(np.diff(origins[by_origin])) + 1):
            ends, totals, stops = dests[mine], delays[mine], np.empty((0, len(mine)), dtype=np.int64)
            for legs in onward if len(mine) else ():
                ends, totals, stops = _one_leg_more(ends, totals, stops, onward[legs])
                if not len(ends):
                    break
                found[legs].append((np.full(len(ends), origins[mine[0]]), ends, totals, stops))
        tables = [_NO_TRIPS.empty_table()]
        for legs, parts in found.items():
            if parts:
                origin, ends, totals, stops = (np.concatenate(part, axis=-1) for part in zip(*parts))
                n, each = len(ends), legs - 1
                stopovers = pa.ListArray.from_arrays(np.arange(0, n * each + 1, each, dtype=np.int32), named.take(pa.array(stops.T.ravel())))
                tables.append(pa.table([named.take(pa.array(origin)), named.take(pa.array(ends)), pa.repeat(key[0], n),
                                        pa.array(np.full(n, legs, dtype=np.int32)), stopovers, pa.array(totals)], schema=_NO_TRIPS))
        return pa.concat_tables(tables)

    return trips


def best_trips_by_legs(flights: DataFrame, year: int = 2008, gap_days: int = 2, cutoff: int = 1200,
                       max_legs: int = 4) -> DataFrame:
    """origin, dest, leg1_date, legs, stopovers, total_delay: the least-delayed trip of two legs, of three and so on.

    The first leg leaves before ``cutoff`` and every later one after it, ``gap_days``
    after the leg before and from where that one ended.  Of equal totals
    the first list of stopovers counts.  Trips may start or end at a null code but not change there.

    A trip of n legs is the best trip of n - 1 legs to its last stopover and one more
    leg.  Trips of different start dates have nothing to do with each other: each date's best legs, at most one
    per route and leg of the trip, meet in one group, which adds leg after leg.
    """
    if max_legs < 2:
        raise ValueError("max_legs must be at least 2")
    best = best_leg_per_day(flights, year, cutoff)
    first = best.where(F.col("half") == MORNING).select("origin", "dest", F.col("flight_date").alias("leg1_date"), "arr_delay")
    starts = F.array(*[F.struct(F.lit(leg).alias("leg"), F.date_sub("flight_date", gap_days * (leg - 1)).alias("leg1_date"))
                       for leg in range(2, max_legs + 1)])
    later = best.where((F.col("half") == AFTERNOON) & F.col("origin").isNotNull()).select(
        "origin", "dest", "arr_delay", F.inline(starts))
    return (first.repartition(TASKS, "leg1_date").groupBy("leg1_date")
            .cogroup(later.repartition(TASKS, "leg1_date").groupBy("leg1_date"))
            .applyInArrow(_trips_of_day(max_legs), _TRIPS))


def plan_trips_from_history(flights: DataFrame, year: int = 2008, gap_days: int = 2, cutoff: int = 1200) -> DataFrame:
    """Two-leg trips chosen by the delays known before ``year``, with how late they really were.

    A flight is expected to be as late as its carrier's flights on that route were on average
    before ``year``; without such flights nobody would plan with it.  Cancelled flights can be chosen too.
    Each leg is the one with the least expected delay; ties go to the earlier time, then the
    lesser carrier and flight number, then the flight that was flown, then the lesser real delay.
    ``total_delay`` is null if a leg was cancelled or its delay is not known.
    """
    route = ["carrier", "origin", "dest"]
    expected = (flights.where(operated_with("arr_delay") & (F.col("flight_date") < F.lit(dt.date(year, 1, 1))))
                .groupBy(*route).agg(F.avg("arr_delay").alias("expected")))
    time = F.col("crs_dep_time")
    planned = flights.where(in_year("flight_date", year) & (time != cutoff)).join(expected, route)
    flown = F.when(~F.col("cancelled"), F.col("arr_delay"))
    choice = F.struct(
        "expected", "crs_dep_time", "carrier", F.col("flight_num").isNull().alias("unnumbered"), "flight_num",
        "cancelled", F.col("arr_delay").isNull().alias("unknown"), "arr_delay", flown.alias("delay"))
    legs = (planned.groupBy("origin", "dest", "flight_date", (time < cutoff).alias("first"))
            .agg(F.min(choice).alias("leg")))
    first = legs.where("first").select("origin", F.col("dest").alias("via"), F.col("flight_date").alias("leg1_date"),
                                       F.col("leg").alias("a"))
    second = legs.where("not first").select(F.col("origin").alias("via"), "dest", F.col("flight_date").alias("leg2_date"),
                                            F.date_sub("flight_date", gap_days).alias("leg1_date"), F.col("leg").alias("b"))
    return first.join(second, ["via", "leg1_date"]).select(
        "origin", "via", "dest", "leg1_date", F.col("a.carrier").alias("leg1_carrier"),
        F.col("a.flight_num").alias("leg1_flight_num"), F.col("a.crs_dep_time").alias("leg1_dep_time"), "leg2_date",
        F.col("b.carrier").alias("leg2_carrier"), F.col("b.flight_num").alias("leg2_flight_num"),
        F.col("b.crs_dep_time").alias("leg2_dep_time"), (F.col("a.expected") + F.col("b.expected")).alias("expected_delay"),
        (F.col("a.delay") + F.col("b.delay")).alias("total_delay"))
