"""Delay rankings: mean delay per group and the top ten items of each group.

The three classic rankings are

* carriers by origin, on departure delay,
* destinations by origin, on departure delay,
* carriers by directed route, on arrival delay.

A flight counts when it was not cancelled and has the ranked delay; the score
is the plain mean, with no minimum sample size.  ``order='worst_first'`` (the
default) lists the highest mean delay first - the delay report the text
lines have always carried, even where it is described as on-time performance;
``order='best_first'`` lists the lowest first, which changes which items
survive the cut, not only their order.  Ties go to the item code, ascending,
with null last, so results are deterministic.

Plan shape: one hash aggregation with a map-side partial step (a hub airport
with a tenth of all flights collapses to a handful of partial rows per task),
then a second, tiny shuffle of the per-group means for the window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolag.functions.columns import operated, operated_with
from aerolag.operators.topk import top_k_per_group

WORST_FIRST = "worst_first"
BEST_FIRST = "best_first"


def mean_delay(flights: DataFrame, keys: Sequence[str], delay_col: str, avg_col: str,
               count_col: str | None = "flights") -> DataFrame:
    """Plain mean of ``delay_col`` per ``keys`` over operated flights that have it."""
    aggs = []
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    aggs.append(F.avg(delay_col).alias(avg_col))
    return (flights.where(operated_with(delay_col))
            .groupBy(*keys).agg(*aggs))


def ranked_mean_delay(flights: DataFrame, group_cols: Sequence[str], item_col: str,
                      delay_col: str, avg_col: str, k: int = 10,
                      order: str = WORST_FIRST) -> DataFrame:
    """Per group, the ``k`` items with the highest (or lowest) mean delay."""
    if order not in (WORST_FIRST, BEST_FIRST):
        raise ValueError(f"order must be {WORST_FIRST!r} or {BEST_FIRST!r}")
    means = mean_delay(flights, [*group_cols, item_col], delay_col, avg_col, count_col=None)
    score = F.col(avg_col).desc() if order == WORST_FIRST else F.col(avg_col).asc()
    ranked = top_k_per_group(means, group_cols, [score, F.col(item_col).asc_nulls_last()], k)
    return ranked.select(*group_cols, "rank", item_col, avg_col)


def delay_sums(flights: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """origin, dest, carrier with sums and counts of both delays over eligible flights, apart for each value of ``within``.

    One pass feeds all three rankings: departure-delay rankings sum the
    ``dep_*`` columns over destinations or carriers, the route ranking uses
    the rows as they are.  Its size is routes times carriers, however many
    flights there are.
    """
    dep_ok, arr_ok = operated_with("dep_delay"), operated_with("arr_delay")
    return (flights.where(operated())
            .groupBy(*within, "origin", "dest", "carrier")
            .agg(F.sum(F.when(dep_ok, F.col("dep_delay"))).alias("dep_sum"),
                 F.count(F.when(dep_ok, 1)).alias("dep_n"),
                 F.sum(F.when(arr_ok, F.col("arr_delay"))).alias("arr_sum"),
                 F.count(F.when(arr_ok, 1)).alias("arr_n")))


def ranked_from_sums(sums: DataFrame, group_cols: Sequence[str], item_col: str, prefix: str,
                     avg_col: str, k: int = 10, order: str = WORST_FIRST) -> DataFrame:
    """A ranking computed from ``delay_sums`` rather than from the flights."""
    means = (sums.where(F.col(f"{prefix}_n") > 0)
             .groupBy(*group_cols, item_col)
             .agg((F.sum(f"{prefix}_sum") / F.sum(f"{prefix}_n")).alias(avg_col)))
    score = F.col(avg_col).desc() if order == WORST_FIRST else F.col(avg_col).asc()
    ranked = top_k_per_group(means, group_cols, [score, F.col(item_col).asc_nulls_last()], k)
    return ranked.select(*group_cols, "rank", item_col, avg_col)


def all_three_rankings(flights: DataFrame, k: int = 10,
                       order: str = WORST_FIRST) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(carriers by origin, destinations by origin, carriers by route) from ``delay_sums``."""
    sums = delay_sums(flights)
    return (ranked_from_sums(sums, ["origin"], "carrier", "dep", "avg_dep_delay", k, order),
            ranked_from_sums(sums, ["origin"], "dest", "dep", "avg_dep_delay", k, order),
            ranked_from_sums(sums, ["origin", "dest"], "carrier", "arr", "avg_arr_delay", k, order))


def top_carriers_by_origin(flights: DataFrame, k: int = 10, order: str = WORST_FIRST,
                           within: Sequence[str] = ()) -> DataFrame:
    """origin, rank, carrier, avg_dep_delay."""
    return ranked_mean_delay(flights, [*within, "origin"], "carrier", "dep_delay", "avg_dep_delay", k, order)


def top_destinations_by_origin(flights: DataFrame, k: int = 10, order: str = WORST_FIRST,
                               within: Sequence[str] = ()) -> DataFrame:
    """origin, rank, dest, avg_dep_delay."""
    return ranked_mean_delay(flights, [*within, "origin"], "dest", "dep_delay", "avg_dep_delay", k, order)


def top_carriers_by_route(flights: DataFrame, k: int = 10, order: str = WORST_FIRST,
                          within: Sequence[str] = ()) -> DataFrame:
    """origin, dest, rank, carrier, avg_arr_delay (routes are directed)."""
    return ranked_mean_delay(flights, [*within, "origin", "dest"], "carrier", "arr_delay", "avg_arr_delay", k, order)


def yearly_top_carriers_by_origin(flights: DataFrame, k: int = 10, order: str = WORST_FIRST) -> DataFrame:
    """year, origin, rank, carrier, avg_dep_delay: the origin ranking within each calendar year."""
    dated = (flights.where(F.col("flight_date").isNotNull())
             .withColumn("year", F.year("flight_date").cast("int")))
    return ranked_mean_delay(dated, ["year", "origin"], "carrier", "dep_delay", "avg_dep_delay", k, order)


def mean_dep_delay_by_origin_carrier(flights: DataFrame) -> DataFrame:
    """origin, carrier, flights, avg_dep_delay for every pair, without a cut."""
    return mean_delay(flights, ["origin", "carrier"], "dep_delay", "avg_dep_delay")


def mean_dep_delay_by_route(flights: DataFrame) -> DataFrame:
    """origin, dest, flights, avg_dep_delay for every directed route."""
    return mean_delay(flights, ["origin", "dest"], "dep_delay", "avg_dep_delay")


def mean_arr_delay_by_route_carrier(flights: DataFrame) -> DataFrame:
    """origin, dest, carrier, flights, avg_arr_delay for every route and carrier."""
    return mean_delay(flights, ["origin", "dest", "carrier"], "arr_delay", "avg_arr_delay")


def worst_days_by_origin(flights: DataFrame, k: int = 10) -> DataFrame:
    """origin, rank, flight_date, flights, avg_dep_delay: each origin's worst days."""
    daily = mean_delay(flights.where(F.col("flight_date").isNotNull()),
                       ["origin", "flight_date"], "dep_delay", "avg_dep_delay")
    ranked = top_k_per_group(daily, ["origin"],
                             [F.col("avg_dep_delay").desc(), F.col("flight_date").asc()], k)
    return ranked.select("origin", "rank", "flight_date", "flights", "avg_dep_delay")
