"""What happened shortly before, and what was going on at the same time.

* ``last_cancellation_before_departure``: an as-of join with a time limit.
* ``competing_service_periods``: periods of service, and where two carriers' overlap.

Airports and routes differ in size by orders of magnitude, so both work on slices of
time: a busy airport is dealt into its days, a route's periods into their years.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_MINUTES = 1440


def departure_minute() -> Column:
    """Minutes from 1970-01-01 to the scheduled local departure; null without a date or with an impossible time.

    2400 is midnight at the end of the day.
    """
    time = F.col("crs_dep_time")
    return F.when(time.between(1, 2400) & (time % 100 < 60),
                  F.unix_date("flight_date") * DAY_MINUTES + F.floor(time / 100).cast("int") * 60 + time % 100)


def last_cancellation_before_departure(flights: DataFrame, limit: int = DAY_MINUTES) -> DataFrame:
    """Every operated departure with the last cancelled flight at its airport in the ``limit`` minutes before.

    flight_num, carrier, origin, dest, flight_date, crs_dep_time, dep_delay,
    minutes_since, cancelled_carrier and cancelled_flight_num; the last three are
    null where nothing was cancelled.  Of several cancelled at once, the least carrier counts,
    then the least flight number, nulls last.

    Departures are dealt by airport and day.  Cancellations, reduced to one per airport and
    minute, go to every day within ``limit``; then one pass in order of time carries the last one along.
    """
    if limit < 1:
        raise ValueError("limit must be at least 1")
    timed = flights.withColumn("minute", departure_minute()).where(F.col("minute").isNotNull() & F.col("origin").isNotNull())
    day = F.floor(F.col("minute") / DAY_MINUTES)
    # structs order nulls first, so each value follows a flag that puts nulls last
    first = F.min(F.struct(F.col("carrier").isNull(), "carrier", F.col("flight_num").isNull(), "flight_num"))
    cancelled = (timed.where("cancelled").groupBy("origin", "minute").agg(first.alias("c"))
                 .select("origin", "minute", F.struct("minute", "c.carrier", "c.flight_num").alias("last"),
                         F.explode(F.sequence(day, F.floor((F.col("minute") + limit) / DAY_MINUTES))).alias("day")))
    own = ["flight_num", "carrier", "dest", "flight_date", "crs_dep_time", "dep_delay"]
    departures = timed.where("not cancelled").select("origin", "minute", day.alias("day"), F.struct(*own).alias("own"))
    before = Window.partitionBy("origin", "day").orderBy("minute").rangeBetween(Window.unboundedPreceding, -1)
    both = departures.unionByName(cancelled, allowMissingColumns=True)
    found = both.withColumn("last", F.last("last", ignorenulls=True).over(before)).where(F.col("own").isNotNull())
    since = (F.col("minute") - F.col("last.minute")).cast("int")
    return found.select("own.*", "origin", F.when(since <= limit, since).alias("minutes_since"), "last").select(
        "flight_num", "carrier", "origin", "dest", "flight_date", "crs_dep_time", "dep_delay", "minutes_since",
        F.when(F.col("minutes_since").isNotNull(), F.col("last.carrier")).alias("cancelled_carrier"),
        F.when(F.col("minutes_since").isNotNull(), F.col("last.flight_num")).alias("cancelled_flight_num"))


def service_periods(flights: DataFrame, gap_days: int = 30) -> DataFrame:
    """origin, dest, carrier, first_day, last_day: runs of flight dates that lie at most ``gap_days`` apart."""
    complete = ["carrier", "origin", "dest", "flight_date"]
    days = flights.where("not cancelled").select(*complete).dropna().distinct()
    line = Window.partitionBy("origin", "dest", "carrier").orderBy("flight_date")
    starts = F.coalesce(F.datediff("flight_date", F.lag("flight_date").over(line)) > gap_days, F.lit(True))
    run = F.sum(F.col("starts").cast("int")).over(line)
    return (days.withColumn("starts", starts).withColumn("run", run).groupBy("origin", "dest", "carrier", "run")
            .agg(F.min("flight_date").alias("first_day"), F.max("flight_date").alias("last_day")).drop("run"))


def competing_service_periods(flights: DataFrame, gap_days: int = 30) -> DataFrame:
    """When two carriers served a directed route at the same time.

    origin, dest, carrier_a, carrier_b (a before b by code), overlap_start,
    overlap_end and days, for each pair of service periods that share a day.
    Periods meet in the year their overlap starts in, so those far apart are never compared.
    """
    periods = service_periods(flights, gap_days)
    by_year = periods.withColumn("year", F.explode(F.sequence(F.year("first_day"), F.year("last_day"))))

    def side(name: str) -> DataFrame:
        return by_year.select("origin", "dest", "year", *[F.col(c).alias(f"{c}_{name}")
                                                          for c in ("carrier", "first_day", "last_day")])

    start, end = F.greatest("first_day_a", "first_day_b"), F.least("last_day_a", "last_day_b")
    pairs = side("a").join(side("b"), ["origin", "dest", "year"]).where(
        (F.col("carrier_a") < F.col("carrier_b")) & (start <= end) & (F.year(start) == F.col("year")))
    return pairs.select("origin", "dest", "carrier_a", "carrier_b", start.alias("overlap_start"),
                        end.alias("overlap_end"), (F.datediff(end, start) + 1).alias("days"))
