"""Cancellations before departures and competing carriers; all flights are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

from aerolag.operators import timelines
from tests.helpers import flights_df


def minute(r):
    return r.flight_date.toordinal() * 1440 + r.crs_dep_time // 100 * 60 + r.crs_dep_time % 100


def test_last_cancellation_equals_a_nested_loop(spark):
    rng = random.Random(7)
    times = ["0001", "0030", "1200", "1259", "1260", "2359", "2400", "2401", "0000", ""]
    lines = [f"{rng.choice(['1', '2', ''])},{rng.choice(['AA', 'UA', ''])},{rng.choice(['ORD', 'ord', ''])},DFW,"
             f"{rng.choice(['2008-02-28', '2008-02-29', '2008-03-01', '2008-03-02', ''])},{rng.choice(times)},"
             f"{k}.00,,{int(rng.random() < .3)}" for k in range(400)]
    flights = flights_df(spark, "\n".join(lines))
    rows = [r for r in flights.collect() if r.flight_date and r.origin and r.crs_dep_time
            and r.crs_dep_time <= 2400 and r.crs_dep_time % 100 < 60]
    for limit in (1440, 60, 3000):
        expected = {}
        for r in (r for r in rows if not r.cancelled):
            near = [(minute(r) - minute(c), c.carrier is None, c.carrier or "", c.flight_num is None, c.flight_num or "")
                    for c in rows if c.cancelled and c.origin == r.origin and 1 <= minute(r) - minute(c) <= limit]
            since, no_carrier, carrier, no_number, number = min(near, default=(None, True, "", True, ""))
            expected[r.dep_delay] = since, None if no_carrier else carrier, None if no_number else number
        found = timelines.last_cancellation_before_departure(flights, limit).collect()
        assert len(found) == len(expected)
        assert {r.dep_delay: (r.minutes_since, r.cancelled_carrier, r.cancelled_flight_num) for r in found} == expected


def test_competing_days_equal_a_count_by_day(spark):
    rng = random.Random(3)
    first = dt.date(2006, 11, 1)
    lines = [f"1,{carrier},ORD,{dest},{first + dt.timedelta(rng.randint(0, 800))},0900,,,{int(rng.random() < .1)}"
             for carrier in ("AA", "UA", "DL") for dest in ("DFW", "LAX") for _ in range(25)]
    flights = flights_df(spark, "\n".join(lines))
    in_service = {}
    for key in {(r.dest, r.carrier) for r in flights.collect()}:
        days = sorted({r.flight_date for r in flights.collect() if (r.dest, r.carrier) == key and not r.cancelled})
        in_service[key] = set(days) | {a + dt.timedelta(k) for a, b in zip(days, days[1:])
                                       if (b - a).days <= 30 for k in range((b - a).days)}
    found = timelines.competing_service_periods(flights).collect()
    for dest in ("DFW", "LAX"):
        for a, b in combinations(["AA", "DL", "UA"], 2):
            rows = [r for r in found if (r.dest, r.carrier_a, r.carrier_b) == (dest, a, b)]
            shared = in_service[dest, a] & in_service[dest, b]
            assert sum(r.days for r in rows) == len(shared)
            assert {r.overlap_start + dt.timedelta(k) for r in rows for k in range(r.days)} == shared
