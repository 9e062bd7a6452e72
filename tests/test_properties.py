"""Randomised checks against brute force; every generated flight is made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from aerolag.functions.columns import FLIGHT_SCHEMA
from aerolag.operators import itineraries, rankings

CODES = st.sampled_from(["AAA", "BBB", "CCC", "aaa", "BBB ", None])
CARRIERS = st.sampled_from(["AA", "UA", "DL", "aa", None])
DATES = st.sampled_from([dt.date(2008, 2, 27), dt.date(2008, 2, 28), dt.date(2008, 2, 29),
                         dt.date(2008, 3, 1), dt.date(2008, 12, 30), dt.date(2009, 1, 1), None])
TIMES = st.sampled_from([5, 900, 1159, 1200, 1201, 1700, 2400, None])
DELAYS = st.one_of(st.none(), st.integers(-30, 60).map(float))
FLIGHT = st.tuples(st.just("1"), CARRIERS, CODES, CODES, DATES, TIMES, DELAYS, DELAYS, st.booleans())
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def brute_rankings(rows):
    sums = defaultdict(lambda: [0.0, 0])
    for r in rows:
        if r[8] is False and r[6] is not None:
            s = sums[(r[2], r[1])]
            s[0] += r[6]
            s[1] += 1
    by_origin = defaultdict(list)
    for (o, c), (s, n) in sums.items():
        by_origin[o].append((c, s / n))
    out = set()
    for o, items in by_origin.items():
        items.sort(key=lambda x: (-x[1], x[0] is None, x[0] or ""))
        for i, (c, a) in enumerate(items[:10], start=1):
            out.add((o, i, c, round(a, 9)))
    return out


def brute_trips(rows):
    legs = [r for r in rows if r[8] is False and r[7] is not None and r[5] is not None
            and r[4] is not None and r[4].year == 2008]
    best = {}
    for a in legs:
        if a[5] >= 1200:
            continue
        for b in legs:
            if b[5] <= 1200 or a[3] is None or a[3] != b[2] or b[4] != a[4] + dt.timedelta(days=2):
                continue
            key = (a[2], a[3], b[3], a[4])
            cand = (a[7] + b[7], a[5], b[5], a[7], b[7], b[4])
            if key not in best or cand[:3] < best[key][:3]:
                best[key] = cand
    return {(k[0], k[1], k[2], k[3], v[1], v[3], v[5], v[2], v[4], v[0]) for k, v in best.items()}


@SETTINGS
@given(st.lists(FLIGHT, min_size=1, max_size=40))
def test_rankings_equal_brute_force_for_any_partitioning(spark, rows):
    df = spark.createDataFrame(rows, FLIGHT_SCHEMA)
    expected = brute_rankings(rows)
    for variant in (df.coalesce(1), df.repartition(5)):
        got = {(r.origin, r.rank, r.carrier, round(r.avg_dep_delay, 9))
               for r in rankings.top_carriers_by_origin(variant).collect()}
        assert got == expected


@SETTINGS
@given(st.lists(FLIGHT, min_size=1, max_size=40))
def test_trips_equal_all_pairs_brute_force(spark, rows):
    df = spark.createDataFrame(rows, FLIGHT_SCHEMA).repartition(3)
    got = {tuple(r) for r in itineraries.best_two_leg_trips(df).collect()}
    assert got == brute_trips(rows)
