"""Tests; every flight row and raw line written inline here is made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from aerolag.operators import itineraries
from aerolag.plans import rankings as jobs
from tests.helpers import assert_matches_sql, flights_df

# Made-up flights for the test: edge times (1159, 1200, 1201, 2400), a leap day,
# cancelled and delay-less legs, and trips that cross the year boundary.
ITINERARY_FLIGHTS = """
11,AA,ORD,DFW,2008-02-28,0800,0.00,10.00,0
12,UA,ORD,DFW,2008-02-28,1159,,-5.00,0
13,DL,ORD,DFW,2008-02-28,1200,0.00,-60.00,0
14,WN,ORD,DFW,2008-02-28,0700,0.00,-70.00,1
21,AA,DFW,LAX,2008-03-01,1201,0.00,3.00,0
22,UA,DFW,LAX,2008-03-01,1800,0.00,3.00,0
23,DL,DFW,LAX,2008-03-01,1200,0.00,-60.00,0
24,AA,DFW,LAX,2008-02-29,1500,0.00,-80.00,0
25,AA,DFW,LAX,2008-03-02,1500,0.00,-80.00,0
26,AA,DFW,ORD,2008-03-01,2400,0.00,7.00,0
27,AA,DFW,SEA,2008-03-01,1600,0.00,,0
31,AA,BOS,JFK,2008-12-30,0900,0.00,1.00,0
32,AA,JFK,MIA,2009-01-01,1500,0.00,1.00,0
33,AA,BOS,JFK,2007-12-31,0900,0.00,1.00,0
34,AA,JFK,MIA,2008-01-02,1500,0.00,1.00,0
41,AA,SEA,DEN,2008-05-01,0005,0.00,0.00,0
42,AA,DEN,ATL,2008-05-03,1300,0.00,-2.00,0
"""


def test_repeated_rows_change_trips_but_double_pair_counts(spark):
    f = flights_df(spark, ITINERARY_FLIGHTS)
    twice = f.unionByName(f)
    assert sorted(map(tuple, itineraries.best_two_leg_trips(f).collect())) == \
        sorted(map(tuple, itineraries.best_two_leg_trips(twice).collect()))
    once = {(r.origin, r.via, r.dest): r.pairs for r in itineraries.two_leg_pair_counts(f).collect()}
    doubled = {(r.origin, r.via, r.dest): r.pairs for r in itineraries.two_leg_pair_counts(twice).collect()}
    assert once[("ORD", "DFW", "LAX")] == 4 and doubled[("ORD", "DFW", "LAX")] == 16


def test_null_stopover_never_connects(spark):
    f = flights_df(spark, """
1,AA,ORD,,2008-02-28,0800,0.00,10.00,0
2,AA,,LAX,2008-03-01,1500,0.00,3.00,0
""")
    assert itineraries.best_two_leg_trips(f).count() == 0


def test_parameters(spark):
    f = flights_df(spark, """
1,AA,ORD,DFW,2007-02-28,0800,0.00,10.00,0
2,AA,DFW,LAX,2007-03-03,1000,0.00,3.00,0
""")
    got = itineraries.best_two_leg_trips(f, year=2007, gap_days=3, cutoff=900).collect()
    assert [(r.origin, r.via, r.dest, r.total_delay) for r in got] == [("ORD", "DFW", "LAX", 13.0)]


def test_lookup_ranks_stopovers(spark):
    f = flights_df(spark, """
1,AA,ORD,DFW,2008-02-28,0800,0.00,10.00,0
2,AA,DFW,LAX,2008-03-01,1500,0.00,3.00,0
3,AA,ORD,DEN,2008-02-28,0900,0.00,1.00,0
4,AA,DEN,LAX,2008-03-01,1300,0.00,2.00,0
5,AA,DEN,SEA,2008-03-01,1300,0.00,-9.00,0
""")
    got = itineraries.best_trip_lookup(f, "ORD", "LAX", "2008-02-28").collect()
    assert [(r.rank, r.via, r.total_delay) for r in got] == [(1, "DEN", 3.0), (2, "DFW", 13.0)]
    assert got[0].leg2_date == dt.date(2008, 3, 1)


@pytest.mark.parametrize("job,sql", [
    (jobs.best_two_leg_trips, jobs.BEST_TWO_LEG_TRIPS_SQL),
    (jobs.two_leg_pair_counts, jobs.TWO_LEG_PAIR_COUNTS_SQL),
    (jobs.best_leg_per_day, jobs.BEST_LEG_PER_DAY_SQL),
])
def test_itineraries_match_all_pairs_sql(spark, small_dir, job, sql):
    assert_matches_sql(job(spark, small_dir), small_dir, sql)


def test_trip_plan_has_no_cartesian_product(spark, small_dir):
    plan = jobs.best_two_leg_trips(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert "Python" not in plan


def test_trip_scan_pushes_the_year_to_parquet(spark, small_dir):
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        jobs.best_two_leg_trips(spark, small_dir).explain("formatted")
    plan = buf.getvalue()
    assert "GreaterThanOrEqual(flight_date,2008-01-01)" in plan
    assert "LessThanOrEqual(flight_date,2008-12-31)" in plan
    assert "flight_num" not in plan
