"""Trips of several legs, planned trips and the delay cube; all flights are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations
from math import ceil

from aerolag.operators import delay_cube, trip_plans
from aerolag.plans import rankings as jobs
from tests.helpers import assert_matches_sql, flights_df


def some_flights(spark, count, seed, dates, airports=("A", "B", "C", "a", "")):
    rng = random.Random(seed)
    return flights_df(spark, "\n".join(
        f"{rng.choice(['1', '2', ''])},{rng.choice(['AA', 'UA', ''])},{rng.choice(airports)},{rng.choice(airports)},"
        f"{rng.choice(dates)},{rng.choice(['0900', '1159', '1200', '1300', ''])},1.00,"
        f"{rng.choice(['', *[f'{k}.00' for k in range(-3, 9)]])},{int(rng.random() < .1)}" for _ in range(count)))


def test_trips_by_legs_equal_full_enumeration(spark):
    flights = some_flights(spark, 160, 5, [f"2008-03-{d:02}" for d in range(1, 9)] + ["2007-12-31", ""])
    legs = [f for f in flights.collect() if not f.cancelled and f.arr_delay is not None and f.crs_dep_time
            and f.flight_date and f.flight_date.year == 2008]
    expected = {}
    trips = [([f], f.arr_delay) for f in legs if f.crs_dep_time < 1200]
    for _ in range(3):
        trips = [([*t, f], total + f.arr_delay) for t, total in trips for f in legs
                 if f.crs_dep_time > 1200 and f.origin and f.origin == t[-1].dest
                 and f.flight_date == t[-1].flight_date + dt.timedelta(2)]
        for trip, total in trips:
            key = trip[0].origin, trip[-1].dest, trip[0].flight_date, len(trip)
            found = total, [f.dest for f in trip[:-1]]
            expected[key] = min(expected.get(key, found), found)
    rows = trip_plans.best_trips_by_legs(flights.unionByName(flights)).collect()
    assert {key[3] for key in expected} == {2, 3, 4} and len(rows) == len(expected)
    assert {(r.origin, r.dest, r.leg1_date, r.legs): (r.total_delay, r.stopovers) for r in rows} == expected


def test_legs_are_added_without_a_row_per_pair_of_legs(spark, capsys):
    trip_plans.best_trips_by_legs(some_flights(spark, 9, 1, ["2008-03-01"])).explain()
    plan = capsys.readouterr().out
    assert "FlatMapCoGroupsInArrow" in plan and "Join" not in plan


def test_trip_jobs_match_sql(spark, small_dir):
    assert_matches_sql(jobs.best_trips_up_to_four_legs(spark, small_dir), small_dir, jobs.BEST_TRIPS_UP_TO_FOUR_LEGS_SQL)
    assert_matches_sql(jobs.plan_trips_from_history(spark, small_dir), small_dir, jobs.PLAN_TRIPS_FROM_HISTORY_SQL)


def test_plans_do_not_depend_on_what_happens_later(spark):
    known = some_flights(spark, 200, 1, ["2006-01-01", "2007-12-31"])
    later = some_flights(spark, 200, 2, ["2008-03-01", "2008-03-03", "2008-03-05"]).dropDuplicates(
        ["carrier", "flight_num", "origin", "dest", "flight_date", "crs_dep_time"]).persist()
    changed = later.selectExpr("* except (arr_delay, cancelled)", "-7 * arr_delay AS arr_delay", "NOT cancelled AS cancelled")
    plans = [{tuple(r) for r in trip_plans.plan_trips_from_history(known.unionByName(rows)).drop("total_delay").collect()}
             for rows in (later, changed)]
    assert plans[0] and plans[0] == plans[1]


def check_cube(rows, flights):
    flights = [f for f in flights if not f.cancelled and f.arr_delay is not None]
    found = {(r.level, r.carrier, r.origin, r.year): r for r in rows}
    assert len(found) == len(rows)
    groups = {}
    for f in flights:
        values = {"carrier": f.carrier, "origin": f.origin, "year": f.flight_date and f.flight_date.year}
        for size in range(4):
            for kept in combinations(values, size):
                key = ",".join(kept) or "total", *[values[c] if c in kept else None for c in values]
                groups.setdefault(key, []).append(f)
    assert found.keys() == groups.keys()
    for key, members in groups.items():
        row, delays, n = found[key], [f.arr_delay for f in members], len(members)
        assert row.flights == n
        for p, value in ((50, row.p50), (90, row.p90)):
            rank = ceil(p * n / 100)
            assert value in delays
            assert sum(d < value for d in delays) <= rank + .01 * n and sum(d <= value for d in delays) >= rank - .01 * n
        routes = len({(f.origin, f.dest) for f in members if f.origin and f.dest})
        assert abs(row.est_routes - routes) <= .05 * routes


def test_cube_levels_and_renewed_months(spark, scratch):
    dates = ["2007-12-31", "2008-01-01", "2008-02-01", ""]
    flights = some_flights(spark, 3000, 3, dates)
    path = f"{scratch}/summaries"
    delay_cube.store_month_summaries(flights, path)
    check_cube(delay_cube.delay_cube(spark, path).collect(), flights.collect())

    # one month comes anew with other airports, another one with nothing but a cancelled flight
    january = some_flights(spark, 500, 4, ["2008-01-07"], ("A", "Z")).unionByName(
        flights_df(spark, "1,AA,A,B,2008-02-02,0900,,,1"))
    left = flights.where("flight_date IS NULL OR flight_date < '2008-01-01'")
    delay_cube.store_month_summaries(january, path)
    gone = flights.where("flight_date = '2008-02-01'").count()
    rows = delay_cube.delay_cube(spark, path).collect()
    assert gone
    check_cube(rows, left.unionByName(january).collect())


def test_cube_of_no_flights_is_empty(spark, scratch):
    delay_cube.store_month_summaries(flights_df(spark, "1,AA,A,B,2008-02-02,0900,,,1"), f"{scratch}/none")
    assert delay_cube.delay_cube(spark, f"{scratch}/none").collect() == []


def test_cube_of_many_values_stays_within_its_error(spark, scratch):
    flights = spark.range(300_000).selectExpr(
        "'1' AS flight_num", "'AA' AS carrier", "'A' AS origin", "'B' AS dest", "date_add(DATE '2007-01-01', int(id % 700)) AS flight_date",
        "900 AS crs_dep_time", "1D AS dep_delay", "double(xxhash64(id)) AS arr_delay", "false AS cancelled").persist()
    delay_cube.store_month_summaries(flights, f"{scratch}/many")
    total = delay_cube.delay_cube(spark, f"{scratch}/many").where("level = 'total'").first()
    for share, value in ((.5, total.p50), (.9, total.p90)):
        assert abs(flights.where(flights.arr_delay <= value).count() / 300_000 - share) < .01
