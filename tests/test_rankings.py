"""Tests; every flight row and raw line written inline here is made up for the tests."""

from __future__ import annotations

import pytest

from aerolag.operators import rankings
from aerolag.plans import rankings as jobs
from tests.helpers import assert_matches_sql, flights_df, norm_rows

# Made-up flights for the test.  Flight 2 has only a departure delay and flight 5 only an arrival delay;
# flight 3 is from 2007 and still counts; flight 6 is cancelled but has
# delays; LAX has no eligible flight; AA and DL tie at ORD.
RANKING_FLIGHTS = """
1,AA,ORD,DFW,2008-01-03,0900,10.00,20.00,0
2,AA,ORD,DFW,2008-01-04,0900,20.00,,0
3,AA,ORD,DEN,2007-06-01,0900,0.00,-5.00,0
4,UA,ORD,DFW,2008-01-03,1000,-4.00,-10.00,0
5,UA,ORD,DEN,2008-01-03,1100,,3.00,0
6,UA,ORD,DEN,2008-01-05,1100,500.00,500.00,1
7,DL,ORD,DFW,2008-01-03,1300,10.00,5.00,0
8,DL,DFW,ORD,2008-01-03,1400,1.00,2.00,0
9,WN,LAX,ORD,2008-01-03,1500,,,1
"""


def _lines(df):
    return sorted(r.line for r in df.collect())


def test_null_and_case_distinct_codes_form_their_own_groups(spark):
    text = """
1,AA,ORD,DFW,2008-01-03,0900,1.00,1.00,0
2,aa,ORD,DFW,2008-01-03,0900,2.00,1.00,0
3,,ORD,DFW,2008-01-03,0900,3.00,1.00,0
4,AA ,,DFW,2008-01-03,0900,4.00,1.00,0
"""
    f = flights_df(spark, text)
    rows = sorted((r.origin or "", r.rank, r.carrier or "", r.avg_dep_delay)
                  for r in rankings.top_carriers_by_origin(f).collect())
    # the null carrier ranks first at ORD (highest mean), its code is empty text here
    assert rows == [("", 1, "AA ", 4.0), ("ORD", 1, "", 3.0), ("ORD", 2, "aa", 2.0), ("ORD", 3, "AA", 1.0)]


def test_cancelled_flights_change_nothing(spark):
    base = flights_df(spark, RANKING_FLIGHTS)
    extra = flights_df(spark, "99,ZZ,ORD,DFW,2008-01-03,0900,999.00,999.00,1")
    a = sorted(map(tuple, rankings.top_carriers_by_origin(base).collect()))
    b = sorted(map(tuple, rankings.top_carriers_by_origin(base.unionByName(extra)).collect()))
    assert a == b


@pytest.mark.parametrize("job,sql", [
    (jobs.top_carriers_by_origin, jobs.TOP_CARRIERS_BY_ORIGIN_SQL),
    (jobs.top_destinations_by_origin, jobs.TOP_DESTINATIONS_BY_ORIGIN_SQL),
    (jobs.top_carriers_by_route, jobs.TOP_CARRIERS_BY_ROUTE_SQL),
    (jobs.top_carriers_by_origin_best_first, jobs.TOP_CARRIERS_BY_ORIGIN_BEST_FIRST_SQL),
    (jobs.top_destinations_by_origin_best_first, jobs.TOP_DESTINATIONS_BY_ORIGIN_BEST_FIRST_SQL),
    (jobs.top_carriers_by_route_best_first, jobs.TOP_CARRIERS_BY_ROUTE_BEST_FIRST_SQL),
    (jobs.yearly_top_carriers_by_origin, jobs.YEARLY_TOP_CARRIERS_BY_ORIGIN_SQL),
    (jobs.mean_dep_delay_by_origin_carrier, jobs.MEAN_DEP_DELAY_BY_ORIGIN_CARRIER_SQL),
    (jobs.mean_dep_delay_by_route, jobs.MEAN_DEP_DELAY_BY_ROUTE_SQL),
    (jobs.mean_arr_delay_by_route_carrier, jobs.MEAN_ARR_DELAY_BY_ROUTE_CARRIER_SQL),
    (jobs.worst_days_by_origin, jobs.WORST_DAYS_BY_ORIGIN_SQL),
])
def test_rankings_match_sql(spark, small_dir, job, sql):
    assert_matches_sql(job(spark, small_dir), small_dir, sql)


def test_ranking_plan_stays_in_the_jvm(spark, small_dir):
    plan = jobs.top_carriers_by_origin(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_rankings_from_one_aggregation_equal_direct_rankings(spark, small_dir):
    from aerolag.sources.tables import read_flights
    f = read_flights(spark, small_dir)
    q1, q2, q3 = rankings.all_three_rankings(f)
    assert norm_rows(q1.collect()) == norm_rows(rankings.top_carriers_by_origin(f).collect())
    assert norm_rows(q2.collect()) == norm_rows(rankings.top_destinations_by_origin(f).collect())
    assert norm_rows(q3.collect()) == norm_rows(rankings.top_carriers_by_route(f).collect())


def test_ranking_scan_reads_only_needed_columns(spark, small_dir):
    plan = jobs.top_carriers_by_origin(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    schemas = [line for line in plan.split("\n") if "ReadSchema" in line or "FileScan" in line]
    assert schemas
    for line in schemas:
        assert "flight_num" not in line and "arr_delay" not in line and "flight_date" not in line
