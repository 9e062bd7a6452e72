"""Tests; every flight row and raw line written inline here is made up for the tests."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from aerolag.plans import analytics as jobs
from aerolag.sources.tables import read_flights
from tests.helpers import assert_matches_sql, duck, flights_df


@pytest.mark.parametrize("job,sql", [
    (jobs.carrier_delay_scorecard, jobs.CARRIER_DELAY_SCORECARD_SQL),
    (jobs.on_time_arrival_share_by_carrier, jobs.ON_TIME_ARRIVAL_SHARE_BY_CARRIER_SQL),
    (jobs.cancellation_rate_by_origin_month, jobs.CANCELLATION_RATE_BY_ORIGIN_MONTH_SQL),
    (jobs.delay_by_departure_hour, jobs.DELAY_BY_DEPARTURE_HOUR_SQL),
    (jobs.route_monthly_delay_trend, jobs.ROUTE_MONTHLY_DELAY_TREND_SQL),
    (jobs.busiest_routes_by_year, jobs.BUSIEST_ROUTES_BY_YEAR_SQL),
    (jobs.airport_daily_traffic, jobs.AIRPORT_DAILY_TRAFFIC_SQL),
    (jobs.carrier_route_share, jobs.CARRIER_ROUTE_SHARE_SQL),
    (jobs.route_network_degree, jobs.ROUTE_NETWORK_DEGREE_SQL),
    (jobs.carrier_year_over_year_delay, jobs.CARRIER_YEAR_OVER_YEAR_DELAY_SQL),
    (jobs.delay_histogram_by_carrier, jobs.DELAY_HISTOGRAM_BY_CARRIER_SQL),
    (jobs.rolling_7day_origin_delay, jobs.ROLLING_7DAY_ORIGIN_DELAY_SQL),
    (jobs.route_service_span, jobs.ROUTE_SERVICE_SPAN_SQL),
    (jobs.flight_number_reuse, jobs.FLIGHT_NUMBER_REUSE_SQL),
    (jobs.delay_percentiles_by_carrier, jobs.DELAY_PERCENTILES_BY_CARRIER_SQL),
    (jobs.dedupe_flights, jobs.DEDUPE_FLIGHTS_SQL),
    (jobs.duplicate_flight_records, jobs.DUPLICATE_FLIGHT_RECORDS_SQL),
    (jobs.null_profile_by_month, jobs.NULL_PROFILE_BY_MONTH_SQL),
    (jobs.malformed_airport_codes, jobs.MALFORMED_AIRPORT_CODES_SQL),
    (jobs.flight_rule_violations, jobs.FLIGHT_RULE_VIOLATIONS_SQL),
    (jobs.last_cancellation_before_departure, jobs.LAST_CANCELLATION_BEFORE_DEPARTURE_SQL),
    (jobs.competing_service_periods, jobs.COMPETING_SERVICE_PERIODS_SQL),
])
def test_analytics_match_sql(spark, small_dir, job, sql):
    assert_matches_sql(job(spark, small_dir), small_dir, sql)


def _operated_arr_delays(small_dir, keys):
    _, rows = duck(small_dir, f"SELECT {keys}, arr_delay FROM ontime_flights "
                              "WHERE cancelled = false AND arr_delay IS NOT NULL")
    groups = defaultdict(list)
    for r in rows:
        groups[tuple(r[:-1])].append(r[-1])
    return groups


def _within_rank(values, v, p, tol=0.01):
    n = len(values)
    t = math.ceil(p * n / 100)
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return v in values and below <= t + tol * n and at_or_below >= t - tol * n


def test_approx_quantiles_within_rank_error(spark, small_dir):
    groups = _operated_arr_delays(small_dir, "carrier")
    for r in jobs.approx_delay_quantiles_by_carrier(spark, small_dir).collect():
        vals = groups[(r.carrier,)]
        assert r.flights == len(vals)
        for p in (50, 90, 99):
            assert _within_rank(vals, r[f"p{p}"], p)


def test_approx_route_median_within_rank_error(spark, small_dir):
    groups = _operated_arr_delays(small_dir, "origin, dest")
    got = jobs.approx_median_delay_by_route(spark, small_dir).collect()
    assert len(got) == len(groups)
    for r in got:
        assert _within_rank(groups[(r.origin, r.dest)], r.median_arr_delay, 50)


def test_approx_distinct_counts_within_five_percent(spark, small_dir):
    _, exact = duck(small_dir, "SELECT carrier, count(DISTINCT flight_num) FROM ontime_flights GROUP BY 1")
    truth = dict(exact)
    got = {r.carrier: r.est_flight_nums for r in jobs.approx_distinct_flight_numbers_by_carrier(spark, small_dir).collect()}
    assert set(got) == set(truth)
    for k, v in truth.items():
        assert abs(got[k] - v) <= 0.05 * v
    _, exact = duck(small_dir, "SELECT carrier, CAST(year(flight_date) AS INTEGER), count(DISTINCT (origin, dest)) "
                               "FROM ontime_flights WHERE cancelled = false AND flight_date IS NOT NULL "
                               "AND origin IS NOT NULL AND dest IS NOT NULL GROUP BY 1, 2")
    truth = {(c, y): n for c, y, n in exact}
    got = {(r.carrier, r.year): r.est_routes for r in jobs.approx_distinct_routes_by_carrier(spark, small_dir).collect()}
    assert set(got) == set(truth)
    for k, v in truth.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_heavy_hitters_bounds(spark, small_dir):
    _, rows = duck(small_dir, "SELECT origin, dest, count(*) FROM ontime_flights WHERE cancelled = false GROUP BY 1, 2")
    n = sum(c for _, _, c in rows)
    truth = {(o, d): c for o, d, c in rows}
    got = {(r.origin, r.dest): r.est_flights for r in jobs.approx_route_heavy_hitters(spark, small_dir).collect()}
    for k, c in truth.items():
        if c >= 0.01 * n:
            assert k in got
        if c < 0.009 * n:
            assert k not in got
    for k, est in got.items():
        assert abs(est - truth[k]) <= 0.001 * n


def test_dedupe_laws(spark, tiny_dir):
    from aerolag.operators import quality
    flights = read_flights(spark, tiny_dir)
    once = quality.dedupe_flights(flights)
    twice = quality.dedupe_flights(once)
    assert Counter(map(tuple, once.collect())) == Counter(map(tuple, twice.collect()))
    removed = flights.count() - once.count()
    copies = quality.duplicate_flight_records(flights).collect()
    assert sum(r.copies for r in copies) - len(copies) == removed


def test_rule_violations_by_hand(spark):
    from aerolag.operators import quality
    # made-up records, each breaking known rules
    f = flights_df(spark, """
1,AA,ORD,ORD,2008-01-03,0960,1.00,1.00,0
2,,ord,DFW,,2400,1.00,1.00,0
3,AA,ORD,DFW,2008-01-03,0905,1.00,1.00,0
""")
    got = sorted((r.flight_num, r.rule) for r in quality.flight_rule_violations(f).collect())
    assert got == [("1", "bad_time"), ("1", "same_airport"), ("2", "code_format"),
                   ("2", "null_code"), ("2", "null_date")]


def test_records_are_dealt_out_before_they_are_grouped(spark, tiny_dir):
    plan = jobs.dedupe_flights(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert plan.rindex("HashAggregate") < plan.index("Exchange")
