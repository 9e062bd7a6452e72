"""Tests; every flight row and raw line written inline here is made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from aerolag.operators import models
from aerolag.plans import analytics as jobs
from aerolag.sources.tables import read_flights
from tests.helpers import duck, flights_df


def test_arrival_delay_beats_the_shifted_departure_baseline(spark, small_dir, scratch):
    out = jobs.predict_arrival_delay(spark, small_dir, f"{scratch}/arr")
    _, base = duck(small_dir, """
        WITH tr AS (SELECT avg(arr_delay - dep_delay) AS m FROM ontime_flights
                    WHERE cancelled = false AND dep_delay IS NOT NULL AND arr_delay IS NOT NULL
                      AND flight_date < DATE '2008-01-01')
        SELECT avg(abs(arr_delay - (dep_delay + tr.m))), count(*) FROM ontime_flights, tr
        WHERE cancelled = false AND dep_delay IS NOT NULL AND arr_delay IS NOT NULL
          AND year(flight_date) = 2008""")
    base_mae, n = base[0]
    got = out.agg(F.avg(F.abs(F.col("predicted_arr_delay") - F.col("arr_delay"))),
                  F.count(F.lit(1)), F.count("predicted_arr_delay")).first()
    assert got[1] == n and got[2] == n
    assert got[0] <= base_mae
    loaded = models.ArrivalDelayModel.load(spark, f"{scratch}/arr")
    again = loaded.transform(read_flights(spark, small_dir).where("year(flight_date) = 2008 and not cancelled "
                                                                  "and dep_delay is not null and arr_delay is not null"))
    assert again.count() == n


def test_cancellation_scores_are_calibrated_enough(spark, small_dir, scratch):
    out = jobs.predict_cancellation(spark, small_dir, f"{scratch}/cancel")
    _, base = duck(small_dir, """
        WITH tr AS (SELECT avg(CASE WHEN cancelled THEN 1.0 ELSE 0.0 END) AS p FROM ontime_flights
                    WHERE flight_date < DATE '2008-01-01')
        SELECT avg(power(tr.p - CASE WHEN cancelled THEN 1.0 ELSE 0.0 END, 2)), count(*)
        FROM ontime_flights, tr WHERE year(flight_date) = 2008""")
    base_brier, n = base[0]
    c = F.when(F.col("cancelled"), 1.0).otherwise(0.0)
    got = out.agg(F.avg((F.col("p_cancelled") - c) ** 2), F.count(F.lit(1)),
                  F.min("p_cancelled"), F.max("p_cancelled"), F.count("p_cancelled")).first()
    assert got[1] == n and got[4] == n
    assert 0.0 <= got[2] <= got[3] <= 1.0
    assert got[0] <= base_brier + 0.001
    model, rate = models.load_cancellation(spark, f"{scratch}/cancel")
    assert 0 < rate < 1


def test_cancellation_trains_on_counted_combinations(spark):
    flights = flights_df(spark, "\n".join(f"{n},AA,B,C,2007-03-0{n % 9 + 1},0805,,,{n % 2}" for n in range(40)))
    counted = models._counted(models._cancel_features(flights)).select("carrier", "dep_hour_s", "month_s", "label", "flights")
    assert sorted(map(tuple, counted.collect())) == [("AA", "8", "3", 0.0, 20.0), ("AA", "8", "3", 1.0, 20.0)]
