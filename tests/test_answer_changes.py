"""Published answers after a delivery; all flights are made up for the tests."""

from __future__ import annotations

import os

import pytest

from aerolag.operators.itineraries import best_two_leg_trips
from aerolag.plans.answers import answer_changes_after_delivery, deliver_with_answers
from aerolag.sinks.flight_table import read_flight_table, replace_delivered_months
from tests.helpers import flights_df

FLIGHTS = """
1,AA,ORD,DFW,2008-02-01,0900,5.00,7.00,0
2,UA,ORD,DFW,2008-02-01,0930,9.00,3.00,0
3,AA,DFW,LAX,2008-02-03,1300,1.00,-2.00,0
4,AA,A-B,C,2008-02-05,1300,1.00,1.00,0
5,AA,A,B-C,2008-03-05,1300,1.00,1.00,0
6,AA,,SFO,2008-03-05,1300,4.00,1.00,0
7,DL,SEA,SFO,,1300,4.00,1.00,0"""
DELIVERY = """
1,AA,ORD,DFW,2008-02-01,0900,5.00,7.00,0
3,AA,DFW,LAX,2008-02-03,1300,1.00,-2.00,1
4,AA,A-B,C,2008-02-05,1300,2.00,1.00,0
8,AA,SEA,,2008-02-05,1300,2.00,1.00,0"""


def test_tables_kept_by_delivery_are_refused(spark, scratch):
    flights = flights_df(spark, FLIGHTS)
    flights.selectExpr("*", "2008 AS source_year", "2 AS source_month").write.parquet(f"{scratch}/kept")
    with pytest.raises(ValueError, match="kept by delivery"):
        deliver_with_answers(spark, f"{scratch}/kept", flights, f"{scratch}/answers")
    assert not os.path.exists(f"{scratch}/answers")
