"""Streams over a watched folder; all files and flights are made up for the tests."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from aerolag.operators.itineraries import best_two_leg_trips
from aerolag.sources.flight_lines import DATE_PATTERN, parse_flight_lines
from aerolag.session import listing_by_few_tasks

START = 1_200_000_000  # a multiple of five seconds


def land(folder: str, name: str, second: float, lines: list[str]) -> None:
    """A file appears under its final name only once it is whole and has its landing time."""
    os.makedirs(folder, exist_ok=True)
    hidden = os.path.join(folder, f".{name}")
    with open(hidden, "w", encoding="utf-8") as out:
        out.write("".join(f"{line}\n" for line in lines))
    moment = int((START + second) * 1000) * 1_000_000
    os.utime(hidden, ns=(moment, moment))
    os.rename(hidden, os.path.join(folder, name))


def some_lines(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    codes = ["ORD", "DFW", "LAX", "ord", ""]
    lines = [f"{k % 7},{rng.choice(['AA', 'UA', ''])},{rng.choice(codes)},{rng.choice(codes)},2008-02-{rng.randint(1, 9):02},"
             f"{rng.choice(['0900', '1000', '1200', '1300', '1500', ''])},{rng.randint(-9, 9)}.00,"
             f"{rng.choice([f'{rng.randint(-9, 9)}.00', ''])},{int(rng.random() < .1)}" for k in range(count)]
    return [*lines, lines[0], "", "a,b,c", "1,AA,ORD,DFW,2007-12-31,0900,1.00,1.00,0", "1,AA,DFW,LAX,2008-01-02,1300,1.00,1.00,0"]


def test_many_folders_are_listed_by_a_few_tasks_and_the_setting_is_put_back(spark):
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(key)
    with listing_by_few_tasks(spark):
        assert int(spark.conf.get(key)) == 4 * spark.sparkContext.defaultParallelism
    assert spark.conf.get(key) == before


def test_each_field_of_a_line_is_parsed_once(spark):
    lines = spark.range(1).select(F.col("id").cast("string").alias("line"))
    plan = parse_flight_lines(lines, [])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(DATE_PATTERN) == 1
