"""Data-quality operators: repeats, missing values, malformed codes, rule checks.

Repeats are found by grouping on all nine columns (null-safe, exact text).
Nearly all records are different, so they are dealt out by value before they
are grouped, and no task holds more than its part of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolag.functions.columns import FLIGHT_COLUMNS, date_month, date_year, well_formed_airport
from aerolag.functions.rows import dealt_by_value

NULLABLE = ["flight_num", "carrier", "origin", "dest", "crs_dep_time", "dep_delay", "arr_delay"]

NULL_CODE = "null_code"
CODE_FORMAT = "code_format"
SAME_AIRPORT = "same_airport"
NULL_DATE = "null_date"
BAD_TIME = "bad_time"


def dedupe_flights(flights: DataFrame) -> DataFrame:
    """One row per distinct flight record (all nine columns, nulls equal)."""
    return dealt_by_value(flights.select(*FLIGHT_COLUMNS)).distinct()


def duplicate_flight_records(flights: DataFrame) -> DataFrame:
    """The nine columns and copies, for records that occur at least twice."""
    return (dealt_by_value(flights.select(*FLIGHT_COLUMNS)).groupBy(*FLIGHT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def null_profile_by_month(flights: DataFrame) -> DataFrame:
    """year, month, rows and a *_nulls count per nullable column (null date: null year and month)."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count(F.when(F.col(c).isNull(), 1)).alias(f"{c}_nulls") for c in NULLABLE]
    return flights.groupBy(date_year().alias("year"), date_month().alias("month")).agg(*aggs)


def malformed_airport_codes(flights: DataFrame) -> DataFrame:
    """code, as_origin, as_dest for stored code values that are not three upper-case letters."""
    origins = (flights.where(F.col("origin").isNotNull() & ~well_formed_airport("origin"))
               .groupBy(F.col("origin").alias("code")).agg(F.count(F.lit(1)).alias("as_origin")))
    dests = (flights.where(F.col("dest").isNotNull() & ~well_formed_airport("dest"))
             .groupBy(F.col("dest").alias("code")).agg(F.count(F.lit(1)).alias("as_dest")))
    both = origins.join(dests, "code", "full_outer")
    return both.select("code", F.coalesce("as_origin", F.lit(0)).cast("long").alias("as_origin"),
                       F.coalesce("as_dest", F.lit(0)).cast("long").alias("as_dest"))


def flight_rule_violations(flights: DataFrame) -> DataFrame:
    """The nine columns and rule, once per input row and broken rule."""
    o, d, c, t = F.col("origin"), F.col("dest"), F.col("carrier"), F.col("crs_dep_time")
    checks = [
        (c.isNull() | o.isNull() | d.isNull(), NULL_CODE),
        ((o.isNotNull() & ~well_formed_airport(o)) | (d.isNotNull() & ~well_formed_airport(d)), CODE_FORMAT),
        (o.isNotNull() & d.isNotNull() & (o == d), SAME_AIRPORT),
        (F.col("flight_date").isNull(), NULL_DATE),
        (t.isNull() | (t < 1) | (t > 2400) | (t % 100 > 59), BAD_TIME),
    ]
    broken = F.filter(F.array(*[F.when(cond, F.lit(name)) for cond, name in checks]),
                      lambda x: x.isNotNull())
    return flights.select(*FLIGHT_COLUMNS, F.explode(broken).alias("rule"))
