"""Column expressions shared by the flight operators.

All helpers return ``pyspark.sql.Column`` objects built from built-in
functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The nine columns of a clean flight record, in record order.
FLIGHT_COLUMNS = [
    "flight_num", "carrier", "origin", "dest", "flight_date",
    "crs_dep_time", "dep_delay", "arr_delay", "cancelled",
]

FLIGHT_SCHEMA = (
    "flight_num string, carrier string, origin string, dest string, "
    "flight_date date, crs_dep_time int, dep_delay double, arr_delay double, "
    "cancelled boolean"
)


def operated() -> Column:
    """True for a flight that was not cancelled (a null flag is not 'false')."""
    return F.col("cancelled") == F.lit(False)


def operated_with(delay_col: str) -> Column:
    """Not cancelled and the given delay is present."""
    return operated() & F.col(delay_col).isNotNull()


def in_year(date_col: str, year: int) -> Column:
    """``date_col`` falls in calendar ``year``; a range test that reaches the Parquet scan."""
    return F.col(date_col).between(F.lit(_dt.date(year, 1, 1)), F.lit(_dt.date(year, 12, 31)))


def well_formed_airport(col: str | Column) -> Column:
    """Exactly three upper-case Latin letters."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(r"^[A-Z]{3}\z")


def date_year(date_col: str = "flight_date") -> Column:
    return F.year(F.col(date_col)).cast("int")


def date_month(date_col: str = "flight_date") -> Column:
    return F.month(F.col(date_col)).cast("int")


def event_time_of(date_col: str) -> Column:
    """Midnight UTC of a date as a timestamp, independent of the session time zone."""
    return F.timestamp_seconds(F.unix_date(F.col(date_col)).cast("long") * F.lit(86400))
