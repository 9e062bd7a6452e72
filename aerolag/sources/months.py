"""Reporting months named by monthly file paths, and the loader's month selection.

A monthly file is named ``On_Time_On_Time_Performance_<year>_<month>.<ext>``
with the month not zero-padded.  The loader takes 1988-2008 except the months
below, which leaves 240 months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FIRST_YEAR = 1988
LAST_YEAR = 2008

# Months the loader skips, as (year, month): 1993-09, 1994-03, 2002-05 to
# 2002-12, and 2008-11 to 2008-12.
SKIPPED_MONTHS = (
    [(1993, 9), (1994, 3)]
    + [(2002, m) for m in range(5, 13)]
    + [(2008, 11), (2008, 12)]
)


def _name_pattern(ext: str) -> str:
    return r"(?:^|/)On_Time_On_Time_Performance_([0-9]{4})_([1-9]|1[0-2])\." + ext + "$"


def year_of_path(path: str | Column, ext: str) -> Column:
    """The year stated by a monthly file's name, or null when the name does not fit."""
    p = F.col(path) if isinstance(path, str) else path
    pat = _name_pattern(ext)
    return F.when(p.rlike(pat), F.regexp_extract(p, pat, 1).cast("int"))


def month_of_path(path: str | Column, ext: str) -> Column:
    p = F.col(path) if isinstance(path, str) else path
    pat = _name_pattern(ext)
    return F.when(p.rlike(pat), F.regexp_extract(p, pat, 2).cast("int"))


def is_selected(year: str | Column, month: str | Column) -> Column:
    """True when (year, month) is one of the loader's 240 months; false for nulls."""
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    skipped = F.lit(False)
    for sy, sm in SKIPPED_MONTHS:
        skipped = skipped | ((y == sy) & (m == sm))
    return F.coalesce(y.between(FIRST_YEAR, LAST_YEAR) & ~skipped, F.lit(False))


def with_month(df: DataFrame, path_col: str, ext: str) -> DataFrame:
    """Add ``year``, ``month`` and ``selected`` columns derived from ``path_col``."""
    return (df.withColumn("year", year_of_path(path_col, ext))
              .withColumn("month", month_of_path(path_col, ext))
              .withColumn("selected", is_selected("year", "month")))


def expected_months(spark: SparkSession) -> DataFrame:
    """The loader's 240 (year, month) rows."""
    ids = spark.range(FIRST_YEAR * 12, (LAST_YEAR + 1) * 12)
    months = ids.select((F.col("id") / 12).cast("int").alias("year"),
                        (F.col("id") % 12 + 1).cast("int").alias("month"))
    return months.where(is_selected("year", "month"))


def select_months(archives: DataFrame, path_col: str = "path", ext: str = "zip") -> DataFrame:
    """path, year, month, selected for each monthly file path."""
    return with_month(archives.select(path_col), path_col, ext).select(
        F.col(path_col).alias("path"), "year", "month", "selected")
