"""Landed files as batches of their own, however many of them one micro-batch takes.

A report per file and a watermark that moves from file to file do not need a
micro-batch per file.  ``mark_files`` numbers the files in landing order and gives each the
watermark that the files before it leave; the lines of all files are then answered together,
apart for each file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolag.sources.flight_lines import with_parsed_record

FILE = ["file_time", "file_name"]
_NUMBERS = "file_time timestamp, file_name string, number bigint"
_MARKS = f"{_NUMBERS}, latest date, watermark date, late_lines bigint, dated_lines bigint"


def parsed_by_file(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """file_time, file_name, good and ``columns`` of every line; ``columns`` are null where a line is not a good record."""
    good = F.col("reason").isNull()
    return with_parsed_record(lines).select(*FILE, good.alias("good"), *[F.when(good, F.col(c)).alias(c) for c in columns])


def number_files(lines: DataFrame, base: str, batch_id: int) -> DataFrame:
    """file_time, file_name and number of a micro-batch's files, for answers that need no watermark.

    Numbers go on from the micro-batch before and are written as in ``mark_files``; the lines need not be parsed.
    """
    spark, path = lines.sparkSession, f"{base}/marks/batch_id="
    before = read_marks(spark, f"{path}{batch_id - 1}").agg(F.max("number")).first()[0] if batch_id else -1
    # one row per file
    number = (F.row_number().over(Window.orderBy(*FILE)) + before).cast("bigint")
    start = spark.createDataFrame([(None, None, before)], _NUMBERS)
    (lines.select(*FILE).distinct().select(*FILE, number.alias("number")).unionByName(start)
     .write.mode("overwrite").parquet(f"{path}{batch_id}"))
    return spark.read.schema(_NUMBERS).parquet(f"{path}{batch_id}").where(F.col("file_name").isNotNull())


def mark_files(parsed: DataFrame, base: str, batch_id: int, lateness_days: int = 30) -> DataFrame:
    """Number the files of a micro-batch and write their marks to ``<base>/marks/batch_id=<n>``.

    The watermark of a file is the latest flight date in all files before it minus
    ``lateness_days``; ``late_lines`` are dated before it.  Numbers and dates go on from the marks of
    the micro-batch before, which a row without a file carries, so a repeated micro-batch marks the same.
    Files without any line are not seen.
    """
    spark = parsed.sparkSession
    number, latest = -1, None
    if batch_id:
        number, latest = read_marks(spark, f"{base}/marks/batch_id={batch_id - 1}").agg(F.max("number"), F.max("latest")).first()
    carried = F.lit(latest).cast("date")
    dates = parsed.groupBy(*FILE, "flight_date").agg(F.count(F.lit(1)).alias("n"))
    # one row per file
    in_turn = Window.orderBy(*FILE)
    before = F.greatest(carried, F.max("newest").over(in_turn.rowsBetween(Window.unboundedPreceding, -1)))
    files = (dates.groupBy(*FILE).agg(F.max("flight_date").alias("newest"))
             .select(*FILE, (F.row_number().over(in_turn) + number).cast("bigint").alias("number"), "newest", before.alias("before"))
             .select(*FILE, "number", F.greatest("newest", "before").alias("latest"),
                     F.date_sub("before", lateness_days).alias("watermark")))
    marks = dates.join(files, FILE).groupBy(*FILE, "number", "latest", "watermark").agg(
        F.coalesce(F.sum(F.when(F.col("flight_date") < F.col("watermark"), F.col("n"))), F.lit(0)).alias("late_lines"),
        F.coalesce(F.sum(F.when(F.col("flight_date").isNotNull(), F.col("n"))), F.lit(0)).alias("dated_lines"))
    start = spark.createDataFrame([(None, None, number, latest, None, 0, 0)], _MARKS)
    marks.unionByName(start).write.mode("overwrite").parquet(f"{base}/marks/batch_id={batch_id}")
    return read_marks(spark, f"{base}/marks/batch_id={batch_id}").where(F.col("file_name").isNotNull())


def read_marks(spark, path: str) -> DataFrame:
    return spark.read.schema(_MARKS).parquet(path)


def lines_in_time(parsed: DataFrame, marks: DataFrame) -> DataFrame:
    """The dated good lines that are not late for their file."""
    dated = parsed.where(F.col("flight_date").isNotNull()).join(marks.select(*FILE, "watermark"), FILE)
    return dated.where(F.coalesce(F.col("flight_date") >= F.col("watermark"), F.lit(True))).drop("watermark")
