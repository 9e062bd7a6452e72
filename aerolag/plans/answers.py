"""From delivered archives to published answers in one run, and answers brought up to date after a delivery.

Everything a run from archives makes lies below one output folder:

* ``archives``: every archive with its month and what became of it;
* ``flights``: the clean flight table, partitioned by year and month of flight;
* ``quarantine``: malformed lines with their archive, line number and reason;
* ``answers/query=<name>``: the text lines of the four delay answers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolag.functions.columns import FLIGHT_COLUMNS
from aerolag.operators.rendering import ITINERARIES, answer_lines, itinerary_lines_of_legs, leg_texts, ranking_lines_by_subject
from aerolag.session import scratch_path
from aerolag.sinks.flight_table import (DELIVERY_COLUMNS, read_flight_table, replace_delivered_months, write_flight_table,
                                        write_whole_table)
from aerolag.sinks.lines import read_answers, write_answers, write_lines
from aerolag.sources import archives, raw_csv
from aerolag.sources.tables import read_archives, read_flights, read_raw_lines

USED = "used"
REPLACED = "replaced_by_newer"
NOT_SELECTED = "month_not_selected"
MISSING_COLUMNS = "missing_columns"


def archive_states(inventory: DataFrame, headers: DataFrame, delivered: DataFrame) -> DataFrame:
    """path, year, month, modification_time, csv_lines and state of every archive.

    ``inventory`` says which archives can be read, ``headers`` which of their
    files have all needed columns, ``delivered`` when they came.  Of each month
    the newest usable archive is ``used``; at equal times the greater path counts.
    All other states say why an archive is not used.
    """
    known = (inventory.join(delivered.select("path", "modification_time"), "path")
             .join(headers.select(F.col("file_path").alias("path"), "header_ok"), "path", "left"))
    fault = (F.when(~F.col("selected"), NOT_SELECTED).when(F.col("status") != archives.OK, F.col("status"))
             .when(~F.coalesce("header_ok", F.lit(False)), MISSING_COLUMNS))
    newest = Window.partitionBy("year", "month", F.col("fault").isNull()).orderBy(
        F.desc_nulls_last("modification_time"), F.desc("path"))
    place = F.when(F.row_number().over(newest) == 1, USED).otherwise(REPLACED)
    return known.withColumn("fault", fault).select("path", "year", "month", "modification_time", "csv_lines",
                                                   F.coalesce("fault", place).alias("state"))


def answer_archives(archive_df: DataFrame, output_dir: str, mode: str = "errorifexists") -> DataFrame:
    """Clean each month's newest usable archive and answer the four delay queries over them together.

    Returns query and line, as read back from the published folders.  An archive
    that cannot be used, or an older one of a month that is covered, changes no
    answer.  Every archive is unpacked once and every line parsed once.  An existing
    ``output_dir`` is an error unless ``mode="overwrite"`` is given.
    """
    spark, base = archive_df.sparkSession, output_dir.rstrip("/")
    lines, inventory = archives.unpack_archives(archive_df, scratch_path(spark, "unpacked-archives"))
    lines = lines.withColumnRenamed("path", "file_path")
    headers = raw_csv.file_headers(lines, selected_only=True, ext="zip")
    archive_states(inventory, headers, archive_df).write.mode(mode).parquet(f"{base}/archives")
    used = spark.read.parquet(f"{base}/archives").where(F.col("state") == USED).select(F.col("path").alias("file_path"))

    parsed = raw_csv.classified_lines(lines.join(used, "file_path", "left_semi"), ext="zip")
    staging = scratch_path(spark, "classified-lines")
    parsed.write.parquet(staging)
    parsed = spark.read.schema(parsed.schema).parquet(staging)
    (parsed.where(F.col("reason").isNotNull()).select("file_path", "line_no", "reason", "line")
     .write.mode(mode).parquet(f"{base}/quarantine"))
    flights = parsed.where(F.col("reason").isNull()).select(*FLIGHT_COLUMNS)
    write_whole_table(flights, f"{base}/flights", mode)
    stored = spark.read.schema(flights.schema).parquet(f"{base}/flights")
    write_answers(answer_lines(stored), f"{base}/answers", mode)
    return read_answers(spark, f"{base}/answers")


def answers_from_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines of all four delay answers over the delivered archives."""
    return answer_archives(read_archives(spark, tables_dir), scratch_path(spark, "archive-answers"))


SUBJECT = ["query", "origin", "dest"]
LEG = ["origin", "dest", "flight_date", "half"]


def old_and_new(old: DataFrame, new: DataFrame, keys: list[str], text: str) -> DataFrame:
    """``keys``, old_line, new_line: the ``text`` that each side has for a key, null if none.

    Both sides have a key once.  They meet in one aggregation, in which null codes are equal.
    """
    sides = [old.select(*keys, F.col(text).alias("old_line"), F.lit(None).cast("string").alias("new_line")),
             new.select(*keys, F.lit(None).cast("string").alias("old_line"), F.col(text).alias("new_line"))]
    return sides[0].unionByName(sides[1]).groupBy(*keys).agg(F.max("old_line").alias("old_line"), F.max("new_line").alias("new_line"))


def deliver_with_answers(spark: SparkSession, table_path: str, delivery: DataFrame, answers_path: str) -> DataFrame:
    """Replace the months that ``delivery`` touches in a flight table and bring the published answers up to date.

    Returns the answer lines that changed: query, old_line and new_line.  Only folders
    ``<answers_path>/query=<name>`` of queries with changed lines are rewritten.  The
    table, as ``write_whole_table`` writes it, is changed last: until then a run that failed can
    be repeated and finds the same changes.
    """
    if set(DELIVERY_COLUMNS) & set(spark.read.parquet(table_path).columns):
        raise ValueError(f"{table_path} is kept by delivery; load new files with the loader that wrote it")
    store = scratch_path(spark, "answer-changes")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{store}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{store}/{name}")

    delivery = stored(delivery.select(*FLIGHT_COLUMNS), "delivery")
    flights = read_flight_table(spark, table_path)
    renewed = replace_delivered_months(flights, delivery)
    rankings = stored(old_and_new(ranking_lines_by_subject(flights), ranking_lines_by_subject(renewed), SUBJECT, "line"), "rankings")
    # trips far outnumber their legs: only legs are compared and stored, and every trip is made with both its lines
    legs = stored(old_and_new(leg_texts(flights), leg_texts(renewed), LEG, "text"), "legs")
    trips = itinerary_lines_of_legs(legs, ["old_line", "new_line"]).withColumn("query", F.lit(ITINERARIES))
    answers = rankings.select("query", "old_line", "new_line").unionByName(trips)
    changes = stored(answers.where(~F.col("old_line").eqNullSafe(F.col("new_line"))), "changes")
    for row in changes.select("query").distinct().collect():  # four at most
        lines = answers.where((F.col("query") == row["query"]) & F.col("new_line").isNotNull())
        write_lines(lines.select(F.col("new_line").alias("line")), f"{answers_path.rstrip('/')}/query={row['query']}", mode="overwrite")
    write_flight_table(delivery, table_path)
    return changes


def answer_changes_after_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The answer lines that change when the raw monthly files replace their months of the flight table."""
    base = scratch_path(spark, "delivered-answers")
    write_whole_table(read_flights(spark, tables_dir), f"{base}/flights")
    delivery = raw_csv.clean_raw_lines(read_raw_lines(spark, tables_dir))
    return deliver_with_answers(spark, f"{base}/flights", delivery, f"{base}/answers")
