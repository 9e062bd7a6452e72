"""Writers for the stored flight table and its published text extract.

The flight table is Parquet partitioned by ``year`` and ``month`` of
``flight_date`` (a null date lands in Hive's default partition).  Writes use
dynamic partition overwrite, so a rerun of a month replaces that month's
partition and leaves every other month's files untouched; reruns never
duplicate rows.  Before writing, rows are rebalanced on the partition columns
(adaptive execution splits a hot month across several writers and merges
small ones), so each month gets a few well-sized files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from aerolag.functions.columns import FLIGHT_COLUMNS, date_month, date_year
from aerolag.functions.rows import dealt_by_value
from aerolag.functions.text import csv_field, hhmm, iso_date, two_decimals
from aerolag.session import scratch_path

PARTITION_COLUMNS = ["year", "month"]
#: The month that a loaded file is named for, below the month of flight.
DELIVERY_COLUMNS = ["source_year", "source_month"]
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def with_partition_columns(flights: DataFrame) -> DataFrame:
    return flights.withColumn("year", date_year()).withColumn("month", date_month())


def _by_month(flights: DataFrame) -> DataFrameWriter:
    return (with_partition_columns(flights.select(*FLIGHT_COLUMNS)).hint("rebalance", *PARTITION_COLUMNS)
            .write.partitionBy(*PARTITION_COLUMNS))


def write_whole_table(flights: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write flight rows as the whole table at ``path``; an existing one is an error unless ``mode="overwrite"``."""
    _by_month(flights).mode(mode).parquet(path)


def write_flight_table(flights: DataFrame, path: str, replace_months: bool = True) -> None:
    """Write flight rows to the table at ``path``.

    With ``replace_months`` (default) every (year, month) present in
    ``flights`` replaces that partition of the table; other partitions stay
    as they are.  Otherwise rows are appended.
    """
    writer = _by_month(flights)
    if replace_months:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    writer.parquet(path)


def replace_deliveries(rows: DataFrame, delivered: list[tuple[int, int]], path: str) -> None:
    """Replace what earlier loads of the ``delivered`` months wrote to ``path`` by ``rows``.

    ``rows`` carry ``source_year`` and ``source_month``, the month of the file
    they came from.  The table is partitioned by these, and flights by year and month of
    flight above them.  Lines that a file holds of a neighbouring month therefore never
    replace that month's own delivery.  What a delivery no longer holds ends up empty.
    """
    spark, columns = rows.sparkSession, DELIVERY_COLUMNS
    if "flight_date" in rows.columns:
        rows, columns = with_partition_columns(rows), [*PARTITION_COLUMNS, *DELIVERY_COLUMNS]
    (rows.hint("rebalance", *columns).write.partitionBy(*columns).mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").parquet(path))
    # both lists have a few rows per calendar month at most
    filled = {tuple(r) for r in rows.select(*columns).distinct().collect()}
    stored = {tuple(r) for r in spark.read.schema(rows.schema).parquet(path).select(*columns).distinct().collect()}
    emptied = {place for place in stored - filled if place[-2:] in set(delivered)}
    emptied |= {month * (len(columns) // 2) for month in set(delivered) - {place[-2:] for place in stored}}
    nothing = spark.createDataFrame([], rows.drop(*columns).schema)
    for place in emptied:
        folders = [f"{column}={NO_VALUE if value is None else value}" for column, value in zip(columns, place)]
        nothing.write.mode("overwrite").parquet("/".join([path.rstrip("/"), *folders]))


def read_flight_table(spark: SparkSession, path: str) -> DataFrame:
    """The nine flight columns of a table written by ``write_flight_table``."""
    return spark.read.parquet(path).select(*FLIGHT_COLUMNS)


def replace_delivered_months(flights: DataFrame, delivery: DataFrame) -> DataFrame:
    """Rows of ``flights`` outside the months ``delivery`` touches, plus every delivery row.

    Touched months are the (year, month) of the delivery's flight dates; a
    null date is a month of its own.  Applying the same delivery twice gives the same result.
    """
    delivery = delivery.select(*FLIGHT_COLUMNS)
    return _by_touched_months(flights, delivery, "left_anti").unionByName(delivery)


def _by_touched_months(flights: DataFrame, delivery: DataFrame, how: str) -> DataFrame:
    """Flights in (``left_semi``) or outside (``left_anti``) the months that ``delivery`` touches.

    The list of months has at most one row per calendar month, so it is broadcast for a null-safe join.
    """
    touched = with_partition_columns(delivery).select("year", "month").distinct()
    base = with_partition_columns(flights.select(*FLIGHT_COLUMNS))
    cond = (base["year"].eqNullSafe(touched["year"])) & (base["month"].eqNullSafe(touched["month"]))
    return base.join(F.broadcast(touched), cond, how).select(*FLIGHT_COLUMNS)


def month_replacement_preview(flights: DataFrame, delivery: DataFrame) -> DataFrame:
    """What ``replace_delivered_months`` would do to each month that ``delivery`` touches.

    year, month, table_rows, delivery_rows, unchanged_rows, removed_rows and
    added_rows.  A record counts as often as it occurs: one that is three times in
    the table and twice in the delivery leaves two rows unchanged and one removed.
    Both sides are dealt out by record before they are counted, so no task holds more than its part; nothing is written.
    """
    sides = [_by_touched_months(flights, delivery, "left_semi").select("*", F.lit(1).alias("old"), F.lit(0).alias("new")),
             delivery.select(*FLIGHT_COLUMNS, F.lit(0).alias("old"), F.lit(1).alias("new"))]
    records = (sides[0].unionByName(sides[1]).repartition(*FLIGHT_COLUMNS).groupBy(*FLIGHT_COLUMNS)
               .agg(F.sum("old").alias("old"), F.sum("new").alias("new")))
    counts = (with_partition_columns(records).groupBy("year", "month")
              .agg(F.sum("old").alias("table_rows"), F.sum("new").alias("delivery_rows"),
                   F.sum(F.least("old", "new")).alias("unchanged_rows")))
    return counts.select("*", (F.col("table_rows") - F.col("unchanged_rows")).alias("removed_rows"),
                         (F.col("delivery_rows") - F.col("unchanged_rows")).alias("added_rows"))


def clean_record_lines(flights: DataFrame) -> DataFrame:
    """line: each flight as a headerless comma-separated clean record.

    Fields in record order; null is empty text; dates yyyy-MM-dd; times
    zero-padded to four digits; delays with two decimals; cancelled 1 or 0.
    Text holding a comma or a double quote is quoted, so every line parses
    back by position to the same row.
    """
    fields = [
        csv_field("flight_num"), csv_field("carrier"), csv_field("origin"), csv_field("dest"),
        iso_date("flight_date"), hhmm("crs_dep_time"), two_decimals("dep_delay"),
        two_decimals("arr_delay"),
        F.coalesce(F.when(F.col("cancelled"), F.lit("1")).otherwise(F.lit("0")), F.lit("")),
    ]
    return flights.select(F.concat_ws(",", *fields).alias("line"))


def publish_clean_extract(flights: DataFrame, target: str, mode: str = "errorifexists") -> DataFrame:
    """Write the clean records as gzip-compressed text files under ``target``.

    An existing ``target`` is an error unless ``mode="overwrite"`` is given.
    Returns the written lines as a DataFrame.
    """
    lines = clean_record_lines(flights)
    lines.write.mode(mode).option("compression", "gzip").text(target)
    return lines


def read_clean_extract(spark: SparkSession, source: str) -> DataFrame:
    """Parse a published extract back into the nine typed flight columns."""
    schema = ("flight_num string, carrier string, origin string, dest string, flight_date string, "
              "crs_dep_time string, dep_delay string, arr_delay string, cancelled string")
    raw = (spark.read.option("header", False).option("quote", '"').option("escape", '"')
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .option("mode", "FAILFAST").schema(schema).csv(source))
    return raw.select(
        "flight_num", "carrier", "origin", "dest",
        F.to_date("flight_date", "yyyy-MM-dd").alias("flight_date"),
        F.col("crs_dep_time").cast("int").alias("crs_dep_time"),
        F.col("dep_delay").cast("double").alias("dep_delay"),
        F.col("arr_delay").cast("double").alias("arr_delay"),
        (F.col("cancelled") == F.lit("1")).alias("cancelled"))


def dedupe_table_in_place(spark: SparkSession, path: str) -> DataFrame:
    """Remove exact repeats from the partitioned flight table at ``path``.

    Copies that reruns appended share their partition, so each partition is deduplicated on its own and rewritten with dynamic partition
    overwrite.  The distinct rows are first staged under the session's
    checkpoint folder (Spark cannot overwrite a path it is reading), then
    written back; the staging copy is removed only after that succeeds.
    """
    staging = scratch_path(spark, "dedupe-staging")
    table = spark.read.parquet(path)
    by_delivery = [c for c in DELIVERY_COLUMNS if c in table.columns]
    dealt_by_value(table.select(*FLIGHT_COLUMNS, *by_delivery)).distinct().write.mode("overwrite").parquet(staging)
    if by_delivery:
        replace_deliveries(spark.read.parquet(staging), [], path)
    else:
        write_flight_table(spark.read.parquet(staging), path, replace_months=True)
    _remove_own_folder(spark, staging)
    return read_flight_table(spark, path)


def _remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this module created in the same run (Hadoop file system API)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)
