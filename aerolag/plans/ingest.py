"""Loading jobs: raw monthly files and archives into the flight table.

Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame; the
``*_to_table`` functions perform the writes (partitioned by month, reruns
replace their months).  SQL constants state results over views named after
the tables, for independent checking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.functions.columns import FLIGHT_COLUMNS
from aerolag.session import scratch_path
from aerolag.sinks import flight_table
from aerolag.sources import archives, flight_lines, months, raw_csv
from aerolag.sources.tables import read_archives, read_flight_lines, read_flights, read_raw_lines

# --- raw monthly files -------------------------------------------------------

def clean_raw_monthly_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_csv.clean_raw_lines(read_raw_lines(spark, tables_dir))


def quarantine_bad_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_csv.quarantine_bad_raw_rows(read_raw_lines(spark, tables_dir))


def monthly_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_csv.monthly_row_counts(read_raw_lines(spark, tables_dir))


def month_coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_csv.month_coverage_report(spark, read_raw_lines(spark, tables_dir))


def raw_header_bindings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_csv.raw_header_bindings(read_raw_lines(spark, tables_dir))


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_csv.schema_drift_report(read_raw_lines(spark, tables_dir))


def with_source_month(rows: DataFrame, path_col: str, ext: str) -> DataFrame:
    """``rows`` with the month that their file is named for."""
    return (rows.withColumn("source_year", months.year_of_path(path_col, ext))
            .withColumn("source_month", months.month_of_path(path_col, ext)))


def store_delivery(lines: DataFrame, table_path: str, quarantine_path: str | None, ext: str) -> None:
    """Clean ``lines`` into the table and their rejects into the quarantine, month by delivered month.

    Both are first staged under the session's checkpoint folder, so each is
    parsed once, and both replace exactly what their months delivered before.
    """
    spark = lines.sparkSession
    files = with_source_month(lines.select("file_path").distinct(), "file_path", ext)
    delivered = [tuple(r) for r in files.where(months.is_selected(F.col("source_year"), F.col("source_month")))
                 .select("source_year", "source_month").distinct().collect()]
    targets = [(raw_csv.clean_raw_lines(lines, ext=ext), "source_file", FLIGHT_COLUMNS, table_path)]
    if quarantine_path:
        rejects = raw_csv.quarantine_bad_raw_rows(lines, ext=ext)
        targets.append((rejects, "file_path", rejects.columns, quarantine_path))
    for rows, path_col, columns, path in targets:
        staging = scratch_path(spark, "delivery")
        with_source_month(rows, path_col, ext).select(*columns, "source_year", "source_month").write.parquet(staging)
        flight_table.replace_deliveries(spark.read.parquet(staging), delivered, path)


class BadDeliveryError(ValueError):
    """A delivery holds a file without a required column or a malformed line."""


def check_raw_delivery(raw_lines: DataFrame, ext: str = "csv") -> None:
    """Raise ``BadDeliveryError`` naming the first bad file or line of the selected files."""
    missing = (raw_csv.file_headers(raw_lines, selected_only=True, ext=ext)
               .where(~F.col("header_ok")).select("file_path").orderBy("file_path").limit(1).collect())
    if missing:
        raise BadDeliveryError(f"{missing[0].file_path}: lacks one of {', '.join(raw_csv.REQUIRED_NAMES)}")
    bad = (raw_csv.quarantine_bad_raw_rows(raw_lines, ext=ext)
           .orderBy("file_path", "line_no").limit(1).collect())
    if bad:
        raise BadDeliveryError(f"{bad[0].file_path}, line {bad[0].line_no}: {bad[0].reason}")


def clean_raw_files_to_table(spark: SparkSession, raw_lines: DataFrame, table_path: str,
                             quarantine_path: str | None = None,
                             on_error: str = "quarantine") -> dict[str, DataFrame]:
    """Clean raw lines into the flight table at ``table_path``.

    Rows replace what earlier files of the same month delivered, and nothing else.  With
    ``on_error="quarantine"`` (default) rejected lines go to
    ``quarantine_path`` (Parquet) when given and the load carries on; with
    ``on_error="fail"`` a file lacking a required column or any malformed
    line stops the load before anything is written.  Returns the per-file
    report (header check and counts) and the schema-drift report, so files
    lacking a required column are seen rather than skipped silently.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    if on_error == "fail":
        check_raw_delivery(raw_lines)
    store_delivery(raw_lines, table_path, quarantine_path, "csv")
    return {"files": raw_csv.monthly_row_counts(raw_lines),
            "layouts": raw_csv.schema_drift_report(raw_lines)}


def load_and_count(raw_lines: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Load raw lines into a new flight table and quarantine, and count per month what went where.

    Returns year, month, rows_written (by flight date, read back from the
    table; a null date has a row of its own), files_missing_columns and
    lines_quarantined (both by the month the file is named for).  Lines are
    parsed once, into a staged copy that both tables are written from.
    """
    spark = raw_lines.sparkSession
    staging = scratch_path(spark, "classified-lines")
    parsed = raw_csv.classified_lines(raw_lines)
    parsed.write.parquet(staging)
    parsed = spark.read.schema(parsed.schema).parquet(staging)
    good = parsed.where("reason IS NULL").select(*FLIGHT_COLUMNS)
    bad = parsed.where("reason IS NOT NULL").select("file_path", "line_no", "line", "reason")
    flight_table.write_flight_table(good, table_path, replace_months=False)
    bad.write.parquet(quarantine_path)

    written = spark.read.schema(flight_table.with_partition_columns(good).schema).parquet(table_path)
    rejected = spark.read.schema(bad.schema).parquet(quarantine_path)
    one, none = F.lit(1), F.lit(0)
    parts = [
        written.select("year", "month", one.alias("rows"), none.alias("files"), none.alias("rejects")),
        raw_csv.file_headers(raw_lines, selected_only=True).select(
            "year", "month", none.alias("rows"), (~F.col("header_ok")).cast("int").alias("files"),
            none.alias("rejects")),
        with_source_month(rejected, "file_path", "csv").select(
            F.col("source_year").alias("year"), F.col("source_month").alias("month"), none.alias("rows"),
            none.alias("files"), one.alias("rejects")),
    ]
    return (parts[0].union(parts[1]).union(parts[2]).groupBy("year", "month")
            .agg(F.sum("rows").alias("rows_written"), F.sum("files").alias("files_missing_columns"),
                 F.sum("rejects").alias("lines_quarantined")))


def clean_flight_table_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month: rows written, files lacking required columns and lines quarantined by a load of the raw files."""
    return load_and_count(read_raw_lines(spark, tables_dir), scratch_path(spark, "flight-table"),
                          scratch_path(spark, "quarantine"))


# --- archives ------------------------------------------------------------------

def select_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return months.select_months(read_archives(spark, tables_dir))


def expand_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archives.expand_archives(read_archives(spark, tables_dir))


def archive_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archives.archive_inventory(read_archives(spark, tables_dir))


def clean_archive_lines(archive_df: DataFrame) -> DataFrame:
    """Clean the month CSV of each selected archive; source_file is the archive path."""
    selected = months.with_month(archive_df, "path", "zip").where(F.col("selected"))
    lines = archives.expand_archives(selected.select("path", "content")) \
        .withColumnRenamed("path", "file_path")
    return raw_csv.clean_raw_lines(lines, ext="zip")


def clean_monthly_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_archive_lines(read_archives(spark, tables_dir))


def quarantine_archive_lines(archive_df: DataFrame) -> DataFrame:
    """file_path (the archive), line_no, reason, line for every rejected data line
    of the month CSV inside selected archives."""
    selected = months.with_month(archive_df, "path", "zip").where(F.col("selected"))
    lines = archives.expand_archives(selected.select("path", "content")) \
        .withColumnRenamed("path", "file_path")
    return raw_csv.quarantine_bad_raw_rows(lines, ext="zip")


def quarantine_bad_archive_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quarantine_archive_lines(read_archives(spark, tables_dir))


def clean_archives_to_table(spark: SparkSession, archive_df: DataFrame, table_path: str,
                            quarantine_path: str | None = None,
                            on_error: str = "quarantine") -> dict[str, DataFrame]:
    """Expand every archive once, clean and store them; returns the archive inventory report.

    ``on_error="fail"`` stops before writing when a selected archive is
    unreadable or lacks its month's CSV, or when any line is malformed.
    """
    lines, inventory = archives.unpack_archives(archive_df, scratch_path(spark, "unpacked-archives"))
    if on_error == "fail":
        broken = (inventory.where(F.col("selected") & (F.col("status") != archives.OK))
                  .orderBy("path").limit(1).collect())
        if broken:
            raise BadDeliveryError(f"{broken[0].path}: {broken[0].status}")
        check_raw_delivery(lines.withColumnRenamed("path", "file_path"), ext="zip")
    store_delivery(lines.withColumnRenamed("path", "file_path"), table_path, quarantine_path, "zip")
    return {"archives": inventory}


# --- flight table maintenance ----------------------------------------------------

def replace_delivered_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    delivery = raw_csv.clean_raw_lines(read_raw_lines(spark, tables_dir)).select(*FLIGHT_COLUMNS)
    return flight_table.replace_delivered_months(read_flights(spark, tables_dir), delivery)


def month_replacement_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month that the raw files touch: rows that replacing it would add, remove and leave unchanged."""
    delivery = raw_csv.clean_raw_lines(read_raw_lines(spark, tables_dir)).select(*FLIGHT_COLUMNS)
    return flight_table.month_replacement_preview(read_flights(spark, tables_dir), delivery)


def publish_clean_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flight_table.clean_record_lines(read_flights(spark, tables_dir))


# --- clean-record text lines -----------------------------------------------------

def parse_flight_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flight_lines.parse_flight_lines(read_flight_lines(spark, tables_dir))


def flight_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flight_lines.flight_line_rejects(read_flight_lines(spark, tables_dir))


# --- statements for independent checking --------------------------------------

_MONTH_OF = r"""regexp_extract({p}, '(^|/)On_Time_On_Time_Performance_([0-9]{{4}})_([1-9]|1[0-2])\.{ext}$', {g})"""


def _selected(y: str, m: str) -> str:
    return (f"coalesce({y} BETWEEN 1988 AND 2008 AND NOT (({y} = 1993 AND {m} = 9) OR ({y} = 1994 AND {m} = 3)"
            f" OR ({y} = 2002 AND {m} BETWEEN 5 AND 12) OR ({y} = 2008 AND {m} >= 11)), false)")


SELECT_MONTHS_SQL = f"""
SELECT path, year, month, {_selected('year', 'month')} AS selected
FROM (SELECT path,
             CAST(NULLIF({_MONTH_OF.format(p='path', ext='zip', g=2)}, '') AS INTEGER) AS year,
             CAST(NULLIF({_MONTH_OF.format(p='path', ext='zip', g=3)}, '') AS INTEGER) AS month
      FROM ontime_archives) AS a
"""

_HEADERS_SQL = """
SELECT file_path,
       list_transform(
         CASE WHEN pieces[-1] = '' THEN pieces[1:len(pieces) - 1] ELSE pieces END,
         lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                   THEN x[2:length(x) - 1] ELSE x END) AS header_columns
FROM (SELECT file_path, string_split(line, ',') AS pieces
      FROM raw_ontime_lines WHERE line_no = 1) AS h
"""

RAW_HEADER_BINDINGS_SQL = f"""
WITH headers AS ({_HEADERS_SQL}),
names AS (SELECT unnest(['FlightNum', 'UniqueCarrier', 'Origin', 'Dest', 'FlightDate',
                         'CRSDepTime', 'DepDelay', 'ArrDelay', 'Cancelled']) AS column_name)
SELECT file_path, column_name,
       CAST(NULLIF(list_position(header_columns, column_name), 0) - 1 AS INTEGER) AS position,
       CAST(len(header_columns) AS INTEGER) AS n_columns
FROM headers CROSS JOIN names
"""

SCHEMA_DRIFT_REPORT_SQL = f"""
WITH headers AS ({_HEADERS_SQL})
SELECT header_columns, count(*) AS files,
       list_sort(list_filter(['FlightNum', 'UniqueCarrier', 'Origin', 'Dest', 'FlightDate',
                              'CRSDepTime', 'DepDelay', 'ArrDelay', 'Cancelled'],
                             lambda x: NOT list_contains(header_columns, x))) AS missing_required
FROM headers GROUP BY header_columns
"""

_GOOD_LINE_CHECKS = r"""
  len(string_split(line, ',')) = 9
  AND (f[5] = '' OR (regexp_matches(f[5], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND TRY_CAST(f[5] AS DATE) IS NOT NULL))
  AND (f[6] = '' OR (regexp_matches(f[6], '^[+-]?[0-9]+$') AND TRY_CAST(f[6] AS INTEGER) IS NOT NULL))
  AND (f[7] = '' OR regexp_matches(f[7], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'))
  AND (f[8] = '' OR regexp_matches(f[8], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'))
  AND f[9] IN ('0', '1')
"""

PARSE_FLIGHT_LINES_SQL = f"""
SELECT file_name, line_no, NULLIF(f[1], '') AS flight_num, NULLIF(f[2], '') AS carrier,
       NULLIF(f[3], '') AS origin, NULLIF(f[4], '') AS dest,
       CAST(NULLIF(f[5], '') AS DATE) AS flight_date, CAST(NULLIF(f[6], '') AS INTEGER) AS crs_dep_time,
       CAST(NULLIF(f[7], '') AS DOUBLE) AS dep_delay, CAST(NULLIF(f[8], '') AS DOUBLE) AS arr_delay,
       f[9] = '1' AS cancelled
FROM (SELECT *, string_split(line, ',') AS f FROM flight_lines) AS l
WHERE {_GOOD_LINE_CHECKS}
"""

FLIGHT_LINE_REJECTS_SQL = f"""
SELECT file_name, line_no,
       CASE WHEN len(string_split(line, ',')) <> 9 THEN 'field_count' ELSE 'bad_value' END AS reason,
       line
FROM (SELECT *, string_split(line, ',') AS f FROM flight_lines) AS l
WHERE NOT coalesce({_GOOD_LINE_CHECKS}, false)
"""

PUBLISH_CLEAN_EXTRACT_SQL = """
SELECT concat_ws(',',
  coalesce(CASE WHEN contains(flight_num, ',') OR contains(flight_num, '"')
                THEN '"' || replace(flight_num, '"', '""') || '"' ELSE flight_num END, ''),
  coalesce(CASE WHEN contains(carrier, ',') OR contains(carrier, '"')
                THEN '"' || replace(carrier, '"', '""') || '"' ELSE carrier END, ''),
  coalesce(CASE WHEN contains(origin, ',') OR contains(origin, '"')
                THEN '"' || replace(origin, '"', '""') || '"' ELSE origin END, ''),
  coalesce(CASE WHEN contains(dest, ',') OR contains(dest, '"')
                THEN '"' || replace(dest, '"', '""') || '"' ELSE dest END, ''),
  coalesce(strftime(flight_date, '%Y-%m-%d'), ''),
  coalesce(printf('%04d', crs_dep_time), ''),
  coalesce(printf('%.2f', dep_delay), ''),
  coalesce(printf('%.2f', arr_delay), ''),
  CASE WHEN cancelled THEN '1' ELSE '0' END) AS line
FROM ontime_flights
"""
