"""Readers for the stored tables (one Parquet dataset per table in a folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``.

    Column pruning and filters applied later reach the Parquet scan.
    """
    return spark.read.parquet(table_path(tables_dir, name))


def read_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed clean flight table (``ontime_flights``)."""
    return read_table(spark, tables_dir, "ontime_flights")


def read_flight_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean-record text lines with their file and position (``flight_lines``)."""
    return read_table(spark, tables_dir, "flight_lines")


def read_raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of raw monthly on-time CSV files (``raw_ontime_lines``)."""
    return read_table(spark, tables_dir, "raw_ontime_lines")


def read_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered monthly ZIP archives in binary-file shape (``ontime_archives``)."""
    return read_table(spark, tables_dir, "ontime_archives")
