"""Delivered monthly ZIP archives: expansion and inventory.

Input is a DataFrame in binary-file shape (``path``, ``modification_time``,
``length``, ``content``) - what ``spark.read.format("binaryFile")`` returns,
see ``read_archive_files``.  A good archive holds the month's CSV
``On_Time_On_Time_Performance_<year>_<month>.csv`` (same year and month as the
archive name, month not zero-padded) plus unrelated members such as a readme.

ZIP is not splittable and Spark has no ZIP codec, so each archive is expanded
inside one Python task with the standard ``zipfile`` module (``mapInPandas``).
The member is streamed line by line and emitted in bounded batches, so memory
holds one archive's compressed bytes plus one output batch.  Keep
``spark.sql.execution.arrow.maxRecordsPerBatch`` small for archive jobs (each
input batch carries whole archives).  Unreadable archives are reported by
``archive_inventory`` rather than silently contributing nothing.
"""

from __future__ import annotations

import io
import lzma
import re
import zipfile
import zlib
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.sources import months

OK = "ok"
UNREADABLE = "unreadable"
NO_MONTH_CSV = "no_month_csv"

_ZIP_NAME = re.compile(r"(?:^|/)On_Time_On_Time_Performance_([0-9]{4})_([1-9]|1[0-2])\.zip$")
_OUT_BATCH = 8192


def member_name(path: str) -> str | None:
    """The CSV member an archive should hold, from the archive's own name."""
    m = _ZIP_NAME.search(path or "")
    if not m:
        return None
    return f"On_Time_On_Time_Performance_{m.group(1)}_{m.group(2)}.csv"


def _iter_member_lines(zf: zipfile.ZipFile, name: str) -> Iterator[str]:
    with zf.open(name) as fh:
        for raw in fh:
            if raw.endswith(b"\n"):
                raw = raw[:-1]
                if raw.endswith(b"\r"):
                    raw = raw[:-1]
            yield raw.decode("utf-8", errors="replace")


#: What the ZIP calls raise for archives that are cut short (EOFError), damaged (bad offsets: ValueError, bad
#: compressed data: zlib.error, LZMAError, OSError), encrypted or packed in an unknown way (RuntimeError).
BROKEN_ARCHIVE = (zipfile.BadZipFile, zlib.error, lzma.LZMAError, EOFError, OSError, RuntimeError, ValueError)


def inspect_archive(path: str, content: bytes) -> tuple[str, int | None]:
    """(status, csv_lines) of one archive; reads the member through once."""
    name = member_name(path)
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as zf:
            if name is None or name not in zf.namelist():
                return NO_MONTH_CSV, None
            n = 0
            for _ in _iter_member_lines(zf, name):
                n += 1
            return OK, n
    except BROKEN_ARCHIVE:
        return UNREADABLE, None


def _expand_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    paths: list[str] = []
    nos: list[int] = []
    lines: list[str] = []
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            status, _ = inspect_archive(path, content)
            if status != OK:
                continue
            with zipfile.ZipFile(io.BytesIO(content)) as zf:
                for i, line in enumerate(_iter_member_lines(zf, member_name(path)), start=1):
                    paths.append(path)
                    nos.append(i)
                    lines.append(line)
                    if len(lines) >= _OUT_BATCH:
                        yield pd.DataFrame({"path": paths, "line_no": nos, "line": lines})
                        paths, nos, lines = [], [], []
    if lines:
        yield pd.DataFrame({"path": paths, "line_no": nos, "line": lines})


def _unpack_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            name, status, count = member_name(path), None, 0
            lines = _month_csv_lines(name, content)
            while status is None:
                try:
                    part = list(islice(lines, _OUT_BATCH))
                    status = None if part else OK
                except KeyError:
                    part, status = [], NO_MONTH_CSV
                except BROKEN_ARCHIVE:
                    part, status = [], UNREADABLE
                if part:
                    yield pd.DataFrame({"path": path, "line_no": range(count + 1, count + len(part) + 1), "line": part,
                                        "status": None})
                    count += len(part)
            yield pd.DataFrame({"path": [path], "line_no": [count], "line": [None], "status": [status]})


def _month_csv_lines(name: str | None, content: bytes) -> Iterator[str]:
    """Lines of the member ``name``; a missing member is a KeyError."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        yield from _iter_member_lines(zf, zf.getinfo(name or "").filename)


def unpack_archives(archives: DataFrame, staging: str) -> tuple[DataFrame, DataFrame]:
    """Read every archive through once, into a table at ``staging``; returns its lines and the inventory.

    The lines (path, line_no, line) are those of ``expand_archives``, the inventory
    is that of ``archive_inventory``.  An archive turns out to be broken only at its
    end, so its state follows its lines, and lines of broken archives are left out on reading.
    """
    schema = "path string, line_no int, line string, status string"
    archives.select("path", "content").mapInPandas(_unpack_batches, schema).write.parquet(staging)
    staged = archives.sparkSession.read.schema(schema).parquet(staging)
    states = staged.where(F.col("status").isNotNull()).select(
        "path", "status", F.when(F.col("status") == OK, F.col("line_no")).cast("bigint").alias("csv_lines"))
    lines = (staged.where(F.col("status").isNull()).select("path", "line_no", "line")
             .join(states.where(F.col("status") == OK), "path", "left_semi"))
    inventory = months.with_month(archives.select("path", "length").join(states, "path"), "path", "zip")
    return lines, inventory.select("path", "year", "month", "selected", "status", "csv_lines", "length")


def _inventory_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        results = [inspect_archive(p, c) for p, c in zip(pdf["path"], pdf["content"])]
        yield pd.DataFrame({
            "path": pdf["path"],
            "length": pdf["length"],
            "status": [s for s, _ in results],
            "csv_lines": pd.array([n for _, n in results], dtype="Int64"),
        })


def expand_archives(archives: DataFrame) -> DataFrame:
    """path, line_no, line: the month's CSV member of every readable archive."""
    return archives.select("path", "content").mapInPandas(
        _expand_batches, "path string, line_no int, line string")


def archive_inventory(archives: DataFrame) -> DataFrame:
    """path, year, month, selected, status, csv_lines, length for every archive."""
    checked = archives.select("path", "length", "content").mapInPandas(
        _inventory_batches, "path string, length bigint, status string, csv_lines bigint")
    return months.with_month(checked, "path", "zip").select(
        "path", "year", "month", "selected", "status", "csv_lines", "length")


def read_archive_files(spark: SparkSession, path: str, path_glob: str = "*.zip",
                       selected_only: bool = False) -> DataFrame:
    """Archives under ``path`` (any Hadoop URI), recursively, in binary-file shape.

    With ``selected_only`` the loader's month selection is applied to
    ``_metadata.file_path``, which Spark evaluates per file before reading,
    so archives of unselected months are never read.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", path_glob)
             .option("recursiveFileLookup", True).load(path))
    if selected_only:
        meta = F.col("_metadata.file_path")
        files = files.where(months.is_selected(months.year_of_path(meta, "zip"),
                                               months.month_of_path(meta, "zip")))
    return files.select(F.col("path"), F.col("modificationTime").alias("modification_time"), "length", "content")
