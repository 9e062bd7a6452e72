"""Raw monthly on-time CSV lines: header binding, validation and cleaning.

Input is a DataFrame of ``(file_path, line_no, line)`` - one row per text line
of a raw monthly file, line 1 being the header.  ``read_raw_text_files``
builds it from files on any Hadoop file system.

Raw files drift: column order changes between files, a second ``Origin``
column may be appended (the first wins), names may be unquoted, a required
column may be missing.  A multi-file ``spark.read.csv`` would bind every file
by the first file's header, so here each file's own header is parsed and the
nine needed columns are located by exact name per file.  The header rows form
one small row per file that is joined to the data lines on ``file_path``;
adaptive execution broadcasts it when it is small and splits a hot file's
partition when one file is very large.

A data line is a CSV record (double-quote quoting, doubled quotes inside)
where every field is followed by a comma, the last one too.  A line is valid
when it ends with a comma outside quotes, has as many fields as the header,
has a non-empty ``Cancelled``, and its non-empty ``FlightDate``,
``CRSDepTime``, ``DepDelay``, ``ArrDelay`` and ``Cancelled`` parse.  The
first failing check is the line's rejection reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.functions.columns import FLIGHT_COLUMNS
from aerolag.functions.rows import keep_rows
from aerolag.sources import months
from aerolag.sources.flight_lines import parse_date, parse_decimal, parse_int

# The nine raw header names the cleaner needs, in clean-record order, with the
# clean column each one feeds.
REQUIRED_COLUMNS = [
    ("FlightNum", "flight_num"),
    ("UniqueCarrier", "carrier"),
    ("Origin", "origin"),
    ("Dest", "dest"),
    ("FlightDate", "flight_date"),
    ("CRSDepTime", "crs_dep_time"),
    ("DepDelay", "dep_delay"),
    ("ArrDelay", "arr_delay"),
    ("Cancelled", "cancelled"),
]
REQUIRED_NAMES = [name for name, _ in REQUIRED_COLUMNS]

NO_TRAILING_COMMA = "no_trailing_comma"
WIDTH = "width"
EMPTY_CANCELLED = "empty_cancelled"
BAD_VALUE = "bad_value"

# One field and its terminating comma: quoted segments (with doubled quotes)
# and runs of other characters, possessive so long text never backtracks.
_FIELD = r'((?:"(?:[^"]++|"")*+"|[^,"]++)*+),'


def header_columns(line: str | Column) -> Column:
    """A header line's column names: split at commas, without the empty piece
    after a trailing comma, each name stripped of enclosing double quotes."""
    c = F.col(line) if isinstance(line, str) else line
    # strip the quotes enclosing a whole piece; no lambda, so it stays in generated code
    unquoted = F.regexp_replace(c, r'(^|,)"([^,]*)"(?=,|$)', "$1$2")
    pieces = F.split(unquoted, ",", -1)
    return F.when(F.element_at(pieces, -1) == F.lit(""),
                  F.slice(pieces, F.lit(1), F.size(pieces) - 1)).otherwise(pieces)


def file_headers(raw_lines: DataFrame, selected_only: bool = False, ext: str = "csv") -> DataFrame:
    """One row per file: file_path, year, month, selected, header_columns,
    n_columns, pos_<Name> (0-based, null when absent) and header_ok.

    ``ext`` is the extension of the monthly file name that states the month
    (``csv`` for raw files, ``zip`` for lines expanded from archives)."""
    heads = raw_lines.where(F.col("line_no") == 1).select("file_path", "line")
    heads = months.with_month(heads, "file_path", ext)
    if selected_only:
        # a generator rather than a filter: Spark would otherwise copy the
        # month test (several regular expressions) onto every data line of
        # the join below; unselected files' lines are dropped by the join
        heads = keep_rows(heads, F.col("selected"), heads.columns)
    heads = heads.withColumn("header_columns", header_columns("line"))
    pos_cols = [
        F.when(F.array_position("header_columns", name) > 0,
               (F.array_position("header_columns", name) - 1).cast("int")).alias(f"pos_{name}")
        for name in REQUIRED_NAMES
    ]
    out = heads.select("file_path", "year", "month", "selected", "header_columns",
                       F.size("header_columns").cast("int").alias("n_columns"), *pos_cols)
    ok = F.lit(True)
    for name in REQUIRED_NAMES:
        ok = ok & F.col(f"pos_{name}").isNotNull()
    return out.withColumn("header_ok", ok)


def raw_header_bindings(raw_lines: DataFrame) -> DataFrame:
    """file_path, column_name, position, n_columns: where each needed column sits."""
    heads = file_headers(raw_lines)
    pairs = F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(f"pos_{name}").alias("position"))
                      for name in REQUIRED_NAMES])
    return (heads.select("file_path", "n_columns", F.inline(pairs))
            .select("file_path", "column_name", "position", "n_columns"))


def schema_drift_report(raw_lines: DataFrame) -> DataFrame:
    """header_columns, files, missing_required: one row per distinct header layout."""
    heads = file_headers(raw_lines).select("header_columns")
    required = F.array(*[F.lit(n) for n in REQUIRED_NAMES])
    grouped = heads.groupBy("header_columns").agg(F.count(F.lit(1)).alias("files"))
    missing = F.array_sort(F.filter(required, lambda x: ~F.array_contains(F.col("header_columns"), x)))
    return grouped.select("header_columns", "files", missing.alias("missing_required"))


def _unquote(tok: Column) -> Column:
    """A token's value: a quoted token loses its enclosing quotes and doubled quotes collapse."""
    quoted = (F.length(tok) >= 2) & tok.startswith('"') & tok.endswith('"')
    body = F.replace(F.substring(tok, F.lit(2), F.length(tok) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, body).otherwise(tok)


def classified_lines(raw_lines: DataFrame, headers: DataFrame | None = None,
                     ext: str = "csv") -> DataFrame:
    """Data lines of selected files whose header has all needed columns.

    Columns: file_path, line_no, line, reason (null when valid) and the nine
    typed clean fields (meaningful when valid).

    The work is staged in separate projections - tokens, then the nine
    needed values, then their typed forms, then the reason - so that every
    regular expression runs once per line or value.
    """
    if headers is None:
        headers = file_headers(raw_lines, selected_only=True, ext=ext).where(F.col("header_ok"))
    data = raw_lines.where(F.col("line_no") > 1).select("file_path", "line_no", "line")
    bindings = headers.select("file_path", "n_columns", *[f"pos_{n}" for n in REQUIRED_NAMES])
    joined = data.join(bindings, "file_path", "inner")
    line = F.col("line")
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    tokens = joined.select(
        "file_path", "line_no", "line", "n_columns",
        (line.endswith(",") & (quotes % 2 == 0)).alias("_ends_ok"),
        F.regexp_extract_all(line, F.lit(_FIELD), 1).alias("_tok"),
        *[f"pos_{n}" for n in REQUIRED_NAMES])
    values = tokens.select(
        "file_path", "line_no", "line", "n_columns", "_ends_ok", F.size("_tok").alias("_width"),
        F.array(*[_unquote(F.get(F.col("_tok"), F.col(f"pos_{n}"))) for n in REQUIRED_NAMES]).alias("_v"))

    def text(clean: str) -> Column:
        return F.get(F.col("_v"), [c for _, c in REQUIRED_COLUMNS].index(clean))

    typed = values.select(
        "file_path", "line_no", "line", "n_columns", "_ends_ok", "_width",
        *[F.when(text(c) != F.lit(""), text(c)).alias(c) for c in ("flight_num", "carrier", "origin", "dest")],
        parse_date(text("flight_date")).alias("flight_date"),
        parse_int(text("crs_dep_time")).alias("crs_dep_time"),
        parse_decimal(text("dep_delay")).alias("dep_delay"),
        parse_decimal(text("arr_delay")).alias("arr_delay"),
        parse_decimal(text("cancelled")).alias("_cancelled_num"),
        *[text(c).alias(f"_t_{c}") for c in ("flight_date", "crs_dep_time", "dep_delay", "arr_delay",
                                             "cancelled")])

    def bad(clean: str, parsed: str) -> Column:
        return (F.col(f"_t_{clean}") != F.lit("")) & F.col(parsed).isNull()

    any_bad = (bad("flight_date", "flight_date") | bad("crs_dep_time", "crs_dep_time")
               | bad("dep_delay", "dep_delay") | bad("arr_delay", "arr_delay")
               | bad("cancelled", "_cancelled_num"))
    reason = (F.when(~F.col("_ends_ok"), F.lit(NO_TRAILING_COMMA))
              .when(F.col("_width") != F.col("n_columns"), F.lit(WIDTH))
              .when(F.col("_t_cancelled") == F.lit(""), F.lit(EMPTY_CANCELLED))
              .when(any_bad, F.lit(BAD_VALUE)))
    return typed.select("file_path", "line_no", "line", reason.alias("reason"),
                        *[c for c in FLIGHT_COLUMNS if c != "cancelled"],
                        (F.col("_cancelled_num") == F.lit(1.0)).alias("cancelled"))


def clean_raw_lines(raw_lines: DataFrame, ext: str = "csv") -> DataFrame:
    """source_file, source_line and the nine clean flight fields of every valid line."""
    rows = classified_lines(raw_lines, ext=ext)
    return keep_rows(rows, F.col("reason").isNull(),
                     [F.col("file_path").alias("source_file"),
                      F.col("line_no").cast("int").alias("source_line"), *FLIGHT_COLUMNS])


def quarantine_bad_raw_rows(raw_lines: DataFrame, ext: str = "csv") -> DataFrame:
    """file_path, line_no, reason, line for every rejected data line of selected files."""
    rows = classified_lines(raw_lines, ext=ext)
    return keep_rows(rows, F.col("reason").isNotNull(),
                     [F.col("file_path"), F.col("line_no"), F.col("reason"), F.col("line")])


def monthly_row_counts(raw_lines: DataFrame) -> DataFrame:
    """file_path, year, month, header_ok, clean_rows, rejected_rows per selected file."""
    heads = file_headers(raw_lines, selected_only=True)
    counts = (classified_lines(raw_lines, heads.where(F.col("header_ok")))
              .groupBy("file_path")
              .agg(F.count(F.when(F.col("reason").isNull(), 1)).alias("clean_rows"),
                   F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected_rows")))
    out = heads.select("file_path", "year", "month", "header_ok").join(counts, "file_path", "left")
    return out.select("file_path", "year", "month", "header_ok",
                      F.when(F.col("header_ok"), F.coalesce("clean_rows", F.lit(0))).otherwise(0)
                      .cast("long").alias("clean_rows"),
                      F.when(F.col("header_ok"), F.coalesce("rejected_rows", F.lit(0))).otherwise(0)
                      .cast("long").alias("rejected_rows"))


def month_coverage_report(spark: SparkSession, raw_lines: DataFrame) -> DataFrame:
    """year, month, files, clean_rows for each of the loader's 240 months."""
    per_file = monthly_row_counts(raw_lines)
    per_month = per_file.groupBy("year", "month").agg(F.count(F.lit(1)).alias("files"),
                                                      F.sum("clean_rows").alias("clean_rows"))
    cal = months.expected_months(spark)
    out = cal.join(per_month, ["year", "month"], "left")
    return out.select("year", "month", F.coalesce("files", F.lit(0)).cast("long").alias("files"),
                      F.coalesce("clean_rows", F.lit(0)).cast("long").alias("clean_rows"))


def read_raw_text_files(spark: SparkSession, path: str, path_glob: str = "*.csv") -> DataFrame:
    """file_path, line_no, line from raw monthly CSV files under ``path``.

    Each file is read whole (``wholetext``) so lines keep their position; a
    monthly file is a few hundred megabytes at most.  Lines split at CRLF or
    LF; an empty piece after the final line break is not a line.
    """
    files = (spark.read.format("text").option("wholetext", True)
             .option("recursiveFileLookup", True).option("pathGlobFilter", path_glob)
             .load(path)
             .select(F.col("_metadata.file_path").alias("file_path"), F.col("value")))
    return split_lines(files, "file_path", "value")


def split_lines(files: DataFrame, key_col: str, text_col: str) -> DataFrame:
    """Explode whole-file text into (key, line_no, line), numbering lines from 1."""
    # plain text functions: a regular expression over a whole text takes several times as long
    texts = files.select(key_col, F.replace(F.col(text_col), F.lit("\r\n"), F.lit("\n")).alias("text"))
    text = F.col("text")
    body = F.when(F.endswith(text, F.lit("\n")), F.substring(text, F.lit(1), F.length(text) - 1)).otherwise(text)
    parts = F.when(text == F.lit(""), F.array().cast("array<string>")).otherwise(F.split(body, "\n", -1))
    return (texts.select(key_col, F.posexplode(parts).alias("pos", "line"))
            .select(key_col, (F.col("pos") + 1).cast("int").alias("line_no"), "line"))
