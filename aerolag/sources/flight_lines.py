"""Clean flight records as headerless comma-separated text lines.

A good line has exactly nine comma-separated fields:
``flight_num,carrier,origin,dest,yyyy-MM-dd,HHMM,dep_delay,arr_delay,cancelled``.
Codes are text (empty is null; no trimming, case kept); the date, time and
delays may be empty; cancelled is exactly ``0`` or ``1``.  Anything else -
another field count, a blank line, ``NA`` as a delay, a header line - is a
bad line, reported with a reason instead of failing the job.

The parse is one ``split`` per line and built-in casts, so it runs inside
whole-stage code generation on batch and streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolag.functions.rows import keep_rows

from aerolag.functions.columns import FLIGHT_COLUMNS

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
INT_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

FIELD_COUNT = "field_count"
BAD_VALUE = "bad_value"


def empty_to_null(c: Column) -> Column:
    return F.when(c != F.lit(""), c)


def parse_date(text: Column) -> Column:
    """yyyy-MM-dd text to a date; null when empty or not a real date."""
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def parse_int(text: Column) -> Column:
    return F.when(text.rlike(INT_PATTERN), text.try_cast("int"))


def parse_decimal(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def _parses(text: Column, parsed: Column) -> Column:
    """Empty, or non-empty and parsed."""
    return (text == F.lit("")) | parsed.isNotNull()


def with_parsed_record(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the nine typed fields plus ``reason`` (null for a good line)."""
    fields = F.split(F.col(line_col), ",", -1)
    tmp = lines.withColumn("_f", fields)

    def f(i: int) -> Column:
        return F.get(F.col("_f"), i)

    date_t, time_t, dep_t, arr_t, canc_t = f(4), f(5), f(6), f(7), f(8)
    typed = {
        "flight_num": empty_to_null(f(0)),
        "carrier": empty_to_null(f(1)),
        "origin": empty_to_null(f(2)),
        "dest": empty_to_null(f(3)),
        "flight_date": parse_date(date_t),
        "crs_dep_time": parse_int(time_t),
        "dep_delay": parse_decimal(dep_t),
        "arr_delay": parse_decimal(arr_t),
        "cancelled": F.when(canc_t == "1", F.lit(True)).when(canc_t == "0", F.lit(False)),
    }
    # the reason is made of the parsed columns, so that each field is parsed once
    parsed = tmp.select("*", *[v.alias(k) for k, v in typed.items()])
    values_ok = (_parses(date_t, F.col("flight_date")) & _parses(time_t, F.col("crs_dep_time"))
                 & _parses(dep_t, F.col("dep_delay")) & _parses(arr_t, F.col("arr_delay"))
                 & F.col("cancelled").isNotNull())
    reason = (F.when(F.size("_f") != 9, F.lit(FIELD_COUNT))
              .when(~values_ok, F.lit(BAD_VALUE)))
    out = parsed.select("*", reason.alias("reason"))
    return out.drop("_f")


def parse_flight_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed flight rows of the good lines.

    ``keep`` names input columns carried in front of the nine flight columns
    (default: ``file_name`` and ``line_no``).
    """
    keep = ["file_name", "line_no"] if keep is None else keep
    parsed = with_parsed_record(lines)
    return keep_rows(parsed, F.col("reason").isNull(), [*keep, *FLIGHT_COLUMNS])


def flight_line_rejects(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """file_name, line_no, reason, line for every line that is not a good record."""
    keep = ["file_name", "line_no"] if keep is None else keep
    parsed = with_parsed_record(lines)
    return keep_rows(parsed, F.col("reason").isNotNull(), [*keep, "reason", "line"])
