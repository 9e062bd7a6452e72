"""Row selection that keeps expensive computed conditions evaluated once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_rows(df: DataFrame, cond: Column, cols: Sequence[Column | str]) -> DataFrame:
    """Rows of ``df`` where ``cond`` holds, projected to ``cols``.

    Written as a generator over a one-element array rather than a filter.
    Catalyst pushes a filter below the projections that compute ``cond`` and
    substitutes their expressions, so parsing would run once in the filter
    and again in the projection; a generator evaluates ``cond`` once per row.
    """
    fields = [F.col(c) if isinstance(c, str) else c for c in cols]
    return df.select(F.inline(F.when(cond, F.array(F.struct(*fields)))))


def dealt_by_value(df: DataFrame) -> DataFrame:
    """``df`` dealt out by all its columns, for grouping by them.

    Where few rows are equal, grouping inside the tasks that read them saves nothing and
    holds all they read in memory.  Rows dealt out first are grouped once, a small part in each task.
    """
    return df.repartition(*df.columns)
