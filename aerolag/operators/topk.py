"""Top-k per group with a deterministic order.

``row_number`` (not ``rank``) keeps at most ``k`` rows per group even on ties,
and Spark plans the filter as a ``WindowGroupLimit``, so each task keeps only
its local top ``k`` per group before the final window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column],
                    k: int = 10, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order_by`` order, numbered from 1.

    Apply it to already aggregated rows: the window shuffles by ``group_cols``,
    so it should see one row per (group, item), never raw records.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    w = Window.partitionBy(*group_cols).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
