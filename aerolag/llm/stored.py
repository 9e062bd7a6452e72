"""Cut long plans by writing intermediate tables to the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from aerolag.session import scratch_path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet and read back, so that later steps neither repeat nor lose it."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
