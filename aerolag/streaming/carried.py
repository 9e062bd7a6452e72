"""Summaries that a stream carries from one micro-batch to the next.

Each batch reads what the batch before left in ``state/batch_id=<n - 1>``, adds its own
lines and writes ``state/batch_id=<n>``.  A batch that is replayed after a failure
reads the same state and rewrites the same answer, so a restart neither repeats
nor skips lines.

* ``start_disruption_episodes``: stretches of cancelled or badly delayed departures.
* ``start_busiest_routes``: the routes that carry most flights, in bounded memory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerolag.functions.columns import event_time_of
from aerolag.functions.rows import keep_rows
from aerolag.sources.flight_lines import with_parsed_record
from aerolag.streaming.file_marks import lines_in_time, mark_files, parsed_by_file


def _start(lines: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint_dir: str, available_now: bool,
           processing_time: str | None) -> StreamingQuery:
    writer = lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(f"{schema}, batch_id bigint").option("basePath", path).parquet(path)


# --- disruption episodes ------------------------------------------------------------

_EPISODES = "origin string, episode_start timestamp, episode_end timestamp, disrupted bigint, cancelled bigint"


def join_episodes(parts: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge episodes of one origin that begin at most ``gap_minutes`` after an earlier one ends."""
    by_start = Window.partitionBy("origin").orderBy("episode_start", "episode_end")
    before = F.max("episode_end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_seconds("episode_start") - F.unix_seconds(before) > gap_minutes * 60
    runs = parts.withColumn("starts", F.coalesce(apart, F.lit(True)).cast("int")).withColumn(
        "run", F.sum("starts").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy("origin", "run").agg(
        F.min("episode_start").alias("episode_start"), F.max("episode_end").alias("episode_end"),
        F.sum("disrupted").alias("disrupted"), F.sum("cancelled").alias("cancelled")).drop("run")


def start_disruption_episodes(lines: DataFrame, output_dir: str, checkpoint_dir: str, delay_minutes: float = 60,
                              gap_minutes: int = 120, lateness_days: int = 30, available_now: bool = False,
                              processing_time: str | None = None) -> StreamingQuery:
    """Find each origin's longest runs of disrupted departures, each at most ``gap_minutes`` after the one before.

    A departure is disrupted if it was cancelled or left ``delay_minutes`` late or more.  The watermark
    of a file is the latest flight date of all earlier files minus ``lateness_days``; lines
    dated before it are counted and ignored.  An episode that no line in time can lengthen any more is marked final
    and not carried on, so the state covers little more than ``lateness_days``.
    """
    spark, base = lines.sparkSession, output_dir.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parsed_by_file(batch, ["origin", "flight_date", "crs_dep_time", "dep_delay", "cancelled"]).persist()
        try:
            renew(parsed, batch_id)
        finally:
            parsed.unpersist()

    def renew(parsed: DataFrame, batch_id: int) -> None:
        marks = mark_files(parsed, base, batch_id, lateness_days)
        mark = F.lit(marks.agg(F.max("watermark")).first()[0]).cast("date")
        time = F.col("crs_dep_time")
        moment = F.timestamp_seconds(F.unix_seconds(event_time_of("flight_date"))
                                     + F.floor(time / 100) * 3600 + time % 100 * 60)
        moments = (lines_in_time(parsed, marks).where(time.between(1, 2400) & (time % 100 < 60)
                                                         & (F.col("cancelled") | (F.col("dep_delay") >= delay_minutes)))
                   .groupBy("origin", moment.alias("episode_start"))
                   .agg(F.count(F.lit(1)).alias("disrupted"), F.count(F.when(F.col("cancelled"), 1)).alias("cancelled"))
                   .withColumn("episode_end", F.col("episode_start")))
        if batch_id:
            state = spark.read.schema(f"{_EPISODES}, final boolean").parquet(f"{base}/state/batch_id={batch_id - 1}")
            moments = moments.unionByName(state.where("not final").drop("final"))
        passed = F.unix_seconds("episode_end") + gap_minutes * 60 < F.unix_date(mark).cast("long") * 86400
        (join_episodes(moments, gap_minutes).withColumn("final", F.coalesce(passed, F.lit(False)))
         .write.mode("overwrite").parquet(f"{base}/state/batch_id={batch_id}"))

    return _start(lines, handle, checkpoint_dir, available_now, processing_time)


def read_disruption_episodes(spark: SparkSession, output_dir: str, final_only: bool = False) -> DataFrame:
    """All final episodes and, unless ``final_only``, those that may still grow, as the latest batch left them."""
    base = output_dir.rstrip("/")
    stored = _batches(spark, f"{base}/state", f"{_EPISODES}, final boolean")
    keep = F.col("final")
    if not final_only:
        latest = _batches(spark, f"{base}/marks", "number bigint").agg(F.max("batch_id")).scalar()
        keep = keep | (F.col("batch_id") == latest)
    return stored.where(keep).select("origin", "episode_start", "episode_end", "disrupted", "cancelled")


# --- busiest routes -------------------------------------------------------------------

#: Routes the stream remembers.  No count is short by more than the number of flights divided by this.
REMEMBERED_ROUTES = 10_000
_ROUTES = "origin string, dest string, est_flights bigint"


def start_busiest_routes(lines: DataFrame, output_dir: str, checkpoint_dir: str, remembered: int = REMEMBERED_ROUTES,
                         available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Keep counts of operated flights for at most ``remembered`` routes over everything delivered so far.

    Where more routes have a count, the largest count that finds no place is taken
    off every count, and what has nothing left is forgotten.  Each such
    step takes that amount from more than ``remembered`` routes at once, so over the whole stream a count
    loses at most the number of flights divided by ``remembered``, whatever the order and the batches.
    """
    spark, base = lines.sparkSession, output_dir.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        operated = F.col("reason").isNull() & ~F.col("cancelled")
        counts = (keep_rows(with_parsed_record(batch), operated, ["origin", "dest"]).groupBy("origin", "dest")
                  .agg(F.count(F.lit(1)).alias("est_flights")))
        counts.write.mode("overwrite").parquet(f"{base}/counts/batch_id={batch_id}")
        counts = spark.read.schema(_ROUTES).parquet(f"{base}/counts/batch_id={batch_id}")
        total = counts.agg(F.coalesce(F.sum("est_flights"), F.lit(0)).alias("flights"))
        if batch_id:
            counts = (counts.unionByName(spark.read.schema(_ROUTES).parquet(f"{base}/state/batch_id={batch_id - 1}"))
                      .groupBy("origin", "dest").agg(F.sum("est_flights").alias("est_flights")))
        total.write.mode("overwrite").parquet(f"{base}/flights/batch_id={batch_id}")
        without_place = counts.orderBy(F.desc("est_flights")).offset(remembered).select("est_flights").first()
        left = F.col("est_flights") - (without_place["est_flights"] if without_place else 0)
        (counts.withColumn("est_flights", left).where(F.col("est_flights") > 0)
         .write.mode("overwrite").parquet(f"{base}/state/batch_id={batch_id}"))

    return _start(lines, handle, checkpoint_dir, available_now, processing_time)


def read_busiest_routes(spark: SparkSession, output_dir: str, share: float = 0.002, slack: float = 0.0001) -> DataFrame:
    """origin, dest, est_flights after the latest batch: every route with at least ``share`` of all operated flights.

    ``slack`` is the share by which a count may be short (one divided by the number
    of remembered routes); a route that is short of ``share`` by no more than that may be listed too.
    """
    base = output_dir.rstrip("/")
    batches = _batches(spark, f"{base}/flights", "flights bigint").agg(F.max("batch_id"), F.sum("flights")).first()
    latest, flights = batches
    return (spark.read.schema(_ROUTES).parquet(f"{base}/state/batch_id={latest}")
            .where(F.col("est_flights") >= (share - slack) * flights))
