"""Best two-leg trips kept up to date over everything a stream has delivered.

Both legs of a trip meet at a stopover: the first lands there in the morning of
some day, the second leaves it in the afternoon ``GAP_DAYS`` later.  Each pair of
stopover and first day is a key with its own state: the best first leg from
every origin and the best second leg to every destination.  That is at most two
legs per airport, however many flights arrive.  A new or better leg renews its trips with
all legs of the other side, wherever and whenever these arrived.

What counts as best does not depend on the order of arrival, so repeated lines,
the order of files and the cut into micro-batches change nothing in the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from aerolag.functions.rows import keep_rows
from aerolag.operators.itineraries import TRIP_COLUMNS, trip_legs
from aerolag.functions.columns import FLIGHT_COLUMNS
from aerolag.sources.flight_lines import with_parsed_record

GAP_DAYS, CUTOFF, YEAR = 2, 1200, 2008

_TRIPS = ("origin string, via string, dest string, leg1_date date, leg1_dep_time int, leg1_arr_delay double, "
          "leg2_dep_time int, leg2_arr_delay double")
#: Best legs so far: which side, the airport at the other end, delay and time, in parallel lists.
_LEGS = "seconds array<boolean>, airports array<string>, delays array<double>, times array<int>"


def _renewed_trips(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    via, day = key
    best = {(second, airport): (delay, time) for second, airport, delay, time in zip(*state.get)} if state.exists else {}
    better = set()
    for batch in batches:
        least = batch.sort_values(["arr_delay", "crs_dep_time"]).drop_duplicates(["second", "airport"])
        for second, airport, delay, time in zip(least["second"], least["airport"], least["arr_delay"], least["crs_dep_time"]):
            leg = bool(second), airport
            if leg not in best or (delay, time) < best[leg]:
                best[leg] = float(delay), int(time)
                better.add(leg)
    if not better:
        return
    state.update(([second for second, _ in best], [airport for _, airport in best],
                  [delay for delay, _ in best.values()], [time for _, time in best.values()]))
    first = [(airport, *leg, (second, airport) in better) for (second, airport), leg in best.items() if not second]
    second = [(airport, *leg, (second, airport) in better) for (second, airport), leg in best.items() if second]
    renewed = [(origin, via, dest, day, time1, delay1, time2, delay2) for origin, delay1, time1, new1 in first
               for dest, delay2, time2, new2 in second if new1 or new2]
    if renewed:
        yield pd.DataFrame(renewed, columns=["origin", "via", "dest", "leg1_date", "leg1_dep_time", "leg1_arr_delay",
                                             "leg2_dep_time", "leg2_arr_delay"])


def start_running_trips(lines: DataFrame, output_dir: str, checkpoint_dir: str, year: int = YEAR,
                        gap_days: int = GAP_DAYS, cutoff: int = CUTOFF, available_now: bool = False,
                        processing_time: str | None = None) -> StreamingQuery:
    """After every micro-batch, write its new and improved trips to ``<output_dir>/batch_id=<n>``.

    ``lines`` is the stream of ``read_landed_lines``; the rules for trips are those
    of ``best_two_leg_trips``.  State has no time limit, since a leg may arrive late.
    """
    base = output_dir.rstrip("/")
    flights = keep_rows(with_parsed_record(lines), F.col("reason").isNull(), FLIGHT_COLUMNS)
    second = F.col("crs_dep_time") > cutoff
    legs = (trip_legs(flights, year).where(F.col("crs_dep_time") != cutoff).select(
        second.alias("second"), F.when(second, F.col("origin")).otherwise(F.col("dest")).alias("via"),
        F.when(second, F.col("dest")).otherwise(F.col("origin")).alias("airport"),
        F.when(second, F.date_sub("flight_date", gap_days)).otherwise(F.col("flight_date")).alias("leg1_date"),
        "arr_delay", "crs_dep_time").where(F.col("via").isNotNull()))
    trips = legs.groupBy("via", "leg1_date").applyInPandasWithState(
        _renewed_trips, _TRIPS, _LEGS, "update", GroupStateTimeout.NoTimeout)

    def handle(renewed: DataFrame, batch_id: int) -> None:
        (renewed.withColumn("leg2_date", F.date_add("leg1_date", gap_days))
         .withColumn("total_delay", F.col("leg1_arr_delay") + F.col("leg2_arr_delay")).select(*TRIP_COLUMNS)
         .write.mode("overwrite").parquet(f"{base}/batch_id={batch_id}"))

    writer = trips.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_running_trips(spark: SparkSession, output_dir: str) -> DataFrame:
    """The best trip of every (origin, via, dest, leg1_date) over all batches written so far.

    A trip only ever improves, so the best of its versions is the latest one.
    """
    key = ["origin", "via", "dest", "leg1_date"]
    order = ["total_delay", "leg1_dep_time", "leg2_dep_time"]
    versions = spark.read.option("basePath", output_dir).parquet(output_dir).select(*TRIP_COLUMNS)
    rest = [c for c in TRIP_COLUMNS if c not in key + order]
    best = versions.groupBy(*key).agg(F.min(F.struct(*order, *rest)).alias("best"))
    return best.select(*key, "best.*").select(*TRIP_COLUMNS)
