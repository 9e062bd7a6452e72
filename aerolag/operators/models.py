"""Learned predictions: arrival delay and chance of cancellation.

Both models train on flights before a cutoff date (default 2008-01-01) and
score the flights of the following year; both hold out the latest fifth of
the training period to choose between candidates, so a richer model is used
only when it beats the simple one on unseen days.

* Arrival delay: ``arr_delay = dep_delay + r``; the model predicts the
  residual ``r`` by its median, either over all training flights or per
  carrier, origin, destination or departure hour (groups with too few flights
  fall back to the overall median).  A median minimises absolute error.
  Medians come from ``percentile_approx`` grouped aggregations; the fitted
  model is a small table of offsets.
* Cancellation: a Spark ML pipeline (string indexing, one-hot encoding,
  regularised logistic regression) on carrier, origin, destination,
  departure hour and month.  Flights that agree in all of these are one weighted
  row, so training reads combinations, not flights.  If it does not beat the training cancellation
  rate on the held-out days, the constant rate is used.

Models are saved under a folder and loaded back for later scoring.
"""

from __future__ import annotations

import datetime as _dt
import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.functions.columns import operated
from aerolag.session import checkpoint_root

ARRIVAL_GROUPINGS = [None, "carrier", "origin", "dest", "dep_hour"]
#: A group's median counts with its flights, the overall median with this many.
OVERALL_WEIGHT = 50
_ACCURACY = 10000
_START = _dt.date(2008, 1, 1)


def _with_hour(df: DataFrame) -> DataFrame:
    return df.withColumn("dep_hour", F.floor(F.col("crs_dep_time") / 100).cast("int"))


def _before(cutoff: _dt.date):
    return F.col("flight_date") < F.lit(cutoff)


def _in_year_after(cutoff: _dt.date):
    end = _dt.date(cutoff.year, 12, 31)
    return F.col("flight_date").between(F.lit(cutoff), F.lit(end))


def _validation_cutoff(train: DataFrame) -> _dt.date:
    day = train.agg(F.percentile_approx(F.unix_date("flight_date"), 0.8, _ACCURACY)).first()[0]
    return _dt.date(1970, 1, 1) + _dt.timedelta(days=int(day))


# --- arrival delay ----------------------------------------------------------------

_ALL = "all"


def _tag_groupings(df: DataFrame, groupings: list[str | None], keep: list[str]) -> DataFrame:
    """One row per input row and candidate grouping: grouping name, group key as text, ``keep``."""
    tags = [F.struct(F.lit(g or _ALL).alias("grouping"),
                     (F.col(g).cast("string") if g else F.lit(None).cast("string")).alias("key"),
                     *[F.col(c) for c in keep])
            for g in groupings]
    return df.select(F.inline(F.array(*tags)))


def _group_medians(df: DataFrame, groupings: list[str | None]) -> DataFrame:
    """grouping, key, n, offset: residual medians for every candidate grouping in one aggregation."""
    return (_tag_groupings(df, groupings, ["r"]).groupBy("grouping", "key")
            .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("r", 0.5, _ACCURACY).alias("offset")))


class ArrivalDelayModel:
    """Predicts arr_delay as dep_delay plus a median residual, overall or per group.

    ``offsets`` holds (key, offset) for the chosen grouping; the fewer
    flights a group has, the closer its offset is to the overall median.
    """

    def __init__(self, grouping: str | None, overall: float, offsets: DataFrame | None):
        self.grouping = grouping
        self.overall = overall
        self.offsets = offsets

    def transform(self, df: DataFrame) -> DataFrame:
        scored = _with_hour(df)
        if self.grouping is None:
            offset = F.lit(self.overall)
        else:
            key = scored[self.grouping].cast("string")
            scored = scored.join(self.offsets, key.eqNullSafe(self.offsets["key"]), "left").drop("key")
            offset = F.coalesce(F.col("offset"), F.lit(self.overall))
        return scored.withColumn("predicted_arr_delay", F.col("dep_delay") + offset) \
            .drop("offset", "dep_hour")

    def save(self, path: str) -> None:
        spark = SparkSession.getActiveSession()
        meta = json.dumps({"grouping": self.grouping, "overall": self.overall})
        spark.createDataFrame([(meta,)], "meta string").write.mode("overwrite").text(f"{path}/meta")
        if self.offsets is not None:
            self.offsets.write.mode("overwrite").parquet(f"{path}/offsets")

    @staticmethod
    def load(spark: SparkSession, path: str) -> ArrivalDelayModel:
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        offsets = spark.read.parquet(f"{path}/offsets") if meta["grouping"] else None
        return ArrivalDelayModel(meta["grouping"], meta["overall"], offsets)


def _arrival_rows(flights: DataFrame) -> DataFrame:
    return flights.where(operated() & F.col("dep_delay").isNotNull() & F.col("arr_delay").isNotNull())


def _shrunk(medians: DataFrame, overall: float | None) -> DataFrame:
    """``medians`` with offsets drawn towards ``overall``, the more so the smaller the group."""
    weighted = F.col("n") * F.col("offset") + F.lit(OVERALL_WEIGHT) * F.lit(overall)
    return medians.withColumn("offset", weighted / (F.col("n") + OVERALL_WEIGHT))


def fit_arrival_delay(flights: DataFrame, cutoff: _dt.date = _START) -> ArrivalDelayModel:
    """Choose the residual grouping on held-out training days, then refit on all training days.

    Four passes over the training rows, none cached: the date split, one
    aggregation of every candidate's medians on the earlier days, one
    aggregation scoring every candidate on the later days, and the refit.
    """
    checkpoint_root(flights.sparkSession)
    train = _with_hour(_arrival_rows(flights).where(_before(cutoff))) \
        .withColumn("r", F.col("arr_delay") - F.col("dep_delay"))
    split = _validation_cutoff(train)
    early, late = train.where(_before(split)), train.where(~_before(split))
    # one row per candidate group: small, so it is checkpointed and reused
    medians = _group_medians(early, ARRIVAL_GROUPINGS).checkpoint()
    overall_early = medians.where(F.col("grouping") == _ALL).first()["offset"]
    usable = _shrunk(medians, overall_early).select(
        F.col("grouping").alias("mg"), F.col("key").alias("mk"), "offset")
    tagged = _tag_groupings(late, ARRIVAL_GROUPINGS, ["r"])
    joined = tagged.join(usable, (F.col("grouping") == F.col("mg")) & F.col("key").eqNullSafe(F.col("mk")),
                         "left")
    errors = (joined.groupBy("grouping")
              .agg(F.avg(F.abs(F.col("r") - F.coalesce(F.col("offset"), F.lit(overall_early)))).alias("mae"))
              .collect())
    err = {r.grouping: r.mae for r in errors if r.mae is not None}
    best = min(ARRIVAL_GROUPINGS, key=lambda g: (err.get(g or _ALL, float("inf")), ARRIVAL_GROUPINGS.index(g)))
    final = _group_medians(train, [None] if best is None else [None, best])
    overall = final.where(F.col("grouping") == _ALL).first()["offset"]
    offsets = None if best is None else _shrunk(final.where(F.col("grouping") == best), overall).select("key", "offset").checkpoint()
    return ArrivalDelayModel(best, float(overall), offsets)


def predict_arrival_delay(flights: DataFrame, model_path: str | None = None,
                          cutoff: _dt.date = _START) -> DataFrame:
    """The year after ``cutoff``'s operated flights with both delays, with predicted_arr_delay."""
    model = fit_arrival_delay(flights, cutoff)
    if model_path:
        model.save(model_path)
    scored = model.transform(_arrival_rows(flights).where(_in_year_after(cutoff)))
    return scored.select("flight_num", "carrier", "origin", "dest", "flight_date", "crs_dep_time",
                         "dep_delay", "arr_delay", "predicted_arr_delay")


# --- cancellation ------------------------------------------------------------------

CANCEL_CATEGORIES = ["carrier", "origin", "dest", "dep_hour_s", "month_s"]


def _cancel_features(df: DataFrame) -> DataFrame:
    hour = F.floor(F.col("crs_dep_time") / 100).cast("string")
    return (df.withColumn("dep_hour_s", F.coalesce(hour, F.lit("?")))
              .withColumn("month_s", F.coalesce(F.month("flight_date").cast("string"), F.lit("?")))
              .withColumn("label", F.when(F.col("cancelled"), 1.0).otherwise(0.0)))


def _counted(features: DataFrame) -> DataFrame:
    """One row per combination of categories and label, with its number of flights."""
    return features.groupBy(*CANCEL_CATEGORIES, "label").agg(F.count(F.lit(1)).cast("double").alias("flights"))


def cancellation_pipeline(reg_param: float = 0.01) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in CANCEL_CATEGORIES]
    encoder = OneHotEncoder(inputCols=[f"{c}_i" for c in CANCEL_CATEGORIES],
                            outputCols=[f"{c}_v" for c in CANCEL_CATEGORIES], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_v" for c in CANCEL_CATEGORIES], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="flights", regParam=reg_param,
                            elasticNetParam=0.0, maxIter=50)
    return Pipeline(stages=[*indexers, encoder, assembler, lr])


def _brier(scored: DataFrame, p: F.Column) -> float:
    return scored.agg(F.sum(F.col("flights") * (p - F.col("label")) ** 2) / F.sum("flights")).first()[0]


def fit_cancellation(flights: DataFrame, cutoff: _dt.date = _START) -> tuple[PipelineModel | None, float]:
    """(pipeline model or None for the constant rate, training cancellation rate)."""
    train = _cancel_features(flights.where(_before(cutoff)))
    rate = train.agg(F.avg("label")).first()[0] or 0.0
    split = _validation_cutoff(train)
    early, late = _counted(train.where(_before(split))), _counted(train.where(~_before(split)))
    early_rate = early.agg(F.sum(F.col("flights") * F.col("label")) / F.sum("flights")).first()[0] or 0.0
    trial = cancellation_pipeline().fit(early).transform(late)
    model_err = _brier(trial, vector_to_array("probability")[1])
    const_err = _brier(late, F.lit(early_rate))
    if model_err is not None and const_err is not None and model_err <= const_err:
        return cancellation_pipeline().fit(_counted(train)), rate
    return None, rate


def predict_cancellation(flights: DataFrame, model_path: str | None = None,
                         cutoff: _dt.date = _START) -> DataFrame:
    """Every flight of the year after ``cutoff`` with p_cancelled in [0, 1]."""
    model, rate = fit_cancellation(flights, cutoff)
    if model_path:
        if model is not None:
            model.write().overwrite().save(f"{model_path}/pipeline")
        spark = flights.sparkSession
        spark.createDataFrame([(json.dumps({"rate": rate, "pipeline": model is not None}),)], "meta string") \
            .write.mode("overwrite").text(f"{model_path}/meta")
    rows = _cancel_features(flights.where(_in_year_after(cutoff)))
    if model is None:
        scored = rows.withColumn("p_cancelled", F.lit(float(rate)))
    else:
        scored = model.transform(rows).withColumn("p_cancelled", vector_to_array("probability")[1])
    return scored.select("flight_num", "carrier", "origin", "dest", "flight_date", "crs_dep_time",
                         "cancelled", "p_cancelled")


def load_cancellation(spark: SparkSession, model_path: str) -> tuple[PipelineModel | None, float]:
    meta = json.loads(spark.read.text(f"{model_path}/meta").first()[0])
    model = PipelineModel.load(f"{model_path}/pipeline") if meta["pipeline"] else None
    return model, meta["rate"]
