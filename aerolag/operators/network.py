"""The route network: reachability and airport weight.

Airports are nodes and operated flights are directed edges.  Both operators
iterate on DataFrames: each round is an ordinary distributed join and
aggregation, the driver only decides whether to go on, and every round's
result is checkpointed to the session's checkpoint folder so lineage stays
short and a lost executor recomputes one round, not the whole loop.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolag.functions.columns import in_year, operated
from aerolag.session import checkpoint_root, scratch_path


def route_edges(flights: DataFrame, year: int | None = None) -> DataFrame:
    """Distinct directed (origin, dest) pairs of operated flights with both codes."""
    rows = flights.where(operated() & F.col("origin").isNotNull() & F.col("dest").isNotNull())
    if year is not None:
        rows = rows.where(in_year("flight_date", year))
    return rows.select("origin", "dest").distinct()


def reachable_airports(flights: DataFrame, year: int = 2008, max_legs: int | None = None) -> DataFrame:
    """origin, dest, min_legs for every ordered pair where dest can be reached from origin.

    Breadth-first, semi-naive: round ``k`` extends only the pairs first
    reached in round ``k - 1`` by one edge and keeps the pairs not reached
    before, so each pair is produced once, at its fewest number of legs.
    Each round's new pairs are written as partition ``min_legs=k`` of a
    table under the checkpoint folder; the table read back is the set of
    pairs reached so far.
    """
    spark = flights.sparkSession
    base = scratch_path(spark, "reachable")
    edges = route_edges(flights, year).checkpoint()
    first = edges.where(F.col("origin") != F.col("dest")).select("origin", "dest")
    first.write.mode("overwrite").parquet(f"{base}/min_legs=1")
    frontier = spark.read.parquet(f"{base}/min_legs=1")
    legs = 1
    while max_legs is None or legs < max_legs:
        legs += 1
        reached = spark.read.parquet(base).select("origin", "dest")
        step = (frontier.alias("f").join(edges.alias("e"), F.col("f.dest") == F.col("e.origin"))
                .select(F.col("f.origin").alias("origin"), F.col("e.dest").alias("dest"))
                .where(F.col("origin") != F.col("dest")).distinct())
        new = step.join(reached, ["origin", "dest"], "left_anti")
        new.write.mode("overwrite").parquet(f"{base}/min_legs={legs}")
        frontier = spark.read.parquet(f"{base}/min_legs={legs}")
        if frontier.isEmpty():
            break
    out = spark.read.parquet(base)
    return out.select("origin", "dest", F.col("min_legs").cast("int").alias("min_legs"))


def airport_rank(flights: DataFrame, damping: float = 0.85, tol: float = 1e-12,
                 max_iter: int = 300, check_every: int = 5) -> DataFrame:
    """airport, score: stationary share of a damped random walk over flights.

    Edge weights count operated flights (repeats included) between two
    airports; a walker follows an out-flight with probability proportional to
    its weight, and with probability ``1 - damping`` (or always, from an
    airport without departures) jumps to a uniformly chosen airport.  Scores
    sum to 1.  Iterates until the L1 change between checks is below ``tol``
    and raises an error if ``max_iter`` rounds do not reach it.
    """
    spark = flights.sparkSession
    checkpoint_root(spark)
    rows = flights.where(operated() & F.col("origin").isNotNull() & F.col("dest").isNotNull())
    weights = rows.groupBy("origin", "dest").agg(F.count(F.lit(1)).alias("w"))
    out_w = weights.groupBy("origin").agg(F.sum("w").alias("out_weight"))
    edges = (weights.join(out_w, "origin")
             .select(F.col("origin").alias("src"), F.col("dest").alias("dst"),
                     (F.col("w") / F.col("out_weight")).alias("p"))
             .checkpoint())
    nodes = (rows.select(F.col("origin").alias("airport"))
             .union(rows.select(F.col("dest").alias("airport"))).distinct().checkpoint())
    n = nodes.count()
    if n == 0:
        return nodes.select("airport", F.lit(0.0).alias("score"))
    has_out = out_w.select(F.col("origin").alias("airport"), F.lit(True).alias("has_out")).checkpoint()
    ranks = nodes.select("airport", F.lit(1.0 / n).alias("score")).checkpoint()
    for i in range(1, max_iter + 1):
        dangling = (ranks.join(has_out, "airport", "left_anti").agg(F.coalesce(F.sum("score"), F.lit(0.0)))
                    .scalar())
        contrib = (ranks.join(edges, ranks["airport"] == edges["src"])
                   .groupBy(F.col("dst").alias("airport")).agg(F.sum(F.col("score") * F.col("p")).alias("c")))
        new = (nodes.join(contrib, "airport", "left")
               .select("airport", (F.lit((1.0 - damping) / n)
                                   + F.lit(damping) * (F.coalesce("c", F.lit(0.0)) + dangling / F.lit(n)))
                       .alias("score"))
               .checkpoint())
        if i % check_every == 0:
            delta = (new.alias("a").join(ranks.alias("b"), "airport")
                     .agg(F.sum(F.abs(F.col("a.score") - F.col("b.score")))).first()[0])
            ranks = new
            if delta is not None and delta < tol:
                break
        else:
            ranks = new
    else:
        raise RuntimeError(f"airport scores have not converged after {max_iter} rounds")
    return ranks.persist(StorageLevel.MEMORY_AND_DISK)
