"""Mix document sources to target weights by a threshold on each document's hash.

A source's target divided by its size gives whole copies of all its documents
plus a fraction of one more copy.  The fraction is met by a hash threshold:
word counts are summed per source and hash bucket, a running sum finds the
bucket in which the budget runs out, and only that bucket is summed again at
the next finer level.  Choosing documents is then a filter: nothing is sorted,
reruns agree, and a larger budget keeps what a smaller one had chosen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolag.llm.stored import stored

WORD = r"[^\x20\x09-\x0D]+"
LEVEL_BITS = 12
LEVELS = 4
HASH_BITS = LEVEL_BITS * LEVELS


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null and empty texts."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def document_hash(doc_id: Column) -> Column:
    """A uniform whole number of ``HASH_BITS`` bits per document."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("mixing"), doc_id), 64 - HASH_BITS)


def source_targets(sizes: DataFrame, weights: list[float], share: float, max_copies: float) -> DataFrame:
    """Per source its size and target: columns source, source_size, target.

    Sources in code-point order, null last, take ``weights`` in turn.  Together
    they get ``share`` times all words, in proportion to their weights; a
    source stops at ``max_copies`` times its size and the others take the rest.
    One row per source is ordered, never the documents.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighted = by_source.select("source", "source_size", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), place + 1).alias("weight"))
    limit = F.col("source_size") * F.lit(float(max_copies))
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everyone = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # With all sources below this one held at their limits, the others get this many words per unit of weight.
    level = ((F.sum("source_size").over(everyone) * float(share) - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
             / F.sum("weight").over(onward))
    levels = weighted.select("*", level.alias("level"))
    settled = F.max(F.when(F.col("level") <= limit / F.col("weight"), F.col("level"))).over(everyone)
    return (levels.select("source", "source_size", "weight", settled.alias("level"))
            .select("source", "source_size",
                    F.least(limit, F.coalesce(F.col("level") * F.col("weight"), limit)).alias("target")))


def source_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source the whole copies of every document and the hash below which one more is taken.

    ``sizes`` has columns source, size and hash.  Adds columns copies and threshold to ``targets``.
    """
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    state = stored(targets.select("*", F.floor(ratio).alias("copies"))
                   .select("*", (F.col("target") - F.col("copies") * F.col("source_size")).alias("left"),
                           F.lit(0).cast("bigint").alias("prefix"), F.lit(0).cast("bigint").alias("words"))
                   .coalesce(1), "mix-level")
    for level in range(1, LEVELS + 1):
        boundary = state.select(F.struct("source", "prefix", "left").alias("at"))
        coarser = F.shiftright("hash", HASH_BITS - LEVEL_BITS * (level - 1))
        inside = sizes if level == 1 else sizes.join(
            boundary, F.col("source").eqNullSafe(F.col("at.source")) & (coarser == F.col("at.prefix"))).drop("at")
        buckets = inside.groupBy("source", F.shiftright("hash", HASH_BITS - LEVEL_BITS * level).alias("bucket")).agg(
            F.sum("size").alias("words"))
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        crossing = (buckets.withColumn("upto", upto)
                    .join(boundary, F.col("source").eqNullSafe(F.col("at.source")))
                    .where(F.col("upto") > F.col("at.left"))
                    .groupBy(F.col("source").alias("s")).agg(F.min(F.struct("bucket", "words", "upto")).alias("b")))
        state = stored(state.join(crossing, F.col("source").eqNullSafe(F.col("s")), "left")
                       .select("source", "source_size", "target", "copies",
                               (F.col("left") - F.coalesce(F.col("b.upto") - F.col("b.words"), F.lit(0))).alias("left"),
                               F.coalesce(F.col("b.bucket"), F.lit(0)).alias("prefix"),
                               F.coalesce(F.col("b.words"), F.lit(0)).alias("words")).coalesce(1), "mix-level")
    nearer_with = F.col("left") * 2 > F.col("words")
    return state.select("source", "source_size", "target", "copies",
                        (F.col("prefix") + F.when(nearer_with, 1).otherwise(0)).alias("threshold"))


def plan_mix(docs: DataFrame, weights: list[float], share: float, max_copies: float = 2.0) -> tuple[DataFrame, DataFrame]:
    """Word counts per document, and the copies and threshold per source, both stored in the shared folder."""
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                               document_hash(F.col("doc_id")).alias("hash")), "mix-sizes")
    return sizes, source_thresholds(sizes, source_targets(sizes, weights, share, max_copies))


def with_copies(rows: DataFrame, plan: DataFrame, row_hash: Column) -> DataFrame:
    """``rows`` with their source's plan under ``mix`` and the number of copies to take under ``times``."""
    planned = plan.select(F.struct("source", "source_size", "target", "copies", "threshold").alias("mix"))
    return (rows.join(planned, F.col("source").eqNullSafe(F.col("mix.source")))
            .withColumn("times", F.col("mix.copies") + F.when(row_hash < F.col("mix.threshold"), 1).otherwise(0)))


def mixture_report(docs: DataFrame, weights: list[float], share: float, max_copies: float = 2.0) -> DataFrame:
    """Per document what the mix takes: doc_id, size, source_size, target and taken (words, repeats counted).

    A null source is a source of its own; null and empty texts have size 0 and
    take nothing.  Repeated rows share a hash and are taken together.  An empty
    table gives an empty result.
    """
    sizes, plan = plan_mix(docs, weights, share, max_copies)
    return with_copies(sizes, plan, F.col("hash")).select(
        "doc_id", "size", F.col("mix.source_size").alias("source_size"), F.col("mix.target").alias("target"),
        (F.col("size") * F.col("times")).alias("taken"))


def mix(docs: DataFrame, weights: list[float], share: float, max_copies: float = 2.0) -> DataFrame:
    """The mixed corpus: rows of ``docs``, each as often as the mix takes it, with the columns of ``docs``."""
    _, plan = plan_mix(docs, weights, share, max_copies)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "source",
                       document_hash(F.col("doc_id")).alias("hash"))
    return (with_copies(rows, plan, F.col("hash"))
            .select("row", F.explode(F.array_repeat(F.lit(0), F.col("times").cast("int"))))
            .select("row.*"))
