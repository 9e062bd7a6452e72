"""Nearest neighbours by inner product with multi-index hashing over learned binary codes.

Vectors get one extra coordinate that makes all their norms equal, so that the
largest inner product is the smallest angle.  Several rotations, each learned
to lie close to the corners of a cube (iterative quantisation), turn a vector
into a long binary code.  Codes are cut into substrings and each substring is
indexed.  Two codes within a Hamming radius must agree, up to a share of the
radius, in at least one substring, so probing the near values of every
substring finds every code within the radius.  Those are ranked by their exact
inner products.

The table is dealt into blocks of bounded size by the hash of the id.  Each
block is indexed in one task, and the queries stream past it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_VECTORS = 10_000
SAMPLE_QUERIES = 200
ROTATIONS = 4
BLOCK_VECTORS = 50_000
FOUND = "query_id bigint, vec_id bigint, score double"


@dataclass
class BinaryCodes:
    """The learned code: centre, scale, directions and the radius within which neighbours are expected."""

    centre: np.ndarray
    longest: float
    directions: np.ndarray
    radius: int

    def of(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Codes as 64-bit words, one row per vector; queries are scaled to the length of the longest vector."""
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        scaled = vectors / (norms if query else self.longest)
        rest = np.zeros_like(norms) if query else np.sqrt(np.clip(1 - (norms / self.longest) ** 2, 0, 1))
        return np.packbits((np.hstack([scaled, rest]) - self.centre) @ self.directions > 0, axis=1).view(np.uint64)


def hamming(codes: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Distances of many codes, as rows of 64-bit words, from one."""
    total = np.zeros(len(codes), dtype=np.int32)
    for place in range(codes.shape[1]):
        total += np.bitwise_count(codes[:, place] ^ code[place])
    return total


def learn_rotation(data: np.ndarray, seed: int, rounds: int = 25) -> np.ndarray:
    """A rotation that brings centred data close to the corners of a cube."""
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(data.shape[1], data.shape[1])))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(data.T @ np.sign(data @ rotation))
        rotation = left @ right
    return rotation


def learn_codes(sample: np.ndarray, longest: float, neighbours: int, target: float = 0.94) -> BinaryCodes:
    """Learn the code, and the radius that holds ``target`` of the sample queries' true neighbours."""
    norms = np.linalg.norm(sample, axis=1, keepdims=True)
    level = np.hstack([sample / longest, np.sqrt(np.clip(1 - (norms / longest) ** 2, 0, 1))])
    centre = level.mean(axis=0)
    directions = np.hstack([learn_rotation(level - centre, seed) for seed in range(ROTATIONS)])
    width = directions.shape[1]
    codes = BinaryCodes(centre, longest, directions[:, np.arange(-(-width // 64) * 64) % width], 0)  # whole words
    queries = sample[:SAMPLE_QUERIES]
    stored, asked, distances = codes.of(sample), codes.of(queries, query=True), []
    for k, query in enumerate(queries):
        scores = sample @ query
        scores[k] = -np.inf
        nearest = np.argsort(-scores)[:min(neighbours, len(sample) - 1)]
        distances.append(hamming(stored[nearest], asked[k]))
    known = np.concatenate(distances)
    codes.radius = int(np.quantile(known, target)) if len(known) else codes.directions.shape[1]
    return codes


class SubstringIndex:
    """One block of vectors with an index of row numbers for every substring of their codes."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, codes: BinaryCodes):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors, self.model = ids[order], vectors[order], codes
        self.codes = codes.of(self.vectors)
        substrings = self.codes.view(np.uint8)
        self.rows = np.argsort(substrings.T, axis=1, kind="stable").astype(np.int32)
        self.starts = [np.searchsorted(np.sort(column), np.arange(257)) for column in substrings.T]
        # Codes within the radius cannot differ in more than these many bits in every substring at once.
        width = substrings.shape[1]
        self.shares = [(codes.radius + 1 + width - 1 - place) // width - 1 for place in range(width)]
        every = np.arange(256, dtype=np.uint8)
        apart = np.bitwise_count(every[:, None] ^ every)
        self.near = {share: [np.flatnonzero(row <= share) for row in apart] for share in set(self.shares)}

    def candidates(self, asked: np.ndarray) -> np.ndarray:
        """For each query code, which rows agree with it closely enough in some substring."""
        found = np.zeros((len(asked), len(self.ids)), dtype=bool)
        for place, values in enumerate(asked.view(np.uint8).T):
            starts, rows, near = self.starts[place], self.rows[place], self.near[self.shares[place]]
            for value in np.unique(values):
                probed = np.concatenate([rows[starts[v]:starts[v + 1]] for v in near[value]] or [rows[:0]])
                for query in np.flatnonzero(values == value):
                    found[query, probed] = True
        return found

    def search(self, query_ids: np.ndarray, queries: np.ndarray, count: int) -> list[tuple[int, int, float]]:
        """The nearest rows within the radius, which grows where the block holds fewer than ``count``."""
        result = []
        asked = self.model.of(queries, query=True)
        for k, found in enumerate(self.candidates(asked)):
            rows = np.flatnonzero(found)
            rows = rows[hamming(self.codes[rows], asked[k]) <= self.model.radius]
            rows = rows[self.ids[rows] != query_ids[k]]
            if len(rows) < count:
                others = np.flatnonzero(self.ids != query_ids[k])
                distances = hamming(self.codes[others], asked[k])
                enough = np.sort(distances)[min(count, len(others)) - 1] if len(others) else 0
                rows = others[distances <= max(enough, self.model.radius)]
            scores = (self.vectors[rows] * queries[k]).sum(axis=1)
            best = np.lexsort((self.ids[rows], -scores))[:count]
            result += [(int(query_ids[k]), int(self.ids[rows[b]]), float(scores[b])) for b in best]
        return result


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor zero and has finite components only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, count: int = 20) -> DataFrame:
    """The ``count`` nearest other vectors of every query row, by inner product in double precision.

    ``vectors`` has columns vec_id and embedding; columns of the result are
    query_id, rank (from 1), vec_id and score, ties going to the smaller id.
    Null and zero vectors and those with null or non-finite components take no
    part, nor do vectors of another than the most frequent length.  Repeated
    rows count once.  An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    rows = (vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
            .select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("asks")))
    sizes = rows.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n"), F.max(F.sqrt(F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + x * x))).alias("longest"))
    common = sizes.orderBy(F.desc("n"), "size").first()
    if common is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    rows = rows.where(F.size("embedding") == common["size"])
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).select("embedding").toPandas()
    codes = learn_codes(np.stack(sample["embedding"]), common["longest"], count)
    blocks = -(-common["n"] // BLOCK_VECTORS)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index, block, members = None, None, []
        for batch in batches:
            for (number, asks), part in batch.groupby(["block", "asks"], sort=True):
                if number != block:
                    index, block, members = None, number, []
                part = part.drop_duplicates("vec_id")
                ids, values = part["vec_id"].to_numpy(), np.stack(part["embedding"])
                if not asks:
                    members.append((ids, values))
                    continue
                if not members:
                    continue
                if index is None:
                    every = np.concatenate([m[0] for m in members])
                    _, once = np.unique(every, return_index=True)
                    index = SubstringIndex(every[once], np.concatenate([m[1] for m in members])[once], codes)
                for at in range(0, len(ids), 256):
                    yield pd.DataFrame(index.search(ids[at:at + 256], values[at:at + 256], count),
                                       columns=["query_id", "vec_id", "score"])

    stored = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"), F.lit(False).alias("asks"),
                         "vec_id", "embedding")
    every_block = F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))
    asking = rows.where("asks").select(F.explode(every_block).alias("block"), F.lit(True).alias("asks"),
                                       "vec_id", "embedding")
    found = (stored.union(asking).repartition(blocks, "block").sortWithinPartitions("block", "asks")
             .mapInPandas(search, FOUND).distinct())
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
