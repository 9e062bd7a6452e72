"""A Merkle manifest of a data set: one digest for all rows, and a proof for every row.

Rows are the leaves of one tree per source, in the order of their ids; the
sources' own digests are the leaves of one more tree.  Every ``FAN`` successive
nodes become their common digest until one is left.  A digest is the lowercase
hex SHA-256 of the concatenated digests below it.

Leaves are dealt into superblocks of ``FAN ** LEVELS`` successive leaves.  Going up,
each superblock becomes one node, and the same is done with these nodes until one is
left.  Going down, the nodes that a superblock's leaves need from outside are cogrouped
with its leaves; one task then rebuilds the superblock, joins the proof and folds it.  No
group holds more than a superblock, however large a source is.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolag.llm.stored import stored

FAN = 16
LEVELS = 3
BLOCK = FAN ** LEVELS


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def row_digest(*columns: str | Column) -> Column:
    """Digest of a row: each value as its UTF-8 byte count, a colon and the value; null is a hyphen."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in values]), 256)


def placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, counted from 0 in ``order`` within ``tree``, and ``size``, the rows of the tree.

    Rows are sorted by ranges, so no task sees a whole tree; a place is the
    place within the range plus the lengths of the ranges before.
    """
    at = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                .withColumn("at", F.monotonically_increasing_id()), "merkle-order")
    at = at.withColumn("part", F.shiftright("at", 33))
    runs = at.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("tree", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
                       F.sum("n").over(Window.partitionBy("tree")).alias("size"))
    return (at.join(runs, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift"))
            .drop("at", "part", "shift"))


def levels_up(size: int) -> int:
    """How often a superblock's nodes are merged: ``LEVELS`` times, or until a small tree has one node."""
    levels = 0
    while levels < LEVELS and size > 1:
        size, levels = -(-size // FAN), levels + 1
    return levels


def merged(nodes: list[str], size: int) -> list[list[str]]:
    """The levels of a superblock, from its leaves to its one top node."""
    levels = [nodes]
    for _ in range(levels_up(size)):
        last = levels[-1]
        levels.append([digest("".join(last[k:k + FAN])) for k in range(0, len(last), FAN)])
    return levels


def tops(nodes: DataFrame) -> DataFrame:
    """tree, place, size and hash of the node that each superblock of ``nodes`` becomes."""
    def climb(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        size = int(block["size"].iloc[0])
        return pd.DataFrame({"tree": block["tree"].iloc[:1], "place": block["place"].iloc[:1] // BLOCK,
                             "size": -(-size // BLOCK), "hash": merged(list(block["hash"]), size)[-1][0]})

    return nodes.select("tree", "place", "size", "hash").groupBy("tree", F.floor(F.col("place") / BLOCK)).applyInPandas(
        climb, "tree string, place bigint, size bigint, hash string")


def cogrouped(nodes: DataFrame, outer: DataFrame, finish, schema: str) -> DataFrame:
    """``finish`` for each superblock of ``nodes`` and the one row of ``outer`` that holds its top node's path."""
    return (nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block"))
            .cogroup(outer.groupBy("tree", F.col("place").alias("block"))).applyInPandas(finish, schema))


def paths(block: pd.DataFrame, outer: pd.DataFrame) -> Iterator[tuple[list[str], list[str]]]:
    """Per node, in order, the digests left and right of its path to the root, one text per level."""
    levels = merged(list(block["hash"]), int(block["size"].iloc[0]))
    above = list(outer["left"].iloc[0]), list(outer["right"].iloc[0])
    for place in range(len(block)):
        left, right = [], []
        for level in levels[:-1]:
            first = place - place % FAN
            left.append("".join(level[first:place]))
            right.append("".join(level[place + 1:first + FAN]))
            place //= FAN
        yield left + above[0], right + above[1]


PATHS = "tree string, place bigint, hash string, left array<string>, right array<string>"


def node_paths(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    block = block.sort_values("place")
    left, right = zip(*paths(block, outer))
    return block[["tree", "place", "hash"]].assign(left=left, right=right)


def fold(leaf: str, left: list[str], right: list[str]) -> str:
    """The root that follows from a leaf and the digests beside its path."""
    for before, after in zip(left, right):
        leaf = digest(before + leaf + after)
    return leaf


def climbed(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and what their superblocks become, again and again, until every tree has one node."""
    steps = [nodes]
    while steps[-1].where("size > 1").limit(1).count():
        steps.append(stored(tops(steps[-1]), "merkle-tops"))
    return steps


def descended(steps: list[DataFrame], top: DataFrame) -> DataFrame:
    """The nodes of the first of ``steps`` with the digests beside their paths, given those of the last of ``steps``."""
    for nodes in reversed(steps[:-1]):
        top = stored(cogrouped(nodes, top, node_paths, PATHS), "merkle-paths")
    return top


def manifest(rows: DataFrame) -> DataFrame:
    """Proofs for ``rows`` and whether the rows as they are now still fit them.

    ``rows`` has columns doc_id, source, leaf (the digest that goes into the
    manifest) and now (the digest of the row as it is today; null: unchanged).
    The result has one row per input row: doc_id, leaf, subroot (of its source),
    root, proof_sha256 (digest of all nodes beside the path, from the leaf to the
    root), folded_root (what follows from ``now`` and these nodes) and verified
    (whether that is the root).  Rows without a source form a source of their own,
    before all others; rows without an id come first within their source; rows with
    the same id are ordered by their digest.  An empty table gives an empty result.
    """
    kind = rows.schema["doc_id"].dataType.simpleString()
    source = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    leaves = placed(stored(rows.select("doc_id", source.alias("tree"), F.col("leaf").alias("hash"), "now"),
                           "merkle-leaves"), ["doc_id", "hash"])
    leaves = leaves.withColumn("doc_id", F.col("doc_id").cast("string"))

    steps = climbed(stored(tops(leaves), "merkle-tops"))
    # The last step holds one node per source, its subroot; these are the leaves of one more tree.
    subroots = stored(placed(steps[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "hash"),
                             ["source"]), "merkle-subroots")
    above = climbed(subroots.select("tree", "place", "size", "hash"))
    none = F.array().cast("array<string>")
    root = above[-1].select("tree", "place", "hash", none.alias("left"), none.alias("right"))
    paths_of_sources = descended(above, root).select("place", "hash", "left", "right")
    outer = (subroots.select("place", F.col("source").alias("tree")).join(paths_of_sources, "place")
             .select("tree", F.lit(0).cast("bigint").alias("place"), "hash", "left", "right"))
    subroot = outer.select("tree", F.col("hash").alias("subroot"))
    outer = descended(steps, outer).join(subroot, "tree")

    def finish(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        block, out = block.sort_values("place"), []
        top = outer.iloc[0]
        root = fold(top["hash"], top["left"], top["right"])
        for doc_id, leaf, now, (left, right) in zip(block["doc_id"], block["hash"], block["now"], paths(block, outer)):
            folded = fold(now or leaf, left, right)
            proof = digest("".join(before + after for before, after in zip(left, right)))
            out.append((doc_id, leaf, top["subroot"], root, proof, folded, folded == root))
        return pd.DataFrame(out)

    done = cogrouped(leaves, outer, finish, "doc_id string, leaf string, subroot string, root string, "
                                            "proof_sha256 string, folded_root string, verified boolean")
    return done.withColumn("doc_id", F.col("doc_id").cast(kind))
