"""Pack tokenised documents into as few fixed-length training sequences as possible.

Lengths are whole numbers up to the capacity, so a histogram of them describes
any corpus.  The packing is planned on that histogram, on Spark's driver:

1. Lengths above an eighth of the capacity are sorted and cut into groups of about
   equal cardinality, each rounded up to its longest member.
2. A linear programme over the few rounded sizes, solved by column generation,
   says how often to use which combination of sizes.
3. Real documents take the places of their group's size, the last place of each sequence
   going to the longest piece that fits. Combinations that would leave room are skipped.
4. Everything left goes, longest first, to the fullest sequence that still has room.

The plan is a list of runs ("the next n pieces of length l go to sequences
s, s+1, ..."), whose number depends on the capacity and not on the corpus.
Spark numbers the pieces within each length and joins them with the plan.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolag.llm.stored import stored
from aerolag.llm.tokens import load_encoder

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
PLAN = "plan_length bigint, first bigint, pieces bigint, first_sequence bigint, place int"
ROWS_PER_NUMBERING_GROUP = 20_000


def split_pieces(docs: DataFrame, vocabulary: str, capacity: int, end_id: int) -> DataFrame:
    """Token pieces of at most ``capacity`` ids per document, without the texts.

    A document is its text's ids followed by ``end_id``; a null text counts as
    empty.  Only the first piece of a longer document may be shorter.
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = load_encoder(vocabulary)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(encoder(text or ""), np.uint32(end_id)).astype("<u4")
                end = (len(ids) - 1) % capacity + 1
                start = piece = 0
                while start < len(ids):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
                    start, end, piece = end, end + capacity, piece + 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype(
                {"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(encode, PIECES)


def best_combination(sizes: list[int], values: np.ndarray, capacity: int) -> np.ndarray:
    """How often to put each size into one sequence for the highest total value."""
    best = np.zeros(capacity + 1)
    last = np.full(capacity + 1, -1)
    for k, size in enumerate(sizes):
        for _ in range(capacity // size):
            higher = np.flatnonzero(best[:-size] + values[k] > best[size:] + 1e-12) + size
            if not len(higher):
                break
            best[higher] = best[higher - size] + values[k]
            last[higher] = k
    chosen, room = np.zeros(len(sizes)), int(np.argmax(best))
    while last[room] >= 0:
        chosen[last[room]] += 1
        room -= sizes[last[room]]
    return chosen


def solve_combinations(sizes: list[int], counts: list[int], capacity: int) -> list[tuple[int, np.ndarray]]:
    """Combinations of sizes with how many sequences use each, from the linear relaxation rounded down."""
    columns = np.diag([float(capacity // s) for s in sizes])
    need = np.array(counts, dtype=float)
    for _ in range(50 * len(sizes)):
        price = np.linalg.solve(columns.T, np.ones(len(sizes)))
        entering = best_combination(sizes, price, capacity)
        if entering @ price <= 1 + 1e-7:
            break
        amounts, change = np.linalg.solve(columns, need), np.linalg.solve(columns, entering)
        steps = np.where(change > 1e-9, amounts / np.where(change > 1e-9, change, 1), np.inf)
        columns[:, int(np.argmin(steps))] = entering
    amounts = np.linalg.solve(columns, need)
    return [(int(n + 1e-6), columns[:, k]) for k, n in enumerate(amounts) if n >= 1 - 1e-6]


def plan_packing(histogram: dict[int, int], capacity: int, groups: int = 48, slack: int = 4) -> tuple[list[tuple], int]:
    """Runs (length, first, pieces, first_sequence, place) for a length histogram, and the number of sequences.

    The run's piece number ``first + i`` of that length goes to sequence
    ``first_sequence + i`` as its ``place``-th piece.
    """
    left = {length: n for length, n in histogram.items() if n > 0}
    used: dict[int, int] = defaultdict(int)
    runs: list[tuple] = []
    sequences = 0
    open_runs: dict[int, list[list[int]]] = defaultdict(list)  # room -> [first sequence, sequences, next place]

    def put(length: int, count: int, first_sequence: int, place: int) -> None:
        runs.append((length, used[length], count, first_sequence, place))
        used[length] += count
        left[length] -= count

    large = sorted((n for n in left if n > capacity // 8), reverse=True)
    members: list[list[int]] = []
    share, filled = sum(left[n] for n in large) / groups, 0
    for length in large:
        if not members or filled >= share * len(members):
            members.append([])
        members[-1].append(length)
        filled += left[length]
    if members:
        sizes = [m[0] for m in members]
        for times, combination in solve_combinations(sizes, [sum(left[n] for n in m) for m in members], capacity):
            slots = [k for k, n in enumerate(combination) for _ in range(int(round(n)))]
            done = 0
            while done < times:
                picks: list[int] = []
                for k in slots[:-1]:
                    picks += [n for n in members[k] if left[n] > picks.count(n)][:1]
                # The last place takes the longest piece that fits, from whatever group.
                room = capacity - sum(picks)
                picks += [n for n in range(room, max(0, room - slack) - 1, -1) if left.get(n, 0) > picks.count(n)][:1]
                if len(picks) < len(slots) or capacity - sum(picks) > slack:
                    break  # rounding hides too much room here: leave these pieces to the best fit
                count = min([times - done] + [left[p] // picks.count(p) for p in picks])
                for place, length in enumerate(picks):
                    put(length, count, sequences, place)
                open_runs[capacity - sum(picks)].append([sequences, count, len(picks)])
                sequences += count
                done += count
    for length in sorted(left, reverse=True):
        room = length
        while left[length] > 0 and room <= capacity:
            if not open_runs[room]:
                room += 1
                continue
            first, size, place = open_runs[room].pop()
            count = min(size, left[length])
            put(length, count, first, place)
            open_runs[room - length].append([first, count, place + 1])
            if count < size:
                open_runs[room].append([first + count, size - count, place])
            room = length
        while left[length] > 0:
            each = min(capacity // length, left[length])
            count = left[length] // each
            for place in range(each):
                put(length, count, sequences, place)
            open_runs[capacity - each * length].append([sequences, count, each])
            sequences += count
    return runs, sequences


def number_within_length(pieces: DataFrame) -> DataFrame:
    """``pieces`` with column ``nth``: 0, 1, ... among the pieces of equal length.

    Pieces are numbered within hash groups of bounded size and shifted by the
    counts of the groups before, so no length has to fit into one task.
    """
    groups = max(1, pieces.count() // ROWS_PER_NUMBERING_GROUP)
    keyed = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    counts = keyed.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece", "start", "ids_crc32"))
    return (keyed.withColumn("within", within - 1).join(shifts, ["length", "part"])
            .withColumn("nth", F.col("within") + F.col("shift")).drop("part", "within", "shift"))


def pack(docs: DataFrame, vocabulary: str | None = None, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """One row per piece with the sequence and offset it is packed at.

    Columns: doc_id, piece, start, length, ids_crc32, sequence_id, offset.
    Null and empty texts are packed as a lone end id; repeated rows are packed
    each on their own; an empty table gives an empty result.  ``vocabulary``
    defaults to ``$TOKENIZER_DIR/byte_bpe_50k.tiktoken``.
    """
    spark = docs.sparkSession
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = stored(split_pieces(docs, vocabulary, capacity, end_id), "pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs, _ = plan_packing(histogram, capacity)
    plan = F.broadcast(spark.createDataFrame(runs, PLAN))  # bounded by the capacity, whatever the corpus
    placed = (number_within_length(pieces)
              .join(plan, (F.col("length") == F.col("plan_length")) & (F.col("nth") >= F.col("first"))
                    & (F.col("nth") < F.col("first") + F.col("pieces")))
              .withColumn("sequence_id", F.col("first_sequence") + F.col("nth") - F.col("first")))
    before = Window.partitionBy("sequence_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id",
                         F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))
