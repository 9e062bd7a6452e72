"""Find passages of a benchmark in documents by winnowing.

Both sides are lower-cased (A to Z) and cut into words of digits, letters and
all characters beyond ASCII.  Of every run of successive word k-grams the one
with the smallest hash is kept as a fingerprint.  Two texts that share a span
of ``WINDOW`` words therefore share a fingerprint inside it, whatever stands
around it.  Document fingerprints that the benchmark has too are extended to all
windows of ``WINDOW`` words that hold them, and these are joined with the
benchmark's own windows.  An item of fewer words is one window of its own
length, found in the same way with shorter k-grams.

Only the documents' windows around shared fingerprints are shuffled.  What the
benchmark has is known to the tasks by a bit map of at most ``MOST_SLOTS`` bits;
a bit map that fills up lets more windows through to the join but loses none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolag.llm.stored import stored
from aerolag.llm.words import SLICE_BYTES, hash_spans, mix64, window_hashes

WINDOW = 10
#: Bits of the map of the benchmark's fingerprints and windows: 32 for each, within these bounds.
LEAST_SLOTS, MOST_SLOTS = 1 << 15, 1 << 26
#: Windows that one row carries at most.
ROW_WINDOWS = 4096

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
IN_WORD = np.zeros(256, dtype=bool)
IN_WORD[ord("0"):ord("9") + 1] = True
IN_WORD[ord("a"):ord("z") + 1] = True
IN_WORD[0x80:] = True

_SECOND = np.uint64(0xC2B2AE3D27D4EB4F)


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash per lower-cased word; long texts are read slice by slice."""
    raw, parts, start = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8), [], 0
    while start < len(raw):
        end = min(start + SLICE_BYTES, len(raw))
        while end < len(raw) and IN_WORD[LOWER[raw[end]]]:  # never cut a word in two
            gaps = np.flatnonzero(~IN_WORD[LOWER[raw[end:end + SLICE_BYTES]]])
            end = end + int(gaps[0]) if len(gaps) else min(end + SLICE_BYTES, len(raw))
        piece = LOWER[raw[start:end]]
        inside = np.zeros(len(piece) + 2, dtype=np.int8)
        inside[1:-1] = IN_WORD[piece]
        edges = np.flatnonzero(np.diff(inside))
        parts.append(hash_spans(piece, edges[::2], edges[1::2]))
        start = end
    return np.concatenate(parts) if parts else np.empty(0, dtype=np.uint64)


def gram_words(length: int) -> int:
    """Words of a k-gram such that every span of ``length`` words holds a whole run of k-grams."""
    return length // 2 + 1


def run_minima(words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each span of ``length`` words, the place and hash of its least k-gram (the last of equal ones)."""
    grams = window_hashes(words, gram_words(length))
    spans = max(len(words) - length + 1, 0)
    least, places = grams[:spans].copy(), np.arange(spans)
    for step in range(1, length - gram_words(length) + 1):
        later = grams[step:step + spans]
        better = later <= least
        least[better] = later[better]
        places[better] = np.flatnonzero(better) + step
    return places, least


def window_keys(words: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Two independent hashes of each window of ``length`` words that begins at ``starts``."""
    spans = words[starts[:, None] + np.arange(length)]
    weights = np.arange(1, length + 1, dtype=np.uint64)
    first = (mix64(spans + weights * _SECOND) * (2 * weights + np.uint64(1))).sum(axis=1, dtype=np.uint64)
    second = (mix64(spans ^ (weights * weights * _SECOND)) * (2 * weights + np.uint64(5))).sum(axis=1, dtype=np.uint64)
    return mix64(first + np.uint64(length)), mix64(second)


def slot(hashes: np.ndarray, length: int | np.ndarray, slots: int, of_window: bool) -> np.ndarray:
    """Place in the bit map: fingerprints have the even places, whole windows the odd ones."""
    return 2 * (mix64(hashes + np.asarray(length).astype(np.uint64)) % np.uint64(slots // 2)).astype(np.int64) + int(of_window)


def benchmark_windows(items: DataFrame) -> DataFrame:
    """item_id, length, a and b (hashes) of every window, with its fingerprint ``print``."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item, text in zip(batch["item_id"], batch["text"]):
                words = word_hashes(text)
                length = min(WINDOW, len(words))
                if not length:
                    continue
                least = run_minima(words, length)[1]
                for at in range(0, len(words) - length + 1, ROW_WINDOWS):
                    starts = np.arange(at, min(at + ROW_WINDOWS, len(words) - length + 1))
                    a, b = window_keys(words, starts, length)
                    yield pd.DataFrame({"item_id": item, "length": length, "a": a.view(np.int64),
                                        "b": b.view(np.int64), "print": least[starts].view(np.int64)})

    named = items.select(F.col("item_id").cast("string").alias("item_id"), "text")
    return named.mapInPandas(cut, "item_id string, length int, a bigint, b bigint, print bigint")


def bit_map(windows: DataFrame, slots: int) -> np.ndarray:
    """The windows' fingerprints and own hashes as one map of ``slots`` bits."""
    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lengths = batch["length"].to_numpy()
            yield pd.DataFrame({"slot": np.unique(np.concatenate([
                slot(batch[name].to_numpy().view(np.uint64), lengths, slots, name == "a") for name in ("print", "a")]))})

    number = F.col("slot") + 1  # the functions below count from 1 and make parts of 4,096 bytes
    parts = (windows.select("length", "print", "a").mapInPandas(places, "slot bigint")
             .groupBy(F.bitmap_bucket_number(number).alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits")).collect())
    out = np.zeros(slots // 8, dtype=np.uint8)
    for part in parts:
        at = (part["part"] - 1) * 4096
        out[at:at + 4096] = np.frombuffer(part["bits"], dtype=np.uint8)
    return out


def is_set(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (bits[places >> 3] >> (places & 7).astype(np.uint8)) & 1 == 1


def likely_windows(words: np.ndarray, length: int, bits: np.ndarray, slots: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and hashes of the windows around fingerprints that the benchmark seems to share."""
    places, least = run_minima(words, length)
    shared = np.unique(places[is_set(bits, slot(least, length, slots, False))])
    reach = length - gram_words(length)
    starts = np.unique((shared[:, None] - np.arange(reach + 1)).ravel())
    starts = starts[(starts >= 0) & (starts <= len(words) - length)]
    found = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.uint64)], [np.empty(0, dtype=np.uint64)]
    for at in range(0, len(starts), SLICE_BYTES):
        part = starts[at:at + SLICE_BYTES]
        a, b = window_keys(words, part, length)
        keep = is_set(bits, slot(a, length, slots, True))
        for into, values in zip(found, (part, a, b)):
            into.append(values[keep])
    return tuple(np.concatenate(values) for values in found)


def contaminated_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document, how many of its words lie in passages of the benchmark, and of which items.

    ``docs`` has columns doc_id and text, ``items`` item_id and text; other
    columns play no part, whatever their names.  The result has one row per row
    of ``docs``, repeated rows and null ids included: doc_id, n_words, n_hit
    (words inside any occurrence of a window), n_items (different items with
    occurring windows), items_sha256 (of their ids, sorted as text and joined by
    commas) and contaminated.  A null or empty text has no words and no hits.
    Whole texts are read, however long.  Items that share a text all count; an
    item without an id marks words but is not listed.  Without items or documents, nothing is
    contaminated or the result is empty.
    """
    spark = docs.sparkSession
    windows = stored(benchmark_windows(items), "benchmark-windows")
    shape = windows.agg(F.count("*").alias("n"), F.collect_set("length").alias("lengths")).first()
    slots = int(min(max(LEAST_SLOTS, 1 << (64 * shape["n"]).bit_length()), MOST_SLOTS))
    lengths = sorted(shape["lengths"])  # at most WINDOW different ones
    bits = spark.sparkContext.broadcast(bit_map(windows, slots))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for row, doc, text in zip(batch["row"], batch["doc_id"], batch["text"]):
                words = word_hashes(text)
                rows.append((row, doc, len(words), None, None, None, None))
                for length in lengths:
                    starts, a, b = likely_windows(words, length, bits.value, slots)
                    for at in range(0, len(starts), ROW_WINDOWS):
                        part = slice(at, at + ROW_WINDOWS)
                        rows.append((row, doc, None, length, starts[part], a[part].view(np.int64), b[part].view(np.int64)))
            out = pd.DataFrame(rows, columns=["row", "doc_id", "n_words", "length", "starts", "a", "b"])
            yield out.astype({"doc_id": "object", "n_words": "Int64", "length": "Int32"})

    kind = docs.schema["doc_id"].dataType.simpleString()
    read = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("string"), "text")
                  .mapInPandas(scan, "row bigint, doc_id string, n_words bigint, length int, starts array<bigint>, "
                                     "a array<bigint>, b array<bigint>"), "likely-windows")
    likely = (read.where("n_words is null").select("row", "length", F.inline(F.arrays_zip("starts", "a", "b")))
              .withColumnRenamed("starts", "start"))
    known = windows.select("length", "a", "b").distinct()
    hits = stored(likely.join(known, ["length", "a", "b"], "left_semi"), "benchmark-hits")

    before = Window.partitionBy("row").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    covered = (hits.select("row", "length", end.alias("end"), F.greatest(
        "start", F.coalesce(F.max(end).over(before), F.lit(0))).alias("from"))
        .groupBy("row").agg(F.sum(F.greatest(F.col("end") - F.col("from"), F.lit(0))).alias("n_hit")))
    found = (hits.select("row", "length", "a", "b").distinct()
             .join(windows.select("length", "a", "b", "item_id").distinct(), ["length", "a", "b"])
             .groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias("items")))
    none = F.array().cast("array<string>")
    return (read.where("n_words is not null").select("row", "doc_id", "n_words")
            .join(covered, "row", "left").join(found, "row", "left")
            .withColumn("items", F.coalesce("items", none))
            .select(F.col("doc_id").cast(kind), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.size("items").cast("bigint").alias("n_items"),
                    F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                    F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated")))
