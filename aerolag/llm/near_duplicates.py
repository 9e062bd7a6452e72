"""Group exact and near copies of texts with Order MinHash.

A text is the sequence of its five-word windows, each labelled with how often
it has occurred before.  A sketch takes the windows with the smallest hashes
and keeps them in text order, so that two texts share a sketch only if they
share windows in the same order.  Texts that share a sketch are compared by
aligning their words within a band around the diagonal; words aligned in
order, divided by all words of both, have to reach 0.8, so one changed word in nine is
still a copy.

Exact copies are first joined into one text.  Within a set of texts that share
a sketch, each is compared with the one that shares the most sketches with
others.  Where that leaves a set in several components, its texts are compared
across components if they share one of their rarest windows early enough for
``WINDOW_SIMILARITY``; every such pair is aligned.
Groups are the connected components of the links.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolag.llm.components import connected_components
from aerolag.llm.stored import stored
from aerolag.llm.words import mix64, window_hashes, word_hashes

WINDOW = 5
SIMILARITY = 0.8
#: Share of equal windows from which texts of one set are compared in any case, also across components.
WINDOW_SIMILARITY = 0.8
SKETCHES = 20
PICKS = 2
#: Classes in which windows are counted to tell rare from common ones.
COUNTERS = 1 << 20

_SEEDS = mix64(np.arange(1, SKETCHES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_FACTORS = _SEEDS | np.uint64(1)
_PLACES = mix64(_SEEDS[:PICKS])


def text_hash(words: np.ndarray) -> int:
    """One 64-bit number for a sequence of words; 0 for none."""
    placed = mix64(words + np.arange(len(words), dtype=np.uint64) * _FACTORS[1])
    return int(mix64(np.array([np.bitwise_xor.reduce(placed)], dtype=np.uint64)).view(np.int64)[0]) if len(words) else 0


def labelled_windows(words: np.ndarray) -> np.ndarray:
    """One hash per five-word window and its occurrence number, in text order; all values differ."""
    windows = window_hashes(words, WINDOW)
    order = np.argsort(windows, kind="stable")
    ranked = windows[order]
    new = np.concatenate(([True], ranked[1:] != ranked[:-1])) if len(ranked) else np.empty(0, bool)
    at = np.arange(len(ranked))
    occurrence = at - np.maximum.accumulate(np.where(new, at, 0)) if len(ranked) else at
    out = np.empty_like(windows)
    out[order] = mix64(ranked + occurrence.astype(np.uint64) * _FACTORS[0])
    return out


def order_sketches(windows: np.ndarray) -> np.ndarray:
    """For each hash function, one value for the windows with the smallest hashes in their text order."""
    if not len(windows):
        return np.empty(0, dtype=np.int64)
    sums = []
    for seed, factor in zip(_SEEDS, _FACTORS):
        hashes = (windows ^ seed) * factor
        lowest = np.argpartition(hashes, PICKS)[:PICKS] if len(hashes) > PICKS else np.arange(len(hashes))
        chosen = windows[np.sort(lowest)]
        sums.append((chosen * _PLACES[:len(chosen)]).sum(dtype=np.uint64))
    return mix64(np.array(sums, dtype=np.uint64) + _SEEDS).view(np.int64)


def rising(places: np.ndarray) -> np.ndarray:
    """Indices of a longest rising run through ``places``."""
    if np.all(np.diff(places) > 0):
        return np.arange(len(places))
    ends, at, before = [], [], []
    for k, place in enumerate(places.tolist()):
        length = bisect_left(ends, place)
        before.append(at[length - 1] if length else -1)
        ends[length:length + 1], at[length:length + 1] = [place], [k]
    run = [at[-1]]
    while before[run[-1]] >= 0:
        run.append(before[run[-1]])
    return np.array(run[::-1])


def aligned_words(a: np.ndarray, b: np.ndarray, least: float) -> int:
    """Words of two texts that are equal and in the same order, along a path through their shared windows.

    Shared windows near the diagonal are the anchors.  Between anchors with one
    shift, words are compared at that shift; where the shift changes, the words
    before the best place are compared at the old one, those after it at the new one.
    """
    _, in_a, in_b = np.intersect1d(labelled_windows(a), labelled_windows(b), assume_unique=True, return_indices=True)
    near = np.abs(in_a - in_b) <= abs(len(a) - len(b)) + (1 - least) * max(len(a), len(b))
    in_a, in_b = in_a[near], in_b[near]
    if not len(in_a):
        return 0
    order = np.argsort(in_a)
    chosen = order[rising(in_b[order])]
    shifts = in_b[chosen] - in_a[chosen]
    first = np.concatenate(([0], np.flatnonzero(np.diff(shifts)) + 1))  # where the shift changes
    starts, shifts = in_a[chosen][first], shifts[first]
    total, at, old = 0, max(0, -shifts[0]), shifts[0]

    def equal(start: int, end: int, shift: int) -> np.ndarray:
        start, end = max(start, 0, -shift), min(end, len(a), len(b) - shift)
        return a[start:end] == b[start + shift:end + shift] if end > start else np.empty(0, bool)

    for start, new in zip(starts[1:], shifts[1:]):
        # words up to ``cut`` keep the old shift; the new one goes on behind what is used up in both texts
        last = int(start)
        lag = max(0, old - new)
        kept = np.concatenate(([0], np.cumsum(equal(at, last, old))))
        later = np.concatenate((np.cumsum(equal(at + lag, last + lag, new)[::-1])[::-1], [0]))
        size = min(len(kept), len(later))
        cut = int(np.argmax(kept[:size] + later[:size]))
        total += int(kept[cut])
        at, old = at + cut + lag, new
    return total + int(equal(at, len(a), old).sum())


def aligned_share(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Words of two texts aligned in order, over all words of both; 0 if below ``least``."""
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    aligned = aligned_words(a, b, least)
    share = aligned / (len(a) + len(b) - aligned) if aligned else 0.0
    return share if share >= least else 0.0


def row_id() -> Column:
    """A hash of doc_id and text: documents without a doc_id, or that share one, differ by their text."""
    return F.xxhash64("doc_id", "text")


def sketched(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, row_id, text_id (a hash of the words, equal for equal texts), number of words, and sketches."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for data in batch["data"]:
                words = word_hashes(data or b"")
                rows.append((text_hash(words), len(words), order_sketches(labelled_windows(words))))
            yield pd.DataFrame(rows, columns=["text_id", "n_words", "sketches"], index=batch.index).assign(
                doc_id=batch["doc_id"], row_id=batch["row_id"])

    rows = docs.select("doc_id", row_id().alias("row_id"), F.col("text").cast("binary").alias("data"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(run, f"text_id bigint, n_words bigint, sketches array<bigint>, doc_id {kind}, row_id bigint")


def text_words(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The words, as 32-bit hashes in bytes, of the texts in ``wanted`` (text_id, row_id)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["text_id"]].assign(words=[
                (word_hashes(data or b"") >> np.uint64(32)).astype(np.uint32).tobytes() for data in batch["data"]])

    rows = docs.select(row_id().alias("row_id"), F.col("text").cast("binary").alias("data"))
    return (rows.join(wanted.select("text_id", "row_id").hint("merge"), "row_id").dropDuplicates(["row_id"])
            .select("text_id", "data").mapInPandas(run, "text_id bigint, words binary"))


def stored_words(data: bytes) -> np.ndarray:
    """The words of a text kept as ``text_words`` writes it."""
    return mix64(np.frombuffer(data, np.uint32).astype(np.uint64))


def stored_windows(data: bytes) -> np.ndarray:
    return labelled_windows(stored_words(data))


def counter_of(windows: np.ndarray) -> np.ndarray:
    return (windows % np.uint64(COUNTERS)).astype(np.int64)


def matching(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with column ``linked``: whether the texts' alignment reaches ``SIMILARITY``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            linked = [aligned_share(stored_words(x), stored_words(y), SIMILARITY) > 0
                      for x, y in zip(batch["words_a"], batch["words_b"])]
            yield batch[["a", "b"]].assign(linked=linked)

    return (pairs.join(words.select(F.col("text_id").alias("b"), F.col("words").alias("words_b")), "b")
            .join(words.select(F.col("text_id").alias("a"), F.col("words").alias("words_a")), "a")
            .select("a", "b", "words_a", "words_b").mapInPandas(run, "a bigint, b bigint, linked boolean"))


def window_counts(words: DataFrame) -> np.ndarray:
    """How many windows of ``words`` fall into each of ``COUNTERS`` classes by their hash."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for data in batch["words"]:
                np.add.at(counts, counter_of(stored_windows(data)), 1)
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"counter": used, "n": counts[used]})

    table = (words.select("words").mapInPandas(run, "counter bigint, n bigint")
             .groupBy("counter").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(COUNTERS, dtype=np.int64)
    counts[table["counter"].to_numpy()] = table["n"].to_numpy()
    return counts


def rare_windows(words: DataFrame, counts: np.ndarray) -> DataFrame:
    """The rarest windows of each text in ``words`` (text_id, component, members, words), with place and size.

    All texts order their windows alike.  Two texts that reach ``WINDOW_SIMILARITY``
    share so many windows that the first shared one is among these in both.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rare, sizes = [], []
            for data in batch["words"]:
                windows = stored_windows(data)
                order = np.lexsort((windows, counts[counter_of(windows)]))
                rare.append(windows[order[:int((1 - WINDOW_SIMILARITY) * len(windows) + 1e-6) + 1]].view(np.int64))
                sizes.append(len(windows))
            yield batch[["text_id", "component", "members"]].assign(size=sizes, rare=rare)

    return words.select("text_id", "component", "members", "words").mapInPandas(
        run, "text_id bigint, component bigint, members bigint, size bigint, rare array<bigint>").select(
        "text_id", "component", "members", "size", F.posexplode("rare").alias("place", "window"))


def pairs_across(rare: DataFrame) -> DataFrame:
    """Pairs (a, b) of texts in different components whose rare windows allow for ``WINDOW_SIMILARITY``."""
    largest = rare.groupBy("window").agg(F.max(F.struct("members", "component")).alias("largest"))
    # Of two texts in different components, at least one is outside the window's largest.
    outside = rare.join(largest, "window").where(F.col("component") != F.col("largest.component"))
    x = outside.select("window", *[F.col(c).alias(f"{c}_x") for c in ("text_id", "component", "size", "place")])
    y = rare.select("window", *[F.col(c).alias(f"{c}_y") for c in ("text_id", "component", "size", "place")])
    needed = WINDOW_SIMILARITY / (1 + WINDOW_SIMILARITY) * (F.col("size_x") + F.col("size_y")) - 1e-6
    return (x.join(y, (x["window"] == y["window"]) & (F.col("component_x") != F.col("component_y"))
                   & (F.col("size_x") - F.col("place_x") >= needed) & (F.col("size_y") - F.col("place_y") >= needed))
            .select(F.greatest("text_id_x", "text_id_y").alias("a"), F.least("text_id_x", "text_id_y").alias("b"))
            .distinct())


def links_between(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) that connect all matching texts; ``texts`` has text_id, row_id, n_words and sketches."""
    keyed = texts.select("text_id", "row_id", "n_words", F.explode("sketches").alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(keyed.join(shared, "key"), "sketch-members")
    known = members.groupBy("text_id").agg(F.sum("n").alias("weight"), F.min("row_id").alias("row_id"))
    known = stored(known, "sketch-weights")
    words = stored(text_words(docs, known), "text-words")
    weighed = stored(members.join(known.select("text_id", "weight"), "text_id").select(
        "key", "text_id", "n_words", "weight", "n"), "sketch-weighed")
    leaders = weighed.groupBy("key").agg(F.max(F.struct("weight", "text_id", "n_words")).alias("leader"))
    compared = (weighed.join(leaders, "key").where(F.col("text_id") != F.col("leader.text_id"))
                .select("text_id", "n_words", F.col("leader.text_id").alias("with"),
                        F.col("leader.n_words").alias("with_words")))
    # Texts whose lengths differ too much cannot reach the similarity.
    near = F.least("n_words", "with_words") >= SIMILARITY * F.greatest("n_words", "with_words")
    pairs = stored(compared.where(near).select(F.greatest("text_id", "with").alias("a"),
                                               F.least("text_id", "with").alias("b")).distinct(), "pairs")
    links = stored(matching(pairs, words), "checked-pairs").where("linked").select("a", "b")

    # Pairs without the leader are still unchecked in sets of three or more that are not yet one component.
    components = connected_components(links)
    placed = weighed.where("n > 2").join(components, F.col("text_id") == F.col("node"), "left").select(
        "key", "text_id", F.coalesce("component", "text_id").alias("component"))
    placed = stored(placed, "sketch-components")
    apart = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    unsettled = placed.join(apart, "key").select("text_id", "component").distinct()
    sizes = unsettled.groupBy("component").agg(F.count("*").alias("members"))
    unsettled = stored(words.join(unsettled.join(sizes, "component"), "text_id"), "unsettled-texts")
    rare = stored(rare_windows(unsettled, window_counts(unsettled)), "rare-windows")
    others = matching(stored(pairs_across(rare), "pairs"), words)
    return links.union(stored(others, "checked-pairs").where("linked").select("a", "b"))


def components_of(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, row_id and component, equal for all copies of a text."""
    rows = stored(sketched(docs), "sketches")
    texts = rows.groupBy("text_id").agg(F.min(F.struct("row_id", "n_words", "sketches")).alias("t")).select(
        "text_id", "t.row_id", "t.n_words", "t.sketches")
    groups = connected_components(links_between(docs, texts))
    placed = rows.join(groups, F.col("text_id") == F.col("node"), "left").select(
        "doc_id", "row_id", F.coalesce("component", "text_id").alias("component"))
    return stored(placed, "components")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id and group_id, the smallest doc_id of its group of copies.

    A document without copies is its own group.  Texts of fewer than five words
    match exact copies only; null, empty and blank texts count as equal.
    An empty table gives an empty result.
    """
    placed = components_of(docs)
    # stored first, so that a very large group can be split when it is joined
    lowest = stored(placed.groupBy("component").agg(F.min("doc_id").alias("group_id")), "group-ids")
    return placed.join(lowest, "component").select("doc_id", "group_id")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` per group of copies: the first by doc_id, null last; one where that row is repeated."""
    placed = components_of(docs)
    firsts = placed.groupBy("component", "row_id").agg(
        F.min(F.col("doc_id").isNull()).alias("unnamed"), F.min("doc_id").alias("doc_id"), F.count("*").alias("times"))
    firsts = firsts.groupBy("component").agg(F.min(F.struct("unnamed", "doc_id", "row_id", "times")).alias("first"))
    firsts = firsts.select("first.row_id", "first.times")
    every = docs.select(row_id().alias("row_id"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    kept = every.join(firsts, "row_id")
    place = F.row_number().over(Window.partitionBy("row_id").orderBy("doc.doc_id"))
    repeated = kept.where("times > 1").withColumn("place", place).where("place = 1")
    return kept.where("times = 1").select("doc.*").unionByName(repeated.select("doc.*"))
