"""Keep or reject documents by counted rules and by their distance from their language.

A document first has to pass fixed rules on length and repetition.  Then its
character classes and its share of common words are compared, as histograms,
with those of reference languages by the Jensen-Shannon distance (0 equal,
1 disjoint).  The references are sums over all documents of the corpus that
are marked with the language and pass the fixed rules; a second sum leaves out
those that the first one rejects.  A document is kept if it is near enough to
its own language or to any one whose common words are listed here, since marks can be wrong.
A language that is rare in the corpus has no reference, and its documents are not rejected for that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolag.llm.stored import stored
from aerolag.llm.words import hash_spans, slices, window_hashes, word_bounds, word_hashes

#: The most frequent function words of each reference language.
COMMON_WORDS = {
    "en": "the of and to a in is that for it with as was on be by at this from are or an have not which",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus",
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce avec",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o pero",
}
SYMBOLS = b"#*$%&|<>"
CLASSES = ("lower", "upper", "digit", "stop", "mark", "symbol", "other", "accented")

MIN_WORDS = 20
MAX_REPEATED = 0.30
REPEAT_WINDOW = 8
#: Texts below this many words have too few common words to be judged by them.
MIN_WORDS_FOR_COMMON = 50
#: Largest distances: a fixed part, and one that shrinks with the root of the number of words.
MAX_CHARACTER_DISTANCE = (0.14, 0.7)
MAX_WORD_DISTANCE = (0.12, 1.8)

#: Least share of the corpus's words for a language to get a reference, so that there are 1,000 at most.
MIN_LANGUAGE_SHARE = 0.001

_CLASS = np.full(256, CLASSES.index("other"), dtype=np.uint8)
for _name, _bytes in (("lower", bytes(range(97, 123))), ("upper", bytes(range(65, 91))), ("digit", b"0123456789"),
                      ("stop", b".,;:"), ("mark", b"!?"), ("symbol", SYMBOLS), ("accented", bytes(range(0xC2, 0xF5)))):
    _CLASS[list(_bytes)] = CLASSES.index(_name)
_CONTINUATION = np.zeros(256, dtype=bool)
_CONTINUATION[0x80:0xC0] = True
_SKIPPED = len(CLASSES)  # white space and the later bytes of a character
_CLASS[_CONTINUATION] = _SKIPPED
_CLASS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = _SKIPPED

_VOCABULARY = sorted({w for words in COMMON_WORDS.values() for w in words.split()})
_HASHES = np.concatenate([word_hashes(w.encode()) for w in _VOCABULARY])
_ORDER = np.argsort(_HASHES)

MEASURES = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
            "characters array<bigint>, common array<bigint>")


def repeated_words(words: np.ndarray) -> int:
    """Words inside a window of ``REPEAT_WINDOW`` words that occurs more than once, the first time included."""
    windows = window_hashes(words, REPEAT_WINDOW)
    if not len(windows):
        return 0
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    repeated = np.zeros(len(windows), dtype=bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, dtype=np.int32)
    at = np.flatnonzero(repeated)
    edges[at] += 1
    edges[at + REPEAT_WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def duplicate_lines(data: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    if b"\n" not in data:
        return 0
    lines = [line for line in data.split(b"\n") if line.strip(b" \t\x0b\x0c\r")]
    return len(lines) - len(set(lines))


def measure(data: bytes) -> tuple:
    """The counts of one text, in the order of ``MEASURES``."""
    characters = np.zeros(len(CLASSES) + 1, dtype=np.int64)
    hashes = []
    for raw in slices(data):
        characters += np.bincount(_CLASS[raw], minlength=len(CLASSES) + 1)
        hashes.append(hash_spans(raw, *word_bounds(raw)))
    words = np.concatenate(hashes) if hashes else np.empty(0, dtype=np.uint64)
    place = np.minimum(np.searchsorted(_HASHES, words, sorter=_ORDER), len(_ORDER) - 1)
    known = _ORDER[place][_HASHES[_ORDER[place]] == words]
    common = np.bincount(known, minlength=len(_VOCABULARY))
    counted = characters[:_SKIPPED]
    return (len(words), int(counted.sum()), int(counted[CLASSES.index("symbol")]), duplicate_lines(data),
            repeated_words(words), counted.tolist(), [*common.tolist(), len(words) - len(known)])


def measured(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Columns ``keep`` and the counts of every whole text; a null text has no words."""
    rows = docs.select(*[F.col(f"`{c}`") for c in keep], F.col("text").cast("binary").alias("_data"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [part.split()[0] for part in MEASURES.split(", ")]
        for batch in batches:
            counts = pd.DataFrame([measure(data or b"") for data in batch["_data"]], columns=names, index=batch.index)
            yield pd.concat([batch[keep], counts], axis=1)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name in keep)
    return rows.mapInPandas(run, f"{fields}, {MEASURES}")


def base_failed() -> Column:
    """Too few words, or too large a share of them in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * round(MAX_REPEATED * 100))


def jensen_shannon(counts: np.ndarray, reference: list[float]) -> np.ndarray:
    """Jensen-Shannon distance, from 0 to 1, of each row of counts from a reference distribution."""
    shares = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    other = np.broadcast_to(np.asarray(reference, dtype=float), shares.shape)
    middle = (shares + other) / 2
    divergence = sum(np.where(p > 0, p * np.log2(np.where(p > 0, p, 1) / np.where(middle > 0, middle, 1)), 0)
                     for p in (shares, other)).sum(axis=1) / 2
    return np.where(counts.sum(axis=1) > 0, np.sqrt(np.clip(divergence, 0, 1)), 1.0)


def distance_limit(limit: tuple[float, float], n_words: np.ndarray) -> np.ndarray:
    """The allowed distance: a short text is further from any distribution by chance alone."""
    return limit[0] + limit[1] / np.sqrt(np.maximum(n_words, 1))


def language_references(rows: DataFrame) -> dict[str, tuple[list[float], list[float]]]:
    """Character and common-word distributions of every listed or frequent language, over all given rows."""
    def total(column: str, size: int) -> Column:
        return F.array(*[F.sum(F.col(column)[i]) for i in range(size)]).alias(column)

    enough = rows.agg(F.sum("n_words")).scalar() * MIN_LANGUAGE_SHARE
    sums = (rows.where(F.col("lang").isNotNull()).groupBy("lang")
            .agg(F.sum("n_words").alias("words"), total("characters", len(CLASSES)), total("common", len(_VOCABULARY) + 1))
            .where(F.col("lang").isin(list(COMMON_WORDS)) | (F.col("words") >= enough)))
    return {r["lang"]: tuple([n / max(1, sum(r[c])) for n in r[c]] for c in ("characters", "common"))
            for r in sums.collect()}  # bounded by MIN_LANGUAGE_SHARE


def near_any(references: dict[str, tuple[list[float], list[float]]], letters: np.ndarray, words: np.ndarray,
             size: np.ndarray, langs: np.ndarray) -> np.ndarray:
    """Whether both histograms of each text are near those of its own or any one listed language.

    True as well for texts marked with a language that has no reference, and for all without any reference.
    """
    verdict = np.array([not references or lang is not None and lang not in references for lang in langs], dtype=bool)
    for language, (letter_shares, word_shares) in references.items():
        rows = np.flatnonzero(~verdict & ((language in COMMON_WORDS) | (langs == language)))
        words_fit = (size[rows] < MIN_WORDS_FOR_COMMON) | (
            jensen_shannon(words[rows], word_shares) <= distance_limit(MAX_WORD_DISTANCE, size[rows]))
        letters_fit = jensen_shannon(letters[rows], letter_shares) <= distance_limit(MAX_CHARACTER_DISTANCE, size[rows])
        verdict[rows] = words_fit & letters_fit
    return verdict


def near_a_language(references: dict[str, tuple[list[float], list[float]]]) -> Column:
    """``near_any`` over the columns of ``MEASURES`` and ``lang``."""
    @F.pandas_udf("boolean")
    def near(characters: pd.Series, common: pd.Series, n_words: pd.Series, lang: pd.Series) -> pd.Series:
        if not len(n_words):
            return pd.Series([], dtype=bool)
        return pd.Series(near_any(references, np.stack(characters), np.stack(common), n_words.to_numpy(), objects(lang)))

    return near("characters", "common", "n_words", F.col("lang").cast("string"))


def objects(texts: pd.Series) -> np.ndarray:
    """Texts as an array of objects, in which missing ones are None."""
    return np.array([text if isinstance(text, str) else None for text in texts] + [None], dtype=object)[:-1]


def corpus_references(counts: DataFrame) -> dict[str, tuple[list[float], list[float]]]:
    """References from all sound documents, then from those of them that are near the first references."""
    sound = counts.where(~base_failed())
    references = language_references(sound)
    return references | language_references(sound.where(near_a_language(references)))


def judged(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Columns ``keep``, all counts, ``base_failed`` and ``kept`` for every document.

    Null and empty texts have no words and fail.  Documents without a language
    are judged like all others but add nothing to the references.  Repeated
    rows are judged alike; an empty table gives an empty result.
    """
    counts = stored(measured(docs, list(dict.fromkeys([*keep, "lang"]))), "text-measures")
    counts = counts.withColumn("base_failed", base_failed())
    references = corpus_references(counts)
    return counts.withColumn("kept", ~F.col("base_failed") & near_a_language(references))


def judge_documents(docs: DataFrame) -> DataFrame:
    """Per document its counts and the verdict, without the texts."""
    return judged(docs, ["doc_id"]).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                           "n_repeat_words", "base_failed", "kept")


def kept_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are kept, with all their columns; the texts are judged where they are read."""
    references = corpus_references(stored(measured(docs, ["lang"]), "text-measures"))

    @F.pandas_udf("boolean")
    def keep(texts: pd.Series, langs: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series([], dtype=bool)
        counts = [measure(data or b"") for data in texts]
        size, repeated = np.array([c[0] for c in counts]), np.array([c[4] for c in counts])
        sound = (size >= MIN_WORDS) & (repeated * 100 <= size * round(MAX_REPEATED * 100))
        return pd.Series(sound & near_any(references, np.array([c[5] for c in counts]),
                                          np.array([c[6] for c in counts]), size, objects(langs)))

    return docs.where(keep(F.col("text").cast("binary"), F.col("lang").cast("string")))
