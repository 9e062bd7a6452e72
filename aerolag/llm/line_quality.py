"""Score documents for quality with a conditional random field over their lines.

Every line is good or bad.  A linear-chain field reads features of the line and
of its two neighbours, plus how good and bad lines follow each other; forward
and backward passes give each line's probability of being good.  The mean of
these, weighted by line length, is turned into the document's score by a
logistic curve fitted on the same labelled documents.

Labels are known per document only: the lines of a good document are taken as
good, those of a bad one as bad.  Stray clean lines in bad documents are few
among all clean lines and hardly move the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolag.llm.words import IS_SPACE, hash_spans, slices, word_bounds

#: Bounds of the labelled sample that the model is fitted on: texts, and the memory their bytes and lines take.
TRAINING_DOCUMENTS = 3_000
TRAINING_BYTES = 100_000_000
BYTES_PER_LINE = 300
#: Successive lines that are fitted as one chain; longer texts give several.
CHAIN_LINES = 64
#: Lines scored together, so that memory stays bounded.
LINES_AT_ONCE = 200_000

CHARACTERS = [bytes(range(97, 123)), bytes(range(65, 91)), b"0123456789", b".,;:", b"!?", b"#*$%&|<>"]
_CLASS = np.full(256, len(CHARACTERS), dtype=np.int64)
for _k, _bytes in enumerate(CHARACTERS):
    _CLASS[list(_bytes)] = _k
_CLASS[IS_SPACE] = len(CHARACTERS) + 1
_N_CLASSES = len(CHARACTERS) + 2
N_FEATURES = _N_CLASSES - 1 + 4


def line_counts(data: bytes) -> np.ndarray:
    """Per line: bytes of each class, words, words of one byte, words equal to the word before, and bytes in all.

    A text is read slice by slice; a line that goes on in the next slice is added up.
    """
    parts, last_word = [np.zeros((1, _N_CLASSES + 4), dtype=np.int64)], None
    for raw in slices(data):
        breaks = np.flatnonzero(raw == 10)
        n_lines = len(breaks) + 1
        lengths = np.diff(np.concatenate(([-1], breaks, [len(raw)]))) - 1
        line_of = np.repeat(np.arange(n_lines), lengths + 1)[:len(raw)]
        starts, ends = word_bounds(raw)
        hashes, word_line = hash_spans(raw, starts, ends), line_of[starts]
        same = (hashes[1:] == hashes[:-1]) & (word_line[1:] == word_line[:-1])
        counts = np.column_stack([
            np.bincount(line_of * _N_CLASSES + _CLASS[raw], minlength=n_lines * _N_CLASSES).reshape(n_lines, -1),
            np.bincount(word_line, minlength=n_lines), np.bincount(word_line[ends - starts == 1], minlength=n_lines),
            np.bincount(word_line[1:][same], minlength=n_lines), lengths])
        if len(hashes) and word_line[0] == 0 and hashes[0] == last_word:
            counts[0, -2] += 1
        if len(hashes) and word_line[-1] == n_lines - 1:
            last_word = hashes[-1]
        elif n_lines > 1:
            last_word = None
        parts[-1][-1] += counts[0]
        parts.append(counts[1:])
        if not len(parts[-1]):
            parts.pop()
    return np.concatenate(parts)


def line_features(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Features (lines x ``N_FEATURES``) and lengths in bytes of a text's lines; an empty text has one empty line."""
    counts = line_counts(data)
    classes, (words, single, echoed, lengths) = counts[:, :_N_CLASSES - 1], counts[:, _N_CLASSES:].T
    letters, words = np.maximum(classes.sum(axis=1), 1), np.maximum(words, 1)
    features = np.column_stack([classes / letters[:, None], single / words, echoed / words,
                                letters / words / 10, np.log1p(words) / 5])
    return features.astype(np.float32), lengths


def with_neighbours(features: np.ndarray) -> np.ndarray:
    """Features of each line, the line before and the line after, and a constant."""
    edge = np.zeros((1, features.shape[1]), dtype=features.dtype)
    return np.hstack([features, np.vstack([edge, features[:-1]]), np.vstack([features[1:], edge]),
                      np.ones((len(features), 1), dtype=features.dtype)])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def forward_backward(odds: np.ndarray, sizes: np.ndarray, follow: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginals of many chains at once.

    ``odds`` holds the log-odds of "good" per chain and line, padded on the
    right; ``sizes`` the chains' lengths; ``follow`` the 2 x 2 scores of one
    label after another.  Returns each line's probability of being good and
    the expected number of each label pair.
    """
    chains, steps = odds.shape
    good = sigmoid(odds)
    emit, move = np.stack([1 - good, good], axis=2), np.exp(follow)
    ahead, behind = np.empty_like(emit), np.ones_like(emit)
    ahead[:, 0] = emit[:, 0]
    for t in range(1, steps):
        step = (ahead[:, t - 1] @ move) * emit[:, t]
        ahead[:, t] = step / step.sum(axis=1, keepdims=True)
    pairs = np.zeros((2, 2))
    for t in range(steps - 2, -1, -1):
        inside = sizes > t + 1
        later = emit[:, t + 1] * behind[:, t + 1]
        joint = ahead[inside, t, :, None] * move * later[inside, None, :]
        pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        step = later @ move.T
        behind[:, t] = np.where(inside[:, None], step / step.sum(axis=1, keepdims=True), 1.0)
    both = ahead * behind
    return both[:, :, 1] / both.sum(axis=2), pairs


@dataclass
class LineField:
    """Weights of the line features, scores of label pairs, and the curve from mean marginal to score."""

    weights: np.ndarray
    follow: np.ndarray
    slope: float
    offset: float

    def line_quality(self, chains: list[np.ndarray]) -> list[np.ndarray]:
        """Probability of being good for every line of every text."""
        sizes = np.array([len(c) for c in chains])
        odds = np.zeros((len(chains), sizes.max()))
        for k, chain in enumerate(chains):
            odds[k, :len(chain)] = with_neighbours(chain) @ self.weights
        good, _ = forward_backward(odds, sizes, self.follow)
        return [g[:n] for g, n in zip(good, sizes)]

    def raw_quality(self, texts: list[bytes]) -> np.ndarray:
        """Length-weighted mean of the line marginals per text."""
        measured = [line_features(text) for text in texts]
        order = sorted(range(len(texts)), key=lambda k: len(measured[k][1]))
        quality, group = np.empty(len(texts)), []
        for place, k in enumerate(order):
            group.append(k)
            following = len(measured[order[place + 1]][1]) if place + 1 < len(order) else 0
            if not following or following * (len(group) + 1) > LINES_AT_ONCE:
                for k2, good in zip(group, self.line_quality([measured[g][0] for g in group])):
                    quality[k2] = np.average(good, weights=measured[k2][1] + 1)
                group = []
        return quality

    def scores(self, texts: list[bytes]) -> np.ndarray:
        return sigmoid(self.slope * self.raw_quality(texts) + self.offset)


def ascend(start: np.ndarray, gradient, steps: int, rate: float) -> np.ndarray:
    """Maximise a concave function from its gradient with adaptive steps (Adam)."""
    at, mean, spread = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for n in range(1, steps + 1):
        slope = gradient(at)
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        at += rate * (mean / (1 - 0.9 ** n)) / (np.sqrt(spread / (1 - 0.99 ** n)) + 1e-8)
    return at


def fit(texts: list[bytes], labels: np.ndarray) -> LineField:
    """Fit the field and its curve; with labels of one kind only, every score is that label's share."""
    n_weights = 3 * N_FEATURES + 1
    if len(texts) == 0 or labels.min() == labels.max():
        share = (labels.sum() + 1) / (len(labels) + 2)
        return LineField(np.zeros(n_weights), np.zeros((2, 2)), 0.0, float(np.log(share / (1 - share))))
    whole = [with_neighbours(line_features(t)[0]) for t in texts]
    chains = [lines[k:k + CHAIN_LINES] for lines in whole for k in range(0, len(lines), CHAIN_LINES)]
    of_text = np.repeat(labels, [-(-len(lines) // CHAIN_LINES) for lines in whole])
    sizes = np.array([len(c) for c in chains])
    inputs = np.zeros((len(chains), sizes.max(), n_weights), dtype=np.float32)
    for k, chain in enumerate(chains):
        inputs[k, :len(chain)] = chain
    inside = np.arange(sizes.max()) < sizes[:, None]
    seen = np.diag([float((sizes - 1)[of_text == label].sum()) for label in (0, 1)])

    def gradient(point: np.ndarray) -> np.ndarray:
        weights, follow = point[:-4], point[-4:].reshape(2, 2)
        good, pairs = forward_backward(inputs @ weights, sizes, follow)
        miss = np.where(inside, of_text[:, None] - good, 0).astype(np.float32)
        return np.concatenate([np.tensordot(miss, inputs, axes=2), (seen - pairs).ravel()]) / len(chains) - 1e-3 * point

    point = ascend(np.zeros(n_weights + 4), gradient, steps=150, rate=0.15)
    field = LineField(point[:-4], point[-4:].reshape(2, 2), 1.0, 0.0)
    quality = field.raw_quality(texts)
    curve = ascend(np.array([5.0, -2.0]), lambda c: np.array([
        np.mean((labels - sigmoid(c[0] * quality + c[1])) * quality),
        np.mean(labels - sigmoid(c[0] * quality + c[1]))]) - 1e-4 * c, steps=1500, rate=0.05)
    return LineField(field.weights, field.follow, float(curve[0]), float(curve[1]))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training: one document in four."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> LineField:
    """Fit on a bounded sample of the labelled documents that are not held out, chosen by hash.

    At most ``TRAINING_DOCUMENTS`` texts are taken, each whole; one that would
    exceed ``TRAINING_BYTES`` together with those before is passed over.
    """
    named = (labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id")))
             .select("doc_id", F.col("quality").cast("double").alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(named), "doc_id")
    lines = F.length("text") - F.length(F.translate("text", "\n", "")) + 1
    taken, room = [], TRAINING_BYTES
    for doc_id, label, size in sorted(texts.select("doc_id", "label", F.octet_length("text") + lines * BYTES_PER_LINE)
                                      .distinct().collect()):
        if size <= room:
            taken.append((doc_id, label))
            room -= size
    chosen = docs.sparkSession.createDataFrame(taken, named.schema)
    rows = (texts.drop("label").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id", "label"])
            .select("label", F.col("text").cast("binary").alias("data")).orderBy("doc_id", "label").collect())
    return fit([bytes(r["data"]) for r in rows], np.array([r["label"] for r in rows]))


def score_documents(docs: DataFrame, field: LineField, threshold: float = 0.7) -> DataFrame:
    """Per document: doc_id, held_out, score (0 to 1) and predicted (1 from ``threshold`` on).

    Whole texts are scored, read in slices however long; null and empty texts
    count as one empty line.  Repeated rows get equal scores, other columns play no part,
    and an empty table gives an empty result.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch[["doc_id", "held_out"]].assign(
                    score=field.scores([data or b"" for data in batch["data"]]))

    rows = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("text").cast("binary").alias("data"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return (rows.mapInPandas(run, f"doc_id {kind}, held_out boolean, score double")
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
