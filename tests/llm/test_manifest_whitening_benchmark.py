"""Merkle manifest, whitening and benchmark search on small, odd rows, against plain Python versions."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerolag.llm import decontamination, merkle, whitening


def H(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(leaves):
    """Root and, per leaf, its siblings level by level, computed plainly."""
    paths, at, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for k, place in enumerate(at):
            first = place - place % 16
            paths[k] += nodes[first:place] + nodes[place + 1:first + 16]
        at = [place // 16 for place in at]
        nodes = [H("".join(nodes[k:k + 16])) for k in range(0, len(nodes), 16)]
    return nodes[0], paths


@pytest.mark.parametrize("counts", [{None: 3, "a": 1, "b": 17}, {"a": 4096, "b": 4097, "": 300, "é": 20},
                                    {f"s{k:02}": 1 for k in range(40)}, {"one": 1}])
def test_manifest_equals_a_plain_tree(spark, counts):
    rows = [(1000 * k + j if j else None, source, H(f"{source}{j}"), H("changed") if j % 5 == 2 else None, "clash")
            for k, (source, n) in enumerate(counts.items()) for j in range(n)]
    frame = spark.createDataFrame(rows, "doc_id bigint, source string, leaf string, now string, tree string")
    found = {r.leaf: r for r in merkle.manifest(frame.repartition(5)).collect()}
    assert len(found) == len(rows)
    sources = sorted(counts, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf for _, at, leaf, _, _ in rows if at == s]) for s in sources}
    root, above = tree([trees[s][0] for s in sources])
    for k, source in enumerate(sources):
        for row, path in zip([r for r in rows if r[1] == source], trees[source][1]):
            r = found[row[2]]
            assert (r.doc_id, r.subroot, r.root) == (row[0], trees[source][0], root)
            assert r.proof_sha256 == H("".join(path + above[k]))
            assert r.verified == (row[3] is None) == (r.folded_root == root)


def test_row_digests_and_empty_manifest(spark):
    row = spark.createDataFrame([(7, None, "éa", "")], "doc_id bigint, source string, lang string, text string")
    made = row.select(merkle.row_digest("doc_id", "source", "lang", "text").alias("leaf")).first().leaf
    assert made == H("1:7-3:éa0:")
    none = row.select("doc_id", "source", F.col("lang").alias("leaf"), F.col("text").alias("now")).where("false")
    assert merkle.manifest(none).count() == 0


def test_whitening_equals_a_dense_decomposition(spark):
    data = np.random.default_rng(5).normal(size=(400, 20)) * np.linspace(0.2, 3, 20)
    data = np.vstack([data, data[:50]])  # repeated rows
    rows = [(k, v.tolist()) for k, v in enumerate(data)]
    rows += [(900, None), (901, [float("nan")] * 20), (902, [1.0, None] * 10), (903, [1.0]), (904, []), (None, [0.5] * 20)]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).toPandas()
    x = np.floor(64 * np.vstack([data, [[0.5] * 20]])).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, values = len(fit), fit - fit.mean(axis=0)
    e, vectors = np.linalg.eigh(values.T @ values / n)
    e, vectors = e[::-1], vectors[:, ::-1]
    assert len(found) == len(x) * 16 and set(found["n"]) == {n}
    assert (found["identity_error"] < 1e-9).all()
    for k, part in found[found["vec_id"].notna()].groupby("component"):
        part = part.sort_values("vec_id")
        expected = (x[:-1] - fit.mean(axis=0)) @ vectors[:, k - 1] / np.sqrt(e[k - 1])
        sign = np.sign(expected @ part["whitened"])
        assert np.allclose(sign * part["whitened"], expected, atol=1e-7)
        assert np.allclose(part["explained"], e[k - 1] / e.sum(), rtol=1e-9)
        assert part["deviation"].tolist() == ((n * x[:-1] - fit.sum(axis=0)) ** 2).sum(axis=1).tolist()


def test_whitening_of_few_directions_and_no_rows(spark):
    # the first three entries move together, the others never change
    rows = [(k, [k / 2.0] * 3 + [1.0] * 5) for k in range(12)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = whitening.whiten(vectors).collect()
    assert [r.component for r in found] == [1] * 12 and found[0].explained == pytest.approx(1)
    assert whitening.whiten(vectors.where("vec_id = 3")).count() == 0
    assert whitening.whiten(vectors.where("false")).count() == 0


def test_values_beyond_64_bits_have_no_deviation():
    x = np.array([[10 ** 9, 0], [1_000_000, 1_000_001]])
    assert whitening.squared_deviations(x, 10 ** 4, 10 ** 4 * np.array([1_000_000, 1_000_000])) == [None, 10 ** 8]


def overlaps(docs, items):
    """Words, hit words and items of each document, by trying every window at every place."""
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))

    for doc_id, text in docs:
        own, hit, listed = words(text), set(), set()
        for item_id, item in items:
            item = words(item)
            size = min(10, len(item))
            windows = {tuple(item[k:k + size]) for k in range(len(item) - size + 1)} if size else set()
            starts = [k for k in range(len(own) - size + 1) if size and tuple(own[k:k + size]) in windows]
            hit |= {k + j for k in starts for j in range(size)}
            listed |= {str(item_id)} if starts and item_id is not None else set()
        yield doc_id, len(own), len(hit), len(listed), H(",".join(sorted(listed))), bool(hit)


@pytest.mark.parametrize("with_short_items", [False, True])
def test_overlaps_equal_trying_every_window(spark, with_short_items):
    # made-up texts over few words, so that passages recur; some with odd separators and letters
    rng = np.random.default_rng(int(with_short_items))
    vocabulary = ["Alpha", "beta", "gÄmma", "d3lta", "x", "你好", "eps"]

    def text(n):
        return "".join(w + rng.choice([" ", ", ", "\n", "__"]) for w in rng.choice(vocabulary, n))

    items = [(k, text(14 + k)) for k in range(12)] + [(50, None), (51, ""), (None, text(15)), (3, text(11))]
    if with_short_items:
        items += [(60 + n, text(n)) for n in range(2, 10)] + [(70, "Rare")]
    docs = [(k, text(200) + str(items[k % 12][1])[:40 + 9 * k] + text(30)) for k in range(25)]
    docs += [(90, None), (91, ""), (92, items[0][1]), (92, items[0][1]), (None, items[1][1].upper()), (93, "-.-"),
             (94, "rare"), (95, "word " * 300_000 + items[2][1])]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id bigint, text string, row int")
    found = decontamination.contaminated_documents(frame, spark.createDataFrame(items, "item_id bigint, text string"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(overlaps(docs, items), key=str)


def test_no_items_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "some words")], "item_id bigint, text string")
    assert decontamination.contaminated_documents(docs, items.where("false")).first().n_hit == 0
    assert decontamination.contaminated_documents(docs.where("false"), items).count() == 0
