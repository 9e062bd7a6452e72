"""Whiten embeddings: project them on their strongest components and scale each to a deviation of one.

The components are the right singular vectors of the centred rows X, found by
Golub-Kahan-Lanczos bidiagonalisation.  Starting from some direction v, products
X v and X' u alternate; what they give is made orthogonal to all earlier u and
v, which leaves a small bidiagonal matrix with the singular values of X.  Its
decomposition is done on the driver.

Only products over the rows run on the cluster, one job per step.  A vector u has
an entry per row and is never stored: it is X p for a short vector p, which every
task applies to its own rows.  The driver holds a few vectors of the embeddings'
length per step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolag.llm.stored import stored

COMPONENTS = 16
#: Entries are rounded down to steps of 1 / SCALE and shifted to be positive, so that counts and sums are exact.
SCALE, SHIFT, LARGEST = 64, 1_000_000, 1e9
#: Numbers that one block of packed rows holds at most.
BLOCK_VALUES = 1 << 17
SEED = 17


@dataclass
class Whitening:
    """What whitening needs to know: rows and sums of the fit, components as columns, their variances."""

    rows: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0


def usable(vector: Column) -> Column:
    """Whether a vector is not null and has finite entries only; those beyond ``LARGEST`` count as infinite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= LARGEST))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def stepped(vector: Column) -> Column:
    """The vector in whole steps."""
    return F.transform(vector.cast("array<double>"), lambda x: F.floor(x * SCALE) + SHIFT)


def summed(blocks: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all packed blocks of a vector that ``part`` makes of each block's rows."""
    width = blocks.first()["width"]

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            for data in batch["data"]:
                found = part(np.frombuffer(data).reshape(-1, width))
                total = found if total is None else total + found
        if total is not None:
            yield pd.DataFrame({"place": np.arange(len(total)), "value": total})

    found = blocks.select("data").mapInPandas(sums, "place int, value double").groupBy("place").agg(F.sum("value"))
    return np.array([value for _, value in sorted(found.collect())])


def centred(x: np.ndarray, rows: int, sums: np.ndarray) -> np.ndarray:
    """Distances from the mean; all but the last division is exact."""
    return (rows * (x - SHIFT) - (sums - rows * SHIFT)) / rows


def packed_rows(fit: DataFrame, rows: int, sums: np.ndarray) -> DataFrame:
    """The centred rows as blocks of doubles, which tasks read many times."""
    width = len(sums)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = centred(np.stack(batch["x"]), rows, sums)
            step = max(BLOCK_VALUES // width, 1)
            yield pd.DataFrame({"width": width, "data": [values[k:k + step].tobytes()
                                                         for k in range(0, len(values), step)]})

    return stored(fit.mapInPandas(pack, "width int, data binary"), "centred-rows")


def bidiagonalised(product: Callable[[np.ndarray], np.ndarray], width: int,
                   wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Singular values and right singular vectors (as columns), largest first, at least ``wanted`` if there are any.

    ``product(q)`` gives X' u and, as its last entry, u' u for u = X q.  Steps end when
    the wanted values and vectors no longer change, or when the directions are used up.
    """
    random = np.random.default_rng(SEED)

    def fresh(v: np.ndarray, kept: np.ndarray) -> np.ndarray:
        """``v`` made orthogonal to the columns ``kept``, twice for full accuracy."""
        for _ in range(2):
            v = v - kept @ (kept.T @ v)
        return v

    right = np.empty((width, 0))  # all v
    short = np.empty((width, 0))  # all p, with u = X p
    images = np.empty((width, 0))  # all X' u
    alphas, betas = [], []
    v = random.normal(size=width)
    v /= np.linalg.norm(v)
    beta = scale = 0.0
    while True:
        right = np.column_stack([right, v])
        q = v - beta * short[:, -1] if betas else v
        *image, square = product(q)
        along = short.T @ np.array(image)  # what u shares with each earlier one
        q, image, square = q - short @ along, image - images @ along, square - along @ along
        alpha = np.sqrt(max(square, 0.0))
        scale = max(scale, alpha, beta)
        if alpha > 1e-13 * scale:
            q, image = q / alpha, image / alpha
        else:  # X v adds no new direction
            alpha, q, image = 0.0, np.zeros(width), np.zeros(width)
        alphas.append(alpha)
        short, images = np.column_stack([short, q]), np.column_stack([images, image])
        v = fresh(image - alpha * v, right)
        beta = np.linalg.norm(v)
        small = np.diag(alphas) + np.diag(betas, 1)
        left, values, turned = np.linalg.svd(small)
        if len(alphas) == width or (not alpha and not betas[-1:] > [0.0]):
            break  # no direction is left, or a random one shows that the rest has no variance
        if beta <= 1e-13 * scale:  # nothing left to reach from here; go on with an unrelated direction
            beta, v = 0.0, fresh(random.normal(size=width), right)
            v /= np.linalg.norm(v)
        else:
            v /= beta
            if len(alphas) > wanted and np.all(beta * np.abs(left[-1, :wanted]) <= 1e-15 * values[0]):
                break
        betas.append(beta)
    return values, right @ turned.T


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn from the different vectors of column ``x``, each counted once; None without any."""
    fit = stored(vectors.select("x").distinct(), "fit-vectors")
    places = fit.select(F.posexplode("x").alias("place", "x")).groupBy("place").agg(F.sum("x"), F.count("*"))
    totals = sorted(places.collect())  # one row per dimension
    if not totals:
        return None
    rows, sums = totals[0][2], np.array([total[1] for total in totals], dtype=np.int64)
    blocks, width = packed_rows(fit, rows, sums), len(sums)

    def product(q: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            u = x @ q
            return np.append(x.T @ u, u @ u)
        return summed(blocks, part)

    values, directions = bidiagonalised(product, width, min(components, width))
    kept = values[:components] > 1e-10 * max(values[0], 1e-300)
    values, directions = values[:components][kept], directions[:, :components][:, kept]
    total = summed(blocks, lambda x: np.array([(x * x).sum()]))[0] / rows
    found = Whitening(rows, sums, directions, values ** 2 / rows, total)
    turned = directions * (np.sqrt(rows) / values)
    count = len(values)
    if count:
        def moments(x: np.ndarray) -> np.ndarray:
            white = x @ turned
            return np.concatenate([(white.T @ white).ravel(), white.sum(axis=0)])
        second = summed(blocks, moments) / rows
        mean = second[-count:]
        covariance = second[:-count].reshape(count, count) - np.outer(mean, mean)
        found.identity_error = float(np.abs(covariance - np.eye(count)).max())
    return found


def squared_deviations(x: np.ndarray, rows: int, sums: np.ndarray) -> list[int | None]:
    """Exact sums over the dimensions of (rows * x - sums) squared; None beyond 64 bits."""
    rough = rows * x.astype(np.float64) - sums
    if np.abs(rough).max(initial=0) ** 2 * x.shape[1] < 2.0 ** 60:
        return ((rows * x - sums) ** 2).sum(axis=1).tolist()
    exact = ((rows * x.astype(object) - sums.astype(object)) ** 2).sum(axis=1)
    return [value if value < 2 ** 63 else None for value in exact]


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every vector on up to ``components`` components, each with variance one over the different vectors.

    ``vectors`` has columns vec_id and embedding.  The result has, per row and
    component (from 1, the strongest): vec_id, component, n (different vectors),
    deviation (exact squared distance from the mean, times n squared; null beyond 64
    bits), whitened, explained (share of all variance) and identity_error
    (largest distance of the whitened vectors' covariance from the identity).
    Null vectors and those with null or non-finite entries are left out, as are
    vectors of another than the most frequent length.  Repeated rows are whitened
    each, but count once in the fit.  Directions without variance give no
    component; an empty table gives an empty result.
    """
    rows = vectors.where(usable(F.col("embedding"))).select("vec_id", stepped(F.col("embedding")).alias("x"))
    common = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    schema = ("vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, "
              "identity_error double")
    rows = rows.where(F.size("x") == (common["size"] if common else 0))
    model = fit_whitening(rows, components)
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)

    turned = model.components / np.sqrt(model.variances)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.stack(batch["x"])
            yield pd.DataFrame({
                "vec_id": batch["vec_id"], "whitened": list(centred(x, model.rows, model.sums) @ turned),
                "deviation": pd.array(squared_deviations(x, model.rows, model.sums), dtype="Int64")})

    explained = F.array(*[F.lit(float(e / model.total_variance)) for e in model.variances]).cast("array<double>")
    kind = vectors.schema["vec_id"].dataType.simpleString()
    return (rows.withColumn("vec_id", F.col("vec_id").cast("string"))
            .mapInPandas(project, "vec_id string, whitened array<double>, deviation bigint")
            .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select(F.col("vec_id").cast(kind), (F.col("place") + 1).alias("component"),
                    F.lit(model.rows).cast("bigint").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("place")).alias("explained"),
                    F.lit(model.identity_error).alias("identity_error")))
