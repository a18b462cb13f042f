"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The table of centred vectors X is only ever multiplied with a vector, from the right and from
the left, in one pass over the data. What returns are sums as long as one vector. The few
columns that make X bidiagonal then give its principal directions and their deviations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.llm.tables import written

# Relative size below which a direction counts as rounding.
_NOTHING = 1e-12
_RESULT = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _pack(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Vectors as blocks of the smallest integers that hold them, with their sums."""
    for batch in batches:
        x = _matrix(batch.column("x"), size)
        for start in range(0, len(x), 4096):
            part = x[start : start + 4096]
            width = next(w for w in (2, 4, 8) if w == 8 or np.abs(part).max() < 1 << (8 * w - 1))
            row = {"data": part.astype(f"<i{width}").tobytes(), "width": width, "n": len(part), "sums": part.sum(0).tolist()}
            yield pa.RecordBatch.from_pylist([row])


def _summed(blocks: DataFrame, code: Callable[[np.ndarray], np.ndarray], mean: np.ndarray) -> np.ndarray:
    """The sum over all blocks of what ``code`` makes of their centred vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for data, width in zip(batch.column("data"), batch.column("width")):
                x = np.frombuffer(data.as_buffer(), f"<i{width.as_py()}").reshape(-1, len(mean))
                part = code(x - mean)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "part"])

    sums = blocks.select("data", "width").mapInArrow(run, "place long, part double").groupBy("place").agg(F.sum("part").alias("part"))
    return sums.toArrow().sort_by("place")["part"].to_numpy()


def bidiagonalise(
    product: Callable[[np.ndarray], tuple[float, np.ndarray]], size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Orthogonal columns V and a bidiagonal matrix B with the singular values of X, where XV = UB.

    ``product(p)`` returns the squared length of Xp and the vector XᵀXp. A column u of U is as long
    as the table, so it is kept as the p with u = Xp. Each new column is made orthogonal to all
    earlier ones. Where no direction is left, the search goes on with a new one, so that equal
    singular values are all found.
    """
    rng = np.random.default_rng(1)
    right, left, back = np.zeros((3, size, size))
    middle = np.zeros((size, size))
    largest, beta, v = 0.0, 0.0, np.zeros(size)
    for k in range(size):
        if not beta:
            v = rng.standard_normal(size)
        for _ in range(2):
            v = v - right[:k].T @ (right[:k] @ v)
        right[k] = v = v / np.linalg.norm(v)
        p = v - beta * left[k - 1] if k else v
        squared, returned = product(p)
        overlap = left[:k] @ returned
        p, returned = p - left[:k].T @ overlap, returned - back[:k].T @ overlap
        alpha = np.sqrt(max(squared - overlap @ overlap, 0.0))
        largest = max(largest, alpha)
        beta = 0.0
        if alpha > _NOTHING * largest:
            middle[k, k], left[k], back[k] = alpha, p / alpha, returned / alpha
            v = back[k] - alpha * v
            v = v - right[: k + 1].T @ (right[: k + 1] @ v)
            beta = np.linalg.norm(v)
            largest = max(largest, beta)
            if beta <= _NOTHING * largest or k + 1 == size:
                beta = 0.0
            else:
                middle[k, k + 1], v = beta, v / beta
    return right.T, middle


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """The sum of ``(n * x - sums) ** 2`` for each row, exactly; null beyond 64 bits."""
    if n * float(np.abs(x).max(initial=0)) + float(np.abs(sums).max()) < np.sqrt(2.0**62 / len(sums)):
        return pa.array(((n * x - sums) ** 2).sum(1))
    whole = ((n * x.astype(object) - sums.astype(object)) ** 2).sum(1)
    return pa.array([d if d < 1 << 63 else None for d in whole], pa.int64())


def whiten(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 4, levels: int = 256
) -> DataFrame:
    """Project every vector on the directions of largest spread, each scaled to a deviation of one.

    Entries are first rounded down to ``levels`` steps a unit, and repeated vectors count once in
    means and covariances. Returns a row per vector and component: the id, ``component`` from 1,
    ``n`` vectors fitted on, ``deviation`` (the exact sum of ``(n * x - sum of x) ** 2``; null
    beyond 64 bits), ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error`` (how far the whitened covariance is from the identity).

    Vectors that are null, or hold a null or an entry that isn't finite, are left out, as are those
    of another length than most. Directions without any spread have no component, so equal vectors
    alone give no rows. Other columns are left out.
    """
    spark = vectors.sparkSession
    finite = F.forall(vector_col, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    x = F.transform(vector_col, lambda c: F.floor(c.cast("double") * levels).cast("long"))
    rows = vectors.where(F.col(vector_col).isNotNull() & finite).select(F.col(id_col).alias("id"), x.alias("x"))
    kind = rows.schema["id"].dataType.simpleString()
    lengths = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = lengths["size"] if lengths else 0
    if not size:
        return spark.createDataFrame([], f"`{id_col}` {kind}, {_RESULT}")
    rows = rows.where(F.size("x") == size)
    packed = rows.select("x").distinct().mapInArrow(lambda b: _pack(b, size), "data binary, width long, n long, sums array<long>")
    blocks = written(packed, "whitening")
    places = blocks.select("n", F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("sums"), F.sum("n").alias("n"))
    places = places.toArrow().sort_by("pos")
    sums, n = places["sums"].to_numpy(), places["n"][0].as_py()
    mean = sums / n

    def product(p: np.ndarray) -> tuple[float, np.ndarray]:
        def both_sides(centred: np.ndarray) -> np.ndarray:
            u = centred @ p
            return np.append(u @ u, u @ centred)

        found = _summed(blocks, both_sides, mean)
        return found[0], found[1:]

    right, middle = bidiagonalise(product, size)
    _, deviations, turned = np.linalg.svd(middle)
    spread = deviations**2
    kept = int((spread[:components] > _NOTHING * max(spread.sum(), np.finfo(float).tiny)).sum())
    if not kept:
        return spark.createDataFrame([], f"`{id_col}` {kind}, {_RESULT}")
    scaled = (right @ turned[:kept].T) / deviations[:kept] * np.sqrt(n)

    def check(centred: np.ndarray) -> np.ndarray:
        white = centred @ scaled
        return np.append((white.T @ white).ravel(), (centred**2).sum())

    found = _summed(blocks, check, mean)
    error = float(np.abs(found[:-1].reshape(kept, kept) / n - np.eye(kept)).max())
    explained = spread[:kept] / found[-1]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            each = _matrix(batch.column("x"), size)
            row = pa.array(np.repeat(np.arange(len(each)), kept))
            columns = [
                batch.column("id").take(row),
                pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(each))),
                pa.array(np.full(len(row), n)),
                _deviations(each, n, sums).take(row),
                pa.array(((each - mean) @ scaled).ravel()),
                pa.array(np.tile(explained, len(each))),
                pa.array(np.full(len(row), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, f"id {kind}, {_RESULT}").withColumnRenamed("id", id_col)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four directions of largest spread of all embeddings, and every vector on them."""
    return whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
