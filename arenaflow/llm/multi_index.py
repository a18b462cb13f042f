"""Near duplicates among vectors with an inverted multi-index.

Each half of the vectors has a codebook of its own; a pair of nearest codewords is a cell.
Every vector looks for neighbours in the cells around its own, nearest first, until the
target recall is reached, and all candidates there are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.llm.components import components, connecting
from arenaflow.llm.tables import consecutive, written

# Rows of a cell that are compared at once.
_BLOCK = 2000


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """Vectors of a binary column, scaled to length one."""
    vectors = np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(-1, size)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def codebook(points: np.ndarray, words: int, rounds: int = 12) -> np.ndarray:
    """Centres by k-means from a fixed start."""
    centres = points[np.random.default_rng(0).permutation(len(points))[:words]]
    for _ in range(rounds):
        near = ((points[:, None] - centres[None]) ** 2).sum(axis=2).argmin(axis=1)
        centres = np.stack([points[near == i].mean(axis=0) if (near == i).any() else c for i, c in enumerate(centres)])
    return centres


def crossing(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centre, and the squared way from the point into each centre's region, at least."""
    square = ((points[:, None] - centres[None]) ** 2).sum(axis=2)
    near = square.argmin(axis=1)
    apart = np.sqrt(((centres[near][:, None] - centres[None]) ** 2).sum(axis=2))
    way = (square - square[np.arange(len(points)), near][:, None]) / np.where(apart > 0, 2 * apart, 1)
    return near, way**2


def _cells(vectors: np.ndarray, books: tuple[np.ndarray, np.ndarray], reach: float) -> Iterator[tuple[int, np.ndarray]]:
    """Per vector its own cell and the cells within ``reach``, a squared distance, nearest first."""
    half = vectors.shape[1] // 2
    (a, left), (b, right) = (crossing(v, c) for v, c in zip((vectors[:, :half], vectors[:, half:]), books))
    for i in range(len(vectors)):
        total = (left[i][:, None] + right[i][None]).ravel()
        inside = np.flatnonzero(total <= reach + 1e-9)
        yield a[i] * len(books[1]) + b[i], inside[np.argsort(total[inside], kind="stable")]


def reach_for(recall: float, points: np.ndarray, books: tuple[np.ndarray, np.ndarray], cosine: float) -> float:
    """How far to visit cells so that this share of neighbours, each just near enough, is found.

    Measured on neighbours made in random directions. No neighbour lies beyond ``2 - 2 * cosine``.
    """
    if recall >= 1 or len(points) < 2:
        return 2 - 2 * cosine
    away = np.random.default_rng(0).normal(size=(4 + 4000 // len(points), *points.shape))
    away -= (away * points).sum(axis=2, keepdims=True) * points
    away /= np.linalg.norm(away, axis=2, keepdims=True)
    half, total = points.shape[1] // 2, np.zeros(away.shape[:2])
    for cut, book in zip((slice(None, half), slice(half, None)), books):
        ways = crossing(points[:, cut], book)[1]
        for i, step in enumerate(away):
            moved = cosine * points + np.sqrt(1 - cosine**2) * step
            total[i] += ways[np.arange(len(points)), crossing(moved[:, cut], book)[0]]
    return float(np.quantile(total, recall))


def near_vectors(
    table: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    cosine: float = 0.9,
    words: int = 16,
    sample: int = 5000,
    recall: float = 0.95,
) -> DataFrame:
    """Link vectors whose cosine is ``cosine`` or more, in double precision.

    The codebooks are fitted on at most ``sample`` vectors; all are indexed and compared.
    ``recall`` is the share of the neighbours just near enough that a vector finds by itself;
    a link needs only one of the two to find the other. 1 finds all.
    Vectors that are null, empty, zero or hold a null or non-finite component link with
    nothing, nor do vectors of different sizes. Returns one row per input row: the id,
    ``n_links`` and ``component_id`` (the smallest id reachable). Other columns are left out.
    """
    vector = F.col(f"`{vector_col}`").cast("array<double>")
    rows = table.select(F.col(f"`{id_col}`").alias("id"), vector.alias("vector"))
    good = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    # Equal vectors are one class, so a hot vector is compared once.
    rows = rows.withColumn("print", F.when(good, F.xxhash64("vector")))
    classes = rows.where("print is not null").groupBy("print", "vector").agg(F.count("*").alias("copies"), F.min("id").alias("least"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            lists = part.column("vector")
            flat, ends = lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())
            packed = [v.tobytes() for v in np.split(flat, ends[:-1])] if len(part) else []
            columns = [part.column("print"), part.column("copies"), part.column("least"), pa.array(packed, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["print", "copies", "least", "packed"])

    kind = rows.schema["id"].dataType.simpleString()
    classes = written(classes.mapInArrow(pack, f"print long, copies long, least {kind}, packed binary"), "vectors")
    sizes = [r[0] // 8 for r in classes.select(F.length("packed")).distinct().collect()]
    links = [_links(classes.where(F.length("packed") == 8 * n), n, cosine, words, sample, recall) for n in sizes]
    if not links:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    found = links[0]
    for more in links[1:]:
        found = found.unionByName(more)
    found = written(found, "vectors")
    linked = components(found.where("b is not null").select("a", "b")).withColumnRenamed("node", "print")
    counts = found.groupBy(F.col("a").alias("print")).agg(F.sum("links").alias("links"))
    named = classes.join(counts, "print", "left").join(linked, "print", "left").select(
        "print",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "print").alias("component"),
        "least",
    )
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = named.join(smallest, "component").select("print", "n_links", "component_id")
    return rows.join(named, "print", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    )


def _links(classes: DataFrame, size: int, cosine: float, words: int, sample: int, recall: float) -> DataFrame:
    """Rows with ``b`` null add ``links`` to class ``a``; the others connect what the links connect."""
    picked = classes.orderBy(F.xxhash64("print")).limit(sample).select("packed").collect()
    points = _matrix(pa.array([r.packed for r in picked], pa.binary()), size)
    half = size // 2
    books = (codebook(points[:, :half], words), codebook(points[:, half:], words))
    reach = reach_for(recall, points, books, cosine)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                homes, visits = zip(*_cells(_matrix(part.column("packed"), size), books, reach))
                count = np.array([len(v) for v in visits])
                owner = np.concatenate([np.arange(len(part)), np.repeat(np.arange(len(part)), count)])
                cells = np.concatenate([np.array(homes), *visits]).astype(np.int64)
                home = np.arange(len(owner)) < len(part)
                taken = part.take(pa.array(owner))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cells), pa.array(home), *(taken.column(c) for c in ("print", "copies", "packed"))],
                    names=["cell", "home", "print", "copies", "packed"],
                )

    visits = written(classes.mapInArrow(visit, "cell long, home boolean, print long, copies long, packed binary"), "vectors")
    # A crowded cell is dealt out as pairs of blocks: residents by visitors.
    counts = visits.groupBy("cell").agg(*[F.ceil(F.count_if(F.col("home") == h) / _BLOCK).cast("int").alias(n) for h, n in ((True, "r"), (False, "v"))])
    dealt = visits.join(F.broadcast(counts), "cell").where("r > 0 and v > 0")
    own, others = (F.when(F.col("home"), F.col(a)).otherwise(F.col(b)) for a, b in (("r", "v"), ("v", "r")))
    dealt = dealt.withColumn("own", F.pmod(F.hash("print"), own)).withColumn("other", F.explode(F.sequence(F.lit(0), others - 1)))
    key = F.xxhash64("cell", F.when(F.col("home"), F.col("own")).otherwise(F.col("other")), F.when(F.col("home"), F.col("other")).otherwise(F.col("own")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in consecutive(batches, "pair"):
            home = group.column("home").to_numpy()
            if home.all() or not home.any():
                continue
            vectors = _matrix(group.column("packed"), size)
            prints, copies = (group.column(c).to_numpy() for c in ("print", "copies"))
            similar = vectors[~home] @ vectors[home].T >= cosine
            similar &= prints[~home][:, None] != prints[home][None]
            # Each visitor counts the residents it finds. A resident that would not have visited
            # the visitor's own cell has its link counted here too.
            near = [crossing(v, c) for v, c in zip((vectors[:, :half], vectors[:, half:]), books)]
            way = sum(ways[home][:, own[~home]] for own, ways in near).T
            unseen = similar & (way > reach + 1e-9)
            joined = np.concatenate([np.zeros((0, 2), np.int64), *connecting(similar)])
            a = np.concatenate([prints[~home], prints[home], prints[~home][joined[:, 0]]])
            b = pa.concat_arrays([pa.nulls(len(prints), pa.int64()), pa.array(prints[home][joined[:, 1]])])
            links = [similar @ copies[home], unseen.T @ copies[~home], np.zeros(len(joined), np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(a), b, pa.array(np.concatenate(links))], names=["a", "b", "links"])

    pairs = dealt.select(key.alias("pair"), "home", "print", "copies", "packed")
    return pairs.repartition("pair").sortWithinPartitions("pair").mapInArrow(compare, "a long, b long, links long")


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-equal embeddings, and the one to keep of each group."""
    found = near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
