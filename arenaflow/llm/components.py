"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenaflow.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each id: ``node, component``.

    ``links`` has two columns of ids, ``a`` and ``b``, in any direction, repeated or not; ids
    without a link have no row. Each round points every node at the smallest id near it and
    hangs larger neighbours below smaller ones, which halves long chains, so rounds grow with
    the logarithm of the longest chain. Only aggregates by node are shuffled: a node with
    many links never gathers them in one place.
    """
    edges = written(links.where("a <> b").select("a", "b").distinct(), "components")
    while True:
        # Every node links its larger neighbours to the smallest id it knows.
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        # Then every node links itself and its smaller neighbours to the smallest of them.
        edges_down = larger.unionByName(least.where("a > least").select("a", F.col("least").alias("b"))).distinct()
        edges_down = written(edges_down, "components")
        least = edges_down.groupBy("a").agg(F.min("b").alias("least"))
        smaller = edges_down.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        following = written(smaller.unionByName(least.select("a", F.col("least").alias("b"))).distinct(), "components")
        # Done when the links form stars: nobody's centre has a centre of its own.
        if following.join(following.select(F.col("a").alias("b")), "b", "left_semi").isEmpty() and (
            following.groupBy("a").count().where("count > 1").isEmpty()
        ):
            break
        edges = following
    centres = following.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return following.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(centres)


def connecting(similar: np.ndarray) -> list[np.ndarray]:
    """Pairs of a 0/1 table that connect all that its pairs connect, at most one per row and column."""
    rows, columns = np.ones(similar.shape[0], bool), np.ones(similar.shape[1], bool)
    out = []
    for start in range(similar.shape[0]):
        near = [start] if rows[start] else []
        rows[start] = False
        while near:
            i = near.pop()
            new = np.flatnonzero(similar[i] & columns)
            columns[new] = False
            out.append(np.column_stack([np.full(len(new), i), new]))
            for j in new:
                more = np.flatnonzero(similar[:, j] & rows)
                rows[more] = False
                out.append(np.column_stack([more, np.full(len(more), j)]))
                near += more.tolist()
    return out
