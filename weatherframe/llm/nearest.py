"""Approximate nearest neighbours by counting collisions on single projections.

Vectors are projected on many directions, and each direction keeps its values
sorted. Around a query's own value, a window opens on every direction. Vectors
that lie in many windows at once are likely near. As long as there are too few
of them, all windows widen, which stands for hashing again with wider buckets.
The vectors found are compared with the query exactly.

Vectors are indexed with others of about their length, as one that is much longer
than the rest would hide their directions.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherframe.session import materialize
from weatherframe.sources.tables import read_table

# Vectors of an index block (positions in it fit 16 bits) and queries that meet it at once.
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 4096
DIRECTIONS = 64  # at most 255
# A vector is compared when it lies in this share of the windows; windows widen until so many of
# a block are compared. On unit vectors without clusters this finds over nine tenths.
COLLISIONS = 0.62
# The longest vectors of a block are at most this much longer than the shortest.
LENGTHS = 1.1
COMPARED = 1000
WIDER = 1.06


def directions(size: int, count: int = DIRECTIONS) -> np.ndarray:
    """Random directions, orthogonal in groups of ``size``."""
    random = np.random.default_rng(20)
    groups = [np.linalg.qr(random.standard_normal((size, size)))[0] for _ in range(-(-count // size))]
    return np.concatenate(groups)[:count]


class Index:
    """Sorted projections of some vectors, for the largest inner product.

    One more coordinate brings all vectors to the same length; the nearest ones then have the
    largest inner product.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        square = (vectors**2).sum(axis=1)
        self.length = math.sqrt(square.max())
        filled = np.column_stack([vectors, np.sqrt(np.maximum(0, square.max() - square))])
        self.directions = directions(filled.shape[1])
        values = self.directions @ filled.T
        order = np.argsort(values, axis=1, kind="stable")
        # All directions in one ascending array: each is moved beyond the values of the one before.
        self.moved = 4 * self.length * np.arange(len(values))
        self.sorted = (np.take_along_axis(values, order, axis=1) + self.moved[:, None]).reshape(-1)
        self.place = np.empty(values.shape, np.uint16)
        np.put_along_axis(self.place, order, np.arange(len(ids), dtype=np.uint16)[None, :], axis=1)
        self.first = len(ids) * np.arange(len(values))
        self.radius = self.length / math.sqrt(filled.shape[1])

    def near(self, centre: np.ndarray, wanted: int) -> np.ndarray:
        """Positions of at least ``wanted`` vectors that lie in enough windows around a query."""
        if wanted >= len(self.ids):
            return np.arange(len(self.ids))
        least = math.ceil(COLLISIONS * len(centre))
        # The last query's windows, a step narrower, are a good start for this one's.
        self.radius /= WIDER
        while True:
            radius = min(self.radius, 2 * self.length)
            edges = np.concatenate((centre - radius, centre + radius)) + np.tile(self.moved, 2)
            low, high = np.split(self.sorted.searchsorted(edges) - np.tile(self.first, 2), 2)
            width = (high - low).astype(np.uint16)
            inside = self.place - low.astype(np.uint16)[:, None] < width[:, None]
            found = np.flatnonzero(np.add.reduce(inside.view(np.uint8), axis=0, dtype=np.uint8) >= least)
            if len(found) >= wanted:
                return found
            self.radius *= WIDER

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the ``k`` best vectors found, without the query's own."""
        scaled = np.append(query * (self.length / math.sqrt((query**2).sum())), 0)
        found = self.near(self.directions @ scaled, k + 1 + COMPARED)
        found = found[self.ids[found] != query_id]
        scores = (self.vectors[found] * query).sum(axis=1)
        best = np.lexsort((self.ids[found], -scores))[:k]
        return self.ids[found[best]], scores[best]


def _arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = table["vector"].combine_chunks()
    return table["id"].to_numpy(), vectors.flatten().to_numpy().reshape(len(vectors), -1)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` and ``embedding``. Nearness is the largest inner product; ties go
    to the smaller id, and a query's own id is left out. Vectors that are null, empty or zero, or
    hold a null or non-finite value, take no part; others meet those of their own length. Every
    block of vectors meets every block of queries, so memory is bounded on both sides.
    """
    fine = "size(embedding) > 0 and forall(embedding, x -> x is not null and abs(x) < double('infinity'))"

    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.where(fine).where("exists(embedding, x -> x <> 0)")
        vector = F.col("embedding").cast("array<double>")
        square = F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x)
        band = F.floor(F.log(square) / (2 * math.log(LENGTHS)))
        return rows.select(F.col("vec_id").cast("long").alias("id"), vector.alias("vector"), F.size("embedding").alias("size"), band.alias("band"))

    vectors, queries = usable(vectors), usable(queries).drop("band")
    groups = max(1, math.ceil(queries.count() / BLOCK_QUERIES))
    # One row per size and length; queries meet the blocks of all lengths.
    bands = vectors.groupBy("size", "band").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("blocks"))
    bands = materialize(bands, "vector-lengths")

    def each(count: Column) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), count.cast("long") - 1))

    placed = vectors.join(bands, ["size", "band"]).withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    placed = placed.withColumn("part", each(F.lit(groups))).select("id", "vector", "size", "band", "block", "part")
    asked = queries.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(groups))).join(bands, "size")
    asked = asked.withColumn("block", each(F.col("blocks"))).select("id", "vector", "size", "band", "block", "part")

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        if left.num_rows and right.num_rows:
            index = Index(*_arrays(left))
            for query_id, query in zip(*_arrays(right)):
                ids, scores = index.search(query_id, query, k)
                found["query_id"].append(np.full(len(ids), query_id))
                found["vec_id"].append(ids)
                found["score"].append(scores)
        empty = {"query_id": np.int64, "vec_id": np.int64, "score": np.float64}
        return pa.table({name: np.concatenate([np.zeros(0, empty[name]), *parts]) for name, parts in found.items()})

    keys = ["size", "band", "block", "part"]
    found = placed.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    best = found.groupBy("query_id").agg(
        F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id"))), 1, k).alias("best")
    )
    ranked = best.select("query_id", F.posexplode("best").alias("rank", "hit"))
    return ranked.select("query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.far")).alias("score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
