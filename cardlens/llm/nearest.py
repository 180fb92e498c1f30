"""Nearest neighbours by cosine with collision-counting hashing.

The vectors are dealt to blocks. In a block, each of ``m`` random directions has one array of the vectors' projections,
sorted. A query looks at a window around its own projection in every array; a vector collides with it in an array if
it lies in that window. Widening all windows by a factor is the same as hashing anew with wider buckets, so no second
set of tables is needed. Vectors that collide in enough arrays are verified with their exact cosine, and the search
ends once ``k`` verified vectors lie within the radius that the windows stand for.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm.store import save_table
from cardlens.session import ship_package
from cardlens.sources.tables import table_path


def scaled(vectors: np.ndarray) -> np.ndarray:
    """Each vector times a power of two that brings its largest component near 1: its squares neither vanish nor overflow,
    and its cosines stay exactly the same."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=-1, keepdims=True))[1])


class CollisionIndex:
    """Sorted projections of a block of vectors (rows of ``vectors``, none zero).

    A vector at the radius collides in an array with the probability that a window of ``width`` radii gives a normal
    projection; it is verified when it collides in ``slack`` standard deviations fewer arrays than expected.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, projections: int = 24, width: float = 2.0, growth: float = 1.3, slack: float = 1.25, seed: int = 7):
        vectors = scaled(vectors)
        self.ids, self.vectors, self.width, self.growth = ids, vectors, width, growth
        self.norms = np.sqrt((vectors * vectors).sum(axis=1))
        self.directions = np.random.default_rng(seed).standard_normal((vectors.shape[1], projections))
        units = vectors / self.norms[:, None]
        self.units, projected = units.astype(np.float32), units @ self.directions
        self.order = np.argsort(projected, axis=0, kind="stable").T.astype(np.int32)
        self.sorted = np.take_along_axis(projected, self.order.T, axis=0).T.copy()
        p = math.erf(width / 2 / math.sqrt(2))
        self.enough = max(1, math.floor(projections * p - slack * math.sqrt(projections * p * (1 - p))))

    def cosines(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Exact cosines, the same for equal vectors wherever they stand."""
        return (self.vectors[rows] * query).sum(axis=1) / (self.norms[rows] * math.sqrt((query * query).sum()))

    def search(self, query_id: int, query: np.ndarray, k: int, start: float = 0.25) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the ``k`` nearest vectors found, the query's own row aside; ties go to the smaller id."""
        query = scaled(query)
        unit = query / math.sqrt((query * query).sum())
        own = unit @ self.directions
        counts = np.zeros(len(self.ids), np.int32)
        low = high = np.array([np.searchsorted(a, x) for a, x in zip(self.sorted, own)])
        verified = self.ids == query_id
        found, scores = np.zeros(0, np.int64), np.zeros(0)
        radius = start
        while True:
            reach = self.width / 2 * radius
            new_low = np.array([np.searchsorted(a, x - reach) for a, x in zip(self.sorted, own)])
            new_high = np.array([np.searchsorted(a, x + reach, side="right") for a, x in zip(self.sorted, own)])
            parts = [o[a:b] for o, a, b in zip(self.order, new_low, low)] + [o[a:b] for o, a, b in zip(self.order, high, new_high)]
            counts += np.bincount(np.concatenate(parts), minlength=len(counts)).astype(np.int32)
            low, high = new_low, new_high
            new = np.flatnonzero((counts >= self.enough) & ~verified)
            if len(new):
                verified[new] = True
                # Rounded cosines leave the few whose exact ones can be among the best.
                rounded = self.units[new] @ unit.astype(np.float32)
                if len(new) > k:
                    new = new[rounded >= np.partition(rounded, -k)[-k] - 1e-5]
                found, scores = np.append(found, new), np.append(scores, self.cosines(new, query))
                best = np.lexsort((self.ids[found], -scores))[:k]
                found, scores = found[best], scores[best]
            # On the unit sphere a distance of r is a cosine of 1 - r * r / 2.
            if len(found) == k and scores[-1] >= 1 - radius * radius / 2 or verified.all():
                return self.ids[found], scores
            radius *= self.growth


def _usable(vector: Column) -> Column:
    """Vectors without null or non-finite components that are not zero."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & fine & F.exists(vector, lambda x: x != 0)


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", block: int = 10_000, queries: int = 5_000) -> DataFrame:
    """The ``k`` nearest rows found for each row for which ``is_query`` (of the column ``id``) holds.

    Returns query_id, rank, vec_id, score (cosine in double precision), nearest first, ties to the smaller id. Fewer
    than ``k`` other rows are all returned. Null or zero vectors, vectors with a null or non-finite component and rows
    without an id take no part; a vector is only compared with those of its length. Of rows that repeat an id one
    counts. Every block of about ``block`` vectors meets every block of about ``queries`` queries once.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = save_table(rows.where(F.col("id").isNotNull() & _usable(F.col("vector"))).groupBy("id").agg(F.min("vector").alias("vector")), "vectors")
    asked = rows.where(is_query)
    sizes = rows.agg(F.count("*"), F.count_if(is_query)).first()
    n, m = (max(1, -(-size // most)) for size, most in zip(sizes, (block, queries)))
    size, spread = F.size("vector").alias("size"), F.xxhash64("id")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    data = rows.select("id", "vector", size, F.pmod(spread, F.lit(n)).cast("int").alias("block"), every(m).alias("part"))
    asked = asked.select("id", "vector", size, every(n).alias("block"), F.pmod(spread, F.lit(m)).cast("int").alias("part"))

    def search(data: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(data) and len(asked):
            index = CollisionIndex(data["id"].to_numpy(), np.stack(data["vector"]))
            for query_id, vector in zip(asked["id"], asked["vector"]):
                ids, scores = index.search(query_id, vector, k)
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ["size", "block", "part"]
    found = data.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    # The best k of each block: as many rows for a query as there are blocks, times k.
    top = found.groupBy("query_id").agg(F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id", "score"))), 1, k).alias("top"))
    ranked = top.select("query_id", F.posexplode("top").alias("rank", "x"))
    return ranked.select("query_id", (F.col("rank") + 1).cast("int").alias("rank"), "x.vec_id", "x.score")


def run_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest(spark.read.parquet(table_path(data_dir, "embeddings")), F.col("id") % 50 == 0)
