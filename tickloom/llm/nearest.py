"""Exact top-k search by inner product over a pivot-distance index.

Vectors get one more component that makes all of them equally long, so the best
inner products are the smallest distances. Each vector is keyed by its nearest
pivot and its distance from it, and every pivot's vectors are cut into rings.
A query opens only the rings, and within a ring only the annuli around its own
distance, in which the triangle inequality leaves room for a better result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.llm.common import read_corpus, staged

TOP = 20
SCALE = 64
#: Vectors that pivots and ring borders are chosen from, pivots, vectors a task searches, and those in an annulus.
SAMPLE_SIZE = 2_048
PIVOTS = 32
RING_SIZE = 8_192
ANNULUS = 512
QUERY_BLOCK = 32_768
#: Room left for rounding when distances are compared.
SLACK = 1e-6


def quantised(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``(vec_id, v)`` with each component x as floor(scale * x); rows with a missing or non-finite one go."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    v = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return vectors.where("embedding is not null").where(finite).select(F.col("vec_id").cast("long"), v.alias("v"))


def _matrix(column, dims: int) -> np.ndarray:
    out = np.zeros((len(column), dims))
    for k, v in enumerate(column):
        out[k, : len(v)] = v
    return out


class PivotIndex:
    """Pivots with their rings' borders, and the distances that place vectors and queries among them."""

    def __init__(self, sample: np.ndarray, longest: float, rings: int) -> None:
        self.longest = longest
        points = self.level(sample)
        chosen = [0] if len(points) else []
        far = np.full(len(points), np.inf)
        while chosen and len(chosen) < PIVOTS:
            far = np.minimum(far, ((points - points[chosen[-1]]) ** 2).sum(1))
            if not far.max():
                break
            chosen.append(int(far.argmax()))
        self.pivots = points[chosen]
        pivot, distance = self.place(sample)
        share = np.maximum(1, np.bincount(pivot, minlength=len(chosen)) * rings // max(1, len(points)))
        self.borders = [np.unique(np.quantile(distance[pivot == p], np.arange(1, n) / n)) if (pivot == p).any() else np.zeros(0) for p, n in enumerate(share)]

    def level(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors with the component that makes them equally long."""
        rest = np.sqrt(np.maximum(0, self.longest - (vectors**2).sum(1)))
        return np.concatenate([vectors, rest[:, None]], axis=1)

    def distances(self, points: np.ndarray) -> np.ndarray:
        square = (points**2).sum(1)[:, None] + (self.pivots**2).sum(1) - 2 * points @ self.pivots.T
        return np.sqrt(np.maximum(0, square))

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest pivot of each vector and the distance from it."""
        if not len(self.pivots):
            return np.zeros(len(vectors), np.int64), np.zeros(len(vectors))
        d = self.distances(self.level(vectors))
        return d.argmin(1), d.min(1)


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def search_ring(ids: np.ndarray, vectors: np.ndarray, distance: np.ndarray, queries: np.ndarray, own: np.ndarray, least: np.ndarray, longest: float, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Best ``k`` ids and scores in a ring for each query.

    ``distance`` and ``own`` are distances from the ring's pivot, ``least`` a score
    that every result is known to reach. Each query takes the annuli in the order of
    their gap to its own distance and stops once a gap rules out any better score.
    """
    by = np.argsort(distance, kind="stable")
    parts = [by[a : a + ANNULUS] for a in range(0, len(by), ANNULUS)]
    low, high = np.array([distance[p[0]] for p in parts]), np.array([distance[p[-1]] for p in parts])
    gaps = np.maximum(0, np.maximum(low - own[:, None], own[:, None] - high))
    turn = np.argsort(gaps, axis=1, kind="stable")
    square = (queries**2).sum(1) + longest
    least = least.copy()
    found = [(np.zeros(0, np.int64), np.zeros(0)) for _ in queries]
    for step in range(len(parts)):
        gap = np.take_along_axis(gaps, turn[:, step : step + 1], 1)[:, 0]
        open_ = gap <= np.sqrt(np.maximum(0, square - 2 * least)) + SLACK
        for a in np.unique(turn[open_, step]):
            asked = np.flatnonzero(open_ & (turn[:, step] == a))
            scores = queries[asked] @ vectors[parts[a]].T
            for q, row in zip(asked, scores):
                good = np.flatnonzero(row >= least[q])
                if not len(good):
                    continue
                both_ids, both = np.concatenate([found[q][0], ids[parts[a][good]]]), np.concatenate([found[q][1], row[good]])
                best = _best(both_ids, both, k)
                found[q] = both_ids[best], both[best]
                if len(best) == k:
                    least[q] = max(least[q], both[best[-1]])
    return found


def top_matches(vectors: DataFrame, is_query: str, k: int = TOP) -> DataFrame:
    """The ``k`` rows of ``vectors(vec_id, v)`` with the highest inner products for each row where ``is_query`` holds.

    Returns ``(query_id, rank, vec_id, score)``; a row is no match of its own, and
    ties go to the smaller vec_id. All rows are searched. Of equal vectors only
    the first ``k + 1`` can be among the results, so the others are set aside; equal
    queries are searched once. Vectors of different length compare as if padded
    with zeros. Scores are exact up to 2^53. Other columns are ignored.
    """
    spark = vectors.sparkSession
    vectors = staged(vectors.select("vec_id", "v"), "vectors")
    of_equal = Window.partitionBy("v").orderBy("vec_id")
    points = staged(vectors.withColumn("copy", F.row_number().over(of_equal)).where(F.col("copy") <= k + 1).drop("copy"), "points")
    asked = staged(vectors.where(is_query).groupBy("v").agg(F.min("vec_id").alias("asked")), "queries")

    squares = F.aggregate("v", F.lit(0).cast("long"), lambda total, x: total + x * x)
    n, dims, longest = points.agg(F.count("*"), F.max(F.size("v")), F.max(squares)).first()
    dims, longest = dims or 0, float(longest or 0)
    drawn = points.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_SIZE).toPandas()
    sample = _matrix(drawn["v"], dims)
    index = PivotIndex(sample, longest, -(-n // RING_SIZE))
    shared = spark.sparkContext.broadcast((index, sample))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in frames:
            pivot, distance = shared.value[0].place(_matrix(pdf["v"], dims))
            ring = [int(np.searchsorted(shared.value[0].borders[p], d)) if len(sample) else 0 for p, d in zip(pivot, distance)]
            yield pdf.assign(pivot=pivot.astype(np.int32), ring=np.array(ring, np.int32), distance=distance)

    placed = staged(points.mapInPandas(place, "vec_id long, v array<long>, pivot int, ring int, distance double"), "pivot-index")
    rings = placed.groupBy("pivot", "ring").agg(F.count("*").alias("n"), F.min("distance"), F.max("distance")).collect()  # no more than the sample has rows
    sizes = {(r[0], r[1]): (-(-r[2] // RING_SIZE), r[3], r[4]) for r in rings}
    blocks = -(-asked.count() // QUERY_BLOCK)

    def open_rings(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index, sample = shared.value
        for pdf in frames:
            queries = _matrix(pdf["v"], dims)
            own = index.distances(np.concatenate([queries, np.zeros((len(queries), 1))], axis=1))
            known = queries @ sample.T
            least = np.sort(known, axis=1)[:, -(k + 1)] if len(sample) > k else np.full(len(queries), -np.inf)
            reach = np.sqrt(np.maximum(0, (queries**2).sum(1) + longest - 2 * least)) + SLACK
            block = pdf["asked"].to_numpy() % blocks
            for (pivot, ring), (parts, low, high) in sizes.items():
                near = np.flatnonzero(np.maximum(low - own[:, pivot], own[:, pivot] - high) <= reach)
                for part in range(parts):
                    yield pd.DataFrame({"pivot": pivot, "ring": ring, "part": part, "block": block[near], "asked": pdf["asked"].to_numpy()[near], "q": pdf["v"].to_numpy()[near], "own": own[near, pivot], "least": least[near]})

    opened = asked.mapInPandas(open_rings, "pivot int, ring int, part int, block int, asked long, q array<long>, own double, least double")
    parts = F.create_map(*[F.lit(x) for key, value in sizes.items() for x in (f"{key[0]}/{key[1]}", value[0])]) if sizes else F.create_map(F.lit(""), F.lit(1))
    part = F.pmod(F.xxhash64("vec_id"), parts[F.concat_ws("/", "pivot", "ring")]).cast("int")
    dealt = placed.withColumn("part", part).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(max(0, blocks - 1)))))

    def search(key: tuple, own: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(own) or not len(queries):
            return pd.DataFrame({"asked": [], "vec_id": [], "score": []}, dtype="int64")
        found = search_ring(own["vec_id"].to_numpy(), _matrix(own["v"], dims), own["distance"].to_numpy(), _matrix(queries["q"], dims), queries["own"].to_numpy(), queries["least"].to_numpy(), longest, k + 1)
        return pd.DataFrame({
            "asked": np.repeat(queries["asked"].to_numpy(), [len(f[0]) for f in found]),
            "vec_id": np.concatenate([f[0] for f in found]),
            "score": np.concatenate([f[1] for f in found]).astype(np.int64),
        })

    keys = ["pivot", "ring", "part", "block"]
    hits = dealt.groupBy(*keys).cogroup(opened.groupBy(*keys)).applyInPandas(search, "asked long, vec_id long, score long")
    best = Window.partitionBy("asked").orderBy(F.desc("score"), "vec_id")
    hits = hits.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    lists = hits.groupBy("asked").agg(F.array_sort(F.collect_list(F.struct("place", "vec_id", "score"))).alias("hits"))
    askers = vectors.where(is_query).join(asked, "v").select(F.col("vec_id").alias("query_id"), "asked")
    others = F.slice(F.filter("hits", lambda h: h["vec_id"] != F.col("query_id")), 1, k)
    ranked = askers.join(lists, "asked").select("query_id", F.posexplode(others).alias("at", "hit"))
    return ranked.select("query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", "hit.score")


def closest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty best matches, over all embeddings, of every twentieth one."""
    return top_matches(quantised(read_corpus(spark, data_dir, "embeddings")), "vec_id % 20 = 0")
