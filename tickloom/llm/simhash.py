"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A document's fingerprint has a bit set where more than half of its shingles'
hashes have it. Documents whose fingerprints differ in few bits are linked, and
links are followed to whole classes. Close fingerprints are found exactly: a
small vantage-point tree, fitted on a bounded sample, deals all fingerprints to
shards by their distance from vantage points; a fingerprint near a shard's
boundary also visits the shard across it; each shard grows its own tree and
prunes branches by the triangle inequality.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.common import batch, read_corpus, staged
from tickloom.llm.graph import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42

#: Fingerprints the shard tree is fitted on, at most, and those a shard holds on average.
SAMPLE_SIZE = 20_000
SHARD_SIZE = 8_192
LEAF_SIZE = 128


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text; zero for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = [words[k:] for k in range(shingle_words)] if len(words) >= shingle_words else [[w] for w in words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, zip(*runs)), repeat(HASH_SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        ones += np.unpackbits(hashes[at : at + 65_536].view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, bits)`` of every row of ``docs(doc_id, text)``; bits are a signed long."""
    schema = pa.schema([("doc_id", pa.int64()), ("bits", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            bits = np.array([fingerprint(t.as_py(), shingle_words) for t in b.column(1)], np.uint64)
            yield batch(schema, (b.column(0), bits.view(np.int64)))

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(run, "doc_id long, bits long")


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).astype(np.int16)


def _split(points: np.ndarray) -> tuple | None:
    """A vantage point and the distance that halves ``points``; None if all are equally far from each one tried."""
    for at in np.linspace(0, len(points) - 1, 8).astype(int):
        far = _distance(points, points[at])
        cut = int(np.median(far))
        cut -= cut == far.max()
        if cut >= far.min():
            return points[at], cut, far
    return None


def close_pairs(points: np.ndarray, queries: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indexes into ``points`` and ``queries`` (unsigned 64-bit) of all pairs at most ``radius`` bits apart.

    Grows a vantage-point tree over the points and sends all queries down it
    together; a branch gets only queries whose distance from the vantage point
    lies within ``radius`` of the distances found in that branch.
    """
    todo = [(np.arange(len(points)), np.arange(len(queries)))]
    while todo:
        p, q = todo.pop()
        if not len(p) or not len(q):
            continue
        node = _split(points[p]) if len(p) > LEAF_SIZE else None
        if node is None:
            for at in range(0, len(q), 4_096):
                part = q[at : at + 4_096]
                for start in range(0, len(p), 4_096):
                    own = p[start : start + 4_096]
                    i, j = np.nonzero(_distance(points[own][:, None], queries[part][None, :]) <= radius)
                    yield own[i], part[j]
            continue
        vantage, cut, far = node
        asked = _distance(queries[q], vantage)
        for side in (far <= cut, far > cut):
            ring = far[side]
            todo.append((p[side], q[(asked >= ring.min() - radius) & (asked <= ring.max() + radius)]))


def shard_tree(sample: np.ndarray, depth: int) -> list[tuple[int, int]]:
    """Vantage points and cuts of a complete tree of ``depth`` levels in heap order; its leaves are the shards."""
    nodes: list[tuple[int, int]] = []
    level = [sample]
    for _ in range(depth):
        below = []
        for points in level:
            found = _split(points) if len(points) > 1 else None
            vantage, cut, far = found or (points[0] if len(points) else np.uint64(0), 32, None)
            nodes.append((int(vantage), cut))
            far = _distance(points, vantage) if far is None else far
            below += [points[far <= cut], points[far > cut]]
        level = below
    return nodes


def visits(bits: np.ndarray, tree: list[tuple[int, int]], radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and shards: every shard that can hold a fingerprint within ``radius`` of each row's."""
    rows, node = np.arange(len(bits)), np.zeros(len(bits), np.int64)
    vantage, cut = np.array([v for v, _ in tree], np.uint64), np.array([c for _, c in tree], np.int64)
    for _ in range((len(tree) + 1).bit_length() - 1):
        far = _distance(bits[rows], vantage[node])
        left, right = far <= cut[node] + radius, far > cut[node] - radius
        rows, node = np.concatenate([rows[left], rows[right]]), np.concatenate([2 * node[left] + 1, 2 * node[right] + 2])
    return rows, node


def _forest(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Links that join the same nodes as all pairs ``(a, b)`` do, one for each node at most."""
    root: dict[int, int] = {}

    def top(x: int) -> int:
        while (up := root.get(x, x)) != x:
            root[x] = root.get(up, up)
            x = up
        return x

    for x, y in zip(a.tolist(), b.tolist()):
        x, y = top(x), top(y)
        if x != y:
            root[max(x, y)] = min(x, y)
    return [(x, top(x)) for x in root]


def close_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(a, b)`` nodes that join all fingerprints at most ``max_bits`` apart, directly or in steps.

    ``prints(bits, node)`` holds each fingerprint once. No link is lost: links
    inside a shard are thinned to a spanning forest, never dropped.
    """
    count = prints.count()
    depth = max(0, int(np.ceil(np.log2(max(count, 1) / SHARD_SIZE))))
    sample = [r[0] for r in prints.select("bits").orderBy(F.xxhash64("bits")).limit(SAMPLE_SIZE).collect()] if depth else []
    tree = shard_tree(np.array(sample, np.int64).view(np.uint64), depth)

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in frames:
            bits = pdf["bits"].to_numpy(np.int64).view(np.uint64)
            home_rows, home = visits(bits, tree, 0)
            own = np.empty(len(bits), np.int64)
            own[home_rows] = home
            rows, shard = visits(bits, tree, max_bits)
            yield pd.DataFrame({"shard": shard, "bits": pdf["bits"].to_numpy()[rows], "node": pdf["node"].to_numpy()[rows], "home": own[rows] == shard})

    def link(pdf: pd.DataFrame) -> pd.DataFrame:
        bits, node, home = pdf["bits"].to_numpy(np.int64).view(np.uint64), pdf["node"].to_numpy(), pdf["home"].to_numpy()
        points = np.flatnonzero(home)
        found: list[tuple[int, int]] = []
        for i, j in close_pairs(bits[points], bits, max_bits):
            a, b = node[points[i]], node[j]
            found += _forest(a[a != b], b[a != b])
        ends = np.array(found, np.int64).reshape(-1, 2)
        return pd.DataFrame(_forest(ends[:, 0], ends[:, 1]), columns=["a", "b"], dtype="int64")

    dealt = prints.select("bits", "node").mapInPandas(deal, "shard long, bits long, node long, home boolean")
    return dealt.groupBy("shard").applyInPandas(link, "a long, b long")


def near_duplicate_classes(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs(doc_id, text)``.

    The component is the least doc_id reachable over links of at most
    ``max_bits`` differing bits. A null or empty text has fingerprint zero and is
    linked like any other. Repeated rows stay repeated; other columns are
    ignored; an empty table gives an empty result.
    """
    prints = staged(fingerprints(docs, shingle_words), "fingerprints")
    nodes = staged(prints.groupBy("bits").agg(F.min("doc_id").alias("node")), "fingerprint-nodes")
    classes = connected_components(close_links(nodes, max_bits))
    known = nodes.join(classes, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    hexed = F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint")
    return prints.join(known, "bits").select("doc_id", hexed, "component_id")


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicate_classes(read_corpus(spark, data_dir, "documents"))
