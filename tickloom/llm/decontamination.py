"""Finding benchmark passages in documents by greedy string tiling.

Documents that share a run of five words with a benchmark item are compared
with it. The longest run common to both is marked in both and the search repeats
on what is left, so passages are found in any order. An item counts as leaked if
the marked runs cover enough of its words. Runs that many documents share, such as
a stock phrase, are left out of the search where they cannot make up a leak alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.common import batch, read_corpus, staged

SHORTEST_TILE = 5
LEAKED_SHARE = 0.6
#: Bits of the filter of benchmark seeds that is sent to every task: 2 MB for a benchmark of any size.
FILTER_BITS = 1 << 24
#: Items that one row compares a document with, about.
ITEMS_TOGETHER = 1_000

_BASE = 0x9E3779B97F4A7C15
_BLANKED = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def word_codes(text: str | None) -> np.ndarray:
    """A 64-bit code for each word of a text; case and punctuation do not count."""
    words = (text or "").lower().encode().translate(_BLANKED).split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def window_codes(codes: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin code of every run of ``length`` words."""
    n = len(codes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out, at, step, have = np.zeros(n, np.uint64), 0, codes, 1
    while True:  # runs of 1, 2, 4, ... words are combined to the length wanted
        if length & have:
            out = out * np.uint64(pow(_BASE, have, 1 << 64)) + step[at : at + n]
            at += have
        if 2 * have > length:
            return out ^ out >> np.uint64(29)
        step = step[:-have] * np.uint64(pow(_BASE, have, 1 << 64)) + step[have:]
        have *= 2


def tiles(item: np.ndarray, doc: np.ndarray, shortest: int = SHORTEST_TILE) -> list[tuple[int, int, int]]:
    """``(place in item, place in doc, words)`` of the runs marked in both, longest first, none overlapping."""
    free_item, free_doc = np.ones(len(item), bool), np.ones(len(doc), bool)
    found = []

    def common(length: int) -> tuple[np.ndarray, np.ndarray]:
        """Places of all free runs of that length in the item that the document has as well, with one place there."""
        runs = []
        for codes, free in ((item, free_item), (doc, free_doc)):
            taken = np.concatenate([[0], np.cumsum(~free)])
            places = np.flatnonzero(taken[length:] == taken[:-length]) if len(codes) >= length else np.zeros(0, np.int64)
            runs.append((window_codes(codes, length)[places], places))
        (a, i), (b, j) = runs
        b, first = np.unique(b, return_index=True)
        at = np.minimum(np.searchsorted(b, a), max(len(b) - 1, 0))
        same = b[at] == a if len(b) else np.zeros(len(a), bool)
        return i[same], j[first[at[same]]]

    longest = min(len(item), len(doc))
    while longest >= shortest and len(common(shortest)[0]):
        low, high = shortest, longest
        while low < high:  # a common run of some length holds common runs of all smaller ones
            middle = (low + high + 1) // 2
            low, high = (middle, high) if len(common(middle)[0]) else (low, middle - 1)
        for i, j in zip(*common(low)):
            if free_item[i : i + low].all() and free_doc[j : j + low].all():
                free_item[i : i + low] = free_doc[j : j + low] = False
                found.append((int(i), int(j), low))
        longest = low
    return found


def _seed_bits(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return codes & np.uint64(FILTER_BITS - 1), codes >> np.uint64(40)


def _seeds(items: DataFrame, shortest: int) -> DataFrame:
    """``(item, words, place, seed)`` for every run of ``shortest`` words in an item."""
    schema = pa.schema([("item", pa.int64()), ("words", pa.int32()), ("place", pa.int32()), ("seed", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for item, text in zip(b.column(0).to_pylist(), b.column(1)):
                words = word_codes(text.as_py())
                codes = window_codes(words, shortest)
                n = len(codes)
                yield batch(schema, (np.full(n, item), np.full(n, len(words), np.int32), np.arange(n, dtype=np.int32), codes.view(np.int64)))

    return items.select("item", "item_text").mapInArrow(run, "item long, words int, place int, seed long")


def telling_places(places: np.ndarray, documents: np.ndarray, words: int, shortest: int, share: float) -> np.ndarray:
    """Which runs of an item of ``words`` words every document that holds a leak of it must share one of.

    ``documents`` counts the documents with the run at each of ``places``. The most
    frequent runs are left out as long as all words in those left out come to less than a leak.
    """
    telling, spared = np.ones(len(places), bool), np.zeros(words, bool)
    left_out = 0
    for k in np.argsort(-documents, kind="stable"):
        run = slice(places[k], places[k] + shortest)
        new = shortest - int(spared[run].sum())
        if left_out + new < share * words:
            spared[run] = True
            left_out += new
            telling[k] = False
    return telling


def _telling_seeds(seeds: DataFrame, picked: DataFrame, shortest: int, share: float) -> DataFrame:
    """``(item, seed)`` that find all leaks; runs that no document has are of no use and go."""
    documents = picked.select(F.explode("seeds").alias("seed")).groupBy("seed").agg(F.count("*").alias("documents"))

    def choose(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("place")
        telling = telling_places(own["place"].to_numpy(), own["documents"].to_numpy(), int(own["words"].iloc[0]), shortest, share)
        return own.loc[telling, ["item", "seed"]].drop_duplicates()

    return seeds.join(documents, "seed").groupBy("item").applyInPandas(choose, "item long, seed long")


def leaks(docs: DataFrame, items: DataFrame, shortest: int = SHORTEST_TILE, share: float = LEAKED_SHARE) -> DataFrame:
    """Documents of ``docs(doc_id, text)`` that hold items of ``items(item_id, text)``.

    One row for each document and item with at least ``share`` of the item's words
    covered: ``(doc_id, item_id, item_words, covered_words, n_tiles, coverage)``;
    clean documents have none. Texts that are null or shorter than ``shortest``
    words match nothing. Repeated rows give one result; different texts under one
    item_id, or under none, are items of their own. Other columns are
    ignored. A filter of fixed size, which lets no seed slip, picks the documents
    that are worth joining.
    """
    spark = docs.sparkSession
    items = items.select(F.col("item_id").cast("long"), F.col("text").alias("item_text")).distinct()
    items = staged(items.withColumn("item", F.monotonically_increasing_id()), "benchmark-items")
    slots = max(1, -(-items.count() // ITEMS_TOGETHER))
    seeds = staged(_seeds(items, shortest), "benchmark-seeds")

    def set_bits(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in frames:
            yield pd.DataFrame({"bit": np.unique(np.concatenate(_seed_bits(pdf["seed"].to_numpy(np.int64).view(np.uint64)))).astype(np.int64)})

    marked = np.zeros(FILTER_BITS, bool)
    for row in seeds.select("seed").mapInPandas(set_bits, "bit long").distinct().toLocalIterator():
        marked[row[0]] = True
    shared = spark.sparkContext.broadcast(np.packbits(marked))
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("seeds", pa.list_(pa.int64()))])

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(shared.value).view(bool)
        for b in batches:
            rows = []
            for doc_id, value in zip(b.column(0).to_pylist(), b.column(1)):
                text = value.as_py()
                codes = window_codes(word_codes(text), shortest)
                low, high = _seed_bits(codes)
                codes = np.unique(codes[bits[low] & bits[high]])
                if len(codes):
                    rows.append((doc_id, text, codes.view(np.int64)))
            if rows:
                yield batch(schema, list(zip(*rows)))

    picked = staged(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pick, "doc_id long, text string, seeds array<long>"), "seeded-documents")
    telling = _telling_seeds(seeds, picked, shortest, share)
    pairs = picked.select("doc_id", F.explode("seeds").alias("seed")).join(telling, "seed").select("doc_id", "item").distinct()
    slot = F.pmod(F.xxhash64("item"), F.lit(slots))
    wanted = pairs.join(items, "item").groupBy("doc_id", slot.alias("slot")).agg(F.collect_list(F.struct("item_id", "item_text")).alias("items")).drop("slot")

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in frames:
            rows = []
            for doc_id, text, candidates in pdf.itertuples(index=False):
                doc = word_codes(text)
                for c in candidates:
                    item = word_codes(c["item_text"])
                    found = tiles(item, doc, shortest)
                    covered = sum(t[2] for t in found)
                    if covered >= share * len(item):
                        rows.append((doc_id, c["item_id"], len(item), covered, len(found), covered / len(item)))
            out = pd.DataFrame(rows, columns=["doc_id", "item_id", "item_words", "covered_words", "n_tiles", "coverage"])
            yield out.assign(item_id=pd.array([r[1] for r in rows], "Int64"))

    found = picked.select("doc_id", "text").join(wanted, "doc_id")
    return found.mapInPandas(compare, "doc_id long, item_id long, item_words int, covered_words int, n_tiles int, coverage double").distinct()


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the corpus, one row for each document and item."""
    return leaks(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))
