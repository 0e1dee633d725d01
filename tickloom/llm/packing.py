"""Packing documents into token sequences of a fixed length.

Every document becomes pieces of at most one sequence; the pieces are dealt to
groups of a few thousand, and each group is packed by best fit and then improved
by local search: moves and exchanges between sequences with room that make full
ones fuller, until some run empty.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.common import batch, read_corpus, staged
from tickloom.llm.tokens import encoder, tokenizer_path

SEQUENCE_TOKENS = 2_048
END_ID = 0
#: Pieces packed together; what a group wastes is less than one sequence.
GROUP_SIZE = 4_096

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def pieces(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Pieces of every row of ``docs(doc_id, text)`` with place, length and checksum of their ids.

    A document is its text's ids and an end id; a null text is an empty one. A
    document of up to ``capacity`` ids is one piece; a longer one is cut so that
    every piece but the first is full.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(vocabulary, keeps_blanks=True)
        for b in batches:
            rows = []
            for doc_id, text in zip(b.column(0).to_pylist(), b.column(1)):
                ids = words.ids(text.as_py() or "") + end
                total = len(ids) // 4
                cuts = [0, *range(total % capacity or capacity, total + 1, capacity)]
                rows += [(doc_id, k, i, j - i, zlib.crc32(ids[4 * i : 4 * j])) for k, (i, j) in enumerate(zip(cuts, cuts[1:]))]
            yield batch(schema, list(zip(*rows)) or [[]] * 5)

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(run, PIECES)


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of piece numbers: longest first, each into the fullest bin that has room."""
    bins: list[list[int]] = []
    room: list[tuple[int, int]] = []
    for k in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[k])
        at = bisect_left(room, (size, -1))
        if at < len(room):
            left, b = room.pop(at)
            bins[b].append(k)
        else:
            left, b = capacity, len(bins)
            bins.append([k])
        if left > size:
            insort(room, (left - size, b))
    return bins


def _offers(members: list[int], lengths: np.ndarray) -> tuple[np.ndarray, list[tuple[int, ...]]]:
    """Ones and twos of a bin's pieces, one for each different total."""
    first: dict[int, int] = {}
    twice: dict[int, int] = {}
    for k in members:
        size = int(lengths[k])
        if size in first:
            twice.setdefault(size, k)
        else:
            first[size] = k
    found = {size: (k,) for size, k in first.items()}
    for a, b in combinations(first.values(), 2):
        found.setdefault(int(lengths[a] + lengths[b]), (a, b))
    for size, k in twice.items():
        found.setdefault(2 * size, (first[size], k))
    return np.array(list(found), np.int64), list(found.values())


def improve(bins: list[list[int]], lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Local search between bins with room, starting from the emptiest.

    One or two pieces of a bin move to another one, or are exchanged there for one
    shorter piece. Each step takes the largest gain in the sum of squared
    fills, which can only grow, so the search ends; emptied bins are dropped. It
    also ends once no packing could need fewer bins.
    """
    fill = np.array([int(lengths[b].sum()) for b in bins], np.int64)
    total = int(lengths.sum())
    full = [b for b, f in zip(bins, fill) if f == capacity]
    open_bins = [list(b) for b, f in zip(bins, fill) if f < capacity]
    fill = fill[fill < capacity]
    owner = np.repeat(np.arange(len(open_bins)), [len(b) for b in open_bins])
    piece = np.array([k for b in open_bins for k in b], np.int64)
    # an empty place in every bin stands for "exchange for nothing", which is a move
    owner, piece = np.concatenate([owner, np.arange(len(open_bins))]), np.concatenate([piece, np.full(len(open_bins), -1)])
    size = np.where(piece >= 0, lengths[piece], 0)
    place = {int(k): i for i, k in enumerate(piece) if k >= 0}
    least = -(-total // capacity)
    changed = True
    while changed:
        changed = False
        for b in np.argsort(fill, kind="stable").tolist():
            while fill[b] and len(full) + int((fill > 0).sum()) > least:
                sums, offers = _offers(open_bins[b], lengths)
                gain_best = (0, -1, -1)
                for o, x in enumerate(sums.tolist()):
                    shift = x - size
                    gain = shift * (fill[owner] - fill[b] + shift)
                    gain[(shift <= 0) | (fill[owner] + shift > capacity) | (owner == b) | (fill[owner] == 0)] = 0
                    at = int(gain.argmax())
                    gain_best = max(gain_best, (int(gain[at]), o, at))
                gain, o, at = gain_best
                if gain <= 0:
                    break
                c, back = int(owner[at]), int(piece[at])
                for k in offers[o]:
                    open_bins[b].remove(k)
                    open_bins[c].append(k)
                    owner[place[k]] = c
                if back >= 0:
                    open_bins[c].remove(back)
                    open_bins[b].append(back)
                    owner[at] = b
                shift = int(sums[o] - size[at])
                fill[b] -= shift
                fill[c] += shift
                changed = True
    return full + [b for b in open_bins if b]


def pack(parts: DataFrame, groups: int, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row of ``parts`` (as from :func:`pieces`).

    Pieces of a sequence lie end to end from offset 0. The groups are formed by a
    hash of document and piece, so none grows with a key that is frequent.
    """

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["doc_id", "piece"], kind="stable", ignore_index=True)
        lengths = pdf["length"].to_numpy(np.int64)
        bins = improve(best_fit(lengths, capacity), lengths, capacity)
        sequence, offset = np.empty(len(pdf), np.int64), np.empty(len(pdf), np.int64)
        for n, members in enumerate(bins):
            sequence[members] = int(pdf["bucket"].iloc[0]) * GROUP_SIZE**2 + n
            offset[members] = np.cumsum(lengths[members]) - lengths[members]
        return pdf.drop(columns="bucket").assign(sequence_id=sequence, offset=offset)

    dealt = parts.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(max(1, groups))))
    return dealt.groupBy("bucket").applyInPandas(run, PIECES + ", sequence_id long, offset long")


def packed_documents(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Cut and pack all of ``docs(doc_id, text)``; see :func:`pieces` and :func:`pack`.

    Repeated rows are packed as often as they occur; other columns are ignored;
    an empty table gives an empty result.
    """
    parts = staged(pieces(docs, vocabulary, capacity, end_id), "pieces")
    return pack(parts, -(-parts.count() // GROUP_SIZE), capacity)


def packed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens of the byte-level vocabulary."""
    return packed_documents(read_corpus(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
