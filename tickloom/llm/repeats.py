"""Removing passages that repeat an earlier part of a corpus, byte for byte.

A byte goes if some string of 100 bytes around it also starts earlier in the
corpus. Candidates come from seeds: every such string has a least-hashed run of 32
bytes, and equal strings have the same one at the same place, so only stretches
of text around equal seeds can repeat. Stretches that are equal as a whole
are counted once. Where stretches differ but share a seed, a suffix array over
their collection tells which of their strings are equal: it is built column by
column, adding one symbol of every stretch in each round to the collection's
Burrows-Wheeler transform and to the common prefixes of neighbouring suffixes.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.llm.common import batch, read_corpus, staged, with_row_ids

SHORTEST = 100
SEED = 32
#: Bytes hashed at once, and stretches that one suffix array covers.
CHUNK = 1 << 18
COLLECTION = 512

_PLACE = np.uint64((1 << 31) - 1)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of runs of symbols from those of their halves."""
    h = (left ^ left >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15) + right
    return (h ^ h >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)


def stretches(units: list[bytes]) -> tuple[np.ndarray, ...]:
    """``(unit, start, width, at, seed, whole)`` arrays for all strings of 100 bytes in ``units``.

    A stretch is a run of neighbouring strings with the same seed: it begins at
    byte ``start`` and holds ``width + 1`` strings, its seed begins ``at`` bytes
    later, and ``whole`` is its hash.
    """
    sizes = np.array([len(u) for u in units])
    ends = np.cumsum(sizes)
    h = np.frombuffer(b"".join(units), np.uint8).astype(np.uint64) + np.uint64(1)
    for step in (1, 2, 4, 8, 16):
        h = _joined(h[:-step], h[step:])
    seeds, h64 = h, _joined(h[:-SEED], h[SEED:])
    least = (seeds & ~_PLACE) | np.arange(len(seeds), dtype=np.uint64)
    for step in (1, 2, 4, 8, 16, 32):
        least = np.minimum(least[:-step], least[step:])
    least = np.minimum(least[:-5], least[5:])  # over the 69 seeds in 100 bytes
    starts = np.flatnonzero(np.arange(len(least)) + SHORTEST <= np.repeat(ends, sizes)[: len(least)])
    place = (least[starts] & _PLACE).astype(np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = (np.diff(place) != 0) | (np.diff(starts) != 1)
    at = np.flatnonzero(new)
    first, last = starts[at], starts[np.append(at[1:], len(starts)) - 1] if len(at) else starts
    whole = _joined(_joined(h64[first], h64[np.minimum(first + 52, last + 36)]), h64[last + 36] + (last - first).astype(np.uint64))
    unit = np.searchsorted(ends, first, side="right")
    return unit, first - (ends - sizes)[unit], last - first, place[at] - first, seeds[place[at]], whole


def _shared_prefixes(shared: np.ndarray, before: np.ndarray, order: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Prefix that the suffixes begun by the symbols at ``order[at]`` share with the ones above them.

    It is one symbol and the least prefix shared between the two places, where the
    same symbol stands next; the spans to look through are therefore short.
    """
    out = np.zeros(len(at), np.int64)
    low, high = order[np.maximum(at - 1, 0)], order[at]
    same = np.flatnonzero((at > 0) & (before[low] == before[high]))
    if len(same):
        spans = np.stack([low[same] + 1, high[same] + 1], axis=1).ravel()
        out[same] = 1 + np.minimum.reduceat(np.append(shared, shared[:1]), spans)[::2].astype(np.int64)
    return out


def repeated_strings(texts: list[bytes], shortest: int = SHORTEST) -> tuple[np.ndarray, np.ndarray]:
    """``(text, start)`` of every string of ``shortest`` bytes that an earlier text, or place in the same one, has too.

    Texts may have up to 255 bytes. Builds the collection's transform from the
    texts' ends: a round takes the symbol before each suffix added last and puts
    the suffix it begins where the transform's own order says.
    """
    n = len(texts)
    lengths = np.array([len(t) for t in texts])
    symbols = np.zeros((n, int(lengths.max(initial=0)) + 1), np.uint16)
    for k, t in enumerate(texts):
        symbols[k, : len(t)] = np.frombuffer(t, np.uint8)[::-1].astype(np.uint16) + 1
    codes, dense = np.unique(symbols, return_inverse=True)
    symbols = dense.reshape(symbols.shape).astype(np.uint8 if len(codes) < 256 else np.uint16)
    # suffixes in order; a number holds text, length, shared prefix with the one above and the symbol before it
    entries = np.arange(n, dtype=np.int64) << 32 | symbols[:, 0]
    latest = np.arange(n)
    for length in range(1, symbols.shape[1]):
        before = (entries & 0xFFFF).astype(symbols.dtype)
        order = np.argsort(before, kind="stable")[len(before) - np.count_nonzero(before) :]  # complete texts have no symbol left
        rank = np.full(len(before), -1)
        rank[order] = np.arange(len(order))
        fresh = np.sort(rank[latest])
        fresh = fresh[np.searchsorted(fresh, 0) :]
        if not len(fresh):
            break
        below = fresh[fresh + 1 < len(order)] + 1
        shared = _shared_prefixes((entries >> 16 & 0xFF).astype(np.uint8), before, order, np.concatenate([fresh, below]))
        owners = entries[order[fresh]] >> 32
        latest = n + fresh
        old = np.ones(len(entries) + len(fresh), bool)
        old[latest] = False
        grown = np.empty(len(old), np.int64)
        grown[old] = entries
        grown[latest] = owners << 32 | length << 24 | shared[: len(fresh)] << 16 | symbols[owners, length]
        grown[n + below] = grown[n + below] & ~0xFF0000 | shared[len(fresh) :] << 16
        entries = grown
    shared, size = entries >> 16 & 0xFF, entries >> 24 & 0xFF
    group = np.cumsum(shared < shortest)
    long = np.flatnonzero(size >= shortest)
    group, text = group[long], entries[long] >> 32
    start = lengths[text] - size[long]
    by = np.lexsort((start, text, group))
    later = by[1:][np.diff(group[by]) == 0]
    return text[later], start[later]


def _sharing(said: list[bytes], at: list[int], parts: int = 6) -> np.ndarray:
    """Which stretches can share a string of 100 bytes with another one.

    Such a string reaches some way before the seed and the rest of its length beyond
    it. For each range of that way, two stretches with the same string agree at
    least from the range's low end to what its high end leaves after the seed.
    """
    edges = np.linspace(0, SHORTEST - SEED + 1, parts + 1).astype(int).tolist()
    found = np.zeros(len(said), bool)
    for low, high in zip(edges, edges[1:]):
        after = SHORTEST - high + 1
        around = [t[a - low : a + after] if low <= a <= len(t) - after else None for t, a in zip(said, at)]
        often = Counter(around)
        found |= np.array([x is not None and often[x] > 1 for x in around], bool)
    return found


def _runs(places: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and last of each run of neighbouring numbers."""
    for run in np.split(places, np.flatnonzero(np.diff(places) != 1) + 1) if len(places) else ():
        yield int(run[0]), int(run[-1])


def _copies(row_id: np.ndarray, start: np.ndarray, seed: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Rows whose whole stretch also stands in an earlier row of the same batch."""
    key = seed * np.uint64(0x9E3779B97F4A7C15) ^ whole
    by = np.argsort(key, kind="stable")
    same = key[by][1:] == key[by][:-1]
    rows = by[np.append(same, False) | np.append(False, same)]
    rows = rows[np.lexsort((start[rows], row_id[rows], whole[rows], seed[rows]))]
    return rows[1:][(seed[rows][1:] == seed[rows][:-1]) & (whole[rows][1:] == whole[rows][:-1])]


def _stretch_table(docs: DataFrame) -> DataFrame:
    """All stretches of ``docs``; those known to be copies have no ``whole`` and a seed of their own.

    A batch tells its copies itself, so that a passage that very many documents
    share does not bring all its places to the task that compares its seed.
    """
    fields = [("row_id", pa.int64()), ("start", pa.int32()), ("width", pa.int16()), ("at", pa.int16()), ("seed", pa.int64()), ("whole", pa.int64())]
    schema = pa.schema(fields)

    def found(units: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, ...]:
        unit, start, *rest = stretches([u[2] for u in units])
        return np.array([u[0] for u in units])[unit], np.array([u[1] for u in units])[unit] + start, *rest

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            parts, waiting, size = [], [], 0
            for row_id, text in zip(b.column(0).to_pylist(), b.column(1)):
                data = (text.as_py() or "").encode()
                for base in range(0, len(data) - SHORTEST + 1, CHUNK):
                    waiting.append((row_id, base, data[base : base + CHUNK + SHORTEST - 1]))
                    size += len(waiting[-1][2])
                    if size >= CHUNK:
                        parts.append(found(waiting))
                        waiting, size = [], 0
            if waiting:
                parts.append(found(waiting))
            if parts:
                row_id, start, width, at, seed, whole = map(np.concatenate, zip(*parts))
                copies = _copies(row_id, start, seed, whole)
                seed[copies] = _joined(row_id[copies].astype(np.uint64), start[copies].astype(np.uint64))
                missing = np.zeros(len(whole), bool)
                missing[copies] = True
                yield batch(schema, (row_id, start.astype(np.int32), width.astype(np.int16), at.astype(np.int16), seed.view(np.int64), pa.array(whole.view(np.int64), mask=missing)))

    return docs.mapInArrow(run, "row_id long, start int, width short, at short, seed long, whole long")


def _packed(docs: DataFrame) -> DataFrame:
    """Texts compressed for the shuffle."""
    schema = pa.schema([("row_id", pa.int64()), ("packed", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3)
        for b in batches:
            yield batch(schema, (b.column(0), [packer.compress((t.as_py() or "").encode()) for t in b.column(1)]))

    return docs.mapInArrow(run, "row_id long, packed binary")


def _settled(strings: list[tuple[bytes, int, int]]) -> list[tuple[int, int, int, bytes | None]]:
    """``(row_id, first, last, digest)`` from ``(digest, row_id, start)``: one row for each different string.

    The others repeat it, whatever the rest of the corpus holds; they come as runs
    of places without a digest.
    """
    strings.sort()
    again = [False, *(x[0] == y[0] for x, y in zip(strings, strings[1:]))]
    runs: list[list[int]] = []
    for row_id, start in sorted(x[1:] for x, known in zip(strings, again) if known):
        if runs and runs[-1][0] == row_id and runs[-1][2] == start - 1:
            runs[-1][2] = start
        else:
            runs.append([row_id, start, start])
    return [(row_id, start, start, digest) for (digest, row_id, start), known in zip(strings, again) if not known] + [(*r, None) for r in runs]


def _surroundings(packed: DataFrame, wanted: DataFrame) -> DataFrame:
    """The text of the stretches in ``wanted``, or, for those with a frequent seed, their strings of 100 bytes.

    Strings come as a digest of each different one and as runs of places that
    repeat it; they are settled within blocks of them before any shuffle.
    """
    schema = pa.schema([("row_id", pa.int64()), ("first", pa.int32()), ("last", pa.int32()), ("at", pa.int16()), ("seed", pa.int64()), ("said", pa.binary()), ("digest", pa.binary())])

    def settled(strings: list[tuple[bytes, int, int]]) -> pa.RecordBatch:
        row_id, first, last, digest = zip(*_settled(strings))
        none = [None] * len(row_id)
        return batch(schema, (row_id, first, last, none, none, none, digest))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker, strings = zstandard.ZstdDecompressor(), []
        for b in batches:
            for row_id, data, found in zip(b.column(0).to_pylist(), b.column(1), b.column(2)):
                text, whole = unpacker.decompress(data.as_py()), []
                for p in found.as_py():
                    first, last = p["start"], p["start"] + p["width"]
                    if p["frequent"]:
                        strings += [(hashlib.blake2b(text[k : k + SHORTEST], digest_size=16).digest(), row_id, k) for k in range(first, last + 1)]
                    else:
                        whole.append((row_id, first, last, p["at"], p["seed"], text[first : last + SHORTEST], None))
                    if len(strings) >= CHUNK:
                        yield settled(strings)
                        strings = []
                if whole:
                    yield batch(schema, list(zip(*whole)))
        if strings:
            yield settled(strings)

    places = wanted.groupBy("row_id").agg(F.collect_list(F.struct("start", "width", "at", "seed", "frequent")).alias("places"))
    return packed.join(places, "row_id").mapInArrow(run, "row_id long, first int, last int, at short, seed long, said binary, digest binary")


def repeated_places(docs: DataFrame, packed: DataFrame) -> DataFrame:
    """``(row_id, first, last)``: runs of places where a string of 100 bytes starts that also starts earlier."""
    same_seed = Window.partitionBy("seed").orderBy("whole", "row_id", "start")
    everywhere = same_seed.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    marked = _stretch_table(docs).withColumns({
        "copy": F.col("whole").isNull() | F.coalesce(F.col("whole") == F.lag("whole").over(same_seed), F.lit(False)),
        "varied": F.coalesce(F.first("whole").over(everywhere) != F.last("whole").over(everywhere), F.lit(False)),
    })
    marked = staged(marked.where("copy or varied").drop("whole"), "stretches")
    copies = marked.where("copy").select("row_id", F.col("start").alias("first"), (F.col("start") + F.col("width")).alias("last"))

    varied = marked.where("varied and not copy").select("row_id", "start", "width", "at", "seed")
    frequent = staged(varied.groupBy("seed").count().where(F.col("count") > COLLECTION).select("seed"), "frequent-seeds")
    wanted = varied.join(frequent.withColumn("frequent", F.lit(True)), "seed", "left").fillna(False, "frequent")
    around = staged(_surroundings(packed, wanted), "surroundings")
    said = around.where("said is not null").select("row_id", F.col("first").alias("start"), "at", "seed", "said")
    groups = max(1, said.count() // COLLECTION)

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf[_sharing(pdf["said"].tolist(), pdf["at"].tolist())].sort_values(["row_id", "start"], ignore_index=True)
        text, start = repeated_strings(pdf["said"].tolist())
        row_id, base, out = pdf["row_id"].to_numpy(), pdf["start"].to_numpy(np.int64), []
        by = np.lexsort((start, text))
        text, start = text[by], start[by]
        for part in np.split(np.arange(len(text)), np.flatnonzero(np.diff(text)) + 1) if len(text) else ():
            k = text[part[0]]
            out += [(row_id[k], base[k] + a, base[k] + b) for a, b in _runs(start[part])]
        return pd.DataFrame(out, columns=["row_id", "first", "last"])

    dealt = said.withColumn("bucket", F.pmod(F.xxhash64("seed"), F.lit(groups))).groupBy("bucket")
    compared = dealt.applyInPandas(compare, "row_id long, first int, last int")

    # a seed with very many different surroundings is split into its single strings
    strings = around.where("said is null").select("row_id", "first", "last", "digest")
    known = strings.where("digest is null").select("row_id", "first", "last")
    place = F.struct("row_id", "first")
    earliest = strings.where("digest is not null").groupBy("digest").agg(F.min(place).alias("earliest"), F.count("*").alias("n")).where("n > 1")
    split = strings.join(earliest, "digest").where(place != F.col("earliest")).select("row_id", "first", "last")
    return copies.union(compared).union(known).union(split)


def kept_texts(rows: DataFrame, with_text: bool = True) -> DataFrame:
    """What ``without_repeats`` tells of ``rows(row_id, text)``, whose row ids are stored and unique, under their row_id."""
    rows = rows.select("row_id", "text")
    packed = _packed(rows)
    removed = repeated_places(rows, packed).groupBy("row_id").agg(F.collect_list(F.struct("first", "last")).alias("places"))
    fields = [("row_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())]
    schema = pa.schema(fields + [("kept", pa.string())] * with_text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor()
        for b in batches:
            rows = []
            for row_id, data, places in zip(b.column(0).to_pylist(), b.column(1), b.column(2)):
                text, spans = unpacker.decompress(data.as_py()), []
                for p in sorted(places.as_py() or [], key=lambda p: p["first"]):
                    if spans and p["first"] <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], p["last"] + SHORTEST)
                    else:
                        spans.append([p["first"], p["last"] + SHORTEST])
                edges = [0, *(e for s in spans for e in s), len(text)]
                kept = b"".join(text[i:j] for i, j in zip(edges[::2], edges[1::2]))
                rows.append((row_id, len(text), len(text) - len(kept), len(spans), hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore"))[: len(schema)])
            yield batch(schema, list(zip(*rows)) or [[]] * len(schema))

    result = "row_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept string" * with_text
    return packed.join(removed, "row_id", "left").mapInArrow(run, result)


def without_repeats(docs: DataFrame, with_text: bool = True) -> DataFrame:
    """Every row of ``docs(doc_id, text)`` with repeated passages taken out.

    Returns ``(doc_id, n_bytes, n_removed, n_spans, kept_sha256)`` and, if asked for,
    ``kept``, the remaining text; a character that a cut splits is left out there.
    Strings are compared as UTF-8 within documents, and the earliest place, by
    doc_id and then position, keeps its bytes. A null text is an empty one. Rows with
    the same doc_id are documents of their own; other columns are ignored.
    """
    rows = with_row_ids(docs.select(F.col("doc_id").cast("long"), F.col("text")))
    return rows.select("row_id", "doc_id").join(kept_texts(rows, with_text), "row_id").drop("row_id")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once repeated passages are gone."""
    return without_repeats(read_corpus(spark, data_dir, "documents"), with_text=False)
