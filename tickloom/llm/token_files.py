"""Token ids of a corpus as entropy-coded files that decode in parallel.

The corpus is stored in document order as frames of a few million ids. A frame
is complete in itself: a table of symbol frequencies that all its blocks share,
the documents' ids and lengths, and blocks coded by a static range asymmetric
numeral system. A block's ids are interleaved over many coder lanes, which
NumPy steps through together. At regular steps a block notes the lanes' states
and the place in its words, so that decoding can begin there, and a checksum of
the ids up to the next such checkpoint. Spark writes the frames as binary rows
of a Parquet table, so its commit protocol covers lost tasks.
"""

from __future__ import annotations

import json
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.llm.common import batch, read_corpus
from tickloom.llm.tokens import encoder, tokenizer_path
from tickloom.streaming.common import scratch_location

END_ID = 2
FRAME_TOKENS = 4_000_000

MAGIC = b"TLTK"
SCALE_BITS = 20
LANES = 2_048
CHECKPOINT_STEPS = 256
BLOCK_STEPS = 1_024
#: Coder states lie from 2^20 up to 2^52, which doubles hold exactly, so that float division is exact.
STATE_BITS = 52
WORD_BITS = 32

FRAMES = "part int, number int, n_tokens long, frame binary"


def frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to a sum of 2^20, at least one for every symbol."""
    scaled = np.maximum(1, counts * (1 << SCALE_BITS) // counts.sum())
    excess = int(scaled.sum()) - (1 << SCALE_BITS)
    for k in np.argsort(-scaled, kind="stable"):
        if excess <= 0:
            scaled[k] -= excess
            break
        take = min(excess, int(scaled[k]) // 2)
        scaled[k] -= take
        excess -= take
    return scaled


def encode_block(symbols: np.ndarray, freq: np.ndarray, ids: np.ndarray) -> tuple[dict, bytes]:
    """Directory entry and data of one block; ``symbols`` index ``freq``, ``ids`` are what they stand for."""
    lanes = int(min(LANES, max(1, len(symbols) // 64)))
    steps = -(-len(symbols) // lanes)
    before = np.cumsum(freq) - freq
    state = np.full(lanes, 1 << SCALE_BITS, np.int64)
    words: list[np.ndarray] = []
    points: list[tuple[int, np.ndarray]] = []
    written = 0
    for step in range(steps - 1, -1, -1):
        s = symbols[step * lanes : (step + 1) * lanes]
        f, x = freq[s], state[: len(s)]
        spill = np.flatnonzero(x >= f << (STATE_BITS - SCALE_BITS))
        out = x[spill].astype("<u4")
        words.append(out)
        written += len(out)
        x[spill] >>= WORD_BITS
        whole = (x / f).astype(np.int64)
        x += whole * ((1 << SCALE_BITS) - f) + before[s]
        if step % CHECKPOINT_STEPS == 0:
            points.append((written, state.copy()))
    points.reverse()
    checks = [zlib.crc32(ids[k * lanes * CHECKPOINT_STEPS : (k + 1) * lanes * CHECKPOINT_STEPS].astype("<u4").tobytes()) for k in range(len(points))]
    data = b"".join([*(p[1].astype("<i8").tobytes() for p in points), *(w.tobytes() for w in reversed(words))])
    return {"tokens": len(symbols), "lanes": lanes, "bytes": len(data), "words": [written - p[0] for p in points], "crc32": checks}, data


def decode_block(entry: dict, data: bytes, freq: np.ndarray, symbol_ids: np.ndarray, first: int = 0, last: int | None = None) -> np.ndarray:
    """Ids between two checkpoints of a block (all of them by default), checked against their checksums."""
    lanes, total = entry["lanes"], entry["tokens"]
    last = len(entry["words"]) if last is None else last
    words = np.frombuffer(data, "<u4", offset=8 * lanes * len(entry["words"]))
    slot_symbol = np.repeat(np.arange(len(freq)), freq)
    before = np.cumsum(freq) - freq
    state = np.frombuffer(data, "<i8", lanes, 8 * lanes * first).astype(np.int64)
    at, out = entry["words"][first], []
    for step in range(first * CHECKPOINT_STEPS, min(last * CHECKPOINT_STEPS, -(-total // lanes))):
        x = state[: total - step * lanes]
        slot = x & ((1 << SCALE_BITS) - 1)
        s = slot_symbol[slot]
        x = freq[s] * (x >> SCALE_BITS) + slot - before[s]
        short = np.flatnonzero(x < 1 << SCALE_BITS)
        x[short] = x[short] << WORD_BITS | words[at : at + len(short)]
        at += len(short)
        state[: len(x)] = x
        out.append(s)
    ids = symbol_ids[np.concatenate(out)].astype("<u4") if out else np.zeros(0, "<u4")
    for k, want in enumerate(entry["crc32"][first:last]):
        if zlib.crc32(ids[k * lanes * CHECKPOINT_STEPS : (k + 1) * lanes * CHECKPOINT_STEPS].tobytes()) != want:
            raise ValueError(f"token block damaged after checkpoint {first + k}")
    return ids


def encode_frame(doc_ids: list[int], lengths: list[int], ids: np.ndarray) -> bytes:
    """A frame of whole documents, given as their ids end to end."""
    counts = np.bincount(ids)
    symbol_ids = np.flatnonzero(counts)
    freq = frequencies(counts[symbol_ids])
    symbols = np.zeros(len(counts), np.int64)
    symbols[symbol_ids] = np.arange(len(symbol_ids))
    symbols = symbols[ids]
    width = LANES * BLOCK_STEPS
    blocks = [encode_block(symbols[k : k + width], freq, ids[k : k + width]) for k in range(0, len(ids), width)]
    tables = [np.array(doc_ids, "<i8"), np.array(lengths, "<i8"), symbol_ids.astype("<u4"), freq.astype("<u4")]
    packed = [zlib.compress(t.tobytes()) for t in tables]
    head = json.dumps({"tables": [len(p) for p in packed], "blocks": [b[0] for b in blocks]}).encode()
    return b"".join([MAGIC, struct.pack("<I", len(head)), head, *packed, *(b[1] for b in blocks)])


class Frame:
    """A stored frame: its documents, and its ids block by block or from any place."""

    def __init__(self, data: bytes) -> None:
        if data[:4] != MAGIC:
            raise ValueError("not a token frame")
        at = 8 + struct.unpack_from("<I", data, 4)[0]
        head = json.loads(data[8:at])
        tables = []
        for size in head["tables"]:
            tables.append(zlib.decompress(data[at : at + size]))
            at += size
        self.doc_ids, self.lengths = np.frombuffer(tables[0], "<i8"), np.frombuffer(tables[1], "<i8")
        self._symbol_ids, self._freq = np.frombuffer(tables[2], "<u4"), np.frombuffer(tables[3], "<u4").astype(np.int64)
        self._blocks = []
        for entry in head["blocks"]:
            self._blocks.append((entry, data[at : at + entry["bytes"]]))
            at += entry["bytes"]

    def ids(self) -> np.ndarray:
        return np.concatenate([decode_block(*b, self._freq, self._symbol_ids) for b in self._blocks])

    def read(self, start: int, length: int) -> np.ndarray:
        """``length`` ids from place ``start``, decoding only the checkpoints around them."""
        found, at = [np.zeros(0, "<u4")], 0
        for entry, data in self._blocks:
            span = entry["lanes"] * CHECKPOINT_STEPS
            a, b = max(start - at, 0), min(start + length - at, entry["tokens"])
            if a < b:
                got = decode_block(entry, data, self._freq, self._symbol_ids, a // span, -(-b // span))
                found.append(got[a - a // span * span : b - a // span * span])
            at += entry["tokens"]
        return np.concatenate(found)


def write_tokens(docs: DataFrame, vocabulary: str, path: str, end_id: int = END_ID, keeps_blanks: bool = False) -> None:
    """Store the token ids of every row of ``docs(doc_id, text)`` in ascending doc_id order.

    Each document ends with ``end_id``; a null text is an empty one. Rows with
    the same doc_id are all kept, ordered by text. Other columns are ignored; an
    empty table gives a table without frames.
    """
    schema = pa.schema([("part", pa.int32()), ("number", pa.int32()), ("n_tokens", pa.int64()), ("frame", pa.binary())])
    end = np.array([end_id], "<u4").tobytes()

    def frame(number: int, rows: list[tuple[int, bytes]]) -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(r[1] for r in rows), "<u4")
        data = encode_frame([r[0] for r in rows], [len(r[1]) // 4 for r in rows], ids)
        return batch(schema, ([TaskContext.get().partitionId()], [number], [len(ids)], [data]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, rows, size, number = encoder(vocabulary, keeps_blanks), [], 0, 0
        for b in batches:
            for doc_id, text in zip(b.column(0).to_pylist(), b.column(1)):
                rows.append((doc_id, words.ids(text.as_py() or "") + end))
                size += len(rows[-1][1]) // 4
                if size >= FRAME_TOKENS:
                    yield frame(number, rows)
                    rows, size, number = [], 0, number + 1
        if rows:
            yield frame(number, rows)

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, FRAMES).write.parquet(path)


def read_token_documents(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every stored document, decoded from its frame.

    ``start`` counts the ids of all documents before it: the totals of the write
    tasks are summed first, then the frames within each task.
    """
    frames = spark.read.schema(FRAMES).parquet(path)
    sizes = frames.select("part", "number", "n_tokens")
    ahead = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    parts = parts.select(F.col("part"), F.coalesce(F.sum("total").over(ahead.orderBy("part")), F.lit(0)).alias("part_start"))
    schema = pa.schema([("part", pa.int32()), ("number", pa.int32()), ("doc_id", pa.int64()), ("in_frame", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for part, number, data in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), b.column(2)):
                f = Frame(data.as_py())
                ids, n = f.ids(), len(f.doc_ids)
                ends = np.cumsum(f.lengths)
                sums = [zlib.crc32(ids[a:e].tobytes()) for a, e in zip((ends - f.lengths).tolist(), ends.tolist())]
                yield batch(schema, ([part] * n, [number] * n, f.doc_ids, ends - f.lengths, f.lengths, sums))

    docs = frames.select("part", "number", "frame").mapInArrow(run, "part int, number int, doc_id long, in_frame long, n_tokens long, ids_crc32 long")
    starts = sizes.join(parts, "part").select("part", "number", (F.col("part_start") + F.coalesce(F.sum("n_tokens").over(ahead.partitionBy("part").orderBy("number")), F.lit(0))).alias("frame_start"))
    return docs.join(starts, ["part", "number"]).select("doc_id", (F.col("frame_start") + F.col("in_frame")).alias("start"), "n_tokens", "ids_crc32")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token frames of the word vocabulary, then read all of them back."""
    path = scratch_location(spark, "tokens")
    write_tokens(read_corpus(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"), path)
    return read_token_documents(spark, path)
