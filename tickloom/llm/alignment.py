"""Aligning the tokens of two vocabularies over a corpus.

Where tokens of both vocabularies end at the same byte, a text is cut; the tokens
between two cuts form a group, and every token of one vocabulary in it is linked
to every one of the other. Most groups hold one token of each, with the same
bytes, so a map made once from the vocabularies names the partner, and a vector
as long as the vocabulary counts them. Only the links of other groups are counted
by key.
"""

from __future__ import annotations

import hashlib
import os
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.common import batch, read_corpus, staged
from tickloom.llm.tokens import OTHER_SPACE, SHOWN_BYTES, tokenizer_path

#: Characters aligned at once; the links of so much text are counted before they leave a task.
CHUNK = 1 << 23
#: Words a worker remembers before it starts afresh.
REMEMBERED_WORDS = 250_000

#: Words encoded at once, and links of a group from which repeated tokens are counted before they are paired.
BATCH, WIDE = 20_000, 1_000

_SPACE = "▁"
_BYTE_OF = {shown: b for b, shown in SHOWN_BYTES.items()}

def byte_level_bytes(token: str) -> bytes:
    """The bytes that a token of a byte-level vocabulary stands for."""
    return bytes(_BYTE_OF.get(c, ord(c) & 0xFF) for c in token)


def piece_bytes(piece: str) -> bytes:
    """The bytes that a sentence piece stands for."""
    if len(piece) == 6 and piece.startswith("<0x") and piece.endswith(">"):
        return bytes([int(piece[3:5], 16)])
    return piece.replace(_SPACE, " ").encode()


def _numbered(n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For counts ``n``, the number of each item's owner and its place from 0 among the owner's items."""
    owner = np.repeat(np.arange(len(n)), n)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)


class Aligner:
    """Aligned words of a byte-level vocabulary and a sentence-piece one.

    Neither merges across a blank or a line end, so a text is the sequence of its
    words, each with the blank or line end before it. A text with any other white
    space is a single word. Every different word is aligned once.
    """

    def __init__(self, left_path: str, right_path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._left = Tokenizer.from_file(left_path)
        self._left.encode_special_tokens = True
        self._right = SentencePieceProcessor(model_file=right_path)
        left = [byte_level_bytes(self._left.id_to_token(i)) for i in range(self._left.get_vocab_size())]
        right = [piece_bytes(self._right.id_to_piece(i)) for i in range(self._right.get_piece_size())]
        self._left_bytes, self._right_bytes = left, right
        self._left_sizes, self._right_sizes = np.array(list(map(len, left))), np.array(list(map(len, right)))
        whole = {b: i for i, b in enumerate(right) if not self._right.is_byte(i)}
        singles = {b: i for i, b in enumerate(right) if self._right.is_byte(i)}
        #: for every left id the right id with the same bytes, or -1
        self.identity = np.array([whole.get(b, singles.get(b, -1)) for b in left], np.int64)
        self._pair_shown = np.array([f"{a}|{b}" for a, b in enumerate(self.identity.tolist())], object)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.shown: list[str | None] = []  # a word's groups as text; none where its bytes are not those of its tokens
        self.sizes = array("q")  # left tokens, right tokens, groups and links of every word
        self.pairs = array("q")
        self.times = array("q")
        self.ends = array("q", [0])

    @staticmethod
    def words(text: str) -> list[str]:
        """The words of a text that is neither null nor empty."""
        lines = text.split("\n")
        if text.count(" ") + len(lines) != len(text.split()) or OTHER_SPACE.search(text):
            return [" " + text]
        out = []
        for mark, line in zip([" ", *["\n"] * len(lines)], lines):
            first, *rest = line.split(" ")
            out.append(mark + first)
            out += [" " + w for w in rest]
        return out

    def learn(self, words: Iterable[str]) -> None:
        new = [w for w in words if w not in self.known]
        for k in range(0, len(new), BATCH):
            some = new[k : k + BATCH]
            left = [e.ids for e in self._left.encode_batch_fast(some, add_special_tokens=False)]
            # the model reads a blank before every text; before a line end that blank is not the text's
            right = [ids if w[0] == " " else ids[1:] for w, ids in zip(some, self._right.encode([w[w[0] == " " :] for w in some], num_threads=1))]
            same = [b"".join([self._left_bytes[i] for i in a]) == w.encode() == b"".join([self._right_bytes[i] for i in b]) for w, a, b in zip(some, left, right)]
            self._align([w for w, ok in zip(some, same) if ok], [a for a, ok in zip(left, same) if ok], [b for b, ok in zip(right, same) if ok])
            for w in [w for w, ok in zip(some, same) if not ok]:
                self.known[w] = len(self.shown)
                self.shown.append(None)
                self.sizes.extend((0, 0, 0, 0))
                self.ends.append(len(self.pairs))

    def _align(self, words: list[str], left: list[list[int]], right: list[list[int]]) -> None:
        """Add words whose tokens ``left`` and ``right`` stand for the same bytes."""
        if not words:
            return
        a, b = np.array([i for ids in left for i in ids]), np.array([i for ids in right for i in ids])
        a_ends, b_ends = np.cumsum(self._left_sizes[a]), np.cumsum(self._right_sizes[b])
        met = np.searchsorted(b_ends, a_ends)
        last_a = np.flatnonzero(b_ends[met] == a_ends)  # both have a token's end there
        last_b = met[last_a]
        first_a, first_b = np.append(0, last_a[:-1] + 1), np.append(0, last_b[:-1] + 1)
        n_a, n_b = last_a + 1 - first_a, last_b + 1 - first_b
        word = np.searchsorted(np.cumsum([len(ids) for ids in left]), first_a, side="right")

        alike = (n_a == 1) & (n_b == 1) & (self.identity[a[first_a]] == b[first_b])
        shown = self._pair_shown[a[first_a]]
        for g in np.flatnonzero(~alike).tolist():
            shown[g] = f"{','.join(map(str, a[first_a[g] : last_a[g] + 1].tolist()))}|{','.join(map(str, b[first_b[g] : last_b[g] + 1].tolist()))}"
        edges = np.searchsorted(word, np.arange(len(words) + 1)).tolist()
        shown = shown.tolist()
        first = len(self.shown)
        self.shown += [";".join(shown[i:j]) for i, j in zip(edges, edges[1:])]
        self.known.update(zip(words, range(first, len(self.shown))))

        wide = n_a * n_b > WIDE
        group, k = _numbered(np.where(wide, 0, n_a * n_b))
        pairs = a[first_a[group] + k // n_b[group]] << 16 | b[first_b[group] + k % n_b[group]]
        links, of = [(pairs, np.ones(len(pairs), np.int64))], [word[group]]
        for g in np.flatnonzero(wide):
            (x, x_times), (y, y_times) = (np.unique(ids, return_counts=True) for ids in (a[first_a[g] : last_a[g] + 1], b[first_b[g] : last_b[g] + 1]))
            links.append(((x[:, None] << 16 | y).ravel(), np.outer(x_times, y_times).ravel()))
            of.append(np.full(len(links[-1][0]), word[g]))
        of = np.concatenate(of)
        by = np.argsort(of, kind="stable")
        pairs, times = (np.concatenate(x)[by] for x in zip(*links))
        self.ends.frombytes((len(self.pairs) + np.cumsum(np.bincount(of, minlength=len(words)))).tobytes())
        self.pairs.frombytes(pairs.tobytes())
        self.times.frombytes(times.tobytes())
        n_links = np.zeros(len(words), np.int64)
        np.add.at(n_links, word, n_a * n_b)
        sizes = [list(map(len, left)), list(map(len, right)), np.bincount(word, minlength=len(words)), n_links]
        self.sizes.frombytes(np.stack(sizes, axis=1).astype(np.int64).tobytes())


def document_links(aligner: Aligner, words: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(doc, pair, times)`` arrays, ordered, of the links in documents given as numbers of learnt words."""
    ends = np.array(aligner.ends)
    first, n = ends[words], ends[words + 1] - ends[words]
    at = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
    key = np.repeat(doc, n) << 32 | np.array(aligner.pairs, np.int64)[at]
    times = np.array(aligner.times, np.int64)[at]
    by = np.argsort(key, kind="stable")
    key = key[by]
    new = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, np.int64)
    key, times = key[new], np.add.reduceat(times[by], new) if len(new) else times
    return key >> 32, key & 0xFFFFFFFF, times


_ALIGNED = pa.schema([
    ("chunk", pa.int64()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()),
    ("groups_sha256", pa.string()), ("links", pa.binary()), ("same", pa.list_(pa.int64())), ("pairs", pa.list_(pa.int64())), ("n_docs", pa.list_(pa.int64())),
])
ALIGNED = (
    "chunk long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links binary, same array<long>, pairs array<long>, n_docs array<long>"
)


def _aligned_chunk(aligner: Aligner, chunk: int, doc_ids: list, texts: list) -> pa.RecordBatch:
    """One row per document, and a last one with the chunk's counts.

    ``same`` counts documents by left id for links of equal bytes; ``pairs`` and
    ``n_docs`` count them for all other links.
    """
    split = [aligner.words(t) if t and _SPACE not in t else [] for t in texts]
    if len(aligner.shown) > REMEMBERED_WORDS:
        aligner.forget()
    aligner.learn({w for ws in split for w in ws})
    numbers = [[aligner.known[w] for w in ws] for ws in split]
    shown = [[aligner.shown[k] for k in ks] for ks in numbers]
    numbers = [ks if None not in s else [] for ks, s in zip(numbers, shown)]
    doc = np.repeat(np.arange(len(numbers)), [len(ks) for ks in numbers])
    words = np.array([k for ks in numbers for k in ks], np.int64)
    totals = np.zeros((len(numbers), 4), np.int64)
    np.add.at(totals, doc, np.array(aligner.sizes, np.int64).reshape(-1, 4)[words])
    hashes = [hashlib.sha256(";".join(s).encode()).hexdigest() if ks else "" for ks, s in zip(numbers, shown)]

    of, pair, times = document_links(aligner, words, doc)
    edges = np.searchsorted(of, np.arange(len(numbers) + 1))
    packer = zstandard.ZstdCompressor(level=1)
    links = [packer.compress(pair[i:j].astype("<u4").tobytes() + times[i:j].astype("<i8").tobytes()) for i, j in zip(edges, edges[1:])]
    alike = aligner.identity[pair >> 16] == (pair & 0xFFFF)
    same = np.bincount(pair[alike] >> 16, minlength=len(aligner.identity))
    other, n_docs = np.unique(pair[~alike], return_counts=True)
    none, blank = [None], [None] * len(numbers)
    rows = [[chunk] * len(numbers) + [chunk], doc_ids + none, *([*c, None] for c in totals.T.tolist()), hashes + none, links + none, [*blank, same], [*blank, other], [*blank, n_docs]]
    return batch(_ALIGNED, rows)


def aligned_documents(docs: DataFrame, left_path: str, right_path: str, chunk_size: int = CHUNK) -> DataFrame:
    """Documents with their groups and links, and the counts of every chunk of them; see ``_aligned_chunk``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(left_path, right_path)
        chunk, doc_ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0
        for b in batches:
            for doc_id, text in zip(b.column(0).to_pylist(), b.column(1)):
                doc_ids.append(doc_id)
                texts.append(text.as_py())
                size += len(texts[-1] or "")
                if size >= chunk_size:
                    yield _aligned_chunk(aligner, chunk, doc_ids, texts)
                    chunk, doc_ids, texts, size = chunk + 1, [], [], 0
        if doc_ids:
            yield _aligned_chunk(aligner, chunk, doc_ids, texts)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ALIGNED)


def token_alignment(docs: DataFrame, left_path: str, right_path: str, chunk_size: int = CHUNK) -> DataFrame:
    """How the tokens of two vocabularies correspond in every row of ``docs(doc_id, text)``.

    ``left_path`` names a byte-level vocabulary and ``right_path`` a sentence-piece
    model; both read a text with a blank before it. Returns ``doc_id``; the numbers
    of tokens, groups and links; ``n_best``, the links to a partner that no other
    partner of the same left token beats in the number of documents that have the
    link; ``count_sum``, these numbers summed over all links; and the hash of the
    groups' ids. A text that is null or empty, or that a vocabulary alters, has no
    tokens: zeros and an empty hash. Rows with the same doc_id count as documents of
    their own; other columns are ignored.
    """
    found = staged(aligned_documents(docs, left_path, right_path, chunk_size), "aligned-documents")
    counted = found.where("same is not null")
    pairs = counted.select("chunk", F.explode(F.arrays_zip("pairs", "n_docs")).alias("p")).select("chunk", "p.*")
    totals = staged(pairs.groupBy("pairs").agg(F.sum("n_docs").alias("n")), "link-counts")
    alike = counted.select(F.posexplode("same").alias("a", "n")).where("n > 0").groupBy("a").agg(F.sum("n").alias("n"))
    others = totals.groupBy(F.shiftright("pairs", 16).alias("a")).agg(F.max("n").alias("other"))
    # one row per token of the left vocabulary at most
    by_token = alike.join(others, "a", "full").select("a", F.coalesce("n", F.lit(0)), F.coalesce("other", F.lit(0))).collect()
    size = 1 + max((r[0] for r in by_token), default=0)
    same, best = np.zeros(size, np.int64), np.zeros(size, np.int64)
    for a, n, other in by_token:
        same[a], best[a] = n, max(n, other)

    def counts(docs: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        unpacker = zstandard.ZstdDecompressor()
        raw = [unpacker.decompress(x) for x in docs["links"]]
        n = np.array([len(x) // 12 for x in raw])
        pair = np.concatenate([np.frombuffer(x, "<u4", k) for x, k in zip(raw, n)]).astype(np.int64)
        times = np.concatenate([np.frombuffer(x, "<i8", k, 4 * k) for x, k in zip(raw, n)])
        known = known.sort_values("pairs")
        keys, values = np.append(known["pairs"].to_numpy(np.int64), -1), np.append(known["n"].to_numpy(np.int64), 0)
        at = np.searchsorted(keys[:-1], pair)
        total = np.where(keys[at] == pair, values[at], same[pair >> 16])  # a link that no key counts has equal bytes
        ends = np.cumsum(n)

        def per_document(x: np.ndarray) -> np.ndarray:
            upto = np.append(0, np.cumsum(x))
            return upto[ends] - upto[ends - n]

        return docs.drop(columns=["chunk", "links"]).assign(n_best=per_document(times * (total == best[pair >> 16])), count_sum=per_document(times * total))

    rows = found.where("same is null").drop("same", "pairs", "n_docs").groupBy("chunk")
    known = pairs.join(totals, "pairs").select(F.col("chunk").alias("within"), "pairs", "n").groupBy("within")
    result = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long"
    return rows.cogroup(known).applyInPandas(counts, result)


def aligned_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token correspondence of the 50k byte-level and the 32k sentence-piece vocabulary in every document."""
    return token_alignment(read_corpus(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
