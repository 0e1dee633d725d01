"""Language identification by known words, backing off to ever shorter letter groups.

A word seen in training scores by its log frequency in each language. Any other
word scores by its letter groups: at each place the longest known group of four
letters or fewer counts.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.llm.common import batch, read_corpus

UNKNOWN = "und"
LONGEST_GROUP = 4
#: Labelled documents of a language the model learns from, at most, and the words it remembers.
DOCUMENTS_PER_LANGUAGE = 300
REMEMBERED_WORDS = 1_000_000

_LETTERS = re.compile(r"[^\W\d_]+")


def _groups(word: str) -> Iterator[list[str]]:
    """At each place of a word between blanks, its letter groups from the longest down."""
    shown = f" {word} "
    for k in range(len(shown)):
        yield [shown[k : k + n] for n in range(min(LONGEST_GROUP, len(shown) - k), 0, -1)]


class LanguageModel:
    """Log frequencies of words and letter groups in each learnt language."""

    def __init__(self, counts: dict[str, Counter]) -> None:
        self.languages = sorted(counts)
        groups: dict[str, Counter] = defaultdict(Counter)
        for lang, words in counts.items():
            for word, n in words.items():
                for found in _groups(word):
                    for g in found:
                        groups[lang][g] += n
        seen = Counter(w for words in counts.values() for w, n in words.items() for _ in range(min(n, 2)))
        self._words, self._word_logs = self._logs(counts, {w for w, n in seen.items() if n > 1})
        self._groups, self._group_logs = self._logs(groups, {g for c in groups.values() for g in c})
        self._scores: dict[str, int] = {}
        self._table = np.zeros((1_024, len(self.languages)), np.float32)

    def _logs(self, counts: dict[str, Counter], keys: set[str]) -> tuple[dict[str, int], np.ndarray]:
        """The row of each key, and its log frequencies in all languages."""
        totals = np.array([counts[c].total() for c in self.languages], float) + len(keys)
        order = sorted(keys)
        table = np.array([[counts[c].get(k, 0) for k in order] for c in self.languages], float).reshape(len(self.languages), len(order)).T
        return {k: i for i, k in enumerate(order)}, np.log((table + 0.5) / totals).astype(np.float32)

    def _group_rows(self, word: str) -> list[int]:
        """Row of the longest known letter group at each place of a word."""
        shown, known, rows = f" {word} ", self._groups, []
        for k in range(len(shown)):
            for n in range(LONGEST_GROUP, 0, -1):
                if (row := known.get(shown[k : k + n])) is not None:
                    rows.append(row)
                    break
        return rows or [-1]

    def _learn(self, words: list[str]) -> None:
        """Score words that have not come up yet."""
        first, n = len(self._scores), len(words)
        while first + n > len(self._table):
            self._table = np.concatenate([self._table, np.zeros_like(self._table)])
        rows = [[self._words[w]] if w in self._words else self._group_rows(w) for w in words]
        sizes = np.array([len(r) for r in rows])
        flat = np.array([x for r in rows for x in r])
        known = np.repeat([w in self._words for w in words], sizes)
        logs = np.zeros((len(flat), len(self.languages)), np.float32)
        logs[known] = self._word_logs[flat[known]]
        logs[~known] = np.where(flat[~known, None] >= 0, self._group_logs[flat[~known]], 0)
        self._table[first : first + n] = np.add.reduceat(logs, np.cumsum(sizes) - sizes) / sizes[:, None]
        self._scores.update(zip(words, range(first, first + n)))

    def _rows(self, words: list[str]) -> list[int]:
        if len(self._scores) > REMEMBERED_WORDS:
            self._scores.clear()
        if new := list(set(words).difference(self._scores)):
            self._learn(new)
        return list(map(self._scores.__getitem__, words))

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and its share of belief, judged on the mean word; ``und`` without any letter."""
        words = _LETTERS.findall((text or "").lower())
        if not self.languages or not any(c.isalpha() for w in words for c in w):
            return UNKNOWN, 0.0
        rows = self._rows(words)
        mean = self._table[rows].mean(axis=0, dtype=np.float64)
        share = np.exp(mean - mean.max())
        best = int(share.argmax())
        return self.languages[best], float(share[best] / share.sum())


def fit(labelled: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``labelled(doc_id, text, lang)``: up to ``per_language`` documents of each language.

    The documents are drawn by a hash of their id, so that a rerun learns the
    same. Null texts and null languages teach nothing; without any labelled text,
    the model calls everything ``und``.
    """
    drawn = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    known = labelled.where("text is not null and lang is not null")
    ids = known.select("doc_id", "lang").withColumn("place", F.row_number().over(drawn)).where(F.col("place") <= per_language)
    sample = known.join(F.broadcast(ids.select("doc_id")), "doc_id", "left_semi")  # no more than ``per_language`` ids of each language
    words = sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1))).alias("word"))
    counts: dict[str, Counter] = defaultdict(Counter)
    for lang, word, n in words.groupBy("lang", "word").count().toLocalIterator():
        counts[lang][word] = n
    return LanguageModel(dict(counts))


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row of ``docs(doc_id, text)``; nothing but the text is judged."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield batch(schema, (b.column(0), *(list(zip(*(shared.value.predict(t.as_py()) for t in b.column(1)))) or [[], []])))

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(run, "doc_id long, lang_pred string, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, from a model that has not seen the held-out quarter."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = fit(docs.where(~held_out()))
    return predict(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
