"""Licence findings in documents: known phrases, notices and identifier expressions.

One Aho-Corasick automaton finds all phrases in a text's words. Where it meets an
identifier tag, the expression after it is parsed by the shunting-yard method, and
``AND``, ``OR`` and ``WITH`` are evaluated for how freely the text may be used.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.common import batch, read_corpus

#: Phrases whose places are counted, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Further wording that names a licence without one of the phrases above.
NOTICES = {
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "bsd license": "bsd",
    "mozilla public license": "mpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "creative commons attribution": "cc-by",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc0": "cc0",
    "public domain": "public-domain",
    "all rights reserved": "proprietary",
}
TAG = "spdx license identifier"

#: How freely a text under a label may be used, from 0 (not at all) to 1.
FREEDOM = {
    "public-domain": 1.0, "cc0": 1.0, "mit": 1.0, "bsd": 1.0, "isc": 1.0, "apache": 1.0, "cc-by": 0.9, "mpl": 0.7,
    "lgpl": 0.6, "cc-by-sa": 0.6, "gpl": 0.4, "agpl": 0.3, "cc-by-nd": 0.2, "cc-by-nc": 0.1, "proprietary": 0.0,
}
UNSAID = 0.5
#: What an exception to a licence's terms, as in ``GPL-2.0 WITH Classpath-exception-2.0``, adds to its freedom.
EXCEPTION = 0.2

_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
_EXPRESSION = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n]*)", re.IGNORECASE)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9.+:-]+")
_PRIORITY = {"OR": 1, "AND": 2, "WITH": 3}


def label_of(identifier: str) -> str:
    """The label of a licence identifier: its family if known, else the identifier in lower case."""
    name = identifier.lower()
    return next((known for known in sorted(FREEDOM, key=len, reverse=True) if name == known or name.startswith(known + "-")), name)


def postfix(expression: str) -> list[str]:
    """Identifiers and operators in evaluation order; empty if the expression is malformed.

    Stops at text that cannot continue the expression, such as a comment's end.
    """
    out: list[str] = []
    waiting: list[str] = []
    operand_next = True
    for token in _TOKEN.findall(expression):
        word = token.upper()
        if word in _PRIORITY and not operand_next:
            while waiting and waiting[-1] != "(" and _PRIORITY[waiting[-1]] >= _PRIORITY[word]:
                out.append(waiting.pop())
            waiting.append(word)
            operand_next = True
        elif token == "(" and operand_next:
            waiting.append(token)
        elif token == ")" and not operand_next and "(" in waiting:
            while waiting[-1] != "(":
                out.append(waiting.pop())
            waiting.pop()
        elif operand_next and token[0].isalnum() and word not in _PRIORITY:
            out.append(token)
            operand_next = False
        else:
            break
    return [] if operand_next or "(" in waiting else out + waiting[::-1]


def evaluate(expression: str) -> tuple[set[str], float] | None:
    """Labels in an expression and its freedom: the freest choice of ``OR``, the strictest part of ``AND``."""
    stack: list[tuple[set[str], float]] = []
    for token in postfix(expression):
        if token not in _PRIORITY:
            label = label_of(token)
            stack.append(({label}, FREEDOM.get(label, UNSAID)))
            continue
        (right, b), (left, a) = stack.pop(), stack.pop()
        if token == "WITH":
            stack.append((left, min(1.0, a + EXCEPTION)))
        else:
            stack.append((left | right, max(a, b) if token == "OR" else min(a, b)))
    return stack[0] if stack else None


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in {**PHRASES, **NOTICES, TAG: ""}:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan(text: str | None, automaton: ahocorasick.Automaton) -> tuple:
    """``(n_words, n_base, first_word, last_word, base_labels, labels, score)`` of one text."""
    words = (text or "").encode().translate(_WORDS).split()
    shown = f" {b' '.join(words).decode()} "
    starts, base, labels, freedom = [], set(), set(), []
    tagged, at, blanks = False, 0, 0
    for end, phrase in automaton.iter(shown):
        if phrase in PHRASES:
            blanks, at = blanks + shown.count(" ", at, end), end  # counted on from the match before
            starts.append(blanks - 1 - phrase.count(" "))
            base.add(PHRASES[phrase])
        elif phrase == TAG:
            tagged = True
        else:
            labels.add(NOTICES[phrase])
    labels |= base
    freedom = [FREEDOM[x] for x in labels]
    for expression in _EXPRESSION.findall(text) if tagged else ():
        if value := evaluate(expression):
            labels |= value[0]
            freedom.append(value[1])
    return len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)), ",".join(sorted(labels)), min(freedom, default=UNSAID)


def licence_findings(docs: DataFrame) -> DataFrame:
    """One row for every row of ``docs(doc_id, text)``: counted phrases, labels and freedom of use.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    lower-cased. ``n_base`` counts all places of the base phrases and ``first_word``
    and ``last_word`` are the outermost ones. ``score`` is the strictest finding's
    freedom, 0.5 if a text says nothing. A null text is an empty one; repeated
    rows stay repeated; other columns are ignored.
    """
    names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    kinds = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.float64()]
    schema = pa.schema(list(zip(names, kinds)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton()
        for b in batches:
            yield batch(schema, (b.column(0), *(list(zip(*(scan(t.as_py(), automaton) for t in b.column(1)))) or [[]] * 7)))

    result = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(run, result)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence findings of every document."""
    return licence_findings(read_corpus(spark, data_dir, "documents"))
