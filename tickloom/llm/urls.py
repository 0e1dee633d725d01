"""Allow or block pages by rules and, where none fits, by the words in their address.

Names run together in a host are split into words by a unigram model and the
Viterbi method. A multinomial naive Bayes model, trained on pages that a rule
decides, then scores the words of host and path.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.common import batch, read_corpus, staged

#: Host and start of the path, and the verdict for pages under them.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}

#: Pages with a rule that teach the verdicts, at most.
RULED_PAGES = 20_000
#: No part of a host name between dots is longer, so no word in one is.
LONGEST_WORD = 63

_LETTERS = re.compile(r"[^\W\d_]+|\d+")


def split_url(url: str | None) -> tuple[str, str]:
    """Host and path; both empty without ``://``."""
    if not url or "://" not in url:
        return "", ""
    rest = re.split(r"[?#]", url.split("://", 1)[1], maxsplit=1)[0]
    host, slash, path = rest.partition("/")
    return host.translate({c: c + 32 for c in range(65, 91)}), slash + path


def fitting_rule(host: str, path: str, rules: dict[str, str]) -> str | None:
    """The longest rule that fits; a rule holds for its host and all subdomains."""
    fit = None
    for rule in rules:
        name, slash, start = rule.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith(slash + start) and len(rule) > len(fit or ""):
            fit = rule
    return fit


def split_name(name: str, known: list[tuple[int, int, int]], total: int) -> list[str]:
    """The most likely words of a run of letters under a unigram model.

    ``known`` lists the words that stand in it as (start, length, count), out of
    ``total`` counted words. A letter in none costs more than a word counted once.
    """
    log_total = math.log(total + 1)
    ending = {}
    for start, size, count in known:
        ending.setdefault(start + size, []).append((start, math.log(count) - log_total))
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        choices = [(best[end - 1][0] - log_total - math.log(10), end - 1)]
        best.append(max(choices + [(best[start][0] + log, start) for start, log in ending.get(end, [])]))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def address_words(host_words: list[str], path: str) -> list[str]:
    """Words of host and path; a number counts by its length only."""
    return [f"host:{w}" for w in host_words] + [f"path:{'#' * len(w) if w[0].isdigit() else w.lower()}" for w in _LETTERS.findall(path)]


class VerdictModel:
    """Multinomial naive Bayes over address words."""

    def __init__(self, pages: dict[str, int], words: dict[str, Counter]) -> None:
        self.verdicts = sorted(pages) or ["allow"]
        every = {w for c in words.values() for w in c}
        self._prior = {v: math.log(pages.get(v, 1)) for v in self.verdicts}
        self._totals = {v: math.log(words.get(v, Counter()).total() + len(every) + 1) for v in self.verdicts}
        self._log = {v: {w: math.log(words.get(v, Counter())[w] + 1) for w in every} for v in self.verdicts}

    def allows(self, words: list[str]) -> float:
        """Belief that a page with these words is allowed."""
        log = {v: self._prior[v] + sum(self._log[v].get(w, 0.0) - self._totals[v] for w in words) for v in self.verdicts}
        top = max(log.values())
        return math.exp(log.get("allow", -math.inf) - top) / sum(math.exp(x - top) for x in log.values())


def word_counts(pages: DataFrame) -> DataFrame:
    """``(word, count)`` over the visible text of all pages."""
    visible = F.regexp_replace("html", r"(?s)<(script|style).*?</\1>|<[^>]*>|&\w+;", " ")
    words = pages.select(F.explode(F.regexp_extract_all(F.lower(visible), F.lit(r"(\p{L}{2,})"), F.lit(1))).alias("word"))
    return words.groupBy("word").count()


def host_words(hosts: DataFrame, counts: DataFrame) -> DataFrame:
    """``(host, host_words)``: the words of each name in ``hosts(host)``, whose rows must differ.

    The strings within a name meet the counted words in a join, and each name is
    then split in its own row, so no task needs the whole word list. Numbers
    become as many # as they have digits.
    """
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    runs = hosts.select("host", F.posexplode(F.regexp_extract_all("host", F.lit(r"(\p{L}+|\p{Nd}+)"), F.lit(1))).alias("run", "name"))
    starts = runs.where(r"name rlike '^\\p{L}{2}'").select("host", "run", "name", F.explode(F.expr("sequence(1, length(name) - 1)")).alias("start"))
    ends = F.expr(f"sequence(2, least({LONGEST_WORD}, length(name) - start + 1))")
    pieces = starts.select("host", "run", "name", "start", F.explode(ends).alias("size"))
    pieces = pieces.select("host", "run", "start", "size", F.expr("substring(name, start, size)").alias("word"))
    known = pieces.join(counts, "word").groupBy("host").agg(F.collect_list(F.struct("run", (F.col("start") - 1).alias("start"), "size", "count")).alias("known"))
    names = F.regexp_extract_all("host", F.lit(r"(\p{L}+|\p{Nd}+)"), F.lit(1))
    schema = pa.schema([("host", pa.string()), ("host_words", pa.list_(pa.string()))])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            words = []
            for names, known in zip(b.column(1).to_pylist(), b.column(2).to_pylist()):
                within = {}
                for k in known or []:
                    within.setdefault(k["run"], []).append((k["start"], k["size"], k["count"]))
                words.append([w for run, name in enumerate(names) for w in (split_name(name, within.get(run, []), total) if name[0].isalpha() else ["#" * len(name)])])
            yield batch(schema, (b.column(0), words))

    return hosts.join(known, "host", "left").select("host", names.alias("names"), "known").mapInArrow(split, "host string, host_words array<string>")


def addresses(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """``(page_id, host, path, rule)`` for every row of ``pages(page_id, url)``; a null or malformed url has an empty host and path."""
    schema = pa.schema([("page_id", pa.int64()), *((c, pa.string()) for c in ("host", "path", "rule"))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            parts = [split_url(u.as_py()) for u in b.column(1)]
            yield batch(schema, (b.column(0), [h for h, _ in parts], [p for _, p in parts], [fitting_rule(h, p, rules) for h, p in parts]))

    return pages.select(F.col("page_id").cast("long"), "url").mapInArrow(read, "page_id long, host string, path string, rule string")


def fit_verdicts(found: DataFrame, words: DataFrame, rules: dict[str, str] = RULES, limit: int = RULED_PAGES) -> VerdictModel:
    """Learn from up to ``limit`` rows of ``addresses`` that a rule decides, drawn by a hash of their id."""
    seen, counts = Counter(), {}
    drawn = found.where("rule is not null").orderBy(F.xxhash64("page_id"), "page_id", "host", "path").limit(limit)
    for row in drawn.join(words, "host", "left").toLocalIterator():
        verdict = rules[row["rule"]]
        seen[verdict] += 1
        counts.setdefault(verdict, Counter()).update(address_words(row["host_words"] or [], row["path"]))
    return VerdictModel(seen, counts)


def judged(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """``(page_id, host, path, rule, verdict, allowed)`` for every row of ``pages(page_id, url, html)``.

    ``allowed`` is 1 or 0 under a rule and the model's belief elsewhere. A null or
    malformed url has an empty host and path and is judged by the model's prior;
    where no page has a rule, all are allowed. Repeated rows stay repeated;
    other columns are ignored.
    """
    found = staged(addresses(pages, rules), "page-addresses")
    words = staged(host_words(found.select("host").distinct(), staged(word_counts(pages), "page-words")), "host-words")
    shared = pages.sparkSession.sparkContext.broadcast(fit_verdicts(found, words, rules))
    schema = pa.schema([("page_id", pa.int64()), *((c, pa.string()) for c in ("host", "path", "rule", "verdict")), ("allowed", pa.float64())])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            allowed = []
            for path, rule, names in zip(*(b.column(k).to_pylist() for k in (2, 3, 4))):
                allowed.append(float(rules[rule] == "allow") if rule else shared.value.allows(address_words(names or [], path)))
            yield batch(schema, (*b.columns[:4], ["allow" if a >= 0.5 else "block" for a in allowed], allowed))

    return found.join(words, "host", "left").select("page_id", "host", "path", "rule", "host_words").mapInArrow(
        judge, "page_id long, host string, path string, rule string, verdict string, allowed double"
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the address of every page."""
    return judged(read_corpus(spark, data_dir, "pages"))
