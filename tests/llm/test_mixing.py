"""Mixes of sources against their targets; all documents are made up for the test."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tickloom.llm import mixing


def poured(sizes):
    """Targets by pouring the total out again and again over the sources that are not full."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    target, full, left = dict.fromkeys(names, 0.0), set(), float(sum(sizes.values()))
    while left > 1e-9 and len(full) < len(names):
        open_, portion = [s for s in names if s not in full], left
        total = sum(weight[s] for s in open_)
        for s in open_:
            more = min(portion * weight[s] / total, 3 * sizes[s] - target[s])
            target[s] += more
            left -= more
            if target[s] >= 3 * sizes[s] - 1e-9:
                full.add(s)
    return target


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(8)
    rows = [(k, rng.choice(["a", "b", "c", "é", None, "hot", "hot", "hot", "hot"]), "w " * rng.choice([1, 5, 40, 200]), 9.0) for k in range(12_000)]
    rows += [(20_000, "one", "only document here\n\x0b x", 1.0), (20_001, "void", None, 1.0), (20_001, "void", " \t", 1.0), (20_002, "b", "y " * 9_000, 1.0), (None, "b", "no id", 1.0)]
    return spark.createDataFrame(rows, "doc_id long, source string, text string, target double").repartition(4).cache()


@pytest.mark.parametrize("crowded", [mixing.CROWDED, 3])
def test_sources_come_near_their_targets(docs, crowded, monkeypatch):
    monkeypatch.setattr(mixing, "CROWDED", crowded)
    monkeypatch.setattr(mixing, "PARTS", 1 << 12 if crowded > 3 else 1 << 4)
    monkeypatch.setattr(mixing, "AROUND", 1_000 if crowded > 3 else 50)
    got = mixing.mixed(docs).toPandas()
    text = {(r.doc_id, r.text): len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in docs.collect()}
    assert len(got) == docs.count() and sorted(got["size"]) == sorted(text[r.doc_id, r.text] for r in docs.collect())
    sources = {r.source: r.n for r in docs.groupBy("source").agg(F.sum(mixing.word_count(F.col("text"))).alias("n")).collect()}
    want = poured(sources)
    assert sum(want.values()) == pytest.approx(sum(sources.values()))
    seen = {(r.source_size, round(r.target, 6)) for r in got.itertuples()}
    assert seen == {(sources[s], round(want[s], 6)) for s in sources}
    near = got.groupby("source_size").agg({"taken": "sum", "target": "first"})
    assert (abs(near.taken - near.target) <= (2 if crowded > 3 else 200)).all()
    assert (got.taken <= 3 * got["size"]).all() and (got.taken % got["size"].clip(lower=1) == 0).all()
    again = mixing.mixed(docs.repartition(7)).toPandas()
    assert sorted(again[["size", "taken"]].itertuples(index=False)) == sorted(got[["size", "taken"]].itertuples(index=False))


def test_chances_follow_the_preference(spark):
    docs = spark.range(20_000).selectExpr("id as doc_id", "if(id % 10 < 5, 'a', 'b') as source", "'one two' as text", "id % 2 + 1 as liked")
    got = mixing.mixed(docs, weights=(1, 3), preference=F.col("liked")).join(docs, "doc_id")
    share = {(r.source, r.liked): r.copies for r in got.groupBy("source", "liked").agg(F.avg(F.col("taken") / F.col("size")).alias("copies")).collect()}
    assert share["a", 2] / share["a", 1] == pytest.approx(2, rel=0.1) and share["b", 2] / share["b", 1] == pytest.approx(2, rel=0.1)


def test_no_words_at_all(spark):
    schema = "doc_id long, source string, text string"
    assert mixing.mixed(spark.createDataFrame([], schema)).count() == 0
    assert [(r.size, r.target, r.taken) for r in mixing.mixed(spark.createDataFrame([(1, "a", None), (2, None, "")], schema)).collect()] == [(0, 0.0, 0)] * 2
