"""Benchmark leaks against a comparison of every document with every item; all texts here are made up for the tests."""

import random

import numpy as np
import pytest

from tickloom.llm import decontamination as dec


def said(rng, n, vocabulary=400):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


@pytest.fixture(scope="module")
def corpus():
    """Items and documents that all share one stock phrase; some documents hold parts of items in another order."""
    rng = random.Random(3)
    stock = said(rng, 12)
    items = [said(rng, rng.randint(8, 30)) + stock + said(rng, rng.randint(0, 12)) for _ in range(12)] + [stock + said(rng, 3)]
    docs = []
    for k in range(60):
        item = rng.choice(items)
        cut = rng.randint(0, len(item))
        parts = [item[cut:], said(rng, 5), item[: rng.randint(0, cut)]] if k % 2 else []
        docs.append(sum([said(rng, 20), *parts, stock], []))
    return [" ".join(d) for d in docs], [" ".join(i) for i in items]


def test_leaks_match_comparison_of_all_pairs(spark, corpus):
    docs, items = corpus
    want = set()
    for d, doc in enumerate(docs):
        for i, item in enumerate(items):
            a, b = dec.word_codes(item), dec.word_codes(doc)
            covered = sum(t[2] for t in dec.tiles(a, b))
            if covered >= dec.LEAKED_SHARE * len(a):
                want.add((d, i, covered))
    found = dec.leaks(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.covered_words) for r in found.collect()} == want
    assert 10 < len(want) < len(docs) * len(items) / 4


def test_stock_phrase_is_not_searched_for():
    words = 40
    places = np.arange(words - 4)
    documents = np.where((places >= 10) & (places < 22), 1_000_000, 3)
    telling = dec.telling_places(places, documents, words, 5, 0.6)
    assert not telling[10:22].any() and telling.any()
    left_out = {p + k for p in places[~telling] for k in range(5)}
    assert len(left_out) < 0.6 * words
    assert dec.telling_places(np.array([0]), np.array([9]), 5, 5, 0.6).all()


def test_items_with_repeated_or_missing_ids(spark):
    rng = random.Random(4)
    first, second, third = (" ".join(said(rng, 20)) for _ in range(3))
    items = spark.createDataFrame([(1, first), (1, second), (None, third), (1, first), (2, None), (3, "")], "item_id long, text string")
    docs = spark.createDataFrame([(k, t, "own") for k, t in enumerate([first, second, third, None, ""])], "doc_id long, text string, item string")
    assert {(r.doc_id, r.item_id) for r in dec.leaks(docs, items).collect()} == {(0, 1), (1, 1), (2, None)}
    assert dec.leaks(docs.limit(0), items).count() == 0 and dec.leaks(docs, items.limit(0)).count() == 0
