"""Verdicts on page addresses; all pages here are made up for the tests."""

import itertools
import math
import random

from tickloom.llm import urls

PAGES = "page_id long, url string, html string, host string, word string"


def test_names_split_as_by_trying_all_ways():
    rng = random.Random(6)
    counts = {"".join(w): rng.randint(1, 50) for n in (2, 3) for w in itertools.product("ab", repeat=n) if rng.random() < 0.6}
    total = sum(counts.values())

    def cost(words):
        return sum(math.log(counts[w] / (total + 1)) if w in counts else -math.log(total + 1) - math.log(10) for w in words)

    for _ in range(40):
        name = "".join(rng.choices("ab", k=rng.randint(1, 9)))
        known = [(i, n, counts[name[i : i + n]]) for i in range(len(name)) for n in (2, 3) if i + n <= len(name) and name[i : i + n] in counts]
        ways = []
        for cuts in itertools.product([0, 1], repeat=len(name) - 1):
            at = [0, *(k + 1 for k, c in enumerate(cuts) if c), len(name)]
            words = [name[a:b] for a, b in itertools.pairwise(at)]
            if all(w in counts or len(w) == 1 for w in words):
                ways.append(cost(words))
        assert math.isclose(cost(urls.split_name(name, known, total)), max(ways))


def test_pages_without_a_rule_are_judged_by_their_words(spark):
    text = "<p>casino bonus garden flower</p>"
    ruled = [(k, f"https://casinobonus{k}.example.com/de/x", text) for k in range(20)] + [(20 + k, f"https://gardenflower{k}.example.com/fr/x", text) for k in range(20)]
    free = [(50, "https://bonuscasino.net/", None), (51, "https://flowergarden.net/", text), (51, "https://flowergarden.net/", text), (52, None, None), (53, "no scheme", ""), (54, "https://" + "ab" * 3_000 + ".net/x?y", "")]
    pages = spark.createDataFrame([(*p, "own", "own") for p in ruled + free], PAGES)
    got = {}
    for r in urls.judged(pages).collect():
        got.setdefault(r.page_id, []).append((r.rule, r.verdict))
    assert all(got[k] == [("com/de/", "block")] for k in range(20)) and all(got[k] == [("com/fr/", "allow")] for k in range(20, 40))
    assert got[50] == [(None, "block")] and got[51] == [(None, "allow")] * 2
    assert len(got) == 45 and got[52] == got[53]


def test_no_pages_and_no_rules(spark):
    pages = spark.createDataFrame([(1, "https://a.net/", "x", "", "")], PAGES)
    assert [(r.rule, r.verdict, r.allowed) for r in urls.judged(pages).collect()] == [(None, "allow", 1.0)]
    assert urls.judged(pages.limit(0)).count() == 0
