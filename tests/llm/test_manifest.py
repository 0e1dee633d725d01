"""Hash tree of a dataset against one built row by row; all rows are made up for the test."""

import random
from hashlib import sha256

import pytest

from tickloom.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, tree string, now int"


def hashed(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row, n_chars):
    values = row[0], row[1], row[2], n_chars, row[4]
    return hashed(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def proofs(leaves):
    """The root over ``leaves`` and every leaf's ``(side, sibling)`` list."""
    ways, nodes, under = [[] for _ in leaves], leaves, [[k] for k in range(len(leaves))]
    while len(nodes) > 1:
        for k in range(0, len(nodes), 2):
            for side in (0, 1):
                for leaf in under[k + side] if k + side < len(nodes) else ():
                    ways[leaf].append((1 - side, nodes[k + 1 - side]) if k + 1 < len(nodes) else None)
        nodes, under = [hashed(*nodes[k : k + 2]) for k in range(0, len(nodes), 2)], [sum(under[k : k + 2], []) for k in range(0, len(nodes), 2)]
    return nodes[0], ways


def expected(rows):
    order = sorted(rows, key=lambda r: (r[2] is not None, r[2] or "", r[0] is not None, r[0] or 0, leaf_of(r, r[3])))
    names = list(dict.fromkeys(r[2] for r in order))
    trees = [[r for r in order if r[2] == name] for name in names]
    done = [proofs([leaf_of(r, r[3]) for r in tree]) for tree in trees]
    root, above = proofs([subroot for subroot, _ in done])
    out = []
    for tree, (subroot, ways), up in zip(trees, done, above):
        for row, way in zip(tree, ways):
            node = leaf_of(row, row[6])
            for step in way + up:
                node = hashed(node) if step is None else hashed(node, step[1]) if step[0] else hashed(step[1], node)
            out.append((row[0], leaf_of(row, row[3]), subroot, root, hashed(*(s[1] for s in way + up if s)), node, node == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("sizes", [(9, 15, 12), (2, 4, 3)])
def test_tree_matches_one_built_row_by_row(spark, sizes, monkeypatch):
    for name, value in zip(("BITMAP", "DIRECTORY"), sizes[1:]):
        monkeypatch.setattr(manifest, name, value)
    rng = random.Random(1)
    ids = rng.sample(range(-200, 100_000), 700)
    rows = [(k, rng.choice(["s", None]), rng.choice(["en", "de", "de", "é", None]), n := rng.choice([5, None]), rng.choice(["text", "", None, "ü" * 9]), "own", n and n + (k % 7 == 0)) for k in ids]
    rows += [(5_000_000_000, "s", "alone", 1, "t", "own", 1), *rows[:3], (ids[0], "other", *rows[0][2:]), (None, "s", "en", 1, "t", "own", 1)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = manifest.manifest(docs, {"n_chars": "now"}, sizes[0]).collect()
    assert sorted(map(tuple, got), key=str) == expected(rows)


def test_small_datasets(spark):
    assert manifest.manifest(spark.createDataFrame([], SCHEMA)).count() == 0
    row = (1, None, None, None, None, "own", 2)
    got = manifest.manifest(spark.createDataFrame([row], SCHEMA)).first()
    assert got.leaf == got.subroot == got.root == got.folded_root == leaf_of(row, None) and got.verified and got.proof_sha256 == hashed()
