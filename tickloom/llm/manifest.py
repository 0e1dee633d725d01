"""A Merkle manifest of a dataset: hashes that prove a row belongs to it.

Every row is a leaf of its language's tree, in order of doc_id, and the
languages' roots are the leaves of one more tree. No leaf is sorted into its
place: ids are set in bitmaps, kept per language and range of ids, and counts of the
ranges before one and of the bits before an id tell where its leaf stands. Leaves then
fill the slots of keyed arrays, and each round of arrays takes a tree up by many
levels at once.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.common import batch, staged

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

#: Ids that one bitmap covers, as powers of two, and bitmaps that one directory covers.
BITMAP, DIRECTORY = 15, 12
#: Levels that one slot array takes a tree up.
LEVELS = 10

#: Where a sibling stands: nowhere, left or right.
_NONE, _LEFT, _RIGHT = b"-", b"<", b">"


def leaf(columns: list[Column]) -> Column:
    """Hash of a row's values, each with its length in front so that no two rows read alike."""
    shown = [F.when(c.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string"))) for c in columns]
    return F.unhex(F.sha2(F.concat(*shown).cast("binary"), 256))


def parent(nodes: list[bytes]) -> bytes:
    return sha256("".join([n.hex() for n in nodes]).encode()).digest()


def levels(nodes: list[bytes], height: int) -> list[list[bytes]]:
    """A tree's levels from its leaves up, two nodes to a parent; a last one may be alone."""
    out = [nodes]
    for _ in range(height):
        nodes = [parent(nodes[k : k + 2]) for k in range(0, len(nodes), 2)]
        out.append(nodes)
    return out


def path(tree: list[list[bytes]], slot: int) -> bytes:
    """Sides and siblings from a leaf up to below the top, 33 bytes a level at most."""
    out = []
    for nodes in tree[:-1]:
        other = slot ^ 1
        out.append((_LEFT if slot & 1 else _RIGHT) + nodes[other] if other < len(nodes) else _NONE)
        slot >>= 1
    return b"".join(out)


def climb(node: bytes, siblings: bytes) -> tuple[bytes, str]:
    """The root that a leaf and its path lead to, and the hash of the siblings from left to right."""
    k, passed = 0, []
    while k < len(siblings):
        side = siblings[k : k + 1]
        if side == _NONE:
            node, k = parent([node]), k + 1
            continue
        other = siblings[k + 1 : k + 33]
        passed.append(other.hex())
        node, k = parent([other, node] if side == _LEFT else [node, other]), k + 33
    return node, sha256("".join(passed).encode()).hexdigest()


def with_ranks(rows: DataFrame) -> DataFrame:
    """``rows(tree, doc_id, node, ...)`` with ``rank``, a row's place in its tree from 0 on, and ``size``, the tree's rows.

    A rank is the number of rows in the ranges of ids before the row's own, which a
    small directory knows, and of bits set before its bit. Only where an id repeats
    within a range are the range's rows put in order.
    """
    place = F.coalesce("doc_id", F.lit(-(1 << 63)))  # null goes first
    rows = rows.withColumns({"range": F.shiftright(place, BITMAP), "bit": place.bitwiseAND((1 << BITMAP) - 1)})
    maps = rows.groupBy("tree", "range").agg(F.bitmap_construct_agg("bit").alias("bits"), F.count("*").alias("n"))
    maps = staged(maps.withColumn("span", F.shiftright("range", DIRECTORY)), "id-bitmaps")
    tree = Window.partitionBy("tree")
    spans = maps.groupBy("tree", "span").agg(F.sum("n").alias("in_span"))
    spans = spans.withColumns({"size": F.sum("in_span").over(tree), "before_span": F.sum("in_span").over(tree.orderBy("span")) - F.col("in_span")})
    in_span = F.sum("n").over(Window.partitionBy("tree", "span").orderBy("range")) - F.col("n")
    directory = maps.withColumn("first", in_span).join(spans, ["tree", "span"])
    directory = directory.select("tree", "range", "bits", "size", (F.col("first") + F.col("before_span")).alias("first"), (F.col("n") > F.bitmap_count("bits")).alias("repeats"))

    full, rest = F.shiftright("bit", 3).cast("int"), F.col("bit").bitwiseAND(7).cast("int")
    byte = F.conv(F.hex(F.substring("bits", full + 1, F.lit(1))), 16, 10).cast("int")
    bits_before = F.bitmap_count(F.substring("bits", F.lit(1), full)) + F.bit_count(byte.bitwiseAND(F.element_at(F.array(*[F.lit((1 << k) - 1) for k in range(8)]), rest + 1)))
    found = rows.join(directory, ["tree", "range"]).withColumn("rank", F.col("first") + F.when(F.col("repeats"), 0).otherwise(bits_before))
    found = staged(found.drop("bits", "first", "bit"), "ranked-leaves")
    in_order = F.row_number().over(Window.partitionBy("tree", "range").orderBy("doc_id", "node")) - 1
    repeated = found.where("repeats").withColumn("rank", F.col("rank") + in_order)
    return found.where("not repeats").union(repeated).drop("range", "repeats")


def _levels_up(size: int, below: int, step: int) -> int:
    """Levels that a slot array spans in a tree of ``size`` leaves, ``below`` levels above them."""
    return min(step, (size - 1).bit_length() - below)


def slot_arrays(nodes: DataFrame, below: int, step: int) -> DataFrame:
    """Arrays of ``nodes(tree, size, rank, node, ...)``, which stand ``below`` levels above the leaves.

    Returns ``(tree, size, rank, slots, node, ...)``: ``slots`` holds an array's nodes one
    after the other and ``node`` is what they come to, at ``rank`` of the next
    round. Further columns become lists in order of the slots.
    """
    extra = [f for f in nodes.schema if f.name not in ("tree", "size", "rank", "node")]

    def fill(rows: pa.Table) -> pa.Table:
        rank = rows["rank"].to_numpy()
        slots = np.empty(len(rank), np.int64)
        slots[rank & ((1 << step) - 1)] = np.arange(len(rank))
        rows, size = rows.take(slots), rows["size"][0].as_py()
        filled = rows["node"].to_pylist()
        top = levels(filled, _levels_up(size, below, step))[-1][0]
        lists = {f.name: pa.array([rows[f.name].to_pylist()], pa.list_(rows[f.name].type)) for f in extra}
        one = {"tree": rows["tree"][:1], "size": [size], "rank": [int(rank[0]) >> step], "slots": pa.array([b"".join(filled)], pa.binary()), "node": pa.array([top], pa.binary())}
        return pa.table(one | lists)

    result = ", ".join(["tree long, size long, rank long, slots binary, node binary", *(f"{f.name} array<{f.dataType.simpleString()}>" for f in extra)])
    keyed = nodes.withColumn("array", F.shiftright("rank", step)).groupBy("tree", "array")
    return staged(keyed.applyInArrow(fill, result), "slot-arrays")


def _rounds(nodes: DataFrame, step: int) -> list[DataFrame]:
    """Slot arrays over ``nodes``, then over what these come to, until every tree has one array."""
    out = [slot_arrays(nodes, 0, step)]
    while out[-1].where("rank > 0").limit(1).count():
        out.append(slot_arrays(out[-1].select("tree", "size", "rank", "node"), step * len(out), step))
    return out


def _split(slots: bytes) -> list[bytes]:
    return [slots[k : k + 32] for k in range(0, len(slots), 32)]


def _paths_down(arrays: DataFrame, tops: DataFrame, below: int, step: int) -> DataFrame:
    """``(tree, rank, up)`` of every slot: its path within the array, then that of the array from ``tops(tree, rank, up)``."""
    schema = pa.schema([("tree", pa.int64()), ("rank", pa.int64()), ("up", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for tree, size, rank, slots, up in zip(*(c.to_pylist() for c in b.columns)):
                nodes = levels(_split(slots), _levels_up(size, below, step))
                n, first = len(nodes[0]), rank << step
                yield batch(schema, ([tree] * n, range(first, first + n), [path(nodes, k) + up for k in range(n)]))

    return arrays.join(tops, ["tree", "rank"]).select("tree", "size", "rank", "slots", "up").mapInArrow(run, "tree long, rank long, up binary")


def _array_paths(rounds: list[DataFrame], tops: DataFrame, step: int) -> DataFrame:
    """``(tree, rank, up)`` of the first round's arrays, down from the last round's."""
    for k in range(len(rounds) - 1, 0, -1):
        tops = _paths_down(rounds[k], tops, step * k, step)
    return tops


_PROVED = pa.schema([("tree", pa.int64()), ("doc_id", pa.int64()), ("leaf", pa.string()), ("proof_sha256", pa.string()), ("folded_root", pa.string())])


def _proved(arrays: DataFrame, step: int) -> DataFrame:
    """Every leaf of ``arrays(tree, size, slots, up, doc_id, present)`` with its proof, climbed from the present leaf."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for tree, size, slots, up, doc_ids, present in zip(*(c.to_pylist() for c in b.columns)):
                nodes = levels(_split(slots), _levels_up(size, 0, step))
                climbed = [climb(now or node, path(nodes, k) + up) for k, (node, now) in enumerate(zip(nodes[0], present))]
                yield batch(_PROVED, ([tree] * len(doc_ids), doc_ids, [n.hex() for n in nodes[0]], [c[1] for c in climbed], [c[0].hex() for c in climbed]))

    return arrays.mapInArrow(run, "tree long, doc_id long, leaf string, proof_sha256 string, folded_root string")


def manifest(docs: DataFrame, present: Mapping[str, str] | None = None, step: int = LEVELS) -> DataFrame:
    """Every row of ``docs`` as a leaf of the dataset's hash tree, and whether its present values still belong to it.

    Returns ``doc_id``; the hashes ``leaf``, ``subroot`` (its language's) and
    ``root``; ``proof_sha256`` of the siblings between leaf and root;
    ``folded_root``, to which these siblings lead from the row's present values; and
    ``verified``, whether that is the root. ``present`` names, for any of
    ``LEAF_COLUMNS``, the column that holds its present value; without it a row is as it was.

    Other columns are ignored. Trees are those of the languages, null first; rows with the same
    doc_id follow each other in order of their leaves, and a null doc_id comes first.
    Each slot array takes a tree up by ``step`` levels.
    """
    now = leaf([F.col((present or {}).get(c, c)) for c in LEAF_COLUMNS])
    by_name = Window.orderBy(F.col("lang").asc_nulls_first())  # one row per language
    trees = staged(docs.select("lang").distinct().select(F.col("lang").alias("name"), (F.row_number().over(by_name) - 1).cast("long").alias("tree")), "manifest-trees")
    rows = docs.select("lang", F.col("doc_id").cast("long"), leaf([F.col(c) for c in LEAF_COLUMNS]).alias("node"), now.alias("present"))
    rows = rows.join(trees, F.col("lang").eqNullSafe(F.col("name"))).select("tree", "doc_id", "node", F.nullif("present", "node").alias("present"))
    rounds = _rounds(with_ranks(rows), step)

    subroots = rounds[-1].select("tree", F.col("node").alias("subroot"))
    upper = _rounds(subroots.select(F.lit(0).cast("long").alias("tree"), F.lit(trees.count()).cast("long").alias("size"), F.col("tree").alias("rank"), F.col("subroot").alias("node")), step)
    start = upper[-1].select("tree", "rank", F.lit(b"").alias("up"))
    above = _paths_down(upper[0], _array_paths(upper, start, step), 0, step).select(F.col("rank").alias("tree"), F.lit(0).cast("long").alias("rank"), "up")
    arrays = rounds[0].join(_array_paths(rounds, above, step), ["tree", "rank"]).select("tree", "size", "slots", "up", "doc_id", "present")
    roots = subroots.crossJoin(upper[-1].select(F.col("node").alias("root")))  # one row on the right
    roots = roots.select("tree", *(F.lower(F.hex(c)).alias(c) for c in ("subroot", "root")))
    columns = "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    return _proved(arrays, step).join(roots, "tree").select(*columns)
