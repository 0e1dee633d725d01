"""Mixing the sources of a corpus to target weights.

A source's target says how many copies of each of its documents the mix should hold
on average. The whole part of that number is certain; its fraction is the
chance of one copy more. Pareto order sampling settles these chances: documents are
ranked by random odds divided by the odds of inclusion, and each source takes the
lowest ranks until its words are reached. The cut is found from word counts per
range of ranks, so no source is ever sorted; only the few documents around
the cut meet in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.llm.common import read_corpus, staged

#: Shares of the sources in order of their names, repeated as often as needed.
WEIGHTS = (5, 2, 1)
#: Copies of a document that a mix may hold.
MOST_COPIES = 3
SEED = 17

#: Ranks are whole numbers below this one; each pass splits a range of them into so many parts.
RANKS = 1 << 48
PARTS = 1 << 12
#: Documents that are looked at one by one around a source's cut: at least so many, if it has them, and at most.
AROUND, CROWDED = 1_000, 8_192


def word_count(text: Column) -> Column:
    """Runs of anything but blanks, tabs and line ends; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """``sources(source, source_size)`` with the words each is to have in a mix as large as all of them.

    Sources take the weights in order of their names, null last. No target is above
    ``most`` times the source's size; what that leaves over goes to the others by weight.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # one row per source
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int"))
    weighed = staged(sources.withColumns({"weight": weight, "ceiling": F.col("source_size") * float(most)}), "source-weights")
    share, full = 0.0, -1
    while True:
        above = F.col("weight") * share >= F.col("ceiling")
        now, taken, left, total = weighed.agg(
            F.count_if(above), F.sum(F.when(above, F.col("ceiling"))), F.sum(F.when(~above, F.col("weight"))), F.sum("source_size")
        ).first()
        if now == full or not left:
            return weighed.select("source", "source_size", F.least("ceiling", F.col("weight") * share).alias("target"))
        full, share = now, (total - (taken or 0.0)) / left


def _around_cuts(ranked: DataFrame, rests: DataFrame) -> DataFrame:
    """``(of, low, high, rest)`` per source: ranks below ``low`` are in, those from ``high`` on are out.

    ``ranked(source, rank, size)`` are the documents with a chance, ``rests(of, rest)``
    the words they are to fill. ``rest`` is what the ranks between may still take. A source
    whose documents all fit has no row.
    """
    cuts, span = rests.withColumns({"low": F.lit(0).cast("long"), "high": F.lit(RANKS)}), RANKS
    while True:
        span //= PARTS
        inside = ranked.join(cuts, F.col("source").eqNullSafe(F.col("of"))).where("rank >= low and rank < high")
        part = F.floor((F.col("rank") - F.col("low")) / span).alias("part")
        parts = inside.groupBy("of", "rest", "low", part).agg(F.sum("size").alias("words"), F.count("*").alias("n"))
        by = Window.partitionBy("of").orderBy("part")
        parts = parts.withColumn("upto", F.sum("words").over(by)).where("upto > rest")
        parts = parts.withColumn("before", F.sum("n").over(by) - F.col("n")).where(F.col("before") < AROUND)
        first = F.min_by(F.struct("part", "n", (F.col("upto") - F.col("words")).alias("filled")), "part").alias("first")
        found = parts.groupBy("of", "rest", "low").agg(first, F.max("part").alias("last"))
        crowded = F.col("first.n") > CROWDED
        cuts = staged(
            found.select(
                "of",
                (F.col("low") + F.col("first.part") * span).alias("low"),
                (F.col("low") + (F.when(crowded, F.col("first.part")).otherwise(F.col("last")) + 1) * span).alias("high"),
                (F.col("rest") - F.col("first.filled")).alias("rest"),
                F.col("first.n").alias("n"),
            ),
            "source-cuts",
        )
        if span == 1 or not (cuts.agg(F.max("n")).first()[0] or 0) > CROWDED:
            return cuts.drop("n")
        cuts = cuts.drop("n")


def _fill(docs: pd.DataFrame) -> pd.DataFrame:
    """Take documents of one source in rank order wherever they fit, and a last one if that comes closer."""
    by_rank = docs.groupby("rank")["size"].sum()  # equal ranks stay together
    rest, taken = (docs["rest"].iloc[0] if len(docs) else 0.0), set()
    for rank, size in by_rank.items():
        if size <= rest:
            taken.add(rank)
            rest -= size
    left = by_rank[~by_rank.index.isin(taken)]
    if len(left) and left.min() < 2 * rest:
        taken.add(left.idxmin())
    copies = docs["whole"] + docs["rank"].isin(taken)
    return docs.assign(taken=(copies * docs["size"]).astype("int64"))[["doc_id", "size", "source_size", "target", "taken"]]


def mixed(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_COPIES, preference: Column | None = None, seed: int = SEED) -> DataFrame:
    """How many words of every row of ``docs(doc_id, source, text)`` a weighted mix of its sources takes.

    Returns ``doc_id``, ``size`` in words, ``source_size``, the source's ``target``
    and ``taken``, the words of all copies taken; see ``source_targets`` for the
    targets. A source's taken words differ from its target by less than the
    documents around the cut. Every document of a source has the same expected number
    of copies, unless ``preference``, a positive column, makes it proportional to
    itself; then a source may fall short where preferred documents reach ``most`` copies.

    The choice depends on doc_id, source and ``seed`` only, so that a rerun agrees;
    rows alike in them are taken together. A null source is a source, a null text has no words, and
    other columns are ignored.
    """
    liking = F.lit(1.0) if preference is None else F.coalesce(preference.cast("double"), F.lit(1.0))
    sized = staged(docs.select(F.col("doc_id").cast("long"), "source", word_count(F.col("text")).alias("size"), liking.alias("liking")), "document-sizes")
    sizes = staged(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("liking")).alias("liked")), "source-sizes")
    rates = source_targets(sizes.select("source", "source_size"), weights, most).withColumnRenamed("source", "of")
    rates = staged(rates.join(sizes.select("source", "liked"), F.col("of").eqNullSafe(F.col("source"))).drop("source"), "source-rates")

    copies = F.when(F.col("liked") > 0, F.least(F.lit(float(most)), F.col("target") / F.col("liked") * F.col("liking"))).otherwise(0.0)
    chance = F.col("copies") - F.col("whole")
    random = (F.shiftrightunsigned(F.xxhash64("doc_id", "source", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    for_it, against = F.col("random") * (1 - F.col("chance")), F.col("chance") * (1 - F.col("random"))
    rated = sized.join(rates, F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumn("copies", copies)
    rated = rated.withColumn("whole", F.floor("copies")).withColumns({"chance": chance, "random": random})
    # odds of the random number over those of inclusion, put on a scale from 0 to RANKS
    rated = rated.withColumn("rank", F.when((F.col("chance") > 0) & (F.col("size") > 0), F.floor(for_it / (for_it + against) * (RANKS - 1))))

    rests = rated.groupBy(F.col("source").alias("of")).agg((F.first("target") - F.sum(F.col("whole") * F.col("size"))).alias("rest"))
    cuts = _around_cuts(rated.where("rank is not null").select("source", "rank", "size"), staged(rests, "source-rests"))
    cut = rated.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left")
    between = F.coalesce((F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high")), F.lit(False))
    sampled = F.col("rank").isNotNull() & F.coalesce(F.col("rank") < F.col("low"), F.lit(True))
    taken = (F.col("whole") + sampled.cast("long")) * F.col("size")
    settled = cut.where(~between).select("doc_id", "size", "source_size", "target", taken.alias("taken"))
    near = cut.where(between).select("doc_id", "source", "size", "source_size", "target", "whole", "rank", "rest")
    return settled.union(near.groupBy("source").applyInPandas(_fill, "doc_id long, size long, source_size long, target double, taken long"))


def mixed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table mixed to the default weights."""
    return mixed(read_corpus(spark, data_dir, "documents"))
