"""Conversations from messages that quote each other, as native DataFrame operations.

Quoted lines carry one ``>`` for each level of quoting. Every run of lines of the
same level is a passage; a passage whose normalised text is that of an earlier
message links the two. Links across levels give each message the one it answers,
and following them gives the conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.common import staged

_QUOTED = r"^[ \t]*>"
_MARKS = r"^(?:[ \t]*>)+"


def _plain(lines: Column) -> Column:
    """Lines joined and freed of outer blanks."""
    return F.regexp_replace(F.array_join(lines, "\n"), r"^\s+|\s+$", "")


def _key(text: Column) -> Column:
    """A 128-bit key of a text that case and spacing do not change; null without words."""
    same = F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))
    return F.when(same != "", F.md5(same))


def unquoted(messages: DataFrame) -> DataFrame:
    """``(message_id, text, key)``: each message without its quoted lines."""
    lines = F.filter(F.split("text", "\r?\n"), lambda x: ~x.rlike(_QUOTED))
    own = messages.select(F.col("message_id").cast("long"), _plain(lines).alias("text"))
    return own.select("message_id", "text", _key(F.col("text")).alias("key"))


def quoted_passages(messages: DataFrame) -> DataFrame:
    """``(message_id, level, key)`` of every run of lines quoted at the same level."""
    lines = messages.where(F.col("text").rlike("(?m)" + _QUOTED)).select(F.col("message_id").cast("long"), F.posexplode(F.split("text", "\r?\n")).alias("line", "shown"))
    marks = F.regexp_extract("shown", _MARKS, 0)
    lines = lines.select("message_id", "line", F.length(F.regexp_replace(marks, "[^>]", "")).alias("level"), F.regexp_replace("shown", _MARKS, "").alias("said"))
    order = Window.partitionBy("message_id").orderBy("line", "said")
    starts = (F.col("level") != F.lag("level", 1, -1).over(order)).cast("int")
    runs = lines.withColumn("starts", starts).withColumn("passage", F.sum("starts").over(order)).where("level > 0")
    said = F.transform(F.array_sort(F.collect_list(F.struct("line", "said"))), lambda x: x["said"])
    passages = runs.groupBy("message_id", "passage", "level").agg(_plain(said).alias("said"))
    return passages.select("message_id", "level", _key(F.col("said")).alias("key")).where("key is not null")


def _chains(level: Column, key: Column, said: Column) -> Column:
    """``(depth, chain)`` structs: keys of a passage together with what is quoted up to ``depth`` levels below it.

    ``said`` holds the ``(level, key)`` of all passages in the message, in order. A
    message's own text is its passage at level zero, so a message and a whole quote
    of it have the same chains.
    """
    below = F.filter(F.coalesce(said, F.array()), lambda x: x["level"] > level)
    depths = F.array_union(F.array(F.lit(0)), F.transform(below, lambda x: x["level"] - level))

    def chain(depth: Column) -> Column:
        near = F.filter(below, lambda x: x["level"] <= level + depth)
        return F.md5(F.concat_ws(" ", key, F.transform(near, lambda x: F.concat_ws(":", x["level"] - level, x["key"]))))

    return F.transform(depths, lambda d: F.struct(d.alias("depth"), chain(d).alias("chain")))


def _latest_before(rows: DataFrame) -> DataFrame:
    """``rows(chain, message_id, original, ...)`` without an original, and the latest one before each in ``parent_id``.

    Ranges of rows in order are looked through by themselves and handed the last
    original of the ranges before, so that a very frequent text spreads over many tasks.
    """
    rows = staged(rows.repartitionByRange("chain", "message_id").withColumn("range", F.spark_partition_id()), "equal-texts")
    inside = Window.partitionBy("range", "chain").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("chain").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ends = rows.groupBy("chain", "range").agg(F.max("original").alias("end"))
    carried = ends.select("chain", "range", F.max("end").over(before).alias("carried")).where("carried is not null")
    found = rows.withColumn("latest", F.max("original").over(inside)).where("original is null").join(carried, ["chain", "range"], "left")
    return found.withColumn("parent_id", F.coalesce("latest", "carried"))


def answered(messages: DataFrame, own: DataFrame) -> DataFrame:
    """``(message_id, parent_id)``: the message that each one answers, where a quote tells.

    The nearest quoting level that leads to an earlier message decides, and the
    latest such message if several stand there. Of earlier messages with equal
    texts, the one is meant that itself quotes most of what the answer quotes at
    deeper levels, and the latest of several such.
    """
    passages = staged(quoted_passages(messages), "quotes")
    said = passages.groupBy("message_id").agg(F.array_sort(F.collect_set(F.struct("level", "key"))).alias("said"))
    originals = staged(own.where("key is not null").groupBy("key").agg(F.min("message_id").alias("original"), (F.count("*") > 1).alias("repeated")), "originals")
    links = passages.join(originals, "key").where("original < message_id")
    links = links.groupBy("message_id").agg(F.collect_set(F.struct("level", "key", "original", "repeated")).alias("links"))
    nearest = F.filter("links", lambda x: x["level"] == F.array_min("links.level"))
    links = staged(links.select("message_id", F.explode(nearest).alias("link")).select("message_id", "link.*"), "links")

    asked = links.where("repeated").select("message_id", "level", "key", F.lit(None).cast("long").alias("original"))
    equal = own.join(originals.where("repeated").select("key"), "key").select("message_id", F.lit(0).alias("level"), "key", F.col("message_id").alias("original"))
    rows = asked.union(equal).join(said, "message_id", "left")
    rows = rows.select("message_id", "key", "original", F.explode(_chains(F.col("level"), F.col("key"), F.col("said"))).alias("at")).select("message_id", "key", "original", "at.*")
    told = _latest_before(rows).where("parent_id is not null").groupBy("message_id", "key").agg(F.max(F.struct("depth", "parent_id"))["parent_id"].alias("parent_id"))
    found = links.where("not repeated").select("message_id", F.col("original").alias("parent_id")).union(told.select("message_id", "parent_id"))
    return found.groupBy("message_id").agg(F.max("parent_id").alias("parent_id"))


def threads(messages: DataFrame) -> DataFrame:
    """Build conversations from ``messages(message_id, text)``, where ids rise in sending order.

    Returns ``(conversation_id, depth, message_id, parent_id, text)`` for every
    message, its quotes removed: the conversation is its first message's id, and
    ``depth`` counts the answers between the two, so ordering by depth and
    message_id gives reply order. A message that quotes nothing known starts a
    conversation; a null text is an empty one. Messages sent twice under one id
    are one; other columns are ignored.
    """
    messages = messages.where("message_id is not null").groupBy("message_id").agg(F.coalesce(F.min("text"), F.lit("")).alias("text"))
    own = staged(unquoted(messages), "messages")
    parents = staged(answered(messages, own), "answers")
    # each pass doubles how far up a message knows its conversation; those that know its start wait
    answers = parents.select(F.col("message_id").alias("top"), F.lit(True).alias("open"))
    paths = parents.select("message_id", F.col("parent_id").alias("top"), F.lit(1).alias("depth"))
    paths = staged(paths.join(answers, "top", "left").select("message_id", "top", "depth", F.coalesce("open", F.lit(False)).alias("open")), "threads")
    while paths.where("open").limit(1).count():
        above = paths.select(F.col("message_id").alias("top"), F.col("top").alias("higher"), F.col("depth").alias("more"), F.col("open").alias("still"))
        longer = paths.where("open").join(above, "top").select("message_id", F.col("higher").alias("top"), (F.col("depth") + F.col("more")).alias("depth"), F.col("still").alias("open"))
        paths = staged(paths.where("not open").union(longer), "threads")
    found = own.join(parents, "message_id", "left").join(paths, "message_id", "left")
    return found.select(F.coalesce("top", "message_id").alias("conversation_id"), F.coalesce("depth", F.lit(0)).alias("depth"), "message_id", "parent_id", "text")
