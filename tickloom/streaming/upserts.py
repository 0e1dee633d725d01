"""Continuous upserts of landing rows into keyed tables.

Every micro-batch is merged into a Parquet table partitioned by interval and
month. A landed row replaces the stored one of its key only if its version is
later, so the table itself is all that is remembered between batches: rows may
arrive in any order, and nothing grows with the number of keys ever seen.

Only the partitions touched by the batch are rewritten. Their new contents are
first written to a merge log next to the query's checkpoint and then swapped in.
If a run stops during the swap, the next one replays the batch over the table and
that log together; versions decide, so no update is lost or doubled.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.columns import nan_to_null, signal
from tickloom.operators.bars import normalise_feed
from tickloom.sources.tables import BAR_COLUMNS
from tickloom.streaming.common import run_to_end, scratch_location, stream_table

BAR_KEY = ("symbol", "interval", "bar_time")
SCORE_KEY = ("symbol", "interval", "bar_time", "model_tag")
#: A score replaces another if it was made later, or at the same time with a larger id.
SCORE_VERSION = ("scored_at", "score_id")
PARTITIONS = ("interval", "_month")

#: Tasks, and so files, that a month of one interval is spread over.
FILES_PER_PARTITION = 8


def _stored(spark: SparkSession, table_path: str, schema: T.StructType) -> DataFrame | None:
    """The table with its declared types, or None if there is none yet; any path that Spark can read will do."""
    try:
        return spark.read.schema(schema).parquet(table_path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def latest_versions(rows: DataFrame, key: Sequence[str], version: Sequence[str]) -> DataFrame:
    """One row per ``key``: the one with the largest ``version`` columns, compared in their order."""
    others = [c for c in rows.columns if c not in key]
    best = rows.groupBy(*key).agg(F.max_by(F.struct(*others), F.struct(*version)).alias("_best"))
    return best.select(*key, *[F.col("_best")[c].alias(c) for c in others]).select(*rows.columns)


def merge_into(table_path: str, updates: DataFrame, key: Sequence[str], version: Sequence[str], merge_log: str) -> None:
    """Add the rows of ``updates`` to ``table_path``, each key keeping its latest version.

    Only partitions (interval, month of bar_time) present in ``updates`` are read
    and rewritten. ``merge_log`` is a folder for this batch alone: it holds the merged
    rows of every attempt at it, and can be deleted once the batch is committed.
    """
    spark = updates.sparkSession
    updates = updates.withColumn("_month", F.trunc(F.to_date("bar_time"), "month"))
    touched = updates.select(*PARTITIONS).distinct()
    rows = updates
    current = _stored(spark, table_path, updates.schema)
    if current is not None:
        rows = rows.unionByName(current.join(touched, list(PARTITIONS), "left_semi"))
    earlier_attempts = _stored(spark, merge_log, updates.schema)
    if earlier_attempts is not None:
        rows = rows.unionByName(earlier_attempts.select(*updates.columns))
    attempt = f"{merge_log}/attempt={uuid.uuid4().hex}"
    latest_versions(rows, key, version).write.parquet(attempt)
    merged = spark.read.schema(updates.schema).parquet(attempt)
    (
        merged.repartition(*PARTITIONS, F.pmod(F.xxhash64(*key), F.lit(FILES_PER_PARTITION))).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITIONS).parquet(table_path)
    )


def read_merged(spark: SparkSession, table_path: str) -> DataFrame:
    """The merged table without its month partition column.

    The partition columns are read with their real types (interval as text,
    month as date): left to inference, a folder such as ``interval=1d`` would
    come back as the number 1.0.
    """
    inferred = spark.read.parquet(table_path).schema
    typed = {"interval": T.StringType(), "_month": T.DateType()}
    schema = T.StructType([T.StructField(f.name, typed.get(f.name, f.dataType), True) for f in inferred.fields])
    return spark.read.schema(schema).parquet(table_path).drop("_month")


def _run(stream: DataFrame, table_path: str, key: Sequence[str], version: Sequence[str], checkpoint: str) -> StreamingQuery:
    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_into(table_path, batch, key, version, f"{checkpoint}-merges/{batch_id}")

    query = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    run_to_end(query)
    return query


def valid_bars(feed: DataFrame) -> DataFrame:
    """Landed bars that may be stored: close and volume are present."""
    bars = normalise_feed(feed).select(*BAR_KEY, *BAR_COLUMNS, "seq")
    return bars.where(F.col("close").isNotNull() & F.col("volume").isNotNull())


def upsert_bars(spark: SparkSession, data_dir: str, table_path: str, checkpoint: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Merge all bars landed since the last run into ``table_path``; per bar the largest seq stays."""
    stream = valid_bars(stream_table(spark, data_dir, "bar_feed", max_files_per_trigger))
    return _run(stream, table_path, BAR_KEY, ("seq",), checkpoint)


def scored_signals(scores: DataFrame) -> DataFrame:
    """Every landed score with its signal and the columns that tell its version."""
    p = nan_to_null("proba")
    return scores.select(*SCORE_KEY, p.alias("proba"), signal(p).alias("signal"), *SCORE_VERSION)


def refresh_signals(spark: SparkSession, data_dir: str, table_path: str, checkpoint: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Merge all scores landed since the last run into ``table_path``; per bar and model the latest stays."""
    stream = scored_signals(stream_table(spark, data_dir, "signal_scores", max_files_per_trigger))
    return _run(stream, table_path, SCORE_KEY, SCORE_VERSION, checkpoint)


def streaming_bar_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bar upsert stream over the landed feed into a fresh table and read it back."""
    where = scratch_location(spark, "bar-upsert")
    upsert_bars(spark, data_dir, f"{where}/bars", f"{where}/checkpoint")
    return read_merged(spark, f"{where}/bars").select(*BAR_KEY, *BAR_COLUMNS, "seq")


def streaming_signal_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the signal refresh stream over the landed scores into a fresh table and read it back."""
    where = scratch_location(spark, "signal-refresh")
    refresh_signals(spark, data_dir, f"{where}/signals", f"{where}/checkpoint")
    return read_merged(spark, f"{where}/signals").select(*SCORE_KEY, "proba", "signal")
