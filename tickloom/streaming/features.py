"""Keeping the feature table current as bars land.

The feed is read as a stream. Per series a bar is accepted when close,
volume, high and low are present and its time is later than every bar
accepted before (restatements, repeats and late bars are ignored). Accepted
bars get the 27 features exactly as the batch feature table defines them over
the accepted bars, with recurrences started at the first accepted bar.

Each micro-batch runs the batch operators on its new bars, so a backlog of any
size, years of history included, is cut into chunks like any other table
and no task holds a whole series. What a series hands to the next batch is small:
its last bars for the trailing frames, and the exponential averages on the last
one. On-balance volume is only used relative to its own trailing mean, so it
can start anew at the first of these bars.

Features are written to one folder per batch and the handed-over bars to one of two
folders in turn. A batch that is replayed after a restart reads what its
predecessor left and replaces its own output, so no row is lost or repeated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.columns import nan_to_null
from tickloom.operators.features import AVERAGES, FEATURES, finite_rows, indicator_frame
from tickloom.operators.series import CHUNK_ROWS, IDX, SERIES_KEYS
from tickloom.streaming.common import run_to_end, scratch_location, stream_table

#: Bars handed over per series for the trailing frames (20 returns need 21 closes).
BUFFER_ROWS = 21

#: Landings whose order is looked through in one task.
SEQ_BUCKET = 1_000_000

_VALUES = ("close", "high", "low", "volume")


def _bar_table(values: Sequence[str]) -> T.StructType:
    key = T.StructType().add("symbol", T.StringType()).add("interval", T.StringType()).add("bar_time", T.TimestampNTZType())
    return T.StructType(key.fields + [T.StructField(v, T.DoubleType()) for v in values])


OUTPUT_SCHEMA = _bar_table(FEATURES)
STATE_SCHEMA = _bar_table((*_VALUES, *[f"last_{a}" for a in AVERAGES]))


def accepted_bars(feed: DataFrame, state: DataFrame, seq_bucket: int = SEQ_BUCKET) -> DataFrame:
    """Complete bars later than all complete ones of their series with a smaller seq, and than those in ``state``.

    Only the first landing of a bar can be accepted. The latest time so far is a
    running maximum inside buckets of seq, joined with the maximum of the
    buckets before, so a series with very many landings spreads over many tasks.
    """
    complete = feed.withColumns({c: nan_to_null(c) for c in _VALUES}).dropna(subset=list(_VALUES))
    first = complete.groupBy(*SERIES_KEYS, "bar_time").agg(*[F.min_by(c, "seq").alias(c) for c in _VALUES], F.min("seq").alias("seq"))
    first = first.withColumn("_bucket", F.floor(F.col("seq") / seq_bucket))
    earlier = Window.partitionBy(*SERIES_KEYS).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = first.groupBy(*SERIES_KEYS, "_bucket").agg(F.max("bar_time").alias("_end"))
    buckets = buckets.select(*SERIES_KEYS, "_bucket", F.max("_end").over(earlier).alias("_carried"))
    stored = state.groupBy(*SERIES_KEYS).agg(F.max("bar_time").alias("_stored"))
    inside = Window.partitionBy(*SERIES_KEYS, "_bucket").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    rows = first.withColumn("_inside", F.max("bar_time").over(inside))
    rows = rows.join(buckets, [*SERIES_KEYS, "_bucket"]).join(stored, list(SERIES_KEYS), "left")
    latest = F.greatest("_inside", "_carried", "_stored")
    return rows.where(latest.isNull() | (F.col("bar_time") > latest)).select(*SERIES_KEYS, "bar_time", *_VALUES)


def resumed_frame(accepted: DataFrame, state: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Indicators of newly accepted bars, with the handed-over bars of their series before them."""
    going_on = state.join(accepted.select(*SERIES_KEYS).distinct(), list(SERIES_KEYS), "left_semi")
    return indicator_frame(going_on.unionByName(accepted, allowMissingColumns=True), chunk_rows=chunk_rows, with_target=False, resumed=True)


def next_state(frame: DataFrame, state: DataFrame) -> DataFrame:
    """Last bars and averages of every series in ``frame``; other series keep those they had."""
    ends = frame.groupBy(*SERIES_KEYS).agg(F.max(IDX).alias("_end"), *[F.max_by(a, IDX).alias(f"end_{a}") for a in AVERAGES])
    last = frame.join(ends, list(SERIES_KEYS)).where(F.col(IDX) > F.col("_end") - BUFFER_ROWS)
    last = last.select(*SERIES_KEYS, "bar_time", *_VALUES, *[F.col(f"end_{a}").alias(f"last_{a}") for a in AVERAGES])
    return last.unionByName(state.join(ends, list(SERIES_KEYS), "left_anti"))


def append_features(batch: DataFrame, batch_id: int, table_path: str, state_path: str) -> None:
    """Write the features of one micro-batch, and what its series hand to the next one."""
    spark = batch.sparkSession
    state = spark.createDataFrame([], STATE_SCHEMA)
    if batch_id:
        state = spark.read.schema(STATE_SCHEMA).parquet(f"{state_path}/{(batch_id - 1) % 2}")
    accepted = accepted_bars(batch, state).persist()
    frame = resumed_frame(accepted, state).persist()
    new = finite_rows(frame.where(F.col(f"last_{AVERAGES[0]}").isNull()), FEATURES)
    new.select(*OUTPUT_SCHEMA.names).write.mode("overwrite").parquet(f"{table_path}/batch={batch_id}")
    next_state(frame, state).write.mode("overwrite").parquet(f"{state_path}/{batch_id % 2}")
    frame.unpersist()
    accepted.unpersist()


def run_feature_stream(spark: SparkSession, data_dir: str, table_path: str, checkpoint: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append the features of all bars landed since the last run to ``table_path``.

    A table belongs to one checkpoint; a new checkpoint needs a new table.
    """
    def append(batch: DataFrame, batch_id: int) -> None:
        append_features(batch, batch_id, table_path, f"{checkpoint}-bars")

    feed = stream_table(spark, data_dir, "bar_feed", max_files_per_trigger).select(*SERIES_KEYS, "bar_time", "seq", *_VALUES)
    query = feed.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    run_to_end(query)
    return query


def read_stream_features(spark: SparkSession, table_path: str) -> DataFrame:
    """The rows that feature streams have appended so far."""
    return spark.read.schema(OUTPUT_SCHEMA).parquet(table_path).select(*OUTPUT_SCHEMA.names)


def incremental_feature_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the incremental feature stream over the landed feed into a fresh table and read it back."""
    where = scratch_location(spark, "feature-stream")
    run_feature_stream(spark, data_dir, f"{where}/features", f"{where}/checkpoint")
    return read_stream_features(spark, f"{where}/features")
