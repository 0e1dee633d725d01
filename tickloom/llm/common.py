"""Reading corpus tables, staging intermediate tables and building Arrow batches."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.streaming.common import scratch_location


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a data folder; any path that Spark can read will do."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write an intermediate table once to the shared checkpoint folder and read it back.

    Later steps then start from files every executor can reach, so a lost
    executor costs only its own tasks and nothing upstream runs twice.
    """
    path = scratch_location(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def with_row_ids(docs: DataFrame, name: str = "row_id") -> DataFrame:
    """``docs(doc_id, text, ...)`` with a long of its own for every row, in order of doc_id.

    That is the doc_id itself unless one is null or repeats; then rows are stored anew
    with running numbers, so that work on them still tells them apart.
    """
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"))
    if ids.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        return docs.withColumn(name, F.col("doc_id").cast("long"))
    return staged(docs.orderBy("doc_id", F.xxhash64("text")).withColumn(name, F.monotonically_increasing_id()), "rows")


def batch(schema: pa.Schema, columns: Sequence) -> pa.RecordBatch:
    """An Arrow batch from one list or array per field of ``schema``."""
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, type=f.type) for c, f in zip(columns, schema)], schema=schema)
