"""Shared pieces of the streaming jobs: file sources, scratch locations and runs."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.session import _ensure_checkpoint_dir, require_checkpoint_dir
from tickloom.sources.tables import table_path


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed table as a file stream: every new file in its folder becomes input.

    A table stored as one Parquet file is streamed from its folder with a
    file-name filter; a table stored as a folder is streamed from the folder.
    """
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def scratch_location(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the session's checkpoint folder."""
    _ensure_checkpoint_dir(spark)
    base = require_checkpoint_dir(spark)
    return os.path.join(base, f"{job}-{uuid.uuid4().hex}")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now run and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
