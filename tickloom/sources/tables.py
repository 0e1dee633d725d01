"""Reading the landed tables and writing result tables.

Tables are Parquet files (or folders) named after the table inside one data
folder. Readers project the needed columns right away so that the Parquet
scan only reads those; filters written afterwards are pushed into the scan by
Catalyst.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

BAR_FEED = "bar_feed"
ASSETS = "assets"
SIGNAL_SCORES = "signal_scores"
INTRADAY_SCORES = "intraday_scores"
VENDOR_FILES = "vendor_files"
VENDOR_CELLS = "vendor_cells"
STRATEGY_PARAMS = "strategy_params"

BAR_COLUMNS = ("open", "high", "low", "close", "adj_close", "volume")


def table_path(data_dir: str, name: str) -> str:
    path = os.path.join(data_dir, f"{name}.parquet")
    return path if os.path.exists(path) or "://" in data_dir else os.path.join(data_dir, name)


def read_table(
    spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read one landed table, keeping only ``columns`` when given."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    sort_within: Sequence[str] = (),
    mode: str = "overwrite",
) -> None:
    """Write a result table as Parquet.

    With ``partition_by`` the overwrite is dynamic: only the partitions present
    in ``df`` are replaced, and rerunning on the same input gives the same
    table. Where single series are rewritten, use ``tickloom.sources.store``.
    """
    writer_df = df.sortWithinPartitions(*partition_by, *sort_within) if (partition_by or sort_within) else df
    writer = writer_df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
