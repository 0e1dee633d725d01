"""Vendor-file ingest jobs: header resolution, typed cells, clean bars and file status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources import vendor
from tickloom.sources.tables import VENDOR_CELLS, VENDOR_FILES, read_table, write_table


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, VENDOR_FILES)


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, VENDOR_CELLS)


def resolve_vendor_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each landed file's raw header names onto the standard bar fields."""
    return vendor.resolve_headers(_files(spark, data_dir))


def parse_vendor_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type every landed text row leniently; junk dates and numbers become NULL."""
    return vendor.parse_cells(_files(spark, data_dir), _cells(spark, data_dir))


def ingest_vendor_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars per series from the latest landed file of each series."""
    return vendor.ingest(_files(spark, data_dir), _cells(spark, data_dir))


def vendor_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every landed file: usable or why not, rows in and out, replaced or not."""
    return vendor.file_status(_files(spark, data_dir), _cells(spark, data_dir))


def run_vendor_ingest(spark: SparkSession, data_dir: str, bars_path: str) -> DataFrame:
    """Ingest landed vendor files and store the bars and the per-file status.

    Bars are written partitioned by interval and symbol, overwriting only the
    series present in this run; the file status table goes next to them.
    Fails when no series yields a row. Returns the status table.
    """
    bars = ingest_vendor_files(spark, data_dir)
    if not bars.take(1):
        raise RuntimeError("vendor ingest produced no bars: every series' latest file was unusable")
    write_table(bars, bars_path, partition_by=("interval", "symbol"), sort_within=("bar_time",))
    status = vendor_file_status(spark, data_dir)
    write_table(status, bars_path.rstrip("/") + "_file_status")
    return status
