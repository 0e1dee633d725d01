"""Landed vendor files: header resolution, lenient typing and bar ingest.

A vendor file arrives as one ``vendor_files`` row (series, vendor, raw header
names in file order) plus its rows as arrays of text cells in
``vendor_cells``. Header names vary by vendor (``Date``, ``Open_ABCD.XQ``,
``ABCD.XQ_close``, ``Adj Close``, ``datetime``, upper case, extra columns).
Resolution runs as array expressions over the header column, one row per
file, so it stays inside the JVM and scales with the number of files; cells
are then picked by position and typed with guarded casts, never failing on
junk text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.sources.tables import BAR_COLUMNS

#: Exact header renames applied before matching (vendor spellings of the fields).
RENAMES = {
    "Date": "date",
    "Adj Close": "adj_close",
    "Adj_Close": "adj_close",
    "Open": "open",
    "High": "high",
    "Low": "low",
    "Close": "close",
    "Volume": "volume",
}

#: Header names taken as the time column when no name starts with "date".
DATE_ALIASES = ("datetime", "index", "time")

#: A calendar date, optionally with a time after a space or "T".
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?$"

#: A plain decimal or scientific number; anything else (nan, inf, 1,234.5, n/a) is missing.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

STATUS_OK = "ok"
STATUS_NO_DATE = "no_date_column"
STATUS_EMPTY = "empty"
STATUS_NO_VALID_ROWS = "no_valid_rows"


def _renamed(h: Column) -> Column:
    expr = None
    for src, dst in RENAMES.items():
        expr = (F.when(h == src, F.lit(dst)) if expr is None else expr.when(h == src, F.lit(dst)))
    return expr.otherwise(h)


def _first_index(names: Column, pred) -> Column:
    """0-based position of the first name matching ``pred``, or NULL."""
    positions = F.sequence(F.lit(0), F.size(names) - 1)
    return F.get(F.filter(positions, lambda i: pred(F.get(names, i))), 0)


def _find(low: Column, base: str) -> Column:
    exact = _first_index(low, lambda n: n == base)
    prefix = _first_index(low, lambda n: n.startswith(base + "_"))
    suffix = _first_index(low, lambda n: n.endswith("_" + base))
    return F.coalesce(exact, prefix, suffix)


def header_positions(files: DataFrame) -> DataFrame:
    """Per file: the status and the position of each standard field in the header.

    Adds ``status``, ``date_pos`` and ``<field>_pos`` for the six bar fields
    (NULL when unmatched).
    """
    renamed = F.transform(F.col("header"), _renamed)
    low = F.transform(renamed, F.lower)
    date_pos = F.coalesce(
        _first_index(low, lambda n: n.startswith("date")),
        _first_index(renamed, lambda n: n.isin(*DATE_ALIASES)),
        F.when(F.get(low, 0).startswith("date") | F.get(low, 0).startswith("time"), F.lit(0)),
    )
    adj = F.coalesce(_find(low, "adj_close"), _find(low, "adj close"))
    return files.withColumns(
        {
            "date_pos": date_pos,
            "open_pos": _find(low, "open"),
            "high_pos": _find(low, "high"),
            "low_pos": _find(low, "low"),
            "close_pos": _find(low, "close"),
            "adj_close_pos": adj,
            "volume_pos": _find(low, "volume"),
        }
    ).withColumn("status", F.when(F.col("date_pos").isNull(), STATUS_NO_DATE).otherwise(STATUS_OK))


def resolve_headers(files: DataFrame) -> DataFrame:
    """Per file: status and the original header text bound to each standard field."""
    pos = header_positions(files)
    return pos.select(
        "file_id",
        "status",
        F.get(F.col("header"), F.col("date_pos")).alias("date_col"),
        *[F.get(F.col("header"), F.col(f"{c}_pos")).alias(f"{c}_col") for c in BAR_COLUMNS],
    )


def parse_time(text: Column) -> Column:
    """A valid calendar date (optionally with a time) as a zone-less timestamp, else NULL."""
    t = F.trim(text)
    return F.when(t.rlike(DATE_PATTERN), F.regexp_replace(t, "T", " ").try_cast("timestamp_ntz"))


def parse_number(text: Column) -> Column:
    """A trimmed decimal or scientific number as a double, anything else NULL."""
    t = F.trim(text)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def parse_cells(files: DataFrame, cells: DataFrame) -> DataFrame:
    """Type every row of every usable file: unparsable text becomes NULL.

    Cells are matched to header positions; a missing cell is NULL, as is a
    field whose header did not resolve.
    """
    pos = header_positions(files).filter(F.col("status") == STATUS_OK)
    keep = ["file_id", "date_pos", *[f"{c}_pos" for c in BAR_COLUMNS]]
    rows = cells.select("file_id", "row_no", "cells").dropDuplicates(["file_id", "row_no"])
    joined = rows.join(pos.select(*keep), "file_id", "inner")
    return joined.select(
        "file_id",
        "row_no",
        parse_time(F.get(F.col("cells"), F.col("date_pos"))).alias("bar_time"),
        *[parse_number(F.get(F.col("cells"), F.col(f"{c}_pos"))).alias(c) for c in BAR_COLUMNS],
    )


def latest_files(files: DataFrame) -> DataFrame:
    """Per series, the file that counts: latest ``landed_at``, then larger ``file_id``."""
    return files.groupBy("symbol", "interval").agg(
        F.max_by("file_id", F.struct("landed_at", "file_id")).alias("file_id")
    )


def valid_rows(files: DataFrame, parsed: DataFrame) -> DataFrame:
    """Parsed rows that survive the row rules, with their file's series.

    Rows need a bar time; when the file has both a close and a volume column,
    they also need both values.
    """
    pos = header_positions(files).select(
        "file_id", "symbol", "interval",
        (F.col("close_pos").isNotNull() & F.col("volume_pos").isNotNull()).alias("_both"),
    )
    rows = parsed.join(pos, "file_id", "inner")
    ok = F.col("bar_time").isNotNull() & (
        ~F.col("_both") | (F.col("close").isNotNull() & F.col("volume").isNotNull())
    )
    return rows.filter(ok).drop("_both")


def ingest(files: DataFrame, cells: DataFrame) -> DataFrame:
    """Clean bars per series from the latest landed file of each series.

    One row per (symbol, interval, bar_time): the surviving row with the
    largest ``row_no`` (a later copy of a date wins, unless it is invalid).
    """
    winners = latest_files(files).select("file_id")
    usable = files.join(winners, "file_id", "left_semi")
    rows = valid_rows(usable, parse_cells(usable, cells))
    best = rows.groupBy("symbol", "interval", "bar_time").agg(
        F.max_by(F.struct(*BAR_COLUMNS), F.col("row_no")).alias("_b")
    )
    return best.select("symbol", "interval", "bar_time", *[F.col(f"_b.{c}").alias(c) for c in BAR_COLUMNS])


def file_status(files: DataFrame, cells: DataFrame) -> DataFrame:
    """For every landed file: usable or why not, rows in and out, and whether it was replaced."""
    pos = header_positions(files)
    rows_in = cells.select("file_id", "row_no").dropDuplicates().groupBy("file_id").agg(F.count(F.lit(1)).alias("rows_in"))
    survived = valid_rows(files, parse_cells(files, cells)).groupBy("file_id").agg(
        F.countDistinct("bar_time").alias("rows_out")
    )
    newest = latest_files(files).select("file_id", F.lit(True).alias("_latest"))
    out = (
        pos.select("file_id", "symbol", "interval", "status")
        .join(rows_in, "file_id", "left")
        .join(survived, "file_id", "left")
        .join(newest, "file_id", "left")
    )
    n_in = F.coalesce(F.col("rows_in"), F.lit(0))
    n_out = F.coalesce(F.col("rows_out"), F.lit(0))
    status = (
        F.when(F.col("status") == STATUS_NO_DATE, STATUS_NO_DATE)
        .when(n_in == 0, STATUS_EMPTY)
        .when(n_out == 0, STATUS_NO_VALID_ROWS)
        .otherwise(STATUS_OK)
    )
    return out.select(
        "file_id", "symbol", "interval", status.alias("status"),
        n_in.cast("long").alias("rows_in"),
        F.when(status == STATUS_OK, n_out).otherwise(F.lit(0)).cast("long").alias("rows_out"),
        F.col("_latest").isNull().alias("superseded"),
    )
