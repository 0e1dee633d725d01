"""The run over vendor files: reference SQL, and files that fail without touching other series."""

import datetime as dt
import math

from compare import assert_frames_match, duck_for, spark_pdf
from tickloom.plans import vendor_run, vendor_run_sql


def test_run_matches_reference_sql(spark, odd_dir):
    got = spark_pdf(vendor_run.train_all_from_files(spark, odd_dir))
    assert_frames_match(got, duck_for(odd_dir).execute(vendor_run_sql.TRAIN_ALL_FROM_FILES).df(), ["symbol", "interval"])


def made_file(file_id, symbol, header, days, landed=1, junk=False):
    """A made-up vendor file: a price that swings around a slow rise, or nothing but junk dates."""
    cells = []
    for k in range(days):
        close = 100 + k / 10 + 5 * math.sin(k)
        by_name = {"Date": "junk" if junk else str(dt.date(2020, 1, 1) + dt.timedelta(k)), "High": close + 1, "Low": close - 1, "Close": close, "Open": close, "Volume": 1_000 + k % 7}
        cells.append((file_id, k + 1, [str(by_name[h]) for h in header]))
    return (file_id, symbol, "1d", "v", "plain", header, dt.datetime(2024, 1, landed)), cells


def tables(spark, *made):
    files = spark.createDataFrame([f for f, _ in made], "file_id long, symbol string, interval string, vendor string, header_style string, header array<string>, landed_at timestamp")
    return files, spark.createDataFrame([c for _, cells in made for c in cells], "file_id long, row_no int, cells array<string>")
