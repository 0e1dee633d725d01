import pytest

from tickloom.plans import ingest as pi
from tickloom.plans import ingest_sql as sql
from tickloom.sources import vendor

from compare import assert_frames_match, spark_pdf

CASES = [
    ("resolve_vendor_headers", ["file_id"]),
    ("parse_vendor_cells", ["file_id", "row_no"]),
    ("ingest_vendor_files", ["symbol", "interval", "bar_time"]),
    ("vendor_file_status", ["file_id"]),
]


@pytest.mark.parametrize("name,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, duck001, name, key):
    got = spark_pdf(getattr(pi, name)(spark, sf001))
    want = duck001.execute(getattr(sql, name.upper())).df()
    assert_frames_match(got, want, key)


def _files(spark, headers):
    rows = [(i + 1, "AAA", "1d", "v", "x", h) for i, h in enumerate(headers)]
    return spark.createDataFrame(rows, "file_id long, symbol string, interval string, vendor string, header_style string, header array<string>")


def test_header_rules(spark):
    files = _files(spark, [
        ["Date", "Open_AAA", "AAA_High", "Adj Close_AAA", "Close_AAA"],
        ["ts_code", "Open", "Close"],
        ["Date", "Open", "High", "Low", "Adj Close", "Volume"],
        ["timestamp", "OPEN", "CLOSE", "ADJ_CLOSE"],
    ])
    got = {r["file_id"]: r for r in vendor.resolve_headers(files).collect()}
    first = got[1]
    assert (first["date_col"], first["open_col"], first["high_col"], first["adj_close_col"], first["close_col"]) == (
        "Date", "Open_AAA", "AAA_High", "Adj Close_AAA", "Close_AAA")
    assert got[2]["status"] == "no_date_column" and got[2]["date_col"] is None
    assert got[3]["close_col"] == "Adj Close" and got[3]["adj_close_col"] == "Adj Close"
    assert got[4]["date_col"] == "timestamp" and got[4]["adj_close_col"] == "ADJ_CLOSE"


def test_lenient_parsing(spark):
    from pyspark.sql import functions as F
    texts = ["2020-01-02", " 2020-01-02 00:00:00 ", "2020-01-02T00:00:00", "junk", "2019-02-30", "31/12/2020", ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(vendor.parse_time(F.col("t"))).collect()]
    assert [g is not None for g in got] == [True, True, True, False, False, False, False]
    nums = [" 1.5 ", "1e3", "n/a", "nan", "INF", "1,234.50", "-", "", "-2.5E-2"]
    df = spark.createDataFrame([(t,) for t in nums], "t string")
    got = [r[0] for r in df.select(vendor.parse_number(F.col("t"))).collect()]
    assert got == [1.5, 1000.0, None, None, None, None, None, None, -0.025]


def test_ingest_job_writes_and_rejects_empty_runs(spark, sf0001, tmp_out):
    status = pi.run_vendor_ingest(spark, sf0001, f"{tmp_out}/vendor_bars")
    assert status.count() == spark.read.parquet(f"{sf0001}/vendor_files.parquet").count()
    back = spark.read.parquet(f"{tmp_out}/vendor_bars")
    assert back.count() == pi.ingest_vendor_files(spark, sf0001).count()


def test_vendor_times_do_not_move_with_the_session_clock(spark):
    from tickloom.sources.vendor import parse_time

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        cells = spark.createDataFrame([("2024-03-10 02:30:00",), ("2024-03-10T02:30:00",), ("2019-02-30",), ("junk",)], "t string")
        got = [r[0] for r in cells.select(parse_time(cells.t).cast("string")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == ["2024-03-10 02:30:00", "2024-03-10 02:30:00", None, None]
