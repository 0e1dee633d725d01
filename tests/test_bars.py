from tickloom.plans import bars as pb
from tickloom.plans import bars_sql

from compare import assert_frames_match, spark_pdf

KEY = ["symbol", "interval", "bar_time"]


def check(spark_df, duck, sql, key, **kw):
    assert_frames_match(spark_pdf(spark_df), duck.execute(sql).df(), key, **kw)


def test_clean_bar_feed_matches_sql(spark, sf001, duck001):
    check(pb.clean_bar_feed(spark, sf001), duck001, bars_sql.CLEAN_BAR_FEED, KEY)


def test_ingest_rejects_matches_sql(spark, sf001, duck001):
    check(pb.ingest_rejects(spark, sf001), duck001, bars_sql.INGEST_REJECTS, ["seq", "reason"])


def test_bar_feed_quality_matches_sql(spark, sf001, duck001):
    check(pb.bar_feed_quality(spark, sf001), duck001, bars_sql.BAR_FEED_QUALITY, ["symbol", "interval"])


def test_latest_bar_matches_sql(spark, sf001, duck001):
    check(pb.latest_bar_per_series(spark, sf001), duck001, bars_sql.LATEST_BAR_PER_SERIES, ["symbol", "interval"])


def test_bars_from_asset_start_matches_sql(spark, sf001, duck001):
    check(pb.bars_from_asset_start(spark, sf001), duck001, bars_sql.BARS_FROM_ASSET_START, KEY)


def test_asset_coverage_matches_sql(spark, sf001, duck001):
    check(pb.asset_coverage(spark, sf001), duck001, bars_sql.ASSET_COVERAGE, ["symbol", "interval"])


def test_rejects_and_bars_account_for_every_landing(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/bar_feed.parquet")
    kept = pb.clean_bar_feed(spark, sf001).count()
    rejected = pb.ingest_rejects(spark, sf001).groupBy().sum("copies").first()[0]
    assert kept + rejected == feed.count()


def test_write_bars_rerun_gives_same_table(spark, sf0001, tmp_out):
    path = f"{tmp_out}/bars"
    bars = pb.clean_bar_feed(spark, sf0001)
    pb.write_bars(bars, path)
    pb.write_bars(bars, path)
    back = spark.read.parquet(path)
    assert back.count() == bars.count()
    assert back.select("interval").distinct().count() == bars.select("interval").distinct().count()
