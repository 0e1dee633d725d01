from compare import spark_pdf
from tickloom.plans import sampling
from tickloom.plans.features import build_features


def test_bounded_sample_is_repeatable_and_bounded(spark, sf001):
    features = build_features(spark, sf001)
    a = spark_pdf(sampling.sample_rows(features, n=300, seed=7)).sort_values(["symbol", "bar_time"]).reset_index(drop=True)
    b = spark_pdf(sampling.sample_rows(features.repartition(5), n=300, seed=7)).sort_values(["symbol", "bar_time"]).reset_index(drop=True)
    assert a[["symbol", "bar_time"]].equals(b[["symbol", "bar_time"]])
    counts = a.groupby(["symbol", "interval"]).size()
    sizes = spark_pdf(features.groupBy("symbol", "interval").count()).set_index(["symbol", "interval"])["count"]
    for key, n in counts.items():
        assert n == min(300, sizes[key])
    assert not a.duplicated(["symbol", "interval", "bar_time"]).any()
