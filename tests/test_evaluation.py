import pytest
from tickloom.plans import evaluation as pe
from tickloom.plans import evaluation_sql as sql

from compare import assert_frames_match, spark_pdf

SERIES = ["symbol", "interval"]
CASES = [
    ("confusion_counts", SERIES + ["metric"]),
    ("confusion_grid", SERIES + ["actual"]),
    ("class_report", SERIES + ["class"]),
    ("roc_auc", SERIES),
    ("roc_curve", SERIES + ["point_no"]),
    ("calibration_curve", SERIES + ["bin"]),
    ("holdout_evaluation", SERIES),
    ("overfit_flag", SERIES),
]


@pytest.mark.parametrize("name,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, duck001, name, key):
    got = spark_pdf(getattr(pe, name)(spark, sf001))
    want = duck001.execute(getattr(sql, name.upper())).df()
    assert_frames_match(got, want, key)


def _rows(spark, labels, scores, key="A"):
    return spark.createDataFrame([(key, "1d", int(y), float(p)) for y, p in zip(labels, scores)], "symbol string, interval string, label int, p double")
