import datetime as dt

import pytest

from tickloom.operators import ledger as led
from tickloom.operators.asof import with_known_scores

KEY = ["symbol", "interval", "bar_time"]
BARS = "symbol string, interval string, bar_time timestamp_ntz, close double"


def day(n, hour=0):
    return dt.datetime(2024, 1, 1, hour) + dt.timedelta(days=n)


def test_only_scores_that_had_arrived_are_known(spark):
    utc = dt.timezone.utc
    made = [  # score id, its bar, arrival, score: made up for the test
        (1, day(0), day(0, 5), 0.1),
        (2, day(1), day(3), 0.2),  # arrives just as bar 3 begins
        (3, day(2), day(9), 0.3),  # late: bars before day 9 must not see it
        (4, day(5), day(4), 0.4),  # ahead of its own bar, so known from the bar after it
        (5, day(5), day(4), 0.5),  # same arrival, larger id
        (6, day(3), day(8), 0.6),  # arrives late and is older than what is known
    ]
    scores = spark.createDataFrame([("A", "1d", i, b, t.replace(tzinfo=utc), p) for i, b, t, p in made], "symbol string, interval string, score_id long, bar_time timestamp_ntz, scored_at timestamp, proba double")
    bars = spark.createDataFrame([(s, "1d", day(n), 1.0) for s in ("A", "B") for n in range(11)], BARS)
    got = {(r.symbol, (r.bar_time - day(0)).days): r.proba for r in with_known_scores(bars, scores).collect()}
    assert [got["A", n] for n in range(11)] == [None, 0.1, 0.1, 0.2, 0.2, 0.2, 0.5, 0.5, 0.5, 0.5, 0.5]
    assert len(got) == 22 and not any(p for (s, _), p in got.items() if s == "B")


def test_live_positions_and_zero_close(spark):
    rows = [("A", "1d", day(n), c, p) for n, (c, p) in enumerate([(10.0, 0.9), (11.0, 0.9), (0.0, 0.1), (5.0, 0.9), (6.0, 0.9)])]
    ledger = led.void_after_zero_close(led.ledger(spark.createDataFrame(rows, BARS + ", proba double"), live=True)).orderBy("bar_time").collect()
    assert [r.position for r in ledger] == [0, 1, -1, 1, 1]
    assert [r.ret for r in ledger] == [0.0, pytest.approx(0.1), -1.0, None, pytest.approx(0.2)]
    grown = 1 + 0.1 - 0.0005
    assert [r.strat_cum for r in ledger] == [1.0, pytest.approx(grown), pytest.approx(grown * (2 - 0.0005)), None, None]
    assert [r.bh_cum for r in ledger] == [1.0, pytest.approx(1.1), pytest.approx(0.0), None, None]
