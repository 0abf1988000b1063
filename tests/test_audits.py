"""Audits: the skew-safe status history against the plain per-event window."""

import datetime as dt
import random

import pytest

from tests.compare import rows_of
from tidepool.plans import audits


@pytest.fixture(scope="module")
def hot_rows(spark):
    # Made-up page rows: one event holds two thirds of them; nulls in status and time.
    rng = random.Random(7)
    t0 = dt.datetime(2026, 1, 1)
    data = []
    for i in range(2000):
        ev = "hot" if i % 3 else f"e{i % 40}"
        created = None if i % 97 == 0 else t0 + dt.timedelta(minutes=rng.randint(0, 10_000))
        data.append((ev, rng.choice(["onsale", "offsale", None]), f"b{i:05d}", created, rng.randint(0, 5)))
    return spark.createDataFrame(
        data, "event_id string, status_code string, batch_id string, created_at timestamp, pos int")


@pytest.mark.parametrize("partitions", [1, 4, 13])
def test_status_history_splits_hot_events_exactly(hot_rows, partitions):
    want = rows_of(audits.event_status_history_window(hot_rows).collect())
    got = rows_of(audits.event_status_history(hot_rows, partitions).collect())
    assert got == want


def test_status_history_rules(spark):
    t = [dt.datetime(2026, 1, d) for d in range(1, 6)]
    rows = spark.createDataFrame([
        ("e", "onsale", "b1", t[0], 0), ("e", "onsale", "b2", t[1], 0), ("e", None, "b3", t[2], 0),
        ("e", "offsale", "b4", t[3], 0), ("e", "offsale", "b4", t[3], 1), ("e", "onsale", "b0", None, 0),
    ], "event_id string, status_code string, batch_id string, created_at timestamp, pos int")
    got = [tuple(r) for r in audits.event_status_history(rows, 3).orderBy("seq").collect()]
    assert [(r[1], r[2], r[3]) for r in got] == [
        (1, "onsale", "b0"), (2, None, "b3"), (3, "offsale", "b4")]
    assert got[0][5] == t[2] and got[1][5] == t[3] and got[2][5] is None
