"""A whole ingest from calls to a transport. Its answers and key are made up."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tidepool.plans import pipeline
from tidepool.schemas import LANDED, LEDGER, SILVER
from tidepool.store import TableStore

KEY = "made up+key/1"
NOW = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
SCHEMAS = {"ingest_ledger": LEDGER, "landed_objects": LANDED, "silver_event_state": SILVER}


def page(*ids):
    return json.dumps({"_embedded": {"events": [{"id": i, "name": f"event {i}"} for i in ids]}}).encode()


def made_up_transport(log):
    def call(url, params):
        with open(log, "a") as f:
            f.write(json.dumps([url, params]) + "\n")
        with open(log) as f:
            attempt = sum(json.loads(line)[1] == params for line in f)
        city = params["city"]
        if city == "down":
            return None, None, f"cannot reach {url}?apikey=made%20up%2Bkey%2F1 with {KEY} or made+up%2Bkey%2F1"
        if city == "slow" and attempt < 3:
            return 503, b"busy", None
        return 200, page("slow") if city == "slow" else page("a", "b"), None
    return call


@pytest.fixture()
def run(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"), schemas=SCHEMAS)
    rows = [(i, "source", "events", {"city": city, "n": str(i)}, NOW - dt.timedelta(hours=i))
            for i, city in enumerate(["same", "same", "down", "slow"])]
    requests = spark.createDataFrame(rows, "request_id long, source_system string, endpoint string, "
                                           "params map<string,string>, requested_at timestamp").coalesce(1)

    def again():
        log = tmp_path / "calls"
        log.unlink(missing_ok=True)
        report = pipeline.live_ingest(store, requests, made_up_transport(str(log)), KEY, NOW, NOW.date(), sleep=lambda s: None)
        return {r.request_id: r for r in report.collect()}, [json.loads(line) for line in log.open()]
    return store, again


def test_each_attempt_is_one_call_and_each_request_has_an_outcome(run):
    store, again = run
    got, calls = again()
    assert [(got[i].outcome, got[i].calls) for i in range(4)] == [("duplicate", 1), ("registered", 1), ("failed", 3), ("registered", 3)]
    assert len(calls) == 8 and all(params["apikey"] == KEY for _, params in calls)
    assert got[0].batch_id == got[1].batch_id is not None and got[2].batch_id is None
    assert {r.event_id for r in store.read("silver_event_state").collect()} == {"a", "b", "slow"}
    got, calls = again()
    assert [got[i].outcome for i in range(4)] == ["duplicate", "duplicate", "failed", "duplicate"] and len(calls) == 8
    assert store.read("ingest_ledger").count() == store.read("landed_objects").count() == 2


def test_the_key_is_in_no_table(run, spark, tmp_path):
    store, again = run
    again()
    names = [p.name for p in (tmp_path / "store").iterdir()]
    assert "fetched_pages" in names
    for name in names:
        df = store.read(name)
        text = " ".join(str(r) for r in df.select(F.to_json(F.struct(*df.columns))).collect())
        assert "made" not in text, name
