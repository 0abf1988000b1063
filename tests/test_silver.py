"""The silver load: bad payloads isolated, last occurrence wins, nothing parsed twice."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tidepool.plans import silver
from tidepool.schemas import LANDED, LEDGER, SILVER, SILVER_COLUMNS

NOW = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
T0 = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def event(i, name, status="onsale", **extra):
    e = {"id": i, "name": name, "dates": {"start": {"localDate": "2026-08-01", "localTime": "20:00",
                                                    "dateTBD": False},
                                          "status": {"code": status}}}
    e.update(extra)
    return e


def page(*events):
    return json.dumps({"_embedded": {"events": list(events)}, "page": {"size": len(events)}}).encode()


# Made-up stored pages for the test, several deliberately broken.
PAGES = {
    "good-1": (T0, page(event("e1", "first"), event("e2", "two"), event("e1", "later in page"))),
    "good-2": (T0 + dt.timedelta(days=1), page(event("e2", "newer", status="cancelled"))),
    "null-created": (None, page(event("e3", "no time"), event("e2", "loses to everything"))),
    "empty": (T0, page()),
    "truncated": (T0, page(event("e9", "x"))[:-5]),
    "no-embedded": (T0, b'{"error": "rate limited"}'),
    "null-id": (T0, page(event("e8", "ok"), event(None, "bad"))),
    "missing": (T0, None),
}


def tables(spark):
    led, objs = [], []
    for n, (created, body) in PAGES.items():
        r = {f.name: None for f in LEDGER.fields}
        r.update(ingestion_id=n, batch_id=f"batch-{n}", file_path=f"src/events/raw/{n}",
                 created_at=created, file_type="json", endpoint="events", source_system="src",
                 bronze_status="completed", silver_status="pending", content_hash=n)
        led.append(tuple(r[f.name] for f in LEDGER.fields))
        if body is not None:
            objs.append((f"src/events/raw/{n}", "src", "events", "raw", "application/json",
                         bytearray(body), NOW))
    old = {c: None for c in SILVER_COLUMNS}
    stored = [tuple({**old, "event_id": "e1", "event_name": "stored", "locale": "en"}[c] for c in SILVER_COLUMNS),
              tuple({**old, "event_id": "e7", "event_name": "untouched"}[c] for c in SILVER_COLUMNS)]
    return (spark.createDataFrame(led, LEDGER), spark.createDataFrame(objs, LANDED),
            spark.createDataFrame(stored, SILVER))


def test_silver_load_isolates_bad_payloads(spark):
    ledger, objects, table = tables(spark)
    load = silver.silver_load(ledger, objects, table, NOW)
    rows = {r.event_id: r for r in load.silver.collect()}
    assert set(rows) == {"e1", "e2", "e3", "e7"}
    assert rows["e1"].event_name == "later in page" and rows["e1"].locale is None
    assert rows["e2"].event_name == "newer" and rows["e2"].status_code == "cancelled"
    assert rows["e3"].event_name == "no time"
    assert rows["e7"].event_name == "untouched"
    assert rows["e1"].local_time == "20:00:00" and rows["e1"].date_tbd is False
    status = {r.ingestion_id: (r.silver_status, r.error_msg, r.silver_run_duration_seconds)
              for r in load.ledger.collect()}
    for good in ("good-1", "good-2", "null-created", "empty"):
        assert status[good] == ("completed", None, 0)
    for bad in ("truncated", "no-embedded", "null-id", "missing"):
        assert status[bad][0] == "failed" and status[bad][1] and status[bad][2] is None


def test_only_exact_endpoint_and_pending_jobs_load(spark):
    ledger, objects, table = tables(spark)
    ledger = ledger.withColumn("endpoint", F.lit("Events"))
    load = silver.silver_load(ledger, objects, table, NOW)
    assert {r.event_id for r in load.silver.collect()} == {"e1", "e7"}


def test_change_set(spark):
    ledger, objects, table = tables(spark)
    load = silver.silver_load(ledger, objects, table, NOW)
    actions = {r.event_id: r.action for r in silver.change_set(table, load.winners).collect()}
    assert actions == {"e1": "update", "e2": "insert", "e3": "insert"}
    again = {r.action for r in silver.change_set(load.silver, load.winners).collect()}
    assert again == {"unchanged"}


def test_fill_rates_count_values_per_source(spark):
    from tidepool.plans.audits import silver_fill_rates
    cols = {c: None for c in SILVER_COLUMNS}
    rows = [("a", {**cols, "event_id": "e1", "event_name": "x"}), ("a", {**cols, "event_id": "e2"}),
            ("b", {**cols, "event_id": "e3", "event_name": "y"})]
    from pyspark.sql import types as T
    schema = T.StructType([*SILVER.fields, T.StructField("source_system", T.StringType())])
    df = spark.createDataFrame([tuple(r[c] for c in SILVER_COLUMNS) + (s,) for s, r in rows], schema)
    got = {(r.source_system, r.column_name): (r.events, r.filled, r.share)
           for r in silver_fill_rates(df).collect()}
    assert got[("a", "event_name")] == (2, 1, 0.5)
    assert got[("b", "event_name")] == (1, 1, 1.0)
    assert got[("a", "locale")] == (2, 0, 0.0)
    assert len(got) == 2 * len(SILVER_COLUMNS)
