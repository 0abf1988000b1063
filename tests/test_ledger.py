"""Ledger transitions from every pair of stage statuses."""

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from tidepool.operators import ledger as L
from tidepool.schemas import LEDGER, STATUSES

NOW = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
START = dt.datetime(2026, 6, 30, 23, 59, 57, 500000, tzinfo=dt.timezone.utc)


def all_pairs(spark):
    rows = []
    for i, (b, s) in enumerate(itertools.product(STATUSES, STATUSES)):
        r = {f.name: None for f in LEDGER.fields}
        r.update(ingestion_id=f"id-{i}", endpoint="events" if i % 2 == 0 else "Events",
                 bronze_status=b, silver_status=s, bronze_started_at=START, silver_started_at=START,
                 error_msg="old error", batch_id=f"b-{i}", file_path=f"p-{i}", content_hash=f"h-{i}")
        rows.append(tuple(r[f.name] for f in LEDGER.fields))
    return spark.createDataFrame(rows, LEDGER)


def by_id(df):
    return {r.ingestion_id: r for r in df.collect()}


@pytest.mark.parametrize("stage", ["bronze", "silver"])
def test_start_complete_fail(spark, stage):
    ledger = all_pairs(spark)
    before = by_id(ledger)
    for op, guard in [("start", "pending"), ("complete", "processing"), ("fail", "processing")]:
        if op == "start":
            after = L.start(ledger, stage, NOW)
        elif op == "complete":
            after = L.complete(ledger, stage, NOW)
        else:
            after = L.fail(ledger, stage, "boom")
        for iid, r in by_id(after).items():
            old = before[iid]
            hit = old[f"{stage}_status"] == guard
            assert r.changed == hit
            other = "silver" if stage == "bronze" else "bronze"
            assert r[f"{other}_status"] == old[f"{other}_status"]
            if not hit:
                assert r.asDict() == {**old.asDict(), "changed": False}
            elif op == "start":
                assert r[f"{stage}_status"] == "processing"
                assert r[f"{stage}_started_at"].astimezone(dt.timezone.utc) == NOW
            elif op == "complete":
                assert r[f"{stage}_status"] == "completed"
                assert r[f"{stage}_run_duration_seconds"] == 3  # 2.5 s rounds up
                assert r.error_msg == "old error"
            else:
                assert r[f"{stage}_status"] == "failed" and r.error_msg == "boom"
                assert r[f"{stage}_finished_at"] is None


def test_requeue_endpoint_and_reset(spark):
    ledger = all_pairs(spark)
    before = by_id(ledger)
    after = by_id(L.requeue_endpoint(ledger, "silver", "events"))
    for iid, r in after.items():
        old = before[iid]
        hit = old.silver_status == "failed" and old.endpoint == "events"
        assert r.changed == hit
        if hit:
            assert (r.silver_status, r.error_msg, r.silver_started_at) == ("pending", None, None)
            assert r.bronze_status == old.bronze_status
    stuck = (F.col("bronze_status") == "processing") | (F.col("silver_status") == "processing")
    reset = by_id(L.reset(ledger, stuck))
    for iid, r in reset.items():
        old = before[iid]
        hit = "processing" in (old.bronze_status, old.silver_status)
        assert r.changed == hit
        if hit:
            assert (r.bronze_status, r.silver_status, r.bronze_started_at, r.error_msg) == (
                "pending", "pending", None, None)


def test_requests_by_id_frame_and_unknown_ids(spark):
    ledger = all_pairs(spark)
    ids = spark.createDataFrame([("id-1",), ("id-1",), ("nope",)], "ingestion_id string")
    after = L.start(ledger, "bronze", NOW, ids)
    assert after.count() == 16
    assert {r.ingestion_id for r in after.where("changed").collect()} == {"id-1"}


def test_requeue_batches(spark):
    ledger = all_pairs(spark)
    failed = {r.batch_id for r in ledger.where("silver_status = 'failed'").collect()}
    after = L.requeue_batches(ledger, ledger.select("batch_id"))
    assert {r.batch_id for r in after.where("changed").collect()} == failed
