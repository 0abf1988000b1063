"""Payloads of unusual size or form, and jobs that share their tables."""

import json

import pytest
from pyspark.sql import functions as F

from tidepool import jobs
from tidepool.functions.payload import json_document
from tidepool.plans import audits
from tidepool.sources.fetch import REPLY_SCHEMA, canonical_json_bytes, fetch_from_replies, fetch_live
from tidepool.sources.formats import scan_csv


def test_a_long_csv_field_is_read_whole(spark):
    page = ("eventId,eventName\n1," + "x" * 140_000 + "\n").encode()
    row = scan_csv(spark.createDataFrame([("p", page)], "file_path string, content binary")).collect()
    assert len(row) == 1 and len(row[0].eventName) == 140_000


@pytest.mark.parametrize("text, whole", [
    ('{"a":1}', True), (" [1, 2] ", True), ("7", True), ('{"a":1}] junk', False), ('{"a":1},2', False),
    ('{"a":1}{"b":2}', False), ('{"a":', False), ("", False), ('1],"~end"] x', False)])
def test_only_one_whole_document_is_valid(spark, text, whole):
    df = spark.createDataFrame([(text.encode(),)], "content binary").select(json_document("content").alias("d"))
    assert df.select(F.col("d").isNotNull()).first()[0] is whole


def test_fetched_pages_hold_only_json_numbers():
    assert canonical_json_bytes(b'{"a": NaN}') is None and canonical_json_bytes(b"[Infinity]") is None
    assert json.loads(canonical_json_bytes(b"[1e400, 1.5, 2]")) == [10**400, 1.5, 2]


def test_every_request_is_sent_once_per_attempt(spark, tmp_path):
    log = str(tmp_path / "calls")

    def transport(url, params):  # invented replies: the first request always fails
        with open(log, "a") as f:
            f.write(url + "\n")
        return (500, b"", None) if url == "u0" else (200, b"{}", None)

    requests = spark.createDataFrame([(i, {}) for i in range(3)], "request_id long, params map<string,string>")
    replies = fetch_live(requests, lambda r: f"u{r['request_id']}", transport, lambda s: None)
    assert replies.schema == REPLY_SCHEMA
    assert fetch_from_replies(requests, replies).where("content IS NOT NULL").count() == 2
    assert sorted(open(log).read().split()) == ["u0"] * 3 + ["u1", "u2"]


def test_status_history_holds_when_shuffles_run_again(spark):
    rows = spark.range(400_000).select(
        F.concat(F.lit("e"), (F.col("id") % 5).cast("string")).alias("event_id"),
        (F.hash("id") % 3).cast("string").alias("status_code"), F.lpad(F.col("id").cast("string"), 7, "0").alias("batch_id"),
        F.timestamp_seconds(F.col("id") % 1000).alias("created_at"), F.lit(0).alias("pos"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got, want = audits.event_status_history(rows), audits.event_status_history_window(rows)
        assert got.exceptAll(want).count() == 0 and got.count() == want.count()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_jobs_on_one_folder_see_each_others_results(spark, sf001, tmp_path):
    first = jobs.store_for(spark, sf001, "shared", folder=str(tmp_path))
    rows = jobs.ingest_then_replay(spark, sf001, store=first).collect()
    again = jobs.store_for(spark, sf001, "shared", folder=str(tmp_path))
    failed = {r.content_hash for r in again.read("ingest_ledger").where("silver_status = 'failed'").collect()}
    assert {r.content_hash for r in rows if r.silver_status == "failed"} <= failed
    assert rows and not any(r.silver_status == "completed" and not r.failed_before for r in rows)
