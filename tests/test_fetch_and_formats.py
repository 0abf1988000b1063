"""The fetch retry policy, canonical pages, and CSV and Parquet payloads."""

import io
import json

import pyarrow as pa
import pyarrow.parquet as pq

from tidepool.sources import fetch, formats

# Made-up replies of a remote API for the test.
PAGE = '{"b": "é",  "a": [1, 2.50]}'


def replies(spark, rows):
    return spark.createDataFrame(rows, fetch.REPLY_SCHEMA)


def test_retry_policy(spark):
    reqs = spark.createDataFrame([(i,) for i in range(1, 6)], "request_id long")
    rows = [
        (1, 1, 200, PAGE.encode(), None),
        (2, 1, None, None, "ConnectTimeout"), (2, 2, 503, b"{}", None), (2, 3, 200, PAGE.encode(), None),
        (3, 1, 500, b"x", None), (3, 2, None, None, "ReadError"), (3, 3, 429, b"x", None),
        (3, 4, 200, PAGE.encode(), None),
        (4, 1, 200, b"<html>not json</html>", None),
        (5, 1, 401, b"x?apikey=SECRET123", "bad https://h/x?apikey=SECRET123"),
    ]
    got = {r.request_id: r for r in fetch.fetch_from_replies(reqs, replies(spark, rows)).collect()}
    canonical = json.dumps(json.loads(PAGE)).encode()
    assert (bytes(got[1].content), got[1].attempts, got[1].waited_seconds, got[1].error) == (canonical, 1, 0, None)
    assert (bytes(got[2].content), got[2].attempts, got[2].waited_seconds) == (canonical, 3, 4)
    assert (got[3].content, got[3].attempts, got[3].waited_seconds) == (None, 3, 4)
    assert got[3].error
    assert (got[4].content, got[4].attempts, got[4].waited_seconds) == (None, 1, 0)
    assert "SECRET123" not in got[5].error


def test_canonical_form_escapes_non_ascii():
    assert fetch.canonical_json_bytes('{"k":"é😀"}'.encode()) == b'{"k": "\\u00e9\\ud83d\\ude00"}'
    assert fetch.canonical_json_bytes(b"{broken") is None


def test_fetch_live_uses_injected_transport(spark):
    calls, waits = [], []

    def transport(url, params):
        calls.append(url)
        return (200, PAGE.encode(), None) if len(calls) >= 3 else (None, None, "ConnectTimeout")
    reqs = spark.createDataFrame([(7, {"city": "Oslo"})], "request_id long, params map<string,string>")
    got = fetch.fetch_live(reqs.coalesce(1), lambda r: "https://example.invalid/x", transport,
                           waits.append).collect()
    assert [r.attempt for r in got] == [1, 2, 3]


def test_csv_records_edge_cases():
    # Made-up CSV page for the test: padded code, doubled quote, quoted newline, CRLF.
    text = 'eventId,eventName,priceCode\r\ne1,"Cup, ""Live""",007\r\ne2,"two\nlines",\r\n'
    header, recs = formats.csv_records(text)
    assert header == ["eventId", "eventName", "priceCode"]
    assert recs == [["e1", 'Cup, "Live"', "007"], ["e2", "two\nlines", ""]]


def test_scan_csv_and_record_counts(spark):
    text = 'eventId,eventName,venueId,localDate,localTime,statusCode,priceCode\r\ne1,"a ""b""",v,2026-01-01,19:30,onsale,007\r\n'
    buf = io.BytesIO()
    pq.write_table(pa.table({"x": [1, 2, 3]}), buf)
    df = spark.createDataFrame([("p1", bytearray(text.encode()))], "file_path string, content binary")
    rows = formats.scan_csv(df).collect()
    assert [tuple(r) for r in rows] == [("p1", 1, "e1", 'a "b"', "v", "2026-01-01", "19:30", "onsale", "007")]
    assert formats.count_records_bytes(text.encode(), "csv") == (1, None)
    assert formats.count_records_bytes(buf.getvalue(), "parquet") == (3, None)
    assert formats.count_records_bytes(b"junk", "parquet")[0] is None
    assert formats.count_records_bytes(b"<x/>", "xml")[1].startswith("unsupported")


def test_json_key_paths():
    doc = '{"a": [{"b": 1}, [{"c": 2}]], "d": {"e": null}}'
    assert formats.json_key_paths(doc) == ["a", "a[].b", "a[][].c", "d", "d.e"]
    assert formats.json_keys(doc) == ["a", "b", "c", "d", "e"]


def test_live_replies_feed_the_retry_policy(spark):
    # Made-up remote side for the test: request 1 fails twice, request 2 never answers.
    counts = {}

    def transport(url, params):
        counts[url] = counts.get(url, 0) + 1
        if url.endswith("/1") and counts[url] >= 3:
            return 200, PAGE.encode(), None
        return (None, None, "ConnectTimeout") if url.endswith("/2") else (503, b"{}", None)
    reqs = spark.createDataFrame([(1, {}), (2, {"page": "1"})], "request_id long, params map<string,string>")
    replies = fetch.fetch_live(reqs.coalesce(1), lambda r: f"https://example.invalid/{r['request_id']}",
                               transport, lambda s: None)
    got = {r.request_id: r for r in fetch.fetch_from_replies(reqs, replies).collect()}
    assert (got[1].attempts, got[1].waited_seconds, got[1].error) == (3, 4, None)
    assert bytes(got[1].content) == json.dumps(json.loads(PAGE)).encode()
    assert (got[2].content, got[2].attempts, got[2].waited_seconds) == (None, 3, 4)
