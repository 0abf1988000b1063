"""Column functions: names, dates and times, identity, JSON document validity."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidepool.functions import identity, naming, payload, temporal


@pytest.mark.parametrize("name,expected", [
    ("_embedded", "embedded"), ("dateTBD", "date_tbd"), ("subGenre", "sub_genre"),
    ("HTTPStatus", "httpstatus"), ("a1B", "a1_b"), ("Order  ID#", "order_id"), ("café", "caf"),
    ("eventId", "event_id"), ("__", ""),
])
def test_snake_case_python_and_spark_agree(spark, name, expected):
    assert naming.snake_case(name) == expected
    got = spark.createDataFrame([(name,)], "n string").select(naming.snake_case_col("n")).first()[0]
    assert got == expected


def test_snake_case_columns_refuses_collisions_and_empty_names(spark):
    with pytest.raises(ValueError):
        naming.snake_case_names(["aB", "a_b"])
    with pytest.raises(ValueError):
        naming.snake_case_names(["__"])
    df = spark.createDataFrame([(1, 2)], "dateTBD int, `Order  ID#` int")
    assert naming.snake_case_columns(df).columns == ["date_tbd", "order_id"]


def test_temporal_parsing(spark):
    rows = [("2026-02-30", "20:00", "2026-08-14T20:00:00-04:00"),
            ("2026", "20:00:05", "2026-08-14T20:00:00Z"),
            ("TBA", "25:00", "2026-08-14T20:00:00"),
            ("", "", None), ("2024-03-09", "7pm", "2026-08-14 20:00:00Z")]
    df = spark.createDataFrame(rows, "d string, t string, i string")
    got = df.select(temporal.parse_local_date("d"), temporal.parse_local_time("t"),
                    temporal.parse_instant("i")).collect()
    utc = dt.timezone.utc

    def as_utc(x):
        return x.astimezone(utc) if x is not None and x.tzinfo else x
    assert [tuple(r)[:2] for r in got] == [
        (None, "20:00:00"), (None, "20:00:05"), (None, None), (None, None), (dt.date(2024, 3, 9), None)]
    instants = [r[2] for r in got]
    assert instants[0].replace(tzinfo=None) == dt.datetime(2026, 8, 15, 0, 0)
    assert instants[1].replace(tzinfo=None) == dt.datetime(2026, 8, 14, 20, 0)
    assert instants[2:] == [None, None, None]


def test_rounded_seconds_half_away_from_zero(spark):
    df = spark.createDataFrame([(2_400_000,), (2_500_000,), (0,), (-2_500_000,)], "us long")
    start = F.timestamp_micros(F.lit(0))
    end = F.timestamp_micros(F.col("us"))
    got = [r[0] for r in df.select(temporal.rounded_seconds(start, end)).collect()]
    assert got == [2, 3, 0, -3]


def test_fingerprint_counts_bytes_not_characters(spark):
    df = spark.createDataFrame([(bytearray("é".encode()),)], "b binary")
    h, n = df.select(identity.content_hash("b"), identity.byte_size("b")).first()
    assert n == 2
    assert h == "4a99557e4033c3539de2eb65472017cad5f9557f7a0625a09f1c3f6e2ba69c4c"


def test_batch_id_zone_path_and_job_id(spark):
    df = spark.createDataFrame([("tixhub", "events", "ab" * 32, "json")], "s string, e string, h string, t string")
    b = identity.batch_id("s", "e", dt.date(2026, 7, 1), "h", "t")
    row = df.select(b.alias("b"), identity.zone_path("s", "e", b).alias("p"),
                    identity.zone_path("s", "e", b, clean=True).alias("c"),
                    identity.job_id("h").alias("j")).first()
    assert row.b == f"tixhub_events_2026-07-01_{'ab' * 32}.json"
    assert row.p == f"tixhub/events/raw/{row.b}" and row.c == f"tixhub/events/clean/{row.b}"
    assert row.j == "abababab-abab-abab-abab-abababababab"


# Made-up documents for the test, including broken ones.
DOCS = [
    ('{"_embedded": {"events": []}}', True, 0),
    ('{"_embedded": {"events": [{"id": "x"}]}}', True, 1),
    ('  {"a": 1}\n', True, None),
    ('[1, 2]', True, None),
    ('{"a": 1} trailing', False, None),
    ('{"a": 1}{"b": 2}', False, None),
    ('{"a": 1}, {"b": 2}', False, None),
    ('{"_embedded": {"events": [{"id": "x"}', False, None),
    ('', False, None),
    ('{"_embedded": {"events": {"id": "x"}}}', True, None),
]


def test_json_document_validity_and_events(spark):
    df = spark.createDataFrame([(bytearray(d.encode()),) for d, _, _ in DOCS], "c binary")
    got = df.select(payload.json_document("c").isNotNull(),
                    F.size(payload.events_array(payload.json_document("c")))).collect()
    for (doc, ok, n), (g_ok, g_n) in zip(DOCS, got):
        assert g_ok == ok, doc
        assert (g_n if g_n is not None and g_n >= 0 else None) == n, doc


def test_invalid_utf8_is_not_json(spark):
    df = spark.createDataFrame([(bytearray(b'{"a": "\xc3"}'),)], "c binary")
    assert df.select(payload.json_document("c").isNull()).first()[0]


def test_bool_at_accepts_only_json_booleans(spark):
    df = spark.createDataFrame([('{"a": true, "b": "true", "c": false, "d": null, "e": 1}',)], "t string")
    v = F.parse_json("t")
    row = df.select(*[payload.bool_at(v, f"$.{k}") for k in "abcdef"]).first()
    assert tuple(row) == (True, None, False, None, None, None)
