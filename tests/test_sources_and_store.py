"""File loading by type, struct unnesting and the table store."""

import pytest
from pyspark.sql import functions as F

from tidepool.operators.envelope import unnest
from tidepool.schemas import LEDGER
from tidepool.sources.formats import read_files
from tidepool.store import TableStore


def test_files_round_trip_in_three_formats(spark, sf001, tmp_path):
    orders = spark.read.parquet(f"{sf001}/orders.parquet").select(
        "o_orderkey", "o_orderstatus", "o_totalprice", "o_orderpriority")
    orders.write.json(str(tmp_path / "j"))
    orders.write.option("header", True).csv(str(tmp_path / "c"))
    orders.write.parquet(str(tmp_path / "p"))
    want = sorted(tuple(r) for r in orders.collect())
    j = read_files(spark, str(tmp_path / "j"), "json", schema=orders.schema, json_lines=True)
    p = read_files(spark, str(tmp_path / "p"), "parquet")
    c = read_files(spark, str(tmp_path / "c"), "csv")
    assert sorted(tuple(r) for r in j.select(*orders.columns).collect()) == want
    assert sorted(tuple(r) for r in p.collect()) == want
    assert all(f.dataType.typeName() == "string" for f in c.schema.fields)
    assert c.count() == len(want)
    with pytest.raises(ValueError):
        read_files(spark, str(tmp_path / "p"), "xml")


def test_json_documents_pretty_printed(spark, tmp_path):
    # Made-up page files for the test: one pretty-printed, one compact.
    (tmp_path / "a.json").write_text('{\n  "_embedded": {\n    "events": [{"id": "e1"}, {"id": "e2"}]\n  }\n}\n')
    (tmp_path / "b.json").write_text('{"_embedded": {"events": [{"id": "e3"}]}}')
    df = read_files(spark, str(tmp_path), "json")
    ids = sorted(r.id for r in df.select(F.explode("_embedded.events").alias("e")).select("e.id").collect())
    assert ids == ["e1", "e2", "e3"]


def test_csv_files_keep_quotes_newlines_and_leading_zeros(spark, tmp_path):
    # Made-up CSV file for the test.
    (tmp_path / "x.csv").write_bytes(b'id,name,code\r\n1,"a, ""b""\nc",007\r\n')
    rows = read_files(spark, str(tmp_path / "x.csv"), "csv").collect()
    assert [tuple(r) for r in rows] == [("1", 'a, "b"\nc', "007")]


def test_unnest_lifts_fields_and_refuses_clashes(spark):
    df = spark.createDataFrame([(1, (2, 3), 4)], "a int, s struct<x:int,y:int>, b int")
    assert unnest(df, "s").columns == ["a", "x", "y", "b"]
    clash = spark.createDataFrame([(1, (2,))], "x int, s struct<x:int>")
    with pytest.raises(ValueError):
        unnest(clash, "s")


def test_store_versions_and_create(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"), schemas={"ledger": LEDGER})
    first = store.create("ledger", LEDGER)
    assert first.count() == 0 and first.columns == LEDGER.fieldNames()
    store.append("t", spark.range(3).withColumn("v", F.lit("a")))
    store.append("t", spark.range(3, 5).withColumn("v", F.lit("b")))
    assert store.read("t").count() == 5
    store.replace("t", spark.range(1).withColumn("v", F.lit("c")))
    store.append("t", spark.range(7, 8).withColumn("v", F.lit("d")))
    assert sorted(tuple(r) for r in store.read("t").collect()) == [(0, "c"), (7, "d")]
    again = store.create("ledger", LEDGER)
    assert again.count() == 0


def test_store_ignores_writes_cut_short(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    store.replace("t", spark.range(2))
    # A snapshot cut short: data files without the commit marker.
    spark.range(100).write.parquet(str(tmp_path / "cut"))
    partial = tmp_path / "store" / "t" / "000002-snap"
    partial.mkdir()
    for f in (tmp_path / "cut").glob("*.parquet"):
        (partial / f.name).write_bytes(f.read_bytes())
    assert store.read("t").count() == 2
    store.append("t", spark.range(5, 6))
    assert sorted(r.id for r in store.read("t").collect()) == [0, 1, 5]
    assert (tmp_path / "store" / "t" / "000003-append" / "_SUCCESS").exists()
