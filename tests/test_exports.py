"""Documents cut at every possible place. All documents are made up."""

import json

import pytest
from pyspark.sql import functions as F

from tidepool.operators.envelope import EVENT
from tidepool.sources.exports import read_exports


def event(i):
    return {"id": f"e{i}", "name": 'a "quoted, [odd] {name}" \\', "nested": {"list": [1, [2, {"x": "]},"}], []]}, "é": "日本, \\\""}


GOOD = {"_links": {"self": {"href": "a,b"}, "all": [{"x": 1}, [2]]}, "_embedded": {"other": [[1, 2], "x,"], "events": [event(i) for i in range(12)]},
        "page": {"size": 1}}
DOCUMENTS = {
    "good": json.dumps(GOOD), "pretty": "\n" + json.dumps(GOOD, indent=2, ensure_ascii=False) + "\n",
    "cut": json.dumps(GOOD)[:-1], "empty": '{"_embedded": {"events": [ ]}}', "comma": '{"_embedded": {"events": [{"id": "a"}, ]}}',
    "junk": json.dumps(GOOD) + " x", "inner": json.dumps(GOOD).replace('"id": "e7"', '"id" "e7"'), "no id": '{"_embedded": {"events": [{"id": "a"}, {}]}}',
    "none": '{"page": {"a": [1, 2]}}', "text": '{"_embedded": {"events": "x"}}', "twice": '{"_embedded": {"events": [{"id": "a"}], "events": [{"id": "b"}]}}',
    "blank": "  "}
REASONS = {"cut": "bad_json", "comma": "bad_json", "junk": "bad_json", "inner": "bad_json", "no id": "null_id", "none": "no_events",
           "text": "no_events", "blank": "bad_json"}


@pytest.mark.parametrize("block", [61, 1000, 1 << 20])
def test_documents_are_read_alike_in_blocks_of_any_size(spark, tmp_path, block):
    for name, text in DOCUMENTS.items():
        (tmp_path / f"source_system={name}").mkdir()
        (tmp_path / f"source_system={name}" / "all.json").write_bytes(text.encode())
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    spark.conf.set("spark.sql.files.openCostInBytes", 0)
    try:
        read = read_exports(spark, str(tmp_path))
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert {r.source_system: r.reason for r in read.outcomes.collect()} == {n: REASONS.get(n) for n in DOCUMENTS}
    rows = read.events.select("source_system", "block", "at", F.to_json(EVENT).alias("event")).orderBy("source_system", "block", "at").collect()
    got = {}
    for r in rows:
        got.setdefault(r.source_system, []).append(json.loads(r.event))
    assert got == {"good": GOOD["_embedded"]["events"], "pretty": GOOD["_embedded"]["events"], "twice": [{"id": "b"}]}


def test_a_document_in_parts_is_read_as_one(spark, tmp_path):
    lines = json.dumps(GOOD, indent=1, ensure_ascii=False).splitlines()
    for name, end in (("whole", len(lines)), ("cut", -1)):
        rows = spark.createDataFrame(list(enumerate(lines[:end])), "n int, value string").repartitionByRange(7, "n").sortWithinPartitions("n")
        rows.select("value").write.text(str(tmp_path / f"source_system={name}"))
    assert len(list((tmp_path / "source_system=whole").glob("part-*"))) == 7
    read = read_exports(spark, str(tmp_path))
    assert {r.source_system: r.reason for r in read.outcomes.collect()} == {"whole": None, "cut": "bad_json"}
    events = read.events.orderBy("block", "at").select(F.to_json(EVENT)).collect()
    assert [json.loads(r[0]) for r in events] == GOOD["_embedded"]["events"]
