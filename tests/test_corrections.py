"""Corrections of the silver table against plain Python over the stored pages."""

import hashlib
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of
from tidepool import jobs
from tidepool.plans import pipeline

SOURCE = "boxline"


def elements(spark, tables, status, order):
    """(order, job, event) of all good pages whose jobs completed a stage, in the order they were written."""
    pages = {r.file_path: bytes(r.content) for r in jobs.read(spark, tables, "landed_objects").collect()}
    out = []
    for j in jobs.read(spark, tables, "ingest_ledger").where(f"{status} = 'completed' AND endpoint = 'events' AND file_type = 'json'").collect():
        try:
            events = json.loads(pages[j.file_path].decode())["_embedded"]["events"]
            if not isinstance(events, list) or any(e.get("id") is None for e in events):
                continue
        except (KeyError, ValueError, TypeError, AttributeError):
            continue
        out += [([(j[c] is not None, j[c]) for c in order] + [pos], j, e) for pos, e in enumerate(events)]
    return sorted(out, key=lambda x: x[0])


WRITES = ("silver_finished_at", "created_at", "batch_id")


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_a_withdrawn_source_leaves_what_others_wrote(spark, request, tables, tmp_path):
    tables = request.getfixturevalue(tables)
    store = jobs.store_for(spark, tables, "withdraw", folder=str(tmp_path))
    before = {r.event_id: r for r in store.read(pipeline.SILVER).collect()}
    after = {r.event_id: r for r in jobs.withdraw_source(spark, tables, SOURCE, store).collect()}
    last, remaining = {}, {}
    for _, job, event in elements(spark, tables, "silver_status", WRITES):
        last[event["id"]] = job.source_system
        if job.source_system != SOURCE:
            remaining[event["id"]] = event
    taken = {i for i in before if last.get(i) == SOURCE}
    assert taken and set(after) == {i for i in before if i not in taken or i in remaining}
    assert all(after[i] == before[i] for i in after if i not in taken)
    assert all(after[i].event_name == remaining[i].get("name") for i in taken & set(after))
    left = jobs.history.silver_lineage(*(store.read(t) for t in (pipeline.SILVER, pipeline.LEDGER, pipeline.OBJECTS)))
    sources = store.read(pipeline.LEDGER).select("ingestion_id", "source_system")
    assert left.join(sources, "ingestion_id").where(f"source_system = '{SOURCE}'").isEmpty()
    again = jobs.withdraw_source(spark, tables, SOURCE, store)
    assert rows_of(again.collect()) == rows_of(after.values())


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_an_added_column_holds_what_the_last_write_says(spark, request, tables):
    tables = request.getfixturevalue(tables)
    want = dict.fromkeys(r.event_id for r in jobs.read(spark, tables, "silver_event_state").collect())
    for _, _, event in elements(spark, tables, "silver_status", WRITES):
        if event["id"] in want:
            first = (event.get("classifications") or [{}])[0]
            want[event["id"]] = (first.get("segment") or {}).get("name")
    got = jobs.silver_add_column(spark, tables)
    assert got.columns[-1] == "segment_name" and len(got.columns) == 24
    rows = got.collect()
    assert len(rows) == len(want) and {r.event_id: r.segment_name for r in rows} == want
    assert any(want.values())


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_links_name_all_venues_and_attractions(spark, request, tables):
    tables = request.getfixturevalue(tables)
    current = {e["id"]: e for _, _, e in elements(spark, tables, "bronze_status", WRITES[1:])}
    want = {}
    for event in current.values():
        for kind in ("venue", "attraction"):
            for pos, item in enumerate((event.get("_embedded") or {}).get(f"{kind}s") or []):
                if item.get("id") is not None:
                    want.setdefault((event["id"], kind, item["id"]), pos)
    got = jobs.event_links(spark, tables).collect()
    assert len(got) == len(want) and {(r.event_id, r.kind, r.linked_id): r.pos for r in got} == want
    firsts = {(r.event_id, r.kind): r.linked_id for r in got if r.pos == 0}
    for r in jobs.silver_rebuild(spark, tables).collect():
        assert (firsts.get((r.event_id, "venue")), firsts.get((r.event_id, "attraction"))) == (r.venue_id, r.attraction_id)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_damaged_pages_are_restored_from_copies(spark, request, tables, tmp_path):
    tables = request.getfixturevalue(tables)
    store = jobs.store_for(spark, tables, "repair", folder=str(tmp_path))
    objects = store.read(pipeline.OBJECTS)
    paths = [r.file_path for r in store.read(pipeline.LEDGER).where("bronze_status = 'completed'").select("file_path")
             .join(objects, "file_path", "left_semi").distinct().orderBy("file_path").limit(9).collect()]
    # made-up damage: some pages are lost, some cut short
    damaged = objects.where(~F.col("file_path").isin(paths[:4])).withColumn(
        "content", F.when(F.col("file_path").isin(paths[4:]), F.lit(b"cut")).otherwise(F.col("content")))
    store.replace(pipeline.OBJECTS, damaged)

    sha = lambda content: hashlib.sha256(bytes(content)).hexdigest()
    held = {r.file_path: sha(r.content) for r in store.read(pipeline.OBJECTS).collect()}
    copies = set(held.values()) | {sha(r.content) for r in jobs.read(spark, tables, "arrivals").collect() if r.content is not None}
    done = store.read(pipeline.LEDGER).where("bronze_status = 'completed'").collect()
    claims = {}
    for r in done:
        claims.setdefault(r.file_path, set()).add(r.content_hash)
    want = {r.ingestion_id: ("altered" if r.file_path in held else "missing", r.content_hash in copies and len(claims[r.file_path]) == 1)
            for r in done if held.get(r.file_path) != r.content_hash}
    got = jobs.store_repair(spark, tables, store)
    assert {r.ingestion_id: (r.damage, r.repaired) for r in got.collect()} == want and set(paths) <= {r.file_path for r in got.collect()}
    failed = {r.ingestion_id for r in store.read(pipeline.LEDGER).where("bronze_status = 'failed' AND error_msg LIKE 'the stored page%'").collect()}
    assert failed == {i for i, (_, repaired) in want.items() if not repaired}
    assert store.read(pipeline.OBJECTS).groupBy("file_path").count().where("count > 1").isEmpty()
    assert jobs.store_repair(spark, tables, store).isEmpty()


def test_the_gold_table_follows_the_silver_table(spark, sf001, tmp_path):
    store = jobs.store_for(spark, sf001, "gold", folder=str(tmp_path))

    def counted():
        return Counter((r.segment_id, r.local_date and r.local_date.replace(day=1), r.status_code) for r in store.read(pipeline.SILVER).collect())
    before = counted()
    rows = jobs.gold_refresh(spark, sf001, store).collect()
    after = counted()
    assert {(r.segment_id, r.month, r.status_code): (r.events, r.previous) for r in rows} == {k: (after[k], before[k]) for k in before | after}
    assert before != after and len(rows) == len(before | after)
    assert {(r.segment_id, r.month, r.status_code): r.events for r in store.read("event_counts").collect()} == after
