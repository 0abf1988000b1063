"""Streaming jobs: several micro-batches, a stop and a restart, same result
as one batch run over the same deliveries."""

import datetime as dt
import json
import shutil
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of
from tidepool.operators.ledger import fingerprinted, new_registrations
from tidepool.schemas import ARRIVALS, LANDED
from tidepool.sources.objects import land_raw
from tidepool.streaming import jobs as sj
from tidepool.streaming.alerts import WATCHED, ChangedRows, FirstDelivery, change_alerts

NOW = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
DAY = dt.date(2026, 7, 1)


@pytest.fixture(scope="module")
def feed(spark, odd, tmp_path_factory):
    """The odd arrivals split into three files in arrival_id order."""
    folder = tmp_path_factory.mktemp("feed")
    arrivals = spark.read.parquet(f"{odd}/arrivals.parquet")
    ids = sorted({r.arrival_id for r in arrivals.select("arrival_id").collect()})
    cuts = [ids[0], ids[len(ids) // 3], ids[2 * len(ids) // 3], ids[-1] + 1]
    for i in range(3):
        part = arrivals.where((F.col("arrival_id") >= cuts[i]) & (F.col("arrival_id") < cuts[i + 1]))
        part.coalesce(1).write.parquet(str(folder / f"part-{i}"))
        # Give each batch a single file, named in order.
        src = next((folder / f"part-{i}").glob("*.parquet"))
        src.rename(folder / f"{i:03d}.parquet")
    return str(folder / "*.parquet"), arrivals


def test_register_stream_survives_a_stop(spark, odd, feed, tmp_path):
    source, arrivals = feed
    ledger = spark.read.parquet(f"{odd}/ingest_ledger.parquet")
    out = str(tmp_path / "run")
    sj.register_stream(spark, source, ledger, out, NOW, DAY, files_per_batch=1, max_batches=1)
    resumed = sj.register_stream(spark, source, ledger, out, NOW, DAY, files_per_batch=1)
    once = new_registrations(fingerprinted(arrivals), ledger, NOW, DAY, ("arrival_id",))
    assert rows_of(resumed.collect()) == rows_of(once.collect())
    assert resumed.groupBy("content_hash").count().where("count > 1").count() == 0


def test_landing_stream_survives_a_stop(spark, odd, feed, tmp_path):
    source, arrivals = feed
    objects = spark.read.parquet(f"{odd}/landed_objects.parquet")
    out = str(tmp_path / "run")
    sj.landing_stream(spark, source, objects, out, NOW, DAY, files_per_batch=1, max_batches=2)
    resumed = sj.landing_stream(spark, source, objects, out, NOW, DAY, files_per_batch=1)
    once = objects.unionByName(land_raw(arrivals, objects, NOW, DAY, order=("arrival_id",)))
    assert rows_of(resumed.collect()) == rows_of(once.select(*resumed.columns).collect())


def test_silver_stream_matches_batch_merge(spark, odd, feed, tmp_path):
    source, arrivals = feed
    table = spark.read.parquet(f"{odd}/silver_event_state.parquet")
    out = str(tmp_path / "run")
    sj.silver_stream(spark, source, table, out, files_per_batch=1, max_batches=1)
    resumed = sj.silver_stream(spark, source, table, out, files_per_batch=1)
    one_batch = sj.silver_stream(spark, source, table, str(tmp_path / "single"))
    assert rows_of(resumed.collect()) == rows_of(one_batch.collect())
    assert resumed.count() == resumed.select("event_id").distinct().count()


def test_epochs_are_written_once_and_partial_attempts_ignored(spark, tmp_path):
    from pyspark.sql import types as T

    from tidepool.streaming.epochs import committed_epochs, read_epochs, write_epoch
    root = str(tmp_path / "out")
    schema = T.StructType([T.StructField("x", T.LongType())])
    write_epoch(spark.createDataFrame([(1,)], schema), root, 0)
    write_epoch(spark.createDataFrame([(99,)], schema), root, 0)  # a replay: nothing written
    # An attempt cut short: data files but no commit marker.
    spark.createDataFrame([(7,)], schema).write.parquet(str(tmp_path / "cut"))
    partial = tmp_path / "out" / "epoch=1" / "attempt=zzz"
    partial.mkdir(parents=True)
    for f in (tmp_path / "cut").glob("*.parquet"):
        (partial / f.name).write_bytes(f.read_bytes())
    assert sorted(committed_epochs(spark, root)) == [0]
    assert [tuple(r) for r in read_epochs(spark, root, schema).collect()] == [(1, 0)]
    write_epoch(spark.createDataFrame([(2,)], schema), root, 1)
    assert sorted(tuple(r) for r in read_epochs(spark, root, schema).collect()) == [(1, 0), (2, 1)]


def test_change_alerts_survive_a_stop(spark, odd, feed, tmp_path):
    source, arrivals = feed
    table = spark.read.parquet(f"{odd}/silver_event_state.parquet")
    files = sorted(Path(source).parent.glob("*.parquet"))
    parts, whole = tmp_path / "parts", tmp_path / "whole"
    parts.mkdir()
    shutil.copy(files[0], parts)
    out = tmp_path / "run"
    change_alerts(spark, str(parts), table, str(out))
    # as if the run had stopped after writing its alerts, before saying so
    commits = out / "_checkpoint" / "commits"
    last = max((p for p in commits.iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
    for name in (last.name, f".{last.name}.crc"):
        (commits / name).rename(tmp_path / name)
    for file in files[1:]:
        shutil.copy(file, parts)
    resumed = change_alerts(spark, str(parts), table, str(out), files_per_batch=1)
    once = change_alerts(spark, source, table, str(whole))
    assert rows_of(resumed.collect()) == rows_of(once.collect()) and once.count() > 0


def test_alerts_compare_each_row_with_the_one_before(spark, tmp_path):
    """Made-up pages: a repeat, a content that comes first as another type, a null, a broken page."""
    page = lambda *events: json.dumps({"_embedded": {"events": [
        {"id": i, "dates": {"status": {"code": code}}} for i, code in events]}}).encode()
    rows = [(1, "json", page(("a", "on"), ("b", "on"))), (2, "json", page(("a", "off"), ("a", None))),
            (3, "json", page(("a", "on"), ("b", "on"))), (4, "csv", page(("b", "off"))), (5, "json", page(("b", "off"))),
            (6, "json", b"{"), (7, "json", page(("b", None))), (7, "json", page(("b", None)))]
    at = dt.datetime(2026, 1, 1)
    spark.createDataFrame([(i, "s", "events", kind, "u", at, content) for i, kind, content in rows], ARRIVALS).write.parquet(str(tmp_path / "in"))
    table = spark.createDataFrame([("a", "old")], "event_id string, status_code string")
    table = table.select("event_id", *[F.col("status_code") if c == "status_code" else F.lit(None).cast("string").alias(c) for c in WATCHED])
    got = change_alerts(spark, str(tmp_path / "in"), table, str(tmp_path / "out"))
    assert sorted((r.arrival_id, r.pos, r.event_id, r.changed, r.status_code) for r in got.collect()) == [
        (1, 0, "a", ["status_code"], "on"), (2, 0, "a", ["status_code"], "off"), (2, 1, "a", ["status_code"], None),
        (7, 0, "b", ["status_code"], None)]


def test_one_call_handles_many_contents_and_events():
    """Made-up rows of 500 events, each with a content of its own that comes again later."""
    class State(dict):
        containsKey, getValue, updateValue = dict.__contains__, dict.get, dict.__setitem__

    firsts, changes = FirstDelivery(), ChangedRows()
    for step in (firsts, changes):
        step.init(SimpleNamespace(getMapState=lambda *_: State()))
    rows = lambda start, code: pd.DataFrame([(start + i, f"{code}{i}", 0, f"e{i}", code, None, None, None) for i in range(500)],
                                            columns=["arrival_id", "content_hash", "pos", "event_id", *WATCHED])
    changes.handleInitialState((0,), rows(0, "old"), None)
    batch = [rows(1500, "b"), rows(1000, "a"), rows(500, "b")]
    new, = firsts.handleInputRows((0,), iter(batch), None)
    assert sorted(new["arrival_id"]) == list(range(500, 1500))
    alerts, = changes.handleInputRows((0,), iter([new]), None)
    assert sorted(zip(alerts["arrival_id"], alerts["status_code"])) == [(500 + i, "b" if i < 500 else "a") for i in range(1000)]
    assert all(changed == ["status_code"] for changed in alerts["changed"])
    again, = firsts.handleInputRows((0,), iter(batch), None)
    assert again.empty


def test_an_empty_endpoint_stays_empty_when_landed(spark, tmp_path):
    delivered = spark.createDataFrame([(1, "", b"{}")], "arrival_id long, endpoint string, content binary").selectExpr(
        "arrival_id", "'s' AS source_system", "endpoint", "'json' AS file_type", "'u' AS source_url", "current_timestamp() AS arrived_at", "content")
    delivered.write.parquet(str(tmp_path / "in"))
    landed = sj.landing_stream(spark, str(tmp_path / "in"), spark.createDataFrame([], LANDED), str(tmp_path / "out"), NOW, DAY)
    assert [(r.source_system, r.endpoint, r.zone) for r in landed.collect()] == [("s", "", "raw")]
