"""Laws of the jobs that look back over stored pages."""

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of
from tidepool import jobs
from tidepool.operators import ledger
from tidepool.plans import audits, history, pipeline, silver


def test_folding_segments_in_steps_or_again_changes_nothing(spark, sf001):
    stored, segments = (jobs.read(spark, sf001, t) for t in ("ingest_ledger", "ledger_segments"))
    once = rows_of(history.compacted_ledger(stored, segments).collect())
    middle = segments.approxQuantile("segment_id", [0.5], 0.01)[0]
    older = history.compacted_ledger(stored, segments.where(segments["segment_id"] <= middle))
    steps = history.compacted_ledger(older, segments.where(segments["segment_id"] > middle))
    assert rows_of(steps.collect()) == once
    assert rows_of(history.compacted_ledger(steps, segments).collect()) == once


def test_a_stop_after_the_snapshot_loses_no_row(spark, sf001, tmp_path):
    class Stopped(Exception):
        pass

    def stop(name, kind):
        if name == pipeline.LEDGER:
            raise Stopped

    want = rows_of(jobs.ledger_compaction(spark, sf001).collect())
    folder = str(tmp_path)
    try:
        jobs.ledger_compaction(spark, sf001, jobs.store_for(spark, sf001, "compaction", stop, folder))
    except Stopped:
        pass
    store = jobs.store_for(spark, sf001, "compaction", folder=folder)
    assert store.read(jobs.SEGMENTS).count() > 0
    assert rows_of(jobs.ledger_compaction(spark, sf001, store).collect()) == want
    assert store.read(jobs.SEGMENTS).count() == 0


def test_a_segment_appended_during_a_fold_is_folded_next(spark, sf001, tmp_path):
    def append(name, kind):  # another job appends while the snapshot is written
        if name == pipeline.LEDGER:
            late = jobs.read(spark, sf001, "ledger_segments").orderBy("ingestion_id", "segment_id").limit(1)
            jobs.store_for(spark, sf001, "late", folder=str(tmp_path)).append(
                "ledger_segments", late.withColumns({"segment_id": F.lit(10**9), "error_msg": F.lit("late")}))

    jobs.ledger_compaction(spark, sf001, jobs.store_for(spark, sf001, "compaction", append, str(tmp_path)))
    store = jobs.store_for(spark, sf001, "compaction", folder=str(tmp_path))
    assert store.read(pipeline.LEDGER).where("error_msg = 'late'").count() == 0
    assert store.read(jobs.SEGMENTS).count() == 1
    assert jobs.ledger_compaction(spark, sf001, store).where("error_msg = 'late'").count() == 1


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_releasing_stuck_jobs_appends_only_them(spark, request, tables, tmp_path):
    tables = request.getfixturevalue(tables)
    store = jobs.store_for(spark, tables, "release", folder=str(tmp_path))
    before = {r.ingestion_id: r for r in jobs.current_ledger(store).collect()}
    stuck = {r.ingestion_id for r in audits.stuck_jobs(jobs.current_ledger(store), jobs.RESTARTED).collect()}
    segment = jobs.release_stuck_jobs(spark, tables, store=store).collect()
    assert stuck and sorted(r.ingestion_id for r in segment) == sorted(stuck)
    assert len({r.segment_id for r in segment}) == 1
    after = {r.ingestion_id: r for r in jobs.current_ledger(store).collect()}
    assert {i for i in after if after[i] != before[i]} == stuck
    assert all(after[i].bronze_status == after[i].silver_status == "pending" and after[i].bronze_started_at is None for i in stuck)
    assert jobs.release_stuck_jobs(spark, tables, store=store).isEmpty()
    waiting = {r.ingestion_id for r in ledger.pending_bronze(jobs.current_ledger(store)).collect()}
    assert stuck <= waiting


def test_a_rebuild_needs_no_superseded_page(spark, sf001):
    stored, objects = (jobs.read(spark, sf001, t) for t in ("ingest_ledger", "landed_objects"))
    archived = jobs.superseded_payloads(spark, sf001)
    assert archived.count() > 0
    rest = objects.join(archived.select("file_path"), "file_path", "left_anti")
    assert rows_of(silver.silver_rebuild(stored, rest)[0].collect()) == rows_of(silver.silver_rebuild(stored, objects)[0].collect())
