"""Jobs that look back over what was stored: recover the ledger, fold its
changes, trace events to the pages that wrote them and find pages and events
that are out of date.

Payload bytes are read and parsed where they are scanned; only ids, paths and
times are shuffled, and rows are picked per key with map-side aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions.identity import byte_size, content_hash, last_path_segment
from tidepool.operators.dedup import pick_per_key
from tidepool.operators.joins import sized
from tidepool.operators.ledger import reset
from tidepool.plans.audits import event_status_history, is_stuck
from tidepool.plans.silver import DEFAULT_ENDPOINT, JOB_META, ORDER, classify, exploded_with_reason, flattened, good_rows, written_rows
from tidepool.schemas import COMPLETED, LEDGER, LEDGER_COLUMNS, PENDING, SILVER_COLUMNS, SILVER_KEY

#: The order in which jobs wrote rows: by run, then as within one load.
WRITES = ("silver_finished_at", *ORDER)

FILE_TYPES = {"application/json": "json", "text/csv": "csv", "application/octet-stream": "parquet"}


def compacted_ledger(ledger: DataFrame, segments: DataFrame) -> DataFrame:
    """The ledger with every job's newest segment row in place of its own.

    ``segments`` holds whole ledger rows and ``segment_id``; the highest wins,
    whatever the writers' clocks say. Folding the same segments again, or older
    ones first, gives the same ledger."""
    newest = sized(pick_per_key(segments, "ingestion_id", ["segment_id"], columns=LEDGER_COLUMNS))
    kept = ledger.join(newest.select("ingestion_id"), "ingestion_id", "left_anti")
    return kept.select(*LEDGER_COLUMNS).unionByName(newest.select(*LEDGER_COLUMNS))


def released_jobs(ledger: DataFrame, now, limit_seconds: int = 3600) -> DataFrame:
    """The ledger rows of jobs left in processing, back to pending in both stages."""
    stuck = is_stuck("bronze", now, limit_seconds) | is_stuck("silver", now, limit_seconds)
    return reset(ledger.where(stuck)).select(*LEDGER_COLUMNS)


def rebuilt_ledger(objects: DataFrame) -> DataFrame:
    """A ledger made from the raw objects alone: one job per distinct content,
    stored already and waiting for its silver load. The earliest object of a
    content describes it. Ids come from the hash, so a rerun gives the same."""
    raw = objects.where("zone = 'raw' AND content IS NOT NULL").select(
        content_hash("content").alias("content_hash"), byte_size("content").alias("bytes_size"),
        "file_path", "source_system", "endpoint", "content_type", "landed_at")
    first = pick_per_key(raw, "content_hash", ["landed_at", "file_path"], last=False)
    file_type = F.coalesce(*[F.when(F.col("content_type") == mime, F.lit(name)) for mime, name in FILE_TYPES.items()],
                           F.lit("unknown"))
    known = {
        "ingestion_id": F.regexp_replace(F.substring("content_hash", 1, 32), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"),
        "file_type": file_type,
        "source_url": F.format_string("https://api.%s.example.net/v1/listings/%s", "source_system", "endpoint"),
        "batch_id": last_path_segment("file_path"),
        "created_at": F.col("landed_at"), "bronze_started_at": F.col("landed_at"), "bronze_finished_at": F.col("landed_at"),
        "bronze_run_duration_seconds": F.lit(0), "bronze_status": F.lit(COMPLETED), "silver_status": F.lit(PENDING)}
    return first.select(*[
        known.get(f.name, F.col(f.name) if f.name in first.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in LEDGER.fields])


def silver_lineage(silver: DataFrame, ledger: DataFrame, objects: DataFrame,
                   endpoint: str = DEFAULT_ENDPOINT) -> DataFrame:
    """Per silver row the job, page and array position that last wrote it, or
    nulls if no completed job's page holds the event."""
    last = pick_per_key(written_rows(writers(ledger, endpoint), flattened(objects)), SILVER_KEY, WRITES,
                        columns=["ingestion_id", "batch_id", "file_path", "pos"])
    return silver.select(SILVER_KEY).join(last, SILVER_KEY, "left")


def writers(ledger: DataFrame, endpoint: str = DEFAULT_ENDPOINT) -> DataFrame:
    """The jobs that wrote silver rows, if their page is good."""
    return ledger.where((F.col("silver_status") == COMPLETED) & (F.col("endpoint") == endpoint)).select(
        *JOB_META, "silver_finished_at", "source_system")


def rebuilding(ledger: DataFrame, endpoint: str) -> DataFrame:
    """The jobs whose pages a rebuild of the silver table reads."""
    return ledger.where((F.col("bronze_status") == COMPLETED) & (F.col("endpoint") == endpoint)).select(*JOB_META)


def superseded_payloads(ledger: DataFrame, objects: DataFrame, endpoint: str = DEFAULT_ENDPOINT) -> DataFrame:
    """Good pages none of whose events is the current one, with their size and
    number of events: a rebuild without them gives the same silver table."""
    jobs = sized(rebuilding(ledger, endpoint).where("file_type = 'json'"))
    pages = sized(flattened(objects).select("file_path", "reason", "pos", SILVER_KEY))  # parsed once, read twice
    winners = pick_per_key(written_rows(jobs, pages), SILVER_KEY, ORDER, columns=["file_path"])
    good = pages.where("reason IS NULL").groupBy("file_path").agg(F.count("pos").cast("int").alias("events"))
    sizes = objects.select("file_path", byte_size("content").alias("size"))
    return (good.join(jobs.select("file_path"), "file_path", "left_semi").join(winners.select("file_path"), "file_path", "left_anti")
            .join(sizes, "file_path").select("file_path", "size", "events"))


def stale_events(silver: DataFrame, ledger: DataFrame, objects: DataFrame, arrivals: DataFrame, now: dt.datetime,
                 limit: dt.timedelta = dt.timedelta(days=30), endpoint: str = DEFAULT_ENDPOINT) -> DataFrame:
    """Events still to come that no good page, stored or delivered, has listed
    within ``limit`` before ``now``, with the time they were last seen."""
    stored = written_rows(rebuilding(ledger, endpoint), flattened(objects)).select(SILVER_KEY, F.col("created_at").alias("seen"))
    delivered = classify(arrivals.where(F.col("endpoint") == endpoint)
                         .select("content", "file_type", F.col("arrived_at").alias("seen")))
    listed = good_rows(exploded_with_reason(delivered, ("seen",)), ("seen",)).select(SILVER_KEY, "seen")
    last = stored.unionByName(listed).groupBy(SILVER_KEY).agg(F.max("seen").alias("last_seen"))
    coming = silver.where(F.col("local_date") >= F.lit(now.date())).select(SILVER_KEY, "local_date")
    return coming.join(last, SILVER_KEY, "left").where(
        F.col("last_seen").isNull() | (F.col("last_seen") < F.lit(now - limit).cast("timestamp")))


def silver_versions(ledger: DataFrame, objects: DataFrame, endpoint: str = DEFAULT_ENDPOINT) -> DataFrame:
    """Every version of every event with the span in which it was valid.

    Of rows with the same time only the last was ever current. A version is a
    run of equal rows, so the skew-safe status history finds it when the whole
    row takes the place of the status."""
    rows = written_rows(rebuilding(ledger, endpoint), flattened(objects))
    current = pick_per_key(rows, [SILVER_KEY, "created_at"], ["batch_id", "pos"],
                           columns=["batch_id", "pos", *SILVER_COLUMNS])
    runs = event_status_history(current.withColumn("status_code", F.struct(*SILVER_COLUMNS)))
    return runs.select("status_code.*", F.col("seq").alias("version"), "valid_from", "valid_to",
                       F.col("valid_to").isNull().alias("is_current"))
