"""Ready-to-run jobs over a folder of tables.

Each function takes a Spark session and a folder holding the tables as
``{name}.parquet`` and returns the job's result as a DataFrame. Jobs that
change tables write new versions into a fresh folder under the session's
shared checkpoint folder (``spark.checkpoint.dir``); the input folder is
only read. Run parameters default to the close of the tables' time window:
``NOW`` for every stamp and ``INGEST_DATE`` for names and paths.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool import session
from tidepool.functions import identity, naming
from tidepool.operators import envelope, writes
from tidepool.operators import ledger as ledger_ops
from tidepool.operators import schema as schema_ops
from tidepool.plans import audits, bronze, corrections, drift, history, loading, pipeline
from tidepool.plans import silver as silver_plan
from tidepool.schemas import LANDED, LANDED_PARTITIONS, LEDGER, SILVER
from tidepool.sources import fetch, formats
from tidepool.sources import objects as object_zone
from tidepool.streaming import alerts
from tidepool.streaming import jobs as streams
from tidepool.store import TableStore, open_tables

NOW = dt.datetime(2026, 7, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
INGEST_DATE = dt.date(2026, 7, 1)
EVENTS = "events"
#: When jobs left in processing are released, after the window's close.
RESTARTED = dt.datetime(2026, 7, 3, 0, 0, 0, tzinfo=dt.timezone.utc)
#: Changed ledger rows, appended since the ledger's snapshot.
SEGMENTS = "ledger_segments"

TABLES = ("arrivals", "ingest_ledger", "landed_objects", "silver_event_state", "event_staging",
          "fetch_requests", "fetch_replies", "ledger_segments")
SCHEMAS = {"ingest_ledger": LEDGER, "landed_objects": LANDED, "silver_event_state": SILVER}


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table of the folder."""
    session.prepare(spark)
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    schema = SCHEMAS.get(name)
    return df.select(*schema.fieldNames()) if schema is not None else df


def store_for(spark: SparkSession, tables_dir: str, job: str, on_write=None,
              folder: str | None = None) -> TableStore:
    """A store whose starting tables are those of ``tables_dir``.

    It keeps what jobs write in ``folder``, which later jobs and sessions can
    open again to go on from there; without one, in a fresh folder."""
    session.prepare(spark)
    return open_tables(spark, tables_dir, folder or session.new_run_dir(spark, job), TABLES,
                       schemas=SCHEMAS, on_write=on_write)


# -- pipeline jobs ---------------------------------------------------------

def ingest_run(spark: SparkSession, tables_dir: str, on_write=None,
               store: TableStore | None = None) -> DataFrame:
    """Fetch new pages, register and land them, triage repeats, then load
    every pending events payload into the silver table; returns the table."""
    store = store or store_for(spark, tables_dir, "ingest_run", on_write)
    return pipeline.ingest_run(store, read(spark, tables_dir, "fetch_requests"),
                               read(spark, tables_dir, "fetch_replies"), NOW, INGEST_DATE,
                               deliveries=read(spark, tables_dir, "arrivals"))


def silver_load(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Load every pending events payload into the silver table; returns it."""
    store = store or store_for(spark, tables_dir, "silver_load")
    load = silver_plan.silver_load(store.read(pipeline.LEDGER), store.read(pipeline.OBJECTS),
                                   store.read(pipeline.SILVER), NOW)
    table = store.replace(pipeline.SILVER, load.silver)
    store.replace(pipeline.LEDGER, load.ledger)
    load.release()
    return table


def silver_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending silver jobs of the events endpoint with their stored bytes."""
    return silver_plan.silver_inputs(read(spark, tables_dir, "ingest_ledger"),
                                     read(spark, tables_dir, "landed_objects"), "Events")


def upsert_last_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the events of every stored page that a job points to into the
    silver table, the latest occurrence of each event winning whole."""
    rows = audits.job_events(read(spark, tables_dir, "ingest_ledger"),
                             read(spark, tables_dir, "landed_objects"))
    table, _ = writes.merge_last_wins(read(spark, tables_dir, "silver_event_state"),
                               rows.where(F.col("event_id").isNotNull()), "event_id",
                               silver_plan.ORDER)
    store = store_for(spark, tables_dir, "upsert_last_wins")
    return store.replace(pipeline.SILVER, table)


def silver_replay(spark: SparkSession, tables_dir: str, batch_id: str | None = None,
                  endpoint: str | None = EVENTS, store: TableStore | None = None) -> DataFrame:
    """Requeue failed silver work (by batch id, else by endpoint), reload all
    pending payloads and return the requeued jobs."""
    store = store or store_for(spark, tables_dir, "silver_replay")
    return pipeline.silver_replay(store, NOW, batch_id=batch_id, endpoint=endpoint).requeued


def ingest_then_replay(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Ingest, list the failed silver jobs and replay them, all on one store:
    one row per failure, with whether it was there before and its status after
    the replay, to see which failures a replay mends."""
    store = store or store_for(spark, tables_dir, "ingest_then_replay")
    before = (read(spark, tables_dir, "ingest_ledger").where("silver_status = 'failed'")
              .select("content_hash", F.lit(True).alias("failed_before")))
    ingest_run(spark, tables_dir, store=store)
    failures = store.replace("replayed_failures", failed_silver(spark, tables_dir, store=store))
    silver_replay(spark, tables_dir, store=store)
    after = store.read(pipeline.LEDGER).select("ingestion_id", "content_hash", "silver_status")
    return (after.join(failures.select("ingestion_id"), "ingestion_id", "left_semi").join(before, "content_hash", "left")
            .select("content_hash", F.coalesce("failed_before", F.lit(False)).alias("failed_before"), "silver_status"))


def silver_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the silver table from every stored events payload whose bronze
    stage completed; the payloads skipped as bad are saved beside it."""
    store = store_for(spark, tables_dir, "silver_rebuild")
    table, skipped = silver_plan.silver_rebuild(store.read(pipeline.LEDGER), store.read(pipeline.OBJECTS))
    store.replace("skipped_payloads", skipped)
    return store.replace(pipeline.SILVER, table)


def silver_change_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a silver load would do to each winning event: insert, update or nothing."""
    ledger, objects = read(spark, tables_dir, "ingest_ledger"), read(spark, tables_dir, "landed_objects")
    silver = read(spark, tables_dir, "silver_event_state")
    load = silver_plan.silver_load(ledger, objects, silver, NOW)
    store = store_for(spark, tables_dir, "silver_change_set")
    changes = store.replace("silver_changes", silver_plan.change_set(silver, load.winners))
    load.release()
    return changes


def bronze_retry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requeue failed events bronze jobs, claim jobs pending in both stages and
    store their bytes again; returns one row per claimed job."""
    store = store_for(spark, tables_dir, "bronze_retry")
    r = bronze.bronze_retry(store.read(pipeline.LEDGER), store.read(pipeline.OBJECTS), NOW,
              deliveries=read(spark, tables_dir, "arrivals"))
    report = store.replace("claimed_jobs", r.claimed)
    store.append(pipeline.OBJECTS, r.new_objects, partition_by=LANDED_PARTITIONS)
    store.replace(pipeline.LEDGER, r.ledger)
    return report


def bronze_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retry failed bronze work, fetch every request, register and land new
    content; returns the ledger afterwards."""
    store = store_for(spark, tables_dir, "bronze_ingest")
    run = pipeline.bronze_ingest(store, read(spark, tables_dir, "fetch_requests"),
                                 read(spark, tables_dir, "fetch_replies"), NOW, INGEST_DATE,
                                 deliveries=read(spark, tables_dir, "arrivals"))
    return run.ledger


def arrivals_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze from the landing feed: register new contents, store storable
    ones raw, triage repeats; returns the ledger afterwards."""
    store = store_for(spark, tables_dir, "arrivals_ingest")
    reg = bronze.register_and_land(store.read(pipeline.LEDGER), store.read(pipeline.OBJECTS),
                                   read(spark, tables_dir, "arrivals"), NOW, INGEST_DATE,
                                   bronze.ARRIVAL_ORDER, storable_only=True)
    store.append(pipeline.OBJECTS, reg.new_objects, partition_by=LANDED_PARTITIONS)
    return store.replace(pipeline.LEDGER, reg.ledger)


def duplicate_triage(spark: SparkSession, tables_dir: str,
                     store: TableStore | None = None) -> DataFrame:
    """For deliveries of registered bytes: requeue failed silver work, and
    when some job should run silver, load every pending events payload.
    Returns the decisions, taken on the ledger before any change."""
    store = store or store_for(spark, tables_dir, "duplicate_triage")
    delivered = ledger_ops.fingerprinted(read(spark, tables_dir, "arrivals")).select("content_hash")
    t = bronze.duplicate_triage(delivered, store.read(pipeline.LEDGER))
    decisions = store.replace("triage_decisions", t.decisions)
    ledger = store.replace(pipeline.LEDGER, t.ledger)
    if decisions.where("run_silver").limit(1).count() > 0:
        load = silver_plan.silver_load(ledger, store.read(pipeline.OBJECTS), store.read(pipeline.SILVER), NOW)
        store.replace(pipeline.SILVER, load.silver)
        store.replace(pipeline.LEDGER, load.ledger)
        load.release()
    return decisions


# -- ledger transitions and listings ---------------------------------------

def _transition(spark, tables_dir, job, fn) -> DataFrame:
    """Apply a ledger transition, save the changed jobs and the new ledger,
    and return the ledger with its ``changed`` flag."""
    store = store_for(spark, tables_dir, job)
    after = fn(store.read(pipeline.LEDGER))
    changed = store.replace("changed_jobs", ledger_ops.changed_jobs(after)).select("ingestion_id", F.lit(True).alias("changed"))
    ledger = store.replace(pipeline.LEDGER, ledger_ops.without_flag(after))
    return ledger.join(changed, "ingestion_id", "left").select(*LEDGER.fieldNames(), F.coalesce("changed", F.lit(False)).alias("changed"))


def start_bronze(spark, tables_dir):
    """Claim every pending bronze job: processing, started now."""
    return _transition(spark, tables_dir, "start_bronze", lambda led: ledger_ops.start(led, "bronze", NOW))


def complete_bronze(spark, tables_dir):
    """Finish every bronze job in progress with its whole-second duration."""
    return _transition(spark, tables_dir, "complete_bronze",
                       lambda led: ledger_ops.complete(led, "bronze", NOW))


def fail_bronze(spark, tables_dir, message: str = "object store unavailable"):
    """Fail every bronze job in progress with a message."""
    return _transition(spark, tables_dir, "fail_bronze", lambda led: ledger_ops.fail(led, "bronze", message))


def start_silver(spark, tables_dir):
    """Claim every pending silver job: processing, started now."""
    return _transition(spark, tables_dir, "start_silver", lambda led: ledger_ops.start(led, "silver", NOW))


def complete_silver(spark, tables_dir):
    """Finish every silver job in progress with its whole-second duration."""
    return _transition(spark, tables_dir, "complete_silver",
                       lambda led: ledger_ops.complete(led, "silver", NOW))


def fail_silver(spark, tables_dir, message: str = "bad payload"):
    """Fail every silver job in progress with a message."""
    return _transition(spark, tables_dir, "fail_silver", lambda led: ledger_ops.fail(led, "silver", message))


def requeue_bronze(spark, tables_dir, endpoint: str = EVENTS):
    """Send failed bronze jobs of an endpoint back to pending."""
    return _transition(spark, tables_dir, "requeue_bronze",
                       lambda led: ledger_ops.requeue_endpoint(led, "bronze", endpoint))


def requeue_silver(spark, tables_dir, endpoint: str = EVENTS):
    """Send failed silver jobs of an endpoint back to pending."""
    return _transition(spark, tables_dir, "requeue_silver",
                       lambda led: ledger_ops.requeue_endpoint(led, "silver", endpoint))


def requeue_silver_batch(spark, tables_dir):
    """Send failed silver jobs back to pending for every batch id in the ledger."""
    return _transition(spark, tables_dir, "requeue_silver_batch",
                       lambda led: ledger_ops.requeue_batches(led, led.select("batch_id")))


def reset_job(spark, tables_dir):
    """Reset every job with a stage left in processing to pending in both stages."""
    stuck = (F.col("bronze_status") == "processing") | (F.col("silver_status") == "processing")
    return _transition(spark, tables_dir, "reset_job", lambda led: ledger_ops.reset(led, stuck))


def ledger_init(spark, tables_dir):
    """Create the ledger if absent; an existing ledger is left as it is."""
    store = store_for(spark, tables_dir, "ledger_init")
    return store.create(pipeline.LEDGER, LEDGER)


def ledger_register(spark, tables_dir):
    """Register each new distinct delivered payload; returns the new rows.
    Deliveries of known content are reported with the job that holds it."""
    store = store_for(spark, tables_dir, "ledger_register")
    ledger = store.read(pipeline.LEDGER)
    # Hash the bytes once; both the report and the registration use the digests.
    delivered = ledger_ops.fingerprinted(read(spark, tables_dir, "arrivals")).drop("content") \
        .persist(StorageLevel.MEMORY_AND_DISK)
    store.replace("duplicate_deliveries", delivered.select("arrival_id", "content_hash")
                  .join(ledger.select("content_hash", "ingestion_id"), "content_hash", "inner")
                  .dropDuplicates(["arrival_id"]))
    rows = ledger_ops.new_registrations(delivered, ledger, NOW, INGEST_DATE, bronze.ARRIVAL_ORDER)
    new = store.append(pipeline.LEDGER + "_new", rows)
    store.append(pipeline.LEDGER, new)
    delivered.unpersist()
    return new


def pending_bronze(spark, tables_dir):
    """Jobs waiting for the bronze stage."""
    return ledger_ops.pending_bronze(read(spark, tables_dir, "ingest_ledger"))


def pending_silver(spark, tables_dir):
    """Jobs whose bronze stage completed and whose silver stage waits."""
    return ledger_ops.pending_silver(read(spark, tables_dir, "ingest_ledger")).select(*ledger_ops.JOB_COLUMNS)


def failed_silver(spark, tables_dir, endpoint: str = EVENTS, store: TableStore | None = None):
    """Failed silver jobs of one endpoint with their error messages."""
    ledger = store.read(pipeline.LEDGER) if store else read(spark, tables_dir, "ingest_ledger")
    return ledger_ops.failed_silver(ledger, endpoint)


def job_by_batch(spark, tables_dir):
    """Jobs and both statuses for the batch id of every stored raw object."""
    objects = read(spark, tables_dir, "landed_objects")
    ids = objects.where(F.col("zone") == "raw").select(
        identity.last_path_segment("file_path").alias("batch_id"))
    return ledger_ops.job_by_batch(read(spark, tables_dir, "ingest_ledger"), ids)


# -- flattening of stored pages --------------------------------------------

def _json_pages(spark, tables_dir):
    objects = audits.json_objects(read(spark, tables_dir, "landed_objects"))
    pages = envelope.with_document(objects.select("file_path", "content"))
    return envelope.explode_events(pages, keep=("file_path",))


def explode_envelope(spark, tables_dir):
    """One row per event element of every stored JSON page, with its scalar fields."""
    return _json_pages(spark, tables_dir).select("file_path", "pos", *envelope.scalar_fields())


def unnest_struct(spark, tables_dir):
    """The date fields of every event lifted to unprefixed columns, as text."""
    return _json_pages(spark, tables_dir).select("file_path", "pos", *envelope.date_fields_text())


def nested_extract(spark, tables_dir):
    """The eight related ids of every event."""
    return _json_pages(spark, tables_dir).select("file_path", "pos", *envelope.related_ids())


def select_rename(spark, tables_dir):
    """Every event as the 23 silver columns, still as text."""
    return _json_pages(spark, tables_dir).select("file_path", "pos", *envelope.silver_text_columns())


def parse_temporal(spark, tables_dir):
    """Every event's local date, local time and start instant, strictly parsed."""
    return _json_pages(spark, tables_dir).select("file_path", "pos", *envelope.temporal_columns())


def silver_events(spark, tables_dir):
    """Every stored events page as typed silver rows; no filter, no deduplication."""
    return envelope.silver_rows(_json_pages(spark, tables_dir), keep=("file_path", "pos"))


def schema_drift(spark, tables_dir):
    """Fields that stored event elements carry beyond the declared event schema."""
    return drift.schema_drift(_json_pages(spark, tables_dir))


def snake_case_columns(spark, tables_dir):
    """Every field name seen in stored pages and CSV headers, with its
    snake_case column name and whether that name collides."""
    return drift.field_names(read(spark, tables_dir, "landed_objects"))


# -- payload sources -------------------------------------------------------

def payload_validation(spark, tables_dir):
    """Why each delivery cannot be flattened, or how many events it holds."""
    store = store_for(spark, tables_dir, "payload_validation")
    result = store.replace("payload_reasons", audits.payload_validation(read(spark, tables_dir, "arrivals")))
    store.replace("quarantine", result.where(F.col("reason").isNotNull()))
    return result


def scan_json(spark, tables_dir):
    """Per stored JSON object: parses or not, top-level keys, event count."""
    return audits.scan_json(read(spark, tables_dir, "landed_objects"))


def scan_csv(spark, tables_dir):
    """The records of every stored CSV object, every field as text."""
    objects = read(spark, tables_dir, "landed_objects").where(F.col("content_type") == "text/csv")
    return formats.scan_csv(objects)


def scan_parquet(spark, tables_dir):
    """The silver table read from its Parquet files with their stored schema."""
    session.prepare(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/silver_event_state.parquet")


def apply_schema(spark, tables_dir):
    """CSV records with snake_case names, typed leniently to the silver schema."""
    records = naming.snake_case_columns(scan_csv(spark, tables_dir))
    return schema_ops.apply_schema(records)


def load_by_type(spark, tables_dir):
    """Each delivery read by its declared type: record count or the error."""
    return loading.load_by_type(read(spark, tables_dir, "arrivals"))


def land_raw(spark, tables_dir):
    """Store new delivered bytes raw at their zone path; returns all objects."""
    store = store_for(spark, tables_dir, "land_raw")
    new = object_zone.land_raw(read(spark, tables_dir, "arrivals"), store.read(pipeline.OBJECTS),
                               NOW, INGEST_DATE)
    return store.append(pipeline.OBJECTS, new, partition_by=LANDED_PARTITIONS)


def list_zone(spark, tables_dir, source_system: str = "tixhub", endpoint: str = EVENTS,
              zone: str = "raw"):
    """Stored objects of one source, endpoint and zone, without bytes."""
    return object_zone.list_zone(read(spark, tables_dir, "landed_objects"), source_system, endpoint, zone)


def read_raw(spark, tables_dir):
    """The stored bytes of every ledger job, marking missing objects."""
    jobs = read(spark, tables_dir, "ingest_ledger").select("ingestion_id", "file_path")
    return object_zone.read_raw(jobs, read(spark, tables_dir, "landed_objects")).select(
        "ingestion_id", "file_path", "content", "found")


def fingerprint(spark, tables_dir):
    """Content hash and byte size of every delivery."""
    a = read(spark, tables_dir, "arrivals")
    return a.select("arrival_id", identity.content_hash("content").alias("content_hash"),
                    identity.byte_size("content").alias("bytes_size")).dropDuplicates(["arrival_id"])


def batch_id(spark, tables_dir):
    """Batch id of every delivery with bytes."""
    a = read(spark, tables_dir, "arrivals").where(F.col("content").isNotNull())
    b = identity.batch_id("source_system", "endpoint", INGEST_DATE, identity.content_hash("content"),
                          "file_type")
    return a.select("arrival_id", b.alias("batch_id")).dropDuplicates(["arrival_id"])


def zone_path(spark, tables_dir, clean: bool = False):
    """Raw (or clean) zone path of every delivery with bytes."""
    a = read(spark, tables_dir, "arrivals").where(F.col("content").isNotNull())
    b = identity.batch_id("source_system", "endpoint", INGEST_DATE, identity.content_hash("content"),
                          "file_type")
    path = identity.zone_path("source_system", "endpoint", b, clean)
    return a.select("arrival_id", path.alias("file_path")) \
        .dropDuplicates(["arrival_id"])


def api_fetch(spark, tables_dir):
    """Fetch every request with up to three attempts; page bytes or the error."""
    store = store_for(spark, tables_dir, "api_fetch")
    return store.replace("fetched_pages", fetch.fetch_from_replies(read(spark, tables_dir, "fetch_requests"),
                                                             read(spark, tables_dir, "fetch_replies")))


# -- audits and reports ----------------------------------------------------

def _audit(name):
    return getattr(audits, name)


def orphan_objects(spark, tables_dir):
    """Stored objects no ledger job points to."""
    return _audit("orphan_objects")(read(spark, tables_dir, "landed_objects"),
                                    read(spark, tables_dir, "ingest_ledger"))


def missing_objects(spark, tables_dir):
    """Completed bronze jobs whose stored object is missing."""
    return _audit("missing_objects")(read(spark, tables_dir, "ingest_ledger"),
                                     read(spark, tables_dir, "landed_objects"))


def object_integrity(spark, tables_dir):
    """Stored bytes checked against the ledger's hash, size and file type."""
    return _audit("object_integrity")(read(spark, tables_dir, "ingest_ledger"),
                                      read(spark, tables_dir, "landed_objects"))


def duplicate_deliveries(spark, tables_dir):
    """Repeated deliveries of identical bytes and whether each content is registered."""
    return _audit("duplicate_deliveries")(read(spark, tables_dir, "arrivals"),
                                          read(spark, tables_dir, "ingest_ledger"))


def ingest_volume_daily(spark, tables_dir):
    """Daily delivery volume per source and endpoint."""
    return _audit("ingest_volume_daily")(read(spark, tables_dir, "arrivals"))


def ledger_status_summary(spark, tables_dir):
    """Jobs and bytes per source, endpoint and stage statuses."""
    return _audit("ledger_status_summary")(read(spark, tables_dir, "ingest_ledger"))


def retry_backlog(spark, tables_dir):
    """Failed work waiting for replay by endpoint, stage and error."""
    return _audit("retry_backlog")(read(spark, tables_dir, "ingest_ledger"))


def stuck_jobs(spark, tables_dir, limit_seconds: int = 3600):
    """Stage runs left in processing for longer than the limit."""
    return _audit("stuck_jobs")(read(spark, tables_dir, "ingest_ledger"), NOW, limit_seconds)


def ledger_consistency_check(spark, tables_dir):
    """Every broken stage-bookkeeping rule per job."""
    return _audit("ledger_consistency_check")(read(spark, tables_dir, "ingest_ledger"))


def fetch_attempt_stats(spark, tables_dir):
    """Fetch reliability per source and endpoint."""
    return _audit("fetch_attempt_stats")(read(spark, tables_dir, "fetch_requests"),
                                         read(spark, tables_dir, "fetch_replies"))


def stage_duration_quantiles(spark, tables_dir):
    """Approximate median, 90th and 99th percentile stage run times per endpoint."""
    return _audit("stage_duration_quantiles")(read(spark, tables_dir, "ingest_ledger"))


def _job_events(spark, tables_dir, extra=()):
    return _audit("job_events")(read(spark, tables_dir, "ingest_ledger"),
                                read(spark, tables_dir, "landed_objects"), extra)


def event_conflicts(spark, tables_dir):
    """Events that different stored pages report with different statuses."""
    return _audit("event_conflicts")(_job_events(spark, tables_dir))


def event_status_history(spark, tables_dir):
    """Status history of every event across stored pages, one row per change."""
    return _audit("event_status_history")(_job_events(spark, tables_dir))


def approx_distinct_events(spark, tables_dir):
    """Approximate distinct events each source delivered in stored pages."""
    return _audit("approx_distinct_events")(_job_events(spark, tables_dir, ("source_system",)))


# -- keyed writes ----------------------------------------------------------

STAGED_COLUMNS = ("event_name", "event_url", "venue_id", "local_date", "local_time",
                  "event_datetime", "status_code")


def key_check(spark, tables_dir):
    """Staging rows that break the event_id key."""
    return writes.key_check(read(spark, tables_dir, "event_staging"), "event_id", "row_id")


def _keyed_write(spark, tables_dir, mode: str) -> DataFrame:
    store = store_for(spark, tables_dir, f"write_{mode}")
    result = writes.write_by_mode(store.read(pipeline.SILVER), read(spark, tables_dir, "event_staging"), mode,
                 "event_id", STAGED_COLUMNS, ("row_id",))
    store.replace("quarantined_staging", result.quarantined)
    return store.replace(pipeline.SILVER, result.table)


def write_append(spark, tables_dir):
    """Insert staged events whose key is not in the silver table yet."""
    return _keyed_write(spark, tables_dir, "append")


def write_upsert(spark, tables_dir):
    """Upsert staged columns into the silver table, nulls included."""
    return _keyed_write(spark, tables_dir, "upsert")


def write_replace(spark, tables_dir):
    """Replace the silver table by the staged rows."""
    return _keyed_write(spark, tables_dir, "replace")


def write_by_mode(spark, tables_dir, mode: str = "upsert"):
    """Keyed write chosen by mode name; unknown modes are refused."""
    return _keyed_write(spark, tables_dir, mode)


def create_table(spark, tables_dir):
    """Create the silver table from its column mapping unless it exists."""
    store = store_for(spark, tables_dir, "create_table")
    return store.create(pipeline.SILVER, SILVER)


def csv_payload_load(spark, tables_dir):
    """Upsert the records of pending CSV payloads into the silver table."""
    store = store_for(spark, tables_dir, "csv_payload_load")
    table, ledger = loading.csv_payload_load(store.read(pipeline.LEDGER), store.read(pipeline.OBJECTS),
                        store.read(pipeline.SILVER), NOW)
    table = store.replace(pipeline.SILVER, table)
    store.replace(pipeline.LEDGER, ledger)
    return table


# -- streaming -------------------------------------------------------------

# ``folder`` holds a stream's output and progress; a job started again with the
# folder of one that was stopped goes on where that left off.

def _arrivals_stream_source(tables_dir: str) -> str:
    # A glob selecting the one arrivals file lets the file stream read it.
    return f"{tables_dir.rstrip('/')}/arrivals.parque[t]"


def streaming_register(spark, tables_dir, files_per_batch: int | None = None, folder: str | None = None):
    """Register deliveries continuously, deduplicated by content hash."""
    session.prepare(spark)
    out = folder or session.new_run_dir(spark, "streaming_register")
    return streams.register_stream(spark, _arrivals_stream_source(tables_dir),
                                   read(spark, tables_dir, "ingest_ledger"),
                           out, NOW, INGEST_DATE, files_per_batch)


def streaming_landing(spark, tables_dir, files_per_batch: int | None = None, folder: str | None = None):
    """Land delivered bytes continuously in the raw zone, each path once."""
    session.prepare(spark)
    out = folder or session.new_run_dir(spark, "streaming_landing")
    return streams.landing_stream(spark, _arrivals_stream_source(tables_dir),
                                  read(spark, tables_dir, "landed_objects"),
                          out, NOW, INGEST_DATE, files_per_batch)


def streaming_silver_upsert(spark, tables_dir, files_per_batch: int | None = None, folder: str | None = None):
    """Keep the silver table current from the delivery stream."""
    session.prepare(spark)
    out = folder or session.new_run_dir(spark, "streaming_silver_upsert")
    return streams.silver_stream(spark, _arrivals_stream_source(tables_dir),
                         read(spark, tables_dir, "silver_event_state"), out, files_per_batch)


def silver_fill_rates(spark, tables_dir):
    """How often each silver column has a value, per source, across stored pages."""
    return _audit("silver_fill_rates")(_job_events(spark, tables_dir, ("source_system",)))


def payload_size_profile(spark, tables_dir):
    """Payload size distribution per source and endpoint."""
    return audits.payload_size_profile(read(spark, tables_dir, "arrivals"))


def endpoint_variants(spark, tables_dir):
    """Endpoint spellings that differ only in case or white space, with their use."""
    return audits.endpoint_variants(read(spark, tables_dir, "arrivals"),
                                    read(spark, tables_dir, "ingest_ledger"))


def sink_schema(spark, tables_dir):
    """The silver table's sink schema: types per column, the key, null counts."""
    declared = {c: t for c, t in schema_ops.SILVER_TYPES.items() if isinstance(t, str)}
    return writes.sink_schema(read(spark, tables_dir, "silver_event_state"), "event_id", declared)


# -- looking back over stored pages ------------------------------------------

def ledger_compaction(spark, tables_dir, store: TableStore | None = None):
    """Fold the ledger's appended segments into one snapshot and return it.

    The snapshot is saved before the folded segments leave the segment table,
    so a stop in between only means that they are folded again. Segments that
    another job appends meanwhile stay."""
    store = store or store_for(spark, tables_dir, "ledger_compaction")
    version = store.version(SEGMENTS)
    segments = store.read(SEGMENTS, version)
    ledger = store.replace(pipeline.LEDGER, history.compacted_ledger(store.read(pipeline.LEDGER), segments))
    store.replace(SEGMENTS, segments.limit(0), version)
    return ledger


def current_ledger(store: TableStore) -> DataFrame:
    """The ledger with its appended segments folded in, for listings."""
    return history.compacted_ledger(store.read(pipeline.LEDGER), store.read(SEGMENTS))


def release_stuck_jobs(spark, tables_dir, now: dt.datetime = RESTARTED, limit_seconds: int = 3600,
                       store: TableStore | None = None):
    """Free the jobs that a crash left in processing, by appending their changed
    rows to the ledger as a new segment; returns it, empty if no job is stuck."""
    store = store or store_for(spark, tables_dir, "release_stuck_jobs")
    last = store.read(SEGMENTS).agg(F.max("segment_id")).first()[0]
    rows = history.released_jobs(current_ledger(store), now, limit_seconds)
    segment = store.replace("released_jobs", rows.select(
        F.lit((last or 0) + 1).cast("long").alias("segment_id"), F.lit(now).cast("timestamp").alias("appended_at"), "*"))
    if not segment.isEmpty():
        store.append(SEGMENTS, segment)
    return segment


def ledger_rebuild(spark, tables_dir):
    """Recreate a lost ledger from the stored raw objects, ready for loading."""
    store = store_for(spark, tables_dir, "ledger_rebuild")
    return store.replace(pipeline.LEDGER, history.rebuilt_ledger(store.read(pipeline.OBJECTS)))


def silver_lineage(spark, tables_dir):
    """The job, page and array position that last wrote each silver row."""
    return history.silver_lineage(read(spark, tables_dir, "silver_event_state"),
                                  read(spark, tables_dir, "ingest_ledger"), read(spark, tables_dir, "landed_objects"))


def superseded_payloads(spark, tables_dir):
    """Stored pages that can be archived: other pages overwrote all their events."""
    return history.superseded_payloads(read(spark, tables_dir, "ingest_ledger"), read(spark, tables_dir, "landed_objects"))


def stale_events(spark, tables_dir):
    """Events still to come that no page has confirmed for 30 days."""
    return history.stale_events(read(spark, tables_dir, "silver_event_state"), read(spark, tables_dir, "ingest_ledger"),
                                read(spark, tables_dir, "landed_objects"), read(spark, tables_dir, "arrivals"), NOW)


def silver_history_scd2(spark, tables_dir):
    """Every version of each event with its span of validity, saved as a table."""
    store = store_for(spark, tables_dir, "silver_history_scd2")
    return store.replace("silver_history", history.silver_versions(store.read(pipeline.LEDGER), store.read(pipeline.OBJECTS)))


def streaming_change_alerts(spark, tables_dir, files_per_batch: int | None = None, folder: str | None = None):
    """Alerts on events whose status, date, time or venue a delivery changes."""
    session.prepare(spark)
    out = folder or session.new_run_dir(spark, "streaming_change_alerts")
    return alerts.change_alerts(spark, _arrivals_stream_source(tables_dir), read(spark, tables_dir, "silver_event_state"),
                                out, files_per_batch)


# -- corrections from stored pages -------------------------------------------

def withdraw_source(spark, tables_dir, source_system: str = "boxline", store: TableStore | None = None):
    """Take a source's pages back out of the silver table; returns the table."""
    store = store or store_for(spark, tables_dir, "withdraw_source")
    table, ledger = corrections.withdraw_source(store.read(pipeline.SILVER), store.read(pipeline.LEDGER),
                                                store.read(pipeline.OBJECTS), source_system)
    table = store.replace(pipeline.SILVER, table)
    store.replace(pipeline.LEDGER, ledger)
    return table


def silver_add_column(spark, tables_dir, name: str = "segment_name", path: str = "$.classifications[0].segment.name"):
    """The silver table with a further field of the stored pages as a column."""
    store = store_for(spark, tables_dir, "silver_add_column")
    table = corrections.with_event_field(store.read(pipeline.SILVER), store.read(pipeline.LEDGER), store.read(pipeline.OBJECTS),
                                         name, path)
    store.schemas[pipeline.SILVER] = table.schema
    return store.replace(pipeline.SILVER, table)


def event_links(spark, tables_dir):
    """Every event's venues and attractions, saved as a table."""
    store = store_for(spark, tables_dir, "event_links")
    return store.replace("event_links", corrections.event_links(store.read(pipeline.LEDGER), store.read(pipeline.OBJECTS)))


def store_repair(spark, tables_dir, store: TableStore | None = None):
    """Restore lost and altered pages from other copies; one row per damaged job.

    Lost pages are appended. Only altered ones make the table be written anew."""
    store = store or store_for(spark, tables_dir, "store_repair")
    objects = store.read(pipeline.OBJECTS)
    repair = corrections.store_repair(store.read(pipeline.LEDGER), objects, read(spark, tables_dir, "arrivals"), NOW)
    report, restored = store.replace("damaged_jobs", repair.report), store.replace("restored_objects", repair.restored)
    if report.where("damage = 'altered' AND repaired").isEmpty():
        store.append(pipeline.OBJECTS, restored, partition_by=LANDED_PARTITIONS)
    else:
        kept = objects.join(restored.select("file_path"), "file_path", "left_anti")
        store.replace(pipeline.OBJECTS, kept.unionByName(restored))
    store.replace(pipeline.LEDGER, repair.ledger)
    return report


def gold_refresh(spark, tables_dir, store: TableStore | None = None):
    """Load pending pages, then recount the gold table of events per segment,
    month and status; returns every group with its number before and after.

    The recount reads three columns of a table that the load has just written,
    and mends a gold table that an earlier, stopped run left behind."""
    store = store or store_for(spark, tables_dir, "gold_refresh")
    before = store.replace("event_counts_before", corrections.event_counts(store.read(pipeline.SILVER)))
    silver = silver_load(spark, tables_dir, store)
    gold = store.replace("event_counts", corrections.event_counts(silver))
    return store.replace("event_count_changes", corrections.changed_counts(before, gold))
