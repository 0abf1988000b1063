"""The ingestion ledger: registration, listings and guarded status transitions.

A transition takes the ledger, the requested jobs and the current instant,
and returns the whole ledger afterwards with a ``changed`` flag. A row
changes only when it is requested and its guard holds; everything else is
copied as it was. Requests are a boolean column over the ledger or a
DataFrame of ``ingestion_id`` (optionally with ``error_msg``), joined once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.identity import batch_id, byte_size, content_hash, job_id, zone_path
from tidepool.functions.temporal import rounded_seconds
from tidepool.operators.dedup import pick_per_key
from tidepool.operators.joins import join_sized
from tidepool.schemas import COMPLETED, FAILED, LEDGER, LEDGER_COLUMNS, PENDING, PROCESSING

JOB_COLUMNS = ("ingestion_id", "batch_id", "file_path", "endpoint")

Requested = Column | DataFrame | None


def ledger_init(spark: SparkSession, existing: DataFrame | None) -> DataFrame:
    """The ledger if it exists, else an empty one with the 19 columns."""
    return existing if existing is not None else spark.createDataFrame([], LEDGER)


def _ts(now) -> Column:
    return now if isinstance(now, Column) else F.lit(now).cast("timestamp")


def transition(ledger: DataFrame, guard: Column, sets: Mapping[str, Column],
               requested: Requested = None) -> DataFrame:
    """Apply ``sets`` to requested rows whose ``guard`` holds; add ``changed``."""
    if isinstance(requested, DataFrame):
        req = requested.select("ingestion_id", *[c for c in requested.columns if c == "error_msg"])
        req = req.dropDuplicates(["ingestion_id"]).withColumn("_requested", F.lit(True))
        if "error_msg" in req.columns:
            req = req.withColumnRenamed("error_msg", "_req_error_msg")
        df = join_sized(ledger, req, "ingestion_id", "left")
        flag = F.coalesce(F.col("_requested"), F.lit(False))
    else:
        df = ledger
        flag = F.lit(True) if requested is None else F.coalesce(requested, F.lit(False))
    hit = flag & F.coalesce(guard, F.lit(False))
    df = df.withColumn("changed", hit)
    out = [F.when(F.col("changed"), sets[c]).otherwise(F.col(c)).alias(c) if c in sets else F.col(c)
           for c in LEDGER_COLUMNS]
    return df.select(*out, "changed")


def _status(stage: str) -> Column:
    return F.col(f"{stage}_status")


def start(ledger: DataFrame, stage: str, now, requested: Requested = None) -> DataFrame:
    """pending → processing, stamping the stage start."""
    return transition(ledger, _status(stage) == PENDING,
                      {f"{stage}_status": F.lit(PROCESSING), f"{stage}_started_at": _ts(now)},
                      requested)


def complete(ledger: DataFrame, stage: str, now, requested: Requested = None) -> DataFrame:
    """processing → completed, stamping the finish and whole-second duration."""
    return transition(ledger, _status(stage) == PROCESSING, {
        f"{stage}_status": F.lit(COMPLETED),
        f"{stage}_finished_at": _ts(now),
        f"{stage}_run_duration_seconds": rounded_seconds(f"{stage}_started_at", _ts(now)),
    }, requested)


def fail(ledger: DataFrame, stage: str, message: str | None, requested: Requested = None) -> DataFrame:
    """processing → failed with an error message (one message shared by both
    stages). With a DataFrame request carrying ``error_msg``, each job gets its own."""
    msg = F.lit(message)
    if isinstance(requested, DataFrame) and "error_msg" in requested.columns:
        msg = F.coalesce(F.col("_req_error_msg"), msg)
    return transition(ledger, _status(stage) == PROCESSING,
                      {f"{stage}_status": F.lit(FAILED), "error_msg": msg}, requested)


def _cleared(stage: str) -> dict[str, Column]:
    return {f"{stage}_status": F.lit(PENDING), "error_msg": F.lit(None).cast("string"),
            f"{stage}_started_at": F.lit(None).cast("timestamp"),
            f"{stage}_finished_at": F.lit(None).cast("timestamp"),
            f"{stage}_run_duration_seconds": F.lit(None).cast("long")}


def requeue(ledger: DataFrame, stage: str, requested: Requested = None) -> DataFrame:
    """failed → pending, clearing the error and that stage's timings."""
    return transition(ledger, _status(stage) == FAILED, _cleared(stage), requested)


def requeue_endpoint(ledger: DataFrame, stage: str, endpoint: str) -> DataFrame:
    """Requeue every failed job of one endpoint (compared exactly)."""
    return requeue(ledger, stage, F.col("endpoint") == F.lit(endpoint))


def requeue_batches(ledger: DataFrame, batch_ids: DataFrame) -> DataFrame:
    """Requeue the silver stage of failed jobs named by ``batch_id``."""
    ids = ledger.join(batch_ids.select("batch_id").distinct(), "batch_id", "left_semi") \
        .select("ingestion_id")
    return requeue(ledger, "silver", ids)


def reset(ledger: DataFrame, requested: Requested = None) -> DataFrame:
    """Both stages back to pending from any state, clearing errors and timings."""
    sets = {**_cleared("bronze"), **_cleared("silver")}
    return transition(ledger, F.lit(True), sets, requested)


def changed_jobs(after: DataFrame) -> DataFrame:
    """The jobs a transition changed, as (ingestion_id, batch_id, file_path, endpoint)."""
    return after.where("changed").select(*JOB_COLUMNS)


def without_flag(after: DataFrame) -> DataFrame:
    return after.select(*LEDGER_COLUMNS)


# -- listings --------------------------------------------------------------

def pending_bronze(ledger: DataFrame) -> DataFrame:
    return ledger.where((F.col("bronze_status") == PENDING) & (F.col("silver_status") == PENDING)) \
        .select(*JOB_COLUMNS)


def pending_silver(ledger: DataFrame, endpoint: str | None = None) -> DataFrame:
    cond = (F.col("bronze_status") == COMPLETED) & (F.col("silver_status") == PENDING)
    if endpoint is not None:
        cond = cond & (F.col("endpoint") == F.lit(endpoint))
    return ledger.where(cond)


def failed_silver(ledger: DataFrame, endpoint: str) -> DataFrame:
    return ledger.where((F.col("silver_status") == FAILED) & (F.col("endpoint") == F.lit(endpoint))) \
        .select(*JOB_COLUMNS, "error_msg")


def job_by_batch(ledger: DataFrame, batch_ids: DataFrame) -> DataFrame:
    return ledger.join(batch_ids.select("batch_id").distinct(), "batch_id", "left_semi") \
        .select(*JOB_COLUMNS, "bronze_status", "silver_status")


# -- registration ----------------------------------------------------------

def fingerprinted(deliveries: DataFrame, content: str = "content") -> DataFrame:
    """Deliveries with bytes, with ``content_hash`` and ``bytes_size`` added."""
    return (deliveries.where(F.col(content).isNotNull())
            .withColumn("content_hash", content_hash(content))
            .withColumn("bytes_size", byte_size(content)))


def new_registrations(deliveries: DataFrame, ledger: DataFrame, now, ingest_date: dt.date,
                      order: tuple[str, ...]) -> DataFrame:
    """Ledger rows for contents the ledger does not know yet.

    ``deliveries`` are fingerprinted rows with source_system, endpoint,
    file_type and source_url; per new hash the first by ``order`` gives the
    row. The pick and the anti-join work on metadata only.
    """
    # Pick first, then drop known hashes: the pick aggregates on the map side,
    # so a page delivered over and over reaches the join as one row.
    return registration_rows(first_deliveries(deliveries, order), ledger, now, ingest_date)


DELIVERY_META = ("content_hash", "bytes_size", "source_system", "endpoint", "file_type", "source_url")


def first_deliveries(deliveries: DataFrame, order: tuple[str, ...]) -> DataFrame:
    """The first fingerprinted delivery per content hash by ``order``:
    metadata and the order columns."""
    return pick_per_key(deliveries.select(*DELIVERY_META, *order), "content_hash", list(order), last=False)


def registration_rows(first: DataFrame, ledger: DataFrame, now, ingest_date: dt.date) -> DataFrame:
    """Ledger rows for the first deliveries whose hash the ledger lacks."""
    first = first.join(ledger.select("content_hash"), "content_hash", "left_anti")
    b = batch_id("source_system", "endpoint", ingest_date, "content_hash", "file_type")
    rows = (first.withColumn("batch_id", b)
            .withColumn("file_path", zone_path("source_system", "endpoint", F.col("batch_id")))
            .withColumn("ingestion_id", job_id("content_hash"))
            .withColumn("created_at", _ts(now))
            .withColumn("bronze_status", F.lit(PENDING))
            .withColumn("silver_status", F.lit(PENDING)))
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) if f.name in rows.columns
                         else F.lit(None).cast(f.dataType).alias(f.name) for f in LEDGER.fields])
