"""Bronze stage: retry failed jobs, fetch or take delivered pages, register new
content in the ledger, store it raw and triage repeats.

Jobs only ever save final states (completed or failed), so a stop leaves
work pending, never stuck in processing. Ledger ids come from the content
hash, so a rerun registers each payload under the id it had before.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions.identity import content_hash
from tidepool.operators.dedup import pick_per_key
from tidepool.operators.joins import join_sized, sized
from tidepool.operators.ledger import fingerprinted, first_deliveries, registration_rows, requeue, \
    requeue_endpoint, without_flag
from tidepool.schemas import COMPLETED, FAILED, LEDGER_COLUMNS, PENDING
from tidepool.sources.fetch import api_url
from tidepool.sources.objects import OCTET, content_type_for, new_objects

RETRY_ENDPOINT = "events"
ARRIVAL_ORDER = ("arrived_at", "arrival_id")
REQUEST_ORDER = ("requested_at", "request_id")


def _ts(now):
    return F.lit(now).cast("timestamp")


def set_bronze_outcome(ledger: DataFrame, outcomes: DataFrame, now) -> DataFrame:
    """Bronze bookkeeping for jobs in ``outcomes`` (ingestion_id, error):
    completed with start and finish now and duration 0 when error is null,
    else failed with start now and the error."""
    o = outcomes.select("ingestion_id", F.lit(True).alias("_hit"), F.col("error").alias("_err"))
    # A plain join: the outcomes come from hashing deliveries, too costly to
    # evaluate a second time just to count them.
    df = ledger.join(o, "ingestion_id", "left")
    return _bronze_columns(df, F.coalesce(F.col("_hit"), F.lit(False)), F.col("_err"), now)


def bronze_done(rows: DataFrame, error, now) -> DataFrame:
    """Bronze bookkeeping applied to every row of ``rows``, with ``error``
    (a column, null when the stage succeeded)."""
    return _bronze_columns(rows.withColumn("_err", error), F.lit(True), F.col("_err"), now)


def _bronze_columns(df: DataFrame, hit, err, now) -> DataFrame:
    ok, bad = hit & err.isNull(), hit & err.isNotNull()
    sets = {
        "bronze_status": F.when(ok, F.lit(COMPLETED)).when(bad, F.lit(FAILED)),
        "bronze_started_at": F.when(hit, _ts(now)),
        "bronze_finished_at": F.when(ok, _ts(now)),
        "bronze_run_duration_seconds": F.when(ok, F.lit(0).cast("long")),
    }
    cols = []
    for c in LEDGER_COLUMNS:
        if c == "error_msg":
            cols.append(F.when(ok, F.lit(None).cast("string")).when(bad, err)
                        .otherwise(F.col(c)).alias(c))
        elif c in sets:
            cols.append(F.when(hit, sets[c]).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


class BronzeRetry(NamedTuple):
    ledger: DataFrame     # the ledger afterwards
    new_objects: DataFrame  # objects to store
    claimed: DataFrame    # ingestion_id, bronze_status, stored


def bronze_retry(ledger: DataFrame, objects: DataFrame, now,
                 deliveries: DataFrame | None = None,
                 endpoint: str = RETRY_ENDPOINT) -> BronzeRetry:
    """Requeue failed bronze jobs of ``endpoint``, then claim every job pending
    in both stages and store its bytes again.

    A job's bytes are the stored object at its path, else the first delivery
    (by arrival time, then id) with the same content hash. With bytes the
    object is stored if absent and bronze completes; without, bronze fails
    for that job only.
    """
    requeued = without_flag(requeue_endpoint(ledger, "bronze", endpoint))
    claimed = requeued.where((F.col("bronze_status") == PENDING) & (F.col("silver_status") == PENDING)) \
        .select("ingestion_id", "source_system", "endpoint", "file_type", "file_path", "content_hash")
    have = claimed.join(objects.select("file_path"), "file_path", "left_semi") \
        .select("ingestion_id", F.lit(True).alias("_stored_before"))
    c = claimed.join(have, "ingestion_id", "left")
    if deliveries is not None:
        # Only deliveries of hashes a claimed job still lacks carry bytes on:
        # the needed hashes are few and broadcast when counted small, so the
        # deliveries are filtered where they are scanned, then one is picked
        # per hash (partially aggregated, so repeated copies stay cheap).
        needed = c.where(F.col("_stored_before").isNull()).select("content_hash")
        d = fingerprinted(deliveries).select("content_hash", "content", *ARRIVAL_ORDER)
        d = join_sized(d, needed, "content_hash", "left_semi")
        d = pick_per_key(d, "content_hash", list(ARRIVAL_ORDER), last=False,
                         columns=["content_hash", "content"])
        c = c.join(d, "content_hash", "left")
    else:
        c = c.withColumn("content", F.lit(None).cast("binary"))
    found = F.coalesce(F.col("_stored_before"), F.lit(False)) | F.col("content").isNotNull()
    c = c.withColumn("_found", found)
    to_store = (c.where(F.col("_stored_before").isNull() & F.col("content").isNotNull())
                .select("file_path", "source_system", "endpoint",
                        F.coalesce(content_type_for("file_type"), F.lit(OCTET)).alias("content_type"),
                        "content", F.col("ingestion_id").alias("_order")))
    stored = new_objects(to_store, objects, now, ("_order",))
    outcomes = c.select("ingestion_id", F.when(~F.col("_found"), F.lit(
        "no stored object and no delivery with the same content hash")).alias("error"))
    after = set_bronze_outcome(requeued, outcomes, now)
    report = c.select("ingestion_id",
                      F.when(F.col("_found"), F.lit(COMPLETED)).otherwise(F.lit(FAILED)).alias("bronze_status"),
                      (F.col("_stored_before").isNull() & F.col("content").isNotNull()).alias("stored"))
    return BronzeRetry(after, stored, report)


class Triage(NamedTuple):
    ledger: DataFrame     # the ledger after requeueing
    decisions: DataFrame  # ingestion_id, content_hash, requeue, run_silver


def duplicate_triage(hashes: DataFrame, ledger: DataFrame) -> Triage:
    """For delivered hashes the ledger already knows: requeue the silver
    stage when it failed, and run silver when bronze completed and silver
    did not. Both are decided on the ledger before any change."""
    seen = hashes.select("content_hash").where(F.col("content_hash").isNotNull()).distinct()
    matched = ledger.join(seen, "content_hash", "left_semi")
    decisions = matched.select(
        "ingestion_id", "content_hash",
        (F.col("silver_status") == FAILED).alias("requeue"),
        ((F.col("bronze_status") == COMPLETED) & (F.col("silver_status") != COMPLETED)).alias("run_silver"))
    ids = decisions.where("requeue").select("ingestion_id")
    return Triage(without_flag(requeue(ledger, "silver", ids)), decisions)


class Registration(NamedTuple):
    ledger: DataFrame       # the ledger afterwards
    new_rows: DataFrame     # ledger rows added
    new_objects: DataFrame  # objects to store
    decisions: DataFrame    # triage of repeats


def register_and_land(ledger: DataFrame, objects: DataFrame, pages: DataFrame, now,
                      ingest_date: dt.date, order: tuple[str, ...],
                      storable_only: bool) -> Registration:
    """Register the new contents of ``pages`` (content, source_system,
    endpoint, file_type, source_url and ``order`` columns), store them raw and
    triage the repeats.

    New rows get bronze completed when their bytes are stored; with
    ``storable_only`` a file type other than json or csv fails bronze instead
    and nothing is stored.

    The pages are read twice. First they are hashed, and the first delivery of
    each hash is picked and saved without its bytes. The bytes are then taken
    for new contents only, by the values of ``order``, which must tell pages
    apart; those of repeats are never moved.
    """
    firsts = sized(first_deliveries(fingerprinted(pages), order))
    fresh = sized(registration_rows(firsts, ledger, now, ingest_date))
    triage = duplicate_triage(firsts.select("content_hash"), ledger)
    storable = content_type_for("file_type").isNotNull() if storable_only else F.lit(True)
    wanted = sized(fresh.where(storable).join(firsts.select("content_hash", *order), "content_hash").select(
        "content_hash", "file_path", "source_system", "endpoint",
        F.coalesce(content_type_for("file_type"), F.lit(OCTET)).alias("content_type"),
        F.col("ingestion_id").alias("_order"), *[F.col(c).alias(f"_{c}") for c in order]))
    held = pages.where(F.col("content").isNotNull()).select("content", *order)
    cand = (held.join(wanted, reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in order]))
            .where(content_hash("content") == F.col("content_hash"))
            .select("file_path", "source_system", "endpoint", "content_type", "content", "_order"))
    stored = new_objects(cand, objects, now, ("_order",))
    error = F.when(~storable, F.concat(F.lit("unsupported file type: "),
                                       F.coalesce(F.col("file_type"), F.lit("none"))))
    fresh_done = bronze_done(fresh, error, now)
    return Registration(triage.ledger.unionByName(fresh_done), fresh_done, stored, triage.decisions)


def fetched_pages(requests: DataFrame, fetched: DataFrame) -> DataFrame:
    """Successful fetches as pages: the request's source and endpoint, file
    type json and the listing URL as source."""
    ok = fetched.where(F.col("content").isNotNull()).select("request_id", "content")
    return (requests.select("request_id", "source_system", "endpoint", "requested_at")
            .join(ok, "request_id", "inner")
            .withColumn("file_type", F.lit("json"))
            .withColumn("source_url", api_url("source_system", "endpoint")))
