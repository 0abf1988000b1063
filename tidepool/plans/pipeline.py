"""The ingest pipeline and admin replays, with their writes in a safe order.

Writes go: new objects, the ledger after bronze, the silver table, the
ledger after silver. Every ledger write holds final stage states only
(completed or failed, never processing), ledger ids come from content hashes
and a winning row replaces its event whole, so a run stopped after any write
is simply run again: it finds the same pending work, skips objects already
stored, registers nothing twice and merges the same winners, reaching the
same tables as an uninterrupted run.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions.identity import content_hash
from tidepool.operators.dedup import pick_per_key
from tidepool.operators.ledger import JOB_COLUMNS, requeue, without_flag
from tidepool.plans.bronze import REQUEST_ORDER, bronze_retry, fetched_pages, register_and_land
from tidepool.plans.silver import DEFAULT_ENDPOINT, silver_load
from tidepool.schemas import FAILED, LANDED_PARTITIONS
from tidepool.sources.fetch import Transport, api_url, fetch_from_replies, fetch_live
from tidepool.store import TableStore

LEDGER, OBJECTS, SILVER = "ingest_ledger", "landed_objects", "silver_event_state"
FETCHED = "fetched_pages"


class BronzeRun(NamedTuple):
    ledger: DataFrame
    objects: DataFrame
    decisions: DataFrame


def bronze_ingest(store: TableStore, requests: DataFrame, replies: DataFrame, now,
                  ingest_date: dt.date, deliveries: DataFrame | None = None) -> BronzeRun:
    """Retry failed bronze jobs, fetch every request, register and land new
    content, triage repeats. Fetched pages are saved before use, so no
    request is sent twice; new objects are written before the ledger."""
    ledger, objects = store.read(LEDGER), store.read(OBJECTS)
    retry = bronze_retry(ledger, objects, now, deliveries=deliveries)
    fetched = store.replace(FETCHED, fetch_from_replies(requests, replies))
    pages = fetched_pages(requests, fetched)
    retried_ledger = retry.ledger.persist(StorageLevel.MEMORY_AND_DISK)
    reg = register_and_land(retried_ledger, objects, pages, now, ingest_date, REQUEST_ORDER,
                            storable_only=False)
    objects = store.append(OBJECTS, retry.new_objects.unionByName(reg.new_objects),
                           partition_by=LANDED_PARTITIONS)
    ledger = store.replace(LEDGER, reg.ledger)
    decisions = store.replace("triage_decisions", reg.decisions)
    retried_ledger.unpersist()
    return BronzeRun(ledger, objects, decisions)


def ingest_run(store: TableStore, requests: DataFrame, replies: DataFrame, now,
               ingest_date: dt.date, deliveries: DataFrame | None = None) -> DataFrame:
    """Bronze, then one silver load over every pending events payload.
    ``deliveries`` may hold bytes that a retried job lacks. Returns the silver
    table afterwards."""
    bronze = bronze_ingest(store, requests, replies, now, ingest_date, deliveries=deliveries)
    load = silver_load(bronze.ledger, bronze.objects, store.read(SILVER), now)
    silver = store.replace(SILVER, load.silver)
    store.replace(LEDGER, load.ledger)
    load.release()
    return silver


def live_ingest(store: TableStore, requests: DataFrame, transport: Transport, api_key: str | None, now,
                ingest_date: dt.date, deliveries: DataFrame | None = None,
                sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Send every request to the live API, ingest what comes back and report on
    each request.

    ``transport`` is called once per attempt, with the listing's URL, the
    request's parameters and the key; the replies are saved before anything
    reads them. A request that fails stops no other. The report has a row per
    request: ``source_url``, ``calls``, ``outcome`` ("failed", "registered" if
    this request gave its page's new ledger row, else "duplicate") and the
    ``batch_id`` of the job that holds the page, null if the fetch failed."""
    known = store.read(LEDGER).select("content_hash")
    asked = requests.withColumn("source_url", api_url("source_system", "endpoint"))
    replies = fetch_live(asked, lambda request: request["source_url"], transport, sleep, api_key)
    ingest_run(store, requests, replies, now, ingest_date, deliveries=deliveries)

    pages = store.read(FETCHED).where(F.col("content").isNotNull()).select("request_id", content_hash("content").alias("content_hash"))
    pages = store.replace("fetched_hashes", pages.join(requests.select("request_id", "requested_at"), "request_id"))
    new = pages.join(known, "content_hash", "left_anti")
    first = pick_per_key(new, "content_hash", REQUEST_ORDER, last=False).select("request_id", F.lit(True).alias("_first"))
    jobs = store.read(LEDGER).select("content_hash", "batch_id")
    calls = replies.groupBy("request_id").agg(F.count("*").cast("int").alias("calls"))
    outcome = (F.when(F.col("content_hash").isNull(), F.lit("failed")).when(F.col("_first"), F.lit("registered"))
               .otherwise(F.lit("duplicate")))
    report = (asked.select("request_id", "source_url").join(calls, "request_id")
              .join(pages.drop("requested_at"), "request_id", "left").join(first, "request_id", "left")
              .join(jobs, "content_hash", "left"))
    return store.replace("request_outcomes", report.select("request_id", "source_url", "calls", outcome.alias("outcome"), "batch_id"))


class Replay(NamedTuple):
    requeued: DataFrame
    silver: DataFrame
    ledger: DataFrame


def silver_replay(store: TableStore, now, batch_id: str | None = None,
                  endpoint: str | None = None) -> Replay:
    """Requeue failed silver work by batch id (which wins) or by endpoint,
    then load every pending payload. Returns the requeued jobs whatever the
    outcome of their reload; an endpoint with no failures runs nothing."""
    if batch_id is None and endpoint is None:
        raise ValueError("give a batch_id or an endpoint to replay")
    ledger = store.read(LEDGER)
    if batch_id is not None:
        target = (F.col("batch_id") == F.lit(batch_id)) & (F.col("silver_status") == FAILED)
        if ledger.where(target).limit(1).count() == 0:
            raise LookupError(f"no failed silver job with batch_id {batch_id!r}")
    else:
        target = (F.col("endpoint") == F.lit(endpoint)) & (F.col("silver_status") == FAILED)
    after = requeue(ledger, "silver", target).persist(StorageLevel.MEMORY_AND_DISK)
    requeued = store.replace("requeued_jobs", after.where("changed").select(*JOB_COLUMNS))
    if batch_id is None and requeued.limit(1).count() == 0:
        after.unpersist()
        return Replay(requeued, store.read(SILVER), ledger)
    load = silver_load(without_flag(after), store.read(OBJECTS), store.read(SILVER), now,
                       DEFAULT_ENDPOINT if endpoint is None else endpoint)
    silver = store.replace(SILVER, load.silver)
    new_ledger = store.replace(LEDGER, load.ledger)
    load.release()
    after.unpersist()
    return Replay(requeued, silver, new_ledger)
