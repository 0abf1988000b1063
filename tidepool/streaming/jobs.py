"""Streaming registration, landing and silver merge."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions.identity import content_hash
from tidepool.functions.payload import MISSING_BYTES
from tidepool.operators.dedup import pick_per_key
from tidepool.operators.envelope import silver_rows
from tidepool.operators.ledger import fingerprinted, new_registrations
from tidepool.plans.silver import classify, exploded_with_reason
from tidepool.schemas import LANDED, LANDED_PARTITIONS, LEDGER, SILVER, SILVER_COLUMNS
from tidepool.sources.objects import land_raw
from tidepool.streaming.epochs import delivery_stream, read_epochs, run_stream, write_epoch

STREAM_ORDER = ("arrival_id",)


def register_stream(spark: SparkSession, source: str, ledger: DataFrame, out: str, now,
                    ingest_date: dt.date, files_per_batch: int | None = None,
                    max_batches: int | None = None) -> DataFrame:
    """Register new distinct payloads as they arrive; returns the new ledger
    rows written so far. Per new hash the lowest arrival id wins."""
    rows_root, ckpt = f"{out}/new_ledger_rows", f"{out}/_checkpoint"

    def handle(batch: DataFrame, epoch: int):
        known = ledger.select("content_hash").unionByName(
            read_epochs(spark, rows_root, LEDGER, before=epoch).select("content_hash"))
        rows = new_registrations(fingerprinted(batch), known, now, ingest_date, STREAM_ORDER)
        write_epoch(rows, rows_root, epoch)

    run_stream(delivery_stream(spark, source, files_per_batch), handle, ckpt, max_batches)
    return read_epochs(spark, rows_root, LEDGER).drop("epoch")


def landing_stream(spark: SparkSession, source: str, objects: DataFrame, out: str, now,
                   ingest_date: dt.date, files_per_batch: int | None = None,
                   max_batches: int | None = None) -> DataFrame:
    """Store delivered bytes raw as they arrive, each path once; returns the
    objects afterwards (old and new)."""
    root, ckpt = f"{out}/landed_objects", f"{out}/_checkpoint"

    def handle(batch: DataFrame, epoch: int):
        stored = objects.select("file_path").unionByName(
            read_epochs(spark, root, LANDED, before=epoch).select("file_path"))
        new = land_raw(batch, stored, now, ingest_date, order=STREAM_ORDER)
        write_epoch(new, root, epoch, LANDED_PARTITIONS)

    run_stream(delivery_stream(spark, source, files_per_batch), handle, ckpt, max_batches)
    # Spark reads an empty partition value back as null
    landed = read_epochs(spark, root, LANDED).drop("epoch").fillna("", subset=list(LANDED_PARTITIONS))
    return objects.select(*LANDED.fieldNames()).unionByName(landed)


CHANGE_SCHEMA = T.StructType([*SILVER.fields, T.StructField("arrival_id", T.LongType()),
                              T.StructField("pos", T.IntegerType())])
SEEN_SCHEMA = T.StructType([T.StructField("content_hash", T.StringType())])


def silver_stream(spark: SparkSession, source: str, silver: DataFrame, out: str,
                  files_per_batch: int | None = None, max_batches: int | None = None) -> DataFrame:
    """Keep the silver table current from the delivery stream.

    Only the first arrival of each content counts; invalid payloads are
    quarantined with their reason. Each batch writes its winning rows as a
    change segment; the table is the starting table with the segments
    applied in batch order, the last row per event winning whole."""
    changes, seen_root = f"{out}/silver_changes", f"{out}/seen_contents"
    quarantine, ckpt = f"{out}/quarantine", f"{out}/_checkpoint"

    def handle(batch: DataFrame, epoch: int):
        missing = batch.where(F.col("content").isNull()).select("arrival_id", F.lit(MISSING_BYTES).alias("reason"))
        b = batch.where(F.col("content").isNotNull()).withColumn("content_hash", content_hash("content"))
        seen = read_epochs(spark, seen_root, SEEN_SCHEMA, before=epoch).select("content_hash")
        firsts = pick_per_key(b.join(seen, "content_hash", "left_anti"), "content_hash",
                              list(STREAM_ORDER), last=False)
        firsts = firsts.persist()
        write_epoch(firsts.select("content_hash"), seen_root, epoch)
        exploded = exploded_with_reason(classify(firsts), keep=("arrival_id",))
        bad = exploded.where(F.col("reason").isNotNull()).select("arrival_id", "reason")
        write_epoch(bad.unionByName(missing).distinct(),
                    quarantine, epoch)
        rows = silver_rows(exploded.where(F.col("reason").isNull() & F.col("pos").isNotNull()),
                           keep=("arrival_id", "pos"))
        winners = pick_per_key(rows, "event_id", ["arrival_id", "pos"], last=True)
        write_epoch(winners.select(*CHANGE_SCHEMA.fieldNames()), changes, epoch)
        firsts.unpersist()

    run_stream(delivery_stream(spark, source, files_per_batch), handle, ckpt, max_batches)
    return current_silver(spark, silver, changes)


def current_silver(spark: SparkSession, silver: DataFrame, changes_root: str) -> DataFrame:
    """The starting table with every committed change segment applied."""
    segs = read_epochs(spark, changes_root, CHANGE_SCHEMA)
    base = silver.select(*SILVER_COLUMNS, F.lit(-1).cast("long").alias("epoch"),
                         F.lit(None).cast("long").alias("arrival_id"), F.lit(None).cast("int").alias("pos"))
    both = base.unionByName(segs.select(*SILVER_COLUMNS, "epoch", "arrival_id", "pos"))
    return pick_per_key(both, "event_id", ["epoch", "arrival_id", "pos"], last=True,
                        columns=SILVER_COLUMNS)
