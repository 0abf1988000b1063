"""Jobs that correct or extend the stored tables from what is stored already,
without fetching anything again."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions.identity import RAW, content_hash
from tidepool.functions.payload import text_at
from tidepool.operators.dedup import pick_per_key
from tidepool.operators.envelope import EVENT
from tidepool.operators.joins import join_sized, sized
from tidepool.plans.history import WRITES, rebuilding, writers
from tidepool.plans.silver import DEFAULT_ENDPOINT, ORDER, flattened, written_rows
from tidepool.schemas import COMPLETED, FAILED, LANDED, LEDGER_COLUMNS, SILVER_COLUMNS, SILVER_KEY
from tidepool.sources.objects import OCTET, content_type_for

#: Lists of an event that name related things, by kind.
LINKS = {"venue": "$._embedded.venues", "attraction": "$._embedded.attractions"}


def withdraw_source(silver: DataFrame, ledger: DataFrame, objects: DataFrame, source_system: str,
                    endpoint: str = DEFAULT_ENDPOINT) -> tuple[DataFrame, DataFrame]:
    """Take back what a source's pages wrote: (silver table, ledger).

    An event that the source wrote last goes back to its last write by another
    source, or is deleted if there is none; all other rows stay as they are.
    The source's jobs fail, so that no later load or lineage counts them, and
    their pages stay stored."""
    jobs, pages = sized(writers(ledger, endpoint)), sized(flattened(objects))
    rows, own = written_rows(jobs, pages), F.col("source_system") == F.lit(source_system)
    last = pick_per_key(rows, SILVER_KEY, WRITES, columns=["source_system"]).where(own)
    taken = sized(silver.select(SILVER_KEY).join(last.select(SILVER_KEY), SILVER_KEY, "left_semi"))
    others = pick_per_key(join_sized(rows.where(~own), taken, SILVER_KEY, "left_semi"), SILVER_KEY, WRITES, columns=SILVER_COLUMNS)
    table = silver.join(taken, SILVER_KEY, "left_anti").select(*SILVER_COLUMNS).unionByName(others.select(*SILVER_COLUMNS))

    good = pages.where("reason IS NULL").select("file_path").distinct()
    failed = jobs.where(own & (F.col("file_type") == "json")).join(good, "file_path", "left_semi")
    return table, _failed(ledger, failed, "silver", f"pages of {source_system} were withdrawn")


def _failed(ledger: DataFrame, jobs: DataFrame, stage: str, message: str) -> DataFrame:
    """The ledger with a finished stage of ``jobs`` turned into a failed one."""
    hit = jobs.select("ingestion_id", F.lit(True).alias("_hit")).distinct()
    changes = {f"{stage}_status": F.lit(FAILED), "error_msg": F.lit(message)}
    return join_sized(ledger, hit, "ingestion_id", "left").select(
        *[F.when(F.col("_hit"), changes[c]).otherwise(F.col(c)).alias(c) if c in changes else F.col(c) for c in LEDGER_COLUMNS])


def with_event_field(silver: DataFrame, ledger: DataFrame, objects: DataFrame, name: str, path: str,
                     endpoint: str = DEFAULT_ENDPOINT) -> DataFrame:
    """The silver table with one more text column: the value at ``path`` of the
    event that last wrote each row, null where no stored page did. A column that
    an earlier run added is filled anew."""
    rows = written_rows(writers(ledger, endpoint), flattened(objects, {name: text_at(EVENT, path)}))
    last = pick_per_key(rows, SILVER_KEY, WRITES, columns=[name])
    return silver.select(*SILVER_COLUMNS).join(last, SILVER_KEY, "left")


def event_links(ledger: DataFrame, objects: DataFrame, endpoint: str = DEFAULT_ENDPOINT) -> DataFrame:
    """Every venue and attraction of every event: ``event_id``, ``kind``,
    ``linked_id`` and ``pos``, where the id first stands in its list. The event
    is described by the element that a rebuild of the silver table takes."""
    ids = {kind: F.transform(F.try_variant_get(EVENT, path, "array<variant>"), lambda item: text_at(item, "$.id"))
           for kind, path in LINKS.items()}
    rows = written_rows(rebuilding(ledger, endpoint), flattened(objects, ids))
    current = pick_per_key(rows.where(F.col(SILVER_KEY).isNotNull()), SILVER_KEY, ORDER, columns=list(LINKS))
    listed = current.select(SILVER_KEY, F.explode(F.create_map(*[x for kind in LINKS for x in (F.lit(kind), F.col(kind))])).alias("kind", "ids"))
    links = listed.select(SILVER_KEY, "kind", F.posexplode("ids").alias("pos", "linked_id")).where("linked_id IS NOT NULL")
    return links.groupBy(SILVER_KEY, "kind", "linked_id").agg(F.min("pos").alias("pos"))


class Repair(NamedTuple):
    report: DataFrame    # ingestion_id, file_path, damage, repaired
    restored: DataFrame  # objects to store, in place of those at their paths
    ledger: DataFrame    # the ledger afterwards


def store_repair(ledger: DataFrame, objects: DataFrame, deliveries: DataFrame, now) -> Repair:
    """Find jobs whose stored page is missing or altered and restore its bytes
    from any other object or delivery with the right hash.

    A job fails if there are no such bytes, or if another job claims the path
    for other content. Pages are hashed where they are scanned; only bytes that a
    damaged job needs are moved."""
    done = ledger.where(F.col("bronze_status") == COMPLETED).select(
        "ingestion_id", "file_path", "content_hash", "source_system", "endpoint", "file_type")
    stored = objects.select("file_path", F.coalesce(content_hash("content"), F.lit("")).alias("held"))
    damage = F.when(F.col("held").isNull(), F.lit("missing")).when(F.col("held") != F.col("content_hash"), F.lit("altered"))
    claims = done.groupBy("file_path").agg((F.min("content_hash") == F.max("content_hash")).alias("agreed"))
    damaged = sized(done.join(stored, "file_path", "left").withColumn("damage", damage).where("damage IS NOT NULL").drop("held")
                    .join(claims, "file_path"))
    copies = objects.select("content").unionByName(deliveries.select("content")).withColumn("content_hash", content_hash("content"))
    copies = sized(join_sized(copies, damaged.where("agreed").select("content_hash").distinct(), "content_hash", "left_semi")
                   .groupBy("content_hash").agg(F.first("content").alias("content")))
    found = copies.select("content_hash", F.lit(True).alias("found"))
    report = sized(damaged.join(found, "content_hash", "left").withColumn("repaired", F.col("agreed") & F.coalesce("found", F.lit(False))))
    restored = (report.where("repaired").dropDuplicates(["file_path"]).join(copies, "content_hash")
                .withColumns({"zone": F.lit(RAW), "content_type": F.coalesce(content_type_for("file_type"), F.lit(OCTET)),
                              "landed_at": F.lit(now).cast("timestamp")}).select(*LANDED.fieldNames()))
    after = _failed(ledger, report.where("NOT repaired"), "bronze", "the stored page is lost or altered and there is no copy of it")
    return Repair(report.select("ingestion_id", "file_path", "damage", "repaired"), restored, after)


def event_counts(silver: DataFrame) -> DataFrame:
    """The gold table: events per segment, month and status, nulls included."""
    return silver.groupBy("segment_id", F.trunc("local_date", "month").alias("month"), "status_code").agg(F.count("*").alias("events"))


def changed_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """The groups of two gold tables with ``events`` and the ``previous`` number."""
    both = after.withColumn("previous", F.lit(0)).unionByName(before.withColumnRenamed("events", "previous").withColumn("events", F.lit(0)))
    return both.groupBy("segment_id", "month", "status_code").agg(F.sum("events").alias("events"), F.sum("previous").alias("previous"))
