"""Silver stage: parse pending payloads, flatten them and merge into the event table.

One Spark job covers every pending payload. Each payload gets a reason when
it cannot be loaded (missing bytes, wrong type, invalid JSON, no events
array, an event without id); such a payload is marked failed and adds no
rows, and the others go on. Among the rows of good payloads the last per
``event_id`` wins, ordered by the job's ``created_at`` (nulls first), its
``batch_id`` and the element's position, and replaces the stored row whole.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.payload import MISSING_BYTES, UNSUPPORTED_TYPE, events_array, json_document, payload_reason, reason_message
from tidepool.operators.envelope import EVENT, silver_rows
from tidepool.operators.joins import join_sized, sized
from tidepool.operators.ledger import pending_silver
from tidepool.operators.writes import merge_last_wins
from tidepool.schemas import COMPLETED, FAILED, LEDGER_COLUMNS, SILVER_COLUMNS, SILVER_KEY
from tidepool.sources.objects import read_raw

DEFAULT_ENDPOINT = "events"
ORDER = ("created_at", "batch_id", "pos")
JOB_META = ("ingestion_id", "batch_id", "file_path", "created_at", "file_type")


def silver_inputs(ledger: DataFrame, objects: DataFrame, endpoint: str = DEFAULT_ENDPOINT,
                  extra: tuple[str, ...] = ()) -> DataFrame:
    """Pending silver jobs of ``endpoint`` (lowercased before use; the stored
    endpoint must equal it exactly) with their stored bytes, null if missing."""
    jobs = pending_silver(ledger, endpoint.lower()).select(
        "ingestion_id", "batch_id", "file_path", *extra)
    return read_raw(jobs, objects).select("ingestion_id", "batch_id", "file_path", *extra, "content")


def classify(payloads: DataFrame) -> DataFrame:
    """Add ``_doc`` (parsed document), ``_events`` and ``reason`` to payloads
    carrying ``content`` and ``file_type``."""
    return (payloads.withColumn("_doc", json_document("content"))
            .withColumn("_events", events_array("_doc"))
            .withColumn("reason", payload_reason("content", "file_type", "_doc", "_events")))


def exploded_with_reason(classified: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """One row per event of good payloads and one row (null ``pos``) per
    payload without events or with a reason, so a single pass over the bytes
    serves both the table merge and the per-job outcome."""
    events = F.when(F.col("reason").isNull(), F.col("_events"))
    return classified.select(*keep, "reason", F.posexplode_outer(events).alias("pos", EVENT)) \
        .withColumn("pos", F.col("pos").cast("int"))


class SilverLoad(NamedTuple):
    silver: DataFrame      # the table afterwards
    ledger: DataFrame      # the ledger afterwards
    outcomes: DataFrame    # ingestion_id, reason (null when loaded)
    winners: DataFrame     # the rows that replaced or joined the table
    staged: DataFrame      # typed rows of every pending payload, cached

    def release(self) -> None:
        """Drop the cached rows once the results are written."""
        self.staged.unpersist()


def good_rows(exploded: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    return silver_rows(exploded.where(F.col("reason").isNull() & F.col("pos").isNotNull()),
                       keep=(*keep, "pos"))


def apply_outcomes(ledger: DataFrame, outcomes: DataFrame, now) -> DataFrame:
    """Silver stage bookkeeping: loaded jobs completed (start and finish now,
    duration 0), failed jobs failed with a message (start now)."""
    o = outcomes.select("ingestion_id", F.lit(True).alias("_hit"), "reason")
    df = join_sized(ledger, o, "ingestion_id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    ok = hit & F.col("reason").isNull()
    bad = hit & F.col("reason").isNotNull()
    ts = F.lit(now).cast("timestamp")
    sets = {
        "silver_status": F.when(ok, F.lit(COMPLETED)).when(bad, F.lit(FAILED)),
        "silver_started_at": F.when(hit, ts),
        "silver_finished_at": F.when(ok, ts),
        "silver_run_duration_seconds": F.when(ok, F.lit(0).cast("long")),
        "error_msg": F.when(bad, reason_message("reason")),
    }
    return df.select(*[F.coalesce(sets[c], F.col(c)).alias(c) if c in sets else F.col(c)
                       for c in LEDGER_COLUMNS])


def silver_load(ledger: DataFrame, objects: DataFrame, silver: DataFrame, now,
                endpoint: str = DEFAULT_ENDPOINT) -> SilverLoad:
    """Load every pending ``endpoint`` payload into ``silver``.

    Each payload is parsed once into typed rows (plus one row per payload
    without events), which are cached and feed both the table merge and the
    ledger outcome. Call ``release()`` on the result after writing it.
    """
    payloads = silver_inputs(ledger, objects, endpoint, extra=("created_at", "file_type"))
    exploded = exploded_with_reason(classify(payloads), keep=JOB_META)
    staged = silver_rows(exploded, keep=(*JOB_META, "reason", "pos")).persist(StorageLevel.MEMORY_AND_DISK)
    rows = staged.where(F.col("reason").isNull() & F.col("pos").isNotNull()
                        & F.col(SILVER_KEY).isNotNull())
    table, winners = merge_last_wins(silver.select(*SILVER_COLUMNS), rows, SILVER_KEY, ORDER,
                                     check_size=True)
    outcomes = staged.groupBy("ingestion_id").agg(F.max("reason").alias("reason"))
    return SilverLoad(table, apply_outcomes(ledger, outcomes, now), outcomes, winners, staged)


def flattened(objects: DataFrame, more: dict[str, Column] | None = None) -> DataFrame:
    """Stored pages as typed rows with ``file_path``, ``pos`` and ``reason``: one
    per event of a good page, and one without ``pos`` per page that has no events
    or a reason why it can't be loaded. ``more`` are columns made of the event.

    Pages are parsed where they are scanned, so that no bytes are shuffled."""
    more = more or {}
    pages = objects.select("file_path", "content", F.lit("json").alias("file_type"))
    exploded = exploded_with_reason(classify(pages), keep=("file_path",))
    return silver_rows(exploded.withColumns(more), keep=("file_path", "reason", "pos", *more))


def written_rows(jobs: DataFrame, pages: DataFrame) -> DataFrame:
    """The rows of ``flattened`` pages that JSON jobs wrote, with the jobs' columns."""
    rows = pages.where("reason IS NULL AND pos IS NOT NULL").drop("reason")
    return rows.join(sized(jobs.where("file_type = 'json'")), "file_path")


def silver_rebuild(ledger: DataFrame, objects: DataFrame, endpoint: str = DEFAULT_ENDPOINT):
    """A new silver table from every stored ``endpoint`` payload whose bronze
    stage completed, whatever its silver status. Returns (table, skipped),
    skipped listing the jobs whose payload was bad, with the reason."""
    jobs = sized(ledger.where((F.col("bronze_status") == COMPLETED) & (F.col("endpoint") == endpoint)).select(*JOB_META))
    pages = sized(flattened(objects))  # parsed once, read twice
    rows = written_rows(jobs, pages)
    table, _ = merge_last_wins(rows.select(*SILVER_COLUMNS).limit(0), rows, SILVER_KEY, ORDER)
    reasons = pages.groupBy("file_path").agg(F.max("reason").alias("reason"), F.lit(True).alias("stored"))
    reason = (F.when(F.col("stored").isNull() | (F.col("reason") == MISSING_BYTES), F.lit(MISSING_BYTES))
              .when(~F.coalesce(F.col("file_type") == "json", F.lit(False)), F.lit(UNSUPPORTED_TYPE)).otherwise(F.col("reason")))
    skipped = jobs.join(reasons, "file_path", "left").select("ingestion_id", "batch_id", reason.alias("reason"))
    return table, skipped.where("reason IS NOT NULL")


def change_set(silver: DataFrame, winners: DataFrame) -> DataFrame:
    """Per winning event: 'insert' when new, 'unchanged' when the stored row
    equals it in all columns (null equals null), else 'update'."""
    old = silver.select(SILVER_KEY, F.struct(*SILVER_COLUMNS).alias("_old"))
    new = winners.select(SILVER_KEY, F.struct(*SILVER_COLUMNS).alias("_new"))
    j = new.join(old, SILVER_KEY, "left")
    action = (F.when(F.col("_old").isNull(), F.lit("insert"))
              .when(F.col("_old").eqNullSafe(F.col("_new")), F.lit("unchanged"))
              .otherwise(F.lit("update")))
    return j.select(SILVER_KEY, action.alias("action"))
