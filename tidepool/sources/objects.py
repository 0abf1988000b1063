"""The object zone: stored payload bytes by path, raw or clean.

Objects are rows of (file_path, source_system, endpoint, zone, content_type,
content, landed_at), stored partitioned by source, endpoint and zone so that
listing one of them prunes the scan to its folders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions.identity import RAW, batch_id, byte_size, content_hash, zone_path
from tidepool.operators.dedup import pick_per_key
from tidepool.operators.joins import lookup_sized
from tidepool.schemas import CONTENT_TYPES, LANDED


OCTET = "application/octet-stream"


def content_type_for(file_type) -> F.Column:
    """MIME type of a storable file type; null for anything else."""
    ft = F.col(file_type) if isinstance(file_type, str) else file_type
    out = F.lit(None).cast("string")
    for k, v in reversed(list(CONTENT_TYPES.items())):
        out = F.when(ft == k, F.lit(v)).otherwise(out)
    return out


def list_zone(objects: DataFrame, source_system: str, endpoint: str, zone: str) -> DataFrame:
    """Objects of one source, endpoint and zone, without their bytes."""
    return (objects.where((F.col("source_system") == source_system) & (F.col("endpoint") == endpoint)
                          & (F.col("zone") == zone))
            .select("file_path", byte_size("content").alias("size"), "landed_at"))


def read_raw(jobs: DataFrame, objects: DataFrame) -> DataFrame:
    """Each job's stored bytes by exact ``file_path``; ``found`` is false and
    ``content`` null when there is no such object."""
    stored = objects.select("file_path", "content", F.lit(True).alias("_found"))
    joined = lookup_sized(jobs, stored, "file_path")
    return joined.withColumn("found", F.coalesce(F.col("_found"), F.lit(False))).drop("_found")


def new_objects(candidates: DataFrame, objects: DataFrame, now, order: tuple[str, ...]) -> DataFrame:
    """Objects to store: ``candidates`` (file_path, source_system, endpoint,
    content_type, content and the ``order`` columns) whose path is not stored
    yet, the first by ``order`` per path, stamped ``landed_at = now``, raw zone.

    The per-path pick comes first and aggregates on the map side, so many
    deliveries of one page reach the shuffle as one row per partition; the
    anti-join then shares the pick's partitioning on ``file_path``.
    """
    first = pick_per_key(candidates, "file_path", list(order), last=False,
                         columns=["file_path", "source_system", "endpoint", "content_type", "content"])
    chosen = first.join(objects.select("file_path"), "file_path", "left_anti")
    return chosen.select(
        "file_path", "source_system", "endpoint", F.lit(RAW).alias("zone"), "content_type",
        "content", F.lit(now).cast("timestamp").alias("landed_at")).select(*LANDED.fieldNames())


def land_raw(deliveries: DataFrame, objects: DataFrame, now, ingest_date: dt.date,
             order: tuple[str, ...] = ("arrived_at", "arrival_id")) -> DataFrame:
    """New raw objects for deliveries with bytes and a storable file type.

    The path is the raw zone path of the payload's batch id; a stored path is
    never written again, and among deliveries with the same new path the
    first by ``order`` is stored, bytes unchanged."""
    d = deliveries.where(F.col("content").isNotNull() & content_type_for("file_type").isNotNull())
    d = d.withColumn("content_hash", content_hash("content"))
    d = d.withColumn("file_path", zone_path("source_system", "endpoint", batch_id(
        "source_system", "endpoint", ingest_date, "content_hash", "file_type")))
    d = d.withColumn("content_type", content_type_for("file_type"))
    return new_objects(d, objects, now, order)
