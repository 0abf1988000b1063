"""Payload identity: content hash, size, batch ids, storage paths, job ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RAW, CLEAN = "raw", "clean"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def content_hash(content) -> Column:
    """Lowercase hex SHA-256 of the bytes exactly as stored."""
    return F.sha2(_c(content), 256)


def byte_size(content) -> Column:
    """Length in bytes (not characters)."""
    return F.octet_length(_c(content)).cast("long")


def batch_id(source_system, endpoint, ingest_date, content_hash_col, file_type) -> Column:
    """``{source}_{endpoint}_{yyyy-MM-dd}_{hash}.{file_type}``, values as stored."""
    day = F.date_format(F.lit(ingest_date).cast("date"), "yyyy-MM-dd")
    return F.concat(_c(source_system), F.lit("_"), _c(endpoint), F.lit("_"), day,
                    F.lit("_"), _c(content_hash_col), F.lit("."), _c(file_type))


def zone_path(source_system, endpoint, batch, clean=False) -> Column:
    """``{source}/{endpoint}/{raw|clean}/{batch_id}``; ``clean`` may be a column."""
    zone = (F.when(_c(clean), F.lit(CLEAN)).otherwise(F.lit(RAW))
            if isinstance(clean, Column) else F.lit(CLEAN if clean else RAW))
    return F.concat(_c(source_system), F.lit("/"), _c(endpoint), F.lit("/"), zone,
                    F.lit("/"), _c(batch))


def job_id(content_hash_col) -> Column:
    """Ledger id of a payload: its hash's first 32 hex digits laid out as a UUID.

    Deriving the id from the content makes registration repeatable: a rerun
    after a stop gives every payload the id it had before.
    """
    h = _c(content_hash_col)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def last_path_segment(path) -> Column:
    """The part of a ``/``-separated path after its last ``/``."""
    return F.regexp_extract(_c(path), r"([^/]*)$", 1)
