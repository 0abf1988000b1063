"""Fixed table layouts: the ingestion ledger, stored objects, the silver
event table and the raw feeds."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, B, TS, D, I = (T.StringType(), T.LongType(), T.BooleanType(),
                     T.TimestampType(), T.DateType(), T.IntegerType())


def _schema(pairs) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in pairs])


# The ingestion ledger: one row per registered distinct payload.
LEDGER = _schema([
    ("ingestion_id", S), ("source_system", S), ("file_type", S), ("source_url", S),
    ("endpoint", S), ("bytes_size", L), ("content_hash", S), ("batch_id", S),
    ("file_path", S), ("created_at", TS), ("bronze_status", S), ("silver_status", S),
    ("bronze_started_at", TS), ("bronze_finished_at", TS), ("silver_started_at", TS),
    ("silver_finished_at", TS), ("bronze_run_duration_seconds", L),
    ("silver_run_duration_seconds", L), ("error_msg", S),
])
LEDGER_COLUMNS = LEDGER.fieldNames()

# Stage statuses a ledger row moves through.
PENDING, PROCESSING, COMPLETED, FAILED = "pending", "processing", "completed", "failed"
STATUSES = (PENDING, PROCESSING, COMPLETED, FAILED)

# Stored payload objects, partitioned on disk by source, endpoint and zone.
LANDED = _schema([
    ("file_path", S), ("source_system", S), ("endpoint", S), ("zone", S),
    ("content_type", S), ("content", T.BinaryType()), ("landed_at", TS),
])
LANDED_PARTITIONS = ("source_system", "endpoint", "zone")

# The silver event table, keyed on event_id, in its fixed column order.
SILVER = _schema([
    ("event_id", S), ("event_name", S), ("event_type", S), ("event_url", S),
    ("locale", S), ("venue_id", S), ("attraction_id", S), ("promoter_id", S),
    ("segment_id", S), ("genre_id", S), ("subgenre_id", S), ("type_id", S),
    ("subtype_id", S), ("local_date", D), ("local_time", S), ("event_datetime", TS),
    ("timezone", S), ("date_tbd", B), ("date_tba", B), ("time_tba", B),
    ("no_specific_time", B), ("status_code", S), ("span_multiple_days", B),
])
SILVER_COLUMNS = SILVER.fieldNames()
SILVER_KEY = "event_id"

ARRIVALS = _schema([
    ("arrival_id", L), ("source_system", S), ("endpoint", S), ("file_type", S),
    ("source_url", S), ("arrived_at", TS), ("content", T.BinaryType()),
])

# Content types of the stored payload formats, by file type.
CONTENT_TYPES = {"json": "application/json", "csv": "text/csv"}
