"""Loading deliveries by declared type, and CSV pages, Parquet files and full
exports into the silver table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions.naming import snake_case_columns
from tidepool.functions.payload import BAD_CSV, BAD_PARQUET, MISSING_BYTES, NULL_ID, json_document
from tidepool.functions.temporal import parse_local_time
from tidepool.operators.dedup import pick_per_key
from tidepool.operators.envelope import silver_rows
from tidepool.operators.joins import sized
from tidepool.operators.schema import apply_schema
from tidepool.operators.writes import merge_last_wins, write_upsert
from tidepool.plans.silver import apply_outcomes
from tidepool.schemas import COMPLETED, PENDING, SILVER, SILVER_COLUMNS, SILVER_KEY
from tidepool.sources.exports import read_exports
from tidepool.sources.formats import count_records, scan_csv, scan_parquet_payloads
from tidepool.sources.objects import read_raw

# Silver columns a CSV events page carries.
CSV_COLUMNS = ("event_name", "venue_id", "local_date", "local_time", "status_code")
# Silver columns a Parquet events file carries.
PARQUET_COLUMNS = ("event_name", "event_url", "venue_id", "local_date", "local_time", "event_datetime", "status_code")


def load_by_type(arrivals: DataFrame) -> DataFrame:
    """Each distinct delivery read as its declared type (json, csv or
    parquet, matched exactly): ok, record count, or the error. JSON is
    checked on the JVM; CSV and Parquet are read in Arrow batches."""
    a = arrivals.select("arrival_id", "file_type", "content")
    ft = F.col("file_type")
    is_json = ft == "json"
    doc_ok = json_document("content").isNotNull()
    other = count_records(F.when(ft.isin("csv", "parquet"), F.col("content")), ft)
    records = (F.when(F.col("content").isNull(), F.lit(None).cast("long"))
               .when(is_json, F.when(doc_ok, F.lit(1).cast("long")))
               .otherwise(F.col("_other.records")))
    error = (F.when(F.col("content").isNull(), F.lit("payload bytes are missing"))
             .when(is_json, F.when(~doc_ok, F.lit("cannot read json: not one valid UTF-8 JSON document")))
             .when(ft.isin("csv", "parquet"), F.col("_other.error"))
             .otherwise(F.concat(F.lit("unsupported file type: "), F.coalesce(ft, F.lit("none")))))
    out = a.withColumn("_other", F.when(ft.isin("csv", "parquet") & F.col("content").isNotNull(), other)) \
        .select("arrival_id", "file_type", records.alias("records"), error.alias("error"))
    out = out.select("arrival_id", "file_type", F.col("error").isNull().alias("ok"),
                     F.when(F.col("error").isNull(), F.col("records")).alias("records"), "error")
    return out.dropDuplicates(["arrival_id"])


def _pending(ledger: DataFrame, objects: DataFrame, file_type: str) -> DataFrame:
    """Jobs of a file type that wait for the silver stage, with their bytes."""
    jobs = ledger.where((F.col("file_type") == file_type) & (F.col("bronze_status") == COMPLETED)
                        & (F.col("silver_status") == PENDING)) \
        .select("ingestion_id", "batch_id", "file_path", "created_at")
    return read_raw(jobs, objects)


def csv_payload_load(ledger: DataFrame, objects: DataFrame, silver: DataFrame, now):
    """Upsert the records of pending CSV jobs into ``silver``: typed
    leniently, null ids skipped, last record per event by created_at (nulls
    first), batch_id and record number. Jobs without bytes, or whose bytes
    aren't text, fail; the others complete. Returns (table, ledger)."""
    payloads = _pending(ledger, objects, "csv")
    records = scan_csv(payloads.where("found"), keep=("ingestion_id", "batch_id", "file_path", "created_at"))
    typed = apply_schema(snake_case_columns(records))
    staged = typed.where(F.col("event_id").isNotNull())
    last = pick_per_key(staged, "event_id", ["created_at", "batch_id", "record_no"], last=True,
                        columns=["event_id", *CSV_COLUMNS])
    result = write_upsert(silver, last, "event_id", CSV_COLUMNS, ("event_id",))
    outcomes = payloads.select("ingestion_id", F.when(~F.col("found") | F.col("content").isNull(), F.lit(MISSING_BYTES))
                               .when(~F.is_valid_utf8("content"), F.lit(BAD_CSV)).alias("reason"))
    return result.table, apply_outcomes(ledger, outcomes, now)


def parquet_payload_load(ledger: DataFrame, objects: DataFrame, silver: DataFrame, now):
    """Upsert the records of pending Parquet jobs into ``silver``: the last
    record per event wins, by created_at (nulls first), batch_id and record
    number. A job without bytes, with an unreadable file or with a null event id
    fails and adds nothing; the others complete. Returns (table, ledger)."""
    payloads = _pending(ledger, objects, "parquet")
    fields = T.StructType([SILVER[name] for name in (SILVER_KEY, *PARQUET_COLUMNS)])
    records = sized(scan_parquet_payloads(payloads, fields, keep=("ingestion_id", "batch_id", "created_at")))
    reason = F.when(F.col("error").isNotNull(), F.lit(BAD_PARQUET)).when(F.col(SILVER_KEY).isNull(), F.lit(NULL_ID))
    bad = sized(records.select("ingestion_id", reason.alias("reason")).where("reason IS NOT NULL")
                .groupBy("ingestion_id").agg(F.min("reason").alias("reason")))
    good = records.join(bad, "ingestion_id", "left_anti").withColumn("local_time", parse_local_time("local_time"))
    last = pick_per_key(good, SILVER_KEY, ["created_at", "batch_id", "record_no"], last=True, columns=[SILVER_KEY, *PARQUET_COLUMNS])
    result = write_upsert(silver, last, SILVER_KEY, PARQUET_COLUMNS, (SILVER_KEY,))
    missing = F.when(F.col("content_missing"), F.lit(MISSING_BYTES))
    outcomes = payloads.select("ingestion_id", F.col("content").isNull().alias("content_missing")).join(bad, "ingestion_id", "left") \
        .select("ingestion_id", F.coalesce(missing, "reason").alias("reason"))
    return result.table, apply_outcomes(ledger, outcomes, now)


def export_load(spark: SparkSession, folder: str, silver: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge the full exports in ``folder``, one JSON document of any size per
    source, into ``silver``. Per event the last row wins whole, by source and
    place in the document. Returns the table and each document's ``reason``,
    null if it was loaded; a broken one adds nothing and stops no other."""
    export = read_exports(spark, folder)
    rows = silver_rows(export.events, keep=("source_system", "block", "at"))
    table, _ = merge_last_wins(silver.select(*SILVER_COLUMNS), rows, SILVER_KEY, ("source_system", "block", "at"), check_size=True)
    return table, export.outcomes
