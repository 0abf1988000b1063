"""Audits and operational reports over deliveries, the ledger and stored objects.

All of them aggregate with partial (map-side) aggregation, hash payload bytes
where they are read and move only metadata through shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.identity import byte_size, content_hash
from tidepool.functions.payload import events_array, json_document, object_keys, payload_reason
from tidepool.functions.temporal import floor_seconds, rounded_seconds
from tidepool.operators.envelope import explode_events, silver_rows, with_document
from tidepool.operators.joins import join_sized
from tidepool.schemas import COMPLETED, FAILED, PENDING, PROCESSING, SILVER_COLUMNS
from tidepool.session import shared_dir
from tidepool.sources.fetch import MAX_ATTEMPTS, fetch_from_replies

JSON_TYPE = "application/json"

# Whitespace removed from both ends of an error line (Unicode spaces included).
_SPACE = r"[\s\p{Z}\x{1c}-\x{1f}\x{85}]"


def json_objects(objects: DataFrame) -> DataFrame:
    return objects.where(F.col("content_type") == JSON_TYPE)


def job_events(ledger: DataFrame, objects: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Silver rows of every stored JSON page a ledger job points to, with the
    job's created_at and batch_id (and ``extra`` job columns); rows with a
    null event_id are left out."""
    jobs = ledger.select("file_path", "created_at", "batch_id", *extra)
    pages = join_sized(json_objects(objects).select("file_path", "content"), jobs, "file_path", "inner")
    keep = ("file_path", "created_at", "batch_id", *extra)
    rows = silver_rows(explode_events(with_document(pages), keep=keep), keep=(*keep, "pos"))
    return rows.where(F.col("event_id").isNotNull())


def event_conflicts(rows: DataFrame) -> DataFrame:
    """Events that pages report with two or more distinct statuses."""
    g = rows.groupBy("event_id").agg(
        F.countDistinct("file_path").alias("pages"),
        F.array_sort(F.collect_set("status_code")).alias("status_codes"))
    return g.where(F.size("status_codes") >= 2)


def event_status_history(rows: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per status change of each event, in page order, with the
    validity span of each status.

    Skew-safe: rows are range-partitioned on (event_id, page order), so an
    event holding a large share of all rows spreads over several partitions
    instead of one task. Each (partition, event) piece is walked with window
    functions; a small summary per piece carries the last status into the
    next piece, the number of changes before it (for ``seq``) and the first
    change after it (for ``valid_to``). Pieces of one event number at most
    the partition count, so those summary windows stay small.
    """
    spark = rows.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range partitioning samples its input before shuffling it; checkpointing
    # the narrow rows (to the shared checkpoint folder) avoids parsing every
    # page twice and cuts the lineage.
    shared_dir(spark)
    base = rows.select("event_id", "status_code", "batch_id", "created_at", "pos",
                       F.col("created_at").isNotNull().alias("_nn")).checkpoint(eager=True)
    order = [F.col("_nn"), F.col("created_at"), F.col("batch_id"), F.col("pos")]
    ranged = base.repartitionByRange(n, "event_id", "_nn", "created_at", "batch_id", "pos") \
        .withColumn("_piece", F.spark_partition_id())
    # Another run of this shuffle may cut the ranges elsewhere, so the pieces
    # are kept as soon as they are numbered.
    ranged = ranged.checkpoint(eager=True)
    piece = Window.partitionBy("_piece", "event_id").orderBy(*order)
    status = F.struct(F.col("status_code").alias("s"))
    walked = ranged.withColumn("_prev", F.lag(status).over(piece))
    # Last status of each piece, handed to the next piece of the same event.
    pieces = walked.groupBy("event_id", "_piece").agg(
        F.max_by(status, F.struct(*order)).alias("_last"))
    by_event = Window.partitionBy("event_id").orderBy("_piece")
    pieces = pieces.select("event_id", "_piece", F.lag("_last").over(by_event).alias("_before"))
    j = walked.join(pieces, ["event_id", "_piece"])
    prev = F.coalesce(F.col("_prev"), F.col("_before"))
    kept = j.where(prev.isNull() | ~prev["s"].eqNullSafe(F.col("status_code")))
    kept = kept.select("event_id", "_piece", "status_code", "batch_id", "created_at", *order[:1], "pos")
    # Changes per piece: offsets for seq and the first change of the next piece.
    counts = kept.groupBy("event_id", "_piece").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by("created_at", F.struct(*order)).alias("_first_from"))
    counts = counts.select(
        "event_id", "_piece",
        F.coalesce(F.sum("_n").over(by_event.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
        F.lead("_first_from").over(by_event).alias("_next_from"),
        F.lead("_piece").over(by_event).alias("_next_piece"))
    in_piece = Window.partitionBy("_piece", "event_id").orderBy(*order)
    k = kept.join(counts, ["event_id", "_piece"])
    next_in_piece = F.lead(F.struct(F.col("created_at").alias("t"))).over(in_piece)
    valid_to = F.when(next_in_piece.isNotNull(), next_in_piece["t"]).otherwise(
        F.when(F.col("_next_piece").isNotNull(), F.col("_next_from")))
    return k.select(
        "event_id",
        (F.col("_offset") + F.row_number().over(in_piece)).cast("int").alias("seq"),
        "status_code", "batch_id", F.col("created_at").alias("valid_from"),
        valid_to.alias("valid_to"))


def event_status_history_window(rows: DataFrame) -> DataFrame:
    """The same history with one window per event (simple, but a hot event
    lands in one task); kept as the plain statement of the rule."""
    order = [F.col("created_at").asc_nulls_first(), F.col("batch_id").asc(), F.col("pos").asc()]
    w = Window.partitionBy("event_id").orderBy(*order)
    prev = F.lag(F.struct(F.lit(1).alias("x"), F.col("status_code").alias("s"))).over(w)
    changed = prev.isNull() | ~prev["s"].eqNullSafe(F.col("status_code"))
    kept = rows.withColumn("_keep", changed).where("_keep")
    return kept.select(
        "event_id", F.row_number().over(w).cast("int").alias("seq"), "status_code", "batch_id",
        F.col("created_at").alias("valid_from"), F.lead("created_at").over(w).alias("valid_to"))


def approx_distinct_events(rows: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct event ids per source (HyperLogLog++)."""
    return rows.groupBy("source_system").agg(
        F.approx_count_distinct("event_id", rsd).cast("long").alias("events"))


def orphan_objects(objects: DataFrame, ledger: DataFrame) -> DataFrame:
    o = objects.select("file_path", "source_system", "endpoint", "zone",
                       byte_size("content").alias("size"), "landed_at")
    return o.join(ledger.select("file_path"), "file_path", "left_anti")


def missing_objects(ledger: DataFrame, objects: DataFrame) -> DataFrame:
    done = ledger.where(F.col("bronze_status") == COMPLETED)
    return done.join(objects.select("file_path"), "file_path", "left_anti") \
        .select("ingestion_id", "batch_id", "file_path", "endpoint", "silver_status")


def object_integrity(ledger: DataFrame, objects: DataFrame) -> DataFrame:
    """Stored bytes checked against the ledger's hash, size and file type.
    Bytes are hashed where they are scanned; only digests are joined."""
    o = objects.select("file_path", content_hash("content").alias("_h"),
                       byte_size("content").alias("_n"), "content_type")
    j = ledger.select("ingestion_id", "file_path", "content_hash", "bytes_size", "file_type") \
        .join(o, "file_path", "inner")
    type_ok = (((F.col("file_type") == "json") & (F.col("content_type") == JSON_TYPE))
               | ((F.col("file_type") == "csv") & (F.col("content_type") == "text/csv")))
    return j.select("ingestion_id",
                    F.coalesce(F.col("_h") == F.col("content_hash"), F.lit(False)).alias("hash_ok"),
                    F.coalesce(F.col("_n") == F.col("bytes_size"), F.lit(False)).alias("size_ok"),
                    F.coalesce(type_ok, F.lit(False)).alias("type_ok"))


def delivery_digests(arrivals: DataFrame) -> DataFrame:
    """Arrivals without their bytes: hash and size instead."""
    return arrivals.select("arrival_id", "source_system", "endpoint", "file_type", "arrived_at",
                           content_hash("content").alias("content_hash"),
                           byte_size("content").alias("bytes_size"))


def duplicate_deliveries(arrivals: DataFrame, ledger: DataFrame) -> DataFrame:
    d = delivery_digests(arrivals).where(F.col("content_hash").isNotNull())
    g = d.groupBy("content_hash").agg(
        F.countDistinct("arrival_id").alias("deliveries"),
        F.countDistinct("source_system").alias("sources"),
        F.min("arrived_at").alias("first_arrived"), F.max("arrived_at").alias("last_arrived"))
    known = ledger.select("content_hash").distinct().withColumn("registered", F.lit(True))
    return g.join(known, "content_hash", "left") \
        .withColumn("registered", F.coalesce(F.col("registered"), F.lit(False)))


def ingest_volume_daily(arrivals: DataFrame) -> DataFrame:
    d = delivery_digests(arrivals).dropDuplicates(["arrival_id"])
    return d.groupBy("source_system", "endpoint", F.to_date("arrived_at").alias("day")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.countDistinct("content_hash").alias("contents"),
        F.coalesce(F.sum("bytes_size"), F.lit(0)).cast("long").alias("bytes"),
        F.count_if(F.col("content_hash").isNull()).alias("missing"))


def ledger_status_summary(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("source_system", "endpoint", "bronze_status", "silver_status").agg(
        F.count(F.lit(1)).alias("jobs"), F.sum("bytes_size").cast("long").alias("bytes"))


def first_line(text) -> F.Column:
    """Text before the first line break, trimmed of white space."""
    line = F.regexp_extract(text, r"^([^\r\n]*)", 1)
    return F.when(text.isNotNull(), F.regexp_replace(line, rf"^{_SPACE}+|{_SPACE}+$", ""))


def retry_backlog(ledger: DataFrame) -> DataFrame:
    stages = F.filter(F.array(
        F.when(F.col("bronze_status") == FAILED, F.lit("bronze")),
        F.when(F.col("silver_status") == FAILED, F.lit("silver"))), lambda s: s.isNotNull())
    f = ledger.select("endpoint", "created_at", first_line(F.col("error_msg")).alias("error"),
                      F.explode(stages).alias("stage"))
    return f.groupBy("endpoint", "stage", "error").agg(
        F.count(F.lit(1)).alias("jobs"), F.min("created_at").alias("oldest"))


def is_stuck(stage: str, now, limit_seconds: int) -> Column:
    """Whether a job's stage has been processing for longer than the limit."""
    start = F.col(f"{stage}_started_at")
    late = start < F.lit(now).cast("timestamp") - F.make_interval(secs=F.lit(limit_seconds))
    return (F.col(f"{stage}_status") == PROCESSING) & (start.isNull() | late)


def stuck_jobs(ledger: DataFrame, now, limit_seconds: int = 3600) -> DataFrame:
    ts = F.lit(now).cast("timestamp")
    parts = []
    for stage in ("bronze", "silver"):
        start = F.col(f"{stage}_started_at")
        parts.append(ledger.where(is_stuck(stage, now, limit_seconds)).select(
            "ingestion_id", F.lit(stage).alias("stage"), start.alias("started_at"),
            floor_seconds(start, ts).alias("age_seconds")))
    return parts[0].unionByName(parts[1])


def ledger_consistency_check(ledger: DataFrame) -> DataFrame:
    """Every broken bookkeeping rule per job and stage."""
    checks = []
    for s in ("bronze", "silver"):
        st, start, fin, dur = (F.col(f"{s}_status"), F.col(f"{s}_started_at"),
                               F.col(f"{s}_finished_at"), F.col(f"{s}_run_duration_seconds"))
        checks += [
            (s, "finish_without_completion", (fin.isNotNull() | dur.isNotNull()) & (st != COMPLETED)),
            (s, "completion_without_finish", (st == COMPLETED) & fin.isNull()),
            (s, "start_missing", st.isin(PROCESSING, COMPLETED, FAILED) & start.isNull()),
            (s, "duration_mismatch", dur != rounded_seconds(start, fin)),
        ]
    checks += [
        ("both", "silver_before_bronze",
         (F.col("silver_status") != PENDING) & (F.col("bronze_status") != COMPLETED)),
        ("both", "failed_without_error",
         ((F.col("bronze_status") == FAILED) | (F.col("silver_status") == FAILED))
         & F.col("error_msg").isNull()),
    ]
    broken = F.filter(F.array(*[
        F.when(F.coalesce(cond, F.lit(False)), F.struct(F.lit(stage).alias("stage"), F.lit(rule).alias("rule")))
        for stage, rule, cond in checks]), lambda x: x.isNotNull())
    return ledger.select("ingestion_id", F.explode(broken).alias("b")) \
        .select("ingestion_id", "b.stage", "b.rule")


def fetch_attempt_stats(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Fetch reliability per source and endpoint, counting only attempts made."""
    outcome = fetch_from_replies(requests, replies).select("request_id", "attempts",
                                                            (F.col("content").isNotNull()).alias("ok"))
    made = replies.where(F.col("attempt").between(1, MAX_ATTEMPTS)) \
        .join(outcome.select("request_id", "attempts"), "request_id") \
        .where(F.col("attempt") <= F.col("attempts"))
    per_req = made.groupBy("request_id").agg(
        F.count_if(F.col("transport_error").isNotNull()).alias("transport_errors"),
        F.count_if(F.col("transport_error").isNull()
                   & ~F.coalesce(F.col("http_status").between(200, 299), F.lit(False))).alias("http_errors"))
    j = requests.select("request_id", "source_system", "endpoint") \
        .join(outcome, "request_id", "left").join(per_req, "request_id", "left")
    g = j.groupBy("source_system", "endpoint").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("ok")).alias("succeeded"),
        F.count_if(~F.coalesce(F.col("ok"), F.lit(False))).alias("failed"),
        F.sum("attempts").cast("long").alias("attempts"),
        F.coalesce(F.sum("transport_errors"), F.lit(0)).cast("long").alias("transport_errors"),
        F.coalesce(F.sum("http_errors"), F.lit(0)).cast("long").alias("http_errors"))
    return g.withColumn("mean_attempts", F.col("attempts") / F.col("requests"))


def stage_duration_quantiles(ledger: DataFrame, accuracy: int = 10_000) -> DataFrame:
    samples = None
    for s in ("bronze", "silver"):
        part = ledger.where((F.col(f"{s}_status") == COMPLETED)
                            & F.col(f"{s}_run_duration_seconds").isNotNull()) \
            .select("endpoint", F.lit(s).alias("stage"), F.col(f"{s}_run_duration_seconds").alias("d"))
        samples = part if samples is None else samples.unionByName(part)
    q = F.percentile_approx("d", [0.5, 0.9, 0.99], accuracy)
    g = samples.groupBy("endpoint", "stage").agg(F.count(F.lit(1)).alias("jobs"), q.alias("q"))
    return g.select("endpoint", "stage", "jobs", F.col("q")[0].cast("long").alias("p50"),
                    F.col("q")[1].cast("long").alias("p90"), F.col("q")[2].cast("long").alias("p99"))


def payload_validation(arrivals: DataFrame) -> DataFrame:
    """Per delivery: the first reason it cannot be flattened, or its event count."""
    doc = json_document("content")
    a = arrivals.select("arrival_id", "content", "file_type").withColumn("_doc", doc) \
        .withColumn("_events", events_array("_doc"))
    reason = payload_reason("content", "file_type", "_doc", "_events")
    out = a.select("arrival_id", reason.alias("reason"), F.size("_events").cast("int").alias("_n"))
    out = out.select("arrival_id", "reason", F.when(F.col("reason").isNull(), F.col("_n")).alias("events"))
    return out.dropDuplicates(["arrival_id"])


def scan_json(objects: DataFrame) -> DataFrame:
    """Per stored JSON object: whether it parses, its sorted top-level keys
    and its event count."""
    o = json_objects(objects).select("file_path", json_document("content").alias("_doc"))
    return o.select("file_path", F.col("_doc").isNotNull().alias("parse_ok"),
                    object_keys("_doc").alias("top_keys"),
                    F.size(events_array("_doc")).cast("int").alias("event_count")) \
        .withColumn("event_count", F.when(F.col("event_count") >= 0, F.col("event_count")))


def silver_fill_rates(rows: DataFrame) -> DataFrame:
    """Per source and silver column: events seen, events with a value and the
    share filled, to spot fields a source stopped sending or sends malformed
    (a value that fails to parse counts as missing)."""
    flags = rows.select("source_system", *[F.col(c).isNotNull().cast("int").alias(c) for c in SILVER_COLUMNS])
    long = flags.unpivot("source_system", list(SILVER_COLUMNS), "column_name", "filled")
    g = long.groupBy("source_system", "column_name").agg(
        F.count(F.lit(1)).alias("events"), F.sum("filled").cast("long").alias("filled"))
    return g.withColumn("share", F.col("filled") / F.col("events"))


def payload_size_profile(arrivals: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per source and endpoint: distinct deliveries with bytes, total and
    largest size, and approximate median and 95th percentile size. A sudden
    shift points at truncated pages or error bodies."""
    d = delivery_digests(arrivals).where(F.col("bytes_size").isNotNull()).dropDuplicates(["arrival_id"])
    q = F.percentile_approx("bytes_size", [0.5, 0.95], accuracy)
    g = d.groupBy("source_system", "endpoint").agg(
        F.count(F.lit(1)).alias("deliveries"), F.sum("bytes_size").cast("long").alias("bytes"),
        F.max("bytes_size").alias("largest"), q.alias("q"))
    return g.select("source_system", "endpoint", "deliveries", "bytes", "largest",
                    F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p95"))


def endpoint_variants(arrivals: DataFrame, ledger: DataFrame) -> DataFrame:
    """Endpoint spellings that differ only in case or surrounding white space.

    Loads match endpoints exactly, so a variant such as ``Events`` or
    `` events`` is never loaded as ``events``. One row per spelling of every
    normalised endpoint that has more than one: the normalised form, the
    spelling as stored, distinct deliveries and ledger jobs using it."""
    norm = F.lower(F.trim(F.col("endpoint")))
    deliveries = arrivals.groupBy("endpoint").agg(F.countDistinct("arrival_id").alias("deliveries"))
    jobs = ledger.groupBy("endpoint").agg(F.count(F.lit(1)).alias("jobs"))
    spellings = deliveries.join(jobs, "endpoint", "full_outer").withColumn("normalized", norm)
    counts = spellings.groupBy("normalized").agg(F.count(F.lit(1)).alias("_n"))
    return spellings.join(counts.where("_n > 1"), "normalized", "left_semi").select(
        "normalized", "endpoint", F.coalesce("deliveries", F.lit(0)).cast("long").alias("deliveries"),
        F.coalesce("jobs", F.lit(0)).cast("long").alias("jobs"))
