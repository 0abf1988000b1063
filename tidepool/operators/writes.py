"""Keyed writes into a table: insert-if-absent, upsert, replace, last-wins merge.

Each write is a pure function ``(target, staging) -> new target``; saving the
result is the caller's step (see ``tidepool.store``). Staging rows with a null
key are returned separately as quarantined and never written. When a key is
staged more than once, an explicit order picks the row (see ``pick_per_key``).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.operators.dedup import pick_per_key
from tidepool.operators.joins import join_sized, sized

APPEND, UPSERT, REPLACE = "append", "upsert", "replace"
MODES = (APPEND, UPSERT, REPLACE)


class WriteResult(NamedTuple):
    table: DataFrame
    quarantined: DataFrame


def key_check(staging: DataFrame, key: str, row_id: str) -> DataFrame:
    """Staging rows that break the key: ``null_key`` or ``duplicate_key``
    (every row of a key held more than once). Columns: row id, key, violation."""
    counts = (staging.where(F.col(key).isNotNull()).groupBy(key).count()
              .where(F.col("count") > 1).select(key))
    dups = (staging.join(counts, key, "left_semi")
            .select(row_id, key, F.lit("duplicate_key").alias("violation")))
    nulls = staging.where(F.col(key).isNull()).select(row_id, key, F.lit("null_key").alias("violation"))
    return nulls.unionByName(dups)


def _aligned(rows: DataFrame, schema: T.StructType, key: str, cols: Sequence[str]) -> DataFrame:
    """Rows shaped like the target: key and listed columns, other columns null."""
    listed = set(cols) | {key}
    return rows.select(*[
        (F.col(f.name) if f.name in listed else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields])


def _split(staging: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    return staging.where(F.col(key).isNotNull()), staging.where(F.col(key).isNull())


def write_append(target: DataFrame, staging: DataFrame, key: str, cols: Sequence[str],
                 order: Sequence[str]) -> WriteResult:
    """Insert-if-absent: per new key the first staged row by ``order``; keys
    already in the target keep their row unchanged."""
    good, bad = _split(staging, key)
    first = pick_per_key(good, key, order, last=False, columns=[key, *cols])
    new = first.join(target.select(key), key, "left_anti")
    return WriteResult(target.unionByName(_aligned(new, target.schema, key, cols)), bad)


def write_upsert(target: DataFrame, staging: DataFrame, key: str, cols: Sequence[str],
                 order: Sequence[str]) -> WriteResult:
    """Upsert: per staged key the last row by ``order`` overwrites the listed
    columns (nulls included); unlisted columns keep the target's value, and
    new keys get them null.

    The staged rows are written first, so that the target is only scanned, and
    not shuffled, while they are few."""
    good, bad = _split(staging, key)
    last = pick_per_key(good, key, order, last=True, columns=[key, *cols])
    if not [c for c in cols if c != key]:
        return write_append(target, staging, key, cols, order)
    last = sized(last.select(key, *[c for c in cols if c != key]))
    known = target.select(key).join(last.select(key), key, "left_semi")
    new = _aligned(last.join(sized(known), key, "left_anti"), target.schema, key, cols)
    joined = target.join(last.select(key, F.lit(True).alias("_staged"), *[F.col(c).alias(f"_s_{c}") for c in cols]), key, "left")
    listed = set(cols)
    out = [F.col(key)]
    for f in target.schema.fields:
        if f.name == key:
            continue
        if f.name in listed:
            out.append(F.when(F.col("_staged"), F.col(f"_s_{f.name}"))
                       .otherwise(F.col(f.name)).cast(f.dataType).alias(f.name))
        else:
            out.append(F.col(f.name))
    return WriteResult(joined.select(*out).select(*target.columns).unionByName(new), bad)


def write_replace(target: DataFrame, staging: DataFrame, key: str, cols: Sequence[str],
                  order: Sequence[str]) -> WriteResult:
    """Replace: the target's rows all go; each staged key gives one row (the
    last by ``order``) with the listed columns and the others null."""
    good, bad = _split(staging, key)
    last = pick_per_key(good, key, order, last=True, columns=[key, *cols])
    return WriteResult(_aligned(last, target.schema, key, cols), bad)


def write_by_mode(target: DataFrame, staging: DataFrame, mode: str, key: str,
                  cols: Sequence[str], order: Sequence[str]) -> WriteResult:
    """One entry point for the three keyed writes; an unknown mode raises."""
    writers = {APPEND: write_append, UPSERT: write_upsert, REPLACE: write_replace}
    if mode not in writers:
        raise ValueError(f"unknown write mode {mode!r}; expected one of {', '.join(MODES)}")
    return writers[mode](target, staging, key, cols, order)


def merge_last_wins(target: DataFrame, rows: DataFrame, key: str, order: Sequence[str],
                    check_size: bool = False) -> tuple[DataFrame, DataFrame]:
    """Per key the last row of ``rows`` by ``order`` replaces the whole target
    row (nulls included) or is inserted. Returns (new table, winners).

    With ``check_size`` the winners' keys are counted first and broadcast
    when within bound, so a small load only scans the target instead of
    shuffling it; use it when ``rows`` is cheap to evaluate twice (cached)."""
    winners = pick_per_key(rows, key, order, last=True, columns=target.columns)
    keys = winners.select(key)
    kept = (join_sized(target, keys, key, "left_anti") if check_size
            else target.join(keys, key, "left_anti"))
    return kept.unionByName(winners.select(*target.columns)), winners



def sql_sink_type(spark_type: T.DataType, declared: str | None = None) -> str:
    """The SQL column type a relational sink gets for a Spark column:
    TEXT, BOOLEAN, TIMESTAMPTZ, DATE or TIME (for a declared time of day),
    anything else TEXT."""
    if declared == "time_of_day":
        return "TIME"
    if isinstance(spark_type, T.BooleanType):
        return "BOOLEAN"
    if isinstance(spark_type, T.TimestampType):
        return "TIMESTAMPTZ"
    if isinstance(spark_type, T.DateType):
        return "DATE"
    return "TEXT"


def sink_schema(df: DataFrame, key: str, declared: dict | None = None) -> DataFrame:
    """The sink schema of ``df``: one row per column with its Spark type, SQL
    sink type, whether it is the key, and how many rows hold null there (a
    key with nulls cannot be written). Null counts come from one pass."""
    declared = declared or {}
    cols = df.columns
    nulls = df.select(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = nulls.unpivot([], cols, "column_name", "nulls")
    spark = df.sparkSession
    meta = spark.createDataFrame(
        [(i, f.name, f.dataType.simpleString(), sql_sink_type(f.dataType, declared.get(f.name)), f.name == key)
         for i, f in enumerate(df.schema.fields)],
        "position int, column_name string, data_type string, sink_type string, is_key boolean")
    return meta.join(long, "column_name").select(
        "position", "column_name", "data_type", "sink_type", "is_key", F.col("nulls").cast("long"))
