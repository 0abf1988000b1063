"""Schema drift of stored pages: field names and undeclared event fields."""

from __future__ import annotations

import csv
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions.naming import snake_case_col
from tidepool.functions.payload import json_document
from tidepool.operators.envelope import EVENT
from tidepool.sources.formats import all_keys, csv_records, key_paths

# Leaves of the declared event schema; '[]' marks the elements of a list.
DECLARED_LEAVES = (
    "id", "name", "type", "url", "locale",
    "_embedded.venues[].id", "_embedded.attractions[].id", "promoter.id",
    "classifications[].segment.id", "classifications[].genre.id", "classifications[].subGenre.id",
    "classifications[].type.id", "classifications[].subType.id",
    "dates.start.localDate", "dates.start.localTime", "dates.start.dateTime", "dates.start.timezone",
    "dates.start.dateTBD", "dates.start.dateTBA", "dates.start.timeTBA", "dates.start.noSpecificTime",
    "dates.timezone", "dates.status.code", "dates.spanMultipleDays",
)


def declared_paths() -> set[str]:
    """Declared leaves and every container on the way to one."""
    out = set()
    for leaf in DECLARED_LEAVES:
        parts = leaf.split(".")
        for i in range(1, len(parts) + 1):
            p = ".".join(parts[:i])
            out.add(p)
            if p.endswith("[]"):
                out.add(p[:-2])
    return out


def schema_drift(exploded: DataFrame) -> DataFrame:
    """Undeclared key paths of event elements, with the number of elements
    holding each. ``exploded`` has one event element per row in ``_event``."""
    paths = exploded.select(F.explode(key_paths(F.to_json(F.col(EVENT)))).alias("path"))
    known = list(declared_paths())
    return paths.where(~F.col("path").isin(known)).groupBy("path") \
        .agg(F.count(F.lit(1)).alias("events"))


def field_names(objects: DataFrame) -> DataFrame:
    """Every key of valid stored JSON objects (any depth) and every CSV
    header name, with its snake_case form and whether that collides with
    another name's or is empty."""
    js = objects.where(F.col("content_type") == "application/json") \
        .select(F.explode(all_keys(F.to_json(json_document("content")))).alias("name"))
    pages = objects.where(F.col("content_type") == "text/csv").select("file_path", "content")
    headers = scan_csv_headers(pages)
    names = js.unionByName(headers).distinct().withColumn("snake", snake_case_col("name"))
    counts = names.groupBy("snake").agg(F.count(F.lit(1)).alias("_n"))
    return names.join(counts, "snake").select(
        "name", "snake", ((F.col("_n") > 1) | (F.col("snake") == "")).alias("collides"))


HEADER_SCHEMA = T.StructType([T.StructField("name", T.StringType())])


def _headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for raw in pdf["content"]:
            if raw is None:
                continue
            try:
                header, _ = csv_records(bytes(raw).decode("utf-8"))
            except (ValueError, csv.Error):
                continue
            out.extend(header)
        yield pd.DataFrame({"name": out}, dtype=object)


def scan_csv_headers(csv_objects: DataFrame) -> DataFrame:
    """Header names of CSV objects, one row per name and object."""
    return csv_objects.select("content").mapInPandas(_headers, HEADER_SCHEMA)
