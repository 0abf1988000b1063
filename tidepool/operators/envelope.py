"""Flattening of event pages: from a page's JSON document to one row per event.

The steps mirror the silver lineage: explode ``_embedded.events`` keeping
each element's position, read the element's scalar fields, pull related ids
from nested structs and first list elements, lift the date fields, rename to
the silver columns and finally type them. All of it is one projection after
the explode; nothing shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.payload import bool_at, events_array, json_document, text_at
from tidepool.functions.temporal import parse_instant, parse_local_date, parse_local_time
from tidepool.schemas import SILVER_COLUMNS

EVENT = "_event"

# Top-level scalar fields of an event element.
SCALAR_FIELDS = ("id", "name", "type", "url", "locale")

# Related ids: silver column and JSON path inside an event element.
RELATED_IDS = (
    ("venue_id", "$._embedded.venues[0].id"),
    ("attraction_id", "$._embedded.attractions[0].id"),
    ("promoter_id", "$.promoter.id"),
    ("segment_id", "$.classifications[0].segment.id"),
    ("genre_id", "$.classifications[0].genre.id"),
    ("subgenre_id", "$.classifications[0].subGenre.id"),
    ("type_id", "$.classifications[0].type.id"),
    ("subtype_id", "$.classifications[0].subType.id"),
)

# Date fields lifted from dates, dates.start and dates.status, by own name.
DATE_FIELDS = (
    ("localDate", "$.dates.start.localDate"),
    ("localTime", "$.dates.start.localTime"),
    ("dateTime", "$.dates.start.dateTime"),
    ("timezone", None),
    ("dateTBD", "$.dates.start.dateTBD"),
    ("dateTBA", "$.dates.start.dateTBA"),
    ("timeTBA", "$.dates.start.timeTBA"),
    ("noSpecificTime", "$.dates.start.noSpecificTime"),
    ("code", "$.dates.status.code"),
    ("spanMultipleDays", "$.dates.spanMultipleDays"),
)

# Silver name of each source field that is renamed.
RENAMES = {
    "id": "event_id", "name": "event_name", "type": "event_type", "url": "event_url",
    "localDate": "local_date", "localTime": "local_time", "dateTime": "event_datetime",
    "dateTBD": "date_tbd", "dateTBA": "date_tba", "timeTBA": "time_tba",
    "noSpecificTime": "no_specific_time", "code": "status_code",
    "spanMultipleDays": "span_multiple_days",
}

BOOL_SOURCES = ("dateTBD", "dateTBA", "timeTBA", "noSpecificTime", "spanMultipleDays")


def _event() -> Column:
    return F.col(EVENT)


def timezone_text(event=None) -> Column:
    """``dates.start.timezone``, else ``dates.timezone``."""
    e = _event() if event is None else event
    return F.coalesce(text_at(e, "$.dates.start.timezone"), text_at(e, "$.dates.timezone"))


def with_document(df: DataFrame, content: str = "content", out: str = "_doc") -> DataFrame:
    """Add the parsed JSON document of each payload (null when invalid)."""
    return df.withColumn(out, json_document(content))


def explode_events(df: DataFrame, doc: str = "_doc", keep: Sequence[str] = ()) -> DataFrame:
    """One row per element of ``_embedded.events``: ``keep`` columns, ``pos``
    (0-based, int) and the element as a variant in ``_event``. Payloads whose
    document is invalid or has no events array give no rows."""
    return df.select(*keep, F.posexplode(events_array(doc)).alias("pos", EVENT)) \
        .withColumn("pos", F.col("pos").cast("int"))


def scalar_fields() -> list[Column]:
    return [text_at(_event(), f"$.{k}").alias(k) for k in SCALAR_FIELDS]


def related_ids() -> list[Column]:
    return [text_at(_event(), path).alias(name) for name, path in RELATED_IDS]


def date_fields_text() -> list[Column]:
    cols = []
    for name, path in DATE_FIELDS:
        c = timezone_text() if path is None else text_at(_event(), path)
        cols.append(c.alias(name))
    return cols


def silver_text_columns() -> list[Column]:
    """The 23 silver columns in order, all as text."""
    by_name = {}
    for c, k in zip(scalar_fields(), SCALAR_FIELDS):
        by_name[RENAMES.get(k, k)] = c.alias(RENAMES.get(k, k))
    for c, (name, _) in zip(related_ids(), RELATED_IDS):
        by_name[name] = c
    for c, (k, _) in zip(date_fields_text(), DATE_FIELDS):
        by_name[RENAMES.get(k, k)] = c.alias(RENAMES.get(k, k))
    return [by_name[n] for n in SILVER_COLUMNS]


def silver_typed_columns() -> list[Column]:
    """The 23 silver columns in order with their silver types."""
    e = _event()
    typed = {
        "local_date": parse_local_date(text_at(e, "$.dates.start.localDate")),
        "local_time": parse_local_time(text_at(e, "$.dates.start.localTime")),
        "event_datetime": parse_instant(text_at(e, "$.dates.start.dateTime")),
    }
    for k, path in DATE_FIELDS:
        if k in BOOL_SOURCES:
            typed[RENAMES[k]] = bool_at(e, path)
    return [typed[n].alias(n) if n in typed else t
            for n, t in zip(SILVER_COLUMNS, silver_text_columns())]


def temporal_columns() -> list[Column]:
    e = _event()
    return [parse_local_date(text_at(e, "$.dates.start.localDate")).alias("local_date"),
            parse_local_time(text_at(e, "$.dates.start.localTime")).alias("local_time"),
            parse_instant(text_at(e, "$.dates.start.dateTime")).alias("event_datetime")]


def silver_rows(exploded: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed silver rows from exploded events; no filter, no deduplication."""
    return exploded.select(*keep, *silver_typed_columns())


def silver_events(payloads: DataFrame, keep: Sequence[str] = ("file_path",),
                  content: str = "content") -> DataFrame:
    """Every events page in ``payloads`` as typed silver rows, one per element,
    with ``keep`` columns and ``pos`` in front."""
    exploded = explode_events(with_document(payloads, content), keep=keep)
    return silver_rows(exploded, keep=(*keep, "pos"))


def unnest(df: DataFrame, name: str) -> DataFrame:
    """Replace struct column ``name`` by its fields, unprefixed and in place;
    a field whose name is already a column raises ``ValueError``."""
    fields = df.schema[name].dataType.fieldNames()
    clash = sorted(set(fields) & (set(df.columns) - {name}))
    if clash:
        raise ValueError(f"unnesting {name!r} would duplicate columns: {', '.join(clash)}")
    cols = []
    for c in df.columns:
        if c == name:
            cols += [F.col(name).getField(f).alias(f) for f in fields]
        else:
            cols.append(F.col(c))
    return df.select(*cols)
