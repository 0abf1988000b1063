"""JSON payload documents as Spark variants.

A payload is valid when its bytes are UTF-8 and hold exactly one JSON value.
The text is parsed once, as the first element of an array whose second is a
hash of the text: only when the payload holds a single complete value does the
array have these two elements, so truncated text, concatenated documents and
trailing junk are all rejected by one parse. The parsed value is kept as a ``variant`` and every field is
read from it by path, so no document is parsed twice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Why a delivery cannot be flattened, in the order the checks apply.
MISSING_BYTES = "missing_bytes"
UNSUPPORTED_TYPE = "unsupported_type"
BAD_JSON = "bad_json"
NO_EVENTS = "no_events"
NULL_ID = "null_id"
BAD_CSV = "bad_csv"
BAD_PARQUET = "bad_parquet"

REASON_MESSAGES = {
    MISSING_BYTES: "payload bytes are missing",
    UNSUPPORTED_TYPE: "file type is not json",
    BAD_JSON: "payload is not one valid UTF-8 JSON document",
    NO_EVENTS: "_embedded.events is absent or not an array",
    NULL_ID: "an event has a null or absent id",
    BAD_CSV: "payload is not UTF-8 text",
    BAD_PARQUET: "payload is not a readable Parquet file of the expected columns",
}

EVENTS_PATH = "$._embedded.events"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(content) -> Column:
    """The bytes as text when they are valid UTF-8, else null."""
    b = _c(content)
    return F.when(F.is_valid_utf8(b), b.cast("string"))


def json_document(content) -> Column:
    """The payload's single JSON value as a variant; null when not valid."""
    text = utf8_text(content)
    mark = F.xxhash64(text)  # no text holds its own hash
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    items = F.try_variant_get(wrapped, "$", "array<variant>")
    # a filter over one array names it once, so that it is parsed once
    whole = F.filter(F.array(items), lambda a: (F.size(a) == 2) & F.coalesce(
        F.try_variant_get(F.get(a, F.lit(1)), "$", "long") == mark, F.lit(False)))
    return F.get(F.get(whole, F.lit(0)), F.lit(0))


def events_array(doc) -> Column:
    """``_embedded.events`` when it is an array, else null."""
    return F.try_variant_get(_c(doc), EVENTS_PATH, "array<variant>")


def text_at(value, path: str) -> Column:
    """The value at ``path`` as text: strings decoded, other scalars in JSON
    form, JSON null or a missing key as null."""
    return F.try_variant_get(_c(value), path, "string")


def bool_at(value, path: str) -> Column:
    """JSON ``true``/``false`` at ``path``; anything else (strings included) null."""
    j = F.to_json(F.try_variant_get(_c(value), path, "variant"))
    return F.when(j == "true", F.lit(True)).when(j == "false", F.lit(False))


def has_null_id(events) -> Column:
    """True when some element's ``id`` is null or absent."""
    return F.exists(_c(events), lambda e: F.try_variant_get(e, "$.id", "string").isNull())


def payload_reason(content, file_type, doc, events) -> Column:
    """First reason a payload cannot be loaded as an events page, else null."""
    return (F.when(_c(content).isNull(), F.lit(MISSING_BYTES))
            .when(~F.coalesce(_c(file_type) == "json", F.lit(False)), F.lit(UNSUPPORTED_TYPE))
            .when(_c(doc).isNull(), F.lit(BAD_JSON))
            .when(_c(events).isNull(), F.lit(NO_EVENTS))
            .when(has_null_id(events), F.lit(NULL_ID)))


def reason_message(reason) -> Column:
    """A readable message for a reason code."""
    r = _c(reason)
    out = F.lit(None).cast("string")
    for code, text in reversed(list(REASON_MESSAGES.items())):
        out = F.when(r == code, F.lit(text)).otherwise(out)
    return out


def object_keys(doc) -> Column:
    """Sorted distinct keys of a top-level JSON object, else null."""
    keys = F.json_object_keys(F.to_json(_c(doc)))
    return F.array_sort(F.array_distinct(keys))
