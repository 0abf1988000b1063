"""Strict parsing of dates, times of day and instants, and whole-second spans.

Bad values become null instead of failing the row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z is the end of the text; $ would also match before a final line break.
_DATE = r"^\d{4}-\d{2}-\d{2}\z"
_TIME = r"^([01]\d|2[0-3]):([0-5]\d)(:([0-5]\d))?\z"
# A valid time with ":00" appended: keep the first HH:mm:ss, drop the padding.
_TIME_PADDED = r"^(\d{2}:\d{2}:\d{2}).*$"
_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})\z"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_local_date(text) -> Column:
    """Exactly ``yyyy-MM-dd`` naming a real calendar date, else null."""
    t = _c(text)
    return F.when(t.rlike(_DATE), F.try_to_date(t, "yyyy-MM-dd"))


def parse_local_time(text) -> Column:
    """``HH:mm`` or ``HH:mm:ss`` on a 24-hour clock, as ``HH:mm:ss``; else null."""
    t = _c(text)
    return F.when(t.rlike(_TIME), F.regexp_replace(F.concat(t, F.lit(":00")), _TIME_PADDED, "$1"))


def parse_instant(text) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` with ``Z`` or ``±HH:mm`` as a UTC instant; else null."""
    t = _c(text)
    return F.when(t.rlike(_INSTANT), F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")))


def micros_between(start, end) -> Column:
    return F.unix_micros(_c(end)) - F.unix_micros(_c(start))


def rounded_seconds(start, end) -> Column:
    """Seconds from ``start`` to ``end`` rounded half away from zero (2.5 gives 3)."""
    micros = micros_between(start, end).cast("decimal(38,0)")
    return F.round(micros / F.lit(1_000_000).cast("decimal(38,0)"), 0).cast("long")


def floor_seconds(start, end) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    micros = micros_between(start, end).cast("decimal(38,0)")
    return F.floor(micros / F.lit(1_000_000).cast("decimal(38,0)")).cast("long")
