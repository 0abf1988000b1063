"""Lenient typing of loaded records against a declared column-to-type mapping.

Each listed column that is present is converted; a value that does not
convert becomes null and keeps its row. Listed columns that are absent are
reported and not added; unlisted columns pass through unchanged.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions.temporal import parse_instant, parse_local_date, parse_local_time
from tidepool.schemas import SILVER

log = logging.getLogger(__name__)

TIME_OF_DAY = "time_of_day"

# The silver mapping: column to type; local_time is text normalised to HH:mm:ss.
SILVER_TYPES: dict[str, T.DataType | str] = {
    f.name: (TIME_OF_DAY if f.name == "local_time" else f.dataType) for f in SILVER.fields}


def convert(col: Column, target: T.DataType | str) -> Column:
    """Lenient conversion of text (or any value) to ``target``."""
    if target == TIME_OF_DAY:
        return parse_local_time(col.cast("string"))
    if isinstance(target, T.DateType):
        return parse_local_date(col.cast("string"))
    if isinstance(target, T.TimestampType):
        return parse_instant(col.cast("string"))
    if isinstance(target, T.BooleanType):
        s = F.lower(col.cast("string"))
        return F.when(s == "true", F.lit(True)).when(s == "false", F.lit(False))
    return col.try_cast(target)


def apply_schema(df: DataFrame, mapping: Mapping[str, T.DataType | str] = SILVER_TYPES) -> DataFrame:
    """Convert the listed columns of ``df`` leniently; see the module docstring."""
    absent = [c for c in mapping if c not in df.columns]
    if absent:
        log.warning("columns listed in the schema but absent: %s", ", ".join(absent))
    return df.select(*[convert(F.col(c), mapping[c]).alias(c) if c in mapping else F.col(c)
                       for c in df.columns])
