"""snake_case names for columns taken from JSON keys and CSV headers.

Rule: put ``_`` between a lowercase ASCII letter or digit and a following
uppercase ASCII letter; turn each run of anything but ASCII letters and
digits into ``_``; lowercase; strip ``_`` from both ends. So ``dateTBD``
gives ``date_tbd``, ``HTTPStatus`` gives ``httpstatus`` and ``café`` ``caf``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CAMEL = r"([a-z0-9])([A-Z])"
_OTHER = r"[^A-Za-z0-9]+"
_EDGES = r"^_+|_+$"


def snake_case(name: str) -> str:
    """The snake_case form of one name."""
    s = re.sub(_CAMEL, r"\1_\2", name)
    s = re.sub(_OTHER, "_", s, flags=re.ASCII)
    return re.sub(_EDGES, "", s.lower())


def snake_case_col(name) -> Column:
    """The same rule as a Spark expression over a column of names."""
    c = F.col(name) if isinstance(name, str) else name
    s = F.regexp_replace(c, _CAMEL, "$1_$2")
    s = F.regexp_replace(s, _OTHER, "_")
    return F.regexp_replace(F.lower(s), _EDGES, "")


def snake_case_names(names: Iterable[str]) -> list[str]:
    """Snake-case a list of names, refusing empty results and collisions."""
    names = list(names)
    out = [snake_case(n) for n in names]
    seen: dict[str, str] = {}
    for orig, new in zip(names, out):
        if not new:
            raise ValueError(f"column name {orig!r} has no snake_case form")
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {orig!r} both become {new!r}")
        seen[new] = orig
    return out


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Rename every top-level column of ``df`` to snake_case."""
    return df.toDF(*snake_case_names(df.columns))
