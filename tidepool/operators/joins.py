"""Joins that keep payload bytes from crossing the network when they need not.

Stored objects carry the payload bytes, so a shuffle join against them moves
the bulk of the data. The other side is narrow: ids, hashes or paths. It is
written out first, after which Spark knows its size in bytes and broadcasts it
when that is under ``spark.sql.autoBroadcastJoinThreshold``; a larger one is
joined by a shuffle, where adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidepool.session import new_run_dir


def sized(narrow: DataFrame) -> DataFrame:
    """``narrow`` written to the shared folder and reread, its size known."""
    path = new_run_dir(narrow.sparkSession, "join-keys")
    narrow.write.parquet(path)
    return narrow.sparkSession.read.schema(narrow.schema).parquet(path)


def join_sized(big: DataFrame, narrow: DataFrame, on: str | Sequence[str], how: str) -> DataFrame:
    """``big.join(narrow, on, how)`` by a way that fits the size of ``narrow``."""
    return big.join(sized(narrow), on, how)


def lookup_sized(narrow: DataFrame, big: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """``narrow LEFT JOIN big``: every row of ``narrow`` kept, matched to ``big``.

    ``big`` is first cut down to the rows that ``narrow`` asks for, by a scan
    where the keys can be broadcast, so only those take part in the join."""
    keys = [on] if isinstance(on, str) else list(on)
    narrow = sized(narrow)
    return narrow.join(big.join(narrow.select(*keys), keys, "left_semi"), keys, "left")
