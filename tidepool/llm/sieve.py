"""Leaving rows where they are that find no partner in a join.

Joining a large table with a small part of its own keys moves the whole table
if the keys are too many to broadcast. A bitmap of their hashes is some hundred
times smaller than the table, and only rows that it lets through need move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits for each key, and for all: beyond that more rows pass, none is lost.
PER_KEY, MOST_BITS = 32, 1 << 27


def marked(rows: DataFrame, key: str, keys: DataFrame, name: str) -> DataFrame:
    """``rows`` with a boolean column ``name``: true wherever ``key`` is in the
    column of that name in ``keys``, and for a few in a hundred other rows."""
    bits = min(MOST_BITS, 1 << (PER_KEY * keys.count()).bit_length())

    def at(df: DataFrame):
        return F.pmod(F.xxhash64(df[key]), F.lit(bits))

    maps = (keys.select(F.bitmap_bucket_number(at(keys)).alias("_bucket"), F.bitmap_bit_position(at(keys)).alias("_bit")).distinct()
            .repartition("_bucket").groupBy("_bucket").agg(F.bitmap_construct_agg("_bit").alias("_map")))
    bit = F.bitmap_bit_position(at(rows))
    byte = F.conv(F.hex(F.substring(F.col("_map"), (F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    return (rows.join(F.broadcast(maps), F.bitmap_bucket_number(at(rows)) == F.col("_bucket"), "left")
            .select(*rows.columns, found.alias(name)))


def sifted(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The rows whose ``key`` is in ``keys``, and a few in a hundred others."""
    return marked(rows, key, keys, "_found").where("_found").drop("_found")
