"""Exact URL lists as cascades of Bloom filters.

A Bloom filter of the listed keys also accepts some others. Since all keys of
the corpus are known, those can be found and put in a second filter, the
listed keys that the second accepts by mistake in a third, and so on until a
level makes no mistake. The answer is then exact for every key of the corpus
and takes a few bits per listed key, so pages are judged where they lie,
without a join.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.storage import save

#: Keys per cascade, and bytes of cascades that are sent to executors at once.
SHARD_KEYS, SLICE_BYTES = 500_000, 64 << 20
HASHES, BITS_PER_KEY = 4, 8


def host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash,
    A-Z in lower case; empty for a null or without ``://``."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host, up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest of ``rules`` (verdict, host, path) that fits, as a struct of
    ``rule`` and ``verdict``, or null. A rule fits its host and all subdomains
    if the path starts with the rule's path."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, name, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(start))
        out = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def _places(keys: np.ndarray, level: int, bits: int) -> np.ndarray:
    """Bits of each key (two 64-bit halves) in a filter, one column per hash."""
    with np.errstate(over="ignore"):
        step = (keys[:, 1:] | np.uint64(1)) * np.arange(level * HASHES + 1, level * HASHES + HASHES + 1, dtype=np.uint64)
        mixed = keys[:, :1] + step
        mixed ^= mixed >> np.uint64(29)
        return (mixed * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(16)) % np.uint64(bits)


def _accepted(words: np.ndarray, keys: np.ndarray, level: int) -> np.ndarray:
    at = _places(keys, level, len(words) * 8)
    return (words[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).all(1)


def cascade(listed: np.ndarray, others: np.ndarray) -> list[bytes]:
    """Filters that together accept ``listed`` and reject ``others``."""
    levels = []
    while len(listed):
        words = np.zeros(max(1, len(listed) * BITS_PER_KEY // 8), np.uint8)
        at = _places(listed, len(levels), len(words) * 8).ravel()
        np.bitwise_or.at(words, at >> np.uint64(3), np.left_shift(np.uint8(1), (at & np.uint64(7)).astype(np.uint8)))
        # the keys wrongly accepted are what the next level lists
        listed, others = others[_accepted(words, others, len(levels))], listed
        levels.append(words.tobytes())
    return levels


def members(levels: list[bytes], keys: np.ndarray) -> np.ndarray:
    """Whether the cascade lists each key."""
    out, asked = np.zeros(len(keys), bool), np.arange(len(keys))
    for level, words in enumerate(levels):
        # a key that stops at an even level isn't listed, at an odd one it is
        yes = _accepted(np.frombuffer(words, np.uint8), keys[asked], level)
        out[asked[~yes]] = level % 2 == 1
        asked = asked[yes]
    out[asked] = len(levels) % 2 == 1
    return out


def _digest(key: Column) -> Column:
    return F.unhex(F.md5(key))


def _halves(digests: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(digests.to_pylist()), np.uint64).reshape(-1, 2)


def with_membership(rows: DataFrame, key: str, universe: DataFrame) -> DataFrame:
    """Add ``listed`` to ``rows``: whether their ``key`` is on the list.

    ``universe`` holds every ``key`` of the rows, with ``listed``; a key that
    occurs with both answers is listed. Keys are compared by their MD5. Rows
    with a null key aren't listed. Other columns pass through.

    Each filter covers the keys of one hash range. Filters are sent out in
    groups of bounded size; every group judges its own range of the rows, so a
    list of any length works, at one pass over the rows per group."""
    spark = rows.sparkSession
    keys = save(universe.where(F.col(key).isNotNull()).groupBy(_digest(F.col(key)).alias("digest"))
                .agg(F.max("listed").alias("listed")), "url-keys")
    shards = max(1, -(-keys.count() // SHARD_KEYS))
    shard = lambda digest: F.pmod(F.xxhash64(digest), F.lit(shards)).cast("int")

    def build(group: pa.Table) -> pa.Table:
        listed = group["listed"].to_numpy(zero_copy_only=False).astype(bool)
        found = _halves(group["digest"])
        levels = cascade(found[listed], found[~listed])
        return pa.table({"shard": group["shard"][:1], "levels": pa.array([levels], pa.list_(pa.binary()))})

    filters = save(keys.withColumn("shard", shard(F.col("digest"))).groupBy("shard")
                   .applyInArrow(build, "shard int, levels array<binary>"), "url-filters")
    size = F.aggregate("levels", F.lit(0), lambda n, x: n + F.length(x))
    per_group = max(1, SLICE_BYTES // max(1, filters.agg(F.max(size)).first()[0] or 1))
    rows = rows.withColumn("_digest", _digest(F.col(key)))
    fields = rows.drop("_digest").schema.add("listed", "boolean")
    out = None
    for first in range(0, shards, per_group):
        part = range(first, min(shards, first + per_group))
        sent = spark.sparkContext.broadcast({r["shard"]: list(map(bytes, r["levels"])) for r in
                                             filters.where(F.col("shard").between(part[0], part[-1])).collect()})
        own = rows.withColumn("_shard", F.coalesce(shard(F.col("_digest")), F.lit(0)))
        judged = (own if shards <= per_group else own.where(F.col("_shard").between(part[0], part[-1]))).mapInArrow(_judge(sent), fields)
        out = judged if out is None else out.unionByName(judged)
    return out


def _judge(sent):
    def run(batches):
        for batch in batches:
            shard = batch.column(batch.num_columns - 1).to_numpy()
            digest = batch.column(batch.num_columns - 2)
            there = digest.is_valid().to_numpy(zero_copy_only=False)
            listed = np.zeros(len(batch), bool)
            for s in np.unique(shard[there]):
                at = np.flatnonzero(there & (shard == s))
                listed[at] = members(sent.value.get(int(s), []), _halves(digest.take(pa.array(at))))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(listed)],
                                             [*batch.schema.names[:-2], "listed"])
    return run


def verdicts(pages: DataFrame, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Judge every page's URL by ``rules`` (verdict, host, path).

    Returns page_id, host, path, the longest fitting ``rule`` and the verdict.
    The blocked addresses of the corpus make up the list and all its addresses
    the universe; an address that no rule fits isn't on the list, so it's
    allowed. Null URLs and URLs without ``://`` have an empty host and path.
    Every row comes back, repeated ones too."""
    parts = pages.select("page_id", host(pages["url"]).alias("host"), path(pages["url"]).alias("path"))
    fits = longest_rule(F.col("host"), F.col("path"), rules)
    parts = parts.withColumn("rule", fits["rule"]).withColumn("address", F.concat("host", "path"))
    universe = parts.select("address", F.coalesce(fits["verdict"] == "block", F.lit(False)).alias("listed"))
    return (with_membership(parts, "address", universe)
            .select("page_id", "host", "path", "rule", F.when(F.col("listed"), "block").otherwise("allow").alias("verdict")))
