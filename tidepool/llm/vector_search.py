"""Exact search for the vectors with the highest inner product.

Each block of vectors is kept with an approximation: every component is cut to
the cell of a coarse grid that it lies in. A scan of the cells bounds every
score from above and below. The exact vectors are then read in order of their
upper bound, and a query is done as soon as its k-th best exact score is above
the next bound, so nearly all exact vectors are never looked at.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidepool.llm.storage import save

#: Vectors per block, queries per block, cells per dimension.
BLOCK, QUERIES, CELLS = 8_192, 2_048, 64
#: Scaled components must be smaller, so that differences fit 64-bit integers.
LARGEST = 1 << 62
#: Stands for all scores too low for 64 bits; an error only if among the best.
LOWEST = 1 - (1 << 63)


def scaled(embedding: Column, factor: int = 256) -> Column:
    """Components times ``factor``, rounded down; null if one is null or not
    finite. A finite component that is too large for 64 bits is an error."""
    size = lambda x: F.abs(x.cast("double"))
    finite = F.forall(embedding, lambda x: F.coalesce(size(x) < float("inf"), F.lit(False)))
    return F.when(finite & (F.size(embedding) > 0), F.transform(embedding, lambda x: F.when(
        size(x) < LARGEST / factor, F.floor(x.cast("double") * factor).cast("long")).when(
        size(x) < float("inf"), F.raise_error(F.lit("a vector's component is too large for 64-bit scores")).cast("long"))))


def _packed(values: np.ndarray) -> bytes:
    """Integers in 32 bits each if all fit, else in 64."""
    small = values.astype(np.int32)
    return (small if (small == values).all() else values).tobytes()


def _unpacked(data: bytes, rows: int, length: int) -> np.ndarray:
    return np.frombuffer(data, np.int32 if len(data) == 4 * rows * length else np.int64).reshape(rows, length)


def _scores(vectors: np.ndarray, query: np.ndarray, bounded: bool) -> np.ndarray:
    """Exact inner products. Unless they are ``bounded`` one may not fit 64
    bits: that is an error if it is high, and becomes ``LOWEST`` if it is low."""
    if bounded:
        return vectors.astype(np.int64) @ query.astype(np.int64)
    return np.array([max(LOWEST, sum(map(int.__mul__, v, query.tolist()))) for v in vectors.tolist()], np.int64)


def _blocks(vectors: DataFrame, rows: int, name: str) -> DataFrame:
    """Pack ``id`` and ``vector`` into rows of up to about ``rows`` vectors of one length."""
    counts = vectors.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n"))
    parts = counts.select("length", F.ceil(F.col("n") / rows).cast("int").alias("blocks"))

    def pack(group: pa.Table) -> pa.Table:
        values = pa.concat_arrays(group["vector"].chunks).flatten().to_numpy().astype(np.int64)
        low = int(values.min())
        width = -(-(int(values.max()) - low + 1) // CELLS)
        return pa.table({"length": group["length"][:1], "block": group["block"][:1], "low": [low], "width": [width],
                         "ids": pa.array([group["id"].to_numpy().astype(np.int64).tobytes()], pa.binary()),
                         "cells": pa.array([((values - low) // width).astype(np.uint8).tobytes()], pa.binary()),
                         "vectors": pa.array([_packed(values)], pa.binary())})

    dealt = (vectors.withColumn("length", F.size("vector")).join(F.broadcast(parts), "length")
             .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")).drop("blocks"))
    return save(dealt.groupBy("length", "block").applyInArrow(pack, "length int, block int, low long, width long, ids binary, cells binary, vectors binary"), name)


def best_in_block(ids: np.ndarray, cells: np.ndarray, low: int, width: int, vectors: np.ndarray,
                  query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[np.ndarray]:
    """The k best vectors of a block for each query: query ids, ids and scores.
    Ties go to the smaller id; a query never finds its own id."""
    edges, found = cells.astype(np.float64).T, []
    longest = np.sqrt(np.square(vectors, dtype=np.float64).sum(1).max())
    bounded = np.sqrt(np.square(queries, dtype=np.float64).sum(1)) * longest < 2.0**62
    for start in range(0, len(queries), 256):
        q = queries[start:start + 256].astype(np.float64)
        # q . v is at most q . (lower edges of v's cells) plus the cells' width where q is positive
        upper = (q * width) @ edges + (q.sum(1) * low + np.maximum(q, 0).sum(1) * (width - 1))[:, None]
        upper += 1e-12 * (np.abs(q).sum(1) * (abs(low) + width * CELLS))[:, None]  # rounding
        upper[query_ids[start:start + 256, None] == ids] = -np.inf
        for i, bound in enumerate(upper):
            take = 8 * k
            while True:
                take = min(take, len(ids))
                at = np.argpartition(-bound, take - 1)[:take]
                rest = bound[at].min()  # no vector left out can score more
                at = at[bound[at] > -np.inf]
                score = _scores(vectors[at], queries[start + i], bounded[start + i])
                best = np.lexsort((ids[at], -score))[:k]
                if take == len(ids) or len(best) == k and score[best[-1]] > rest:
                    break
                take *= 4
            found.append((np.full(len(best), query_ids[start + i]), ids[at[best]], score[best]))
    return [np.concatenate(x) for x in zip(*found)]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: the ``k``
    vectors with the highest inner product for every query, itself left out.

    Both tables hold ``id`` (an integer) and ``vector`` (integers below 2^62 in
    size, see ``scaled``). A score that doesn't fit 64 bits is an error. Rows with a null take no part. Vectors are compared
    with queries of the same length. Ties go to the smaller id. Queries with
    no other vector, and empty tables, give no rows. Blocks of queries are
    sent to every block of vectors, and a block answers with k rows per query."""
    vectors, queries = (t.where("id IS NOT NULL AND vector IS NOT NULL") for t in (vectors, queries))
    stored = _blocks(vectors, BLOCK, "vector-blocks")
    asked = _blocks(queries, QUERIES, "query-blocks").select("length", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))

    def search(batches):
        for batch in batches:
            for row in batch.to_pylist():
                n, ids, query_ids = row["length"], np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                best = best_in_block(
                    ids, np.frombuffer(row["cells"], np.uint8).reshape(-1, n), row["low"], row["width"],
                    _unpacked(row["vectors"], len(ids), n), query_ids, _unpacked(row["queries"], len(query_ids), n), k)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in best], ["query_id", "vec_id", "score"])

    pairs = stored.join(asked, "length").repartition(max(1, stored.count()), "block", F.xxhash64("query_ids"))
    best = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", F.when(F.col("score") > LOWEST, F.col("score")).otherwise(
                F.raise_error(F.lit("a score is too low for 64 bits")).cast("long")).alias("score")))
