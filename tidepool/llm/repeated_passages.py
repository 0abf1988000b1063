"""Removing passages that repeat across documents, by relative Lempel-Ziv parsing.

Every document is written as a list of phrases, each a stretch of words copied
from an earlier document. Phrases of 50 words or more are duplicates.

The reference that documents are parsed against is the whole corpus, cut into
small overlapping blocks. Block borders follow from the words themselves: in
each window of 50 words the run of 10 words with the smallest hash is its
anchor, and neighbouring windows with one anchor form a block. So two documents
that share a window share its anchor, wherever the window stands, and the
blocks are indexed by a shuffle on anchors instead of being compared with every
document. A block that an earlier document holds as a whole is a phrase, and
phrases grow greedily while the next block goes on in the same source.

At both ends of a copied passage blocks reach into words that differ. There
the windows are looked up one by one, so that no match of 50 words is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.storage import save
from tidepool.llm.words import coded, mixed, slices

#: Words of a window, and of the run within it that serves as its anchor.
WINDOW, ANCHOR = 50, 10
#: Bytes of text that a task works on at once.
TEXT_BYTES = 2 << 20
_BASE = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def _split(text: pa.Array) -> pa.ListArray:
    """Runs of characters other than ASCII white space."""
    plain = pc.utf8_trim(pc.replace_substring_regex(text, r"[\t-\r ]+", " "), " ")
    return pc.split_pattern(pc.if_else(pc.equal(plain, ""), None, plain), " ")


def _powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers from 0 on, modulo 2^64."""
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class _Words:
    """The words of several texts in a row, with 128-bit hashes of any run of them."""

    def __init__(self, text: pa.Array):
        import xxhash
        lists = _split(text)
        lists = lists.fill_null([]) if lists.null_count else lists
        self.offsets, codes, words = coded(lists)
        own = np.frombuffer(b"".join(xxhash.xxh3_128_digest(w) for w in words.to_pylist()), np.uint64).reshape(-1, 2)[codes]
        self.sums, self.back = [], []
        for k, base in enumerate(_BASE):
            self.sums.append(np.zeros(len(own) + 1, np.uint64))
            np.cumsum(own[:, k] * _powers(base, len(own)), out=self.sums[k][1:])
            self.back.append(_powers(pow(base, -1, 1 << 64), len(own)))

    def hashes(self, at: np.ndarray, length, part: int) -> np.ndarray:
        """Half of the hashes of the runs of ``length`` words from ``at``."""
        end = at + length
        return mixed((self.sums[part][end] - self.sums[part][at]) * self.back[part][at] + np.asarray(length).astype(np.uint64))


def _anchors(value: np.ndarray, span: int) -> np.ndarray:
    """For each start of ``span`` values in a row, where the first smallest is."""
    best, width = np.arange(len(value)), 1
    while width < span:
        step = min(width, span - width)
        left, right = best[:len(best) - step], best[step:]
        best, width = np.where(value[left] <= value[right], left, right), width + step
    return best


def _blocks(docs: DataFrame) -> DataFrame:
    """The blocks of every text: windows in a row that share an anchor."""
    def run(batches):
        for batch, text in slices(batches, "text", TEXT_BYTES):
            words = _Words(text)
            total = int(words.offsets[-1])
            if total < WINDOW:
                continue
            value = words.hashes(np.arange(total - ANCHOR + 1), ANCHOR, 0)
            anchor = _anchors(value, WINDOW - ANCHOR + 1)
            row = np.repeat(np.arange(len(text)), np.diff(words.offsets))[:len(anchor)]
            at = np.flatnonzero(np.arange(len(anchor)) + WINDOW <= words.offsets[row + 1])
            if not len(at):
                continue
            first = np.flatnonzero(np.concatenate([[True], anchor[at[1:]] != anchor[at[:-1]]]))
            windows, at = np.diff(first, append=len(at)), at[first]
            row, length = row[at], windows + WINDOW - 1
            own = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(own), batch.column(1).take(own), pa.array((at - words.offsets[row]).astype(np.int32)),
                 pa.array(windows.astype(np.int32)), pa.array(value[anchor[at]].view(np.int64)),
                 *[pa.array(words.hashes(at, length, part).view(np.int64)) for part in (0, 1)]],
                ["doc_id", "copy", "start", "windows", "anchor", "low", "high"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, copy long, start int, windows int, anchor long, low long, high long")


def _windows(docs: DataFrame) -> DataFrame:
    """A row per window of the ``blocks`` (``start``, ``windows``) of each text."""
    def run(batches):
        for batch, text in slices(batches, "text", TEXT_BYTES):
            words, blocks = _Words(text), batch.column(3)
            row = np.repeat(np.arange(len(text)), pc.list_value_length(blocks).to_numpy())
            start, count = (blocks.flatten().field(k).to_numpy().astype(np.int64) for k in (0, 1))
            for some in range(0, len(start), 20_000):
                r, s, n = (x[some:some + 20_000] for x in (row, start, count))
                own = np.repeat(np.arange(len(r)), n)
                at = s[own] + np.arange(len(own)) - np.repeat(np.cumsum(n) - n, n)
                low, high = (words.hashes(at + words.offsets[r[own]], WINDOW, part).view(np.int64) for part in (0, 1))
                own = pa.array(r[own])
                yield pa.RecordBatch.from_arrays([batch.column(0).take(own), batch.column(1).take(own), pa.array(at.astype(np.int32)),
                                                  pa.array(low), pa.array(high)], ["doc_id", "copy", "start", "low", "high"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, copy long, start int, low long, high long")


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.xxhash64("text").alias("copy"), "text")


def _with_lists(docs: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """``docs`` with the ``start`` and ``windows`` of their ``rows`` as a list."""
    lists = (rows.groupBy(F.col("doc_id").alias("_id"), F.col("copy").alias("_copy"))
             .agg(F.collect_set(F.struct("start", "windows")).alias("found")))
    same = docs["doc_id"].eqNullSafe(F.col("_id")) & (docs["copy"] == F.col("_copy"))
    return docs.join(lists, same, how).select("doc_id", "copy", "text", "found")


def _earlier(source: str) -> F.Column:
    """Whether a source is in a document before the row's own."""
    return F.coalesce(F.col(source).isNotNull() & (F.col("doc_id").isNull() | (F.col("doc_id") > F.col(source))), F.lit(False))


def _phrases(found: DataFrame) -> DataFrame:
    """Join windows that go on in the same source, from left to right."""
    names = ["doc_id", "copy", "start", "windows", "source_id", "source_start"]

    def run(batches):
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
            start, count, from_ = (table[c].to_numpy() for c in ("start", "windows", "source_start"))
            same = np.ones(len(table) - 1, bool)
            for name in ("doc_id", "copy", "source_id"):
                left, right = table[name][:-1], table[name][1:]
                same &= pc.or_(pc.fill_null(pc.equal(left, right), False), pc.and_(pc.is_null(left), pc.is_null(right))).to_numpy()
            same &= (start[1:] == start[:-1] + count[:-1]) & (from_[1:] == from_[:-1] + count[:-1])
            first = np.flatnonzero(np.concatenate([[True], ~same]))
            out = table.take(pa.array(first)).set_column(3, "windows", pa.array(np.add.reduceat(count, first).astype(np.int32)))
            out = out.combine_chunks().to_batches()[0]
            held = out.slice(len(out) - 1)  # may go on in the next batch
            yield out.slice(0, len(out) - 1)
        if held is not None:
            yield held

    rows = found.select("doc_id", "copy", "start", "windows", F.col("source.doc_id").alias("source_id"), F.col("source.start").alias("source_start"))
    return rows.repartition("doc_id", "copy").sortWithinPartitions("doc_id", "copy", "start").mapInArrow(run, rows.schema).select(*names)


def repeated_phrases(docs: DataFrame) -> DataFrame:
    """Passages of ``docs`` (``doc_id``, ``text``) that an earlier document holds.

    A row says that ``windows`` windows of 50 words in a row, from word ``start``
    on, also stand in document ``source_id`` from its word ``source_start`` on:
    the first document that has them. ``copy`` is a hash of the text; it tells
    rows apart that share an id. Documents are ordered by id, null last; rows
    with equal ids are no sources for each other. Texts that are null or shorter
    than 50 words have no phrases. Other columns are ignored."""
    texts = _keyed(docs)
    blocks = save(_blocks(texts), "passage-blocks")
    classes = save(blocks.groupBy("anchor", "low", "high").agg(
        F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "start"))).alias("source"), F.count("*").alias("held")), "passage-classes")
    anchors = classes.groupBy("anchor").agg(F.sum("held").alias("blocks"), F.count("*").alias("classes")).where("blocks > 1")
    known = classes.join(anchors, "anchor").select("anchor", "low", "high", "source", (F.col("classes") > 1).alias("varied"))
    met = save(blocks.join(known, ["anchor", "low", "high"]).withColumn("whole", _earlier("source.doc_id"))
               .where("whole OR varied").select("doc_id", "copy", "start", "windows", "source", "whole"), "passage-matches")

    # blocks that come first as a whole may still hold windows of other blocks
    windows = save(_windows(_with_lists(texts, met.where("NOT whole"), "inner")), "passage-windows")
    firsts = windows.groupBy("low", "high").agg(
        F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "start"))).alias("source"), F.count("*").alias("held")).where("held > 1")
    single = (windows.join(firsts, ["low", "high"]).where(_earlier("source.doc_id"))
              .select("doc_id", "copy", "start", F.lit(1).alias("windows"), "source"))
    return _phrases(met.where("whole").select("doc_id", "copy", "start", "windows", "source").unionByName(single).distinct())


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every row's ``doc_id``, ``text`` without the words of repeated phrases,
    ``n_words`` before and ``n_removed``.

    The words left are joined by one space. Null texts come back empty. See
    ``repeated_phrases`` for what counts as repeated."""
    phrases = save(repeated_phrases(docs), "passage-phrases")

    def run(batches):
        for batch, text in slices(batches, "text", TEXT_BYTES):
            lists = _split(text)
            lists = lists.fill_null([]) if lists.null_count else lists
            offsets = lists.offsets.to_numpy().astype(np.int64) - lists.offsets[0].as_py()
            found = batch.column(3)
            row = np.repeat(np.arange(len(text)), pc.fill_null(pc.list_value_length(found), 0).to_numpy())
            start, count = (found.flatten().field(k).to_numpy().astype(np.int64) for k in (0, 1))
            change = np.zeros(int(offsets[-1]) + 1, np.int64)
            np.add.at(change, start + offsets[row], 1)
            np.add.at(change, start + offsets[row] + count + WINDOW - 1, -1)
            kept = np.cumsum(change)[:-1] == 0
            left = np.concatenate([[0], np.cumsum(kept)])[offsets]
            words = pa.ListArray.from_arrays(pa.array(left.astype(np.int32)), lists.flatten().filter(pa.array(kept)))
            size = np.diff(offsets)
            yield pa.RecordBatch.from_arrays([batch.column(0), pc.binary_join(words, " "), pa.array(size), pa.array(size - np.diff(left))],
                                             ["doc_id", "text", "n_words", "n_removed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return _with_lists(_keyed(docs), phrases, "left").mapInArrow(run, f"doc_id {kind}, text string, n_words long, n_removed long")
