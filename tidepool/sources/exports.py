"""Reading JSON documents larger than any one value or worker can hold.

Spark reads a document in blocks, each in its own task. What a byte means
depends on what came before it: whether a block begins inside a string, and in
how many brackets. So a first pass sums up every block in a few bytes, for both
cases of the string, and these sums are chained. With its true beginning known,
a second pass cuts every block at the elements of the arrays on the document's
third level, where a page keeps its events. Elements cut by a block's border
are put together again, and each is parsed on its own.

What is left of the document without these elements is its outline. A document
is valid when its outline and all its elements are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidepool.functions.payload import BAD_JSON, NO_EVENTS, NULL_ID, events_array, json_document
from tidepool.operators.envelope import EVENT
from tidepool.operators.joins import sized

#: Files that one write left in a folder are named alike but for their number.
_PART = re.compile(r"/part-(\d+)([^/]*)$")
#: Places in a document count on from part to part in steps of this size.
FILE = 1 << 40
#: The level of arrays whose elements are read one by one.
LEVEL = 3
_OPEN, _CLOSE, _QUOTE, _SLASH, _COMMA = b"[{", b"]}", 34, 92, 44


class Export(NamedTuple):
    events: DataFrame    # source_system, block, at, and the event as a variant
    outcomes: DataFrame  # source_system, path, reason (null when it can be loaded)


def _is(text: np.ndarray, kinds: bytes) -> np.ndarray:
    return (text == kinds[0]) | (text == kinds[1])


def _marks(text: np.ndarray, in_string: bool) -> tuple[np.ndarray, bool]:
    """Where brackets and commas outside strings are, and whether the text ends in a string."""
    quotes = np.flatnonzero(text == _QUOTE)
    slashes = text == _SLASH
    if slashes.any():  # a quote after an odd number of backslashes is part of its string
        other = np.maximum.accumulate(np.where(slashes, -1, np.arange(len(text))))
        quotes = quotes[(quotes == 0) | ((quotes - 1 - other[quotes - 1]) % 2 == 0)]
    marks = np.flatnonzero(_is(text, _OPEN) | _is(text, _CLOSE) | (text == _COMMA))
    before = np.searchsorted(quotes, marks) + in_string
    return marks[before % 2 == 0], (len(quotes) + in_string) % 2 == 1


def _left_open(text: np.ndarray, marks: np.ndarray) -> tuple[int, list[tuple[int, int]]]:
    """How many brackets from before the text it closes, and (kind, place) of those it leaves open."""
    marks = marks[text[marks] != _COMMA]
    if not len(marks):
        return 0, []
    step = np.where(_is(text[marks], _OPEN), 1, -1)
    depth = np.cumsum(step)
    left = marks[(step == 1) & (np.minimum.accumulate(depth[::-1])[::-1] == depth)]
    return max(0, -int(depth.min())), [(int(text[i]), int(i)) for i in left]


def _placed(source: str, file: str, start: int) -> tuple[str, str, int]:
    """The document that a file belongs to, and the place of its block there."""
    part = _PART.search(file)
    return (source, f"{file[:part.start()]}/part{part[2]}", int(part[1]) * FILE + start) if part else (source, file, start)


def _buffers(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The text of each block in order: (source, path, block), place and bytes.

    Rows are the stretches between commas; every one but a file's first has a
    comma before it."""
    last, key, at = None, None, 0
    for batch in batches:
        keys = list(zip(*(batch.column(i).to_pylist() for i in range(3))))
        values = batch.column(3).to_pylist()
        borders = [i for i in range(len(keys)) if i == 0 or keys[i] != keys[i - 1]] + [len(keys)]
        for start, stop in zip(borders, borders[1:]):
            if keys[start] != last:
                last, key, at = keys[start], _placed(*keys[start]), 0
            text = b",".join(values[start:stop])
            text = text if at == 0 and last[2] == 0 else b"," + text
            yield key, at, text
            at += len(text)


def _summed_up(blocks: DataFrame) -> dict:
    """How each block begins: in a string or not, and the open brackets.

    A few bytes per block reach the driver, where they are chained."""
    def run(batches):
        key, cases = None, None
        for new, at, text in _buffers(batches):
            if new != key:
                if key is not None:
                    yield row(key, cases)
                key, cases = new, [(bool(k), 0, []) for k in range(2)]
            codes = np.frombuffer(text, np.uint8)
            for k, (in_string, closed, left) in enumerate(cases):
                marks, in_string = _marks(codes, in_string)
                more, opened = _left_open(codes, marks)
                cases[k] = (in_string, closed + max(0, more - len(left)), left[:max(0, len(left) - more)] + [(c, at + i) for c, i in opened])
        if key is not None:
            yield row(key, cases)

    def row(key, cases):
        names = [f"{name}{k}" for k in range(2) for name in ("string", "closed", "kinds", "places")]
        values = [x for s, closed, left in cases for x in (s, closed, [c for c, _ in left], [i for _, i in left])]
        return pa.RecordBatch.from_pylist([dict(zip(["source_system", "path", "block", *names], [*key, *values]))], schema=schema)

    kinds = [pa.bool_(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())] * 2
    names = [f"{name}{k}" for k in range(2) for name in ("string", "closed", "kinds", "places")]
    schema = pa.schema([("source_system", pa.string()), ("path", pa.string()), ("block", pa.int64()), *zip(names, kinds)])
    columns = ", ".join(f"string{k} boolean, closed{k} long, kinds{k} array<long>, places{k} array<long>" for k in range(2))
    rows = blocks.mapInArrow(run, f"source_system string, path string, block long, {columns}").collect()
    begins, document = {}, None
    for r in sorted(rows, key=lambda r: ((r.source_system or "", r.path), r.block)):
        if (r.source_system, r.path) != document:
            document, in_string, left = (r.source_system, r.path), False, []
        begins[(r.source_system, r.path, r.block)] = (in_string, left)
        k = int(in_string)
        left = left[:max(0, len(left) - r[f"closed{k}"])] + [(c, f"{r.block}-{i}") for c, i in zip(r[f"kinds{k}"], r[f"places{k}"])]
        in_string = r[f"string{k}"]
    return begins


def _pieces(blocks: DataFrame, begins: dict) -> DataFrame:
    """Blocks cut at the elements of third-level arrays.

    ``array`` names the array of an element and is null for the outline, where
    the name stands in place of the elements. ``begun`` and ``unfinished`` say
    that an element goes on from the block before, or into the next."""
    names = ["source_system", "path", "block", "at", "array", "begun", "unfinished", "text"]

    def run(batches):
        key, rows = None, []

        def add(array, text, unfinished=False):
            rows.append((*key, start, array, begun and array is not None, unfinished, text))

        for new, at, text in _buffers(batches):
            if new != key:
                if key is not None:
                    add(array, held, array is not None)
                key, held, start = new, b"", 0
                in_string, left = begins[new]
                depth = len(left)
                kind, array = left[LEVEL - 1] if depth >= LEVEL else (None, None)
                array = array if kind == _OPEN[0] else None
                begun = array is not None
            codes = np.frombuffer(text, np.uint8)
            marks, in_string = _marks(codes, in_string)
            steps = _is(codes[marks], _OPEN).astype(int) - _is(codes[marks], _CLOSE)
            after = depth + np.cumsum(steps)
            depth = int(after[-1]) if len(after) else depth
            cuts = (after == LEVEL) & (steps >= 0) | (after == LEVEL - 1) & (steps < 0)
            done = 0
            for i, step in zip(marks[cuts].tolist(), steps[cuts].tolist()):
                if step > 0 and codes[i] == _OPEN[0]:  # an array begins
                    array_name = f"{key[2]}-{at + i}"
                    add(None, held + text[done:i + 1] + f'"{array_name}"'.encode())
                    array = array_name
                elif step <= 0 and array is not None:  # an element ends
                    add(array, held + text[done:i])
                    array = None if step < 0 else array
                    i -= step < 0  # the closing bracket belongs to the outline
                else:
                    continue
                held, done, start, begun = b"", i + 1, at + i + 1, False
            held += text[done:]
            if len(rows) > 1000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                rows.clear()
        if key is not None:
            add(array, held, array is not None)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    types = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.bool_(), pa.binary()]
    return blocks.mapInArrow(run, "source_system string, path string, block long, at long, array string, "
                                  "begun boolean, unfinished boolean, text binary")


def _joined(pieces: DataFrame, *key: str) -> DataFrame:
    """Texts of the pieces with the same key put together in order."""
    parts = F.array_sort(F.collect_list(F.struct("block", "at", F.hex("text").alias("text")))).alias("parts")
    text = F.unhex(F.array_join(F.transform("parts", lambda part: part["text"]), ""))
    return pieces.groupBy(*key).agg(parts).select(*key, "parts.block", "parts.at", text.alias("text")).withColumns(
        {name: F.get(name, F.lit(0)) for name in ("block", "at")})


def read_exports(spark: SparkSession, folder: str) -> Export:
    """The events of all JSON documents in ``folder``, one of any size per file.

    Files ``part-00000...``, ``part-00001...`` that Spark wrote together are one
    document in parts, cut between any two lines; its ``path`` lacks the number.
    Files lie in subfolders named ``source_system=...``. A document that isn't
    valid, has no array ``_embedded.events`` or an event without an id gives no
    events and a reason in ``outcomes``; the others aren't affected. Events of a
    document are ordered by ``block``, then ``at``. Single events, and all that
    isn't in an array on the third level, must fit into one value each."""
    lines = spark.read.schema("value string, source_system string").option("lineSep", ",").text(folder)
    blocks = lines.select("source_system", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
                          F.col("value").cast("binary").alias("value"))
    pieces = sized(_pieces(blocks, _summed_up(blocks)))
    document = ["source_system", "path"]

    outline = _joined(pieces.where("array IS NULL"), *document).withColumn("_doc", json_document("text"))
    outline = sized(outline.select(*document, F.col("_doc").isNotNull().alias("valid"),
                                   F.try_variant_get(F.get(events_array("_doc"), F.lit(0)), "$", "string").alias("events")))
    elements = pieces.where("array IS NOT NULL")
    cut = elements.where("begun OR unfinished")
    order = W.partitionBy(*document).orderBy("block", "at").rowsBetween(W.unboundedPreceding, 0)
    own = F.when(~F.col("begun"), F.concat_ws("-", "block", "at"))
    mended = _joined(cut.withColumn("first", F.last(own, ignorenulls=True).over(order)), *document, "array", "first")
    columns = [*document, "array", "block", "at", "text"]
    whole = elements.where("NOT (begun OR unfinished)").select(*columns).unionByName(mended.select(*columns))
    parsed = sized(whole.select(*columns[:-1], json_document("text").alias(EVENT),
                                F.col("text").cast("string").rlike(r"^[ \t\r\n]*\z").alias("blank")))

    # an array may be blank, but no element beside another
    arrays = parsed.groupBy(*document, "array").agg(
        F.count("*").alias("n"), F.count_if("blank").alias("blanks"), F.count_if(F.col(EVENT).isNull()).alias("bad"),
        F.count_if(~F.col("blank") & F.try_variant_get(EVENT, "$.id", "string").isNull()).alias("without_id"))
    broken = (F.col("bad") > F.col("blanks")) | ((F.col("blanks") > 0) & (F.col("n") > 1))
    judged = outline.join(arrays, document, "left").groupBy(*document, "valid", "events").agg(
        F.coalesce(F.max(broken), F.lit(False)).alias("broken"),
        F.coalesce(F.max((F.col("array") == F.col("events")) & (F.col("without_id") > 0)), F.lit(False)).alias("null_id"))
    reason = (F.when(~F.col("valid") | F.col("broken"), F.lit(BAD_JSON)).when(F.col("events").isNull(), F.lit(NO_EVENTS))
              .when(F.col("null_id"), F.lit(NULL_ID)))
    outcomes = sized(judged.select(*document, "events", reason.alias("reason")))
    good = outcomes.where("reason IS NULL").select(*document, F.col("events").alias("array"))
    events = parsed.where("NOT blank").join(good, [*document, "array"]).select("source_system", "block", "at", EVENT)
    return Export(events, outcomes.drop("events"))
