"""Where operators keep tables and files between their steps.

Everything goes to a fresh folder under the session's shared checkpoint
folder, so a lost executor costs a few tasks, not the whole lineage. Tables
are written by Spark; formats that Spark cannot write go through
``pyarrow.fs``, which opens local, HDFS and object-store addresses alike.
"""

from __future__ import annotations

import hashlib
import sys
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.session import new_run_dir


def save(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and return it reread, with its lineage cut."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def one_task_each(df: DataFrame) -> DataFrame:
    """Deal a small table of work items (files, blocks) to one task each."""
    return df.repartition(max(1, df.count()), F.monotonically_increasing_id())


def open_output(folder: str, suffix: str):
    """Create a new file in ``folder``; returns its address and stream.

    The name is unique to the attempt, so a task that is retried or run twice
    never writes into another attempt's file. Readers take addresses from the
    table that the tasks return, which lists finished files only."""
    path = f"{folder}/{uuid.uuid4().hex}{suffix}"
    return path, open_beside(path, "")


def open_beside(path: str, suffix: str):
    """Create a file named like ``path`` plus ``suffix``."""
    fs, inner = _filesystem(path + suffix)
    fs.create_dir(inner.rpartition("/")[0], recursive=True)
    return fs.open_output_stream(inner, compression=None)


def open_input(path: str):
    """Open a file written by ``open_output`` for random access."""
    fs, inner = _filesystem(path)
    return fs.open_input_file(inner)


def _filesystem(path: str):
    from pyarrow import fs
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)


def per_process(data: bytes, make: Callable[[bytes], object]):
    """``make(data)``, kept by the Python worker until it makes another.

    Functions travel to executors by value, so module variables start afresh
    with each task; a tokenizer and its word cache are worth keeping longer."""
    kept = sys.__dict__.setdefault("_tidepool_kept", {})
    key = (make.__qualname__, hashlib.sha256(data).digest())
    if key not in kept:
        kept.clear()
        kept[key] = make(data)
    return kept[key]
