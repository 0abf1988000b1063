"""Keyed tables kept as Parquet snapshots and append segments.

Parquet has no row-level update, and overwriting a path that the same plan
reads deletes the data before it is read. So every write goes to a new,
numbered folder under the table's folder and becomes visible only once
Spark's commit marker (``_SUCCESS``) is there:

* ``NNNNNN-snap`` holds the whole table (a rewrite such as an upsert);
* ``NNNNNN-append`` holds rows added since the previous segment;
* ``NNNNNN-snap-...`` stands for everything up to segment NNNNNN, so that rows
  appended while it was written still count.

A table reads as its newest snapshot (or the starting table it was opened
with) plus every later append. A job stopped half-way leaves a folder
without a marker, which readers ignore; rerunning the job writes the next
number. This assumes one writer per table at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidepool.schemas import LANDED_PARTITIONS

SNAP, APPEND = "snap", "append"


class TableStore:
    """Named tables under one root folder, with optional starting tables."""

    def __init__(self, spark: SparkSession, root: str,
                 base: dict[str, str] | None = None,
                 schemas: dict[str, T.StructType] | None = None,
                 on_write: Callable[[str, str], None] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = dict(base or {})
        self.schemas = dict(schemas or {})
        self.on_write = on_write

    # -- filesystem helpers (Hadoop FileSystem: local, HDFS or object stores)
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _segments(self, name: str) -> list[tuple[int, str, str]]:
        """Committed segments of a table as (number, kind, path), in order."""
        p, fs = self._fs(f"{self.root}/{name}")
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            seg = st.getPath().getName()
            num, kind = (seg.split("-") + [""])[:2]
            if not num.isdigit() or kind not in (SNAP, APPEND):
                continue
            path = st.getPath().toString()
            marker, _ = self._fs(f"{path}/_SUCCESS")
            if fs.exists(marker):
                out.append((int(num), kind, path))
        return sorted(out)

    def _read_paths(self, name: str, paths: Sequence[str]) -> DataFrame:
        """One scan over one or more folders of the table."""
        reader = self.spark.read
        schema = self.schemas.get(name)
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(*paths)
        if schema is not None:
            # Spark reads an empty partition value back as null
            held = {c: "" for c in LANDED_PARTITIONS if c in schema.fieldNames()} if name == "landed_objects" else {}
            df = df.select(*schema.fieldNames()).fillna(held) if held else df.select(*schema.fieldNames())
        return df

    # -- public API
    def exists(self, name: str) -> bool:
        return bool(self._segments(name)) or name in self.base

    def version(self, name: str) -> int:
        """The number of the table's newest segment, 0 if it has none."""
        return max((num for num, _, _ in self._segments(name)), default=0)

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """The table as of its newest snapshot plus later appends, or as it was
        at an earlier ``version``.

        All appends after the snapshot are read by a single multi-path scan,
        so the plan does not grow with the number of segments."""
        segs = [s for s in self._segments(name) if version is None or s[0] <= version]
        snaps = [s for s in segs if s[1] == SNAP]
        start = snaps[-1][0] if snaps else -1
        if snaps:
            parts = [self._read_paths(name, [snaps[-1][2]])]
        elif name in self.base:
            parts = [self._read_paths(name, [self.base[name]])]
        elif name in self.schemas:
            parts = [self.spark.createDataFrame([], self.schemas[name])]
        else:
            parts = []
        appends = [path for num, kind, path in segs if kind == APPEND and num > start]
        if appends:
            parts.append(self._read_paths(name, appends))
        if not parts:
            raise KeyError(f"table {name!r} does not exist")
        df = parts[0]
        for extra in parts[1:]:
            df = df.unionByName(extra)
        return df

    def _next(self, name: str) -> int:
        p, fs = self._fs(f"{self.root}/{name}")
        if not fs.exists(p):
            return 1
        nums = [int(st.getPath().getName().partition("-")[0]) for st in fs.listStatus(p)
                if st.getPath().getName().partition("-")[0].isdigit()]
        return max(nums, default=0) + 1

    def _write(self, name: str, df: DataFrame, kind: str,
               partition_by: Sequence[str] = (), version: int | None = None) -> str:
        folder = f"{self._next(name):06d}-{kind}" if version is None else f"{version:06d}-{kind}-{uuid.uuid4().hex}"
        path = f"{self.root}/{name}/{folder}"
        schema = self.schemas.get(name)
        if schema is not None:
            df = df.select(*schema.fieldNames())
        writer = df.write.mode("errorifexists")
        if any(isinstance(f.dataType, T.BinaryType) for f in df.schema.fields):
            # payloads are costly to parse: small row groups let a scan split
            writer = writer.option("parquet.block.size", 16 << 20)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        if self.on_write is not None:
            self.on_write(name, kind)
        return path

    def create(self, name: str, schema: T.StructType) -> DataFrame:
        """Create the table empty with ``schema`` unless it exists; either way
        return it. Running it again changes nothing."""
        if not self.exists(name):
            self.schemas.setdefault(name, schema)
            self._write(name, self.spark.createDataFrame([], schema), SNAP)
        return self.read(name)

    def replace(self, name: str, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write ``df`` as the whole new content of the table; return it re-read.
        With ``version``, it replaces the table as it was then: rows appended
        since are kept."""
        self._write(name, df, SNAP, version=version)
        return self.read(name)

    def append(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Add the rows of ``df`` to the table; return the table re-read."""
        self._write(name, df, APPEND, partition_by)
        return self.read(name)


def open_tables(spark: SparkSession, tables_dir: str, root: str, names: Sequence[str],
                schemas: dict[str, T.StructType] | None = None,
                on_write: Callable[[str, str], None] | None = None) -> TableStore:
    """A store under ``root`` whose starting tables are ``{tables_dir}/{name}.parquet``."""
    base = {n: f"{tables_dir.rstrip('/')}/{n}.parquet" for n in names}
    return TableStore(spark, root, base=base, schemas=schemas, on_write=on_write)
