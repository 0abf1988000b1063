"""Reading payload bytes by format: CSV records, Parquet row counts and JSON keys.

Payloads arrive as bytes in a column, not as files, so each format is read
inside the tasks that hold the bytes: Arrow batches go to Python once per
batch, and the standard ``csv`` and ``json`` readers and PyArrow do the
per-payload parsing. Spark partitions the payloads and shuffles the results.
"""

from __future__ import annotations

import csv
import io
import json
import sys
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

# Header fields of stored CSV event pages, in file order.
CSV_FIELDS = ("eventId", "eventName", "venueId", "localDate", "localTime", "statusCode", "priceCode")


def csv_records(text: str) -> tuple[list[str], list[list[str]]]:
    """Header and data records of CSV text: quoted fields may hold commas,
    doubled quotes and line breaks; CRLF line ends are accepted. Fields may be
    of any length."""
    csv.field_size_limit(sys.maxsize)
    rows = list(csv.reader(io.StringIO(text, newline=""), strict=False))
    if not rows:
        return [], []
    return rows[0], [r for r in rows[1:] if r != []]


def scan_csv(payloads: DataFrame, fields: tuple[str, ...] = CSV_FIELDS,
             keep: tuple[str, ...] = ("file_path",)) -> DataFrame:
    """One row per CSV data record: ``keep`` columns, ``record_no`` (1-based)
    and ``fields`` by header name, as text; empty fields are null and nothing
    is trimmed or converted. Payloads that are not UTF-8 give no rows."""
    out_schema = T.StructType(
        [payloads.schema[k] for k in keep]
        + [T.StructField("record_no", T.IntegerType())]
        + [T.StructField(f, T.StringType()) for f in fields])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                raw = rec["content"]
                if raw is None:
                    continue
                try:
                    header, records = csv_records(bytes(raw).decode("utf-8"))
                except (UnicodeDecodeError, csv.Error):
                    continue
                index = {h: i for i, h in reversed(list(enumerate(header)))}
                for n, r in enumerate(records, start=1):
                    vals = []
                    for f in fields:
                        i = index.get(f)
                        v = r[i] if i is not None and i < len(r) else None
                        vals.append(v if v != "" else None)
                    out.append([rec[k] for k in keep] + [n] + vals)
            yield pd.DataFrame(out, columns=out_schema.fieldNames())
    return payloads.select(*keep, "content").mapInPandas(run, out_schema)


def scan_parquet_payloads(payloads: DataFrame, fields: T.StructType, keep: tuple[str, ...] = ("file_path",)) -> DataFrame:
    """One row per record of each Parquet payload: ``keep`` columns,
    ``record_no`` (1-based), ``fields`` by name and ``error``.

    A payload is read one row group at a time. A field it lacks is null. A
    payload that can't be read, or holds values that don't fit a field's type,
    ends in a row with an ``error`` and no record; rows read before it remain,
    so callers drop the payload as a whole. Null payloads give no rows."""
    schema = T.StructType([payloads.schema[k] for k in keep] + [T.StructField("record_no", T.LongType()), *fields.fields,
                                                                T.StructField("error", T.StringType())])
    types = {f.name: to_arrow_type(f.dataType) for f in schema.fields}

    def rows(kept: pa.RecordBatch, n: int, **given: pa.Array) -> pa.RecordBatch:
        same = {k: pa.repeat(kept.column(k)[0], n) for k in keep}
        return pa.RecordBatch.from_arrays(
            [{**same, **given}.get(c, pa.nulls(n)).cast(t) for c, t in types.items()], names=list(types))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, content in enumerate(batch.column("content")):
                if not content.is_valid:
                    continue
                kept, before = batch.slice(i, 1), 0
                try:
                    file = pq.ParquetFile(pa.BufferReader(content.as_buffer()))
                    found = [c for c in fields.names if c in file.schema_arrow.names]
                    for part in file.iter_batches(10_000, columns=found):
                        number = pa.array(range(before + 1, before + len(part) + 1))
                        yield rows(kept, len(part), record_no=number, **dict(zip(part.schema.names, part.columns)))
                        before += len(part)
                except (pa.ArrowException, OSError) as exc:
                    yield rows(kept, 1, error=pa.array([type(exc).__name__]))
    return payloads.select(*keep, "content").mapInArrow(run, schema)


def count_records_bytes(content: bytes | None, file_type: str | None) -> tuple[int | None, str | None]:
    """(records, error) for CSV or Parquet bytes."""
    if content is None:
        return None, "payload bytes are missing"
    try:
        if file_type == "csv":
            _, records = csv_records(bytes(content).decode("utf-8"))
            return len(records), None
        if file_type == "parquet":
            return pq.ParquetFile(io.BytesIO(bytes(content))).metadata.num_rows, None
    except Exception as exc:  # any reader failure fails this payload only
        return None, f"cannot read {file_type}: {type(exc).__name__}"
    return None, f"unsupported file type: {file_type}"


COUNT_SCHEMA = T.StructType([T.StructField("records", T.LongType()),
                             T.StructField("error", T.StringType())])


@F.pandas_udf(COUNT_SCHEMA)
def count_records(content: pd.Series, file_type: pd.Series) -> pd.DataFrame:
    res = [count_records_bytes(c, t) for c, t in zip(content, file_type)]
    return pd.DataFrame(res, columns=["records", "error"])


def json_key_paths(text: str | None) -> list[str] | None:
    """Distinct key paths of a JSON value: keys joined with '.', list
    elements marked '[]' (``a[].b``)."""
    if text is None:
        return None
    try:
        value = json.loads(text)
    except ValueError:
        return None
    found: set[str] = set()
    stack = [("", value)]
    while stack:
        prefix, v = stack.pop()
        if isinstance(v, dict):
            for k, x in v.items():
                p = f"{prefix}.{k}" if prefix else k
                found.add(p)
                stack.append((p, x))
        elif isinstance(v, list):
            for x in v:
                stack.append((prefix + "[]", x))
    return sorted(found)


def json_keys(text: str | None) -> list[str] | None:
    """Distinct object keys of a JSON value at any depth."""
    if text is None:
        return None
    try:
        value = json.loads(text)
    except ValueError:
        return None
    found: set[str] = set()
    stack = [value]
    while stack:
        v = stack.pop()
        if isinstance(v, dict):
            found.update(v.keys())
            stack.extend(v.values())
        elif isinstance(v, list):
            stack.extend(v)
    return sorted(found)


@F.pandas_udf(T.ArrayType(T.StringType()))
def key_paths(texts: pd.Series) -> pd.Series:
    return texts.map(json_key_paths)


@F.pandas_udf(T.ArrayType(T.StringType()))
def all_keys(texts: pd.Series) -> pd.Series:
    return texts.map(json_keys)


# Reader options per file type for payload files on storage.
FILE_READERS = {
    "json": {"multiLine": "true"},
    "csv": {"header": "true", "inferSchema": "false", "escape": '"', "multiLine": "true"},
    "parquet": {},
}


def read_files(spark, paths, file_type: str, schema=None, json_lines: bool = False) -> DataFrame:
    """Load payload files by declared type: JSON (each file one document,
    pretty-printed or not; or one document per line with ``json_lines``),
    CSV with a header and every column as text, or Parquet with its stored
    schema. The nested JSON schema is inferred unless given. Any other type
    raises ``ValueError``."""
    if file_type not in FILE_READERS:
        raise ValueError(f"unsupported file type {file_type!r}; expected one of {', '.join(FILE_READERS)}")
    options = dict(FILE_READERS[file_type])
    if file_type == "json" and json_lines:
        options["multiLine"] = "false"
    reader = spark.read.format(file_type).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(list(paths) if not isinstance(paths, str) else paths)
