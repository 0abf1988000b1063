"""Per-epoch output folders of a streaming job."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidepool.schemas import ARRIVALS


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_epochs(spark: SparkSession, root: str) -> dict[int, str]:
    """Epoch id to the folder of its committed attempt, under ``root``.

    Each attempt at an epoch writes ``epoch=N/attempt=<id>``; an attempt is
    committed once its ``_SUCCESS`` marker exists. A replayed epoch computes
    the same rows, so when several attempts committed any one of them holds
    the epoch's output; the first by name is taken."""
    p, fs = _fs(spark, root)
    if not fs.exists(p):
        return {}
    out = {}
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if not (name.startswith("epoch=") and name[6:].isdigit()):
            continue
        attempts = sorted(a.getPath().toString() for a in fs.listStatus(st.getPath())
                          if a.getPath().getName().startswith("attempt="))
        for path in attempts:
            marker, _ = _fs(spark, f"{path}/_SUCCESS")
            if fs.exists(marker):
                out[int(name[6:])] = path
                break
    return out


def read_epochs(spark: SparkSession, root: str, schema: T.StructType,
                before: int | None = None) -> DataFrame:
    """Rows written by committed epochs (those below ``before``), with ``epoch``."""
    done = committed_epochs(spark, root)
    paths = [path for e, path in sorted(done.items()) if before is None or e < before]
    full = T.StructType([*schema.fields, T.StructField("epoch", T.LongType())])
    if not paths:
        return spark.createDataFrame([], full)
    # One scan over every committed attempt; the epoch comes from the path.
    read_schema = T.StructType([*full.fields, T.StructField("attempt", T.StringType())])
    df = spark.read.schema(read_schema).option("basePath", root).parquet(*paths)
    return df.select(*full.fieldNames())


def write_epoch(df: DataFrame, root: str, epoch: int, partition_by=()) -> None:
    """Write one epoch's rows once. A replay of an epoch that already
    committed writes nothing; an attempt cut short leaves its folder without
    a marker and the next attempt writes beside it. Nothing is overwritten."""
    spark = df.sparkSession
    if epoch in committed_epochs(spark, root):
        return
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(f"{root}/epoch={epoch}/attempt={uuid.uuid4().hex}")


def delivery_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Deliveries read as a file stream from a folder (or glob) of Parquet files."""
    reader = spark.readStream.schema(ARRIVALS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def run_stream(stream: DataFrame, handler, checkpoint: str, max_batches: int | None = None) -> None:
    """Run ``handler(batch_df, epoch_id)`` over everything available, then stop.

    ``max_batches`` stops after that many micro-batches (as a crash or
    shutdown would); starting again with the same checkpoint resumes."""
    state = {"n": 0}

    def wrapped(df, epoch_id):
        if max_batches is not None and state["n"] >= max_batches:
            raise StopStream()
        handler(df, epoch_id)
        state["n"] += 1

    q = (stream.writeStream.foreachBatch(wrapped).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    try:
        q.awaitTermination()
    except Exception as exc:
        if max_batches is None or "StopStream" not in str(exc):
            raise


class StopStream(Exception):
    """Raised inside a micro-batch to stop a stream on purpose."""
