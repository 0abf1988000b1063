"""Session settings the library relies on, and where it keeps its own output."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job assumes: UTC instants, ANSI casts, JSON
    objects whose repeated keys resolve to the last value, and adaptive
    execution with skew-join splitting (joins where one side holds a hot key
    many times, such as key checks, rely on it)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.ansi.enabled", "true")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Jobs write their tables and checkpoints under it. When the session does
    not name one (a bare local session), a folder beside the SQL warehouse is
    chosen and registered as the checkpoint directory.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    chosen = f"{warehouse}/_checkpoints"
    sc.setCheckpointDir(chosen)
    return chosen


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one job run under the shared folder."""
    return f"{shared_dir(spark)}/tidepool/{job}-{uuid.uuid4().hex[:12]}"
