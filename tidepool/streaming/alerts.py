"""Alerts on changed events, with keyed state kept across micro-batches.

Two steps keep state. The first remembers which contents have been delivered,
so that a page polled again counts once. The second remembers the last row of
every event and compares the next one with it. Spark saves both with the
stream's progress, so a stream started again neither loses nor repeats an
alert, and a micro-batch reads nothing that earlier ones wrote.

Contents and events are handled in groups, since calling Python for each alone
costs far more than comparing its rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from tidepool.functions.identity import content_hash
from tidepool.operators.envelope import silver_rows
from tidepool.plans.silver import classify, exploded_with_reason
from tidepool.streaming.epochs import delivery_stream

WATCHED = ("status_code", "local_date", "local_time", "venue_id")
#: Groups of contents and of events. Saved state is kept by group, so a stream
#: can't go on with another number.
GROUPS = 1024
_WATCHED = ", ".join(f"{c} string" for c in WATCHED)
_ROWS = f"arrival_id long, pos int, event_id string, {_WATCHED}"
_ALERTS = f"arrival_id long, pos int, event_id string, changed array<string>, {_WATCHED}"
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class FirstDelivery(StatefulProcessor):
    """The events of each content's first delivery, that with the lowest id."""

    def init(self, handle) -> None:
        self.delivered = handle.getMapState("delivered", "content_hash string", "arrival_id long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        first = None
        for part in rows:  # only first deliveries are held, however often a content comes
            first = part if first is None else pd.concat([first, part])
            first = first[first["arrival_id"] == first.groupby("content_hash")["arrival_id"].transform("min")]
            first = first.drop_duplicates(["content_hash", "pos"])  # a delivery may be logged twice
        contents = first.drop_duplicates("content_hash")
        new = [(text, int(i)) for text, i in zip(contents["content_hash"], contents["arrival_id"]) if not self.delivered.containsKey((text,))]
        for text, i in new:
            self.delivered.updateValue((text,), (i,))
        events = first[first["pos"].notna() & first["content_hash"].isin([text for text, _ in new])]
        yield events[["arrival_id", "pos", "event_id", *WATCHED]].astype({"pos": "int32"})


class ChangedRows(StatefulProcessor):
    """The rows of events that differ from the event's row before."""

    def init(self, handle) -> None:
        self.last = handle.getMapState("last", "event_id string", _WATCHED)

    def handleInitialState(self, key, initialState, timerValues) -> None:
        stored = initialState.drop_duplicates("event_id")
        for event, values in zip(stored["event_id"], _values(stored)):
            self.last.updateValue((event,), tuple(values))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        events = pd.concat(list(rows)).sort_values(["event_id", "arrival_id", "pos"])
        ids, values = events["event_id"].to_numpy(), _values(events)
        borders = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1], [True]]))
        before = np.roll(values, 1, axis=0)
        for start, end in zip(borders, borders[1:]):
            last = self.last.getValue((ids[start],))
            before[start] = values[start] if last is None else tuple(last)
            self.last.updateValue((ids[start],), tuple(values[end - 1]))
        differs = before != values
        alerts = events[differs.any(axis=1)]
        changed = [[c for c, new in zip(WATCHED, row) if new] for row in differs[differs.any(axis=1)]]
        yield alerts.assign(changed=pd.Series(changed, alerts.index, object))[["arrival_id", "pos", "event_id", "changed", *WATCHED]]


def _values(rows: pd.DataFrame) -> np.ndarray:
    columns = rows[list(WATCHED)].astype(object)
    return columns.where(columns.notna(), None).to_numpy()


def _group(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(GROUPS)).cast("int").alias("group")


def change_alerts(spark: SparkSession, source: str, silver: DataFrame, out: str,
                  files_per_batch: int | None = None) -> DataFrame:
    """Watch the deliveries in ``source`` and return all alerts so far.

    An alert is an event row that differs in status, date, time or venue from
    the event's row before it, at first its row in ``silver``; a null differs
    from any value. Only the first delivery of each content counts, and only
    pages that can be loaded. Rows go by ``arrival_id``, then position, so
    files must come in that order. An event seen for the first time gives no alert.

    Progress, state and alerts are kept in ``out``; started again with it, the
    stream goes on where it stopped. A micro-batch holds one group's new rows in
    memory at a time; ``files_per_batch`` keeps them few."""
    pages = delivery_stream(spark, source, files_per_batch).where("content IS NOT NULL")
    pages = exploded_with_reason(classify(pages.withColumn("content_hash", content_hash("content"))), keep=("arrival_id", "content_hash"))
    watched = [F.col(c).cast("string").alias(c) for c in WATCHED]
    events = silver_rows(pages, keep=("arrival_id", "content_hash", "pos")).select("arrival_id", "content_hash", "pos", "event_id", *watched)
    before = silver.select(_group("event_id"), "event_id", *watched).groupBy("group")

    provider = spark.conf.get(_PROVIDER)
    spark.conf.set(_PROVIDER, _ROCKSDB)  # the store that this kind of state needs
    try:
        firsts = events.select(_group("content_hash"), "*").groupBy("group").transformWithStateInPandas(FirstDelivery(), _ROWS, "Append", "None")
        alerts = firsts.select(_group("event_id"), "*").groupBy("group").transformWithStateInPandas(ChangedRows(), _ALERTS, "Append", "None", initialState=before)
        (alerts.writeStream.format("parquet").option("path", f"{out}/alerts").option("checkpointLocation", f"{out}/_checkpoint")
         .outputMode("append").trigger(availableNow=True).start().awaitTermination())
    finally:
        spark.conf.set(_PROVIDER, provider)
    found = spark.read.schema(_ALERTS).parquet(f"{out}/alerts")
    return found.withColumn("local_date", F.col("local_date").cast("date"))
