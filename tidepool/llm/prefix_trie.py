"""The prefix trie of conversations: which turns many of them begin with.

Every distinct sequence of opening turns is a node. Totals over subtrees are
sent up by time-forward processing: nodes are sorted deepest level first, each
one collects what its children sent, and sends its own total to its parent
through a priority queue that spills to files when it grows.

That runs in two steps. A subtree that few conversations enter is a shard's
own: all its nodes are in one partition, and many such shards are worked on at
once. Their roots' totals are then added to the remaining nodes, the few that
many conversations share, and go on up to the top.
"""

from __future__ import annotations

import hashlib
import heapq
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.mixing import word_count
from tidepool.llm.storage import open_input, open_output, save
from tidepool.session import new_run_dir

#: Conversations up to which a subtree is processed as one shard.
SHARD = 10_000
#: Messages that a priority queue holds before it writes them out.
HELD = 200_000
#: The node before any turn.
ROOT = bytes(16)

_MESSAGE = pa.schema([("level", pa.int64()), ("node", pa.binary()), ("leaves", pa.int64()), ("tokens", pa.int64())])


class Messages:
    """A priority queue of (level, node, ...) tuples, smallest first, that keeps
    at most ``held`` of them in memory; sorted files take the rest."""

    def __init__(self, folder: str, held: int = HELD):
        self.folder, self.held, self.heap, self.files = folder, held, [], []

    def send(self, message: tuple) -> None:
        heapq.heappush(self.heap, message)
        if len(self.heap) > self.held:
            path, sink = open_output(self.folder, ".messages")
            self.heap.sort()
            with sink, pa.ipc.new_stream(sink, _MESSAGE) as writer:
                for at in range(0, len(self.heap), 10_000):
                    writer.write_batch(pa.RecordBatch.from_arrays(
                        [pa.array(c, f.type) for c, f in zip(zip(*self.heap[at:at + 10_000]), _MESSAGE)], schema=_MESSAGE))
            self.heap = []
            self._next(path, self._stored(path))

    @staticmethod
    def _stored(path: str):
        with open_input(path) as source:
            for batch in pa.ipc.open_stream(source):
                yield from zip(*(c.to_pylist() for c in batch.columns))

    def _next(self, path: str, rest) -> None:
        head = next(rest, None)
        if head is not None:
            heapq.heappush(self.files, (head, path, rest))

    def received(self, level: int, node: bytes):
        """Take out the messages to one node."""
        to = (level, node)
        while self.heap and self.heap[0][:2] == to:
            yield heapq.heappop(self.heap)
        while self.files and self.files[0][0][:2] == to:
            message, path, rest = heapq.heappop(self.files)
            yield message
            self._next(path, rest)


def _paths(turns: DataFrame) -> DataFrame:
    """A row per conversation and node on its way: ``conv_id``, ``depth``,
    ``node`` (a digest of all turns so far), ``parent`` and ``words`` of its turn."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    own = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", own.alias("own"), word_count(F.col("text")).alias("words"))

    def run(batches):
        conv, depth, node = None, 0, ROOT
        for batch in batches:
            out = []
            for c, digest, words in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3))):
                if c != conv:
                    conv, depth, node = c, 0, ROOT
                parent, node = node, hashlib.blake2b(node + digest, digest_size=16).digest()
                depth += 1
                out.append((c, depth, node, parent, words))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["conv_id", "depth", "node", "parent", "words"])

    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "own")
    return ordered.mapInArrow(run, "conv_id long, depth long, node binary, parent binary, words long")


def _subtree_totals(nodes: DataFrame) -> DataFrame:
    """Add up children for all nodes of a partition whose parents are in it.

    ``nodes`` has ``node``, ``depth``, ``parent`` (null where the total goes to
    no node here), ``own`` and what nodes elsewhere sent: ``children``,
    ``leaves`` and ``tokens``."""
    folder = new_run_dir(nodes.sparkSession, "trie-messages")

    def run(batches):
        queue = Messages(folder)
        for batch in batches:
            out = []
            for node, depth, parent, own, children, leaves, tokens in zip(*(c.to_pylist() for c in batch.columns)):
                tokens += own
                for _, _, more_leaves, more_tokens in queue.received(-depth, node):
                    children, leaves, tokens = children + 1, leaves + more_leaves, tokens + more_tokens
                leaves = leaves or 1
                out.append((node, children, leaves, tokens))
                if parent is not None:
                    queue.send((1 - depth, parent, leaves, tokens))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["node", "n_children", "n_leaves", "saved_tokens"])

    return (nodes.select("node", "depth", "parent", "own", "children", "leaves", "tokens")
            .sortWithinPartitions(F.desc("depth"), "node")
            .mapInArrow(run, "node binary, n_children long, n_leaves long, saved_tokens long"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the node at which each conversation ends.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a conversation's
    turns go by ``turn``, null first, and by content where that is equal. Null
    roles and texts count as empty, rows without a conversation id are left out,
    and other columns are ignored. ``conversations`` may list ``conv_id`` of
    those that can be without turns. An empty table gives no nodes.

    A node has ``node``, ``parent`` (null for the root), ``depth``, ``conv_id``
    (the smallest conversation that begins with it, whose turn number ``depth``
    is the node's own turn), ``parent_conv_id``, ``n_convs`` (how many begin with
    it), ``n_children``, ``n_leaves`` (nodes without children in its subtree) and
    ``saved_tokens``: the words that needn't be processed again if shared turns
    of the subtree are processed once. Ends have ``conv_id`` and ``node``."""
    paths = save(_paths(turns), "trie-paths")
    ids = paths.select("conv_id") if conversations is None else conversations.select("conv_id").unionByName(paths.select("conv_id"))
    ids = save(ids.where("conv_id IS NOT NULL").distinct(), "trie-conversations")
    nodes = paths.groupBy("node", "parent", "depth").agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.max("words").alias("words"))
    root = ids.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0").select(
        F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("depth"),
        "n_convs", "conv_id", F.lit(0).cast("long").alias("words"))
    nodes = save(nodes.unionByName(root).withColumn("own", (F.col("n_convs") - 1) * F.col("words")), "trie-nodes")

    shared = (F.col("n_convs") > SHARD) | (F.col("depth") == 0)
    zero = [F.lit(0).cast("long").alias(c) for c in ("children", "leaves", "tokens")]
    # the first node of each conversation's way that few others enter is the root of a shard
    top = save(nodes.where(shared), "trie-top")
    roots = (paths.join(top.select("node"), "node", "left_anti").groupBy("conv_id")
             .agg(F.min_by("node", "depth").alias("shard")))
    low = nodes.where(~shared).join(roots, "conv_id").withColumn("up", F.when(F.col("node") != F.col("shard"), F.col("parent")))
    low = save(_subtree_totals(low.select("shard", "node", "depth", F.col("up").alias("parent"), "own", *zero).repartition("shard")), "trie-totals")
    sent = (low.join(nodes.select("node", "parent"), "node").join(top.select(F.col("node").alias("parent")), "parent", "left_semi")
            .groupBy("parent").agg(F.count("*").alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("tokens")))
    high = top.join(sent.withColumnRenamed("parent", "node"), "node", "left").fillna(0, ["children", "leaves", "tokens"])
    totals = low.unionByName(_subtree_totals(high.repartition(1)))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    trie = (nodes.join(totals, "node").join(parents, "parent", "left")
            .select("node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"))
    ends = ids.join(paths.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node")), "conv_id", "left")
    return trie, ends.select("conv_id", F.coalesce("node", F.lit(ROOT)).alias("node"))


def member_digests(ends: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``, the SHA-256 of the ids of all conversations
    that end there, ascending and joined by commas.

    Tells whether two tries hold the same conversations without listing them.
    A hash can only be taken in order, so one node's ids pass through one task;
    none of them are kept."""
    def run(batches):
        node, digest = None, None
        for batch in batches:
            done = []
            rows = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
            for new, members in groupby(rows, key=lambda row: row[0]):
                ids = ",".join(str(conv) for _, conv in members).encode()
                if new == node:
                    digest.update(b"," + ids)
                else:
                    if node is not None:
                        done.append((node, digest.hexdigest()))
                    node, digest = new, hashlib.sha256(ids)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["node", "ends_sha256"])
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])

    return (ends.select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
            .mapInArrow(run, "node binary, ends_sha256 string"))
