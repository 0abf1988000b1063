"""The prefix trie against one built in plain Python. All turns are made up."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tidepool.llm import prefix_trie as module
from tidepool.llm.prefix_trie import Messages, member_digests, prefix_trie


def plain(turns, ids):
    """{opening turns: (conv_id, parent's conv_id, n_convs, n_children, n_leaves, saved, ends)}."""
    paths = {c: tuple((r or "", t or "") for _, r, t in sorted(turns.get(c, []), key=lambda x: (x[0] is not None, x[0]))) for c in ids}
    members = {}
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(c)
    out = {}
    for node in sorted(members, key=len, reverse=True):
        below = [n for n in members if len(n) == len(node) + 1 and n[:-1] == node]
        words = len(node[-1][1].split()) if node else 0
        ends = ",".join(str(c) for c in sorted(members[node]) if paths[c] == node)
        out[node] = (min(members[node]), min(members[node[:-1]]) if node else None, len(members[node]), len(below),
                     sum(out[n][4] for n in below) or 1, (len(members[node]) - 1) * words + sum(out[n][5] for n in below),
                     hashlib.sha256(ends.encode()).hexdigest() if ends else None)
    return out


@pytest.mark.parametrize("shard, held", [(10_000, 200_000), (3, 2), (0, 1)])
def test_trie_equals_a_plain_one(spark, monkeypatch, shard, held):
    monkeypatch.setattr(module, "SHARD", shard)
    monkeypatch.setattr(Messages.__init__, "__defaults__", (held,))
    rng = random.Random(5)
    turns = {c: [(i, rng.choice(["user", None]), rng.choice(["a b", "b", " c  c c", None])) for i in range(rng.randint(1, 6))] for c in range(120)}
    turns[7] = [(None, "user", "first"), (0, "user", "b"), (9, "user", "c")]
    turns[500] = [(i, "user", f"turn {i}") for i in range(300)]
    rows = [(c, *t, "x") for c, ts in turns.items() for t in ts] + [(None, 0, "user", "lost", "x")]
    df = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), "conv_id long, turn int, role string, text string, node string")
    ids = spark.createDataFrame([(c,) for c in [*turns, 900, 901]], "conv_id long")
    trie, ends = prefix_trie(df, ids)
    got = trie.join(member_digests(ends), "node", "left").drop("node", "parent")
    want = plain(turns, [*turns, 900, 901])
    assert sorted(map(str, ((r.depth, *r[1:]) for r in got.collect()))) == sorted(str((len(n), *v)) for n, v in want.items())


def test_empty_table_has_no_nodes(spark):
    df = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    trie, ends = prefix_trie(df)
    assert trie.count() == 0 and ends.count() == 0 and member_digests(ends).count() == 0


def test_digest_goes_on_across_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        ends = spark.range(100).select(F.lit(b"n").alias("node"), F.col("id").alias("conv_id"))
        assert member_digests(ends).first().ends_sha256 == hashlib.sha256(",".join(map(str, range(100))).encode()).hexdigest()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
