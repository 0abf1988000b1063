"""Vector search, URL lists and fingerprints against brute force."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidepool.llm import url_filter
from tidepool.llm.fingerprints import close_pairs, edit_report
from tidepool.llm.vector_search import scaled, top_k


def test_best_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr("tidepool.llm.vector_search.BLOCK", 60)
    rng = np.random.default_rng(0)
    values = np.round(rng.normal(size=(300, 6)), 1)
    values[200:] = values[:100]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    odd = [(1000, None), (1001, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (1002, [float("nan")] * 6), (None, [1.0] * 6), (1050, [9.0, 9.0])]
    df = spark.createDataFrame(rows + odd, "id long, e array<double>").select("id", scaled(F.col("e")).alias("vector"))
    got = sorted(map(tuple, top_k(df, df.where("id % 50 = 0")).collect()))
    v, ids, want = np.floor(values * 256).astype(int), np.arange(300), []
    for i in range(0, 300, 50):
        score = v @ v[i]
        best = [j for j in np.lexsort((ids, -score)) if j != i][:5]
        want += [(i, r, j, score[j]) for r, j in enumerate(best, 1)]
    assert got == sorted(want)
    assert top_k(df.limit(0), df).count() == 0


def test_vectors_with_large_components_take_part(spark):
    rows = [(1, [1.0, 0.0]), (2, [3e6, 1.0]), (3, [-1e12, 2.0]), (4, [0.0, 5.0]), (5, [float("inf"), 1.0])]
    df = spark.createDataFrame(rows, "id long, e array<double>").select("id", scaled(F.col("e")).alias("vector"))
    got = [(r.vec_id, r.score) for r in top_k(df, df.where("id = 1")).orderBy("rank").collect()]
    assert got == [(2, 3 * 10**6 << 16), (4, 0), (3, -10**12 << 16)]
    # the score of 2 is too low for 64 bits, which matters only if it is asked for
    assert [r.vec_id for r in top_k(df, df.where("id = 3"), k=2).orderBy("rank").collect()] == [4, 1]
    with pytest.raises(Exception, match="too low for 64 bits"):
        top_k(df, df.where("id = 3"), k=3).collect()


def test_url_lists_are_exact_in_slices(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "SHARD_KEYS", 500)
    monkeypatch.setattr(url_filter, "SLICE_BYTES", 600)
    keys = spark.range(3000).select(F.concat(F.lit("k"), "id").alias("key"), (F.col("id") % 7 == 0).alias("listed"), F.col("id").alias("_n"))
    rows = keys.select("key", "_n").union(spark.createDataFrame([(None, 1)], "key string, _n long"))
    got = url_filter.with_membership(rows, "key", keys.select("key", "listed")).collect()
    assert len(got) == 3001 and all(r.listed == (r.key is not None and r._n % 7 == 0) for r in got)


def test_urls_are_judged_by_the_longest_rule(spark):
    rules = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "com", "/de/")]
    urls = {"http://A.Example.ORG/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"), "x://b.org/#/es/": ("b.org", "/", "org/", "allow"),
            "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"), "http://x.com/de/": ("x.com", "/de/", "com/de/", "block"),
            "http://x.com": ("x.com", "", None, "allow"), "nothing": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    assert [tuple(r)[1:] for r in url_filter.verdicts(pages, rules).orderBy("page_id").collect()] == list(urls.values())
    assert url_filter.verdicts(pages.limit(0), rules).count() == 0


def test_edited_texts_and_neighbours(spark):
    texts = [f"text {i} " + " ".join(f"w{(i * 31 + j * j) % 997}" for j in range(200)) for i in range(60)]
    rows = [(i * i, t) for i, t in enumerate(texts)] + [(10_000, texts[3]), (10_001, "")]
    got = {r.doc_id: r for r in edit_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for at, (i, t) in enumerate(rows):
        third = len(t) // 3
        edited = t[:len(t) - third] + rows[at - 1][1][:third]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert got[9].fingerprint == got[10_000].fingerprint
    assert np.mean([r.near_edited > r.near_next for r in got.values()]) > 0.95
    assert edit_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_all_close_fingerprints_meet(spark):
    rng = np.random.default_rng(1)
    base = [int(x) for x in rng.integers(-2**62, 2**62, 40)]
    prints = [(b, ~b) for b in base]
    for b in base[:20]:
        flips = rng.choice(62, int(rng.integers(1, 6)), replace=False)
        prints.append((b ^ sum(1 << int(f) for f in flips), ~b))
    count = lambda a, b: bin((a[0] ^ b[0]) & (1 << 64) - 1).count("1") + bin((a[1] ^ b[1]) & (1 << 64) - 1).count("1")
    want = {tuple(sorted((a, b))) for a in prints for b in prints if a < b and count(a, b) <= 3}
    got = {((r.high, r.low), (r.high2, r.low2)) for r in close_pairs(spark.createDataFrame(prints, "high long, low long")).collect()}
    assert got == want
