"""Near duplicates, toxicity, mixing and archives on small tables with odd rows."""

import hashlib
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tidepool.llm import near_duplicates, toxicity
from tidepool.llm.mixing import mixed, mixed_copies, targets
from tidepool.llm.sieve import marked, sifted
from tidepool.llm.warc import archived, inflated, records


def shingles(text):
    words = text.split()
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def similarity(a, b):
    shared = sum((a & b).values())
    return shared / (sum(a.values()) + sum(b.values()) - shared)


def test_classes_equal_the_linked_components(spark):
    rng, texts = np.random.default_rng(2), []
    for group in range(30):  # each copy edits an earlier one of its group
        own = [[f"g{group}w{x}" for x in rng.integers(0, 400, 150)]]
        for _ in range(int(rng.integers(1, 12))):
            copy = list(own[int(rng.integers(len(own)))])
            for at in rng.integers(0, 150, int(rng.integers(0, 6))):
                copy[at] = f"new{rng.integers(1 << 30)}"
            own.append(copy)
        texts += [" ".join(w) for w in own]
    rows = [(i, t) for i, t in enumerate(texts)] + [(9000, texts[0]), (9001, None), (9002, ""), (9003, "one two"), (None, "alone")]
    bags, parent = [shingles(t) for t in texts], list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for i in range(len(texts)):
        for j in range(i):
            if similarity(bags[i], bags[j]) >= 0.8:
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    got = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: got[i] for i in range(len(texts))} == {i: root(i) for i in range(len(texts))}
    assert got[9000] == got[0] and got[9002] == 9001 and got[9003] == 9003 and got[None] is None


def test_extended_copies_join_the_text_they_extend(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PART", 300)
    base = " ".join(f"w{i}" for i in range(200))  # copies are similar to it, not to each other
    texts = [" ".join([base, *(f"c{i}x{j}" for j in range(40))]) for i in range(1000)]
    rows = spark.createDataFrame(list(enumerate([*texts, base])), "doc_id long, text string")
    got = near_duplicates.duplicate_classes(rows).collect()
    assert len(got) == 1001 and {r.class_id for r in got} == {0}


def test_texts_of_different_components_meet_on_their_rarest_shingles(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PART", 7)
    rng, texts = np.random.default_rng(6), []
    for size in rng.integers(100, 330, 80):
        words = [f"w{i}" for i in range(size)]
        for at in rng.integers(0, size, int(rng.integers(1, 9))):
            words[at] = f"new{rng.integers(1 << 30)}"
        texts.append(" ".join(words + words[:30]))
    bags = [shingles(t) for t in texts]
    node = [hashlib.md5(t.encode()).digest() for t in texts]
    bits = np.packbits((near_duplicates.signatures(80, *near_duplicates.bags(pa.array(texts))) & np.uint64(1)).astype(np.uint8), axis=1)
    rows = [(node[i], node[i % 5], bits[i].tobytes(), t) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "node binary, component binary, bits binary, text string")
    found = {(bytes(r.a), bytes(r.b)) for r in near_duplicates._across(table).collect()}
    near = {tuple(sorted((node[i], node[j]))) for i in range(80) for j in range(i) if i % 5 != j % 5 and similarity(bags[i], bags[j]) >= 0.8}
    assert len(near) > 50 and near <= found


def test_a_family_of_thousands_loses_no_link(spark):
    rng, texts = np.random.default_rng(8), []
    base = [f"w{i}" for i in range(150)]
    for _ in range(3000):  # half of the copies are too far from the base, but may be near each other
        words = list(base)
        for at in rng.integers(0, 150, int(rng.integers(1, 10))):
            words[at] = f"new{rng.integers(6)}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = np.array([r.class_id for r in near_duplicates.duplicate_classes(docs).orderBy("doc_id").collect()])
    row, shingle, count = near_duplicates.bags(pa.array(texts))
    assert count.max() == 1
    _, column = np.unique(shingle, return_inverse=True)
    held = np.zeros((len(texts), column.max() + 1), np.float32)
    held[row, column] = 1
    shared, size = held @ held.T, held.sum(1)
    left, right = np.nonzero(shared / (size[:, None] + size - shared) >= 0.8)
    assert (got[left] == got[right]).all()
    assert len(set(got)) > 1


def test_signatures_estimate_weighted_overlap():
    rng = np.random.default_rng(3)
    a, b = [], []
    for _ in range(300):
        words = [f"w{x}" for x in rng.integers(0, 5000, 120)]
        a.append(" ".join(words + words[:40] * int(rng.integers(0, 6))))
        b.append(" ".join(words + words[:40] * int(rng.integers(0, 6))))
    exact = np.array([similarity(shingles(x), shingles(y)) for x, y in zip(a, b)])
    a, b = pa.array(a), pa.array(b)
    assert np.allclose(near_duplicates.overlaps(a, b), exact)
    same = near_duplicates.signatures(300, *near_duplicates.bags(a)) == near_duplicates.signatures(300, *near_duplicates.bags(b))
    assert abs((same.mean(1) - exact).mean()) < 0.01


def test_one_of_each_class_stays(spark):
    text = " ".join(f"w{i}" for i in range(100))
    docs = spark.createDataFrame([(2, text, "b"), (1, text + " end", "a"), (1, text + " end", "a"), (3, "other", None), (4, None, "c")],
                                 "doc_id long, text string, class_id string")
    kept = near_duplicates.without_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 3, 4]
    assert near_duplicates.without_duplicates(docs.limit(0)).count() == 0


def test_a_text_stays_if_only_its_id_is_on_a_copy(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(1, text), (1, text + " end"), (5, text), (5, "a text of its own")]
    kept = near_duplicates.without_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.doc_id for r in kept) == [1, 5] and "a text of its own" in {r.text for r in kept}


def test_documents_without_copies_are_not_moved(spark):
    docs = spark.range(0, 400, 1, 4).selectExpr(
        "id AS doc_id", "array_join(transform(sequence(1, 60), x -> concat('w', id % 390, 'x', x)), ' ') AS text", "spark_partition_id() AS home")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = near_duplicates.without_duplicates(docs).withColumn("now", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted(r.doc_id for r in kept) == list(range(390))
    assert sum(r.home == r.now for r in kept) > 300


def test_a_sieve_keeps_every_key_and_few_others(spark):
    rows = spark.range(50_000).selectExpr("nullif(id, 3) AS k", "id AS n")
    keys = rows.where("n % 7 = 3").select("k")
    got = marked(rows, "k", keys, "found")
    assert got.columns == ["k", "n", "found"] and got.count() == 50_000
    assert got.where("n % 7 = 3 AND NOT found").count() == 0
    assert got.where("n % 7 != 3 AND found").count() < 3000
    assert sifted(rows, "k", keys.limit(0)).count() == 0


def test_toxic_terms_are_learned_and_seen_through_disguise(spark):
    rng, rows = np.random.default_rng(4), []
    for i in range(600):  # invented words; "grumf" and words that begin with "zork" stand for insults
        words = [f"{chr(97 + x % 26)}{chr(97 + x // 26 % 26)}ord" for x in rng.integers(0, 600, 60)]
        if i % 5 == 0:
            words[10], words[40] = "grumf", f"zork{chr(97 + i % 26)}{chr(97 + i % 7)}"
        elif i % 50 == 1:
            words[5] = "zorkestra"  # a harmless word
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.fit(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    assert "zork" in lexicon.terms and "grumf " in lexicon.terms
    probes = ["you GRUMF here", "you gr\u03c5mf", "a z0rk\u00e9z b", "a zorkestra plays", "quiet words", "", None]
    got = {r.doc_id: r.score for r in toxicity.scores(spark.createDataFrame(list(enumerate(probes)), "doc_id long, text string"), lexicon).collect()}
    assert [got[i] >= 0.3 for i in range(7)] == [True, True, True, False, False, False, False]
    assert toxicity.fit(table.limit(0), table.select("doc_id", "toxic")).terms == {}


def test_targets_share_words_by_weight_up_to_the_cap(spark):
    sizes = {"a": 10, "b": 1000, "c": 500, "d": 40, None: 450}
    got = {r.source: r.target for r in targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()}
    weights = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2]))
    want, open_, left = {}, set(sizes), 2000.0
    while True:
        share = {s: left * weights[s] / sum(weights[x] for x in open_) for s in open_}
        over = {s for s in open_ if share[s] > 3 * sizes[s]}
        if not over:
            want |= share
            break
        for s in over:
            want[s] = 3.0 * sizes[s]
            left -= want[s]
        open_ -= over
    assert all(abs(got[s] - want[s]) < 1e-6 for s in sizes)


def test_the_mix_comes_near_its_targets_and_repeats(spark):
    rng = np.random.default_rng(5)
    rows = [(i, "w " * int(rng.integers(1, 200)), ["big", "mid", None, "small"][min(3, i % 10 // 3)], i) for i in range(4000)]
    docs = spark.createDataFrame(rows + [(None, None, "void", 0)], "doc_id long, text string, source string, size int")
    copies = mixed_copies(docs)
    taken, goal = defaultdict(int), {}
    for r in copies.collect():
        assert 0 <= r.copies <= 3
        taken[r.row.source] += r.size * r.copies
        goal[r.row.source] = r.target
    assert copies.count() == 4001 and all(abs(taken[s] - goal[s]) <= 0.03 * goal[s] for s in goal)
    again = mixed(docs.repartition(5))
    assert again.columns == docs.columns
    assert again.groupBy("doc_id").count().exceptAll(mixed(docs).groupBy("doc_id").count()).count() == 0
    assert mixed(docs.limit(0)).count() == 0


def test_archives_keep_each_payload_once(spark, tmp_path):
    long = "<p>é\r\n\r\n</p>" * 200
    pages = [(1, "http://a/", long), (5, "http://b/", long), (3, None, long), (2, "u", "short"), (4, "u", "short"), (6, "u\n", None)]
    got = {r.page_id: tuple(r)[1:] for r in archived(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    for i, _, html in pages:
        data = (html or "").encode()
        kind = ("revisit", 5) if html == long and i != 5 else ("response", None)
        assert got[i] == (len(data), hashlib.sha1(data).hexdigest(), *kind)
    assert archived(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_archives_of_one_member_or_many_inflate_alike():
    import gzip
    import io
    one = b"WARC/1.1\r\nContent-Length: 4\r\n\r\nab\r\n\r\n\r\n"
    for data in (gzip.compress(one * 3), gzip.compress(one) * 3):
        assert list(records(inflated(io.BytesIO(data)))) == [one] * 3


def test_a_slice_of_texts_is_sketched_in_little_memory():
    words = np.random.default_rng(1).integers(0, 5000, near_duplicates.SKETCHED // 6)  # made-up texts of 200 words
    text = pa.array([" ".join(f"w{w:04}" for w in words[i:i + 200]) for i in range(0, len(words), 200)])
    tracemalloc.start()
    near_duplicates.signatures(len(text), *near_duplicates.bags(text))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6
