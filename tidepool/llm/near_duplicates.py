"""Near duplicates by weighted minwise hashing of word shingles.

A text is a multiset of five-word shingles. Its signature comes from Poisson
processes, in the manner of BagMinHash: the axis of weights is cut into the
intervals [0, 1), [1, 2), [2, 4), [4, 8) and so on, each with a random process
seeded by shingle and interval. An interval's points are handed down to its
halves until they lie between whole numbers; points above a shingle's count
drop out. Each point falls on one of the signature's registers, which keeps
the earliest. Two registers agree with a probability equal to the weighted
Jaccard similarity, and only the few points early enough to matter are made.

Signatures are cut into bands. For every band all texts are sorted by it, and
a text is compared with the ones just before it that share the band's first
registers: the sort puts those next to it that agree longest. Pairs are then
verified by their exact multiset overlap and joined into classes.

That settles most groups with few comparisons. The texts of bands that still
hold several classes meet again on their rarest shingles: two texts that overlap
by 0.8 must share one of those, while texts that only have a common passage
seldom do. Hashes and sketches suffice for that, and only texts outside the
largest class of a shingle are compared with the others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.components import components
from tidepool.llm.sieve import marked, sifted
from tidepool.llm.storage import save
from tidepool.llm.words import coded, mixed, slices

SHINGLE, SIMILARITY = 5, 0.8
#: Registers of a signature, bands cut from it, and preceding rows compared.
REGISTERS, BANDS, NEIGHBOURS = 128, 20, 3
#: 128 one-bit registers estimate a similarity to within 0.05; pairs estimated
#: at 0.25 below the threshold aren't verified.
SLACK = 0.25
#: Differing bits of two sketches above which a pair isn't verified.
APART = int((1 - (SIMILARITY - SLACK)) / 2 * REGISTERS)
#: Buckets in which tokens are counted, and texts in a part of a token's list.
BUCKETS, PART = 1 << 18, 20_000
#: Bytes of text sketched at once; a worker takes up to 30 times as much memory.
SKETCHED = 2 << 20
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def bags(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The shingles of each text as (row, 64-bit hash, count), sorted by neither.

    A text of fewer than five words is one shingle; one without words has none."""
    import xxhash
    trimmed = pc.utf8_trim_whitespace(text)
    offsets, codes, words = coded(pc.utf8_split_whitespace(trimmed))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words.to_pylist()), np.uint64, len(words))[codes]
    size = np.diff(offsets)
    row, end = np.repeat(np.arange(len(size)), size), np.repeat(offsets[1:], size)
    at = np.arange(len(codes))
    whole = hashes * _ODD[0]
    for k in range(1, SHINGLE):
        whole[:-k] += np.where(at[k:] < end[:-k], hashes[k:] * _ODD[k], np.uint64(0))
    first = at == end - np.repeat(size, size)
    kept = (at + SHINGLE <= end) | first
    kept &= ~pc.equal(trimmed, "").to_numpy(zero_copy_only=False)[row]
    row, shingle = row[kept], mixed(whole[kept])
    order = np.argsort(mixed(shingle + row.astype(np.uint64) * _ODD[1]))
    row, shingle = row[order], shingle[order]
    new = np.flatnonzero(np.concatenate([[True], (shingle[1:] != shingle[:-1]) | (row[1:] != row[:-1])])[:len(row)])
    return row[new], shingle[new], np.diff(new, append=len(row))


def _wait(seed: np.ndarray, rate: np.ndarray) -> np.ndarray:
    """Time to the next point of a process, drawn from its seed."""
    return -np.log(((mixed(seed) >> np.uint64(11)) + 0.5) / 2.0**53) / rate


def signatures(rows: int, row: np.ndarray, shingle: np.ndarray, count: np.ndarray) -> np.ndarray:
    """A row of ``REGISTERS`` 64-bit values per text; 0 for a text without shingles."""
    earliest = np.full(rows * REGISTERS, np.inf)
    parts = []
    low, width = 0, 1
    while len(row):
        parts.append((row, mixed(shingle + np.uint64(low * int(_ODD[2]) & (1 << 64) - 1)), np.full(len(row), low), np.full(len(row), width), count))
        low, width = low + width, max(1, low + width)
        more = count > low
        row, shingle, count = row[more], shingle[more], count[more]
    if not parts:
        return np.zeros((rows, REGISTERS), np.uint64)
    row, seed, low, width, count = map(np.concatenate, zip(*parts))
    time = _wait(seed, width)
    latest = np.full(rows, np.inf)
    while len(row):
        unit = width == 1
        if unit.all():
            r, s, t = row, seed, time
        else:
            r, s, t = row[unit], seed[unit], time[unit]
        register = (mixed(s + _ODD[3]) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(earliest, r * REGISTERS + register, t)
        after = mixed(s + _ODD[4])
        nxt = [(r, after, low[unit], width[unit], count[unit], t + _wait(after, 1.0))]
        if len(r) < len(row):  # hand the point down to one half; the other half waits on
            wide = ~unit
            r, s, l, w, c, t = row[wide], seed[wide], low[wide], width[wide] // 2, count[wide], time[wide]
            upper = (mixed(s + _ODD[0]) & np.uint64(1)).astype(bool)
            for half in (False, True):
                own = mixed(s + _ODD[1 + half])
                nxt.append((r, own, l + w * half, w, c, np.where(upper == half, t, t + _wait(own, w))))
        row, seed, low, width, count, time = map(np.concatenate, zip(*nxt)) if len(nxt) > 1 else nxt[0]
        touched = np.unique(row)
        latest[touched] = earliest.reshape(rows, REGISTERS)[touched].max(1)
        on = (time <= latest[row]) & (low < count)
        row, seed, low, width, count, time = (x[on] for x in (row, seed, low, width, count, time))
    out = mixed(earliest.view(np.uint64)).reshape(rows, REGISTERS)
    out[np.isinf(earliest).reshape(rows, REGISTERS)[:, 0]] = 0
    return out


_PLACES = np.stack([np.random.default_rng(band).permutation(REGISTERS)[:8] for band in range(BANDS)])


def _sketches(docs: DataFrame) -> DataFrame:
    """Per text with words: ``node`` (its MD5), bands, a one-bit sketch and its length."""
    def run(batches):
        for batch, text in slices(batches, "text", SKETCHED):
            values = signatures(len(text), *bags(text))
            full = np.flatnonzero(values.any(1))
            values = values[full]
            bands = (values[:, _PLACES[:, :4]] * _ODD[:4]).sum(2, dtype=np.uint64)  # rows x bands
            tails = (values[:, _PLACES[:, 4:]] & np.uint64(0xFFFF)) << np.array([47, 31, 15, 0], np.uint64)
            tails = np.bitwise_or.reduce(tails & np.uint64(0x7FFFFFFFFFFFFFFF), 2)
            both = np.ascontiguousarray(np.stack([bands, tails], 2))
            bits = np.packbits((values & np.uint64(1)).astype(np.uint8), axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(full)), pa.array([x.tobytes() for x in both], pa.binary()),
                 pa.array([x.tobytes() for x in bits], pa.binary()),
                 pc.utf8_length(text).take(pa.array(full)).cast(pa.int64())], ["node", "bands", "bits", "chars"])
    return docs.select("node", "text").mapInArrow(run, "node binary, bands binary, bits binary, chars long")


def _banded(sketches: DataFrame) -> DataFrame:
    """A row per text and band."""
    def run(batches):
        for batch in batches:
            for at in range(0, len(batch), 2000):
                b = batch.slice(at, 2000)
                pairs = np.frombuffer(b"".join(b.column(1).to_pylist()), np.int64).reshape(-1, 2)
                own = pa.array(np.repeat(np.arange(len(b)), BANDS))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(pairs[:, 0] ^ np.tile(np.arange(BANDS), len(b))), pa.array(pairs[:, 1]),
                     b.column(0).take(own), b.column(2).take(own)], ["band", "tail", "node", "bits"])
    return sketches.mapInArrow(run, "band long, tail long, node binary, bits binary")


def _neighbours(rows: DataFrame) -> DataFrame:
    """Likely similar pairs among neighbours in partitions sorted by band."""
    def run(batches):
        held = None
        for batch in batches:
            new = pa.Table.from_batches([batch])
            table = (pa.concat_tables([held, new]) if held is not None else new).combine_chunks()
            known = len(table) - len(batch)
            band = table["band"].to_numpy()
            bits = np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint64).reshape(len(table), -1)
            left, right = [], []
            for back in range(1, NEIGHBOURS + 1):
                at = np.arange(max(known, back), len(table))
                at = at[band[at] == band[at - back]]
                near = np.bitwise_count(bits[at] ^ bits[at - back]).sum(1) <= APART
                left.append(at[near] - back)
                right.append(at[near])
            node = table["node"].combine_chunks()
            a, b = (node.take(pa.array(np.concatenate(x))) for x in (left, right))
            first = pc.less(a, b)
            yield pa.RecordBatch.from_arrays([pc.if_else(first, a, b), pc.if_else(first, b, a)], ["a", "b"])
            held = table.slice(max(0, len(table) - NEIGHBOURS))
    return rows.mapInArrow(run, "a binary, b binary").where("a != b").distinct()


def overlaps(a: pa.Array, b: pa.Array) -> np.ndarray:
    """Weighted Jaccard similarity of the shingles of paired texts."""
    (row, own, n), (row2, own2, n2) = bags(a), bags(b)
    key, key2 = (mixed(s + r.astype(np.uint64) * _ODD[1]) for r, s in ((row, own), (row2, own2)))
    _, i, j = np.intersect1d(key, key2, assume_unique=True, return_indices=True)
    shared = np.bincount(row[i], np.minimum(n[i], n2[j]), len(a))
    total = np.bincount(row, n, len(a)) + np.bincount(row2, n2, len(a)) - shared
    return np.divide(shared, total, out=np.zeros(len(a)), where=total > 0)


def _verified(pairs: DataFrame) -> DataFrame:
    def run(batches):
        for batch, text in slices(batches, "text_a", 4 << 20):
            near = overlaps(text, batch.column(3)) >= SIMILARITY
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(near))
    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(run, "a binary, b binary")


def _tokens(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The members of each text's multiset as (row, token, bucket): the n-th
    repeat of a shingle is a token of its own."""
    row, shingle, count = bags(text)
    own = np.repeat(np.arange(len(row)), count)
    nth = np.arange(len(own)) - np.repeat(np.cumsum(count) - count, count)
    token = mixed(shingle[own] + nth.astype(np.uint64) * _ODD[2])
    return row[own], token, (token % np.uint64(BUCKETS)).astype(np.int64)


def rarest(rows: int, row: np.ndarray, token: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which tokens are among their text's rarest, how many tokens of the text
    are at least as common, and the size of the text.

    Two texts that overlap by 0.8 or more share one of those: at most a fifth of
    a text's tokens can be missing from the other, and all texts rank tokens alike."""
    size = np.bincount(row, minlength=rows)
    order = np.lexsort((token, common, row))
    rank = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
    needed = np.ceil(SIMILARITY * size - 1e-9).astype(np.int64)
    kept = rank <= (size - needed)[row[order]]
    chosen = order[kept]
    return chosen, size[row[chosen]] - rank[kept], size[row[chosen]]


def _commonness(texts: DataFrame) -> np.ndarray:
    """How many tokens fall into each of a fixed number of buckets."""
    def run(batches):
        total = np.zeros(BUCKETS, np.int64)
        for _, text in slices(batches, "text", 4 << 20):
            total += np.bincount(_tokens(text)[2], minlength=BUCKETS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    counted = texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(BUCKETS, np.int64)
    out[counted["bucket"].to_numpy()] = counted["n"].to_numpy()
    return out


def _across(texts: DataFrame) -> DataFrame:
    """Likely similar pairs among texts of different components.

    ``texts`` has node, component, bits and text. Texts meet on their rarest
    tokens, as hashes. Only those outside a token's largest component are
    compared with the rest, so a family that is joined already costs nothing."""
    sent = texts.sparkSession.sparkContext.broadcast(_commonness(texts))

    def run(batches):
        for batch, text in slices(batches, "text", 4 << 20):
            row, token, bucket = _tokens(text)
            kept, left, size = rarest(len(text), row, token, sent.value[bucket])
            own = pa.array(row[kept])
            yield pa.RecordBatch.from_arrays(
                [pa.array(token[kept].view(np.int64)), *(batch.column(i).take(own) for i in range(4)), pa.array(left), pa.array(size)],
                ["token", "node", "component", "high", "low", "left", "size"])

    half = [F.conv(F.hex(F.substring("bits", at, 8)), 16, -10).cast("long").alias(name) for at, name in ((1, "high"), (9, "low"))]
    met = save(texts.select("node", F.xxhash64("component").alias("component"), *half, "text").mapInArrow(
        run, "token long, node binary, component long, high long, low long, left long, size long"), "near-tokens")
    held = met.groupBy("token", "component").agg(F.count("*").alias("n")).groupBy("token").agg(
        F.max(F.struct("n", "component"))["component"].alias("top"), F.count("*").alias("several"),
        F.ceil(F.sum("n") / PART).cast("int").alias("parts")).where("several > 1")
    met = save(met.join(held, "token"), "near-tokens")
    # a token's texts are dealt into parts, and each outsider meets all of them
    members = met.withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    outsiders = met.where("component != top").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    apart = F.bit_count(F.col("o.high").bitwiseXOR(F.col("m.high"))) + F.bit_count(F.col("o.low").bitwiseXOR(F.col("m.low")))
    # from the first token that two similar texts share, both have enough left to share
    shared = F.lit(SIMILARITY / (1 + SIMILARITY)) * (F.col("o.size") + F.col("m.size")) - 1e-6
    near = (F.col("o.component") != F.col("m.component")) & (apart <= APART) & (F.least("o.left", "m.left") >= shared)
    same = (F.col("o.token") == F.col("m.token")) & (F.col("o.part") == F.col("m.part"))
    return outsiders.alias("o").join(members.alias("m"), same & near).select(
        F.least("o.node", "m.node").alias("a"), F.greatest("o.node", "m.node").alias("b")).distinct()


def _node() -> Column:
    return F.unhex(F.md5(F.coalesce("text", F.lit(""))))


def _members(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``doc_id``, ``node`` and ``component`` of every row."""
    return (docs.select("doc_id", _node().alias("node")).join(found, "node", "left")
            .select("doc_id", "node", F.coalesce("component", "node").alias("component")))


def _linked(texts: DataFrame) -> DataFrame:
    """Classes of the texts that have similar ones (``node``, ``component``).

    Only texts that share a band with another are read again, once; the others,
    and bands of a single text, are left where they are."""
    sketches = save(_sketches(texts).dropDuplicates(["node"]), "near-sketches")
    rows = save(_banded(sketches), "near-bands")
    shared = save(rows.groupBy("band").count().where("count > 1").select("band"), "near-shared")
    groups = save(sifted(rows, "band", shared).join(shared, "band", "left_semi"), "near-groups")
    ordered = groups.repartitionByRange("band", "tail", "node").sortWithinPartitions("band", "tail", "node")
    pairs = save(_neighbours(ordered), "near-pairs")
    alike = save(groups.select("node").distinct(), "near-alike")
    pool = save(sifted(texts, "node", alike).join(alike, "node", "left_semi").dropDuplicates(["node"]), "near-texts")

    def verified(pairs: DataFrame) -> DataFrame:
        return save(_verified(pairs.join(pool.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
                              .join(pool.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")), "near-links")

    links = verified(pairs)
    found = save(components(links), "near-classes")
    held = save(alike.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component")), "near-held")
    several = groups.join(held, "node").groupBy("band").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a != b")
    unsettled = groups.join(save(several.select("band"), "near-several"), "band", "left_semi").select("node").distinct()
    rest = save(held.join(unsettled, "node", "left_semi"), "near-unsettled")
    if rest.isEmpty():
        return found
    apart = save(pool.join(rest, "node").join(sketches.select("node", "bits"), "node"), "near-texts")
    more = verified(save(_across(apart), "near-pairs"))
    return save(components(links.unionByName(more)), "near-classes")


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id`` (the smallest id of its class) for every row.

    Texts are linked if their five-word shingles, counted with repeats, overlap
    by 0.8 or more; linked texts and exact copies share a class. A null text
    counts as empty. Texts without words are similar to nothing but their exact
    copies. A class whose ids are all null has a null class_id. Repeated rows
    are copies. Only id and text are read; an empty table gives no rows."""
    members = save(_members(docs, _linked(docs.select(_node().alias("node"), "text"))).select("doc_id", "component"), "near-members")
    ids = members.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    return members.join(ids, "component").select("doc_id", "class_id")


def without_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with their columns: one document of each class,
    that with the smallest id. Rows with a null id stay; of rows that repeat
    both id and text one stays. Rows that share an id but not their text are
    documents of their own."""
    members = save(_members(docs, _linked(docs.select(_node().alias("node"), "text"))), "near-members")
    first = members.where("doc_id IS NOT NULL").groupBy("component").agg(F.min(F.struct("doc_id", "node")).alias("first"))
    dropped = (members.join(first, "component").where("doc_id != first.doc_id OR node != first.node")
               .select("doc_id", "node", F.lit(False).alias("stays")).distinct())
    repeated = members.groupBy("doc_id", "node").count().where("count > 1").select("doc_id", "node", F.lit(True).alias("stays"))
    marks = save(dropped.unionByName(repeated).groupBy("doc_id", "node").agg(F.min("stays").alias("_stays"))
                 .withColumnsRenamed({"doc_id": "_marked_id", "node": "_node"}), "near-marks")
    # only documents that may have a mark are moved
    rows = marked(docs.withColumn("_node", _node()), "_node", marks, "_likely")
    likely = rows.where("_likely").alias("d")
    same = F.col("d.doc_id").eqNullSafe(F.col("m._marked_id")) & (F.col("d._node") == F.col("m._node"))
    judged = likely.join(marks.alias("m"), same, "left").select("d.*", "_stays")
    once = judged.where("_stays").dropDuplicates(["doc_id", "text"])
    return (rows.where("NOT _likely").select(*docs.columns)
            .unionByName(judged.where("_stays IS NULL").select(*docs.columns)).unionByName(once.select(*docs.columns)))
