"""SimHash fingerprints of texts, in DataFrame functions alone.

Every term, three words in a row, has a 128-bit hash and a weight. It votes
for each bit that is set in its hash and against the others; the fingerprint
has the bits that won. Like texts get fingerprints that differ in few bits.

The votes are counted two to a 64-bit integer, so one pass over the terms
needs 64 sums.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidepool.llm.storage import save

BITS = 128
#: Two bits in a hash, 32 places apart, that one sum counts.
_PAIR = 1 << 32 | 1


def _terms(text: Column) -> Column:
    words = F.split(F.translate(text, "\t\n\r", "   "), " ")
    n = F.size(words)
    return F.arrays_zip(words.alias("a"), F.slice(words, 2, n).alias("b"), F.slice(words, 3, n).alias("c"))


def fingerprints(texts: DataFrame, text: str) -> DataFrame:
    """Add ``high`` and ``low``, the halves of the fingerprint of ``text``, to
    the other columns of ``texts``, which must tell its rows apart.

    A term weighs more the longer it is, from 1 to 7, as long words say more
    about a text. Texts without words (null, empty) have the term of no words."""
    others = [c for c in texts.columns if c != text]
    terms = texts.select(*others, F.inline(_terms(F.coalesce(text, F.lit("")))).alias("a", "b", "c"))
    size = F.length("a") + F.coalesce(F.length("b"), F.lit(0)) + F.coalesce(F.length("c"), F.lit(0))
    terms = terms.select(*others, F.xxhash64("a", "b", "c").alias("h"),
                         F.least(F.lit(7), 1 + F.floor(size / 6)).cast("long").alias("w"))
    terms = terms.withColumn("g", F.xxhash64("h"))
    sums = [F.sum(F.shiftrightunsigned(h, k).bitwiseAND(F.lit(_PAIR)) * F.col("w")).alias(f"{h}{k}")
            for h in ("h", "g") for k in range(32)]
    counted = terms.groupBy(*others).agg(F.sum("w").alias("all"), *sums)

    def half(h: str) -> Column:
        out = F.lit(0).cast("long")
        for k in range(32):
            for place, votes in ((k, F.col(f"{h}{k}").bitwiseAND(F.lit((1 << 32) - 1))),
                                 (k + 32, F.shiftrightunsigned(f"{h}{k}", 32))):
                bit = (1 << place) - (1 << 64 if place == 63 else 0)
                out = out.bitwiseOR(F.when(2 * votes > F.col("all"), F.lit(bit).cast("long")).otherwise(F.lit(0).cast("long")))
        return out

    return counted.select(*others, half("h").alias("high"), half("g").alias("low"))


def distance(high: Column, low: Column, high2: Column, low2: Column) -> Column:
    """Bits in which two fingerprints differ."""
    return F.bit_count(high.bitwiseXOR(high2)) + F.bit_count(low.bitwiseXOR(low2))


def likeness(bits: Column) -> Column:
    """Estimated cosine similarity of two texts' terms, 0 if negative."""
    return F.greatest(F.lit(0.0), F.cos(bits * (3.141592653589793 / BITS)))


def close_pairs(prints: DataFrame, radius: int = 3) -> DataFrame:
    """All pairs of distinct fingerprints that differ in at most ``radius`` bits.

    A fingerprint is cut into ``radius + 2`` blocks. Two that are close agree
    in at least two whole blocks, so there is a table for each choice of two,
    keyed by them, in which close fingerprints meet. ``prints`` holds ``high``
    and ``low``; the result ``high``, ``low``, ``high2``, ``low2``, each pair
    once."""
    blocks = radius + 2
    size = 64 // blocks * 2
    bits = F.concat(*[F.lpad(F.bin(c), 64, "0") for c in ("high", "low")])
    cut = [F.substring(bits, 1 + i * size, size if i < blocks - 1 else BITS) for i in range(blocks)]
    keys = F.array(*[F.xxhash64(F.lit(table), cut[i], cut[j]) for table, (i, j) in enumerate(combinations(range(blocks), 2))])
    rows = prints.select("high", "low").distinct().select("high", "low", F.explode(keys).alias("key"))
    other = rows.select("key", F.col("high").alias("high2"), F.col("low").alias("low2"))
    after = (F.col("high") < F.col("high2")) | (F.col("high") == F.col("high2")) & (F.col("low") < F.col("low2"))
    near = distance(*map(F.col, ("high", "low", "high2", "low2"))) <= radius
    return rows.join(other, "key").where(after & near).drop("key").distinct()


def with_next(docs: DataFrame, rows_per_part: int = 4000) -> DataFrame:
    """``doc_id``, ``text`` and ``next_text``, the text of the document before
    it in order of id; the first document's is that of the last one.

    Documents are dealt to ranges of ids, found from quantiles and cut further
    in equal steps, and each range also gets the last document of the range
    before, so no window spans the table. Null ids come first. ``part`` and
    ``place`` tell the rows apart."""
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n, low, high = docs.agg(F.count("*"), F.min("doc_id"), F.max("doc_id")).first()
    parts = max(1, n // rows_per_part)
    cuts = min(parts, 500)
    steps = -(-parts // cuts)
    bounds = [low or 0, (high or 0) + 1]
    if cuts > 1:
        found = docs.agg(F.percentile_approx("doc_id", [i / cuts for i in range(1, cuts)], 10_000)).first()[0]
        bounds = sorted({*bounds, *found})
    edges = F.array(*[F.lit(b).cast("long") for b in bounds])
    at = F.size(F.filter(edges, lambda b: b <= F.col("doc_id")))
    since = F.col("doc_id") - F.get(edges, at - 1)
    step = F.floor(since * steps / (F.get(edges, at) - F.get(edges, at - 1)))
    part = F.coalesce(at * steps + step, F.lit(0)).cast("long")
    docs = docs.withColumn("part", part)
    order = W.orderBy("part")
    last = docs.groupBy("part").agg(F.max("doc_id").alias("doc_id"))
    last = save(last.select("part", "doc_id", F.coalesce(F.lead("part").over(order), F.first("part").over(order)).alias("guest_of")),
                "id-ranges")
    guests = docs.join(last, ["part", "doc_id"]).select("doc_id", "text", F.col("guest_of").alias("part"), F.lit(0).alias("own"))
    within = W.partitionBy("part").orderBy("own", "doc_id", F.xxhash64("text"))
    return (docs.withColumn("own", F.lit(1)).unionByName(guests)
            .select("part", F.row_number().over(within).alias("place"), "own", "doc_id", "text",
                    F.lag("text").over(within).alias("next_text"))
            .where("own = 1").drop("own").withColumn("next_text", F.coalesce("next_text", "text")))


def edit_report(docs: DataFrame, radius: int = 3) -> DataFrame:
    """How well fingerprints survive an edit, for every document.

    The last third of a text gives way to the start of the next document, in
    falling order of id. Returns doc_id, n_chars, the edited text's SHA-256,
    both fingerprints in hex, the likeness of the document's fingerprint to
    the edited text's and to the next document's, and ``n_close``, how many
    other fingerprints of the table are within ``radius`` bits.

    Null texts count as empty; repeated rows keep a row each; an empty table
    gives no rows."""
    n = F.length("text")
    third = F.floor(n / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - third), F.substring("next_text", F.lit(1), third))
    rows = with_next(docs).select("part", "place", "doc_id", n.cast("long").alias("n_chars"), "text", edited.alias("edited"),
                                  F.unhex(F.sha2("text", 256)).alias("own"), F.unhex(F.sha2("next_text", 256)).alias("next"))
    both = rows.select("part", "place", "doc_id", "n_chars", "own", "next", F.unhex(F.sha2("edited", 256)).alias("sha"),
                       F.inline(F.array(F.struct(F.lit(0).alias("kind"), F.col("text")),
                                        F.struct(F.lit(1).alias("kind"), F.col("edited").alias("text")))))
    keys = ["part", "place", "doc_id", "n_chars", "own", "next", "sha"]
    found = fingerprints(both, "text").groupBy(*keys).agg(
        *[F.max(F.when(F.col("kind") == kind, F.col(half))).alias(half + name)
          for kind, name in ((0, ""), (1, "_edited")) for half in ("high", "low")])
    found = save(found, "fingerprints")
    following = found.groupBy(F.col("own").alias("next")).agg(F.first("high").alias("high_next"), F.first("low").alias("low_next"))
    pairs = close_pairs(found, radius)
    close = (pairs.select(F.inline(F.array(F.struct("high", "low"), F.struct(F.col("high2").alias("high"), F.col("low2").alias("low")))))
             .groupBy("high", "low").agg(F.count("*").alias("n_close")))
    near = lambda name: likeness(distance(*map(F.col, ("high", "low", f"high{name}", f"low{name}"))))
    text = lambda name: F.lower(F.concat(*[F.lpad(F.hex(f"{half}{name}"), 16, "0") for half in ("high", "low")]))
    return (found.join(following, "next").join(close, ["high", "low"], "left")
            .select("doc_id", "n_chars", F.lower(F.hex("sha")).alias("edited_sha256"), text("").alias("fingerprint"),
                    text("_edited").alias("edited_fingerprint"), near("_edited").alias("near_edited"),
                    near("_next").alias("near_next"), F.coalesce("n_close", F.lit(0)).alias("n_close")))
