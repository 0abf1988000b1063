"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected ``target / source size`` times in the
mix. The expected copies are summed along the source, one random offset is
added, and a document is taken once for each whole number that its stretch of
the sum crosses. Documents are lined up by size, so that small and large ones
are drawn alike and the words taken come close to the target.

The running sum is never computed in one task: since documents of a source
are expected equally often, it follows from the document's place in its own
small group and the number of documents in the groups before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidepool.llm.storage import save

#: Groups that documents of like size are dealt to by the hash of their id.
GROUPS = 1024


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """Words to take from each source.

    ``sizes`` holds one row per ``source`` with its ``source_size``. Sources in
    code point order, null last, weigh ``weights``, repeating, and share the
    sum of all sizes. None gives more than ``most`` times its size; what it
    can't give is shared among the others by weight."""
    everything = W.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.row_number().over(everything) - 1, F.lit(len(weights))) + 1).cast("int"))
    rows = sizes.withColumn("weight", weight).withColumn("cap", most * F.col("source_size"))
    # In order of cap / weight: if all before a source are capped, the others
    # get this much per unit of weight. The level sought is the largest.
    before = W.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(W.unboundedPreceding, -1)
    whole = W.partitionBy(F.lit(0))
    level = ((F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    return (rows.withColumn("level", level).withColumn("level", F.max("level").over(whole))
            .select("source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target")))


def mixed_copies(docs: DataFrame, *, weights: Sequence[float] = (5, 2, 1), most: float = 3.0, seed: int = 0,
                 keep_text: bool = True) -> DataFrame:
    """How often each row of ``docs`` is taken.

    Returns ``row`` (a struct of the input's columns, whatever their names, but
    for the text unless ``keep_text``), ``size``, ``source_size``, ``target`` and ``copies``. Every row comes back,
    also those taken 0 times. A null text has size 0; null is a source of its
    own; a source without words has target 0. Rows alike in id are told apart
    by their place only, so a rerun takes equal rows equally often in sum. An
    empty table gives no rows."""
    rows = docs.select(
        F.struct(*[docs[c] for c in docs.columns if keep_text or c != "text"]).alias("row"), word_count(docs["text"]).alias("size"),
        docs["source"].alias("source"),
        F.coalesce(F.concat(F.lit("="), docs["source"]), F.lit("")).alias("origin"),  # a key without nulls
        F.pmod(F.xxhash64(F.lit(seed), docs["doc_id"]), F.lit(GROUPS)).alias("part"))
    rows = rows.withColumn("scale", F.floor(4 * F.log2(F.col("size") + 1.0)).cast("int"))
    keys = ["origin", "scale", "part"]
    counts = save(rows.groupBy("source", *keys).agg(F.count("*").alias("n"), F.sum("size").alias("words")), "mix-counts")
    goal = targets(counts.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most)
    goal = goal.withColumn("origin", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).drop("source")
    inner = W.partitionBy("origin", "scale").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    outer = W.partitionBy("origin").orderBy("scale").rowsBetween(W.unboundedPreceding, -1)
    scales = (counts.groupBy("origin", "scale").agg(F.sum("n").alias("n"))
              .select("origin", "scale", F.coalesce(F.sum("n").over(outer), F.lit(0)).alias("lower")))
    plan = (counts.select(*keys, F.coalesce(F.sum("n").over(inner), F.lit(0)).alias("before"))
            .join(scales, ["origin", "scale"]).join(goal, "origin")
            .select(*keys, "source_size", "target", (F.col("before") + F.col("lower")).alias("before")))
    plan = save(plan, "mix-plan")
    place = F.col("before") + F.row_number().over(W.partitionBy(*keys).orderBy("size", F.xxhash64("row.doc_id"), "row.doc_id"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("origin")), F.lit(1 << 20)) / F.lit(float(1 << 20))
    crossed = F.floor(offset + place * rate) - F.floor(offset + (place - 1) * rate)
    return (rows.join(plan, keys)
            .select("row", "size", "source_size", "target", F.least(crossed, F.ceil(rate)).cast("int").alias("copies")))


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each repeated as often as taken."""
    taken = mixed_copies(docs, **options).where("copies > 0")
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("copy")).select("row.*")
