"""Ready-to-run jobs: each takes a session and a folder of ``{table}.parquet``
tables, applies one operator to a whole table and returns its result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import mixing, near_duplicates, repeated_passages, sampled_pieces, toxicity, url_filter, whitening
from tidepool.llm import token_counts as counts
from tidepool.llm.fingerprints import edit_report
from tidepool.llm.storage import save
from tidepool.llm.token_files import checked_tokens, token_folder, write_tokens
from tidepool.llm.vector_search import scaled, top_k
from tidepool.llm.warc import archived


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def segmentation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A sampled, reproducible segmentation of every document."""
    return sampled_pieces.sampled_pieces(_table(spark, tables_dir, "documents"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the context limit."""
    return counts.token_counts(_table(spark, tables_dir, "documents"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: a quarter of them, by id."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a lexicon learned from the labels of
    documents that aren't held out."""
    docs = _table(spark, tables_dir, "documents")
    labels = _table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    scored = toxicity.scores(docs, toxicity.fit(docs, labels))
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    taken = mixing.mixed_copies(docs, keep_text=False)
    return taken.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates that every document belongs to."""
    return near_duplicates.duplicate_classes(_table(spark, tables_dir, "documents"))


#: Addresses that pages may or may not come from: verdict, host, path.
URL_RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
             ("allow", "com", "/fr/"), ("block", "com", "/de/"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the address of every page is allowed."""
    return url_filter.verdicts(_table(spark, tables_dir, "pages"), URL_RULES)


def vector_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = _table(spark, tables_dir, "embeddings").select(
        F.col("vec_id").alias("id"), scaled(F.col("embedding")).alias("vector"))
    return top_k(vectors, vectors.where("id % 50 = 0"))


def fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy."""
    return edit_report(_table(spark, tables_dir, "documents"))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents to files and check what they hold."""
    docs = _table(spark, tables_dir, "documents")
    return checked_tokens(write_tokens(docs, token_folder(docs)))


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and list the records as read back."""
    return archived(_table(spark, tables_dir, "pages"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding, scaled to whole numbers, along its four leading
    components, with its exact squared distance from the mean (times the
    squared number of distinct vectors)."""
    vectors = save(_table(spark, tables_dir, "embeddings").select(
        F.col("vec_id").alias("id"), scaled(F.col("embedding")).alias("vector")).where("vector IS NOT NULL"), "whitening-input")
    model = whitening.fit(vectors, components=4)
    sums = (vectors.select("vector").distinct().select(F.posexplode("vector").alias("at", "x"))
            .groupBy("at").agg(F.sum(F.col("x").cast("decimal(38,0)"))).collect())  # one row per dimension
    means = F.array(*[F.lit(int(total)).cast("long") for _, total in sorted(sums)])
    apart = F.zip_with("vector", means, lambda x, s: (x * F.lit(model.count) - s) * (x * F.lit(model.count) - s))
    white = whitening.whitened(vectors.select(F.struct("id", "vector").alias("id"), "vector"), model)
    return (white.select(F.col("id.id").alias("vec_id"), F.col("id.vector").alias("vector"), F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"),
                    F.aggregate(apart, F.lit(0).cast("long"), lambda a, b: a + b).alias("deviation"), "whitened",
                    F.get(F.array(*[F.lit(float(x)) for x in model.explained]), F.col("at")).alias("explained"),
                    F.lit(model.error).alias("identity_error")))


def unrepeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages that earlier ones hold."""
    left = repeated_passages.without_repeats(_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
