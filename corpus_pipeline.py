"""Prepares a corpus of documents for training a language model.

Toxic documents go, one document of each group of near duplicates stays, the
sources are mixed by weight, and the texts are cut into sampled pieces. Every
stage is written and read again before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.llm import mixing, near_duplicates, sampled_pieces, toxicity
from tidepool.llm.jobs import held_out
from tidepool.llm.storage import save


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that a lexicon learned from ``labels`` doesn't find toxic."""
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    return toxicity.without_toxic(docs, toxicity.fit(docs, labels.where(~held_out(labels["doc_id"]))))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.without_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    return mixing.mixed(docs)


def cut_into_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's sampled pieces."""
    return sampled_pieces.sampled_pieces(docs)


STAGES = [("toxicity", drop_toxic), ("near duplicates", drop_near_duplicates),
          ("source mix", mix_sources), ("pieces", cut_into_pieces)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the pieces."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
