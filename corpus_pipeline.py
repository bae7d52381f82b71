"""Prepare a corpus for training: filter, deduplicate, decontaminate and pack its documents.

``run(spark, tables_dir)`` applies the stages to the ``documents`` table. Each
stage's result is written below the shared folder and read by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.llm import decontaminate, packing, passages, shingle_join, toxicity
from moodtide.llm.components import stored
from moodtide.llm.identity import document_key, document_order
from moodtide.sources.tables import read_table


def keyed(docs: DataFrame) -> DataFrame:
    """The texts with a key for ``doc_id``, which may be missing or repeated."""
    return docs.select(document_key().alias("doc_id"), "text")


def with_key(docs: DataFrame) -> DataFrame:
    """``key`` and the whole document as ``row``, so that no column of it can clash."""
    return docs.select(document_key().alias("key"), F.struct("*").alias("row"))


def without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Drop the documents whose keys ``found`` has as ``doc_id``."""
    return with_key(docs).join(found.select(F.col("doc_id").alias("key")), "key", "left_anti").select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the classifier chain calls toxic."""
    chain = toxicity.train_chain(docs, read_table(spark, tables_dir, "labels"), ["quality", "toxic"])
    return without(docs, toxicity.score(keyed(docs), chain).where("is_toxic"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group that shares three quarters of its shingles, and one of equal rows."""
    groups = shingle_join.similar_groups(docs.select(document_order().alias("doc_id"), "text"))
    later = F.max(F.col("doc_id") != F.col("component_id")).alias("later")
    found = groups.groupBy(F.col("doc_id.key").alias("doc_id")).agg(later, F.count(F.lit(1)).alias("n")).where("later OR n > 1")
    found = stored(found, "near-duplicates")
    repeated = with_key(docs).join(found.where("NOT later").select(F.col("doc_id").alias("key")), "key", "left_semi")
    return without(docs, found).unionByName(repeated.dropDuplicates(["key"]).select("row.*"))


def cut_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has. Other texts stay as they are."""
    cut = passages.remove_repeated_passages(docs, with_row=True)
    n_chars = F.when(F.col("n_removed") > 0, F.length("kept")).otherwise(F.col("row.n_chars")).cast(docs.schema["n_chars"].dataType)
    changed = {"text": F.col("kept"), "n_chars": n_chars}
    return cut.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in benchmark passages."""
    return without(docs, decontaminate.benchmark_overlap(keyed(docs), read_table(spark, tables_dir, "benchmark")).where("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 4,096."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
