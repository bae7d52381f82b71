"""Jobs over a folder of tables: each takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.llm import (
    decontaminate, filter_audit, language, packing, passages, quality, resampling, sharding, shingle_join, substrings, token_store, toxicity, vectors,
)
from moodtide.sinks.tables import fresh_path
from moodtide.sources.tables import read_table


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids as wavelet-matrix shards and read them back: place, number and checksum."""
    path = fresh_path(spark, "llm", "token-store")
    token_store.write_token_store(read_table(spark, tables_dir, "documents"), path)
    return token_store.read_token_store(spark.read.schema(token_store.SHARD).parquet(path))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack every document into sequences of at most 4,096 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones; the rest are held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    languages = language.learn_languages(docs.where(~held_out))
    return language.identify(docs, languages).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is of good quality and that it is toxic, the second given the first."""
    docs = read_table(spark, tables_dir, "documents")
    chain = toxicity.train_chain(docs, read_table(spark, tables_dir, "labels"), ["quality", "toxic"])
    return toxicity.score(docs, chain).withColumnRenamed("is_toxic", "toxic")


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document stand in a benchmark passage, and of which items."""
    found = decontaminate.benchmark_overlap(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def shuffled_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the documents, shuffled, as 16 shards; where each went, and where it would go with one more shard."""
    path = fresh_path(spark, "llm", "shards")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    sharding.write_shards(docs, path, shards=16)
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = sharding.read_slots(
        spark, path, f"doc_id {kind}, text string", "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return rows.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"),
        F.col("_shard").alias("shard"), F.col("_slot").alias("slot"), sharding.shard_of(F.col("doc_id"), 17).alias("grown_shard"),
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that share at least three quarters of their five-word shingles."""
    return shingle_join.similar_groups(read_table(spark, tables_dir, "documents"))


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link embedding vectors of one label whose cosine is 0.93 or more, and keep one of each group."""
    return vectors.similar_vectors(read_table(spark, tables_dir, "embeddings"))


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove from each document the passages of 50 words or more that an earlier one has."""
    return passages.remove_repeated_passages(read_table(spark, tables_dir, "documents")).drop("kept")


def substrings_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove every byte in a string of 400 bytes that occurs more than once among all documents."""
    return substrings.remove_repeated_substrings(read_table(spark, tables_dir, "documents")).drop("kept")


def filter_order_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five common text filters remove from each source, in each of their 120 orders."""
    return filter_audit.audit_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def target_resample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a quarter of the documents, most of them like the benchmark texts."""
    drawn = resampling.resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by what is usual for its language and source."""
    judged = quality.judge_quality(read_table(spark, tables_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "broken")
