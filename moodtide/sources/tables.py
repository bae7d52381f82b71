"""Readers for the tracker's input tables.

Every table is a Parquet dataset named ``<name>.parquet`` inside one folder.
Readers only declare the scan; Spark prunes columns and pushes filters into it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.functions.scoring import Lexicon

MESSAGES_SCHEMA = "seq bigint, arrival_ts timestamp, raw string"

# Up to this many watch terms are embedded in plans as regular expressions;
# a larger list stays a table and is matched by a join.
MAX_WATCH_TERMS = 10_000


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def spread(df: DataFrame, key: str) -> DataFrame:
    """Spread a small input over every core before CPU-heavy per-row work.

    Parsing and scoring cost far more than reading. A large input already
    has more splits than the cluster has cores and is left as it is; an input
    with fewer splits (a few big row groups) would leave cores idle, so it is
    hash-partitioned on ``key`` into one partition per core (no sort, and
    the same rows land in the same partition on a retry).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, key)
    return df


def read_table(spark: SparkSession, tables_dir: str, name: str, spread_key: str | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(tables_dir, name))
    return spread(df, spread_key) if spread_key else df


def table_stream(spark: SparkSession, schema: str, folder: str, file_pattern: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet files of ``folder`` as a stream.

    With ``file_pattern``, only what has such a name is read: files, and all
    files of folders, as a table may be stored as either.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # Braces make any name a pattern. Spark would take a plain path for a folder and fail on a file.
    return reader.parquet(os.path.join(folder, f"{{{file_pattern}}}") if file_pattern else folder)


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed feed: ``seq``, ``arrival_ts``, ``raw``; redeliveries included."""
    return read_table(spark, tables_dir, "messages", spread_key="seq").select("seq", "arrival_ts", "raw")


def read_lexicon(spark: SparkSession, tables_dir: str) -> Lexicon:
    return Lexicon.from_table(read_table(spark, tables_dir, "lexicon"))


def read_watch_terms(
    spark: SparkSession, tables_dir: str, max_terms: int = MAX_WATCH_TERMS
) -> dict[str, list[str]] | DataFrame:
    """Keywords per topic from the ``watch_terms`` table.

    At most ``max_terms + 1`` rows reach the driver: up to ``max_terms``
    terms come back as a dict to embed in plans; a longer list comes back as
    the ``topic, term`` table itself, to be matched by a join.
    """
    usable = (
        read_table(spark, tables_dir, "watch_terms")
        .select("topic", "term")
        .where(F.col("topic").isNotNull() & F.col("term").isNotNull())
    )
    rows = usable.limit(max_terms + 1).collect()
    if len(rows) > max_terms:
        return usable
    topics: dict[str, list[str]] = {}
    for r in rows:
        topics.setdefault(r.topic, []).append(r.term.strip())
    return topics
