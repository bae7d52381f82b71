"""Shuffle a corpus into shards in two passes, with memory for one bucket at a time.

The first pass scatters rows by a seeded hash into buckets small enough for
memory; the second shuffles each bucket by Fisher-Yates and writes it. A
row's shard depends only on its id, the seed and the number of shards, and
adding a shard moves rows only into the new one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BUCKET_BYTES = 16 << 20
SEED = 20_240_501


def shard_of(key: Column, shards: int, seed: int = SEED) -> Column:
    """The shard with the highest seeded hash: one more shard takes over only rows for which it ranks first."""
    ranks = [F.struct(F.xxhash64(F.lit(seed), F.lit(s), key).alias("rank"), F.lit(s).alias("shard")) for s in range(shards)]
    return F.greatest(*ranks)["shard"] if shards > 1 else F.lit(0)


def shuffle_bucket(rows: pa.Table, seed: int) -> pa.Table:
    """Fisher-Yates over the rows, first put in order so that a retried task gives the same result."""
    rows = rows.sort_by([("_rank", "ascending"), ("doc_id", "ascending")])
    order = np.arange(rows.num_rows)
    random = np.random.default_rng([seed, rows["_shard"][0].as_py(), rows["_bucket"][0].as_py()])
    picks = (random.random(len(order)) * np.arange(1, len(order) + 1)).astype(np.int64)
    for last in range(len(order) - 1, 0, -1):
        pick = picks[last]
        order[last], order[pick] = order[pick], order[last]
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return rows.append_column("_place", pa.array(place))


def write_shards(docs: DataFrame, path: str, shards: int, seed: int = SEED, bucket_bytes: int = BUCKET_BYTES) -> None:
    """Write ``docs (doc_id, text, ...)`` below ``path`` in folders ``_shard=N``, shuffled within each shard.

    All columns are kept. ``_bucket`` and ``_place`` give the order of rows in a shard.
    """
    total = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[0] or 0
    buckets = max(1, -(-total // (shards * bucket_bytes)))
    columns = [F.col(c) for c in docs.columns]
    placed = docs.select(
        *columns,
        shard_of(F.col("doc_id"), shards, seed).alias("_shard"),
        F.pmod(F.xxhash64(F.lit(seed), F.lit("bucket"), "doc_id"), F.lit(buckets)).cast("int").alias("_bucket"),
        F.xxhash64(F.lit(seed), F.lit("rank"), "doc_id").alias("_rank"),
    )

    def shuffle(rows: pa.Table) -> pa.Table:
        return shuffle_bucket(rows, seed)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in placed.schema) + ", _place long"
    shuffled = placed.groupBy("_shard", "_bucket").applyInArrow(shuffle, fields).drop("_rank")
    shuffled.sortWithinPartitions("_shard", "_bucket", "_place").write.partitionBy("_shard").parquet(path)


def read_slots(spark: SparkSession, path: str, schema: str, *columns: Column | str) -> DataFrame:
    """The written rows with ``_shard`` and ``_slot``, their place in the shard, from 0 without gaps.

    With ``columns``, only these are made from each row and kept.
    """
    rows = spark.read.schema(f"{schema}, _bucket int, _place long, _shard int").parquet(path)
    rows = rows.select("_shard", "_bucket", "_place", *columns) if columns else rows
    counts = rows.groupBy("_shard", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("_shard", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    return rows.join(bases, ["_shard", "_bucket"]).withColumn("_slot", F.col("_base") + F.col("_place")).drop("_base", "_place", "_bucket")
