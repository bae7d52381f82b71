"""Find embedding vectors that point almost the same way, with p-stable hashing.

Normalised vectors are projected on random directions and the projections
rounded down to steps. Vectors that agree in all steps of one of several
tables meet, and every meeting is settled by their exact cosine. Equal
vectors count as one with its number of copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.llm.components import components, stored
from moodtide.llm.hashing import Prefix

# At a cosine of 0.93 a pair meets in one of the tables with a chance of 0.98, at 0.97 of 0.9999.
TABLES = 48
DIRECTIONS = 16
STEP = 2.0
SEED = 7
BLOCK_ROWS = 2_048

HASHES = "bucket long, node long"
LINKS = "node long, n_links long, root long"


def normalised(rows: pa.ListArray) -> np.ndarray:
    """Unit vectors in double precision; all rows have the same length."""
    x = rows.flatten().to_numpy().astype(np.float64).reshape(len(rows), -1)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def projections(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Random directions for vectors of this length, and where the steps along each begin."""
    random = np.random.default_rng([SEED, length])
    return random.standard_normal((length, TABLES * DIRECTIONS)), random.uniform(0, STEP, TABLES * DIRECTIONS)


def bucket_keys(x: np.ndarray, label: np.ndarray, drawn: dict[int, tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The bucket of each vector in each table; labels and vector lengths never share one.

    ``drawn`` keeps the projections of each length for the next call.
    """
    if x.shape[1] not in drawn:
        drawn[x.shape[1]] = projections(x.shape[1])
    directions, begin = drawn[x.shape[1]]
    steps = np.floor((x @ directions + begin) / STEP).astype(np.int64)
    extra = np.broadcast_to(np.stack([np.arange(TABLES), np.full(TABLES, x.shape[1])], axis=1), (len(x), TABLES, 2))
    labels = np.broadcast_to(label[:, None, None], (len(x), TABLES, 1))
    values = np.concatenate([steps.reshape(len(x), TABLES, DIRECTIONS), extra, labels], axis=2).astype(np.int64).view(np.uint64)
    start = np.arange(len(x) * TABLES) * values.shape[2]
    return Prefix(values.ravel() + np.uint64(1 << 40)).hash(start, start + values.shape[2]).reshape(len(x), TABLES)


def usable(vectors: DataFrame) -> DataFrame:
    """Vectors with a label, finite parts and a length, with a key that is equal for equal ones."""
    v = F.col("embedding")
    finite = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    good = F.col("label").isNotNull() & v.isNotNull() & F.coalesce(finite, F.lit(False)) & F.coalesce(F.exists(v, lambda c: c != 0), F.lit(False))
    keys = [F.xxhash64(F.lit(k), "label", v).alias(f"key_{k}") for k in (1, 2)]
    return vectors.select("vec_id", "label", "embedding", *keys).where(good)


def by_length(batch: pa.RecordBatch | pa.Table) -> Iterator[pa.Table]:
    table = pa.table(batch) if isinstance(batch, pa.Table) else pa.Table.from_batches([batch])
    lengths = np.diff(table["embedding"].combine_chunks().offsets.to_numpy())
    for n in np.unique(lengths):
        yield table.filter(pa.array(lengths == n)).combine_chunks()


def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    drawn = {}
    for batch in batches:
        for rows in by_length(batch):
            keys = bucket_keys(normalised(rows["embedding"].combine_chunks()), rows["label"].to_numpy(), drawn)
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(np.repeat(rows["node"].to_numpy(), TABLES))], ["bucket", "node"])


def settle(least: float):
    """Links among the vectors that meet in a bucket, or between two blocks of it."""
    drawn = {}

    def links(rows: pa.Table) -> pa.Table:
        out = []
        for rows in by_length(rows):
            rows = rows.sort_by("node").combine_chunks()
            node, copies, block, label = (rows[c].to_numpy() for c in ("node", "copies", "block", "label"))
            x = normalised(rows["embedding"].combine_chunks())
            linked = (x @ x.T >= least) & (label[:, None] == label[None, :])
            np.fill_diagonal(linked, False)
            if rows["low"][0].as_py() != rows["high"][0].as_py():
                linked &= block[:, None] != block[None, :]
            if not linked.any():
                continue
            # A pair counts only in the first table where it meets.
            keys, here = bucket_keys(x, label, drawn), np.uint64(rows["bucket"][0].as_py() & (1 << 64) - 1)
            for t in range(TABLES):
                if (keys[:, t] == here).any():
                    break
                linked &= keys[:, t][:, None] != keys[:, t][None, :]
            root = np.arange(len(node))
            while True:
                lower = np.minimum(root, np.where(linked, root[None, :], len(node)).min(axis=1))
                if (lower == root).all():
                    break
                root = lower[lower]
            some = linked.any(axis=1)
            out.append(pa.table({"node": node[some], "n_links": (linked @ copies.astype(np.float64))[some].astype(np.int64), "root": node[root][some]}))
        return pa.concat_tables(out) if out else pa.table({c: pa.array([], pa.int64()) for c in ("node", "n_links", "root")})

    return links


def similar_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for ``vectors (vec_id, embedding, label)``.

    Vectors of one label link when their cosine is at least ``least``. Null,
    zero and non-finite vectors and those without a label link with nothing.
    ``kept`` marks the smallest ``vec_id`` of each component, which names it.
    ``vec_id`` must be unique; other columns are ignored.
    """
    good = usable(vectors)
    keys = ["key_1", "key_2"]
    nodes = stored(
        good.groupBy(*keys).agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"), F.first("embedding").alias("embedding")), "vectors")
    met = stored(nodes.select("node", F.col("label").cast("long").alias("label"), "embedding").mapInArrow(hashes, HASHES), "vector-buckets")
    blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    shared = met.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket", blocks.alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(F.least(k, "block").alias("low"), F.greatest(k, "block").alias("high")))
    placed = met.join(shared, "bucket").withColumn("block", block).select("bucket", "node", "block", F.inline(pairs))
    rows = placed.join(nodes.select("node", "copies", F.col("label").cast("long").alias("label"), "embedding"), "node")
    links = stored(rows.groupBy("bucket", "low", "high").applyInArrow(settle(least), LINKS), "vector-links")
    roots = components(links.select(F.col("node").alias("a"), F.col("root").alias("b"))).withColumnRenamed("root", "component_id")
    counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    found = nodes.select(*keys, "node", "copies").join(counts, "node", "left").join(roots, "node", "left").select(
        *keys, (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "node").alias("component_id"))
    linked = good.select("vec_id", *keys).join(found, keys).select("vec_id", "n_links", "component_id")
    return vectors.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))
