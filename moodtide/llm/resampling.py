"""Draw the documents that read most like a target collection, by importance weights.

Words and word pairs are hashed into buckets. How much more often a bucket
turns up in the target than in the corpus is its gain, and a document's weight
is the mean gain of its features. Noise that depends on the document alone
turns the highest scores into a random draw in proportion to the weights.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.llm.components import stored
from moodtide.operators.ordinal import positions

BUCKETS = 10_000
WORDS = 2
BLOCK_BYTES = 1 << 20

# Lower-cases A-Z. Everything else in ASCII but digits and a-z becomes a space.
LETTERS = bytes(c + 32 if 65 <= c < 91 else c if c >= 128 or 48 <= c < 58 or 97 <= c < 123 else 32 for c in range(256))


def features(text: bytes, size: int = WORDS) -> Iterator[tuple[int, list[int]]]:
    """Number of words, and crc32 of every run of 1 to ``size`` words joined by a space, for one block of the text after another.

    The checksum of a run is carried on with the next word. A block starts
    with the last words of the one before, whose own features are left out.
    """
    text = text.translate(LETTERS)
    begin, held = 0, []
    while begin < len(text):
        end = text.find(b" ", begin + BLOCK_BYTES)
        end = len(text) if end < 0 else end
        words = held + text[begin:end].split()
        codes = list(map(crc32, words))
        found = codes[len(held) :]
        for k in range(1, size):
            codes = list(map(crc32, words[k:], map(crc32, repeat(b" "), codes)))
            found += codes[max(0, len(held) - k) :]
        yield len(words) - len(held), found
        held = words[len(words) - min(size - 1, len(words)) :]
        begin = end


def feature_counts(docs: DataFrame, buckets: int = BUCKETS, size: int = WORDS) -> dict[int, int]:
    """How many features of all texts fall in each bucket. At most ``buckets`` numbers reach the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch.column("text"):
                for _, codes in features(text.as_py() or b"", size):
                    counts.update((np.array(codes, dtype=np.uint32) % buckets).tolist())
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(counts.keys(), pa.int64()), "n": pa.array(counts.values(), pa.int64())})

    counted = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "bucket long, n long")
    return {r.bucket: r.n for r in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect()}


def bucket_gains(corpus: dict[int, int], target: dict[int, int], buckets: int = BUCKETS) -> np.ndarray:
    """A thousand times the logarithm of how much more frequent each bucket is in the target, rounded down."""
    all_corpus, all_target = sum(corpus.values()), sum(target.values())
    ratio = lambda b: (target.get(b, 0) + 1.0) * (all_corpus + buckets) / ((corpus.get(b, 0) + 1.0) * (all_target + buckets))
    return np.array([math.floor(1000 * math.log(ratio(b))) for b in range(buckets)], dtype=np.int64)


def noise(doc_id: object, seed: int) -> int:
    """A draw from a Gumbel distribution, times a thousand, that ``doc_id`` and ``seed`` fix."""
    h = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))


def weigh(docs: DataFrame, gains: np.ndarray, seed: int, size: int = WORDS) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score`` of every document."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["n_words", "n_features", "weight", "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                n_words = n_features = gain = 0
                for n, codes in features(text.as_py() or b"", size):
                    n_words, n_features = n_words + n, n_features + len(codes)
                    gain += int(gains[np.array(codes, dtype=np.uint32) % len(gains)].sum())
                weight = gain // n_features if n_features else 0
                rows.append((n_words, n_features, weight, weight + noise(doc_id, seed)))
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 4
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *names])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(score, f"doc_id {kind}, " + ", ".join(f"{c} long" for c in names))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7, buckets: int = BUCKETS, size: int = WORDS
) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` words or more, most of them like ``target``.

    Takes ``docs (doc_id, text)`` and ``target (text)``; returns every document
    with its ``weight``, ``score`` and, if drawn, its ``rank`` from 1. A null
    text is empty; without words the weight is 0. Equal scores are ranked
    by ``doc_id``, missing ones last. Rows with equal ids and texts are each
    a document, with equal scores. Without a target every weight follows from
    the corpus alone. Other columns are ignored.
    """
    gains = bucket_gains(feature_counts(docs, buckets, size), feature_counts(target, buckets, size), buckets)
    weighed = stored(weigh(docs, gains, seed, size), "resampling-scores")
    eligible = F.col("n_words") >= least_words
    drawn = weighed.where(eligible).count() * percent // 100
    ranked = positions(weighed.where(eligible), [F.desc("score"), F.asc_nulls_last("doc_id"), "n_features"], -F.col("score"))
    ranked = ranked.withColumn("rank", F.when(F.col("position") < drawn, F.col("position") + 1).cast("long")).drop("position")
    return ranked.unionByName(weighed.where(~eligible).withColumn("rank", F.lit(None).cast("long")))
