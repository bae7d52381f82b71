"""Score documents for toxicity with a chain of linear classifiers.

Each category has a logistic regression over the words of a text. A later
category also sees the probabilities of the earlier ones. For training these
come from models that didn't see the row, as they will at prediction.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.llm.components import stored
from moodtide.llm.decontaminate import LETTERS
from moodtide.llm.hashing import Prefix, text_pieces, words

SAMPLE_ROWS = 20_000
FEATURES = 512
STEM_BYTES = 5
FOLDS = 3


class Link(NamedTuple):
    """One category: the features it looks at, weights for them, the earlier probabilities and the bias, and where yes begins."""

    category: str
    features: np.ndarray
    weights: np.ndarray
    threshold: float


def word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, feature) once for each word and each word stem that occurs in a row."""
    w = words(data, offsets, LETTERS)
    stems = Prefix(LETTERS.values[data]).hash(w.start, np.minimum(w.end, w.start + STEM_BYTES)) ^ np.uint64(1)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(w.first))
    row, key = np.concatenate([row, row]), np.concatenate([w.key, stems])
    order = np.lexsort((key, row))
    row, key = row[order], key[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (key[1:] != key[:-1])
    return row[new], key[new]


def table(row: np.ndarray, key: np.ndarray, features: np.ndarray, rows: int) -> np.ndarray:
    """1 where a row has a feature; ``features`` are sorted."""
    out = np.zeros((rows, len(features)), np.float32)
    if len(features):
        at = np.minimum(np.searchsorted(features, key), len(features) - 1)
        there = features[at] == key
        out[row[there], at[there]] = 1
    return out


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 12) -> np.ndarray:
    """Weights of a ridge logistic regression by Newton's method; the last is the bias."""
    x = np.column_stack([x, np.ones(len(x), np.float32)])
    w = np.zeros(x.shape[1])
    penalty = np.full(len(w), ridge)
    penalty[-1] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + penalty * w
        curve = (x * (p * (1 - p)).astype(np.float32)[:, None]).T @ x
        step = np.linalg.solve(curve + np.diag(penalty), slope)
        w -= step
        if np.abs(step).max() < 1e-3:
            break
    return w


def predict(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30)))


def best_threshold(p: np.ndarray, y: np.ndarray) -> float:
    """The probability that best parts the labels by F1, half-way to the next row; 0.5 without a positive row."""
    if not y.any():
        return 0.5
    order = np.argsort(-p, kind="stable")
    p, hits = p[order], np.cumsum(y[order])
    f1 = 2 * hits / (np.arange(1, len(y) + 1) + y.sum())
    f1[:-1][p[:-1] == p[1:]] = 0  # equal rows can't be parted
    best = int(np.argmax(f1))
    return float(p[best] + (p[best + 1] if best + 1 < len(p) else 0)) / 2


def labelled_words(docs: DataFrame, labels: DataFrame, categories: Sequence[str], rows: int) -> DataFrame:
    """``doc_id``, ``label_0``, ``label_1``..., ``keys`` of at most ``rows`` labelled documents, chosen by a hash of their id."""
    names = [f"label_{k}" for k in range(len(categories))]
    usable = labels.select("doc_id", *(F.col(c).cast("double").alias(n) for c, n in zip(categories, names))).dropna()
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    docs = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, data, offsets in text_pieces(batch.column("text")):
                n = len(offsets) - 1
                row, key = word_features(data, offsets)
                bounds = pa.array(np.searchsorted(row, np.arange(n + 1)), pa.int32())
                given = batch.select(["doc_id", *names]).slice(begin, n)
                yield pa.RecordBatch.from_arrays([*given.columns, pa.ListArray.from_arrays(bounds, pa.array(key.view(np.int64)))], [*given.schema.names, "keys"])

    kinds = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in ("doc_id", *names))
    return stored(docs.mapInArrow(extract, f"{kinds}, keys array<bigint>"), "labelled-words")


def telling(found: DataFrame, categories: int, features: int) -> list[np.ndarray]:
    """For each category the ``features`` whose presence says most about its label, by chi-square, sorted."""
    names = [f"label_{k}" for k in range(categories)]
    rows, *positive = found.agg(F.count(F.lit(1)), *(F.sum(n) for n in names)).first()
    counts = found.select(*names, F.explode("keys").alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("seen"), *(F.sum(n).alias(n) for n in names))
    counts = stored(counts.where("seen >= 3"), "word-counts")
    chosen = []
    for name, hits in zip(names, positive):
        share = (hits or 0) / max(rows, 1)
        expected = F.col("seen") * share
        gain = F.pow(F.col(name) - expected, F.lit(2)) / F.greatest(expected * (1 - share) * (1 - F.col("seen") / (rows + 1)), F.lit(1e-9))
        best = counts.orderBy(gain.desc(), "key").limit(features).select("key").toArrow()
        chosen.append(np.sort(best["key"].to_numpy().view(np.uint64)))
    return chosen


def presence(found: DataFrame, features: np.ndarray, categories: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows have which of the features, and their labels. Each feature takes one bit on the way to the driver."""
    names = [f"label_{k}" for k in range(categories)]

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("keys")
            row = np.repeat(np.arange(len(keys)), np.diff(keys.offsets.to_numpy()))
            has = table(row, keys.flatten().to_numpy().view(np.uint64), features, len(keys))
            bits = pa.array([b.tobytes() for b in np.packbits(has > 0, axis=1)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.select(["doc_id", *names]).columns, bits], ["doc_id", *names, "bits"])

    kinds = ", ".join(f"{c} {found.schema[c].dataType.simpleString()}" for c in ("doc_id", *names))
    rows = found.mapInArrow(mark, f"{kinds}, bits binary").toArrow().sort_by("doc_id")
    packed = np.frombuffer(b"".join(rows["bits"].to_pylist()), np.uint8).reshape(rows.num_rows, -(-len(features) // 8))
    return np.unpackbits(packed, axis=1)[:, :len(features)], np.column_stack([rows[n].to_numpy() for n in names])


def train_chain(docs: DataFrame, labels: DataFrame, categories: Sequence[str], rows: int = SAMPLE_ROWS, features: int = FEATURES) -> list[Link]:
    """Fit the chain on ``labels (doc_id, one 0/1 column per category)``, in the order of ``categories``.

    At most ``rows`` labelled documents are used; rows with a null label teach
    nothing. Without any labelled row every probability will be 0.5.
    """
    found = labelled_words(docs, labels, categories, rows)
    chosen = telling(found, len(categories), features)
    every = np.unique(np.concatenate(chosen))
    has, label = presence(found, every, len(categories))
    n = len(label)
    fold = np.arange(n) % FOLDS
    earlier = np.zeros((n, 0), np.float32)
    chain = []
    for k, category in enumerate(categories):
        y = label[:, k]
        x = np.column_stack([has[:, np.searchsorted(every, chosen[k])].astype(np.float32), earlier])
        unseen = np.zeros(n)
        for f in range(FOLDS):
            test = fold == f
            unseen[test] = predict(x[test], fit_logistic(x[~test], y[~test]))
        chain.append(Link(category, chosen[k], fit_logistic(x, y), best_threshold(unseen, y)))
        earlier = np.column_stack([earlier, unseen.astype(np.float32)])
    return chain


def score(docs: DataFrame, chain: Sequence[Link]) -> DataFrame:
    """For ``docs (doc_id, text)``: ``doc_id``, each category's probability ``p_<category>`` and answer ``is_<category>``.

    A null or empty text is judged by the bias alone. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, data, offsets in text_pieces(batch.column("text")):
                n = len(offsets) - 1
                row, key = word_features(data, offsets)
                found = np.zeros((n, 0), np.float32)
                for link in chain:
                    x = np.column_stack([table(row, key, link.features, n), found])
                    found = np.column_stack([found, predict(x, link.weights).astype(np.float32)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(begin, n), *(pa.array(found[:, k].astype(float)) for k in range(len(chain)))],
                    ["doc_id", *(f"p_{link.category}" for link in chain)])

    columns = "".join(f", `p_{link.category}` double" for link in chain)
    scored = docs.mapInArrow(judge, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}{columns}")
    return scored.withColumns({f"is_{link.category}": F.col(f"p_{link.category}") >= link.threshold for link in chain})
