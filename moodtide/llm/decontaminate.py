"""Find benchmark passages in documents with Wu-Manber multi-pattern search over words.

A shift table says for each block of words how far the search may jump, since
no benchmark window can end earlier. Where it can't jump, the suffix's bucket
names the windows to compare word by word. All documents of a batch are
searched side by side, each from its own position.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.llm.hashing import Prefix, alphabet, text_pieces, windows, words

WINDOW_WORDS = 13
BLOCK_WORDS = 2
BENCHMARK_BYTES = 16 << 20
LANE_WORDS = 512

# Words are runs of a-z, 0-9 and every byte beyond ASCII, after folding A-Z.
LETTERS = alphabet(bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]), lower=True)


class Patterns(NamedTuple):
    """Windows of one length: their words, the items that hold them, and the search tables."""

    size: int
    keys: np.ndarray  # distinct windows, one row each, in the order of their suffix
    items: list[list[str]]
    suffix: np.ndarray
    shift: np.ndarray


def block_hash(keys: Prefix, end: np.ndarray, block: int) -> np.ndarray:
    return keys.hash(end - block, end)


def build_patterns(item_ids: list[str | None], texts: list[str | None]) -> list[Patterns]:
    """Search tables, one set for each window length that occurs: 13 words, or all words of a shorter item."""
    found: dict[int, dict[bytes, set[str]]] = {}
    for first, data, offsets in text_pieces(pa.array(texts, pa.string())):
        w = words(data, offsets, LETTERS)
        counts = np.diff(w.first)
        for row, start, _ in zip(*windows(w, WINDOW_WORDS, short=True)):
            size = min(WINDOW_WORDS, int(counts[row]))
            holders = found.setdefault(size, {}).setdefault(w.key[start : start + size].tobytes(), set())
            if item_ids[first + row] is not None:
                holders.add(item_ids[first + row])
    out = []
    for size, by_window in found.items():
        keys = np.frombuffer(b"".join(by_window), dtype=np.uint64).reshape(-1, size)
        block = min(BLOCK_WORDS, size)
        flat = Prefix(keys.ravel())
        begins = np.arange(len(keys)) * size
        suffix = block_hash(flat, begins + size, block)
        order = np.argsort(suffix, kind="stable")
        items = [sorted(x) for x in by_window.values()]
        bits = max(12, int(len(keys) * size * 8).bit_length())
        shift = np.full(1 << bits, size - block + 1, np.uint8)
        for end in range(block, size + 1):
            np.minimum.at(shift, block_hash(flat, begins + end, block) & np.uint64(len(shift) - 1), np.uint8(size - end))
        out.append(Patterns(size, keys[order], [items[i] for i in order], suffix[order], shift))
    return out


def search(keys: np.ndarray, first: np.ndarray, p: Patterns) -> tuple[np.ndarray, np.ndarray]:
    """(word where it starts, pattern) of every occurrence within a row of ``keys``; ``first`` bounds the rows."""
    block = min(BLOCK_WORDS, p.size)
    hashes, mask = Prefix(keys), np.uint64(len(p.shift) - 1)
    # Long rows are searched in lanes; a lane ends where the next one's first window does.
    counts = np.diff(first) - p.size + 1
    lanes = np.maximum(-(-counts // LANE_WORDS), 0)
    row = np.repeat(np.arange(len(counts)), lanes)
    begin = first[row] + (np.arange(len(row)) - np.repeat(np.cumsum(lanes) - lanes, lanes)) * LANE_WORDS
    stop = np.minimum(begin + LANE_WORDS, first[row + 1] - p.size + 1) + p.size
    end = begin + p.size  # of the window now looked at
    at, which = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    while len(end):
        h = block_hash(hashes, end, block)
        jump = p.shift[(h & mask).astype(np.int64)].astype(np.int64)
        hit = np.flatnonzero(jump == 0)
        low, high = np.searchsorted(p.suffix, h[hit], "left"), np.searchsorted(p.suffix, h[hit], "right")
        n = high - low
        start = np.repeat(end[hit] - p.size, n)
        candidate = np.arange(len(start)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)
        same = (keys[start[:, None] + np.arange(p.size)] == p.keys[candidate]).all(axis=1)
        at.append(start[same])
        which.append(candidate[same])
        end = end + np.maximum(jump, 1)
        go = end < stop
        end, stop = end[go], stop[go]
    return np.concatenate(at), np.concatenate(which)


def benchmark_blocks(benchmark: DataFrame, limit: int = BENCHMARK_BYTES) -> Iterator[list[Patterns]]:
    """Search tables of the whole benchmark, for about ``limit`` bytes of its text at a time."""
    ids, texts, held = [], [], 0
    for r in benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").toLocalIterator():
        ids.append(r.item_id)
        texts.append(r.text)
        held += len(r.text or "")
        if held >= limit:
            yield build_patterns(ids, texts)
            ids, texts, held = [], [], 0
    if ids:
        yield build_patterns(ids, texts)


def overlaps(docs: DataFrame, patterns: list[Patterns]) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, the ``hits`` (word positions) and the benchmark ``items``."""
    docs = docs.select("doc_id", "text")
    shared = docs.sparkSession.sparkContext.broadcast(patterns)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, data, offsets in text_pieces(batch.column("text")):
                w = words(data, offsets, LETTERS)
                rows = len(offsets) - 1
                covered = np.zeros(len(w.key), dtype=bool)
                items: list[set[str]] = [set() for _ in range(rows)]
                for p in shared.value:
                    start, which = search(w.key, w.first, p)
                    for k in range(p.size):
                        covered[start + k] = True
                    for row, k in zip(np.searchsorted(w.first, start, side="right") - 1, which):
                        items[row].update(p.items[k])
                at = np.flatnonzero(covered)
                row = np.searchsorted(w.first, at, side="right") - 1
                bounds = np.searchsorted(at, w.first)
                hits = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(at - w.first[row], pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(begin, rows), pa.array(np.diff(w.first)), hits, pa.array([sorted(x) for x in items], pa.list_(pa.string()))],
                    ["doc_id", "n_words", "hits", "items"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(find, f"doc_id {kind}, n_words long, hits array<int>, items array<string>")


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, one_word_in: int = 20) -> DataFrame:
    """Which words of ``docs (doc_id, text)`` stand in a 13-word window of ``benchmark (item_id, text)``.

    An item with fewer words is one window; one without words or text has
    none. A document is ``contaminated`` if at least one word in
    ``one_word_in`` is hit. Null texts have no words. ``items`` are
    sorted as strings; windows of items without an id hit but aren't named.
    ``doc_id`` must be unique. Other columns are ignored.
    """
    found = None
    blocks = 0
    for patterns in benchmark_blocks(benchmark):
        part = overlaps(docs, patterns)
        found, blocks = part if found is None else found.unionByName(part), blocks + 1
    if found is None:
        found = overlaps(docs, [])
    if blocks > 1:
        merged = lambda c: F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c)
        found = found.groupBy("doc_id").agg(F.first("n_words").alias("n_words"), merged("hits"), merged("items"))
    n_hit = F.size("hits").cast("long")
    return found.withColumn("n_hit", n_hit).withColumn("contaminated", (n_hit > 0) & (n_hit * one_word_in >= F.col("n_words")))
