"""Remove passages that an earlier document already has, found by recompression.

Rounds of recompression name runs of equal words and pairs of neighbours,
with names made from what they stand for, so all tasks agree on them. Equal
passages then hold equal symbols, but for a few at their ends. Of the symbols
that a window of words determines by itself, the one with the least name is
its anchor. Only windows whose anchor occurs in another text are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodtide.llm.components import stored
from moodtide.llm.hashing import CASED_WORDS, WHITE_SPACE, Prefix, mix, text_pieces, words
from moodtide.llm.identity import document_order

WINDOW_WORDS = 50
ROUNDS = 3
WIDEST = 12
FAR = 1 << 40
NONE = np.uint64((1 << 64) - 1)


def recompress(keys: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(name, low, high) of the high-level symbols of each row of words.

    Any text that has the words from ``low`` to ``high`` has this symbol in them.
    """
    n = len(keys)
    name, begin = keys, np.arange(n)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    low, high = begin.copy(), begin + 1

    def beside(low: np.ndarray, high: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How far one must see to know the neighbour on either side; beyond the row's end, never."""
        same = row[1:] == row[:-1]
        left, right = np.full(len(row), -FAR), np.full(len(row), FAR)
        left[1:][same], right[:-1][same] = low[:-1][same], high[1:][same]
        return left, right

    if n:
        # Runs of a word become one symbol. Longer ones than WIDEST stay as they are and anchor nothing.
        new = np.ones(n, dtype=bool)
        new[1:] = (name[1:] != name[:-1]) | (row[1:] != row[:-1])
        at = np.flatnonzero(new)
        length = np.diff(at, append=n)
        name, begin, row = mix(name[at] + length.astype(np.uint64)), at, row[at]
        left, right = beside(at, at + length, row)
        left = np.where(left > -FAR, at - 1, left)
        right = np.where(right < FAR, at + length + 1, right)
        low, high = np.where(length > WIDEST, -FAR, left), np.where(length > WIDEST, FAR, right)
        end = at + length
    for k in range(ROUNDS if n else 0):
        # A pair is named where a symbol of the first kind stands before one of the second.
        second = (mix(name + np.uint64(k)) & np.uint64(1)).astype(bool)
        pair = np.zeros(len(name), dtype=bool)
        pair[:-1] = ~second[:-1] & second[1:] & (row[1:] == row[:-1]) & (end[1:] - begin[:-1] <= WIDEST)
        left, right = beside(low, high, row)
        low = np.where(second, np.minimum(low, left), low)
        high = np.where(second, high, np.maximum(high, right))
        after = np.flatnonzero(pair) + 1
        low[after - 1] = np.minimum(low[after - 1], low[after])
        high[after - 1] = np.maximum(high[after - 1], high[after])
        name, end = name.copy(), end.copy()
        name[after - 1] = mix(name[after - 1] * np.uint64(3) + mix(name[after]))
        end[after - 1] = end[after]
        keep = np.ones(len(name), dtype=bool)
        keep[after] = False
        name, begin, end, low, high, row = (x[keep] for x in (name, begin, end, low, high, row))
    # Wide symbols come first in the order of names: single words stand in too many texts to tell them apart.
    narrow = (4 - np.minimum(end - begin, 4)).astype(np.uint64) if n else name
    return (name >> np.uint64(2)) | (narrow << np.uint64(62)), low, high


def window_anchors(keys: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first word, content hash, anchor) of every window of ``size`` words within a row.

    A window that determines no symbol has its own hash as its anchor.
    """
    counts = np.maximum(np.diff(first) - size + 1, 0)
    start = np.arange(counts.sum()) + np.repeat(first[:-1] - np.cumsum(counts) + counts, counts)
    content = Prefix(keys).hash(start, start + size)
    name, low, high = recompress(keys, first)
    fits = (high - low <= size) & (low >= 0)
    name, low, high = name[fits], low[fits], high[fits]
    # Each symbol bids for the windows from high - size to low: a table of least names over powers of two.
    a = np.maximum(high - size, 0)
    level = np.frexp((low - a + 1).astype(np.float64))[1] - 1
    best = [np.full(len(keys) + 1, NONE) for _ in range(int(size).bit_length())]
    for k, least in enumerate(best):
        at = level == k
        np.minimum.at(least, a[at], name[at])
        np.minimum.at(least, low[at] - (1 << k) + 1, name[at])
    for k in range(len(best) - 1, 0, -1):
        half = 1 << (k - 1)
        np.minimum(best[k - 1], best[k], out=best[k - 1])
        np.minimum(best[k - 1][half:], best[k][:-half], out=best[k - 1][half:])
    anchor = best[0][start]
    return start, content, np.where(anchor == NONE, content, anchor)


def text_anchors(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, text_key, n_words, anchors``: equal texts have equal keys."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_pieces(batch.column("text")):
                w = words(data, offsets, CASED_WORDS)
                start, _, anchor = window_anchors(w.key, w.first, size)
                new = np.ones(len(start), dtype=bool)
                new[1:] = (anchor[1:] != anchor[:-1]) | (start[1:] != start[:-1] + 1)
                start, anchor = start[new], anchor[new]
                bounds = pa.array(np.searchsorted(start, w.first), pa.int32())
                key = Prefix(w.key).hash(w.first[:-1], w.first[1:])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(key)), pa.array(key.view(np.int64)), pa.array(np.diff(w.first)), pa.ListArray.from_arrays(bounds, pa.array(anchor.view(np.int64)))],
                    ["doc_id", "text_key", "n_words", "anchors"])

    return docs.mapInArrow(find, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_key long, n_words long, anchors array<long>")


def shared_stretches(docs: DataFrame, size: int) -> DataFrame:
    """The stretches of windows with one of the ``anchors`` of ``docs (doc_id, text, anchors)``.

    ``whole`` is the hash of all the stretch's words, ``windows`` has that of each window.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_pieces(batch.column("text")):
                w = words(data, offsets, CASED_WORDS)
                start, content, anchor = window_anchors(w.key, w.first, size)
                shared = batch.column("anchors").slice(row, len(offsets) - 1)
                # Rows are told apart by adding their number to the hashes.
                owner = np.repeat(np.arange(len(shared)), np.diff(shared.offsets.to_numpy()))
                of = np.searchsorted(w.first, start, side="right") - 1
                hit = np.isin(anchor + mix(of), shared.flatten().to_numpy().view(np.uint64) + mix(owner))
                start, content, of, anchor = start[hit], content[hit], of[hit], anchor[hit]
                new = np.ones(len(start), dtype=bool)
                new[1:] = (anchor[1:] != anchor[:-1]) | (start[1:] != start[:-1] + 1)
                at = np.flatnonzero(new)
                n = np.diff(at, append=len(start))
                whole = Prefix(w.key).hash(start[at], start[at] + n + size - 1)
                windows = pa.ListArray.from_arrays(pa.array(np.append(at, len(start)), pa.int32()), pa.array(content.view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(of[at] + row)), pa.array(start[at] - w.first[of[at]], pa.int32()), pa.array(n, pa.int32()),
                     pa.array(anchor[at].view(np.int64)), pa.array(whole.view(np.int64)), windows],
                    ["doc_id", "at", "n", "anchor", "whole", "windows"])

    return docs.mapInArrow(find, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, at int, n int, anchor long, whole long, windows array<long>")


def repeated_stretches(found: DataFrame) -> DataFrame:
    """``doc_id, at, n``: runs of windows that an earlier document has.

    Most stretches repeat as a whole. Only the first document of each, and
    only if its anchor has other stretches too, is compared window by window.
    """
    kinds = found.groupBy("anchor", "whole").agg(F.min("doc_id").alias("least"))
    rivals = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("rivals"))
    kinds = stored(kinds.join(rivals, "anchor"), "passage-kinds")
    again = found.select("doc_id", "at", "n", "anchor", "whole").join(kinds, ["anchor", "whole"]).where("doc_id > least").select("doc_id", "at", "n")
    first = found.join(kinds.where("rivals > 1").withColumnRenamed("least", "doc_id"), ["anchor", "whole", "doc_id"])
    single = stored(first.select("doc_id", "at", F.posexplode("windows").alias("k", "content")).select("doc_id", (F.col("at") + F.col("k")).alias("at"), "content"), "passage-windows")
    earliest = single.groupBy("content").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least != most")
    return again.unionByName(single.join(earliest, "content").where("doc_id > least").select("doc_id", "at", F.lit(1).alias("n")))


def cut(docs: DataFrame, size: int) -> DataFrame:
    """Remove the windows that begin in the runs ``removed`` of ``docs (doc_id, text, copy, removed)``. Other columns are kept."""
    spaces = bytes(WHITE_SPACE)
    others = docs.drop("text", "copy", "removed").schema

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, copy, removed in zip(batch.column("text"), batch.column("copy").to_pylist(), batch.column("removed")):
                found = (text.as_py() or "").encode().translate(bytes(0x20 if c in spaces else c for c in range(256))).split(b" ")
                found = [x for x in found if x]
                n = len(found)
                if copy and n >= size:
                    found = []
                elif removed.is_valid:
                    edge = np.zeros(n + 1, np.int64)
                    at, run = (removed.values.field(k).to_numpy() for k in ("at", "n"))
                    np.add.at(edge, at, 1)
                    np.add.at(edge, at + run + size - 1, -1)
                    found = [found[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]
                kept = b" ".join(found)
                out.append((n, n - len(found), text.as_py() if len(found) == n else kept.decode(), hashlib.sha256(kept).hexdigest()))
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.select(others.names).columns, *(pa.array([x[k] for x in out], kind) for k, kind in enumerate(kinds))], [*others.names, "n_words", "n_removed", "kept", "kept_sha256"])

    return docs.mapInArrow(remove, T.StructType([*others, *T.StructType.fromDDL("n_words long, n_removed long, kept string, kept_sha256 string")]))


def places(order: DataFrame) -> DataFrame:
    """``key, place`` for every different ``doc_id`` of ``order (doc_id)``, a struct with a ``key``: places ascend with it."""
    ranked = order.distinct().repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ranked.select("doc_id.key", F.monotonically_increasing_id().alias("place")), "passage-places")


def remove_repeated_passages(docs: DataFrame, size: int = WINDOW_WORDS, with_row: bool = False) -> DataFrame:
    """``doc_id, n_words, n_removed, kept, kept_sha256`` for each row of ``docs (doc_id, text)``.

    A word goes if it stands in a window of ``size`` words whose sequence also
    begins in an earlier document. ``kept`` is the text itself
    where nothing goes, else the other words joined by spaces; the checksum is
    always that of the joined words. Words are runs without white space and count as
    they are. Passages repeated only within a document stay. A null text has
    no words. Documents are in the order of ``doc_id``, those without one
    last; different texts with the same id are in a fixed order too. Rows equal
    in both are one document and cut alike. Other columns are ignored;
    ``with_row`` returns each input row without its text as the struct ``row``.
    """
    row = [F.struct(*(c for c in docs.columns if c != "text")).alias("row")] if with_row else []
    docs = docs.select("doc_id", "text", document_order().alias("order"), *row)
    found = stored(text_anchors(docs.select(F.col("order").alias("doc_id"), "text"), size), "passage-anchors")
    texts = found.select("doc_id.key", "text_key", "n_words").distinct().join(places(found.select("doc_id")), "key")
    # Texts that an earlier document has as a whole go as a whole.
    originals = texts.where("n_words > 0").groupBy("text_key").agg(F.min("place").alias("original"))
    copy = F.coalesce(F.col("place") > F.col("original"), F.lit(False))
    facts = stored(texts.join(originals, "text_key", "left").select("key", "place", "text_key", copy.alias("copy")), "passage-facts")
    single = found.where(F.size("anchors") > 0).select("text_key", F.explode(F.array_distinct("anchors")).alias("anchor"))
    shared = single.groupBy("anchor").agg(F.min("text_key").alias("low"), F.max("text_key").alias("high")).where("low != high").select("anchor")
    lists = single.join(shared, "anchor").groupBy("text_key").agg(F.collect_set("anchor").alias("anchors"))
    firsts = facts.where(~F.col("copy")).join(lists, "text_key").select("key", F.col("place").alias("doc_id"), "anchors")
    docs = docs.withColumn("key", F.col("order.key")).drop("order")
    meeting = docs.select("key", "text").join(firsts, "key").select("doc_id", "text", "anchors")
    stretches = stored(shared_stretches(meeting, size), "passage-stretches")
    later = repeated_stretches(stretches).groupBy(F.col("doc_id").alias("place")).agg(F.collect_set(F.struct("at", "n")).alias("removed"))
    return cut(docs.join(facts.join(later, "place", "left").select("key", "copy", "removed"), "key").drop("key"), size)
