"""Remove long byte strings that occur more than once, with suffix arrays.

Every string of the given length has an anchor, its k-gram of least hash, so
equal strings have equal anchors. Strings that start next to each other and
share an anchor are one stretch. Equal stretches repeat as a whole; one of each
kind is compared with the others of its anchor. Those are dealt to shards. Two
suffix arrays tell which of a shard's strings are equal: one of the suffixes that begin
at the anchors, one of the reversed texts before them, both with the common
prefixes of neighbours. An anchor with too many kinds for one shard is spread over
several, of which each passes on one string of every content, in cells of strings
with about the same place. Only cells whose common bytes occur again are opened.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.llm.components import stored
from moodtide.llm.hashing import BYTE_VALUES, Prefix, mix, text_pieces
from moodtide.llm.identity import document_key

LENGTH = 400
GRAM = 128
SHARD_BYTES = 2 << 20
SPLIT_ROWS = 2048
CELL = 32


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(first start, number of starts, anchor's distance from the first, anchor, content) of all stretches of strings of ``length`` bytes within a row."""
    gram = min(GRAM, length)
    counts = np.maximum(np.diff(offsets) - length + 1, 0)
    start = np.arange(counts.sum()) + np.repeat(offsets[:-1] - np.cumsum(counts) + counts, counts)
    if not len(start):
        return start, start, start, start.view(np.uint64), start.view(np.uint64)
    hashes = Prefix(BYTE_VALUES[data])
    at = np.arange(len(data) - gram + 1)
    grams = (hashes.hash(at, at + gram) & ~np.uint64(0xFFFFFFFF)) | at.astype(np.uint64)
    # The least of each run of ``span`` grams, from running minima to both sides of every span-th one.
    span = length - gram + 1
    blocks = np.full(-(-len(grams) // span) * span, ~np.uint64(0))
    blocks[: len(grams)] = grams
    blocks = blocks.reshape(-1, span)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = (np.minimum(after[start], before[start + span - 1]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.diff(least, prepend=-1))
    n, first, at = np.diff(new, append=len(start)), start[new], least[new]
    return first, n, at - first, hashes.hash(at, at + gram), mix(hashes.hash(first, first + n - 1 + length) + (at - first).astype(np.uint64))


def suffix_array(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the byte strings ``rows``, and how long a prefix each shares with the one before it."""
    order = np.argsort(rows.view(f"S{rows.shape[1]}").ravel(), kind="stable")
    ranked = rows[order]
    differ = ranked[1:] != ranked[:-1]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1])
    return order, np.concatenate([[-1], common])


def classes(order: np.ndarray, common: np.ndarray, depth: int) -> np.ndarray:
    """For each string of a suffix array, a number that it shares with those that have its first ``depth`` bytes."""
    found = np.empty(len(order), np.int64)
    found[order] = np.maximum.accumulate(np.where(common < depth, np.arange(len(order)), 0))
    return found


def repeated_starts(texts: list[bytes], left: np.ndarray, n: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(which strings repeat, which are the first of their content), as tables of text and distance before the anchor.

    A text has ``n`` strings; the first starts ``left`` bytes before the anchor.
    """
    sizes = np.array([len(t) for t in texts])
    anchor = np.cumsum(sizes) - sizes + left
    data = np.frombuffer(b"".join(texts), np.uint8)
    widest = int(left.max())

    def around(at: np.ndarray, inside: np.ndarray) -> np.ndarray:
        return np.where(inside, data[np.where(inside, at, 0)], np.uint8(0))

    step = np.arange(length)
    after = suffix_array(around(anchor[:, None] + step, step < (sizes - left)[:, None]))
    step = np.arange(max(widest, 1))
    before = suffix_array(around(anchor[:, None] - 1 - step, step < left[:, None]))
    twice = np.zeros((len(texts), widest + 1), dtype=bool)
    leads = np.zeros_like(twice)
    for distance in range(widest + 1):
        own = np.flatnonzero((distance <= left) & (distance > left - n))
        if not len(own):
            continue
        key = classes(*after, length - distance)[own] * len(texts) + classes(*before, distance)[own]
        order = np.argsort(key)
        key, own = key[order], own[order]
        same = key[1:] == key[:-1]
        twice[own[1:][same], distance] = True
        twice[own[:-1][same], distance] = True
        leads[own[np.append(True, ~same)], distance] = True
    return twice, leads


STRINGS = pa.list_(pa.struct([("start", pa.int32()), ("content", pa.int64())]))
PLACES = "doc_id long, first int, last int, core long, strings array<struct<start:int,content:long>>"


def compare(length: int):
    """``PLACES`` of the repeated strings of a shard, and cells of strings to be looked up in others.

    A cell's ``core`` stands for the bytes that all its strings have in common.
    Strings already known to repeat only serve to find others and have no ``start``.
    """

    def run(rows: pa.Table) -> pa.Table:
        texts = rows["text"].to_pylist()
        doc, at, left, n, copies, spread = (rows[c].to_numpy() for c in ("doc_id", "at", "left", "n", "copies", "spread"))
        left = left.astype(np.int64)
        twice, leads = repeated_starts(texts, left, n, length)
        # Distances fall as starts rise. A run of repeated starts is one span.
        edge = np.diff(np.pad((twice & (copies == 1)[:, None])[:, ::-1], ((0, 0), (1, 1))).astype(np.int8), axis=1)
        (of, first), (_, end) = np.nonzero(edge == 1), np.nonzero(edge == -1)
        shift = (at + left - (twice.shape[1] - 1))[of]
        spans = pa.table({"doc_id": doc[of], "first": (first + shift).astype(np.int32), "last": (end - 1 + shift).astype(np.int32)})
        lead, distance = np.nonzero(leads & (spread > 1)[:, None])
        if not len(lead):
            return spans.append_column("core", pa.nulls(len(of), pa.int64())).append_column("strings", pa.nulls(len(of), STRINGS))
        hashes = Prefix(BYTE_VALUES[np.frombuffer(b"".join(texts), np.uint8)])
        sizes = np.array([len(t) for t in texts])
        anchor = (np.cumsum(sizes) - sizes + left)[lead]
        content = hashes.hash(anchor - distance, anchor - distance + length)
        known = (copies[lead] > 1) | twice[lead, distance]
        start = pa.array(((at + left)[lead] - distance).astype(np.int32), mask=known)
        cell = distance // CELL
        new = np.flatnonzero((np.diff(lead, prepend=-1) != 0) | (np.diff(cell, prepend=-1) != 0))
        low = anchor[new] - cell[new] * CELL
        core = mix(hashes.hash(low, low + max(length - CELL + 1, 0)) + cell[new].astype(np.uint64))
        strings = pa.StructArray.from_arrays([start, pa.array(content.view(np.int64))], fields=list(STRINGS.value_type))
        cells = pa.table({
            "doc_id": doc[lead[new]], "first": pa.nulls(len(new), pa.int32()), "last": pa.nulls(len(new), pa.int32()), "core": core.view(np.int64),
            "strings": pa.ListArray.from_arrays(pa.array(np.append(new, len(lead)), pa.int32()), strings),
        })
        return pa.concat_tables([spans, cells], promote_options="default")

    return run


def text_stretches(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id, at, n, left, anchor, whole`` of every stretch of ``docs (doc_id, text)``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_pieces(batch.column("text")):
                first, n, left, anchor, whole = stretches(data, offsets, length)
                of = np.searchsorted(offsets, first, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(of + row)), *(pa.array(x.astype(np.int32)) for x in (first - offsets[of], n, left)), pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64))],
                    ["doc_id", "at", "n", "left", "anchor", "whole"])

    return docs.mapInArrow(find, "doc_id long, at int, n int, left int, anchor long, whole long")


def with_text(docs: DataFrame, length: int) -> DataFrame:
    """The bytes of each of the stretches ``wanted`` of ``docs (doc_id, text, wanted)``."""
    fields = ("at", "n", "left", "copies", "spread", "shard")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            # Rows equal in id and text share a key; one of them is enough.
            batch = batch.filter(pa.array([not (k in seen or seen.add(k)) for k in batch.column("doc_id").to_pylist()], pa.bool_()))
            for row, data, offsets in text_pieces(batch.column("text")):
                wanted = batch.column("wanted").slice(row, len(offsets) - 1)
                of = np.repeat(np.arange(len(wanted)), np.diff(wanted.offsets.to_numpy()))
                columns = dict(zip(fields, (wanted.flatten().field(k) for k in range(len(fields)))))
                low = offsets[of] + columns["at"].to_numpy()
                high = low + columns["n"].to_numpy() - 1 + length
                raw = data.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(of + row)), *columns.values(), pa.array([raw[a:b] for a, b in zip(low, high)], pa.binary())],
                    ["doc_id", *fields, "text"])

    return docs.mapInArrow(find, "doc_id long, at int, n int, left int, copies long, spread long, shard long, text binary")


def cut(docs: DataFrame, length: int) -> DataFrame:
    """Remove from ``docs (doc_id, text, removed)`` the strings that start in the spans ``removed``."""

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, removed in zip(batch.column("text"), batch.column("removed").to_pylist()):
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                n = len(data)
                edge = np.zeros(n + 1, np.int64)
                for s in removed or ():
                    edge[s["first"]] += 1
                    edge[s["last"] + length] -= 1
                gone = np.cumsum(edge[:-1]) > 0
                kept = data[~gone].tobytes()
                out.append((n, int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), kept, hashlib.sha256(kept).hexdigest()))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array([x[k] for x in out], kind) for k, kind in enumerate(kinds))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    return docs.mapInArrow(remove, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")


def found_again(df: DataFrame, column: str) -> DataFrame:
    """The rows whose value in ``column`` is in another row too."""
    return df.join(df.groupBy(column).agg(F.count(F.lit(1)).alias("times")).where("times > 1").select(column), column)


def remove_repeated_substrings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept, kept_sha256`` for each row of ``docs (doc_id, text)``.

    A byte of a text's UTF-8 form goes if it stands in a string of ``length``
    bytes that also starts anywhere else, in the same document or another;
    all occurrences go. ``kept`` has the other bytes and may split a letter.
    A null text is empty. Every row is a document, whether or not its
    ``doc_id`` is missing or repeated. Other columns are ignored.
    """
    rows = docs.select("doc_id", "text", document_key().alias("key"))
    docs = rows.select(F.col("key").alias("doc_id"), "text")
    found = stored(text_stretches(docs, length), "substring-stretches")
    place = F.struct("doc_id", "at", "n", "left")
    kinds = found.groupBy("anchor", "whole").agg(F.count(F.lit(1)).alias("copies"), F.min(place).alias("place"))
    rivals = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("rivals"))
    kinds = stored(kinds.join(rivals, "anchor").where("copies > 1 OR rivals > 1"), "substring-kinds")
    again = found.join(kinds.where("copies > 1").select("anchor", "whole"), ["anchor", "whole"])
    again = again.select("doc_id", F.col("at").alias("first"), (F.col("at") + F.col("n") - 1).alias("last"))

    compared = kinds.where("rivals > 1").select("anchor", "whole", "copies", "place.*", F.ceil(F.col("rivals") / SPLIT_ROWS).alias("spread"))
    total = compared.agg(F.sum(F.col("n") + length)).first()[0] or 0
    part = F.pmod(F.xxhash64("whole"), F.col("spread"))
    shard = F.pmod(F.xxhash64("anchor", part), F.lit(max(1, -(-total // SHARD_BYTES))))
    wanted = compared.groupBy("doc_id").agg(F.collect_list(F.struct("at", "n", "left", "copies", "spread", shard.alias("shard"))).alias("wanted"))
    texts = with_text(docs.join(wanted, "doc_id"), length)
    within = stored(texts.groupBy("shard").applyInArrow(compare(length), PLACES), "substring-places")
    strings = within.where("core IS NOT NULL").transform(found_again, "core").select("doc_id", F.inline("strings"))
    across = strings.transform(found_again, "content").where("start IS NOT NULL").select("doc_id", F.col("start").alias("first"), F.col("start").alias("last"))
    spans = again.unionByName(within.where("core IS NULL").select("doc_id", "first", "last")).unionByName(across)
    removed = spans.groupBy(F.col("doc_id").alias("key")).agg(F.collect_set(F.struct("first", "last")).alias("removed"))
    return cut(rows.join(removed, "key", "left"), length)
