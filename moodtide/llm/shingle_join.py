"""Exact near-duplicate groups by the Jaccard similarity of word shingles.

Shingles are ordered from rare to frequent. Two similar documents must then
share something among the first shingles of each: a single rare one, or a
combination of frequent ones, for which the prefix is a little longer. These
are the signatures under which documents meet; each meeting of two different
groups is verified on whole shingle sets. Documents with equal sets are one
member from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.llm.components import components, stored
from moodtide.llm.hashing import FOLDED_WORDS, mix, text_pieces, windows, words

SHINGLE_WORDS = 5
PERCENT = 75
FREQUENT = 64
SHORT = 64
BUCKET_SHINGLES = 1 << 20
SKETCH_BITS = 512
ROUND_SHARE = 100  # another round follows if this one linked more than one in so many sets

SETS = "set_key long, n_shingles long"
MEETINGS = "bucket int, keys binary, sizes binary, shingles binary"
REPEATED = "part int, keys binary, sizes binary, shingles binary, counts binary"
MEMBERS = "set_key long, n_shingles long, shingles array<long>, signatures array<long>, sketch array<long>, typical double"


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(row, shingle) without repeats, in the order of rows, then each row's set key and size."""
    rows = len(offsets) - 1
    row, _, shingle = windows(words(data, offsets, FOLDED_WORDS), SHINGLE_WORDS, short=True)
    shingle >>= np.uint64(8)  # 56 bits: seven bytes to move for each
    bits = max(8, rows.bit_length())
    order = np.argsort((row.astype(np.uint64) << np.uint64(64 - bits)) | (shingle >> np.uint64(bits - 8)))
    row, shingle = row[order], shingle[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (shingle[1:] != shingle[:-1])
    row, shingle = row[new], shingle[new]
    size = np.bincount(row, minlength=rows)
    sums = np.concatenate([[0], np.cumsum(mix(shingle))]).astype(np.uint64)
    ends = np.cumsum(size)
    return row, shingle, mix(sums[ends] - sums[ends - size] + size.astype(np.uint64)), size


def document_sets(docs: DataFrame) -> DataFrame:
    """``doc_id, set_key, n_shingles``: equal sets have equal keys."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, data, offsets in text_pieces(batch.column("text")):
                _, _, key, size = shingle_sets(data, offsets)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(begin, len(size)), pa.array(key.view(np.int64)), pa.array(size)], ["doc_id", "set_key", "n_shingles"])

    return docs.mapInArrow(measure, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {SETS}")


def split_by(part: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """(part, column bytes...) for each part that occurs; rows keep their order."""
    order = np.argsort(part, kind="stable")
    part = part[order]
    columns = tuple(c[order] for c in columns)
    cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
    for a, b in zip(cuts[:-1], cuts[1:]):
        yield int(part[a]), *(c[a:b].tobytes() for c in columns)


def joined(rows: pa.Table, name: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(rows[name].to_pylist()), dtype=kind)


def widened(data: np.ndarray) -> np.ndarray:
    """Shingles from seven bytes each."""
    out = np.zeros((len(data) // 7, 8), np.uint8)
    out[:, :7] = data.reshape(-1, 7)
    return out.view(np.uint64).ravel()


def repeated_shingles(docs: DataFrame, buckets: int) -> DataFrame:
    """Shingles that occur in two or more different sets, with the number of sets, gathered by set key."""

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_pieces(batch.column("text")):
                row, shingle, key, size = shingle_sets(data, offsets)
                once = np.zeros(len(key), dtype=bool)
                once[np.unique(key, return_index=True)[1]] = True
                row, shingle = row[once[row]], shingle[once[row]]
                found = list(split_by((shingle % np.uint64(buckets)).astype(np.int32), key[row], size[row].astype(np.int32), shingle.view(np.uint8).reshape(-1, 8)[:, :7]))
                yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.int32()), *(pa.array([f[k] for f in found], pa.binary()) for k in (1, 2, 3))], ["bucket", "keys", "sizes", "shingles"])

    def count(rows: pa.Table) -> pa.Table:
        key, size, shingle = joined(rows, "keys", "u8"), joined(rows, "sizes", "i4"), widened(joined(rows, "shingles", "u1"))
        order = np.lexsort((key, shingle))
        key, size, shingle = key[order], size[order], shingle[order]
        new = np.ones(len(key), dtype=bool)
        new[1:] = (key[1:] != key[:-1]) | (shingle[1:] != shingle[:-1])
        key, size, shingle = key[new], size[new], shingle[new]
        begins = np.flatnonzero(np.diff(shingle, prepend=~shingle[:1]))
        sets = np.repeat(np.diff(begins, append=len(shingle)), np.diff(begins, append=len(shingle)))
        many = sets > 1
        found = list(split_by((key[many] % np.uint64(buckets)).astype(np.int32), key[many], size[many], shingle[many], sets[many].astype(np.int32)))
        return pa.table({"part": pa.array([f[0] for f in found], pa.int32())} | {n: pa.array([f[k + 1] for f in found], pa.binary()) for k, n in enumerate(("keys", "sizes", "shingles", "counts"))})

    return docs.mapInArrow(scatter, MEETINGS).groupBy("bucket").applyInArrow(count, REPEATED)


def least_overlap(n: int) -> int:
    """The fewest shingles that a set of ``n`` shares with any similar one."""
    return -(-PERCENT * n // 100)


def signatures(shingle: np.ndarray, sets: np.ndarray, n: int) -> np.ndarray:
    """Signatures of a set of ``n`` shingles, given those that occur elsewhere, from rare to frequent.

    ``n - least_overlap(n) + 1`` shingles can't all be missing from a similar
    set. A rare shingle counts as one. Frequent ones are dealt into classes
    and meet in pairs, so a class counts as one less than it holds. Classes
    depend on the size band of the smaller of two sets; a set has signatures
    for each band that this may be. Short sets use single shingles only.
    """
    need = n - least_overlap(n) + 1 - (n - len(shingle))
    if need <= 0:
        return np.zeros(0, np.uint64)
    found = []
    if n * PERCENT < SHORT * 100:
        found.append(mix(shingle[:need]))
    for band in {least_overlap(n).bit_length(), n.bit_length()} if n >= SHORT else ():
        if 1 << band <= SHORT:
            continue
        kind = shingle % np.uint64((1 << band) // 8)
        frequent = sets > FREQUENT
        first = np.zeros(len(shingle), dtype=bool)
        at = np.flatnonzero(frequent)
        first[at[np.unique(kind[at], return_index=True)[1]]] = True
        end = int(np.searchsorted(np.cumsum(~first), need)) + 1
        found.append(mix(shingle[:end][~frequent[:end]]))
        at = at[at < end]
        at = at[np.argsort(kind[at], kind="stable")]
        for gap in range(1, len(at)):
            same = kind[at[gap:]] == kind[at[:-gap]]
            if not same.any():
                break
            low, high = np.sort([shingle[at[:-gap][same]], shingle[at[gap:][same]]], axis=0)
            found.append(mix(low + mix(high) + np.uint64(band)))
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint64)


def parities(shingle: np.ndarray) -> np.ndarray:
    """A bit for each class of shingles: whether the set has an odd number of them.

    A bit that differs between two sets stands for at least one shingle that only one of them has.
    """
    odd = np.bincount((shingle >> np.uint64(40)).astype(np.int64) % SKETCH_BITS, minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def members(repeated: DataFrame) -> DataFrame:
    """Sets that may have a similar one: their repeated shingles, signatures and a sketch of these.

    A set is more ``typical`` the more other sets have its shingles, on average.
    """

    def sign(rows: pa.Table) -> pa.Table:
        key, size = joined(rows, "keys", "u8"), joined(rows, "sizes", "i4")
        shingle, sets = joined(rows, "shingles", "u8"), joined(rows, "counts", "i4")
        order = np.lexsort((shingle, sets, key))
        key, size, shingle, sets = key[order], size[order], shingle[order], sets[order]
        cuts = np.flatnonzero(np.diff(key, prepend=~key[:1], append=~key[-1:]))
        out = []
        for a, b in zip(cuts[:-1], cuts[1:]):
            n = int(size[a])
            if len(signed := signatures(shingle[a:b], sets[a:b], n)):
                out.append((int(key[a].view(np.int64)), n, shingle[a:b].view(np.int64), signed.view(np.int64), parities(shingle[a:b]), sets[a:b].sum() / n))
        kinds = (pa.int64(), pa.int64(), *[pa.list_(pa.int64())] * 3, pa.float64())
        return pa.table({name: pa.array([x[k] for x in out], kind) for k, (name, kind) in enumerate(zip(("set_key", "n_shingles", "shingles", "signatures", "sketch", "typical"), kinds))})

    return repeated.groupBy("part").applyInArrow(sign, MEMBERS)


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` of set keys that are similar."""
    side = lambda k: sets.select(F.col("set_key").alias(k), F.col("n_shingles").alias(f"n_{k}"), F.col("shingles").alias(f"s_{k}"))
    common = F.size(F.array_intersect("s_a", "s_b"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    return both.where(100 * common >= PERCENT * (F.col("n_a") + F.col("n_b") - common)).select("a", "b")


def open_signatures(signed: DataFrame, roots: DataFrame) -> DataFrame:
    """The signatures under which sets of different groups still meet."""
    grouped = signed.drop("root").join(roots, signed["set_key"] == roots["node"], "left").select("signature", "set_key", F.coalesce("root", "set_key").alias("root"))
    open_ = grouped.groupBy("signature").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high").select("signature")
    return stored(grouped.join(open_, "signature"), "open-signatures")


def may_be_similar(a: str, b: str) -> Column:
    """Whether sizes and sketches of two sets, given as structs, leave room for similarity.

    Similar sets differ in at most (100 - PERCENT) / (100 + PERCENT) of their summed sizes. They do differ in what
    only one document has, and in at least one shingle for each bit of the sketches that isn't equal.
    """
    col = lambda side, name: F.col(f"{side}.{name}")
    apart = sum((F.bit_count(col(a, "sketch")[k].bitwiseXOR(col(b, "sketch")[k])) for k in range(SKETCH_BITS // 64)), col(a, "own") + col(b, "own"))
    low, high = F.least(col(a, "n_shingles"), col(b, "n_shingles")), F.greatest(col(a, "n_shingles"), col(b, "n_shingles"))
    return (100 * low >= PERCENT * high) & ((100 + PERCENT) * apart <= (100 - PERCENT) * (low + high))


def similar_sets(sets: DataFrame) -> DataFrame:
    """``node, root`` of the components of similar sets.

    Most near copies are closer to the text they were made from than to each
    other, and that text has the commonest shingles of all. So each set is
    first compared with the most typical one it meets, which joins groups of
    copies, however large, without forming their pairs. Further rounds let
    sets of different groups point to others, drawn anew, until a round finds
    little. Sets of groups that still meet are then compared one by one;
    sketches rule out the near misses where they meet.
    """
    facts = sets.select("set_key", F.struct("n_shingles", (F.col("n_shingles") - F.size("shingles")).alias("own"), "sketch").alias("facts"), "typical")
    side = lambda k: facts.select(F.col("set_key").alias(k), F.col("facts").alias(f"facts_{k}"))
    signed = sets.select("set_key", F.explode("signatures").alias("signature"))
    links = sets.sparkSession.createDataFrame([], "a long, b long")
    roots = sets.sparkSession.createDataFrame([], "node long, root long")
    worthwhile = sets.count() / ROUND_SHARE
    turn = 0
    while True:
        signed = open_signatures(signed, roots)
        order = F.xxhash64("set_key", F.lit(turn)) if turn else F.col("typical")
        first = signed.join(facts.select("set_key", order.alias("order")), "set_key").groupBy("signature").agg(F.max(F.struct("order", "set_key", "root")).alias("first"))
        met = signed.join(first, "signature").where("root != first.root").groupBy(F.col("set_key").alias("a"), F.col("first.set_key").alias("b")).agg(F.max("first.order").alias("order"))
        near = met.join(side("a"), "a").join(side("b"), "b").where(may_be_similar("facts_a", "facts_b"))
        found = stored(verified(near.groupBy("a").agg(F.max_by("b", F.struct("order", "b")).alias("b")), sets), "links")
        links, turn = links.unionByName(found), turn + 1
        if found.count() <= worthwhile:
            break
        roots = components(links)
    near = signed.join(facts, "set_key")
    fits = (F.col("a.root") < F.col("b.root")) & may_be_similar("a.facts", "b.facts")
    rest = near.alias("a").join(near.alias("b"), (F.col("a.signature") == F.col("b.signature")) & fits).select(F.col("a.set_key").alias("a"), F.col("b.set_key").alias("b")).distinct()
    return components(links.unionByName(verified(rest, sets)))


def similar_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for ``docs (doc_id, text)``; the component is its smallest ``doc_id``.

    Words are runs without white space, A-Z folded. A document of one to four
    words has its whole sequence as one shingle; one without words (or with
    null text) has none and stands alone. Equal texts are always linked.
    Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    documents = stored(document_sets(docs), "document-sets")
    total = documents.agg(F.sum("n_shingles")).first()[0] or 0
    sets = stored(members(repeated_shingles(docs, max(1, -(-total // BUCKET_SHINGLES)))), "shingle-sets")
    roots = similar_sets(sets)
    grouped = documents.join(roots, documents["set_key"] == roots["node"], "left").select("doc_id", "n_shingles", F.coalesce("root", "set_key").alias("root"))
    least = grouped.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return grouped.join(least, "root", "left").select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("least", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"))
