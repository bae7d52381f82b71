"""What each filter of a chain removes, on its own and in every order of the filters.

A byte transducer reads the texts once. Its tables say what each byte does in
each state, so one pass counts words, capitals, code points and symbols, and
finds the words, which go into a hash table that compares their bytes. Spark
then counts documents by the set of filters they fail; the answer for every
order of the filters follows from these few counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodtide.llm.hashing import BYTE_VALUES, PIECE_BYTES, Prefix, mix

TEXT_END = 0xFF  # stands in no UTF-8 text

# Kinds of bytes, and the two states: between words and within one.
SPACE, OTHER, CAPITAL, SYMBOL, FOLLOWING, END = range(6)
OUTSIDE, INSIDE = 0, 1

# What the transducer reports for a byte.
WORD_BEGINS, WORD_ENDS, IS_CAPITAL, IS_SYMBOL, IS_CHARACTER = 1, 2, 4, 8, 16

MEASURES = "n_words long, n_distinct long, n_capitals long, n_characters long, n_symbols long, text_key binary"


def transducer(symbols: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The kind of each byte, the state after each kind, and the report for each state and kind."""
    kind = np.full(256, OTHER, dtype=np.uint8)
    kind[0x80:0xC0] = FOLLOWING
    kind[65:91] = CAPITAL
    kind[list(symbols)] = SYMBOL
    kind[[0x20, *range(0x09, 0x0E)]] = SPACE
    kind[TEXT_END] = END
    after = np.array([OUTSIDE if k in (SPACE, END) else INSIDE for k in range(6)], dtype=np.uint8)
    report = np.zeros((2, 6), dtype=np.uint8)
    report[:, [SPACE, OTHER, CAPITAL, SYMBOL]] |= IS_CHARACTER
    report[:, CAPITAL] |= IS_CAPITAL
    report[:, SYMBOL] |= IS_SYMBOL
    report[OUTSIDE, after == INSIDE] |= WORD_BEGINS
    report[INSIDE, after == OUTSIDE] |= WORD_ENDS
    return kind, after, report


def distinct_words(data: np.ndarray, start: np.ndarray, end: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """How many different words each row has.

    All words are put into one hash table at once. Of those that meet at a
    free slot, one takes it. The others compare their bytes with it: equal
    words of its row are done, the rest go on to the next slot. Equal words
    have equal slots, so they can't miss each other.
    """
    text = data.tobytes()
    head = np.ndarray(len(data), dtype="<u8", buffer=text + bytes(8), strides=(1,))
    length = end - start
    first_bytes = head[start] & (np.uint64(2**64 - 1) >> (np.uint64(8) * (8 - np.minimum(length, 8)).astype(np.uint64)))
    mask = (1 << max(4, (2 * len(start)).bit_length())) - 1
    slot = ((Prefix(BYTE_VALUES[data]).hash(start, end) ^ mix(row)) & np.uint64(mask)).astype(np.int64)
    owner = np.full(mask + 1, -1)
    found = np.zeros(rows, dtype=np.int64)
    left = np.arange(len(start))
    while len(left):
        at = slot[left]
        free = owner[at] < 0
        owner[at[free]] = left[free]
        met = owner[at]
        new = met == left
        found += np.bincount(row[left[new]], minlength=rows)
        same = (row[met] == row[left]) & (length[met] == length[left]) & (first_bytes[met] == first_bytes[left])
        for k in np.flatnonzero(same & ~new & (length[left] > 8)):
            a, b, n = start[met[k]], start[left[k]], length[left[k]]
            same[k] = text[a : a + n] == text[b : b + n]
        left = left[~same]
        slot[left] = (slot[left] + 1) & mask
    return found


def text_groups(texts: list[bytes]) -> Iterator[list[bytes]]:
    """Runs of whole texts of about ``PIECE_BYTES``."""
    group, held = [], 0
    for text in texts:
        group.append(text)
        held += len(text)
        if held >= PIECE_BYTES:
            yield group
            group, held = [], 0
    if group:
        yield group


def measure_texts(docs: DataFrame, symbols: str = "#$%&*|") -> DataFrame:
    """``doc_id``, ``source`` and the measures of each text; null counts as empty.

    Words are runs of anything but ASCII white space, capitals are A-Z.
    ``symbols`` must be ASCII. Equal texts have equal ``text_key``.
    """
    kind, after, report = transducer(symbols.encode("ascii"))

    def measure(texts: list[bytes]) -> list[pa.Array]:
        ends = np.cumsum([len(t) + 1 for t in texts])
        begins = np.concatenate([[0], ends[:-1]])
        data = np.frombuffer(b"".join(t + bytes([TEXT_END]) for t in texts), dtype=np.uint8)
        kinds = kind[data]
        state = np.zeros(len(data), dtype=np.uint8)
        state[1:] = after[kinds[:-1]]
        told = report[state, kinds]
        count = lambda what: np.add.reduceat((told & what) > 0, begins, dtype=np.int64)
        n_words = count(WORD_BEGINS)
        row = np.repeat(np.arange(len(texts)), n_words)
        distinct = distinct_words(data, np.flatnonzero(told & WORD_BEGINS), np.flatnonzero(told & WORD_ENDS), row, len(texts))
        keys = pa.array([hashlib.blake2b(t, digest_size=16).digest() for t in texts], pa.binary())
        return [*map(pa.array, (n_words, distinct, count(IS_CAPITAL), count(IS_CHARACTER), count(IS_SYMBOL))), keys]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begin = 0
            for texts in text_groups(batch.column("text").fill_null(b"").to_pylist()):
                columns = [batch.column(c).slice(begin, len(texts)) for c in ("doc_id", "source")]
                yield pa.RecordBatch.from_arrays(columns + measure(texts), ["doc_id", "source", *(c.split()[0] for c in MEASURES.split(", "))])
                begin += len(texts)

    schema = docs.select("doc_id", "source").schema
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)
    return docs.select("doc_id", "source", F.col("text").cast("binary").alias("text")).mapInArrow(run, f"{kept}, {MEASURES}")


# When a document fails a filter. Exact repeats are the last filter of every audit.
FILTERS: dict[str, Column | str] = {
    "A": "n_words < 50",
    "B": "100 * n_distinct < 65 * n_words",
    "C": "100 * n_capitals > 5 * n_characters",
    "D": "n_symbols > 0",
}
REPEATS = "E"


def failure_counts(docs: DataFrame, labels: DataFrame, filters: Mapping[str, str]) -> DataFrame:
    """``part, failed, good, toxic, n``: documents by the filters they fail, one bit each, in the order of ``filters``.

    The bit after the last of ``filters`` marks repeats of a text that a smaller ``doc_id`` has.
    """
    bits = [F.when(F.expr(fails), F.lit(1 << k)).otherwise(F.lit(0)) for k, fails in enumerate(filters.values())]
    rated = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    group = ["text_key", "part", "failed", "good", "toxic"]
    judged = (
        measure_texts(docs)
        .select("doc_id", F.coalesce("source", F.lit("")).alias("part"), "text_key", sum(bits, F.lit(0)).alias("failed"))
        .join(rated, "doc_id", "left")
        .select("doc_id", "text_key", "part", "failed", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"))
    )
    # Copies are added up before they meet, so a text with very many of them is a few rows by then.
    ids = judged.groupBy("doc_id", *group).agg(F.count(F.lit(1)).alias("n"))
    copies = ids.groupBy(*group).agg(F.sum("n").alias("n"), F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "n")).alias("first"))
    place = F.struct("first.unnamed", "first.doc_id")
    smallest = F.min(place).over(Window.partitionBy("text_key"))
    originals = F.when(place.eqNullSafe(smallest), F.col("first.n")).otherwise(F.lit(0))
    split = copies.withColumn("originals", originals).select(
        "part", "good", "toxic",
        F.inline(F.array(
            F.struct("failed", F.col("originals").alias("n")),
            F.struct((F.col("failed") + F.lit(1 << len(filters))).alias("failed"), (F.col("n") - F.col("originals")).alias("n")),
        )),
    )
    return split.where("n > 0").groupBy("part", "failed", "good", "toxic").agg(F.sum("n").alias("n"))


def audit_filters(docs: DataFrame, labels: DataFrame, filters: Mapping[str, str] = FILTERS) -> DataFrame:
    """How ``filters`` and the removal of exact repeats act on ``docs (doc_id, text, source)`` in each order.

    ``filters`` maps a letter to the condition on the measures (see
    ``measure_texts``) under which a document fails. Returns, for each part
    (``source``; null counts as empty), order and step, how many documents
    the step keeps and removes, how many failing ones were removed earlier
    (``redundant``), how many fail this filter only, how many removed ones
    ``labels (doc_id, quality, toxic)`` call good or toxic, and ``shapley``:
    what the filter removes, summed over all orders.

    A null text is empty. A repeat is a text that a document with a smaller
    ``doc_id`` has too. Documents without an id come last and don't repeat each
    other; nor do rows with equal ids. Several labels of one id count as good
    or toxic if one of them is. Without documents there are no rows. Other
    columns are ignored.
    """
    letters = [*filters, REPEATS]
    bit = {f: 1 << k for k, f in enumerate(letters)}
    orders = factorial(len(letters))
    steps = [(("".join(order)), k + 1, bit[f], sum(bit[g] for g in order[:k])) for order in permutations(letters) for k, f in enumerate(order)]
    cases = sorted({(f, before) for _, _, f, before in steps})
    failed, tested, earlier = F.col("failed"), F.col("tested"), F.col("earlier")
    fails, gone = failed.bitwiseAND(tested) > 0, failed.bitwiseAND(earlier) > 0
    total = lambda condition, n=F.col("n"): F.sum(F.when(condition, n).otherwise(F.lit(0))).cast("long")
    counts = (
        failure_counts(docs, labels, filters)
        .withColumn("case", F.explode(F.array(*[F.struct(F.lit(f).alias("tested"), F.lit(b).alias("earlier")) for f, b in cases])))
        .select("*", "case.*")
        .groupBy("part", "tested", "earlier")
        .agg(
            total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"), total(fails & gone).alias("redundant"),
            total(failed == tested).alias("unique_fails"), total(fails & ~gone & F.col("good")).alias("good_lost"),
            total(fails & ~gone & F.col("toxic")).alias("toxic_lost"),
            # Of the filters that a document fails, each is the first in equally many orders.
            total(fails, F.expr(f"n * {orders} div greatest(bit_count(failed), 1)")).alias("shapley"),
        )
    )
    places = docs.sparkSession.createDataFrame(steps, "filter_order string, step int, tested int, earlier int")
    return counts.join(F.broadcast(places), ["tested", "earlier"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )
