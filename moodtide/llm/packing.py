"""Pack tokenised documents into sequences of fixed length with the sum-of-squares rule.

Every piece goes where the sum of the squared numbers of open sequences per
remaining gap becomes smallest. That keeps gaps of many sizes open, so later
pieces find one that they fill. Pieces are placed from long to short, and of
equally good gaps the smallest is taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.llm.tokens import BatchTokenizer, crc, read_tokenizer

CAPACITY = 4096
GROUP_ROWS = 1 << 15

PIECES = "doc_id {id}, piece int, start long, length long, ids_crc32 long"


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset in it of each piece; sequences are numbered from 0."""
    sequence, offset = np.empty(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    full = int((lengths == capacity).sum())
    sequence[order[:full]] = np.arange(full)
    made = full
    count = np.zeros(capacity + 1, np.int64)  # open sequences per gap; those without a gap don't count
    open_: list[list[int]] = [[] for _ in range(capacity + 1)]
    for i in order[full:]:
        size = int(lengths[i])
        cost = np.where(count[size:] > 0, 1 + count[: capacity + 1 - size] - count[size:], np.iinfo(np.int64).max)
        cost[0] -= count[size] > 0  # a filled gap leaves no new one
        best = int(np.argmin(cost))
        if count[size + best] and cost[best] <= count[capacity - size] + 1:
            gap = size + best
            at = open_[gap].pop()
            count[gap] -= 1
        else:
            gap, at, made = capacity, made, made + 1
        sequence[i], offset[i] = at, capacity - gap
        if gap > size:
            count[gap - size] += 1
            open_[gap - size].append(at)
    return sequence, offset


def token_pieces(docs: DataFrame, capacity: int = CAPACITY, tokenizer: str | None = None, with_ids: bool = False) -> DataFrame:
    """Tokenise ``docs (doc_id, text)`` and cut documents longer than ``capacity`` into pieces.

    Each document ends with the end id, so an empty or null text has one token.
    ``with_ids`` adds the ids themselves as ``ids array<int>``.
    """
    model = read_tokenizer(tokenizer)
    docs = docs.select("doc_id", "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BatchTokenizer(model)
        for batch in batches:
            for rows, ids, offsets in encoder.batches(batch, "text"):
                n = np.diff(offsets)
                pieces = -(-n // capacity)
                row = np.repeat(np.arange(len(n)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(capacity, n[row] - start)
                begin = offsets[row] + start
                out = [rows.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length),
                       pa.array([crc(ids[b : b + k]) for b, k in zip(begin, length)], pa.int64())]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if with_ids:
                    out.append(pa.ListArray.from_arrays(pa.array(np.append(begin, len(ids)), pa.int32()), pa.array(ids.astype(np.int32))))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(out, names)

    schema = PIECES.format(id=docs.schema["doc_id"].dataType.simpleString()) + ", ids array<int>" * with_ids
    return docs.mapInArrow(cut, schema)


def pack(pieces: DataFrame, groups: int, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Pieces are dealt at random (by a hash) into ``groups``, and each group is
    packed on its own; tens of thousands of pieces leave only a few sequences
    of a group unfilled. All columns are kept.
    """
    columns = pieces.columns

    def place(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.select(columns).sort_by([(c, "ascending") for c in ("doc_id", "piece", "ids_crc32")])
        sequence, offset = sum_of_squares(rows["length"].to_numpy(), capacity)
        return rows.append_column("sequence_id", pa.array(sequence * groups + key[0].as_py())).append_column("offset", pa.array(offset))

    # With the checksum, documents without an id are dealt over all groups too.
    group = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return pieces.groupBy(group.alias("_group")).applyInArrow(place, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, tokenizer: str | None = None, with_ids: bool = False) -> DataFrame:
    """Tokenise and pack whole documents; one row per piece with its place.

    A null text counts as empty and takes one token; equal rows are packed
    each on their own; an empty table gives an empty result; columns other
    than ``doc_id`` and ``text`` are ignored.
    """
    groups = max(1, -(-docs.count() // GROUP_ROWS))
    return pack(token_pieces(docs, capacity, tokenizer, with_ids), groups, capacity)
