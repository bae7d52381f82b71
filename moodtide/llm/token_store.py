"""Token ids on disk as wavelet matrices: one compressed file per shard.

A shard keeps one bit-plane per id bit. With ranks over the planes it gives
any token, counts an id in any range and finds its occurrences without
unpacking the rest. A shard is a Parquet file of one row, so Spark writes,
commits and reads it on any file system.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodtide.llm.tokens import BatchTokenizer, crc, read_tokenizer

SHARD_TOKENS = 4 << 20

SHARD = "shard long, first_doc long, n_unnamed long, n_tokens long, doc_ids binary, doc_ends binary, planes array<binary>"


def bit_planes(ids: np.ndarray) -> list[bytes]:
    """The planes of a wavelet matrix, highest bit first.

    After each plane, the ids with a 0 come before those with a 1, else in their order.
    """
    planes = []
    for bit in range(max(1, int(ids.max(initial=0)).bit_length()) - 1, -1, -1):
        ones = (ids >> ids.dtype.type(bit)) & ids.dtype.type(1) == 1
        planes.append(np.packbits(ones, bitorder="little").tobytes())
        ids = np.concatenate([ids[~ones], ids[ones]])
    return planes


class WaveletMatrix:
    """Access, counts and occurrences over the planes of one shard."""

    BLOCK = 8  # bytes between two stored ranks

    def __init__(self, planes: list[bytes], n: int):
        self.n = n
        self.planes = [np.frombuffer(p, dtype=np.uint8) for p in planes]
        self._ranks: list[np.ndarray] | None = None

    @property
    def ranks(self) -> list[np.ndarray]:
        """Ones before each block of every plane."""
        if self._ranks is None:
            self._ranks = []
            for p in self.planes:
                ones = np.bitwise_count(np.append(p, np.zeros(-len(p) % self.BLOCK + self.BLOCK, np.uint8))).reshape(-1, self.BLOCK)
                self._ranks.append(np.concatenate([[0], np.cumsum(ones.sum(axis=1, dtype=np.int64))]))
        return self._ranks

    def _ones(self, level: int, at: np.ndarray) -> np.ndarray:
        """Ones before position ``at`` in a plane."""
        plane, byte = self.planes[level], at >> 3
        found = self.ranks[level][byte // self.BLOCK]
        for k in range(self.BLOCK):
            whole = byte // self.BLOCK * self.BLOCK + k
            found = found + np.where(whole < byte, np.bitwise_count(plane[np.minimum(whole, len(plane) - 1)]), 0)
        part = plane[np.minimum(byte, len(plane) - 1)] & ((1 << (at & 7)) - 1).astype(np.uint8)
        return found + np.where(at & 7 > 0, np.bitwise_count(part), 0)

    def _zeros(self, level: int) -> int:
        return self.n - int(self.ranks[level][-1])

    def access(self, at: np.ndarray) -> np.ndarray:
        """The ids at the given positions."""
        at, ids = np.asarray(at, np.int64), np.zeros(len(at), np.uint32)
        for level, plane in enumerate(self.planes):
            bit = (plane[at >> 3] >> (at & 7).astype(np.uint8)) & 1
            ones = self._ones(level, at)
            at = np.where(bit == 1, self._zeros(level) + ones, at - ones)
            ids = ids * np.uint32(2) + bit
        return ids

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        if token >> len(self.planes):
            return 0, 0
        at = np.array([start, end], np.int64)
        for level in range(len(self.planes)):
            ones = self._ones(level, at)
            at = self._zeros(level) + ones if token >> (len(self.planes) - 1 - level) & 1 else at - ones
        return int(at[0]), int(at[1])

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often ``token`` stands in positions ``start`` to ``end``."""
        low, high = self._range(token, start, self.n if end is None else end)
        return high - low

    def occurrences(self, token: int) -> np.ndarray:
        """All positions of ``token``, ascending: selects from the lowest plane up."""
        at = np.arange(*self._range(token, 0, self.n), dtype=np.int64)
        for level in range(len(self.planes) - 1, -1, -1):
            ones = np.unpackbits(self.planes[level], count=self.n, bitorder="little")
            if token >> (len(self.planes) - 1 - level) & 1:
                at = np.flatnonzero(ones)[at - self._zeros(level)]
            else:
                at = np.flatnonzero(ones == 0)[at]
        return at

    def decode(self) -> np.ndarray:
        """All ids in order."""
        ids = np.zeros(self.n, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for k, plane in enumerate(reversed(self.planes)):
            ones = np.unpackbits(plane, count=self.n, bitorder="little").view(bool)
            zeros = self.n - int(ones.sum())
            above = np.empty_like(ids)
            above[~ones] = ids[:zeros]
            above[ones] = ids[zeros:] | ids.dtype.type(1 << k)
            ids = above
        return ids


def write_token_store(docs: DataFrame, path: str, tokenizer: str | None = None, shard_tokens: int = SHARD_TOKENS) -> None:
    """Tokenise ``docs (doc_id, text)`` and write the ids in ascending ``doc_id`` order below ``path``.

    A shard ends with the document that brings it to ``shard_tokens``; documents are never cut.
    Those without a ``doc_id`` come first: ``n_unnamed`` of a shard, with 0 in their place.
    ``shard`` ascends in the order of the documents.
    """
    model = read_tokenizer(tokenizer)

    def shard(number: int, ids: list[np.ndarray], doc_ids: list[pa.Array], sizes: list[np.ndarray]) -> pa.RecordBatch:
        all_ids, docs = np.concatenate(ids), pa.concat_arrays(doc_ids)
        doc = docs.fill_null(0).to_numpy()
        narrow = all_ids.astype(np.uint16) if all_ids.max(initial=0) < 1 << 16 else all_ids
        row = {"shard": number, "first_doc": docs[0].as_py(), "n_unnamed": docs.null_count, "n_tokens": len(all_ids), "doc_ids": doc.astype("<i8").tobytes(),
               "doc_ends": np.cumsum(np.concatenate(sizes)).astype("<i8").tobytes(), "planes": bit_planes(narrow)}
        return pa.RecordBatch.from_pylist([row], pa.schema([*((c, pa.int64()) for c in ("shard", "first_doc", "n_unnamed", "n_tokens")), ("doc_ids", pa.binary()), ("doc_ends", pa.binary()), ("planes", pa.list_(pa.binary()))]))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BatchTokenizer(model)
        ids, doc_ids, sizes, held = [], [], [], 0
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for rows, found, offsets in encoder.batches(batch, "text"):
                doc, n, row = rows.column("doc_id"), np.diff(offsets), 0
                while row < len(n):
                    end = min(len(n), int(np.searchsorted(offsets, offsets[row] + shard_tokens - held, side="left")))
                    end = max(end, row + 1)
                    ids.append(found[offsets[row] : offsets[end]])
                    doc_ids.append(doc[row:end])
                    sizes.append(n[row:end])
                    held += int(offsets[end] - offsets[row])
                    row = end
                    if held >= shard_tokens:
                        yield shard(number, ids, doc_ids, sizes)
                        ids, doc_ids, sizes, held, number = [], [], [], 0, number + 1
        if held:
            yield shard(number, ids, doc_ids, sizes)

    # The text's hash spreads many documents with one id, or none, over tasks.
    order = F.col("doc_id"), F.xxhash64("text")
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(build, SHARD).write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path)


def read_token_store(store: DataFrame) -> DataFrame:
    """Per document of the store: ``doc_id, start, n_tokens, ids_crc32``, unpacked from the shards."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                ids = WaveletMatrix(row["planes"], row["n_tokens"]).decode().astype(np.uint32)
                ends = np.frombuffer(row["doc_ends"], "<i8")
                begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(row["doc_ids"], "<i8"), mask=np.arange(len(ends)) < row["n_unnamed"]), pa.array(np.full(len(ends), row["shard"])), pa.array(begins),
                     pa.array(ends - begins), pa.array([crc(ids[a:b]) for a, b in zip(begins, ends)], pa.int64())],
                    ["doc_id", "shard", "begin", "n_tokens", "ids_crc32"])

    docs = store.mapInArrow(unpack, "doc_id long, shard long, begin long, n_tokens long, ids_crc32 long")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = store.select("shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("base"))
    return docs.join(shards, "shard").select("doc_id", (F.col("base") + F.col("begin")).alias("start"), "n_tokens", "ids_crc32")
