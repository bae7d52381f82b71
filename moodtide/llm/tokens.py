"""Token ids of many texts at once.

A tokenizer that drops white space and looks at one word at a time gives each
word the same ids wherever it stands. So the distinct words of a batch are
encoded once, and the ids of the texts are gathered from them.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

END_ID = 1
BATCH_BYTES = 24 << 20

# Words of Latin-1 letters, perhaps with closing punctuation: two parts, which are encoded apart.
PLAIN_WORD = r"^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,;:!?|&*%$#]*$"
CLOSING = ".,;:!?|&*%$#"


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer's JSON, to be sent to executors; by default the lower-casing one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def gather(flat: np.ndarray, offsets: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenated lists ``index`` of a list array, and their lengths."""
    lengths = np.diff(offsets)[index]
    ends = np.cumsum(lengths)
    return flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(offsets[index] - ends + lengths, lengths)], lengths


class BatchTokenizer:
    """Encodes Arrow string arrays with a tokenizer that lower-cases and drops white space.

    Each batch's first text is also encoded as a whole; a tokenizer that
    doesn't treat words apart is refused.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.whole = Tokenizer.from_str(tokenizer_json)
        self.letters = Tokenizer.from_str(tokenizer_json)
        self.letters.normalizer = None
        self.letters.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.Split(" ", "removed"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        vocabulary, suffix = self.whole.get_vocab(), self.whole.model.end_of_word_suffix
        if not suffix:
            raise ValueError("the tokenizer doesn't mark the ends of words")
        self.last = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def _encode_whole(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [e.ids for e in self.whole.encode_batch_fast(words, add_special_tokens=False)]
        return np.array([i for x in ids for i in x], dtype=np.uint32), np.array([len(x) for x in ids], dtype=np.int64)

    def _encode_letters(self, words: list[str], at_once: int = 200) -> tuple[np.ndarray, np.ndarray]:
        """Lower-case words of letters only: no normalising or splitting is left to do."""
        lines = [" ".join(words[i : i + at_once]) for i in range(0, len(words), at_once)]
        parts = [np.array(e.ids, dtype=np.uint32) for e in self.letters.encode_batch_fast(lines, add_special_tokens=False)]
        ids = np.concatenate([np.zeros(0, np.uint32), *parts])
        return ids, np.diff(np.flatnonzero(self.last[ids]), prepend=-1)

    def _vocabulary(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words, as a flat array and offsets."""
        plain = pc.match_substring_regex(words, PLAIN_WORD)
        lower = pc.utf8_lower(words.filter(plain))
        core = pc.utf8_rtrim(lower, characters=CLOSING)
        rest = self._tails(lower, core)
        cores, rests = core.dictionary_encode(), rest.dictionary_encode()
        others = words.filter(pc.invert(plain))
        parts = [
            self._encode_letters(cores.dictionary.to_pylist()),
            self._encode_whole(rests.dictionary.to_pylist()),
            self._encode_whole(others.to_pylist()),
        ]
        flat = np.concatenate([p[0] for p in parts])
        offsets = np.concatenate([[0], np.cumsum(np.concatenate([p[1] for p in parts]))]).astype(np.int64)
        # Each word is a first and a second part; the second of other words is the empty list at the end.
        offsets = np.append(offsets, offsets[-1])
        first, second = np.empty(len(words), np.int64), np.full(len(words), len(offsets) - 2)
        mask = plain.to_numpy(zero_copy_only=False)
        first[mask] = cores.indices.to_numpy()
        second[mask] = rests.indices.to_numpy() + len(cores.dictionary)
        first[~mask] = np.arange(len(others)) + len(cores.dictionary) + len(rests.dictionary)
        ids, lengths = gather(flat, offsets, np.stack([first, second], axis=1).ravel())
        return ids, np.concatenate([[0], np.cumsum(lengths.reshape(-1, 2).sum(axis=1))])

    @staticmethod
    def _tails(lower: pa.Array, core: pa.Array) -> pa.Array:
        """What closes each word: it is ASCII, so lengths in letters say where it begins."""
        n = pc.subtract(pc.utf8_length(lower), pc.utf8_length(core)).to_numpy()
        return pa.array([w[-k:] if k else "" for w, k in zip(lower.to_pylist(), n)], pa.string())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts with the end id after each, offsets). A null text counts as empty."""
        texts = texts.cast(pa.large_string()).fill_null("")
        lists = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        words = lists.flatten().dictionary_encode()
        flat, offsets = self._vocabulary(words.dictionary.cast(pa.string()))
        ids, lengths = gather(flat, offsets, words.indices.to_numpy())
        ends = np.concatenate([[0], np.cumsum(lengths)])[lists.offsets.to_numpy() - lists.offsets[0].as_py()]
        if len(texts) and ids[: ends[1]].tolist() != self.whole.encode(texts[0].as_py(), add_special_tokens=False).ids:
            raise ValueError("the tokenizer doesn't encode each word on its own")
        return np.insert(ids, ends[1:], END_ID), ends + np.arange(len(ends))

    def batches(self, batch: pa.RecordBatch, text: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """(rows, ids, offsets) of runs of rows of bounded size."""
        for rows in row_runs(batch, text, BATCH_BYTES):
            yield rows, *self.encode(rows.column(text))


def row_runs(batch: pa.RecordBatch, text: str, limit: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``limit`` bytes; a row is never cut."""
    sizes = np.cumsum(pc.binary_length(batch.column(text)).fill_null(0).to_numpy().astype(np.int64))
    row = 0
    while row < batch.num_rows:
        end = max(row + 1, int(np.searchsorted(sizes, (sizes[row - 1] if row else 0) + limit, side="right")))
        yield batch.slice(row, end - row)
        row = end


def crc(ids: np.ndarray) -> int:
    """Unsigned CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4", copy=False).tobytes())
