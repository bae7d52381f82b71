"""Tell a text's language by compression.

Each language has a zstandard dictionary made of plain text in it. A text is
compressed with every dictionary, and the one that saves most names its
language. Long texts are compressed in parts, so that the dictionary counts
throughout and not just at the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_ROWS = 400
EXCERPT_CHARS = 1_000
EXCERPT_PARTS = 4
PART_BYTES = 4_096
LEVEL = 3
UNDETERMINED = "und"


def spread_excerpt(text: Column, chars: int) -> Column:
    """About ``chars`` letters of a text, taken evenly from its beginning to its end; a shorter text is kept whole."""
    size = max(1, chars // EXCERPT_PARTS)
    room = F.length(text) - size
    parts = [F.substr(text, (room * k / (EXCERPT_PARTS - 1)).cast("int") + 1, F.lit(size)) for k in range(EXCERPT_PARTS)]
    return F.when(F.length(text) <= chars, text).otherwise(F.concat_ws("\n", *parts))


def learn_languages(docs: DataFrame, rows: int = SAMPLE_ROWS, excerpt: int = EXCERPT_CHARS) -> dict[str, bytes]:
    """A dictionary per language from ``docs (doc_id, text, lang)``.

    At most ``rows`` documents of each language are read, chosen by a hash of
    their id, and ``excerpt`` letters from all parts of each are kept. Rows
    without text or language teach nothing.
    """
    known = docs.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.select("doc_id", "lang").withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= rows).select("doc_id")
    sample = known.join(F.broadcast(chosen.distinct()), "doc_id").select("doc_id", "lang", spread_excerpt(F.lower("text"), excerpt).alias("text"))
    parts: dict[str, list[str]] = {}
    for r in sorted(sample.collect(), key=lambda r: (r.doc_id, r.text)):
        parts.setdefault(r.lang, []).append(r.text)
    return {lang: "\n".join(texts).encode() for lang, texts in sorted(parts.items())}


def identify(docs: DataFrame, languages: dict[str, bytes], least_score: float = 0.0, level: int = LEVEL) -> DataFrame:
    """``doc_id, lang_pred, score`` for ``docs (doc_id, text)``.

    ``score`` compares the best dictionary with the others: near 1 when it
    saves several bytes more than the next, 1/n when all n save the same; at
    equal sizes the first language by name is taken. A score below
    ``least_score``, a null text and a text without letters give ``und``.
    Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    names = list(languages)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        coders = []
        for content in languages.values():
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=level)
            coders.append(zstandard.ZstdCompressor(dict_data=known, write_content_size=False, write_dict_id=False))
        for batch in batches:
            texts = batch.column("text")
            letters = pc.match_substring_regex(texts, r"\pL").fill_null(False).to_numpy(zero_copy_only=False)
            lower = pc.utf8_lower(texts)
            sizes = np.zeros((len(texts), len(coders)))
            for i in np.flatnonzero(letters):
                data = lower[i].as_buffer()
                parts = [data[k : k + PART_BYTES] for k in range(0, len(data), PART_BYTES)]
                for j, coder in enumerate(coders):
                    sizes[i, j] = sum(len(coder.compress(part)) for part in parts)
            if names:
                best = sizes.argmin(axis=1)
                score = 1 / np.exp2(sizes.min(axis=1, keepdims=True) - sizes).sum(axis=1)
            else:
                best, score = np.zeros(len(texts), int), np.zeros(len(texts))
            sure = letters & (score >= least_score) & bool(names)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([names[b] if ok else UNDETERMINED for b, ok in zip(best, sure)], pa.string()), pa.array(np.where(letters, score, 0.0))],
                ["doc_id", "lang_pred", "score"])

    return docs.mapInArrow(classify, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
