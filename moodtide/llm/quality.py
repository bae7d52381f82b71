"""Quality rules whose limits follow from the texts of each language and source.

What is normal differs between languages and sources, so no limit is fixed.
Each measure is summarised in a quantile sketch per language and source. The
sketches merge into those of the language and of everything, which steady the
limits of small groups. Documents are then joined with their group's limits.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.llm.components import stored
from moodtide.llm.hashing import BYTE_VALUES, CASED_WORDS, Prefix, mix, text_pieces, windows, words

SYMBOLS = b"#*$%&|<>"
WINDOW = 3
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


class Rule(NamedTuple):
    """A measure, whether small values are suspicious too, and the least spread that counts as normal."""

    measure: str
    two_sided: bool
    least_spread: float


RULES = {
    "word_length": Rule("word_chars / n_words", True, 0.5),
    "symbol_share": Rule("n_symbols / n_words", False, 0.03),
    "repeated_lines": Rule("n_dup_lines / n_lines", False, 0.15),
    "repeated_words": Rule("n_repeat_words / n_words", False, 0.1),
}


def _groups(row: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every entry, which group of equal (row, key) it belongs to; and the size of each group."""
    _, group, size = np.unique(key ^ mix(row + 1), return_inverse=True, return_counts=True)
    return group, size


def measure_piece(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """``MEASURES`` of each text of a piece."""
    rows = len(offsets) - 1
    w = words(data, offsets, CASED_WORDS)
    total = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
    characters = CASED_WORDS.inside[data] & (data & 0xC0 != 0x80)
    symbols = np.isin(data, np.frombuffer(SYMBOLS, dtype=np.uint8))

    row, start, key = windows(w, WINDOW, short=False)
    group, size = _groups(row, key)
    repeated = np.zeros(len(w.key) + 1, dtype=np.int64)
    again = start[size[group] > 1]
    np.add.at(repeated, again, 1)
    np.add.at(repeated, again + WINDOW, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(repeated[:-1]) > 0)])

    cut = np.unique(np.concatenate([offsets, np.flatnonzero(data == 10) + 1]))
    begin, end = cut[:-1], cut[1:]
    end = end - (data[end - 1] == 10)
    worded = np.searchsorted(w.start, end) > np.searchsorted(w.start, begin)
    begin, end = begin[worded], end[worded]
    line_row = np.searchsorted(offsets, begin, side="right") - 1
    n_lines = np.bincount(line_row, minlength=rows)
    line_key = Prefix(BYTE_VALUES[data]).hash(begin, end)
    first = np.unique(line_key ^ mix(line_row + 1), return_index=True)[1]
    n_different = np.bincount(line_row[first], minlength=rows)
    return [np.diff(w.first), total(characters), total(symbols), n_lines, n_lines - n_different, np.diff(covered[w.first])]


def measure_quality(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source`` and ``MEASURES`` of each document. A null text has no words."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, data, offsets in text_pieces(batch.column("text")):
                kept = [batch.column(c).slice(begin, len(offsets) - 1) for c in ("doc_id", "lang", "source")]
                measures = [pa.array(m.astype(np.int64)) for m in measure_piece(data, offsets)]
                yield pa.RecordBatch.from_arrays(kept + measures, ["doc_id", "lang", "source", *MEASURES])

    docs = docs.select("doc_id", "lang", "source", "text")
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in docs.schema[:3])
    return docs.mapInArrow(measure, f"{kept}, " + ", ".join(f"{m} long" for m in MEASURES))


def group_limits(measured: DataFrame, rules: Mapping[str, Rule], reach: float, prior: int) -> DataFrame:
    """``lang, source`` and, for each rule, ``<rule>_low`` and ``<rule>_high``.

    A limit lies ``reach`` times the distance of the quartiles beyond them.
    Quartiles of a group are averaged with those of its language, which count
    as ``prior`` documents, and these with the quartiles of everything.
    """
    sketches = measured.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(F.expr(r.measure).cast("double")).alias(name) for name, r in rules.items()]
    )
    merged = [F.kll_merge_agg_double(name).alias(name) for name in rules]
    quartile = lambda name, q: F.kll_sketch_get_quantile_double(name, F.lit(q))
    quartiles = lambda level: [quartile(name, q).alias(f"{level}_{name}_{int(100 * q)}") for name in rules for q in (0.25, 0.75)]

    sketches = stored(sketches, "quality-sketches")
    languages = sketches.groupBy("lang").agg(F.sum("n").alias("lang_n"), *merged).select("lang", "lang_n", *quartiles("lang"))
    overall = sketches.agg(F.sum("n").alias("all_n"), *merged).where("all_n > 0").select(*quartiles("all")).first()
    if overall is None:
        return sketches.select("lang", "source", *[F.lit(None).cast("double").alias(f"{name}_{end}") for name in rules for end in ("low", "high")])
    groups = sketches.select("lang", "source", "n", *quartiles("own")).alias("g").join(languages.alias("l"), F.expr("g.lang <=> l.lang")).drop(F.col("l.lang"))

    def steadied(name: str, q: int) -> Column:
        blend = lambda own, n, wider: (F.col(own) * F.col(n) + wider * prior) / (F.col(n) + prior)
        return blend(f"own_{name}_{q}", "n", blend(f"lang_{name}_{q}", "lang_n", F.lit(overall[f"all_{name}_{q}"])))

    limits = []
    for name, rule in rules.items():
        low, high = steadied(name, 25), steadied(name, 75)
        margin = reach * F.greatest(high - low, F.lit(rule.least_spread))
        limits += [(low - margin).alias(f"{name}_low"), (high + margin).alias(f"{name}_high")]
    return groups.select("lang", "source", *limits)


def judge_quality(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    base: str = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words",
    reach: float = 3.0,
    prior: int = 100,
) -> DataFrame:
    """Which of ``docs (doc_id, text, lang, source)`` to keep: ``MEASURES``, ``base_failed`` and ``kept``.

    A document that meets ``base`` goes. The others set the limits of their
    language and source (see ``group_limits``), and go if they break one;
    ``broken`` names the rules. Missing languages and sources are groups of
    their own. A null text has no words. Each row is judged by itself,
    repeated ids included. Other columns are ignored.
    """
    measured = stored(measure_quality(docs).withColumn("base_failed", F.expr(base)), "quality-measures")
    usual = measured.where("NOT base_failed AND n_words > 0")
    limits = group_limits(usual, rules, reach, prior).alias("l")
    joined = measured.alias("m").join(limits, F.expr("m.lang <=> l.lang AND m.source <=> l.source"), "left")
    outside = lambda name, value: (value > F.col(f"{name}_high")) | (F.lit(rules[name].two_sided) & (value < F.col(f"{name}_low")))
    broken = [F.when(F.col("n_words") > 0, F.when(outside(name, F.expr(r.measure)), F.lit(name))) for name, r in rules.items()]
    judged = joined.withColumn("broken", F.array_compact(F.array(*broken)))
    return judged.select("doc_id", *MEASURES, "base_failed", (~F.col("base_failed") & (F.size("broken") == 0)).alias("kept"), "broken")
