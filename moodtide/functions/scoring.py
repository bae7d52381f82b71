"""Lexicon scoring of post text, as Spark column expressions.

The score is a signed number in [-1, 1]; its sign picks the label. Rules:

1. Clean the text (non-ASCII runs to one space), lower-case it and split it
   left to right into tokens ``[a-z]+('[a-z]+)?`` or one of ``.!?,;``.
   Punctuation is a token so that modifiers do not reach across it.
2. A token that is a ``word`` term of the lexicon is a hit with weight w.
3. m is the weight of the token just before the hit when that token is an
   ``intensifier`` (a percentage such as 150), else 100; v = w * m, clamped
   to -10000..10000.
4. q is the token before the intensifier, or before the hit when there is
   none. When q is ``not``, ``no`` or ``never`` or ends in ``n't``, v is
   multiplied by -1, else by 2: negation flips and halves without division.
5. polarity = sum(v) / (20000 * hits), and 0 with no hits.

Integer sums keep the ``== 0`` test exact. Everything runs inside the JVM as
higher-order array functions. A lexicon of up to ``MAX_LEXICON_TERMS`` terms,
more than any language needs, is a hash table in the plan, for batch jobs and
streams alike; a larger one stays a table and batch jobs score against it with joins (see
:func:`moodtide.operators.scoring.score_text`), with the same rules.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.functions.text import ascii_sanitize

POSITIVE, NEUTRAL, NEGATIVE = "positive", "neutral", "negative"
LABELS: tuple[str, ...] = (POSITIVE, NEUTRAL, NEGATIVE)

TOKEN_PATTERN = r"[a-z]+(?:'[a-z]+)?|[.!?,;]"
NEGATORS: tuple[str, ...] = ("not", "no", "never")

# A lexicon of at most this many terms is pulled to the driver and embedded in
# the plan. A larger one is never collected: it is kept as a table and batch
# jobs score against it with joins.
MAX_LEXICON_TERMS = 100_000


@dataclass(frozen=True)
class Lexicon:
    """Word weights (-100..100) and intensifier percentages.

    Either embedded (``words`` and ``intensifiers`` hold the terms) or, when
    too large to embed, a ``table`` of ``(term, weight, kind)`` rows.
    """

    words: Mapping[str, int] = field(default_factory=dict)
    intensifiers: Mapping[str, int] = field(default_factory=dict)
    table: DataFrame | None = None

    @property
    def embedded(self) -> bool:
        return self.table is None

    @classmethod
    def from_table(cls, df: DataFrame, max_terms: int = MAX_LEXICON_TERMS) -> Lexicon:
        """Build from a ``(term, weight, kind)`` table, kind ``word``/``intensifier``.

        At most ``max_terms + 1`` rows reach the driver; a lexicon with more
        terms is returned as a table, never collected.
        """
        usable = df.select("term", "weight", "kind").where(
            F.col("term").isNotNull() & F.col("weight").isNotNull()
        )
        rows = usable.limit(max_terms + 1).collect()
        if len(rows) > max_terms:
            return cls(table=usable)
        words = {r.term: int(r.weight) for r in rows if r.kind == "word"}
        intens = {r.term: int(r.weight) for r in rows if r.kind == "intensifier"}
        return cls(words, intens)

    def terms(self, kind: str) -> DataFrame:
        """``term, weight`` rows of one kind of a table lexicon, one per term."""
        if self.table is None:
            raise ValueError("an embedded lexicon has no table")
        return (
            self.table.where(F.col("kind") == kind)
            .groupBy("term")
            .agg(F.max("weight").cast("int").alias("weight"))
        )


def _lookup(entries: Mapping[str, int]) -> Callable[[Column], Column]:
    """A function from a term to its number, or NULL, that takes the same time for any number of ``entries``.

    The entries are one constant in the plan: a hash table whose slots are small maps.
    """
    slots: list[dict[str, int]] = [{} for _ in range(max(1, len(entries)))]
    for term, n in entries.items():
        slots[crc32(term.encode()) % len(slots)][term] = int(n)
    table = F.from_json(F.lit(json.dumps(slots)), "array<map<string,int>>")
    return lambda term: F.try_element_at(F.get(table, F.crc32(term.cast("binary")) % len(slots)), term)


def tokens(text: Column) -> Column:
    """Tokens of post text after cleaning and lower-casing."""
    clean_text = ascii_sanitize(text)
    return F.regexp_extract_all(F.lower(clean_text), F.lit(TOKEN_PATTERN), F.lit(0))


def hit_value(w: Column, m: Column, prev: Column, prev2: Column) -> Column:
    """Signed value of one token (rules 3 and 4); NULL when it is not a hit.

    ``w`` is the token's word weight, ``m`` the intensifier percentage of the
    token before it, ``prev`` and ``prev2`` the two tokens before it.
    """
    q = F.when(m.isNotNull(), prev2).otherwise(prev)
    raw = w.cast("bigint") * F.coalesce(m, F.lit(100)).cast("bigint")
    v = F.greatest(F.lit(-10000).cast("bigint"), F.least(F.lit(10000).cast("bigint"), raw))
    negated = F.coalesce(q.isin(*NEGATORS) | q.endswith("n't"), F.lit(False))
    return F.when(w.isNotNull(), v * F.when(negated, -1).otherwise(2))


def polarity_from_sums(total: Column, hits: Column) -> Column:
    """Rule 5: ``sum(v) / (20000 * hits)``, and 0 with no hits."""
    return F.when(F.coalesce(hits, F.lit(0)) == 0, F.lit(0.0)).otherwise(
        total.cast("double") / (F.lit(20000.0) * hits.cast("double"))
    )


def polarity_of_tokens(toks: Column, lexicon: Lexicon) -> Column:
    """Polarity of a token array (see the module rules).

    ``toks`` must be a plain column reference: it is read inside the lambda
    for every token, so an expression here would be re-evaluated per token.
    Use :func:`moodtide.operators.scoring.score_text` on DataFrames.
    """
    if not lexicon.embedded:
        raise ValueError("a table lexicon is scored by joins: use score_text with a key")
    word, intensifier = _lookup(lexicon.words), _lookup(lexicon.intensifiers)

    def contribution(tok: Column, i: Column) -> Column:
        prev = F.get(toks, i - 1)
        return hit_value(word(tok), intensifier(prev), prev, F.get(toks, i - 2))

    def add(acc: Column, x: Column) -> Column:
        return F.when(x.isNull(), acc).otherwise(
            F.struct((acc["s"] + x).alias("s"), (acc["n"] + 1).alias("n"))
        )

    def finish(acc: Column) -> Column:
        return polarity_from_sums(acc["s"], acc["n"])

    start = F.struct(F.lit(0).cast("bigint").alias("s"), F.lit(0).cast("bigint").alias("n"))
    score = F.aggregate(F.transform(toks, contribution), start, add, finish)
    return F.when(toks.isNotNull(), score)


def sentiment_label(score: Column) -> Column:
    """``positive`` above 0, ``neutral`` at exactly 0, ``negative`` below.

    NULL and NaN scores give NULL (Spark orders NaN above every number, so
    NaN must be caught before the comparison).
    """
    return (
        F.when(score.isNull() | F.isnan(score), F.lit(None).cast("string"))
        .when(score > 0, F.lit(POSITIVE))
        .when(score == 0, F.lit(NEUTRAL))
        .otherwise(F.lit(NEGATIVE))
    )
