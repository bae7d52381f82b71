"""Tag posts with topics by joining their text to a large term table.

A topic's terms match as substrings of the upper-cased text. A short term
list is one regular-expression alternation per topic, embedded in the plan
(:func:`moodtide.functions.text.keyword_pattern`). A list too large for that
stays a table and is matched here with an exact n-gram join:

- every term is indexed by its first ``GRAM`` characters (a shorter term by
  the whole term);
- every post emits its distinct substrings of 1 to ``GRAM`` characters;
- the two meet in an equi-join, which gives candidate ``(post, term)`` pairs,
  and each candidate is checked with ``contains`` on the whole text.

A text can only contain a term if it contains the term's first ``GRAM``
characters, so no match is missed, and the check removes false candidates.
The gram side is small per post (at most ``GRAM`` rows per character) and
needs no text; the text is shuffled once, by key, with copies removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 3


def normalised_terms(terms: DataFrame) -> DataFrame:
    """Distinct ``topic, term`` with terms trimmed and upper-cased, blanks removed."""
    term = F.upper(F.regexp_replace(F.col("term"), r"(?U)^\s+|\s+$", ""))
    return (
        terms.where(F.col("topic").isNotNull() & F.col("term").isNotNull())
        .select("topic", term.alias("term"))
        .where(F.col("term") != "")
        .distinct()
    )


def _grams(upper_text: Column) -> Column:
    """Distinct substrings of 1 to ``GRAM`` characters of a text."""
    n = F.length(upper_text)
    starts = F.sequence(F.lit(1), F.greatest(n, F.lit(1)))
    per_start = F.flatten(
        F.transform(
            starts,
            lambda i: F.transform(
                F.sequence(F.lit(1), F.least(F.lit(GRAM), n - i + 1)),
                lambda k: F.substring(upper_text, i, k),
            ),
        )
    )
    return F.when(n > 0, F.array_distinct(per_start))


def topic_pairs(posts: DataFrame, terms: DataFrame, key: str = "seq", text_col: str = "text") -> DataFrame:
    """Distinct ``key, topic`` pairs where the upper-cased text contains a topic term.

    ``terms`` is a ``topic, term`` table; ``key`` must identify the text.
    """
    index = normalised_terms(terms).select(
        "topic", "term", F.substring("term", 1, GRAM).alias("_gram")
    )
    # One row per post: copies collapse in the map-side partial aggregate, so a
    # key with a huge number of copies never reaches one task whole, and the
    # result stays partitioned by key for the check join below.
    upper = (
        posts.where(F.col(text_col).isNotNull())
        .select(key, F.upper(F.col(text_col)).alias("_upper"))
        .dropDuplicates([key])
    )
    grams = upper.select(key, F.explode(_grams(F.col("_upper"))).alias("_gram"))
    candidates = grams.join(index, "_gram").select(key, "topic", "term").distinct()
    checked = candidates.join(upper, key).where(F.col("_upper").contains(F.col("term")))
    return checked.select(key, "topic").distinct()
