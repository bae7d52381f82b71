"""Scoring operators: add polarity and label columns to any text table."""

from __future__ import annotations

import numbers
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.functions.scoring import (
    Lexicon,
    hit_value,
    polarity_from_sums,
    polarity_of_tokens,
    sentiment_label,
    tokens,
)
from moodtide.functions.text import ascii_sanitize
from moodtide.operators.fence import with_fenced_columns

_TOKENS = "_tokens"


def score_text(
    df: DataFrame,
    lexicon: Lexicon,
    text_col: str = "text",
    polarity_col: str = "polarity",
    label_col: str = "sentiment",
    key: str | Sequence[str] | None = None,
) -> DataFrame:
    """Add the lexicon polarity and its label.

    Tokens are materialised in their own column so the scoring lambda reads
    them by reference. NULL text gives NULL polarity and label; empty text
    gives 0 and ``neutral``.

    A lexicon too large to embed is scored by joins, which needs ``key``:
    never-NULL columns that identify the text (rows that share a key must
    be copies with the same text). Streams have no such path.
    """
    if not lexicon.embedded:
        if key is None:
            raise ValueError("this lexicon is too large to embed; scoring it by joins needs a key")
        keys = [key] if isinstance(key, str) else list(key)
        return score_text_by_join(df, lexicon, keys, text_col, polarity_col, label_col)
    with_tokens = df.withColumn(_TOKENS, tokens(F.col(text_col)))
    scored = with_fenced_columns(
        with_tokens,
        {polarity_col: polarity_of_tokens(F.col(_TOKENS), lexicon)},
        keep=[c for c in df.columns if c not in (polarity_col, label_col)],
    )
    return scored.withColumn(label_col, sentiment_label(F.col(polarity_col)))


def score_text_by_join(
    df: DataFrame,
    lexicon: Lexicon,
    keys: Sequence[str],
    text_col: str = "text",
    polarity_col: str = "polarity",
    label_col: str = "sentiment",
) -> DataFrame:
    """The lexicon score with the lexicon as a table rather than a literal.

    Each token is paired with the two tokens before it (one array pass, so
    long texts stay linear), exploded to one row per token, and joined to the
    word terms on the token and to the intensifiers on the token before it.
    Only hits survive the inner join; their values are summed per key with a
    map-side partial aggregate, and the sums are joined back on the key.
    Spark picks broadcast or shuffle joins by the lexicon's measured size, and
    adaptive execution splits skewed tokens or keys.

    Copies of a key add the same hits the same number of times, which leaves
    ``sum / count`` unchanged, so copies need not be removed first.
    """
    tok, prev, prev2, w, m, v = "_tok", "_prev", "_prev2", "_w", "_m", "_v"
    total, hits = "_total", "_hits"
    toks = F.col(_TOKENS)
    triples = F.transform(
        toks,
        lambda t, i: F.struct(
            t.alias(tok), F.get(toks, i - 1).alias(prev), F.get(toks, i - 2).alias(prev2)
        ),
    )
    exploded = (
        df.select(*keys, tokens(F.col(text_col)).alias(_TOKENS))
        .select(*keys, F.explode(triples).alias("_t"))
        .select(*keys, "_t.*")
    )
    words = lexicon.terms("word").select(F.col("term").alias(tok), F.col("weight").alias(w))
    intens = lexicon.terms("intensifier").select(F.col("term").alias(prev), F.col("weight").alias(m))
    sums = (
        exploded.join(words, tok)
        .join(intens, prev, "left")
        .select(*keys, hit_value(F.col(w), F.col(m), F.col(prev), F.col(prev2)).alias(v))
        .groupBy(*keys)
        .agg(F.sum(v).alias(total), F.count(v).alias(hits))
    )
    scored = df.join(sums, list(keys), "left").withColumn(
        polarity_col,
        F.when(F.col(text_col).isNotNull(), polarity_from_sums(F.col(total), F.col(hits))),
    )
    out_cols = [c for c in df.columns if c not in (polarity_col, label_col)]
    return scored.select(
        *out_cols, polarity_col, sentiment_label(F.col(polarity_col)).alias(label_col)
    )


def python_scorer(func: Callable[[str], float]):
    """Wrap a caller's ``str -> number`` function as an Arrow-batched UDF.

    Any result that is not a number, is NaN, or raises gives NULL; the job
    never fails on one text. The function runs on the executors.
    """

    def score(texts: pd.Series) -> pd.Series:
        out = []
        for t in texts:
            if t is None:
                out.append(None)
                continue
            try:
                x = func(t)
                x = float(x) if isinstance(x, numbers.Real) else None
            except Exception:
                x = None
            out.append(None if x is None or x != x else x)
        return pd.Series(out, dtype="float64")

    return F.pandas_udf(score, "double")


def score_with_function(
    df: DataFrame,
    func: Callable[[str], float],
    text_col: str = "text",
    polarity_col: str = "polarity",
    label_col: str = "sentiment",
) -> DataFrame:
    """Score the cleaned text with a Python function, then label by sign."""
    udf = python_scorer(func)
    return df.withColumn(polarity_col, udf(ascii_sanitize(F.col(text_col)))).withColumn(
        label_col, sentiment_label(F.col(polarity_col))
    )


def exclamation_balance() -> Callable[[str], float]:
    """Example scorer: number of ``!`` minus number of ``?``.

    Built inside a function so that it is shipped to the workers by value.
    """

    def score(text: str) -> float:
        return float(text.count("!") - text.count("?"))

    return score
