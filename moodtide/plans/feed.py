"""Shared plan fragments over the landed feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from moodtide.functions.scoring import Lexicon
from moodtide.functions.text import DEFAULT_KEYWORDS
from moodtide.operators.messages import distinct_messages, kept_posts
from moodtide.operators.scoring import score_text
from moodtide.sources.tables import read_lexicon, read_messages


LABELLED_COLUMNS = ("seq", "arrival_ts", "text", "polarity", "sentiment")


def labelled_posts(
    messages: DataFrame,
    lexicon: Lexicon,
    keywords: Sequence[str] = DEFAULT_KEYWORDS,
    columns: Sequence[str] = LABELLED_COLUMNS,
) -> DataFrame:
    """Kept posts, one per ``seq``, with the requested labelled columns.

    Scoring happens before de-duplication, and only ``columns`` (which must
    include ``seq``) go through the de-duplication shuffle, so counting jobs
    shuffle ids and labels rather than post text.
    """
    scored = score_text(kept_posts(messages, keywords), lexicon, key="seq")
    return distinct_messages(scored.select(*columns))


def feed_labelled_posts(
    spark: SparkSession,
    tables_dir: str,
    keywords: Sequence[str] = DEFAULT_KEYWORDS,
    lexicon: Lexicon | None = None,
    columns: Sequence[str] = LABELLED_COLUMNS,
) -> DataFrame:
    lex = lexicon if lexicon is not None else read_lexicon(spark, tables_dir)
    return labelled_posts(read_messages(spark, tables_dir), lex, keywords, columns)
