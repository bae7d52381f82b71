"""Batch jobs over the landed feed: filters, scoring, counts and health.

Each job takes the Spark session and the folder holding the input tables
and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.functions import messages as M
from moodtide.functions.scoring import Lexicon
from moodtide.functions.text import DEFAULT_KEYWORDS, mentions_any, normalise_keywords
from moodtide.functions.text import ascii_sanitize as sanitize_expr
from moodtide.functions.text import strip_markup as strip_markup_expr
from moodtide.operators.counts import label_counts
from moodtide.operators.messages import classify, distinct_messages, kept_posts, posts_with_text
from moodtide.operators.scoring import exclamation_balance, score_text, score_with_function
from moodtide.plans.feed import feed_labelled_posts
from moodtide.sinks.tables import replace_table, work_path
from moodtide.sources.tables import read_lexicon, read_messages, read_table


def keyword_filter(spark: SparkSession, tables_dir: str, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Posts whose upper-cased text mentions a tracked keyword: ``seq, arrival_ts, text``."""
    posts = kept_posts(read_messages(spark, tables_dir), keywords)
    return distinct_messages(posts.select("seq", "arrival_ts", "text"))


def drop_delete_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON-object messages without a top-level ``delete`` key: ``seq, raw``."""
    msgs = classify(read_messages(spark, tables_dir), fields=())
    return distinct_messages(
        msgs.where(F.col("is_object") & (F.col("kind") != M.DELETE)).select("seq", "raw")
    )


def drop_non_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that are JSON objects with at least one key (notices kept): ``seq, raw``."""
    msgs = classify(read_messages(spark, tables_dir), fields=())
    return distinct_messages(msgs.where(F.col("kind").isin(M.RECORD, M.DELETE)).select("seq", "raw"))


def require_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose text is present and not NULL: ``seq, text``."""
    return distinct_messages(posts_with_text(read_messages(spark, tables_dir)).select("seq", "text"))


def project_text(spark: SparkSession, tables_dir: str, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Kept posts reduced to their text: ``seq, text``."""
    return distinct_messages(kept_posts(read_messages(spark, tables_dir), keywords).select("seq", "text"))


def label_table(spark: SparkSession, tables_dir: str, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """One ``sentiment`` row per kept post."""
    return feed_labelled_posts(spark, tables_dir, keywords, columns=("seq", "sentiment")).select("sentiment")


def score_posts(spark: SparkSession, tables_dir: str, lexicon: Lexicon | None = None) -> DataFrame:
    """Every post with text, scored without a keyword filter: ``seq, text, polarity, sentiment``."""
    lex = lexicon if lexicon is not None else read_lexicon(spark, tables_dir)
    posts = posts_with_text(read_messages(spark, tables_dir)).select("seq", "text")
    return distinct_messages(score_text(posts, lex, key="seq"))


def polarity_score(spark: SparkSession, tables_dir: str, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Kept posts with their lexicon polarity: ``seq, text, polarity``."""
    return feed_labelled_posts(spark, tables_dir, keywords, columns=("seq", "text", "polarity"))


def sentiment_label(spark: SparkSession, tables_dir: str, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Kept posts with polarity and label: ``seq, polarity, sentiment``."""
    return feed_labelled_posts(spark, tables_dir, keywords, columns=("seq", "polarity", "sentiment"))


def sentiment_counts(spark: SparkSession, tables_dir: str, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Kept posts per label over the whole feed: ``sentiment, count``."""
    return label_counts(feed_labelled_posts(spark, tables_dir, keywords, columns=("seq", "sentiment")))


def ascii_sanitize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post text with non-ASCII runs replaced by one space: ``seq, text, clean_text``."""
    posts = distinct_messages(posts_with_text(read_messages(spark, tables_dir)).select("seq", "text"))
    return posts.withColumn("clean_text", sanitize_expr(F.col("text")))


def strip_markup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post text without mentions, links and non-alphanumerics: ``seq, text, stripped``."""
    posts = distinct_messages(posts_with_text(read_messages(spark, tables_dir)).select("seq", "text"))
    return posts.withColumn("stripped", strip_markup_expr(F.col("text")))


def scored_keyword_posts(
    spark: SparkSession, tables_dir: str, keywords: Sequence[str] = DEFAULT_KEYWORDS, table: str = "scored_keyword_posts"
) -> DataFrame:
    """Write kept posts with clean text, polarity and label to a table, replacing an earlier run.

    The table lives under the session's shared checkpoint folder; the
    returned DataFrame reads it back.
    """
    posts = feed_labelled_posts(spark, tables_dir, keywords).select(
        "seq", "arrival_ts", "text", sanitize_expr(F.col("text")).alias("clean_text"), "polarity", "sentiment"
    )
    path = work_path(spark, "tables", table)
    return replace_table(posts, path)


def python_scorer(spark: SparkSession, tables_dir: str, func=None, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Kept posts scored by a Python function of the cleaned text: ``seq, polarity, sentiment``.

    ``func`` maps text to a number (default: ``!`` count minus ``?`` count).
    """
    scorer = func if func is not None else exclamation_balance()
    posts = distinct_messages(kept_posts(read_messages(spark, tables_dir), keywords).select("seq", "text"))
    return score_with_function(posts, scorer).select("seq", "polarity", "sentiment")


def score_documents(spark: SparkSession, tables_dir: str, lexicon: Lexicon | None = None) -> DataFrame:
    """Any text table scored the same way: every document's ``doc_id, polarity, sentiment``."""
    lex = lexicon if lexicon is not None else read_lexicon(spark, tables_dir)
    docs = read_table(spark, tables_dir, "documents", spread_key="doc_id").select("doc_id", "text")
    return score_text(docs, lex, key="doc_id").select("doc_id", "polarity", "sentiment")


def keyword_hit_counts(spark: SparkSession, tables_dir: str, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Per keyword, the number of posts with text that contain it: ``keyword, posts``.

    One aggregation with a conditional count per keyword, so every keyword
    gets a row (zero included) and no join or explode is needed.
    """
    kws = normalise_keywords(keywords)
    posts = distinct_messages(posts_with_text(read_messages(spark, tables_dir)).select("seq", "text"))
    upper = F.upper(F.col("text"))
    if not kws:
        return spark.createDataFrame([], "keyword string, posts bigint")
    counts = posts.agg(*[F.count_if(upper.contains(k)).alias(f"k{i}") for i, k in enumerate(kws)])
    return counts.select(F.inline(F.array(*[F.struct(F.lit(k).alias("keyword"), F.col(f"k{i}").alias("posts")) for i, k in enumerate(kws)])))


INGEST_STAGES = ("rows", "redelivered", "messages", "malformed", "non_record", "delete_notice", "no_text", "no_keyword", "kept")


def ingest_quality_counts(spark: SparkSession, tables_dir: str, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """How many messages each filter stage removes: ``stage, messages``.

    Each message (distinct ``seq``) is counted at the first stage that removes
    it. One shuffle on ``seq`` (counting copies) and one global aggregate.
    """
    msgs = classify(read_messages(spark, tables_dir))
    removed_by = INGEST_STAGES[3:]
    number = lambda stage: F.lit(removed_by.index(stage))
    stage = (
        F.when(F.col("kind") == M.MALFORMED, number("malformed"))
        .when(F.col("kind") == M.NON_RECORD, number("non_record"))
        .when(F.col("kind") == M.DELETE, number("delete_notice"))
        .when(F.col("text").isNull(), number("no_text"))
        .when(~mentions_any(F.col("text"), keywords), number("no_keyword"))
        .otherwise(number("kept"))
    )
    # Copies have the same stage. As a number it can be aggregated by hashing, without a sort.
    per_seq = msgs.groupBy("seq").agg(F.min(stage).alias("stage"), F.count(F.lit(1)).alias("copies"))
    totals = per_seq.agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("messages"),
        *[F.count_if(F.col("stage") == number(s)).alias(s) for s in removed_by],
    ).withColumn("redelivered", F.col("rows") - F.col("messages"))
    stack = ", ".join(f"'{s}', CAST(coalesce({s}, 0) AS BIGINT)" for s in INGEST_STAGES)
    return totals.selectExpr(f"stack({len(INGEST_STAGES)}, {stack}) AS (stage, messages)")
