"""Jobs that compare the lexicon with human ratings and use a learned model instead.

Posts whose ``post_id`` is divisible by five are held out of training; the
model learns only from the text and consensus label of the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.functions.text import DEFAULT_KEYWORDS
from moodtide.operators import model as ML
from moodtide.operators.counts import HOURLY, label_counts, sliding_label_counts
from moodtide.operators.messages import distinct_messages, kept_posts
from moodtide.operators.ratings import consensus
from moodtide.operators.reports import with_report_columns
from moodtide.operators.scoring import score_text
from moodtide.sinks.tables import work_path
from moodtide.sources.tables import read_lexicon, read_messages, read_table

HOLDOUT_MODULUS = 5


def _rated(spark: SparkSession, tables_dir: str) -> DataFrame:
    ratings = read_table(spark, tables_dir, "rated_posts").select("rating_id", "post_id", "text", "rating")
    return consensus(ratings).where(F.col("rating").isNotNull())


def scorer_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion table of consensus ratings against lexicon labels: ``rating, predicted, posts``."""
    scored = score_text(_rated(spark, tables_dir), read_lexicon(spark, tables_dir), label_col="predicted", key="post_id")
    return scored.groupBy("rating", "predicted").agg(F.count(F.lit(1)).alias("posts"))


def _is_held_out():
    return F.col("post_id") % HOLDOUT_MODULUS == 0


def trained_model(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> PipelineModel:
    """Fit on the training posts and store the model for the scoring jobs."""
    rated = _rated(spark, tables_dir)
    model = ML.fit(rated.where(~_is_held_out()))
    ML.save(model, model_path or work_path(spark, "models", "sentiment"))
    return model


def train_sentiment_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on rated posts and label the held-out ones: ``post_id, rating, predicted``."""
    model = trained_model(spark, tables_dir)
    held_out = _rated(spark, tables_dir).where(_is_held_out())
    return ML.predict(model, held_out).select("post_id", "rating", "predicted")


def _model_labels(spark: SparkSession, tables_dir: str, keywords: Sequence[str]) -> DataFrame:
    """Kept posts, one per ``seq``, labelled before copies are dropped: ``seq, arrival_ts, sentiment``."""
    model = trained_model(spark, tables_dir)
    posts = kept_posts(read_messages(spark, tables_dir), keywords).select("seq", "arrival_ts", "text")
    return distinct_messages(ML.predict(model, posts, out_col="sentiment").select("seq", "arrival_ts", "sentiment"))


def model_scored_posts(spark: SparkSession, tables_dir: str, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Every kept post labelled by the trained model: ``seq, sentiment``."""
    return _model_labels(spark, tables_dir, keywords).select("seq", "sentiment")


def model_window_counts(spark: SparkSession, tables_dir: str, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Hourly sliding label counts where the labels come from the trained model."""
    labelled = _model_labels(spark, tables_dir, keywords).select("seq", "arrival_ts", "sentiment")
    return sliding_label_counts(labelled, *HOURLY)


def model_sentiment_counts(spark: SparkSession, tables_dir: str, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Kept posts per model label over the whole feed."""
    return label_counts(_model_labels(spark, tables_dir, keywords))


def model_window_report(spark: SparkSession, tables_dir: str, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """The hourly window report with labels from the trained model.

    Same columns as the lexicon report (``window_start, window_end,
    sentiment, count, total, emoji, color, percent, caption``), so the two
    can be read side by side.
    """
    labelled = _model_labels(spark, tables_dir, keywords).select("seq", "arrival_ts", "sentiment")
    counted = sliding_label_counts(labelled, *HOURLY, with_total=True)
    return with_report_columns(counted).select(
        "window_start", "window_end", "sentiment", "count", "total", "emoji", "color", "percent", "caption"
    )
