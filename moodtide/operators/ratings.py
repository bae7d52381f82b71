"""Human ratings: consensus labels per rated post."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.functions.scoring import LABELS


def consensus(ratings: DataFrame) -> DataFrame:
    """Per ``post_id``: ``text`` (of its smallest ``rating_id``) and ``rating``, the strict-majority label.

    Valid ratings are exactly ``positive``, ``neutral`` or ``negative``; posts
    without a valid rating or without a strict majority get a NULL rating.
    One aggregation per post with a conditional count per label.
    """
    per_post = ratings.groupBy("post_id").agg(
        F.min_by("text", "rating_id").alias("text"),
        F.count_if(F.col("rating").isin(*LABELS)).alias("_valid"),
        *[F.count_if(F.col("rating") == lab).alias(f"_n_{lab}") for lab in LABELS],
    )
    winner = F.lit(None).cast("string")
    for lab in LABELS:
        winner = F.when(F.col(f"_n_{lab}") * 2 > F.col("_valid"), F.lit(lab)).otherwise(winner)
    return per_post.select("post_id", "text", winner.alias("rating"))
