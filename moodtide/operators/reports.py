"""Report rows: what the page shows for each label count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.functions import report as RP


def with_report_columns(
    df: DataFrame, label_col: str = "sentiment", count_col: str = "count", total_col: str = "total"
) -> DataFrame:
    """Add ``emoji``, ``color``, ``percent`` and ``caption`` from a label, count and total."""
    label = F.col(label_col)
    pct = RP.percent_text(F.col(count_col), F.col(total_col))
    return (
        df.withColumn("emoji", RP.emoji(label))
        .withColumn("color", RP.color(label))
        .withColumn("percent", pct)
        .withColumn("caption", RP.caption(F.col("emoji"), F.col("percent")))
    )


def snapshot_document_of(wide_counts: DataFrame, keys: list[str]) -> DataFrame:
    """``var data = [...];`` per group from rows with one ``count`` per label.

    Entries are sorted by label and written as compact JSON with ``sentiment``
    then ``count``. ``wide_counts`` has ``keys``, ``sentiment`` and ``count``;
    a group holds at most one row per label, so the gathered list is bounded.
    """
    entries = F.array_sort(F.collect_list(F.struct(F.col("sentiment"), F.col("count").cast("bigint").alias("count"))))
    grouped = wide_counts.groupBy(*keys).agg(entries.alias("_entries"))
    return grouped.select(*keys, F.concat(F.lit("var data = "), F.to_json("_entries"), F.lit(";")).alias("document"))
