"""Backfilling the kept window-counts table from the landing table in increments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.functions.text import DEFAULT_KEYWORDS
from moodtide.operators.merge import WindowCountsTable
from moodtide.sinks.tables import fresh_path
from moodtide.sources.tables import read_lexicon, read_messages


def seq_boundaries(messages: DataFrame, parts: int) -> list[int]:
    """Approximate ``seq`` quantiles that cut the messages into ``parts`` runs."""
    if parts <= 1:
        return []
    probs = [i / parts for i in range(1, parts)]
    cuts = messages.agg(F.percentile_approx("seq", probs, 10_000)).first()[0]
    return sorted(set(int(c) for c in cuts))


def window_counts_merge(
    spark: SparkSession, tables_dir: str, increments: int = 10, folder: str | None = None,
    keywords: Sequence[str] = DEFAULT_KEYWORDS,
) -> DataFrame:
    """Merge the landed messages into a kept hourly counts table, in runs of consecutive ``seq``.

    The last increment is merged a second time, which changes nothing.
    Returns the table: ``window_start, window_end, sentiment, count``.
    """
    table = WindowCountsTable(spark, folder or fresh_path(spark, "tables", "window-counts"))
    lexicon = read_lexicon(spark, tables_dir)
    messages = read_messages(spark, tables_dir)
    cuts = seq_boundaries(messages, increments)
    bounds = [None, *cuts, None]
    runs = []
    for i in range(len(bounds) - 1):
        cond = F.lit(True)
        if bounds[i] is not None:
            cond = cond & (F.col("seq") >= F.lit(bounds[i]))
        if bounds[i + 1] is not None:
            cond = cond & (F.col("seq") < F.lit(bounds[i + 1]))
        runs.append((f"run-{i:04d}", messages.where(cond)))
    for run_id, rows in runs:
        table.merge(rows, run_id, lexicon, keywords)
    table.merge(runs[-1][1], runs[-1][0], lexicon, keywords)
    return table.counts()
