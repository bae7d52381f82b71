"""Consecutive 0-based positions in a global or per-group order, without one big task.

Rows are cut into ordered buckets; counts per bucket give each bucket's
offset through a window over the small count table, and the rank inside a
bucket is a window over that bucket only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def positions(df: DataFrame, order: Sequence[Column | str], bucket: Column, group: Sequence[str] = (), name: str = "position") -> DataFrame:
    """Add ``name``: the row's 0-based place within ``group`` ordered by ``order``.

    ``bucket`` must be non-decreasing along ``order`` (for example the
    order's first column floored to a day).
    """
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, "_bucket", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    rank = F.row_number().over(Window.partitionBy(*group, "_bucket").orderBy(*order))
    return b.join(offsets, [*group, "_bucket"]).withColumn(name, rank - 1 + F.col("_offset")).drop("_bucket", "_offset")
