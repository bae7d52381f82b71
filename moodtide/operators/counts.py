"""Label counts: overall, over sliding windows, and windows of windows.

Sliding windows are counted pane first: rows are counted per slide-long
tumbling pane (a partial aggregate right after the scan), and only pane
totals are expanded into the ``size / slide`` windows that contain them.
That expands a few rows per pane instead of every post, and gives exactly
the same counts as expanding each row. Windows are half-open
``[start, start + size)`` with starts aligned to the epoch in UTC.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.functions.scoring import LABELS

HOUR = 3600
DAY = 24 * HOUR
HOURLY = (HOUR, 300)      # one hour, sliding every five minutes
DAILY = (DAY, HOUR)       # 24 hours, sliding every hour

_US = 1_000_000


def label_counts(df: DataFrame, keys: Sequence[str] = (), label_col: str = "sentiment") -> DataFrame:
    """Rows per label (and keys); labels with no rows have no row; NULL labels are skipped."""
    counted = df.groupBy(*keys, label_col).agg(F.count(label_col).alias("count"))
    return counted.where(F.col("count") > 0)


def _floor_to(us: Column, step_us: int) -> Column:
    return us - F.pmod(us, F.lit(step_us).cast("bigint"))


def sliding_counts(
    df: DataFrame,
    size_s: int,
    slide_s: int,
    time_col: str = "arrival_ts",
    keys: Sequence[str] = ("sentiment",),
    weight_col: str | None = None,
) -> DataFrame:
    """Count rows (or sum ``weight_col``) per sliding window and keys.

    Returns ``window_start``, ``window_end``, keys..., ``count``; windows with
    no rows have no row. Rows with a NULL time or key are skipped.
    """
    if size_s <= 0 or slide_s <= 0:
        raise ValueError("window size and slide must be positive")
    valid = df.where(F.col(time_col).isNotNull())
    for k in keys:
        valid = valid.where(F.col(k).isNotNull())
    weight = F.col(weight_col) if weight_col else F.lit(1)
    size_us, slide_us = size_s * _US, slide_s * _US
    if size_s % slide_s == 0:
        panes = valid.groupBy(
            _floor_to(F.unix_micros(F.col(time_col).cast("timestamp")), slide_us).alias("_pane"), *keys
        ).agg(F.sum(weight).alias("_n"))
        expanded = panes.select(
            F.explode(F.sequence(F.lit(0), F.lit(size_s // slide_s - 1))).alias("_k"), "_pane", *keys, "_n"
        ).select((F.col("_pane") - F.col("_k").cast("bigint") * F.lit(slide_us).cast("bigint")).alias("_start"), *keys, "_n")
    else:
        w = F.window(F.col(time_col).cast("timestamp"), f"{size_s} seconds", f"{slide_s} seconds")
        expanded = valid.select(F.unix_micros(w.start).alias("_start"), *keys, weight.alias("_n"))
    out = expanded.groupBy("_start", *keys).agg(F.sum("_n").cast("bigint").alias("count"))
    return out.select(
        F.timestamp_micros("_start").alias("window_start"),
        F.timestamp_micros(F.col("_start") + F.lit(size_us).cast("bigint")).alias("window_end"),
        *keys,
        "count",
    )


def rewindow_counts(
    window_counts: DataFrame,
    size_s: int,
    slide_s: int,
    keys: Sequence[str] = ("sentiment",),
) -> DataFrame:
    """Window the window counts again.

    Each input row is an event one microsecond before its ``window_end``
    whose value is (keys, ``n`` = its count); the result counts, per outer
    window, keys and ``n``, how many inner rows fell in it.
    """
    events = window_counts.select(
        (F.col("window_end") - F.expr("INTERVAL 1 MICROSECOND")).alias("_t"),
        *keys,
        F.col("count").alias("n"),
    )
    return sliding_counts(events, size_s, slide_s, time_col="_t", keys=[*keys, "n"])


def current_window_bounds(as_of: datetime, size_s: int = HOUR, slide_s: int = 300) -> tuple[datetime, datetime]:
    """The latest completed window as of a time: end floored to the slide."""
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    epoch_s = int(as_of.timestamp() // 1)
    end_s = epoch_s - epoch_s % slide_s
    end = datetime.fromtimestamp(end_s, tz=timezone.utc)
    start = datetime.fromtimestamp(end_s - size_s, tz=timezone.utc)
    return start, end


def _label_columns(label_col: str) -> list[Column]:
    return [F.count_if(F.col(label_col) == lab).alias(f"_n_{lab}") for lab in LABELS]


def _to_long(wide: DataFrame, keys: Sequence[str], with_total: bool) -> DataFrame:
    """Unpivot ``_n_<label>`` columns to ``sentiment, count`` rows, dropping zeros."""
    stack = ", ".join(f"'{lab}', _n_{lab}" for lab in LABELS)
    total = [(sum((F.col(f"_n_{lab}") for lab in LABELS), F.lit(0))).cast("bigint").alias("total")] if with_total else []
    long = wide.select(*keys, *total, F.expr(f"stack({len(LABELS)}, {stack}) AS (sentiment, count)"))
    return long.where(F.col("count") > 0).select(*keys, "sentiment", F.col("count").cast("bigint"), *(["total"] if with_total else []))


def label_counts_with_total(df: DataFrame, keys: Sequence[str] = (), label_col: str = "sentiment") -> DataFrame:
    """Per keys, one row per label present with its ``count`` and the keys' ``total``.

    One aggregation with a conditional count per label: every group's total
    is known without an analytic window or a second shuffle.
    """
    wide = df.groupBy(*keys).agg(*_label_columns(label_col))
    return _to_long(wide, keys, with_total=True)


def label_counts_with_flag(df: DataFrame, flag: str, keys: Sequence[str]) -> DataFrame:
    """Rows per label and keys, for the groups in which ``flag`` is true for some row."""
    wide = df.groupBy(*keys).agg(F.max(flag).alias("_flag"), *_label_columns("sentiment"))
    return _to_long(wide.where("_flag"), keys, with_total=False)


def sliding_label_counts(
    df: DataFrame,
    size_s: int,
    slide_s: int,
    time_col: str = "arrival_ts",
    label_col: str = "sentiment",
    keys: Sequence[str] = (),
    with_total: bool = False,
) -> DataFrame:
    """Label counts per sliding window (and keys), optionally with each window's total.

    Panes are counted with one column per label, expanded to windows and
    summed; the result is unpivoted to ``window_start, window_end, keys...,
    sentiment, count[, total]``. Windows or labels with no posts have no row.
    """
    if size_s % slide_s != 0:
        long = sliding_counts(df, size_s, slide_s, time_col, keys=[*keys, label_col])
        if not with_total:
            return long
        wide = long.groupBy("window_start", "window_end", *keys).agg(
            *[F.sum(F.when(F.col(label_col) == lab, F.col("count")).otherwise(0)).alias(f"_n_{lab}") for lab in LABELS]
        )
        return _to_long(wide, ["window_start", "window_end", *keys], with_total)
    slide_us, size_us = slide_s * _US, size_s * _US
    valid = df.where(F.col(time_col).isNotNull())
    panes = valid.groupBy(
        _floor_to(F.unix_micros(F.col(time_col).cast("timestamp")), slide_us).alias("_pane"), *keys
    ).agg(*_label_columns(label_col))
    cols = [f"_n_{lab}" for lab in LABELS]
    expanded = panes.select(
        F.explode(F.sequence(F.lit(0), F.lit(size_s // slide_s - 1))).alias("_k"), "_pane", *keys, *cols
    ).select((F.col("_pane") - F.col("_k").cast("bigint") * F.lit(slide_us).cast("bigint")).alias("_start"), *keys, *cols)
    wide = expanded.groupBy("_start", *keys).agg(*[F.sum(c).alias(c) for c in cols]).select(
        F.timestamp_micros("_start").alias("window_start"),
        F.timestamp_micros(F.col("_start") + F.lit(size_us).cast("bigint")).alias("window_end"),
        *keys,
        *cols,
    )
    return _to_long(wide, ["window_start", "window_end", *keys], with_total)
