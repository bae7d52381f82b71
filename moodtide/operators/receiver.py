"""Replay of the snapshot receiver's request log.

The receiver takes requests in ``event_id`` order and starts closed:

* ``/SetFlag`` with a JSON object body whose ``val`` is exactly ``true``
  opens a closed receiver; ``val`` exactly ``false`` closes an open one and
  publishes its buffer (even empty); any other flag changes nothing.
* ``/SendData`` while open appends its body to the buffer when the body is a
  JSON object or array; otherwise, and always while closed, it is ignored.

The state before a request is open exactly when the last open/close flag
before it is an open flag, and a buffered row is published by the first
close flag after it. Both are prefix scans along ``event_id``. To keep a busy
receiver from landing in one task, the log is cut into ``event_id`` buckets:
each bucket is summarised (a partial aggregate), the carry from earlier and
later buckets is a window over the small summary table, and the scan inside
a bucket is a window over that bucket only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodtide.functions.messages import parse_json_text

OPEN, CLOSE, OTHER_FLAG, ROW = "open", "close", "other_flag", "row"
OUTCOMES = ("opened", "published", "flag_ignored", "row_buffered", "row_closed", "row_unparsed")
DEFAULT_BUCKET = 1 << 20


def _is_object_or_array(body: Column) -> Column:
    v = parse_json_text(body)
    head = F.left(F.btrim(body, F.lit(" \t\n\r")), F.lit(1))
    tail = F.right(F.btrim(body, F.lit(" \t\n\r")), F.lit(1))
    return v.isNotNull() & (((head == "{") & (tail == "}")) | ((head == "[") & (tail == "]")))


def _flag_value(body: Column) -> Column:
    """``true``/``false`` when the body is an object whose ``val`` is that boolean, else NULL."""
    v = parse_json_text(body)
    is_obj = F.left(F.btrim(body, F.lit(" \t\n\r")), F.lit(1)) == "{"
    val = F.variant_get(v, "$.val", "variant")
    return F.when(is_obj & (F.schema_of_variant(val) == "BOOLEAN"), F.try_variant_get(v, "$.val", "boolean"))


def classify_requests(log: DataFrame) -> DataFrame:
    """Add ``req`` (open, close, other_flag, row) and ``parsable`` (rows only)."""
    is_flag = F.col("path") == "/SetFlag"
    flag = _flag_value(F.col("body"))
    req = (
        F.when(is_flag & (flag == F.lit(True)), F.lit(OPEN))
        .when(is_flag & (flag == F.lit(False)), F.lit(CLOSE))
        .when(is_flag, F.lit(OTHER_FLAG))
        .otherwise(F.lit(ROW))
    )
    return log.withColumn("req", req).withColumn(
        "parsable", F.when(F.col("req") == ROW, _is_object_or_array(F.col("body")))
    )


def replay(log: DataFrame, bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Each request with its ``outcome`` and, for buffered rows, ``close_event_id``.

    Input columns: ``receiver``, ``event_id``, ``path``, ``body``.
    """
    reqs = classify_requests(log).withColumn("_bucket", F.floor(F.col("event_id") / F.lit(bucket_size)))
    flag_kind = F.when(F.col("req").isin(OPEN, CLOSE), F.col("req"))
    close_id = F.when(F.col("req") == CLOSE, F.col("event_id"))

    summary = reqs.groupBy("receiver", "_bucket").agg(
        F.max_by(flag_kind, F.when(flag_kind.isNotNull(), F.col("event_id"))).alias("_last_flag"),
        F.min(close_id).alias("_first_close"),
    )
    by_bucket = Window.partitionBy("receiver").orderBy("_bucket")
    carry = summary.select(
        "receiver",
        "_bucket",
        F.last("_last_flag", ignorenulls=True).over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry_flag"),
        F.first("_first_close", ignorenulls=True).over(by_bucket.rowsBetween(1, Window.unboundedFollowing)).alias("_carry_close"),
    )
    in_bucket = Window.partitionBy("receiver", "_bucket").orderBy("event_id")
    scanned = reqs.join(carry, ["receiver", "_bucket"]).select(
        "*",
        F.last(flag_kind, ignorenulls=True).over(in_bucket.rowsBetween(Window.unboundedPreceding, -1)).alias("_prev_flag"),
        F.first(close_id, ignorenulls=True).over(in_bucket.rowsBetween(1, Window.unboundedFollowing)).alias("_next_close"),
    )
    was_open = F.coalesce(F.col("_prev_flag"), F.col("_carry_flag"), F.lit(CLOSE)) == OPEN
    outcome = (
        F.when((F.col("req") == OPEN) & ~was_open, F.lit("opened"))
        .when((F.col("req") == CLOSE) & was_open, F.lit("published"))
        .when(F.col("req") != ROW, F.lit("flag_ignored"))
        .when(~was_open, F.lit("row_closed"))
        .when(F.col("parsable"), F.lit("row_buffered"))
        .otherwise(F.lit("row_unparsed"))
    )
    return scanned.withColumn("outcome", outcome).withColumn(
        "close_event_id",
        F.when(F.col("outcome") == "row_buffered", F.coalesce(F.col("_next_close"), F.col("_carry_close"))),
    ).drop("_prev_flag", "_next_close", "_carry_flag", "_carry_close")


def ordinal_in_group(df: DataFrame, group: list[str], order_col: str, bucket_col: str) -> DataFrame:
    """0-based ``position`` of each row within its group, ordered by ``order_col``.

    Counts per (group, bucket) give each bucket's offset through a window over
    the small count table; the rank inside a bucket is a window over that
    bucket alone, so a large group is spread over many tasks.
    """
    counts = df.groupBy(*group, bucket_col).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*group).orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, bucket_col, F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    ranked = df.join(offsets, [*group, bucket_col]).withColumn(
        "position",
        (F.row_number().over(Window.partitionBy(*group, bucket_col).orderBy(order_col)) - 1 + F.col("_offset")).cast("int"),
    )
    return ranked.drop("_offset")


def published_entries(replayed: DataFrame) -> DataFrame:
    """One row per published entry: ``receiver, close_event_id, position, entry``.

    A publication with an empty buffer gives one row with NULL position and entry.
    """
    buffered = replayed.where((F.col("outcome") == "row_buffered") & F.col("close_event_id").isNotNull())
    entries = ordinal_in_group(buffered, ["receiver", "close_event_id"], "event_id", "_bucket").select(
        "receiver", "close_event_id", "position", F.col("body").alias("entry")
    )
    closes = replayed.where(F.col("outcome") == "published").select("receiver", F.col("event_id").alias("close_event_id"))
    empty = closes.join(entries.select("close_event_id").distinct(), "close_event_id", "left_anti").select(
        "receiver", "close_event_id", F.lit(None).cast("int").alias("position"), F.lit(None).cast("string").alias("entry")
    )
    return entries.unionByName(empty)


def outcome_counts(replayed: DataFrame) -> DataFrame:
    """Per receiver, the number of requests with each outcome (zeros included)."""
    wide = replayed.groupBy("receiver").agg(*[F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES])
    stack = ", ".join(f"'{o}', {o}" for o in OUTCOMES)
    return wide.select("receiver", F.expr(f"stack({len(OUTCOMES)}, {stack}) AS (outcome, requests)")).select(
        "receiver", "outcome", F.col("requests").cast("bigint")
    )
