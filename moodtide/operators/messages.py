"""DataFrame operators from raw messages to kept posts.

Every job starts here: parse each message once, classify it, take its text
and keep the posts that mention a tracked keyword. Redeliveries (rows with a
``seq`` already landed) are removed *after* the rows are reduced to a few
narrow columns, so the de-duplication shuffle carries ids and labels rather
than whole JSON documents. This is sound because rows with equal ``seq`` are
exact copies, so every copy yields the same narrow row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.functions import messages as M
from moodtide.functions.text import DEFAULT_KEYWORDS, mentions_any
from moodtide.operators.fence import with_fenced_columns

_PARSED, _IS_OBJECT, _KIND = "_message_parsed", "_message_is_object", "_message_kind"

# Fields of a post: the member that each comes from, and how it is read.
POST_FIELDS: dict[str, tuple[str, Callable[[Column, Column], Column]]] = {
    "text": ("text variant", lambda raw, p: M.scalar_text(raw, p, "text")),
    "id": ("id variant", lambda raw, p: M.integer_member(p, "id")),
    "screen_name": ("user struct<screen_name: variant>", lambda raw, p: M.string_member(p, "user.screen_name")),
    "lang": ("lang variant", lambda raw, p: M.string_member(p, "lang")),
    "timestamp_ms": ("timestamp_ms variant", lambda raw, p: M.scalar_text(raw, p, "timestamp_ms")),
    "shared_id": ("retweeted_status struct<id: variant>", lambda raw, p: M.integer_member(p, "retweeted_status.id")),
    "answered_id": ("in_reply_to_status_id variant", lambda raw, p: M.integer_member(p, "in_reply_to_status_id")),
    "deleted_id": ("delete struct<status: struct<id: variant>>", lambda raw, p: M.integer_member(p, "delete.status.id")),
    "hashtags": ("entities struct<hashtags: variant>", lambda raw, p: M.hashtag_texts(p)),
}


def classify(
    df: DataFrame, raw_col: str = "raw", fields: Sequence[str] = ("text",), any_object: bool = False
) -> DataFrame:
    """Messages with ``kind``, ``is_object`` and the requested post fields.

    Fields are NULL for messages that are not records, or with ``any_object``
    for messages that are not JSON objects (notices and ``{}`` then count).
    Available fields: ``text``, ``id``, ``screen_name``, ``lang``, ``timestamp_ms``,
    ``shared_id`` (the post that this one shares), ``answered_id`` (the post that
    it answers), ``deleted_id`` (the post that a notice takes back) and ``hashtags``.

    The message is parsed once, into the members that the fields need. What is
    derived from it comes from one-row ``inline`` generators, each reading the
    columns of the one before. A generator is a fence: filters on its columns
    cannot be pushed below it, so Catalyst cannot copy the parse, or the tests of
    the kind, into each expression that refers to them.
    """
    raw, parsed = F.col(raw_col), F.col(_PARSED)
    members = M.parse_members(raw, [POST_FIELDS[f][0] for f in fields])
    told = with_fenced_columns(df.withColumn(_PARSED, members), {_IS_OBJECT: M.is_json_object(raw, parsed)})
    told = with_fenced_columns(told, {_KIND: M.message_kind(raw, F.col(_IS_OBJECT))})
    guard = F.col(_IS_OBJECT) if any_object else F.col(_KIND) == M.RECORD
    derived = [F.when(guard, POST_FIELDS[f][1](raw, parsed)).alias(f) for f in fields]
    return told.select(
        *df.columns, F.col(_KIND).alias("kind"), F.col(_IS_OBJECT).alias("is_object"), *([F.inline(F.array(F.struct(*derived)))] if derived else [])
    )


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per landing sequence number.

    Rows with equal ``seq`` are exact copies, and every derived column is a
    deterministic function of the row, so de-duplicating on all (narrow)
    columns equals de-duplicating on ``seq``; it runs as a hash aggregate with
    a map-side partial step rather than a sort-based ``first()``.
    """
    return df.distinct()


def keep_kind(df: DataFrame, *kinds: str) -> DataFrame:
    return df.where(F.col("kind").isin(*kinds))


def posts_with_text(df: DataFrame, raw_col: str = "raw") -> DataFrame:
    """Records (not notices) whose ``text`` is present and not NULL."""
    return classify(df, raw_col).where((F.col("kind") == M.RECORD) & F.col("text").isNotNull())


def kept_posts(
    df: DataFrame,
    keywords: Sequence[str] = DEFAULT_KEYWORDS,
    raw_col: str = "raw",
) -> DataFrame:
    """Posts whose upper-cased text contains any keyword; columns of ``df`` plus ``text``."""
    return (
        posts_with_text(df, raw_col)
        .where(mentions_any(F.col("text"), keywords))
        .drop("kind", "is_object")
    )
