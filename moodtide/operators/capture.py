"""The first N messages of a feed by arrival, without shuffling the feed.

Copies of a message share ``(arrival_ts, seq)``. The first K keys in that
order are found with a top-K (each partition keeps its best K, one small
merge); de-duplicated, they give the first N distinct messages unless copies
used up places, in which case K doubles. The N keys then fetch their rows. They
are cached by then, so Spark knows their size and broadcasts them if they are few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ORDER = ("arrival_ts", "seq")


def first_n_keys(messages: DataFrame, n: int) -> DataFrame:
    keys = messages.select(*ORDER)
    k = max(n + n // 10 + 16, 1)
    while True:
        top = keys.orderBy(*ORDER).limit(k).distinct().orderBy(*ORDER).limit(n).cache()
        found = top.count()
        if found >= n or k >= 2 ** 31 - 1:
            return top
        total = keys.limit(k).count()
        if total < k:
            return top
        k = min(2 * k, 2 ** 31 - 1)


def first_n(messages: DataFrame, n: int) -> DataFrame:
    """The first ``n`` distinct messages by ``(arrival_ts, seq)``, all columns."""
    if n <= 0:
        return messages.limit(0)
    keys = first_n_keys(messages, n)
    return messages.join(keys, list(ORDER), "left_semi").dropDuplicates(["seq"])
