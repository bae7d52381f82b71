"""Topic tagging by the n-gram join, used for term lists too large to embed.

The join must tag exactly the posts the embedded alternations tag; the tests
force it with a small embed limit and compare.
"""

from __future__ import annotations

import pytest

from moodtide.functions.scoring import Lexicon
from moodtide.functions.text import mentions_any
from moodtide.operators.tagging import topic_pairs
from moodtide.plans import topics
from moodtide.sources.tables import read_lexicon, read_messages, read_watch_terms
from pyspark.sql import functions as F


def test_large_term_list_stays_a_table(spark, small):
    assert isinstance(read_watch_terms(spark, small), dict)
    table = read_watch_terms(spark, small, max_terms=0)
    assert set(table.columns) == {"topic", "term"}


def test_topics_are_matched_once(spark):
    """Each topic's pattern is in one place of the plan, though posts are filtered by their topics."""
    feed = spark.createDataFrame([], "seq long, arrival_ts timestamp, raw string")
    tagged = topics.topic_posts(feed, {"money": ["firstterm"], "dc": ["otherterm"]}, Lexicon({"good": 60}))
    plan = tagged._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("FIRSTTERM") == plan.count("OTHERTERM") == 1


def test_pairs_match_substring_rule(spark):
    # Texts and terms made up for the test; two copies of id 1, a NULL text, blank and short terms.
    texts = [
        (1, "The exchange rate"), (1, "The exchange rate"), (2, "ſwamp drain"), (3, None),
        (4, "a"), (5, "no match here"), (6, "MAGAzine"), (7, ""), (8, "xyz q"),
    ]
    terms = [("money", " change "), ("money", "rate"), ("dc", "swamp"), ("dc", "  "),
             ("short", "q"), ("short", "ab"), ("mag", "maga"), ("letter", "A")]
    posts = spark.createDataFrame(texts, "seq int, text string")
    term_df = spark.createDataFrame(terms, "topic string, term string")
    got = {(r.seq, r.topic) for r in topic_pairs(posts, term_df).collect()}
    by_topic: dict = {}
    for t, term in terms:
        by_topic.setdefault(t, []).append(term)
    want = set()
    for topic, kws in by_topic.items():
        flags = posts.select("seq", mentions_any(F.col("text"), kws).alias("m")).collect()
        want |= {(r.seq, topic) for r in flags if r.m}
    assert got == want
    assert (1, "money") in got and (2, "dc") in got and (6, "mag") in got and (4, "letter") in got


@pytest.mark.parametrize("where", ["medium", "odd"])
def test_join_tagging_equals_embedded(spark, medium, odd, where):
    tables = {"medium": medium, "odd": odd}[where]
    msgs, lex = read_messages(spark, tables), read_lexicon(spark, tables)
    embedded = topics.topic_posts(msgs, read_watch_terms(spark, tables), lex)
    joined = topics.topic_posts(msgs, read_watch_terms(spark, tables, max_terms=0), lex)
    a = sorted(tuple(r) for r in embedded.select("seq", "arrival_ts", "topic", "sentiment").collect())
    b = sorted(tuple(r) for r in joined.select("seq", "arrival_ts", "topic", "sentiment").collect())
    assert a and a == b
