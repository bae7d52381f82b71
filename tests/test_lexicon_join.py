"""The join-based scorer, used for lexicons too large to embed in a plan.

It must give exactly the scores of the embedded scorer; these tests force
the join path with a small embed limit and compare row by row.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from moodtide.functions.scoring import Lexicon
from moodtide.operators.counts import label_counts
from moodtide.operators.messages import posts_with_text
from moodtide.operators.scoring import score_text
from moodtide.plans import posts
from moodtide.plans.feed import labelled_posts
from moodtide.sources.tables import read_lexicon, read_messages, read_table
from moodtide.streaming import jobs
from tests.test_text_and_sampling import FIXTURE_LEXICON, TEXT_CASES


def _as_table(spark, lexicon: Lexicon) -> Lexicon:
    rows = [(t, w, "word") for t, w in lexicon.words.items()]
    rows += [(t, w, "intensifier") for t, w in lexicon.intensifiers.items()]
    return Lexicon(table=spark.createDataFrame(rows, "term string, weight int, kind string"))


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=0, abs_tol=1e-12)


def test_large_lexicon_stays_a_table(spark, small):
    table = read_table(spark, small, "lexicon")
    assert read_lexicon(spark, small).embedded
    lex = Lexicon.from_table(table, max_terms=3)
    assert not lex.embedded
    assert lex.terms("word").count() == table.where("kind = 'word'").count()


def test_join_path_needs_a_key(spark):
    df = spark.createDataFrame([("good",)], "text string")
    with pytest.raises(ValueError):
        score_text(df, _as_table(spark, FIXTURE_LEXICON))


def test_join_path_matches_examples(spark):
    # Texts made up for the test; id 99 is a second copy of id 0 and id 98 has no text.
    rows = [(i, t) for i, (t, *_) in enumerate(TEXT_CASES)] + [(99, TEXT_CASES[0][0]), (98, None)]
    df = spark.createDataFrame(rows, "id int, text string")
    got = {
        (r.id, r.text): (r.polarity, r.sentiment)
        for r in score_text(df, _as_table(spark, FIXTURE_LEXICON), key="id").collect()
    }
    assert len(got) == len(rows)
    for i, (text, _, pol, label) in enumerate(TEXT_CASES):
        p, s = got[(i, text)]
        assert _same(p, pol) and s == label, text
    assert got[(99, TEXT_CASES[0][0])] == got[(0, TEXT_CASES[0][0])]
    assert got[(98, None)] == (None, None)


@pytest.mark.parametrize("where", ["medium", "odd"])
def test_join_path_equals_embedded_on_feed(spark, medium, odd, where):
    tables = {"medium": medium, "odd": odd}[where]
    embedded = read_lexicon(spark, tables)
    as_table = Lexicon.from_table(read_table(spark, tables, "lexicon"), max_terms=0)
    # Copies of a seq stay in: the join path must give each copy the same score.
    texts = posts_with_text(read_messages(spark, tables)).select("seq", "text")
    a = score_text(texts, embedded).groupBy("seq").agg(F.collect_set(F.struct("polarity", "sentiment")).alias("a"))
    b = score_text(texts, as_table, key="seq").groupBy("seq").agg(
        F.collect_set(F.struct("polarity", "sentiment")).alias("b"), F.count("*").alias("n")
    )
    n_in = texts.groupBy("seq").count()
    joined = a.join(b, "seq", "full").join(n_in, "seq", "full").collect()
    assert joined
    for r in joined:
        assert r.n == r["count"], r.seq
        assert len(r.a) == 1 and len(r.b) == 1, r.seq
        assert _same(r.a[0].polarity, r.b[0].polarity) and r.a[0].sentiment == r.b[0].sentiment, r.seq


def test_counting_job_with_table_lexicon(spark, medium):
    lex = Lexicon.from_table(read_table(spark, medium, "lexicon"), max_terms=0)
    by_join = posts.score_posts(spark, medium, lexicon=lex).orderBy("seq").collect()
    embedded = posts.score_posts(spark, medium).orderBy("seq").collect()
    assert len(by_join) == len(embedded)
    for x, y in zip(by_join, embedded):
        assert x.seq == y.seq and x.text == y.text and x.sentiment == y.sentiment
        assert _same(x.polarity, y.polarity)


def test_stream_with_many_terms_equals_batch(spark, small, tmp_path):
    known = read_lexicon(spark, small)
    words = {f"filler{chr(97 + n % 26)}{n}": n % 100 - 50 for n in range(50_000)} | known.words
    many = Lexicon(words, known.intensifiers)
    stream = jobs.landing_stream(spark, small, file_pattern="messages.parquet")
    jobs.running_counts_query(stream, many, f"{tmp_path}/counts", f"{tmp_path}/ck", trigger={"availableNow": True}).awaitTermination()
    got = {r.sentiment: r["count"] for r in spark.read.parquet(f"{tmp_path}/counts").collect()}
    batch = label_counts(labelled_posts(read_messages(spark, small), _as_table(spark, many), columns=("seq", "sentiment")))
    assert got == {r.sentiment: r["count"] for r in batch.collect()} and len(got) == 3
