"""Messages, keywords and counts that are rare in feeds, each with the answer worked out by hand."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from moodtide.functions.text import mentions_any
from moodtide.operators.messages import classify
from moodtide.operators.scoring import python_scorer
from moodtide.plans import posts, windows
from moodtide.sources.snapshots import with_entries
from moodtide.streaming import jobs


def write_messages(spark, folder, rows):
    spark.createDataFrame(rows, "seq long, arrival_ts timestamp, raw string").coalesce(1).write.mode("append").parquet(folder)


def at(hour):
    return datetime.datetime(2026, 3, 2, tzinfo=datetime.timezone.utc) + datetime.timedelta(hours=hour)


def test_only_one_json_text_is_a_message(spark):
    # Made-up messages with text after the first value.
    cases = {'{"text":"change"}': "record", '{"text":"change"}}': "malformed", '{"text":"change"} {"x":1}': "malformed",
             '{"text":"x"}],[0': "malformed", '{} {}': "malformed", ' [1, 2] ': "non_record", '{"delete":1}': "delete"}
    df = spark.createDataFrame([(k,) for k in cases], "raw string")
    assert {r.raw: r.kind for r in classify(df, fields=()).collect()} == cases


def test_messages_are_told_apart_once(spark):
    """A message is searched for a ``delete`` key in one place of the plan, whatever reads its kind."""
    feed = spark.createDataFrame([], "raw string")
    plan = classify(feed, fields=("text", "id")).where("kind = 'record' AND text IS NOT NULL")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("array_contains") == 1


def test_json_text_is_kept_as_received(spark):
    """Numbers in every spelling, and repeated keys, of which the last counts."""
    long = "12345678901234567890" * 3
    cases = {
        '{"text":1.50}': "1.50", '{"text":1e5}': "1e5", f'{{"text":{long}}}': long, '{"text":-0, "x":"a 5 \\" 6"}': "-0", '{"text": 7}': "7",
        '{"text":true}': "true", '{"text":null}': None, '{"text":{"text":1.50}}': None, '{"text":[1]}': None, '{"text":"1.50"}': "1.50",
        '{"text":"a","text":"b"}': "b", '{"text":"a","user":{"x":1,"x":{"y":2}}}': "a", '{"text":"\\u0031"}': "1",
    }
    rows = classify(spark.createDataFrame([(k,) for k in cases], "raw string")).collect()
    assert {r.raw: (r.kind, r.text) for r in rows} == {k: ("record", v) for k, v in cases.items()}


def test_repeated_keys_are_valid_json(spark):
    cases = {
        '{"id":{"a":1,"a":2},"text":"x"}': "record", '{"delete":{"a":{"b":1,"b":2},"c":3},"delete":null}': "delete", '{"\\u0064elete":1}': "delete",
        '[{"a":1,"a":2}]': "non_record", '{"user":{"delete":1}}': "record", '{"a":NaN}': "malformed", "{'a':1}": "malformed", '{"a":01}': "malformed",
        '1,"a":2': "malformed", '{"a":1},{"a":2}': "malformed", "": "malformed", " {\n} ": "non_record", "-1.5e3": "non_record", "tru": "malformed",
        '{"a":1},': "malformed", None: "malformed",
    }
    rows = classify(spark.createDataFrame([(k,) for k in cases], "raw string"), fields=("id", "deleted_id")).collect()
    assert {r.raw: r.kind for r in rows} == cases


def test_snapshot_counts_keep_their_text(spark):
    doc = 'var data = [{"sentiment":5,"count":1.50},7,{"sentiment":"x","count":"2e3"},{"count":2e3},{"count":null}];'
    entries = with_entries(spark.createDataFrame([(doc,)], "document string")).first().entries
    assert [(e.position, e.sentiment, e.count_text) for e in entries] == [(0, None, "1.50"), (2, "x", "2e3"), (3, None, "2e3"), (4, None, None)]


def test_late_messages_land_once(spark, tmp_path):
    folder = str(tmp_path / "landed")
    for seq, hour in ((0, 30), (1, 40), (2, 50), (3, 30), (3, 30)):
        write_messages(spark, folder, [(seq, at(hour), '{"text":"change"}')])
    stream = jobs.first_deliveries(jobs.landing_stream(spark, folder, max_files_per_trigger=1))
    query = stream.writeStream.option("checkpointLocation", str(tmp_path / "state")).trigger(availableNow=True).format("parquet").start(str(tmp_path / "out"))
    query.awaitTermination()
    assert sorted(r.seq for r in spark.read.parquet(str(tmp_path / "out")).collect()) == [0, 1, 2, 3]


def test_keywords_with_quotes_and_spaces(spark, tmp_path):
    write_messages(spark, str(tmp_path / "messages.parquet"), [(1, at(0), '{"text":"don\'t police"}'), (2, at(0), '{"text":"an ice cube"}')])
    got = posts.keyword_hit_counts(spark, str(tmp_path), ["DON'T", " ICE "]).collect()
    assert {r.keyword: r.posts for r in got} == {"DON'T": 1, " ICE ": 1}
    df = spark.createDataFrame([("police",)], "text string")
    assert df.where(mentions_any(F.col("text"), [" ICE "])).isEmpty()


def test_latest_arrival_is_utc(spark, tmp_path):
    write_messages(spark, str(tmp_path / "messages.parquet"), [(1, at(23), "{}"), (2, at(5), "{}")])
    assert windows.latest_arrival(spark, str(tmp_path)) == at(23)


def test_scores_must_be_numbers(spark):
    df = spark.createDataFrame([("a",), ("b",)], "text string")
    got = df.select("text", python_scorer(lambda t: "5" if t == "a" else 2)("text").alias("score")).collect()
    assert {r.text: r.score for r in got} == {"a": None, "b": 2.0}


def test_total_beyond_long_is_null(spark):
    doc = 'var data = [{"sentiment":"positive","count":9223372036854775807},{"sentiment":"neutral","count":1},{"sentiment":"negative","count":5}];'
    junk = 'var data = [{"sentiment":"positive","count":1}] junk;'
    rows = with_entries(spark.createDataFrame([(1, doc), (2, junk)], "id int, document string")).orderBy("id").collect()
    assert rows[0].total is None and rows[0].n_entries == 3
    assert rows[1].entries is None
