"""Reference SQL (DuckDB dialect) that states what the batch jobs return.

Each ``*_SQL`` constant is an independent, set-based statement of one job's
result over the input tables registered as views under their own names.
The test suite runs them in DuckDB and compares with the Spark jobs; they
are written for clarity, not speed, and share the common steps below.
"""

from __future__ import annotations

# Message kinds and post text. One row per distinct message (copies of a
# seq are identical). JSON objects with a top-level "delete" key are notices.
FEED_CTES = r"""
msg AS (SELECT DISTINCT seq, arrival_ts, raw FROM messages),
parsed AS (
  SELECT seq, arrival_ts, raw, CASE WHEN json_valid(raw) THEN raw::JSON END AS j FROM msg
),
classified AS (
  SELECT seq, arrival_ts, raw, j,
    j IS NOT NULL AND json_type(j) = 'OBJECT' AS is_object,
    CASE WHEN j IS NULL THEN 'malformed'
         WHEN json_type(j) <> 'OBJECT' OR len(json_keys(j)) = 0 THEN 'non_record'
         WHEN list_contains(json_keys(j), 'delete') THEN 'delete'
         ELSE 'record' END AS kind
  FROM parsed
),
records AS (
  SELECT seq, arrival_ts, raw, j, kind, is_object,
    CASE WHEN kind = 'record'
          AND json_type(j, '$.text') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN')
         THEN j ->> '$.text' END AS text
  FROM classified
)"""

DEFAULT_KEYWORD_REGEX = "TRUMP|MAGA|DICTATOR|IMPEACH|SWAMP|DRAIN|CHANGE"


def labelled_ctes(source: str = "kept", lexicon: str = "lexicon") -> str:
    """Tokens, per-hit contributions and labels for rows of ``source(seq, text)``."""
    return rf"""
toks AS (
  SELECT seq, regexp_extract_all(lower(regexp_replace(text, '[^\x00-\x7F]+', ' ', 'g')),
                                 '[a-z]+(?:''[a-z]+)?|[.!?,;]') AS t
  FROM {source}
),
tok_rows AS (
  SELECT seq, t, unnest(range(1, len(t) + 1)) AS i FROM toks
),
tok_ctx AS (
  SELECT seq, t[i] AS tok,
         CASE WHEN i > 1 THEN t[i - 1] END AS prev,
         CASE WHEN i > 2 THEN t[i - 2] END AS prev2
  FROM tok_rows
),
contrib AS (
  SELECT c.seq,
         greatest(-10000, least(10000, w.weight::BIGINT * coalesce(m.weight, 100)::BIGINT))
         * CASE WHEN coalesce(
                  (CASE WHEN m.term IS NOT NULL THEN c.prev2 ELSE c.prev END) IN ('not', 'no', 'never')
                  OR suffix(CASE WHEN m.term IS NOT NULL THEN c.prev2 ELSE c.prev END, 'n''t'), false)
                THEN -1 ELSE 2 END AS v
  FROM tok_ctx c
  JOIN {lexicon} w ON w.kind = 'word' AND w.term = c.tok
  LEFT JOIN {lexicon} m ON m.kind = 'intensifier' AND m.term = c.prev
),
polar AS (
  SELECT s.seq,
         CASE WHEN s.text IS NULL THEN NULL
              WHEN count(c.v) = 0 THEN 0::DOUBLE
              ELSE sum(c.v)::DOUBLE / (20000 * count(c.v))::DOUBLE END AS polarity
  FROM {source} s LEFT JOIN contrib c ON c.seq = s.seq
  GROUP BY s.seq, s.text
),
labelled AS (
  SELECT s.*, p.polarity,
         CASE WHEN p.polarity > 0 THEN 'positive' WHEN p.polarity = 0 THEN 'neutral'
              WHEN p.polarity < 0 THEN 'negative' END AS sentiment
  FROM {source} s JOIN polar p ON p.seq = s.seq
)"""


def kept_cte(keyword_regex: str = DEFAULT_KEYWORD_REGEX) -> str:
    return f"""
kept AS (
  SELECT seq, arrival_ts, text FROM records
  WHERE kind = 'record' AND text IS NOT NULL AND regexp_matches(upper(text), '{keyword_regex}')
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"


LABELLED_FEED = _with(FEED_CTES, kept_cte(), labelled_ctes())

KEYWORD_FILTER_SQL = _with(FEED_CTES, kept_cte()) + "SELECT seq, arrival_ts, text FROM kept"

DROP_DELETE_NOTICES_SQL = _with(FEED_CTES) + "SELECT seq, raw FROM classified WHERE is_object AND kind <> 'delete'"

DROP_NON_RECORDS_SQL = _with(FEED_CTES) + "SELECT seq, raw FROM classified WHERE kind IN ('record', 'delete')"

REQUIRE_TEXT_SQL = _with(FEED_CTES) + "SELECT seq, text FROM records WHERE text IS NOT NULL"

PROJECT_TEXT_SQL = _with(FEED_CTES, kept_cte()) + "SELECT seq, text FROM kept"

LABEL_TABLE_SQL = LABELLED_FEED + "SELECT sentiment FROM labelled"

SCORE_POSTS_SQL = (
    _with(FEED_CTES, "\nposts AS (SELECT seq, text FROM records WHERE text IS NOT NULL)", labelled_ctes("posts"))
    + "SELECT seq, text, polarity, sentiment FROM labelled"
)

POLARITY_SCORE_SQL = LABELLED_FEED + "SELECT seq, text, polarity FROM labelled"

SENTIMENT_LABEL_SQL = LABELLED_FEED + "SELECT seq, polarity, sentiment FROM labelled"

SENTIMENT_COUNTS_SQL = LABELLED_FEED + "SELECT sentiment, count(*)::BIGINT AS count FROM labelled GROUP BY sentiment"

SCORED_KEYWORD_POSTS_SQL = LABELLED_FEED + (
    "SELECT seq, arrival_ts, text, regexp_replace(text, '[^\\x00-\\x7F]+', ' ', 'g') AS clean_text, "
    "polarity, sentiment FROM labelled"
)

ASCII_SANITIZE_SQL = _with(FEED_CTES) + (
    "SELECT seq, text, regexp_replace(text, '[^\\x00-\\x7F]+', ' ', 'g') AS clean_text "
    "FROM records WHERE text IS NOT NULL"
)

SCORE_DOCUMENTS_SQL = (
    _with("\ndocs AS (SELECT doc_id AS seq, text FROM documents)", labelled_ctes("docs"))
    + "SELECT seq AS doc_id, polarity, sentiment FROM labelled"
)

KEYWORD_HIT_COUNTS_SQL = _with(
    FEED_CTES,
    "\nkw(keyword) AS (VALUES ('TRUMP'), ('MAGA'), ('DICTATOR'), ('IMPEACH'), ('SWAMP'), ('DRAIN'), ('CHANGE'))",
) + (
    "SELECT kw.keyword, count(r.seq)::BIGINT AS posts FROM kw "
    "LEFT JOIN records r ON r.text IS NOT NULL AND contains(upper(r.text), kw.keyword) GROUP BY kw.keyword"
)

INGEST_QUALITY_COUNTS_SQL = _with(
    FEED_CTES,
    f"""
staged AS (
  SELECT seq, CASE WHEN kind = 'malformed' THEN 'malformed'
                   WHEN kind = 'non_record' THEN 'non_record'
                   WHEN kind = 'delete' THEN 'delete_notice'
                   WHEN text IS NULL THEN 'no_text'
                   WHEN NOT regexp_matches(upper(text), '{DEFAULT_KEYWORD_REGEX}') THEN 'no_keyword'
                   ELSE 'kept' END AS stage
  FROM records
),
stages(stage) AS (VALUES ('malformed'), ('non_record'), ('delete_notice'), ('no_text'), ('no_keyword'), ('kept'))""",
) + """
SELECT s.stage, count(t.seq)::BIGINT AS messages FROM stages s LEFT JOIN staged t USING (stage) GROUP BY s.stage
UNION ALL SELECT 'rows', count(*)::BIGINT FROM messages
UNION ALL SELECT 'messages', count(DISTINCT seq)::BIGINT FROM messages
UNION ALL SELECT 'redelivered', (count(*) - count(DISTINCT seq))::BIGINT FROM messages"""


def sliding_sql(size_s: int, slide_s: int) -> str:
    n = size_s // slide_s
    return LABELLED_FEED + f"""
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + {size_s * 1_000_000}) AS window_end,
       sentiment, count(*)::BIGINT AS count
FROM (SELECT sentiment,
             epoch_us(arrival_ts) - (epoch_us(arrival_ts) % {slide_s * 1_000_000}) - k * {slide_s * 1_000_000} AS ws
      FROM labelled, range({n}) r(k) WHERE arrival_ts IS NOT NULL)
GROUP BY ws, sentiment"""


SLIDING_COUNTS_HOUR_SQL = sliding_sql(3600, 300)
SLIDING_COUNTS_DAY_SQL = sliding_sql(86400, 3600)


def _report_select(source: str, keys: str) -> str:
    """Report columns over ``source(keys..., sentiment, count, total)`` (counts are positive)."""
    return f"""
SELECT {keys}sentiment, count, {{total}}
       CASE sentiment WHEN 'negative' THEN '\U0001F621' WHEN 'positive' THEN '\U0001F604' ELSE '\U0001F610' END AS emoji,
       CASE sentiment WHEN 'negative' THEN '#cc422c' WHEN 'positive' THEN '#2cca3a' ELSE '#e8da3a' END AS color,
       printf('%d.%02d%%', bp // 100, bp % 100) AS percent,
       (CASE sentiment WHEN 'negative' THEN '\U0001F621' WHEN 'positive' THEN '\U0001F604' ELSE '\U0001F610' END)
         || ' : ' || printf('%d.%02d%%', bp // 100, bp % 100) AS caption
FROM (SELECT *, ((20000 * count + total) // (2 * total))::BIGINT AS bp FROM {source})"""


def _windowed(size_s: int, slide_s: int) -> str:
    n = size_s // slide_s
    return f""",
win AS (
  SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + {size_s * 1_000_000}) AS window_end,
         sentiment, count(*)::BIGINT AS count
  FROM (SELECT sentiment,
               epoch_us(arrival_ts) - (epoch_us(arrival_ts) % {slide_s * 1_000_000}) - k * {slide_s * 1_000_000} AS ws
        FROM labelled, range({n}) r(k) WHERE arrival_ts IS NOT NULL)
  GROUP BY ws, sentiment
),
win_total AS (
  SELECT *, sum(count) OVER (PARTITION BY window_start)::BIGINT AS total FROM win
)
"""


def window_report_sql(size_s: int, slide_s: int) -> str:
    return (LABELLED_FEED.rstrip("\n") + _windowed(size_s, slide_s)
            + _report_select("win_total", "window_start, window_end, ").replace("{total}", "total,"))


HOURLY_WINDOW_REPORT_SQL = window_report_sql(3600, 300)
DAILY_WINDOW_REPORT_SQL = window_report_sql(86400, 3600)

OVERALL_SENTIMENT_REPORT_SQL = LABELLED_FEED.rstrip("\n") + """,
overall AS (
  SELECT sentiment, count(*)::BIGINT AS count, sum(count(*)) OVER ()::BIGINT AS total FROM labelled GROUP BY sentiment
)
""" + _report_select("overall", "").replace("{total}", "")

COUNT_PAYLOAD_SQL = LABELLED_FEED.rstrip("\n") + _windowed(3600, 300) + """
SELECT window_end, sentiment, '{"sentiment":"' || sentiment || '","count":' || count || '}' AS payload FROM win"""

SNAPSHOT_DOCUMENT_SQL = LABELLED_FEED.rstrip("\n") + _windowed(3600, 300) + """
SELECT window_end,
       'var data = [' || string_agg('{"sentiment":"' || sentiment || '","count":' || count || '}', ',' ORDER BY sentiment)
       || '];' AS document
FROM win GROUP BY window_end"""


def rewindow_sql(size_s: int, slide_s: int) -> str:
    n = size_s // slide_s
    return LABELLED_FEED.rstrip("\n") + _windowed(size_s, slide_s) + f"""
SELECT make_timestamp(os) AS window_start, make_timestamp(os + {size_s * 1_000_000}) AS window_end,
       sentiment, n, count(*)::BIGINT AS count
FROM (SELECT sentiment, count AS n, epoch_us(window_start) + k * {slide_s * 1_000_000} AS os
      FROM win, range({n}) r(k))
GROUP BY os, sentiment, n"""


REWINDOW_COUNTS_SQL = rewindow_sql(3600, 300)
REWINDOW_COUNTS_DAY_SQL = rewindow_sql(86400, 3600)

CURRENT_WINDOW_SQL = LABELLED_FEED.rstrip("\n") + """,
bounds AS (
  SELECT epoch_us(max(arrival_ts)) - epoch_us(max(arrival_ts)) % 300000000 AS end_us FROM messages
)
SELECT make_timestamp(b.end_us) AS window_end, l.sentiment, count(*)::BIGINT AS count
FROM labelled l, bounds b
WHERE epoch_us(l.arrival_ts) >= b.end_us - 3600000000 AND epoch_us(l.arrival_ts) < b.end_us
GROUP BY b.end_us, l.sentiment"""

_TOPIC_CTES = r"""
terms AS (
  SELECT DISTINCT topic, upper(trim(term)) AS kw FROM watch_terms WHERE trim(term) <> ''
),
tagged AS (
  SELECT DISTINCT r.seq, r.arrival_ts, r.text, t.topic
  FROM records r JOIN terms t ON contains(upper(r.text), t.kw)
  WHERE r.text IS NOT NULL
),
topic_text AS (SELECT DISTINCT seq, arrival_ts, text FROM tagged)"""

TOPIC_SENTIMENT_COUNTS_SQL = _with(FEED_CTES, _TOPIC_CTES, labelled_ctes("topic_text")) + """
SELECT t.topic, l.sentiment, count(*)::BIGINT AS count
FROM tagged t JOIN labelled l ON l.seq = t.seq GROUP BY t.topic, l.sentiment"""

TOPIC_HOUR_WINDOWS_SQL = _with(FEED_CTES, _TOPIC_CTES, labelled_ctes("topic_text")) + """
SELECT topic, make_timestamp(ws) AS window_start, make_timestamp(ws + 3600000000) AS window_end,
       sentiment, count(*)::BIGINT AS count
FROM (SELECT t.topic, l.sentiment,
             epoch_us(l.arrival_ts) - (epoch_us(l.arrival_ts) % 300000000) - k * 300000000 AS ws
      FROM tagged t JOIN labelled l ON l.seq = t.seq, range(12) r(k))
GROUP BY topic, ws, sentiment"""

TOPIC_WINDOW_REPORT_SQL = _with(FEED_CTES, _TOPIC_CTES, labelled_ctes("topic_text"), """
topic_win AS (
  SELECT topic, make_timestamp(ws) AS window_start, make_timestamp(ws + 3600000000) AS window_end,
         sentiment, count(*)::BIGINT AS count
  FROM (SELECT t.topic, l.sentiment,
               epoch_us(l.arrival_ts) - (epoch_us(l.arrival_ts) % 300000000) - k * 300000000 AS ws
        FROM tagged t JOIN labelled l ON l.seq = t.seq, range(12) r(k))
  GROUP BY topic, ws, sentiment
),
topic_win_total AS (
  SELECT *, sum(count) OVER (PARTITION BY topic, window_start)::BIGINT AS total FROM topic_win
)""") + _report_select("topic_win_total", "topic, window_start, window_end, ").replace("{total}", "total,")


# Snapshot documents: entries of readable documents, parsed counts, totals.
SNAPSHOT_CTES = r"""
sd AS (
  SELECT snapshot_id, receiver, written_at,
         regexp_extract(document, '(?s)^\s*var\s+data\s*=\s*(.*?)\s*;?\s*$', 1) AS body
  FROM snapshot_docs
),
sr AS (
  SELECT *, CASE WHEN json_valid(body) AND json_type(body::JSON) = 'ARRAY' THEN body::JSON END AS arr FROM sd
),
se AS (
  SELECT snapshot_id, receiver, written_at, arr, unnest(range(json_array_length(arr)::BIGINT)) AS position
  FROM sr WHERE arr IS NOT NULL
),
entries AS (
  SELECT snapshot_id, receiver, written_at, position::INTEGER AS position, el,
         CASE WHEN json_type(el, '$.sentiment') = 'VARCHAR' THEN el ->> '$.sentiment' END AS sentiment,
         CASE WHEN json_type(el, '$.count') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
              THEN el ->> '$.count' END AS count_text
  FROM (SELECT *, json_extract(arr, '$[' || position || ']') AS el FROM se)
  WHERE json_type(el) = 'OBJECT'
),
counted AS (
  SELECT *, TRY_CAST(NULLIF(regexp_extract(count_text, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT) AS count FROM entries
),
totals AS (
  SELECT sr.snapshot_id, count(c.position)::BIGINT AS n_entries, sum(c.count)::BIGINT AS total
  FROM sr LEFT JOIN counted c ON c.snapshot_id = sr.snapshot_id GROUP BY sr.snapshot_id
),
reported AS (
  SELECT c.*, t.total,
         CASE WHEN t.total <> 0 THEN c.count::DOUBLE * 100 / t.total::DOUBLE END AS share,
         CASE WHEN t.total <> 0 THEN floor((20000 * c.count::DOUBLE + t.total) / (2 * t.total::DOUBLE))::BIGINT END AS bp,
         CASE c.sentiment WHEN 'negative' THEN '\U0001F621' WHEN 'positive' THEN '\U0001F604' ELSE '\U0001F610' END AS emoji,
         CASE c.sentiment WHEN 'negative' THEN '#cc422c' WHEN 'positive' THEN '#2cca3a' ELSE '#e8da3a' END AS color
  FROM counted c JOIN totals t ON t.snapshot_id = c.snapshot_id
),
formatted AS (
  SELECT *, printf('%s%d.%02d%%', CASE WHEN bp < 0 THEN '-' ELSE '' END, abs(bp) // 100, abs(bp) % 100) AS percent
  FROM reported
)"""
# the emoji per label: pouting, smiling and neutral face
for _escaped, _char in (("\\U0001F621", "\U0001F621"), ("\\U0001F604", "\U0001F604"), ("\\U0001F610", "\U0001F610")):
    SNAPSHOT_CTES = SNAPSHOT_CTES.replace(_escaped, _char)

SNAPSHOT_SCAN_SQL = _with(SNAPSHOT_CTES) + "SELECT snapshot_id, position, sentiment, count_text FROM entries"
PARSE_COUNT_SQL = _with(SNAPSHOT_CTES) + "SELECT snapshot_id, position, count_text, count FROM counted"
DISPLAY_ATTRIBUTES_SQL = _with(SNAPSHOT_CTES) + "SELECT snapshot_id, position, sentiment, emoji, color FROM reported"
TOTAL_COUNT_SQL = _with(SNAPSHOT_CTES) + "SELECT snapshot_id, n_entries AS entries, total FROM totals"
SENTIMENT_SHARE_SQL = _with(SNAPSHOT_CTES) + "SELECT snapshot_id, position, count, total, share FROM reported"
PERCENT_CAPTION_SQL = _with(SNAPSHOT_CTES) + (
    "SELECT snapshot_id, position, percent, CASE WHEN percent IS NOT NULL THEN emoji || ' : ' || percent END AS caption "
    "FROM formatted"
)
SNAPSHOT_REPORT_SQL = _with(SNAPSHOT_CTES) + """
SELECT f.receiver, f.position, f.sentiment, f.count, f.emoji, f.color, f.percent,
       CASE WHEN f.percent IS NOT NULL THEN f.emoji || ' : ' || f.percent END AS caption
FROM formatted f
JOIN (SELECT receiver, arg_max(snapshot_id, (written_at, snapshot_id)) AS snapshot_id FROM snapshot_docs GROUP BY receiver) n
  ON n.snapshot_id = f.snapshot_id"""


RECEIVER_CTES = r"""
req AS (
  SELECT receiver, event_id, body,
    CASE WHEN path = '/SetFlag' THEN
      CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' AND json_type(body::JSON, '$.val') = 'BOOLEAN'
           THEN CASE WHEN (body::JSON ->> '$.val') = 'true' THEN 'open' ELSE 'close' END
           ELSE 'other_flag' END
    ELSE 'row' END AS req,
    CASE WHEN json_valid(body) THEN json_type(body::JSON) IN ('OBJECT', 'ARRAY') ELSE false END AS parsable
  FROM receiver_log
),
scanned AS (
  SELECT *,
    last_value(CASE WHEN req IN ('open', 'close') THEN req END IGNORE NULLS)
      OVER (PARTITION BY receiver ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_flag,
    first_value(CASE WHEN req = 'close' THEN event_id END IGNORE NULLS)
      OVER (PARTITION BY receiver ORDER BY event_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_close
  FROM req
),
outcomes AS (
  SELECT *,
    CASE WHEN req = 'open' AND coalesce(prev_flag, 'close') <> 'open' THEN 'opened'
         WHEN req = 'close' AND prev_flag = 'open' THEN 'published'
         WHEN req <> 'row' THEN 'flag_ignored'
         WHEN coalesce(prev_flag, 'close') <> 'open' THEN 'row_closed'
         WHEN parsable THEN 'row_buffered' ELSE 'row_unparsed' END AS outcome
  FROM scanned
)"""

RECEIVER_SNAPSHOTS_SQL = _with(RECEIVER_CTES) + """
SELECT receiver, next_close AS close_event_id,
       (row_number() OVER (PARTITION BY receiver, next_close ORDER BY event_id) - 1)::INTEGER AS position, body AS entry
FROM outcomes WHERE outcome = 'row_buffered' AND next_close IS NOT NULL
UNION ALL
SELECT p.receiver, p.event_id, NULL, NULL FROM outcomes p
WHERE p.outcome = 'published'
  AND NOT EXISTS (SELECT 1 FROM outcomes b WHERE b.outcome = 'row_buffered' AND b.next_close = p.event_id)"""

RECEIVER_CURRENT_DOCUMENT_SQL = """
WITH snaps AS (""" + RECEIVER_SNAPSHOTS_SQL + """
),
newest AS (SELECT receiver, max(close_event_id) AS close_event_id FROM snaps GROUP BY receiver)
SELECT s.receiver, s.close_event_id,
       'var data = [' || coalesce(string_agg(s.entry, ',' ORDER BY s.position) FILTER (WHERE s.position IS NOT NULL), '')
         || '];' AS document
FROM snaps s JOIN newest n ON s.receiver = n.receiver AND s.close_event_id = n.close_event_id
GROUP BY s.receiver, s.close_event_id"""

RECEIVER_PROTOCOL_AUDIT_SQL = _with(RECEIVER_CTES, """
names(outcome) AS (VALUES ('opened'), ('published'), ('flag_ignored'), ('row_buffered'), ('row_closed'), ('row_unparsed'))""") + """
SELECT r.receiver, n.outcome, count(o.event_id)::BIGINT AS requests
FROM (SELECT DISTINCT receiver FROM receiver_log) r CROSS JOIN names n
LEFT JOIN outcomes o ON o.receiver = r.receiver AND o.outcome = n.outcome
GROUP BY r.receiver, n.outcome"""


JSON_LINES_SCAN_SQL = _with(FEED_CTES) + """
SELECT seq, NOT is_object AS corrupt,
       CASE WHEN is_object AND json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.id' AS BIGINT) END AS id,
       CASE WHEN is_object AND json_type(j, '$.text') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN')
            THEN j ->> '$.text' END AS text,
       CASE WHEN is_object AND json_type(j, '$.user.screen_name') = 'VARCHAR' THEN j ->> '$.user.screen_name' END AS screen_name,
       CASE WHEN is_object AND json_type(j, '$.lang') = 'VARCHAR' THEN j ->> '$.lang' END AS lang
FROM classified"""

QUARANTINE_MALFORMED_SQL = _with(FEED_CTES) + "SELECT seq, arrival_ts, raw FROM classified WHERE kind = 'malformed'"

CAPTURE_FIRST_N_SQL = "SELECT DISTINCT seq, arrival_ts, raw FROM messages ORDER BY arrival_ts, seq LIMIT 1000"


ARCHIVE_CTES = r"""
lines AS (
  SELECT file_name, generate_subscripts(string_split(content, chr(10)), 1) AS line_no,
         unnest(string_split(content, chr(10))) AS line
  FROM archive_files
),
starts AS (
  SELECT *, CASE WHEN line_no = 1 OR regexp_matches(line, '^[^\s}\]]') THEN 1 ELSE 0 END AS is_start FROM lines
),
grouped AS (
  SELECT *, sum(is_start) OVER (PARTITION BY file_name ORDER BY line_no) AS piece FROM starts
),
pieces AS (
  SELECT file_name, piece,
         regexp_replace(string_agg(line, chr(10) ORDER BY line_no), '[ \t\n\r\f\x0B]+$', '') AS doc
  FROM grouped GROUP BY file_name, piece
),
docs AS (
  SELECT file_name, (row_number() OVER (PARTITION BY file_name ORDER BY piece) - 1)::INTEGER AS doc_index, doc,
         json_valid(doc) AS valid
  FROM pieces WHERE doc <> ''
)"""

PRETTY_ARCHIVE_SCAN_SQL = _with(ARCHIVE_CTES) + "SELECT file_name, doc_index, doc, valid FROM docs"

_ARCHIVE_KEPT = r"""
archive_records AS (
  SELECT row_number() OVER () AS seq, doc::JSON AS j FROM docs WHERE valid
),
archive_kept AS (
  SELECT seq, j ->> '$.text' AS text,
         CASE WHEN json_type(j, '$.timestamp_ms') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
               AND regexp_matches(j ->> '$.timestamp_ms', '^[0-9]+$')
              THEN TRY_CAST(j ->> '$.timestamp_ms' AS BIGINT) END AS ms
  FROM archive_records
  WHERE json_type(j) = 'OBJECT' AND len(json_keys(j)) > 0 AND NOT list_contains(json_keys(j), 'delete')
    AND json_type(j, '$.text') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN')
    AND regexp_matches(upper(j ->> '$.text'), 'TRUMP|MAGA|DICTATOR|IMPEACH|SWAMP|DRAIN|CHANGE')
)"""

ARCHIVE_SENTIMENT_COUNTS_SQL = _with(ARCHIVE_CTES, _ARCHIVE_KEPT, labelled_ctes("archive_kept")) + (
    "SELECT sentiment, count(*)::BIGINT AS count FROM labelled GROUP BY sentiment"
)

ARCHIVE_DAY_WINDOWS_SQL = _with(ARCHIVE_CTES, _ARCHIVE_KEPT, labelled_ctes("archive_kept")) + """
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 86400000000) AS window_end, sentiment, count(*)::BIGINT AS count
FROM (SELECT sentiment, ms * 1000 - ((ms * 1000) % 3600000000) - k * 3600000000 AS ws
      FROM labelled, range(24) r(k) WHERE ms IS NOT NULL)
GROUP BY ws, sentiment"""


FEED_INGEST_SQL = "SELECT DISTINCT seq, arrival_ts, raw FROM messages"
STREAM_ARCHIVE_SINK_SQL = "SELECT DISTINCT seq, raw FROM messages"
STREAM_RUNNING_COUNTS_SQL = SENTIMENT_COUNTS_SQL

LANDING_WINDOW_SENTIMENT_SQL = LABELLED_FEED.rstrip("\n") + _windowed(3600, 300) + """
SELECT window_start, window_end, sentiment, count FROM win
WHERE epoch_us(window_end) <= (SELECT epoch_us(max(arrival_ts)) FROM messages) - 7 * 3600000000"""

SNAPSHOT_PUBLISH_SQL = LABELLED_FEED.rstrip("\n") + _windowed(3600, 300) + "SELECT window_end, sentiment, count FROM win"

PUSH_COUNTS_SQL = LABELLED_FEED.rstrip("\n") + _windowed(3600, 300) + """
SELECT window_end, sentiment, count, '{"sentiment":"' || sentiment || '","count":' || count || '}' AS payload FROM win"""

SLIDE_EVENT_ORDER_SQL = LABELLED_FEED.rstrip("\n") + _windowed(3600, 300) + """,
events AS (
  SELECT window_end, 'row' AS kind, 1 AS k, sentiment, count FROM win
  UNION ALL SELECT DISTINCT window_end, 'begin', 0, NULL, NULL FROM win
  UNION ALL SELECT DISTINCT window_end, 'end', 2, NULL, NULL FROM win
)
SELECT (row_number() OVER (ORDER BY window_end, k, sentiment) - 1)::BIGINT AS event_index, window_end, kind, sentiment, count
FROM events"""

STREAM_LATE_ROWS_SQL = LABELLED_FEED.rstrip("\n") + """,
m AS (SELECT DISTINCT seq, arrival_ts FROM messages),
s AS (
  SELECT seq, epoch_us(arrival_ts) AS us,
         max(epoch_us(arrival_ts)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM m
)
SELECT 600::BIGINT AS delay_seconds, count(*)::BIGINT AS messages,
       count_if(us < prev - 600000000)::BIGINT AS late_messages,
       count_if(us < prev - 600000000 AND seq IN (SELECT seq FROM labelled))::BIGINT AS late_kept_posts
FROM s"""


SCORER_AGREEMENT_SQL = r"""
WITH per_post AS (
  SELECT post_id, arg_min(text, rating_id) AS text,
         count_if(rating IN ('positive', 'neutral', 'negative')) AS valid,
         count_if(rating = 'positive') AS p, count_if(rating = 'neutral') AS u, count_if(rating = 'negative') AS n
  FROM rated_posts GROUP BY post_id
),
rated AS (
  SELECT post_id AS seq, text,
         CASE WHEN 2 * p > valid THEN 'positive' WHEN 2 * u > valid THEN 'neutral' WHEN 2 * n > valid THEN 'negative' END AS rating
  FROM per_post
),
with_rating AS (SELECT * FROM rated WHERE rating IS NOT NULL),""" + labelled_ctes("with_rating") + """
SELECT rating, sentiment AS predicted, count(*)::BIGINT AS posts FROM labelled GROUP BY rating, sentiment"""
