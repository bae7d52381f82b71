"""Feed jobs against their reference SQL, on two scales and the odd tables."""

from __future__ import annotations

import pytest

from moodtide.plans import posts
from moodtide.plans import reference_sql as R
from tests.conftest import assert_same, duck

CASES = [
    ("keyword_filter", R.KEYWORD_FILTER_SQL),
    ("drop_delete_notices", R.DROP_DELETE_NOTICES_SQL),
    ("drop_non_records", R.DROP_NON_RECORDS_SQL),
    ("require_text", R.REQUIRE_TEXT_SQL),
    ("project_text", R.PROJECT_TEXT_SQL),
    ("label_table", R.LABEL_TABLE_SQL),
    ("score_posts", R.SCORE_POSTS_SQL),
    ("polarity_score", R.POLARITY_SCORE_SQL),
    ("sentiment_label", R.SENTIMENT_LABEL_SQL),
    ("sentiment_counts", R.SENTIMENT_COUNTS_SQL),
    ("ascii_sanitize", R.ASCII_SANITIZE_SQL),
    ("keyword_hit_counts", R.KEYWORD_HIT_COUNTS_SQL),
    ("ingest_quality_counts", R.INGEST_QUALITY_COUNTS_SQL),
    ("scored_keyword_posts", R.SCORED_KEYWORD_POSTS_SQL),
    ("score_documents", R.SCORE_DOCUMENTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_matches_reference(spark, request, scale, name, sql):
    tables = request.getfixturevalue(scale)
    assert_same(getattr(posts, name)(spark, tables), duck(tables), sql)
