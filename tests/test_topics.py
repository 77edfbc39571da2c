"""Topics of recent events, tagged by keyword."""

from datetime import datetime

import pytest

from mentionlens.operators.marts import tag_topics

AS_OF, RECENT = datetime(2026, 1, 5), datetime(2026, 1, 2)


@pytest.fixture
def events(spark):
    rows = [("both", "New price", "x", RECENT), ("no body", "A RECALL", None, RECENT), ("no headline", None, "new price", RECENT),
            ("in body", "Hm", "so much Sugar", RECENT), ("none", "Hm", "x", RECENT), ("old", "New price", "x", datetime(2025, 1, 1)),
            ("no time", "New price", "x", None), ("both", "New price", "x", RECENT)]
    return spark.createDataFrame(rows, "sentiment_event_id string, headline string, body_text string, published_at timestamp_ntz").selectExpr(
        "*", "'b' AS brand", "'p' AS parent_company", "'news' AS source", "0D AS sentiment_score", "'neutral' AS sentiment_category", "0L AS engagement_count")


def test_topics_with_missing_texts_and_repeated_events(events):
    assert sorted((r.sentiment_event_id, r.topic) for r in tag_topics(events, AS_OF).collect()) == [
        ("both", "Pricing"), ("both", "Pricing"), ("both", "Product Launch"), ("both", "Product Launch"),
        ("in body", "Health & Nutrition"), ("no body", "Quality Issues")]


def test_text_is_prepared_once_for_all_keywords(events):
    plan = tag_topics(events, AS_OF)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("lower(") == 1
