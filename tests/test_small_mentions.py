"""Jobs over a few made-up mentions with missing values, repeated rows and events without a brand or a time."""

from datetime import datetime

import pytest

from mentionlens.operators import profiling
from mentionlens.plans import quality, sentiment

POSTS = """post_id string, author string, brand string, parent_company string, brand_category string, title string, body string,
    upvotes bigint, comments_count bigint, created_at timestamp_ntz, sentiment_score double, source string, subreddit string,
    ingested_at timestamp_ntz, url string"""
ARTICLES = """article_id string, publication string, brand string, parent_company string, brand_category string, headline string,
    body string, url string, published_at timestamp_ntz, sentiment_score double, source string, ingested_at timestamp_ntz"""
DAY, LANDED = datetime(2026, 1, 2, 8), datetime(2026, 1, 3)


def _post(post_id, brand, title, score, parent="Acme Corp", at=DAY):
    return post_id, "ann", brand, parent, "Drinks", title, None, 5, 0, at, score, "reddit", "r", LANDED, "u"


def _article(article_id, brand, score):
    return article_id, "Daily", brand, "Bolt Inc", None, "A new price", "cheap", "u", DAY, score, "news", LANDED


@pytest.fixture
def landed(spark, tmp_path):
    posts = [_post("p1", "Acme", "New", 0.8), _post("p1", "Acme", "New", 0.8), _post("p2", "acme ", None, 0.1, parent="Zeta"),
             _post("p3", None, "No brand", 0.2), _post("p4", "Solo", "No time", -0.9, parent=None, at=None), _post(None, "Acme", "No id", 0.3)]
    articles = [_article("a1", "Bolt", 0.5), _article("a1", "Bolt", 0.5), _article("a2", None, 0.0), _article("a3", "Bolt", None),
                _article(None, "Bolt", 0.5)]
    spark.createDataFrame(posts, POSTS).write.parquet(str(tmp_path / "forum_posts.parquet"))
    spark.createDataFrame(articles, ARTICLES).write.parquet(str(tmp_path / "news_articles.parquet"))
    return str(tmp_path)


def _is_filled(df):
    return df._jdf.queryExecution().withCachedData().cacheBuilder().isCachedColumnBuffersLoaded()


def test_quality_report_reads_a_filled_cache(spark, landed, monkeypatch):
    filled, report = [], profiling.warehouse_report

    def watched(fact, *marts):
        filled.append(_is_filled(fact))
        return report(fact, *marts)

    monkeypatch.setattr(profiling, "warehouse_report", watched)
    row = quality.run_weekly_quality_report(spark, landed).first()
    assert filled == [True]
    assert row.asDict() == {"fact_rows": 5, "daily_rows": 4, "competitive_rows": 4, "topic_rows": 0, "distinct_brands": 3, "newest_event": DAY,
                            "avg_sentiment": 0.18, "positive_events": 3, "negative_events": 1}


def test_every_event_keeps_its_row_and_finds_its_brand(spark, landed):
    found = sentiment.run_enrich_events(spark, landed).collect()
    day, bolt = DAY.date(), ("BOLT INC", None)
    assert len({r.sentiment_event_id for r in found}) == 5
    assert sorted((tuple(r)[1:] for r in found), key=str) == sorted([
        ("ACME", 1, "reddit", "Social Media", "ZETA", "DRINKS", day, 0.8), ("SOLO", 1, "reddit", "Social Media", None, "DRINKS", None, -0.9),
        ("BOLT", 2, "news", "News Media", *bolt, day, 0.5), ("BOLT", 2, "news", "News Media", *bolt, day, 0.5),
        (None, 2, "news", "News Media", None, None, day, 0.0)], key=str)


def test_events_are_not_moved_to_join_a_small_brand_dimension(spark, landed):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "2k")
    try:
        plan = sentiment.run_enrich_events(spark, landed)._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("BroadcastHashJoin") == 2
