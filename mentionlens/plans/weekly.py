"""The weekly end-to-end sentiment refresh as one Spark application.

Landed payloads -> raw mentions (landed as CSV) -> staging -> unified
content -> event fact, brand dimension and marts (stored) -> declared checks
(failing rows stored) -> one-row quality report (logged and returned).
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from mentionlens.operators import events as ev
from mentionlens.operators import marts as mt
from mentionlens.operators.profiling import warehouse_report
from mentionlens.operators.staging import stage_articles, stage_posts
from mentionlens.plans.ingest import forum_mentions, land, news_mentions
from mentionlens.plans.quality import audit_fact_and_daily
from mentionlens.plans.sentiment import AS_OF
from mentionlens.session import prepare, run_dir
from mentionlens.sources.tables import read_csv, read_stored, replace_table

log = logging.getLogger("mentionlens.weekly")


def weekly_refresh(spark: SparkSession, data_dir: str, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    posts = forum_mentions(spark, data_dir)
    articles = news_mentions(spark, data_dir)
    land(posts, f"{folder}/raw/reddit_posts", "reddit", fail_on_empty=True)
    land(articles, f"{folder}/raw/news_articles", "news", fail_on_empty=False)
    raw_p = read_csv(spark, f"{folder}/raw/reddit_posts", posts.schema, multiline=True)
    raw_a = read_csv(spark, f"{folder}/raw/news_articles", articles.schema, multiline=True)
    base = ev.unified_base(stage_posts(raw_p, as_of), stage_articles(raw_a))
    replace_table(ev.build_event_fact(base), f"{folder}/fct_sentiment_events", partition_by=["published_date"])
    fact = read_stored(spark, f"{folder}/fct_sentiment_events")
    replace_table(ev.build_brand_dimension(base), f"{folder}/dim_brands")
    replace_table(mt.daily_sentiment_mart(fact), f"{folder}/mart_daily_sentiment")
    daily = read_stored(spark, f"{folder}/mart_daily_sentiment")
    replace_table(mt.competitive_analysis(fact, as_of), f"{folder}/mart_brand_competitive_analysis")
    competitive = read_stored(spark, f"{folder}/mart_brand_competitive_analysis")
    replace_table(mt.trending_topics(mt.topic_metrics(mt.tag_topics(fact, as_of), as_of)),
                  f"{folder}/mart_trending_topics")
    topics = read_stored(spark, f"{folder}/mart_trending_topics")
    checks = audit_fact_and_daily(fact, daily, f"{folder}/audit")
    for r in checks.collect():
        log.info("check %s.%s(%s): %s failures, %s", r["model"], r["check_name"], r["column_name"],
                 r["failures"], r["status"])
    report = warehouse_report(fact, daily, competitive, topics)
    for r in report.collect():
        log.info("quality report: %s", r.asDict())
    return report


def run_weekly_sentiment_refresh(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """The weekly run end to end; returns the quality report row."""
    prepare(spark)
    return weekly_refresh(spark, data_dir, run_dir(spark, "weekly"), as_of)
