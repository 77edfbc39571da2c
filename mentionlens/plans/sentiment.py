"""Brand-sentiment jobs over landed ``forum_posts`` and ``news_articles``.

Staging -> unified content -> event fact -> dimensions and marts.  ``as_of``
replaces every clock read; the default is the Monday after the last weekly
ingestion of the landed history.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionlens.operators import events as ev
from mentionlens.operators import marts as mt
from mentionlens.session import cache_now, prepare, run_dir
from mentionlens.sources.tables import read_stored, read_table, replace_table

AS_OF = datetime(2026, 1, 5)


def raw_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forum_posts")


def raw_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "news_articles")


def staged_inputs(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF):
    from mentionlens.operators.staging import stage_articles, stage_posts

    return (stage_posts(raw_posts(spark, data_dir), as_of),
            stage_articles(raw_articles(spark, data_dir)))


def unified_base(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    posts, articles = staged_inputs(spark, data_dir, as_of)
    return ev.unified_base(posts, articles)


def event_fact(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """The event fact, built lazily from the landed tables."""
    return ev.build_event_fact(unified_base(spark, data_dir, as_of))


def store(df: DataFrame, spark: SparkSession, job: str, partition_by=None) -> DataFrame:
    """Write a result as a stored table in the shared folder and read it back."""
    table = run_dir(spark, job)
    replace_table(df, table, partition_by=partition_by)
    return read_stored(spark, table)


# --- staging and the fact ---------------------------------------------------


def run_stage_posts(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Validated, deduplicated, cleaned forum posts."""
    from mentionlens.operators.staging import stage_posts

    prepare(spark)
    return stage_posts(raw_posts(spark, data_dir), as_of)


def run_stage_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """News articles with an id and normalised brand labels."""
    from mentionlens.operators.staging import stage_articles

    prepare(spark)
    return stage_articles(raw_articles(spark, data_dir))


def run_build_unified_content(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Unified posts and articles, keyed and categorised, with window features."""
    prepare(spark)
    posts, articles = staged_inputs(spark, data_dir, as_of)
    return ev.build_unified_content(posts, articles)


def run_build_event_fact(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Full rebuild of the event fact, stored partitioned by publication date."""
    prepare(spark)
    fact = event_fact(spark, data_dir, as_of)
    return store(fact, spark, "fct_sentiment_events", partition_by=["published_date"]).select(*ev.FACT_COLUMNS)


def run_build_brand_dimension(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Brand dimension from the first row of each content item."""
    prepare(spark)
    return ev.build_brand_dimension(unified_base(spark, data_dir, as_of))


def run_enrich_events(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Every fact event with its source and brand dimension attributes."""
    prepare(spark)
    base = unified_base(spark, data_dir, as_of).cache()
    fact = ev.build_event_fact(base)
    # Once cached, the brands have a known size: if they are few, the join leaves the events where they are.
    brands = cache_now(ev.build_brand_dimension(base))
    return ev.attach_dimensions(fact, brands, ev.source_dimension(spark))


# --- marts -------------------------------------------------------------------


def run_daily_sentiment_mart(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Daily sentiment per brand with a z-score anomaly flag, stored."""
    prepare(spark)
    daily = mt.daily_sentiment_mart(event_fact(spark, data_dir, as_of))
    return store(daily, spark, "mart_daily_sentiment")


def daily_mart(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return mt.daily_sentiment_mart(event_fact(spark, data_dir, as_of))


def brand_metrics(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return mt.brand_metrics(event_fact(spark, data_dir, as_of), as_of)


def run_brand_metrics(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Per-brand volume, distinct content per source, sentiment and recency."""
    prepare(spark)
    return brand_metrics(spark, data_dir, as_of)


def run_share_of_voice(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Each brand's share of all mentions and of its parent's mentions."""
    prepare(spark)
    return mt.share_of_voice(brand_metrics(spark, data_dir, as_of))


def run_rank_brands(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Percent ranks across brands and dense ranks within category."""
    prepare(spark)
    return mt.rank_brands(brand_metrics(spark, data_dir, as_of))


def run_brand_scores(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Net sentiment, engagement rate and momentum per brand."""
    prepare(spark)
    return mt.brand_scores(brand_metrics(spark, data_dir, as_of))


def run_peer_benchmarks(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Category and parent benchmarks per brand."""
    prepare(spark)
    return mt.peer_benchmarks(brand_metrics(spark, data_dir, as_of))


def run_competitive_position(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Sentiment-by-volume quadrant per brand; the competitive mart is stored."""
    prepare(spark)
    mart = store(mt.competitive_analysis(event_fact(spark, data_dir, as_of), as_of), spark,
                 "mart_brand_competitive_analysis")
    return mart.select(*mt.BRAND_KEYS, "share_of_voice_pct", "sentiment_percentile", "volume_percentile",
                       "competitive_position").orderBy(F.col("share_of_voice_pct").desc_nulls_last(),
                                                      *mt.BRAND_KEYS)


def run_competitive_analysis(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """The competitive mart: which brands lead on share of voice and sentiment."""
    prepare(spark)
    return mt.competitive_analysis(event_fact(spark, data_dir, as_of), as_of)


def tagged_topics(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return mt.tag_topics(event_fact(spark, data_dir, as_of), as_of)


def run_tag_topics(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Recent events tagged with discussion topics by keyword."""
    prepare(spark)
    return tagged_topics(spark, data_dir, as_of)


def run_topic_metrics(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Per brand and topic: volume by source, recency, sentiment and engagement."""
    prepare(spark)
    return mt.topic_metrics(tagged_topics(spark, data_dir, as_of), as_of)


def trending(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return mt.trending_topics(mt.topic_metrics(tagged_topics(spark, data_dir, as_of), as_of))


def run_trending_topics(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Trending topic mart, stored."""
    prepare(spark)
    return store(trending(spark, data_dir, as_of), spark, "mart_trending_topics")


def run_coverage_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage of the raw mention tables per brand, parent and source, stored."""
    prepare(spark)
    snap = mt.coverage_snapshot(raw_posts(spark, data_dir), raw_articles(spark, data_dir))
    return store(snap, spark, "coverage_snapshot")
