"""Dashboard report jobs.  Each reads the landed tables, builds the fact or
the daily mart lazily and returns one panel's result."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from mentionlens.operators import coverage
from mentionlens.operators import reports as rp
from mentionlens.operators.events import build_unified_content
from mentionlens.plans.sentiment import (AS_OF, daily_mart, event_fact, raw_articles, raw_posts, staged_inputs,
                                         trending, unified_base)
from mentionlens.session import job_dir, prepare
from mentionlens.sources.tables import read_stored, read_table, replace_table


def run_filter_events(spark: SparkSession, data_dir: str, start: date = date(2025, 12, 1),
                      end: date = date(2025, 12, 31), brands=("FIZZBOLT", "LUMORA"),
                      sources=("reddit",), categories=("positive", "negative")) -> DataFrame:
    """Dashboard filter: events in a date range for chosen brands, sources and categories."""
    prepare(spark)
    df = rp.filter_events(event_fact(spark, data_dir), start, end, brands, sources, categories)
    return df.select("sentiment_event_id", "brand", "source", "sentiment_category", "published_at",
                     "sentiment_score")


def run_brand_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brands by mention count with the parent and category of the newest event."""
    prepare(spark)
    return rp.brand_directory(event_fact(spark, data_dir))


def run_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest week against the week before."""
    prepare(spark)
    return rp.week_over_week(event_fact(spark, data_dir))


def run_brand_period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest period against the one before, per brand and period length."""
    prepare(spark)
    return rp.brand_period_summary(event_fact(spark, data_dir))


def run_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean sentiment, volume and engagement per brand."""
    prepare(spark)
    return rp.sentiment_trend(event_fact(spark, data_dir))


def run_brand_trajectory(spark: SparkSession, data_dir: str, brand: str = "FIZZBOLT",
                         start: datetime = datetime(2025, 11, 1)) -> DataFrame:
    """One brand's daily trajectory from the daily mart."""
    prepare(spark)
    return rp.brand_trajectory(daily_mart(spark, data_dir), brand, start)


def run_source_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, share and mean sentiment per source."""
    prepare(spark)
    return rp.source_breakdown(event_fact(spark, data_dir))


def run_category_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sentiment category: count, percent, mean score and engagement."""
    prepare(spark)
    return rp.category_breakdown(event_fact(spark, data_dir))


def run_brand_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side-by-side brand comparison with mean comments of staged posts."""
    prepare(spark)
    posts, articles = staged_inputs(spark, data_dir, AS_OF)
    from mentionlens.operators import events as ev

    fact = ev.build_event_fact(ev.unified_base(posts, articles))
    return rp.brand_comparison(fact, posts)


def run_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score distribution in 30 equal bins."""
    prepare(spark)
    return rp.score_histogram(event_fact(spark, data_dir))


def run_top_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 most positive, most negative and most engaged events."""
    prepare(spark)
    return rp.top_content(event_fact(spark, data_dir))


def run_sample_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample events per sentiment category with shortened text."""
    prepare(spark)
    return rp.sample_comments(event_fact(spark, data_dir))


def run_anomaly_report(spark: SparkSession, data_dir: str, start: date = date(2025, 10, 1)) -> DataFrame:
    """Anomalous brand days since a start date."""
    prepare(spark)
    return rp.anomaly_report(daily_mart(spark, data_dir), start)


def run_hot_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 strongest HOT or TRENDING brand topics."""
    prepare(spark)
    return rp.hot_topics(trending(spark, data_dir))


def run_publication_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article count and score summary per publication."""
    from mentionlens.operators.staging import stage_articles

    prepare(spark)
    return rp.publication_summary(stage_articles(raw_articles(spark, data_dir)))


def run_hourly_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event count and mean sentiment per hour of day."""
    prepare(spark)
    return rp.hourly_pattern(event_fact(spark, data_dir))


def run_brand_history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-brand summary over the whole daily history."""
    prepare(spark)
    return rp.brand_history_summary(daily_mart(spark, data_dir))


def run_lagged_daily_change(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Recent daily means against the value seven rows earlier."""
    prepare(spark)
    return rp.lagged_daily_change(daily_mart(spark, data_dir, as_of), as_of)


def run_weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly brand sentiment from the daily mart."""
    prepare(spark)
    return rp.weekly_summary(daily_mart(spark, data_dir))


def run_top_posts_per_brand(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most engaged content items per brand."""
    prepare(spark)
    return rp.top_posts_per_brand(unified_base(spark, data_dir), k)


def run_sentiment_moving_trend(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Daily sentiment per brand beside its moving average, for smoothed charts."""
    prepare(spark)
    return rp.sentiment_moving_trend(build_unified_content(*staged_inputs(spark, data_dir, as_of)))


def run_brand_page_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """The content lists of every brand's page, over its latest week."""
    prepare(spark)
    return rp.brand_page_content(event_fact(spark, data_dir))


def run_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for runs of anomalous brand days, stored where a notifier reads them."""
    prepare(spark)
    table = job_dir(spark, "anomaly_alerts", data_dir)
    replace_table(rp.anomaly_alerts(daily_mart(spark, data_dir), event_fact(spark, data_dir)), table)
    return read_stored(spark, table)


def run_coverage_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks, brands and sources in which nothing landed stand out here."""
    prepare(spark)
    return coverage.coverage_by_week(raw_posts(spark, data_dir), raw_articles(spark, data_dir), read_table(spark, data_dir, "brand_taxonomy"))


def run_brand_co_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which brands the same posts and articles discuss."""
    prepare(spark)
    return coverage.brand_co_mentions(raw_posts(spark, data_dir), raw_articles(spark, data_dir), read_table(spark, data_dir, "brand_taxonomy"))
