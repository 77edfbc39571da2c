"""Data-quality jobs: warehouse census, profiling, declared checks on the
fact and marts, label drift and the post-refresh quality report."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionlens.functions.columns import brand_label, monday_on_or_before, upper_keep_sharp_s
from mentionlens.functions.unicode import nfc_columns
from mentionlens.operators import marts as mt
from mentionlens.operators import profiling as pf
from mentionlens.operators.audit import Check, audit_table, store_failures
from mentionlens.plans.sentiment import AS_OF, event_fact, raw_posts
from mentionlens.session import cache_now, prepare, run_dir
from mentionlens.sources.tables import read_table

log = logging.getLogger("mentionlens.quality")

RAW_TABLES = ["brand_taxonomy", "sentiment_lexicon", "forum_posts", "news_articles", "post_payloads",
              "news_responses", "order_lines", "sales_feed", "sku_daily_sales"]

# The declared checks of the event fact and the daily mart.
FACT_CHECKS = [
    Check("not_null", ["sentiment_event_id"]), Check("unique", ["sentiment_event_id"]),
    Check("not_null", ["brand_key"]), Check("not_null", ["sentiment_score"]),
    Check("between", ["sentiment_score"], low=-1, high=1, name="expect_column_values_to_be_between"),
    Check("not_null", ["published_date"]),
    Check("accepted_values", ["quality_flag"], values=["VALID", "INVALID_SENTIMENT", "NULL_HEADLINE"]),
]
DAILY_CHECKS = [
    Check("not_null", ["sentiment_date"]),
    Check("between", ["avg_sentiment"], low=-1, high=1, name="expect_column_values_to_be_between"),
    Check("accepted_values", ["anomaly_flag"], values=["NORMAL", "ANOMALY"]),
    Check("compound_unique", ["sentiment_date", "brand"], name="expect_compound_columns_to_be_unique"),
]


def run_inspect_warehouse(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Census and quality score of every raw table."""
    prepare(spark)
    return pf.inspect_tables({t: read_table(spark, data_dir, t) for t in RAW_TABLES}, as_of)


def run_profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every column of the sales feed."""
    prepare(spark)
    return pf.profile_columns(read_table(spark, data_dir, "sales_feed"))


def run_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """(post, brand) keys landed more than once."""
    prepare(spark)
    return pf.duplicate_keys(raw_posts(spark, data_dir), ["post_id", "brand"])


def run_missing_brands_in_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact brands absent from the daily mart (a failure if any)."""
    prepare(spark)
    fact = event_fact(spark, data_dir).cache()
    return pf.missing_keys(fact, mt.daily_sentiment_mart(fact), "brand")


def run_unknown_brand_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged brand labels that match no taxonomy brand, per source."""
    prepare(spark)
    taxonomy = nfc_columns(read_table(spark, data_dir, "brand_taxonomy").select("brand_name"), ["brand_name"])
    labels = taxonomy.select(upper_keep_sharp_s("brand_name").alias("_label")).distinct()
    fact = event_fact(spark, data_dir).where(F.col("brand").isNotNull())
    per = fact.groupBy("source", "brand").agg(F.count(F.lit(1)).alias("events"))
    return per.join(labels, per["brand"] == labels["_label"], "left_anti")


def run_invalid_events(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Fact events dated after as_of or scored outside [-1, 1]."""
    prepare(spark)
    return pf.invalid_events(event_fact(spark, data_dir, as_of), as_of)


def audit_fact_and_daily(fact: DataFrame, daily: DataFrame, folder: str | None) -> DataFrame:
    results = audit_table(fact, "fct_sentiment_events", FACT_CHECKS).unionByName(
        audit_table(daily, "mart_daily_sentiment", DAILY_CHECKS)).cache()
    if folder is not None:
        store_failures(fact, "fct_sentiment_events", FACT_CHECKS,
                       results.where(F.col("model") == "fct_sentiment_events"), folder)
        store_failures(daily, "mart_daily_sentiment", DAILY_CHECKS,
                       results.where(F.col("model") == "mart_daily_sentiment"), folder)
    return results


def run_audit_event_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact's and daily mart's declared checks; failing rows are stored."""
    prepare(spark)
    fact = event_fact(spark, data_dir).cache()
    daily = cache_now(mt.daily_sentiment_mart(fact))  # this fills the fact's cache, too
    return audit_fact_and_daily(fact, daily, run_dir(spark, "audit"))


def run_weekly_quality_report(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """One-row summary of the warehouse after a refresh, also logged."""
    prepare(spark)
    fact = cache_now(event_fact(spark, data_dir, as_of))
    daily = mt.daily_sentiment_mart(fact)
    competitive = mt.competitive_analysis(fact, as_of)
    topics = mt.trending_topics(mt.topic_metrics(mt.tag_topics(fact, as_of), as_of))
    report = pf.warehouse_report(fact, daily, competitive, topics)
    row = report.first()
    log.info("quality report: %s", row.asDict())
    return spark.createDataFrame([row], report.schema)


def run_approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate score quartiles per brand from a mergeable sketch."""
    prepare(spark)
    return pf.approx_score_quantiles(event_fact(spark, data_dir))


def run_approx_brand_reach(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct authors and posts per brand and Monday week."""
    prepare(spark)
    posts = raw_posts(spark, data_dir).where(F.col("brand").isNotNull() & F.col("created_at").isNotNull())
    posts = nfc_columns(posts, ["brand"]).withColumn("brand", brand_label("brand"))
    return posts.groupBy(monday_on_or_before(F.to_date("created_at")).alias("week_start"), "brand").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.approx_count_distinct("author", rsd).alias("authors"),
        F.approx_count_distinct("post_id", rsd).alias("posts"))


