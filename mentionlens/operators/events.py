"""Unified content, event keys, the event fact and its dimensions.

The fact is the star schema's centre: one valid, scored row per event with
brand attributes copied on, keyed by an MD5 event id, stored partitioned by
publication date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mentionlens.functions.columns import round_half_away, sentiment_category, surrogate_key
from mentionlens.operators.common import attach_scalars, positions_in_groups, rolling_by_time
from mentionlens.session import store_columns

UNIFIED_BASE_COLUMNS = [
    "sentiment_event_id", "brand_key", "source_key", "content_id", "creator", "brand",
    "parent_company", "brand_category", "headline", "body_text", "engagement_count",
    "sentiment_score", "published_at", "source", "subreddit", "ingested_at", "row_num",
    "sentiment_category",
]

FEATURE_COLUMNS = ["engagement_percentile", "post_rank_by_brand", "moving_avg_sentiment_7d",
                   "sentiment_change"]

FACT_COLUMNS = [
    "sentiment_event_id", "brand_key", "source_key", "content_id", "creator", "brand",
    "parent_company", "brand_category", "headline", "body_text", "engagement_count",
    "sentiment_score", "sentiment_category", "published_at", "source", "subreddit",
    "ingested_at", "published_date", "published_year", "published_month",
    "published_day_of_week", "published_hour", "quality_flag",
]

# The constant source dimension: key, name, type.
SOURCE_DIMENSION = [
    (1, "reddit", "Social Media"),
    (2, "news", "News Media"),
]


def unify_content(posts: DataFrame, articles: DataFrame) -> DataFrame:
    """Map staged posts and articles to one content shape and concatenate."""
    p = posts.select(
        F.col("post_id").alias("content_id"), F.col("author").alias("creator"),
        "brand", "parent_company", "brand_category",
        F.col("title").alias("headline"), F.col("body").alias("body_text"),
        F.col("upvotes").cast("bigint").alias("engagement_count"),
        "sentiment_score", F.col("created_at").alias("published_at"),
        "source", "subreddit", "ingested_at",
    )
    a = articles.select(
        F.col("article_id").alias("content_id"), F.col("publication").alias("creator"),
        "brand", "parent_company", "brand_category",
        "headline", F.col("body").alias("body_text"),
        F.lit(0).cast("bigint").alias("engagement_count"),
        "sentiment_score", "published_at", "source",
        F.lit(None).cast("string").alias("subreddit"), "ingested_at",
    )
    return p.unionByName(a)


def assign_event_keys(content: DataFrame, positive: float = 0.5, negative: float = -0.5) -> DataFrame:
    """Number rows per (content_id, published_at) by ingestion and hash the keys.

    ``row_num`` orders by ingested_at, source and brand (remaining ties on the
    content itself, so keys are reproducible).  The event id hashes
    content_id|published_at|row_num, ``brand_key`` hashes the brand, and
    ``source_key`` is 1 for reddit, 2 for news, else 0.
    """
    w = Window.partitionBy("content_id", "published_at").orderBy(
        F.col("ingested_at").asc_nulls_last(), F.col("source").asc_nulls_last(),
        F.col("brand").asc_nulls_last(), F.col("creator").asc_nulls_last(),
        F.col("sentiment_score").asc_nulls_last(), F.col("headline").asc_nulls_last(),
        F.col("parent_company").asc_nulls_last(), F.col("brand_category").asc_nulls_last(),
        F.col("engagement_count").asc_nulls_last(), F.col("body_text").asc_nulls_last(),
    )
    df = content.withColumn("row_num", F.row_number().over(w))
    return df.select(
        surrogate_key("content_id", "published_at", "row_num").alias("sentiment_event_id"),
        surrogate_key("brand").alias("brand_key"),
        F.when(F.col("source") == "reddit", 1).when(F.col("source") == "news", 2)
        .otherwise(0).alias("source_key"),
        "content_id", "creator", "brand", "parent_company", "brand_category", "headline",
        "body_text", "engagement_count", "sentiment_score", "published_at", "source",
        "subreddit", "ingested_at", "row_num",
        sentiment_category("sentiment_score", positive, negative).alias("sentiment_category"),
    )


def valid_score(c="sentiment_score"):
    s = F.col(c)
    return s.isNotNull() & (s >= -1) & (s <= 1)


def unified_base(posts: DataFrame, articles: DataFrame) -> DataFrame:
    """Keyed, categorised content before window features and the score filter."""
    return assign_event_keys(unify_content(posts, articles))


def scale_engagement(df: DataFrame) -> DataFrame:
    """engagement_percentile = r3(engagement / global max), NULL when the max is 0."""
    mx = df.agg(F.max("engagement_count").alias("_max_eng"))
    out = attach_scalars(df, mx)
    pct = F.when(F.col("_max_eng") == 0, F.lit(None)).otherwise(
        round_half_away(F.try_divide(F.col("engagement_count").cast("double"),
                                     F.col("_max_eng").cast("double")), 3))
    return out.withColumn("engagement_percentile", pct.cast("double")).drop("_max_eng")


def rank_within_brand(df: DataFrame) -> DataFrame:
    """Per event id, post_rank_by_brand: position by engagement descending (NULL last), then event id."""
    return positions_in_groups(df, "brand", "engagement_count", "sentiment_event_id", "post_rank_by_brand")


def moving_sentiment(df: DataFrame, rows: int = 7) -> DataFrame:
    """Per event id, moving_avg_sentiment_7d over this and the 6 previous rows of the
    brand in time order, and sentiment_change from the previous row."""
    return rolling_by_time(df, "brand", "published_at", "sentiment_event_id", "sentiment_score",
                           rows, "moving_avg_sentiment_7d", "sentiment_change")


def build_unified_content(posts: DataFrame, articles: DataFrame) -> DataFrame:
    """Unified content with per-row window features, then the score filter.

    The features see every row, so a row later dropped for its score still
    affects its neighbours.  The keyed content is stored once; each feature
    reads only its own columns of it, and whole rows are shuffled only to join
    the features by event id.
    """
    base = store_columns(unified_base(posts, articles), "unified_content")
    features = rank_within_brand(base).join(moving_sentiment(base), "sentiment_event_id")
    out = scale_engagement(base).where(valid_score()).join(features, "sentiment_event_id")
    return out.select(*UNIFIED_BASE_COLUMNS, *FEATURE_COLUMNS)


def fact_quality_flag() -> "F.Column":
    s = F.col("sentiment_score")
    return (F.when(s.isNull() | (s < -1) | (s > 1), "INVALID_SENTIMENT")
            .when(F.col("headline").isNull(), "NULL_HEADLINE")
            .otherwise("VALID"))


def build_event_fact(unified: DataFrame) -> DataFrame:
    """Event fact from unified rows (window features not needed): the VALID
    ones, with calendar parts (Sunday = 0).

    ``assign_event_keys`` gives each row an id of its own, so nothing is left
    to deduplicate and full rows aren't shuffled again.
    """
    df = unified.where(valid_score()).withColumn("quality_flag", fact_quality_flag())
    df = df.where(F.col("quality_flag") == "VALID")
    ts = F.col("published_at")
    return df.select(
        *[c for c in FACT_COLUMNS[:17]],
        F.to_date(ts).alias("published_date"),
        F.year(ts).cast("bigint").alias("published_year"),
        F.month(ts).cast("bigint").alias("published_month"),
        (F.dayofweek(ts) - 1).cast("bigint").alias("published_day_of_week"),
        F.hour(ts).cast("bigint").alias("published_hour"),
        "quality_flag",
    )


def build_brand_dimension(unified: DataFrame, public_parents: list[str] | None = None) -> DataFrame:
    """One row per brand seen with row_num = 1 and a valid score: key, max
    parent, max category, company type and an active flag.

    ``company_type`` is 'Public' when the parent is in ``public_parents``
    (compared case-insensitively), else 'Private'.
    """
    publics = [p.upper() for p in (public_parents or [])]
    df = (unified.where(valid_score() & (F.col("row_num") == 1) & F.col("brand").isNotNull())
          .groupBy("brand")
          .agg(F.max("parent_company").alias("parent_company"),
               F.max("brand_category").alias("category")))
    ctype = F.when(F.upper("parent_company").isin(publics), "Public").otherwise("Private") if publics \
        else F.lit("Private")
    return df.select(
        F.md5(F.col("brand")).alias("brand_key"), "brand", "parent_company", "category",
        ctype.alias("company_type"), F.lit(True).alias("is_active"),
    )


def source_dimension(spark) -> DataFrame:
    return spark.createDataFrame(SOURCE_DIMENSION, "source_key int, source_name string, source_type string")


def attach_dimensions(fact: DataFrame, brands: DataFrame, sources: DataFrame) -> DataFrame:
    """Star join: source and brand attributes on every event, none lost.

    The source dimension is a two-row constant and is broadcast; the brand
    dimension has one row per brand label and is joined as AQE decides.
    """
    b = brands.select("brand_key", F.col("parent_company").alias("dim_parent_company"),
                      F.col("category").alias("dim_category"))
    out = fact.join(F.broadcast(sources), "source_key", "left").join(b, "brand_key", "left")
    return out.select("sentiment_event_id", "brand", "source_key", "source_name", "source_type",
                      "dim_parent_company", "dim_category", "published_date", "sentiment_score")
