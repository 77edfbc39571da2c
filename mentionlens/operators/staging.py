"""Staging of landed forum posts and news articles.

Posts are validated, deduplicated and cleaned; articles only lose rows
without an id and get normalised brand labels, everything else as landed.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionlens.functions.columns import brand_label, round_half_away, trim_spaces, upper_keep_sharp_s
from mentionlens.functions.unicode import nfc_columns
from mentionlens.operators.common import keep_first

def flag_post_quality(posts: DataFrame, as_of: datetime) -> DataFrame:
    """Add ``quality_flag``; the first failing rule wins.  A NULL created_at is valid."""
    s = F.col("sentiment_score")
    flag = (
        F.when(F.col("post_id").isNull(), "NULL_POST_ID")
        .when(F.col("brand").isNull(), "NULL_BRAND")
        .when(s.isNull(), "NULL_SENTIMENT")
        .when((s < -1) | (s > 1), "INVALID_SENTIMENT_RANGE")
        .when(F.col("created_at") > F.lit(as_of), "FUTURE_DATE")
        .otherwise("VALID")
    )
    return posts.withColumn("quality_flag", flag)


_TITLE_WS = "[\\t\\n\\f\\r ]"


def clean_title(c) -> "F.Column":
    """Trim, then collapse only the first whitespace run to one space."""
    trimmed = F.regexp_replace(c, "^[\\s\\u00a0]+|[\\s\\u00a0]+$", "")
    return F.regexp_replace(trimmed, f"^([^\\t\\n\\f\\r ]*){_TITLE_WS}+", "$1 ")


def stage_posts(posts: DataFrame, as_of: datetime, per_brand: bool = False) -> DataFrame:
    """One clean, valid row per (post_id, author, created_at).

    Every raw row is flagged.  Within a post, valid rows come first, then the
    latest ingestion, then the brand label; the post survives only if that row
    is valid, so a post naming several brands keeps one (``per_brand`` keeps
    one per brand instead).  Because a group's first row is valid exactly when
    the group holds a valid row, invalid rows are dropped before the shuffle.
    """
    s = F.col("sentiment_score")
    # The VALID rule restated as plain predicates: implied by the flag, but
    # unlike the flag's CASE expression they reach the Parquet scan.
    valid = (F.col("post_id").isNotNull() & F.col("brand").isNotNull() & s.isNotNull()
             & (s >= -1) & (s <= 1) & (F.col("created_at").isNull() | (F.col("created_at") <= F.lit(as_of))))
    flagged = flag_post_quality(posts, as_of)
    df = flagged.where(valid & (F.col("quality_flag") == "VALID")).drop("quality_flag")
    df = nfc_columns(df, ["brand"]).withColumn("brand", brand_label("brand"))
    keys = ["post_id", "author", "created_at"] + (["brand"] if per_brand else [])
    df = keep_first(df, keys, [
        F.col("ingested_at").desc(), F.col("brand").asc(),
        # Further ties (identical re-deliveries) are broken on content for determinism.
        F.col("sentiment_score").asc(), F.col("upvotes").desc_nulls_last(),
        F.col("url").asc(), F.col("title").asc(), F.col("body").asc(),
    ])
    return df.select(
        "post_id", "author", "brand",
        trim_spaces(upper_keep_sharp_s("parent_company")).alias("parent_company"),
        trim_spaces(upper_keep_sharp_s("brand_category")).alias("brand_category"),
        clean_title(F.col("title")).alias("title"),
        "body", "upvotes", "comments_count", "created_at",
        round_half_away("sentiment_score", 3).alias("sentiment_score"),
        F.lit("reddit").alias("source"),
        "subreddit", "ingested_at",
    )


def stage_articles(articles: DataFrame) -> DataFrame:
    """Articles with an id, labels NFC-normalised and upper-cased (not trimmed).

    No dedup, rounding or future-date rule: every other row stays as landed.
    """
    df = articles.where(F.col("article_id").isNotNull())
    df = nfc_columns(df, ["brand", "parent_company", "brand_category"])
    return df.select(
        "article_id", "publication",
        upper_keep_sharp_s("brand").alias("brand"),
        upper_keep_sharp_s("parent_company").alias("parent_company"),
        upper_keep_sharp_s("brand_category").alias("brand_category"),
        "headline", "body", "url", "published_at", "sentiment_score", "source", "ingested_at",
    )
