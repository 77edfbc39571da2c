"""Marts over the event fact: daily sentiment, competitive analysis, topics,
and the ingestion coverage snapshot.

Event-level work is done with aggregations (partial, map-side combined);
windows run only on the brand- or day-sized aggregates.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mentionlens.functions.columns import DEC, count_if, exact_mean, ratio, round_half_away
from mentionlens.operators.common import attach_scalars, null_safe_join

BRAND_KEYS = ["brand", "parent_company", "brand_category"]

# Discussion topics and the keyword substrings that tag them, in order.
DEFAULT_TOPICS = [
    ("Product Launch", ["new", "launch", "debut"]),
    ("Pricing", ["price", "expensive", "cheap", "value"]),
    ("Quality Issues", ["recall", "defect", "quality", "problem"]),
    ("Sustainability", ["sustain", "green", "eco", "environment", "plastic"]),
    ("Health & Nutrition", ["health", "sugar", "calor", "diet", "nutrition"]),
    ("Marketing & Advertising", ["ad", "commercial", "campaign", "super bowl"]),
    ("Brand Comparison", ["vs", "versus", "better than", "compared to"]),
    ("Taste & Flavor", ["taste", "flavor", "delicious", "yum"]),
]


def _day(as_of: datetime) -> datetime:
    return datetime(as_of.year, as_of.month, as_of.day)


# ---------------------------------------------------------------------------
# Daily sentiment


def daily_sentiment(fact: DataFrame) -> DataFrame:
    """Per (publication date, brand): volume, sources, score summary,
    category counts, positive ratio and engagement."""
    s = F.col("sentiment_score")
    agg = fact.groupBy(F.col("published_date").alias("sentiment_date"), "brand").agg(
        F.count(F.lit(1)).alias("content_count"),
        F.size(F.collect_set("source")).cast("bigint").alias("source_count"),
        exact_mean(s).alias("_mean"),
        F.min(s).alias("_min"), F.max(s).alias("_max"), F.stddev_samp(s).alias("_sd"),
        count_if(F.col("sentiment_category") == "positive").alias("positive_count"),
        count_if(F.col("sentiment_category") == "negative").alias("negative_count"),
        count_if(F.col("sentiment_category") == "neutral").alias("neutral_count"),
        F.sum("engagement_count").cast("bigint").alias("total_engagement"),
        exact_mean("engagement_count").alias("_eng"),
    )
    return agg.select(
        "sentiment_date", "brand", "content_count", "source_count",
        round_half_away("_mean", 3).alias("avg_sentiment"),
        round_half_away("_min", 3).alias("min_sentiment"),
        round_half_away("_max", 3).alias("max_sentiment"),
        round_half_away("_sd", 3).alias("stddev_sentiment"),
        "positive_count", "negative_count", "neutral_count",
        round_half_away(ratio("positive_count", "content_count"), 3).alias("positive_ratio"),
        "total_engagement",
        round_half_away("_eng", 2).alias("avg_engagement"),
    )


def flag_daily_anomalies(daily: DataFrame, z: float = 2.0) -> DataFrame:
    """z-score of each day's (rounded) mean against all of the brand's days.

    The window is over the daily table (brand x days), never over events.
    """
    w = Window.partitionBy("brand")
    m = (F.sum(F.col("avg_sentiment").cast(DEC)).over(w).cast("double")
         / F.count("avg_sentiment").over(w).cast("double"))
    # Two passes for the spread: squared deviations from the exact mean,
    # summed in decimal, so the z-score does not depend on summation order.
    dev2 = ((F.col("avg_sentiment") - F.col("_m")) * (F.col("avg_sentiment") - F.col("_m"))).cast(DEC)
    var = F.try_divide(F.sum(dev2).over(w).cast("double"),
                       (F.count("avg_sentiment").over(w) - 1).cast("double"))
    out = daily.withColumn("_m", m).withColumn("_s", F.sqrt(var))
    zval = F.when((F.col("_s") == 0) | F.col("_s").isNull(), F.lit(None).cast("double")).otherwise(
        (F.col("avg_sentiment") - F.col("_m")) / F.col("_s"))
    out = out.withColumn("_z", zval)
    return out.select(
        *daily.columns,
        round_half_away("_z", 3).alias("z_score_sentiment"),
        F.when(F.abs(F.col("_z")) > z, "ANOMALY").otherwise("NORMAL").alias("anomaly_flag"),
    )


def daily_sentiment_mart(fact: DataFrame) -> DataFrame:
    return flag_daily_anomalies(daily_sentiment(fact))


# ---------------------------------------------------------------------------
# Competitive analysis


def brand_metrics(fact: DataFrame, as_of: datetime) -> DataFrame:
    """Per (brand, parent, category): volume, distinct content per source,
    sentiment summary, reddit engagement and recency counts."""
    d = _day(as_of)
    s = F.col("sentiment_score")
    reddit = F.col("source") == "reddit"
    main = fact.groupBy(*BRAND_KEYS).agg(
        F.count(F.lit(1)).alias("total_mentions"),
        exact_mean(s).alias("_mean"),
        F.stddev_samp(s).alias("_sd"),
        count_if(F.col("sentiment_category") == "positive").alias("positive_mentions"),
        count_if(F.col("sentiment_category") == "negative").alias("negative_mentions"),
        count_if(F.col("sentiment_category") == "neutral").alias("neutral_mentions"),
        exact_mean(F.when(reddit, F.col("engagement_count"))).alias("_reng"),
        F.max(F.when(reddit, F.col("engagement_count"))).cast("bigint").alias("max_reddit_engagement"),
        F.max("published_at").alias("most_recent_mention"),
        F.min("published_at").alias("first_mention"),
        count_if(F.col("published_at") >= F.lit(d - timedelta(days=7))).alias("mentions_last_7d"),
        count_if(F.col("published_at") >= F.lit(d - timedelta(days=30))).alias("mentions_last_30d"),
    )
    # Distinct content per source: deduplicate the narrow projection first
    # (map-side combined) instead of expanding rows for two distinct counts.
    distinct_content = (fact.where(F.col("source").isin("reddit", "news"))
                        .select(*BRAND_KEYS, "source", "content_id").distinct()
                        .where(F.col("content_id").isNotNull())
                        .groupBy(*BRAND_KEYS).agg(
                            count_if(F.col("source") == "reddit").alias("reddit_mentions"),
                            count_if(F.col("source") == "news").alias("news_mentions")))
    out = null_safe_join(main, distinct_content, BRAND_KEYS, "left")
    return out.select(
        *BRAND_KEYS, "total_mentions",
        F.coalesce("reddit_mentions", F.lit(0)).cast("bigint").alias("reddit_mentions"),
        F.coalesce("news_mentions", F.lit(0)).cast("bigint").alias("news_mentions"),
        round_half_away("_mean", 3).alias("avg_sentiment"),
        round_half_away("_sd", 3).alias("sentiment_volatility"),
        "positive_mentions", "negative_mentions", "neutral_mentions",
        round_half_away("_reng", 0).alias("avg_reddit_engagement"),
        "max_reddit_engagement", "most_recent_mention", "first_mention",
        "mentions_last_7d", "mentions_last_30d",
    )


def _sov_columns() -> list:
    # The metrics table has one row per brand, so windows over it are small.
    everything = Window.partitionBy()
    parent = Window.partitionBy("parent_company")
    return [
        round_half_away(ratio(F.col("total_mentions") * 100.0, F.sum("total_mentions").over(everything)),
                        2).alias("share_of_voice_pct"),
        round_half_away(ratio(F.col("total_mentions") * 100.0, F.sum("total_mentions").over(parent)),
                        2).alias("share_within_parent"),
    ]


def share_of_voice(metrics: DataFrame) -> DataFrame:
    """Each row's percent of all mentions and of its parent company's mentions."""
    return metrics.select(*BRAND_KEYS, "total_mentions", *_sov_columns())


def _percent_rank(col: str) -> "F.Column":
    # The metrics table has one row per brand; a global window on it is small.
    w = Window.orderBy(F.col(col).asc_nulls_last())
    return F.percent_rank().over(w)


def rank_brands(metrics: DataFrame) -> DataFrame:
    """Ascending percent ranks (NULLs last) across brands and descending dense
    ranks within the category."""
    return metrics.select(*BRAND_KEYS, *_rank_columns())


def _score_columns() -> list:
    n = F.col("total_mentions").cast("double")
    net = F.try_divide(F.col("positive_mentions") * 100.0, n) - F.try_divide(F.col("negative_mentions") * 100.0, n)
    rate = ratio("avg_reddit_engagement", "reddit_mentions")
    momentum = F.try_divide((F.col("mentions_last_7d") * 4.0 - F.col("mentions_last_30d")) * 100.0,
                            F.col("mentions_last_30d").cast("double"))
    return [round_half_away(net, 2).alias("net_sentiment_score"),
            round_half_away(rate, 2).alias("engagement_rate"),
            round_half_away(momentum, 2).alias("momentum_pct")]


def brand_scores(metrics: DataFrame) -> DataFrame:
    """Net sentiment, engagement rate and momentum; zero divisors give NULL."""
    return metrics.select(*BRAND_KEYS, *_score_columns())


def _window_mean(col: str, w) -> "F.Column":
    return F.sum(F.col(col).cast(DEC)).over(w).cast("double") / F.count(col).over(w).cast("double")


def _peer_columns(band: float = 0.1) -> list:
    cat = Window.partitionBy("brand_category")
    par = Window.partitionBy("parent_company")
    cat_sent = _window_mean("avg_sentiment", cat)
    vs = (F.when(F.col("avg_sentiment") > cat_sent + band, "OUTPERFORMING")
          .when(F.col("avg_sentiment") < cat_sent - band, "UNDERPERFORMING")
          .otherwise("AT_PAR"))
    return [
        round_half_away(cat_sent, 3).alias("category_avg_sentiment"),
        round_half_away(_window_mean("total_mentions", cat), 0).alias("category_avg_mentions"),
        round_half_away(_window_mean("share_of_voice_pct", cat), 2).alias("category_avg_sov"),
        F.sum("total_mentions").over(par).cast("bigint").alias("parent_total_mentions"),
        round_half_away(_window_mean("avg_sentiment", par), 3).alias("parent_avg_sentiment"),
        vs.alias("sentiment_vs_category"),
    ]


def peer_benchmarks(metrics: DataFrame, band: float = 0.1) -> DataFrame:
    """Unweighted category and parent benchmarks, and sentiment against the category."""
    return metrics.select("*", *_sov_columns()).select(*BRAND_KEYS, *_peer_columns(band))


def position_label(sent_pct, vol_pct, high: float = 0.75, low: float = 0.25) -> "F.Column":
    s, v = F.col(sent_pct), F.col(vol_pct)
    return (F.when((s >= high) & (v >= high), "MARKET_LEADER")
            .when((s >= high) & (v < low), "NICHE_FAVORITE")
            .when((s < low) & (v >= high), "AT_RISK")
            .when((s < low) & (v < low), "LOW_VISIBILITY")
            .otherwise("MIDDLE_PACK"))


def competitive_position(ranks: DataFrame, sov: DataFrame) -> DataFrame:
    """Sentiment-by-volume quadrant per brand, by share of voice descending."""
    df = null_safe_join(sov.select(*BRAND_KEYS, "share_of_voice_pct"),
                        ranks.select(*BRAND_KEYS, "sentiment_percentile", "volume_percentile"),
                        BRAND_KEYS, "left")
    return df.select(
        *BRAND_KEYS, "share_of_voice_pct", "sentiment_percentile", "volume_percentile",
        position_label("sentiment_percentile", "volume_percentile").alias("competitive_position"),
    ).orderBy(F.col("share_of_voice_pct").desc_nulls_last(), *BRAND_KEYS)


def _rank_columns() -> list:
    wc_s = Window.partitionBy("brand_category").orderBy(F.col("avg_sentiment").desc_nulls_last())
    wc_v = Window.partitionBy("brand_category").orderBy(F.col("total_mentions").desc_nulls_last())
    return [
        _percent_rank("avg_sentiment").alias("sentiment_percentile"),
        _percent_rank("total_mentions").alias("volume_percentile"),
        _percent_rank("avg_reddit_engagement").alias("engagement_percentile"),
        F.dense_rank().over(wc_s).cast("bigint").alias("sentiment_rank_in_category"),
        F.dense_rank().over(wc_v).cast("bigint").alias("volume_rank_in_category"),
    ]


def competitive_analysis(fact: DataFrame, as_of: datetime) -> DataFrame:
    """The competitive mart: metrics, share of voice, ranks, scores, peer
    benchmarks and position per brand, by share of voice descending.

    After the one aggregation over events, everything works on the
    brand-sized table with windows in one chain, without joins.
    """
    out = brand_metrics(fact, as_of).select("*", *_sov_columns())
    out = out.select("*", *_rank_columns(), *_score_columns())
    out = out.select("*", *_peer_columns())
    out = out.withColumn("competitive_position", position_label("sentiment_percentile", "volume_percentile"))
    return out.orderBy(F.col("share_of_voice_pct").desc_nulls_last(), *BRAND_KEYS)


# ---------------------------------------------------------------------------
# Topics


def topic_tag_array(text: "F.Column", topics=DEFAULT_TOPICS) -> "F.Column":
    """Array of the topics whose keywords occur in ``text`` (plain contains,
    so the whole expression stays in generated code)."""
    tags = []
    for name, words in topics:
        cond = None
        for w in words:
            c = text.contains(w)
            cond = c if cond is None else cond | c
        tags.append(F.when(cond, F.lit(name)))
    return F.array_compact(F.array(*tags))


def tag_topics(fact: DataFrame, as_of: datetime, days: int = 30, topics=DEFAULT_TOPICS) -> DataFrame:
    """One row per recent event and matching topic, in one scan (no union per topic)."""
    d = _day(as_of)
    text = F.lower(F.concat(F.col("headline"), F.lit(" "), F.coalesce(F.col("body_text"), F.lit(""))))
    kept = ["sentiment_event_id", "brand", "parent_company", "source", "published_at",
            "sentiment_score", "sentiment_category", "engagement_count"]
    df = fact.where(F.col("published_at") >= F.lit(d - timedelta(days=days)))
    # The text is a column of its own, or Spark would build it anew for every keyword.
    df = df.select(*kept, text.alias("_text"))
    df = df.select(*kept, F.explode(topic_tag_array(F.col("_text"), topics)).alias("topic"))
    return df.select("sentiment_event_id", "brand", "parent_company", "topic", "source",
                     "published_at", "sentiment_score", "sentiment_category", "engagement_count")


def topic_metrics(tagged: DataFrame, as_of: datetime) -> DataFrame:
    d = _day(as_of)
    return tagged.groupBy("brand", "parent_company", "topic").agg(
        F.count(F.lit(1)).alias("mention_count"),
        count_if(F.col("source") == "reddit").alias("reddit_mentions"),
        count_if(F.col("source") == "news").alias("news_mentions"),
        F.max("published_at").alias("latest_mention"),
        count_if(F.col("published_at") >= F.lit(d - timedelta(days=7))).alias("mentions_last_7d"),
        count_if(F.col("published_at") >= F.lit(d - timedelta(days=14))).alias("mentions_last_14d"),
        round_half_away(exact_mean("sentiment_score"), 3).alias("avg_sentiment"),
        count_if(F.col("sentiment_category") == "positive").alias("positive_mentions"),
        count_if(F.col("sentiment_category") == "negative").alias("negative_mentions"),
        round_half_away(exact_mean("engagement_count"), 0).alias("avg_engagement"),
        F.max("engagement_count").cast("bigint").alias("max_engagement"),
    )


def trending_topics(metrics: DataFrame, min_mentions: int = 3) -> DataFrame:
    """Trending score, rank, status and tone per brand topic (n >= 3).

    Ranks and topic totals are taken before the volume filter.
    """
    l7 = F.col("mentions_last_7d").cast("double")
    l14 = F.col("mentions_last_14d").cast("double")
    raw = (F.try_divide(l7 * 2.0, l14) * F.log10(F.col("mention_count").cast("double") + 1.0)
           * (F.lit(1.0) + F.col("avg_engagement") / 100.0))
    score = F.when(F.col("mentions_last_14d") == 0, F.lit(0.0)).otherwise(round_half_away(raw, 2))
    wb = Window.partitionBy("brand").orderBy(F.col("mention_count").desc())
    wt = Window.partitionBy("topic")
    df = metrics.select(
        "*",
        score.alias("trending_score"),
        F.dense_rank().over(wb).cast("bigint").alias("topic_rank_for_brand"),
        F.sum("mention_count").over(wt).cast("bigint").alias("topic_total_mentions"),
    ).where(F.col("mention_count") >= min_mentions)
    status = (F.when((F.col("trending_score") > 10) & (l7 > l14 / 2.0), "HOT")
              .when(F.col("trending_score") > 5, "TRENDING")
              .when(F.col("mention_count") > 10, "STABLE")
              .otherwise("EMERGING"))
    tone = (F.when(F.col("avg_sentiment") > 0.3, "POSITIVE_BUZZ")
            .when(F.col("avg_sentiment") < -0.3, "NEGATIVE_BUZZ")
            .otherwise("NEUTRAL_DISCUSSION"))
    return df.select(
        "brand", "parent_company", "topic", "mention_count", "mentions_last_7d",
        "mentions_last_14d", F.col("trending_score").cast("double").alias("trending_score"),
        "topic_rank_for_brand", "topic_total_mentions", "avg_sentiment",
        round_half_away(ratio(F.col("positive_mentions") * 100.0, "mention_count"), 1).alias("positive_pct"),
        "avg_engagement", status.alias("trend_status"), tone.alias("sentiment_tone"),
    )


# ---------------------------------------------------------------------------
# Coverage


def coverage_snapshot(posts: DataFrame, articles: DataFrame) -> DataFrame:
    """Per (brand, parent, source) of raw mentions: volume, upvotes, mean score
    and share of all mentions (two places, half to even)."""
    keys = ["brand", "parent_company"]
    p = (posts.where(F.col("brand").isNotNull() & F.col("parent_company").isNotNull())
         .groupBy(*keys).agg(F.count(F.lit(1)).alias("mentions"),
                             F.coalesce(F.sum("upvotes"), F.lit(0)).cast("bigint").alias("upvotes"),
                             exact_mean("sentiment_score").alias("avg_sentiment"))
         .withColumn("source", F.lit("reddit")))
    a = (articles.where(F.col("brand").isNotNull() & F.col("parent_company").isNotNull())
         .groupBy(*keys).agg(F.count(F.lit(1)).alias("mentions"),
                             exact_mean("sentiment_score").alias("avg_sentiment"))
         .withColumn("source", F.lit("news")))
    both = p.unionByName(a, allowMissingColumns=True)
    total = both.agg(F.sum("mentions").alias("_total"))
    out = attach_scalars(both, total)
    share = F.rint(F.try_divide(F.col("mentions") * 100.0, F.col("_total").cast("double")) * 100.0) / 100.0
    return out.select("brand", "parent_company", "source", F.col("mentions").cast("bigint"),
                      F.col("upvotes").cast("bigint"), "avg_sentiment", share.alias("share_of_voice"))
