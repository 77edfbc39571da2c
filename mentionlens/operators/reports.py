"""Dashboard reports over the event fact and the marts.

Each panel is a query whose small result is all that leaves the cluster:
filters, breakdowns, period comparisons and top-k lists.  Top-k lists use
``orderBy().limit()`` (a distributed take-ordered) or a per-group row limit.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mentionlens.functions.columns import count_if, exact_mean, monday_on_or_before, ratio, round_half_away
from mentionlens.operators.common import attach_scalars, null_safe_join, top_k_per_group

PERIOD_DAYS = (7, 14, 30, 60, 90)


def filter_events(fact: DataFrame, start: date | None = None, end: date | None = None,
                  brands=None, sources=None, categories=None) -> DataFrame:
    """Events in an inclusive date range and in the chosen brands, sources and
    sentiment categories.  Without a start, the range opens 30 days before the
    newest event."""
    df = fact
    if start is None:
        newest = fact.agg(F.max("published_date").alias("_newest"))
        df = attach_scalars(df, newest).where(
            F.col("published_date") >= F.date_sub(F.col("_newest"), 30)).drop("_newest")
    else:
        df = df.where(F.col("published_date") >= F.lit(start))
    if end is not None:
        df = df.where(F.col("published_date") <= F.lit(end))
    for col, values in (("brand", brands), ("source", sources), ("sentiment_category", categories)):
        if values is not None:
            df = df.where(F.col(col).isin(list(values)))
    return df


def brand_directory(fact: DataFrame, parent: str | None = None) -> DataFrame:
    """Brands by mention count with the parent and category of the newest event."""
    df = fact if parent is None else fact.where(F.col("parent_company") == parent)
    newest_key = F.struct(F.col("published_at").isNotNull(),
                          F.coalesce(F.col("published_at"), F.lit("0001-01-01").cast("timestamp_ntz")),
                          F.col("sentiment_event_id"))
    attrs = F.max_by(F.struct("parent_company", "brand_category"), newest_key)
    out = df.groupBy("brand").agg(F.count(F.lit(1)).alias("mentions"), attrs.alias("_a"))
    return out.select("brand", "mentions", F.col("_a.parent_company").alias("parent_company"),
                      F.col("_a.brand_category").alias("brand_category")
                      ).orderBy(F.col("mentions").desc(), F.col("brand").asc_nulls_last())


def week_over_week(fact: DataFrame) -> DataFrame:
    """The newest week of events, (T-7, T], against the week before, (T-14, T-7]."""
    anchor = fact.agg(F.max("published_date").alias("_t"))
    d = F.col("published_date")
    cur = (d > F.date_sub(F.col("_t"), 7)) & (d <= F.col("_t"))
    pri = (d > F.date_sub(F.col("_t"), 14)) & (d <= F.date_sub(F.col("_t"), 7))
    pos = F.col("sentiment_category") == "positive"
    s = F.col("sentiment_score")
    agg = attach_scalars(fact, anchor).agg(
        count_if(cur).alias("current_count"), count_if(pri).alias("prior_count"),
        exact_mean(F.when(cur, s)).alias("current_avg"), exact_mean(F.when(pri, s)).alias("_pavg"),
        count_if(cur & pos).alias("_cpos"), count_if(pri & pos).alias("_ppos"),
    )
    change = F.col("current_count") - F.col("prior_count")
    cur_pct = F.try_divide(F.col("_cpos") * 100.0, F.col("current_count").cast("double"))
    pri_pct = F.coalesce(F.try_divide(F.col("_ppos") * 100.0, F.col("prior_count").cast("double")), F.lit(0.0))
    prior_avg = F.coalesce(F.col("_pavg"), F.lit(0.0))
    return agg.select(
        "current_count", "prior_count", change.alias("count_change"),
        F.when(F.col("prior_count") == 0, F.lit(0.0))
        .otherwise(F.try_divide(change * 100.0, F.col("prior_count").cast("double"))).alias("count_change_pct"),
        "current_avg", prior_avg.alias("prior_avg"), (F.col("current_avg") - prior_avg).alias("avg_change"),
        cur_pct.alias("current_positive_pct"), pri_pct.alias("prior_positive_pct"),
        (cur_pct - pri_pct).alias("positive_pct_change"),
    )


def brand_period_summary(fact: DataFrame, periods=PERIOD_DAYS, band: float = 0.05) -> DataFrame:
    """For every brand and period length n: [T-n, T] against [T-2n, T-n),
    T being the brand's newest event time, with a sentiment direction."""
    ev = fact.where(F.col("published_at").isNotNull()).select(
        "brand", "published_at", "sentiment_score", "sentiment_category")
    newest = ev.groupBy("brand").agg(F.max("published_at").alias("_t"))
    df = null_safe_join(ev, newest, ["brand"], "inner")
    df = df.withColumn("period_days", F.explode(F.array(*[F.lit(n) for n in periods])))
    t = F.col("_t")
    n_int = F.make_dt_interval(days=F.col("period_days"))
    cur = F.col("published_at") >= t - n_int
    pri = (F.col("published_at") >= t - n_int - n_int) & (F.col("published_at") < t - n_int)
    s = F.col("sentiment_score")
    pos = F.col("sentiment_category") == "positive"
    neg = F.col("sentiment_category") == "negative"
    agg = df.groupBy("brand", "period_days").agg(
        count_if(cur).alias("mentions"), count_if(pri).alias("prior_mentions"),
        exact_mean(F.when(cur, s)).alias("avg_sentiment"), exact_mean(F.when(pri, s)).alias("_pavg"),
        count_if(cur & pos).alias("_cp"), count_if(cur & neg).alias("_cn"),
        count_if(pri & pos).alias("_pp"), count_if(pri & neg).alias("_pn"),
    )
    m = F.col("mentions").cast("double")
    p = F.col("prior_mentions").cast("double")
    pos_pct = F.try_divide(F.col("_cp") * 100.0, m)
    neg_pct = F.try_divide(F.col("_cn") * 100.0, m)
    net = pos_pct - neg_pct
    prior_net = F.when(F.col("prior_mentions") == 0, F.lit(0.0)).otherwise(
        F.try_divide(F.col("_pp") * 100.0, p) - F.try_divide(F.col("_pn") * 100.0, p))
    prior_avg = F.when(F.col("prior_mentions") == 0, F.lit(0.0)).otherwise(F.col("_pavg"))
    change = F.col("avg_sentiment") - prior_avg
    direction = F.when(change > band, "improving").when(change < -band, "declining").otherwise("stable")
    return agg.select(
        "brand", F.col("period_days").cast("int"), "mentions", "prior_mentions",
        F.when(F.col("prior_mentions") == 0, F.lit(0.0)).otherwise(
            F.try_divide((m - p) * 100.0, p)).alias("mention_change_pct"),
        "avg_sentiment", prior_avg.alias("prior_avg_sentiment"), change.alias("sentiment_change"),
        pos_pct.alias("positive_pct"), neg_pct.alias("negative_pct"), net.alias("net_sentiment"),
        prior_net.alias("prior_net"), (net - prior_net).alias("net_change"), direction.alias("direction"),
    )


def sentiment_trend(fact: DataFrame) -> DataFrame:
    """Daily mean sentiment, volume and total engagement per brand."""
    return (fact.where(F.col("published_date").isNotNull())
            .groupBy("published_date", "brand")
            .agg(F.count(F.lit(1)).alias("event_count"),
                 exact_mean("sentiment_score").alias("avg_sentiment"),
                 F.sum("engagement_count").cast("bigint").alias("total_engagement"))
            .orderBy("published_date", F.col("brand").asc_nulls_last()))


def brand_trajectory(daily: DataFrame, brand: str, start: datetime) -> DataFrame:
    """One brand's daily mean and volume from ``start`` (a start after midnight
    excludes its own day)."""
    return (daily.where((F.col("brand") == brand)
                        & (F.col("sentiment_date").cast("timestamp_ntz") >= F.lit(start).cast("timestamp_ntz")))
            .select("sentiment_date", "avg_sentiment", "content_count", "anomaly_flag")
            .orderBy("sentiment_date"))


def source_breakdown(fact: DataFrame, band: float = 0.1) -> DataFrame:
    """Volume, share and mean sentiment per source, banded at +-0.1."""
    per = fact.groupBy("source").agg(F.count(F.lit(1)).alias("event_count"),
                                     exact_mean("sentiment_score").alias("avg_sentiment"))
    total = per.agg(F.sum("event_count").alias("_all"))
    out = attach_scalars(per, total)
    label = (F.when(F.col("avg_sentiment") > band, "positive")
             .when(F.col("avg_sentiment") < -band, "negative").otherwise("neutral"))
    return out.select("source", "event_count",
                      ratio(F.col("event_count") * 100.0, "_all").alias("share_pct"),
                      "avg_sentiment", label.alias("band"))


def category_breakdown(fact: DataFrame) -> DataFrame:
    """Per sentiment category: count, percent, mean score and mean engagement."""
    per = fact.groupBy("sentiment_category").agg(
        F.count(F.lit(1)).alias("event_count"),
        exact_mean("sentiment_score").alias("_s"), exact_mean("engagement_count").alias("_e"))
    total = per.agg(F.sum("event_count").alias("_all"))
    out = attach_scalars(per, total)
    return out.select("sentiment_category", "event_count",
                      round_half_away(ratio(F.col("event_count") * 100.0, "_all"), 2).alias("pct"),
                      round_half_away("_s", 3).alias("avg_score"),
                      round_half_away("_e", 0).alias("avg_engagement"))


def brand_comparison(fact: DataFrame, staged_posts: DataFrame | None = None, since=None) -> DataFrame:
    """Per brand: volume, positive count, mean score and engagement, and mean
    comments over the brand's staged posts."""
    df = fact if since is None else fact.where(F.col("published_at") >= F.lit(since))
    out = df.groupBy("brand").agg(
        F.count(F.lit(1)).alias("event_count"),
        count_if(F.col("sentiment_category") == "positive").alias("positive_count"),
        exact_mean("sentiment_score").alias("avg_sentiment"),
        exact_mean("engagement_count").alias("avg_engagement"))
    if staged_posts is not None:
        comments = staged_posts.groupBy("brand").agg(exact_mean("comments_count").alias("avg_comments"))
        out = null_safe_join(out, comments, ["brand"], "left")
    else:
        out = out.withColumn("avg_comments", F.lit(None).cast("double"))
    return out.orderBy(F.col("event_count").desc(), F.col("brand").asc_nulls_last())


def score_histogram(fact: DataFrame, bins: int = 30) -> DataFrame:
    """Counts of scores in equal bins on [-1, 1]; 1.0 falls in the last bin.
    Empty bins are listed with 0."""
    half = bins / 2.0
    b = F.least(F.lit(bins), F.floor((F.col("sentiment_score") + 1.0) * half) + 1).cast("int")
    counts = fact.where(F.col("sentiment_score").isNotNull()).groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("event_count"))
    spark = fact.sparkSession
    edges = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    # Both sides hold at most `bins` rows.
    out = edges.join(F.broadcast(counts), "bin", "left")
    return out.select(
        "bin", (F.lit(-1.0) + (F.col("bin") - 1) / half).alias("lower"),
        (F.lit(-1.0) + F.col("bin") / half).alias("upper"),
        F.coalesce("event_count", F.lit(0)).cast("bigint").alias("event_count")).orderBy("bin")


def _ranked_list(df: DataFrame, name: str, order: list[Column], k: int, cols: list[str]) -> DataFrame:
    top = df.orderBy(*order).limit(k)   # TakeOrderedAndProject: k rows per task, then k overall
    w = Window.orderBy(*order)          # over at most k rows
    return top.select(F.lit(name).alias("list_name"), F.row_number().over(w).alias("rank_no"), *cols)


def top_content(fact: DataFrame, k: int = 15) -> DataFrame:
    """Most positive, most negative and most engaged events; ties go to the
    newer event, then the larger event id."""
    cols = ["sentiment_event_id", "brand", "source", "headline", "sentiment_score",
            "engagement_count", "published_at"]
    tie = [F.col("published_at").desc_nulls_last(), F.col("sentiment_event_id").desc()]
    narrow = fact.select(*cols)
    lists = [
        _ranked_list(narrow, "most_positive", [F.col("sentiment_score").desc_nulls_last(), *tie], k, cols),
        _ranked_list(narrow, "most_negative", [F.col("sentiment_score").asc_nulls_last(), *tie], k, cols),
        _ranked_list(narrow, "most_engaged", [F.col("engagement_count").desc_nulls_last(), *tie], k, cols),
    ]
    return lists[0].unionByName(lists[1]).unionByName(lists[2])


def sample_comments(fact: DataFrame, k: int = 15) -> DataFrame:
    """Up to k events per sentiment category, each category in its own order,
    with the headline cut to 100 characters and the body to 1000."""
    cols = ["sentiment_event_id", "brand", "source",
            F.substring("headline", 1, 100).alias("headline"),
            F.substring("body_text", 1, 1000).alias("body_text"), "sentiment_score", "published_at"]
    tie = F.col("sentiment_event_id").desc()
    orders = {
        "positive": [F.col("sentiment_score").desc_nulls_last(), tie],
        "negative": [F.col("sentiment_score").asc_nulls_last(), tie],
        "neutral": [F.col("published_at").desc_nulls_last(), tie],
    }
    parts = []
    for cat, order in orders.items():
        sub = fact.where(F.col("sentiment_category") == cat)
        top = sub.orderBy(*order).limit(k)
        w = Window.orderBy(*order)
        parts.append(top.select(F.lit(cat).alias("sentiment_category"),
                                F.row_number().over(w).alias("rank_no"), *cols))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def anomaly_report(daily: DataFrame, start: date, brand: str | None = None) -> DataFrame:
    """Anomalous brand days from ``start``, newest first; the count is the row count."""
    df = daily.where((F.col("anomaly_flag") == "ANOMALY") & (F.col("sentiment_date") >= F.lit(start)))
    if brand is not None:
        df = df.where(F.col("brand") == brand)
    return df.select("sentiment_date", "brand", "avg_sentiment",
                     round_half_away("z_score_sentiment", 2).alias("z_score"), "content_count",
                     F.abs("z_score_sentiment").alias("_absz")
                     ).orderBy(F.col("sentiment_date").desc(), F.col("_absz").desc_nulls_last(),
                               F.col("brand").asc()).drop("_absz")


def hot_topics(trending: DataFrame, k: int = 50) -> DataFrame:
    """The k strongest HOT or TRENDING brand topics by trending score."""
    order = [F.col("trending_score").desc_nulls_last(), F.col("brand").asc_nulls_last(),
             F.col("topic").asc_nulls_last()]
    top = trending.where(F.col("trend_status").isin("HOT", "TRENDING")).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank_no"), "brand",
                      "parent_company", "topic", "trending_score", "trend_status",
                      F.col("mention_count").alias("mention_count"))


def publication_summary(articles: DataFrame) -> DataFrame:
    """Article count and score summary per publication."""
    return (articles.groupBy("publication")
            .agg(F.count(F.lit(1)).alias("article_count"),
                 exact_mean("sentiment_score").alias("avg_sentiment"),
                 F.min("sentiment_score").alias("min_sentiment"),
                 F.max("sentiment_score").alias("max_sentiment"))
            .orderBy(F.col("article_count").desc(), F.col("publication").asc_nulls_last()))


def hourly_pattern(fact: DataFrame) -> DataFrame:
    """Event count and mean sentiment per hour of day."""
    return (fact.groupBy("published_hour")
            .agg(F.count(F.lit(1)).alias("event_count"),
                 round_half_away(exact_mean("sentiment_score"), 3).alias("avg_sentiment"))
            .orderBy(F.col("published_hour").asc_nulls_last()))


def brand_history_summary(daily: DataFrame) -> DataFrame:
    """Per brand over all its days: unweighted means of the daily values,
    total mentions and anomaly days."""
    return (daily.groupBy("brand")
            .agg(round_half_away(exact_mean("avg_sentiment"), 3).alias("overall_sentiment"),
                 round_half_away(exact_mean("positive_ratio"), 3).alias("positive_ratio"),
                 F.sum("content_count").cast("bigint").alias("total_mentions"),
                 round_half_away(exact_mean("avg_engagement"), 0).alias("avg_engagement"),
                 count_if(F.col("anomaly_flag") == "ANOMALY").alias("anomaly_days"))
            .orderBy(F.col("overall_sentiment").desc_nulls_last(), F.col("brand").asc_nulls_last()))


def lagged_daily_change(daily: DataFrame, as_of: datetime, n: int = 7, days: int = 30) -> DataFrame:
    """Within the last ``days`` days, each brand day's mean against the value
    ``n`` rows earlier (rows, not days)."""
    d0 = date(as_of.year, as_of.month, as_of.day) - timedelta(days=days)
    df = daily.where(F.col("sentiment_date") >= F.lit(d0))
    w = Window.partitionBy("brand").orderBy("sentiment_date")
    prev = F.lag("avg_sentiment", n).over(w)
    return df.select("sentiment_date", "brand",
                     round_half_away("avg_sentiment", 3).alias("sentiment"),
                     round_half_away(prev, 3).alias("sentiment_7d_ago"),
                     round_half_away(F.col("avg_sentiment") - prev, 3).alias("change_7d"))


def weekly_summary(daily: DataFrame) -> DataFrame:
    """Per Monday-starting week and brand: mean daily sentiment, mentions and
    mean positive ratio."""
    return (daily.groupBy(monday_on_or_before("sentiment_date").alias("week_start"), "brand")
            .agg(round_half_away(exact_mean("avg_sentiment"), 3).alias("weekly_sentiment"),
                 F.sum("content_count").cast("bigint").alias("weekly_mentions"),
                 round_half_away(exact_mean("positive_ratio"), 3).alias("avg_positive_ratio"))
            .orderBy(F.col("week_start").desc_nulls_last(), F.col("brand").asc_nulls_last()))


def top_posts_per_brand(unified_rows: DataFrame, k: int = 10) -> DataFrame:
    """The k most engaged items per brand (NULL engagement last, ties by event
    id), ranked over all keyed rows and then passed through the score filter.

    Only the first k per brand are ever ranked (WindowGroupLimit), so a hot
    brand costs k rows per task rather than a full sort of the brand.
    """
    order = [F.col("engagement_count").desc_nulls_last(), F.col("sentiment_event_id").asc()]
    top = top_k_per_group(unified_rows, ["brand"], order, k, rank_col="rank_no")
    s = F.col("sentiment_score")
    top = top.where(s.isNotNull() & (s >= -1) & (s <= 1))
    return top.select("brand", F.col("rank_no").cast("int"), "sentiment_event_id", "content_id", "source",
                      "engagement_count", "sentiment_score")


def sentiment_moving_trend(unified_rows: DataFrame) -> DataFrame:
    """Each brand's daily mean sentiment beside the mean of its moving average."""
    return unified_rows.groupBy("brand", F.to_date("published_at").alias("trend_date")).agg(
        exact_mean("sentiment_score").alias("daily_sentiment"),
        F.avg("moving_avg_sentiment_7d").alias("trend_7d"),
        F.count(F.lit(1)).alias("content_count"))


def brand_page_content(fact: DataFrame, days: int = 7, k: int = 5, engaged: int = 10) -> DataFrame:
    """Per brand, the most positive, most negative and most engaged events of the days up to its newest one.

    Ranks are limited in each task before the shuffle, so a brand with many
    events sends only the tops of its lists.
    """
    cols = ["brand", "sentiment_event_id", "source", "subreddit", "headline", "sentiment_score", "engagement_count", "published_at"]
    newest = fact.groupBy("brand").agg(F.max("published_at").alias("newest"))
    recent = null_safe_join(fact.select(*cols), newest, ["brand"]).where(F.col("published_at") >= F.col("newest") - F.expr(f"INTERVAL {days} DAYS"))
    tie = [F.desc("published_at"), F.desc("sentiment_event_id")]

    def ranked(name: str, rows: DataFrame, first: Column, most: int) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("brand").orderBy(first, *tie))
        top = rows.withColumn("rank_no", rank).where(F.col("rank_no") <= most)
        return top.select("brand", F.lit(name).alias("list_name"), "rank_no", *cols[1:])

    score = F.col("sentiment_score")
    lists = ranked("most_positive", recent, score.desc_nulls_last(), k).unionByName(ranked("most_negative", recent, score.asc_nulls_last(), k))
    return lists.unionByName(ranked("most_engaged", recent.where("source = 'reddit'"), F.col("engagement_count").desc_nulls_last(), engaged))


def anomaly_alerts(daily: DataFrame, fact: DataFrame) -> DataFrame:
    """One alert per unbroken run of anomalous days of a brand, with the event that best explains it.

    Days of one run have the same date once their place among the brand's
    anomalous days of that direction is taken off.  Only events of such days are read on.
    """
    days = daily.where("anomaly_flag = 'ANOMALY' AND sentiment_date IS NOT NULL").select(
        "brand", "sentiment_date", "z_score_sentiment", "content_count",
        F.when(F.col("z_score_sentiment") > 0, "positive").otherwise("negative").alias("direction"))
    place = F.row_number().over(Window.partitionBy("brand", "direction").orderBy("sentiment_date"))
    days = days.withColumn("run", F.date_sub("sentiment_date", place))
    keys = ["brand", "direction", "run"]
    alerts = days.groupBy(*keys).agg(
        F.min("sentiment_date").alias("first_date"), F.max("sentiment_date").alias("last_date"), F.count(F.lit(1)).alias("anomaly_days"),
        F.max_by("z_score_sentiment", F.abs("z_score_sentiment")).alias("peak_z"), F.sum("content_count").alias("content_count"))

    events = fact.select("brand", F.col("published_date").alias("sentiment_date"), "sentiment_score", "engagement_count", "sentiment_event_id", "headline")
    found = null_safe_join(events, days.select(*keys, "sentiment_date"), ["brand", "sentiment_date"])
    strength = F.when(F.col("direction") == "positive", F.col("sentiment_score")).otherwise(-F.col("sentiment_score"))
    lead = F.max(F.struct(strength.alias("strength"), "engagement_count", "sentiment_event_id", "headline")).alias("lead")
    explained = null_safe_join(alerts, found.groupBy(*keys).agg(lead), keys, "left")
    return explained.select("brand", "direction", "first_date", "last_date", "anomaly_days", "peak_z", "content_count",
                            F.col("lead.sentiment_event_id").alias("lead_event_id"), F.col("lead.headline").alias("lead_headline"))
