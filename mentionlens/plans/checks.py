"""Expectation jobs over the landed tables and the marts, each returning
its violations (an empty result means the expectation holds)."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionlens.functions.columns import DEC, round_half_away
from mentionlens.operators import checks as ck
from mentionlens.plans.sentiment import AS_OF, daily_mart, event_fact, run_share_of_voice
from mentionlens.session import prepare
from mentionlens.sources.tables import read_table


def run_check_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines must not carry a negative quantity times price."""
    prepare(spark)
    df = read_table(spark, data_dir, "sales_feed")
    return ck.check_expression(df, "quantity * price >= 0").select(
        "sale_id", "quantity", "price", "sale_date", "delivered_at")


def run_check_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed post scores must lie in [-1, 1]."""
    prepare(spark)
    df = read_table(spark, data_dir, "forum_posts")
    return ck.check_between(df, "sentiment_score", -1, 1).select(
        "post_id", "brand", "ingested_at", "sentiment_score")


def run_check_nullness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed articles must have an id."""
    prepare(spark)
    df = read_table(spark, data_dir, "news_articles")
    return ck.check_nullness(df, "article_id").select("url", "brand", "ingested_at")


def run_check_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order statuses must come from the accepted set."""
    prepare(spark)
    df = read_table(spark, data_dir, "order_lines")
    return ck.check_membership(df, "STATUS", ["Shipped", "Resolved", "Cancelled"]).select(
        "ORDERNUMBER", "ORDERLINENUMBER", "STATUS")


def run_check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """(order, line) must identify an order line."""
    prepare(spark)
    df = read_table(spark, data_dir, "order_lines")
    return ck.check_unique(df, ["ORDERNUMBER", "ORDERLINENUMBER"])


def run_check_monotonic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line numbers rise by exactly one within each order."""
    prepare(spark)
    df = read_table(spark, data_dir, "order_lines").select("ORDERNUMBER", "ORDERLINENUMBER")
    out = ck.check_monotonic(df, "ORDERLINENUMBER", ["ORDERNUMBER"], step=1)
    return out.select("ORDERNUMBER", "ORDERLINENUMBER",
                      F.col("previous_value").cast("int").alias("previous_line"),
                      F.col("difference").cast("int").alias("difference"))


def run_check_casing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand labels spelled in more than one letter case."""
    prepare(spark)
    return ck.check_casing(read_table(spark, data_dir, "forum_posts"), "brand")


def run_check_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post bodies must hold 1 to 10,000 characters."""
    prepare(spark)
    df = read_table(spark, data_dir, "forum_posts")
    return ck.check_length(df, "body", 1, 10000).select(
        "post_id", "brand", "ingested_at", F.length("body").alias("body_length"))


def run_check_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article URLs must point at a business or markets section."""
    prepare(spark)
    df = read_table(spark, data_dir, "news_articles")
    return ck.check_like(df, "url", ["https://%.example/business/%", "https://%.example/markets/%"]).select(
        "url", "brand", "ingested_at")


def run_check_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload titles must not mention a recall or defect."""
    prepare(spark)
    df = read_table(spark, data_dir, "post_payloads")
    return ck.check_regex(df, "title", ["recall|defect"], negate=True, flags="i").select(
        "id", "fetched_at", "title")


def run_check_column_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """List price must not fall below the unit price."""
    prepare(spark)
    df = read_table(spark, data_dir, "order_lines")
    return ck.check_column_pair(df, "MSRP", "PRICEEACH", ">=").select(
        "ORDERNUMBER", "ORDERLINENUMBER", "MSRP", "PRICEEACH")


def run_check_column_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily category counts must add up to the content count per brand."""
    prepare(spark)
    return ck.check_column_sums(daily_mart(spark, data_dir),
                                ["positive_count", "negative_count", "neutral_count"],
                                "content_count", ["brand"])


def run_check_distinct_within_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """A post's title and body must differ."""
    prepare(spark)
    df = read_table(spark, data_dir, "forum_posts")
    return ck.check_distinct_within_row(df, ["title", "body"]).select(
        "post_id", "brand", "ingested_at", "title")


def run_check_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each brand's mean event score must lie in [-0.3, 0.3]."""
    prepare(spark)
    return ck.check_statistic(event_fact(spark, data_dir), "sentiment_score", "mean", -0.3, 0.3,
                              ["brand"], value_col="mean_score")


def run_check_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each community's exact median upvotes must lie in [0, 20]."""
    prepare(spark)
    df = read_table(spark, data_dir, "forum_posts")
    return ck.check_quantile(df, "upvotes", 0.5, 0, 20, ["subreddit"], value_col="median_upvotes")


def run_check_cardinality(spark: SparkSession, data_dir: str, limit: int = 50) -> DataFrame:
    """The landed brand column holds no more spellings than the taxonomy has brands."""
    prepare(spark)
    return ck.check_cardinality(read_table(spark, data_dir, "forum_posts"), "brand", high=limit)


def run_check_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Territories must come from the known set."""
    prepare(spark)
    df = read_table(spark, data_dir, "order_lines")
    out = ck.check_domain(df, "TERRITORY", ["NA", "EMEA", "APAC", "Japan"], "subset")
    return out.select(F.col("value").alias("territory"), F.col("row_count").cast("bigint"))


def run_check_most_common(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top community of landed posts must be an expected one."""
    prepare(spark)
    df = read_table(spark, data_dir, "forum_posts")
    return ck.check_most_common(df, "subreddit", ["snackhall", "sodatalk"], n=1)


def run_check_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each taxonomy segment holds 10 to 25 brands."""
    prepare(spark)
    df = read_table(spark, data_dir, "brand_taxonomy")
    return ck.check_row_count(df, 10, 25, ["segment"])


def run_reconcile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sales delivered against distinct sales staged (1% tolerance)."""
    from mentionlens.plans.sales import staged_sales

    prepare(spark)
    feed = read_table(spark, data_dir, "sales_feed")
    staged = staged_sales(spark, data_dir)
    return ck.reconcile_counts(feed, staged, F.count_distinct("sale_id"), F.count_distinct("sale_id"),
                               tolerance_pct=0.01)


def run_check_group_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose total quantity is beyond three standard deviations."""
    prepare(spark)
    df = read_table(spark, data_dir, "sales_feed")
    out = ck.check_group_outliers(df, "quantity", ["product_id"], 3.0)
    return out.select("product_id", F.col("total").cast("bigint"), "m", "s")


def run_check_moving_outliers(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Daily comment totals per community that break from the previous week's trend."""
    prepare(spark)
    df = read_table(spark, data_dir, "forum_posts")
    return ck.check_moving_outliers(df, "comments_count", "created_at", ["subreddit"], as_of)


def run_check_time_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between the first and last sale date with no sale."""
    prepare(spark)
    return ck.check_time_gaps(read_table(spark, data_dir, "sales_feed"), "sale_date")


def run_check_freshness(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Per publication, the newest article must be recent."""
    prepare(spark)
    df = read_table(spark, data_dir, "news_articles")
    return ck.check_freshness(df, "published_at", as_of, 24.0, ["publication"]).select(
        "publication", "newest", "age_hours", "badge", "passed")


#: Each landed table's column that says how recent its rows are.
FEED_TIMES = {
    "forum_posts": "ingested_at",
    "news_articles": "ingested_at",
    "post_payloads": "fetched_at",
    "news_responses": "fetched_at",
    "order_lines": "ORDERDATE",
    "sales_feed": "delivered_at",
    "sku_daily_sales": "order_date",
}


def run_check_feed_freshness(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Every landed table must have data from the last week; an empty one fails."""
    prepare(spark)
    found = [
        ck.check_freshness(read_table(spark, data_dir, table).select(F.col(time).cast("timestamp_ntz").alias("at")), "at", as_of, 7 * 24.0)
        .select(F.lit(table).alias("table_name"), "newest", "passed")
        for table, time in FEED_TIMES.items()
    ]
    return reduce(DataFrame.union, found)


def run_check_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """An order's recorded sales must cover its quantities times prices."""
    prepare(spark)
    totals = {
        "sales_total": round_half_away(F.sum(F.col("SALES").cast(DEC)), 2),
        "priced_total": round_half_away(F.sum((F.col("QUANTITYORDERED") * F.col("PRICEEACH")).cast(DEC)), 2),
    }
    return ck.check_aggregates(read_table(spark, data_dir, "order_lines"), ["ORDERNUMBER"], totals, "sales_total >= priced_total")


def run_check_falling_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Between sales, a SKU's stock in a region must not rise; rises show restocking or miscounts."""
    prepare(spark)
    df = read_table(spark, data_dir, "sku_daily_sales")
    found = ck.check_monotonic(df, "stock_on_hand", ["sku_id", "region"], None, increasing=False, strict=False, order_by=["order_date", "order_id"])
    return found.select("order_id", "sku_id", "region", "order_date", "stock_on_hand", F.col("previous_value").alias("previous_stock"))


def run_check_search_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each brand search must bring mostly posts that it hasn't returned before."""
    prepare(spark)
    found = ck.check_unique_ratio(read_table(spark, data_dir, "post_payloads"), "id", 0.9, 1.0, ["query"])
    return found.select("query", F.col("distinct_values").alias("distinct_ids"), "row_count", "unique_ratio")


def run_check_share_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published shares of voice within each parent company must total 100."""
    found = ck.check_column_total(run_share_of_voice(spark, data_dir), "share_within_parent", 100, ["parent_company"])
    return found.select("parent_company", F.col("row_count").alias("brand_rows"), F.col("column_total").alias("share_total"))


def run_check_weekday_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Monday to Friday between the first and the last order must have an order."""
    prepare(spark)
    return ck.check_time_gaps(read_table(spark, data_dir, "order_lines"), "ORDERDATE", keep="weekday(missing_date) < 5")
