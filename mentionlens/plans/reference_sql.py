"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each statement reads the landed tables as views named after them.  They are
used by the tests to check the Spark jobs against an independent engine.
Statements over the event fact embed the fact's own statement.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _read(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    return "\n".join(line for line in text.splitlines() if not line.startswith("--")).strip().rstrip(";")


def statement(name: str, overrides: dict[str, str] | None = None) -> str:
    """The named statement with every ``{other}`` building block filled in.

    ``{other@block=cte@block2=cte2}`` fills in ``other`` with its own
    ``{block}`` taken from the enclosing statement's CTE ``cte`` instead.
    """
    overrides = overrides or {}
    text = _read(name)
    for full, other, pairs in re.findall(r"(\{([a-z_0-9]+)((?:@[a-z_0-9]+=[a-z_0-9]+)*)\})", text):
        if other in overrides:
            body = overrides[other]
        else:
            inner = dict(overrides)
            for pair in pairs.split("@")[1:]:
                block, cte = pair.split("=")
                inner[block] = f"SELECT * FROM {cte}"
            body = statement(other, inner)
        text = text.replace(full, body)
    return text


# Job name -> statement name.
STATEMENTS = {
    "stage_posts": "staged_posts",
    "stage_articles": "staged_articles",
    "build_event_fact": "event_fact",
    "daily_sentiment_mart": "daily_sentiment",
    "brand_metrics": "brand_metrics",
    "topic_metrics": "topic_metrics",
    "sales_layers_build": "product_line_summary",
    "coverage_snapshot": "coverage_snapshot",
    "duplicate_keys": "duplicate_post_keys",
    "check_membership": "order_line_checks",
    "category_breakdown": "category_breakdown",
    "hourly_pattern": "hourly_pattern",
    "source_breakdown": "source_breakdown",
    "sentiment_trend": "sentiment_trend",
    "score_histogram": "score_histogram",
    "brand_history_summary": "brand_history_summary",
    "weekly_summary": "weekly_summary",
    "top_products_by_revenue": "top_products_by_revenue",
    "sales_by_country": "sales_by_country",
    "check_unique": "repeated_order_lines",
    "check_like": "off_section_urls",
    "check_between": "out_of_range_scores",
    "check_length": "body_length_outliers",
    "check_expression": "negative_line_values",
    "share_of_voice": "share_of_voice",
    "brand_scores": "brand_scores",
    "rank_brands": "rank_brands",
    "trending_topics": "trending_topics",
    "publication_summary": "publication_summary",
    "check_casing": "casing_variants",
    "check_column_pair": "price_above_list",
    "check_regex": "recall_titles",
    "check_nullness": "missing_article_ids",
    "check_distinct_within_row": "title_equals_body",
    "check_row_count": "segment_sizes",
    "check_domain": "unknown_territories",
    "check_quantile": "median_upvotes",
    "check_group_outliers": "product_quantity_outliers",
    "check_time_gaps": "missing_sale_days",
    "check_freshness": "publication_freshness",
    "unknown_brand_labels": "brand_label_drift",
    "filter_events": "filtered_events",
    "brand_directory": "brand_directory",
    "invalid_events": "invalid_events",
    "build_brand_dimension": "brand_dimension",
    "time_spine": "time_spine",
    "label_relative_periods": "relative_periods",
    "anomaly_report": "anomaly_report",
    "lagged_daily_change": "lagged_daily_change",
    "peer_benchmarks": "peer_benchmarks",
    "week_over_week": "week_over_week",
    "build_unified_content": "unified_content",
    "top_posts_per_brand": "top_posts_per_brand",
    "tag_topics": "tagged_topics",
    "enrich_events": "enriched_events",
    "check_statistic": "brand_mean_bounds",
    "check_cardinality": "brand_spellings",
    "check_most_common": "top_subreddit",
    "missing_brands_in_daily": "brands_missing_from_daily",
    "brand_trajectory": "brand_trajectory",
    "hot_topics": "hot_topics",
    "top_content": "top_content",
    "sample_comments": "sample_comments",
    "brand_comparison": "brand_comparison",
    "check_moving_outliers": "comment_spikes",
    "localize_events": "localized_payloads",
    "date_dimension": "sales_date_dimension",
    "fiscal_years": "fiscal_years",
    "fiscal_periods": "fiscal_periods",
    "brand_period_summary": "brand_period_summary",
    "competitive_position": "competitive_position",
    "weekly_quality_report": "warehouse_report",
    "append_raw_batch": "sku_sales_twice",
    "load_with_schema_contract": "contracted_sales",
    "profile_columns": "sales_feed_profile",
    "audit_sales_layers": "sales_layer_audit",
    "sentiment_moving_trend": "sentiment_moving_trend",
    "brand_page_content": "brand_page_content",
    "anomaly_alerts": "anomaly_alerts",
    "coverage_by_week": "coverage_by_week",
    "brand_co_mentions": "brand_co_mentions",
    "restate_sales": "latest_sales",
    "revenue_restatements": "revenue_restatements",
    "customer_segments": "customer_segments",
    "customer_retention": "customer_retention",
    "promotion_effect": "promotion_effect",
    "label_upcoming_periods": "upcoming_periods",
    "check_feed_freshness": "feed_freshness",
    "check_order_totals": "uncovered_orders",
    "check_falling_stock": "stock_rises",
    "check_search_yield": "repeating_searches",
    "check_share_totals": "parent_share_totals",
    "check_weekday_gaps": "weekdays_without_orders",
}


def all_statements() -> dict[str, str]:
    return {job: statement(name) for job, name in STATEMENTS.items()}
