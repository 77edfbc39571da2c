"""Calendar jobs sized by the date ranges found in the landed tables."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionlens.operators import calendars as ca
from mentionlens.plans.sentiment import AS_OF
from mentionlens.session import prepare
from mentionlens.sources.tables import read_table


def _date_bounds(df: DataFrame, col: str):
    row = df.agg(F.min(F.to_date(col)).alias("lo"), F.max(F.to_date(col)).alias("hi")).first()
    return row["lo"], row["hi"]


def run_time_spine(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Day spine from the first landed post up to as_of (excluded)."""
    prepare(spark)
    lo, _ = _date_bounds(read_table(spark, data_dir, "forum_posts"), "created_at")
    return ca.time_spine(spark, lo, as_of.date())


def run_date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date dimension over the sales period."""
    prepare(spark)
    lo, hi = _date_bounds(read_table(spark, data_dir, "sales_feed"), "sale_date")
    return ca.date_dimension(spark, lo, hi)


def order_days(spark: SparkSession, data_dir: str) -> DataFrame:
    lo, hi = _date_bounds(read_table(spark, data_dir, "order_lines"), "ORDERDATE")
    return ca.day_range(spark, lo, hi)


def run_fiscal_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-based fiscal years over the order history."""
    prepare(spark)
    return ca.fiscal_years(order_days(spark, data_dir), 12, 1, 1)


def run_fiscal_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """4-5-4 retail calendar on the fiscal years."""
    prepare(spark)
    return ca.fiscal_periods(ca.fiscal_years(order_days(spark, data_dir), 12, 1, 1))


def run_localize_events(spark: SparkSession, data_dir: str, tz: str = "America/New_York") -> DataFrame:
    """Landed post payload times on the schedule's local wall clock."""
    prepare(spark)
    df = read_table(spark, data_dir, "post_payloads").select("id", "fetched_at", "created_utc")
    out = ca.localize_events(df, "created_utc", tz)
    return out.select("id", "fetched_at", "created_at", "epoch_seconds", "created_local", "local_date",
                      "nearest_local_midnight")


def run_label_relative_periods(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Each sale date's age relative to as_of."""
    prepare(spark)
    dates = read_table(spark, data_dir, "sales_feed").select("sale_date").where(
        F.col("sale_date").isNotNull()).distinct()
    return ca.label_relative_periods(dates, "sale_date", as_of)


def run_label_upcoming_periods(spark: SparkSession, data_dir: str, planned_from: date = date(2025, 7, 1)) -> DataFrame:
    """Sale dates from the planning date on, by how far ahead they are."""
    prepare(spark)
    dates = read_table(spark, data_dir, "sales_feed").select("sale_date").distinct()
    return ca.label_upcoming_periods(dates, "sale_date", planned_from)
