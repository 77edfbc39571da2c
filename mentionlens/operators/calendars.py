"""Calendar tables: day spines, a date dimension, week-based fiscal years
with 4-5-4 periods, local-time conversion and relative-period labels.

Calendars are sized by the date range, not by the data: a few thousand rows
for a decade.  Day rows come from ``spark.range``.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mentionlens.functions.columns import epoch_to_timestamp_ntz, monday_on_or_before


def day_range(spark: SparkSession, start: date, end: date) -> DataFrame:
    """One row per day from ``start`` up to ``end``, end excluded."""
    n = max(0, (end - start).days)
    return spark.range(0, n).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_day"))


def time_spine(spark: SparkSession, start: date | None = None, end: date | None = None,
               periods: int | None = None, as_of: datetime | None = None, part: str = "day") -> DataFrame:
    """Spine of days, weeks (Monday starts) or months: [start, end), or the
    last ``periods`` periods before as_of's date up to tomorrow (excluded)."""
    if periods is not None:
        today = as_of.date() if isinstance(as_of, datetime) else as_of
        span = {"day": timedelta(days=periods), "week": timedelta(weeks=periods)}.get(part)
        start = today - span if span is not None else date(
            today.year + (today.month - 1 - periods) // 12, (today.month - 1 - periods) % 12 + 1, 1)
        end = today + timedelta(days=1)
    days = day_range(spark, start, end)
    if part == "day":
        return days
    trunc = F.date_trunc(part, F.col("date_day").cast("timestamp_ntz")).cast("date")
    # Periods that start inside the range.
    return days.where(F.col("date_day") == trunc).select(F.col("date_day").alias(f"date_{part}"))


def sunday_on_or_before(d) -> "F.Column":
    return F.date_sub(d, F.dayofweek(d) - 1)


def date_dimension(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Per day of [start, end): neighbours, prior-year days, weekday numbers
    and names, Sunday and ISO weeks, months, quarters and years."""
    d = F.col("date_day")
    back364 = F.date_sub(d, 364)
    qstart = F.trunc(d, "quarter")
    ystart = F.trunc(d, "year")
    return day_range(spark, start, end).select(
        "date_day",
        F.date_sub(d, 1).alias("prior_date_day"),
        F.date_add(d, 1).alias("next_date_day"),
        F.add_months(d, -12).alias("prior_year_date_day"),
        back364.alias("prior_year_over_year_date_day"),
        F.dayofweek(d).alias("day_of_week"),
        (F.weekday(d) + 1).alias("day_of_week_iso"),
        F.date_format(d, "EEEE").alias("day_of_week_name"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        sunday_on_or_before(d).alias("week_start_date"),
        F.date_add(sunday_on_or_before(d), 6).alias("week_end_date"),
        F.ceil(F.dayofyear(d) / 7.0).cast("int").alias("week_of_year"),
        monday_on_or_before(d).alias("iso_week_start_date"),
        F.date_add(monday_on_or_before(d), 6).alias("iso_week_end_date"),
        F.weekofyear(d).alias("iso_week_of_year"),
        sunday_on_or_before(back364).alias("prior_year_week_start_date"),
        F.weekofyear(back364).alias("prior_year_iso_week_of_year"),
        F.month(d).alias("month_of_year"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.trunc(d, "month").alias("month_start_date"),
        F.last_day(d).alias("month_end_date"),
        F.quarter(d).alias("quarter_of_year"),
        qstart.alias("quarter_start_date"),
        F.date_sub(F.add_months(qstart, 3), 1).alias("quarter_end_date"),
        F.year(d).alias("year_number"),
        ystart.alias("year_start_date"),
        F.date_sub(F.add_months(ystart, 12), 1).alias("year_end_date"),
    )


def fiscal_years(days: DataFrame, year_end_month: int = 12, week_start_day: int = 1,
                 shift_year: int = 1) -> DataFrame:
    """Week-based fiscal years over a day table (``date_day``).

    Weeks start on the table's days that fall on ``week_start_day`` (1 =
    Sunday ... 7 = Saturday) and last 7 days.  For each year Y, among weeks
    starting in the closing month of Y, the year ends with the week whose end
    is nearest that month's last day; fiscal year ``Y - shift_year`` runs
    from the day after the previous year end.  The first year end has no
    start, so its year is dropped.  Each day gets its fiscal year, its week
    and the week's rank within the year.
    """
    d = F.col("date_day")
    weeks = days.where(F.dayofweek(d) == week_start_day).select(
        d.alias("week_start_date"), F.date_add(d, 6).alias("week_end_date"))
    closing = weeks.where(F.month("week_start_date") == year_end_month).withColumn(
        "y", F.year("week_start_date"))
    month_end = F.last_day(F.make_date(F.col("y"), F.lit(year_end_month), F.lit(1)))
    w_y = Window.partitionBy("y").orderBy(F.abs(F.datediff("week_end_date", month_end)), "week_end_date")
    ends = (closing.withColumn("_r", F.row_number().over(w_y)).where(F.col("_r") == 1)
            .select("y", F.col("week_end_date").alias("fiscal_year_end_date")))
    # Calendar-sized: one row per year end.
    w_all = Window.orderBy("fiscal_year_end_date")
    years = (ends.withColumn("_prev", F.lag("fiscal_year_end_date").over(w_all))
             .where(F.col("_prev").isNotNull())
             .select((F.col("y") - shift_year).cast("int").alias("fiscal_year_number"),
                     F.date_add("_prev", 1).alias("fiscal_year_start_date"), "fiscal_year_end_date"))
    in_week = days.join(F.broadcast(weeks), (d >= F.col("week_start_date")) & (d <= F.col("week_end_date")))
    dated = in_week.join(F.broadcast(years), (d >= F.col("fiscal_year_start_date")) & (d <= F.col("fiscal_year_end_date")))
    w_rank = Window.partitionBy("fiscal_year_number").orderBy("week_start_date")
    return dated.select(
        "date_day", "fiscal_year_number", "fiscal_year_start_date", "fiscal_year_end_date",
        "week_start_date", "week_end_date",
        F.dense_rank().over(w_rank).cast("int").alias("fiscal_week_of_year"))


def fiscal_periods(fiscal: DataFrame) -> DataFrame:
    """4-5-4 periods in 13-week quarters on fiscal weeks; week 53 joins period 12."""
    w = F.col("fiscal_week_of_year")
    r = F.pmod(w - 1, F.lit(13))
    quarter = F.least(F.floor((w - 1) / 13), F.lit(3)).cast("int")
    poq = (F.when(w == 53, 3).when(r <= 3, 1).when(r <= 8, 2).otherwise(3))
    out = fiscal.select("date_day", "fiscal_year_number", "week_start_date", "week_end_date",
                        "fiscal_week_of_year", poq.alias("fiscal_period_of_quarter"),
                        (quarter * 3 + poq).cast("int").alias("fiscal_period_number"),
                        (quarter + 1).cast("int").alias("fiscal_quarter_number"))
    wp = Window.partitionBy("fiscal_period_number").orderBy("fiscal_week_of_year")
    return out.select(
        "date_day", "fiscal_year_number", "week_start_date", "week_end_date", "fiscal_week_of_year",
        F.dense_rank().over(wp).cast("int").alias("fiscal_week_of_period"),
        "fiscal_period_number", "fiscal_quarter_number", F.col("fiscal_period_of_quarter").cast("int"))


def localize_events(df: DataFrame, epoch_col: str, target_tz: str, source_tz: str = "UTC") -> DataFrame:
    """Epoch seconds to a UTC timestamp, whole epoch seconds, local wall
    clock under IANA rules, local date and nearest local midnight."""
    created = epoch_to_timestamp_ntz(epoch_col)
    local = F.convert_timezone(F.lit(source_tz), F.lit(target_tz), F.col("created_at"))
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("created_at"))
    return (df.withColumn("created_at", created)
            .withColumn("epoch_seconds", F.floor(micros / F.lit(1000000)).cast("bigint"))
            .withColumn("created_local", local)
            .withColumn("local_date", F.to_date("created_local"))
            .withColumn("nearest_local_midnight",
                        F.date_trunc("day", F.col("created_local") + F.expr("INTERVAL 12 HOURS"))
                        .cast("timestamp_ntz")))


def label_relative_periods(df: DataFrame, col: str, as_of: datetime) -> DataFrame:
    """Age of each date relative to as_of in days, Monday weeks and months
    (boundaries crossed), with yesterday/today/tomorrow and last-week and
    last-month flags."""
    today = F.lit(as_of.date() if isinstance(as_of, datetime) else as_of)
    d = F.col(col)
    mon_d, mon_t = monday_on_or_before(d), monday_on_or_before(today)
    return df.select(
        d.alias(col),
        F.datediff(today, d).alias("days_ago"),
        (F.datediff(mon_t, mon_d) / 7).cast("int").alias("weeks_ago"),
        ((F.year(today) - F.year(d)) * 12 + F.month(today) - F.month(d)).cast("int").alias("months_ago"),
        (d == F.date_sub(today, 1)).alias("is_yesterday"),
        (d == today).alias("is_today"),
        (d == F.date_add(today, 1)).alias("is_tomorrow"),
        (mon_d == F.date_sub(mon_t, 7)).alias("is_last_week"),
        (F.trunc(d, "month") == F.add_months(F.trunc(today, "month"), -1)).alias("is_last_month"),
        F.date_format(d, "MMMM").alias("month_name"),
    )


def label_upcoming_periods(df: DataFrame, col: str, planned_from: date) -> DataFrame:
    """How many Monday weeks and months ahead of a planning date each date is
    (boundaries crossed), with next-week and next-month flags; earlier dates are left out."""
    start, d = F.lit(planned_from), F.col(col)
    weeks = (F.datediff(monday_on_or_before(d), monday_on_or_before(start)) / 7).cast("int")
    months = ((F.year(d) - F.year(start)) * 12 + F.month(d) - F.month(start)).cast("int")
    return df.where(d >= start).select(
        col, weeks.alias("weeks_away"), months.alias("months_away"), (weeks == 1).alias("is_next_week"), (months == 1).alias("is_next_month"),
        F.month(d).alias("month_number"), F.date_format(d, "MMMM").alias("month_name"))
