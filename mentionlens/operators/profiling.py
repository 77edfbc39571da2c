"""Profiling and warehouse-level quality reports.

Per-table statistics are fused into one aggregation per table instead of a
query per column.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mentionlens.functions.columns import DEC, count_if, round_half_away
from mentionlens.operators.common import exact_quantiles

RECENT_DATE_COLUMNS = ["order_date", "ORDERDATE", "created_at", "date_added", "timestamp"]

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
_TIME = (T.DateType, T.TimestampType, T.TimestampNTZType)


def table_census(df: DataFrame, name: str, as_of: datetime, days: int = 1) -> DataFrame:
    """One row: rows, columns, column names, recent rows, repeated first-column
    values, columns holding NULLs and a 0-100 quality score."""
    cols = df.columns
    lower = {c.lower(): c for c in cols}
    date_col = next((lower[c.lower()] for c in RECENT_DATE_COLUMNS if c.lower() in lower), None)
    start = (datetime(as_of.year, as_of.month, as_of.day) - timedelta(days=days)).date()
    recent = (count_if(F.to_date(F.col(date_col)) >= F.lit(start)) if date_col is not None
              else F.lit(0).cast("bigint"))
    nulls = [F.max(F.col(c).isNull().cast("int")) for c in cols]
    null_cols = nulls[0]
    for n in nulls[1:]:
        null_cols = null_cols + n
    stats = df.agg(F.count(F.lit(1)).alias("row_count"), recent.alias("recent_rows"),
                   F.coalesce(null_cols, F.lit(0)).cast("int").alias("null_columns"))
    first = cols[0]
    dups = (df.groupBy(first).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
            .agg(F.count(F.lit(1)).alias("duplicate_keys")))
    out = stats.crossJoin(dups)
    score = (F.lit(100.0) - F.when(F.col("duplicate_keys") > 0, 10.0).otherwise(0.0)
             - F.lit(50.0) * F.col("null_columns") / F.lit(float(len(cols))))
    score = F.when(F.col("row_count") == 0, F.lit(0)).otherwise(
        F.least(F.greatest(F.floor(score), F.lit(0)), F.lit(100)))
    return out.select(F.lit(name).alias("table_name"), "row_count",
                      F.lit(len(cols)).cast("int").alias("column_count"),
                      F.lit(",".join(cols)).alias("column_names"),
                      F.col("recent_rows").cast("bigint"), F.col("duplicate_keys").cast("bigint"),
                      "null_columns", score.cast("int").alias("quality_score"))


def inspect_tables(tables: dict[str, DataFrame], as_of: datetime) -> DataFrame:
    """Census of many tables as one result."""
    out = None
    for name, df in tables.items():
        part = table_census(df, name, as_of)
        out = part if out is None else out.unionByName(part)
    return out


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column in schema order: NULL and non-NULL counts; for numbers the
    mean, sample stddev, min, exact interpolated quartiles and max; for dates
    and timestamps the range.

    One aggregation covers all columns but for the quartiles, which come from
    one count of all columns' values.
    """
    fields = df.schema.fields
    numeric = [i for i, f in enumerate(fields) if isinstance(f.dataType, _NUMERIC)]
    aggs = []
    for i, f in enumerate(fields):
        c = F.col(f.name)
        aggs += [count_if(c.isNull()).alias(f"n{i}"), F.count(c).alias(f"v{i}")]
        if i in numeric:
            d = c.cast("double")
            aggs += [F.try_divide(F.sum(c.cast(DEC)).cast("double"), F.count(c).cast("double")).alias(f"mean{i}"),
                     F.stddev_samp(d).alias(f"sd{i}"), F.min(d).alias(f"min{i}"), F.max(d).alias(f"max{i}")]
        if isinstance(f.dataType, _TIME):
            t = c.cast("timestamp_ntz")
            aggs += [F.min(t).alias(f"t0{i}"), F.max(t).alias(f"t1{i}")]
    none_d, none_t = F.lit(None).cast("double"), F.lit(None).cast("timestamp_ntz")
    rows = []
    for i, f in enumerate(fields):
        num, tim = i in numeric, isinstance(f.dataType, _TIME)
        rows.append(F.struct(
            F.lit(i).alias("pos"), F.lit(f.name).alias("column_name"),
            F.col(f"n{i}").cast("bigint").alias("null_count"), F.col(f"v{i}").cast("bigint").alias("non_null_count"),
            *[(F.col(f"{part}{i}") if num else none_d).alias(name)
              for part, name in (("mean", "mean"), ("sd", "stddev"), ("min", "min"), ("max", "max"))],
            *[(F.col(f"{part}{i}") if tim else none_t).alias(name) for part, name in (("t0", "min_time"), ("t1", "max_time"))]))
    out = df.agg(*aggs).select(F.inline(F.array(*rows)))
    if numeric:
        values = [F.struct(F.lit(i).alias("pos"), F.col(fields[i].name).cast("double").alias("x")) for i in numeric]
        quartiles = exact_quantiles(df.select(F.inline(F.array(*values))), "x", [0.25, 0.5, 0.75], ["pos"], "q")
        out = out.join(F.broadcast(quartiles), "pos", "left")  # one row for each numeric column
    else:
        out = out.withColumn("q", F.lit(None).cast("array<double>"))
    return out.orderBy("pos").select("column_name", "null_count", "non_null_count", "mean", "stddev", "min", F.col("q")[0].alias("p25"),
                                     F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"), "max", "min_time", "max_time")


def duplicate_keys(df: DataFrame, keys: list[str], k: int | None = None) -> DataFrame:
    """Keys seen more than once with their counts (NULL counts as a key value),
    most repeated first; with ``k``, the worst k."""
    out = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
           .orderBy(F.col("copies").desc(), *[F.col(c).asc_nulls_first() for c in keys]))
    return out.limit(k) if k else out


def missing_keys(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Distinct non-NULL keys of ``left`` absent from ``right``."""
    lk = left.select(key).where(F.col(key).isNotNull()).distinct()
    rk = right.select(F.col(key).alias("_rk")).where(F.col("_rk").isNotNull()).distinct()
    return lk.join(rk, lk[key] == rk["_rk"], "left_anti")


def invalid_events(fact: DataFrame, as_of: datetime) -> DataFrame:
    """Events dated after as_of or scored outside [-1, 1], one row per reason."""
    s = F.col("sentiment_score")
    reasons = F.array_compact(F.array(
        F.when(F.col("published_at") > F.lit(as_of), F.lit("FUTURE_DATE")),
        F.when((s < -1) | (s > 1), F.lit("OUT_OF_RANGE"))))
    return fact.select("sentiment_event_id", F.explode(reasons).alias("reason"), "published_at",
                       "sentiment_score")


def warehouse_report(fact: DataFrame, daily: DataFrame, competitive: DataFrame, topics: DataFrame) -> DataFrame:
    """One row summarising the warehouse after a refresh."""
    f = fact.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_distinct("brand").alias("distinct_brands"),
        F.max("published_at").alias("newest_event"),
        round_half_away(F.try_divide(F.sum(F.col("sentiment_score").cast(DEC)).cast("double"),
                                     F.count("sentiment_score").cast("double")), 3).alias("avg_sentiment"),
        count_if(F.col("sentiment_category") == "positive").alias("positive_events"),
        count_if(F.col("sentiment_category") == "negative").alias("negative_events"))
    d = daily.agg(F.count(F.lit(1)).alias("daily_rows"))
    c = competitive.agg(F.count(F.lit(1)).alias("competitive_rows"))
    t = topics.agg(F.count(F.lit(1)).alias("topic_rows"))
    out = f.crossJoin(d).crossJoin(c).crossJoin(t)
    return out.select("fact_rows", "daily_rows", "competitive_rows", "topic_rows", "distinct_brands",
                      "newest_event", "avg_sentiment", "positive_events", "negative_events")


def ingest_summary(mentions: DataFrame, source_col: str = "source") -> DataFrame:
    """Records and distinct brands per source, for the ingestion log."""
    return mentions.groupBy(source_col).agg(F.count(F.lit(1)).alias("records"),
                                            F.count_distinct("brand").alias("brands"))


def approx_score_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per brand: exact event count and approximate score quartiles from a
    mergeable sketch (each value is an observed score)."""
    q = F.percentile_approx("sentiment_score", [0.25, 0.5, 0.75], accuracy)
    out = fact.groupBy("brand").agg(F.count(F.lit(1)).alias("events"), q.alias("_q"))
    return out.select("brand", "events", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                      F.col("_q")[2].alias("q75"))
