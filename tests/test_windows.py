"""The skew-safe window building blocks equal plain per-group windows."""

import hashlib

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from mentionlens.operators.common import positions_in_groups, rolling_by_time
from mentionlens.plans.sentiment import unified_base


@pytest.fixture(autouse=True)
def many_ranges(spark):
    """Keep the small ranges that adaptive execution would otherwise merge into one."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def _rows(spark):
    # Small hand-made rows with ties, NULL values, NULL times and one hot group.
    data = []
    for i in range(60):
        group = "hot" if i % 3 else ("cold" if i % 2 else None)
        value = None if i % 11 == 0 else (i % 4)
        ts = None if i % 13 == 0 else f"2025-07-0{1 + i % 3} {i % 24:02d}:00:00"
        data.append((group, value, ts, hashlib.md5(str(i).encode()).hexdigest(), float(i % 7) / 7))
    return spark.createDataFrame(data, "g string, v bigint, ts string, id string, s double").withColumn(
        "ts", F.col("ts").cast("timestamp_ntz"))


def _assert_positions(df, group, value, ident):
    got = positions_in_groups(df, group, value, ident, "pos", descending=True)
    w = Window.partitionBy(group).orderBy(F.col(value).desc_nulls_last(), F.col(ident).asc())
    want = df.withColumn("pos", F.row_number().over(w))
    a = sorted((r[ident], r["pos"]) for r in got.select(ident, "pos").collect())
    b = sorted((r[ident], r["pos"]) for r in want.select(ident, "pos").collect())
    assert a == b


def _assert_rolling(df, group, ts, ident, value):
    got = rolling_by_time(df, group, ts, ident, value, 7, "avg7", "chg")
    w = Window.partitionBy(group).orderBy(F.col(ts).asc_nulls_last(), F.col(ident).asc())
    want = (df.withColumn("avg7", F.avg(value).over(w.rowsBetween(-6, 0)))
            .withColumn("chg", F.col(value) - F.lag(value, 1).over(w)))
    a = {r[ident]: (r["avg7"], r["chg"]) for r in got.select(ident, "avg7", "chg").collect()}
    b = {r[ident]: (r["avg7"], r["chg"]) for r in want.select(ident, "avg7", "chg").collect()}
    assert a.keys() == b.keys()
    for k in a:
        for x, y in zip(a[k], b[k]):
            assert (x is None and y is None) or abs(x - y) < 1e-12, (k, a[k], b[k])


def test_positions_small(spark):
    _assert_positions(_rows(spark), "g", "v", "id")


def test_rolling_small(spark):
    _assert_rolling(_rows(spark), "g", "ts", "id", "s")


def test_positions_and_rolling_on_landed_content(spark, sf001):
    base = unified_base(spark, sf001).select("brand", "engagement_count", "published_at",
                                             "sentiment_event_id", "sentiment_score").cache()
    _assert_positions(base, "brand", "engagement_count", "sentiment_event_id")
    _assert_rolling(base, "brand", "published_at", "sentiment_event_id", "sentiment_score")
