"""Quantiles from value counts equal Spark's exact percentile."""

import pytest
from pyspark.sql import functions as F

from mentionlens.operators.common import exact_quantiles
from mentionlens.operators.profiling import profile_columns
from mentionlens.sources.tables import read_table

QS = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]


@pytest.fixture(params=["true", "false"])
def coalesce(spark, request):
    """Once in a single range, once in many."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def _assert_quantiles(df, value, keys):
    want = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(F.count(value), F.percentile(F.col(value).cast("double"), QS))
    got = exact_quantiles(df, value, QS, keys)
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, map(tuple, want.collect())))


def test_quantiles_of_landed_sales(spark, sf001, coalesce):
    feed = read_table(spark, sf001, "sales_feed")
    _assert_quantiles(feed, "price", ["product_id"])
    _assert_quantiles(feed.withColumn("all", F.lit(1)), "sale_id", ["all"])


def test_quantiles_with_a_hot_value_and_nulls(spark, coalesce):
    rows = [(None if i % 5 == 0 else "a", None if i % 7 == 0 else 3 if i % 2 else i) for i in range(300)] + [("only nulls", None), ("one", 4)]
    _assert_quantiles(spark.createDataFrame(rows, "g string, v int"), "v", ["g"])


def test_profile_of_an_empty_table_and_of_one_without_numbers(spark):
    empty = profile_columns(spark.createDataFrame([], "a int, b string")).collect()
    assert [(r["column_name"], r["non_null_count"], r["p50"]) for r in empty] == [("a", 0, None), ("b", 0, None)]
    assert profile_columns(spark.createDataFrame([("x",)], "b string")).first()["non_null_count"] == 1
