"""Column rules: rounding, labels, titles, keys and categories."""

import hashlib
import unicodedata
from datetime import datetime

from pyspark.sql import functions as F

from mentionlens.functions.columns import (brand_label, epoch_to_timestamp_ntz, round_half_away,
                                           sentiment_category, surrogate_key)
from mentionlens.functions.unicode import nfc_columns
from mentionlens.operators.staging import clean_title


def _one(spark, expr, value, schema="x double"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("y")).first()["y"]


def test_round_half_away_from_zero(spark):
    for value, places, want in [(0.0005, 3, 0.001), (-0.0005, 3, -0.001), (0.5005, 3, 0.5),  # 0.5005 * 1000 is 500.49999999999994 in double
                                
                                (2.5, 0, 3.0), (-2.5, 0, -3.0), (0.125, 2, 0.13), (None, 3, None)]:
        assert _one(spark, round_half_away(F.col("x"), places), value) == want


def test_brand_label_trims_folds_and_keeps_sharp_s(spark):
    nbsp = " "
    df = spark.createDataFrame([(f"  Straße Snacks{nbsp}",), ("fizzbolt",), (None,)], "b string")
    got = [r["y"] for r in df.select(brand_label("b").alias("y")).collect()]
    assert got == ["STRAẞE SNACKS", "FIZZBOLT", None]


def test_nfc_columns_composes_accents(spark):
    decomposed = unicodedata.normalize("NFD", "Rüstig Tonic")
    df = spark.createDataFrame([(decomposed, 1), ("Rüstig Tonic", 2), (None, 3)], "b string, k int")
    got = {r["k"]: r["b"] for r in nfc_columns(df, ["b"]).collect()}
    assert got == {1: "Rüstig Tonic", 2: "Rüstig Tonic", 3: None}


def test_clean_title_collapses_only_first_whitespace_run(spark):
    df = spark.createDataFrame([("  Why   is  it ",), ("Single",), ("a\t\tb  c",)], "t string")
    got = [r["y"] for r in df.select(clean_title(F.col("t")).alias("y")).collect()]
    assert got == ["Why is  it", "Single", "a b  c"]


def test_sentiment_category_thresholds(spark):
    df = spark.createDataFrame([(0.5,), (0.4999,), (-0.5,), (-0.4999,), (None,)], "s double")
    got = [r["c"] for r in df.select(sentiment_category("s").alias("c")).collect()]
    assert got == ["positive", "neutral", "negative", "neutral", "neutral"]


def test_surrogate_key_matches_md5_of_joined_text(spark):
    df = spark.createDataFrame([("abc", datetime(2025, 7, 1, 10, 0, 0, 500000), 1), (None, None, 2)],
                               "c string, t timestamp_ntz, n int")
    got = [r["k"] for r in df.select(surrogate_key("c", "t", "n").alias("k")).collect()]
    assert got[0] == hashlib.md5(b"abc|2025-07-01 10:00:00.5|1").hexdigest()
    assert got[1] == hashlib.md5(b"||2").hexdigest()


def test_epoch_seconds_to_utc_timestamp(spark):
    got = _one(spark, epoch_to_timestamp_ntz(F.col("x")), 1751328000.25)
    assert got == datetime(2025, 7, 1, 0, 0, 0, 250000)
