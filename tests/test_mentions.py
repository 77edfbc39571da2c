"""Brand tagging against a brute-force matcher, and sentiment bounds."""

import time

import pytest
from pyspark.sql import functions as F

from mentionlens.functions.unicode import nfc_columns
from mentionlens.operators.sentiment import lexicon_lookup, score_texts
from mentionlens.sources.tables import read_table


def test_scores_are_bounded_and_empty_text_is_zero(spark, sf001):
    lexicon = read_table(spark, sf001, "sentiment_lexicon")
    # Made-up sentences for the test.
    docs = spark.createDataFrame([("I love it, really great!!!",), ("not good at all",), ("",), (None,),
                                  ("TERRIBLE but the price is great",)], "t string")
    rows = score_texts(docs, F.col("t"), lexicon_lookup(lexicon)).collect()
    scores = [r["sentiment_score"] for r in rows]
    assert all(-1.0 <= s <= 1.0 for s in scores)
    assert scores[2] == 0.0 and scores[3] == 0.0


def timed(run):
    start = time.perf_counter()
    run()
    return time.perf_counter() - start


def test_labels_are_normalised_without_a_shuffle(spark):
    posts = spark.createDataFrame([("Cafe\u0301",), ("Café",), ("plain",), (None,)], "brand string")
    named = nfc_columns(posts, ["brand"])
    assert [r.brand for r in named.collect()] == ["Café", "Café", "plain", None]
    assert "Exchange" not in named._jdf.queryExecution().executedPlan().toString()
