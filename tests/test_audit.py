"""The declared checks of the event fact and the daily mart."""

from mentionlens.operators.audit import Check, audit_table
from mentionlens.plans import quality
from mentionlens.session import cache_now

CHECKS = [Check("not_null", ["day"]), Check("between", ["score"], low=-1, high=1), Check("accepted_values", ["flag"], values=["A", "B"]),
          Check("expression_is_true", ["score"], expression=">= 0"), Check("unique", ["id"]), Check("compound_unique", ["day", "flag"])]
ROWS = "id string, day string, flag string, score double"


def test_every_declared_check_is_reported(spark, sf0001):
    found = {(r.model, r.check_name, r.column_name): r.status for r in quality.run_audit_event_fact(spark, sf0001).collect()}
    fact, daily = "fct_sentiment_events", "mart_daily_sentiment"
    between = "expect_column_values_to_be_between"
    assert set(found) == {
        (fact, "not_null", "sentiment_event_id"), (fact, "unique", "sentiment_event_id"), (fact, "not_null", "brand_key"),
        (fact, "not_null", "sentiment_score"), (fact, between, "sentiment_score"), (fact, "not_null", "published_date"),
        (fact, "accepted_values", "quality_flag"), (daily, "not_null", "sentiment_date"), (daily, between, "avg_sentiment"),
        (daily, "accepted_values", "anomaly_flag"), (daily, "expect_compound_columns_to_be_unique", "sentiment_date,brand"),
    }


def _failures(df):
    return {(r.check_name, r.column_name): (r.failures, r.status) for r in audit_table(df, "model", CHECKS).collect()}


def test_failures_with_missing_and_repeated_values(spark):
    rows = [("a", "mon", "A", 0.5), ("a", "mon", "A", 2.0), ("b", None, "X", -0.5), ("b", None, "X", None),
            (None, None, None, None), (None, None, None, -3.0), ("c", "tue", "Y", 1.0)]
    assert _failures(spark.createDataFrame(rows, ROWS)) == {
        ("not_null", "day"): (4, "fail"), ("between", "score"): (2, "fail"), ("accepted_values", "flag"): (2, "fail"),
        ("expression_is_true", "score"): (2, "fail"), ("unique", "id"): (2, "fail"), ("compound_unique", "day,flag"): (4, "fail")}


def test_an_empty_table_passes(spark):
    assert set(_failures(spark.createDataFrame([], ROWS)).values()) == {(0, "pass")}


def test_row_checks_share_one_scan(spark):
    df = spark.range(5).selectExpr("string(id) AS id", "'mon' AS day", "'A' AS flag", "0.5D AS score")
    plan = audit_table(df, "model", CHECKS[:4])._jdf.queryExecution().optimizedPlan()
    assert plan.collectLeaves().size() == 1


def test_cached_rows_are_computed_before_they_are_used(spark):
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    df = cache_now(spark.range(10).mapInArrow(counted, "id bigint"))
    assert computed.value == 10
    assert df.unionByName(df).count() == 20
    assert computed.value == 10
    df.unpersist()
