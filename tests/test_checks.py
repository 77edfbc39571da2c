"""Table expectations and landed files on small rows with known answers."""

from datetime import datetime

from mentionlens.operators.checks import check_freshness, check_monotonic, check_regex
from mentionlens.operators.events import build_brand_dimension
from mentionlens.sources.tables import read_csv, write_csv


def test_forbidden_patterns(spark):
    df = spark.createDataFrame([("a",), ("b",), ("ab",), ("c",), (None,)], "t string")
    found = {on: sorted(r.t for r in check_regex(df, "t", ["a", "b"], match_on=on).collect()) for on in ("any", "all")}
    assert found == {"any": ["ab"], "all": ["a", "ab", "b"]}


def test_falling_values(spark):
    df = spark.createDataFrame([("x", 1, 9.0), ("x", 2, 7.0), ("x", 3, 8.0), ("y", 1, 2.0), ("y", 2, 1.0)], "g string, at int, v double")
    for groups in (["g"], None):
        rows = check_monotonic(df.where("g = 'x'"), "v", groups, None, increasing=False, order_by="at").collect()
        assert [(r["at"], r.previous_value) for r in rows] == [(3, 7.0)]
        assert check_monotonic(df, "v", groups, None, increasing=False).count() == 0


def test_csv_keeps_microseconds(spark, tmp_path):
    rows = [(datetime(2025, 7, 1, 2, 0, 0, 123456), 'a, "b"\nc'), (datetime(2025, 7, 1), None)]
    df = spark.createDataFrame(rows, "t timestamp_ntz, s string")
    write_csv(df, str(tmp_path / "landed"))
    assert sorted(map(tuple, read_csv(spark, str(tmp_path / "landed"), df.schema, multiline=True).collect())) == sorted(rows)


def test_brand_dimension_leaves_out_invalid_scores(spark):
    rows = [("good", 1, 0.5), ("bad", 1, 1.5), ("later", 2, 0.5)]
    df = spark.createDataFrame(rows, "brand string, row_num int, sentiment_score double").selectExpr("*", "'p' parent_company", "'c' brand_category")
    assert [r.brand for r in build_brand_dimension(df).collect()] == ["good"]


def test_freshness_of_a_whole_table(spark):
    as_of = datetime(2025, 7, 2)
    df = spark.createDataFrame([(datetime(2025, 7, 1, 12),), (datetime(2025, 7, 3),), (None,)], "t timestamp_ntz")
    cases = {"fresh": df, "future only": df.where("t > '2025-07-02'"), "empty": df.limit(0)}
    assert {name: check_freshness(rows, "t", as_of).first().passed for name, rows in cases.items()} == {"fresh": True, "future only": False, "empty": False}
