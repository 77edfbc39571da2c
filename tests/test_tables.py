"""Stored-table writes: upserts by key are idempotent and move keys."""

import tempfile
from datetime import date

import pytest

from mentionlens.sources import tables as tb


def test_partition_upsert_is_idempotent_and_moves_keys(spark):
    table = tempfile.mkdtemp(prefix="upsert-") + "/t"
    first = spark.createDataFrame([(1, "a", date(2025, 1, 1)), (2, "b", date(2025, 1, 2))],
                                  "k int, v string, d date")
    tb.replace_table(first, table, partition_by=["d"])
    batch = spark.createDataFrame([(1, "a2", date(2025, 1, 3)), (3, "c", date(2025, 1, 3))],
                                  "k int, v string, d date")
    for _ in range(2):
        tb.upsert_partitions(spark, table, batch, ["k"], "d")
        got = sorted((r["k"], r["v"], r["d"]) for r in tb.read_stored(spark, table).collect())
        assert got == [(1, "a2", date(2025, 1, 3)), (2, "b", date(2025, 1, 2)), (3, "c", date(2025, 1, 3))]


@pytest.mark.parametrize("step", ["write_version", "commit"])
def test_a_stopped_change_leaves_the_old_table(spark, monkeypatch, step):
    table = tempfile.mkdtemp(prefix="stopped-") + "/t"
    rows = spark.createDataFrame([(k, date(2025, 1, 1 + k % 3)) for k in range(9)], "k int, d date")
    tb.replace_table(rows, table, partition_by=["d"], state={"run": "0"})
    old = tb.read_stored(spark, table)
    whole = getattr(tb, step)

    def stopping(*args):
        if step == "write_version":
            whole(*args)  # the files are there, but no manifest names them
        raise InterruptedError

    batch = spark.createDataFrame([(0, date(2025, 1, 3)), (9, None)], "k int, d date")
    changes = [
        lambda: tb.upsert_partitions(spark, table, batch, ["k"], "d", state={"run": "1"}),
        lambda: tb.replace_table(batch, table),
        lambda: tb.append_table(batch, table),
        lambda: tb.replace_partitions(spark, table, [date(2025, 1, 1)], batch.limit(0)),
    ]
    for change in changes:
        with monkeypatch.context() as patched, pytest.raises(InterruptedError):
            patched.setattr(tb, step, stopping)
            change()
        assert tb.current_manifest(spark, table).state == {"run": "0"}
        assert sorted(r.k for r in tb.read_stored(spark, table).collect()) == [*range(9)]
    changes[0]()
    assert tb.current_manifest(spark, table).state == {"run": "1"}
    assert {r.k: r.d for r in tb.read_stored(spark, table).collect()} == {k: date(2025, 1, 1 + k % 3) for k in range(1, 9)} | {0: date(2025, 1, 3), 9: None}
    assert sorted(r.k for r in old.collect()) == [*range(9)]  # who began to read before goes on with the old rows


def test_only_one_writer_succeeds(spark):
    table = tempfile.mkdtemp(prefix="writers-") + "/t"
    tb.replace_table(spark.range(3), table)
    seen = tb.current_manifest(spark, table)
    tb.append_table(spark.range(2), table)
    with pytest.raises(tb.ConcurrentChange):
        tb.commit(spark, table, seen)
    assert tb.read_stored(spark, table).count() == 5


def test_removed_partitions_and_empty_tables(spark):
    table = tempfile.mkdtemp(prefix="removed-") + "/t"
    rows = spark.createDataFrame([(1, date(2025, 1, 1)), (2, date(2025, 1, 2))], "k int, d date")
    tb.replace_table(rows, table, partition_by=["d"])
    tb.replace_partitions(spark, table, [date(2025, 1, 1)], None)
    assert tb.partition_dates(spark, table) == [date(2025, 1, 2)]
    tb.replace_partitions(spark, table, [date(2025, 1, 2)], None)
    assert tb.read_stored(spark, table).collect() == [] and tb.read_stored(spark, table).columns == ["k", "d"]


def test_append_twice_duplicates(spark):
    table = tempfile.mkdtemp(prefix="append-") + "/t"
    df = spark.createDataFrame([(1,), (2,)], "k int")
    tb.append_table(df, table)
    tb.append_table(df, table)
    assert sorted(r["k"] for r in tb.read_stored(spark, table).collect()) == [1, 1, 2, 2]


def test_contract_rejects_drift_under_fail(spark):
    from pyspark.sql import types as T

    table = tempfile.mkdtemp(prefix="contract-") + "/t"
    contract = T.StructType([T.StructField("k", T.IntegerType())])
    tb.append_with_contract(table, spark.createDataFrame([(1,)], "K int"), contract, "fail")
    with pytest.raises(tb.SchemaDrift):
        tb.append_with_contract(table, spark.createDataFrame([(2, "x")], "k int, extra string"), contract, "fail")
    widened = tb.append_with_contract(table, spark.createDataFrame([(2, "x")], "k int, extra string"),
                                      contract, "append_new_columns")[1]
    assert [f.name for f in widened.fields] == ["k", "extra"]
    rows = sorted((r["k"], r["extra"]) for r in tb.read_stored(spark, table).collect())
    assert rows == [(1, None), (2, "x")]


def test_schema_expectations_clauses(spark):
    schema = spark.createDataFrame([(1, "a")], "Id int, name string").schema
    assert tb.schema_expectations(schema, exists={"id": 1, "NAME": 2}, types={"id": ["int", "bigint"]},
                                  count_between=(1, 3), contains=["id"], excludes=["other"],
                                  match_set=["name", "id"], match_ordered=["id", "name"]) == []
    failed = tb.schema_expectations(schema, exists={"name": 1, "zip": None}, count_between=(3, None),
                                    match_ordered=["name", "id"])
    assert len(failed) == 4


def test_ungrouped_monotonic_matches_a_single_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from mentionlens.operators.checks import check_monotonic

    # Made-up sequence with a gap, a repeat and a drop-free tail.
    values = list(range(1, 200)) + [205, 205, 206, 300]
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    got = sorted((r["v"], r["previous_value"]) for r in check_monotonic(df, "v", None, 1, buckets=7).collect())
    w = Window.orderBy("v")
    want = (df.withColumn("previous_value", F.lag("v").over(w))
            .where(F.col("previous_value").isNotNull() & ((F.col("v") - F.col("previous_value")) != 1)))
    assert got == sorted((r["v"], r["previous_value"]) for r in want.collect())


def test_grouped_reconcile_counts_missing_sides_as_zero(spark):
    from pyspark.sql import functions as F

    from mentionlens.operators.checks import reconcile_counts

    left = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "g string, k int")
    right = spark.createDataFrame([("a", 1), ("c", 9)], "g string, k int")
    rows = {r["g"]: (r["left_value"], r["right_value"], r["passed"]) for r in
            reconcile_counts(left, right, F.count_distinct("k"), F.count_distinct("k"), group_by=["g"]).collect()}
    assert rows == {"a": (2, 1, False), "b": (1, 0, False), "c": (0, 1, False)}


def test_time_gap_parts_and_spines(spark):
    from datetime import date, datetime

    from mentionlens.operators.calendars import time_spine
    from mentionlens.operators.checks import check_time_gaps

    df = spark.createDataFrame([(date(2025, 1, 1),), (date(2025, 1, 3),), (date(2025, 1, 20),)], "d date")
    assert [r[0] for r in check_time_gaps(df, "d").orderBy("missing_date").collect()][:2] == [
        date(2025, 1, 2), date(2025, 1, 4)]
    weeks = [r[0] for r in check_time_gaps(df, "d", part="week").orderBy("missing_date").collect()]
    assert weeks == [date(2025, 1, 8)]
    assert time_spine(spark, periods=3, as_of=datetime(2026, 1, 5)).count() == 4
    months = [r[0] for r in time_spine(spark, date(2025, 1, 15), date(2025, 4, 2), part="month").collect()]
    assert months == [date(2025, 2, 1), date(2025, 3, 1), date(2025, 4, 1)]
