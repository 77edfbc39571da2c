"""Relational building blocks shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mentionlens.session import cut_lineage


def keep_first(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the first by ``order``.

    Written as ``row_number() = 1`` so Spark plans a WindowGroupLimit: each
    map task forwards only its own first row per key before the shuffle, so a
    key repeated millions of times costs one row per task, not one huge group.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def top_k_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int,
                    rank_col: str = "rank_no") -> DataFrame:
    """The first k rows per group with their 1-based rank (WindowGroupLimit)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on keys where NULL matches NULL; the key columns come from the left."""
    r = right
    for k in keys:
        r = r.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def attach_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Attach a one-row aggregate to every row: broadcast nested-loop join with
    a one-row side, never a global window that would gather rows in one task."""
    return df.crossJoin(F.broadcast(scalars))


def sort_into_ranges(df: DataFrame, *order: Column) -> DataFrame:
    """Store the rows cut into ranges of ``order``; ``_range`` numbers the ranges in that order.

    However often a group occurs, its rows spread over as many ranges as they fill.
    The result is stored because another run of the same sort may cut elsewhere.
    """
    return cut_lineage(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))


def add_rows_before(ranges: DataFrame, keys: list[str], size: str, out: str) -> DataFrame:
    """Add to each (group, range) the rows of the same group in earlier ranges."""
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    return ranges.withColumn(out, F.coalesce(F.sum(size).over(earlier), F.lit(0)))


def positions_in_groups(df: DataFrame, group_col: str, value_col: str, id_col: str,
                        out_col: str, descending: bool = True) -> DataFrame:
    """``id_col`` of every row with its 1-based row number within ``group_col``, ordered
    by ``value_col`` (NULLs last) and then ``id_col`` ascending.

    Only these three columns are sorted.  A row's number is that within its own
    range plus the rows of its group in earlier ranges, so no task needs a whole group.
    """
    v = F.col(value_col)
    order = [v.desc_nulls_last() if descending else v.asc_nulls_last(), F.col(id_col).asc()]
    rows = sort_into_ranges(df.select(group_col, value_col, id_col), F.col(group_col).asc(), *order)
    sizes = rows.groupBy(group_col, "_range").agg(F.count(F.lit(1)).alias("_size"))
    before = add_rows_before(sizes, [group_col], "_size", "_before").drop("_size")
    numbered = rows.withColumn("_row", F.row_number().over(Window.partitionBy(group_col, "_range").orderBy(*order)))
    return null_safe_join(numbered, before, [group_col, "_range"]).select(
        id_col, (F.col("_before") + F.col("_row")).cast("int").alias(out_col))


def rolling_by_time(df: DataFrame, group_col: str, ts_col: str, id_col: str, value_col: str,
                    rows: int, avg_col: str, change_col: str) -> DataFrame:
    """``id_col`` of every row with two features of its group in (ts, id) order, NULL times last:
    the mean of the value over this and the ``rows - 1`` previous rows, and the
    change from the previous row's value.

    Each range of the sort computes its own frames.  The last ``rows - 1`` rows
    before it in its group are carried over from the small table of all ranges' ends.
    """
    carry = rows - 1
    order = [F.col(ts_col).asc_nulls_last(), F.col(id_col).asc()]
    own = sort_into_ranges(df.select(group_col, ts_col, id_col, value_col), F.col(group_col).asc(), *order)
    last = Window.partitionBy(group_col, "_range").orderBy(F.col(ts_col).desc_nulls_first(), F.col(id_col).desc())
    ends = own.withColumn("_n", F.row_number().over(last)).where(F.col("_n") <= carry)
    # In front of a range's first end row stand the ends of earlier ranges: the rows just before the range.
    in_group = Window.partitionBy(group_col).orderBy("_range", *order)
    row = F.struct(F.col(ts_col).alias("t"), F.col(id_col).alias("i"), F.col(value_col).alias("v"))
    first = F.row_number().over(Window.partitionBy(group_col, "_range").orderBy(*order))
    carried = (ends.withColumn("_previous", F.collect_list(row).over(in_group.rowsBetween(-carry, -1)))
               .withColumn("_first", first).where(F.col("_first") == 1)
               .select(group_col, "_range", F.explode("_previous").alias("p"))
               .select(group_col, F.col("p.t").alias(ts_col), F.col("p.i").alias(id_col),
                       F.col("p.v").alias(value_col), "_range", F.lit(True).alias("_carried")))
    w = Window.partitionBy(group_col, "_range").orderBy(*order)
    return (own.withColumn("_carried", F.lit(False)).unionByName(carried)
            .withColumn(avg_col, F.avg(value_col).over(w.rowsBetween(-carry, 0)))
            .withColumn(change_col, F.col(value_col) - F.lag(value_col, 1).over(w))
            .where(~F.col("_carried")).select(id_col, avg_col, change_col))


def exact_quantiles(df: DataFrame, value: str, qs: list[float], keys: list[str], out: str = "quantiles") -> DataFrame:
    """Per group of ``keys``: ``row_count``, the rows whose value is not NULL, and ``out``, an array
    of its exact quantiles, interpolated linearly at position q x (row_count - 1).

    Rows are first counted per value, so a repeated value costs one row.  The
    counts are sorted into ranges, and only ranges that hold a wanted position
    are summed value by value.  A group without values has no row.
    """
    x = F.col(value).cast("double")
    counts = df.where(x.isNotNull()).groupBy(*keys, x.alias("_x")).agg(F.count(F.lit(1)).alias("_n"))
    counts = sort_into_ranges(counts, *[F.col(k).asc() for k in keys], F.col("_x").asc())
    ranges = add_rows_before(counts.groupBy(*keys, "_range").agg(F.sum("_n").alias("_size")), keys, "_size", "_before")
    ranges = ranges.withColumn("row_count", F.sum("_size").over(Window.partitionBy(*keys)))
    places = [F.lit(q) * (F.col("row_count") - 1) for q in qs]
    ranks = [(F.floor(p), F.ceil(p)) for p in places]
    wanted = F.array(*[r for pair in ranks for r in pair])
    needed = ranges.where(F.exists(wanted, lambda r: (r >= F.col("_before")) & (r < F.col("_before") + F.col("_size"))))
    rows = null_safe_join(counts, needed.drop("_size"), [*keys, "_range"]).select(*counts.columns, "_before", "row_count")
    up_to = Window.partitionBy(*keys, "_range").orderBy("_x").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_end", F.col("_before") + F.sum("_n").over(up_to))

    def at(rank):
        return F.max(F.when((rank < F.col("_end")) & (rank >= F.col("_end") - F.col("_n")), F.col("_x")))

    found = rows.groupBy(*keys, "row_count").agg(*[at(r).alias(f"_{side}{i}") for i, pair in enumerate(ranks) for side, r in zip("lh", pair)])
    values = [F.when(F.col(f"_l{i}") == F.col(f"_h{i}"), F.col(f"_l{i}")).otherwise(
        (high - place) * F.col(f"_l{i}") + (place - low) * F.col(f"_h{i}")) for i, (place, (low, high)) in enumerate(zip(places, ranks))]
    return found.select(*keys, "row_count", F.array(*values).alias(out))


def count_smaller(df: DataFrame, value: str, out: str) -> DataFrame:
    """Add the number of rows with a smaller value; NULL is smaller than any value.

    Rows are counted per value and the values sorted in ranges, so no task sorts
    them all: a value has the totals of earlier ranges and those within its own before it.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n")).repartitionByRange(F.col(value).asc_nulls_first())
    counts = cut_lineage(counts.withColumn("_range", F.spark_partition_id()))  # ranges may differ in another run
    earlier = (Window.unboundedPreceding, -1)
    ranges = counts.groupBy("_range").agg(F.sum("_n").alias("_all"))  # one row for each task of the sort
    ranges = ranges.select("_range", F.coalesce(F.sum("_all").over(Window.orderBy("_range").rowsBetween(*earlier)), F.lit(0)).alias("_before"))
    within = F.coalesce(F.sum("_n").over(Window.partitionBy("_range").orderBy(F.col(value).asc_nulls_first()).rowsBetween(*earlier)), F.lit(0))
    ranks = counts.withColumn("_within", within).join(F.broadcast(ranges), "_range").select(value, (F.col("_before") + F.col("_within")).alias(out))
    return null_safe_join(df, ranks, [value])
