"""Table expectations.  Each returns the violating rows or groups, so an
empty result means the expectation holds.  A predicate that evaluates to
NULL passes unless stated otherwise.  Row checks are narrow filters (pushed
into the scan); grouped checks aggregate with map-side combining.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mentionlens.functions.columns import DEC, ratio, round_half_away
from mentionlens.operators.common import attach_scalars, exact_quantiles


def _where(df: DataFrame, where: str | Column | None) -> DataFrame:
    if where is None:
        return df
    return df.where(F.expr(where) if isinstance(where, str) else where)


def check_expression(df: DataFrame, expression: str | Column, where=None) -> DataFrame:
    """Rows where the expression is false (NULL passes)."""
    e = F.expr(expression) if isinstance(expression, str) else expression
    return _where(df, where).where(~F.coalesce(e, F.lit(True)))


def check_aggregates(df: DataFrame, group_by: list[str], aggregates: dict[str, Column], expression: str | Column) -> DataFrame:
    """Groups whose named aggregates do not satisfy the expression over them (NULL passes)."""
    return check_expression(df.groupBy(*group_by).agg(*(c.alias(name) for name, c in aggregates.items())), expression)


def check_between(df: DataFrame, col: str, low=None, high=None, strict: bool = False, where=None) -> DataFrame:
    """Rows outside [low, high] (or the open interval when strict); NULL passes."""
    if low is None and high is None:
        raise ValueError("at least one bound is required")
    c = F.col(col)
    bad = F.lit(False)
    if low is not None:
        bad = bad | ((c <= F.lit(low)) if strict else (c < F.lit(low)))
    if high is not None:
        bad = bad | ((c >= F.lit(high)) if strict else (c > F.lit(high)))
    return _where(df, where).where(F.coalesce(bad, F.lit(False)))


def check_nullness(df: DataFrame, col: str, expect_null: bool = False, where=None) -> DataFrame:
    """Not-null form: the rows holding NULL.  All-NULL form: the non-NULL rows."""
    c = F.col(col)
    return _where(df, where).where(c.isNotNull() if expect_null else c.isNull())


def check_membership(df: DataFrame, col: str, values: list, negate: bool = False, where=None) -> DataFrame:
    """In-set form: rows whose value is outside the set, NULL failing.
    Not-in-set form: rows whose value is in the set, NULL passing."""
    c = F.col(col)
    if negate:
        return _where(df, where).where(c.isin(values))
    return _where(df, where).where(c.isNull() | ~c.isin(values))


def check_unique(df: DataFrame, cols: list[str], ignore_row_if: str = "all_values_are_missing",
                 count_col: str = "copies") -> DataFrame:
    """Key combinations occurring more than once, with their counts.  Rows
    whose key columns are all (or any) NULL are skipped."""
    nulls = [F.col(c).isNull() for c in cols]
    skip = nulls[0]
    for n in nulls[1:]:
        skip = (skip & n) if ignore_row_if == "all_values_are_missing" else (skip | n)
    return (df.where(~skip).groupBy(*cols).agg(F.count(F.lit(1)).alias(count_col))
            .where(F.col(count_col) > 1))


def check_monotonic(df: DataFrame, col: str, group_by: list[str] | None = None, step=1,
                    increasing: bool = True, strict: bool = True, buckets: int = 1024,
                    order_by: str | list[str] | None = None) -> DataFrame:
    """Rows that do not move from the previous row of their group by the
    required step (or, without a step, in the required direction).

    Rows follow each other by ``order_by``, or else by ``col`` itself in the
    required direction.  Within groups, ``order_by`` may be of any type or name
    several columns; without groups it is a number.  A row passes if its value or
    that of the row directly before is NULL.

    Without groups the table is cut into ``buckets`` ranges of the order
    column: rows are compared inside their range, and each range's first row
    with the last value of the previous non-empty range (a table of range
    edges, one row per range), so no single task holds the whole table.
    """
    if isinstance(order_by, list):
        order = F.struct(*order_by)
    else:
        order = F.col(order_by) if order_by else F.col(col) if increasing else -F.col(col)
    df = df.withColumn("_order", order)
    if group_by:
        w = Window.partitionBy(*group_by).orderBy("_order")
        out = df.withColumn("previous_value", F.lag(col, 1).over(w))
    else:
        bounds = df.agg(F.min("_order").alias("_lo"), F.max("_order").alias("_hi"))
        width = F.greatest((F.col("_hi") - F.col("_lo")) / F.lit(float(buckets)), F.lit(1e-300))
        banded = attach_scalars(df, bounds).withColumn(
            "_band", F.least(F.floor((F.col("_order") - F.col("_lo")) / width), F.lit(buckets - 1))).drop("_lo", "_hi")
        wb = Window.partitionBy("_band").orderBy("_order")
        inner = banded.withColumn("_prev", F.lag(col, 1).over(wb))
        edges = banded.groupBy("_band").agg(F.max_by(col, "_order").alias("_band_last"))
        edges = edges.withColumn("_edge_prev", F.lag("_band_last", 1).over(Window.orderBy("_band")))
        out = (inner.join(F.broadcast(edges.select("_band", "_edge_prev")), "_band", "left")
               .withColumn("previous_value", F.coalesce(F.col("_prev"), F.col("_edge_prev")))
               .drop("_band", "_prev", "_edge_prev"))
    out = out.where(F.col("previous_value").isNotNull()).drop("_order")
    diff = F.col(col) - F.col("previous_value")
    if not increasing:
        diff = -diff
    if step is not None:
        bad = diff != F.lit(step)
    else:
        bad = (diff <= 0) if strict else (diff < 0)
    return out.withColumn("difference", diff).where(bad)


def check_casing(df: DataFrame, col: str) -> DataFrame:
    """Lower-case forms spelled in more than one case, with the variant count."""
    vals = df.select(col).where(F.col(col).isNotNull()).distinct()
    return (vals.groupBy(F.lower(col).alias("lower_value"))
            .agg(F.count(F.lit(1)).alias("variants")).where(F.col("variants") > 1))


def check_length(df: DataFrame, col: str, low: int | None = None, high: int | None = None,
                 strict: bool = False) -> DataFrame:
    """Rows whose text length (code points) is outside the bounds; NULL passes."""
    n = F.length(col)
    bad = F.lit(False)
    if low is not None:
        bad = bad | ((n <= low) if strict else (n < low))
    if high is not None:
        bad = bad | ((n >= high) if strict else (n > high))
    return df.where(F.coalesce(bad, F.lit(False)))


def _match_any(c: Column, patterns: list[str], op) -> Column:
    cond = None
    for p in patterns:
        m = op(c, p)
        cond = m if cond is None else cond | m
    return cond


def _match_all(c: Column, patterns: list[str], op) -> Column:
    cond = None
    for p in patterns:
        m = op(c, p)
        cond = m if cond is None else cond & m
    return cond


def check_like(df: DataFrame, col: str, patterns: list[str], negate: bool = False,
               match_on: str = "any") -> DataFrame:
    """LIKE expectation over a pattern list.  Positive form fails rows that
    match none ('any') or not all ('all').  Negated form is per pattern: with
    'any' a row fails only when all patterns match.  NULL passes."""
    c = F.col(col)

    def op(x, p):
        return x.like(p)

    if not negate:
        ok = _match_any(c, patterns, op) if match_on == "any" else _match_all(c, patterns, op)
    else:
        ok = (_match_any(c, patterns, lambda x, p: ~x.like(p)) if match_on == "any"
              else _match_all(c, patterns, lambda x, p: ~x.like(p)))
    return df.where(~F.coalesce(ok, F.lit(True)))


def check_regex(df: DataFrame, col: str, patterns: list[str], negate: bool = True,
                match_on: str = "any", flags: str = "") -> DataFrame:
    """Unanchored regular-expression expectation; ``flags`` like 'i' become
    inline flags.  With ``negate``, patterns are forbidden: a row must avoid at
    least one of them (``any``) or each of them (``all``).  NULL passes."""
    prefix = f"(?{flags})" if flags else ""
    c = F.col(col)

    def op(x, p):
        return x.rlike(prefix + p)

    if negate:
        bad = _match_all(c, patterns, op) if match_on == "any" else _match_any(c, patterns, op)
        return df.where(F.coalesce(bad, F.lit(False)))
    ok = _match_any(c, patterns, op) if match_on == "any" else _match_all(c, patterns, op)
    return df.where(~F.coalesce(ok, F.lit(True)))


def check_column_pair(df: DataFrame, a: str, b: str, relation: str = ">=", pairs=None) -> DataFrame:
    """A > B, A >= B or A = B must hold, or (A, B) be in a set of pairs.
    NULL on either side passes the comparisons."""
    ca, cb = F.col(a), F.col(b)
    if relation == "in_set":
        ok = None
        for x, y in pairs:
            m = (ca == F.lit(x)) & (cb == F.lit(y))
            ok = m if ok is None else ok | m
        return df.where(~F.coalesce(ok, F.lit(False)))
    ok = {">": ca > cb, ">=": ca >= cb, "=": ca == cb}[relation]
    return df.where(~F.coalesce(ok, F.lit(True)))


def check_column_sums(df: DataFrame, cols: list[str], total: str, group_by: list[str]) -> DataFrame:
    """Groups whose column totals do not add up to the total column's total."""
    parts = [F.sum(c) for c in cols]
    s = parts[0]
    for p in parts[1:]:
        s = s + p
    out = df.groupBy(*group_by).agg(s.cast("bigint").alias("category_total"),
                                    F.sum(total).cast("bigint").alias("content_total"))
    return out.where(~F.col("category_total").eqNullSafe(F.col("content_total")))


def check_column_total(df: DataFrame, col: str, total: float, group_by: list[str], places: int = 2) -> DataFrame:
    """Groups whose column total, rounded, is not the given constant, with their rows."""
    found = df.groupBy(*group_by).agg(
        F.count(F.lit(1)).alias("row_count"), round_half_away(F.sum(F.col(col).cast(DEC)), places).alias("column_total"))
    return found.where(~F.col("column_total").eqNullSafe(F.lit(float(total))))


def check_distinct_within_row(df: DataFrame, cols: list[str],
                              ignore_row_if: str = "all_values_are_missing") -> DataFrame:
    """Rows whose chosen columns are not all different.  Skipped rows are
    those with all (or any) of the columns NULL; in other rows a NULL fails."""
    nulls = [F.col(c).isNull() for c in cols]
    skip = nulls[0]
    for n in nulls[1:]:
        skip = (skip & n) if ignore_row_if == "all_values_are_missing" else (skip | n)
    has_null = nulls[0]
    for n in nulls[1:]:
        has_null = has_null | n
    distinct_n = F.size(F.array_distinct(F.array(*[F.col(c) for c in cols])))
    return df.where(~skip & (has_null | (distinct_n < len(cols))))


_STATS = {
    "min": lambda c: F.min(c).cast("double"),
    "max": lambda c: F.max(c).cast("double"),
    "mean": lambda c: F.try_divide(F.sum(F.col(c).cast(DEC)).cast("double"), F.count(c).cast("double")),
    "sum": lambda c: F.sum(c).cast("double"),
    "stddev": lambda c: F.stddev_samp(c),
}


def check_statistic(df: DataFrame, col: str, stat: str, low=None, high=None, group_by=None,
                    strict: bool = False, value_col: str | None = None) -> DataFrame:
    """Groups whose statistic lies outside the bounds (NULL passes)."""
    name = value_col or f"{stat}_{col}"
    g = df.groupBy(*(group_by or [])).agg(F.count(F.lit(1)).alias("events"), _STATS[stat](col).alias(name))
    v = F.col(name)
    bad = F.lit(False)
    if low is not None:
        bad = bad | ((v <= low) if strict else (v < low))
    if high is not None:
        bad = bad | ((v >= high) if strict else (v > high))
    return g.where(F.coalesce(bad, F.lit(False)))


def check_quantile(df: DataFrame, col: str, q: float, low=None, high=None, group_by=None,
                   approximate: bool = False, value_col: str = "quantile_value") -> DataFrame:
    """Groups whose exact continuous quantile (linear interpolation) lies
    outside the bounds; ``approximate`` uses a mergeable sketch instead."""
    keys = group_by or []
    if approximate:
        c = F.col(col)
        g = df.where(c.isNotNull()).groupBy(*keys).agg(
            F.count(F.lit(1)).alias("row_count"), F.percentile_approx(c, q, 10000).cast("double").alias(value_col))
    else:
        g = exact_quantiles(df, col, [q], keys, "_q").select(*keys, "row_count", F.col("_q")[0].alias(value_col))
    v = F.col(value_col)
    bad = F.lit(False)
    if low is not None:
        bad = bad | (v < low)
    if high is not None:
        bad = bad | (v > high)
    return g.where(F.coalesce(bad, F.lit(False)))


def check_cardinality(df: DataFrame, col: str, low=None, high=None) -> DataFrame:
    """One row: distinct non-NULL values, non-NULL rows, their ratio, and
    whether the distinct count lies within the bounds."""
    g = df.agg(F.count_distinct(col).alias("distinct_values"), F.count(col).alias("non_null_rows"))
    d = F.col("distinct_values")
    ok = F.lit(True)
    if low is not None:
        ok = ok & (d >= low)
    if high is not None:
        ok = ok & (d <= high)
    return g.select("distinct_values", "non_null_rows",
                    ratio("distinct_values", "non_null_rows").alias("unique_ratio"), ok.alias("passed"))


def check_unique_ratio(df: DataFrame, col: str, low: float = 0.0, high: float = 1.0, group_by: list[str] | None = None) -> DataFrame:
    """Groups whose share of distinct values in all rows lies outside the bounds.

    Values are counted per group and then summed, so a hot group is spread by value.
    """
    keys = group_by or []
    values = df.groupBy(*keys, col).agg(F.count(F.lit(1)).alias("_n"))
    found = values.groupBy(*keys).agg(F.count(col).alias("distinct_values"), F.sum("_n").alias("row_count"))
    found = found.withColumn("unique_ratio", ratio("distinct_values", "row_count"))
    return found.where(~F.col("unique_ratio").between(low, high))


def check_domain(df: DataFrame, col: str, values: list, relation: str = "subset") -> DataFrame:
    """Distinct values against a set.  subset: values outside the set (NULL
    fails) with their row counts; superset: set members never seen; equal:
    both."""
    seen = df.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("row_count"))
    spark = df.sparkSession
    expected = spark.createDataFrame([(v,) for v in values], "value string")
    outside = seen.join(F.broadcast(expected), "value", "left_anti")
    missing = (expected.join(seen.where(F.col("value").isNotNull()), "value", "left_anti")
               .withColumn("row_count", F.lit(0).cast("bigint")))
    if relation == "subset":
        return outside
    if relation == "superset":
        return missing
    return outside.unionByName(missing)


def check_most_common(df: DataFrame, col: str, values: list, n: int = 1) -> DataFrame:
    """The n-th most frequent non-NULL value (ties by value) and whether it
    is in the expected set."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("row_count"))
    nth = counts.orderBy(F.col("row_count").desc(), F.col(col).asc()).offset(n - 1).limit(1)
    return nth.select(col, "row_count", F.col(col).isin(values).alias("passed"))


def check_row_count(df: DataFrame, low=None, high=None, group_by=None, strict: bool = False) -> DataFrame:
    """Row count per group (or overall) and whether it lies in the bounds."""
    g = df.groupBy(*(group_by or [])).agg(F.count(F.lit(1)).alias("row_count"))
    n = F.col("row_count")
    ok = F.lit(True)
    if low is not None:
        ok = ok & ((n > low) if strict else (n >= low))
    if high is not None:
        ok = ok & ((n < high) if strict else (n <= high))
    return g.withColumn("passed", ok)


def reconcile_counts(left: DataFrame, right: DataFrame, left_expr: Column, right_expr: Column,
                     tolerance_pct: float | None = None, tolerance: float | None = None,
                     group_by: list[str] | None = None, factor: float = 1.0) -> DataFrame:
    """Compare one aggregate across two tables, overall or per group:
    left_value, right_value (times ``factor``), difference and passed.  A
    side missing for a group counts as 0 and NULL group keys never match; a
    relative tolerance is a fraction of the left value."""
    keys = group_by or []
    lv = left.groupBy(*keys).agg(F.coalesce(left_expr, F.lit(0)).alias("left_value"))
    rv = right.groupBy(*keys).agg((F.coalesce(right_expr, F.lit(0)) * F.lit(factor)).alias("right_value"))
    if keys:
        out = lv.join(rv, keys, "full_outer")
        out = out.select(*keys, F.coalesce("left_value", F.lit(0)).alias("left_value"),
                         F.coalesce("right_value", F.lit(0)).alias("right_value"))
    else:
        out = lv.crossJoin(rv)
    if factor == 1.0:
        out = out.withColumn("left_value", F.col("left_value").cast("bigint")).withColumn(
            "right_value", F.col("right_value").cast("bigint"))
    out = out.withColumn("difference", F.col("left_value") - F.col("right_value"))
    d = F.abs(F.col("difference"))
    if tolerance_pct is not None:
        ok = d <= F.col("left_value") * tolerance_pct
    elif tolerance is not None:
        ok = d <= tolerance
    else:
        ok = d == 0
    return out.withColumn("passed", ok)


def check_group_outliers(df: DataFrame, col: str, group_by: list[str], sigma: float = 3.0) -> DataFrame:
    """Groups whose total lies more than sigma standard deviations from the
    mean of all groups' totals (groups with a NULL total are skipped)."""
    totals = df.groupBy(*group_by).agg(F.sum(col).alias("total")).where(F.col("total").isNotNull())
    stats = totals.agg(exact_mean_of("total").alias("m"), F.stddev_samp("total").alias("s"))
    out = attach_scalars(totals, stats)
    return out.where(F.abs(F.col("total") - F.col("m")) > F.lit(sigma) * F.col("s"))


def exact_mean_of(c: str) -> Column:
    return F.try_divide(F.sum(F.col(c).cast(DEC)).cast("double"), F.count(c).cast("double"))


def check_moving_outliers(df: DataFrame, value: str, ts: str, group_by: list[str], as_of: datetime,
                          trend: int = 7, test: int = 14, sigma: float = 3.0, period: str = "day",
                          lookback: int = 1, diffs: bool = True, logs: bool = True,
                          lower_sigma: float | None = None) -> DataFrame:
    """Period totals per group; optionally ``ln`` (0 and NULL as 0) and the
    change from ``lookback`` rows earlier; scored against the previous
    ``trend`` rows (the current one excluded).  Periods among the last
    ``test`` complete periods before as_of whose score lies outside
    [-lower_sigma, sigma] are returned (NULL scores pass)."""
    if period == "day":
        unit = F.to_date(F.col(ts))
    else:
        unit = F.date_trunc(period, F.col(ts).cast("timestamp_ntz")).cast("date")
    daily = df.groupBy(*group_by, unit.alias("metric_day")).agg(F.sum(value).alias("metric_value"))

    def metric(x):
        if not logs:
            return F.coalesce(x.cast("double"), F.lit(0.0))
        return F.when(x.isNull() | (x == 0), F.lit(0.0)).otherwise(F.ln(x.cast("double")))

    w = Window.partitionBy(*group_by).orderBy(F.col("metric_day").asc_nulls_last())
    current = metric(F.col("metric_value"))
    diff = current - metric(F.lag("metric_value", lookback).over(w)) if diffs else current
    daily = daily.withColumn("diff", diff)
    frame = w.rowsBetween(-trend, -1)
    daily = daily.withColumn("_avg", F.avg("diff").over(frame)).withColumn("_sd", F.stddev_samp("diff").over(frame))
    sig = F.when((F.col("_sd") == 0) | F.col("_sd").isNull(), F.lit(None).cast("double")).otherwise(
        (F.col("diff") - F.col("_avg")) / F.col("_sd"))
    d0 = datetime(as_of.year, as_of.month, as_of.day)
    if period == "day":
        start, end = (d0 - timedelta(days=test)).date(), d0.date()
    elif period == "week":
        monday = d0 - timedelta(days=d0.weekday())
        start, end = (monday - timedelta(weeks=test)).date(), monday.date()
    else:
        first = d0.replace(day=1)
        y, m = divmod(first.month - 1 - test, 12)
        start, end = first.replace(year=first.year + y, month=m + 1).date(), first.date()
    low = sigma if lower_sigma is None else lower_sigma
    out = daily.withColumn("sigma", sig).where(
        (F.col("metric_day") >= F.lit(start)) & (F.col("metric_day") < F.lit(end)))
    bad = (F.col("sigma") > sigma) | (F.col("sigma") < -low)
    return out.where(F.coalesce(bad, F.lit(False))).select(
        *group_by, "metric_day", F.col("metric_value").cast("bigint"), "diff", "sigma")


def check_time_gaps(df: DataFrame, col: str, part: str = "day", interval: int = 1, start=None,
                    end=None, keep: str | Column | None = None) -> DataFrame:
    """Periods (days, weeks or months; or buckets of ``interval`` periods
    counted from the start) from the first date up to the last, end
    excluded, that hold no rows; each is reported by its first day.  Bounds
    default to the data's dates.  With ``keep``, a condition on
    ``missing_date``, other gaps are accepted."""
    from mentionlens.operators.calendars import day_range

    bounds = df.agg(F.min(F.col(col).cast("date")).alias("lo"), F.max(F.col(col).cast("date")).alias("hi")).first()
    lo = start or (bounds["lo"] if bounds else None)
    hi = end or (bounds["hi"] if bounds else None)
    spark = df.sparkSession
    if lo is None or hi is None:
        return spark.createDataFrame([], "missing_date date")
    d = F.col(col).cast("date")

    def period_of(c):
        if part == "day":
            base = F.datediff(c, F.lit(lo))
        elif part == "week":
            base = F.floor(F.datediff(c, F.lit(lo)) / 7)
        else:
            base = (F.year(c) - lo.year) * 12 + F.month(c) - lo.month
        return F.floor(base / interval).cast("int")

    spine = (day_range(spark, lo, hi).select(period_of(F.col("date_day")).alias("_p"), "date_day")
             .groupBy("_p").agg(F.min("date_day").alias("missing_date")))
    seen = df.where(d.isNotNull() & (d >= F.lit(lo)) & (d <= F.lit(hi))).select(period_of(d).alias("_p")).distinct()
    return _where(spine.join(seen, "_p", "left_anti").select("missing_date"), keep)


def check_freshness(df: DataFrame, ts: str, as_of: datetime, max_hours: float = 24.0,
                    group_by: list[str] | None = None) -> DataFrame:
    """Per group, the newest non-future timestamp, its age in hours, a badge
    (fresh under 1 day, recent under 7, else stale) and whether it is fresh
    enough.  Groups with only future rows are not reported; without groups, a
    table that has no row to judge fails."""
    g = (df.where(F.col(ts) <= F.lit(as_of)).groupBy(*(group_by or []))
         .agg(F.max(ts).alias("newest")))
    age = F.timestamp_diff("MICROSECOND", F.col("newest"), F.lit(as_of).cast("timestamp_ntz")) / 3.6e9
    badge = F.when(F.col("age_hours") < 24, "fresh").when(F.col("age_hours") < 168, "recent").otherwise("stale")
    return (g.withColumn("age_hours", age.cast("double")).withColumn("badge", badge)
            .withColumn("passed", F.coalesce(F.col("age_hours") <= max_hours, F.lit(False))))
