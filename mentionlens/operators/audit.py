"""Declared column checks run as one fused pass per table.

Row checks (not_null, between, accepted values, expressions) become
conditional counts in a single aggregation; grouped checks (unique, compound
unique) are one aggregation each.  Each check can store its offending rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentionlens.functions.columns import count_if


@dataclass
class Check:
    """One declared check.  ``kind`` is not_null, unique, accepted_values,
    between, expression_is_true or compound_unique."""
    kind: str
    columns: list[str]
    values: list = field(default_factory=list)
    low: float | None = None
    high: float | None = None
    expression: str | None = None
    name: str | None = None

    @property
    def check_name(self) -> str:
        return self.name or self.kind

    @property
    def column_name(self) -> str:
        return ",".join(self.columns)

    def violation(self) -> Column | None:
        """Row predicate for rows that fail (None for grouped checks)."""
        c = F.col(self.columns[0])
        if self.kind == "not_null":
            return c.isNull()
        if self.kind == "between":
            cond = None
            if self.low is not None:
                cond = c < F.lit(self.low)
            if self.high is not None:
                hi = c > F.lit(self.high)
                cond = hi if cond is None else cond | hi
            return F.coalesce(cond, F.lit(False))
        if self.kind == "accepted_values":
            return F.coalesce(~c.isin(self.values), F.lit(False))
        if self.kind == "expression_is_true":
            # A NULL result passes.
            return F.coalesce(~F.expr(f"{self.columns[0]} {self.expression}"), F.lit(False))
        return None


def _grouped_failures(df: DataFrame, check: Check) -> tuple[DataFrame, DataFrame]:
    """(one-row failure count, offending keys) for unique-type checks."""
    cols = check.columns
    if check.kind == "unique":
        keyed = df.where(F.col(cols[0]).isNotNull())
        repeated = keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        return repeated.agg(F.count(F.lit(1)).alias("failures")), repeated.select(*cols)
    # compound_unique: rows in repeated key groups, skipping all-NULL keys
    all_null = None
    for c in cols:
        cond = F.col(c).isNull()
        all_null = cond if all_null is None else all_null & cond
    keyed = df.where(~all_null)
    repeated = keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return (repeated.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("failures")),
            repeated.select(*cols))


def audit_table(df: DataFrame, model: str, checks: list[Check]) -> DataFrame:
    """Run a table's checks: one row per check with its failure count and
    'pass' or 'fail'.  accepted_values counts distinct bad values."""
    spark = df.sparkSession
    row_checks = [c for c in checks if c.kind in ("not_null", "between", "expression_is_true")]
    value_checks = [c for c in checks if c.kind == "accepted_values"]
    parts = []
    fused_checks = row_checks + value_checks
    if fused_checks:
        counts = [count_if(c.violation()) for c in row_checks]
        counts += [F.count_distinct(F.when(c.violation(), F.col(c.columns[0]))) for c in value_checks]
        fused = df.agg(*[n.alias(f"_n{i}") for i, n in enumerate(counts)])
        # One row per check from the one row of counts.  A select per check would scan the table once for each.
        cells = [cell for i, c in enumerate(fused_checks)
                 for cell in (F.lit(c.check_name), F.lit(c.column_name), F.col(f"_n{i}"))]
        parts.append(fused.select(F.stack(F.lit(len(fused_checks)), *cells).alias("check_name", "column_name", "failures")))
    for c in checks:
        if c.kind in ("unique", "compound_unique"):
            count, _ = _grouped_failures(df, c)
            parts.append(count.select(F.lit(c.check_name).alias("check_name"), F.lit(c.column_name).alias("column_name"),
                                      F.col("failures").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    del spark
    return out.select(F.lit(model).alias("model"), "check_name", "column_name", "failures",
                      F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"))


def failing_rows(df: DataFrame, check: Check) -> DataFrame:
    """The rows that make a check fail."""
    pred = check.violation()
    if pred is not None:
        return df.where(pred)
    _, keys = _grouped_failures(df, check)
    cond = None
    for c in check.columns:
        k = df[c].eqNullSafe(keys[c])
        cond = k if cond is None else cond & k
    return df.join(keys, cond, "left_semi")


def store_failures(df: DataFrame, model: str, checks: list[Check], results: DataFrame, folder: str) -> None:
    """Write the offending rows of every failing check under ``folder``."""
    failed = {(r["check_name"], r["column_name"]) for r in
              results.where(F.col("status") == "fail").select("check_name", "column_name").collect()}
    for c in checks:
        if (c.check_name, c.column_name) in failed:
            name = f"{model}__{c.check_name}__{c.column_name.replace(',', '_')}"
            failing_rows(df, c).write.mode("overwrite").parquet(f"{folder}/{name}")
