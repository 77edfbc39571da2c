"""Table I/O: scans, full and incremental writes, schema contracts, retention.

Stored tables are folders of Parquet files with a numbered manifest for each
change.  A change writes new files first and then its manifest, in one step, so
a stop at any point leaves the old table or the new one.  Files are never
overwritten or deleted, and a reader keeps the table that it began with.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field, replace
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one landed Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


#: CSV timestamps keep their microseconds.
CSV_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             multiline: bool = False) -> DataFrame:
    """Scan headered CSV with a declared schema (inference only when asked).

    Quoted fields may hold commas, quotes and, with ``multiline``, newlines.
    Multi-line parsing makes a file unsplittable, so it is opt-in for text feeds.
    """
    reader = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("mode", "FAILFAST")
        .option("timestampNTZFormat", CSV_TIMESTAMP)
    )
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a headered CSV dataset, keeping values exactly as they are."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", CSV_TIMESTAMP)
        .csv(path)
    )


# ---------------------------------------------------------------------------
# Stored tables: a folder of file versions and the manifests that name the current ones.

VERSION = "_version"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def _names(spark: SparkSession, folder: str) -> list[str]:
    fs, p, _ = _fs(spark, folder)
    return [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []


@dataclass(frozen=True)
class Manifest:
    """What a stored table holds after one change.

    ``versions`` names the folders of files that are in use, each with its live
    partitions, or None for all of them.  ``state`` is what a job has to know to
    go on from here; it changes in the same step as the rows.
    """

    schema: T.StructType
    partition_by: list[str] = field(default_factory=list)
    versions: dict[str, list[str] | None] = field(default_factory=dict)
    state: dict[str, str] = field(default_factory=dict)
    number: int = 0


class ConcurrentChange(RuntimeError):
    """Another job has changed the table in the meantime."""


def current_manifest(spark: SparkSession, table: str) -> Manifest | None:
    """The newest manifest of a stored table, or None if it was never written."""
    numbers = [int(name[:-5]) for name in _names(spark, f"{table}/_manifests") if name.endswith(".json")]
    if not numbers:
        return None
    text = spark.read.text(f"{table}/_manifests/{max(numbers):012d}.json", wholetext=True).first()[0]
    found = json.loads(text)
    return Manifest(T.StructType.fromJson(found["schema"]), found["partition_by"], found["versions"], found["state"], max(numbers))


def commit(spark: SparkSession, table: str, manifest: Manifest) -> Manifest:
    """Make ``manifest`` the table's newest, as the successor of the one with its number.

    The file is written under another name and renamed, so it is there whole or
    not at all.
    """
    following = replace(manifest, number=manifest.number + 1)
    fs, target, jvm = _fs(spark, f"{table}/_manifests/{following.number:012d}.json")
    text = json.dumps({"schema": following.schema.jsonValue(), "partition_by": following.partition_by, "versions": following.versions, "state": following.state})
    draft = jvm.org.apache.hadoop.fs.Path(f"{table}/_drafts/{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(draft, target):
        raise ConcurrentChange(f"{table} already has change {following.number}")
    return following


def table_exists(spark: SparkSession, table: str) -> bool:
    return current_manifest(spark, table) is not None


def read_manifest(spark: SparkSession, table: str, manifest: Manifest) -> DataFrame:
    """The rows of a table as of ``manifest``.  Columns that older files lack are NULL there."""
    paths = []
    for version, partitions in manifest.versions.items():
        paths += [f"{table}/{version}"] if partitions is None else [f"{table}/{version}/{name}" for name in partitions]
    if not paths:
        return spark.createDataFrame([], manifest.schema)
    return spark.read.schema(manifest.schema).option("basePath", table).parquet(*paths).select(*manifest.schema.names)


def read_stored(spark: SparkSession, table: str) -> DataFrame:
    """The current rows of a stored table."""
    manifest = current_manifest(spark, table)
    if manifest is None:
        raise FileNotFoundError(f"no stored table at {table}")
    return read_manifest(spark, table, manifest)


def live_partitions(spark: SparkSession, table: str, manifest: Manifest) -> dict[str, list[str]]:
    """The names of the live partitions in each version, from folder names only."""
    return {
        version: [n for n in _names(spark, f"{table}/{version}") if "=" in n] if partitions is None else partitions
        for version, partitions in manifest.versions.items()
    }


def partition_dates(spark: SparkSession, table: str) -> list:
    """Values of the table's date partition column, without a scan; None stands for NULL."""
    manifest = current_manifest(spark, table)
    if manifest is None:
        return []
    names = {name.split("=", 1)[1] for own in live_partitions(spark, table, manifest).values() for name in own}
    return [None if v == NULL_PARTITION else date.fromisoformat(v) for v in names]


@dataclass
class WriteReport:
    table: str
    rows: int


def write_version(df: DataFrame, table: str, partition_by: list[str], cluster_by: list[str] | None = None) -> tuple[str, int]:
    """Write rows as a new version, which no manifest names yet; its name and row count.

    AQE rebalances rows by the clustering columns before the write: files come
    out near the advisory size, and a hot key is split instead of landing in one
    task.  Rows are counted during the write, not by a second scan.
    """
    from pyspark.sql import Observation

    version = f"{VERSION}=v{uuid.uuid4().hex[:16]}"
    counted = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    columns = partition_by if cluster_by is None else cluster_by
    out = df.hint("rebalance", *columns).observe(counted, F.count(F.lit(1)).alias("rows"))
    writer = out.write.mode("errorifexists")
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(f"{table}/{version}")
    return version, int(counted.get.get("rows", 0))


def nullable(schema: T.StructType) -> T.StructType:
    """The schema with columns that may be NULL, as files give them."""
    return T.StructType([T.StructField(f.name, f.dataType) for f in schema.fields])


def replace_table(df: DataFrame, table: str, partition_by: list[str] | None = None,
                  cluster_by: list[str] | None = None, state: dict[str, str] | None = None) -> WriteReport:
    """Create or replace a stored table and report its row count.

    The input may be the table itself, and readers of the old rows keep them.
    """
    spark = df.sparkSession
    old = current_manifest(spark, table)
    version, rows = write_version(df, table, partition_by or [], cluster_by)
    number = old.number if old else 0
    commit(spark, table, Manifest(nullable(df.schema), partition_by or [], {version: None}, state or {}, number))
    return WriteReport(table, rows)


def append_table(df: DataFrame, table: str, schema: T.StructType | None = None) -> WriteReport:
    """Create the table if absent, then append.  Loading twice duplicates rows.

    Only the new rows are written.  ``schema`` widens the table.
    """
    spark = df.sparkSession
    old = current_manifest(spark, table)
    if old is None:
        return replace_table(df, table)
    version, rows = write_version(df, table, old.partition_by)
    commit(spark, table, replace(old, schema=schema or old.schema, versions=old.versions | {version: None}))
    return WriteReport(table, rows)


def replace_partitions(spark: SparkSession, table: str, dates: list, rows: DataFrame | None,
                       state: dict[str, str] | None = None) -> WriteReport:
    """Put ``rows`` in place of the date partitions ``dates``, in one step with the job's ``state``.

    ``rows`` may come from the table itself and must lie in these partitions;
    None leaves them out.
    """
    old = current_manifest(spark, table)
    column = old.partition_by[0]
    gone = {f"{column}={NULL_PARTITION if d is None else d.isoformat()}" for d in dates}
    version, count = (None, 0) if rows is None else write_version(rows.select(*old.schema.names), table, old.partition_by)
    versions = {}
    for name, partitions in live_partitions(spark, table, old).items():
        kept = [p for p in partitions if p not in gone]
        if kept:
            versions[name] = old.versions[name] if len(kept) == len(partitions) else kept
    if version and count:
        versions[version] = None
    commit(spark, table, replace(old, versions=versions, state=old.state | (state or {})))
    return WriteReport(table, count)


# ---------------------------------------------------------------------------
# Incremental loads


def watermark(target: DataFrame | None, col: str):
    """max(col) of the target, or None for an absent or empty target (one-row agg)."""
    if target is None:
        return None
    row = target.agg(F.max(col).alias("m")).first()
    return None if row is None else row["m"]


def rows_since_watermark(source: DataFrame, target: DataFrame | None, col: str,
                         overlap=None, inclusive: bool = False, cap=None,
                         floor=None, mark=None) -> DataFrame:
    """Rows of ``source`` newer than the target's watermark.

    Sales form: ``col > max(target.col)``.  Event form: ``inclusive`` with an
    ``overlap`` (a timedelta): ``col >= max - overlap``.  ``cap`` bounds the
    watermark from above (a future-dated row must not shut out real ones);
    ``floor`` stands in when the target is empty.  An absent or empty target
    admits every row.  ``mark`` passes a watermark already known (for
    example read from a partition listing) instead of aggregating the target.
    The bound is applied as a literal so that partition pruning and Parquet
    filter pushdown apply.
    """
    if mark is None:
        mark = watermark(target, col)
    if mark is None:
        mark = floor
    if mark is None:
        return source
    if cap is not None and mark > cap:
        mark = cap
    if overlap is not None:
        mark = mark - overlap
    bound = F.lit(mark)
    return source.where(F.col(col) >= bound) if inclusive else source.where(F.col(col) > bound)


def upsert_by_key(target: DataFrame | None, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Delete+insert: drop target rows whose key is in the batch, add the batch.

    Keys compare NULL-safely.  Repeats inside the batch all stay.
    """
    if target is None:
        return batch
    batch_keys = batch.select(*keys).distinct()
    cond = None
    for k in keys:
        c = target[k].eqNullSafe(batch_keys[k])
        cond = c if cond is None else cond & c
    kept = target.join(batch_keys, cond, "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def upsert_partitions(spark: SparkSession, table: str, batch: DataFrame, keys: list[str],
                      partition_col: str, keys_fix_partition: bool = False,
                      state: dict[str, str] | None = None) -> WriteReport:
    """Upsert into a date-partitioned stored table, rewriting only touched partitions.

    Touched partitions are those the batch's rows fall in plus those holding a
    key the batch replaces (a key may move between partitions).  All of them
    change in one step, together with the job's ``state``.  Re-running with the
    same batch gives the same table.

    ``keys_fix_partition`` states that a key determines its partition (an
    event id embeds its publication time), so replaced rows can only sit in
    the batch's own partitions and the stored table's keys need not be probed.
    """
    if not table_exists(spark, table):
        return replace_table(batch, table, partition_by=[partition_col], state=state)
    current = read_stored(spark, table)
    # The batch feeds both the touched-partition probe and the merge.
    batch = batch.select(*current.columns).persist()
    touched = batch.select(partition_col)
    if not keys_fix_partition:
        batch_keys = batch.select(*keys).distinct()
        same = reduce(and_, (current[k].eqNullSafe(batch_keys[k]) for k in keys))
        touched = touched.unionByName(current.join(batch_keys, same, "left_semi").select(partition_col))
    # One value per date partition: metadata-sized, used to prune the scan.
    dates = [r[0] for r in touched.distinct().collect()]
    inside = F.col(partition_col).isin([d for d in dates if d is not None]) if any(dates) else F.lit(False)
    if None in dates:
        inside = inside | F.col(partition_col).isNull()
    merged = upsert_by_key(current.where(inside), batch, keys) if dates else None
    report = replace_partitions(spark, table, dates, merged, state)
    batch.unpersist()
    return report


# ---------------------------------------------------------------------------
# Schema contracts


class SchemaDrift(ValueError):
    """A batch does not fit the table's contract."""


def _norm(name: str) -> str:
    return name.lower()


def compare_to_contract(schema: T.StructType, contract: T.StructType) -> dict:
    """Differences between a batch schema and a contract; names case-insensitive.

    Returns missing contract columns, retyped columns and extra columns.
    TIMESTAMP and TIMESTAMP_NTZ are treated as one type family.
    """
    def family(dt: T.DataType) -> str:
        if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
            return "timestamp"
        return dt.simpleString()

    have = {_norm(f.name): f for f in schema.fields}
    want = {_norm(f.name): f for f in contract.fields}
    missing = [f.name for n, f in want.items() if n not in have]
    retyped = [
        f.name for n, f in want.items()
        if n in have and family(have[n].dataType) != family(f.dataType)
    ]
    extra = [f.name for n, f in have.items() if n not in want]
    return {"missing": missing, "retyped": retyped, "extra": extra}


def schema_expectations(schema: T.StructType, exists: dict[str, int | None] | None = None,
                        types: dict[str, list[str]] | None = None, count_between: tuple | None = None,
                        count_equal_to: T.StructType | None = None, contains: list[str] | None = None,
                        excludes: list[str] | None = None, match_set: list[str] | None = None,
                        match_ordered: list[str] | None = None) -> list[str]:
    """Schema-level expectations of a table, as contract clauses.

    Column exists (optionally at a 1-based position); has one of the listed
    types; column count within bounds or equal to another schema's; names
    contain, exclude or equal a set; names match an ordered list.  Names
    compare case-insensitively.  Returns the failed clauses (empty: all hold).
    """
    names = [f.name.lower() for f in schema.fields]
    by_name = {f.name.lower(): f for f in schema.fields}
    failed = []
    for col, pos in (exists or {}).items():
        if col.lower() not in by_name:
            failed.append(f"column {col} is missing")
        elif pos is not None and names.index(col.lower()) + 1 != pos:
            failed.append(f"column {col} is not at position {pos}")
    for col, allowed in (types or {}).items():
        f = by_name.get(col.lower())
        if f is None or f.dataType.simpleString() not in [a.lower() for a in allowed]:
            failed.append(f"column {col} is not of type {allowed}")
    if count_between is not None:
        lo, hi = count_between
        if (lo is not None and len(names) < lo) or (hi is not None and len(names) > hi):
            failed.append(f"column count {len(names)} outside {count_between}")
    if count_equal_to is not None and len(names) != len(count_equal_to.fields):
        failed.append(f"column count {len(names)} differs from {len(count_equal_to.fields)}")
    if contains is not None and not {c.lower() for c in contains} <= set(names):
        failed.append(f"columns do not contain {contains}")
    if excludes is not None and {c.lower() for c in excludes} & set(names):
        failed.append(f"columns include one of {excludes}")
    if match_set is not None and {c.lower() for c in match_set} != set(names):
        failed.append(f"columns do not match the set {match_set}")
    if match_ordered is not None and [c.lower() for c in match_ordered] != names:
        failed.append(f"columns do not match the ordered list {match_ordered}")
    return failed


def append_with_contract(table: str, batch: DataFrame, contract: T.StructType,
                         on_change: str = "fail") -> tuple[WriteReport, T.StructType]:
    """Append a batch under a schema contract and return the widened contract.

    ``fail`` rejects any drift.  ``append_new_columns`` rejects missing or
    retyped contract columns but widens the table with new ones, which read
    as NULL in older rows.  Column names compare case-insensitively.
    """
    if on_change not in ("fail", "append_new_columns"):
        raise ValueError(f"unknown schema change policy {on_change!r}")
    diff = compare_to_contract(batch.schema, contract)
    if diff["missing"] or diff["retyped"]:
        raise SchemaDrift(f"batch breaks the contract: {diff}")
    if diff["extra"] and on_change == "fail":
        raise SchemaDrift(f"batch adds columns {diff['extra']} under policy 'fail'")
    by_name = {_norm(f.name): f.name for f in batch.schema.fields}
    ordered = [F.col(by_name[_norm(f.name)]).cast(f.dataType).alias(f.name) for f in contract.fields]
    extras = [f for f in batch.schema.fields if _norm(f.name) in {_norm(e) for e in diff["extra"]}]
    shaped = batch.select(*ordered, *[F.col(f.name) for f in extras])
    widened = T.StructType(list(contract.fields) + extras)
    return append_table(shaped, table, nullable(widened)), widened


# ---------------------------------------------------------------------------
# Retention and re-ingestion guards


def prune_by_retention(df: DataFrame, ts: str, cutoff) -> DataFrame:
    """Rows to keep: ``ts >= cutoff``, or a NULL timestamp."""
    return df.where(F.col(ts).isNull() | (F.col(ts) >= F.lit(cutoff)))


def skip_seen(batch: DataFrame, existing: DataFrame, batch_key: str, existing_key: str) -> DataFrame:
    """Records of ``batch`` whose key never occurs (non-NULL) in ``existing``."""
    seen = existing.select(F.col(existing_key).alias("_seen_key")).where(F.col("_seen_key").isNotNull())
    return batch.join(seen, batch[batch_key] == seen["_seen_key"], "left_anti")
