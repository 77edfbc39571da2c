"""Exact deduplication by progressive refinement: length, prefix hash, full hash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionlens.session import cut_lineage

#: Characters at the start of a text that the second step compares.
PREFIX_LENGTH = 256

#: Bits of the filter that marks groups with more than one text; 128 KB in all.
FILTER_BITS = 1 << 20

#: A text is hot if it makes up more than one row in so many; there are fewer such texts than that.
HOT = 1000


def normalised(text: str) -> Column:
    """The text with each run of white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def shared_starts(docs: DataFrame, text: str) -> DataFrame:
    """One row, ``filter``: which (length, prefix) groups hold more than one text.

    A text that is alone in its length is alone in its group too, so one
    aggregation settles both steps.  Groups are hashed to a fixed number of bits:
    two groups on one bit cost a needless full hash, never a wrong result.
    """
    groups = docs.select(_group_bit(text).alias("bit"), *_start(text)).groupBy("bit", "length", "prefix").count()
    bitmaps = (
        groups.filter("count > 1")
        .groupBy(F.bitmap_bucket_number("bit").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    )
    return bitmaps.agg(F.map_from_entries(F.collect_list(F.struct("bucket", "bits"))).alias("filter"))


def _start(text: str) -> list[Column]:
    whole = normalised(text)
    return [F.length(whole).alias("length"), F.xxhash64(F.left(whole, F.lit(PREFIX_LENGTH))).alias("prefix")]


def _group_bit(text: str) -> Column:
    return F.pmod(F.xxhash64(*_start(text)), F.lit(FILTER_BITS))


def _is_set(bitmaps: Column, bit: Column) -> Column:
    """Whether the bit is set in a map from bucket number to bitmap."""
    place = F.bitmap_bit_position(bit)
    byte = F.substring(F.element_at(bitmaps, F.bitmap_bucket_number(bit)), (place / 8).cast("int") + 1, F.lit(1))
    value = F.conv(F.hex(byte), 16, 10).cast("int")
    return F.coalesce(F.pmod(F.floor(value / F.pow(F.lit(2), place % 8)), F.lit(2)) == 1, F.lit(False))


def find_exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", hash_all: bool = False) -> DataFrame:
    """For each row of ``docs``: the smallest key with the same text, and the group's size.

    Texts are the same if they are identical once each run of white space is one
    space; null counts as empty.  Returns ``key``, keep_id, group_size, kept and
    text_sha256.  The full hash is taken only of texts that share their length
    and prefix with another one, unless ``hash_all`` asks for it; it is null for
    the others.  Rows that repeat a key share its verdict.  An empty table gives
    an empty result.
    """
    marks = shared_starts(docs, text)
    shared = _is_set(F.col("filter"), _group_bit(text))
    read = docs.select(F.col(key), F.col(text)).join(F.broadcast(marks), how="cross")  # one row of 128 KB
    hashed = read.select(F.col(key).alias("id"), shared.alias("shared"), F.unhex(F.when(F.lit(hash_all) | shared, F.sha2(normalised(text), 256))).alias("hash"))
    hashed = cut_lineage(hashed)
    groups = hashed.filter("shared").groupBy("hash").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size")).filter("group_size > 1")
    single = hashed.filter("not shared").select("id", "hash", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    # The rows of hot texts meet their group where they are; only the others are shuffled by text.
    hot = F.broadcast(groups.filter(F.col("group_size") > hashed.count() // HOT))
    looked_up = hashed.filter("shared").join(hot, "hash", "left").select("id", "hash", "keep_id", "group_size")
    others = looked_up.filter("group_size is null").select("id", "hash").join(groups, "hash", "left")
    grouped = looked_up.filter("group_size is not null").unionByName(
        others.select("id", "hash", F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"))
    )
    return single.unionByName(grouped).select(
        F.col("id").alias(key), "keep_id", "group_size", F.col("keep_id").eqNullSafe(F.col("id")).alias("kept"), F.lower(F.hex("hash")).alias("text_sha256")
    )


def drop_exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of ``docs`` for each text, with the smallest key; rows that repeat a key are judged one by one."""
    found = cut_lineage(find_exact_copies(docs, key, text))
    gone = found.filter("not kept")
    single = docs.join(gone.select(key), key, "left_anti")
    repeated = cut_lineage(found.groupBy(key).count().filter("count > 1").select(key))
    if repeated.isEmpty():
        return single.select(docs.columns)
    rows = docs.join(repeated, key, "left_semi").withColumn("_hash", F.sha2(normalised(text), 256))
    rows = rows.join(gone.select(key, F.col("text_sha256").alias("_hash")), [key, "_hash"], "left_anti").dropDuplicates([key, "_hash"])
    return single.join(repeated, key, "left_anti").select(docs.columns).union(rows.select(docs.columns))


def run_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts, with every text's hash."""
    return find_exact_copies(spark.read.parquet(f"{data_dir}/documents.parquet"), hash_all=True)
