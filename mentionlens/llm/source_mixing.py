"""Mixing sources to target weights by Poisson replication.

Each document is repeated a Poisson number of times whose mean is what its
source needs to reach its share of the mix.  The number comes from inverting the
distribution at a hash of the document's key, so a rerun gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionlens.session import cut_lineage

#: Without given weights, a source weighs its number of documents to this power.
FLATTENING = 0.7

#: A larger mean is the sum of several draws, whose distributions still fit a double.
LARGEST_MEAN = 16.0

#: The rates of so many sources at most are sent to every executor.
BROADCAST_SOURCES = 100_000

#: Terms of the cumulative distribution; at LARGEST_MEAN the rest is below 1e-15.
TERMS = 64


def repetition_rates(docs: DataFrame, weights: dict[str | None, float] | None = None, source: str = "source") -> DataFrame:
    """Per source: the mean number of copies that gives the mix as many rows as ``docs``.

    ``weights`` are relative; a source that they leave out gets none.  Null is a
    source of its own.
    """
    counts = docs.groupBy(F.col(source).alias("source")).agg(F.count("*").alias("n"))
    if weights is None:
        weighted = counts.withColumn("weight", F.pow("n", F.lit(FLATTENING)))
    else:
        given = docs.sparkSession.createDataFrame([(k, float(v)) for k, v in weights.items()], "name string, weight double")
        weighted = counts.join(given, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    total = counts.agg(F.sum("n").alias("rows")).crossJoin(weighted.agg(F.sum("weight").alias("weights")))  # one row
    return weighted.crossJoin(total).select("source", (F.col("weight") / F.col("weights") * F.col("rows") / F.col("n")).alias("rate"))


def poisson(rate: Column, *seeds: Column) -> Column:
    """A Poisson number with mean ``rate``, the same for the same seeds."""
    draws = F.greatest(F.lit(1), F.ceil(rate / LARGEST_MEAN).cast("int"))
    mean = rate / draws

    def one(total: Column, draw: Column) -> Column:
        # the smallest k whose cumulative probability exceeds a uniform number
        uniform = F.pmod(F.xxhash64(*seeds, draw), F.lit(1 << 53)) / float(1 << 53)
        start = F.struct(F.exp(-mean).alias("term"), F.exp(-mean).alias("sum"), F.lit(0).alias("k"))
        steps = F.aggregate(
            F.sequence(F.lit(1), F.lit(TERMS)),
            start,
            lambda at, i: F.struct((at.term * mean / i).alias("term"), (at["sum"] + at.term * mean / i).alias("sum"), (at.k + (at["sum"] <= uniform).cast("int")).alias("k")),
        )
        return total + steps.k

    return F.aggregate(F.sequence(F.lit(1), draws), F.lit(0), one)


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, key: str = "doc_id", source: str = "source", seed: int = 17) -> DataFrame:
    """Repeat documents so that sources reach their weights, in a random order.

    Returns the columns of ``docs`` and ``copy``, which counts from 1 within a
    document.  The mix has about as many rows as ``docs``; a document can come
    several times or not at all.  Rows that repeat a key repeat alike.
    """
    rates = cut_lineage(repetition_rates(docs, weights, source).toDF("_source", "_rate"))
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    columns = [c for c in docs.columns if c != "copy"]
    joined = docs.join(rates, F.col(source).eqNullSafe(F.col("_source")))
    copies = joined.withColumn("_copies", poisson(F.col("_rate"), F.col(key), F.lit(seed))).filter("_copies > 0")
    repeated = copies.select(*columns, F.explode(F.sequence(F.lit(1), "_copies")).alias("copy"))
    order = F.xxhash64(key, "copy", F.lit(seed + 1))
    return repeated.repartition(order).sortWithinPartitions(order)


def run_source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents mixed so that large sources weigh less than their size."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
