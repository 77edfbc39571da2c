"""Sharding by balanced label propagation.

Linked documents move towards the shard where most of their neighbours are, as
far as the shards' quotas allow; documents without links fill the rest, so that
the row counts of shards differ by one at most.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mentionlens.session import cut_lineage

#: Documents with one link move in so many blocks at most, so a link can hold any number of them.
CELLS = 64

#: Movers to a shard are counted in so many steps for each order of size.
STEPS = 256

#: Rows that are numbered together in one sort.
ROWS_SORTED = 10_000


def propagate(blocks: DataFrame, quotas: list[int]) -> DataFrame:
    """Move blocks of linked documents to shards; returns link, cell and shard.

    ``blocks`` has link, cell, n (documents) and shard.  In each round, a link
    wants to unite in the shard with most of its documents, out of those with room
    for the rest of them.  If there is none, each of its blocks wants the shard
    with most of them that has room for the block.  Links that unite move first,
    then blocks, small ones before large ones, as far as the room goes.  A link
    that is united stays, and blocks only move to where more of their link are, so
    the rounds end; they do when nothing can move.
    """
    shards = range(len(quotas))
    while True:
        blocks = cut_lineage(blocks)
        loads = {r.shard: r.n for r in blocks.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
        room = [quota - loads.get(k, 0) for k, quota in enumerate(quotas)]
        votes = blocks.groupBy("link").agg(F.sum("n").alias("all"), *(F.sum(F.when(F.col("shard") == k, F.col("n")).otherwise(0)).alias(f"votes{k}") for k in shards))
        turn = F.pmod(F.xxhash64("link"), F.lit(len(quotas)))  # breaks ties differently for each link

        def most_voted(fits: list[Column]) -> Column:
            """The shard with most documents of the link among those that fit, or null."""
            choices = [F.when(fits[k], F.struct(F.col(f"votes{k}").alias("votes"), F.pmod(turn + k, F.lit(len(quotas))).alias("turn"), F.lit(k).alias("shard"))) for k in shards]
            return F.array_max(F.array(*choices))["shard"]

        rest = [F.col("all") - F.col(f"votes{k}") for k in shards]
        votes = votes.withColumn("united", most_voted([(rest[k] == 0) | (rest[k] <= room[k]) for k in shards]))
        own = most_voted([(F.col("shard") == k) | (F.col("n") <= room[k]) for k in shards])
        wishes = blocks.join(votes, "link").select("link", "cell", "n", "shard", F.coalesce("united", own).alias("wish"), F.when(F.col("united").isNull(), F.col("cell")).otherwise(-1).alias("unit"))
        movers = wishes.filter("wish != shard").groupBy("link", "unit", "wish").agg(F.sum("n").alias("n"))
        size = F.length(F.bin("n")) + F.when(F.col("unit") < 0, 0).otherwise(64)
        movers = cut_lineage(movers.withColumn("step", size * STEPS + F.pmod(F.xxhash64("link", "unit"), F.lit(STEPS))))
        demand = sorted((r.step, r.wish, r.n) for r in movers.groupBy("wish", "step").agg(F.sum("n").alias("n")).collect())  # STEPS rows for each shard and order of size at most
        if not demand:
            return blocks.select("link", "cell", "shard")
        last, left = [2**31 - 1] * len(quotas), [*room]  # the step in which the room ends, and what is left for it
        for step, k, n in demand:
            if last[k] > step:
                if n > left[k]:
                    last[k] = step
                else:
                    left[k] -= n

        def of(values: list[int]) -> Column:
            return F.element_at(F.array(*(F.lit(v).cast("long") for v in values)), F.col("wish") + 1)

        before = F.sum("n").over(Window.partitionBy("wish", "step").orderBy("link", "unit"))
        admitted = movers.withColumn("before", before).filter((F.col("step") < of(last)) | (F.col("step") == of(last)) & (F.col("before") <= of(left)))
        blocks = wishes.join(admitted.select("link", "unit", F.col("wish").alias("to")), ["link", "unit"], "left").select("link", "cell", "n", F.coalesce("to", "shard").alias("shard"))


def numbered(rows: DataFrame, group: str, order: str, total: int) -> DataFrame:
    """Add ``_rank``: gapless from 0 within each group, however large it is."""
    rows = rows.withColumn("_part", F.pmod(F.xxhash64(order), F.lit(total // ROWS_SORTED + 1)))
    parts = rows.groupBy(group, "_part").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(group).orderBy("_part")) - F.col("_n")
    within = F.row_number().over(Window.partitionBy(group, "_part").orderBy(order)) - 1
    ranked = rows.withColumn("_within", within).join(parts.withColumn("_before", before).drop("_n"), [group, "_part"])
    return ranked.withColumn("_rank", F.col("_before") + F.col("_within")).drop("_part", "_before", "_within")


def shard_documents(docs: DataFrame, link: Column, key: str = "doc_id", n_shards: int = 8) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 in its shard) to ``docs``.

    Documents with the same ``link`` are neighbours; those with a null link have
    none.  Row counts of shards differ by one at most.  Columns of ``docs`` are
    carried through shuffles, so leave out texts.  Existing columns shard and
    slot are replaced.
    """
    columns = [c for c in docs.columns if c not in ("shard", "slot")]
    rows = docs.select(*columns, link.alias("_link"), F.pmod(F.xxhash64(key), F.lit(CELLS)).cast("int").alias("_cell"))
    rows = cut_lineage(rows)
    total = rows.count()
    quotas = [total // n_shards + (k < total % n_shards) for k in range(n_shards)]

    blocks = rows.filter("_link is not null").groupBy(F.col("_link").alias("link"), F.col("_cell").alias("cell")).agg(F.count("*").alias("n"))
    blocks = blocks.withColumn("all", F.sum("n").over(Window.partitionBy("link"))).filter("all > 1")
    moved = propagate(blocks.select("link", "cell", "n", (F.col("cell") % n_shards).alias("shard")), quotas)
    placed = rows.join(moved.toDF("_link", "_cell", "_shard"), ["_link", "_cell"], "left")
    placed = numbered(placed.select(*columns, F.coalesce("_shard", F.lit(n_shards)).alias("_home")), "_home", key, total)
    placed = cut_lineage(placed)

    # rows without links, and those beyond a quota, fill the free slots in turn
    sizes = {r["_home"]: r["count"] for r in placed.groupBy("_home").count().collect()}
    stay = [min(sizes.get(k, 0), quotas[k]) for k in range(n_shards)]
    over = [sizes.get(k, 0) - stay[k] for k in range(n_shards)]
    first_over = [sizes.get(n_shards, 0) + x for x in accumulate([0, *over[:-1]])]
    free_before = [*accumulate([0, *(q - s for q, s in zip(quotas, stay))])]

    def of(values: list[int], shard: Column) -> Column:
        return F.element_at(F.array(*(F.lit(v).cast("long") for v in values)), shard + 1)

    home, rank = F.col("_home"), F.col("_rank")
    stays = (home < n_shards) & (rank < of([*stay, 0], home))
    turn = F.when(home == n_shards, rank).otherwise(rank - of([*stay, 0], home) + of([*first_over, 0], home))
    fills = sum(((F.col("_turn") >= free_before[k]).cast("int") for k in range(1, n_shards)), F.lit(0))
    placed = placed.withColumn("_turn", turn).withColumn("_fills", fills)
    return placed.select(
        *columns,
        F.when(stays, home).otherwise(F.col("_fills")).cast("int").alias("shard"),
        F.when(stays, rank).otherwise(F.col("_turn") - of(free_before, F.col("_fills")) + of(stay, F.col("_fills"))).alias("slot"),
    )


def run_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of even row counts, copies of a text together."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.unhex(F.md5(text.cast("binary"))).alias("text_hash")
    )
    shards = shard_documents(docs, F.col("text_hash"))
    return shards.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
