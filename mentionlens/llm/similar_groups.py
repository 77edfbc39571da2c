"""Which items hang together by similar pairs, found in units of bounded size.

Items that may be similar come in groups.  Large groups are dealt out in blocks,
so no task holds a whole one.  A task walks from item to item inside its unit and
returns one link for each item or part that it reaches, so the links grow with
the members of a group and not with its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mentionlens.llm.text import frees_memory
from mentionlens.session import run_dir

#: Groups with more members are dealt out in blocks of about so many.
BLOCK = 4096

#: Tells which of some rows are near one row; rows are positions in the table that it was made for.
Near = Callable[[int, np.ndarray], np.ndarray]


def stored(df: DataFrame) -> DataFrame:
    """``df``, written and read again.

    The size of files is known, so joins broadcast small ones and shuffle others.
    A checkpoint also hands on what Spark has inferred about the rows, which
    slows planning down with every step of a loop.
    """
    path = run_dir(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Join sorted batches into tables that hold whole groups, with the positions where groups start and the last one ends."""
    rest: list[pa.RecordBatch] = []

    def starts(table: pa.Table) -> np.ndarray:
        new = np.zeros(table.num_rows - 1, bool)
        for key in keys:
            column = table.column(key).combine_chunks()
            new |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        return np.append(0, np.flatnonzero(new) + 1)

    for batch in batches:
        if not batch.num_rows:
            continue
        if rest and all(batch.column(k)[-1] == rest[0].column(k)[0] for k in keys):
            rest.append(batch)  # still the same group
            continue
        table = pa.Table.from_batches([*rest, batch])
        begins = starts(table)
        if begins[-1]:
            yield table.slice(0, begins[-1]), begins
        rest = table.slice(begins[-1]).to_batches()
    if rest:
        table = pa.Table.from_batches(rest)
        yield table, np.append(starts(table), table.num_rows)


def sharing_members(entries: DataFrame) -> DataFrame:
    """Groups of the kinds that share a value: kind, the group's hash ``sharers`` and how many are ``sharing``.

    ``entries`` has kind and value, each pair once.  A group comes once for all values that the same kinds share.
    """
    same = Window.partitionBy("value")
    shared = entries.select("kind", F.count("*").over(same).alias("sharing"), F.bit_xor(F.xxhash64("kind")).over(same).alias("sharers"))
    return shared.filter("sharing > 1").distinct()


def dealt(members: DataFrame, first: bool) -> DataFrame:
    """Add ``unit``: members with the same sharers and unit are searched together, two blocks of them at most.

    ``members`` has sharers, sharing, kind and part.  Large groups that are one
    part are left out.  In the first round each block of a large group is a unit,
    and one more unit holds a member of each block's largest part, which brings
    the blocks together.  Later each two blocks are a unit, unless both lie in
    the group's largest part.
    """
    columns = ["sharers", "unit", "kind", "part"]
    small = members.filter(F.col("sharing") <= BLOCK).withColumn("unit", F.lit(0).cast("long")).select(columns)
    large = members.filter(F.col("sharing") > BLOCK)
    groups = large.groupBy("sharers", "part").agg(F.count("*").alias("n")).groupBy("sharers").agg(F.max_by("part", "n").alias("largest"), F.max("n").alias("most"), F.sum("n").alias("all"))
    large = large.join(groups.filter("most < all"), "sharers")

    def block(n: Column) -> Column:
        return F.pmod(F.xxhash64("kind"), F.ceil(n / BLOCK))

    if first:
        blocks = large.withColumn("unit", block(F.col("all")))
        parts = blocks.groupBy("sharers", "unit", "part").agg(F.count("*").alias("n"), F.min("kind").alias("kind"))
        heads = parts.groupBy("sharers", "unit").agg(F.max_by(F.struct("kind", "part"), "n").alias("head"))
        return small.union(blocks.select(columns)).union(heads.select("sharers", F.lit(-1).cast("long"), "head.kind", "head.part"))
    rest = F.col("all") - F.col("most")
    outside, blocks = F.ceil(rest / BLOCK), F.ceil(rest / BLOCK) + F.ceil(F.col("most") / BLOCK)
    apart = F.col("part") != F.col("largest")
    own = large.withColumn("own", F.when(apart, block(rest)).otherwise(outside + block(F.col("most")))).withColumn("blocks", blocks)
    paired = own.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.when(apart, blocks).otherwise(outside) - 1))).filter("own != other")
    return small.union(paired.withColumn("unit", F.least("own", "other") * F.col("blocks") + F.greatest("own", "other")).select(columns))


def spanning_links(parts: np.ndarray, first: int, near: Near) -> tuple[list[int], list[int]]:
    """Links that bring together all parts which chains of near rows connect, one for each part that is reached.

    ``parts`` are those of the rows from ``first`` on; the result has rows too.
    """
    waiting, one, two = np.ones(len(parts), bool), [], []
    for start in range(len(parts)):
        if not waiting[start]:
            continue
        queue = np.flatnonzero(parts == parts[start]).tolist()
        waiting[queue] = False
        while queue:
            row = queue.pop()
            others = np.flatnonzero(waiting)
            if not len(others):
                return one, two
            found = others[near(first + row, first + others)]
            if len(found):
                reached, at = np.unique(parts[found], return_index=True)
                one += [first + row] * len(at)
                two += (first + found[at]).tolist()
                joined = others[np.isin(parts[others], reached)]
                waiting[joined] = False
                queue += joined.tolist()
    return one, two


def search(units: DataFrame, measure: Callable[[pa.Table], Near], order: str) -> DataFrame:
    """Links ``a``, ``b`` between kinds of different parts inside each unit.

    ``units`` has sharers, unit, kind, part and the columns that ``measure`` reads; ``order`` is
    the one by which a unit is sorted.
    """

    @frees_memory
    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["sharers", "unit"]):
            kinds, parts = table.column("kind").to_numpy(), table.column("part").to_numpy()
            near, one, two = measure(table), [], []
            for begin, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
                if end - begin == 2:  # most groups are pairs
                    if parts[begin] != parts[begin + 1] and near(begin, np.array([begin + 1]))[0]:
                        one.append(begin)
                        two.append(begin + 1)
                elif end - begin > 2:
                    found = spanning_links(parts[begin:end], begin, near)
                    one += found[0]
                    two += found[1]
            yield pa.RecordBatch.from_arrays([pa.array(kinds[np.array(x, int)]) for x in (one, two)], names=["a", "b"])

    keys = ["sharers", "unit"]
    return units.repartition(*keys).sortWithinPartitions(*keys, order).mapInArrow(linked, "a long, b long")


def connect(parts: DataFrame, links: DataFrame) -> DataFrame:
    """Join the parts of ``parts`` (kind, part) that ``links`` (a, b) connect; a part is named by its least kind."""
    ends = links.join(parts.toDF("a", "pa"), "a").join(parts.toDF("b", "pb"), "b").filter("pa != pb").select("pa", "pb")
    edges = stored(ends.union(ends.select("pb", "pa")).distinct())
    names = edges.select(F.col("pa").alias("old")).distinct().withColumn("new", F.col("old"))
    while True:
        names = stored(names)
        least = edges.join(names.toDF("pb", "new"), "pb").groupBy(F.col("pa").alias("old")).agg(F.min("new").alias("least"))
        lower = names.join(least, "old").select("old", F.least("new", "least").alias("new"), F.col("new").alias("was"))
        # a part also takes the name that its name has by now
        jumped = lower.join(names.toDF("new", "next"), "new").select("old", F.least("new", "next").alias("new"), "was")
        jumped = stored(jumped)
        names = jumped.select("old", "new")
        if jumped.filter("new != was").isEmpty():
            break
    renamed = parts.join(names, parts.part == names.old, "left")
    return stored(renamed.select("kind", F.coalesce("new", "part").alias("part")))


def connected_parts(members: DataFrame, items: DataFrame, measure: Callable[[pa.Table], Near], order: str = "kind") -> DataFrame:
    """``kind`` and ``part`` of all members: kinds that chains of near pairs connect inside the groups have one part.

    ``members`` has sharers, sharing and kind, ``items`` has kind and the columns
    that ``measure`` and ``order`` name.  Where kinds share many groups, an eighth
    of these already connects most, and groups that are one part by then are left out.
    """
    parts = stored(members.select("kind", F.col("kind").alias("part")).distinct())
    early = F.pmod("sharers", F.lit(8)) == 0
    inside = Window.partitionBy("sharers", "unit")
    for groups, first in ((members.filter(early), True), (members.filter(~early), True), (members.filter(F.col("sharing") > BLOCK), False)):
        if groups.isEmpty():
            continue
        units = dealt(groups.join(parts, "kind"), first).withColumn("open", F.min("part").over(inside) < F.max("part").over(inside))
        links = stored(search(units.filter("open").join(items, "kind"), measure, order))
        if not links.isEmpty():
            parts = connect(parts, links)
    return parts


def clusters(parts: DataFrame) -> DataFrame:
    """The parts of several kinds as groups: kind, sharers and sharing."""
    sizes = parts.groupBy("part").agg(F.count("*").alias("sharing")).filter("sharing > 1")
    return parts.join(sizes, "part").select(F.col("part").alias("sharers"), "sharing", "kind")


def similar_sets(threshold: int) -> Callable[[pa.Table], Near]:
    """Whether the sets in the column ``shingles`` have a Jaccard similarity of ``threshold`` hundredths or more."""

    def measure(table: pa.Table) -> Near:
        sets = table.column("shingles").combine_chunks()
        starts = sets.offsets.to_numpy().astype(np.int64)
        codes = np.unique(sets.values.to_numpy()[starts[0] : starts[-1]], return_inverse=True)[1]
        starts -= starts[0]
        sizes, marked = np.diff(starts), np.zeros(codes.max(initial=0) + 1, np.uint8)

        def near(row: int, others: np.ndarray) -> np.ndarray:
            own = codes[starts[row] : starts[row + 1]]
            marked[own] = 1
            low, high = others[0], others[-1] + 1
            shared = np.add.reduceat(marked[codes[starts[low] : starts[high]]], starts[low:high] - starts[low], dtype=np.int64)[others - low]
            marked[own] = 0
            return (100 + threshold) * shared >= threshold * (sizes[row] + sizes[others])

        return near

    return measure
