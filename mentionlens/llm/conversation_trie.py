"""Which conversations begin alike: a trie of their turns, built from bursting containers.

A container holds the distinct turn sequences below one node of the trie.  One
with too many is burst: its shared turns become nodes, and the next turn deals
the rest out to new containers, which other tasks hold.  Containers that are
small enough are sorted, and one sweep over each makes its nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentionlens.llm.similar_groups import stored, whole_groups

#: Distinct sequences in a container, from which on it bursts.
CONTAINER = 4096

#: Conversation ids that are joined to one string at once are those that agree but for so many of their last bits.
ID_BITS = 10

TURNS = "array<struct<turn: binary, points: long>>"
NODE = "node_id binary, parent_id binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_points long"


class Trie(NamedTuple):
    """``nodes``: one row per distinct beginning.  ``ends``: the node at which each conversation ends (conv_id, node_id)."""

    nodes: DataFrame
    ends: DataFrame


def child_id(node: Column, turn: Column) -> Column:
    """The id of the node that ``turn`` leads to."""
    return F.unhex(F.md5(F.concat(node, turn)))


def path_ids(node: Column, turns: Column) -> Column:
    """The ids of ``node`` and of all nodes that ``turns`` lead to, one after the other."""
    return F.aggregate(turns, F.array(node), lambda ids, t: F.concat(ids, F.array(child_id(F.element_at(ids, -1), t["turn"]))))


def turn_sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id`` and ``rest``, all turns of the conversation in order, each as a hash of role and text and its length."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text)))
    rows = turns.select("conv_id", F.struct("turn", turn.alias("id"), F.char_length(text).cast("long").alias("points")).alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["t"].dataType).alias("t")))
    gathered = rows.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))  # nulls are not collected
    return gathered.select("conv_id", F.transform("t", lambda t: F.struct(t["id"].alias("turn"), t["points"].alias("points"))).alias("rest"))


def swept(containers: DataFrame) -> DataFrame:
    """The nodes of small containers; ``heads`` is set for the top node of each and names the burst nodes above it.

    ``containers`` has node_id, parent_id, depth, parent_conv_id, points (of the
    node's own turn), heads, and for each distinct sequence conv_id, n_convs and rest.
    """

    def sweep(rows: list[dict]) -> Iterator[tuple]:
        top = rows[0]
        rows.sort(key=lambda r: [(t["turn"], t["points"]) for t in r["rest"]])

        # an open node: id, parent's place, depth, smallest conversation, n_convs, children, leaves, saved points, points of its turn
        nodes = [[top["node_id"], None, top["depth"], top["conv_id"], 0, 0, 0, 0, top["points"]]]
        path, before = [0], []  # places of the open nodes, and the turns that lead to them
        for row in rows:
            turns = [t["turn"] for t in row["rest"]]
            same = 0
            while same < min(len(turns), len(before)) and turns[same] == before[same]:
                same += 1
            del path[same + 1 :]
            for t in row["rest"][same:]:
                parent = nodes[path[-1]]
                parent[5] += 1
                path.append(len(nodes))
                nodes.append([hashlib.md5(parent[0] + t["turn"]).digest(), path[-2], parent[2] + 1, row["conv_id"], 0, 0, 0, 0, t["points"]])
            for place in path:
                nodes[place][3] = min(nodes[place][3], row["conv_id"])
                nodes[place][4] += row["n_convs"]
            before = turns
        for node in reversed(nodes):  # children come after their parents
            node[6] += not node[5]
            node[7] += (node[4] - 1) * node[8]
            if node[1] is not None:
                nodes[node[1]][6] += node[6]
                nodes[node[1]][7] += node[7]
        yield (top["node_id"], top["parent_id"], *nodes[0][2:4], top["parent_conv_id"], *nodes[0][4:8], top["heads"])
        for node in nodes[1:]:
            parent = nodes[node[1]]
            yield (node[0], parent[0], *node[2:4], parent[3], *node[4:8], None)

    schema = f"{NODE}, heads array<binary>"
    names = [field.split()[0] for field in schema.split(", ")]
    types = [pa.binary()] * 2 + [pa.int64()] * 7 + [pa.list_(pa.binary())]

    def sweep_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["node_id"]):
            for begin, end in zip(starts[:-1], starts[1:]):
                columns = zip(*sweep(table.slice(begin, end - begin).to_pylist()))
                yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)], names=names)

    return containers.repartition("node_id").sortWithinPartitions("node_id").mapInArrow(sweep_all, schema)


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of all conversations in ``turns`` (conv_id long, turn, role, text).

    Turns stand in the order of ``turn``, null first; ties go by a hash of role
    and text.  Null role and text are empty.  ``conversations`` (conv_id) may name
    conversations without a turn; these end at the root.  Rows without a conv_id
    are left out, and so are further columns.  Without any conversation the trie
    is empty.

    A node's conv_id is the smallest of the ``n_convs`` conversations that begin
    like it; n_leaves counts the childless nodes of its subtree, and saved_points
    the code points that need not be repeated there if each node is kept once.
    One conversation's turns are hashed and then held in one row, 24 bytes each.
    """
    root = F.unhex(F.md5(F.lit("")))
    sequences = stored(turn_sequences(turns, conversations).withColumn("end", F.element_at(path_ids(root, F.col("rest")), -1)))
    distinct = sequences.groupBy("end").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("rest").alias("rest"))
    no_id = F.lit(None).cast("binary")
    waiting = stored(
        distinct.select(
            root.alias("node_id"), no_id.alias("parent_id"), F.lit(0).cast("long").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"),
            F.lit(0).cast("long").alias("points"), F.array().cast("array<binary>").alias("heads"), "conv_id", "n_convs", "rest",
        )
    )
    small, burst = [], []
    while True:
        sizes = waiting.groupBy("node_id").agg(
            F.count("*").alias("size"), F.min("conv_id").alias("least"), F.sum("n_convs").alias("all"), F.min("rest").alias("low"), F.max("rest").alias("high")
        )
        large = sizes.filter(F.col("size") > CONTAINER)
        # what the first and the last sequence share, all between them share
        differ = F.array_position(F.zip_with("low", "high", lambda a, b: a.eqNullSafe(b)), False)
        shared = large.select("node_id", "least", "all", F.slice("low", 1, F.when(differ > 0, differ - 1).otherwise(F.size("low")).cast("int")).alias("shared"))
        shared = stored(shared.withColumn("path", path_ids(F.col("node_id"), F.col("shared"))))
        if shared.isEmpty():
            small.append(waiting)
            break
        small.append(waiting.join(shared, "node_id", "left_anti"))
        apart = waiting.join(shared, "node_id")
        tops = apart.groupBy("node_id").agg(*(F.first(c).alias(c) for c in ("parent_id", "depth", "parent_conv_id", "points", "heads")))
        burst.append(tops.join(shared, "node_id"))
        head, skipped = F.element_at("path", -1), F.size("shared")
        following = F.element_at("rest", skipped + 1)
        waiting = stored(
            apart.filter(F.size("rest") > skipped).select(
                child_id(head, following["turn"]).alias("node_id"), head.alias("parent_id"), (F.col("depth") + skipped + 1).alias("depth"),
                F.col("least").alias("parent_conv_id"), following["points"].alias("points"), F.concat("heads", F.array(head)).alias("heads"),
                "conv_id", "n_convs", F.slice("rest", skipped + 2, F.size("rest")).alias("rest"),
            )
        )
    containers = small[0]
    for more in small[1:]:
        containers = containers.unionByName(more)
    nodes = stored(swept(containers))
    for more in burst_nodes(nodes, burst):
        nodes = nodes.unionByName(more)
    return Trie(nodes.drop("heads"), sequences.select("conv_id", F.col("end").alias("node_id")))


def burst_nodes(nodes: DataFrame, burst: list[DataFrame]) -> Iterator[DataFrame]:
    """The nodes above the containers, level by level; they sum up what the containers and burst nodes below them hold."""
    if not burst:
        return
    tops = burst[0]
    for more in burst[1:]:
        tops = tops.unionByName(more)
    tops = stored(tops)
    saved = (F.col("all") - 1) * (F.col("points") + F.aggregate("shared", F.lit(0).cast("long"), lambda total, t: total + t["points"]))
    below = nodes.filter("heads IS NOT NULL").select("heads", "n_leaves", "saved_points")
    below = below.unionByName(tops.select("heads", F.lit(0).cast("long").alias("n_leaves"), saved.alias("saved_points")))
    totals = below.select(F.explode("heads").alias("head"), "n_leaves", "saved_points").groupBy("head").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_points").alias("below"))
    children = nodes.filter("heads IS NOT NULL").select("parent_id").unionByName(tops.select("parent_id")).groupBy(F.col("parent_id").alias("head")).agg(F.count("*").alias("apart"))
    whole = tops.withColumn("head", F.element_at("path", -1)).join(totals, "head").join(children, "head")
    # the container's own node, then those of the turns that all its sequences share
    lengths = F.concat(F.array("points"), F.transform("shared", lambda t: t["points"]))
    each = whole.select("*", lengths.alias("lengths"), F.posexplode("path").alias("k", "id"))
    last = F.col("k") == F.size("shared")
    rest = F.aggregate(F.slice("lengths", F.col("k") + 1, F.size("lengths")), F.lit(0).cast("long"), lambda total, p: total + p)
    yield each.select(
        F.col("id").alias("node_id"),
        F.when(F.col("k") == 0, F.col("parent_id")).otherwise(F.get("path", F.col("k") - 1)).alias("parent_id"),
        (F.col("depth") + F.col("k")).alias("depth"),
        F.col("least").alias("conv_id"),
        F.when(F.col("k") == 0, F.col("parent_conv_id")).otherwise(F.col("least")).alias("parent_conv_id"),
        F.col("all").alias("n_convs"),
        F.when(last, F.col("apart")).otherwise(1).alias("n_children"),
        "n_leaves",
        (F.col("below") + (F.col("all") - 1) * rest).alias("saved_points"),
        F.lit(None).cast("array<binary>").alias("heads"),
    )


def id_digests(ends: DataFrame) -> DataFrame:
    """For each node at which conversations end, the SHA-256 of their ids, ascending and joined by commas.

    Ids are joined in stretches first; a task then reads a node's stretches one after the other.
    """
    stretch = F.shiftright("conv_id", ID_BITS)
    joined = ends.groupBy("node_id", stretch.alias("stretch")).agg(F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state, done = None, None, []
        for batch in batches:
            for own, ids in zip(batch.column("node_id").to_pylist(), batch.column("ids").to_pylist()):
                if own != node:
                    if node is not None:
                        done.append((node, state.hexdigest()))
                    node, state = own, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], names=["node_id", "ends_sha256"])
            done = []
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([state.hexdigest()])], names=["node_id", "ends_sha256"])

    return joined.repartition("node_id").sortWithinPartitions("node_id", "stretch").mapInArrow(digest, "node_id binary, ends_sha256 string")


def describe_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie, with a digest of the conversations that end there."""
    trie = build_trie(turns, conversations)
    named = trie.nodes.join(id_digests(trie.ends), "node_id", "left")
    return named.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_points").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
