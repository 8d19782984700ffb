"""The tree of shared beginnings of conversations, with sums over every subtree."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcast.llm.common import join_spread
from weekcast.session import cut_lineage

#: Most turns under one top that a single piece of work adds up.
PIECE = 50_000


def _hash(*cols: str | Column) -> Column:
    """128 bits of hash."""
    return F.struct(F.xxhash64(*cols).alias("a"), F.xxhash64(F.lit(1), *cols).alias("b"))


def conversation_prefixes(turns: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """Each turn's prefix: conv, depth, size (turns of the conversation), node and parent (hashes of the prefix with
    and without the turn), first (the node of the first turn) and chars.

    A prefix is hashed as the exclusive or of its turns' hashes, each taken
    with its depth. So a conversation of any length is dealt over range
    partitions, and what lies before a partition is added from a table with
    one row for each partition that a conversation runs into.
    """
    said = [F.coalesce(c, F.lit("")) for c in (role, text)]
    rows = (
        turns.where(F.col(conv_id).isNotNull())
        .select(F.col(conv_id).alias("conv"), F.col(turn).alias("turn"), _hash(*said).alias("said"), F.length(said[1]).alias("chars"))
        .repartitionByRange("conv", "turn", "said")
        .withColumn("part", F.spark_partition_id())
    )
    rows = cut_lineage(rows)
    earlier = Window.partitionBy("conv").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy("conv")
    crossing = (
        rows.groupBy("conv", "part")
        .agg(F.count("*").alias("n"))
        .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .withColumn("size", F.sum("n").over(everything))
        .where(F.col("n") < F.col("size"))
        .drop("n")
    )
    crossing = cut_lineage(crossing)
    here = Window.partitionBy("conv", "part")
    upto = here.orderBy(F.asc_nulls_first("turn"), "said")
    placed = (
        rows.join(F.broadcast(crossing), ["conv", "part"], "left")
        .withColumn("depth", F.row_number().over(upto) + F.coalesce("before", F.lit(0)))
        .withColumn("size", F.coalesce("size", F.count("*").over(here)))
        .withColumn("own", _hash("depth", "said"))
    )
    whole = F.struct(F.bit_xor("own.a").alias("a"), F.bit_xor("own.b").alias("b"))
    carried = (
        placed.where("before is not null")
        .groupBy("conv", "part")
        .agg(whole.alias("sum"), F.min_by("own", "depth").alias("own"))
        .select(
            "conv",
            "part",
            F.struct(*[F.bit_xor(f"sum.{x}").over(earlier).alias(x) for x in "ab"]).alias("carry"),
            F.first("own").over(Window.partitionBy("conv").orderBy("part")).alias("first"),
        )
    )
    node = F.struct(
        *[F.bit_xor(f"own.{x}").over(upto).bitwiseXOR(F.coalesce(f"carry.{x}", F.lit(0).cast("long"))).alias(x) for x in "ab"]
    )
    return (
        placed.join(F.broadcast(cut_lineage(carried)), ["conv", "part"], "left")
        .withColumn("node", node)
        .withColumn("first", F.coalesce("first", F.first("own").over(upto)))
        .select(
            "conv",
            "depth",
            "size",
            "node",
            F.struct(*[F.col(f"node.{x}").bitwiseXOR(F.col(f"own.{x}")).alias(x) for x in "ab"]).alias("parent"),
            "first",
            "chars",
        )
    )


def split_components(nodes: DataFrame, prefixes: DataFrame, most: int) -> tuple[DataFrame, DataFrame | None]:
    """Part components of over `most` turns at their centroids: (nodes in small components, centroids that are settled).

    A component is a subtree less what was parted from it, named by its `top`.
    `weight` counts the turns at or under a node within the component. Nodes
    with at least half of the component's turns form a path from the top down
    to the centroid. The sum of what is at or under the centroid is added
    along that path, and each child of the centroid becomes the top of a
    component of its own, with at most half of the turns.
    """
    settled = None
    while True:
        tops = nodes.where("node = top").select("top", F.col("weight").alias("whole")).where(F.col("whole") > most)
        tops = cut_lineage(tops)
        if tops.isEmpty():
            return nodes, settled
        small = nodes.join(tops, "top", "left_anti")
        large = nodes.join(tops, "top").withColumn("on_path", 2 * F.col("weight") >= F.col("whole"))
        centre = large.where("on_path").groupBy("top").agg(F.max_by(F.struct("node", "depth", "weight"), "depth").alias("centre"))
        # A node lies on the path of every conversation that runs through it, so one of them tells what is above it.
        lower = F.col("depth") - F.col("centre.depth")
        above = prefixes.select("conv", F.col("depth").alias("_at"), F.col("node").alias("_above"))
        child = prefixes.select("conv", F.col("depth").alias("_next"), F.col("node").alias("_child"))
        marked = cut_lineage(
            large.join(centre, "top")
            .withColumn("_at", F.when(lower >= 0, F.col("centre.depth")))
            .withColumn("_next", F.when(lower > 0, F.col("centre.depth") + 1))
            .join(above, ["conv", "_at"], "left")
            .join(child, ["conv", "_next"], "left")
            .withColumn("under", F.coalesce(F.col("_above") == F.col("centre.node"), F.lit(False)))
        )
        sums = marked.where("under").groupBy("top").agg(F.sum("is_leaf").alias("_leaves"), F.sum("own_saved").alias("_saved"))
        parted = marked.join(sums, "top").select(
            *[c for c in nodes.columns if c not in ("top", "weight", "leaves", "saved")],
            (F.col("leaves") + F.when(F.col("on_path"), F.col("_leaves")).otherwise(0)).alias("leaves"),
            (F.col("saved") + F.when(F.col("on_path"), F.col("_saved")).otherwise(0)).alias("saved"),
            (F.col("weight") - F.when(F.col("on_path") & ~F.col("under"), F.col("centre.weight")).otherwise(0)).alias("weight"),
            F.when(F.col("under"), F.coalesce("_child", "node")).otherwise(F.col("top")).alias("top"),
            (F.col("node") == F.col("centre.node")).alias("is_centre"),
        )
        parted = cut_lineage(parted)
        found = parted.where("is_centre").drop("is_centre")
        settled = found if settled is None else settled.unionByName(found)
        nodes = cut_lineage(small.unionByName(parted.where("not is_centre").drop("is_centre")))


def add_up_component(top: int, children: list[list[int]], weight: list[int], own: list[tuple], total: list[list]) -> None:
    """Add to each node's `total` what lies at or under it in the component of `top`, by the same parting at centroids.

    weight is the number of turns at or under a node, and is used up.
    """
    parted = [False] * len(weight)
    tops = [top]
    while tops:
        top = tops.pop()
        path = [top]
        while True:
            heavy = [c for c in children[path[-1]] if not parted[c] and 2 * weight[c] >= weight[top]]
            if not heavy:
                break
            path.append(heavy[0])
        centre = path[-1]
        below = [c for c in children[centre] if not parted[c]]
        tops += below
        under = [centre, *below]
        for node in below:
            inner = [c for c in children[node] if not parted[c]]
            under += inner
            below += inner
        sums = [sum(x) for x in zip(*(own[node] for node in under))]
        for node in path:
            total[node] = [x + y for x, y in zip(total[node], sums)]
            weight[node] -= weight[centre] if node != centre else 0
        parted[centre] = True
        if centre != top:
            tops.append(top)


def _add_up(rows: pd.DataFrame) -> pd.DataFrame:
    keys = list(zip(rows["conv"], rows["depth"]))
    place = {key: i for i, key in enumerate(keys)}
    children: list[list[int]] = [[] for _ in keys]
    for i, (parent, depth, is_top) in enumerate(zip(rows["parent_conv"], rows["depth"], rows["is_top"])):
        if not is_top:
            children[place[parent, depth - 1]].append(i)
    weight, own = rows["weight"].tolist(), list(zip(rows["is_leaf"].tolist(), rows["own_saved"].tolist()))
    total = [list(x) for x in zip(rows["leaves"].tolist(), rows["saved"].tolist())]
    for top in rows["is_top"].to_numpy().nonzero()[0].tolist():
        add_up_component(top, children, weight, own, total)
    leaves, saved = zip(*total)
    return pd.DataFrame({"conv": rows["conv"], "depth": rows["depth"], "leaves": leaves, "saved": saved})


def id_digests(ids: DataFrame, key: str, number: str) -> DataFrame:
    """(key, ends_sha256): the SHA-256 of each key's numbers, ascending and joined by commas.

    The numbers are streamed in order, so a key with very many takes no more memory than others.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, state = None, None
        for batch in batches:
            done = []
            for a, b, text in zip(batch["a"], batch["b"], batch["number"]):
                if (a, b) != last:
                    if last:
                        done.append((*last, state.hexdigest()))
                    last, state = (a, b), hashlib.sha256(text.encode())
                else:
                    state.update(b"," + text.encode())
            yield pd.DataFrame(done, columns=["a", "b", "ends_sha256"])
        if last:
            yield pd.DataFrame([(*last, state.hexdigest())], columns=["a", "b", "ends_sha256"])

    ordered = ids.select(f"{key}.a", f"{key}.b", number).repartition("a", "b").sortWithinPartitions("a", "b", number)
    found = ordered.select("a", "b", F.col(number).cast("string").alias("number")).mapInPandas(digest, "a long, b long, ends_sha256 string")
    return found.select(F.struct("a", "b").alias(key), "ends_sha256")


def prefix_tree(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    piece: int = PIECE,
) -> DataFrame:
    """One row per distinct beginning of a conversation, that is, per node of the tree that all conversations form.

    conv_id (the smallest conversation that begins so), depth (turns), parent_conv_id
    (conv_id of the beginning with one turn less), n_convs, n_children,
    n_leaves (nodes without children in the subtree), saved_tokens (code points
    that needn't be processed again when shared beginnings are, summed over
    the subtree) and ends_sha256 (of the ids of the conversations that end here).

    Turns are ordered by `turn`, null first, repeated ones by a hash of role
    and text. A null role or text counts as empty; a row without a conversation
    is ignored. The root, depth 0, stands for all conversations, also those that only
    `conversations` lists because they have no turns. Without any conversation
    there are no rows. Other columns are ignored.

    Subtrees are summed by centroid decomposition. Components of more than
    `piece` turns are parted with joins, smaller ones within tasks, so neither
    a first turn that very many conversations share nor a very long
    conversation ends up in one task.
    """
    prefixes = cut_lineage(conversation_prefixes(turns, conv_id, turn, role, text))
    known = turns.select(F.col(conv_id).alias("conv")).where("conv is not null")
    if conversations is not None:
        known = known.union(conversations.select(conv_id).where(F.col(conv_id).isNotNull()))
    known = known.distinct()

    nodes = prefixes.groupBy("node").agg(
        F.min("conv").alias("conv"),
        F.first("depth").alias("depth"),
        F.first("parent").alias("parent"),
        F.first("first").alias("top"),
        F.count("*").alias("n_convs"),
        F.sum(F.col("size") - F.col("depth") + 1).alias("weight"),
        ((F.count("*") - 1) * F.first("chars")).alias("own_saved"),
    )
    nodes = cut_lineage(nodes)
    counts = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = cut_lineage(nodes.join(counts, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))))
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv").alias("parent_conv"), "n_children")
    families = join_spread(
        nodes.withColumnRenamed("n_children", "children"), parents, ["parent"], "n_children", spread=F.col("node.a")
    ).drop("n_children")
    start = families.withColumn("is_leaf", (F.col("children") == 0).cast("long")).withColumns({"leaves": F.lit(0), "saved": F.lit(0)})
    start = start.withColumns({c: F.col(c).cast("long") for c in ("leaves", "saved")})
    start = cut_lineage(start)

    small, settled = split_components(start, prefixes, piece)
    # First turns have no parent yet. A null would turn the ids of a task into floating-point numbers.
    work = small.withColumn("is_top", F.col("node") == F.col("top")).withColumn("parent_conv", F.coalesce("parent_conv", "conv"))
    weight = work.where("is_top").agg(F.sum("weight")).first()[0] or 0
    task = F.pmod(F.xxhash64("top"), F.lit(weight // piece + 1)).alias("task")
    sums = work.groupBy(task).applyInPandas(_add_up, "conv long, depth long, leaves long, saved long")
    if settled is not None:
        sums = sums.union(settled.select("conv", "depth", "leaves", "saved"))

    root = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    ends = prefixes.where("depth = size").select("node", "conv")
    turnless = known.join(prefixes.where("depth = 1").select("conv"), "conv", "left_anti").select(root.alias("node"), "conv")
    digests = id_digests(ends.union(turnless), "node", "conv")

    everything = start.agg(
        F.count(F.when(F.col("depth") == 1, 1)).alias("children"), F.sum("is_leaf").alias("leaves"), F.sum("own_saved").alias("saved")
    )
    top = (
        known.agg(F.min("conv").alias("conv"), F.count("*").alias("n_convs"))
        .where("n_convs > 0")
        .crossJoin(everything)
        .select(
            root.alias("node"),
            "conv",
            F.lit(0).alias("depth"),
            F.lit(None).cast("long").alias("parent_conv"),
            "n_convs",
            "children",
            F.greatest(F.coalesce("leaves", F.lit(0)), F.lit(1)).alias("leaves"),
            F.coalesce("saved", F.lit(0)).alias("saved"),
        )
    )
    smallest = F.broadcast(top.select(F.col("conv").alias("_smallest")))
    described = start.drop("leaves", "saved").join(sums, ["conv", "depth"]).crossJoin(smallest)
    tree = described.withColumn("parent_conv", F.when(F.col("depth") == 1, F.col("_smallest")).otherwise(F.col("parent_conv")))
    tree = tree.select(*top.columns).union(top)
    nobody = F.lit(hashlib.sha256().hexdigest())
    return tree.join(digests, "node", "left").select(
        F.col("conv").alias("conv_id"),
        F.col("depth").cast("long").alias("depth"),
        F.col("parent_conv").alias("parent_conv_id"),
        "n_convs",
        F.col("children").cast("long").alias("n_children"),
        F.col("leaves").cast("long").alias("n_leaves"),
        F.col("saved").cast("long").alias("saved_tokens"),
        F.coalesce("ends_sha256", nobody).alias("ends_sha256"),
    )
