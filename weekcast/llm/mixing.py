"""Mixing sources to target weights: budgets flow down a tree of domains, languages and sources."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcast.llm.common import broadcast_if_small
from weekcast.session import cut_lineage

#: Stands for a missing level value in node paths.
MISSING = "(none)"

#: Parts that a leaf's shuffled documents are counted in to find where its budget ends.
CUT_PARTS_BITS = 12


def _paths(levels: Sequence[str]) -> list[Column]:
    """One column per level: the node's path from the root, its parts joined by '/'."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit(MISSING)) for c in levels]
    return [F.concat_ws("/", *parts[: i + 1]).alias(f"_node{i}") for i in range(len(levels))]


def share_budget(nodes: DataFrame, parent: str, node: str) -> DataFrame:
    """Divide each parent's `budget` among its nodes by `weight`, none getting more than its `capacity`.

    What a node cannot take goes to its siblings, again by weight. With the
    nodes in order of capacity per weight, the full ones come first, and one
    running sum finds the level at which the others share the rest.
    """
    siblings = Window.partitionBy(parent)
    order = siblings.orderBy("_fill", node)
    before = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (
        nodes.withColumn("_fill", F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")).otherwise(float("inf")))
        .withColumn("_level", F.try_divide(F.col("budget") - before, rest))
        .withColumn("_open", F.when(F.col("_fill") > F.col("_level"), F.struct("_fill", F.col(node), "_level")))
        .withColumn("_share", F.min("_open").over(siblings)["_level"] * F.col("weight"))
        .withColumn("budget", F.when(F.col("weight") > 0, F.least("capacity", F.coalesce("_share", "capacity"))).otherwise(0.0))
        .drop("_fill", "_level", "_open", "_share")
    )


def leaf_budgets(
    leaves: DataFrame, depth: int, weights: Mapping[str, float], budget_share: float, max_epochs: float
) -> DataFrame:
    """Token budgets of the leaves (rows with the paths _node0, _node1, ... and `tokens`), from the root down.

    A node's capacity is what its leaves hold over max_epochs passes. As each
    parent first learns how much its subtree can take, a shortage is made up
    by siblings, and only what a whole family lacks reaches its ancestors.
    """
    table = F.create_map(*[F.lit(x) for kv in ({"": 1.0} | dict(weights)).items() for x in kv])
    leaves = leaves.withColumn("capacity", F.col("tokens") * float(max_epochs))
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    leaves = leaves.withColumn("budget", F.lit(float(min(budget_share, max_epochs) * total)))
    parent = F.lit("")
    for i in range(depth):
        node = f"_node{i}"
        nodes = (
            leaves.groupBy(parent.alias("_parent"), node)
            .agg(F.sum("capacity").alias("capacity"), F.first("budget").alias("budget"))
            .withColumn("weight", F.coalesce(F.try_element_at(table, F.col(node)), F.lit(1.0)))
        )
        shared = share_budget(nodes, "_parent", node).select(node, "budget")
        leaves = leaves.drop("budget").join(shared, node)
        parent = F.col(node)
    return leaves.withColumnRenamed(f"_node{depth - 1}", "_leaf").select("_leaf", "tokens", "budget")


def mix_sources(
    docs: DataFrame,
    levels: Sequence[str],
    weights: Mapping[str, float],
    budget_share: float = 0.5,
    max_epochs: float = 2.0,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """The documents of the mix, with `epochs`: how often each is to be seen in training.

    levels name the columns of the tree from the root down. weights give a
    node's share among its siblings by path ('web', 'web/en', 'web/en/src3');
    a node that is not listed weighs 1. The mix holds budget_share of all
    tokens (white-space separated words), or less where max_epochs passes
    over everything do not reach that far.

    Each leaf is read in seeded epochs, each in an order of its own, and takes
    the whole epochs that fit plus a prefix of the next one; no document is
    cut, so a leaf stays within its budget by less than one document. A null
    level value is a node of its own. Documents without words take no tokens
    and count as part of the prefix up to where it ends. Rows repeated with
    one id are taken or left together.

    The prefix is found from token sums of 4,096 parts per leaf and the
    documents of a single part, so no leaf is ever sorted or collected whole.
    """
    leaf = _paths(levels)[-1].alias("_leaf")
    words = F.coalesce(F.regexp_count(F.col(text), F.lit(r"\S+")), F.lit(0))
    counted = cut_lineage(docs.select(F.col(doc_id).alias("_id"), *_paths(levels), leaf, words.cast("long").alias("tokens")))
    leaves = counted.groupBy(*[f"_node{i}" for i in range(len(levels))]).agg(F.sum("tokens").alias("tokens"))
    full = F.floor(F.try_divide("budget", "tokens") + 1e-9)
    plan = broadcast_if_small(
        leaf_budgets(leaves, len(levels), weights, budget_share, max_epochs).select(
            "_leaf",
            F.coalesce(full, F.lit(0)).alias("_full"),
            # Rounding may put a budget of whole epochs a trace below them.
            F.greatest(F.col("budget") - F.coalesce(full, F.lit(0)) * F.col("tokens"), F.lit(0.0)).alias("_left"),
        )
    )

    def place(id_col: Column) -> Column:
        """Where a document stands in the epoch that is only begun."""
        return F.xxhash64(F.lit(seed), F.col("_full"), id_col)

    placed = counted.join(plan, "_leaf").withColumn("_place", place(F.col("_id")))
    placed = placed.withColumn("_part", F.shiftright("_place", 64 - CUT_PARTS_BITS))
    parts = placed.groupBy("_leaf", "_part").agg(F.sum("tokens").alias("_sum"), F.first("_left").alias("_left"))
    upto = Window.partitionBy("_leaf").orderBy("_part")
    last = (
        parts.withColumn("_before", F.sum("_sum").over(upto) - F.col("_sum"))
        .where(F.col("_before") <= F.col("_left"))
        .groupBy("_leaf")
        .agg(F.max_by(F.struct("_part", "_before"), "_part").alias("_last"))
        .select("_leaf", "_last._part", "_last._before")
    )
    within = Window.partitionBy("_leaf").orderBy("_place")
    cuts = (
        placed.join(broadcast_if_small(last), ["_leaf", "_part"])
        .withColumn("_end", F.col("_before") + F.sum("tokens").over(within))
        .groupBy("_leaf")
        .agg(F.max(F.when(F.col("_end") <= F.col("_left"), F.col("_place"))).alias("_cut"), F.min("_part").alias("_part"))
    )
    # With no document of the last part inside the budget, the prefix ends where that part begins.
    begins = F.expr(f"shiftleft(_part, {64 - CUT_PARTS_BITS})") - F.when(F.col("_part") > -(1 << (CUT_PARTS_BITS - 1)), 1).otherwise(0)
    cuts = broadcast_if_small(plan.join(cuts.withColumn("_cut", F.coalesce("_cut", begins)), "_leaf", "left").select("_leaf", "_full", "_cut"))
    epochs = F.col("_full") + F.when(place(F.col(doc_id)) <= F.col("_cut"), 1).otherwise(0)
    return (
        docs.withColumn("_leaf", leaf)
        .join(cuts, "_leaf")
        .withColumn("epochs", epochs.cast("int"))
        .where("epochs > 0")
        .drop("_leaf", "_full", "_cut")
    )
