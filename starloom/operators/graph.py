"""Iterative graph steps as DataFrame joins.

Both helpers loop on the driver over whole DataFrames (one join and one
aggregate per round, never per row) and cut lineage every round with a
table in the session's shared checkpoint folder, so the plan
stays small and a lost executor recomputes one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.sources.storage import materialize


def group_components(members: DataFrame, node: str, group: str) -> DataFrame:
    """Connected components of nodes that share a group.

    ``members`` has one row per (node, group) membership; two nodes are
    linked when they share any group, transitively.  Returns
    ``(node, component)`` for every node, ``component`` being the
    smallest node of its component.  Each round passes the smallest label
    through groups, and then each node takes the label of its label, which
    halves the length of chains; rounds end when no label changes.  A group
    is never expanded into all its pairs.
    """
    pairs = members.select(F.col(node).alias("_n"), F.col(group).alias("_g")).distinct()
    pairs = materialize(pairs, "memberships")
    labels = pairs.select("_n", F.col("_n").alias("_l")).distinct()
    while True:
        via_group = pairs.join(labels, "_n").groupBy("_g").agg(F.min("_l").alias("_gl"))
        proposed = pairs.join(via_group, "_g").groupBy("_n").agg(F.min("_gl").alias("_p"))
        lower = labels.join(proposed, "_n", "left").select("_n", F.col("_l").alias("_old"), F.least("_l", "_p").alias("_l"))
        of_label = lower.select(F.col("_n").alias("_l"), F.col("_l").alias("_next"))
        nxt = materialize(
            lower.join(of_label, "_l", "left").select(
                "_n", F.least("_l", "_next").alias("_l"), (F.least("_l", "_next") < F.col("_old")).alias("_changed")
            ),
            "labels",
        )
        changed = nxt.where(F.col("_changed")).limit(1).count()
        labels = nxt.select("_n", "_l")
        if changed == 0:
            break
    return labels.select(F.col("_n").alias(node), F.col("_l").alias("component"))


def walk_up(parents: DataFrame, node: str, parent: str) -> DataFrame:
    """Every (node, ancestor, depth) reached by following ``parent`` links.

    ``parents`` has one row per node with a non-NULL parent.  The walk
    from a node stops at an ancestor with no row of its own (which still
    appears, as the last step) and never visits a node twice, so a cycle
    ends when it comes back to a visited node.
    """
    links = parents.select(F.col(node).alias("_n"), F.col(parent).alias("_p")).where(F.col("_p").isNotNull())
    first = links.where(F.col("_n") != F.col("_p")).select(
        F.col("_n").alias("_start"),
        F.col("_p").alias("_at"),
        F.lit(1).alias("_depth"),
        F.array(F.col("_n")).alias("_seen"),
    )
    frontier = materialize(first, "walk")
    steps = [frontier.select("_start", "_at", "_depth")]
    while True:
        onward = (
            frontier.join(links, F.col("_at") == F.col("_n"))
            .select(
                "_start",
                F.col("_p").alias("_next"),
                (F.col("_depth") + 1).alias("_depth"),
                F.array_union(F.col("_seen"), F.array(F.col("_at"))).alias("_seen"),
            )
            .where(~F.array_contains(F.col("_seen"), F.col("_next")))
            .select("_start", F.col("_next").alias("_at"), "_depth", "_seen")
        )
        frontier = materialize(onward, "walk")
        if frontier.isEmpty():
            break
        steps.append(frontier.select("_start", "_at", "_depth"))
    out = steps[0]
    for s in steps[1:]:
        out = out.unionByName(s)
    return out.select(F.col("_start").alias(node), F.col("_at").alias("ancestor"), F.col("_depth").cast("int").alias("depth"))
