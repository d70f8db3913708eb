"""Parent-link hierarchies: chain depth and top, cycles, and ancestor closure.

A hierarchy is a table of ``(node, parent)`` rows with at most one parent per
node, such as employees and their managers or departments and their parent
departments.  The algorithms are iterative joins (pointer jumping), so the
number of rounds grows with the logarithm of the chain length and every round
is an ordinary distributed join.  Each round's state is checkpointed to the
cluster's checkpoint folder, which cuts the lineage and lets a lost executor
recompute from the last round only.

Joins are keyed on the ancestor column, which is skewed in real hierarchies
(everybody ends below the same few executives).  The right side has one row
per key, so adaptive execution can split a hot ancestor's rows over tasks.
Each round's termination check is one aggregate over the checkpointed round.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _cut(df: DataFrame) -> DataFrame:
    """Materialise a round's state in the checkpoint folder and drop its lineage."""
    return df.checkpoint(eager=True)


def resolve_chains(links: DataFrame, node: str = "node", parent: str = "parent") -> DataFrame:
    """Depth and top of every node's chain of parents.

    ``links`` holds one row per node; ``parent`` is NULL for a top node and
    otherwise names a node of the same table.  The result has ``node``,
    ``depth`` (0 for a top node), ``top`` and ``in_cycle``; nodes on a cycle
    or leading into one get ``in_cycle = true`` and NULL depth and top.

    Pointer jumping: an unresolved node keeps ``(anc, dist)``, the ancestor
    ``dist`` links up.  Each round looks up the ancestor's state; a resolved
    ancestor resolves the node, otherwise the node jumps to the ancestor's
    ancestor (doubling ``dist``).  After round k every node of depth below
    2^k is resolved, and a round that resolves nothing proves that the rest
    can never reach a top node.
    """
    base = links.select(F.col(node).alias("node"), F.col(parent).alias("parent"))
    done = base.where(F.col("parent").isNull()).select("node", F.lit(0).alias("depth"), F.col("node").alias("top"))
    active = base.where(F.col("parent").isNotNull()).select("node", F.col("parent").alias("anc"), F.lit(1).alias("dist"))
    done, active = _cut(done), _cut(active)
    active_rows = active.count()
    while active_rows:
        state = done.select(
            "node", F.lit(None).cast(base.schema["node"].dataType).alias("s_anc"), F.lit(None).cast("int").alias("s_dist"),
            "depth", "top", F.lit(True).alias("s_done"),
        ).unionByName(
            active.select(
                "node", F.col("anc").alias("s_anc"), F.col("dist").alias("s_dist"),
                F.lit(None).cast("int").alias("depth"), F.lit(None).cast(base.schema["node"].dataType).alias("top"),
                F.lit(False).alias("s_done"),
            )
        ).withColumnRenamed("node", "s_node")
        j = _cut(active.join(state, active["anc"] == state["s_node"]))
        counts = j.agg(F.count(F.when(F.col("s_done"), 1)).alias("newly"), F.count(F.when(~F.col("s_done"), 1)).alias("left")).first()
        newly = j.where("s_done").select("node", (F.col("dist") + F.col("depth")).cast("int").alias("depth"), "top")
        active = j.where(~F.col("s_done")).select(
            "node", F.col("s_anc").alias("anc"), (F.col("dist") + F.col("s_dist")).cast("int").alias("dist")
        )
        done = done.unionByName(newly)
        active_rows = int(counts["left"])
        if int(counts["newly"]) == 0:
            break
    resolved = done.select("node", "depth", "top", F.lit(False).alias("in_cycle"))
    stuck = active.select(
        "node", F.lit(None).cast("int").alias("depth"), F.lit(None).cast(base.schema["node"].dataType).alias("top"),
        F.lit(True).alias("in_cycle"),
    )
    return resolved.unionByName(stuck).withColumnRenamed("node", node)


def find_cycles(links: DataFrame, node: str = "node", parent: str = "parent") -> DataFrame:
    """Nodes lying on a cycle, with ``cycle_id`` (least node on it) and ``cycle_length``.

    First the nodes that can reach a top node are removed (:func:`resolve_chains`);
    every remaining node has a parent among the remaining ones.  On that
    functional graph, R rounds of pointer doubling give each node
    ``f^(2^R)(v)`` and the least node on its first ``2^R`` steps.  With
    ``2^R`` at least the number of remaining nodes, ``f^(2^R)`` maps onto the
    cycles exactly, so the cycle nodes are its image and the least node seen
    from a cycle node is the least node of its cycle.
    """
    chains = resolve_chains(links, node, parent)
    stuck = chains.where("in_cycle").select(F.col(node).alias("node"))
    base = links.select(F.col(node).alias("node"), F.col(parent).alias("parent"))
    g = _cut(base.join(stuck, "node", "left_semi").select("node", F.col("parent").alias("anc"), F.col("node").alias("mn")))
    n = g.count()
    if n == 0:
        return g.where(F.lit(False)).select(F.col("node").alias(node), F.col("mn").alias("cycle_id"), F.lit(0).alias("cycle_length"))
    rounds = max(1, math.ceil(math.log2(n)) + 1)
    for _ in range(rounds):
        r = g.select(F.col("node").alias("r_node"), F.col("anc").alias("r_anc"), F.col("mn").alias("r_mn"))
        g = _cut(
            g.join(r, g["anc"] == r["r_node"]).select(
                "node", F.col("r_anc").alias("anc"), F.least("mn", "r_mn").alias("mn")
            )
        )
    on_cycle = g.select(F.col("anc").alias("node")).distinct()
    members = g.join(on_cycle, "node", "left_semi").select("node", F.col("mn").alias("cycle_id"))
    sizes = members.groupBy("cycle_id").agg(F.count(F.lit(1)).cast("int").alias("cycle_length"))
    return members.join(sizes, "cycle_id").select(F.col("node").alias(node), "cycle_id", "cycle_length")


def ancestor_pairs(links: DataFrame, node: str = "node", parent: str = "parent") -> DataFrame:
    """Closure of a hierarchy of any depth: ``(ancestor, node, distance)``, self at distance 0.

    One join per level; suited to shallow hierarchies such as departments.  A
    cycle has no closure and raises ``ValueError``.
    """
    base = _cut(links.select(F.col(node).alias("node"), F.col(parent).alias("parent")))
    nodes = base.count()
    pairs = base.select(F.col("node").alias("ancestor"), "node", F.lit(0).alias("distance"))
    edges = base.where(F.col("parent").isNotNull())
    frontier = edges.select(F.col("parent").alias("ancestor"), "node", F.lit(1).alias("distance"))
    edges = edges.select(F.col("node").alias("e_node"), F.col("parent").alias("e_parent"))
    level = 0
    while not (frontier := _cut(frontier)).isEmpty():
        level += 1
        if level >= nodes:
            raise ValueError("the hierarchy has a cycle")
        pairs = pairs.unionByName(frontier)
        frontier = frontier.join(edges, frontier["ancestor"] == edges["e_node"]).select(
            F.col("e_parent").alias("ancestor"), "node", (F.col("distance") + 1).alias("distance")
        )
    return pairs
