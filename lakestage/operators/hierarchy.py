"""Parent-link trees (statement item hierarchies).

Items are ``(group, node, parent)`` rows; a null parent marks a root and links
never cross groups. ``ancestor_closure`` resolves every node's chain of
ancestors by pointer doubling: each node keeps the chain of nodes it has
covered and the next node ``t`` after it. In a round every open node looks
up ``t``'s own state and appends ``t``'s chain, so covered lengths double and
the number of rounds grows with the logarithm of the deepest chain, not with
its depth. A chain ends at a root (``ok``), at a parent missing from its
group (``orphan``), or in a cycle (``cycle``): when the appended chain shares
a node with its own, or when ``t`` itself leads into one; the chain then
holds every node reachable from the start. Each round is one join of the
open nodes with the current states (left to adaptive execution, since the
states carry whole chains); each round's state is checkpointed to the
shared checkpoint folder, because it reads the previous state twice and its
plan would otherwise double with every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestage.operators.sizing import is_small
from lakestage.session import shared_root

def _nodes(items: DataFrame, group: str, node: str, parent: str) -> DataFrame:
    # One link per node; if a node were listed twice its greatest parent is used.
    return items.groupBy(F.col(group).alias("g"), F.col(node).alias("n")).agg(F.max(parent).alias("p"))


def ancestor_closure(items: DataFrame, group: str = "versn", node: str = "ergsl", parent: str = "parent"):
    """Resolve every node's chain of ancestors.

    Returns ``(pairs, ends)``:

    * ``pairs``: ``g, n, a, dist`` -- node ``n`` reaches ``a`` (itself at
      distance 0); for chains that reach a root ``dist`` is the number of
      links followed. Each reachable node appears once.
    * ``ends``: one row per node, ``g, n, status, root, depth, chain`` with
      status ``ok`` (root reached; ``root`` and ``depth`` set), ``orphan`` or
      ``cycle``; ``chain`` lists the nodes passed from ``n`` upwards (for a
      cycle, every node reachable from ``n``).
    """
    spark = items.sparkSession
    shared_root(spark)  # checkpoints below need the shared checkpoint folder
    nodes = _nodes(items, group, node, parent).cache()
    small = is_small(nodes)
    present = nodes.select("g", F.col("n").alias("p"), F.lit(True).alias("found"))
    state = nodes.join(F.broadcast(present) if small else present, ["g", "p"], "left").select(
        "g", "n", F.array(F.col("n")).alias("chain"),
        F.when(F.col("found"), F.col("p")).alias("t"),
        F.when(F.col("p").isNull(), F.lit("ok")).when(F.col("found").isNull(), F.lit("orphan")).alias("status"),
    ).cache()
    cached = [nodes, state]
    while not state.where(F.col("status").isNull()).isEmpty():
        ahead = state.select("g", F.col("n").alias("t"), F.col("chain").alias("chain_t"),
                             F.col("t").alias("t_next"), F.col("status").alias("status_t"))
        # The states carry whole chains, so their size is not bounded by the node count; adaptive
        # execution broadcasts them only when the shuffled size it measures is small.
        stepped = state.where(F.col("status").isNull()).join(ahead, ["g", "t"])
        revisit = F.arrays_overlap(F.col("chain"), F.col("chain_t"))
        advanced = stepped.select(
            "g", "n",
            F.when(revisit, F.array_union("chain", "chain_t")).otherwise(F.concat("chain", "chain_t")).alias("chain"),
            F.when(revisit, F.lit(None)).otherwise(F.col("t_next")).alias("t"),
            F.when(revisit, F.lit("cycle")).otherwise(F.col("status_t")).alias("status"),
        )
        # Every round reads the previous state twice (open nodes and their targets), so the plan
        # would double each round; a reliable checkpoint per round keeps it flat. Persisting first
        # lets the checkpoint write reuse the computed rows.
        state = state.where(F.col("status").isNotNull()).unionByName(advanced).persist()
        cached.append(state)
        state = state.checkpoint()
    ends = state.select(
        "g", "n", "status",
        F.when(F.col("status") == "ok", F.element_at("chain", -1)).alias("root"),
        F.when(F.col("status") == "ok", F.size("chain") - 1).alias("depth"),
        "chain",
    ).persist()
    # The result is one row per node; checkpointed so later steps do not depend on the rounds.
    checkpointed = ends.checkpoint()
    ends.unpersist()
    for df in cached:
        df.unpersist()
    pairs = checkpointed.select("g", "n", F.posexplode("chain").alias("dist", "a"))
    return pairs, checkpointed
