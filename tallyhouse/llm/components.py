"""Connected components of a link table, without gathering links anywhere.

Every round hooks each node to the neighbour (or itself) with the smallest hash, then
contracts the links to the hooked nodes. Hashes make the order independent of the ids,
so chains of ascending ids shrink by a constant share per round like any other graph.
Each round's table is written to the shared folder, so a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``links(a, b)`` of long ids to ``(node, root)``; one row per linked node.

    ``root`` is one node of the component, the same for all its members, but not always
    the smallest. Self-links and NULL ends are ignored, repeated links count once.
    """
    real = (F.col("a") != F.col("b"))
    edges = stored(links.select("a", "b").where(real).distinct(), "links")
    hooks = []
    while not edges.isEmpty():
        ends = edges.union(edges.select("b", "a"))
        best = F.min(F.struct(F.xxhash64("b").alias("h"), F.col("b").alias("id")))
        own = F.struct(F.xxhash64("node").alias("h"), F.col("node").alias("id"))
        hook = stored(ends.groupBy(F.col("a").alias("node")).agg(best.alias("best"))
                      .select("node", F.least("best", own)["id"].alias("root")), "hooks")
        hooks.append(hook)
        left = hook.select(F.col("node").alias("a"), F.col("root").alias("ra"))
        right = hook.select(F.col("node").alias("b"), F.col("root").alias("rb"))
        low, high = F.least("ra", "rb"), F.greatest("ra", "rb")
        edges = stored(edges.join(left, "a").join(right, "b").where("ra != rb")
                       .select(low.alias("a"), high.alias("b")).distinct(), "links")
    if not hooks:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = hooks.pop()
    while hooks:
        later = roots.select(F.col("node").alias("root"), F.col("root").alias("last"))
        roots = (hooks.pop().join(later, "root", "left")
                 .select("node", F.coalesce("last", "root").alias("root")))
    return stored(roots, "components")
