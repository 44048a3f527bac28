"""Connected components of a large graph by shared tables, one pair of joins a round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.llm.staging import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges(a, b)``: root is the smallest node reachable from it.

    Each round a node takes the smallest root among its neighbours and then that root's own
    root, so the distance still to cover shrinks by half or more. The rounds end when no root changes.
    Nodes must not be null. An empty graph gives an empty result.
    """
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = staged(both.filter("a <> b").distinct(), "component-edges")
    roots = staged(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")), "component-roots")
    changed = 1
    while changed:
        # Merge joins keep the driver out of it: it would build each broadcast table itself.
        own = roots.select("node", F.col("root").alias("next"), "root")
        near = both.join(roots.hint("merge"), both.b == roots.node).select(
            F.col("a").alias("node"), F.col("root").alias("next"), F.lit(None).cast(roots.schema["root"].dataType).alias("root"))
        moved = own.unionByName(near).groupBy("node").agg(F.min("next").alias("next"), F.min("root").alias("root"))
        above = roots.select(F.col("node").alias("next"), F.col("root").alias("above"))
        jumped = moved.join(above.hint("merge"), "next").select("node", F.least("next", "above").alias("root"),
                                                  (F.least("next", "above") < F.col("root")).alias("moved"))
        jumped = staged(jumped, "component-roots")
        changed = jumped.filter("moved").count()
        roots = jumped.select("node", "root")
    return roots
