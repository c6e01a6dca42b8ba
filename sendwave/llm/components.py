"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendwave.llm.storage import keep


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links(a, b)``; root is the component's smallest node.

    Every round lets each node join its smallest neighbour, follows those
    choices one step further, and shrinks the graph to the nodes joined to.
    Rounds grow with the logarithm of the component size, and no step needs the
    neighbours of a node in one place: both joins and groups work on partial
    minima, so a node with links to a third of all others is no special case.
    """
    members = None
    links = keep(links.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parent = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select("node", F.least("node", "near").alias("up"))
        parent = keep(parent, "parents")
        upper = parent.select(F.col("node").alias("up"), F.col("up").alias("top"))
        step = keep(parent.join(upper, "up").select("node", F.col("top").alias("root")), "roots")
        if members is None:
            members = step
        else:
            moved = step.select(F.col("node").alias("root"), F.col("root").alias("next"))
            members = keep(
                members.join(moved, "root", "left").select("node", F.coalesce("next", "root").alias("root")), "members"
            )
        a = step.select(F.col("node").alias("a"), F.col("root").alias("x"))
        b = step.select(F.col("node").alias("b"), F.col("root").alias("y"))
        links = keep(
            links.join(a, "a").join(b, "b").filter("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(),
            "links",
        )
        if links.isEmpty():
            return members
