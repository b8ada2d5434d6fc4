"""Connected components of a large graph, as repeated joins over its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.tables import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Label each node with the smallest node that it can reach.

    ``links`` has two columns of one type, the ends of each link; rows with a
    null end are ignored.  Returns ``node`` and ``component``, one row per
    node that has a link.  In each step a node takes the smallest label among
    its neighbours, and then the label of that label, so long chains shrink
    quickly.  Labels are written between steps; both sides of each join are
    plain tables, which lets Spark split the links of a very popular node.
    """
    a, b = links.columns
    ends = links.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(F.col(a).alias("node"), F.col(b).alias("other"))
    edges = staged(ends.unionByName(ends.select(F.col("other").alias("node"), F.col("node").alias("other"))).distinct(),
                   "components-edges")
    labels = staged(edges.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("component")),
                    "components-labels")
    while True:
        heard = (edges.join(labels.select(F.col("node").alias("other"), "component"), "other")
                 .select("node", "component"))
        nearest = (heard.unionByName(labels).groupBy("node").agg(F.min("component").alias("component")))
        nearest = staged(nearest, "components-nearest")
        jumped = staged(
            nearest.join(nearest.select(F.col("node").alias("component"), F.col("component").alias("_next")), "component", "left")
            .select("node", F.least("component", "_next").alias("component")), "components-labels")
        changed = jumped.join(labels, ["node", "component"], "left_anti")
        if changed.isEmpty():
            return jumped
        labels = jumped
