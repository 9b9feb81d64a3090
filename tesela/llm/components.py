"""Connected components of a graph held as a table of links.

Alternating star contraction: every node first points its larger neighbours
at its smallest neighbour, then its smaller neighbours and itself. The links
shrink towards one star per component, whose centre is the smallest node, in
a number of rounds that grows with the logarithm of the longest path. Every
round is two aggregations and two joins over links only, so no component is
ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tesela.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` of every node that is linked to a smaller one.

    ``links`` holds ``a, b`` in any order and may repeat rows; links of a node
    to itself and links with a NULL end say nothing and are ignored.
    ``component`` is the smallest node that can be reached. Nodes missing from
    the result are the smallest of their own component.
    """
    stars = cut_lineage(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .distinct()
    )
    before = None
    while True:
        now = stars.select(F.count("*"), F.sum(F.hash("high", "low").cast("long"))).first()
        if now == before or now[0] == 0:
            return stars.select(F.col("high").alias("node"), F.col("low").alias("component"))
        before = now
        both = stars.select(F.col("high").alias("node"), F.col("low").alias("other")).union(stars.select("low", "high"))
        nearest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("centre"))
        outward = both.where("other > node").join(nearest, "node").select(F.col("other").alias("node"), "centre")
        smallest = outward.groupBy("node").agg(F.min("centre").alias("low"))
        inward = outward.join(smallest, "node").where("centre > low").select(F.col("centre").alias("high"), "low")
        stars = cut_lineage(inward.union(smallest).distinct())
