"""PageRank over a weighted directed graph held as DataFrames.

Edges are aggregated ``(src, dst, w)`` rows turned into transition
probabilities ``w / out(src)``. The usual ranks solve

    rank = (1-d)/N + d * (P' rank + dangling/N),

where ``dangling`` is the total rank of nodes without outgoing weight. The
dangling term is the same for every node, so by linearity ``rank`` is a
multiple of the solution ``y`` of ``y = (1-d)/N + d * P' y`` (in which the
dangling rank simply leaks away). The job therefore iterates that simpler
equation, which converges at rate ``d`` and needs no global sum per
iteration, and divides by ``sum(y)`` once at the end.

Each iteration is one join of the transitions with the current ranks and one
aggregation per destination. Every node has a zero-weight edge to itself so
it keeps a row even with no incoming weight. The rank vector is broadcast to
the join only when the node count is under a checked bound; beyond it the
join shuffles. Lineage is cut with a checkpoint in the shared checkpoint
folder every ``check_every`` iterations, where convergence is tested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tesela.session import cut_lineage

# Largest node count for which the rank vector is broadcast to the edge join.
BROADCAST_NODES = 2_000_000


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-12,
    max_iter: int = 500,
    check_every: int = 10,
) -> DataFrame:
    """Rank nodes of ``edges(src, dst, w)``; returns ``node, rank`` summing to 1."""
    weighted = cut_lineage(edges.groupBy("src", "dst").agg(F.sum("w").cast("double").alias("w")))
    out = weighted.groupBy(F.col("src").alias("node")).agg(F.sum("w").alias("out"))
    nodes = cut_lineage(
        weighted.select(F.col("src").alias("node")).union(weighted.select(F.col("dst").alias("node"))).distinct()
    )
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    moves = weighted.join(out.withColumnRenamed("node", "src"), "src").select(
        "src", "dst", (F.col("w") / F.col("out")).alias("p")
    )
    keep = nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0).alias("p"))
    transitions = cut_lineage(moves.unionByName(keep))

    side_of = F.broadcast if n <= BROADCAST_NODES else (lambda df: df)
    base = (1.0 - damping) / n
    ranks = nodes.select("node", F.lit(1.0 / n).alias("rank"))
    last = ranks
    for done in range(1, max_iter + 1):
        current = side_of(ranks.withColumnRenamed("node", "src"))
        incoming = (
            transitions.join(current, "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("incoming"))
        )
        ranks = incoming.select("node", (F.lit(base) + F.lit(damping) * F.col("incoming")).alias("rank"))
        if done % check_every == 0 or done == max_iter:
            ranks = cut_lineage(ranks)
            change = (
                ranks.alias("a")
                .join(last.alias("b"), "node")
                .select(F.sum(F.abs(F.col("a.rank") - F.col("b.rank"))))
                .first()[0]
            )
            last = ranks
            if change is not None and change < tol:
                break
    else:
        raise RuntimeError(f"ranks still change by {change} after {max_iter} iterations")
    total = ranks.select(F.sum("rank")).scalar()
    return ranks.select("node", (F.col("rank") / total).alias("rank"))
