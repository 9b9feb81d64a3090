"""Merkle manifest of a dataset: one root digest, and a proof for every row.

The rows of each group form a tree. On every level, runs of ``fanout``
consecutive nodes become one parent, until a single node is left, the group's
subroot; the subroots form a last tree with the root on top. A row's proof lists
the siblings on its way up, so whoever knows the root can check one row alone.

Nodes find their siblings by an equijoin: the places of a node's run follow from
its own place, so each level joins its nodes with the places they compute, and
the first node of each run emits the parent. No task ever holds a whole level or
group, and each level is stored, so a lost executor repeats one level at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tesela.llm.tables import stored

FANOUT = 8

PATH = "array<struct<before: binary, after: binary>>"


def text_digest(text: Column) -> Column:
    """SHA-256 of a text or of bytes, as 32 bytes."""
    return F.unhex(F.sha2(text, 256))


def digest(*digests: Column) -> Column:
    """Digest over other digests, which are hashed as lower-case hexadecimal text."""
    return text_digest(F.lower(F.hex(F.concat(*digests))))


def written(value: Column) -> Column:
    """A digest as lower-case hexadecimal text."""
    return F.lower(F.hex(value))


def row_digest(*values: Column) -> Column:
    """Digest of a row's values: each as its byte count, a colon and its text, or ``-`` for NULL."""
    texts = [v.cast("string") for v in values]
    return text_digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def numbered(nodes: DataFrame, name: str) -> DataFrame:
    """Add ``place``, a row's place in its ``tree`` by ``rank`` and digest, and ``nodes``, the tree's size.

    Rows are sorted across the cluster; a row's place is its place in its
    partition plus the number of the tree's rows in earlier partitions.
    """
    order = ["tree", "rank", "hash"]
    ordered = nodes.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = stored(ordered.withColumn("id", F.monotonically_increasing_id()).withColumn("part", F.shiftright("id", 33)), name)
    parts = rows.groupBy("tree", "part").agg(F.min("id").alias("first"), F.count("*").alias("here"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "tree", "part", (F.col("first") - F.coalesce(F.sum("here").over(earlier), F.lit(0))).alias("start"), F.sum("here").over(tree).alias("nodes")
    )
    return rows.join(parts, ["tree", "part"]).select("tree", (F.col("id") - F.col("start")).alias("place"), "nodes", "hash", "row")


def with_siblings(level: DataFrame, fanout: int) -> DataFrame:
    """Add the joined digests ``before`` and ``after`` each node within its run."""
    place = F.col("place")
    if fanout == 2:
        run = [place, place.bitwiseXOR(1)]
    else:
        run = [place - place % fanout + (place + offset) % fanout for offset in range(fanout)]
    wanted = level.select("tree", F.col("place").alias("of"), "nodes", F.explode(F.array(*run)).alias("place")).where("place < nodes")
    found = wanted.join(level.drop("nodes"), ["tree", "place"])
    itself = F.when(F.col("place") == F.col("of"), F.struct("hash", "row"))
    runs = found.groupBy("tree", "of", "nodes").agg(
        F.array_sort(F.collect_list(F.struct("place", "hash"))).alias("run"), F.first(itself, ignorenulls=True).alias("itself")
    )

    def joined(side) -> Column:
        return F.aggregate(F.filter("run", side), F.lit(b""), lambda all, node: F.concat(all, node["hash"]))

    return runs.select(
        "tree",
        F.col("of").alias("place"),
        "nodes",
        "itself.hash",
        "itself.row",
        joined(lambda node: node["place"] < F.col("of")).alias("before"),
        joined(lambda node: node["place"] > F.col("of")).alias("after"),
    )


def grow(leaves: DataFrame, fanout: int, name: str) -> list[DataFrame]:
    """All levels of the trees over numbered ``leaves``, lowest first, with their siblings."""
    most = leaves.agg(F.max("nodes")).first()[0]
    levels, level = [], leaves
    while most:
        levels.append(stored(with_siblings(level, fanout), f"{name}-level-{len(levels)}"))
        first = levels[-1].where(f"nodes > 1 AND place % {fanout} = 0")
        level = first.select(
            "tree",
            F.expr(f"place div {fanout}").alias("place"),
            F.expr(f"(nodes + {fanout - 1}) div {fanout}").alias("nodes"),
            digest("before", "hash", "after").alias("hash"),
            F.lit(None).cast(leaves.schema["row"].dataType).alias("row"),
        )
        most = -(-most // fanout) if most > 1 else 0
    return levels


def tops(levels: list[DataFrame]) -> DataFrame:
    """The last node of each tree."""
    found = [level.where("nodes = 1").select("tree", "hash", "row") for level in levels]
    whole = found[0]
    for one in found[1:]:
        whole = whole.unionAll(one)
    return whole


def descend(levels: list[DataFrame], above: DataFrame, fanout: int) -> DataFrame:
    """``tree, top, hash, row, path`` of every leaf; ``above`` holds ``tree, top, path`` of the trees' last nodes."""
    parents = None
    for level in reversed(levels):
        last = level.where("nodes = 1").join(above, "tree").select("tree", "place", "top", "hash", "row", "path")
        if parents is not None:
            up = parents.select("tree", F.col("place").alias("up"), "top", F.col("path").alias("rest"))
            inner = level.where("nodes > 1").withColumn("up", F.expr(f"place div {fanout}")).join(up, ["tree", "up"])
            path = F.concat(F.array(F.struct("before", "after")), "rest").cast(PATH)
            last = last.unionAll(inner.select("tree", "place", "top", "hash", "row", path.alias("path")))
        parents = last
    return parents.drop("place")


def recomputed(leaf: Column, path: Column) -> Column:
    """The root that a leaf digest leads to by the siblings of a ``path``."""
    return F.aggregate(path, leaf, lambda node, level: digest(level["before"], node, level["after"]))


def path_digest(path: Column) -> Column:
    """One digest over all siblings of a path, lowest level first, each level from left to right."""
    return digest(F.aggregate(path, F.lit(b""), lambda all, level: F.concat(all, level["before"], level["after"])))


def proofs(rows: DataFrame, key: str, group: str, fields: list[str], keep: list[str] | None = None, fanout: int = FANOUT) -> DataFrame:
    """A proof for every row of ``rows``: ``row, leaf, subroot, root, path``.

    A leaf is the ``row_digest`` of ``fields``. Leaves ascend by ``key`` (NULL
    first, equal keys by digest, so repeated rows each have a leaf of their own)
    within each value of ``group``; groups ascend by their bytes, NULL first.
    ``row`` is a struct of ``key`` and the columns of ``keep``. Digests are
    binary. No rows give no proofs; other columns play no part.
    """
    # A NULL group sorts before the empty text, which sorts before all others.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(
        tree.alias("tree"), F.col(key).alias("rank"), row_digest(*[F.col(f) for f in fields]).alias("hash"), F.struct(key, *(keep or [])).alias("row")
    )
    levels = grow(numbered(stored(leaves, "manifest-leaves"), "manifest-rows"), fanout, "manifest-rows")
    if not levels:
        none = F.lit(None).cast("binary")
        return leaves.select("row", F.col("hash").alias("leaf"), none.alias("subroot"), none.alias("root"), F.array().cast(PATH).alias("path")).limit(0)
    groups = tops(levels).select(F.lit("").alias("tree"), F.col("tree").alias("rank"), "hash", F.struct("tree").alias("row"))
    upper = grow(numbered(groups, "manifest-groups"), fanout, "manifest-groups")
    root = tops(upper).select("tree", F.col("hash").alias("top"), F.array().cast(PATH).alias("path"))
    subroots = descend(upper, root, fanout).select("row.tree", F.struct(F.col("hash").alias("subroot"), F.col("top").alias("root")).alias("top"), "path")
    return descend(levels, subroots, fanout).select("row", F.col("hash").alias("leaf"), "top.subroot", "top.root", "path")
