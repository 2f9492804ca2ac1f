"""Merkle manifest of a dataset: one root that vouches for every row, and a proof for each.

Every row has a leaf, the digest of its columns. The leaves of a group (say, of one source) stand in
order of their ids. Every FANOUT neighbours have a parent, the digest of their digests, until one node
is left: the group's subroot. The subroots, in order of the groups, have parents the same way up to
the root. Whoever holds the root can check a row with the digests of the nodes beside its path alone.

A level is built by one aggregation that spreads the children of each parent into FANOUT columns.
The columns joined up are what the parent hashes; without a child's own column they are its siblings.
Rows are numbered by a distributed sort, so a group may hold any share of all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.plans.indexing import checkpointed, dense_index
from vitrine.session import prepare

FANOUT = 16
#: What stands left and right of a node on the way up, from the lowest level to the highest.
PATH = "array<struct<left:string,right:string>>"
_CHILDREN = [f"child{k}" for k in range(FANOUT)]


def row_digest(*values: Column) -> Column:
    """SHA-256 of several values. Each goes in with its length, so that no two rows read alike."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _parents(nodes: DataFrame) -> DataFrame:
    """One row per parent: its tree, its place, the number of nodes on its level, and its children in columns."""
    slot = F.col("place") % FANOUT
    spread = [F.max(F.when(slot == k, F.struct("digest", "id", "claimed"))).alias(c) for k, c in enumerate(_CHILDREN)]
    up = (F.floor(F.col("place") / FANOUT).alias("place"), F.ceil(F.col("size") / FANOUT).alias("size"))
    return nodes.filter("size > 1").groupBy("tree", *up).agg(*spread)


def _joined(children: list[str]) -> Column:
    return F.concat_ws("", F.lit(""), *[F.col(c)["digest"] for c in children])


def _grown(leaves: DataFrame) -> tuple[list[DataFrame], list[DataFrame]]:
    """All levels of parents of many trees at once, and the roots of the trees by their height."""
    largest = leaves.agg(F.max("size")).first()[0] or 0
    levels, roots = [], [leaves.filter("size = 1")]
    nodes = leaves
    while largest > 1:
        levels.append(checkpointed(_parents(nodes)))
        nodes = levels[-1].select("tree", "place", "size", F.sha2(_joined(_CHILDREN), 256).alias("digest"),
                                  F.lit(None).cast(leaves.schema["id"].dataType).alias("id"),
                                  F.lit(None).cast("string").alias("claimed"))
        roots.append(nodes.filter("size = 1"))
        largest = -(-largest // FANOUT)
    return levels, roots


def _paths(levels: list[DataFrame], roots: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves again, each with its ``path``; ``above`` holds the path from each tree's root on up."""
    nodes = None
    for height in reversed(range(len(roots))):
        tops = roots[height].join(above, "tree")
        nodes = tops if nodes is None else nodes.unionByName(tops)
        if height:
            around = [F.struct(F.col(c).alias("node"), F.struct(_joined(_CHILDREN[:k]).alias("left"), _joined(_CHILDREN[k + 1:]).alias("right"))
                               .alias("beside"), F.lit(k).alias("slot")) for k, c in enumerate(_CHILDREN)]
            below = levels[height - 1].join(nodes.select("tree", "place", "path"), ["tree", "place"])
            below = below.select("tree", "place", "size", "path", F.explode(F.array(*around)).alias("c")).filter("c.node is not null")
            nodes = below.select("tree", (F.col("place") * FANOUT + F.col("c.slot")).alias("place"), "size", "c.node.*",
                                 F.concat(F.array("c.beside"), "path").cast(PATH).alias("path"))
    return nodes


def climbed(digest: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and the digests beside its path."""
    return F.aggregate(path, digest, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def manifest(leaves: DataFrame) -> DataFrame:
    """Subroot, root and proof of every leaf, and whether the digest that is claimed for it fits the root.

    ``leaves`` has ``id``, ``group``, ``digest`` and ``claimed``, the digest that a copy of the row has
    now. Returned are id, digest, subroot, root, ``proof_sha256`` (digest of all sibling digests, lowest
    level first, left to right), ``folded_root`` (the root that follows from ``claimed``) and ``verified``.

    A null group is a group of its own and the first; null ids come first in their group. Rows repeated
    under one id stand side by side in order of their digests, so the root does not depend on the order
    of the input. A null ``claimed`` is not verified. Without rows there is no root and no result.
    """
    prepare(leaves.sparkSession)
    rows = checkpointed(leaves.select("id", "group", "digest", "claimed"))
    order = [F.col(c).asc_nulls_first() for c in ("group", "id", "digest", "claimed")]
    rows = checkpointed(dense_index(rows, order, "nth"))
    groups = checkpointed(rows.groupBy("group").agg(F.min("nth").alias("tree"), F.count("*").alias("size")))
    known = rows.join(groups.withColumnRenamed("group", "g"), F.col("group").eqNullSafe(F.col("g")))
    levels, roots = _grown(known.select("tree", (F.col("nth") - F.col("tree")).alias("place"), "size", "digest", "id", "claimed"))

    # The first number of a group is its tree, so trees stand in the order of their groups.
    subroots = roots[0].select("tree", "digest")
    for more in roots[1:]:
        subroots = subroots.unionByName(more.select("tree", "digest"))
    subroots = dense_index(checkpointed(subroots), [F.col("tree")], "nth")
    top = subroots.select(F.lit(0).alias("tree"), (F.col("nth") - 1).alias("place"), F.lit(groups.count()).alias("size"), "digest",
                          F.col("tree").alias("id"), F.lit(None).cast("string").alias("claimed"))
    top_levels, top_roots = _grown(top)
    highest = top_roots[-1].select("tree", F.array().cast(PATH).alias("path"))
    above = _paths(top_levels, top_roots, highest).select(F.col("id").alias("tree"), F.col("digest").alias("subroot"), "path")
    above = checkpointed(above.withColumn("root", climbed(F.col("subroot"), F.col("path"))))

    found = _paths(levels, roots, above.select("tree", "path")).join(above.select("tree", "subroot", "root"), "tree")
    beside = F.array_join(F.transform("path", lambda b: F.concat(b["left"], b["right"])), "")
    folded = climbed(F.col("claimed"), F.col("path"))
    return found.select("id", "digest", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"), folded.alias("folded_root")).withColumn(
        "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
