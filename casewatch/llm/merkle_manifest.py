"""A Merkle manifest of a dataset: one digest for every row, one root for all.

Rows are the leaves of one tree per group. Runs of eight neighbouring nodes are
hashed to their parent until one node, the group's subroot, is left; the subroots
are then the leaves of a last tree, whose top is the root. Each level is one window
with lag and lead columns at fixed distances: they show every node its siblings,
and the first child of a run hashes the parent. With its siblings, level by level,
a row can be checked against the root without reading any other row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casewatch.llm.storage import store

RUN = 8
# Runs that one window holds at most, so that a large group is spread over many tasks.
RUNS_TOGETHER = 512

NO_PATH = "cast(array() as array<struct<left: string, right: string>>)"


def digest_of(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of the parts' text, joined."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf_digest(*fields: Column) -> Column:
    """Digest of a row: each field as its length in bytes, a colon and its text; `-` for null.

    The lengths keep rows apart whose fields only read the same when joined.
    """
    texts = [field.cast("string") for field in fields]
    return digest_of(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's `place` in its tree, from 0, and the tree's number of `nodes`.

    Rows are dealt out by range, so no task has to order a whole tree.
    """
    dealt = store(rows.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id()), "leaves")
    parts = dealt.groupBy("tree", "part").count()
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "tree", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"),
        F.sum("count").over(tree).alias("nodes"),
    )
    own = Window.partitionBy("tree", "part").orderBy(*order)
    numbered = dealt.withColumn("place", F.row_number().over(own) - 1)
    return numbered.join(parts, ["tree", "part"]).withColumn("place", F.col("place") + F.col("before")).drop("part", "before")


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Add the joined digests of a node's siblings to its `left` and `right`."""
    slot = F.col("place") % RUN
    length = F.least(F.lit(RUN), F.col("nodes") - (F.col("place") - slot))
    window = Window.partitionBy("tree", F.expr(f"place div {RUN * RUNS_TOGETHER}")).orderBy("place")
    near = range(1, RUN)
    before = [F.when(slot >= k, F.lag("digest", k).over(window)) for k in reversed(near)]
    after = [F.when(slot + k < length, F.lead("digest", k).over(window)) for k in near]
    return nodes.withColumns({"left": F.concat_ws("", *before), "right": F.concat_ws("", *after)})


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """Placed nodes with their siblings, from the leaves up to the level where each tree has ended."""
    levels = [store(_with_siblings(leaves), "level")]
    most = levels[0].agg(F.max("nodes")).first()[0] or 0
    while most > 1:
        # The first child of each run knows the whole run.
        nodes = levels[-1].where(f"nodes > 1 and place % {RUN} = 0").select(
            "tree", F.expr(f"place div {RUN}").alias("place"), F.expr(f"(nodes + {RUN - 1}) div {RUN}").alias("nodes"),
            digest_of(F.col("digest"), F.col("right")).alias("digest"),
        )
        levels.append(store(_with_siblings(nodes), "level"))
        most = -(-most // RUN)
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """The last node of every tree."""
    tops = [level.where("nodes = 1").select("tree", "digest") for level in levels]
    return reduce(DataFrame.union, tops)


def _paths(levels: list[DataFrame], keep: str) -> DataFrame:
    """The column `keep` of every leaf, with the siblings on its way up its tree (`path`) and the tree's `top`.

    Paths grow from the top down, so a node is joined to its eight children only.
    """
    above = None
    for depth in reversed(range(len(levels))):
        columns = ["tree", "place"] if depth else ["tree", keep]
        path, top = F.expr(NO_PATH), F.col("digest")
        level = levels[depth]
        if above is not None:
            parents = above.select("tree", F.col("place").alias("parent"), F.col("path").alias("higher"), F.col("top").alias("higher_top"))
            level = level.withColumn("parent", F.expr(f"place div {RUN}")).join(parents, ["tree", "parent"], "left")
            path = F.coalesce(F.concat(F.array(F.struct("left", "right")), "higher"), path)
            top = F.coalesce("higher_top", top)
        above = level.select(*columns, path.alias("path"), top.alias("top"))
        # One stored table a level keeps each plan to a single join, however tall the trees are.
        above = store(above, "paths") if depth else above
    return above


def merkle_manifest(rows: DataFrame, group: str, order: list[str], digest: str = "leaf") -> DataFrame:
    """Add `path`, `subroot` and `root` to rows that carry their own digest.

    `group` names the column with a tree for each value, null being a value of
    its own; trees are ordered by its UTF-8 bytes, null first. Within a tree rows
    follow `order`, nulls first; rows that tie are ordered by their digest, so
    the root does not depend on how the table is stored. `path` lists the
    siblings to the `left` and `right` at every level from the row to the root,
    each as one string of joined digests. An empty table gives no rows.
    """
    names = rows.columns
    # A prefix keeps null apart from the empty text, and before it.
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))
    keys = [f"order_{i}" for i in range(len(order))]
    leaves = rows.select(
        F.struct("*").alias("row"), tree.alias("tree"), F.col(f"`{digest}`").alias("digest"),
        *[F.col(f"`{name}`").alias(key) for name, key in zip(order, keys, strict=True)],
    )
    levels = _levels(_placed(leaves, [*keys, "digest"]).drop(*keys))
    subroots = _tops(levels).select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    roots = _paths(_levels(_placed(subroots, ["name"])), "name")
    roots = store(roots.select(F.col("name").alias("tree"), F.col("path").alias("last"), F.col("top").alias("root")), "roots")
    return _paths(levels, "row").join(roots, "tree").select(
        *[F.col(f"row.`{name}`").alias(name) for name in names], F.concat("path", "last").alias("path"),
        F.col("top").alias("subroot"), "root",
    )


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to with the siblings of its path."""
    return F.aggregate(path, leaf, lambda node, level: digest_of(level["left"], node, level["right"]))


def proof_digest(path: Column) -> Column:
    """One digest over all siblings of a path."""
    return digest_of(F.array_join(F.transform(path, lambda level: F.concat(level["left"], level["right"])), ""))
