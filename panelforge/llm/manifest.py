"""Merkle trees over a dataset: which rows it has, and proof that one of them is unchanged.

Leaves are digests of rows, in order within their tree. Every node is labelled
with the interval of leaf ranks it covers, so a node's parent is the one of the
next level whose interval contains its own, and its siblings are what is left
of the parent's interval. Nodes and parents meet by level and by the stretch of
ranks that they lie in, so a tree of any size is spread over the cluster.

There is one tree for each group of rows, and one more over their roots.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.llm.common import checkpointed, numbered

#: Children of a node; the last node of a level may have fewer.
FAN = 16
#: Steps from a node up to a root: the digests of the siblings before and after it, each joined.
PATH = "array<struct<before:string,after:string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: for each value ``-`` if it is NULL, else its number of UTF-8 bytes, a colon, and itself."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def parents(nodes: DataFrame, level: int) -> DataFrame:
    """The nodes above those of ``level``, of trees that have more than one there."""
    width = FAN ** (level + 1)
    digests = F.array_join("children.digest", "")
    return (nodes.where(F.col("size") > FAN ** level)
            .groupBy("tree", "size", F.floor(F.col("start") / width).alias("stretch"))
            .agg(F.sort_array(F.collect_list(F.struct("start", "stop", "digest"))).alias("children"))
            .select("tree", "size", F.element_at("children", 1)["start"].alias("start"),
                    F.element_at("children", -1)["stop"].alias("stop"), F.sha2(digests, 256).alias("digest"), "children"))


@dataclass
class Forest:
    """Trees by level, leaves first: ``tree, size, start, stop, digest`` and, above the leaves, ``children``."""

    levels: list[DataFrame]

    @classmethod
    def over(cls, leaves: DataFrame) -> Forest:
        """Trees over ``tree, size, rank, digest``; other columns stay with the leaves."""
        levels = [leaves.withColumnRenamed("rank", "start").withColumn("stop", F.col("start") + 1)]
        largest = leaves.agg(F.max("size")).first()[0] or 0
        while FAN ** (len(levels) - 1) < largest:
            levels.append(checkpointed(parents(levels[-1], len(levels) - 1)))
        return cls(levels)

    def at_top(self, level: int) -> Column:
        """Whether a node of ``level`` is the only one there, and the first such."""
        return (F.col("size") <= FAN ** level) & (F.lit(level == 0) | (F.col("size") > FAN ** max(0, level - 1)))

    def roots(self) -> DataFrame:
        """``tree, digest`` of each tree's root; a lone leaf is its own root."""
        found = [nodes.where(self.at_top(level)).select("tree", "digest") for level, nodes in enumerate(self.levels)]
        for more in found[1:]:
            found[0] = found[0].unionByName(more)
        return found[0]

    def with_paths(self, above: DataFrame) -> DataFrame:
        """The leaves with ``root`` and ``path``, their siblings on every level from the leaf up.

        ``above`` gives the steps that follow each tree's root: ``tree, root, path``.
        """
        found = None
        for level in reversed(range(len(self.levels))):
            nodes = self.levels[level]
            top = nodes.where(self.at_top(level)).join(above, "tree")
            if found is not None:
                top = self.below(nodes.where(F.col("size") > FAN ** level), found, level).unionByName(top)
            found = top
        return found

    @staticmethod
    def below(nodes: DataFrame, parents_: DataFrame, level: int) -> DataFrame:
        """Attach to each node the parent whose interval contains its own; the rest of that interval are its siblings."""
        stretch = F.floor(F.col("start") / FAN ** (level + 1))
        up = parents_.select("tree", stretch.alias("stretch"), F.col("start").alias("from"), F.col("stop").alias("to"),
                             F.col("children").alias("family"), "root", F.col("path").alias("onward"))
        met = nodes.withColumn("stretch", stretch).join(up, ["tree", "stretch"]).where("from <= start AND stop <= to")
        joined = lambda kept: F.array_join(F.transform(F.filter("family", kept), lambda c: c["digest"]), "")
        step = F.struct(joined(lambda c: c["stop"] <= F.col("start")).alias("before"),
                        joined(lambda c: c["start"] >= F.col("stop")).alias("after"))
        return met.withColumn("path", F.concat(F.array(step), "onward")).select(*nodes.columns, "root", "path")


def prove_rows(leaves: DataFrame, group: str, order: str, digest: str = "digest") -> DataFrame:
    """Every row of ``leaves`` with ``subroot``, ``root`` and ``path``.

    ``digest`` is the row's digest (:func:`row_digest`). Rows form one tree per
    value of ``group``, in ascending ``order``; equal ones are ordered by digest.
    NULLs come first and form a group of their own. ``subroot`` is the root of
    the row's tree, ``root`` that of the tree over all subroots, ordered by group
    (text bytewise), and ``path`` leads from the row to ``root``
    (:func:`folded`). Repeated rows stay, each with its own path. An empty table
    gives an empty result.
    """
    rows = leaves.select(F.struct(F.col(group).alias("of")).alias("tree"), F.col(order).alias("order"),
                         F.col(digest).alias("digest"), F.struct("*").alias("row"))
    ranked = numbered(checkpointed(rows), ["order", "digest"], "tree").drop("order")
    trees = Forest.over(ranked)
    subroots = trees.roots().select(F.struct(F.lit(0).alias("of")).alias("tree"), "digest", F.col("tree").alias("member"))
    top = Forest.over(checkpointed(numbered(subroots, ["member"], "tree")))
    root = top.roots().select("tree", F.col("digest").alias("root"), F.array().cast(PATH).alias("path"))
    above = top.with_paths(root).select(F.col("member").alias("tree"), "root", "path", F.col("digest").alias("subroot"))
    # The subroot travels down with the root.
    above = above.select("tree", F.struct("root", "subroot").alias("root"), "path")
    return trees.with_paths(checkpointed(above)).select("row.*", "root.subroot", "root.root", "path")


def folded(digest: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its path."""
    return F.aggregate(path, digest, lambda own, step: F.sha2(F.concat(step["before"], own, step["after"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all digests on a path, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)
