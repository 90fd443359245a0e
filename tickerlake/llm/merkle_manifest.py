"""Merkle manifest of a dataset: one digest for all rows, and a witness for each.

Every row is a leaf. Leaves of one tree, such as a language, follow each other by key, and every
eight neighbours become one node until a single one is left. The roots of all trees are then the
leaves of a last tree, whose root stands for the dataset. A row's witness lists its siblings on the
way to that root, so anyone who has the root can check the row alone.

Trees grow by appending. A new node joins the open run on its level: the nodes before it are the
first part of its witness, and each of them extends its own witness by the new node. A full run becomes
a node of the next level. Workers append aligned blocks of 4,096 leaves independently. The roots
of these blocks are appended to a tree of their own in the same way, block by block, until one
block holds all; witnesses are then completed from the top down. No task sees more than one block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.positions import numbered
from tickerlake.llm.tables import Scratch

FAN_OUT = 8
# Stands for the row's own digest among its siblings.
OWN = "*"


def row_digest(values: Iterable[Column]) -> Column:
    """SHA-256 of the values, each written as its length in bytes, a colon and its text; null is ``-``.

    The lengths keep values apart, so no two different rows are written alike.
    """
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, witness: Column) -> Column:
    """The root that follows from a leaf and its witness."""
    return F.aggregate(witness, leaf, lambda node, step: F.sha2(F.replace(step, F.lit(OWN), node), 256))


def siblings(witness: Column) -> Column:
    """All digests of a witness in a row, level by level from the leaf up."""
    return F.replace(F.array_join(witness, ""), F.lit(OWN), F.lit(""))


class Node:
    """A digest, its siblings so far and, once its run is complete, the node above."""

    __slots__ = ("digest", "before", "after", "above")

    def __init__(self, digest: str, run: list[Node]):
        self.digest, self.above, self.after = digest, None, ""
        self.before = "".join(node.digest for node in run)

    def witness(self) -> list[str]:
        """One entry per level; below the root of the tree or block."""
        steps, node = [], self
        while node.above is not None:
            steps.append(node.before + OWN + node.after)
            node = node.above
        return steps


class GrowingTree:
    """A tree of up to ``FAN_OUT ** levels`` leaves, all of whose leaves end on the same level."""

    def __init__(self, levels: int):
        self.open: list[list[Node]] = [[] for _ in range(levels + 1)]

    def append(self, digest: str, level: int = 0) -> Node:
        run = self.open[level]
        node = Node(digest, run)
        for earlier in run:
            earlier.after += digest
        run.append(node)
        if len(run) == FAN_OUT and level + 1 < len(self.open):
            self._complete(level)
        return node

    def _complete(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        above = self.append(hashlib.sha256("".join(node.digest for node in run).encode()).hexdigest(), level + 1)
        for node in run:
            node.above = above

    def root(self) -> str:
        """Completes the last runs, however short, and gives the digest on top."""
        for level in range(len(self.open) - 1):
            if self.open[level]:  # a short run may have filled, and so completed, the one above
                self._complete(level)
        return self.open[-1][0].digest


def _grown(block: pd.DataFrame, most: int) -> tuple[pd.DataFrame, list[Node], str]:
    """The sorted block, its leaves as nodes and its root; a small tree has fewer than ``most`` levels."""
    block = block.sort_values("at")
    levels = next((n for n in range(most) if FAN_OUT**n >= block["total"].iat[0]), most)
    tree = GrowingTree(levels)
    nodes = [tree.append(digest) for digest in block["digest"]]
    return block, nodes, tree.root()


def _block_roots(nodes: DataFrame, most: int) -> DataFrame:
    """The root of every block, as a leaf ``(tree, at, total, digest)`` of the tree above."""
    size = FAN_OUT**most

    def roots(block: pd.DataFrame) -> pd.DataFrame:
        root = _grown(block, most)[2]
        first = block.iloc[0]
        return pd.DataFrame({"tree": [first["tree"]], "at": [first["at"] // size], "total": [-(-first["total"] // size)], "digest": [root]})

    schema = f"tree {nodes.schema['tree'].dataType.simpleString()}, at long, total long, digest string"
    return nodes.select("tree", "at", "total", "digest", F.expr(f"at div {size}").alias("block")).groupBy("tree", "block").applyInPandas(roots, schema)


def _extended(nodes: DataFrame, above: DataFrame | None, kept: list[str], most: int) -> DataFrame:
    """``nodes`` with their witnesses, extended by that of their block's root in ``above``.

    ``root`` is the digest that a witness leads to, ``subroot`` is taken from ``above``.
    """
    names = ["tree", "at", *kept]
    types = {field.name: field.dataType.simpleString() for field in nodes.schema}
    schema = ", ".join([*[f"`{name}` {types[name]}" for name in names], "subroot string", "root string", "witness array<string>"])

    def extend(block: pd.DataFrame, over: pd.DataFrame | None) -> pd.DataFrame:
        block, grown, root = _grown(block, most)
        found = block[names].copy()
        found["subroot"] = None if over is None else over["subroot"].iat[0]
        found["root"] = root if over is None else over["root"].iat[0]
        rest = [] if over is None else list(over["witness"].iat[0])
        found["witness"] = [node.witness() + rest for node in grown]
        return found

    blocks = nodes.withColumn("block", F.expr(f"at div {FAN_OUT**most}")).groupBy("tree", "block")
    if above is None:
        return blocks.applyInPandas(lambda block: extend(block, None), schema)
    return blocks.cogroup(above.select("tree", "at", "subroot", "root", "witness").groupBy("tree", "at")).applyInPandas(extend, schema)


def _levels_of_blocks(nodes: DataFrame, most: int, scratch: Scratch, name: str) -> list[DataFrame]:
    """``nodes`` and the roots of their blocks, of the blocks of these, and so on up to one block a tree."""
    levels = [nodes]
    while (levels[-1].agg(F.max("total")).first()[0] or 0) > FAN_OUT**most:
        levels.append(scratch.store(f"{name}_{len(levels)}", _block_roots(levels[-1], most)))
    return levels


def _completed(levels: list[DataFrame], above: DataFrame | None, kept: list[str], most: int, scratch: Scratch, name: str) -> DataFrame:
    """Witnesses of the lowest of ``levels``, completed from the top down."""
    for i in range(len(levels) - 1, 0, -1):
        above = scratch.store(f"{name}_witnesses_{i}", _extended(levels[i], above, [], most))
    return _extended(levels[0], above, kept, most)


def build_manifest(docs: DataFrame, columns: list[str], key: str = "doc_id", tree: str = "lang",
                   current: Column | None = None, block_levels: int = 4) -> DataFrame:
    """``(key, leaf, current, subroot, root, witness)`` for every row.

    ``columns`` are the values that a leaf covers. ``tree`` names the column whose values get trees of
    their own; null is one of them and comes first. ``subroot`` is the root of the row's tree, ``root``
    that of the dataset. ``current`` is an expression for the digest of a row as it is found now, for
    checks against the manifest (null if not given). A task appends ``8 ** block_levels`` leaves at a time. Rows with equal keys are ordered by their digests;
    rows equal in all columns have equal leaves, but witnesses of their own. A row alone in
    its dataset is its own root, with an empty witness. An empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "merkle_manifest")
    now = F.lit(None) if current is None else current
    leaves = scratch.store("leaves", docs.select(
        F.col(f"`{tree}`").alias("tree"), F.col(f"`{key}`").alias("key"),
        row_digest([F.col(f"`{c}`") for c in columns]).alias("digest"), now.cast("string").alias("current")))
    placed = numbered(leaves, "tree", ["key", "digest"], scratch, "ordered_leaves")
    levels = _levels_of_blocks(placed, block_levels, scratch, "blocks")

    roots = scratch.store("tree_roots", _block_roots(levels[-1], block_levels).select(F.lit(0).alias("all"), "tree", "digest"))
    trees = numbered(roots, "all", ["tree"], scratch, "ordered_trees").select(
        F.col("all").alias("tree"), "at", "total", "digest", F.col("tree").alias("name"))
    top = _completed(_levels_of_blocks(trees, block_levels, scratch, "tree_blocks"), None, ["name", "digest"], block_levels, scratch, "trees")
    top = scratch.store("tree_witnesses", top.select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("at"), F.col("digest").alias("subroot"), "root", "witness"))
    scratch.drop("leaves", "tree_roots", "ordered_trees")

    found = _completed(levels, top, ["key", "digest", "current"], block_levels, scratch, "leaves")
    return found.select(F.col("key").alias(key), F.col("digest").alias("leaf"), "current", "subroot", "root", "witness")
