"""A Merkle manifest of a dataset: one root hash, and a proof for every row.

Each row is hashed to a leaf. The leaves of a tree stand in order of id, and every
``FANOUT`` consecutive nodes are hashed into one until a single node is left. The roots of
the trees are the leaves of one more tree, whose root stands for the dataset.

A superblock is a subtree of ``SUPERBLOCK`` nodes. First, every superblock is reduced to
its top node, and the tops form a tree that is ``SUPERBLOCK`` times smaller and treated in
the same way. Then each superblock's nodes are grouped with the outer nodes that their
proofs need, and one task finishes its proofs. No task holds more than one superblock.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hintlab.llm.tables import saved
from hintlab.operators.ranking import global_rank

#: Nodes hashed into one.
FANOUT = 8
#: Nodes of a superblock, a power of ``FANOUT``.
SUPERBLOCK = FANOUT**4

NODE = "tree string, pos long, size long, hash string"


def hash_text(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def row_hash(columns: Sequence[Column]) -> Column:
    """SHA-256 of a row: each value's byte length and text, or ``-`` for NULL."""
    texts = [column.cast("string") for column in columns]
    parts = (F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts)
    return F.sha2(F.concat(*parts), 256)


def levels_of(nodes: pd.DataFrame, most: int) -> list[list[str]]:
    """The hashes of a superblock of up to ``most`` nodes, level by level, up to its top node.

    A superblock that is a whole tree ends at the first single node; any other reaches full height.
    """
    part_of_tree = nodes["size"].iloc[0] > most
    levels, width = [nodes.sort_values("pos")["hash"].tolist()], 1
    while len(levels[-1]) > 1 or (part_of_tree and width < most):
        below = levels[-1]
        levels.append([hash_text("".join(below[k : k + FANOUT])) for k in range(0, len(below), FANOUT)])
        width *= FANOUT
    return levels


def siblings(levels: list[list[str]], at: int) -> list[str]:
    """What is hashed before and after the node at place ``at`` on each level, in turn."""
    found = []
    for level in levels[:-1]:
        first = at - at % FANOUT
        found += "".join(level[first:at]), "".join(level[at + 1 : first + FANOUT])
        at //= FANOUT
    return found


def fold(node: str, path: Sequence[str]) -> str:
    """The root that follows from a node and its ``siblings``."""
    for before, after in zip(path[::2], path[1::2]):
        node = hash_text(before + node + after)
    return node


def superblock(most: int) -> Column:
    return F.floor(F.col("pos") / most).alias("block")


def outer_paths(nodes: DataFrame, most: int) -> DataFrame:
    """``(tree, block, root, path)``: each superblock's way from its top node to the tree's root."""

    def reduce(group: pd.DataFrame) -> pd.DataFrame:
        first = group.iloc[0]
        above = -(-first["size"] // most)
        return pd.DataFrame({"tree": [first["tree"]], "pos": first["pos"] // most, "size": above, "hash": levels_of(group, most)[-1][0]})

    tops = saved(nodes.groupBy("tree", superblock(most)).applyInPandas(reduce, NODE), "superblocks")
    if tops.where("size > 1").isEmpty():
        return tops.select("tree", F.col("pos").alias("block"), F.col("hash").alias("root"), F.lit([]).cast("array<string>").alias("path"))
    return paths(tops, most).withColumnRenamed("pos", "block")


def paths(nodes: DataFrame, most: int) -> DataFrame:
    """``(tree, pos, root, path)`` for every node."""

    def finish(group: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        group, levels = group.sort_values("pos"), levels_of(group, most)
        rest = list(outer["path"].iloc[0])
        return pd.DataFrame(
            {
                "tree": group["tree"],
                "pos": group["pos"],
                "root": outer["root"].iloc[0],
                "path": [siblings(levels, k) + rest for k in range(len(group))],
            }
        )

    by_block = nodes.groupBy("tree", superblock(most)).cogroup(outer_paths(nodes, most).groupBy("tree", "block"))
    return saved(by_block.applyInPandas(finish, "tree string, pos long, root string, path array<string>"), "paths")


def dataset_manifest(
    rows: DataFrame,
    columns: Sequence[str],
    row_id: str,
    tree: str,
    received: Mapping[str, str] | None = None,
    most: int = SUPERBLOCK,
) -> DataFrame:
    """Leaf, roots and proof of every row, and whether a received copy of the row agrees.

    ``columns`` are hashed in this order. Rows with equal values of ``tree`` form one tree,
    NULL among them, in order of ``row_id`` and then of their leaves, NULL first. ``received``
    maps a column to the one that holds its value in the copy to verify; other
    columns are taken to have arrived unchanged. Returns

    * ``leaf``, ``subroot`` (of the row's tree) and ``root`` (of the dataset);
    * ``proof_sha256``: the hash of all sibling hashes from leaf to root;
    * ``folded_root``: the root that the received row and the proof lead to;
    * ``verified``: whether it is the dataset's root.

    A task holds ``most`` leaves, a power of ``FANOUT``; roots and proofs don't depend on it.
    Repeated rows are leaves of their own. An empty table gives an empty result.
    """
    copy = [F.col((received or {}).get(c, c)) for c in columns]
    leaves = rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit("")).alias("tree"),  # NULL before empty text
        F.col(row_id).alias("id"),
        row_hash([F.col(c) for c in columns]).alias("hash"),
        row_hash(copy).alias("received"),
    )
    ranked = global_rank(leaves, ["id", "hash", "received"], "pos", ["tree"], "size")
    leaves = saved(ranked.withColumn("pos", F.col("pos") - 1), "leaves")
    inner = outer_paths(leaves, most)

    roots = inner.select(F.col("tree").alias("name"), F.col("root").alias("hash")).distinct()
    trees = global_rank(roots.withColumn("tree", F.lit("")), ["name"], "pos", ["tree"], "size")
    trees = saved(trees.withColumn("pos", F.col("pos") - 1), "trees")
    top = paths(trees, most).select("pos", F.col("root").alias("whole"), F.col("path").alias("rest"))
    named = trees.select(F.col("name").alias("tree"), "pos").join(top, "pos").drop("pos")
    outer = inner.join(named, "tree").withColumn("path", F.concat("path", "rest")).drop("rest")

    def finish(group: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        group, levels = group.sort_values("pos"), levels_of(group, most)
        root, rest = outer["whole"].iloc[0], list(outer["path"].iloc[0])
        proofs = [siblings(levels, k) + rest for k in range(len(group))]
        folded = [fold(leaf, path) for leaf, path in zip(group["received"], proofs)]
        return pd.DataFrame(
            {
                "id": group["id"],
                "leaf": group["hash"],
                "subroot": outer["root"].iloc[0],
                "root": root,
                "proof_sha256": [hash_text("".join(path)) for path in proofs],
                "folded_root": folded,
                "verified": [found == root for found in folded],
            }
        )

    kind = dict(leaves.dtypes)["id"]
    by_block = leaves.groupBy("tree", superblock(most)).cogroup(outer.groupBy("tree", "block"))
    found = by_block.applyInPandas(
        finish, f"id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    )
    return found.withColumnRenamed("id", row_id)
