"""Roots and proofs equal those of trees built in one piece."""

from __future__ import annotations

from hashlib import sha256
from itertools import groupby

import pytest

from hintlab.llm import dataset_manifest as dm


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def build(nodes):
    """The root of a list of hashes, and each one's path of (before, after)."""
    places, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for k, at in enumerate(places):
            run = nodes[at // 8 * 8 : at // 8 * 8 + 8]
            paths[k].append((run[: at % 8], run[at % 8 + 1 :]))
            places[k] = at // 8
        nodes = [digest(*nodes[k : k + 8]) for k in range(0, len(nodes), 8)]
    return nodes[0], paths


def brute_force(rows):
    def leaf(values):
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    def order(value):
        return (value is not None, value.encode() if isinstance(value, str) else value or 0)

    rows = sorted(rows, key=lambda r: (order(r[1]), order(r[0]), leaf(r[:3]), leaf((*r[:2], r[3]))))
    trees = [[*group] for _, group in groupby(rows, key=lambda r: r[1])]
    built = [build([leaf(r[:3]) for r in tree]) for tree in trees]
    root, tops = build([subroot for subroot, _ in built])
    out = []
    for tree, (subroot, paths), top in zip(trees, built, tops):
        for row, path in zip(tree, paths):
            node = leaf((*row[:2], row[3]))
            for before, after in path + top:
                node = digest(*before, node, *after)
            proof = digest(*(h for before, after in path + top for h in before + after))
            out.append((row[0], leaf(row[:3]), subroot, root, proof, node, node == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("superblock", [8, 64, 4096])
def test_equals_trees_built_in_one_piece(spark, superblock):
    # Invented rows: trees of 1, 8, 9 and 600 leaves, odd values and repeated rows.
    rows = [(k, "big", f"text {k}", f"text {k % 7 and k}") for k in range(600)]
    rows += [(k, None, "é" * k, "é" * k) for k in range(8)] + [(k, "", None, None) for k in range(9)]
    rows += [(5, "one", "x", "y"), (None, "none", None, ""), (3, "two", "same", "same"), (3, "two", "same", "same")]
    rows += [(1, f"tree {k:02}", "x", "x") for k in range(70)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, lang string, text string, copy string, hash string")
    got = dm.dataset_manifest(table, ["doc_id", "lang", "text"], "doc_id", "lang", {"text": "copy"}, superblock)
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(rows)


def test_lone_and_missing_rows(spark):
    table = spark.createDataFrame([(1, "a", "x")], "doc_id long, lang string, text string")
    [row] = dm.dataset_manifest(table, ["text"], "doc_id", "lang").collect()
    assert row.leaf == row.subroot == row.root == row.folded_root == digest("1:x")
    assert row.verified and row.proof_sha256 == digest()
    assert dm.dataset_manifest(table.limit(0), ["text"], "doc_id", "lang").count() == 0
