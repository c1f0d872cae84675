"""The Merkle manifest against a plain in-memory tree, on small made-up rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from policyflow.llm import merkle


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """Root, and each leaf's siblings from its own level up."""
    nodes, proofs, at = leaves, [[] for _ in leaves], list(range(len(leaves)))
    while len(nodes) > 1:
        for proof, i in zip(proofs, at, strict=True):
            proof += nodes[i ^ 1:(i ^ 1) + 1]
        at = [i // 2 for i in at]
        nodes = [_hash(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], proofs


@pytest.mark.parametrize("levels", [1, 2, 12])
def test_manifest_matches_a_plain_tree(spark, levels):
    rows = [(i * 7 % 41, ["en", "de", "en", "en"][i % 4], f"text {i}") for i in range(41)]
    rows += [(None, "de", ""), (3, None, None), (5, "é", "x"), (5, "é", "x")]
    table = spark.createDataFrame(rows, "id long, `a.lang` string, proof string").repartition(5)
    leaf = merkle.row_digest(F.col("id"), F.col("`a.lang`"), F.col("proof"))
    listed = table.select("id", "`a.lang`", leaf.alias("leaf"))
    found = merkle.manifest(listed, "a.lang", "id", "leaf", levels).withColumns(
        {"folded": merkle.folded_root(F.col("leaf"), F.col("proof")), "siblings": merkle.proof_digest(F.col("proof"))}).collect()

    def hashed(row: tuple) -> str:
        return _hash(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row))

    trees = {}
    for lang in sorted({r[1] for r in rows}, key=lambda x: (x is not None, (x or "").encode())):
        members = sorted((r for r in rows if r[1] == lang), key=lambda r: (r[0] is not None, r[0] or 0, hashed(r)))
        trees[lang] = [hashed(r) for r in members], *_tree([hashed(r) for r in members])
    root, tops = _tree([tree[1] for tree in trees.values()])
    expected = sorted((leaf, subroot, _hash(*proof, *top)) for (leaves, subroot, proofs), top in zip(trees.values(), tops, strict=True)
                      for leaf, proof in zip(leaves, proofs, strict=True))
    assert sorted((r["leaf"], r["subroot"], r["siblings"]) for r in found) == expected
    assert {r["root"] for r in found} == {r["folded"] for r in found} == {root}


def test_a_changed_row_gives_another_root(spark):
    table = spark.createDataFrame([(i, "en", merkle._joined([str(i)])) for i in range(5)], "id long, lang string, leaf string")
    found = merkle.manifest(table, "lang", "id", "leaf")
    other = merkle.folded_root(F.sha2(F.lit("changed"), 256), F.col("proof"))
    assert found.where(other == F.col("root")).count() == 0
    assert found.where(merkle.folded_root(F.col("leaf"), F.col("proof")) == F.col("root")).count() == 5


def test_manifests_of_one_row_and_of_none(spark):
    table = spark.createDataFrame([(1, None, "ab")], "id long, lang string, leaf string")
    assert [tuple(r) for r in merkle.manifest(table, "lang", "id", "leaf").collect()] == [(1, None, "ab", [], "ab", "ab")]
    assert merkle.manifest(table.limit(0), "lang", "id", "leaf").count() == 0
