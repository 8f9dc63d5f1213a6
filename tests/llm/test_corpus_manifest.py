"""Merkle proofs against trees that are built whole."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from featline.llm import manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves):
    """Root and every leaf's siblings, level by level."""
    nodes, at, proofs = list(leaves), list(range(len(leaves))), [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [nodes[i : i + 3] for i in range(0, len(nodes), 3)]
        for leaf, i in enumerate(at):
            proofs[leaf].append(("".join(runs[i // 3][: i % 3]), "".join(runs[i // 3][i % 3 + 1 :])))
        at, nodes = [i // 3 for i in at], [sha("".join(run)) for run in runs]
    return nodes[0], proofs


def plain_manifest(rows):
    """``(group, order, digest) -> (subroot, root, proof)`` as sorted lists."""
    groups = defaultdict(list)
    for group, order, digest in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2])):
        groups[group].append((order, digest))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([d for _, d in groups[g]]) for g in names}
    root, uppers = plain_tree([trees[g][0] for g in names])
    found = []
    for g, upper in zip(names, uppers):
        for (order, digest), proof in zip(groups[g], trees[g][1]):
            found.append((g, order, digest, trees[g][0], root, proof + upper))
    return sorted(map(repr, found))


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_proofs_equal_those_of_whole_trees(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest.build_trees, "__defaults__", (levels,))
    rng, rows = random.Random(levels), []
    for name, n in ((None, 2), ("", 1), ("é", 3), ("Z", 4), ("z", 28), ("hot", 100), ("full", 81)):
        rows += [(name, i, sha(f"{name}{i}")) for i in rng.sample(range(1000), n)]
    rows += [rows[5], rows[5], ("hot", None, sha("x"))]
    rng.shuffle(rows)
    table = spark.createDataFrame([(*r, "kept") for r in rows], "source string, doc_id long, leaf string, part string").repartition(5)
    found = manifest.prove(table, "source", "doc_id", "leaf").withColumn("folded", manifest.folded(F.col("leaf"), F.col("proof")))
    found = found.withColumn("siblings", manifest.proof_digest(F.col("proof"))).collect()
    got = [(r.source, r.doc_id, r.leaf, r.subroot, r.root, [(s.left, s.right) for s in r.proof]) for r in found]
    assert sorted(map(repr, got)) == plain_manifest(rows)
    assert all(r.folded == r.root and r.part == "kept" for r in found)
    assert all(r.siblings == sha("".join(s.left + s.right for s in r.proof)) for r in found)


def test_one_row_is_its_own_root_and_no_rows_give_none(spark):
    table = spark.createDataFrame([(1, "a", "é\n", None)], "doc_id long, source string, text string, n int")
    table = table.withColumn("leaf", manifest.row_digest("doc_id", "source", "text", "n"))
    row = manifest.prove(table, "source", "doc_id", "leaf").first()
    assert row.leaf == row.subroot == row.root == sha("1:11:a3:é\n-") and row.proof == []
    assert manifest.prove(table.limit(0), "source", "doc_id", "leaf").count() == 0
