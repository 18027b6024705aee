"""The Merkle manifest against trees built one by one. All rows are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest

from reelstats.llm import manifest


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list]]:
    """Root of a tree and each leaf's siblings per level."""
    proofs: list[list] = [[] for _ in nodes]
    places = list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, p in zip(proofs, places):
            run = nodes[p // 8 * 8 : p // 8 * 8 + 8]
            proof.append((run[: p % 8], run[p % 8 + 1 :]))
        places = [p // 8 for p in places]
        nodes = [digest(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], proofs


def brute_manifest(rows: list[tuple]) -> dict:
    groups = sorted({r[0] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    trees = []
    for group in groups:
        leaves = sorted((key, leaf) for g, key, leaf in rows if g == group)
        trees.append((group, leaves, *tree([leaf for _, leaf in leaves])))
    root, last = tree([subroot for _, _, subroot, _ in trees])
    return {
        (group, key): (leaf, subroot, root, proof + end)
        for (group, leaves, subroot, proofs), end in zip(trees, last) for (key, leaf), proof in zip(leaves, proofs)
    }


@pytest.mark.parametrize("levels", [3, 1])
def test_manifest_equals_trees_built_one_by_one(spark, monkeypatch, levels):
    """Blocks of 8 leaves make several rounds of exchange necessary, with incomplete subtrees."""
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 8**levels)
    sizes = {None: 3, "": 1, "big": 700, "é": 65, "eight": 8, "nine": 9, **{f"g{i}": 1 for i in range(5)}}
    rows = [(group, 3 * i - 20, digest(str(group), str(i))) for group, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame([(*r, r[1] + 1, "x") for r in rows], "grp string, id long, digest string, tree long, proof string")
    found = manifest.build_manifest(docs, "grp", "id", "digest", ("tree",))
    wanted = brute_manifest(rows)
    checked = found.withColumns({"folded": manifest.folded_root("leaf"), "sums": manifest.proof_digest()}).collect()
    assert len(checked) == len(rows)
    for r in checked:
        leaf, subroot, root, proof = wanted[r["grp"], r["id"]]
        assert (r["leaf"], r["subroot"], r["root"], r["tree"]) == (leaf, subroot, root, r["id"] + 1)
        assert [(s["left"], s["right"]) for s in r["proof"]] == proof
        assert r["folded"] == root
        assert r["sums"] == digest(*[d for left, right in proof for d in left + right])


def test_row_digest_and_changed_rows(spark):
    rows = [(1, "a", None), (2, "é:", "x"), (3, "", ""), (3, "", "")]
    docs = spark.createDataFrame(rows, "id long, a string, b string")
    leaves = docs.withColumn("digest", manifest.row_digest(docs.id, docs.a, docs.b))
    proved = manifest.build_manifest(leaves, "b", "id", "digest")
    found = sorted(r["leaf"] for r in proved.collect())
    assert found == sorted([digest("1:1", "1:a", "-"), digest("1:2", "3:é:", "1:x"), digest("1:3", "0:", "0:"), digest("1:3", "0:", "0:")])
    changed = proved.select((manifest.folded_root(manifest.row_digest(proved.id)) == proved.root).alias("same"))
    assert not any(r["same"] for r in changed.collect())


def test_empty_table(spark):
    assert manifest.build_manifest(spark.createDataFrame([], "g string, k long, d string"), "g", "k", "d").isEmpty()
