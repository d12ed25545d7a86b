"""Manifests against trees hashed in one go. All rows are made up."""

from hashlib import sha256

import pytest

from blendline.llm import merkle

LEAVES = "`group` string, id long, leaf string, claim string"


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def tree(nodes):
    """The root, and per node the siblings of each level."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            start = place - place % 3
            proofs[i] += [n for j, n in enumerate(nodes[start:start + 3], start) if j != place]
            at[i] = place // 3
        nodes = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], proofs


@pytest.mark.parametrize("levels", [0, 1, 2])
def test_proofs_equal_those_of_whole_trees(spark, levels):
    """Groups of 1 to 31 leaves with blocks of 1, 3 and 9, so that subtrees end early."""
    sizes = {None: 31, "": 1, "a": 2, "b": 10, "Z": 27, "é": 4}
    rows = [(group, i, digest(f"{group}/{i}"), "wrong" if i % 5 == 4 else None)
            for group, size in sizes.items() for i in range(size)]
    order = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    parts = {g: tree([r[2] for r in rows if r[0] == g]) for g in order}
    root, above = tree([parts[g][0] for g in order])
    expected = {}
    for group, i, leaf, claim in rows:
        proof = parts[group][1][i] + above[order.index(group)]
        expected[leaf] = (i, parts[group][0], root, digest(*proof), claim is None)
    got = merkle.merkle_manifest(spark.createDataFrame(rows[::-1], LEAVES).repartition(3), levels).collect()
    assert len(got) == len(rows)
    assert {r.leaf: (r.id, r.subroot, r.root, r.proof_sha256, r.folded_root == r.root) for r in got} == expected


def test_odd_rows(spark):
    assert merkle.merkle_manifest(spark.createDataFrame([], LEAVES)).isEmpty()
    one = merkle.merkle_manifest(spark.createDataFrame([(None, None, "x", None)], LEAVES)).first()
    assert (one.leaf, one.subroot, one.root, one.folded_root) == ("x",) * 4
    assert one.proof_sha256 == digest("")
    twice = spark.createDataFrame([("g", 1, "y", None), ("g", 1, "x", None), ("g", 1, "x", None)], LEAVES)
    assert {r.root for r in merkle.merkle_manifest(twice).collect()} == {digest("x", "x", "y")}


def test_row_hash_tells_values_apart(spark):
    rows = spark.createDataFrame([(1, "é"), (1, None), (None, ""), (None, "-")], "a long, b string")
    assert [r[0] for r in rows.select(merkle.row_hash(["a", "b"])).collect()] == [
        digest("1:12:é"), digest("1:1-"), digest("-0:"), digest("-1:-")]
