"""Links and components of vectors against a comparison of all pairs."""

import math

import numpy as np

from blendline.llm.vectors import near_vectors


def brute_force(rows, threshold=0.98):
    usable = [(i, np.array(v, dtype=float) / np.linalg.norm(v), label) for i, v, label in rows
              if v and label is not None and None not in v and np.isfinite(v).all() and any(v)]
    links = {i: set() for i, *_ in rows}
    for i, v, label in usable:
        for j, w, other in usable:
            if i != j and label == other and len(v) == len(w) and v @ w >= threshold:
                links[i].add(j)
    root = {i: i for i in links}
    while True:
        before = dict(root)
        for i, others in links.items():
            root[i] = min([root[i], *(root[j] for j in others)])
        if before == root:
            return {i: (len(links[i]), root[i]) for i in links}


def test_links_equal_those_of_all_pairs(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=24), i % 3) for i in range(600)]
    near = lambda v, scale: v + scale * rng.normal(size=24) * np.linalg.norm(v) / 5
    rows += [(1000 + i, near(rows[i][1], 0.05), rows[i][2]) for i in range(0, 200, 3)]
    rows += [(2000 + i, near(rows[7][1], 0.12), rows[7][2]) for i in range(300)]
    rows += [(3000 + i, rows[11][1], rows[11][2]) for i in range(40)]
    rows = [(i, v.astype(np.float32).tolist(), label) for i, v, label in rows]
    rows += [(4000, None, 1), (4001, [0.0] * 24, 1), (4002, [None] + rows[0][1][1:], 0),
             (4003, [float("nan")] * 24, 1), (4004, rows[11][1], None), (4005, [1.0, 2.0], 1),
             (4006, [2.0, 4.0], 1), (4007, [], 1), (4008, [float("inf")] * 24, 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: (r.n_links, r.component_id)
           for r in near_vectors(df.selectExpr("*", "1 unit", "2 kind")).collect()}
    expected = brute_force(rows)
    assert set(got) == set(expected)
    assert sum(got[i] != expected[i] for i in got) <= 0.01 * len(got)
    assert all(got[i] == (0, i) for i in (4000, 4001, 4002, 4003, 4004, 4007, 4008))


def at_cosine(rng, vector, cosine):
    """A random vector at the given cosine to a unit vector."""
    other = rng.normal(size=len(vector))
    other -= (other @ vector) * vector
    return cosine * vector + math.sqrt(1 - cosine**2) * other / np.linalg.norm(other)


def test_clumps_of_almost_equal_vectors_are_linked(spark):
    rng = np.random.default_rng(3)
    rows = [(1000 + i, rng.normal(size=24)) for i in range(200)]
    one = rows[0][1] / np.linalg.norm(rows[0][1])
    for start, centre in ((0, one), (100, at_cosine(rng, one, 0.985))):
        rows += [(start + i, at_cosine(rng, centre, 1 - 1e-8)) for i in range(12)]
    df = spark.createDataFrame([(i, v.tolist(), 1) for i, v in rows[1:]],
                               "vec_id long, embedding array<double>, label int")
    got = {(r.n_links, r.component_id) for r in near_vectors(df).where("vec_id < 1000").collect()}
    assert got == {(23, 0)}


def test_rare_pairs_in_a_large_table_are_found(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(20_000, 16))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    rows += [(100_000 + i, at_cosine(rng, vectors[i], 0.981).tolist(), 1) for i in range(60)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r.component_id for r in near_vectors(df).where("n_links > 0").collect()}
    assert sum(found.get(100_000 + i) == i for i in range(60)) >= 59


def test_empty_table(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert near_vectors(df).count() == 0
