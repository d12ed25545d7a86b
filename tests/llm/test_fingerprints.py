"""Likeness estimates against exact shares of common shingles."""

import numpy as np

from blendline.llm.fingerprints import add_fingerprints, likeness


def exact(one, other, size=5):
    sets = [{tuple(t.split()[i:i + size]) for i in range(max(len(t.split()) - size + 1, 1))}
            for t in (one, other)]
    return len(sets[0] & sets[1]) / len(sets[0] | sets[1])


def test_estimates_are_close_and_unbiased(spark):
    rng = np.random.default_rng(0)
    pairs = []
    for i in range(300):
        words = [f"w{n}" for n in rng.integers(0, 10**6, rng.choice([12, 60, 900]))]
        edited = list(words)
        cut = int(len(words) * rng.random())
        edited[cut:] = [f"x{n}" for n in rng.integers(0, 10**6, len(words) - cut)]
        pairs.append((i, " ".join(words), " ".join(edited)))
    df = spark.createDataFrame(pairs, "id int, one string, other string")
    both = add_fingerprints(add_fingerprints(df, "one", "a"), "other", "b")
    got = {r.id: r.near for r in both.select("id", likeness("a", "b").alias("near")).collect()}
    errors = np.array([got[i] - exact(one, other) for i, one, other in pairs])
    assert abs(errors.mean()) < 0.02 and np.abs(errors).mean() < 0.05


def test_odd_texts(spark):
    texts = [None, "", " \n", "one", "one", "two", "word " * 50_000]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    out = add_fingerprints(df.selectExpr("*", "1 as fingerprint"))
    found = [r.fingerprint for r in out.orderBy("id").collect()]
    assert found[:3] == ["", "", ""] and found[3] == found[4] != found[5]
    near = out.crossJoin(out.where("id = 3").selectExpr("fingerprint as f")).orderBy("id").select(
        likeness("fingerprint", "f")).collect()
    assert [r[0] for r in near[:5]] == [0, 0, 0, 1, 1] and near[5][0] < 0.3
    assert add_fingerprints(df.limit(0)).count() == 0
