"""The similarity join against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from blendline.llm import components, jaccard
from blendline.llm.components import connected_components
from blendline.llm.jaccard import prefix_keys, similar_documents


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 4]) for i in range(max(len(words) - 3, 1))} if words else set()


def smallest_reachable(links, ids):
    root = {i: i for i in ids}
    while True:
        before = dict(root)
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            return root


def made_up_corpus(seed):
    """Random word runs with copies, edited copies and passages shared by many."""
    rng = random.Random(seed)
    word = lambda: f"W{rng.randrange(300)}"
    passage = [word() for _ in range(30)]
    texts = [None, "", " \n ", "one two", "ONE two", "one two three", "é É x y z"]
    for _ in range(25):
        base = [word() for _ in range(rng.choice([5, 12, 40, 150]))]
        if rng.random() < 0.4:
            base[2:2] = passage
        for _ in range(rng.choice([1, 2, 8])):
            edited = list(base)
            for _ in range(rng.choice([0, 1, 2, 4])):
                edited[rng.randrange(len(edited))] = word()
            texts.append("  ".join(edited))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("seed, frequent, block", [(1, 32, 256), (2, 2, 7), (3, 0, 3)])
def test_components_equal_those_of_all_pairs(spark, documents, monkeypatch, seed, frequent, block):
    monkeypatch.setattr(jaccard, "FREQUENT", frequent)
    monkeypatch.setattr(jaccard, "BLOCK_MEMBERS", block)
    texts = made_up_corpus(seed)
    sets = [shingle_set(t) for t in texts]
    links = [(i, j) for i in range(len(sets)) for j in range(i)
             if sets[i] and sets[j]
             and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    expected = smallest_reachable(links, range(len(sets)))
    rows = similar_documents(documents(enumerate(texts)).selectExpr("*", "1 keys", "2 digest")
                             ).collect()
    assert {r.doc_id: r.component_id for r in rows} == expected
    assert {r.doc_id: r.n_shingles for r in rows} == dict(enumerate(map(len, sets)))


def test_similar_sets_always_share_a_key():
    rng = np.random.default_rng(0)
    counters = rng.integers(0, 64, 1 << jaccard.SKETCH_BITS).astype(np.uint8)
    for _ in range(3000):
        union = np.unique(rng.integers(0, 2**64 - 1, rng.integers(7, 120), dtype=np.uint64))
        lost = rng.permutation(len(union))[:int(len(union) * 0.15)]
        split = rng.integers(0, len(lost) + 1)
        one, other = (np.delete(union, part) for part in (lost[:split], lost[split:]))
        if len(lost):
            assert np.intersect1d(prefix_keys(one, counters, 85),
                                  prefix_keys(other, counters, 85)).size


def test_rows_without_or_with_repeated_ids(spark, documents):
    text = "a b c d e f g"
    rows = similar_documents(documents([(None, text), (4, text), (4, text), (9, text)])).collect()
    assert {r.component_id for r in rows} == {4} and len(rows) == 4
    assert similar_documents(documents([(1, text)]).limit(0)).count() == 0


def test_repeated_rows_keep_all_links(spark, documents):
    words = [f"w{i}" for i in range(16)]
    rows = [(1, words), (2, ["other", *words[1:]]), (3, [*words[:-1], "other"]), (9, [*words, "more"])]
    rows = [(i, " ".join(text)) for i, text in rows]
    found = similar_documents(documents(rows + rows)).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [
        (i, 1) for i in (1, 1, 2, 2, 3, 3, 9, 9)]


def test_components_of_paths_stars_and_cycles(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 140)] + \
        [(200, 205), (205, 203), (203, 200), (300, 300), (None, 5)]
    out = connected_components(spark.createDataFrame(links, "a long, b long"))
    got = {r.id: r.root for r in out.collect()}
    assert got == {i: 1 for i in range(1, 61)} | {i: 100 for i in range(100, 140)} | \
        {200: 200, 203: 200, 205: 200}


def test_rows_grow_with_the_size_of_a_group_of_near_copies(spark, documents, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_MEMBERS", 8)
    compared, links = [], jaccard.block_links

    def counted(members, keys, near):
        compared[-1] += members.count()
        return links(members, keys, near)

    monkeypatch.setattr(jaccard, "block_links", counted)
    for copies in (60, 120):
        base = [f"w{i}" for i in range(200)]
        texts = [" ".join([*base[:i], f"x{i}", *base[i + 1:]]) for i in range(copies)]
        compared.append(0)
        found = similar_documents(documents(enumerate(texts))).collect()
        assert {r.component_id for r in found} == {0}
    assert compared[1] < 2.7 * compared[0]


def test_only_fixed_size_bitmaps_are_sent_to_every_task(spark, documents, monkeypatch):
    """Whatever small files the tables have: in memory they grow with the corpus."""
    plans, save = [], jaccard.saved

    def planned(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    for module in (jaccard, components):
        monkeypatch.setattr(module, "saved", lambda df, purpose: save(planned(df), purpose))
    monkeypatch.setattr(jaccard, "BLOCK_MEMBERS", 4)
    base = [f"w{i}" for i in range(60)]
    texts = [" ".join([*base[:i], f"x{i}", *base[i + 1:]]) for i in range(0, 60, 3)]
    planned(similar_documents(documents(enumerate(texts)))).collect()
    sent = [line for plan in plans for line in plan.splitlines() if "BroadcastHashJoin" in line]
    assert sent and all("bitmapBucketNumber" in line for line in sent)


def test_postings_are_shuffled_as_they_are(spark):
    """Sums per key are larger than its postings, and most keys have only one."""
    postings = spark.createDataFrame([(1, 5), (2, 5), (3, 6)], "doc_id long, key long")
    lists = jaccard.posting_lists(postings)
    plan = lists._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "partial_" not in plan.split("Exchange")[1]
    assert sorted((r.key, r.members, r.low, r.high) for r in lists.collect()) == [
        (5, 2, 1, 2), (6, 1, 3, 3)]
