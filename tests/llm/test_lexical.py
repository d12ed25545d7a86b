"""Ranked search against scoring every document for every query. All texts are made up."""

import math
import random
import re

from blendline.llm.lexical import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def by_scoring_all(rows, queries, best):
    terms = [(i, TERM.findall((text or "").translate(LOWER))) for i, text in rows]
    n = sum(bool(t) for _, t in terms)
    total = sum(len(t) for _, t in terms)
    df = {}
    for _, found in terms:
        for term in set(found):
            df[term] = df.get(term, 0) + 1
    out = set()
    for item, text in queries:
        scored = []
        for i, found in terms:
            size = 50 + 50 * len(found) * n // max(total, 1)
            score = 0
            for term in set(TERM.findall((text or "").translate(LOWER))) & set(found):
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df[term] + 1)))
                tf = found.count(term)
                score += weight * (1_000_000_000 * tf // (1000 * tf + 20 * size))
            if score > 0:
                scored.append((-score, i))
        out |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:best], 1)}
    return out


def test_finds_the_same_as_scoring_all(spark, documents, monkeypatch):
    """Small blocks and indexes, so that many of them can be skipped; copies make ties."""
    from blendline.llm import lexical
    monkeypatch.setattr(lexical, "PART_QUERIES", 5)
    rng = random.Random(3)
    words = [f"{a}{b}é"[: rng.choice([2, 3])] for a in "abcdefghij" for b in "KLmno"]
    topics = [rng.sample(words, 12) for _ in range(6)]
    text = lambda: rng.choice([" ", "-", "\n"]).join(rng.choices(rng.choice(topics), k=rng.randrange(1, 30)))
    rows = [(i, text()) for i in range(300)]
    rows += [(i + 300, rows[i % 3][1]) for i in range(40)] + [(900, None), (901, " .. "), (902, "k" * 5000)]
    queries = [(i, text()) for i in range(9)] + [(9, None), (10, "!"), (11, "nowhere"), (12, "K" * 5000)]
    table = spark.createDataFrame(queries, "item_id long, text string")
    got = best_documents(documents(rows).repartition(3), table, best=7)
    assert {tuple(r) for r in got.collect()} == by_scoring_all(rows, queries, 7)


def test_blocks_that_cannot_matter_are_skipped(monkeypatch):
    import numpy as np
    import pyarrow as pa

    from blendline.llm import lexical
    part = lexical.QueryPart([0], ["x y"])
    results = lexical.BestDocuments(part, 1)
    weights, wanted = np.array([1, 1]), []
    totals = part.totals
    part.totals = lambda *args: (wanted.append(args[4]) if len(args) > 4 else None, totals(*args))[1]
    for document, impact in ((1, 9), (2, 5), (3, 9)):
        results.search(np.array([document]), np.array([0, 0]), np.array([0, 1]), np.array([impact] * 2), weights)
    assert [w.any() for w in wanted] == [True, False, True]
    assert results.found.tolist() == [[0], [18], [1]]


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert best_documents(documents([(1, "a")]), none).isEmpty()
    assert best_documents(documents([]), some).isEmpty()


def test_rows_without_an_id_and_repeated_rows(spark, documents):
    table = spark.createDataFrame([("q", "word")], "item_id string, text string")
    got = best_documents(documents([(None, "word"), (5, "word"), (5, "word"), (2, "other")]), table).collect()
    assert [(r["rank"], r["doc_id"]) for r in sorted(got, key=lambda r: r["rank"])] == [(1, 5), (2, 5), (3, None)]
