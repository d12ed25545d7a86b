"""Source mixing against targets worked out by repeated resharing."""

from collections import defaultdict

from blendline.llm.mixing import mix_documents, plan_mix, with_times


def reshared_targets(sizes, share=1.5, repeats=2):
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + \
        [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, open_, left = {}, set(order), share * sum(sizes.values())
    while open_:
        level = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if weight[s] * level > repeats * sizes[s]}
        if not over:
            return target | {s: weight[s] * level for s in open_}
        for s in over:
            target[s] = repeats * sizes[s]
            left -= target[s]
        open_ -= over
    return target


def corpus(spark):
    rows = []
    for i in range(3000):
        source = ["big", "b", "Z", None, "é", "tiny"][0 if i % 3 == 0 else i % 6]
        rows.append((i, None if i % 50 == 0 else "word " * (i % 40), source, "x"))
    rows += [(3000, "w " * 900, "tiny", "x"), (3001, "", "blank", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, hash string")


def test_taken_words_meet_the_targets(spark):
    sizes, plan = plan_mix(corpus(spark))
    rows = with_times(sizes, plan).collect()
    source_size, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        source_size[r.source] += r.size
        taken[r.source] += r.size * r.times
        assert 0 <= r.times <= 2
    expected = reshared_targets(source_size)
    for r in rows:
        assert r.source_size == source_size[r.source]
        assert abs(r.target - expected[r.source]) < 1e-6 * (1 + expected[r.source])
        assert abs(taken[r.source] - r.target) <= (900 if r.source == "tiny" else 40)


def test_mix_repeats_and_drops_whole_documents(spark):
    df = corpus(spark)
    sizes, plan = plan_mix(df)
    times = {r.doc_id: r.times for r in with_times(sizes, plan).collect()}
    mixed = mix_documents(df)
    assert mixed.columns == df.columns
    counts = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert counts == {i: n for i, n in times.items() if n}
    assert mix_documents(df.limit(0)).count() == 0


def test_blank_documents_are_taken_no_more_often_than_others(spark):
    rows = [(i, "w" if i % 20 == 19 else "", "small") for i in range(200)] + [(999, "w " * 5000, "large")]
    sizes, plan = plan_mix(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.times for r in with_times(sizes, plan).where("source = 'small'").collect()} == {2}
