"""Every stage's decisions take effect. Secrets and insults are made up."""

import corpus_pipeline
from blendline.llm.bpe import BytePairCodec, read_vocabulary
from test_toxicity import made_up_texts


def test_stages_run_in_order_and_keep_clean_documents(spark, tmp_path):
    texts, targets = made_up_texts(400, 4)
    rows = [(i, t, "en", f"s{i % 4}", len(t)) for i, t in enumerate(texts)]
    clean = [r for r, y in zip(rows, targets) if y == 0]
    rows += [(1000 + i, r[1], *r[2:]) for i, r in enumerate(clean[:20])]
    rows += [(2000, clean[30][1] + " secret=abcdefgh12345", "en", "s1", 1), (2001, None, None, None, None)]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"
                          ).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(y)) for i, y in enumerate(targets)], "doc_id long, toxic int"
                          ).write.parquet(f"{folder}/labels.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        docs = corpus_pipeline.saved(out, "test-stage")
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    bad = {i for i, y in enumerate(targets) if y}
    assert len(bad & set(kept["toxicity"])) < 15
    assert len({r[0] for r in clean} - set(kept["toxicity"])) < 15
    near = kept["near duplicates"]
    assert not {i for i in near if 1000 <= i < 1020 and clean[i - 1000][0] in near}
    assert 2001 in near and not any("abcdefgh12345" in (t or "") for t in kept["secrets"].values())
    tokens = corpus_pipeline.tokenize(spark, docs, folder)
    codec = BytePairCodec(read_vocabulary())
    assert {(r.doc_id, codec.decode(r.token_ids)) for r in tokens.collect()} == \
        {(i, t or "") for i, t in kept["source mix"].items()}


def test_a_copy_with_a_long_footer_is_a_near_duplicate(spark, documents):
    words = [f"w{i}" for i in range(104)]
    footer = [f"footer{i}" for i in range(22)]
    docs = documents([(1, " ".join(words)), (2, " ".join(words + footer)),
                      (3, " ".join(words[:60] + footer))])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert {r.doc_id for r in kept.collect()} == {1, 3}


def test_one_row_stays_of_copies_with_equal_missing_or_reused_ids(spark, documents):
    old, new, lone = ("a b c d e f g h", "p q r s t u v w", "k l m n o p q r")
    docs = documents([(7, old), (7, old), (None, old), (3, old), (None, lone), (None, lone),
                      (9, old), (9, new), (None, None), (None, None)])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(3, old), (None, lone), (9, new), (None, None), (None, None)], key=str)
