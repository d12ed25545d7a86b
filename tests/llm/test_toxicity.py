"""The recurrent network's gradients, and its accuracy on held-out labels."""

import numpy as np
import pyarrow as pa

from blendline.llm import gru
from blendline.llm.tables import read_table
from blendline.llm.toxicity import fit_toxicity, score_toxicity


def made_up_texts(n, seed):
    """Random words; every second text also has invented forms of a bad stem."""
    rng = np.random.default_rng(0)
    words = ["".join(rng.choice(list("aeiklmnorst"), 5)) for _ in range(400)]
    rng = np.random.default_rng(seed)
    texts, targets = [], np.arange(n) % 2
    for bad in targets:
        text = list(rng.choice(words, rng.integers(20, 200)))
        if bad:
            for _ in range(3):
                text.insert(rng.integers(len(text)), "vrugx" + "".join(rng.choice(list("abc"), 3)))
        texts.append(" ".join(text))
    return texts, targets.astype(np.float32)


def test_gradients_equal_differences():
    texts, targets = made_up_texts(6, 1)
    words = gru.Words(pa.array(texts))
    model = {k: v.astype(np.float64) for k, v in gru.new_model(3).items()}
    windows = words.windows[np.searchsorted(words.text, np.arange(6))]
    grad = gru.gradients(model, words, windows, targets)

    def loss():
        p = gru.sigmoid(gru.forward(model, words.vectors(model), windows))
        return -np.mean(np.where(targets == 1, np.log(p), np.log(1 - p)))

    for name, value in model.items():
        at = np.unravel_index(np.abs(grad[name]).argmax(), value.shape)
        before, step = value[at], 1e-3
        value[at] = before + step
        up = loss()
        value[at] = before - step
        down = loss()
        value[at] = before
        assert abs((up - down) / (2 * step) - grad[name][at]) < 2e-2 * abs(grad[name][at]) + 1e-4


def test_unseen_forms_are_found_and_odd_rows_have_scores(spark):
    texts, targets = made_up_texts(300, 2)
    rows = [(i, t) for i, t in enumerate(texts)]
    schema = "doc_id long, text string"
    labels = spark.createDataFrame([*((i, int(y)) for i, y in enumerate(targets)), (None, 1),
                                    (5, None)], "doc_id long, toxic int")
    model = fit_toxicity(spark.createDataFrame(rows, schema), labels)
    texts, targets = made_up_texts(200, 9)
    odd = [(1000, None), (1001, ""), (1002, "... 12"), (None, texts[0]),
           (1003, " ".join(texts * 20))]
    df = spark.createDataFrame(list(enumerate(texts)) + odd, schema).selectExpr("*", "'x' toxicity")
    out = {r.doc_id: r.toxicity for r in score_toxicity(df, model).collect()}
    right = np.mean([(out[i] >= 0.5) == (y == 1) for i, y in enumerate(targets)])
    assert right > 0.93
    assert out[1000] == out[1001] == out[1002] == 0 and out[1003] > 0.5
    assert fit_toxicity(df, labels.limit(0)) is None
    assert score_toxicity(df, None).where("toxicity = 0").count() == df.count()


def test_held_out_documents_of_the_test_tables(spark, data_dir):
    from pyspark.sql import functions as F
    from blendline.llm.toxicity import toxicity_scores
    folder = f"{data_dir}/sf0.1"
    scored = toxicity_scores(spark, folder).join(read_table(spark, folder, "labels"), "doc_id")
    wrong, rows = scored.where("held_out").agg(
        F.sum((F.col("predicted") != F.col("toxic")).cast("int")), F.count("*")).first()
    assert rows > 500 and wrong < 0.08 * rows
