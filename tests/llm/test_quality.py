"""Accuracy of the quality vote on held-out labels, and odd rows."""

from pyspark.sql import functions as F

from blendline.llm.quality import quality_scores, score_quality
from blendline.llm.tables import read_table


def test_held_out_labels(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    scored = quality_scores(spark, folder).join(read_table(spark, folder, "labels"), "doc_id")
    rows = scored.where("held_out").groupBy("quality").agg(
        F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("right"))
    assert {r.quality: r.right > 0.95 for r in rows.collect()} == {0: True, 1: True}


def test_odd_rows(spark, documents):
    good = [(i, f"A plain line of words, number {i}.\nAnd one more.") for i in range(20)]
    bad = [(100 + i, "### | %%% | $$$ | " * (i + 1)) for i in range(20)]
    odd = [(None, "A plain line of words."), (200, None), (201, ""), (202, "# | " * 90_000),
           (3, good[3][1])]
    labels = spark.createDataFrame([(i, int(i < 100)) for i, _ in good + bad] + [(None, 1)],
                                   "doc_id long, quality int")
    df = documents(good + bad + odd).withColumn("quality", F.lit("clash"))
    rows = score_quality(df, labels).collect()
    assert len(rows) == 45 and all(0 <= r.quality <= 1 for r in rows)
    assert all(r.quality > 0.7 for r in rows if r.text and "plain" in r.text)
    assert all(r.quality < 0.7 for r in rows if r.text and "|" in r.text)
    assert score_quality(df, labels.limit(0)).where("quality = 0").count() == 45
    assert score_quality(df.limit(0), labels).count() == 0
