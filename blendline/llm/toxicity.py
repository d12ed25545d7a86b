"""Toxicity scores of whole texts by a recurrent network (``gru``).

The network learns from a bounded sample of labelled documents, chosen by hash, and
reads nothing but their text. Every overlapping window of every text is scored. Null
texts and texts without words score 0, as does every text if the labels do not show
both kinds. Repeated ids and texts are scored row by row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from blendline.llm.gru import Model, scores, train
from blendline.llm.tables import add_text_columns, read_table

#: Labelled documents learnt from, of either label.
SAMPLE = 1000
TOXIC_FROM = 0.5


def held_out(doc_id: Column) -> Column:
    """The fifth of the labels that is kept for measuring and never learnt."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, most: int) -> pa.Table:
    """Texts with their label (0 or 1), at most ``most`` of either, chosen by hash."""
    known = labels.select("doc_id", F.col(label).cast("int").alias("target")).where(
        "doc_id is not null")
    sides = [known.where(F.col("target") == side).orderBy(F.xxhash64("doc_id"), "doc_id")
             .limit(most) for side in (0, 1)]
    chosen = sides[0].union(sides[1])  # at most twice ``most`` rows
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "target").orderBy(
        "doc_id").toArrow()


def fit_toxicity(documents: DataFrame, labels: DataFrame, most: int = SAMPLE) -> Model | None:
    """Train on the sampled texts; None if they do not hold both labels.

    The sample shows both labels equally often. The scores are moved halfway to the
    rarer label's real share, which spares clean texts at little loss of toxic ones.
    """
    sample = labelled_sample(documents, labels, "toxic", most)
    targets = np.asarray(sample["target"], dtype=np.float32)
    if len(np.unique(targets)) < 2:
        return None
    model = train(pa.array(sample["text"].to_pylist(), pa.string()), targets)
    share = labels.agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    model["shift"] += np.float32(0.5 * np.log(share / (1 - share)))
    return model


def score_toxicity(documents: DataFrame, model: Model | None, output: str = "toxicity"
                   ) -> DataFrame:
    """Add the probability that a text is toxic."""
    if model is None:
        return documents.withColumn(output, F.lit(0.0))
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return add_text_columns(documents, "text", [StructField(output, DoubleType())],
                            lambda texts: [pa.array(scores(shared.value, texts), pa.float64())])


def reject_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not found toxic."""
    model = fit_toxicity(documents, labels.where(~held_out(F.col("doc_id"))))
    scored = score_toxicity(documents, model, "toxicity score")
    return scored.where(F.col("toxicity score") < TOXIC_FROM).select(
        *(f"`{c}`" for c in documents.columns))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its toxicity score, the verdict, and whether a label of it
    would have been held out."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    scored = score_toxicity(documents, fit_toxicity(documents, labels), "score")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
