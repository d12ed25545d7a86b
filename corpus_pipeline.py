"""Prepare a text corpus for training a language model.

Each stage takes the documents that the one before it kept, as ``documents`` with
the same columns, and its result is written before the next one reads it. Toxic
documents go, one of each group of near-equal documents stays, secrets are blacked
out, sources are mixed to their target weights (repeating or leaving out whole
documents), and the texts are turned into token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blendline.llm.bpe import encode_texts, read_vocabulary
from blendline.llm.jaccard import similar_documents
from blendline.llm.mixing import mix_documents
from blendline.llm.secrets import redact_secrets
from blendline.llm.tables import read_table, saved
from blendline.llm.toxicity import reject_toxic

#: Documents are near-equal if so many percent of their runs of so many words are shared.
NEAR_WORDS = 5
NEAR_PERCENT = 80
ROW = "row_number_in_corpus"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labels, does not reject."""
    return reject_toxic(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group, that with the smallest id; rows without a text stay.

    Rows are told apart by a number of their own, as ids may be missing or repeated.
    """
    rows = saved(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered-documents")
    groups = similar_documents(rows.select(F.col(ROW).alias("doc_id"), "text"),
                               NEAR_WORDS, NEAR_PERCENT).select(
        F.col("doc_id").alias(ROW), F.col("component_id").alias("group"))
    members = saved(groups.join(rows.select(ROW, "doc_id"), ROW), "near-duplicate-groups")
    first = members.groupBy("group").agg(F.min(F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)).alias("first")).select(
        f"first.{ROW}")
    others = members.join(first, ROW, "left_anti").select(ROW)
    return rows.join(others, ROW, "left_anti").select(*docs.columns)


def black_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced in their text."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(
        *docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mix_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, packed as 32-bit integers, ready for training."""
    encoded = encode_texts(docs.select("doc_id", "source", "text"), read_vocabulary())
    return encoded.select("doc_id", "source", "token_ids",
                          (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", black_out_secrets),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; the last stage's table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), "corpus-" + name.replace(" ", "-"))
    return docs
