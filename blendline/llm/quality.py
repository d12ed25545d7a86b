"""Text quality by a vote of the most similar labelled documents.

A document is described by the shapes of its text, not its topic: sequences of four
character classes (small and capital letters, digits, white space, each mark), and how
many of its three-word runs repeat. These terms are weighted by TF-IDF, with document
frequencies over the whole corpus, and reduced to latent dimensions by a singular value
decomposition of a bounded labelled sample. The sample's vectors go to every worker,
which computes the cosine of every document with every one of them, block by block, and
lets the nearest vote with a weight that grows with their similarity.

Null and empty texts have no terms and are equally near to every labelled document; some
of those vote on them, the same for all such texts. Repeated ids are scored row by row.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from blendline.llm.tables import add_text_columns, read_table
from blendline.llm.toxicity import labelled_sample
from blendline.llm.words import shingles, slices, word_hashes

#: Labelled documents kept as possible neighbours, of either label.
SAMPLE = 1500
SHAPE_TERMS = 1024
TERMS = SHAPE_TERMS + 1
LATENT = 48
NEIGHBOURS = 15
SHARPNESS = 8
GOOD_FROM = 0.7

#: Classes of bytes: letters and digits by kind, other ASCII characters as they are.
CLASSES = np.arange(256, dtype=np.uint32)
CLASSES[97:123] = CLASSES[128:] = 97
CLASSES[65:91] = 65
CLASSES[48:58] = 48


def term_counts(texts: pa.Array) -> np.ndarray:
    """How often each term occurs in each text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[
        texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8)[offsets[0]:offsets[-1]] if raw else np.zeros(0, "u1")
    sizes = np.diff(offsets)
    shape = np.concatenate([CLASSES[data], np.zeros(3, np.uint32)])
    codes = shape[:-3] | shape[1:-2] << 8 | shape[2:-1] << 16 | shape[3:] << 24
    term = (codes * np.uint32(0x9E3779B1) >> np.uint32(22)).astype(np.int64)
    counts = np.zeros((len(texts), TERMS))
    counts[:, :-1] = np.bincount(np.repeat(np.arange(len(texts)), sizes) * SHAPE_TERMS + term,
                                 minlength=len(texts) * SHAPE_TERMS).reshape(-1, SHAPE_TERMS)
    values, runs = shingles(*word_hashes(texts, lower=True), 3)
    rows = np.repeat(np.arange(len(texts)), runs)
    order = np.lexsort((values, rows))
    again = (np.diff(values[order]) == 0) & (np.diff(rows[order]) == 0)
    repeats = np.bincount(rows[order][1:][again], minlength=len(texts))
    counts[:, -1] = repeats / np.maximum(runs, 1) * sizes
    return counts


def document_frequencies(documents: DataFrame) -> tuple[int, np.ndarray]:
    """The number of documents, and of those with each term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = np.zeros(TERMS, dtype=np.int64), 0
        for batch in batches:
            for start, stop in slices(batch.column(0)):
                held += (term_counts(batch.column(0).slice(start, stop - start)) > 0).sum(axis=0)
                rows += stop - start
        yield pa.RecordBatch.from_pydict({"term": np.arange(-1, TERMS), "n": np.append(rows, held)})

    sums = dict(documents.select("text").mapInArrow(count, "term long, n long")
                .groupBy("term").agg(F.sum("n")).collect())  # a row for each of the fixed terms
    return sums.get(-1, 0), np.array([sums.get(t, 0) for t in range(TERMS)])


class Neighbours(NamedTuple):
    """What voting needs: term weights, latent axes, and the sample's vectors and labels."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def weighted(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """TF-IDF rows of length 1; texts without terms stay zero."""
    rows = np.sqrt(counts / np.maximum(counts[:, :-1].sum(axis=1, keepdims=True), 1)) * weights
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def latent(rows: np.ndarray, axes: np.ndarray) -> np.ndarray:
    vectors = rows @ axes
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
            ).astype(np.float32)


def fit_neighbours(texts: pa.Array, labels: np.ndarray, total: int, held: np.ndarray) -> Neighbours:
    """Latent axes and vectors of a labelled sample."""
    weights = np.log((1 + total) / (1 + held)) + 0.1
    rows = np.concatenate([weighted(term_counts(texts.slice(a, b - a)), weights)
                           for a, b in slices(texts)])
    axes = np.linalg.eigh(rows.T @ rows)[1][:, :-LATENT - 1:-1]
    return Neighbours(weights, axes, latent(rows, axes), labels.astype(np.float32))


def votes(model: Neighbours, texts: pa.Array) -> np.ndarray:
    """Each text's share of good neighbours, weighted by similarity."""
    cosines = latent(weighted(term_counts(texts), model.weights), model.axes) @ model.vectors.T
    most = min(NEIGHBOURS, len(model.labels))
    nearest = np.argpartition(-cosines, most - 1, axis=1)[:, :most]
    weights = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 1e-3) ** SHARPNESS
    return np.minimum((weights * model.labels[nearest]).sum(axis=1) / weights.sum(axis=1), 1.0)


def held_out(doc_id: Column) -> Column:
    """The quarter of the labels that is kept for measuring and never learnt."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def score_quality(documents: DataFrame, labels: DataFrame, most: int = SAMPLE,
                  output: str = "quality") -> DataFrame:
    """Add the share of good votes; without any labels every text scores 0."""
    sample = labelled_sample(documents, labels, "quality", most)
    if not sample.num_rows:
        return documents.withColumn(output, F.lit(0.0))
    model = documents.sparkSession.sparkContext.broadcast(fit_neighbours(
        pa.array(sample["text"].to_pylist(), pa.string()), np.asarray(sample["target"]),
        *document_frequencies(documents)))
    return add_text_columns(documents, "text", [StructField(output, DoubleType())],
                            lambda texts: [pa.array(votes(model.value, texts), pa.float64())])


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its quality score, the verdict, and whether a label of it would
    have been held out."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    return score_quality(documents, labels, output="score").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
