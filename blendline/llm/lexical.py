"""Ranked lexical search: the best documents for each text of a query set, exactly.

Every task keeps an index of the documents it reads. Its posting lists, one per query
term, are cut into blocks of similar documents, and each block has a summary: the highest
impact of every term in it. A summary bounds what any document of the block can score for
a query, so a block is skipped for a query only if that bound stays below the score of the
worst document still among the query's best. All other documents are scored in full. All
lists are cut along the same clusters; a document's impacts and a block's summary are
therefore stored once and not once per term.

A term is a run of ASCII letters and digits and of characters beyond ASCII; only A-Z are
lower-cased. Terms are compared by 64-bit hashes. Scores are sums of whole numbers below
2**53, so their order of addition changes nothing.

Null and blank texts have no terms: such a document is never found, such a query finds
nothing. Equal scores are ordered by document id, missing ids last. Repeated rows count as
documents of their own. Queries are taken in parts, so what all tasks get stays bounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField

from blendline.llm.tables import add_text_columns, read_table, saved
from blendline.llm.words import LOWER, hash_spans, word_spans

BEST = 50
#: Queries whose terms are sent to all tasks at once.
PART_QUERIES = 1000
#: A task's index holds about so many postings before it is searched and dropped.
INDEX_POSTINGS = 150_000
BLOCK_DOCUMENTS = 64
#: Coordinates in which documents are compared for clustering.
DIRECTIONS = 64
NO_ID = np.iinfo(np.int64).max

#: Lower-case letters, with a space for all that separates terms.
TERM_LETTERS = LOWER.copy()
TERM_LETTERS[[c for c in range(128) if not chr(c).isalnum()]] = 32


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash per term of each text in order, and the number of terms per text."""
    data, starts, ends, counts = word_spans(texts, TERM_LETTERS)
    return hash_spans(data, starts, ends), counts


class QueryPart:
    """The distinct terms of some queries and, by term, the queries that hold it."""

    def __init__(self, ids: list, texts: list):
        hashes, counts = term_hashes(pa.array(texts, pa.large_string()))
        self.ids = ids
        pairs = np.unique(np.stack([hashes, np.repeat(np.arange(len(ids), dtype=np.uint64), counts)]),
                          axis=1)
        self.terms, self.holders = np.unique(pairs[0], return_counts=True)
        self.queries = pairs[1].astype(np.int64)
        self.first = np.cumsum(self.holders) - self.holders

    def totals(self, rows: np.ndarray, terms: np.ndarray, values: np.ndarray, n_rows: int,
               wanted: np.ndarray | None = None) -> np.ndarray:
        """Per row and query the sum of the row's values of terms that the query holds;
        of ``wanted`` pairs of rows and queries only, if given."""
        times = self.holders[terms]
        entry = np.repeat(np.arange(len(terms)), times)
        place = np.arange(len(entry)) - np.repeat(np.cumsum(times) - times, times)
        cell = rows[entry] * len(self.ids) + self.queries[self.first[terms[entry]] + place]
        if wanted is not None:
            use = wanted.reshape(-1)[cell]
            cell, entry = cell[use], entry[use]
        return np.bincount(cell, weights=values[entry], minlength=n_rows * len(self.ids)).reshape(
            n_rows, len(self.ids))


def term_vectors(documents: DataFrame, part: QueryPart) -> DataFrame:
    """Per document its number of terms, and which query terms it has how often."""
    known = documents.sparkSession.sparkContext.broadcast(part.terms)

    def count(texts: pa.Array) -> list[pa.Array]:
        hashes, lengths = term_hashes(texts)
        terms = known.value
        place = np.searchsorted(terms, hashes)
        place[place == len(terms)] = 0
        asked = terms[place] == hashes if len(terms) else np.zeros(len(hashes), dtype=bool)
        rows = np.repeat(np.arange(len(lengths)), lengths)[asked]
        pairs, times = np.unique(rows * max(len(terms), 1) + place[asked], return_counts=True)
        cuts = np.searchsorted(pairs // max(len(terms), 1), np.arange(1, len(lengths)))
        packed = [[piece.astype(np.int32).tobytes() for piece in np.split(values, cuts)]
                  for values in (pairs % max(len(terms), 1), times)]
        return [pa.array(lengths, pa.int64()), *(pa.array(p, pa.binary()) for p in packed)]

    fields = [StructField("n_terms", LongType()), StructField("terms", BinaryType()),
              StructField("times", BinaryType())]
    return add_text_columns(documents, "text", fields, count, keep=["doc_id"])


def document_frequencies(vectors: DataFrame, n_terms: int) -> np.ndarray:
    """How many documents have each query term, added up per task first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(n_terms, dtype=np.int64)
        for batch in batches:
            terms = np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype=np.int32)
            found += np.bincount(terms, minlength=n_terms)
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"term": pa.array(used, pa.int64()),
                                          "documents": pa.array(found[used], pa.int64())})

    counts = np.zeros(n_terms, dtype=np.int64)
    for term, found in vectors.select("terms").mapInArrow(
            count, "term long, documents long").groupBy("term").agg(F.sum("documents")).collect():
        counts[term] = found
    return counts


def similar_blocks(rows: np.ndarray, terms: np.ndarray, values: np.ndarray, n_rows: int) -> np.ndarray:
    """A block number per document: each joins the sampled document that it is most similar
    to, and clusters are cut into blocks of ``BLOCK_DOCUMENTS``."""
    folded = np.bincount(rows * DIRECTIONS + terms % DIRECTIONS, weights=values,
                         minlength=n_rows * DIRECTIONS).reshape(n_rows, DIRECTIONS)
    folded /= np.maximum(np.linalg.norm(folded, axis=1, keepdims=True), 1)
    centres = folded[::BLOCK_DOCUMENTS]
    order = np.argsort((folded @ centres.T).argmax(axis=1), kind="stable")
    block = np.empty(n_rows, dtype=np.int64)
    block[order] = np.arange(n_rows) // BLOCK_DOCUMENTS
    return block


class BestDocuments:
    """The best documents of each query among those seen so far."""

    def __init__(self, part: QueryPart, best: int):
        self.part, self.best = part, best
        self.found = np.zeros((3, 0), dtype=np.int64)  # query, score, document
        self.worst = np.ones(len(part.ids))

    def search(self, ids: np.ndarray, rows: np.ndarray, terms: np.ndarray, impacts: np.ndarray,
               weights: np.ndarray) -> None:
        """Index some documents and search them for all queries."""
        values = (weights[terms] * impacts).astype(np.float64)
        block = similar_blocks(rows, terms, values, len(ids))
        n_blocks = int(block.max()) + 1
        # Summaries: the highest value of each term in each block.
        key = block[rows] * len(weights) + terms
        order = np.argsort(key, kind="stable")
        first = np.flatnonzero(np.diff(key[order], prepend=-1))
        highest = np.maximum.reduceat(values[order], first) if len(first) else values
        summary = key[order][first]
        bounds = self.part.totals(summary // len(weights), summary % len(weights), highest, n_blocks)
        possible = bounds >= self.worst
        scores = self.part.totals(rows, terms, values, len(ids), possible[block])
        document, query = np.nonzero(scores >= self.worst)
        new = np.stack([query, scores[document, query].astype(np.int64), ids[document]])
        self.found = self.kept(np.concatenate([self.found, new], axis=1))

    def kept(self, found: np.ndarray) -> np.ndarray:
        query, score, document = found
        found = found[:, np.lexsort((document, -score, query))]
        start = np.searchsorted(found[0], np.arange(len(self.worst) + 1))
        found_of = np.arange(found.shape[1]) - start[found[0]]
        full = np.flatnonzero(np.diff(start) >= self.best)
        self.worst[full] = found[1, start[full] + self.best - 1]
        return found[:, found_of < self.best]


def best_of_part(documents: DataFrame, part: QueryPart, best: int) -> DataFrame:
    """Each task's best documents per query, by the position of the query in the part."""
    vectors = saved(term_vectors(documents, part), "term-vectors")
    n_documents, n_terms = vectors.where("n_terms > 0").agg(
        F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(1))).first()
    frequencies = document_frequencies(vectors, len(part.terms))
    weights = np.floor(1000 * np.log((2 * n_documents + 2) / (2 * frequencies + 1))).astype(np.int64)
    known = documents.sparkSession.sparkContext.broadcast((part, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, weights = known.value
        results = BestDocuments(part, best)
        for batch in batches:
            ids = np.asarray(batch.column(0).fill_null(NO_ID))
            size = 50 + 50 * np.asarray(batch.column(1)) * n_documents // n_terms
            terms, times = (batch.column(i).to_pylist() for i in (2, 3))
            ends = np.cumsum([len(t) // 4 for t in terms])
            start = 0
            while start < len(ids):
                before = ends[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(ends, before + INDEX_POSTINGS, "right")))
                term, tf = (np.frombuffer(b"".join(v[start:stop]), dtype=np.int32).astype(np.int64)
                            for v in (terms, times))
                rows = np.repeat(np.arange(stop - start), np.diff(ends[start:stop], prepend=before))
                impacts = 1_000_000_000 * tf // (1000 * tf + 20 * size[start:stop][rows])
                results.search(ids[start:stop], rows, term, impacts, weights)
                start = stop
        query, score, document = results.found
        yield pa.RecordBatch.from_pydict({
            "query": pa.array(query, pa.int64()), "score": pa.array(score, pa.int64()),
            "doc_id": pa.array(document, pa.int64(), mask=document == NO_ID)})

    return vectors.where("length(terms) > 0").mapInArrow(
        search, "query long, score long, doc_id long")


def best_documents(documents: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` highest-scoring documents (``doc_id``, ``text``) for each of the queries
    (``item_id``, ``text``): ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Fewer are returned if fewer share a term with the query.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    parts = max(1, -(-queries.count() // PART_QUERIES))
    number = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    found = []
    for i in range(parts):
        rows = queries.where(number == i).select("item_id", "text").collect()
        if not rows:
            continue
        part = QueryPart([r["item_id"] for r in rows], [r["text"] for r in rows])
        names = documents.sparkSession.createDataFrame(
            list(enumerate(part.ids)), f"query long, item_id {queries.schema['item_id'].dataType.simpleString()}")
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        found.append(best_of_part(documents, part, best).withColumn(
            "rank", F.row_number().over(order)).where(F.col("rank") <= best).join(
            F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    if not found:
        return queries.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"),
                              F.lit(0).cast("long").alias("score")).limit(0)
    return reduce(DataFrame.unionByName, found)


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that resemble each benchmark item most, best first."""
    return best_documents(read_table(spark, folder, "documents"),
                          read_table(spark, folder, "benchmark"))
