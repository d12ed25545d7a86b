"""Near-duplicate vectors of equal label, found by refining a neighbour graph.

Each vector keeps a short list of its nearest known neighbours. A round proposes new
ones in two ways: vectors that fall into the same cell of random hyperplanes are
compared, and so are the neighbours of each vector with one another (NN-descent). Short
lists can be full of links, so all vectors that links connect where they meet are also
noted as joined, whatever their lists hold.

There are at least so many rounds that two linked vectors share a cell with a probability
of ``RECALL``. Rounds then go on until one joins nothing new and, by comparison of a sample
with all vectors, nearly all links lie within components. The members of each component
are compared exactly, in blocks.

Equal vectors form one class before all this. Vectors that are null, zero or hold null or
non-finite components link with nothing, nor do vectors without a label or of different
lengths. Rows that repeat an id keep their own link counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blendline.llm.components import connected_components
from blendline.llm.jaccard import connecting_links, in_blocks
from blendline.llm.tables import read_table, saved

THRESHOLD = 0.98
NEIGHBOURS = 6
GROUP_MEMBERS = 128
CELL_MEMBERS = 48
TABLES = 3
#: Cells with too many vectors are split by up to so many more hyperplanes.
FINER_BITS = 16
AUDITED = 256
RECALL = 0.99


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """Add ``unit``, the vector at length 1 as packed doubles, or null if it has none."""
    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = []
            for value in batch.column(1):
                values = np.array(value.as_py() or [0], dtype=np.float64)
                with np.errstate(all="ignore"):
                    values = values / np.abs(values).max()
                    length = np.linalg.norm(values)
                    units.append((values / length).tobytes() if np.isfinite(length) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(units, pa.binary())],
                ["vec_id", "label", "unit"])

    source = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"),
                            F.col("label").cast("string"))
    return source.mapInArrow(scale, "vec_id long, label string, unit binary")


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.float64).reshape(len(column), -1)


def tables_needed(bits: int, threshold: float) -> int:
    """How many hyperplane tables let linked vectors share a cell nearly always."""
    together = (1 - math.acos(threshold) / math.pi) ** bits
    return math.ceil(math.log(1 - RECALL) / math.log1p(-together)) if together < 1 else 1


def cells(classes: DataFrame, bits: int, seed: int) -> DataFrame:
    """The cell of every vector in each of several random hyperplane tables."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, kinds, found, finer = [], [], [], []
            units = batch.column(2).to_pylist()
            sizes = np.array([len(u) for u in units])
            for size in np.unique(sizes):
                here = np.flatnonzero(sizes == size)
                rows = np.frombuffer(b"".join(units[i] for i in here)).reshape(len(here), -1)
                planes = np.random.default_rng([seed, size]).normal(
                    size=(rows.shape[1], TABLES * (bits + FINER_BITS)))
                sides = (rows @ planes > 0).reshape(len(here), TABLES, -1)
                codes = sides[:, :, :bits] @ (1 << np.arange(bits)) * TABLES + np.arange(TABLES)
                found.append(codes.ravel())
                finer.append((sides[:, :, bits:] @ (1 << np.arange(FINER_BITS))).ravel())
                ids.append(np.repeat(np.asarray(batch.column(0))[here], TABLES))
                kinds.append(np.repeat(np.array(batch.column(1).to_pylist())[here], TABLES))
            if ids:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(ids)), pa.array(np.concatenate(kinds), pa.string()),
                     pa.array(np.concatenate(found)), pa.array(np.concatenate(finer))],
                    ["vec_id", "kind", "cell", "finer"])

    placed = saved(classes.select("vec_id", "kind", "unit").mapInArrow(
        place, "vec_id long, kind string, cell long, finer long").select(
        "vec_id", F.concat_ws("/", "kind", "cell").alias("meeting"), "finer"), "cells")
    large = placed.groupBy("meeting").agg(F.count("*").alias("members")).where(
        F.col("members") > GROUP_MEMBERS).select("meeting", F.least(F.lit(FINER_BITS), F.ceil(
            F.log2(F.col("members") / CELL_MEMBERS))).cast("int").alias("more"))
    part = F.pmod("finer", F.pow(F.lit(2), "more").cast("long"))
    return placed.join(large, "meeting", "left").select(
        "vec_id", F.concat_ws("/", "meeting", part).alias("meeting"))


def compare_meetings(members: DataFrame, classes: DataFrame, seed: int,
                     threshold: float) -> DataFrame:
    """The best neighbours (``a``, ``b``, ``cosine``) of vectors among those they meet, and
    without a cosine, pairs that links between those connect.

    Larger meetings are dealt to parts at random, anew in every round.
    """
    members = saved(members, "meetings")
    sizes = saved(members.groupBy("meeting").agg(F.count("*").alias("members"))
                  .where("members > 1"), "meeting-sizes")
    part = F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.ceil(F.col("members") / GROUP_MEMBERS))

    def compare(table: pa.Table) -> pa.Table:
        ids, units = np.asarray(table["vec_id"]), matrix(table["unit"])
        cosines = units @ units.T
        cosines[ids[:, None] == ids] = -2
        most = min(NEIGHBOURS, len(ids) - 1)
        best = np.argpartition(-cosines, most - 1, axis=1)[:, :most] if most else \
            np.zeros((len(ids), 0), dtype=np.int64)
        joined = connecting_links(ids, cosines >= threshold)
        return pa.concat_tables([
            pa.table({"a": np.repeat(ids, most), "b": ids[best].ravel(),
                      "cosine": np.take_along_axis(cosines, best, axis=1).ravel()}),
            joined.append_column("cosine", pa.nulls(len(joined), pa.float64()))])

    return saved(members.join(sizes, "meeting").withColumn("part", part).join(
        classes.select("vec_id", "unit"), "vec_id").groupBy("meeting", "part").applyInArrow(
        compare, "a long, b long, cosine double").where("cosine is null or cosine > 0"), "compared")


def refine(classes: DataFrame, lists: DataFrame | None, bits: int, seed: int,
           threshold: float) -> tuple[DataFrame, DataFrame]:
    """One round: better neighbour lists from shared cells, then from shared neighbours;
    and the pairs that links were found to connect."""
    joined = []
    for step in ("cells", "neighbours"):
        if step == "cells":
            members = cells(classes, bits, seed)
        else:
            both = lists.select("a", "b").union(lists.select("b", "a")).union(
                lists.select("a", F.col("a").alias("b"))).distinct()
            members = both.select(F.col("b").alias("vec_id"), F.col("a").cast("string")
                                  .alias("meeting"))
        found = compare_meetings(members, classes, seed, threshold)
        joined.append(found.where("cosine is null").select("a", "b"))
        pairs = found.where("cosine is not null")
        pairs = pairs if lists is None else pairs.union(lists)
        ranked = pairs.distinct().groupBy("a").agg(F.slice(F.sort_array(F.collect_set(
            F.struct("cosine", "b")), asc=False), 1, NEIGHBOURS).alias("best"))
        lists = saved(ranked.select("a", F.inline("best")).select("a", "b", "cosine"),
                      "neighbour-lists")
    return lists, joined[0].union(joined[1])


def link_recall(classes: DataFrame, roots: DataFrame, threshold: float) -> float:
    """The share of a sample's links, by comparison with all vectors, within components."""
    placed = saved(classes.join(roots, classes.vec_id == roots.id, "left").select(
        "vec_id", "kind", "unit", F.coalesce("root", "vec_id").alias("root")), "placed-vectors")
    asked = {}
    for row in placed.orderBy(F.xxhash64("vec_id", F.lit(1))).limit(AUDITED).collect():
        asked.setdefault(row.kind, []).append((row.vec_id, row.unit, row.root))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = np.array(batch.column(1).to_pylist())
            for kind in set(kinds) & set(asked):
                part = batch.filter(pa.array(kinds == kind))
                ids, units, own = zip(*asked[kind])
                near = matrix(part.column(2)) @ np.frombuffer(b"".join(units)).reshape(
                    len(ids), -1).T >= threshold
                near &= np.asarray(part.column(0))[:, None] != np.array(ids)
                known = near & (np.asarray(part.column(3))[:, None] == np.array(own))
                yield pa.RecordBatch.from_pydict({"links": pa.array([int(near.sum())]),
                                                  "known": pa.array([int(known.sum())])})

    row = placed.mapInArrow(count, "links long, known long").agg(
        F.sum("links").alias("links"), F.sum("known").alias("known")).first()
    return row.known / row.links if row.links else 1.0


def component_links(classes: DataFrame, roots: DataFrame, threshold: float) -> DataFrame:
    """Per class in a component, the number of vectors in the classes linked with it."""
    sizes = saved(roots.groupBy("root").agg(F.count("*").alias("members")), "component-sizes")
    members = classes.join(roots, classes.vec_id == roots.id).join(sizes, "root").select(
        F.col("vec_id").alias("doc_id"), "root", "members", "unit", "copies")

    def compare(table: pa.Table) -> pa.Table:
        units, own = matrix(table["unit"]), np.asarray(table["own"])
        near = units @ units.T >= threshold
        np.fill_diagonal(near, False)
        if own.min() != own.max() or table["first"][0] != table["second"][0]:
            near &= own[:, None] != own
        return pa.table({"vec_id": table["doc_id"], "links": near @ np.asarray(table["copies"])})

    return in_blocks(members, "members").groupBy("root", "first", "second").applyInArrow(
        compare, "vec_id long, links long").groupBy("vec_id").agg(F.sum("links").alias("links"))


def near_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Per vector ``n_links``, how many others reach the threshold with it, and
    ``component_id``, the smallest id that links lead to."""
    units = saved(unit_vectors(vectors), "unit-vectors")
    kind = F.concat_ws(":", F.octet_length("unit"), "label")
    usable = F.col("unit").isNotNull() & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    classes = saved(units.where(usable).groupBy(kind.alias("kind"), "unit").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vector-classes")
    most = classes.groupBy("kind").count().agg(F.max("count")).first()[0] or 0
    bits = max(1, round(math.log2(max(most, 1) / CELL_MEMBERS)))
    tables = tables_needed(bits, threshold)
    roots = connected_components(classes.sparkSession.createDataFrame([], "a long, b long"))
    lists, seed, joins, complete = None, 0, -1, most < 2
    while not complete:
        lists, joined = refine(classes, lists, bits, seed, threshold)
        roots = connected_components(joined.union(roots.select("id", "root")))
        seed, before, joins = seed + 1, joins, roots.where("id <> root").count()
        complete = seed * TABLES >= tables and joins == before and \
            link_recall(classes, roots, threshold) >= RECALL
    counts = saved(component_links(classes, roots, threshold), "component-links")
    described = saved(classes.join(counts, "vec_id", "left").join(
        roots, F.col("vec_id") == F.col("id"), "left").select(
        F.col("kind").alias("its_kind"), F.col("unit").alias("its_unit"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("root", "vec_id").alias("component_id")), "described-classes")
    return units.withColumn("kind", F.when(usable, kind)).join(
        described, (F.col("kind") == F.col("its_kind")) & (F.col("unit") == F.col("its_unit")),
        "left").select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                       F.coalesce("component_id", "vec_id").alias("component_id"))


def vector_components(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector: its links, its component, and whether it is the one to keep of it."""
    return near_vectors(read_table(spark, folder, "embeddings")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))
