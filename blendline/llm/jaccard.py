"""Documents whose sets of word shingles are nearly equal, joined exactly.

Two sets are linked when their Jaccard similarity reaches a threshold. Candidates
come from prefixes of the sets in one global order, rare shingles first:

- Similar sets share a shingle in their prefixes. If it is rare, its posting list
  finds the pair, so prefixes index their rare shingles one by one.
- If the first shared shingle is frequent, so are all shared ones, as frequent
  shingles come last. Two similar sets differ in few shingles, so some ``k``
  shared ones stand next to each other in both orders, within a prefix that is
  extended by the possible differences. Runs of ``k`` frequent shingles are
  therefore indexed as combinations, which far fewer documents share.

How frequent a shingle is comes from counters over all documents, one per hash
bucket. They only set the order: errors cost time, never links.

Equal sets form one class before all this, and equal posting lists are joined
once. Small parity bitmaps of the sets, which bound how much two sets can share,
then leave only pairs that are similar or nearly so, and documents connected by such
pairs form clusters. Inside each cluster the sets themselves are compared. Members
of lists and clusters meet in blocks, so no task or row holds a whole list, and a
block returns links that connect its members, not all pairs. A few members stand in all
blocks of their group and so connect most of it at once; only members that stay apart from
the bulk are then compared with every other one.

Null and blank texts have no shingles and link with nothing. Rows without an id
take the component of their text and give it none. Rows that repeat an id count
as one document with several texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField

from blendline.llm.components import connected_components
from blendline.llm.tables import (add_text_columns, merge_join, possible_rows, read_table,
                                   saved)
from blendline.llm.words import mix, shingles, slices, word_hashes

SHINGLE_WORDS = 4
PERCENT = 85
#: Counters are bytes in so many buckets; more would sort a larger corpus better.
SKETCH_BITS = 24
SKETCH_BLOCK = 1 << 16
#: Shingles counted more often are indexed in combinations of this length.
FREQUENT = 16
COMBINED = 2
BLOCK_MEMBERS = 256
#: One in so many of a block's members stands in all other blocks of its group, too.
SHARED_MEMBERS = 8


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each text."""
    values, runs = shingles(*word_hashes(texts, lower=True), size)
    return [np.unique(part) for part in np.split(values, np.cumsum(runs)[:-1])]


def shingle_counters(texts: DataFrame, size: int) -> bytes:
    """How many documents have a shingle in each hash bucket, at most 255."""
    shift = np.uint64(64 - SKETCH_BITS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SKETCH_BITS, dtype=np.uint8)
        for batch in batches:
            for start, stop in slices(batch.column(0)):
                sets = shingle_sets(batch.column(0).slice(start, stop - start), size)
                found, times = np.unique(np.concatenate(sets) >> shift, return_counts=True)
                counts[found] = np.minimum(counts[found] + times, 255)
        blocks = counts.reshape(-1, SKETCH_BLOCK)
        used = np.flatnonzero(blocks.any(axis=1))
        yield pa.RecordBatch.from_pydict(
            {"block": pa.array(used, pa.int64()),
             "counts": pa.array([zlib.compress(blocks[b], 1) for b in used], pa.binary())})

    def merge(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SKETCH_BLOCK, dtype=np.int64)
        for batch in batches:
            for counts in batch.column(1):
                total += np.frombuffer(zlib.decompress(counts.as_py()), dtype=np.uint8)
        packed = zlib.compress(np.minimum(total, 255).astype(np.uint8), 1)
        yield pa.RecordBatch.from_pydict({"block": pa.array([key[0].as_py()], pa.int64()),
                                          "counts": pa.array([packed], pa.binary())})

    schema = "block long, counts binary"
    rows = texts.select("text").mapInArrow(count, schema).groupBy("block").applyInArrow(
        merge, schema).collect()
    counters = bytearray(1 << SKETCH_BITS)
    for block, counts in rows:
        counters[block * SKETCH_BLOCK:(block + 1) * SKETCH_BLOCK] = zlib.decompress(counts)
    return bytes(counters)


def prefix_keys(tokens: np.ndarray, counters: np.ndarray, percent: int) -> np.ndarray:
    """What one set is indexed under: rare shingles and frequent combinations."""
    n = len(tokens)
    counts = counters[tokens >> np.uint64(64 - SKETCH_BITS)]
    missing = n - -(-percent * n // 100)
    differing = (100 - percent) * n // percent
    reach = min(n, missing + (COMBINED - 1) * differing + COMBINED)
    order = np.lexsort((tokens, counts))
    tokens, counts = tokens[order], counts[order]
    rare = int(np.searchsorted(counts, FREQUENT, side="right"))
    single = tokens[:min(missing + 1, rare)]
    if rare > missing:
        return single
    run = tokens[rare:reach]
    if len(run) < COMBINED:  # then only an equal set could share its frequent ones
        return single
    combined = np.zeros(len(run) - COMBINED + 1, dtype=np.uint64)
    for k in range(COMBINED):
        combined = mix(combined + run[k:k + len(combined)])
    return np.append(single, combined)


def parity_bitmap(tokens: np.ndarray) -> bytes:
    """Bits that tell whether an odd number of a set's shingles falls on each place.

    There are at least two places per shingle. Where the bitmaps of two sets differ,
    one of them has a shingle that the other lacks.
    """
    width = max(64, 1 << int(2 * len(tokens) - 1).bit_length())
    places = (tokens & np.uint64(width - 1)).astype(np.int64)
    return np.packbits(np.bincount(places, minlength=width) & 1, bitorder="little").tobytes()


def near_by_bitmap(sizes: np.ndarray, bitmaps: list[bytes], percent: int) -> np.ndarray:
    """Which sets may reach the similarity with which, as far as bitmaps tell."""
    widths = np.array([len(b) for b in bitmaps])
    near = np.zeros((len(sizes), len(sizes)), dtype=bool)
    for width in np.unique(widths):
        # Similar sets have equal widths or one twice the other; that one is folded.
        here = np.flatnonzero((widths == width) | (widths == 2 * width))
        bits = np.stack([np.bitwise_xor.reduce(
            np.frombuffer(bitmaps[i], dtype=np.uint64).reshape(-1, width // 8)) for i in here])
        for row, i in enumerate(here):
            both = sizes[here] + sizes[i]
            common = np.minimum(np.minimum(sizes[here], sizes[i]), (
                both - np.bitwise_count(bits ^ bits[row]).sum(axis=1, dtype=np.int64)) // 2)
            near[i, here] |= 100 * common >= percent * (both - common)
    return near | near.T


def connecting_links(ids: np.ndarray, near: np.ndarray) -> pa.Table:
    """Links from each row to one row that it reaches through near ones."""
    root = np.arange(len(ids))
    while True:
        lowest = np.minimum(np.where(near, root[None, :], len(ids)).min(axis=1), root)
        if (lowest == root).all():
            break
        root = lowest
    other = root != np.arange(len(ids))
    return pa.table({"a": pa.array(ids[root][other], pa.int64()),
                     "b": pa.array(ids[other], pa.int64())})


def index_documents(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """Add to each document its ``n_shingles``, a 128-bit ``digest`` and a ``bitmap``
    of its set, and the ``keys`` it is indexed under."""
    counters = documents.sparkSession.sparkContext.broadcast(shingle_counters(documents, size))

    def index(texts: pa.Array) -> list[pa.Array]:
        table = np.frombuffer(counters.value, dtype=np.uint8)
        sets = shingle_sets(texts, size)
        digests = [np.array([s.sum(), mix(s).sum()], dtype=np.uint64).tobytes() for s in sets]
        keys = [prefix_keys(s, table, percent).view(np.int64) if len(s) else [] for s in sets]
        return [pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary()),
                pa.array([parity_bitmap(s) if len(s) else b"" for s in sets], pa.binary()),
                pa.array(keys, pa.list_(pa.int64()))]

    fields = [StructField("n_shingles", LongType()), StructField("digest", BinaryType()),
              StructField("bitmap", BinaryType()),
              StructField("keys", ArrayType(LongType()))]
    return add_text_columns(documents, "text", fields, index, keep=["doc_id"])


def in_blocks(members: DataFrame, size: str) -> DataFrame:
    """Pair up the member blocks of each group: rows repeat by ``first``, ``second``,
    one of which is their ``own``.

    A group of up to ``BLOCK_MEMBERS`` is one block, paired with itself.
    """
    parts = F.ceil(F.col(size) / BLOCK_MEMBERS)
    paired = members.withColumn("own", F.pmod(F.xxhash64("doc_id"), parts)).withColumn(
        "other", F.explode(F.sequence(F.lit(0), parts - 1)))
    return paired.withColumn("first", F.least("own", "other")).withColumn(
        "second", F.greatest("own", "other")).drop("other", size)


def block_links(members: DataFrame, keys: list[str], near: Callable[[pa.Table], np.ndarray]
                ) -> DataFrame:
    """Links between the members (``doc_id``) of each block that ``near`` connects. Those
    already connected (``root``) count as one and need no link."""
    def compare(table: pa.Table) -> pa.Table:
        roots = np.asarray(table["root"])
        links = connecting_links(roots, near(table) | (roots[:, None] == roots))
        return links.filter(pc.not_equal(links["a"], links["b"])).group_by(["a", "b"]).aggregate([])

    return members.groupBy(*keys).applyInArrow(compare, "a long, b long")


def connected_members(members: DataFrame, details: Callable[[DataFrame], DataFrame],
                      near: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """Components (``id``, ``root``) of the members (``group``, ``doc_id``) of all groups of
    known ``size``, of which ``near`` tells any two apart that do not belong together.

    ``details`` adds the columns that ``near`` reads. In a large group of similar documents
    rows and links grow with its size: each member is in one block, a few are in all. Any
    member left outside the largest component meets all others in a second step.
    """
    hashed, parts = F.xxhash64("doc_id"), F.ceil(F.col("size") / BLOCK_MEMBERS)
    own = F.pmod(hashed, parts)
    shared = (parts > 1) & (F.pmod(F.xxhash64("doc_id", F.lit(1)), parts * SHARED_MEMBERS) == 0)
    blocks = F.when(shared, F.sequence(F.lit(0), parts - 1)).otherwise(F.array(own))
    dealt = members.select("group", "doc_id", F.col("doc_id").alias("root"), F.explode(blocks).alias("block"))
    found = connected_components(block_links(details(dealt), ["group", "block"], near))

    large = members.where(F.col("size") > BLOCK_MEMBERS)
    if large.isEmpty():
        return found
    known = saved(merge_join(large, found, large.doc_id == found.id, "left").select(
        "group", "size", "doc_id", F.coalesce("root", "doc_id").alias("root")), "large-groups")
    components = known.groupBy("group", "root").agg(F.count("*").alias("members"))
    bulk = components.groupBy("group").agg(
        F.max(F.struct("members", "root")).alias("most"), F.sum("members").alias("all")).select(
        "group", F.col("most.root").alias("bulk"), (F.col("all") - F.col("most.members")).alias("apart"))
    rest = merge_join(known, bulk.where("apart > 0"), "group")
    turns = F.ceil(F.col("apart") / BLOCK_MEMBERS)
    outside = rest.where("root <> bulk").select(
        "group", "doc_id", "root", F.pmod(hashed, turns).alias("turn"),
        F.explode(F.sequence(F.lit(0), parts - 1)).alias("block"))
    everyone = rest.select("group", "doc_id", "root",
                           F.explode(F.sequence(F.lit(0), turns - 1)).alias("turn"), own.alias("block"))
    more = saved(block_links(details(outside.union(everyone)), ["group", "turn", "block"], near),
                 "links-of-large-groups")
    if more.isEmpty():
        return found
    return connected_components(more.union(found.select("id", "root")))


def posting_lists(postings: DataFrame) -> DataFrame:
    """Per key the number of its ``members``, their lowest and highest id and a ``mark``
    that tells different lists apart.

    Most keys have one posting, so sums made before the shuffle would save no rows and be
    several times as large as the postings. These are dealt by key as they are.
    """
    # Sums of half hashes: repeated ids cannot cancel each other, and no sum overflows.
    hashed = F.xxhash64("doc_id")
    mark = F.struct(F.sum(hashed.bitwiseAND(0xFFFFFFFF)), F.sum(F.shiftright(hashed, 32)))
    return postings.repartition("key").groupBy("key").agg(
        F.count("*").alias("members"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high"),
        mark.alias("mark"))


def candidate_clusters(indexed: DataFrame, percent: int) -> DataFrame:
    """Clusters (``root``) of the documents (``id``) that posting lists and bitmaps
    connect. Similar documents are always in one cluster."""
    postings = saved(indexed.select("doc_id", F.explode("keys").alias("key")), "postings")
    lists = posting_lists(postings)
    distinct = saved(lists.where("low < high").groupBy("members", "low", "high", "mark")
                     .agg(F.min("key").alias("key")).select("key", F.col("members").alias("size")),
                     "posting-lists")
    members = saved(merge_join(possible_rows(postings, distinct, "key"), distinct, "key").select(
        F.col("key").alias("group"), "doc_id", "size"), "list-members")
    bitmaps = indexed.select("doc_id", "n_shingles", "bitmap")

    def near(table: pa.Table) -> np.ndarray:
        return near_by_bitmap(np.asarray(table["n_shingles"]), table["bitmap"].to_pylist(), percent)

    return connected_members(members, lambda rows: merge_join(rows, bitmaps, "doc_id"), near)


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets reach the similarity with which, by products of 0/1 columns."""
    sizes = np.array([len(s) for s in sets])
    values, where = np.unique(np.concatenate(sets), return_inverse=True)
    rows = np.repeat(np.arange(len(sets)), sizes)
    shared = np.bincount(where, minlength=len(values)) > 1
    column = np.cumsum(shared) - 1
    use = shared[where]
    rows, columns = rows[use], column[where[use]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = 4096
    for start in range(0, int(shared.sum()), width):
        low, high = np.searchsorted(columns, [start, start + width])
        part = np.zeros((len(sets), width), dtype=np.float32)
        part[rows[low:high], columns[low:high] - start] = 1
        common += part @ part.T
    common = common.astype(np.int64)
    return 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)


def similar_in_clusters(documents: DataFrame, clusters: DataFrame, size: int,
                        percent: int) -> DataFrame:
    """Components of the documents of each cluster whose sets are similar."""
    sizes = clusters.groupBy("root").agg(F.count("*").alias("size"))
    members = saved(merge_join(clusters, sizes, "root").select(
        F.col("root").alias("group"), F.col("id").alias("doc_id"), "size"), "clusters")
    # The few others among them find no partner when the sets are joined with the members.
    texts = possible_rows(documents, members, "doc_id")

    def pack(column: pa.Array) -> list[pa.Array]:
        return [pa.array([s.tobytes() for s in shingle_sets(column, size)], pa.binary())]

    def near(table: pa.Table) -> np.ndarray:
        return linked([np.frombuffer(t.as_py(), dtype=np.uint64) for t in table["tokens"]], percent)

    packed = add_text_columns(texts, "text", [StructField("tokens", BinaryType())], pack, keep=["doc_id"])
    return connected_members(members, lambda rows: merge_join(rows, packed, "doc_id"), near)


def similar_documents(documents: DataFrame, size: int = SHINGLE_WORDS,
                      percent: int = PERCENT) -> DataFrame:
    """Per document its ``n_shingles`` and ``component_id``, the smallest id among
    the documents it is linked with, directly or through others."""
    if percent < 75:
        raise ValueError("combinations of two find all links from 75 percent upwards only")
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    indexed = saved(index_documents(documents, size, percent), "shingle-index")
    classes = saved(indexed.where("n_shingles > 0").groupBy("digest", "n_shingles").agg(
        F.min("doc_id").alias("class_id")), "shingle-classes")
    members = merge_join(indexed, classes, ["digest", "n_shingles"], "left")
    one_each = saved(members.where("doc_id = class_id").select(
        "doc_id", "n_shingles", "bitmap", "keys"), "shingle-sets")
    clusters = candidate_clusters(one_each, percent)
    roots = similar_in_clusters(documents, clusters, size, percent)
    return merge_join(members, roots, members.class_id == roots.id, "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "class_id", "doc_id").alias("component_id"))


def similarity_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the size of its shingle set and the component of documents
    that near-equal sets connect it with."""
    return similar_documents(read_table(spark, folder, "documents"))
