"""Mixing sources to target weights: how often each document is taken.

A source's target is its share of the whole mix, at most ``repeats`` times its
own size. Every document is taken as many whole times as fit the target, and the
rest of the target is filled with the documents whose hash lies below a
threshold. Thresholds come from histograms: sizes are summed by source and hash
bucket, the bucket in which the running sum passes the budget is found, and only
that bucket is summed again by its next hash bits. No document is sorted, and a
smaller budget always takes a subset of what a larger one takes.

Everything here is DataFrame functions. Documents without a source form a source
of their own, null or blank texts have size 0 and fill no budget, an empty table
gives an empty mix, and rows that repeat an id are taken or left together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blendline.llm.tables import read_table, saved

WORD = r"[^\x20\x09-\x0D]+"
BUCKET_BITS = 12
#: Refinements of the boundary bucket: 36 hash bits tell 10**10 documents apart.
LEVELS = 3


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def document_hash(doc_id: Column) -> Column:
    """The 36-bit hash that orders the documents of a source."""
    return F.shiftrightunsigned(F.xxhash64(doc_id), 64 - BUCKET_BITS * LEVELS)


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give sources in code point order, null last, the weights in turn.

    The position of a source is the number of sources before it, counted in
    ranges so that no task sorts all names.
    """
    ranged = saved(sources.repartitionByRange(F.col("source").asc_nulls_last())
                   .withColumn("range", F.spark_partition_id()), "mix-sources")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("range").agg(F.count("*").alias("n")).select(
        "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("range").orderBy(F.col("source").asc_nulls_last())
    place = F.row_number().over(inside) - 1 + F.col("offset")
    chosen = F.element_at(F.array(*(F.lit(float(w)) for w in weights)),
                          (place % len(weights) + 1).cast("int"))
    return ranged.join(offsets, "range").select("source", "source_size", chosen.alias("weight"))


def source_targets(sources: DataFrame, share: float, repeats: float) -> DataFrame:
    """Add ``target`` to sources with a size and a weight.

    Targets are proportional to the weights and sum to ``share`` of all sizes;
    a target above ``repeats`` times its source's size is cut to that, and the
    excess goes to the others by weight until none is above.
    """
    cap = F.col("source_size") * repeats
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0
    while total:
        full = cap <= F.col("weight") * level
        row = sources.agg(F.sum(F.when(full, cap)).alias("given"),
                          F.sum(F.when(~full, F.col("weight"))).alias("open")).first()
        if not row.open:
            break
        risen = (share * total - (row.given or 0)) / row.open
        if risen <= level:
            break
        level = risen
    return sources.withColumn("target", F.least(cap, F.col("weight") * level))


def hash_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add to each source how many whole ``passes`` its target holds and the hash
    ``threshold`` below which documents are taken once more."""
    passes = F.when(F.col("source_size") > 0,
                    F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = targets.withColumn("passes", passes.cast("long")).withColumn(
        "budget", F.col("target") - F.col("passes") * F.col("source_size")).withColumn(
        "threshold", F.lit(0).cast("long"))
    for level in range(1, LEVELS + 1):
        shift = BUCKET_BITS * (LEVELS - level)
        narrowed = plan.select(F.col("source").alias("its_source"), "budget", "threshold")
        inside = sizes.join(narrowed, F.col("source").eqNullSafe(F.col("its_source")))
        if level > 1:
            inside = inside.where(F.shiftright("hash", shift + BUCKET_BITS)
                                  == F.shiftright("threshold", shift + BUCKET_BITS))
        # Without a budget the threshold stays; a higher one would take blank documents more.
        histogram = inside.where("budget > 0").groupBy(
            "source", "budget", F.shiftright("hash", shift).alias("bucket")).agg(
            F.sum("size").alias("size"))
        running = F.sum("size").over(Window.partitionBy("source").orderBy("bucket"))
        over = histogram.withColumn("upto", running).where(F.col("upto") > F.col("budget"))
        boundary = over.groupBy("source").agg(F.min_by(F.struct(
            "bucket", "size", (F.col("budget") - F.col("upto") + F.col("size")).alias("rest")),
            "bucket").alias("at")).select(F.col("source").alias("its_source"), "at")
        # The last bucket is taken if that comes nearer to the target than leaving it.
        extra = F.when(F.col("at.rest") * 2 > F.col("at.size"), 1).otherwise(0) \
            if level == LEVELS else F.lit(0)
        plan = saved(plan.join(boundary, F.col("source").eqNullSafe(F.col("its_source")), "left")
                     .withColumn("threshold", F.coalesce(
                         F.shiftleft(F.col("at.bucket") + extra, shift), F.col("threshold")))
                     .withColumn("budget", F.coalesce("at.rest", "budget"))
                     .drop("its_source", "at"), "mix-thresholds")
    return plan.drop("budget")


def plan_mix(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
             repeats: float = 2) -> tuple[DataFrame, DataFrame]:
    """The documents' ``size`` and ``hash``, and per source its size, weight,
    target, passes and threshold."""
    sizes = saved(documents.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"),
        document_hash(F.col("doc_id")).alias("hash")), "mix-sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = saved(cyclic_weights(totals, weights), "mix-weights")
    targets = saved(source_targets(weighted, share, repeats), "mix-targets")
    return sizes, hash_thresholds(sizes, targets)


def with_times(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Join each document to its source's plan and add how many ``times`` it is taken."""
    per_source = plan.withColumnRenamed("source", "its_source")
    times = F.col("passes") + (document_hash(F.col("doc_id")) < F.col("threshold")).cast("long")
    return documents.join(per_source, F.col("source").eqNullSafe(F.col("its_source")), "left"
                          ).withColumn("times", times)


def mix_documents(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1),
                  share: float = 1.5, repeats: float = 2) -> DataFrame:
    """The mixed corpus: each document as many times as the mix takes it."""
    _, plan = plan_mix(documents, weights, share, repeats)
    plan = plan.select("source", "passes", "threshold")
    inner = documents.select(F.struct(*(f"`{c}`" for c in documents.columns)).alias("document"),
                             "doc_id", "source")
    copies = F.explode(F.sequence(F.lit(1), F.col("times")))
    return with_times(inner, plan).where("times > 0").select("document", copies.alias("copy")
                                                             ).select("document.*")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its size in words, its source's size and target, and the
    words of it that the mix takes."""
    sizes, plan = plan_mix(read_table(spark, folder, "documents"))
    return with_times(sizes, plan).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))
