"""A Merkle manifest of a dataset: one root hash for all rows and a proof for each.

Leaves are hashes of whole rows. Those of one group (a source) form a tree, the roots of
the groups another one above. In every level ``FANOUT`` consecutive nodes become one, the
last run may be shorter, until one node remains; a hash is the lower-case hex SHA-256 of
the texts joined.

- A tree's leaves are cut into blocks of ``FANOUT ** BLOCK_LEVELS``. Each block hashes its
  own subtree in one task.
- Above that, blocks swap subtree roots round by round. In every round a block asks one
  block of each neighbouring subtree in its run, keeps their roots as a step of its proof
  and hashes the parent itself. All blocks of a subtree repeat that hash, and so each one
  reaches the root with its upper proof complete: nothing is passed down again.
- The roots of the groups go the same way, one block each.

Leaves are numbered through ranges of group and id, so a group of any size is spread over
many tasks. Rows with equal ids are ordered by their leaves, missing ids and the missing
group come first.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blendline.llm.tables import saved

FANOUT = 3
BLOCK_LEVELS = 7
#: A level of a proof: what the run's other nodes contribute before and after one's own.
STEP = "struct<before string, after string>"


def row_hash(columns: list[str], **replaced: Column) -> Column:
    """Hash of a row, of the given columns or what replaces them: each value as ``-`` if null, else its UTF-8 byte count, ``:`` and
    itself, so that no two different rows give the same text."""
    texts = [replaced.get(c, F.col(c)).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t),
                                        F.lit("-")) for t in texts)), 256)


def group_key(group: Column | str) -> Column:
    """A group as a text that is never null and keeps the order, the missing group first."""
    return F.coalesce(F.concat(F.lit("="), group), F.lit(""))


def placed(nodes: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """Number the nodes of each tree from 0 (``place``) and count them (``size``).

    Ranges of trees and order are sorted and written; the row numbers in them only need the
    nodes before them in other ranges, one count per range and tree.
    """
    row = F.monotonically_increasing_id()
    ranged = saved(nodes.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
                   .withColumn("range", F.spark_partition_id()).withColumn("row", row), "ranges")
    earlier = Window.partitionBy(tree).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy(tree, "range").agg(F.count("*").alias("rows"), F.min("row").alias("first"))
    offsets = parts.select(
        tree, "range", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("offset"),
        F.sum("rows").over(Window.partitionBy(tree)).alias("size"))
    return ranged.join(offsets, [tree, "range"]).withColumn(
        "place", F.col("row") + F.col("offset")).drop("range", "row", "offset")


def levels_above(nodes: list[str], most: int) -> list[list[str]]:
    """A block's nodes and the levels above them, up to ``most`` of these."""
    levels = [nodes]
    for _ in range(most):
        below = levels[-1]
        levels.append([sha256("".join(below[i:i + FANOUT]).encode()).hexdigest()
                       for i in range(0, len(below), FANOUT)])
    return levels


def block_height(size: int, most: int) -> int:
    """Levels, up to ``most``, that a block of a tree with so many leaves hashes itself."""
    height = 0
    while size > 1 and height < most:
        size, height = -(-size // FANOUT), height + 1
    return height


def swapped_roots(blocks: DataFrame, most: int) -> DataFrame:
    """Exchange subtree roots among the blocks (``tree``, ``place``, ``size``, ``node``) until
    each ``node`` is its tree's root; ``proof`` holds the steps. ``most`` is the largest size."""
    blocks = blocks.withColumn("proof", F.array().cast(f"array<{STEP}>"))
    reach = 1
    while reach < most:
        subtree = F.floor(F.col("place") / reach)
        first = subtree - subtree % FANOUT
        asked = F.explode(F.filter(F.sequence(first, first + FANOUT - 1), lambda s: (
            s != subtree) & (s * reach < F.col("size")))).alias("other")
        # Of the other subtree, the block at the same place as in one's own, if it is there.
        there = F.col("other") * reach
        partner = there + F.col("place") % reach % (F.col("size") - there)
        asking = blocks.select("tree", "place", "size", subtree.alias("own"), asked).select(
            "tree", F.col("place").alias("asker"), "own", "other", partner.alias("place"))
        answers = asking.join(blocks.select("tree", "place", "node"), ["tree", "place"]).groupBy(
            "tree", F.col("asker").alias("place")).agg(
            *(F.array_join(F.transform(F.array_sort(F.collect_list(
                F.when(side, F.struct("other", "node")))), lambda n: n["node"]), "").alias(name)
              for name, side in (("before", F.col("other") < F.col("own")),
                                 ("after", F.col("other") > F.col("own")))))
        joined = blocks.join(answers, ["tree", "place"], "left").withColumns({
            "before": F.coalesce("before", F.lit("")), "after": F.coalesce("after", F.lit(""))})
        grown = F.col("size") > reach
        blocks = saved(joined.select(
            "tree", "place", "size",
            F.when(grown, F.sha2(F.concat("before", "node", "after"), 256)).otherwise(
                F.col("node")).alias("node"),
            F.when(grown, F.concat("proof", F.array(F.struct("before", "after")))).otherwise(
                F.col("proof")).alias("proof")), "swapped-roots")
        reach *= FANOUT
    return blocks


def merkle_manifest(leaves: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Proofs for leaves (``group``, ``id``, ``leaf`` and any ``claim``, a leaf to be checked):
    per leaf the ``subroot`` of its group, the ``root``, ``proof_sha256`` over all hashes of
    the proof, and ``folded_root``, which the claim (or the leaf without one) leads to."""
    keyed = saved(leaves.withColumn("tree", group_key("group")).drop("group"), "leaves")
    block_leaves = FANOUT ** block_levels
    block = F.floor(F.col("place") / block_leaves)
    rows = saved(placed(keyed, "tree", ["id", "leaf"]).withColumn("block", block), "placed-leaves")

    def hash_block(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        size = table["size"][0].as_py()
        top = levels_above(table["leaf"].to_pylist(), block_height(size, block_levels))[-1]
        return pa.table({"tree": table["tree"][:1], "place": table["block"][:1],
                         "size": pa.array([-(-size // block_leaves)], pa.int64()),
                         "node": pa.array(top, pa.string())})

    schema = "tree string, place long, size long, node string"
    blocks = saved(rows.select("tree", "block", "place", "size", "leaf").groupBy(
        "tree", "block").applyInArrow(hash_block, schema), "blocks")
    grown = swapped_roots(blocks, blocks.agg(F.max("size")).first()[0] or 0)
    subroots = grown.where("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("group"), "node")
    groups = saved(placed(subroots, "tree", ["group"]), "subroots")
    top = swapped_roots(groups.drop("group"), groups.count())
    upper = top.join(groups.select("place", "group", F.col("node").alias("subroot")), "place").select(
        F.col("group").alias("tree"), "subroot", F.col("node").alias("root"), F.col("proof").alias("above"))
    proofs = grown.join(upper, "tree").select(
        "tree", F.col("place").alias("block"), "subroot", "root", F.concat("proof", "above").alias("proof"))

    def prove(rows: pa.Table, proofs: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        leaves = rows["leaf"].to_pylist()
        levels = levels_above(leaves, block_height(rows["size"][0].as_py(), block_levels))[:-1]
        upper = [(s["before"], s["after"]) for s in proofs["proof"][0].as_py()]
        digests, folded = [], []
        for at, claim in enumerate(rows["claim"].to_pylist()):
            steps = []
            for level in levels:
                start = at - at % FANOUT
                steps.append(("".join(level[start:at]), "".join(level[at + 1:start + FANOUT])))
                at //= FANOUT
            steps += upper
            for before, after in steps:
                claim = sha256((before + claim + after).encode()).hexdigest()
            digests.append(sha256("".join(b + a for b, a in steps).encode()).hexdigest())
            folded.append(claim)
        same = [pa.repeat(proofs[c][0], len(leaves)) for c in ("subroot", "root")]
        return pa.table([rows["id"], rows["leaf"], *same, pa.array(digests), pa.array(folded)],
                        names=["id", "leaf", "subroot", "root", "proof_sha256", "folded_root"])

    claim = F.coalesce("claim", "leaf") if "claim" in leaves.columns else F.col("leaf")
    kind = leaves.schema["id"].dataType.simpleString()
    return rows.withColumn("claim", claim).groupBy("tree", "block").cogroup(
        proofs.groupBy("tree", "block")).applyInArrow(
        prove, f"id {kind}, leaf string, subroot string, root string, proof_sha256 string, "
               "folded_root string")
