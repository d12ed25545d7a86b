"""Connected components of a link table that may be larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blendline.llm.tables import merge_join, saved


def lookup(df: DataFrame, column: str, table: DataFrame) -> DataFrame:
    """Replace ids in a column by their ``root`` in the table, where they have one."""
    pairs = table.select(F.col("id").alias("looked_up"), F.col("root").alias("found"))
    return merge_join(df, pairs, F.col(column) == F.col("looked_up"), "left").withColumn(
        column, F.coalesce("found", column)).drop("looked_up", "found")


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id (``root``) that each ``id`` of the links (``a``, ``b``) can reach.

    In every round each vertex points to its smallest neighbour, the pointers are
    followed to their ends by doubling, and the links are redrawn between those
    ends. A round at least halves the vertices of each unfinished component. Links
    with a null end or to themselves are ignored; ids without links are absent.
    """
    links = saved(links.where("a <> b").select("a", "b").distinct(), "links")
    roots = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        nearest = saved(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("root"))
                        .select("id", F.least("id", "root").alias("root")), "nearest")
        while True:
            jumped = saved(lookup(nearest.withColumn("before", F.col("root")), "root", nearest),
                           "jumped")
            moved = not jumped.where("root <> before").isEmpty()
            nearest = jumped.select("id", "root")
            if not moved:
                break
        roots = nearest if roots is None else saved(
            lookup(roots, "root", nearest), "roots")
        links = saved(lookup(lookup(links, "a", nearest), "b", nearest)
                      .where("a <> b").distinct(), "links")
    return links.select(F.col("a").alias("id"), F.col("b").alias("root")) \
        if roots is None else roots
