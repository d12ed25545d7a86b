"""Account discovery snapshots flattened into a directory of visible
analytics properties and search sites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

S = T.StringType()

GA4_DIRECTORY_SCHEMA = T.StructType([T.StructField("accountSummaries", T.ArrayType(T.StructType([
    T.StructField("displayName", S),
    T.StructField("propertySummaries", T.ArrayType(T.StructType([
        T.StructField("property", S), T.StructField("displayName", S)])))])))])

GSC_DIRECTORY_SCHEMA = T.StructType([T.StructField("siteEntry", T.ArrayType(T.StructType([
    T.StructField("siteUrl", S), T.StructField("permissionLevel", S)])))])

DIRECTORY_COLUMNS = ("login", "source", "id", "name", "parent")


def latest_snapshots(discovery: DataFrame) -> DataFrame:
    """The newest snapshot per (login, source): latest fetch, ties by the
    highest snapshot id. Chosen on (time, id) alone, then the bodies of the
    winners are fetched with a semi join, so no body passes an aggregate."""
    winners = discovery.groupBy("login", "source").agg(
        F.max(F.struct("fetched_at", "discovery_id")).alias("w")
    ).select(F.col("w.discovery_id").alias("discovery_id"))
    return discovery.join(winners, "discovery_id", "left_semi")


def account_directory(discovery: DataFrame) -> DataFrame:
    """``(login, source, id, name, parent)`` for every property and site in
    each login's newest snapshot; repeated entries are kept, names exactly as
    given, missing text as ''."""
    snaps = latest_snapshots(discovery)
    ga4 = (snaps.where(F.col("source") == "ga4")
           .select("login", "source", F.from_json("payload", GA4_DIRECTORY_SCHEMA).alias("d"))
           .select("login", "source", F.explode("d.accountSummaries").alias("a"))
           .select("login", "source", F.col("a.displayName").alias("parent"),
                   F.explode("a.propertySummaries").alias("p"))
           .select("login", "source",
                   F.coalesce(F.substring_index(F.col("p.property"), "/", -1), F.lit(""))
                   .alias("id"),
                   F.coalesce(F.col("p.displayName"), F.lit("")).alias("name"),
                   F.coalesce(F.col("parent"), F.lit("")).alias("parent")))
    gsc = (snaps.where(F.col("source") == "gsc")
           .select("login", "source", F.from_json("payload", GSC_DIRECTORY_SCHEMA).alias("d"))
           .select("login", "source", F.explode("d.siteEntry").alias("s"))
           .select("login", "source", F.coalesce(F.col("s.siteUrl"), F.lit("")).alias("id"),
                   F.coalesce(F.col("s.siteUrl"), F.lit("")).alias("name"),
                   F.coalesce(F.col("s.permissionLevel"), F.lit("")).alias("parent")))
    return ga4.unionByName(gsc)
