"""Account-level views: display names and logins, which discovered accounts
are configured, duplicate names and whether a duplicate is the live copy."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blendline.functions.dates import report_period
from blendline.sources.payloads import default_account_name
from blendline.sources.tables import report_is


def label_accounts(metrics: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per loaded (source, account_id): display name (label, else the
    platform default; youtube always the default), login and login label."""
    loaded = metrics.select("source", "account_id").distinct()
    settings = accounts.select("source", "account_id", "label", "identity", "identity_label")
    joined = loaded.join(settings, ["source", "account_id"], "left")
    default = default_account_name(F.col("source"), F.col("account_id"))
    login = F.coalesce(F.col("identity"), F.lit("default"))
    return joined.select(
        "source", "account_id",
        F.when(F.col("source") == "youtube", default)
        .otherwise(F.coalesce(F.col("label"), default)).alias("display_name"),
        login.alias("login"),
        F.coalesce(F.col("identity_label"), login).alias("login_label"))


def brand_matches(accounts: DataFrame, brands: list[str]) -> DataFrame:
    """Configured accounts (``source``, ``account_id``, ``account_name``) of each ``brand``
    text: those whose label, or id without one, contains it, case ignored."""
    name = F.coalesce("label", "account_id")
    found = F.filter(F.array(*(F.lit(b) for b in brands)),
                     lambda b: F.contains(F.lower(name), F.lower(b)))
    return accounts.select("source", "account_id", name.alias("account_name"),
                           F.explode(F.array_distinct(found)).alias("brand"))


def brand_account(accounts: DataFrame, source: str, brand: str) -> str:
    """The one configured account of a source that a brand text names; an error naming the
    matches if there are several, or the known accounts if there is none."""
    own = accounts.where(F.col("source") == source)
    found = brand_matches(own, [brand]).orderBy("account_name").collect()
    if len(found) == 1:
        return found[0]["account_id"]
    if found:
        raise ValueError(f"brand {brand!r} matches several {source} accounts: "
                         f"{', '.join(row['account_name'] for row in found)}")
    known = own.select(F.coalesce("label", "account_id").alias("name")).orderBy("name").collect()
    raise ValueError(f"no {source} account matches brand {brand!r}; known: "
                     f"{', '.join(row['name'] for row in known)}")


def brand_scorecard(accounts: DataFrame, metrics: DataFrame, brands: list[str], date_from: date,
                    date_to: date) -> DataFrame:
    """Search clicks and site sessions of each brand text over a date range.

    A text counts for a site or a property only if it names exactly one; ``site_matches`` and
    ``property_matches`` show where it does not. All texts are resolved at once, and the
    facts of their accounts, at most one per text and source, are read once.
    """
    one = F.when(F.count("*") == 1, F.min("account_id"))
    resolved = brand_matches(accounts.where(F.col("source").isin("gsc", "ga4")), brands).groupBy(
        "brand", "source").agg(F.count("*").alias("matches"), one.alias("account_id"))
    core = metrics.where(report_is("core") & F.col("date").between(F.lit(date_from), F.lit(date_to)))
    wanted = resolved.select("source", "account_id").dropna().distinct()
    totals = core.join(F.broadcast(wanted), ["source", "account_id"]).groupBy(
        "source", "account_id").agg(
        *(F.sum(c).alias(c) for c in ("clicks", "sessions", "conversions")))
    known = resolved.join(totals, ["source", "account_id"], "left")

    def of(source: str, column: str) -> Column:
        return F.max(F.when(F.col("source") == source, F.col(column)))

    texts = F.explode(F.array_distinct(F.array(*(F.lit(b) for b in brands))))
    asked = metrics.sparkSession.range(1).select(texts.alias("brand"))
    return asked.join(known, "brand", "left").groupBy("brand").agg(
        F.coalesce(of("gsc", "matches"), F.lit(0)).alias("site_matches"),
        of("gsc", "account_id").alias("site"),
        F.coalesce(of("ga4", "matches"), F.lit(0)).alias("property_matches"),
        of("ga4", "account_id").alias("property"), of("gsc", "clicks").alias("clicks"),
        of("ga4", "sessions").alias("sessions"), of("ga4", "conversions").alias("conversions"))


def annotate_configured(directory: DataFrame, accounts: DataFrame) -> DataFrame:
    """Directory entries with ``configured``: the same source and id (as
    exact text) is set up for loading."""
    configured = (accounts.select("source", F.col("account_id").alias("id")).distinct()
                  .withColumn("configured", F.lit(True)))
    return directory.join(configured, ["source", "id"], "left").select(
        "login", "source", "id", "name", "parent",
        F.coalesce(F.col("configured"), F.lit(False)).alias("configured"))


def flag_duplicate_names(directory: DataFrame) -> DataFrame:
    """Entries sharing exactly the same name under the same parent within a
    login and source (a repeated identical entry counts too)."""
    w = Window.partitionBy("login", "source", "parent", "name")
    return directory.select("login", "source", "id", "name", "parent",
                            (F.count(F.lit(1)).over(w) > 1).alias("duplicate"))


def recent_activity(flagged: DataFrame, metrics: DataFrame, today: date,
                    days: int = 30) -> DataFrame:
    """For ga4 entries with a duplicate name: any sessions in the last
    ``days`` days? NULL when not a duplicate or when the property has no
    core rows at all."""
    lo, hi = report_period(f"last_{days}d", today)
    in_window = F.col("date").between(F.lit(lo), F.lit(hi))
    activity = (metrics.where((F.col("source") == "ga4") & report_is("core"))
                .groupBy(F.col("account_id").alias("id"))
                .agg(F.sum(F.when(in_window, F.coalesce(F.col("sessions"), F.lit(0))))
                     .alias("_recent"), F.count(F.lit(1)).alias("_rows")))
    entries = flagged.where(F.col("source") == "ga4")
    joined = entries.join(activity, "id", "left")
    known = F.col("duplicate") & F.col("_rows").isNotNull()
    return joined.select("login", "id", "name", "parent",
                         F.when(known, F.coalesce(F.col("_recent"), F.lit(0)) > 0)
                         .alias("active"))
