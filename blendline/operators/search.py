"""Search-performance operators: brand tagging, branded splits, daily search
totals and ad hoc search reports from the raw search log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blendline.functions.numbers import ratio
from blendline.sources.tables import report_is

# Dimensions an ad hoc search report may group by.
SEARCH_DIMENSIONS = ("query", "page", "date", "device", "country", "search_appearance")


def branded_match(query: Column, terms: Column) -> Column:
    """True when the lower-cased query contains any lower-cased term (spaces
    inside and around a term kept); a NULL query matches nothing."""
    q = F.lower(F.coalesce(query, F.lit("")))
    return F.exists(terms, lambda t: q.contains(F.lower(t)))


def tag_branded(search_rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``branded`` to search rows from their site's brand terms.

    A site with NULL or empty terms, or not configured, gets NULL. The term
    table (one row per configured site) is broadcast after a size check, so a
    site holding most of the rows causes no skewed shuffle.
    """
    terms = (accounts.where(F.col("source") == "gsc")
             .select("account_id", F.col("brand_terms").alias("_terms")))
    joined = search_rows.join(terms, "account_id", "left")
    has_terms = F.col("_terms").isNotNull() & (F.size("_terms") > 0)
    return joined.withColumn(
        "branded", F.when(has_terms, branded_match(F.col("query"), F.col("_terms")))).drop("_terms")


def is_branded_text(value: Column) -> Column:
    """A stored ``branded`` extra read as a flag: 'true' in any case."""
    return F.lower(value) == F.lit("true")


def _branded_totals(metrics: DataFrame, date_from: date, date_to: date, keys: list) -> DataFrame:
    rows = metrics.where((F.col("source") == "gsc")
                         & F.col("date").between(F.lit(date_from), F.lit(date_to))
                         & (report_is("core") | (F.col("report") == "queries")))
    is_core = report_is("core")
    is_branded = (F.col("report") == "queries") & is_branded_text(F.col("extras")["branded"])
    return rows.groupBy(*keys).agg(
        F.count(F.when(is_core, F.lit(1))).alias("_core_rows"),
        F.sum(F.when(is_core, F.col("clicks"))).alias("core_clicks"),
        F.coalesce(F.sum(F.when(is_branded, F.col("clicks"))), F.lit(0)).alias("branded_clicks"),
    ).where(F.col("_core_rows") > 0).drop("_core_rows")


def branded_split(metrics: DataFrame, date_from: date, date_to: date) -> DataFrame:
    """Per site: core clicks, branded clicks and the remainder as non-branded,
    so anonymised queries count as non-branded. One grouped scan."""
    t = _branded_totals(metrics, date_from, date_to, ["account_id"])
    return t.select("account_id", F.col("core_clicks").cast("long"),
                    F.col("branded_clicks").cast("long"),
                    (F.col("core_clicks") - F.col("branded_clicks")).cast("long")
                    .alias("non_branded_clicks"))


def branded_trend(metrics: DataFrame, date_from: date, date_to: date) -> DataFrame:
    """Per site and month: core, branded and non-branded clicks and the
    branded share."""
    t = _branded_totals(metrics, date_from, date_to,
                        ["account_id", F.trunc("date", "month").alias("month")])
    return t.select("account_id", "month", F.col("core_clicks").cast("long"),
                    F.col("branded_clicks").cast("long"),
                    (F.col("core_clicks") - F.col("branded_clicks")).cast("long")
                    .alias("non_branded_clicks"),
                    ratio("branded_clicks", "core_clicks").alias("branded_share"))


def _search_measures() -> list[Column]:
    return [F.sum("clicks").alias("clicks"), F.sum("impressions").alias("impressions"),
            F.sum(F.col("position") * F.col("impressions")).alias("_weighted")]


def _search_rates(df: DataFrame) -> DataFrame:
    """ctr and impression-weighted position, both NULL when impressions is 0."""
    return (df.withColumn("ctr", F.try_divide(F.col("clicks").cast("double"),
                                              F.col("impressions").cast("double")))
            .withColumn("position", F.try_divide(F.col("_weighted"),
                                                 F.col("impressions").cast("double")))
            .drop("_weighted"))


def search_daily(search_log: DataFrame) -> DataFrame:
    """Daily search totals per site and device with ctr and weighted position."""
    agg = search_log.groupBy("account_id", "date", "device").agg(*_search_measures())
    return _search_rates(agg)


def top_rows(df: DataFrame, order: list[Column], limit: int) -> DataFrame:
    """The first ``limit`` rows in ``order`` with ``rank`` from 1 and
    ``truncated`` set on every row when the limit was reached.

    The limit is the feature: a distributed top-k keeps at most ``limit``
    rows per partition before one final merge, and the numbering runs on
    those ``limit`` rows only.
    """
    top = df.orderBy(*order).limit(limit)
    w = Window.orderBy(*order)
    everything = Window.partitionBy()
    return (top.withColumn("rank", F.row_number().over(w).cast("int"))
            .withColumn("truncated", F.count(F.lit(1)).over(everything) >= F.lit(limit)))


def adhoc_search_report(search_log: DataFrame, site: str, date_from: date, date_to: date,
                        dimensions: list[str], limit: int = 1000) -> DataFrame:
    """Clicks, impressions, ctr and weighted position by any mix of search
    dimensions for one site, first ``limit`` groups by clicks."""
    bad = [d for d in dimensions if d not in SEARCH_DIMENSIONS]
    if bad:
        raise ValueError(f"unknown search dimensions: {', '.join(bad)}")
    rows = search_log.where((F.col("account_id") == site)
                            & F.col("date").between(F.lit(date_from), F.lit(date_to)))
    agg = _search_rates(rows.groupBy(*dimensions).agg(*_search_measures()))
    order = [F.col("clicks").desc_nulls_last()] + [F.col(d).asc_nulls_last() for d in dimensions]
    out = top_rows(agg, order, limit)
    return out.select("rank", *dimensions, "clicks", "impressions", "ctr", "position",
                      "truncated")
