"""Standing reports over the fact table: daily blends, campaign, channel,
page, landing-page, video and branded-search views."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blendline.functions.dates import PRESETS, report_period, week_start
from blendline.functions.numbers import lenient_double, ratio
from blendline.operators.forecast import forecast_traffic
from blendline.operators.query import derived_rates, filter_scope
from blendline.operators.ranges import aggregate_per_range
from blendline.operators.search import branded_split, branded_trend
from blendline.plans.defaults import FIRST_HALF, FORECAST_DAY, LAST_MONTH, REPORT_DAY
from blendline.plans.queries import load_registry
from blendline.sources.tables import read_metrics, report_is


def daily_overview_job(spark: SparkSession, folder: str, today: date = REPORT_DAY,
                       preset: str = "last_90d") -> DataFrame:
    """All channels blended into one row per day with click-through rate."""
    lo, hi = report_period(preset, today)
    scoped = filter_scope(read_metrics(spark, folder), lo, hi, "core")
    return derived_rates(scoped, ["date", "impressions", "clicks", "spend", "sessions",
                                  "conversions", "ctr"])


def paid_campaign_performance_job(spark: SparkSession, folder: str,
                                  date_from: date = LAST_MONTH[0],
                                  date_to: date = LAST_MONTH[1]) -> DataFrame:
    """Per paid campaign of both ad platforms: delivery, spend and CTR."""
    scoped = filter_scope(read_metrics(spark, folder), date_from, date_to, "core",
                          ["google_ads", "meta_ads"])
    return derived_rates(scoped, ["source", "account_id", "campaign_id", "campaign",
                                  "impressions", "clicks", "spend", "conversions", "ctr"])


def channel_engagement_job(spark: SparkSession, folder: str, date_from: date = FIRST_HALF[0],
                           date_to: date = FIRST_HALF[1]) -> DataFrame:
    """Monthly sessions, engaged sessions and engagement rate per channel."""
    scoped = filter_scope(read_metrics(spark, folder), date_from, date_to, "channels", ["ga4"])
    agg = scoped.groupBy(F.trunc("date", "month").alias("month"),
                         F.col("extras")["channel"].alias("channel")).agg(
        F.sum("sessions").alias("sessions"),
        F.sum(lenient_double(F.col("extras")["engaged_sessions"])).alias("engaged_sessions"))
    return agg.withColumn("engagement_rate", ratio("engaged_sessions", "sessions"))


def page_engagement_job(spark: SparkSession, folder: str, today: date = REPORT_DAY,
                        preset: str = "last_30d") -> DataFrame:
    """Per page: views, engagement seconds and average engagement per view."""
    lo, hi = report_period(preset, today)
    additive = load_registry(spark, folder).additive_extras("pages", ["ga4"])
    scoped = filter_scope(read_metrics(spark, folder), lo, hi, "pages", ["ga4"])
    return derived_rates(scoped, ["account_id", "page", "pageviews", "engagement_seconds",
                                  "avg_engagement_time"], additive)


def landing_page_performance_job(spark: SparkSession, folder: str, today: date = REPORT_DAY,
                                 preset: str = "last_30d") -> DataFrame:
    """Per landing page: sessions, new and engaged users, conversions, rates."""
    lo, hi = report_period(preset, today)
    additive = load_registry(spark, folder).additive_extras("landing_pages", ["ga4"])
    scoped = filter_scope(read_metrics(spark, folder), lo, hi, "landing_pages", ["ga4"])
    return derived_rates(scoped, ["account_id", "landing_page", "sessions", "new_users",
                                  "engaged_sessions", "conversions", "engagement_rate",
                                  "conversion_rate"], additive)


def youtube_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly (Monday-based) channel totals with like rate, all history."""
    rows = read_metrics(spark, folder).where(report_is("core") & (F.col("source") == "youtube"))
    x = F.col("extras")
    agg = rows.groupBy("account_id", week_start("date").alias("week")).agg(
        *[F.sum(lenient_double(x[k])).alias(k)
          for k in ("views", "likes", "watch_minutes", "subscribers_gained")])
    return agg.withColumn("like_rate", ratio("likes", "views"))


def multi_preset_summary_job(spark: SparkSession, folder: str, today: date = REPORT_DAY,
                             presets=PRESETS) -> DataFrame:
    """Main totals for every preset and source at once, in one grouped scan."""
    metrics = read_metrics(spark, folder)
    ranges = {p: report_period(p, today) for p in presets}
    lo = min(r[0] for r in ranges.values())
    hi = max(r[1] for r in ranges.values())
    core = filter_scope(metrics, lo, hi, "core")
    out = aggregate_per_range(core, ranges, ["source"],
                              {"clicks": F.col("clicks"), "sessions": F.col("sessions"),
                               "spend": F.col("spend"), "conversions": F.col("conversions")})
    return out.where(F.col("rows") > 0).select("preset", "source", "clicks", "sessions",
                                                "spend", "conversions")


def branded_split_job(spark: SparkSession, folder: str, date_from: date = LAST_MONTH[0],
                      date_to: date = LAST_MONTH[1]) -> DataFrame:
    """Per site: core clicks split into branded and the rest."""
    return branded_split(read_metrics(spark, folder), date_from, date_to)


def branded_trend_job(spark: SparkSession, folder: str, date_from: date = FIRST_HALF[0],
                      date_to: date = FIRST_HALF[1]) -> DataFrame:
    """Monthly branded and non-branded clicks per site with branded share."""
    return branded_trend(read_metrics(spark, folder), date_from, date_to)


def forecast_traffic_job(spark: SparkSession, folder: str, today: date = FORECAST_DAY) -> DataFrame:
    """Traffic expected of every active account on each of the next 30 days."""
    return forecast_traffic(read_metrics(spark, folder), today)


# Reference SQL (DuckDB, tables as views by name) stating what each report
# returns for the default parameters.

_CORE = "(report = 'core' OR report IS NULL)"

DAILY_OVERVIEW_SQL = f"""
SELECT date, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
       sum(spend) AS spend, sum(sessions)::BIGINT AS sessions, sum(conversions) AS conversions,
       round_even(sum(clicks) / nullif(sum(impressions), 0), 4)::DOUBLE AS ctr
FROM metrics WHERE {_CORE} AND date BETWEEN DATE '2025-04-05' AND DATE '2025-07-04'
GROUP BY date
"""

PAID_CAMPAIGN_PERFORMANCE_SQL = f"""
SELECT source, account_id, campaign_id, campaign, sum(impressions)::BIGINT AS impressions,
       sum(clicks)::BIGINT AS clicks, sum(spend) AS spend, sum(conversions) AS conversions,
       round_even(sum(clicks) / nullif(sum(impressions), 0), 4)::DOUBLE AS ctr
FROM metrics WHERE source IN ('google_ads', 'meta_ads') AND {_CORE}
  AND date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
GROUP BY ALL
"""

CHANNEL_ENGAGEMENT_SQL = """
SELECT date_trunc('month', date)::DATE AS month, extras['channel'] AS channel,
       sum(sessions)::BIGINT AS sessions,
       sum(try_cast(trim(extras['engaged_sessions']) AS DOUBLE)) AS engaged_sessions,
       round_even(sum(try_cast(trim(extras['engaged_sessions']) AS DOUBLE))
                  / nullif(sum(sessions), 0), 4)::DOUBLE AS engagement_rate
FROM metrics WHERE source = 'ga4' AND report = 'channels'
  AND date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
GROUP BY ALL
"""

PAGE_ENGAGEMENT_SQL = """
SELECT account_id, extras['page'] AS page,
       sum(try_cast(trim(extras['pageviews']) AS DOUBLE)) AS pageviews,
       sum(try_cast(trim(extras['engagement_seconds']) AS DOUBLE)) AS engagement_seconds,
       round_even(sum(try_cast(trim(extras['engagement_seconds']) AS DOUBLE))
                  / nullif(sum(try_cast(trim(extras['pageviews']) AS DOUBLE)), 0), 4)::DOUBLE
         AS avg_engagement_time
FROM metrics WHERE source = 'ga4' AND report = 'pages'
  AND date BETWEEN DATE '2025-06-04' AND DATE '2025-07-04'
GROUP BY ALL
"""

LANDING_PAGE_PERFORMANCE_SQL = """
SELECT account_id, extras['landing_page'] AS landing_page, sum(sessions)::BIGINT AS sessions,
       sum(try_cast(trim(extras['new_users']) AS DOUBLE)) AS new_users,
       sum(try_cast(trim(extras['engaged_sessions']) AS DOUBLE)) AS engaged_sessions,
       sum(conversions) AS conversions,
       round_even(sum(try_cast(trim(extras['engaged_sessions']) AS DOUBLE))
                  / nullif(sum(sessions), 0), 4)::DOUBLE AS engagement_rate,
       round_even(sum(conversions) / nullif(sum(sessions), 0), 4)::DOUBLE AS conversion_rate
FROM metrics WHERE source = 'ga4' AND report = 'landing_pages'
  AND date BETWEEN DATE '2025-06-04' AND DATE '2025-07-04'
GROUP BY ALL
"""

YOUTUBE_TREND_SQL = f"""
SELECT account_id, date_trunc('week', date)::DATE AS week,
       sum(try_cast(trim(extras['views']) AS DOUBLE)) AS views,
       sum(try_cast(trim(extras['likes']) AS DOUBLE)) AS likes,
       sum(try_cast(trim(extras['watch_minutes']) AS DOUBLE)) AS watch_minutes,
       sum(try_cast(trim(extras['subscribers_gained']) AS DOUBLE)) AS subscribers_gained,
       round_even(sum(try_cast(trim(extras['likes']) AS DOUBLE))
                  / nullif(sum(try_cast(trim(extras['views']) AS DOUBLE)), 0), 4)::DOUBLE AS like_rate
FROM metrics WHERE source = 'youtube' AND {_CORE}
GROUP BY ALL
"""

MULTI_PRESET_SUMMARY_SQL = f"""
WITH p(preset, date_from, date_to) AS (VALUES
  ('last_7d', DATE '2025-06-27', DATE '2025-07-04'), ('last_30d', DATE '2025-06-04', DATE '2025-07-04'),
  ('last_90d', DATE '2025-04-05', DATE '2025-07-04'), ('this_month', DATE '2025-07-01', DATE '2025-07-04'),
  ('last_month', DATE '2025-06-01', DATE '2025-06-30'), ('ytd', DATE '2025-01-01', DATE '2025-07-04'))
SELECT p.preset, m.source, sum(m.clicks)::BIGINT AS clicks, sum(m.sessions)::BIGINT AS sessions,
       sum(m.spend) AS spend, sum(m.conversions) AS conversions
FROM p JOIN metrics m ON m.date BETWEEN p.date_from AND p.date_to
WHERE {_CORE.replace('report', 'm.report')}
GROUP BY ALL
"""

BRANDED_SPLIT_SQL = f"""
SELECT account_id, core_clicks::BIGINT AS core_clicks, branded_clicks::BIGINT AS branded_clicks,
       (core_clicks - branded_clicks)::BIGINT AS non_branded_clicks
FROM (SELECT account_id, count(*) FILTER (WHERE {_CORE}) AS n,
             sum(clicks) FILTER (WHERE {_CORE}) AS core_clicks,
             coalesce(sum(clicks) FILTER (WHERE report = 'queries'
                                          AND lower(extras['branded']) = 'true'), 0) AS branded_clicks
      FROM metrics WHERE source = 'gsc' AND date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
      GROUP BY account_id)
WHERE n > 0
"""

BRANDED_TREND_SQL = f"""
SELECT account_id, month, core_clicks::BIGINT AS core_clicks,
       branded_clicks::BIGINT AS branded_clicks,
       (core_clicks - branded_clicks)::BIGINT AS non_branded_clicks,
       round_even(branded_clicks / nullif(core_clicks, 0), 4)::DOUBLE AS branded_share
FROM (SELECT account_id, date_trunc('month', date)::DATE AS month,
             count(*) FILTER (WHERE {_CORE}) AS n,
             sum(clicks) FILTER (WHERE {_CORE}) AS core_clicks,
             coalesce(sum(clicks) FILTER (WHERE report = 'queries'
                                          AND lower(extras['branded']) = 'true'), 0) AS branded_clicks
      FROM metrics WHERE source = 'gsc' AND date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
      GROUP BY ALL)
WHERE n > 0
"""
