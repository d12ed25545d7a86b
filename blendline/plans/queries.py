"""Query jobs over the stored fact table of a folder.

Each job reads the tables it needs from ``folder`` and returns a lazy
DataFrame; parameters default to the reporting day of the snapshot.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from blendline.operators.query import (aggregate_metrics, compare_periods, derived_rates,
                                       filter_brand, filter_dimensions, filter_scope,
                                       number_rows, project_fields, require_brand)
from blendline.operators.ranges import aggregate_per_range
from blendline.plans.defaults import LAST_MONTH, REPORT_DAY
from blendline.registry import Registry
from blendline.sources.tables import read_metrics, read_table, report_is, scan_metrics


def load_registry(spark: SparkSession, folder: str) -> Registry:
    """The folder's field registry as it is now."""
    return Registry.from_frame(read_table(spark, folder, "field_registry"))


def scan_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    """The stored fact table as declared, NULL reports shown as core."""
    return scan_metrics(read_metrics(spark, folder))


def filter_scope_job(spark: SparkSession, folder: str, date_from: date = LAST_MONTH[0],
                     date_to: date = LAST_MONTH[1], report: str = "core",
                     sources=None) -> DataFrame:
    """Core rows of all sources in a date range, as stored."""
    scoped = filter_scope(read_metrics(spark, folder), date_from, date_to, report, sources)
    return scoped.select("date", "source", "account_id", "account_name", "campaign",
                         "impressions", "clicks", "spend", "sessions", "conversions")


def filter_dimensions_job(spark: SparkSession, folder: str, source: str = "ga4",
                          report: str = "channels", date_from: date = LAST_MONTH[0],
                          date_to: date = LAST_MONTH[1],
                          filters: dict | None = None) -> DataFrame:
    """Channel rows of one property matching exact dimension values."""
    filters = filters or {"account_id": "309999999", "channel": "Organic Search"}
    scoped = filter_scope(read_metrics(spark, folder), date_from, date_to, report, [source])
    rows = filter_dimensions(scoped, filters)
    return project_fields(rows, ["date", "account_id", "channel", "sessions", "engaged_sessions"])


def aggregate_extras_job(spark: SparkSession, folder: str, date_from: date = LAST_MONTH[0],
                         date_to: date = LAST_MONTH[1]) -> DataFrame:
    """Channel totals, additive extras summed as numbers."""
    registry = load_registry(spark, folder)
    additive = registry.additive_extras("channels", ["ga4"])
    scoped = filter_scope(read_metrics(spark, folder), date_from, date_to, "channels", ["ga4"])
    return aggregate_metrics(scoped, ["channel"], ["sessions", "engaged_sessions", "pageviews"],
                             additive)


def derived_rates_job(spark: SparkSession, folder: str, date_from: date = LAST_MONTH[0],
                      date_to: date = LAST_MONTH[1]) -> DataFrame:
    """Engagement and conversion rate per channel."""
    registry = load_registry(spark, folder)
    additive = registry.additive_extras("channels", ["ga4"])
    scoped = filter_scope(read_metrics(spark, folder), date_from, date_to, "channels", ["ga4"])
    return derived_rates(scoped, ["channel", "engagement_rate", "conversion_rate"], additive)



# Reference SQL (DuckDB, tables as views by name) stating what each query
# returns for the default parameters.

_CORE = "(report = 'core' OR report IS NULL)"

SCAN_METRICS_SQL = """
SELECT date, source, coalesce(report, 'core') AS report, account_id, account_name, campaign_id,
       campaign, impressions, clicks, spend, conversions, conversion_value, sessions, users, extras
FROM metrics
"""

FILTER_SCOPE_SQL = f"""
SELECT date, source, account_id, account_name, campaign, impressions, clicks, spend, sessions,
       conversions
FROM metrics WHERE {_CORE} AND date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
"""

FILTER_DIMENSIONS_SQL = """
SELECT date, account_id, extras['channel'] AS channel, sessions,
       extras['engaged_sessions'] AS engaged_sessions
FROM metrics WHERE source = 'ga4' AND report = 'channels'
  AND date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
  AND account_id = '309999999' AND extras['channel'] = 'Organic Search'
"""

FILTER_DATE_PRESET_SQL = f"""
WITH p(preset, date_from, date_to) AS (VALUES
  ('last_7d', DATE '2025-06-27', DATE '2025-07-04'), ('last_30d', DATE '2025-06-04', DATE '2025-07-04'),
  ('last_90d', DATE '2025-04-05', DATE '2025-07-04'), ('this_month', DATE '2025-07-01', DATE '2025-07-04'),
  ('last_month', DATE '2025-06-01', DATE '2025-06-30'), ('ytd', DATE '2025-01-01', DATE '2025-07-04')),
s AS (SELECT DISTINCT source FROM metrics)
SELECT p.preset, s.source, p.date_from, p.date_to,
       count(m.date) AS core_rows, min(m.date) AS first_date, max(m.date) AS last_date
FROM p CROSS JOIN s
LEFT JOIN metrics m ON m.source = s.source AND {_CORE.replace('report', 'm.report')}
  AND m.date BETWEEN p.date_from AND p.date_to
GROUP BY ALL
"""

PROJECT_FIELDS_SQL = """
SELECT date, account_id, extras['page'] AS page, extras['pageviews'] AS pageviews
FROM metrics WHERE source = 'ga4' AND report = 'pages'
  AND date BETWEEN DATE '2025-06-27' AND DATE '2025-07-04'
"""

FILTER_BRAND_SQL = f"""
SELECT account_name, sum(sessions) AS sessions, sum(conversions) AS conversions
FROM metrics WHERE source = 'ga4' AND {_CORE}
  AND date BETWEEN DATE '2025-06-04' AND DATE '2025-07-04'
  AND account_name IN (SELECT DISTINCT account_name FROM metrics
                       WHERE source = 'ga4' AND {_CORE} AND contains(lower(account_name), 'shop'))
GROUP BY account_name
"""

AGGREGATE_METRICS_SQL = f"""
SELECT date, source, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
       sum(spend) AS spend, sum(sessions)::BIGINT AS sessions, sum(users)::BIGINT AS users,
       sum(conversions) AS conversions, sum(conversion_value) AS conversion_value
FROM metrics WHERE {_CORE} AND date BETWEEN DATE '2025-06-04' AND DATE '2025-07-04'
GROUP BY ALL
"""

AGGREGATE_EXTRAS_SQL = """
SELECT extras['channel'] AS channel, sum(sessions)::BIGINT AS sessions,
       sum(try_cast(trim(extras['engaged_sessions']) AS DOUBLE)) AS engaged_sessions,
       sum(try_cast(trim(extras['pageviews']) AS DOUBLE)) AS pageviews
FROM metrics WHERE source = 'ga4' AND report = 'channels'
  AND date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
GROUP BY 1
"""

DERIVED_RATES_SQL = """
SELECT extras['channel'] AS channel,
  round_even(sum(try_cast(trim(extras['engaged_sessions']) AS DOUBLE))
             / nullif(sum(sessions), 0), 4)::DOUBLE AS engagement_rate,
  round_even(sum(conversions) / nullif(sum(sessions), 0), 4)::DOUBLE AS conversion_rate
FROM metrics WHERE source = 'ga4' AND report = 'channels'
  AND date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
GROUP BY 1
"""

ORDER_BY_DIMENSIONS_SQL = """
SELECT row_number() OVER (ORDER BY account_name ASC NULLS LAST, device ASC NULLS LAST,
                                   country ASC NULLS LAST) AS row_no, *
FROM (SELECT account_name, extras['device'] AS device, extras['country'] AS country,
             sum(sessions)::BIGINT AS sessions
      FROM metrics WHERE source = 'ga4' AND report = 'audience'
        AND date BETWEEN DATE '2025-06-27' AND DATE '2025-07-04'
      GROUP BY ALL)
"""

COMPARE_PERIODS_SQL = f"""
WITH g AS (
  SELECT campaign,
    sum(sessions) FILTER (WHERE date BETWEEN DATE '2025-06-04' AND DATE '2025-07-04') AS sessions,
    sum(sessions) FILTER (WHERE date BETWEEN DATE '2025-05-04' AND DATE '2025-06-03') AS sessions_prev,
    sum(conversions) FILTER (WHERE date BETWEEN DATE '2025-06-04' AND DATE '2025-07-04') AS conversions,
    sum(conversions) FILTER (WHERE date BETWEEN DATE '2025-05-04' AND DATE '2025-06-03') AS conversions_prev
  FROM metrics WHERE source = 'ga4' AND {_CORE}
    AND date BETWEEN DATE '2025-05-04' AND DATE '2025-07-04'
  GROUP BY campaign)
SELECT campaign, sessions::BIGINT AS sessions, sessions_prev::BIGINT AS sessions_prev,
  round_even((sessions - sessions_prev) / nullif(sessions_prev, 0) * 100, 1)::DOUBLE AS sessions_change_pct,
  conversions, conversions_prev,
  round_even((conversions - conversions_prev) / nullif(conversions_prev, 0) * 100, 1)::DOUBLE
    AS conversions_change_pct
FROM g
"""

COMPARE_RATES_SQL = f"""
WITH g AS (
  SELECT account_id,
    round_even(sum(clicks) FILTER (WHERE date BETWEEN DATE '2025-06-27' AND DATE '2025-07-04')
      / nullif(sum(impressions) FILTER (WHERE date BETWEEN DATE '2025-06-27' AND DATE '2025-07-04'), 0),
      4)::DOUBLE AS ctr,
    round_even(sum(clicks) FILTER (WHERE date BETWEEN DATE '2025-06-20' AND DATE '2025-06-27')
      / nullif(sum(impressions) FILTER (WHERE date BETWEEN DATE '2025-06-20' AND DATE '2025-06-27'), 0),
      4)::DOUBLE AS ctr_prev
  FROM metrics WHERE source = 'gsc' AND {_CORE}
    AND date BETWEEN DATE '2025-06-20' AND DATE '2025-07-04'
  GROUP BY account_id)
SELECT account_id, ctr, ctr_prev,
       round_even((ctr - ctr_prev) / nullif(ctr_prev, 0) * 100, 1)::DOUBLE AS ctr_change_pct
FROM g
"""

QUERY_METRICS_SQL = f"""
WITH g AS (
  SELECT account_name,
    sum(clicks) FILTER (WHERE date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30') AS clicks,
    sum(clicks) FILTER (WHERE date BETWEEN DATE '2025-05-01' AND DATE '2025-05-30') AS clicks_prev,
    round_even(sum(clicks) FILTER (WHERE date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30')
      / nullif(sum(impressions) FILTER (WHERE date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'), 0),
      4)::DOUBLE AS ctr,
    round_even(sum(clicks) FILTER (WHERE date BETWEEN DATE '2025-05-01' AND DATE '2025-05-30')
      / nullif(sum(impressions) FILTER (WHERE date BETWEEN DATE '2025-05-01' AND DATE '2025-05-30'), 0),
      4)::DOUBLE AS ctr_prev
  FROM metrics WHERE source = 'gsc' AND {_CORE}
    AND date BETWEEN DATE '2025-05-01' AND DATE '2025-06-30'
  GROUP BY account_name)
SELECT account_name, clicks::BIGINT AS clicks, clicks_prev::BIGINT AS clicks_prev,
  round_even((clicks - clicks_prev) / nullif(clicks_prev, 0) * 100, 1)::DOUBLE AS clicks_change_pct,
  ctr, ctr_prev, round_even((ctr - ctr_prev) / nullif(ctr_prev, 0) * 100, 1)::DOUBLE AS ctr_change_pct
FROM g
"""

SEARCH_QUERY_COMPARISON_SQL = """
WITH g AS (
  SELECT account_id, extras['query'] AS query,
    sum(clicks) FILTER (WHERE date BETWEEN DATE '2025-06-04' AND DATE '2025-07-04') AS clicks,
    sum(clicks) FILTER (WHERE date BETWEEN DATE '2025-05-04' AND DATE '2025-06-03') AS clicks_prev
  FROM metrics WHERE source = 'gsc' AND report = 'queries'
    AND date BETWEEN DATE '2025-05-04' AND DATE '2025-07-04'
  GROUP BY ALL)
SELECT account_id, query, clicks::BIGINT AS clicks, clicks_prev::BIGINT AS clicks_prev,
  round_even((clicks - clicks_prev) / nullif(clicks_prev, 0) * 100, 1)::DOUBLE AS clicks_change_pct
FROM g
"""
