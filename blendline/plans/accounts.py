"""Account directory jobs: labels, configured flags, duplicate names and
recent activity of duplicates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from blendline.operators import accounts as acc
from blendline.plans.defaults import LAST_MONTH, REPORT_DAY
from blendline.sources.directory import account_directory
from blendline.sources.tables import read_metrics, read_table


def label_accounts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Display name and owning login of every loaded account."""
    return acc.label_accounts(read_metrics(spark, folder), read_table(spark, folder, "accounts"))


def annotate_configured_job(spark: SparkSession, folder: str) -> DataFrame:
    """Directory entries of the newest discovery snapshots, marked when configured."""
    directory = account_directory(read_table(spark, folder, "discovery"))
    return acc.annotate_configured(directory, read_table(spark, folder, "accounts"))


def flag_duplicate_names_job(spark: SparkSession, folder: str) -> DataFrame:
    """Directory entries flagged when their name repeats under the same parent."""
    return acc.flag_duplicate_names(account_directory(read_table(spark, folder, "discovery")))


def recent_activity_job(spark: SparkSession, folder: str, today: date = REPORT_DAY) -> DataFrame:
    """For duplicate-named web properties, whether each had sessions in the last 30 days."""
    flagged = acc.flag_duplicate_names(account_directory(read_table(spark, folder, "discovery")))
    return acc.recent_activity(flagged, read_metrics(spark, folder), today)


def brand_scorecard_job(spark: SparkSession, folder: str,
                        brands=("hollinmart", "Lumora", "quillo", "shop"),
                        date_from: date = LAST_MONTH[0],
                        date_to: date = LAST_MONTH[1]) -> DataFrame:
    """Last month's search clicks and site sessions of brands asked for by name."""
    return acc.brand_scorecard(read_table(spark, folder, "accounts"), read_metrics(spark, folder),
                               list(brands), date_from, date_to)


# Reference SQL (DuckDB, tables as views by name) stating what a job returns.

BRAND_SCORECARD_SQL = """
WITH b(brand) AS (VALUES ('hollinmart'), ('Lumora'), ('quillo'), ('shop')),
m AS (SELECT brand, source, account_id FROM b JOIN accounts
        ON contains(lower(coalesce(label, account_id)), lower(brand))),
r AS (SELECT brand, count(*) FILTER (WHERE source = 'gsc') AS site_matches,
             count(*) FILTER (WHERE source = 'ga4') AS property_matches,
             CASE WHEN site_matches = 1 THEN max(account_id) FILTER (WHERE source = 'gsc') END AS site,
             CASE WHEN property_matches = 1 THEN max(account_id) FILTER (WHERE source = 'ga4') END
                 AS property
      FROM b LEFT JOIN m USING (brand) GROUP BY brand),
t AS (SELECT source, account_id, sum(clicks)::BIGINT AS clicks, sum(sessions)::BIGINT AS sessions,
             sum(conversions) AS conversions
      FROM metrics WHERE coalesce(report, 'core') = 'core'
        AND date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30' GROUP BY ALL)
SELECT brand, site_matches, site, property_matches, property, s.clicks, p.sessions, p.conversions
FROM r LEFT JOIN t s ON s.source = 'gsc' AND s.account_id = site
       LEFT JOIN t p ON p.source = 'ga4' AND p.account_id = property
"""

LABEL_ACCOUNTS_SQL = """
SELECT m.source, m.account_id,
       CASE WHEN m.source = 'youtube' THEN 'YouTube ' || m.account_id
            ELSE coalesce(a.label, CASE m.source WHEN 'ga4' THEN 'GA4 ' || m.account_id
                                                 WHEN 'google_ads' THEN 'Google Ads ' || m.account_id
                                                 WHEN 'meta_ads' THEN 'Meta ' || m.account_id
                                                 ELSE m.account_id END) END AS display_name,
       coalesce(a.identity, 'default') AS login,
       coalesce(a.identity_label, a.identity, 'default') AS login_label
FROM (SELECT DISTINCT source, account_id FROM metrics) m
LEFT JOIN accounts a USING (source, account_id)
"""

# The newest discovery snapshot per login and source flattened to directory
# entries, shared by the SQL below.
DIRECTORY_SQL = """
WITH snap AS (SELECT * FROM discovery
              QUALIFY row_number() OVER (PARTITION BY login, source
                                         ORDER BY fetched_at DESC, discovery_id DESC) = 1),
ga AS (SELECT login, source, unnest(from_json(payload,
         '{"accountSummaries":[{"displayName":"VARCHAR",
            "propertySummaries":[{"property":"VARCHAR","displayName":"VARCHAR"}]}]}')
         .accountSummaries) AS a
       FROM snap WHERE source = 'ga4' AND json_valid(payload)),
gp AS (SELECT login, source, a.displayName AS parent, unnest(a.propertySummaries) AS p FROM ga),
gs AS (SELECT login, source, unnest(from_json(payload,
         '{"siteEntry":[{"siteUrl":"VARCHAR","permissionLevel":"VARCHAR"}]}').siteEntry) AS s
       FROM snap WHERE source = 'gsc' AND json_valid(payload))
SELECT login, source, coalesce(split_part(p.property, '/', -1), '') AS id,
       coalesce(p.displayName, '') AS name, coalesce(parent, '') AS parent FROM gp
UNION ALL
SELECT login, source, coalesce(s.siteUrl, '') AS id, coalesce(s.siteUrl, '') AS name,
       coalesce(s.permissionLevel, '') AS parent FROM gs
"""

ANNOTATE_CONFIGURED_SQL = f"""
WITH d AS ({DIRECTORY_SQL})
SELECT login, source, id, name, parent,
       EXISTS (SELECT 1 FROM accounts a WHERE a.source = d.source AND a.account_id = d.id)
         AS configured
FROM d
"""

FLAG_DUPLICATE_NAMES_SQL = f"""
WITH d AS ({DIRECTORY_SQL})
SELECT login, source, id, name, parent,
       count(*) OVER (PARTITION BY login, source, parent, name) > 1 AS duplicate
FROM d
"""

RECENT_ACTIVITY_SQL = f"""
WITH d AS ({DIRECTORY_SQL}),
f AS (SELECT *, count(*) OVER (PARTITION BY login, source, parent, name) > 1 AS duplicate FROM d),
act AS (SELECT account_id,
               sum(CASE WHEN date BETWEEN DATE '2025-06-04' AND DATE '2025-07-04'
                        THEN coalesce(sessions, 0) ELSE 0 END) AS recent
        FROM metrics WHERE source = 'ga4' AND (report = 'core' OR report IS NULL)
        GROUP BY account_id)
SELECT f.login, f.id, f.name, f.parent,
       CASE WHEN f.duplicate AND act.account_id IS NOT NULL THEN act.recent > 0 END AS active
FROM f LEFT JOIN act ON act.account_id = f.id
WHERE f.source = 'ga4'
"""
