"""Audit, coverage and load-log jobs over the tables of a folder."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from blendline.operators import coverage, extracts, quality, runs
from blendline.plans.defaults import LAST_MONTH, REPORT_DAY, REPORT_TIME
from blendline.sources.tables import read_metrics, read_table


def date_gaps_job(spark: SparkSession, folder: str, date_from: date = LAST_MONTH[0],
                  date_to: date = LAST_MONTH[1]) -> DataFrame:
    """Missing days of last month per account and per whole source."""
    return quality.date_gaps(read_metrics(spark, folder), date_from, date_to)


def find_over_counts_job(spark: SparkSession, folder: str, date_from: date = LAST_MONTH[0],
                         date_to: date = LAST_MONTH[1], tolerance: float = 0.01) -> DataFrame:
    """Breakdown reports of last month that exceed their core totals."""
    return quality.find_over_counts(read_metrics(spark, folder), date_from, date_to, tolerance)


def check_completeness_job(spark: SparkSession, folder: str, source: str = "gsc",
                           date_from: date = LAST_MONTH[0],
                           date_to: date = LAST_MONTH[1]) -> DataFrame:
    """Whether every search site has every day of last month."""
    return quality.check_completeness(read_metrics(spark, folder), date_from, date_to, source)


def audit_history_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    """Holes inside each account's own span of core data."""
    return quality.audit_history_gaps(read_metrics(spark, folder))


def backfill_plan_job(spark: SparkSession, folder: str) -> DataFrame:
    """The date windows that each source must load again to fill its history."""
    return quality.backfill_windows(read_metrics(spark, folder))


def load_run_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows written by every load against the rows its extracts held."""
    return extracts.load_run_summary(read_table(spark, folder, "sync_runs"),
                                     read_table(spark, folder, "payloads"))


def freshness_job(spark: SparkSession, folder: str, today: date = REPORT_DAY) -> DataFrame:
    """Freshness of every source and account against its reporting lag."""
    return quality.freshness(read_metrics(spark, folder), read_table(spark, folder, "accounts"),
                             today)


def validate_history_job(spark: SparkSession, folder: str, tolerance: float = 0.01,
                         strict: bool = False) -> DataFrame:
    """Over-count findings across all stored history; with ``strict`` the
    job fails when any exist."""
    findings = quality.validate_history(read_metrics(spark, folder), tolerance)
    if strict:
        quality.require_no_over_counts(findings)
    return findings


def duplicate_fact_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows stored more than once."""
    return quality.duplicate_fact_rows(read_metrics(spark, folder))


def account_renames_job(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts stored under more than one name."""
    return quality.account_renames(read_metrics(spark, folder))


def source_row_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Core row count and latest date per source."""
    return coverage.source_row_counts(read_metrics(spark, folder))


def report_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and date span of every stored (source, report) slice."""
    return coverage.report_coverage(read_metrics(spark, folder))


def account_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Core row count and date span per account and display name."""
    return coverage.account_coverage(read_metrics(spark, folder))


def report_catalog_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every declared report with its fields, rows loaded and date span."""
    return coverage.report_catalog(read_table(spark, folder, "field_registry"),
                                   read_metrics(spark, folder))


def source_status_job(spark: SparkSession, folder: str, today: date = REPORT_DAY) -> DataFrame:
    """One status row per known source: active, rows, latest date, last run, freshness."""
    return coverage.source_status(read_metrics(spark, folder),
                                  read_table(spark, folder, "accounts"),
                                  read_table(spark, folder, "sync_runs"), today)


def account_health_job(spark: SparkSession, folder: str, today: date = REPORT_DAY) -> DataFrame:
    """Dashboard rows per account, plus sources that have runs but no rows."""
    return coverage.account_health(read_metrics(spark, folder),
                                   read_table(spark, folder, "accounts"),
                                   read_table(spark, folder, "sync_runs"), today)


def run_log_job(spark: SparkSession, folder: str) -> DataFrame:
    """Final state of every load: the stored log replayed as start and finish
    events and folded, crashed runs marked."""
    events = runs.events_from_runs(read_table(spark, folder, "sync_runs"))
    return runs.run_log(events).select(
        "id", "source", "started_at", "finished_at", "status", "rows_written", "error_message")


def latest_run_job(spark: SparkSession, folder: str, now: datetime = REPORT_TIME) -> DataFrame:
    """The newest run of each source and whether it is still in progress."""
    return runs.latest_run(read_table(spark, folder, "sync_runs"), now)


# Reference SQL (DuckDB, tables as views by name) stating what each audit
# returns for the default parameters.

SOURCE_ROW_COUNTS_SQL = """
SELECT source, count(*) AS rows, max(date) AS latest_date
FROM metrics WHERE report = 'core' OR report IS NULL GROUP BY source
"""

REPORT_COVERAGE_SQL = """
SELECT source, coalesce(report, 'core') AS report, count(*) AS rows,
       min(date) AS first_date, max(date) AS latest_date
FROM metrics GROUP BY ALL
"""

ACCOUNT_COVERAGE_SQL = """
SELECT source, account_id, account_name, count(*) AS rows,
       min(date) AS first_date, max(date) AS latest_date
FROM metrics WHERE report = 'core' OR report IS NULL GROUP BY ALL
"""

DATE_GAPS_SQL = """
WITH core AS (SELECT * FROM metrics WHERE report = 'core' OR report IS NULL),
cal AS (SELECT unnest(generate_series(DATE '2025-06-01', DATE '2025-06-30', INTERVAL 1 DAY))::DATE AS d),
keys AS (SELECT DISTINCT source, account_id FROM core
         UNION ALL SELECT DISTINCT source, NULL FROM core),
have AS (SELECT DISTINCT source, account_id, date FROM core
         WHERE date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
         UNION ALL
         SELECT DISTINCT source, NULL, date FROM core
         WHERE date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30')
SELECT k.source, k.account_id, 30 AS days_requested,
       (SELECT count(*) FROM have h WHERE h.source = k.source
            AND h.account_id IS NOT DISTINCT FROM k.account_id)::INT AS days_with_data,
       coalesce((SELECT list(c.d ORDER BY c.d) FROM cal c WHERE NOT EXISTS (
            SELECT 1 FROM have h WHERE h.source = k.source
              AND h.account_id IS NOT DISTINCT FROM k.account_id AND h.date = c.d)), [])
         AS missing_dates
FROM keys k
"""

_OVERCOUNT_BODY = """
core AS (
  SELECT source, account_id, sum(CASE WHEN source = 'ga4' THEN sessions ELSE clicks END) AS core_total,
         arg_max(account_name, (date, account_name)) AS account_name
  FROM scoped WHERE (report = 'core' OR report IS NULL) AND source IN ('ga4', 'gsc')
  GROUP BY ALL),
brk AS (
  SELECT source, account_id, report,
         CASE WHEN source = 'ga4' THEN 'sessions' ELSE 'clicks' END AS metric,
         sum(CASE WHEN source = 'ga4' THEN sessions ELSE clicks END) AS report_total
  FROM scoped
  WHERE (source = 'ga4' AND report IN ('channels', 'landing_pages', 'audience', 'visitors'))
     OR (source = 'gsc' AND report IN ('queries', 'devices', 'countries'))
  GROUP BY ALL)
SELECT b.source, b.account_id, c.account_name, b.report, b.metric,
       b.report_total::BIGINT AS report_total, c.core_total::BIGINT AS core_total,
       round_even((b.report_total - c.core_total) / c.core_total * 100, 1)::DOUBLE AS overcount_pct
FROM brk b JOIN core c USING (source, account_id)
WHERE c.core_total > 0 AND b.report_total > c.core_total * 1.01
"""

FIND_OVER_COUNTS_SQL = """
WITH scoped AS (SELECT * FROM metrics WHERE date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'),
""" + _OVERCOUNT_BODY

VALIDATE_HISTORY_SQL = """
WITH span AS (SELECT min(date) AS lo, max(date) AS hi FROM metrics
              WHERE report = 'core' OR report IS NULL),
scoped AS (SELECT m.* FROM metrics m, span WHERE m.date BETWEEN span.lo AND span.hi),
""" + _OVERCOUNT_BODY

CHECK_COMPLETENESS_SQL = """
WITH per AS (
  SELECT account_id,
         count(DISTINCT CASE WHEN date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
                             THEN date END)::INT AS days
  FROM metrics WHERE source = 'gsc' AND (report = 'core' OR report IS NULL)
  GROUP BY account_id)
SELECT coalesce(bool_and(days = 30), true) AS complete,
       coalesce(list(account_id ORDER BY account_id) FILTER (WHERE days < 30), [])
         AS incomplete_accounts,
       (arg_min(account_id, (days, account_id)) FILTER (WHERE days < 30)) AS worst_account,
       (min(days) FILTER (WHERE days < 30))::INT AS worst_days_with_data
FROM per
"""

AUDIT_HISTORY_GAPS_SQL = """
WITH core AS (SELECT DISTINCT source, account_id, date FROM metrics
              WHERE report = 'core' OR report IS NULL),
span AS (SELECT source, account_id, min(date) AS first_date, max(date) AS latest_date
         FROM core GROUP BY ALL),
cal AS (SELECT s.*, unnest(generate_series(s.first_date, s.latest_date, INTERVAL 1 DAY))::DATE AS d
        FROM span s),
miss AS (SELECT c.* FROM cal c ANTI JOIN core k
         ON k.source = c.source AND k.account_id = c.account_id AND k.date = c.d)
SELECT s.source, s.account_id, s.first_date, s.latest_date,
       (SELECT count(*) FROM miss m WHERE m.source = s.source
           AND m.account_id = s.account_id)::INT AS gap_days,
       coalesce((SELECT list(d ORDER BY d)[1:5] FROM miss m WHERE m.source = s.source
           AND m.account_id = s.account_id), []) AS first_gaps
FROM span s
"""

FRESHNESS_SQL = """
WITH latest AS (SELECT source, account_id, max(date) AS latest_date FROM metrics
                WHERE report = 'core' OR report IS NULL GROUP BY ALL),
acct AS (SELECT source, account_id, l.latest_date
         FROM (SELECT source, account_id FROM accounts UNION SELECT source, account_id FROM latest) k
         LEFT JOIN latest l USING (source, account_id)),
src AS (SELECT s.source, NULL AS account_id, max(l.latest_date) AS latest_date
        FROM (VALUES ('ga4'), ('gsc'), ('youtube'), ('google_ads'), ('meta_ads')) s(source)
        LEFT JOIN latest l USING (source) GROUP BY s.source),
allrows AS (SELECT * FROM acct UNION ALL SELECT * FROM src),
b AS (SELECT *, greatest(0, (DATE '2025-07-04' - latest_date)
        - CASE source WHEN 'gsc' THEN 3 WHEN 'ga4' THEN 1 WHEN 'youtube' THEN 1
                      WHEN 'google_ads' THEN 1 WHEN 'meta_ads' THEN 1 ELSE 2 END) AS behind
      FROM allrows)
SELECT source, account_id, latest_date,
       CASE WHEN latest_date IS NULL THEN NULL ELSE behind END::INT AS days_behind,
       CASE WHEN latest_date IS NULL THEN 'no_data' WHEN behind = 0 THEN 'current' ELSE 'stale' END AS status,
       CASE WHEN latest_date IS NULL THEN 'no data yet' WHEN behind = 0 THEN 'current'
            ELSE behind || ' day(s) behind expected' END AS label
FROM b
"""

ACCOUNT_RENAMES_SQL = """
WITH n AS (SELECT source, account_id, account_name, min(date) AS first_seen, max(date) AS last_seen
           FROM metrics GROUP BY ALL)
SELECT source, account_id, list(account_name ORDER BY first_seen, account_name) AS names,
       arg_max(account_name, (last_seen, account_name)) AS latest_name, count(*)::INT AS name_count
FROM n GROUP BY ALL HAVING count(*) >= 2
"""

LATEST_RUN_SQL = """
SELECT source, arg_max(id, (started_at, id)) AS id, max(started_at) AS started_at,
       arg_max(status, (started_at, id)) AS status, arg_max(date_from, (started_at, id)) AS date_from,
       arg_max(date_to, (started_at, id)) AS date_to,
       arg_max(rows_written, (started_at, id)) AS rows_written,
       arg_max(status = 'running' AND started_at > TIMESTAMP '2025-07-04 05:50:00',
               (started_at, id)) AS in_progress
FROM sync_runs GROUP BY source
"""

RUN_LOG_SQL = """
SELECT r.id, r.source, r.started_at,
       CASE WHEN r.status = 'running' AND l.t IS NOT NULL THEN l.t ELSE r.finished_at END AS finished_at,
       CASE WHEN r.status = 'running' AND l.t IS NOT NULL THEN 'error' ELSE r.status END AS status,
       r.rows_written,
       CASE WHEN r.status = 'running' AND l.t IS NOT NULL
            THEN 'crashed (never finished - marked stale automatically when a later sync started)'
            ELSE r.error_message END AS error_message
FROM sync_runs r
LEFT JOIN (SELECT a.id, min(b.started_at) AS t FROM sync_runs a JOIN sync_runs b
           ON a.source = b.source AND b.started_at > a.started_at + INTERVAL 15 MINUTE
           GROUP BY a.id) l USING (id)
"""

SOURCE_STATUS_SQL = """
WITH s(source) AS (VALUES ('ga4'), ('gsc'), ('youtube'), ('google_ads'), ('meta_ads')),
c AS (SELECT source, count(*) AS rows, max(date) AS latest_date FROM metrics
      WHERE report = 'core' OR report IS NULL GROUP BY source),
r AS (SELECT source, max(started_at) AS last_run_started,
             arg_max(status, (started_at, id)) AS last_run_status FROM sync_runs GROUP BY source),
a AS (SELECT DISTINCT source FROM accounts)
SELECT s.source, CASE WHEN a.source IS NULL THEN 'inactive' ELSE 'active' END AS status,
       coalesce(c.rows, 0) AS rows, c.latest_date, r.last_run_started, r.last_run_status,
       CASE WHEN a.source IS NULL THEN NULL WHEN c.latest_date IS NULL THEN 'no_data'
            WHEN DATE '2025-07-04' - c.latest_date <= CASE s.source WHEN 'gsc' THEN 3 ELSE 1 END
            THEN 'current' ELSE 'stale' END AS freshness
FROM s LEFT JOIN a USING (source) LEFT JOIN c USING (source) LEFT JOIN r USING (source)
"""

REPORT_CATALOG_SQL = """
WITH f AS (SELECT DISTINCT source, report, position, field, is_dimension FROM field_registry),
d AS (SELECT source, report,
             coalesce(list(field ORDER BY position) FILTER (WHERE is_dimension), []) AS dimensions,
             coalesce(list(field ORDER BY position) FILTER (WHERE NOT is_dimension), []) AS metrics
      FROM f GROUP BY ALL),
c AS (SELECT source, coalesce(report, 'core') AS report, count(*) AS rows,
             min(date) AS first_date, max(date) AS latest_date FROM metrics GROUP BY ALL)
SELECT d.source, d.report, d.dimensions, d.metrics, coalesce(c.rows, 0) AS rows,
       c.first_date, c.latest_date
FROM d LEFT JOIN c USING (source, report)
"""

ACCOUNT_HEALTH_SQL = """
WITH core AS (SELECT * FROM metrics WHERE report = 'core' OR report IS NULL),
acct AS (SELECT source, account_id, min(date) AS first_date, max(date) AS latest_date,
                count(*) AS rows, count(DISTINCT date) AS days FROM core GROUP BY ALL),
r AS (SELECT source, max(started_at) AS last_run_started,
             arg_max(status, (started_at, id)) AS last_run_status FROM sync_runs GROUP BY source)
SELECT a.source, a.account_id, coalesce(s.identity_label, s.identity, 'default') AS login,
       a.first_date, a.latest_date, a.rows,
       (a.latest_date - a.first_date + 1 - a.days)::INT AS gap_days,
       CASE WHEN DATE '2025-07-04' - a.latest_date <= CASE a.source WHEN 'gsc' THEN 3 WHEN 'ga4' THEN 1
                 WHEN 'youtube' THEN 1 WHEN 'google_ads' THEN 1 WHEN 'meta_ads' THEN 1 ELSE 2 END
            THEN 'current' ELSE 'stale' END AS freshness,
       r.last_run_started, r.last_run_status
FROM acct a LEFT JOIN accounts s USING (source, account_id) LEFT JOIN r USING (source)
UNION ALL
SELECT r.source, NULL, NULL, NULL, NULL, NULL, NULL, NULL, r.last_run_started, r.last_run_status
FROM r WHERE r.source NOT IN (SELECT source FROM acct)
"""

DUPLICATE_FACT_ROWS_SQL = """
SELECT date, source, report, account_id, campaign_id, campaign, clicks, sessions,
       map_from_entries(e) AS extras, count(*) AS copies
FROM (SELECT *, list_sort(map_entries(extras)) AS e FROM metrics)
GROUP BY date, source, report, account_id, account_name, campaign_id, campaign, impressions,
         clicks, spend, conversions, conversion_value, sessions, users, e
HAVING count(*) > 1
"""


def account_brands_job(spark: SparkSession, folder: str) -> DataFrame:
    """The account names per source that a brand filter can match."""
    return coverage.list_brands(read_metrics(spark, folder))


ACCOUNT_BRANDS_SQL = """
SELECT DISTINCT source, account_name FROM metrics WHERE report = 'core' OR report IS NULL
"""

BACKFILL_PLAN_SQL = """
WITH a AS (SELECT source, account_id, min(date) AS lo, max(date) AS hi FROM metrics
           WHERE coalesce(report, 'core') = 'core' GROUP BY ALL),
m AS (SELECT source, account_id, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS day FROM a
      EXCEPT SELECT source, account_id, date FROM metrics WHERE coalesce(report, 'core') = 'core'),
r AS (SELECT *, day - dense_rank() OVER (PARTITION BY source ORDER BY day)::INT AS run FROM m),
s AS (SELECT *, min(day) OVER (PARTITION BY source, run) AS first FROM r)
SELECT source, first + ((day - first) // 90 * 90)::INT AS date_from, max(day) AS date_to,
       count(DISTINCT account_id) AS accounts, count(*) AS account_days
FROM s GROUP BY ALL
"""

LOAD_RUN_SUMMARY_SQL = """
WITH p AS (SELECT DISTINCT ON (source, report, account_id, extract_id, page) * FROM payloads
           ORDER BY landed_at DESC),
v AS (SELECT * EXCLUDE payload, json_valid(payload) AS ok,
             CASE WHEN json_valid(payload) THEN payload::JSON END AS body FROM p),
d AS (SELECT *, CASE WHEN source IN ('google_ads', 'meta_ads') THEN json_extract(body, '$[*]')
                     ELSE json_extract(body, '$.rows[*]') END AS items FROM v),
c AS (SELECT *, len(list_filter(items, lambda r: CASE source
        WHEN 'ga4' THEN NOT list_contains(json_extract_string(r, '$.dimensionValues[*].value'), '(other)')
             AND try_strptime(json_extract_string(r, '$.dimensionValues[0].value'), '%Y%m%d')::DATE
                 BETWEEN date_from AND date_to
        WHEN 'gsc' THEN TRY_CAST(json_extract_string(r, '$.keys[0]') AS DATE) BETWEEN date_from AND date_to
        WHEN 'youtube' THEN TRY_CAST(json_extract_string(r, '$[0]') AS DATE) BETWEEN date_from AND date_to
        WHEN 'google_ads' THEN TRY_CAST(json_extract_string(r, '$."segments.date"') AS DATE)
             BETWEEN date_from AND date_to
        ELSE TRY_CAST(json_extract_string(r, '$.date_start') AS DATE) BETWEEN date_from AND date_to END))
        AS kept FROM d),
x AS (SELECT source, date_from, date_to, report, account_id, extract_id, max(landed_at) AS landed,
             sum(coalesce(kept, 0)) AS held, count(*) FILTER (WHERE NOT ok) AS broken
      FROM c GROUP BY ALL),
n AS (SELECT DISTINCT ON (source, date_from, date_to, report, account_id) * FROM x
      ORDER BY landed DESC, extract_id DESC),
h AS (SELECT source, date_from, date_to, sum(held)::BIGINT AS rows_held,
             sum(broken)::BIGINT AS unreadable_pages FROM n GROUP BY ALL)
SELECT id, source, started_at::DATE AS day, status, rows_written, rows_held, unreadable_pages,
       coalesce(status = 'success' AND (rows_written < rows_held OR unreadable_pages > 0), false)
           AS partial
FROM sync_runs LEFT JOIN h USING (source, date_from, date_to)
"""


def unusual_days_job(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which an account's traffic broke with its own weekday pattern."""
    return quality.unusual_days(read_metrics(spark, folder))


UNUSUAL_DAYS_SQL = """
WITH v AS (
  SELECT source, account_id, date,
         sum(CASE source WHEN 'ga4' THEN sessions WHEN 'youtube' THEN
             try_cast(extras['views'] AS DOUBLE) ELSE clicks END)::DOUBLE AS value
  FROM metrics WHERE coalesce(report, 'core') = 'core' GROUP BY ALL HAVING value IS NOT NULL),
u AS (
  SELECT a.source, a.account_id, a.date, a.value, median(b.value) AS usual,
         count(*)::INTEGER AS weeks
  FROM v a JOIN v b ON a.source = b.source AND a.account_id = b.account_id
    AND a.date - b.date BETWEEN 7 AND 56 AND (a.date - b.date) % 7 = 0
  GROUP BY ALL HAVING count(*) >= 4)
SELECT *, CASE WHEN value < usual / 2 THEN 'low' ELSE 'high' END AS direction
FROM u WHERE value < usual / 2 OR value > usual * 2
"""
