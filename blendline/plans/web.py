"""Jobs over raw collected web events and the raw search log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blendline.operators import events as ev
from blendline.operators import search
from blendline.operators.accounts import brand_account
from blendline.operators.quality import reconcile_daily
from blendline.plans.defaults import LAST_MONTH
from blendline.sources.tables import read_metrics, read_table, report_is


def named_account(spark: SparkSession, folder: str, source: str, account_id: str,
                  brand: str | None) -> str:
    """The given account, or the only one configured for the source that ``brand`` names."""
    if brand is None:
        return account_id
    return brand_account(read_table(spark, folder, "accounts"), source, brand)


def funnel_job(spark: SparkSession, folder: str, funnel_id: int = 1,
               account_id: str = "309999999", date_from: date = LAST_MONTH[0],
               date_to: date = LAST_MONTH[1], brand: str | None = None) -> DataFrame:
    """A saved funnel for one property, by id or brand, over a date range."""
    account_id = named_account(spark, folder, "ga4", account_id, brand)
    steps = ev.funnel_steps(read_table(spark, folder, "funnel_steps"), funnel_id)
    events = read_table(spark, folder, "web_events").where(
        (F.col("account_id") == account_id)
        & F.to_date("ts").between(F.lit(date_from), F.lit(date_to)))
    return ev.funnel(events, steps)


def funnel_by_account_job(spark: SparkSession, folder: str, funnel_id: int = 3) -> DataFrame:
    """A saved funnel for every property at once over all events."""
    steps = ev.funnel_steps(read_table(spark, folder, "funnel_steps"), funnel_id)
    out = ev.funnel(read_table(spark, folder, "web_events"), steps, by_account=True)
    return out.select("account_id", "step_no", "active_users", "completion_rate")


def adhoc_web_report_job(spark: SparkSession, folder: str, account_id: str = "309999999",
                         date_from: date = LAST_MONTH[0], date_to: date = LAST_MONTH[1],
                         dimensions=("channel", "device"), limit: int = 1000,
                         brand: str | None = None) -> DataFrame:
    """Web metrics from raw events by channel and device for one property, by id or brand."""
    account_id = named_account(spark, folder, "ga4", account_id, brand)
    return ev.adhoc_web_report(read_table(spark, folder, "web_events"), account_id, date_from,
                               date_to, list(dimensions), limit=limit)


def web_daily_from_events_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sessions, users, pageviews and conversions per property from raw events."""
    return ev.web_daily(read_table(spark, folder, "web_events"))


def approx_unique_users_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct users per property and day from raw events."""
    return ev.approx_unique_users(read_table(spark, folder, "web_events"))


def adhoc_search_report_job(spark: SparkSession, folder: str,
                            site: str = "sc-domain:hollinmart.example",
                            date_from: date = LAST_MONTH[0], date_to: date = LAST_MONTH[1],
                            dimensions=("query", "device"), limit: int = 1000,
                            brand: str | None = None) -> DataFrame:
    """Search metrics by query and device for one site, by address or brand, top groups
    by clicks."""
    site = named_account(spark, folder, "gsc", site, brand)
    return search.adhoc_search_report(read_table(spark, folder, "search_log"), site, date_from,
                                      date_to, list(dimensions), limit)


def search_daily_from_log_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily search totals per site and device from the raw search log."""
    return search.search_daily(read_table(spark, folder, "search_log"))


def tag_branded_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every search-log row tagged as branded or not by its site's brand terms."""
    tagged = search.tag_branded(read_table(spark, folder, "search_log"),
                                read_table(spark, folder, "accounts"))
    return tagged.select("account_id", "date", "query", "clicks", "branded")


# Reference SQL (DuckDB, tables as views by name) stating what each job
# returns for the default parameters.

WEB_DAILY_FROM_EVENTS_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM web_events)
SELECT account_id, ts::DATE AS date, count(DISTINCT session_id) AS sessions,
       count(DISTINCT user_id) AS users,
       count(*) FILTER (WHERE event_name = 'page_view') AS pageviews,
       count(*) FILTER (WHERE event_name IN ('purchase', 'generate_lead', 'sign_up')) AS conversions,
       sum(value) FILTER (WHERE event_name = 'purchase') AS conversion_value
FROM e GROUP BY ALL
"""

SEARCH_DAILY_FROM_LOG_SQL = """
SELECT account_id, date, device, sum(clicks)::BIGINT AS clicks,
       sum(impressions)::BIGINT AS impressions,
       sum(clicks) / nullif(sum(impressions), 0) AS ctr,
       sum(position * impressions) / nullif(sum(impressions), 0) AS position
FROM search_log GROUP BY ALL
"""

ADHOC_SEARCH_REPORT_SQL = """
WITH g AS (
  SELECT query, device, sum(clicks)::BIGINT AS clicks, sum(impressions)::BIGINT AS impressions,
         sum(clicks) / nullif(sum(impressions), 0) AS ctr,
         sum(position * impressions) / nullif(sum(impressions), 0) AS position
  FROM search_log WHERE account_id = 'sc-domain:hollinmart.example'
    AND date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
  GROUP BY ALL),
r AS (SELECT row_number() OVER (ORDER BY clicks DESC NULLS LAST, query ASC NULLS LAST,
                                         device ASC NULLS LAST)::INT AS rank, * FROM g)
SELECT *, (SELECT count(*) FROM r WHERE rank <= 1000) = 1000 AS truncated
FROM r WHERE rank <= 1000
"""

ADHOC_WEB_REPORT_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM web_events
           WHERE account_id = '309999999' AND ts::DATE BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'),
g AS (SELECT channel, device, count(DISTINCT session_id) AS sessions,
             count(DISTINCT user_id) AS users,
             count(*) FILTER (WHERE event_name IN ('purchase', 'generate_lead', 'sign_up')) AS conversions
      FROM e GROUP BY ALL),
r AS (SELECT row_number() OVER (ORDER BY sessions DESC, channel ASC NULLS LAST,
                                         device ASC NULLS LAST)::INT AS rank, * FROM g)
SELECT *, (SELECT count(*) FROM r WHERE rank <= 1000) = 1000 AS truncated
FROM r WHERE rank <= 1000
"""

TAG_BRANDED_SQL = """
SELECT s.account_id, s.date, s.query, s.clicks,
       CASE WHEN a.brand_terms IS NULL OR len(a.brand_terms) = 0 THEN NULL
            ELSE list_bool_or([contains(lower(coalesce(s.query, '')), lower(t))
                               FOR t IN a.brand_terms]) END AS branded
FROM search_log s LEFT JOIN (SELECT * FROM accounts WHERE source = 'gsc') a USING (account_id)
"""

FUNNEL_SQL = """
WITH e AS (SELECT account_id, user_id, ts, event_name FROM web_events
           WHERE account_id = '309999999' AND user_id IS NOT NULL
             AND ts::DATE BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'),
s1 AS (SELECT user_id, min(ts) AS t FROM e WHERE event_name = 'view_item' GROUP BY 1),
s2 AS (SELECT e.user_id, min(e.ts) AS t FROM e JOIN s1 USING (user_id)
       WHERE e.event_name = 'add_to_cart' AND e.ts > s1.t GROUP BY 1),
s3 AS (SELECT e.user_id, min(e.ts) AS t FROM e JOIN s2 USING (user_id)
       WHERE e.event_name = 'begin_checkout' AND e.ts > s2.t GROUP BY 1),
s4 AS (SELECT e.user_id, min(e.ts) AS t FROM e JOIN s3 USING (user_id)
       WHERE e.event_name = 'purchase' AND e.ts > s3.t GROUP BY 1),
n AS (SELECT 1 AS step_no, '1. Product view' AS label, (SELECT count(*) FROM s1) AS n
      UNION ALL SELECT 2, '2. Add to cart', (SELECT count(*) FROM s2)
      UNION ALL SELECT 3, '3. Checkout', (SELECT count(*) FROM s3)
      UNION ALL SELECT 4, '4. Purchase', (SELECT count(*) FROM s4)),
x AS (SELECT *, lead(n) OVER (ORDER BY step_no) AS nxt FROM n)
SELECT step_no::INT AS step_no, label, n AS active_users,
       CASE WHEN step_no = 4 THEN 1.0 WHEN n = 0 THEN 0.0
            ELSE round_even(nxt / n, 4)::DOUBLE END AS completion_rate,
       CASE WHEN step_no = 4 OR n = 0 THEN 0 ELSE n - nxt END AS abandonments,
       CASE WHEN step_no = 4 OR n = 0 THEN 0.0
            ELSE round_even((n - nxt) / n, 4)::DOUBLE END AS abandonment_rate
FROM x
"""

FUNNEL_BY_ACCOUNT_SQL = """
WITH e AS (SELECT account_id, user_id, ts, event_name, params FROM web_events
           WHERE user_id IS NOT NULL),
s1 AS (SELECT account_id, user_id, min(ts) AS t FROM e
       WHERE event_name = 'page_view' AND contains(params['page_location'], '/checkout/')
       GROUP BY ALL),
s2 AS (SELECT e.account_id, e.user_id, min(e.ts) AS t FROM e JOIN s1 USING (account_id, user_id)
       WHERE e.event_name = 'page_view'
         AND contains(e.params['page_location'], '/checkout/thank-you') AND e.ts > s1.t
       GROUP BY ALL),
s3 AS (SELECT e.account_id, e.user_id, min(e.ts) AS t FROM e JOIN s2 USING (account_id, user_id)
       WHERE e.event_name = 'sign_up' AND e.params['method'] = 'email' AND e.ts > s2.t
       GROUP BY ALL),
c AS (SELECT account_id, 1 AS step_no, count(*) AS n FROM s1 GROUP BY 1
      UNION ALL SELECT account_id, 2, count(*) FROM s2 GROUP BY 1
      UNION ALL SELECT account_id, 3, count(*) FROM s3 GROUP BY 1),
g AS (SELECT a.account_id, k.step_no, coalesce(c.n, 0) AS active_users
      FROM (SELECT DISTINCT account_id FROM web_events) a
      CROSS JOIN (VALUES (1), (2), (3)) k(step_no)
      LEFT JOIN c USING (account_id, step_no)),
x AS (SELECT *, lead(active_users) OVER (PARTITION BY account_id ORDER BY step_no) AS nxt FROM g)
SELECT account_id, step_no::INT AS step_no, active_users,
       CASE WHEN step_no = 3 THEN 1.0 WHEN active_users = 0 THEN 0.0
            ELSE round_even(nxt / active_users, 4)::DOUBLE END AS completion_rate
FROM x
"""


def events_vs_stored_sessions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions counted from raw collected events against the ga4 core
    sessions stored for the same property and day, to spot collection gaps
    or reporting drift."""
    measured = ev.web_daily(read_table(spark, folder, "web_events"))
    stored = (read_metrics(spark, folder).where((F.col("source") == "ga4") & report_is("core"))
              .groupBy("account_id", "date").agg(F.sum("sessions").alias("sessions")))
    return reconcile_daily(measured, stored, "sessions")


def search_log_vs_stored_clicks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks summed from the raw search log against the search-console core
    clicks stored for the same site and day."""
    measured = (read_table(spark, folder, "search_log").groupBy("account_id", "date")
                .agg(F.sum("clicks").alias("clicks")))
    stored = (read_metrics(spark, folder).where((F.col("source") == "gsc") & report_is("core"))
              .groupBy("account_id", "date").agg(F.sum("clicks").alias("clicks")))
    return reconcile_daily(measured, stored, "clicks")


EVENTS_VS_STORED_SESSIONS_SQL = """
WITH m AS (SELECT account_id, ts::DATE AS date, count(DISTINCT session_id) AS v
           FROM web_events GROUP BY ALL),
s AS (SELECT account_id, date, sum(sessions) AS v FROM metrics
      WHERE source = 'ga4' AND (report = 'core' OR report IS NULL) GROUP BY ALL)
SELECT coalesce(m.account_id, s.account_id) AS account_id, coalesce(m.date, s.date) AS date,
       m.v::BIGINT AS measured_sessions, s.v::BIGINT AS stored_sessions,
       (m.v - s.v)::BIGINT AS difference,
       round_even((m.v - s.v) / nullif(s.v, 0) * 100, 1)::DOUBLE AS difference_pct
FROM m FULL OUTER JOIN s ON m.account_id = s.account_id AND m.date = s.date
"""

SEARCH_LOG_VS_STORED_CLICKS_SQL = """
WITH m AS (SELECT account_id, date, sum(clicks) AS v FROM search_log GROUP BY ALL),
s AS (SELECT account_id, date, sum(clicks) AS v FROM metrics
      WHERE source = 'gsc' AND (report = 'core' OR report IS NULL) GROUP BY ALL)
SELECT coalesce(m.account_id, s.account_id) AS account_id, coalesce(m.date, s.date) AS date,
       m.v::BIGINT AS measured_clicks, s.v::BIGINT AS stored_clicks,
       (m.v - s.v)::BIGINT AS difference,
       round_even((m.v - s.v) / nullif(s.v, 0) * 100, 1)::DOUBLE AS difference_pct
FROM m FULL OUTER JOIN s ON m.account_id = s.account_id AND m.date = s.date
"""
