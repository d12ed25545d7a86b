"""Approximate results against exact ones.

Unique users are within 5% of the distinct count from 100 users up, within 5 users below.
Forecasts are no worse than repeating each account's latest value of the same weekday.
"""

import datetime as dt

import pytest

from blendline.operators.forecast import forecast_traffic
from blendline.plans import reports, web
from blendline.schema import METRICS_SCHEMA
from compare import duck_rows

EXACT_USERS_SQL = """
SELECT account_id, ts::DATE AS date, count(DISTINCT user_id) AS users
FROM web_events GROUP BY ALL
"""


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_unique_user_estimates_within_allowed_error(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    _, exact = duck_rows(folder, EXACT_USERS_SQL)
    exact = {(a, d): n for a, d, n in exact}
    got = {(r["account_id"], r["date"]): r["users_estimate"]
           for r in web.approx_unique_users_job(spark, folder).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        allowed = 0.05 * n if n >= 100 else 5
        assert abs(got[key] - n) <= allowed, (key, got[key], n)


TRAFFIC_SQL = """
SELECT source, account_id, date,
       sum(CASE source WHEN 'ga4' THEN sessions WHEN 'youtube' THEN
           try_cast(extras['views'] AS DOUBLE) ELSE clicks END)::DOUBLE AS value
FROM metrics WHERE coalesce(report, 'core') = 'core' GROUP BY ALL HAVING value IS NOT NULL
"""


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecasts_beat_repeating_the_last_week(spark, data_dir, scale):
    folder, today = f"{data_dir}/{scale}", dt.date(2025, 6, 3)
    known = {}
    for source, account, day, value in duck_rows(folder, TRAFFIC_SQL)[1]:
        known.setdefault((source, account), {})[day] = value
    active = {a for a, days in known.items()
              if any(today - dt.timedelta(28) <= day < today for day in days)}
    got = {}
    for row in reports.forecast_traffic_job(spark, folder).collect():
        got.setdefault((row.source, row.account_id), {})[row.date] = row.forecast
    assert set(got) == active
    error = repeated = 0
    for account, days in got.items():
        assert sorted(days) == [today + dt.timedelta(n) for n in range(30)]
        assert min(days.values()) >= 0
        past = {day: v for day, v in known[account].items() if day < today}
        if min(past) > today - dt.timedelta(56):
            continue
        for day in days.keys() & known[account].keys():
            same = [d for d in past if d.weekday() == day.weekday()]
            error += abs(days[day] - known[account][day])
            repeated += abs(past[max(same)] - known[account][day])
    assert error <= repeated


def test_forecast_follows_weekdays_and_level(spark):
    """Weekends bring half the traffic; traffic doubled four weeks ago. Made-up rows, with
    an outlier, a later day that must not matter and an account that stopped."""
    today, blank = dt.date(2025, 3, 3), dict.fromkeys(METRICS_SCHEMA.names)
    row = lambda account, day, clicks: tuple((blank | dict(
        date=day, source="gsc", account_id=account, account_name="", clicks=clicks)).values())
    usual = lambda day: 50 if day.weekday() > 4 else 100
    days = [today - dt.timedelta(n) for n in range(1, 85)]
    rows = [row("a", d, usual(d) * (2 if d >= today - dt.timedelta(28) else 1)) for d in days]
    rows += [row("a", days[3], 9000), row("a", today, 7), row("gone", days[40], 5),
             row("zero", days[0], 0)]
    got = {(r.account_id, r.date): r.forecast for r in forecast_traffic(
        spark.createDataFrame(rows, METRICS_SCHEMA), today, 7).collect()}
    assert got == {(a, d): 0 if a == "zero" else 2 * usual(d) for a in ("a", "zero")
                   for d in (today + dt.timedelta(n) for n in range(7))}
