"""Small cases worked out by hand for reports whose rules are easy to misread.
All accounts, pages and events are made up."""

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from test_loads import ACCOUNTS, PAGES, page, search_rows, stored

from blendline.operators import accounts as acc
from blendline.operators import extracts, quality
from blendline.operators.normalize import normalize
from blendline.registry import Field, Registry
from blendline.schema import METRICS_SCHEMA
from blendline.sources import payloads as pl

D, T = dt.date, dt.datetime
TODAY = D(2024, 11, 20)


def configured(spark, *rows):
    blank = dict.fromkeys(c.split()[0] for c in ACCOUNTS.split(", "))
    return spark.createDataFrame([tuple((blank | row).values()) for row in rows], ACCOUNTS)


def test_freshness_allows_each_source_its_lag(spark):
    rows = stored(spark, ("at_lag", 17, 1), ("late", 16, 1))
    accounts = configured(spark, dict(source="gsc", account_id="at_lag"),
                          dict(source="ga4", account_id="never"))
    got = {(r.source, r.account_id): (r.days_behind, r.status, r.label)
           for r in quality.freshness(rows, accounts, TODAY).collect()}
    assert got["gsc", "at_lag"] == (0, "current", "current")
    assert got["gsc", "late"] == (1, "stale", "1 day(s) behind expected")
    assert got["ga4", "never"] == got["meta_ads", None] == (None, "no_data", "no data yet")
    assert got["gsc", None][1] == "current" and len(got) == 3 + 5


def test_latest_extracts_are_picked_day_by_day(spark):
    first, mid, last = D(2024, 11, 1), D(2024, 11, 2), D(2024, 11, 3)
    pages = [page(1, "{}", first=first, last=last), page(2, "{}", first=mid, last=mid),
             page(3, "{}", first=last, last=last), page(3, "{", 1, first=last, last=last)]
    same_time = [p[:7] + (T(2024, 11, 5, 9),) + p[8:]
                 for p in (page(4, "{}", account="t", first=mid, last=mid),
                           page(5, "{}", account="t", first=mid, last=mid))]
    won = extracts.latest_extracts(spark.createDataFrame(pages + same_time, PAGES)).collect()
    assert {(r.account_id, r.date): r.extract_id for r in won} == {
        ("s", first): 1, ("s", mid): 2, ("s", last): 1, ("t", mid): 5}


def test_recent_activity_judges_only_duplicates_with_stored_rows(spark):
    blank = dict.fromkeys(METRICS_SCHEMA.names)
    sessions = lambda account, day, n: tuple((blank | dict(
        date=day, source="ga4", account_id=account, sessions=n)).values())
    metrics = spark.createDataFrame(
        [sessions("busy", D(2024, 10, 21), 2), sessions("old", D(2024, 10, 20), 9),
         sessions("idle", TODAY, None), sessions("single", TODAY, 5)], METRICS_SCHEMA)
    flagged = spark.createDataFrame(
        [("l", "ga4", i, "n", "p", i != "single") for i in ("busy", "old", "idle", "single", "new")],
        "login string, source string, id string, name string, parent string, duplicate boolean")
    assert {r.id: r.active for r in acc.recent_activity(flagged, metrics, TODAY).collect()} == {
        "busy": True, "old": False, "idle": False, "single": None, "new": None}


def test_social_conversions_follow_the_account_settings(spark):
    body = ('[{"date_start":"2024-11-02","campaign_id":"7","clicks":"3","actions":['
            '{"action_type":"lead","value":"2"},{"action_type":"Lead","value":"4"},'
            '{"action_type":"signup","value":"8"}]},{"date_start":"2024-11-03"}]')
    pages = [page(1, body, source="meta_ads", account=a) for a in ("own", "default")]
    accounts = configured(spark, dict(source="meta_ads", account_id="own", label="Own",
                                      conversion_actions=["signup"]))
    with_names = pl.with_accounts(spark.createDataFrame(pages, PAGES), accounts)
    rows = normalize(pl.loose_rows(with_names, "meta_ads")).collect()
    assert {(r.account_name, r.date.day): r.conversions for r in rows} == {
        ("Own", 2): 8.0, ("Own", 3): 0.0, ("Meta default", 2): 2.0, ("Meta default", 3): 0.0}


def test_backfill_windows_cover_each_hole_once(spark):
    """One account lacks 11 to 14 November, another the 13th and the 16th."""
    rows = stored(spark, ("a", 10, 1), ("a", 15, 1), ("b", 12, 1), ("b", 14, 1), ("b", 15, 1),
                  ("b", 17, 1), ("b", 17, 1))
    got = [tuple(r)[1:] for r in quality.backfill_windows(rows, most_days=3).orderBy("date_from").collect()]
    assert got == [(D(2024, 11, 11), D(2024, 11, 13), 2, 4), (D(2024, 11, 14), D(2024, 11, 14), 1, 1),
                   (D(2024, 11, 16), D(2024, 11, 16), 1, 1)]
    assert quality.backfill_windows(rows.limit(0)).isEmpty()


def test_the_latest_landing_of_a_page_counts(spark):
    early, late = page(1, search_rows(("2024-11-02", 1))), page(1, search_rows(("2024-11-02", 2), ("2024-11-03", 2)))
    late = late[:7] + (T(2024, 11, 9),) + late[8:]
    for copies in ([early, late], [late, early]):
        pages = spark.createDataFrame(copies, PAGES)
        assert [r.payload for r in pl.distinct_pages(pages).collect()] == [late[8]]
        assert [len(r.dates) for r in extracts.checked_pages(pages).collect()] == [2]


def test_the_latest_landing_in_files_counts(spark, tmp_path):
    late, early = page(7, "{}"), page(7, "[]")
    early = early[:7] + (T(2024, 11, 1),) + early[8:]
    spark.createDataFrame([late, early], PAGES).coalesce(1).write.parquet(str(tmp_path / "pages"))
    kept = pl.distinct_pages_of_files(spark.read.parquet(str(tmp_path / "pages"))).collect()
    assert [r.payload for r in kept] == ["{}"]


def test_partial_loads_show_in_the_run_summary(spark):
    """The newest extract holds two rows of the window; an older one and a row outside it
    do not count. Another account's only page is broken."""
    body = search_rows(("2024-11-02", 1), ("2024-11-03", 1), ("2024-11-09", 1))
    pages = spark.createDataFrame([page(1, search_rows(*[("2024-11-02", 1)] * 9)), page(2, body)], PAGES)
    runs = spark.createDataFrame(
        [(1, "success", 2), (2, "success", 1), (3, "error", 0)], "id long, status string, rows_written long"
    ).selectExpr("*", "'gsc' source", "timestamp_ntz'2024-11-04 23:59:00' started_at",
                 "date'2024-11-02' date_from", "date'2024-11-03' date_to")
    got = {r.id: tuple(r)[4:] for r in extracts.load_run_summary(runs, pages).collect()}
    assert got == {1: (2, 2, 0, False), 2: (1, 2, 0, True), 3: (0, 2, 0, False)}
    broken = pages.union(spark.createDataFrame([page(1, "{", account="t")], PAGES))
    got = {r.id: tuple(r)[5:] for r in extracts.load_run_summary(runs, broken).collect()}
    assert got == {1: (2, 1, True), 2: (2, 1, True), 3: (2, 1, False)}
    other = extracts.load_run_summary(runs.withColumn("date_to", F.lit(D(2024, 11, 4))), pages)
    assert {tuple(r)[5:] for r in other.collect()} == {(None, None, False)}


def test_brands_name_exactly_one_configured_account(spark):
    accounts = configured(spark, dict(source="gsc", account_id="north.example"),
                          dict(source="gsc", account_id="s2", label="South Shop"),
                          dict(source="ga4", account_id="1", label="North shop"),
                          dict(source="ga4", account_id="2", label="SOUTH SHOP"))
    assert acc.brand_account(accounts, "gsc", "North") == "north.example"
    with pytest.raises(ValueError, match="several ga4 accounts: North shop, SOUTH SHOP"):
        acc.brand_account(accounts, "ga4", "shop")
    with pytest.raises(ValueError, match="known: South Shop, north.example"):
        acc.brand_account(accounts, "gsc", "west")
    rows = stored(spark, ("north.example", 10, 4), ("north.example", 11, 5), ("s2", 10, 7), ("s2", 30, 8))
    card = acc.brand_scorecard(accounts, rows, ["north", "shop", "west"], D(2024, 11, 1), D(2024, 11, 20))
    assert {r.brand: tuple(r)[1:6] for r in card.collect()} == {
        "north": (1, "north.example", 1, "1", 9), "shop": (1, "s2", 2, None, 7),
        "west": (0, None, 0, None, None)}


def test_unusual_days_against_the_same_weekday(spark):
    """Nine Mondays of one account: 10 clicks each, then 21 (high); Tuesdays have too few weeks."""
    monday = D(2025, 1, 6)
    rows = [("gsc", "a", monday + dt.timedelta(weeks=i), 10) for i in range(8)]
    rows += [("gsc", "a", monday + dt.timedelta(weeks=8), 21), ("gsc", "a", monday + dt.timedelta(8), 10),
             ("gsc", "a", monday + dt.timedelta(15), 90), ("gsc", "b", monday, None)]
    # The tenth Monday is low against a median that the high one does not move.
    rows += [("gsc", "a", monday + dt.timedelta(weeks=9), 4)]
    metrics = spark.createDataFrame(rows, "source string, account_id string, date date, clicks long"
                                    ).selectExpr("*", "null report", "cast(null as long) sessions",
                                                 "cast(map() as map<string,string>) extras")
    assert [(r.date, r.value, r.usual, r.weeks, r.direction)
            for r in quality.unusual_days(metrics).orderBy("date").collect()] == [
        (monday + dt.timedelta(weeks=8), 21.0, 10.0, 8, "high"),
        (monday + dt.timedelta(weeks=9), 4.0, 10.0, 8, "low")]


def test_united_rows_hold_metrics_of_the_chosen_reports(spark):
    registry = Registry([Field("gsc", "core", 0, "clicks", "clicks", False, True),
                         Field("gsc", "queries", 0, "query", "query", True, False)])
    body = '{"rows": [{"keys": ["2024-11-01", "%s"], "clicks": 3, "impressions": 9}]}'
    rows = [(1, "gsc", "core", "a", body % ""), (2, "gsc", "queries", "a", body % "maps"),
            (3, "gsc", "queries", "left out", body % "maps"),
            (4, "youtube", "core", "c", '{"columnHeaders": [{"name": "day"}, {"name": "views"}], '
                                        '"rows": [["2024-11-02", 7]]}')]
    pages = spark.createDataFrame(
        rows, "extract_id long, source string, report string, account_id string, payload string"
    ).selectExpr("*", "0 page", "date'2024-11-01' date_from", "date'2024-11-02' date_to",
                 "timestamp_ntz'2024-11-03 06:00:00' landed_at")
    accounts = spark.createDataFrame([("gsc", "a", "Site"), ("youtube", "c", None)],
                                     "source string, account_id string, label string").selectExpr(
        "*", "cast(null as array<string>) conversion_actions")

    def united(*reports):
        return {(r.extract_id, r.account_name, str(r.date), r.clicks, r.extras.get("query"),
                 r.extras.get("views"))
                for r in extracts.union_sources(pages, accounts, registry, reports).collect()}

    queries = {(2, "Site", "2024-11-01", 3, "maps", None)}
    assert united("queries") == queries
    assert united() == queries | {(1, "Site", "2024-11-01", 3, None, None),
                                  (4, "YouTube c", "2024-11-02", None, None, "7")}
    with pytest.raises(ValueError, match="unknown reports: visits"):
        united("core", "visits")


def test_early_figures_are_compared_with_the_last_landed(spark):
    """One day of one site, read as 6, 8 and 10 clicks; a broken extract in between is left out."""
    body = '{"rows": [{"keys": ["2024-11-01"], "clicks": %d}, {"keys": ["2024-10-01"], "clicks": 5}]}'
    rows = [(1, T(2024, 11, 2, 6), body % 6), (2, T(2024, 11, 3, 6), body % 8),
            (3, T(2024, 11, 3, 7), '{"rows": ['), (4, T(2024, 11, 4, 6), body % 10)]
    pages = spark.createDataFrame(rows, "extract_id long, landed_at timestamp_ntz, payload string"
                                  ).selectExpr("*", "0 page", "'gsc' source", "'core' report",
                                               "'a' account_id", "date'2024-11-01' date_from",
                                               "date'2024-11-02' date_to")
    found = extracts.restatement_by_age(pages, None, Registry([])).orderBy("age_days").collect()
    assert [tuple(r) for r in found] == [("gsc", 1, 1, 6.0, 10.0, 1, 0.6),
                                         ("gsc", 2, 1, 8.0, 10.0, 1, 0.8)]
