"""Operator behaviour on small rows built here, odd rows included."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from blendline.operators import quality
from blendline.operators.normalize import normalize, validate_rows
from blendline.operators.query import compare_periods, derived_rates
from blendline.operators.search import branded_split, tag_branded
from blendline.schema import METRICS_SCHEMA
from blendline.session import run_folder
from blendline.sources import payloads as pl
from blendline.sources.store import FactStore, restate_window

D = dt.date


def fact(date, source="gsc", report="core", account="site-a", name="Site A", **kw):
    row = {f.name: None for f in METRICS_SCHEMA.fields}
    row.update(date=date, source=source, report=report, account_id=account, account_name=name,
               extras={})
    row.update(kw)
    return tuple(row[f.name] for f in METRICS_SCHEMA.fields)


def facts(spark, rows):
    return spark.createDataFrame(rows, METRICS_SCHEMA)


def test_compare_periods_joins_groups_of_both_periods(spark):
    """A site in both periods, one that stopped, one that started and one without counts."""
    earlier, later = D(2024, 3, 4), D(2024, 3, 11)
    rows = [fact(earlier, account="both", clicks=30, impressions=90),
            fact(later, account="both", clicks=12, impressions=36),
            fact(earlier, account="stopped", clicks=7, impressions=70),
            fact(later, account="started", clicks=9, impressions=10),
            fact(later, account="empty", clicks=None, impressions=None)]
    out = compare_periods(facts(spark, rows), ["account_id", "clicks", "ctr"],
                          (later, later), (earlier, earlier))
    got = {r["account_id"]: (r["clicks"], r["clicks_change_pct"], r["ctr"], r["ctr_change_pct"])
           for r in out.collect()}
    assert got == {"both": (12, -60.0, 0.3333, 0.0), "stopped": (None, None, None, None),
                   "started": (9, None, 0.9, None), "empty": (None, None, None, None)}


def test_derived_rates_zero_denominator_and_unparsable_extras(spark):
    rows = [fact(D(2026, 6, 1), "ga4", "channels", sessions=0,
                 extras={"channel": "Direct", "engaged_sessions": "n/a"}),
            fact(D(2026, 6, 1), "ga4", "channels", sessions=10,
                 extras={"channel": "Email", "engaged_sessions": " 4 "}),
            fact(D(2026, 6, 2), "ga4", "channels", sessions=10,
                 extras={"channel": "Email", "engaged_sessions": ""})]
    out = derived_rates(facts(spark, rows), ["channel", "engagement_rate"], {"engaged_sessions"})
    got = {r["channel"]: r["engagement_rate"] for r in out.collect()}
    assert got == {"Direct": None, "Email": 0.2}


def test_over_counts_flag_only_strict_excess(spark):
    totals = [("exact", "channels", 200), ("within", "visitors", 202), ("over", "audience", 250),
              ("under", "visitors", 30), ("unruled", "pages", 4000)]
    rows = [fact(D(2024, 2, 29), "ga4", report, account, sessions=n)
            for account, breakdown, total in totals
            for report, n in (("core", 200), (breakdown, total))]
    out = quality.find_over_counts(facts(spark, rows), D(2024, 2, 1), D(2024, 2, 29)).collect()
    assert [(r["account_id"], r["report"], r["overcount_pct"]) for r in out] == [
        ("over", "audience", 25.0)]


def test_gap_audits_and_completeness(spark):
    rows = [fact(D(2026, 5, 1)), fact(D(2026, 5, 5)), fact(D(2026, 5, 5)),
            fact(D(2026, 5, 2), account="site-b", report=None)]
    metrics = facts(spark, rows)
    gaps = {r["account_id"]: r for r in quality.audit_history_gaps(metrics).collect()}
    assert gaps["site-a"]["gap_days"] == 3
    assert gaps["site-a"]["first_gaps"] == [D(2026, 5, 2), D(2026, 5, 3), D(2026, 5, 4)]
    assert gaps["site-b"]["gap_days"] == 0
    verdict = quality.check_completeness(metrics, D(2026, 6, 1), D(2026, 6, 10), "gsc").first()
    assert verdict["complete"] is False
    assert verdict["incomplete_accounts"] == ["site-a", "site-b"]
    assert verdict["worst_days_with_data"] == 0
    empty = quality.check_completeness(metrics.limit(0), D(2026, 6, 1), D(2026, 6, 2)).first()
    assert empty["complete"] is True and empty["worst_account"] is None


def test_branded_split_law_and_tagging(spark):
    rows = [fact(D(2026, 6, 1), clicks=50),
            fact(D(2026, 6, 1), report="queries", clicks=12,
                 extras={"query": "Acme shoes", "branded": "True"}),
            fact(D(2026, 6, 1), report="queries", clicks=7,
                 extras={"query": "shoes", "branded": "false"})]
    out = branded_split(facts(spark, rows), D(2026, 6, 1), D(2026, 6, 30)).first()
    assert (out["core_clicks"], out["branded_clicks"], out["non_branded_clicks"]) == (50, 12, 38)
    log = spark.createDataFrame(
        [("s1", "ACME Outlet"), ("s1", "other"), ("s1", None), ("s2", "acme"), ("s3", "acme")],
        "account_id string, query string")
    accounts = spark.createDataFrame(
        [("s1", "gsc", ["acme", "  öko  "]), ("s2", "gsc", [])],
        "account_id string, source string, brand_terms array<string>")
    tagged = sorted((r["account_id"], r["query"] or "", r["branded"])
                    for r in tag_branded(log, accounts).collect())
    assert tagged == [("s1", "", False), ("s1", "ACME Outlet", True), ("s1", "other", False),
                      ("s2", "acme", None), ("s3", "acme", None)]


def test_restate_is_idempotent_and_empties_missing_days(spark):
    store = FactStore(spark, run_folder(spark, "test-store"))
    stored = [fact(D(2026, 6, d), clicks=5) for d in (1, 2, 3)] + \
             [fact(D(2026, 6, 2), account="site-b", clicks=9),
              fact(D(2026, 6, 2), report="queries", clicks=1),
              fact(D(2026, 6, 2), source="ga4", account="p", sessions=3)]
    store.seed(facts(spark, stored))
    batch = facts(spark, [fact(D(2026, 6, 2), clicks=7), fact(D(2026, 7, 9), clicks=99),
                          fact(D(2026, 6, 2), source="ga4", account="p", sessions=1)])
    for _ in range(2):
        written = restate_window(store, batch, "gsc", "core", D(2026, 6, 2), D(2026, 6, 3))
        assert written == 1
        rows = sorted((r["source"], r["report"], r["account_id"], r["date"].day,
                       r["clicks"] or r["sessions"]) for r in store.read().collect())
        assert rows == [("ga4", "core", "p", 2, 3), ("gsc", "core", "site-a", 1, 5),
                        ("gsc", "core", "site-a", 2, 7), ("gsc", "queries", "site-a", 2, 1)]
    restate_window(store, batch.limit(0), "gsc", "core", D(2026, 6, 1), D(2026, 6, 3))
    assert store.read().where(F.col("report") == "core").where(
        F.col("source") == "gsc").count() == 0


def test_normalize_types_core_fields_and_keeps_the_rest(spark):
    loose = spark.createDataFrame(
        [("youtube", None, {"date": "20241130", "account_id": "UCx", "users": " 7 ", "spend": "1e2",
                            "likes": "3", "source": "ignored"}),
         ("youtube", "core", {"date": "2024-11-31", "account_id": " ", "users": "7.25",
                              "spend": "12d"})],
        "source string, report string, fields map<string,string>")
    good, bad = normalize(loose).collect()
    assert (good["date"], good["users"], good["spend"]) == (D(2024, 11, 30), 7, 100.0)
    assert (good["source"], good["report"], good["sessions"]) == ("youtube", "core", None)
    assert good["extras"] == {"likes": "3"}
    assert (bad["date"], bad["users"], bad["spend"]) == (None, None, None)
    keyed = loose.selectExpr("*", "1 extract_id", "0 page", "0 row_no")
    assert [r["errors"] for r in validate_rows(keyed).collect()] == [
        ["account_id", "date", "number:spend", "number:users"]]


PAGES = ("extract_id long, page int, source string, report string, account_id string, "
         "date_from date, date_to date, landed_at timestamp_ntz, payload string")


def landed(spark, source, *bodies, report="core", day=D(2024, 11, 5)):
    """Made-up landed pages, one extract each, in order of landing."""
    rows = [(i, 0, source, report, "acc", day, day, dt.datetime(2024, 11, 6, i), body)
            for i, body in enumerate(bodies, 1)]
    return spark.createDataFrame(rows, PAGES)


def test_ga4_pages_pair_headers_with_values(spark):
    from blendline.registry import Field, Registry
    values = lambda *items: "[" + ",".join('{"value":"%s"}' % v for v in items) + "]"
    row = lambda dims, mets: '{"dimensionValues":%s,"metricValues":%s}' % (dims, mets)
    body = ('{"dimensionHeaders":[{"name":"date"},{"name":"campaignName"}],'
            '"metricHeaders":[{"name":"sessions"},{"name":"activeUsers"}],"rows":[%s,%s]}' % (
                row(values("20241105", "autumn sale"), values(31, 28)),
                row(values("20241105", "(other)"), values(2, 2))))
    registry = Registry([Field("ga4", "core", 1, "campaign", "campaignName", True, False),
                         Field("ga4", "core", 2, "users", "activeUsers", False, True)])
    pages = landed(spark, "ga4", body).union(landed(spark, "ga4", body))
    loose = pl.loose_rows(pl.with_accounts(pl.distinct_pages(pages), None), "ga4", registry)
    (only,) = normalize(loose).collect()
    assert (only["campaign"], only["sessions"], only["users"]) == ("autumn sale", 31, 28)
    assert only["account_name"] == "GA4 acc"


def test_only_whole_json_documents_count_as_pages(spark):
    from blendline.operators.extracts import counting_extracts, quarantine
    good = '{"rows":[{"keys":["2024-11-05"],"clicks":1,"impressions":2}]}'
    broken = ["", "  ", good + "x", good + good, good[:-1], "{'rows':[]}", '{"rows":[NaN]}', None]
    pages = landed(spark, "gsc", good, " " + good + "\n", "{}", "[]", "null", *broken)
    reasons = {r["extract_id"]: r["reason"] for r in quarantine(pages).collect()}
    assert reasons == {3: "no_rows", 4: "no_rows", 5: "no_rows"} | {
        i: "malformed" for i in range(6, 6 + len(broken))}
    assert {r["extract_id"] for r in counting_extracts(pages).collect()} == {1, 2, 3, 4, 5}


def test_corrupt_ad_numbers_are_rejected(spark):
    ads = ('[{"segments.date":"2024-11-05","campaign.id":"1","metrics.cost_micros":"%s"}]')
    loose = pl.loose_rows(pl.with_accounts(landed(spark, "google_ads", ads % "abc", ads % "2500000"),
                                           None), "google_ads")
    assert [(r["extract_id"], r["errors"]) for r in validate_rows(loose).collect()] == [
        (1, ["number:spend"])]
    assert [r["spend"] for r in normalize(loose).orderBy("spend").collect()] == [None, 2.5]
    social = ('[{"date_start":"2024-11-05","campaign_id":"1","actions":['
              '{"action_type":"lead","value":"%s"},{"action_type":"like","value":"?"}]}]')
    loose = pl.loose_rows(pl.with_accounts(landed(spark, "meta_ads", social % "0x1p3", social % "4"),
                                           None), "meta_ads")
    assert [(r["extract_id"], r["errors"]) for r in validate_rows(loose).collect()] == [
        (1, ["number:conversions"])]


def test_completeness_counts_accounts_by_core_rows(spark):
    days = [D(2024, 11, d) for d in (1, 2)]
    rows = [fact(day, account="a", name=name) for day, name in zip(days, ("Old Name", "New"))]
    rows += [fact(day, report="queries", account="a") for day in days]
    rows += [fact(days[0], account="b", name="B"), fact(days[1], source="ga4", account="b", name="B")]
    metrics = facts(spark, rows)
    verdict = lambda *args: quality.check_completeness(metrics, *days, *args).first()
    assert verdict("gsc", "queries")["incomplete_accounts"] == ["b"]
    assert verdict("gsc", "core", "old")["complete"] is True
    assert verdict(None, "core")["incomplete_accounts"] == ["b", "b"]


def brute_force_funnel(events, steps):
    """Reference: walk each user's events in time order."""
    by_user = {}
    for account, user, ts, name in events:
        if user is not None:
            by_user.setdefault((account, user), []).append((ts, name))
    counts = [0] * len(steps)
    for evs in by_user.values():
        evs.sort()
        t = None
        for i, step in enumerate(steps):
            hits = [ts for ts, name in evs if name == step and (t is None or ts > t)]
            if not hits:
                break
            t = min(hits)
            counts[i] += 1
    return counts


def test_strict_modes_fail_and_lenient_modes_filter(spark):
    from blendline.operators.normalize import RejectedRows, accept_rows
    loose = spark.createDataFrame(
        [("gsc", "core", {"date": "2026-07-01", "account_id": "s", "clicks": "3"}),
         ("gsc", "core", {"date": "2026-07-01", "account_id": "s", "clicks": "three"})],
        "source string, report string, fields map<string,string>")
    assert accept_rows(loose).count() == 1
    with pytest.raises(RejectedRows):
        accept_rows(loose, strict=True)
    rows = [fact(D(2026, 6, 1), "ga4", "core", "p1", sessions=100),
            fact(D(2026, 6, 1), "ga4", "channels", "p1", sessions=150)]
    findings = quality.validate_history(facts(spark, rows))
    assert findings.count() == 1
    with pytest.raises(quality.OverCountError):
        quality.require_no_over_counts(findings)
    assert quality.validate_history(facts(spark, rows).limit(0)).count() == 0


def test_duplicate_rows_match_nulls_and_maps_in_any_key_order(spark):
    base = dict(clicks=None, extras={"a": "1", "b": "2"})
    rows = [fact(D(2026, 6, 1), report=None, **base),
            fact(D(2026, 6, 1), report=None, clicks=None, extras={"b": "2", "a": "1"}),
            fact(D(2026, 6, 1), report=None, clicks=None, extras={"a": "1", "b": "3"}),
            fact(D(2026, 6, 1), report="core", **base),
            fact(D(2026, 6, 2), clicks=4), fact(D(2026, 6, 2), clicks=4),
            fact(D(2026, 6, 2), clicks=4), fact(D(2026, 6, 2), clicks=5)]
    out = sorted((r["date"].day, r["report"], r["copies"])
                 for r in quality.duplicate_fact_rows(facts(spark, rows)).collect())
    assert out == [(1, None, 2), (2, "core", 3)]


def test_rows_are_numbered_across_ranges(spark):
    from blendline.operators.query import number_rows
    rows = [(f"k{n % 700:03}" if n % 50 else None, n) for n in range(2000)]
    df = spark.createDataFrame(rows, "account_id string, clicks long")
    numbered = number_rows(df, ["account_id", "clicks"]).orderBy("row_no").collect()
    assert [r["row_no"] for r in numbered] == list(range(1, 2001))
    assert [(r["account_id"], r["clicks"]) for r in numbered] == sorted(
        rows, key=lambda r: (r[0] is None, r[0] or "", r[1]))
