"""Loads and the restatement stream over lasting stores. All landed pages are made up."""

import datetime as dt
import itertools

import pytest
from blendline.registry import Registry
from blendline.schema import METRICS_SCHEMA
from blendline.session import run_folder, temporary_settings
from blendline.sources.store import FactStore
from blendline.streaming.restatements import StreamRestater

D = dt.date
PAGES = ("extract_id long, source string, report string, account_id string, date_from date, "
         "date_to date, page int, landed_at timestamp_ntz, payload string")
ACCOUNTS = ("account_id string, source string, label string, identity string, "
            "identity_label string, brand_terms array<string>, conversion_actions array<string>")


def search_rows(*rows):
    return '{"rows":[%s]}' % ",".join(
        '{"keys":["%s"],"clicks":%s,"impressions":9}' % (day, clicks) for day, clicks in rows)


def page(extract, body, number=0, first=D(2024, 11, 2), last=D(2024, 11, 3), source="gsc",
         account="s"):
    return (extract, source, "core", account, first, last, number,
            dt.datetime(2024, 11, 5, extract), body)


def stored(spark, *rows):
    blank = dict.fromkeys(METRICS_SCHEMA.names)
    return spark.createDataFrame([tuple((blank | dict(
        date=D(2024, 11, day), source="gsc", report="core", account_id=account, account_name="",
        clicks=clicks, extras={})).values()) for account, day, clicks in rows], METRICS_SCHEMA)


def contents(store):
    return sorted((r.account_id, r.date.day, r.clicks) for r in store.read().collect())


def test_window_filter_reaches_the_scan(spark, tmp_path, capsys):
    from blendline.operators.extracts import newest_extract_pages
    spark.createDataFrame([page(1, "{}")], PAGES).write.parquet(str(tmp_path / "pages"))
    pages = newest_extract_pages(spark.read.parquet(str(tmp_path / "pages")), "gsc", "core",
                                 D(2024, 11, 2), D(2024, 11, 3))
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        pages.explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(date_from,2024-11-02)" in plan and "EqualTo(source,gsc)" in plan


def test_stream_result_does_not_depend_on_batches(spark):
    """An older whole extract, a newer one in two pages, and one whose second page is
    broken, in one batch and page by page in several orders, with a repeated batch."""
    pages = [page(1, search_rows(("2024-11-02", 10), ("2024-11-03", 11))),
             page(2, search_rows(("2024-11-02", 20))), page(2, search_rows(("2024-11-03", 21)), 1),
             page(3, search_rows(("2024-11-02", 30))), page(3, "", 1),
             page(4, search_rows(("2024-11-02", 40)), account="t"), page(4, "[", 1, account="t")]
    expected = [("s", 2, 20), ("s", 3, 21), ("t", 2, 4), ("u", 2, 5)]
    orders = [[pages], [[p] for p in (pages[3], pages[5], pages[1], pages[6], pages[4], pages[0],
                                      pages[2])], [pages[3:6], pages[:3], pages[6:]]]
    for batches in orders:
        work = run_folder(spark, "test")
        store = FactStore(spark, f"{work}/facts").seed(
            stored(spark, ("s", 2, 1), ("t", 2, 4), ("u", 2, 5)))
        restater = StreamRestater(spark, store, f"{work}/state", Registry([]), None)
        for number, batch in enumerate(itertools.chain(batches, batches[-1:])):
            restater.process_batch(spark.createDataFrame(batch, PAGES), min(number, len(batches) - 1))
        assert contents(store) == expected


def test_days_share_a_file_per_month_and_are_restated_alone(spark, tmp_path):
    """A history of 28 days is one file, so long histories stay quick to list and write.
    Restating a day of one account leaves its other days and the other account as they were."""
    store = FactStore(spark, str(tmp_path / "facts")).seed(
        stored(spark, *((account, day, day) for account in "st" for day in range(1, 29))))
    assert len(list((tmp_path / "facts").rglob("*.parquet"))) == 1
    days = spark.createDataFrame([("gsc", "core", "s", D(2024, 11, day)) for day in (2, 3)],
                                 "source string, report string, account_id string, date date")
    store.replace_days(stored(spark, ("s", 2, 70)), days)
    assert contents(store) == [("s", day, 70 if day == 2 else day) for day in range(1, 29)
                               if day != 3] + [("t", day, day) for day in range(1, 29)]
