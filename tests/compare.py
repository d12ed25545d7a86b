"""Compare a Spark result with DuckDB reference SQL as multisets of rows."""

import datetime
import decimal
import math

import duckdb

TABLES = ("metrics", "payloads", "sync_runs", "accounts", "discovery", "web_events", "event_context",
          "search_log", "export_specs", "funnel_steps", "field_registry")


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dict):
        return tuple(sorted((k, _number_or_text(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _number_or_text(v):
    """Extras hold numbers as text; compare such text as numbers."""
    try:
        return float(v)
    except (TypeError, ValueError):
        return v


def _key(row):
    return tuple(("~" if isinstance(v, float) else repr(v)) for v in row)


def _close(a, b, slack):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) and math.isnan(b):
            return True
        return abs(a - b) <= max(1e-9, 1e-9 * max(abs(a), abs(b))) + slack
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, slack) for x, y in zip(a, b))
    return a == b


def slack_of(column: str) -> float:
    """What rounding may differ by at a near-tie: the last place a column keeps."""
    name = column.removesuffix("_prev")
    if name.endswith("_pct"):
        return 0.1001
    if name == "ctr" or name.endswith(("_rate", "_share")) or name.startswith("avg_"):
        return 1.01e-4
    return 1e-6


def assert_same_rows(spark_df, folder, sql):
    cols, expected = duck_rows(folder, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    slack = [slack_of(c) for c in cols]
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(got) == len(want), (len(got), len(want))
    if sorted(map(repr, got)) == sorted(map(repr, want)):
        return
    unmatched = list(want)
    for row in got:
        for i, cand in enumerate(unmatched):
            if all(map(_close, row, cand, slack)):
                del unmatched[i]
                break
        else:
            raise AssertionError(f"row not in reference: {row}")
