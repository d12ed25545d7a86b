"""Data-quality audits of the fact table: gaps, completeness, freshness,
over-counting, duplicates and renames.

Each audit is one set-based plan over all accounts at once; per-account day
sets are bounded by the calendar (one entry per day), never by row counts.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blendline.functions.numbers import change_pct, lenient_double
from blendline.schema import (BACKFILL_CHUNK_DAYS, DEFAULT_LAG_DAYS, EXPECTED_LAG_DAYS,
                              METRICS_COLUMNS, SOURCES)
from blendline.sources.tables import report_is

# Breakdown reports that restate core traffic, and the metric that must not
# exceed the core total: (source, report) -> metric. Page and event reports
# are left out because their counts legitimately differ from core.
OVERCOUNT_RULES = {
    ("ga4", "channels"): "sessions",
    ("ga4", "landing_pages"): "sessions",
    ("ga4", "audience"): "sessions",
    ("ga4", "visitors"): "sessions",
    ("gsc", "queries"): "clicks",
    ("gsc", "devices"): "clicks",
    ("gsc", "countries"): "clicks",
}

# Weeks that tell what is usual for a weekday, and how many of them must have data.
USUAL_WEEKS, LEAST_WEEKS = 8, 4


def known_sources(spark, sources=SOURCES) -> DataFrame:
    """A one-column frame of source names, built as a literal on the JVM."""
    return spark.range(1).select(F.explode(F.array(*[F.lit(s) for s in sources])).alias("source"))


def expected_lag(source: Column) -> Column:
    """Normal reporting lag in days for a source column."""
    c = F.lit(DEFAULT_LAG_DAYS)
    for name, lag in sorted(EXPECTED_LAG_DAYS.items()):
        c = F.when(source == F.lit(name), F.lit(lag)).otherwise(c)
    return c


def _days_between(lo: date, hi: date) -> Column:
    return F.sequence(F.lit(lo), F.lit(hi), F.expr("interval 1 day"))


def date_gaps(metrics: DataFrame, date_from: date, date_to: date, report: str = "core",
              sources=None, account_id: str | None = None) -> DataFrame:
    """For each account with any row of ``report`` (at any time) and for each
    whole source: days of the range with data and the sorted missing days.
    ``account_id`` narrows both to one account."""
    if date_from > date_to:
        raise ValueError(f"date_from {date_from} is after date_to {date_to}")
    rows = metrics.where(report_is(report))
    if sources:
        rows = rows.where(F.col("source").isin(list(sources)))
    if account_id is not None:
        rows = rows.where(F.col("account_id") == account_id)
    in_range = F.col("date").between(F.lit(date_from), F.lit(date_to))
    keyed = rows.select("source", "account_id", F.when(in_range, F.col("date")).alias("day"))
    # One grouped scan gives both levels: (source, account_id) and (source).
    levels = (keyed.rollup("source", "account_id")
              .agg(F.collect_set("day").alias("days"), F.grouping("source").alias("_gs"),
                   F.grouping("account_id").alias("_ga"))
              .where(F.col("_gs") == 0))
    n_days = (date_to - date_from).days + 1
    calendar = _days_between(date_from, date_to)
    days = F.coalesce(F.col("days"), F.array().cast(T.ArrayType(T.DateType())))
    return levels.select(
        "source", F.when(F.col("_ga") == 0, F.col("account_id")).alias("account_id"),
        F.lit(n_days).cast("int").alias("days_requested"),
        F.size(days).cast("int").alias("days_with_data"),
        F.array_except(calendar, days).alias("missing_dates"))


def _over_count_totals(rows: DataFrame, rules: dict) -> DataFrame:
    """Per (source, account_id, report) the rule metric's total, plus for
    core the latest-dated name (ties: greatest)."""
    rule_filter = F.lit(False)
    by_source: dict[str, list[str]] = {}
    for (source, report), _metric in rules.items():
        by_source.setdefault(source, []).append(report)
    for source, reports in sorted(by_source.items()):
        rule_filter = rule_filter | ((F.col("source") == source)
                                     & (F.col("report").isin(reports) | report_is("core")))
    value = F.lit(None).cast("long")
    metric_name = F.lit(None).cast("string")
    for (source, report), metric in sorted(rules.items()):
        hit = (F.col("source") == source) & (F.coalesce(F.col("report"), F.lit("core")) == report)
        value = F.when(hit, F.col(metric).cast("long")).otherwise(value)
        metric_name = F.when(hit, F.lit(metric)).otherwise(metric_name)
    core_metric = F.lit(None).cast("long")
    for source in sorted(by_source):
        metric = next(m for (s, _r), m in rules.items() if s == source)
        core_metric = F.when(F.col("source") == source, F.col(metric).cast("long")).otherwise(core_metric)
    is_core = report_is("core")
    keyed = rows.where(rule_filter).select(
        "source", "account_id",
        F.coalesce(F.col("report"), F.lit("core")).alias("report"),
        F.when(is_core, core_metric).otherwise(value).alias("value"),
        metric_name.alias("metric"),
        F.when(is_core, F.struct("date", "account_name")).alias("named"))
    return keyed.groupBy("source", "account_id", "report").agg(
        F.sum("value").alias("total"), F.first("metric", ignorenulls=True).alias("metric"),
        F.max("named").alias("named"))


def find_over_counts(metrics: DataFrame, date_from: date, date_to: date,
                     tolerance: float = 0.01, sources=None,
                     rules: dict = OVERCOUNT_RULES) -> DataFrame:
    """Breakdown reports whose total exceeds the account's core total by more
    than ``tolerance``; under-counts and a zero or missing core never flag.

    One scan and one aggregation give every (account, report) total; the
    core totals then join back on (source, account_id), a join of two small
    aggregates.
    """
    rows = metrics.where(F.col("date").between(F.lit(date_from), F.lit(date_to)))
    if sources:
        rows = rows.where(F.col("source").isin(list(sources)))
    totals = _over_count_totals(rows, rules)
    core = totals.where(F.col("report") == "core").select(
        "source", "account_id", F.col("total").alias("core_total"),
        F.col("named.account_name").alias("account_name"))
    breakdown = totals.where(F.col("report") != "core").select(
        "source", "account_id", "report", "metric", F.col("total").alias("report_total"))
    joined = breakdown.join(core, ["source", "account_id"], "inner")
    flagged = joined.where(F.col("core_total").isNotNull() & (F.col("core_total") > 0)
                           & (F.col("report_total") > F.col("core_total") * F.lit(1.0 + tolerance)))
    return flagged.select(
        "source", "account_id", "account_name", "report", "metric",
        F.col("report_total").cast("long"), F.col("core_total").cast("long"),
        change_pct(F.col("report_total"), F.col("core_total")).alias("overcount_pct"))


def core_span(metrics: DataFrame) -> DataFrame:
    """One row: earliest and latest date of any core row."""
    return metrics.where(report_is("core")).agg(F.min("date").alias("lo"), F.max("date").alias("hi"))


def validate_history(metrics: DataFrame, tolerance: float = 0.01,
                     rules: dict = OVERCOUNT_RULES) -> DataFrame:
    """The over-count check across the whole span of stored core data.

    The span is one aggregate row fetched as two dates, which then bound the
    check like any literal range (and reach the scan as pushed filters). No
    core rows means no span and so no findings.
    """
    lo, hi = core_span(metrics).first()
    if lo is None:
        epoch = date(1970, 1, 1)
        return find_over_counts(metrics.limit(0), epoch, epoch, tolerance, None, rules)
    return find_over_counts(metrics, lo, hi, tolerance, None, rules)


class OverCountError(RuntimeError):
    """Raised by a strict validation run when findings exist."""


def require_no_over_counts(findings: DataFrame) -> None:
    """Fail (non-zero exit for a job) when any finding exists."""
    if findings.limit(1).count() > 0:
        raise OverCountError("breakdown totals exceed core totals; see the findings")


def check_completeness(metrics: DataFrame, date_from: date, date_to: date, source=None,
                       report: str = "core", brand: str | None = None) -> DataFrame:
    """One row: are all in-scope accounts present on every requested day?

    Accounts are those of all-time core rows, one per source and id, so one with
    nothing in the range or nothing in the report is incomplete. With ``brand`` they
    are those that ever had a matching name; all their days count, whatever the name
    on that day. No accounts means complete.
    """
    rows = metrics
    if source:
        sources = [source] if isinstance(source, str) else list(source)
        rows = rows.where(F.col("source").isin(sources))
    in_scope = report_is("core")
    if brand:
        in_scope = in_scope & F.lower(F.coalesce("account_name", F.lit(""))).contains(brand.lower())
    n_days = (date_to - date_from).days + 1
    counts = report_is(report) & F.col("date").between(F.lit(date_from), F.lit(date_to))
    per_account = (rows.where(report_is("core") | report_is(report))
                   .select("source", "account_id", in_scope.alias("in_scope"),
                           F.when(counts, F.col("date")).alias("day"))
                   .groupBy("source", "account_id")
                   .agg(F.count_distinct("day").cast("int").alias("days"),
                        F.max("in_scope").alias("in_scope")).where("in_scope"))
    incomplete = F.col("days") < F.lit(n_days)
    worst = F.min(F.when(incomplete, F.struct(F.col("days"), F.col("account_id"))))
    out = per_account.agg(
        F.coalesce(F.bool_and(~incomplete), F.lit(True)).alias("complete"),
        F.coalesce(F.sort_array(F.collect_list(F.when(incomplete, F.col("account_id")))),
                   F.array().cast("array<string>")).alias("incomplete_accounts"),
        worst.alias("worst"))
    return out.select("complete", "incomplete_accounts",
                      F.col("worst.account_id").alias("worst_account"),
                      F.col("worst.days").cast("int").alias("worst_days_with_data"))


def audit_history_gaps(metrics: DataFrame, report: str = "core") -> DataFrame:
    """Holes inside each account's own first-to-latest span, with their count
    and the first five missing days. The span ends at the latest date; the
    tail up to today is the freshness check's job."""
    per_account = (metrics.where(report_is(report))
                   .groupBy("source", "account_id")
                   .agg(F.min("date").alias("first_date"), F.max("date").alias("latest_date"),
                        F.collect_set("date").alias("days")))
    missing = F.array_except(
        F.sequence(F.col("first_date"), F.col("latest_date"), F.expr("interval 1 day")),
        F.col("days"))
    return per_account.select(
        "source", "account_id", "first_date", "latest_date",
        F.size(missing).cast("int").alias("gap_days"),
        F.slice(missing, 1, 5).alias("first_gaps"))


def backfill_windows(metrics: DataFrame, report: str = "core",
                     most_days: int = BACKFILL_CHUNK_DAYS) -> DataFrame:
    """Date windows that each source must load again to fill the holes in its history.

    A hole is a day inside an account's own span without any of its rows. The days that
    at least one account of a source lacks form unbroken runs; each run is cut from its
    first day into windows of up to ``most_days``. ``accounts`` counts the accounts with a
    hole in a window, ``account_days`` their missing days. A source without holes has no
    windows.

    Runs are found on one row per source and day, so their windows are sorted over the
    calendar, never over accounts.
    """
    spans = metrics.where(report_is(report)).groupBy("source", "account_id").agg(
        F.min("date").alias("lo"), F.max("date").alias("hi"), F.collect_set("date").alias("days"))
    calendar = F.sequence("lo", "hi", F.expr("interval 1 day"))
    missing = spans.select("source", "account_id",
                           F.explode(F.array_except(calendar, "days")).alias("day"))
    in_turn = Window.partitionBy("source").orderBy("day")
    days = missing.select("source", "day").distinct().withColumn(
        "run", F.date_sub("day", F.row_number().over(in_turn)))
    start = F.min("day").over(Window.partitionBy("source", "run"))
    windows = days.withColumn("start", start).select("source", "day", F.date_add("start", (
        F.floor(F.datediff("day", "start") / most_days) * most_days).cast("int")).alias("date_from"))
    return missing.join(windows, ["source", "day"]).groupBy("source", "date_from").agg(
        F.max("day").alias("date_to"), F.count_distinct("account_id").alias("accounts"),
        F.count("*").alias("account_days"))


def freshness_columns(source: Column, latest: Column, today: date) -> dict[str, Column]:
    """days_behind, status and label for a latest date against the source lag."""
    behind = F.greatest(F.lit(0), F.datediff(F.lit(today), latest) - expected_lag(source))
    days_behind = F.when(latest.isNotNull(), behind).cast("int")
    status = (F.when(latest.isNull(), F.lit("no_data"))
              .when(behind == 0, F.lit("current")).otherwise(F.lit("stale")))
    label = (F.when(latest.isNull(), F.lit("no data yet"))
             .when(behind == 0, F.lit("current"))
             .otherwise(F.concat(behind.cast("string"), F.lit(" day(s) behind expected"))))
    return {"days_behind": days_behind, "status": status, "label": label}


def freshness(metrics: DataFrame, accounts: DataFrame, today: date,
               sources=SOURCES) -> DataFrame:
    """Freshness of each configured or loaded account and of each known
    source. Per-account and per-source latest dates come from one grouped
    scan (a rollup over source and account)."""
    levels = (metrics.where(report_is("core")).rollup("source", "account_id")
              .agg(F.max("date").alias("latest_date"), F.grouping("source").alias("_gs"),
                   F.grouping("account_id").alias("_ga"))
              .where(F.col("_gs") == 0))
    latest = levels.where(F.col("_ga") == 0).select("source", "account_id", "latest_date")
    per_source_latest = levels.where(F.col("_ga") == 1).select("source", "latest_date")
    configured = accounts.select("source", "account_id").distinct()
    per_account = configured.join(latest, ["source", "account_id"], "full_outer")
    per_source = known_sources(metrics.sparkSession, sources).join(
        per_source_latest, "source", "left").select(
        "source", F.lit(None).cast("string").alias("account_id"), "latest_date")
    both = per_account.select("source", "account_id", "latest_date").unionByName(per_source)
    cols = freshness_columns(F.col("source"), F.col("latest_date"), today)
    return both.select("source", "account_id", "latest_date", cols["days_behind"].alias("days_behind"),
                       cols["status"].alias("status"), cols["label"].alias("label"))


def _extras_key(extras: Column) -> Column:
    """A groupable, order-independent form of an extras map."""
    return F.array_sort(F.map_entries(extras))


def duplicate_fact_rows(metrics: DataFrame) -> DataFrame:
    """Groups of fact rows stored more than once (every column equal, NULLs
    equal, extras compared as maps), with the number of copies.

    Rows are first counted by two independent 64-bit hashes of their whole
    content, so only hashes cross the network for the full table. Rows whose
    hash pair repeats are then grouped exactly on their content; a hash
    collision can add a candidate but never merges different rows.
    """
    others = [c for c in METRICS_COLUMNS if c != "extras"]
    keyed = metrics.select(*others, _extras_key(F.col("extras")).alias("extras_entries"))
    content = [F.col(c) for c in others] + [F.col("extras_entries")]
    hashed = keyed.withColumn("_h1", F.xxhash64(*content)).withColumn("_h2", F.hash(*content))
    repeated = (hashed.groupBy("_h1", "_h2").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).select("_h1", "_h2"))
    candidates = hashed.join(repeated, ["_h1", "_h2"], "left_semi")
    groups = (candidates.drop("_h1", "_h2").groupBy(*others, "extras_entries")
              .agg(F.count(F.lit(1)).alias("copies")))
    return groups.where(F.col("copies") > 1).select(
        "date", "source", "report", "account_id", "campaign_id", "campaign", "clicks", "sessions",
        F.map_from_entries("extras_entries").alias("extras"), "copies")


def account_renames(metrics: DataFrame) -> DataFrame:
    """Accounts stored under two or more display names, names in order of
    first use (ties by name) and the current name."""
    names = (metrics.groupBy("source", "account_id", "account_name")
             .agg(F.min("date").alias("first_seen"), F.max("date").alias("last_seen")))
    per_account = names.groupBy("source", "account_id").agg(
        F.sort_array(F.collect_list(F.struct("first_seen", "account_name"))).alias("ordered"),
        F.max(F.struct("last_seen", "account_name")).alias("latest"),
        F.count(F.lit(1)).alias("n"))
    return per_account.where(F.col("n") >= 2).select(
        "source", "account_id",
        F.transform("ordered", lambda s: s["account_name"]).alias("names"),
        F.col("latest.account_name").alias("latest_name"),
        F.col("n").cast("int").alias("name_count"))


def reconcile_daily(measured: DataFrame, stored: DataFrame, metric: str) -> DataFrame:
    """Per (account_id, date) present on either side: a metric measured from
    raw data against the stored core total, their difference and the
    difference as a percentage of the stored value.

    Both inputs are already aggregated to one row per (account_id, date), so
    the full outer join is between two small, equally keyed aggregates.
    """
    m = measured.select("account_id", "date", F.col(metric).alias("measured"))
    s = stored.select("account_id", "date", F.col(metric).alias("stored"))
    joined = m.join(s, ["account_id", "date"], "full_outer")
    diff = F.col("measured") - F.col("stored")
    return joined.select(
        "account_id", "date", F.col("measured").cast("long").alias(f"measured_{metric}"),
        F.col("stored").cast("long").alias(f"stored_{metric}"),
        diff.cast("long").alias("difference"),
        change_pct(F.col("measured"), F.col("stored")).alias("difference_pct"))


def daily_traffic(metrics: DataFrame) -> DataFrame:
    """An account's traffic per day (``value``) from core rows; days without any are left out.

    Traffic is sessions for web analytics, views for video channels and clicks elsewhere.
    """
    traffic = (F.when(F.col("source") == "ga4", F.col("sessions").cast("double"))
               .when(F.col("source") == "youtube", lenient_double(F.col("extras")["views"]))
               .otherwise(F.col("clicks").cast("double")))
    return metrics.where(report_is("core")).groupBy("source", "account_id", "date").agg(
        F.sum(traffic).alias("value")).where("value is not null")


def unusual_days(metrics: DataFrame) -> DataFrame:
    """Days on which an account's traffic broke with its own weekday pattern.

    A day is compared with the median of the same weekday in the eight weeks before. It is
    ``low`` below half of that and ``high`` above twice; with fewer than four of those days
    it is not judged. Later days never change a verdict.
    """
    days = daily_traffic(metrics)
    number = F.unix_date("date")
    weeks_before = Window.partitionBy("source", "account_id", F.pmod(number, F.lit(7))).orderBy(
        number).rangeBetween(-7 * USUAL_WEEKS, -7)
    judged = days.withColumn("past", F.sort_array(F.collect_list("value").over(weeks_before)))
    weeks = F.size("past")
    middle = [F.get("past", F.floor((weeks - odd) / 2).cast("int")) for odd in (1, 0)]
    return judged.where(weeks >= LEAST_WEEKS).withColumn(
        "usual", (middle[0] + middle[1]) / 2).withColumn(
        "direction", F.when(F.col("value") < F.col("usual") / 2, F.lit("low"))
        .when(F.col("value") > F.col("usual") * 2, F.lit("high"))).where(
        "direction is not null").select("source", "account_id", "date", "value", "usual",
                                        weeks.alias("weeks"), "direction")
