"""Page- and extract-level decisions over landed payloads: which pages are
unusable and why, which extract wins each day, the ga4 overflow bucket, and
the union of every configured account's rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blendline.functions.numbers import lenient_double, whole_number
from blendline.operators.normalize import normalize
from blendline.registry import Registry
from blendline.sources import payloads as pl

EXTRACT_KEY = ["source", "report", "account_id", "extract_id"]


def checked_pages(pages: DataFrame, drop_other: bool = False) -> DataFrame:
    """Per distinct page: whether it is ``valid`` JSON and the ``dates`` of its data rows
    (NULL without any), of all sources in one pass.

    A page may be landed twice: each copy is parsed where it lies, and of these small
    results that of the latest landing is kept, so payload text never crosses the network.
    """
    text, is_array = F.col("payload"), F.ltrim("payload").startswith("[")
    dates = F.lit(None).cast("array<date>")
    for source, schema in (pl.OBJECT_SCHEMAS | pl.ARRAY_SCHEMAS).items():
        fits = (F.col("source") == source) & (is_array == F.lit(source in pl.ARRAY_SCHEMAS))
        found = F.transform(pl.row_date_text(source, F.from_json(text, schema), drop_other),
                            pl.parse_any_date)
        dates = F.when(fits, found).otherwise(dates)
    checked = pages.withColumn("valid", pl.json_is_valid(text)).select(
        *pl.PAGE_COLUMNS, "valid", F.when(F.col("valid"), dates).alias("dates"))
    return pl.distinct_pages(checked)


def quarantine(pages: DataFrame) -> DataFrame:
    """Pages that cannot load as they are, with the first matching reason:
    ``malformed`` (not JSON), ``no_rows`` (no data rows) or
    ``outside_window`` (rows dated outside the requested window).
    """
    outside = F.size(F.filter("dates", lambda d: (d < F.col("date_from")) | (d > F.col("date_to"))))
    checked = checked_pages(pages).withColumn("bad_rows", outside)
    reason = (F.when(~F.col("valid"), F.lit("malformed"))
              .when(F.coalesce(F.size("dates"), F.lit(0)) <= 0, F.lit("no_rows"))
              .when(F.col("bad_rows") > 0, F.lit("outside_window")))
    return (checked.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("extract_id", "page", "source", "report", "account_id", "reason",
                    F.when(F.col("reason") == "outside_window", F.col("bad_rows"))
                    .cast("long").alias("bad_rows")))


def counting_extracts(pages: DataFrame) -> DataFrame:
    """Extracts whose distinct pages all hold valid JSON, with window and
    landing time (the latest landing of any of their pages). A page landed
    twice changes neither, so no deduplication is needed."""
    checked = pages.select(*pl.PAGE_COLUMNS, pl.json_is_valid(F.col("payload")).alias("valid"))
    per_extract = checked.groupBy(*EXTRACT_KEY, "date_from", "date_to").agg(
        F.bool_and("valid").alias("ok"), F.max("landed_at").alias("landed_at"))
    return per_extract.where(F.col("ok")).drop("ok")


def latest_extracts(pages: DataFrame) -> DataFrame:
    """For every (source, report, account, day) covered by a counting
    extract, the winning extract: latest landing, then highest id.

    Each extract expands to the days of its window (bounded by the window
    length), and the winner is a max over (landed_at, extract_id) combined
    map-side before the shuffle.
    """
    days = counting_extracts(pages).select(
        "source", "report", "account_id", "extract_id", "landed_at",
        F.explode(F.sequence("date_from", "date_to", F.expr("interval 1 day"))).alias("date"))
    won = days.groupBy("source", "report", "account_id", "date").agg(
        F.max(F.struct("landed_at", "extract_id")).alias("w"))
    return won.select("source", "report", "account_id", "date",
                      F.col("w.extract_id").alias("extract_id"),
                      F.col("w.landed_at").alias("landed_at"))


def other_bucket_counts(ga4_pages: DataFrame) -> DataFrame:
    """Per (account_id, report): ga4 rows kept, rows dropped for an
    '(other)' dimension value and the sessions they carried (NULL when the
    report has no sessions metric).

    Each landed page is counted where it lies; the per-page counts are then
    deduplicated by page (a page landed twice counts once) and summed."""
    parsed = pl.parse_pages(ga4_pages, "ga4").where(F.col("doc.ga4").isNotNull())
    names = F.transform(F.col("doc.ga4.metricHeaders"), lambda h: h["name"])
    idx = F.array_position(names, "sessions")
    rows = F.col("doc.ga4.rows")
    other = F.filter(rows, lambda r: pl.is_other_row(r))
    sessions = F.aggregate(
        other, F.lit(None).cast("long"),
        lambda acc, r: F.when(
            whole_number(F.get(r["metricValues"], (idx - 1).cast("int"))["value"]).isNull(), acc
        ).otherwise(F.coalesce(acc, F.lit(0)) + whole_number(
            F.get(r["metricValues"], (idx - 1).cast("int"))["value"])))
    per_page = parsed.select(
        *pl.PAGE_KEY, (F.size(rows) - F.size(other)).alias("kept"),
        F.size(other).alias("dropped"), F.when(idx > 0, sessions).alias("dropped_sessions"),
        (F.coalesce(idx, F.lit(0)) > 0).alias("has_sessions"), "landed_at"
    ).where(F.size(rows) > 0)
    per_page = pl.distinct_pages(per_page)
    agg = per_page.groupBy("account_id", "report").agg(
        F.sum("kept").alias("rows_kept"), F.sum("dropped").alias("rows_dropped"),
        F.sum("dropped_sessions").alias("_dropped"), F.max("has_sessions").alias("_has_sessions"))
    return agg.select(
        "account_id", "report", F.col("rows_kept").cast("long"),
        F.col("rows_dropped").cast("long"),
        F.when(F.col("_has_sessions"), F.coalesce(F.col("_dropped"), F.lit(0)))
        .cast("long").alias("dropped_sessions"))


def union_sources(pages: DataFrame, accounts: DataFrame, registry: Registry,
                  reports: list[str] | None = None) -> DataFrame:
    """All landed rows of configured accounts as unified fact rows of one table, with their
    ``extract_id`` and ``page``: every source, the given reports (all by default), windows
    that overlap included. ga4 '(other)' rows are dropped.

    ``pages`` are distinct. A report that no source declares is an error.
    """
    unknown = set(reports or ()) - {report for _, report in registry.reports()}
    if unknown:
        raise ValueError(f"unknown reports: {', '.join(sorted(unknown))}")
    configured = accounts.select("source", "account_id").distinct()
    chosen = pages.where(F.col("report").isin(list(reports))) if reports else pages
    named = pl.with_accounts(chosen.join(configured, ["source", "account_id"], "left_semi"), accounts)
    return normalize(pl.loose_rows(named, registry=registry), keep=("extract_id", "page"))


def held_rows(pages: DataFrame) -> DataFrame:
    """Per source and requested window (``date_from``, ``date_to``): the ``rows_held`` that
    a full load of it writes, and its ``unreadable_pages``.

    Only the newest extract of each report and account counts: the latest landed page
    decides, then the highest id. ga4's overflow rows and rows dated outside the window
    are not written by loads and do not count.
    """
    window = ["source", "date_from", "date_to"]
    inside = F.filter("dates", lambda d: d.between(F.col("date_from"), F.col("date_to")))
    per_extract = checked_pages(pages, drop_other=True).groupBy(
        *window, "report", "account_id", "extract_id").agg(
        F.max("landed_at").alias("landed"),
        F.sum(F.greatest(F.coalesce(F.size(inside), F.lit(0)), F.lit(0))).alias("rows"),
        F.count_if(~F.col("valid")).alias("unreadable"))
    newest = per_extract.groupBy(*window, "report", "account_id").agg(
        F.max(F.struct("landed", "extract_id", "rows", "unreadable")).alias("newest"))
    return newest.groupBy(*window).agg(F.sum("newest.rows").alias("rows_held"),
                                       F.sum("newest.unreadable").alias("unreadable_pages"))


def load_run_summary(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """What each load wrote against what its extracts held, to spot silent partial loads.

    A successful run is ``partial`` when it wrote fewer rows than its extracts held or some
    of their pages cannot be read. Runs without extracts have nothing to compare.
    """
    compared = runs.join(held_rows(pages), ["source", "date_from", "date_to"], "left")
    short = (F.col("rows_written") < F.col("rows_held")) | (F.col("unreadable_pages") > 0)
    return compared.select(
        "id", "source", F.to_date("started_at").alias("day"), "status", "rows_written",
        "rows_held", "unreadable_pages",
        F.coalesce((F.col("status") == "success") & short, F.lit(False)).alias("partial"))


def newest_extract_pages(pages: DataFrame, source: str, reports, date_from, date_to,
                         require_valid: bool = True, longer: bool = False) -> DataFrame:
    """Pages of each account's newest extract (latest landing, then highest
    id) of each given report whose requested window is exactly
    ``[date_from, date_to]``, or with ``longer`` one that begins earlier. With ``require_valid`` extracts holding an
    unparsable page are left out before picking; otherwise the newest
    extract is picked as is and its pages carry ``valid`` (the page parses)
    and ``extract_ok`` (all pages of the extract parse), so a caller can
    refuse to load that report or load nothing of that extract."""
    reports = [reports] if isinstance(reports, str) else list(reports)
    slice_pages = pages.where((F.col("source") == source) & F.col("report").isin(reports)
                              & (F.col("date_to") == F.lit(date_to)))
    start = F.col("date_from")
    slice_pages = slice_pages.where(start <= F.lit(date_from) if longer
                                    else start == F.lit(date_from))
    checked = slice_pages.withColumn("valid", pl.json_is_valid(F.col("payload")))
    per_extract = checked.groupBy(*EXTRACT_KEY).agg(
        F.bool_and("valid").alias("ok"), F.max("landed_at").alias("landed"))
    if require_valid:
        per_extract = per_extract.where(F.col("ok"))
    newest = per_extract.groupBy("source", "report", "account_id").agg(
        F.max(F.struct("landed", "extract_id", "ok")).alias("w")).select(
        "source", "report", "account_id", F.col("w.extract_id").alias("extract_id"),
        F.col("w.ok").alias("extract_ok"))
    return checked.join(newest, EXTRACT_KEY, "inner")


def restatement_by_age(pages: DataFrame, accounts: DataFrame | None,
                       registry: Registry) -> DataFrame:
    """How far early figures for a day were from the final ones, per source and by the age of
    the day when they landed. It tells how many days each load must repeat.

    A reading is what one core extract reports for a day of its window: clicks of search
    sites, views of video channels, conversions elsewhere. The reading that landed last is
    final. ``pages`` are distinct; extracts with an unreadable page are left out.
    """
    extract = ["source", "account_id", "extract_id"]
    core = pages.where("report = 'core'")
    landed = core.select(*extract, "landed_at", pl.json_is_valid(F.col("payload")).alias("valid")
                         ).groupBy(*extract).agg(F.max("landed_at").alias("landed"),
                                                 F.bool_and("valid").alias("ok")).where("ok")
    rows = normalize(pl.loose_rows(pl.with_accounts(core, accounts), registry=registry),
                     keep=("extract_id", "date_from", "date_to"))
    figure = (F.when(F.col("source") == "gsc", F.col("clicks").cast("double"))
              .when(F.col("source") == "youtube", lenient_double(F.col("extras")["views"]))
              .otherwise(F.col("conversions")))
    inside = F.col("date").between(F.col("date_from"), F.col("date_to"))
    readings = rows.groupBy(*extract, "date").agg(
        F.sum(F.when(inside, F.coalesce(figure, F.lit(0.0)))).alias("figure")).where(
        "figure is not null").join(landed, extract)
    # A day is read by the few extracts whose windows hold it, so these groups stay small.
    of_day = Window.partitionBy("source", "account_id", "date")
    last = F.max(F.struct("landed", "extract_id", "figure")).over(of_day)
    early = readings.withColumn("last", last).where("extract_id <> last.extract_id")
    final = F.col("last.figure")
    revised = F.abs(F.col("figure") - final) > 1e-9 * F.greatest(F.abs(final), F.lit(1.0))
    return early.groupBy("source", F.date_diff(F.to_date("landed"), "date").alias("age_days")).agg(
        F.count("*").alias("readings"), F.sum("figure").alias("early_total"),
        F.sum(final).alias("final_total"), F.count_if(revised).alias("revised")).withColumn(
        "share", F.try_divide("early_total", "final_total"))
