"""Landed platform responses: one JSON page per row, parsed on the executors.

Every source parser turns pages into *loose rows*: one row per data row of a
page with its unified fields as text (``fields: map<string,string>``) plus the
page's identity columns. :func:`blendline.operators.normalize.normalize`
then types loose rows into fact rows, and validation inspects the same loose
rows, so what is checked is exactly what is loaded.

Parsing uses declared schemas with ``from_json`` (no inference) and only
built-in expressions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blendline.functions.numbers import lenient_double
from blendline.registry import Registry

S = T.StringType()

PAGE_KEY = ["source", "report", "account_id", "extract_id", "page"]
PAGE_COLUMNS = ["extract_id", "page", "source", "report", "account_id", "date_from", "date_to",
                "landed_at"]

# Meta conversion action types counted when an account configures none.
DEFAULT_CONVERSION_ACTIONS = ("purchase", "lead", "offsite_conversion.fb_pixel_purchase")

# ga4 rows whose dimension values include this overflow bucket are dropped.
OTHER_BUCKET = "(other)"

JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _named(*names) -> T.ArrayType:
    return T.ArrayType(T.StructType([T.StructField(n, S) for n in names]))


GA4_SCHEMA = T.StructType([
    T.StructField("dimensionHeaders", _named("name")),
    T.StructField("metricHeaders", _named("name")),
    T.StructField("rows", T.ArrayType(T.StructType([
        T.StructField("dimensionValues", _named("value")),
        T.StructField("metricValues", _named("value"))]))),
])

GSC_SCHEMA = T.StructType([
    T.StructField("rows", T.ArrayType(T.StructType([
        T.StructField("keys", T.ArrayType(S)),
        T.StructField("clicks", S), T.StructField("impressions", S),
        T.StructField("ctr", S), T.StructField("position", S)]))),
])

YOUTUBE_SCHEMA = T.StructType([
    T.StructField("columnHeaders", _named("name")),
    T.StructField("rows", T.ArrayType(T.ArrayType(S))),
])

GOOGLE_ADS_FIELDS = ("segments.date", "campaign.id", "campaign.name", "metrics.impressions",
                     "metrics.clicks", "metrics.cost_micros", "metrics.conversions",
                     "metrics.conversions_value")
GOOGLE_ADS_SCHEMA = T.ArrayType(T.StructType([T.StructField(n, S) for n in GOOGLE_ADS_FIELDS]))

META_ADS_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("date_start", S), T.StructField("campaign_id", S),
    T.StructField("campaign_name", S), T.StructField("impressions", S),
    T.StructField("clicks", S), T.StructField("spend", S),
    T.StructField("actions", T.ArrayType(T.StructType([
        T.StructField("action_type", S), T.StructField("value", S)])))]))

OBJECT_SCHEMAS = {"ga4": GA4_SCHEMA, "gsc": GSC_SCHEMA, "youtube": YOUTUBE_SCHEMA}
ARRAY_SCHEMAS = {"google_ads": GOOGLE_ADS_SCHEMA, "meta_ads": META_ADS_SCHEMA}

# Dimension that a gsc breakdown report stores from keys[1].
GSC_BREAKDOWN_DIMENSION = {"queries": "query", "pages": "page", "devices": "device",
                           "countries": "country"}


def default_account_name(source: Column, account_id: Column) -> Column:
    """Platform default display names for accounts without a label."""
    return (F.when(source == "ga4", F.concat(F.lit("GA4 "), account_id))
            .when(source == "google_ads", F.concat(F.lit("Google Ads "), account_id))
            .when(source == "meta_ads", F.concat(F.lit("Meta "), account_id))
            .when(source == "youtube", F.concat(F.lit("YouTube "), account_id))
            .otherwise(account_id))


def distinct_pages(payloads: DataFrame) -> DataFrame:
    """One row per landed page; of a page landed twice the latest landing counts.

    A page is identified by its extract and page number within its source,
    report and account, so extracts of different slices never merge. The pages
    themselves are dealt by that key, which suits a load window or a batch; see
    :func:`distinct_pages_of_files` for whole tables. Copies landed at the same time
    are told apart by their content, so the choice never depends on their order.
    """
    others = [c for c in payloads.columns if c not in (*PAGE_KEY, "landed_at")]
    return payloads.groupBy(*PAGE_KEY).agg(
        F.max(F.struct("landed_at", *others)).alias("_latest")).select(
        *PAGE_KEY, "_latest.*").select(*payloads.columns)


def distinct_pages_of_files(payloads: DataFrame) -> DataFrame:
    """The same for a table just read from files.

    Repeated pages are found from the key columns, the landing times and the rows'
    places in the files alone, so the payload text of all others stays where it is. Of
    copies landed at the same time the last in the files counts.
    """
    placed = payloads.withColumn("_place", F.struct(
        "landed_at", "_metadata.file_path", "_metadata.row_index"))
    repeated = placed.groupBy(*PAGE_KEY).agg(
        F.count("*").alias("_copies"), F.max("_place").alias("_kept")).where("_copies > 1").select(
        *(F.col(c).alias(f"_{c}") for c in PAGE_KEY), "_kept")
    same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PAGE_KEY))
    return placed.join(repeated, same, "left").where(
        F.col("_kept").isNull() | (F.col("_kept") == F.col("_place"))).select(*payloads.columns)


def with_accounts(pages: DataFrame, accounts: DataFrame | None) -> DataFrame:
    """Attach ``account_name`` (label, else the platform default; youtube
    always the default) and the account's conversion action types to pages.

    Joined per page, before rows are exploded.
    """
    if accounts is None:
        pages = (pages.withColumn("label", F.lit(None).cast(S))
                 .withColumn("conversion_actions", F.lit(None).cast(T.ArrayType(S))))
    else:
        settings = accounts.select("source", "account_id", "label", "conversion_actions")
        pages = pages.join(settings, ["source", "account_id"], "left")
    default = default_account_name(F.col("source"), F.col("account_id"))
    name = F.when(F.col("source") == "youtube", default).otherwise(F.coalesce("label", default))
    return pages.withColumn("account_name", name).drop("label")


def json_is_valid(text: Column) -> Column:
    """Whether text is exactly one JSON document.

    The reader stops at the end of a document and takes an empty text for one. Inside
    an array, empty, truncated and trailing text all show: the array then cannot be
    read or does not have one element.
    """
    boxed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(S), JSON_OPTIONS)
    return F.coalesce(F.size(boxed) == 1, F.lit(False))


def parse_pages(pages: DataFrame, *sources: str) -> DataFrame:
    """Add ``valid`` (the body is JSON) and ``doc``, a struct with the parsed body under
    the name of its source; NULL if it does not have the shape of that source."""
    text = F.col("payload")
    is_array = F.ltrim(text).startswith("[")
    docs = []
    for source in sources:
        fits = F.col("valid") & (F.col("source") == source) & (
            is_array == F.lit(source in ARRAY_SCHEMAS))
        schema = OBJECT_SCHEMAS.get(source) or ARRAY_SCHEMAS[source]
        docs.append(F.when(fits, F.from_json(text, schema)).alias(source))
    return pages.withColumn("valid", json_is_valid(text)).withColumn("doc", F.struct(*docs))


class PageRows(NamedTuple):
    """How to read the rows of one source's pages: the array of ``rows`` in a parsed page,
    the ``fields_of`` a row as a map, and columns of the page that these need."""

    rows: Column
    fields_of: Callable[[Column], Column]
    helpers: dict[str, Column] = {}


def _pairs(names: Column, values: Column, value_of) -> Column:
    """Zip header names with positional values; values past the last header
    are ignored, a header without a value pairs with NULL."""
    return F.transform(names, lambda n, i: F.struct(n.alias("name"),
                                                   value_of(F.get(values, i)).alias("value")))


def entries_to_map(entries: Column) -> Column:
    """Build a map from (name, value) entries, the first entry winning when a
    name repeats (a plain map build would fail on a repeated key)."""
    names = F.array_distinct(F.transform(entries, lambda e: e["name"]))
    firsts = F.transform(names, lambda n: F.struct(
        n.alias("key"),
        F.try_element_at(F.filter(entries, lambda e: e["name"] == n), F.lit(1))["value"]
        .alias("value")))
    return F.map_from_entries(F.filter(firsts, lambda e: e["key"].isNotNull()))


def ga4_rows(registry: Registry) -> PageRows:
    """ga4 pages: headers paired with values, native names renamed to unified ones per report.

    Header names are renamed once per page; each row then pairs values with
    the page's names natively, falling back to an element-wise pairing only
    for rows with missing values or pages with repeated header names.
    """
    renames = {report: registry.rename_map(source, report)
               for source, report in registry.reports() if source == "ga4"}
    lookup = F.try_element_at(_nested_lookup(renames), F.col("report"))

    def unified(names: Column) -> Column:
        return F.transform(names, lambda n: F.coalesce(F.try_element_at(lookup, n), n))

    dims, mets = (unified(F.col(f"doc.ga4.{kind}Headers.name")) for kind in ("dimension", "metric"))

    def fields_of(row: Column) -> Column:
        dv, mv = row["dimensionValues"]["value"], row["metricValues"]["value"]
        slow = entries_to_map(F.concat(_pairs(F.col("_dims"), dv, lambda v: v),
                                       _pairs(F.col("_mets"), mv, lambda v: v)))
        nd, nm = F.size("_dims"), F.size("_mets")
        names = F.concat("_dims", "_mets")
        fits = F.col("_headers_differ") & (F.size(dv) >= nd) & (F.size(mv) >= nm)
        fast = F.map_from_arrays(names, F.concat(F.slice(dv, 1, nd), F.slice(mv, 1, nm)))
        return F.when(fits, fast).otherwise(slow)

    return PageRows(F.col("doc.ga4.rows"), fields_of, {
        "_dims": dims, "_mets": mets, "_headers_differ": _all_differ(F.concat(dims, mets))})


def _all_differ(names: Column) -> Column:
    return F.size(F.array_distinct(names)) == F.size(names)


def is_other_row(row: Column) -> Column:
    """A ga4 row with any dimension value exactly '(other)'."""
    return F.coalesce(F.array_contains(row["dimensionValues"]["value"], OTHER_BUCKET),
                      F.lit(False))


def _nested_lookup(renames: dict[str, dict[str, str]]) -> Column:
    """A literal map report -> (native -> unified)."""
    if not renames:
        return F.create_map().cast(T.MapType(S, T.MapType(S, S)))
    parts = []
    for report, mapping in sorted(renames.items()):
        inner = F.create_map(*[F.lit(x) for kv in sorted(mapping.items()) for x in kv]) \
            if mapping else F.create_map().cast(T.MapType(S, S))
        parts += [F.lit(report), inner]
    return F.create_map(*parts)


def gsc_rows() -> PageRows:
    """Search-console pages: keys[0] is the date, keys[1] the report's breakdown
    dimension; numbers keep their JSON text."""
    dim = F.lit(None).cast(S)
    for report, name in sorted(GSC_BREAKDOWN_DIMENSION.items()):
        dim = F.when(F.col("report") == report, F.lit(name)).otherwise(dim)

    def fields_of(row: Column) -> Column:
        keys = F.get(row["keys"], 0), F.get(row["keys"], 1)
        metrics = [row[m] for m in ("clicks", "impressions", "ctr", "position")]
        names = [F.lit(n) for n in ("date", "clicks", "impressions", "ctr", "position")]
        core = F.map_from_arrays(F.array(*names), F.array(keys[0], *metrics))
        breakdown = F.map_from_arrays(F.array(*names, F.col("_breakdown")),
                                      F.array(keys[0], *metrics, keys[1]))
        return F.when(F.col("_breakdown").isNull(), core).otherwise(breakdown)

    return PageRows(F.col("doc.gsc.rows"), fields_of, {"_breakdown": dim})


def youtube_rows(registry: Registry | None = None) -> PageRows:
    """Channel report pages: column headers paired with cells, ``day`` as the date
    and the four metrics as their text."""
    renames = {"day": "date", "estimatedMinutesWatched": "watch_minutes",
               "subscribersGained": "subscribers_gained"}
    if registry is not None:
        renames.update(registry.rename_map("youtube", "core"))
    lookup = F.create_map(*[F.lit(x) for kv in sorted(renames.items()) for x in kv])
    names = F.transform(F.col("doc.youtube.columnHeaders.name"),
                        lambda n: F.coalesce(F.try_element_at(lookup, n), n))

    def fields_of(row: Column) -> Column:
        n = F.size("_columns")
        return F.when(F.col("_columns_differ") & (F.size(row) >= n),
                      F.map_from_arrays("_columns", F.slice(row, 1, n))).otherwise(
            entries_to_map(_pairs(F.col("_columns"), row, lambda v: v)))

    return PageRows(F.col("doc.youtube.rows"), fields_of,
                    {"_columns": names, "_columns_differ": _all_differ(names)})


def google_ads_rows() -> PageRows:
    """Search-ads pages, read by their dotted keys; spend is cost in micros divided by one
    million."""
    def fields_of(row: Column) -> Column:
        micros = lenient_double(row["metrics.cost_micros"])
        # A cost that is not a number stays as it is, for validation to reject.
        spend = F.coalesce((micros / F.lit(1_000_000.0)).cast(S), row["metrics.cost_micros"])
        return F.map_from_arrays(
            F.array(*[F.lit(n) for n in ("date", "campaign_id", "campaign", "impressions",
                                         "clicks", "spend", "conversions", "conversion_value")]),
            F.array(row["segments.date"], row["campaign.id"], row["campaign.name"],
                    row["metrics.impressions"], row["metrics.clicks"], spend,
                    row["metrics.conversions"], row["metrics.conversions_value"]))

    return PageRows(F.col("doc.google_ads"), fields_of)


def meta_conversions(actions: Column, wanted: Column) -> Column:
    """Sum of action values over the wanted action types, as text; 0.0 when none
    match. A value that is not a number is returned itself, for validation to reject."""
    types = F.when(F.coalesce(F.size(wanted), F.lit(0)) > 0, wanted).otherwise(
        F.array(*[F.lit(a) for a in DEFAULT_CONVERSION_ACTIONS]))
    picked = F.filter(F.coalesce(actions, F.array().cast(actions_type())),
                      lambda a: F.array_contains(types, a["action_type"]) & a["value"].isNotNull())
    broken = F.filter(picked, lambda a: lenient_double(a["value"]).isNull())
    total = F.aggregate(picked, F.lit(0.0), lambda acc, a: acc + lenient_double(a["value"]))
    return F.coalesce(F.get(broken, 0)["value"], total.cast(S))


def actions_type() -> T.ArrayType:
    return T.ArrayType(T.StructType([T.StructField("action_type", S),
                                     T.StructField("value", S)]))


def meta_ads_rows() -> PageRows:
    """Social-ads insight pages; conversions count the account's configured action types
    (or the defaults)."""
    def fields_of(row: Column) -> Column:
        conversions = meta_conversions(row["actions"], F.col("conversion_actions"))
        return F.map_from_arrays(
            F.array(*[F.lit(n) for n in ("date", "campaign_id", "campaign", "impressions",
                                         "clicks", "spend", "conversions")]),
            F.array(row["date_start"], row["campaign_id"], row["campaign_name"],
                    row["impressions"], row["clicks"], row["spend"], conversions))

    return PageRows(F.col("doc.meta_ads"), fields_of)


def page_rows(source: str, registry: Registry | None = None) -> PageRows:
    """How to read the pages of a source."""
    if source == "ga4":
        if registry is None:
            raise ValueError("ga4 pages need the field registry to rename fields")
        return ga4_rows(registry)
    if source == "youtube":
        return youtube_rows(registry)
    known = {"gsc": gsc_rows, "google_ads": google_ads_rows, "meta_ads": meta_ads_rows}
    if source not in known:
        raise ValueError(f"unknown source {source!r}")
    return known[source]()


def loose_rows(pages: DataFrame, source: str | None = None, registry: Registry | None = None,
               drop_other: bool = True, keep=()) -> DataFrame:
    """Loose rows of one source's pages, or without a ``source`` of all pages in one pass
    (``pages`` must carry account columns from :func:`with_accounts`). ``keep`` names further
    columns of the pages to return."""
    sources = [source] if source else [*OBJECT_SCHEMAS, *ARRAY_SCHEMAS]
    readers = {name: page_rows(name, registry) for name in sources}
    helpers = {name: column for reader in readers.values()
               for name, column in reader.helpers.items()}
    parsed = parse_pages(pages.where(F.col("source").isin(sources)), *sources).withColumns(helpers)
    rows = {name: reader.rows for name, reader in readers.items()}
    if source is None:
        # Rows of different shapes share one column: a struct with a place for each source.
        kinds = {f.name: f.dataType.elementType for f in parsed.select(
            *(r.alias(name) for name, r in rows.items())).schema}

        def placed(name: str) -> Column:
            return F.transform(rows[name], lambda r: F.struct(*(
                (r if other == name else F.lit(None).cast(kind)).alias(other)
                for other, kind in kinds.items())))

        found = F.coalesce(*(placed(name) for name in sources))
    else:
        found = rows[source]
    exploded = parsed.select(*PAGE_COLUMNS, "account_name", "conversion_actions", *keep, *helpers,
                             F.posexplode(found).alias("row_no", "row"))
    row_of = {name: F.col("row") if source else F.col("row")[name] for name in sources}
    if drop_other and "ga4" in sources:
        exploded = exploded.where(~is_other_row(row_of["ga4"]))
    fields = readers[sources[0]].fields_of(row_of[sources[0]])
    if source is None:
        fields = F.coalesce(*(F.when(F.col("source") == name, readers[name].fields_of(row_of[name]))
                              for name in sources))
    return exploded.select(*PAGE_COLUMNS, "account_name", *keep, F.col("row_no").cast("int"),
                           fields.alias("fields"))


def row_date_text(source: str, doc: Column, drop_other: bool = False) -> Column:
    """The array of each data row's own date text in a parsed page; with ``drop_other``
    without ga4's '(other)' rows."""
    if source == "ga4":
        rows = F.filter(doc["rows"], lambda r: ~is_other_row(r)) if drop_other else doc["rows"]
        return F.transform(rows, lambda r: F.get(r["dimensionValues"], 0)["value"])
    if source == "gsc":
        return F.transform(doc["rows"], lambda r: F.get(r["keys"], 0))
    if source == "youtube":
        return F.transform(doc["rows"], lambda r: F.get(r, 0))
    if source == "google_ads":
        return F.transform(doc, lambda r: r["segments.date"])
    if source == "meta_ads":
        return F.transform(doc, lambda r: r["date_start"])
    raise ValueError(f"unknown source {source!r}")


def parse_any_date(text: Column) -> Column:
    """A row date given as ISO ``yyyy-MM-dd`` or compact ``yyyyMMdd``."""
    t = F.trim(text)
    return F.when(F.length(t) == 8, F.try_to_date(t, "yyyyMMdd")).otherwise(
        F.try_to_date(t, "yyyy-MM-dd"))
