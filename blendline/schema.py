"""The fact table's declared schema and the fixed names around it."""

from __future__ import annotations

from pyspark.sql import types as T

# Platforms the package loads, in load order.
SOURCES = ("ga4", "gsc", "youtube", "google_ads", "meta_ads")

# Core dimension columns of the fact table (besides source and report).
CORE_DIMENSIONS = ("date", "account_id", "account_name", "campaign_id", "campaign")

# Core metric columns and their types; every other field lives in extras.
CORE_METRICS = {
    "impressions": T.LongType(),
    "clicks": T.LongType(),
    "spend": T.DoubleType(),
    "conversions": T.DoubleType(),
    "conversion_value": T.DoubleType(),
    "sessions": T.LongType(),
    "users": T.LongType(),
}

METRICS_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("source", T.StringType()),
    T.StructField("report", T.StringType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("account_name", T.StringType()),
    T.StructField("campaign_id", T.StringType()),
    T.StructField("campaign", T.StringType()),
    T.StructField("impressions", T.LongType()),
    T.StructField("clicks", T.LongType()),
    T.StructField("spend", T.DoubleType()),
    T.StructField("conversions", T.DoubleType()),
    T.StructField("conversion_value", T.DoubleType()),
    T.StructField("sessions", T.LongType()),
    T.StructField("users", T.LongType()),
    T.StructField("extras", T.MapType(T.StringType(), T.StringType())),
])

METRICS_COLUMNS = tuple(f.name for f in METRICS_SCHEMA.fields)

# Fields that are columns of the fact table rather than extras keys.
CORE_FIELDS = frozenset(CORE_DIMENSIONS) | frozenset(CORE_METRICS) | {"source", "report"}

# Normal reporting lag in days per source; any other source gets the default.
EXPECTED_LAG_DAYS = {"gsc": 3, "ga4": 1, "youtube": 1, "google_ads": 1, "meta_ads": 1}
DEFAULT_LAG_DAYS = 2

# Longest date range that one load of older history asks for.
BACKFILL_CHUNK_DAYS = 90

# Minutes after which a run still marked running is presumed crashed.
STALE_RUN_MINUTES = 15
