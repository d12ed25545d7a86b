"""Readers for the stored and landed tables, each with a declared schema.

Nothing is inferred: a declared schema keeps types stable across files and
lets Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blendline.schema import METRICS_SCHEMA

_S, _L, _I, _D, _B = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.BooleanType()
_TS, _F = T.TimestampNTZType(), T.DoubleType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


TABLE_SCHEMAS = {
    "metrics": METRICS_SCHEMA,
    "payloads": _struct(("extract_id", _L), ("source", _S), ("report", _S), ("account_id", _S),
                        ("date_from", _D), ("date_to", _D), ("page", _I), ("landed_at", _TS),
                        ("payload", _S)),
    "sync_runs": _struct(("id", _L), ("source", _S), ("started_at", _TS), ("finished_at", _TS),
                         ("date_from", _D), ("date_to", _D), ("rows_written", _L),
                         ("status", _S), ("error_message", _S)),
    "accounts": _struct(("account_id", _S), ("source", _S), ("label", _S), ("identity", _S),
                        ("identity_label", _S), ("brand_terms", T.ArrayType(_S)),
                        ("conversion_actions", T.ArrayType(_S))),
    "discovery": _struct(("discovery_id", _L), ("login", _S), ("source", _S),
                         ("fetched_at", _TS), ("payload", _S)),
    "web_events": _struct(("event_id", _L), ("account_id", _S), ("user_id", _L),
                          ("session_id", _S), ("ts", _TS), ("received_at", _TS),
                          ("event_name", _S), ("value", _F), ("params", T.MapType(_S, _S)),
                          ("device", _S), ("country", _S), ("channel", _S), ("campaign", _S)),
    "event_context": _struct(("event_id", _L), ("traffic_source", _S), ("medium", _S),
                             ("visit_no", _L), ("engaged", _B), ("engagement_msec", _L)),
    "search_log": _struct(("account_id", _S), ("date", _D), ("query", _S), ("page", _S),
                          ("device", _S), ("country", _S), ("search_appearance", _S),
                          ("clicks", _L), ("impressions", _L), ("position", _F)),
    "export_specs": _struct(("name", _S), ("fields", T.ArrayType(_S)),
                            ("sources", T.ArrayType(_S)), ("report", _S),
                            ("date_preset", _S), ("filename", _S)),
    "funnel_steps": _struct(("funnel_id", _L), ("step_no", _I), ("name", _S), ("event", _S),
                            ("page", _S), ("param_name", _S), ("param_value", _S),
                            ("match", _S)),
    "field_registry": _struct(("source", _S), ("report", _S), ("position", _I), ("field", _S),
                              ("native", _S), ("is_dimension", _B), ("additive", _B)),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of ``folder`` with its declared schema.

    Files of the fact table written before reports existed lack ``report``;
    with the declared schema that column reads as NULL, which counts as core.
    """
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def read_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The stored fact table of ``folder``, ``report`` as stored (NULL = core).

    Filter it with :func:`report_is` so the predicate reaches the scan.
    """
    return read_table(spark, folder, "metrics")


def scan_metrics(metrics: DataFrame) -> DataFrame:
    """The fact table in its declared column order with NULL reports as core
    and a missing extras map as an empty one."""
    present = set(metrics.columns)
    cols = []
    for field in METRICS_SCHEMA.fields:
        c = F.col(field.name) if field.name in present else F.lit(None)
        c = c.cast(field.dataType)
        if field.name == "report":
            c = F.coalesce(c, F.lit("core"))
        if field.name == "extras":
            c = F.coalesce(c, F.create_map().cast(field.dataType))
        cols.append(c.alias(field.name))
    return metrics.select(*cols)


def report_is(report: str, column: str = "report") -> Column:
    """Predicate on the stored report column; ``core`` also matches NULL.

    Written as an OR of plain comparisons so Parquet and partition filters
    still apply to it.
    """
    c = F.col(column)
    if report == "core":
        return (c == F.lit("core")) | c.isNull()
    return c == F.lit(report)

