"""Typing loose field-value rows into unified fact rows, and checking them.

A loose row carries its fields as text in ``fields: map<string,string>``;
identity columns (``source``, ``report``, ``account_id``, ``account_name``)
may be columns of the frame or keys of the map. Core fields become typed
columns (absent ones NULL, never 0), every other key goes to ``extras``
unchanged, and an incoming ``report`` or ``source`` key is discarded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blendline.functions.numbers import is_number, is_whole_number, lenient_double, whole_number
from blendline.schema import CORE_FIELDS, CORE_METRICS, METRICS_SCHEMA
from blendline.sources.payloads import parse_any_date

_WHOLE = {name for name, t in CORE_METRICS.items() if isinstance(t, T.LongType)}


def _value(df: DataFrame, name: str) -> Column:
    if name in df.columns:
        return F.col(name)
    return F.col("fields")[name]


def _date_value(df: DataFrame) -> Column:
    if "date" in df.columns:
        return F.col("date").cast("date") if dict(df.dtypes)["date"] == "date" else \
            parse_any_date(F.col("date"))
    return parse_any_date(F.col("fields")["date"])


def normalize(loose: DataFrame, source: str | None = None, report: str | None = None,
              keep=()) -> DataFrame:
    """Fact rows from loose rows, stamped with ``source`` and ``report``
    (given, else the frame's columns; a NULL report is ``core``)."""
    src = F.lit(source) if source is not None else F.col("source")
    rep = F.lit(report) if report is not None else F.coalesce(F.col("report"), F.lit("core"))
    excluded = F.array(*[F.lit(k) for k in sorted(CORE_FIELDS)])
    cols = {}
    for field in METRICS_SCHEMA.fields:
        name = field.name
        if name == "date":
            c = _date_value(loose)
        elif name == "source":
            c = src
        elif name == "report":
            c = rep
        elif name == "extras":
            c = F.map_filter(F.coalesce(F.col("fields"), F.create_map().cast("map<string,string>")),
                             lambda k, v: ~F.array_contains(excluded, k))
        elif name in _WHOLE:
            c = whole_number(_value(loose, name))
        elif name in CORE_METRICS:
            c = lenient_double(_value(loose, name).cast("string"))
        else:
            c = _value(loose, name).cast("string")
        cols[name] = c.cast(field.dataType).alias(name)
    return loose.select(*keep, *cols.values())


def row_errors(loose: DataFrame) -> Column:
    """Sorted reasons a loose row cannot load: ``date`` (missing or not a
    calendar date), ``account_id`` (empty) and ``number:<field>`` for a core
    metric that is not a number (or, for counts, not a whole number)."""
    checks = [F.when(_date_value(loose).isNull(), F.lit("date")),
              F.when(F.coalesce(F.length(F.trim(_value(loose, "account_id"))), F.lit(0)) == 0,
                     F.lit("account_id"))]
    for name in sorted(CORE_METRICS):
        text = _value(loose, name).cast("string")
        ok = is_whole_number(text) if name in _WHOLE else is_number(text)
        checks.append(F.when(text.isNotNull() & ~F.coalesce(ok, F.lit(False)),
                             F.lit(f"number:{name}")))
    return F.array_sort(F.filter(F.array(*checks), lambda e: e.isNotNull()))


def _checked(loose: DataFrame, rejected: bool) -> DataFrame:
    """Loose rows with their ``errors``, either the rejected or the valid ones.

    Rows are picked by exploding, since a filter would be pushed below the parsing of the
    fields and parse them anew for every check.
    """
    wanted = F.filter(F.array(row_errors(loose)), lambda errors: (F.size(errors) > 0) == rejected)
    return loose.select("*", F.explode(wanted).alias("errors"))


def validate_rows(loose: DataFrame, keep=("extract_id", "page", "row_no", "source",
                                          "report")) -> DataFrame:
    """Rejected loose rows with their reasons; valid rows do not appear."""
    return _checked(loose, rejected=True).select(*keep, "errors")


class RejectedRows(ValueError):
    """Raised by a strict load when any row is rejected."""


def accept_rows(loose: DataFrame, strict: bool = False) -> DataFrame:
    """Loose rows that pass validation. In strict mode any reject fails the
    whole batch (the check stops at the first reject found)."""
    if strict:
        if not _checked(loose, rejected=True).isEmpty():
            raise RejectedRows("rows failed validation; see validate_rows for the reasons")
        return loose
    return _checked(loose, rejected=False).drop("errors")
