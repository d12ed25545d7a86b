"""Field-driven queries over the fact table.

A request names fields; the fields set the grain. Dimensions group, core
metrics and additive extras sum, and rates are ratios of summed parts. Each
operator returns a lazy DataFrame: scan (pruned, filters pushed) -> partial
aggregate -> shuffle on the grouping keys -> final aggregate.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blendline.functions.numbers import change_pct, lenient_double, ratio
from blendline.registry import RATES
from blendline.schema import CORE_DIMENSIONS, CORE_FIELDS, CORE_METRICS
from blendline.sources.tables import report_is

_CORE_DIMS = set(CORE_DIMENSIONS) | {"source", "report"}


def filter_scope(metrics: DataFrame, date_from: date, date_to: date, report: str = "core",
                 sources=None) -> DataFrame:
    """Rows of one report in ``[date_from, date_to]``, optionally of some
    sources (empty means all). ``core`` includes rows stored with NULL report."""
    if date_from > date_to:
        raise ValueError(f"date_from {date_from} is after date_to {date_to}")
    cond = report_is(report) & F.col("date").between(F.lit(date_from), F.lit(date_to))
    if sources:
        cond = cond & F.col("source").isin(list(sources))
    return metrics.where(cond)


def _filter_text(value) -> str:
    if isinstance(value, bool):
        return "true" if value else "false"
    return str(value)


def filter_dimensions(df: DataFrame, filters: dict) -> DataFrame:
    """AND of exact, case-sensitive equalities on core or extras dimensions.

    ``campaign`` and ``account_id`` are core columns; any other non-core key
    is looked up in extras, where a missing key or NULL never matches.
    Filters on metrics are rejected.
    """
    cond = F.lit(True)
    for key, value in (filters or {}).items():
        if key in CORE_METRICS:
            raise ValueError(f"cannot filter on metric {key!r}")
        text = F.lit(_filter_text(value))
        c = F.col(key) if key in _CORE_DIMS else F.col("extras")[key]
        cond = cond & (c == text)
    return df.where(cond)


def field_column(name: str, additive_extras=frozenset()) -> Column:
    """The value of a requested field: a core column, an additive extra read
    as a number (unparsable text skipped), or another extra as text."""
    if name in CORE_FIELDS:
        return F.col(name)
    if name in additive_extras:
        return lenient_double(F.col("extras")[name])
    return F.col("extras")[name]


def project_fields(df: DataFrame, fields: list[str]) -> DataFrame:
    """Requested fields row by row, no grouping; extras come back as stored text."""
    return df.select(*[(F.col(f) if f in CORE_FIELDS else F.col("extras")[f]).alias(f)
                       for f in fields])


@dataclass
class FieldPlan:
    """Requested fields split by role, in request order."""
    fields: list[str]
    dimensions: list[str] = field(default_factory=list)
    metrics: list[str] = field(default_factory=list)
    rates: list[str] = field(default_factory=list)
    helpers: list[str] = field(default_factory=list)

    @property
    def summed(self) -> list[str]:
        return self.metrics + self.helpers


def plan_fields(fields: list[str], additive_extras=frozenset(), known=None) -> FieldPlan:
    """Classify requested fields; rates pull in their parts as hidden helpers.

    ``known`` (a set of field names) rejects anything outside it.
    """
    if known is not None:
        unknown = [f for f in fields if f not in known and f not in RATES]
        if unknown:
            raise ValueError(f"unknown fields: {', '.join(unknown)}")
    plan = FieldPlan(list(fields))
    for f in fields:
        if f in RATES:
            plan.rates.append(f)
        elif f in CORE_METRICS or f in additive_extras:
            plan.metrics.append(f)
        else:
            plan.dimensions.append(f)
    for r in plan.rates:
        for part in RATES[r]:
            if part not in plan.metrics and part not in plan.helpers:
                plan.helpers.append(part)
    return plan


def _is_additive(name: str, additive_extras) -> bool:
    return name in CORE_METRICS or name in additive_extras


def aggregate_metrics(df: DataFrame, dimensions: list[str], metrics: list[str],
                      additive_extras=frozenset()) -> DataFrame:
    """Sum metrics at the grain of ``dimensions``; a metric with no non-NULL
    value in a group is NULL. With no dimensions the result is one row."""
    aggs = [F.sum(field_column(m, additive_extras)).alias(m) for m in metrics]
    if not aggs:
        aggs = [F.count(F.lit(1)).alias("_rows")]
    if dimensions:
        out = df.groupBy(*[field_column(d, additive_extras).alias(d) for d in dimensions]).agg(*aggs)
    else:
        out = df.agg(*aggs)
    return out.drop("_rows") if not metrics else out


def add_rates(df: DataFrame, rates: list[str], suffix: str = "") -> DataFrame:
    """Rates as ratios of summed parts rounded half-even to 4 places."""
    for r in rates:
        num, den = RATES[r]
        df = df.withColumn(r + suffix, ratio(F.col(num + suffix), F.col(den + suffix)))
    return df


def derived_rates(df: DataFrame, fields: list[str], additive_extras=frozenset()) -> DataFrame:
    """Aggregate the requested fields and return only them, rates included."""
    plan = plan_fields(fields, additive_extras)
    agg = aggregate_metrics(df, plan.dimensions, plan.summed, additive_extras)
    agg = add_rates(agg, plan.rates)
    return agg.select(*fields)


def compare_periods(df: DataFrame, fields: list[str], current: tuple[date, date],
                    previous: tuple[date, date], additive_extras=frozenset()) -> DataFrame:
    """Each metric ``m`` with ``m_prev`` and ``m_change_pct`` against an
    earlier period, in one scan.

    Rows of either period are grouped once; each period sums only its own
    rows, so a row in an overlap counts in both. NULL keys group together
    and groups from either period survive, exactly as a null-safe full outer
    merge of two separate aggregates would, without the second scan and join.
    ``date`` is never a grouping field here. Rates compare their rounded
    values.
    """
    fields = [f for f in fields if f != "date"]
    plan = plan_fields(fields, additive_extras)
    (c_lo, c_hi), (p_lo, p_hi) = current, previous
    in_cur = F.col("date").between(F.lit(c_lo), F.lit(c_hi))
    in_prev = F.col("date").between(F.lit(p_lo), F.lit(p_hi))
    scoped = df.where(in_cur | in_prev)
    aggs = []
    for m in plan.summed:
        v = field_column(m, additive_extras)
        aggs += [F.sum(F.when(in_cur, v)).alias(m), F.sum(F.when(in_prev, v)).alias(m + "_prev")]
    if not aggs:
        aggs = [F.count(F.lit(1)).alias("_rows")]
    if plan.dimensions:
        out = scoped.groupBy(*[field_column(d, additive_extras).alias(d)
                               for d in plan.dimensions]).agg(*aggs)
    else:
        out = scoped.agg(*aggs)
    out = add_rates(out, plan.rates)
    out = add_rates(out, plan.rates, "_prev")
    cols = []
    for f in fields:
        if f in plan.dimensions:
            cols.append(F.col(f))
        else:
            cols += [F.col(f), F.col(f + "_prev"),
                     change_pct(F.col(f), F.col(f + "_prev")).alias(f + "_change_pct")]
    return out.select(*cols)


def order_by_dimensions(df: DataFrame, dimensions: list[str]) -> DataFrame:
    """Sort by core dimensions, then extras dimensions, each ascending in
    request order with NULLs last."""
    core = [d for d in dimensions if d in CORE_FIELDS]
    extra = [d for d in dimensions if d not in CORE_FIELDS]
    return df.orderBy(*[F.col(d).asc_nulls_last() for d in core + extra])


def number_rows(df: DataFrame, dimensions: list[str], name: str = "row_no") -> DataFrame:
    """Number rows in dimension order (core first, NULLs last) from 1.

    Rows are dealt to ranges of that order and numbered within their range, from
    the number of rows in the ranges before. The dealt rows are checkpointed, as
    computing them again could cut the ranges elsewhere.
    """
    core = [d for d in dimensions if d in CORE_FIELDS]
    extra = [d for d in dimensions if d not in CORE_FIELDS]
    order = [F.col(d).asc_nulls_last() for d in core + extra]
    ranged = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_range").agg(F.count("*").alias("_rows")).select(
        "_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranged.join(offsets, "_range").withColumn(
        name, (inside + F.col("_before")).cast("int")).drop("_range", "_before")


def brand_names(core_rows: DataFrame, brand: str) -> DataFrame:
    """Distinct account names containing ``brand``, case ignored."""
    return (core_rows.where(F.lower(F.col("account_name")).contains(brand.lower()))
            .select("account_name").distinct())


def require_brand(core_rows: DataFrame, brand: str) -> None:
    """Fail, listing the known names, when no account name contains ``brand``."""
    if brand_names(core_rows, brand).limit(1).count() == 0:
        known = sorted(r[0] for r in core_rows.select("account_name").distinct().collect()
                       if r[0] is not None)
        raise ValueError(f"no account matches brand {brand!r}; known: {', '.join(known)}")


def filter_brand(rows: DataFrame, brand: str) -> DataFrame:
    """Rows whose account name contains ``brand``, case ignored; applied
    before aggregation so it prunes the scan rather than the result."""
    return rows.where(F.lower(F.col("account_name")).contains(brand.lower()))
