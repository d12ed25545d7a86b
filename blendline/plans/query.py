"""The main query entry: fields, dates, scope, filters, brand, comparison and
rates in one call, with a completeness verdict for the same scope."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from blendline.operators.quality import check_completeness
from blendline.operators.query import (add_rates, aggregate_metrics, compare_periods,
                                       filter_brand, filter_dimensions, filter_scope,
                                       order_by_dimensions, plan_fields, project_fields,
                                       require_brand)
from blendline.registry import RATES, Registry
from blendline.schema import CORE_METRICS
from blendline.sources.tables import report_is


@dataclass
class QueryResult:
    """Lazy result rows and the one-row completeness verdict."""
    rows: DataFrame
    completeness: DataFrame
    date_from: date
    date_to: date
    previous: tuple[date, date] | None = None
