"""The field registry: which fields each report declares and how they map.

The registry is a small, fixed configuration table (one row per declared
field). It is read on the driver and turned into Column expressions, so no join against it runs per fact row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from blendline.schema import CORE_FIELDS, CORE_METRICS

# Rate fields computed from summed components: name -> (numerator, denominator).
RATES = {
    "ctr": ("clicks", "impressions"),
    "engagement_rate": ("engaged_sessions", "sessions"),
    "conversion_rate": ("conversions", "sessions"),
    "avg_engagement_time": ("engagement_seconds", "pageviews"),
}


@dataclass(frozen=True)
class Field:
    source: str
    report: str
    position: int
    name: str
    native: str
    is_dimension: bool
    additive: bool


class Registry:
    """Declared fields per ``(source, report)``."""

    def __init__(self, fields: list[Field]):
        self._fields = sorted(fields, key=lambda f: (f.source, f.report, f.position, f.name))

    @classmethod
    def from_frame(cls, registry: DataFrame) -> "Registry":
        """Read the registry table: configuration, a row per declared field."""
        seen = {}
        for r in registry.toLocalIterator():
            seen[(r["source"], r["report"], r["field"])] = Field(
                r["source"], r["report"], int(r["position"]), r["field"], r["native"],
                bool(r["is_dimension"]), bool(r["additive"]))
        return cls(list(seen.values()))

    def reports(self) -> list[tuple[str, str]]:
        """Every declared (source, report)."""
        return sorted({(f.source, f.report) for f in self._fields})

    def fields(self, source: str, report: str) -> list[Field]:
        """Declared fields of one report in field order."""
        return [f for f in self._fields if f.source == source and f.report == report]

    def sources_with(self, report: str) -> list[str]:
        """Sources that declare ``report``."""
        return sorted({f.source for f in self._fields if f.report == report})

    def rename_map(self, source: str, report: str) -> dict[str, str]:
        """Native platform name -> unified name for one report."""
        return {f.native: f.name for f in self.fields(source, report)}

    def additive_extras(self, report: str, sources=None) -> set[str]:
        """Extras keys summed as numbers for a report across the given sources."""
        return {f.name for f in self._fields
                if f.report == report and (not sources or f.source in sources)
                and f.additive and not f.is_dimension and f.name not in CORE_FIELDS}

    def known_fields(self, report: str, sources=None) -> set[str]:
        """Field names a query over ``report`` may request."""
        names = {f.name for f in self._fields
                 if f.report == report and (not sources or f.source in sources)}
        return names | {"date", "source", "account_id", "account_name"}

    def is_metric(self, name: str, report: str, sources=None) -> bool:
        """Whether a field is summed (a core metric or an additive extra)."""
        return name in CORE_METRICS or name in self.additive_extras(report, sources)
