"""Many date ranges in one pass: conditional aggregation per range.

Summaries for every preset would naively scan the table once per preset.
Instead each range becomes a set of conditional aggregates in one grouped
scan, and the per-range results are unpivoted afterwards. The shuffle carries
partial aggregates only, so a hot key costs no more than any other.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_per_range(df: DataFrame, ranges: dict[str, tuple[date, date]], keys: list[str],
                        measures: dict[str, Column], label: str = "preset") -> DataFrame:
    """One row per (range, keys) with ``rows`` (rows in range), ``first_date``,
    ``last_date`` and each measure summed over the rows in range."""
    aggs = []
    for i, (_name, (lo, hi)) in enumerate(ranges.items()):
        in_range = F.col("date").between(F.lit(lo), F.lit(hi))
        aggs += [F.count(F.when(in_range, F.lit(1))).alias(f"_n{i}"),
                 F.min(F.when(in_range, F.col("date"))).alias(f"_lo{i}"),
                 F.max(F.when(in_range, F.col("date"))).alias(f"_hi{i}")]
        aggs += [F.sum(F.when(in_range, c)).alias(f"_{m}{i}") for m, c in measures.items()]
    grouped = df.groupBy(*keys).agg(*aggs)
    per_range = [
        F.struct(F.lit(name).alias(label), F.lit(lo).alias("date_from"), F.lit(hi).alias("date_to"),
                 F.col(f"_n{i}").alias("rows"), F.col(f"_lo{i}").alias("first_date"),
                 F.col(f"_hi{i}").alias("last_date"),
                 *[F.col(f"_{m}{i}").alias(m) for m in measures])
        for i, (name, (lo, hi)) in enumerate(ranges.items())]
    return grouped.select(*keys, F.explode(F.array(*per_range)).alias("_r")).select(*keys, "_r.*")
