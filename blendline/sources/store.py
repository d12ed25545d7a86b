"""The stored fact table as a writable Parquet dataset.

Layout: ``<path>/source=<s>/report=<r>/month=<first day>/part-*.parquet``. A partition
per day would hold few rows, and years of history then take longer to list, open and
write than to compute. Restating days uses dynamic partition overwrite: only their
months are written anew, with the rows of their other days as they were, and every
other slice stays byte-for-byte the same.

Dynamic overwrite replaces only partitions present in the written rows, so a
month that became empty would keep its old rows. Each restated month therefore also
gets one *tombstone* row (partition values only, ``account_id`` NULL), which makes
sure that the old partition is replaced; readers drop tombstones. No files are
deleted by this code: Spark's commit protocol swaps the partitions.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blendline.schema import METRICS_SCHEMA
from blendline.session import path_exists, temporary_settings

PARTITION_COLUMNS = ("source", "report", "month")
STORED_SCHEMA = T.StructType([*METRICS_SCHEMA.fields, T.StructField("month", T.DateType())])

# Writes keep their shuffle partitions (see FactStore._write).
WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


class FactStore:
    """A fact table at ``path`` (a folder every executor can reach)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def read(self, source: str | None = None) -> DataFrame:
        """Live fact rows in declared column order (tombstones dropped); none
        before the first write. With ``source`` only the folders of its months are listed."""
        return self._stored(source).select(*METRICS_SCHEMA.names)

    def _stored(self, source: str | None = None) -> DataFrame:
        folder = f"{self.path}/source={source}" if source else self.path
        if not path_exists(self.spark, folder):
            return self.spark.createDataFrame([], STORED_SCHEMA)
        raw = self.spark.read.schema(STORED_SCHEMA).option("basePath", self.path).parquet(folder)
        return raw.where(F.col("account_id").isNotNull()).select(*STORED_SCHEMA.names)

    def seed(self, metrics: DataFrame) -> "FactStore":
        """Write an existing fact table into the store layout; rows stored
        before reports existed are written as ``core``."""
        rows = metrics.withColumn("report", F.coalesce(F.col("report"), F.lit("core"))).withColumn(
            "month", _month())
        self._write(rows, mode="overwrite")
        return self

    def _write(self, rows: DataFrame, mode: str = "overwrite") -> None:
        """Write rows into their month partitions. The rebalance hint groups rows
        by partition (few files per month) while adaptive execution splits a
        month that is much larger than the others across several tasks. Small
        shuffle partitions are not merged here: each already feeds whole month
        partitions, and merging them would only serialise the file writes."""
        ordered = rows.select(*[F.col(f.name).cast(f.dataType) for f in STORED_SCHEMA.fields])
        with temporary_settings(self.spark, WRITE_SETTINGS):
            (ordered.hint("rebalance", *PARTITION_COLUMNS)
             .write.mode(mode).option("partitionOverwriteMode", "dynamic")
             .partitionBy(*PARTITION_COLUMNS).parquet(self.path))

    def replace_days(self, rows: DataFrame, days: DataFrame) -> None:
        """Make ``rows`` the whole content of the listed ``days``; those without rows
        become empty.

        ``days`` are distinct keys of ``source``, ``report`` and ``date``, or with an
        ``account_id`` as well, and then other accounts keep their rows of the day.
        """
        months = days.select("source", "report", _month()).distinct()
        span = months.agg(F.collect_set("source").alias("sources"), F.min("month").alias("first"),
                          F.max("month").alias("last")).first()
        others = self._stored().where(
            F.col("source").isin(span.sources) & F.col("month").between(span.first, span.last)).join(
            F.broadcast(months), list(PARTITION_COLUMNS), "left_semi").join(
            days, days.columns, "left_anti")
        tombstones = months.select(*[
            F.col(f.name) if f.name in PARTITION_COLUMNS
            else F.lit(None).cast(f.dataType).alias(f.name) for f in STORED_SCHEMA.fields])
        self._write(rows.withColumn("month", _month()).unionByName(others).unionByName(tombstones))


def _month() -> Column:
    return F.trunc("date", "month").alias("month")


def window_days(spark: SparkSession, source: str, report, date_from: date,
                date_to: date) -> DataFrame:
    """The ``(source, report, date)`` keys of a window, one row per report
    and day."""
    reports = [report] if isinstance(report, str) else list(report)
    return spark.range(1).select(
        F.lit(source).alias("source"),
        F.explode(F.array(*[F.lit(r) for r in reports])).alias("report"),
        F.sequence(F.lit(date_from), F.lit(date_to), F.expr("interval 1 day")).alias("days")
    ).select("source", "report", F.explode("days").alias("date"))


def slice_fit(source: str, report, date_from: date, date_to: date):
    """Rows a restatement of one slice's window (or of several reports of a
    source over the same window) may write: same source and report, dated
    inside the window, with an account."""
    reports = [report] if isinstance(report, str) else list(report)
    return ((F.col("source") == source)
            & F.coalesce(F.col("report"), F.lit("core")).isin(reports)
            & F.col("date").between(F.lit(date_from), F.lit(date_to))
            & F.col("account_id").isNotNull())


def rejected_rows(batch: DataFrame, source: str, report: str, date_from: date,
                  date_to: date) -> DataFrame:
    """Batch rows a restatement of the slice would reject."""
    return batch.where(~F.coalesce(slice_fit(source, report, date_from, date_to), F.lit(False)))


def restate_window(store: FactStore, batch: DataFrame, source: str, report,
                   date_from: date, date_to: date) -> int:
    """Replace one slice's window with ``batch``; return the rows written.

    ``report`` may list several reports of the source; their windows are
    then restated together in one write (their partitions are disjoint).

    Batch rows of another source or report, or dated outside the window, are
    rejected (never written; see :func:`rejected_rows`), so re-running a
    restatement cannot duplicate them. Every account's stored rows in the
    window are removed, even those absent from the batch, and an empty batch
    empties the window. Restating twice equals restating once. The written
    rows are counted while they are written, in the same pass.
    """
    if date_from > date_to:
        raise ValueError(f"date_from {date_from} is after date_to {date_to}")
    observed = Observation(f"restate_{source}")
    accepted = (batch.where(slice_fit(source, report, date_from, date_to))
                .withColumn("report", F.coalesce(F.col("report"), F.lit("core")))
                .observe(observed, F.count(F.lit(1)).alias("rows")))
    store.replace_days(accepted, window_days(store.spark, source, report, date_from, date_to))
    return int(observed.get.get("rows", 0))
