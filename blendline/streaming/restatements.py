"""Keep the fact table restated as landed extracts stream in.

Landed pages arrive as files in a landing folder. A checkpointed file stream hands
each micro-batch to :meth:`StreamRestater.process_batch`, which

1. adds the batch's pages to the pages landed so far,
2. finds the account days that the batch's extracts cover, and keeps the stored rows of
   those that the stream has not touched before,
3. picks the newest extract of each of these days anew, from all pages landed so far;
   an extract counts if all its pages parse,
4. restates these account days in the fact store: a day holds the rows of its
   newest extract, or the rows kept in step 2 if no extract counts (any more); other
   accounts' rows stay.

The result depends only on which pages exist. The pages of an extract may come in
different batches, in any order, and a batch may be repeated after a restart.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blendline.operators.extracts import EXTRACT_KEY, latest_extracts
from blendline.operators.normalize import normalize
from blendline.registry import Registry
from blendline.schema import METRICS_SCHEMA
from blendline.session import path_exists
from blendline.sources import payloads as pl
from blendline.sources.store import FactStore
from blendline.sources.tables import TABLE_SCHEMAS

ACCOUNT_KEY = ["source", "report", "account_id"]
DAY_KEY = [*ACCOUNT_KEY, "date"]
ATTEMPT = T.StructField("attempt", T.StringType())
DAY_SCHEMA = T.StructType([*(METRICS_SCHEMA[c] for c in DAY_KEY), ATTEMPT])
KEPT_SCHEMA = T.StructType([*METRICS_SCHEMA.fields, ATTEMPT])


class StreamRestater:
    """Applies micro-batches of landed pages to a fact store."""

    def __init__(self, spark: SparkSession, store: FactStore, state_path: str,
                 registry: Registry, accounts: DataFrame | None, on_sources=None):
        self.spark = spark
        self.store = store
        self.state_path = state_path.rstrip("/")
        self.registry = registry
        self.accounts = accounts
        self.on_sources = on_sources

    def _state(self, name: str, schema: T.StructType) -> DataFrame:
        path = f"{self.state_path}/{name}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path).select(*schema.names)

    def _append(self, rows: DataFrame, name: str) -> None:
        """Add rows to a part of the state, in a folder per source: its pages are parsed by
        source, and each pass then reads only its own."""
        rows.write.mode("append").partitionBy("source").parquet(f"{self.state_path}/{name}")

    def keep_stored_rows(self, days: DataFrame) -> None:
        """Keep the stored rows of days that the stream is about to restate first.

        The rows are written before their days are marked, and count only with the mark
        of the same attempt, so a repeated batch never keeps rows it wrote itself.
        """
        attempt = F.lit(uuid.uuid4().hex).alias("attempt")
        new = days.join(self._state("days", DAY_SCHEMA), DAY_KEY, "left_anti").checkpoint()
        self._append(self.store.read().join(new, DAY_KEY, "left_semi")
                     .select(*METRICS_SCHEMA.names, attempt), "kept")
        self._append(new.select(*DAY_KEY, attempt), "days")

    def winning_rows(self, landed: DataFrame, winners: DataFrame) -> DataFrame:
        """Fact rows of the winning extract of each day.

        Pages carry the days that their extract has won, so the rows of other days are
        dropped where they are read, before their fields are typed.
        """
        won = winners.groupBy(*EXTRACT_KEY).agg(F.collect_set("date").alias("won"))
        pages = pl.with_accounts(pl.distinct_pages(landed.join(won, EXTRACT_KEY)), self.accounts)
        rows = self.spark.createDataFrame([], METRICS_SCHEMA)
        for (source,) in winners.select("source").distinct().collect():
            loose = pl.loose_rows(pages, source, self.registry, keep=("won",))
            rows = rows.unionByName(normalize(loose.where(
                F.array_contains("won", pl.parse_any_date(F.col("fields")["date"])))))
        return rows

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        columns = TABLE_SCHEMAS["payloads"].names
        batch = batch.select(*columns)
        self._append(batch, "pages")
        days = batch.where("account_id is not null").select(*ACCOUNT_KEY, F.explode(F.sequence(
            "date_from", "date_to", F.expr("interval 1 day"))).alias("date")).distinct().checkpoint()
        if days.isEmpty():
            return
        self.keep_stored_rows(days)
        spans = days.groupBy(*ACCOUNT_KEY).agg(F.min("date").alias("first_day"),
                                               F.max("date").alias("last_day"))
        landed = self._state("pages", TABLE_SCHEMAS["payloads"]).join(spans, ACCOUNT_KEY).where(
            (F.col("date_from") <= F.col("last_day")) & (F.col("date_to") >= F.col("first_day"))
        ).drop("first_day", "last_day")
        winners = latest_extracts(landed).join(days, DAY_KEY, "left_semi").checkpoint()
        kept = self._state("kept", KEPT_SCHEMA).join(
            self._state("days", DAY_SCHEMA), [*DAY_KEY, "attempt"], "left_semi").drop("attempt").join(
            days, DAY_KEY, "left_semi").join(winners, DAY_KEY, "left_anti")
        self.store.replace_days(kept.unionByName(self.winning_rows(landed, winners)), days)
        if self.on_sources is not None:
            self.on_sources([row[0] for row in days.select("source").distinct().collect()])


def run_restatement_stream(spark: SparkSession, landing_path: str, checkpoint_path: str,
                           restater: StreamRestater, max_files_per_trigger: int | None = None):
    """Process every landed file not yet processed, then stop. Restarting with
    the same checkpoint resumes after the last committed batch."""
    reader = spark.readStream.schema(TABLE_SCHEMAS["payloads"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    query = (reader.parquet(landing_path).writeStream
             .foreachBatch(restater.process_batch)
             .option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query
