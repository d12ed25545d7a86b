"""Keep a table of site sessions current from the stream of collected events.

The stream drops events whose ``event_id`` it has seen before; the ids stay in its
checkpoint for good, so even very late copies count once. Every micro-batch then adds one
partial row per session that it touches. Partial rows of a session can be merged in any
order: a late event revises its session by one more small row, and nothing stored is
searched or rewritten. :meth:`SessionTable.read` merges them into whole sessions.

A batch may be repeated after a crash. It then holds the same events again, so of several
partial rows for one session and batch any single one counts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blendline.operators.events import (CONVERSION_EVENTS, PAGE_PARAM, PAGE_VIEW_EVENT,
                                        PURCHASE_EVENT)
from blendline.session import path_exists, run_folder, temporary_settings
from blendline.sources.tables import TABLE_SCHEMAS, table_path

SESSION_KEY = ["account_id", "session_id"]
COUNTS = ["events", "pageviews", "conversions", "conversion_value"]
PARTS_SCHEMA = """
    account_id string, session_id string,
    first struct<ts: timestamp_ntz, event_id: bigint, channel: string, device: string, page: string>,
    last struct<ts: timestamp_ntz, event_id: bigint, page: string>,
    visitor struct<ts: timestamp_ntz, event_id: bigint, user_id: bigint>,
    events bigint, pageviews bigint, conversions bigint, conversion_value double, batch bigint"""
MERGES_SCHEMA = "folder string, last_batch bigint"
#: Event ids are kept on the executors' disks and in the checkpoint, not in memory.
STATE_SETTINGS = {"spark.sql.streaming.stateStore.providerClass":
                  "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}


def session_parts(events: DataFrame) -> DataFrame:
    """One mergeable row per session of some events, each event given once."""
    page = F.col("params")[PAGE_PARAM].alias("page")
    named = lambda *names: F.col("event_name").isin(*names)
    return events.groupBy(*SESSION_KEY).agg(
        F.min(F.struct("ts", "event_id", "channel", "device", page)).alias("first"),
        F.max(F.struct("ts", "event_id", page)).alias("last"),
        F.min(F.when(F.col("user_id").isNotNull(), F.struct("ts", "event_id", "user_id")))
        .alias("visitor"),
        F.count("*").alias("events"),
        F.count_if(named(PAGE_VIEW_EVENT)).alias("pageviews"),
        F.count_if(named(*CONVERSION_EVENTS)).alias("conversions"),
        F.sum(F.when(named(PURCHASE_EVENT), F.col("value"))).alias("conversion_value"))


def merge_parts(parts: DataFrame) -> DataFrame:
    """One row per session from the partial rows of all its batches."""
    once = parts.repartition(*SESSION_KEY).dropDuplicates([*SESSION_KEY, "batch"])
    return once.groupBy(*SESSION_KEY).agg(
        F.min("first").alias("first"), F.max("last").alias("last"),
        F.min("visitor").alias("visitor"), *(F.sum(c).alias(c) for c in COUNTS))


class SessionTable:
    """Sessions stored as partial rows below a folder, which outlives single runs."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _rows(self, folder: str, schema: str) -> DataFrame:
        path = f"{self.path}/{folder}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def add_batch(self, events: DataFrame, batch_id: int) -> None:
        """Store what a batch of events, none of them seen before, adds to its sessions."""
        session_parts(events).withColumn("batch", F.lit(batch_id).cast("long")).write.mode(
            "append").parquet(f"{self.path}/parts")

    def _parts(self) -> DataFrame:
        merged = self._rows("merges", MERGES_SCHEMA).orderBy(F.desc("last_batch")).first()
        parts = self._rows("parts", PARTS_SCHEMA)
        if merged is None:
            return parts
        return parts.where(F.col("batch") > merged.last_batch).union(
            self._rows(merged.folder, PARTS_SCHEMA))

    def merge(self) -> None:
        """Store merged sessions, so that reading does not slow down with each batch.

        They count once they are entered in ``merges``. Run this between streams.
        """
        parts = self._parts()
        last = parts.agg(F.max("batch")).first()[0]
        if last is None:
            return
        folder = f"merged-{uuid.uuid4().hex}"
        merge_parts(parts).withColumn("batch", F.lit(last)).write.parquet(f"{self.path}/{folder}")
        self.spark.createDataFrame([(folder, last)], MERGES_SCHEMA).coalesce(1).write.mode(
            "append").parquet(f"{self.path}/merges")

    def read(self) -> DataFrame:
        """All sessions, with what is known of them so far.

        ``channel``, ``device`` and ``landing_page`` are those of the first event,
        ``exit_page`` that of the last, ``user_id`` the first one known. Of events at the
        same time the lowest id is first and the highest last.
        """
        return merge_parts(self._parts()).select(
            *SESSION_KEY, "visitor.user_id", F.col("first.ts").alias("started_at"),
            F.col("last.ts").alias("ended_at"), "first.channel", "first.device",
            F.col("first.page").alias("landing_page"), F.col("last.page").alias("exit_page"), *COUNTS)


def run_session_stream(spark: SparkSession, events_path: str, checkpoint_path: str,
                       table: SessionTable, max_files_per_trigger: int | None = None) -> None:
    """Add every event file not yet processed to the sessions, then stop.

    A restart with the same checkpoint goes on after the last finished batch.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS["web_events"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    with temporary_settings(spark, STATE_SETTINGS):
        (reader.parquet(events_path).dropDuplicates(["event_id"]).writeStream
         .foreachBatch(table.add_batch).option("checkpointLocation", checkpoint_path)
         .trigger(availableNow=True).start().awaitTermination())


def stream_sessions_job(spark: SparkSession, folder: str) -> DataFrame:
    """The session table after all collected events have streamed in."""
    work = run_folder(spark, "sessions")
    table = SessionTable(spark, f"{work}/table")
    # As a pattern the path may name a single file, which a stream does not take otherwise.
    events = table_path(folder, "web_events").replace(".parquet", "[.]parquet")
    run_session_stream(spark, events, f"{work}/checkpoint", table)
    return table.read()


# Reference SQL (DuckDB, tables as views by name).
STREAM_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) *, params['page_location'] AS page FROM web_events)
SELECT account_id, session_id,
       arg_min(user_id, (ts, event_id)) FILTER (WHERE user_id IS NOT NULL) AS user_id,
       min(ts) AS started_at, max(ts) AS ended_at,
       arg_min(struct_pack(channel), (ts, event_id)).channel AS channel,
       arg_min(struct_pack(device), (ts, event_id)).device AS device,
       arg_min(struct_pack(page), (ts, event_id)).page AS landing_page,
       arg_max(struct_pack(page), (ts, event_id)).page AS exit_page,
       count(*) AS events, count(*) FILTER (WHERE event_name = 'page_view') AS pageviews,
       count(*) FILTER (WHERE event_name IN ('purchase', 'generate_lead', 'sign_up')) AS conversions,
       sum(value) FILTER (WHERE event_name = 'purchase') AS conversion_value
FROM e GROUP BY account_id, session_id
"""
