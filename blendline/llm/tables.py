"""Reading inputs, saving intermediate tables and running Arrow batch functions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from blendline.llm.words import slices
from blendline.session import run_folder, temporary_settings

BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_ROWS = 1000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back.

    Later steps then read files instead of computing the plan again, also
    after an executor is lost. Rows may hold whole texts, so Python workers get
    fewer at a time than usual.
    """
    path = run_folder(df.sparkSession, purpose)
    with temporary_settings(df.sparkSession, {BATCH_SETTING: str(BATCH_ROWS)}):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def possible_rows(df: DataFrame, wanted: DataFrame, column: str, bits: int = 24) -> DataFrame:
    """Rows whose column may be among the wanted values, found without a shuffle.

    The values' hashes set bits in a bitmap of fixed size (2 MB), which every task gets.
    No wanted row is lost; a join afterwards removes the others that share a bit.
    """
    place = F.pmod(F.xxhash64(column), F.lit(1 << bits))
    position = F.bitmap_bit_position(place)
    bitmap = wanted.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(position).alias("bitmap"))
    byte = F.substring("bitmap", F.shiftright(position, 3).cast("int") + 1, F.lit(1))
    bit = F.conv(F.hex(byte), 16, 10).cast("int").bitwiseAND(
        F.pow(F.lit(2), position % 8).cast("int"))
    return df.join(F.broadcast(bitmap), F.bitmap_bucket_number(place) == F.col("bucket")).where(
        bit > 0).select(*(f"`{c}`" for c in df.columns))


def merge_join(left: DataFrame, right: DataFrame, on: Column | str | list[str],
               how: str = "inner") -> DataFrame:
    """Join two tables that both grow with the corpus, without sending one to every task.

    Left to itself, Spark judges a table by its compressed files and takes exploded rows
    for single ones. Many times that size would then pass through the driver's memory.
    """
    return left.join(right.hint("merge"), on, how)


def add_text_columns(df: DataFrame, text: str, fields: list[StructField],
                     compute: Callable[[pa.Array], list[pa.Array]],
                     keep: list[str] | None = None) -> DataFrame:
    """Add columns computed from a text or binary column, about 1 MB of it at a time.

    ``compute`` takes the column of some rows and returns one Arrow array per
    field. Columns of the same names are replaced. ``keep`` names the input
    columns to return, all by default.
    """
    new = {field.name for field in fields}
    keep = [c for c in (df.columns if keep is None else keep) if c not in new]
    source = df.select(*(f"`{c}`" for c in dict.fromkeys([*keep, text])))
    schema = StructType([source.schema[c] for c in keep] + fields)
    names = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text))
            for start, stop in slices(column):
                part = batch.slice(start, stop - start)
                added = compute(column.slice(start, stop - start))
                kept = [part.column(part.schema.get_field_index(c)) for c in keep]
                yield pa.RecordBatch.from_arrays([*kept, *added], names=names)

    return source.mapInArrow(run, schema)
