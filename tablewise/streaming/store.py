"""Streaming clean of the store order log, continuing the forward fill across batches.

Rows may arrive out of row_id order, and a late row can change the fill of every later row. The job
keeps two tables under its state folder, both cut into fixed ranges of row_id:

- ``raw``: the rows each batch brought, as they arrived (by batch, then range);
- ``state``: the filled log (dates still as text), one partition per range.

With m the smallest row_id of a batch, rows before m keep their fill. The filled row just before m
carries each column's last present value, every raw row from m on is filled again from it, and only
the ranges from m's range on are rewritten (dynamic partition overwrite). A replayed batch computes
the same ranges from the same inputs, so it overwrites rather than duplicates. The cleaned table is
the state with its dates read.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewise.operators.clean import DEFAULT_ROWS_PER_BUCKET, forward_fill
from tablewise.plans.store import ORDER_COLUMN, read_store_dates
from tablewise.session import path_kind, table_path
from tablewise.streaming.common import batch_path, latest_done, mark_done, run_until_caught_up, state_root, stream_table

# Width of a state range in row_id units; a batch rewrites the ranges from its smallest row_id on.
STATE_RANGE_IDS = 1_000_000
RANGE_COLUMN = "__range"


def _read(spark: SparkSession, path: str, schema: T.StructType, partitions: list[T.StructField]) -> DataFrame:
    full = T.StructType(list(schema.fields) + partitions)
    if path_kind(spark, path) is None:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


def clean_store_stream(source: DataFrame, root: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                       range_ids: int = STATE_RANGE_IDS) -> DataFrame:
    """Keep the forward-filled, date-read store log current as rows stream in; return it."""
    spark = source.sparkSession
    schema = source.schema
    key = ORDER_COLUMN
    range_field = T.StructField(RANGE_COLUMN, T.LongType())
    batch_field = T.StructField("batch", T.LongType())
    state_path, raw_path = posixpath.join(root, "state"), posixpath.join(root, "raw")

    def range_of(col):
        return F.floor(col / F.lit(range_ids)).cast("long")

    def state_before(batch_id: int) -> DataFrame:
        """The log as finished batches before ``batch_id`` left it: of each range, its last version."""
        versions = _read(spark, state_path, schema, [batch_field, range_field]).where(F.col("batch") < F.lit(batch_id))
        last = versions.groupBy(RANGE_COLUMN).agg(F.max("batch").alias("batch"))
        return versions.join(last, [RANGE_COLUMN, "batch"], "left_semi").select(*schema.names, RANGE_COLUMN)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            first = rows.agg(F.min(key)).first()[0]
            if first is not None:
                (rows.withColumn(RANGE_COLUMN, range_of(F.col(key))).write.mode("overwrite")
                 .partitionBy(RANGE_COLUMN).parquet(batch_path(root, "raw", batch_id)))
                start = first // range_ids
                state = state_before(batch_id)
                before = state.where(F.col(key) < F.lit(first))
                carry_key = before.agg(F.max(key)).first()[0]
                # Rows of the first rewritten range that keep their fill, and the row that carries values on.
                keep = before.where(F.col(RANGE_COLUMN) == F.lit(start))
                if carry_key is not None:
                    keep = keep.unionByName(before.where(F.col(key) == F.lit(carry_key))).dropDuplicates([key])
                kept = keep.drop(RANGE_COLUMN)
                arrived = (_read(spark, raw_path, schema, [batch_field, range_field])
                           .where((F.col("batch") <= F.lit(batch_id)) & (F.col(RANGE_COLUMN) >= F.lit(start))
                                  & (F.col(key) >= F.lit(first)))
                           .drop("batch", RANGE_COLUMN))
                refilled = forward_fill(kept.unionByName(arrived), key, rows_per_bucket=rows_per_bucket)
                updated = refilled.where(range_of(F.col(key)) >= F.lit(start))
                (updated.withColumn(RANGE_COLUMN, range_of(F.col(key))).write.mode("overwrite")
                 .partitionBy(RANGE_COLUMN).parquet(batch_path(root, "state", batch_id)))
            mark_done(spark, root, batch_id)
        finally:
            rows.unpersist()

    run_until_caught_up(source, handle, f"{root}/checkpoint")
    done = latest_done(spark, root)
    state = state_before(-1 if done is None else done + 1).drop(RANGE_COLUMN)
    return read_store_dates(state)


def store_clean_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the store log read as a stream, resuming saved progress."""
    path = table_path(data_dir, "store_orders")
    schema = spark.read.parquet(path).schema
    source = stream_table(spark, data_dir, "store_orders", schema)
    return clean_store_stream(source, state_root(spark, "store_clean", path))
