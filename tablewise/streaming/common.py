"""Shared pieces of the streaming jobs: file sources, batch-versioned state folders, running to the end.

Exactly-once output without a transactional table format: every micro-batch writes its results to
folders named after its batch id, replacing whatever an earlier attempt of the same batch left
there. Spark replays an uncommitted batch with the same input after a restart, so a replay
overwrites rather than appends, and progress lives in the query's checkpoint.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewise.session import job_dir, path_kind, source_token, table_path

# Bumped whenever the layout or meaning of saved stream state changes, so old state is not reused.
STATE_VERSION = "3"

BATCH_COLUMN = "batch"

# Files count however old they are; by default Spark skips those a week older than the newest one.
ANY_AGE = "36500d"


def state_root(spark: SparkSession, job: str, *inputs: str) -> str:
    """The folder holding one streaming job's checkpoint and state for the given inputs."""
    return job_dir(spark, "streams", job, source_token(STATE_VERSION, *inputs))


def stream_files(spark: SparkSession, folder: str, schema: T.StructType, file_pattern: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream (optionally only names matching a glob)."""
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def stream_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """A named table of a data folder as a stream, be it one Parquet file or a folder of part files."""
    path = table_path(data_dir, name)
    kind = path_kind(spark, path)
    if kind is None:
        raise FileNotFoundError(path)
    return stream_files(spark, path, schema) if kind == "folder" else stream_files(spark, data_dir, schema, f"{name}.parquet")


def run_until_caught_up(stream_df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                        output_mode: str = "append") -> None:
    """Process everything available now in micro-batches, then stop. Resumes from ``checkpoint``."""
    query = (stream_df.writeStream.outputMode(output_mode).foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def batch_path(root: str, part: str, batch_id: int) -> str:
    return posixpath.join(root, part, f"{BATCH_COLUMN}={int(batch_id)}")


def write_batch(df: DataFrame, root: str, part: str, batch_id: int) -> None:
    """Write one batch's rows of ``part``, replacing an earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(batch_path(root, part, batch_id))


def read_batches(spark: SparkSession, root: str, part: str, schema: T.StructType,
                 upto: int | None = None, before: int | None = None) -> DataFrame:
    """All batches of ``part`` (optionally those up to or before a batch id), with a ``batch`` column."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType())])
    if path_kind(spark, posixpath.join(root, part)) is None:
        return spark.createDataFrame([], full)
    df = spark.read.schema(full).parquet(posixpath.join(root, part))
    if upto is not None:
        df = df.where(F.col(BATCH_COLUMN) <= F.lit(int(upto)))
    if before is not None:
        df = df.where(F.col(BATCH_COLUMN) < F.lit(int(before)))
    return df


LOG_SCHEMA = T.StructType([T.StructField("done", T.LongType())])


def mark_done(spark: SparkSession, root: str, batch_id: int) -> None:
    """Record that every output of ``batch_id`` is written. Only logged batches are ever read back."""
    write_batch(spark.createDataFrame([(int(batch_id),)], LOG_SCHEMA), root, "log", batch_id)


def latest_done(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """The greatest logged batch id (optionally below ``before``), or None."""
    row = read_batches(spark, root, "log", LOG_SCHEMA, before=before).agg(F.max("done")).first()
    return None if row is None or row[0] is None else int(row[0])


def read_snapshot(spark: SparkSession, root: str, part: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """The rows ``part`` holds after batch ``batch_id``."""
    return spark.read.schema(schema).parquet(batch_path(root, part, batch_id))


def read_latest(spark: SparkSession, root: str, part: str, schema: T.StructType,
                before: int | None = None) -> DataFrame | None:
    """Rows of ``part`` after the most recent logged batch (optionally below ``before``), or None."""
    latest = latest_done(spark, root, before)
    if latest is None:
        return None
    return read_snapshot(spark, root, part, schema, latest)


def read_committed(spark: SparkSession, root: str, part: str, schema: T.StructType) -> DataFrame:
    """All appended batches of ``part`` up to the most recent logged batch, without the batch column."""
    latest = latest_done(spark, root)
    if latest is None:
        return spark.createDataFrame([], schema)
    return read_batches(spark, root, part, schema, upto=latest).drop(BATCH_COLUMN)
