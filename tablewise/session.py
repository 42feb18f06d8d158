"""Session-level helpers: where jobs keep their tables and progress, and how tables are loaded.

Jobs never invent a machine-local folder. Durable output (saved tables, streaming progress,
lineage cuts) goes under the shared folder that the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared folder for durable job state.

    It is read from ``spark.checkpoint.dir`` (or a checkpoint folder set on the context).
    A job cannot run without one, because its output must survive the loss of any executor.
    """
    value = spark.conf.get(SHARED_DIR_CONF, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            f"{SHARED_DIR_CONF} is not set; point it at a folder that every executor can reach"
        )
    return value.rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder for one job's state under the shared folder."""
    return posixpath.join(shared_dir(spark), "tablewise", *parts)


def source_token(*paths: str) -> str:
    """A short stable token naming an input, so that state of different inputs never mixes."""
    digest = hashlib.sha1("\x00".join(paths).encode("utf-8")).hexdigest()
    return digest[:12]


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return posixpath.join(data_dir.rstrip("/"), f"{name}.parquet")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def path_kind(spark: SparkSession, path: str) -> str | None:
    """``folder``, ``file``, or None if nothing is there, in whatever store the path names."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path):
        return None
    return "folder" if files.getFileStatus(path).isDirectory() else "file"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and return a DataFrame reading it.

    For results that a job reads several times (bounds, counts, grids): later passes scan the
    written columns they need instead of recomputing the plan, and an executor lost afterwards
    costs a re-read, not a recomputation of the whole lineage. Each call writes a new folder.
    """
    spark = df.sparkSession
    path = job_dir(spark, "materialized", name, uuid.uuid4().hex)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession, name: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Give a function that works like ``materialize``, and remove all it wrote when the block ends.

    For steps whose intermediate results are large: write the outcome with ``materialize`` before the
    block ends. The folder is new and belongs to this block alone.
    """
    folder = job_dir(spark, "temporary", name, uuid.uuid4().hex)
    written = 0

    def keep(df: DataFrame) -> DataFrame:
        nonlocal written
        written += 1
        path = posixpath.join(folder, str(written))
        df.write.parquet(path)
        return spark.read.parquet(path)

    try:
        yield keep
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
