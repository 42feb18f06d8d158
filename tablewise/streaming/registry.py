"""Streaming ingest of registry export lines and a live monthly status report.

Lines arrive in any order. A file's header is its line 1, and it may arrive after other lines of the
file, so each batch keeps two pieces of state beside the output:

- ``headers``: the header text of every file seen so far (one row per file, appended per batch);
- ``pending``: lines whose file header has not arrived yet, carried to the next batch.

Lines whose header is known are parsed exactly as the batch ingest does and handed to a sink.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewise.functions.dates import month_spine, month_text, valid_month_numbers, year_text
from tablewise.functions.text import strip_one_cr
from tablewise.operators.relate import spine_join
from tablewise.plans.exports import REGISTRY_FIELDS_SQL, REGISTRY_LINES_CTE
from tablewise.plans.registry import COMPLETED, MONTHS_VALUES_SQL
from tablewise.session import table_path
from tablewise.sources.delimited import REGISTRY_FIELDS, parse_registry_lines
from tablewise.streaming.common import (
    mark_done,
    read_batches,
    read_committed,
    read_latest,
    run_until_caught_up,
    state_root,
    stream_table,
    write_batch,
)

LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])
HEADER_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("__header", T.StringType())])
RECORD_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
                             + [T.StructField(f, T.StringType()) for f in REGISTRY_FIELDS])
COUNT_SCHEMA = T.StructType([T.StructField("month_num", T.StringType()), T.StructField("studies", T.LongType())])


def registry_batch_parser(root: str, sink: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """A foreachBatch handler that parses each batch of lines and passes the records to ``sink``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = batch.select(*[F.col(f.name).cast(f.dataType) for f in LINE_SCHEMA.fields]).persist()
        try:
            earlier = read_latest(spark, root, "pending", LINE_SCHEMA, before=batch_id)
            candidates = lines if earlier is None else lines.unionByName(earlier)
            new_headers = (lines.where(F.col("line_no") == 1)
                           .select("file_name", strip_one_cr("line").alias("__header"))
                           .dropDuplicates(["file_name"]))
            write_batch(new_headers, root, "headers", batch_id)
            headers = (read_batches(spark, root, "headers", HEADER_SCHEMA, upto=batch_id)
                       .drop("batch").dropDuplicates(["file_name"]))
            known = headers.select("file_name")
            # Mostly every file's header is there; the file names alone show it, and no line is looked at.
            complete = candidates.select("file_name").distinct().join(known, "file_name", "left_anti").isEmpty()
            pending = candidates.limit(0) if complete else candidates.join(known, "file_name", "left_anti")
            write_batch(pending, root, "pending", batch_id)
            sink(parse_registry_lines(candidates, headers, known), batch_id)
            mark_done(spark, root, batch_id)
        finally:
            lines.unpersist()

    return handle


def ingest_registry_stream(source: DataFrame, root: str) -> DataFrame:
    """Append the records of every arriving line to the registry folder ``root/records``; return it."""
    spark = source.sparkSession

    def sink(records: DataFrame, batch_id: int) -> None:
        write_batch(records, root, "records", batch_id)

    run_until_caught_up(source, registry_batch_parser(root, sink), f"{root}/checkpoint")
    return read_committed(spark, root, "records", RECORD_SCHEMA)


def monthly_counts_stream(source: DataFrame, root: str, statuses=COMPLETED, year: str = "2023") -> DataFrame:
    """Keep the monthly status counts of ``year`` current as lines arrive; return the 12-row report.

    After each batch the running counts (at most 12 rows) are the previous batch's counts plus the
    counts of the records that batch completed, written as that batch's snapshot.
    """
    spark = source.sparkSession

    def sink(records: DataFrame, batch_id: int) -> None:
        counted = records.where(F.col("status").isin(list(statuses)) & (year_text("completion") == F.lit(year)))
        fresh = (counted.select(month_text("completion").alias("month_num"))
                 .where(F.col("month_num").isin(valid_month_numbers()))
                 .groupBy("month_num").agg(F.count(F.lit(1)).alias("studies")))
        before = read_latest(spark, root, "counts", COUNT_SCHEMA, before=batch_id)
        total = fresh if before is None else fresh.unionByName(before)
        total = total.groupBy("month_num").agg(F.sum("studies").cast("long").alias("studies"))
        write_batch(total.coalesce(1), root, "counts", batch_id)

    run_until_caught_up(source, registry_batch_parser(root, sink), f"{root}/checkpoint")
    latest = read_latest(spark, root, "counts", COUNT_SCHEMA)
    counts = latest if latest is not None else spark.createDataFrame([], COUNT_SCHEMA)
    return spine_join(month_spine(spark), counts, "month_num", {"studies": 0}).orderBy("month_num")


def _lines_source(spark: SparkSession, data_dir: str) -> DataFrame:
    schema = spark.read.parquet(table_path(data_dir, "trial_lines")).schema
    return stream_table(spark, data_dir, "trial_lines", schema)


def trials_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the registry export lines of a data folder as a stream, resuming saved progress."""
    root = state_root(spark, "registry_ingest", table_path(data_dir, "trial_lines"))
    return ingest_registry_stream(_lines_source(spark, data_dir), root)


def trials_completed_by_month_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed studies per month of 2023, kept current over streamed registry export lines."""
    root = state_root(spark, "registry_completed_by_month", table_path(data_dir, "trial_lines"))
    return monthly_counts_stream(_lines_source(spark, data_dir), root)



# Reference SQL (DuckDB): the final monthly report of the stream, over the records the batch ingest
# gives for the whole trial_lines table.
STREAM_COMPLETED_BY_MONTH_SQL = ("WITH " + REGISTRY_LINES_CTE + """,
records AS (SELECT """ + REGISTRY_FIELDS_SQL + """ FROM body WHERE text <> header AND len(tok) = 14),
months(month_num, month_name) AS (VALUES """ + MONTHS_VALUES_SQL + """),
counts AS (
  SELECT lpad(substring(completion, 6, 2), 2, '0') AS month_num, count(*) AS studies FROM records
  WHERE status IN ('COMPLETED', 'Completed') AND substring(completion, 1, 4) = '2023' GROUP BY 1
)
SELECT m.month_num, m.month_name, CAST(coalesce(c.studies, 0) AS BIGINT) AS studies
FROM months m LEFT JOIN counts c USING (month_num) ORDER BY m.month_num
""")
