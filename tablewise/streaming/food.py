"""Live daily mean of food-stall transaction amounts.

A native streaming aggregation keeps (sum, count) per date in Spark's state store, so a row dated
earlier than anything seen before still lands in its day: nothing is dropped for lateness (there is
no watermark, and the number of days is small). Each batch writes the complete, current table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewise.functions.dates import read_mdy_strict
from tablewise.session import table_path
from tablewise.streaming.common import mark_done, read_latest, run_until_caught_up, state_root, stream_table, write_batch

DAILY_SCHEMA = T.StructType([T.StructField("date", T.DateType()), T.StructField("mean", T.DoubleType()),
                             T.StructField("n", T.LongType())])


def daily_amount_stream(source: DataFrame, root: str) -> DataFrame:
    """Maintain (date, mean, n) of the transaction amount over a stream of food-log rows."""
    spark = source.sparkSession
    daily = (source.select(read_mdy_strict("date").alias("date"), "transaction_amount")
             .groupBy("date")
             .agg(F.avg(F.col("transaction_amount").cast("double")).alias("mean"),
                  F.count("transaction_amount").alias("n")))

    def handle(current: DataFrame, batch_id: int) -> None:
        # Dealt anew, because merging partitions would have one task hold the state of all of them.
        write_batch(current.repartition("date"), root, "daily", batch_id)
        mark_done(current.sparkSession, root, batch_id)

    run_until_caught_up(daily, handle, f"{root}/checkpoint", output_mode="complete")
    latest = read_latest(spark, root, "daily", DAILY_SCHEMA)
    result = latest if latest is not None else spark.createDataFrame([], DAILY_SCHEMA)
    return result.orderBy("date")


def food_amount_stream_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean transaction amount over the food log read as a stream, resuming saved progress."""
    path = table_path(data_dir, "food_transactions")
    schema = spark.read.parquet(path).schema
    source = stream_table(spark, data_dir, "food_transactions", schema)
    return daily_amount_stream(source, state_root(spark, "food_amount_daily", path))
